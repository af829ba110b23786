"""Latest-version selection and company identity on generated and hand-built logs."""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hirescope import schemas
from hirescope.operators import normalize as N
from hirescope.plans.silver import SilverFrames, build_silver_frames
from hirescope.session import cut_lineage
from tests.bronze_rows import bronze_log, payload

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)

message = st.fixed_dictionaries(
    {
        "vid": st.sampled_from(["1", "2", "3"]),
        "ts": st.one_of(st.none(), st.integers(0, 3)),
        "ingest": st.integers(0, 2),
        "partition": st.integers(0, 1),
        "corrupt": st.booleans(),
        "title": st.sampled_from(["a", "b", "c"]),
    }
)


def expected_winners(messages):
    """Per vacancy id, the title of the newest valid message (NULL times lowest)."""
    best = {}
    for m in messages:
        if m["corrupt"]:
            continue
        rank = (
            m["ts"] is not None, m["ts"] or 0, m["ingest"], m["offset"], m["partition"],
        )
        if m["vid"] not in best or rank > best[m["vid"]][0]:
            best[m["vid"]] = (rank, m["title"])
    return {vid: title for vid, (_, title) in best.items()}


@settings(max_examples=20, deadline=None)
@given(st.lists(message, min_size=1, max_size=12))
def test_latest_valid_message_wins(spark, messages):
    rows = []
    for offset, m in enumerate(messages):
        m["offset"] = offset
        body = (
            json.dumps({"source": "b", "id": m["vid"], "title": m["title"], "remote": "yes"})
            if m["corrupt"]
            else payload(source="b", id=m["vid"], title=m["title"])
        )
        ts = None if m["ts"] is None else T0 + timedelta(hours=m["ts"])
        ingested = T0 + timedelta(days=10 + m["ingest"])
        headers = [("source", "b")]
        rows.append(("t", m["partition"], offset, ts, 0, m["vid"], body, headers, ingested))
    log = spark.createDataFrame(rows, schemas.BRONZE_SCHEMA)
    got = {r.vacancy_id: r.title for r in build_silver_frames(log)["vacancies"].collect()}
    assert got == expected_winners(messages)


def test_company_identity_and_keys(spark):
    log = bronze_log(
        spark,
        [
            payload(source="b", id="1", company={"id": 7001, "name": "Staff Co"}),
            payload(source="b", id="2", company={"name": " STAFF\tco "}),
            payload(source="b", id="3", company={"name": "staff co"}),
            payload(source="b", id="4", company={"url": "/c/x"}),
            payload(source="b", id="5", company={"name": "Staff\xa0Co"}),
            payload(source="c", id="6", company={"id": 7001}),
            payload(source="b", id="7"),
        ],
    )
    vacancies = {r.vacancy_id: r.company_key for r in build_silver_frames(log)["vacancies"].collect()}
    assert vacancies["2"] == vacancies["3"]  # case and whitespace runs do not split a name
    assert vacancies["1"] != vacancies["2"]  # with and without an id are two companies
    assert vacancies["5"] != vacancies["3"]  # a no-break space is not whitespace
    assert vacancies["6"] != vacancies["1"]  # the source is part of the key
    assert vacancies["4"] is not None and vacancies["7"] is None
    companies = build_silver_frames(log)["companies"]
    names = {r.company_key: r.name for r in companies.collect()}
    assert names[vacancies["3"]] == "staff co"  # the latest current vacancy's spelling
    assert companies.count() == 5


def test_payloads_of_valid_messages_are_dropped_before_the_shuffle(spark, capsys):
    log = bronze_log(spark, [payload(source="a", id="1")])
    N.settle_messages(N.key_messages(N.parse_payloads(log))).explain()
    plan = capsys.readouterr().out
    assert re.search(r"CASE WHEN [^,]* THEN bronze_payload#\d+ END AS bronze_payload", plan[plan.index("Exchange") :])


def test_whole_messages_are_not_sorted_to_find_the_latest(spark, capsys):
    log = bronze_log(spark, [payload(source="a", id="1", title=t) for t in "xyz"])
    plans = []

    def keep(settled):
        settled.explain("formatted")
        plans.append(capsys.readouterr().out)
        return cut_lineage(settled)

    frames = SilverFrames(log, materialize=True, keep=keep)
    assert [r.title for r in frames["vacancies"].collect()] == ["z"]
    moved = re.findall(r"\) (?:Sort|Exchange)\nInput \[\d+\]: \[(.*)\]", plans[0])
    assert moved
    assert not any("vacancy#" in columns for columns in moved)


def test_numbered_messages_settle_as_keyed_ones_do(spark):
    bodies = [payload(source="a", id=str(i % 7), title=f"t{i}") for i in range(40)]
    bodies += [None, "", "{", "{", payload(id="1"), payload(source="a")]  # corrupt on purpose
    log = bronze_log(spark, bodies)
    keyed = N.key_messages(N.parse_payloads(log))
    numbered = N.number_messages(keyed).withColumn("_number", F.col("bronze_kafka_offset") * 4099)
    got, expected = N.settle_numbered(numbered), N.settle_messages(keyed)
    assert got.columns == expected.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
    assert got.filter(N.is_valid()).count() == 7
    twice = numbered.withColumn("_number", F.col("_number") + 1).union(numbered)
    assert N.settle_numbered(twice).filter(N.is_valid()).count() == 7
