"""Gaps in the log, open vacancies, skill trends and skill mentions against plain Python."""

from __future__ import annotations

import os
import random
import unicodedata
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from hirescope.operators import history as H
from hirescope.operators.lost_messages import lost_messages
from hirescope.operators.marts import with_gold_fields
from hirescope.operators.skill_mentions import build_skill_mentions
from hirescope.operators.skill_trend import build_skill_trend
from hirescope.plans.silver import build_silver_frames
from hirescope.sources import tables
from tests.bronze_rows import BASE_TIME, bronze_log, payload


@pytest.fixture(scope="module")
def log(spark, data_dir):
    return tables.read_vacancy_log(spark, os.path.join(data_dir, "sf0.01"))


@pytest.fixture(scope="module")
def silver(log):
    return build_silver_frames(log, materialize=True)


@pytest.mark.parametrize("block", [1, 3, 10, 1_000_000])
def test_lost_messages_equal_a_walk_over_offsets(spark, block):
    pick = random.Random(block)
    offsets = [pick.choice([pick.randrange(60), 10**12 + pick.randrange(9)]) for _ in range(50)]
    times = [pick.choice([None, BASE_TIME + timedelta(minutes=pick.randrange(99))]) for _ in offsets]
    landed = bronze_log(spark, [None] * 50, times=times, offsets=offsets)
    whole = bronze_log(spark, ["{"] * 3, partition=1, offsets=[7, 8, 9])

    latest = {}
    for offset, time in zip(offsets, times, strict=True):
        known = latest.get(offset)
        latest[offset] = max(filter(None, [known, time]), default=None)
    there = sorted(latest)
    expected = [(0, a + 1, b - 1, b - a - 1, latest[a], latest[b])
                for a, b in zip(there, there[1:], strict=False) if b > a + 1]
    found = lost_messages(landed.unionByName(whole), block).drop("kafka_topic")
    instants = [F.unix_micros(c).alias(c) for c in ("produced_after", "produced_before")]
    rows = found.select("kafka_partition", "first_offset", "last_offset", "lost_count", *instants).collect()

    def micros(time):
        return time and round(time.timestamp() * 1_000_000)

    assert sorted(map(tuple, rows)) == [(*e[:4], micros(e[4]), micros(e[5])) for e in expected]
    assert lost_messages(landed.limit(0), block).isEmpty()


def test_open_vacancies_equal_a_count_per_day(log):
    day = F.date_format(H.utc_date("bronze_kafka_timestamp"), "yyyy-MM-dd").alias("day")
    spans = defaultdict(lambda: defaultdict(list))
    for m in H.valid_messages(log).select("source", "vacancy_id", day).where("day IS NOT NULL").collect():
        spans[m.source][m.vacancy_id].append(date.fromisoformat(m.day))
    expected = []
    for source, vacancies in spans.items():
        ranges = [(min(days), max(days)) for days in vacancies.values()]
        current, end = min(a for a, _ in ranges), max(b for _, b in ranges)
        while current <= end:
            expected.append((source, current, sum(a <= current <= b for a, b in ranges),
                             sum(a == current for a, _ in ranges), sum(b + timedelta(1) == current for _, b in ranges)))
            current += timedelta(1)
    assert sorted(map(tuple, H.open_vacancies_daily(log).collect())) == sorted(expected)


def test_days_without_open_vacancies_have_a_row(spark):
    messages = [payload(source="a", id=i) for i in ("1", "2", "2")]
    times = [BASE_TIME, BASE_TIME + timedelta(days=3), BASE_TIME + timedelta(days=4)]
    found = H.open_vacancies_daily(bronze_log(spark, messages, times=times)).orderBy("day").collect()
    assert [tuple(r)[2:] for r in found] == [(1, 1, 0), (0, 0, 1), (0, 0, 0), (1, 1, 0), (1, 0, 0)]


def month_before(month: date) -> date:
    return (month - timedelta(1)).replace(day=1)


def test_skill_trend_equals_counts_in_plain_python(silver):
    dated = with_gold_fields(silver["vacancies"]).select("vacancy_uid", "source", "vacancy_date").collect()
    months = {r.vacancy_uid: (r.source, r.vacancy_date.replace(day=1)) for r in dated}
    totals = Counter(months.values())
    counts = Counter((*months[r.vacancy_uid], r.skill_key) for r in silver["vacancy_skills"].collect())
    last = {s: max(m for t, m in totals if t == s) for s, _ in totals}
    following = {(s, (m + timedelta(31)).replace(day=1), k) for s, m, k in counts}
    expected = {}
    for source, month, skill in set(counts) | {x for x in following if x[1] <= last[x[0]]}:
        n, total = counts[source, month, skill], totals[source, month]
        before = source, month_before(month)
        share = n / total if total else None
        previous = counts[*before, skill] / totals[before] if totals[before] else None
        change = None if share is None or previous is None else share - previous
        expected[source, month, skill] = (n, total, share, previous, change)
    found = build_skill_trend(silver["vacancies"], silver["vacancy_skills"], silver["skills"]).collect()
    assert {(r.source, r.month_start, r.skill_key): tuple(r)[4:] for r in found} == expected
    assert len(found) == len(expected)


def stands_alone(text: str | None, name: str) -> bool:
    def in_word(c: str) -> bool:
        return c in "+#" or unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd"

    text, at = text or "", -1
    while (at := text.find(name, at + 1)) >= 0:
        if not (at and in_word(text[at - 1])) and not in_word((text[at + len(name) :] or " ")[0]):
            return True
    return False


def mentions_of(silver):
    found = build_skill_mentions(silver["vacancies"], silver["vacancy_skills"], silver["skills"]).collect()
    return sorted((r.vacancy_uid, r.skill_key, r.in_title, r.in_description, r.is_listed) for r in found)


def plain_mentions(silver):
    listed = {(r.vacancy_uid, r.skill_key) for r in silver["vacancy_skills"].collect()}
    skills = silver["skills"].select("skill_key", "normalized_name").collect()
    texts = silver["vacancies"].selectExpr("vacancy_uid", "lower(title)", "lower(description_text)").collect()
    rows = [(uid, key, stands_alone(title, name), stands_alone(text, name), (uid, key) in listed)
            for uid, title, text in texts for key, name in skills]
    return sorted(r for r in rows if r[2] or r[3])


def test_skill_mentions_equal_a_search_for_every_name(silver):
    assert mentions_of(silver) == plain_mentions(silver)


def test_mentions_of_unusual_names(spark):
    skills = ["Java", "C", "C++", ".NET", "Node.js", "ci/cd", r"a\Eb", "—", "data  science", "Data", "Ява", "$1", "aa a"]
    texts = ["JavaScript, C++ and asp.net", "java;C#;.NET", "NODE.JS x CI/CD", r"a\Eb — data\tscience".replace(r"\t", "\t"),
             "Ява ЯваСкрипт", "$1 aa aa a", "\U00010400java 1java java١", "", None, "C" * 9 + " c"]
    messages = [payload(source="s", id=str(i), title=t, description_text=texts[i - 1]) for i, t in enumerate(texts)]
    messages.append(payload(source="s", id="all", skills=skills))
    odd = build_silver_frames(bronze_log(spark, messages), materialize=True)
    found = mentions_of(odd)
    assert found == plain_mentions(odd) and len({key for _, key, *_ in found}) == len(skills)
