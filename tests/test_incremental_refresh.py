"""Refreshing from new messages only, against a rebuild over the whole log."""

from __future__ import annotations

import os
import tempfile
from datetime import timedelta

import pytest

from hirescope.plans import incremental
from hirescope.plans.gold import refresh_gold
from hirescope.plans.incremental import KEYS, incremental_refresh
from hirescope.plans.silver import refresh_silver
from hirescope.sources import tables
from hirescope.sources.lakehouse import GOLD_TABLE_NAMES, INGEST_DATE, SILVER_TABLE_NAMES, Lakehouse
from hirescope.streaming.landing import land_messages, read_message_files
from tests.bronze_rows import BASE_TIME, INGESTED, bronze_log, payload


def new_lake(spark) -> Lakehouse:
    return Lakehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lake")


def contents(lake: Lakehouse) -> dict[str, list[str]]:
    """The rows of every table without processing stamps; sums of fractions may end differently."""
    found = {}
    for name in SILVER_TABLE_NAMES + GOLD_TABLE_NAMES:
        frame = lake.read(name)
        columns = [c for c in frame.columns if not c.endswith("_processed_at")]
        rows = frame.select(*columns).collect()
        found[name] = sorted(repr([round(v, 6) if isinstance(v, float) else v for v in row]) for row in rows)
    return found


def land(lake: Lakehouse, messages) -> None:
    messages.withColumn(INGEST_DATE, messages.ingested_at.cast("date")).write.mode("append").partitionBy(
        INGEST_DATE).parquet(lake.history_path())


def rebuilt(spark, bronze) -> dict[str, list[str]]:
    lake = new_lake(spark)
    refresh_silver(lake, bronze)
    refresh_gold(lake)
    return contents(lake)


def test_equals_a_rebuild_and_repeats_without_change(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    lake = new_lake(spark)
    lake.import_history(tables.read_vacancy_log(spark, folder))
    refresh_silver(lake)
    refresh_gold(lake)
    before = contents(lake)
    land_messages(read_message_files(spark, folder, "topic_backlog.parquet"), lake)
    changes = {r.table_name: r for r in incremental_refresh(lake).collect()}
    after = contents(lake)
    assert after == rebuilt(spark, lake.read_bronze())
    for name, change in changes.items():
        assert change.row_count == len(after[name]) == len(before[name]) + change.inserted_count - change.deleted_count
    assert all(r.inserted_count == r.deleted_count == 0 for r in incremental_refresh(lake).collect())
    assert contents(lake) == after


def test_items_that_a_later_version_drops_vanish(spark, monkeypatch):
    def vacancy(number, **fields):
        return payload(source="s", id=str(number), **fields)

    old = [vacancy(1, skills=["Go"], company={"name": "A"}, date_posted="2026-05-01"), vacancy(2, skills=["SQL"]), "{"]
    new = [vacancy(1, skills=["C"], company={"name": "B"}, date_posted="2026-05-02"), "[", vacancy(2, skills=["Late"])]
    later = INGESTED + timedelta(days=1)
    times = [BASE_TIME + timedelta(days=1), BASE_TIME, BASE_TIME - timedelta(days=1)]
    lake = new_lake(spark)
    land(lake, bronze_log(spark, old))
    refresh_silver(lake)
    refresh_gold(lake)
    land(lake, bronze_log(spark, new, offsets=[7, 8, 9], times=times, ingested=[later] * 3))

    def broken(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as patch:  # breaks off between silver and gold
        patch.setattr(incremental, "refresh_gold", broken)
        with pytest.raises(OSError):
            incremental_refresh(lake)
    incremental_refresh(lake)
    assert contents(lake) == rebuilt(spark, lake.read_bronze())
    assert sorted(r.normalized_name for r in lake.read("skills").collect()) == ["c", "sql"]

    land(lake, bronze_log(spark, [vacancy(1, skills=["Go"])], offsets=[10], ingested=[later + timedelta(days=1)],
                          times=[BASE_TIME + timedelta(days=2)]))
    changes = {r.table_name: tuple(r)[1:] for r in incremental_refresh(lake).collect()}
    assert changes["skills"] == changes["vacancy_skills"] == (2, 1, 1)
    assert changes["companies"] == changes["vacancies_enriched"] == (0, 0, 1)
    assert changes["rejected_vacancies"] == (2, 0, 0)


def test_every_table_has_its_key(spark):
    lake = new_lake(spark)
    lake.provision()
    for name in SILVER_TABLE_NAMES + GOLD_TABLE_NAMES:
        assert set(KEYS.get(name, [])) <= set(lake.read(name).columns)
    assert all(r.row_count == 0 for r in incremental_refresh(lake).collect())
