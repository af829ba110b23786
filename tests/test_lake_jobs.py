"""Writing jobs: landing restarts, snapshot overwrites, layout and the incremental upsert."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from hirescope.operators import normalize as N
from hirescope.plans.gold import refresh_gold
from hirescope.plans.merged_landings import unmerged_landings
from hirescope.plans.silver import build_silver_frames, refresh_silver
from hirescope.plans.upsert import upsert_new_landings, upsert_vacancies
from hirescope.sources import tables
from hirescope.sources.lakehouse import Lakehouse
from hirescope.streaming.landing import land_messages, read_message_files

MESSAGE_KEY = ["kafka_topic", "kafka_partition", "kafka_offset"]


@pytest.fixture()
def lake(spark):
    return Lakehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lake")


@pytest.fixture(scope="module")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


def test_landing_resumes_without_loss_or_repeats(spark, lake, small):
    backlog = tables.read_topic_backlog(spark, small)
    incoming = f"{lake.root}/_incoming"
    first = backlog.filter(F.col("offset") % 2 == 0)
    rest = backlog.filter(F.col("offset") % 2 == 1)

    first.write.parquet(incoming + "/part-a")
    land_messages(read_message_files(spark, incoming + "/*"), lake)
    after_first = lake.read_bronze().count()
    land_messages(read_message_files(spark, incoming + "/*"), lake)
    assert lake.read_bronze().count() == after_first  # a rerun without input adds nothing
    rest.write.parquet(incoming + "/part-b")
    land_messages(read_message_files(spark, incoming + "/*"), lake)

    bronze = lake.read_bronze()
    assert bronze.count() == backlog.count()
    assert bronze.select(*MESSAGE_KEY).distinct().count() == backlog.count()
    stamps = bronze.groupBy("ingested_at").count().orderBy("ingested_at").collect()
    assert len(stamps) == 2 and stamps[0]["count"] == first.count()
    decoded = N.decode_message_envelope(backlog)
    assert bronze.drop("ingested_at").exceptAll(decoded).count() == 0


def test_silver_overwrite_drops_vanished_keys(spark, lake, small):
    log = tables.read_vacancy_log(spark, small)
    refresh_silver(lake, log)
    before = lake.read("vacancies").count()
    one_source = log.filter(F.col("event_key").isNotNull())
    kept_ids = [r.event_key for r in one_source.select("event_key").distinct().limit(5).collect()]
    counts = {r.table_name: r.row_count for r in refresh_silver(
        lake, log.filter(F.col("event_key").isin(kept_ids))
    ).collect()}
    after = lake.read("vacancies")
    assert after.count() == counts["vacancies"] < before
    assert set(counts) == {
        "rejected_vacancies", "vacancies", "companies", "skills", "vacancy_skills",
        "specializations", "vacancy_specializations", "locations", "vacancy_locations",
    }


def test_gold_marts_are_laid_out_by_date(spark, lake, small):
    refresh_silver(lake, tables.read_vacancy_log(spark, small))
    counts = {r.table_name: r.row_count for r in refresh_gold(lake).collect()}
    assert counts["vacancies_enriched"] == lake.read("vacancies_enriched").count()
    folders = os.listdir(lake.path("vacancy_overview_daily"))
    assert any(name.startswith("vacancy_date=") for name in folders)
    pruned = lake.read("vacancies_enriched").filter(F.col("vacancy_date") >= "2026-06-01")
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(vacancy_date" in plan


def test_upsert_matches_full_rebuild(spark, lake, small):
    log = tables.read_vacancy_log(spark, small)
    refresh_silver(lake, log)
    incoming = f"{lake.root}/_incoming"
    tables.read_topic_backlog(spark, small).write.parquet(incoming)
    land_messages(read_message_files(spark, incoming), lake)
    landed = lake.read("bronze").drop("ingest_date")
    merged = upsert_vacancies(lake, landed)

    rebuilt = build_silver_frames(log.unionByName(landed))["vacancies"]
    cols = [c for c in rebuilt.columns if c != "silver_processed_at"]
    assert merged.count() == merged.select("vacancy_uid").distinct().count()
    assert merged.select(*cols).exceptAll(rebuilt.select(*cols)).count() == 0
    assert rebuilt.select(*cols).exceptAll(merged.select(*cols)).count() == 0


def test_replaying_old_messages_changes_nothing(spark, lake, small):
    log = tables.read_vacancy_log(spark, small)
    refresh_silver(lake, log)
    before = lake.read("vacancies").drop("silver_processed_at").collect()
    upsert_vacancies(lake, log)
    after = lake.read("vacancies").drop("silver_processed_at").collect()
    assert sorted(map(repr, before)) == sorted(map(repr, after))


def test_merging_again_changes_neither_table(spark, lake, small):
    refresh_silver(lake, tables.read_vacancy_log(spark, small))
    incoming = f"{lake.root}/_incoming"
    tables.read_topic_backlog(spark, small).write.parquet(incoming)
    land_messages(read_message_files(spark, incoming), lake)
    upsert_new_landings(lake)
    merged = {name: sorted(map(repr, lake.read(name).collect())) for name in ("vacancies", "rejected_vacancies")}
    snapshot = lake.path("vacancies")
    assert not unmerged_landings(lake)
    upsert_new_landings(lake)
    upsert_vacancies(lake, lake.read_bronze())
    assert lake.path("vacancies") == snapshot
    assert merged == {name: sorted(map(repr, lake.read(name).collect())) for name in merged}
    everything = tables.read_vacancy_log(spark, small).unionByName(lake.read_bronze())
    rebuilt = build_silver_frames(everything)["rejected_vacancies"]
    assert len(merged["rejected_vacancies"]) == rebuilt.count()


def test_full_refresh_leaves_nothing_to_merge(spark, lake, small):
    lake.import_history(tables.read_vacancy_log(spark, small))
    refresh_silver(lake)
    assert not unmerged_landings(lake)


def test_provisioning_keeps_existing_rows(spark, lake, small):
    first = {r.table_name: r.created for r in lake.provision().collect()}
    assert all(first.values()) and len(first) == 17
    refresh_silver(lake, tables.read_vacancy_log(spark, small))
    rows = lake.read("vacancies").count()
    again = Lakehouse(spark, lake.root).provision().collect()
    assert not any(r.created for r in again)
    assert lake.read("vacancies").count() == rows


def test_refresh_leaves_no_lineage_cuts_behind(spark, lake, small):
    frames_dir = os.path.join(spark.conf.get("spark.checkpoint.dir"), "frames")

    def cuts():
        return set(os.listdir(frames_dir)) if os.path.isdir(frames_dir) else set()

    before = cuts()
    refresh_silver(lake, tables.read_vacancy_log(spark, small))
    refresh_gold(lake)
    assert cuts() == before
