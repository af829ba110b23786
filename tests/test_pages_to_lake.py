"""Fetched pages through messages, the landing stream and the silver build."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from hirescope import schemas
from hirescope.operators import extract as X
from hirescope.plans.collection import collect_pages
from hirescope.plans.extraction import extraction_messages, publish_to_files
from hirescope.plans.silver import build_silver_frames
from hirescope.sources import tables
from hirescope.sources.lakehouse import Lakehouse
from hirescope.streaming.landing import land_messages, read_message_files


def test_pages_flow_into_silver(spark, data_dir):
    pages = tables.read_detail_pages(spark, os.path.join(data_dir, "sf0.01"))
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    outbox = f"{scratch}/outbox"
    publish_to_files(extraction_messages(pages), outbox)

    lake = Lakehouse(spark, f"{scratch}/lake")
    land_messages(read_message_files(spark, outbox), lake)
    bronze = lake.read_bronze()
    good = X.vacancy_records_from_pages(pages)
    assert bronze.count() == good.count()

    letters = spark.read.parquet(outbox).filter(F.col("topic") == X.ERROR_TOPIC)
    assert letters.count() == X.extraction_dead_letters(pages).count()

    silver = build_silver_frames(bronze)
    assert silver["rejected_vacancies"].count() == 0
    expected = good.select("source", "id").distinct().count()
    assert silver["vacancies"].count() == expected


def test_large_record_stays_a_vacancy_message(spark):
    # Made-up page whose description alone exceeds a broker's usual limit.
    state = {"vacancy": {"id": 5, "title": "t", "description": "x" * 1_100_000}, "company": {}}
    html = f'<script type="application/json" data-ssr-state="true">{json.dumps(state)}</script>'
    pages = spark.createDataFrame(
        [("https://jobsphere.example/vacancies/5", None, 200, html)],
        "url string, fetched_at timestamp, http_status int, html string",
    )
    (msg,) = extraction_messages(pages).collect()
    assert bytes(msg.key) == b"5" and msg.topic == X.VACANCY_TOPIC and len(msg.value) > 1_100_000


def test_published_offsets_go_on(spark, tmp_path):
    # Made-up messages, one a run.
    messages = spark.createDataFrame([(b"1", b"{}", X.VACANCY_TOPIC, None)], schemas.OUTGOING_MESSAGE_SCHEMA)
    outbox = str(tmp_path / "outbox")
    assert [publish_to_files(messages, outbox) for _ in range(3)] == [0, 1, 2]
    assert sorted(r.offset for r in spark.read.parquet(outbox).collect()) == [0, 1, 2]


def test_collector_runs_land_only_new_messages(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    pages = tables.read_detail_pages(spark, folder)
    lake = Lakehouse(spark, str(tmp_path / "lake"))
    lake.provision()
    lake.import_history(tables.read_vacancy_log(spark, folder))
    log = lake.read_bronze().agg(F.count("*").alias("n"), F.max("kafka_offset").alias("last")).first()
    first = collect_pages(lake, pages).collect()
    assert len(first) == pages.count()
    good = {(r.url, r.id) for r in X.vacancy_records_from_pages(pages).select("url", "id").collect()}
    assert {(r.url, r.event_key) for r in first if r.outcome == "published"} == good
    failed = [r for r in first if r.outcome == "failed"]
    assert len(failed) == X.extraction_dead_letters(pages).count() > 0
    assert all(r.event_key is None and r.landed_count == 0 and r.source for r in failed)
    assert all(r.landed_count == 1 and r.kafka_offset > log.last for r in first if r.outcome == "published")

    second = collect_pages(Lakehouse(spark, lake.root), pages.limit(2)).collect()
    assert min(r.kafka_offset for r in second) == max(r.kafka_offset for r in first) + 1
    published = [r for r in first + second if r.outcome == "published"]
    assert lake.read_bronze().count() == log.n + len(published)
