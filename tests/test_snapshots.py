"""Overwrites that readers survive, and lineage cuts that are deleted."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from hirescope import session
from hirescope.operators import normalize as N
from hirescope.session import cut_lineage, release
from hirescope.sources.lakehouse import TABLES, Lakehouse
from tests.bronze_rows import bronze_log, payload


@pytest.fixture()
def lake(spark):
    made = Lakehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lake")
    made.provision()
    return made


def daily(spark, day, n):
    """Made-up rows of the daily mart."""
    schema = TABLES["vacancy_overview_daily"].schema
    frame = spark.range(n).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema if f.name not in ("vacancy_date", "source")],
        F.lit(day).cast("date").alias("vacancy_date"),
        F.concat(F.lit("s"), "id").alias("source"),
    )
    return frame.select(*schema.names)


def test_failed_overwrite_leaves_earlier_rows(spark, lake):
    name = "gold.vacancy_overview_daily"
    lake.overwrite("vacancy_overview_daily", daily(spark, "2026-01-05", 3))
    breaking = daily(spark, "2026-01-06", 8).repartition(4).withColumn(
        "source", F.when(F.col("source") == "s7", F.raise_error(F.lit("made to fail"))).otherwise(F.col("source"))
    )
    with pytest.raises(Exception, match="made to fail"):
        lake.overwrite("vacancy_overview_daily", breaking)
    assert spark.table(name).count() == lake.read("vacancy_overview_daily").count() == 3
    assert Lakehouse(spark, lake.root).read("vacancy_overview_daily").count() == 3
    assert lake.overwrite("vacancy_overview_daily", daily(spark, "2026-01-06", 8)) == 8
    assert {str(r.vacancy_date) for r in spark.table(name).collect()} == {"2026-01-06"}


def test_reader_finishes_on_the_rows_it_began_with(spark, lake):
    lake.overwrite("vacancy_overview_daily", daily(spark, "2026-01-05", 3))
    by_name, by_path = spark.table("gold.vacancy_overview_daily"), lake.read("vacancy_overview_daily")
    assert lake.overwrite("vacancy_overview_daily", daily(spark, "2026-01-07", 0)) == 0
    assert by_name.count() == by_path.count() == 3
    assert spark.table("gold.vacancy_overview_daily").count() == 0
    assert len(lake.superseded_snapshots("vacancy_overview_daily")) >= 2


def test_names_have_the_declared_types(spark, lake):
    for table, spec in TABLES.items():
        assert [(f.name, f.dataType) for f in spark.table(spec.qualified).schema] == [
            (f.name, f.dataType) for f in spec.schema
        ], table


def test_cuts_are_known_after_their_frames_are_gone(spark):
    folder = os.path.join(spark.conf.get("spark.checkpoint.dir"), "frames")
    kept = cut_lineage(spark.range(1))
    before = len(os.listdir(folder))
    for _ in range(5):
        cut_lineage(spark.range(2))
    release(kept)
    assert len(os.listdir(folder)) == before + 4
    known = {os.path.basename(path) for path in session._CUT_FOLDERS}
    assert set(os.listdir(folder)) <= known


def test_text_after_the_object_is_corrupt(spark):
    good = payload(source="a", id="1", title="} {")
    texts = [good, good + ' {"x": 1}', good + "}", good + ",{}", good + " \n", good + " x }", f"[{good}]", " ", None,
             good + '] [{"x": 1}', good + good, payload(source="a", id="1", other=[{"x": [{}]}])]
    flags = {r.kafka_offset: r.is_corrupt for r in N.payload_parse_flags(bronze_log(spark, texts)).collect()}
    assert [flags[i] for i in range(len(texts))] == [False, True, True, True, False, True, True, False, False,
                                                      True, True, False]


def test_lake_tables_are_stored_compact(spark, lake):
    lake.overwrite("vacancy_overview_daily", daily(spark, "2026-01-05", 3))
    files = lake.read("vacancy_overview_daily").inputFiles()
    assert files and all(f.endswith(".zstd.parquet") for f in files)
