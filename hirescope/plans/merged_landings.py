"""Which landing runs the silver tables already hold.

Every message that one run of the landing stream appends to bronze carries the same
``ingested_at``. The stamps of merged runs are kept beside the tables, a row a run, so
a later merge reads only what has landed since. A run whose stamp is missing there,
after a crash for instance, is merged again, which changes nothing. The vacancy table can
be merged by itself, so what all tables hold has a record of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.session import path_kind
from hirescope.sources.lakehouse import Lakehouse

#: Landing runs that the vacancy table holds, and those that all tables hold.
MERGED, REFRESHED = "merged_landings", "refreshed_landings"
SCHEMA = "landing bigint"  # ingested_at in microseconds


def ledger_path(lake: Lakehouse, ledger: str = MERGED) -> str:
    return f"{lake.root}/_ledgers/{ledger}"


def unmerged_landings(lake: Lakehouse, ledger: str = MERGED) -> list[int]:
    """Stamps of the landing runs in bronze that no merge has recorded; one number a run."""
    landed = lake.read_bronze().select(F.unix_micros("ingested_at").alias("landing")).distinct()
    path = ledger_path(lake, ledger)
    if path_kind(lake.spark, path):
        landed = landed.join(lake.spark.read.schema(SCHEMA).parquet(path), "landing", "left_anti")
    return [r.landing for r in landed.collect()]


def landed_messages(lake: Lakehouse, landings: list[int]) -> DataFrame:
    """The bronze rows of these landing runs; the scan skips the files of others."""
    return lake.read_bronze().where(F.col("ingested_at").isin([F.timestamp_micros(F.lit(x)) for x in landings]))


def record_merged(lake: Lakehouse, landings: list[int], ledger: str = MERGED) -> None:
    """Remember the runs as merged, once the tables are written."""
    if landings:
        rows = lake.spark.createDataFrame([(x,) for x in landings], SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(ledger_path(lake, ledger))
