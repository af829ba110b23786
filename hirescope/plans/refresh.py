"""Full refresh: land new messages, rebuild silver, rebuild gold, in that order.

Each step is a plain call in one Spark application; an exception stops the
run before the next step starts, so silver and gold are never rebuilt from a
half-landed log.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame

from hirescope.plans.gold import refresh_gold
from hirescope.plans.silver import refresh_silver, table_counts
from hirescope.sources.lakehouse import Lakehouse
from hirescope.streaming.landing import land_messages


def full_refresh(
    lake: Lakehouse, messages: DataFrame, stamp: datetime | None = None
) -> DataFrame:
    """Land ``messages`` (a stream), then rebuild silver and gold over the whole bronze log.

    Returns (table_name, row_count) for bronze after landing and for every
    silver and gold table after the run.
    """
    stamp = stamp or datetime.now(timezone.utc)
    land_messages(messages, lake)
    bronze_rows = lake.read_bronze().count()
    silver = refresh_silver(lake, stamp=stamp)
    gold = refresh_gold(lake, stamp=stamp)
    bronze = table_counts(lake.spark, [("bronze", bronze_rows)])
    return bronze.unionByName(silver).unionByName(gold)
