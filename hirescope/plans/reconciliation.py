"""Do the stored marts still say what the stored silver tables say?

Both sides are read back by name, as dashboard and assistant read them. A mart that is
stale or has lost files shows its own, lower count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.operators.normalize import ITEM_KINDS
from hirescope.sources.lakehouse import TABLES


def stored(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(TABLES[table].qualified)


def reconcile_marts(spark: SparkSession) -> DataFrame:
    """Per gold mart and source: vacancies it counts, those silver has, and whether they match."""
    every, column = F.lit(True), F.col
    # Which silver vacancies each mart covers; item marts have a row per vacancy and item.
    covered: dict[str, Column] = {
        "vacancies_enriched": column("company_key").isNotNull(),
        "vacancy_overview_daily": every,
        "company_demand": every,
        "salary_distribution": column("salary_from").isNotNull() | column("salary_to").isNotNull(),
    }
    in_silver = stored(spark, "vacancies").groupBy("source").agg(
        *[F.count_if(condition).alias(mart) for mart, condition in covered.items()]
    )
    for kind in ITEM_KINDS:
        items = stored(spark, kind.bridge_table).groupBy("source").agg(F.count(F.lit(1)).alias(kind.demand_table))
        in_silver = in_silver.join(items, "source", "left")
    marts = [*covered, *[kind.demand_table for kind in ITEM_KINDS]]
    expected = in_silver.unpivot("source", marts, "table_name", "silver_count")

    def counted(mart: str) -> DataFrame:
        count = F.count(F.lit(1)) if mart == "vacancies_enriched" else F.sum("vacancies_count")
        return stored(spark, mart).groupBy("source").agg(count.alias("mart_count")).withColumn("table_name", F.lit(mart))

    found = reduce(DataFrame.unionByName, map(counted, marts))
    both = expected.join(found, ["table_name", "source"], "left").fillna(0, ["mart_count", "silver_count"])
    return both.select(
        "table_name", "source", "mart_count", "silver_count",
        (F.col("mart_count") == F.col("silver_count")).alias("matches"),
    )
