"""Silver to gold: the denormalised vacancy table and six aggregate marts.

Scale notes:

* Every aggregate is a plain ``groupBy().agg()`` so Spark combines map-side
  before the shuffle; a hot skill, the NULL company or a staffing agency that
  owns a tenth of all vacancies ship one partial buffer per map task.
* Medians use ``percentile_approx`` (a mergeable quantile sketch of bounded
  size), never an exact sort of a whole group.
* Vacancy counts are ``count(*)`` where the grain already guarantees one row
  per vacancy, so only one distinct count (companies) remains per mart.
* Names are attached to item aggregates after aggregation, so the dimension
  join sees one row per (source, item) instead of one per bridge row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.columns import (
    has_salary,
    or_empty_array,
    remote_flag,
    safe_ratio,
    salary_bucket,
    salary_midpoint,
    search_text,
    vacancy_date,
)
from hirescope.operators.normalize import ITEM_KINDS, ItemKind, processing_stamp

# Relative accuracy of the median sketch: the returned value is an observed
# midpoint whose rank is within n / MEDIAN_ACCURACY of the true median rank.
MEDIAN_ACCURACY = 10000


def median(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.percentile_approx(col, 0.5, MEDIAN_ACCURACY)


def with_gold_fields(vacancies: DataFrame) -> DataFrame:
    """Adds reporting date, salary presence, midpoint and bucket to silver vacancies."""
    return vacancies.withColumns(
        {
            "vacancy_date": vacancy_date(),
            "has_salary": has_salary(),
            "salary_midpoint": salary_midpoint(),
        }
    ).withColumn(
        "salary_bucket",
        F.when(F.col("has_salary"), salary_bucket("salary_midpoint")),
    )


def vacancy_salary_fields(vacancies: DataFrame) -> DataFrame:
    return with_gold_fields(vacancies).select(
        "vacancy_uid", "source", "vacancy_date", "has_salary", "salary_midpoint", "salary_bucket"
    )


# ------------------------------------------------------------ enriched


def item_names(bridge: DataFrame, dimension: DataFrame, kind: ItemKind) -> DataFrame:
    """(vacancy_uid, kind, position, display name) for one item kind."""
    return bridge.join(dimension.select(kind.key_col, "name"), kind.key_col, "inner").select(
        "vacancy_uid",
        F.lit(kind.array_col).alias("kind"),
        F.col(kind.position_col).alias("position"),
        "name",
    )


def item_arrays(bridges: dict[str, DataFrame], dimensions: dict[str, DataFrame]) -> DataFrame:
    """Per vacancy, the display names of each item kind in original position order.

    The three bridges are unioned and grouped once by vacancy, instead of three
    separate aggregations and joins.
    """
    named = None
    for kind in ITEM_KINDS:
        part = item_names(bridges[kind.bridge_table], dimensions[kind.dimension_table], kind)
        named = part if named is None else named.unionByName(part)
    aggs = []
    for kind in ITEM_KINDS:
        ordered = F.array_sort(
            F.collect_list(
                F.when(F.col("kind") == kind.array_col, F.struct("position", "name"))
            )
        )
        aggs.append(F.transform(ordered, lambda s: s["name"]).alias(kind.array_col))
    return named.groupBy("vacancy_uid").agg(*aggs)


ENRICHED_COLUMNS = (
    "vacancy_uid",
    "source",
    "vacancy_id",
    "url",
    "title",
    "company_key",
    "company_name",
    "company_url",
    "company_site",
    "vacancy_date",
    "published_at",
    "valid_through",
    "employment",
    "employment_type_text",
    "remote",
    "job_location_type",
    "qualification",
    "salary_qualification",
    "salary_from",
    "salary_to",
    "salary_midpoint",
    "salary_currency",
    "salary_period",
    "skills",
    "specializations",
    "locations",
    "human_city_names",
    "short_geo",
    "description_text",
    "search_text",
)


def build_vacancies_enriched(
    vacancies: DataFrame,
    companies: DataFrame,
    bridges: dict[str, DataFrame],
    dimensions: dict[str, DataFrame],
    stamp: datetime | None = None,
) -> DataFrame:
    """Current vacancies that have a company, with company attributes and item arrays.

    Company-less vacancies are dropped here (and only here). Missing item
    lists become empty arrays, never NULL.
    """
    company_attrs = companies.select(
        "company_key",
        F.col("name").alias("company_name"),
        F.col("url").alias("company_url"),
        F.col("site").alias("company_site"),
    )
    arrays = item_arrays(bridges, dimensions)
    wide = with_gold_fields(vacancies.filter(F.col("company_key").isNotNull()))
    # Keys meet first, so that the rows with the long texts are shuffled once, by vacancy.
    beside = (
        wide.select("vacancy_uid", "company_key")
        .join(company_attrs, "company_key", "left")
        .drop("company_key")
        .join(arrays, "vacancy_uid", "left")
    )
    joined = (
        wide.join(beside, "vacancy_uid")
        .withColumns({k.array_col: or_empty_array(k.array_col) for k in ITEM_KINDS})
        .withColumn("search_text", search_text())
    )
    return joined.select(*ENRICHED_COLUMNS, processing_stamp(stamp).alias("gold_processed_at"))


# --------------------------------------------------------------- daily


def salary_stats(prefix_minmax: bool = True) -> list[Column]:
    m = F.col("salary_midpoint")
    stats = [
        F.count(m).alias("salary_count"),
        F.avg(m).alias("salary_avg"),
        median(m).alias("salary_median"),
    ]
    if prefix_minmax:
        stats += [F.min(m).alias("salary_min"), F.max(m).alias("salary_max")]
    return stats


def build_vacancy_overview_daily(vacancies: DataFrame, stamp: datetime | None = None) -> DataFrame:
    """Per (vacancy_date, source): counts, remote share and midpoint statistics."""
    g = with_gold_fields(vacancies)
    agg = g.groupBy("vacancy_date", "source").agg(
        F.count(F.lit(1)).alias("vacancies_count"),
        F.count_distinct("company_key").alias("companies_count"),
        F.sum(remote_flag()).cast("bigint").alias("remote_count"),
        *salary_stats(),
    )
    return agg.select(
        "vacancy_date",
        "source",
        "vacancies_count",
        "companies_count",
        "remote_count",
        safe_ratio("remote_count", "vacancies_count").alias("remote_share"),
        "salary_count",
        "salary_avg",
        "salary_median",
        "salary_min",
        "salary_max",
        processing_stamp(stamp).alias("gold_processed_at"),
    )


# -------------------------------------------------------------- demand


def source_totals(gold_vacancies: DataFrame) -> DataFrame:
    """Vacancies per source, items or not: the denominator of demand shares."""
    return gold_vacancies.groupBy("source").agg(
        F.count(F.lit(1)).alias("source_vacancies_count")
    )


def item_facts(vacancies: DataFrame, bridges: dict[str, DataFrame]) -> DataFrame:
    """One row per (vacancy, item) over all three kinds, with the vacancy fields marts need.

    The three bridges are unioned with a kind tag and joined to the vacancies
    once, so the demand marts and company breadth share one large join
    instead of running four.
    """
    tagged = None
    for kind in ITEM_KINDS:
        if kind.bridge_table not in bridges:
            continue
        part = bridges[kind.bridge_table].select(
            "vacancy_uid",
            F.lit(kind.array_col).alias("kind"),
            F.col(kind.key_col).alias("item_key"),
        )
        tagged = part if tagged is None else tagged.unionByName(part)
    g = with_gold_fields(vacancies).select(
        "vacancy_uid",
        "source",
        "company_key",
        "remote",
        "salary_midpoint",
        "salary_currency",
        "salary_period",
        "vacancy_date",
    )
    return tagged.join(g, "vacancy_uid", "inner")


def build_item_demand(
    vacancies: DataFrame,
    bridge: DataFrame,
    dimension: DataFrame,
    kind: ItemKind,
    stamp: datetime | None = None,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Per (source, item): vacancies, share of the source, companies, remote and salary figures.

    ``facts`` (from ``item_facts``) may be passed to reuse one shared join;
    otherwise this kind's bridge is joined to the vacancies here.
    """
    if facts is None:
        facts = item_facts(vacancies, {kind.bridge_table: bridge})
    mine = facts.filter(F.col("kind") == kind.array_col).withColumnRenamed("item_key", kind.key_col)
    agg = mine.groupBy("source", kind.key_col).agg(
        F.count(F.lit(1)).alias("vacancies_count"),
        F.count_distinct("company_key").alias("companies_count"),
        F.sum(remote_flag()).cast("bigint").alias("remote_count"),
        *salary_stats(prefix_minmax=False),
        F.min("vacancy_date").alias("first_seen_date"),
        F.max("vacancy_date").alias("last_seen_date"),
    )
    names = dimension.select(
        kind.key_col, F.col("name").alias(kind.name_col), "normalized_name"
    )
    totals = source_totals(with_gold_fields(vacancies))
    result = agg.join(names, kind.key_col, "left").join(totals, "source", "left")
    return result.select(
        "source",
        kind.key_col,
        kind.name_col,
        "normalized_name",
        "vacancies_count",
        "source_vacancies_count",
        safe_ratio("vacancies_count", "source_vacancies_count").alias("demand_share"),
        "companies_count",
        "remote_count",
        safe_ratio("remote_count", "vacancies_count").alias("remote_share"),
        "salary_count",
        "salary_avg",
        "salary_median",
        "first_seen_date",
        "last_seen_date",
        processing_stamp(stamp).alias("gold_processed_at"),
    )


def build_item_salary(
    vacancies: DataFrame,
    bridge: DataFrame,
    dimension: DataFrame,
    kind: ItemKind,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Per (source, item, currency, period): salaried vacancies and midpoint statistics.

    Currencies and periods stay apart (no conversion), so pay for one skill
    can be compared within a currency instead of averaged across them.
    """
    if facts is None:
        facts = item_facts(vacancies, {kind.bridge_table: bridge})
    salaried = facts.filter(
        (F.col("kind") == kind.array_col) & F.col("salary_midpoint").isNotNull()
    ).withColumnRenamed("item_key", kind.key_col)
    m = F.col("salary_midpoint")
    agg = salaried.groupBy("source", kind.key_col, "salary_currency", "salary_period").agg(
        F.count(F.lit(1)).alias("vacancies_count"),
        F.min(m).alias("salary_min"),
        F.max(m).alias("salary_max"),
        F.avg(m).alias("salary_avg"),
        median(m).alias("salary_median"),
    )
    names = dimension.select(kind.key_col, F.col("name").alias(kind.name_col))
    return agg.join(names, kind.key_col, "left").select(
        "source",
        kind.name_col,
        "salary_currency",
        "salary_period",
        "vacancies_count",
        "salary_min",
        "salary_max",
        "salary_avg",
        "salary_median",
    )


# ------------------------------------------------------------- company


def company_breadth(facts: DataFrame) -> DataFrame:
    """Distinct skills, specializations and locations per (source, company_key).

    Items are de-duplicated per company and kind, then counted: two partially
    aggregating passes and no Expand of the rows. Company-less vacancies are
    excluded, so the NULL company gets no counts.
    """
    distinct_items = (
        facts.filter(F.col("company_key").isNotNull())
        .select("source", "company_key", "kind", "item_key")
        .distinct()
    )
    return distinct_items.groupBy("source", "company_key").agg(
        *[
            F.count_if(F.col("kind") == kind.array_col).alias(f"{kind.array_col}_count")
            for kind in ITEM_KINDS
        ]
    )


def build_company_demand(
    vacancies: DataFrame,
    companies: DataFrame,
    bridges: dict[str, DataFrame],
    stamp: datetime | None = None,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Per (source, company_key), the NULL company included as its own group."""
    if facts is None:
        facts = item_facts(vacancies, bridges)
    g = with_gold_fields(vacancies)
    agg = g.groupBy("source", "company_key").agg(
        F.count(F.lit(1)).alias("vacancies_count"),
        F.sum(remote_flag()).cast("bigint").alias("remote_count"),
        *salary_stats(prefix_minmax=False),
        F.min("vacancy_date").alias("first_seen_date"),
        F.max("vacancy_date").alias("last_seen_date"),
    )
    company_attrs = companies.select(
        "company_key",
        F.col("name").alias("company_name"),
        F.col("url").alias("company_url"),
        F.col("site").alias("company_site"),
    )
    # NULL keys never match in these joins, which leaves the NULL company with
    # no attributes and zero breadth.
    result = agg.join(company_breadth(facts), ["source", "company_key"], "left").join(
        company_attrs, "company_key", "left"
    )
    counts = [F.coalesce(F.col(f"{k.array_col}_count"), F.lit(0)).cast("bigint") for k in ITEM_KINDS]
    return result.select(
        "source",
        "company_key",
        "company_name",
        "company_url",
        "company_site",
        "vacancies_count",
        "remote_count",
        safe_ratio("remote_count", "vacancies_count").alias("remote_share"),
        "salary_count",
        "salary_avg",
        "salary_median",
        "first_seen_date",
        "last_seen_date",
        counts[0].alias("skills_count"),
        counts[1].alias("specializations_count"),
        counts[2].alias("locations_count"),
        processing_stamp(stamp).alias("gold_processed_at"),
    )


# -------------------------------------------------------------- salary

SALARY_GROUP_COLUMNS = (
    "source",
    "salary_currency",
    "salary_period",
    "qualification",
    "employment",
    "remote",
    "salary_bucket",
)


def build_salary_distribution(vacancies: DataFrame, stamp: datetime | None = None) -> DataFrame:
    """Salaried vacancies by source, currency, period, qualification, employment, remote, bucket.

    NULL values form their own groups; currencies and periods are not
    converted, so ``RUR`` and ``rur`` stay apart.
    """
    g = with_gold_fields(vacancies).filter(F.col("has_salary"))
    m = F.col("salary_midpoint")
    agg = g.groupBy(*SALARY_GROUP_COLUMNS).agg(
        F.count(F.lit(1)).alias("vacancies_count"),
        F.min(m).alias("salary_min"),
        F.max(m).alias("salary_max"),
        F.avg(m).alias("salary_avg"),
        median(m).alias("salary_median"),
    )
    return agg.withColumn("gold_processed_at", processing_stamp(stamp))
