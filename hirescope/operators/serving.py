"""Serving queries over the gold marts: the dashboard panels and the agent tools.

Each query is a lazy DataFrame; the caller triggers the action. Filters are
plain column predicates so they reach the Parquet scan (and prune the
``vacancy_date`` folders of the date-partitioned marts). Top-k queries are
``orderBy().limit()``, which Spark runs as a per-partition top-k followed by
one small merge (``TakeOrderedAndProject``) instead of a global sort.

Every sort ends with the grain key, so cuts at ``limit`` are deterministic.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.columns import (
    UNKNOWN_LABEL,
    agent_limit,
    clamp,
    like_contains,
    nullable_ratio,
    remote_flag,
    salary_bucket_rank,
)
from hirescope.operators.marts import SALARY_GROUP_COLUMNS, median
from hirescope.operators.normalize import ItemKind

DEFAULT_DAYS = 30
MAX_DAYS = 365
DASHBOARD_LIMIT = 10
DASHBOARD_MAX_LIMIT = 30
AGENT_LIMIT = 10
AGENT_MAX_LIMIT = 20
SALARY_AGENT_LIMIT = 20
RECENT_ON_DASHBOARD = 20


def today_utc() -> date:
    return datetime.now(timezone.utc).date()


def window_start(as_of: date | None, days: int | None) -> Column:
    """First date of the trailing window: as_of minus days (days clamped to 1..365)."""
    n = clamp(days, 1, MAX_DAYS, DEFAULT_DAYS)
    return F.date_sub(F.lit(as_of or today_utc()), n)


def in_window(as_of: date | None, days: int | None, col: str = "vacancy_date") -> Column:
    """Trailing-days filter with no upper bound, so future dates stay in."""
    return F.col(col) >= window_start(as_of, days)


def with_source(df: DataFrame, source: str | None) -> DataFrame:
    """Exact match on the stored source; skipped when source is None or empty."""
    return df if not source else df.filter(F.col("source") == F.lit(source))


def with_optional_eq(df: DataFrame, col: str, value: str | None) -> DataFrame:
    return df if not value else df.filter(F.col(col) == F.lit(value))


def with_remote(df: DataFrame, remote_only: bool | None) -> DataFrame:
    """None skips; True keeps remote vacancies; False keeps explicitly non-remote ones."""
    if remote_only is None:
        return df
    return df.filter(F.col("remote") == F.lit(bool(remote_only)))


# ------------------------------------------------------------ dashboard


def source_list(daily: DataFrame) -> DataFrame:
    """Distinct non-empty sources of the daily mart, in binary ascending order."""
    return (
        daily.select("source")
        .filter(F.col("source").isNotNull() & (F.col("source") != ""))
        .distinct()
        .orderBy("source")
    )


def headline_metrics(
    enriched: DataFrame,
    as_of: date | None = None,
    days: int | None = DEFAULT_DAYS,
    source: str | None = None,
) -> DataFrame:
    """Exactly one row of headline figures over recent vacancies that have a company.

    On empty input the counts are 0 while remote_count and remote_share are
    NULL (a sum over no rows).
    """
    rows = with_source(enriched.filter(in_window(as_of, days)), source)
    agg = rows.agg(
        # The enriched table holds one row per vacancy, so a plain count is distinct.
        F.count(F.lit(1)).alias("vacancies_count"),
        F.count_distinct("company_key").alias("companies_count"),
        F.sum(remote_flag()).cast("bigint").alias("remote_count"),
        F.count("salary_midpoint").alias("salary_count"),
        F.avg("salary_midpoint").alias("salary_avg"),
        median("salary_midpoint").alias("salary_median"),
        F.min("vacancy_date").alias("first_seen_date"),
        F.max("vacancy_date").alias("last_seen_date"),
    )
    return agg.select(
        "vacancies_count",
        "companies_count",
        "remote_count",
        nullable_ratio("remote_count", "vacancies_count").alias("remote_share"),
        "salary_count",
        "salary_avg",
        "salary_median",
        "first_seen_date",
        "last_seen_date",
    )


DAILY_TREND_COLUMNS = (
    "vacancy_date",
    "source",
    "vacancies_count",
    "companies_count",
    "remote_count",
    "remote_share",
    "salary_count",
    "salary_avg",
    "salary_median",
)


def daily_trend(
    daily: DataFrame,
    as_of: date | None = None,
    days: int | None = DEFAULT_DAYS,
    source: str | None = None,
) -> DataFrame:
    rows = with_source(daily.filter(in_window(as_of, days)), source)
    return rows.select(*DAILY_TREND_COLUMNS).orderBy("vacancy_date", "source")


def trend_series(trend: DataFrame) -> DataFrame:
    """Chart series: counts, remote percent (missing share as 0) and medians."""
    return trend.select(
        "vacancy_date",
        "source",
        "vacancies_count",
        (F.coalesce(F.col("remote_share"), F.lit(0.0)) * 100.0).alias("remote_percent"),
        "salary_median",
    ).orderBy("vacancy_date", "source")


def top_items_across_sources(
    demand: DataFrame, kind: ItemKind, source: str | None = None, limit: int | None = None
) -> DataFrame:
    """Item mart rolled up over sources by display name (unweighted sums and means)."""
    n = clamp(limit, 1, DASHBOARD_MAX_LIMIT, DASHBOARD_LIMIT)
    rows = with_source(demand.filter(F.col(kind.name_col).isNotNull()), source)
    agg = rows.groupBy(F.col(kind.name_col).alias("name")).agg(
        F.sum("vacancies_count").cast("bigint").alias("vacancies_count"),
        F.sum("companies_count").cast("bigint").alias("companies_count"),
        F.sum("remote_count").alias("_remote"),
        F.sum("salary_count").cast("bigint").alias("salary_count"),
        F.avg("salary_avg").alias("salary_avg"),
        F.max("last_seen_date").alias("last_seen_date"),
    )
    return (
        agg.select(
            "name",
            "vacancies_count",
            "companies_count",
            nullable_ratio("_remote", "vacancies_count").alias("remote_share"),
            "salary_count",
            "salary_avg",
            "last_seen_date",
        )
        .orderBy(F.col("vacancies_count").desc(), F.col("name").asc())
        .limit(n)
    )


def top_companies_across_sources(
    company_demand: DataFrame, source: str | None = None, limit: int | None = None
) -> DataFrame:
    """Companies rolled up by name over sources; the NULL company is hidden."""
    n = clamp(limit, 1, DASHBOARD_MAX_LIMIT, DASHBOARD_LIMIT)
    rows = with_source(company_demand.filter(F.col("company_name").isNotNull()), source)
    agg = rows.groupBy("company_name").agg(
        F.min("company_url").alias("company_url"),
        F.sum("vacancies_count").cast("bigint").alias("vacancies_count"),
        F.sum("remote_count").cast("bigint").alias("remote_count"),
        F.sum("salary_count").cast("bigint").alias("salary_count"),
        F.avg("salary_avg").alias("salary_avg"),
        F.max("last_seen_date").alias("last_seen_date"),
    )
    return (
        agg.select(
            "company_name",
            "company_url",
            "vacancies_count",
            "remote_count",
            nullable_ratio("remote_count", "vacancies_count").alias("remote_share"),
            "salary_count",
            "salary_avg",
            "last_seen_date",
        )
        .orderBy(F.col("vacancies_count").desc(), F.col("company_name").asc())
        .limit(n)
    )


def salary_histogram(salary_distribution: DataFrame, source: str | None = None) -> DataFrame:
    """Salary mart by bucket, currency and period (NULL read as 'unknown'), all time."""
    rows = with_source(salary_distribution.filter(F.col("salary_bucket").isNotNull()), source)
    agg = rows.groupBy(
        "salary_bucket",
        F.coalesce(F.col("salary_currency"), F.lit(UNKNOWN_LABEL)).alias("salary_currency"),
        F.coalesce(F.col("salary_period"), F.lit(UNKNOWN_LABEL)).alias("salary_period"),
    ).agg(
        F.sum("vacancies_count").cast("bigint").alias("vacancies_count"),
        F.min("salary_min").alias("salary_min"),
        F.max("salary_max").alias("salary_max"),
        F.avg("salary_avg").alias("salary_avg"),
        F.avg("salary_median").alias("salary_median"),
    )
    return agg.orderBy(
        salary_bucket_rank("salary_bucket"),
        F.col("vacancies_count").desc(),
        "salary_currency",
        "salary_period",
    )


def recent_vacancies(
    enriched: DataFrame,
    as_of: date | None = None,
    days: int | None = DEFAULT_DAYS,
    source: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Newest vacancies with a company in the window, as display rows."""
    n = clamp(limit, 1, DASHBOARD_MAX_LIMIT, DASHBOARD_LIMIT)
    rows = with_source(enriched.filter(in_window(as_of, days)), source)
    return (
        rows.orderBy(
            F.col("vacancy_date").desc(),
            F.col("published_at").desc_nulls_last(),
            F.col("vacancy_uid").asc(),
        )
        .limit(n)
        .select(
            "vacancy_date",
            "source",
            "title",
            "company_name",
            "remote",
            "salary_from",
            "salary_to",
            "salary_currency",
            "salary_period",
            F.coalesce(F.array_join("skills", ", "), F.lit("")).alias("skills"),
            F.coalesce(F.array_join("specializations", ", "), F.lit("")).alias("specializations"),
            F.coalesce(F.col("human_city_names"), F.col("short_geo"), F.lit("")).alias("location"),
            "url",
        )
    )


# ---------------------------------------------------------------- agent

MARKET_OVERVIEW_COLUMNS = DAILY_TREND_COLUMNS + ("salary_min", "salary_max")


def market_overview(
    daily: DataFrame,
    as_of: date | None = None,
    days: int | None = DEFAULT_DAYS,
    source: str | None = None,
) -> DataFrame:
    rows = with_source(daily.filter(in_window(as_of, days)), source)
    return rows.select(*MARKET_OVERVIEW_COLUMNS).orderBy(
        F.col("vacancy_date").desc(), F.col("vacancies_count").desc(), F.col("source").asc()
    )


def top_items(
    demand: DataFrame, kind: ItemKind, limit: int | None = None, source: str | None = None
) -> DataFrame:
    """Item mart rows per source, most demanded first; no re-aggregation."""
    n = agent_limit(limit, AGENT_LIMIT, AGENT_MAX_LIMIT)
    return (
        with_source(demand, source)
        .select(
            "source",
            kind.name_col,
            "vacancies_count",
            "demand_share",
            "companies_count",
            "remote_count",
            "remote_share",
            "salary_count",
            "salary_avg",
            "salary_median",
            "first_seen_date",
            "last_seen_date",
        )
        .orderBy(
            F.col("vacancies_count").desc(),
            F.col("demand_share").desc(),
            F.col("source").asc(),
            F.col(kind.name_col).asc(),
        )
        .limit(n)
    )


def top_companies(
    company_demand: DataFrame, limit: int | None = None, source: str | None = None
) -> DataFrame:
    """Company mart rows per source with breadth counts; the NULL company can rank."""
    n = agent_limit(limit, AGENT_LIMIT, AGENT_MAX_LIMIT)
    return (
        with_source(company_demand, source)
        .orderBy(
            F.col("vacancies_count").desc(),
            F.col("source").asc_nulls_last(),
            F.col("company_name").asc_nulls_last(),
            F.col("company_key").asc_nulls_last(),
        )
        .limit(n)
        .select(
            "source",
            "company_name",
            "company_url",
            "company_site",
            "vacancies_count",
            "remote_count",
            "remote_share",
            "salary_count",
            "salary_avg",
            "salary_median",
            "first_seen_date",
            "last_seen_date",
            "skills_count",
            "specializations_count",
            "locations_count",
        )
    )


SEARCH_COLUMNS = (
    "vacancy_uid",
    "source",
    "title",
    "company_name",
    "url",
    "vacancy_date",
    "published_at",
    "employment_type_text",
    "remote",
    "qualification",
    "salary_from",
    "salary_to",
    "salary_midpoint",
    "salary_currency",
    "salary_period",
    "skills",
    "specializations",
    "human_city_names",
    "short_geo",
)


def search_vacancies(
    enriched: DataFrame,
    query: str = "",
    limit: int | None = None,
    remote_only: bool | None = None,
    source: str | None = None,
) -> DataFrame:
    """Vacancies whose search text contains the query as a LIKE pattern, newest first.

    ``%`` and ``_`` in the query are wildcards; a backslash is literal; the
    empty query matches every row. There is no relevance ranking.
    """
    n = agent_limit(limit, AGENT_LIMIT, AGENT_MAX_LIMIT)
    rows = with_remote(with_source(enriched, source), remote_only).filter(
        like_contains("search_text", query or "")
    )
    return (
        rows.orderBy(
            F.col("vacancy_date").desc(),
            F.col("published_at").desc_nulls_last(),
            F.col("vacancy_uid").asc(),
        )
        .limit(n)
        .select(*SEARCH_COLUMNS)
    )


def salary_distribution_filtered(
    salary_distribution: DataFrame,
    limit: int | None = None,
    source: str | None = None,
    currency: str | None = None,
    period: str | None = None,
    remote_only: bool | None = None,
) -> DataFrame:
    """Salary mart rows under optional filters, largest groups first."""
    n = agent_limit(limit, SALARY_AGENT_LIMIT, AGENT_MAX_LIMIT)
    rows = with_optional_eq(salary_distribution, "source", source)
    rows = with_optional_eq(rows, "salary_currency", currency)
    rows = with_optional_eq(rows, "salary_period", period)
    rows = with_remote(rows, remote_only)
    return (
        rows.orderBy(
            F.col("vacancies_count").desc(),
            *[F.col(c).asc_nulls_last() for c in SALARY_GROUP_COLUMNS],
        )
        .limit(n)
        .select(
            *SALARY_GROUP_COLUMNS,
            "vacancies_count",
            "salary_min",
            "salary_max",
            "salary_avg",
            "salary_median",
        )
    )
