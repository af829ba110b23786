"""The Spark jobs against independent DuckDB statements, on the sf0.01 tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timezone

import duckdb
import pytest

from hirescope.operators import sql_restatements as R
from hirescope.plans import jobs

REPORT_DATE = date(2026, 7, 5)
STAMPS = {"silver_processed_at", "gold_processed_at"}


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in ("vacancy_log", "topic_backlog"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    return con


def _value(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime):
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _value(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _value(x)) for k, x in v.asDict().items()))
    return v


def _compare(duck, sql, frame, ordered: bool):
    cols = [c for c in frame.columns if c not in STAMPS]
    expected = [tuple(_value(v) for v in row) for row in duck.execute(
        f"SELECT {', '.join(cols)} FROM ({sql}) AS restated"
    ).fetchall()]
    actual = [tuple(_value(v) for v in row) for row in frame.select(*cols).collect()]
    if not ordered:
        expected, actual = sorted(expected, key=repr), sorted(actual, key=repr)
    assert actual == expected


@pytest.mark.parametrize(
    "sql,query",
    [
        (R.REJECTED_REASONS_SQL, jobs.rejected_vacancies),
        (R.SILVER_VACANCY_KEYS_SQL, jobs.silver_vacancies),
        (R.SKILL_DIMENSION_SQL, jobs.silver_skills),
        (R.VACANCY_SKILLS_SQL, jobs.silver_vacancy_skills),
        (R.VACANCY_OVERVIEW_DAILY_SQL, jobs.vacancy_overview_daily),
        (R.SKILL_DEMAND_SQL, jobs.skill_demand),
        (R.SALARY_DISTRIBUTION_SQL, jobs.salary_distribution),
        (R.DECODED_ENVELOPE_SQL, jobs.decode_message_envelope),
        (R.SILVER_COMPANIES_SQL, jobs.silver_companies),
        (R.COMPANY_DEMAND_SQL, jobs.company_demand),
        (R.VACANCIES_ENRICHED_SQL, jobs.vacancies_enriched),
        (R.SALARY_BY_SKILL_SQL, jobs.salary_by_skill),
    ],
)
def test_tables_match_restatement(spark, duck, folder, sql, query):
    _compare(duck, sql, query(spark, folder), ordered=False)


@pytest.mark.parametrize(
    "sql,query",
    [
        (R.SOURCE_LIST_SQL, jobs.source_list),
        (R.TOP_SKILLS_SQL, jobs.top_skills),
        (R.TOP_SKILLS_ACROSS_SOURCES_SQL, jobs.top_skills_across_sources),
        (R.SALARY_HISTOGRAM_SQL, jobs.salary_histogram),
        (R.TOP_COMPANIES_ACROSS_SOURCES_SQL, jobs.top_companies_across_sources),
    ],
)
def test_ordered_queries_match_restatement(spark, duck, folder, sql, query):
    _compare(duck, sql, query(spark, folder), ordered=True)


@pytest.mark.parametrize(
    "sql,query",
    [
        (R.DAILY_TREND_SQL_TEMPLATE, jobs.daily_trend),
        (R.MARKET_OVERVIEW_SQL_TEMPLATE, jobs.market_overview),
        (R.HEADLINE_METRICS_SQL_TEMPLATE, jobs.headline_metrics),
        (R.RECENT_VACANCIES_SQL_TEMPLATE, jobs.recent_vacancies),
    ],
)
def test_windowed_queries_match_restatement(spark, duck, folder, sql, query):
    bound = R.at_report_date(sql, REPORT_DATE.isoformat())
    _compare(duck, bound, query(spark, folder, as_of=REPORT_DATE), ordered=True)
