"""Serving query parameters: windows, optional filters, limits, search patterns."""

from __future__ import annotations

from datetime import date

import pytest

from hirescope import schemas
from hirescope.operators import serving as Q
from hirescope.operators.normalize import SKILLS


def enriched(spark, rows):
    """Enriched rows from (uid, source, vacancy_date, remote, search_text) tuples."""
    fields = [f.name for f in schemas.GOLD_ENRICHED.fields]
    data = []
    for uid, source, day, remote, text in rows:
        row = dict.fromkeys(fields)
        row.update(
            vacancy_uid=uid, source=source, vacancy_date=day, remote=remote, search_text=text,
            company_key="c", company_name="Co", skills=[], specializations=[], locations=[],
        )
        data.append(tuple(row[f] for f in fields))
    return spark.createDataFrame(data, schemas.GOLD_ENRICHED)


@pytest.fixture(scope="module")
def vacancies(spark):
    return enriched(
        spark,
        [
            ("u1", "hirenest", date(2026, 7, 1), True, "python 100% remote"),
            ("u2", "hirenest", date(2026, 6, 4), False, "go_lang c:\\path"),
            ("u3", "codevac", date(2026, 6, 5), None, "go-lang"),
            ("u4", "codevac", date(2026, 8, 1), True, "future python"),
        ],
    )


def uids(df):
    return sorted(r.vacancy_uid for r in df.collect())


def test_window_has_no_upper_bound(vacancies):
    rows = Q.recent_vacancies(vacancies, date(2026, 7, 5), days=30).collect()
    assert [r.vacancy_date for r in rows] == [date(2026, 8, 1), date(2026, 7, 1), date(2026, 6, 5)]


def test_days_are_clamped(vacancies):
    one_day = Q.headline_metrics(vacancies, date(2026, 7, 2), days=0).first()
    assert one_day.vacancies_count == 2  # days 0 reads as 1: 1 July onward
    all_year = Q.headline_metrics(vacancies, date(2026, 7, 5), days=9999).first()
    assert all_year.vacancies_count == 4


def test_source_filter_is_exact_and_skippable(vacancies):
    assert uids(Q.search_vacancies(vacancies, "", source="")) == ["u1", "u2", "u3", "u4"]
    assert uids(Q.search_vacancies(vacancies, "", source="codevac")) == ["u3", "u4"]
    assert uids(Q.search_vacancies(vacancies, "", source="CodeVac")) == []


def test_remote_filter_treats_null_as_neither(vacancies):
    assert uids(Q.search_vacancies(vacancies, "", remote_only=True)) == ["u1", "u4"]
    assert uids(Q.search_vacancies(vacancies, "", remote_only=False)) == ["u2"]


@pytest.mark.parametrize(
    "query,expected",
    [
        ("PYTHON", ["u1", "u4"]),
        ("go_lang", ["u2", "u3"]),  # "_" matches any one character
        ("100%", ["u1"]),
        ("c:\\path", ["u2"]),  # a backslash is literal
        ("%", ["u1", "u2", "u3", "u4"]),
        ("", ["u1", "u2", "u3", "u4"]),
    ],
)
def test_search_patterns(vacancies, query, expected):
    assert uids(Q.search_vacancies(vacancies, query)) == expected


def demand(spark, rows):
    fields = [f.name for f in schemas.item_demand_schema(SKILLS.key_col, SKILLS.name_col).fields]
    data = []
    for source, name, count, share in rows:
        row = dict.fromkeys(fields)
        row.update(
            source=source, skill_key=name, skill_name=name, vacancies_count=count,
            demand_share=share, companies_count=1, remote_count=0, salary_count=0,
        )
        data.append(tuple(row[f] for f in fields))
    return spark.createDataFrame(data, schemas.item_demand_schema(SKILLS.key_col, SKILLS.name_col))


def test_agent_and_dashboard_limits(spark):
    rows = [("s", f"skill{i:02d}", 100 - i, 0.5) for i in range(40)]
    mart = demand(spark, rows)
    assert Q.top_items(mart, SKILLS, limit=0).count() == 10
    assert Q.top_items(mart, SKILLS, limit=999).count() == 20
    assert Q.top_items_across_sources(mart, SKILLS, limit=0).count() == 1
    assert Q.top_items_across_sources(mart, SKILLS, limit=999).count() == 30


def test_ties_at_the_cut_go_by_name(spark):
    mart = demand(spark, [("a", "zeta", 5, 0.5), ("a", "alpha", 5, 0.5), ("b", "alpha", 1, 0.1)])
    rows = Q.top_items_across_sources(mart, SKILLS, limit=1).collect()
    assert [(r.name, r.vacancies_count) for r in rows] == [("alpha", 6)]
    per_source = Q.top_items(mart, SKILLS, limit=2).collect()
    assert [(r.source, r.skill_name) for r in per_source] == [("a", "alpha"), ("a", "zeta")]
