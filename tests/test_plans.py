"""Physical plan checks: the shapes the jobs rely on to scale."""

from __future__ import annotations

import os

import pytest

from hirescope.plans import jobs
from hirescope.plans.silver import build_silver_frames
from hirescope.sources import tables

PAIRWISE_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON_STAGES = ("ArrowEvalPython", "BatchEvalPython")

LAKE_QUERIES = [
    "silver_vacancies",
    "silver_companies",
    "silver_vacancy_skills",
    "rejected_vacancies",
    "vacancies_enriched",
    "vacancy_overview_daily",
    "skill_demand",
    "company_demand",
    "salary_distribution",
    "top_skills_across_sources",
    "search_vacancies",
    "salary_by_skill",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", LAKE_QUERIES)
def test_lake_queries_have_no_pairwise_join_or_python_stage(spark, folder, name):
    plan = plan_text(getattr(jobs, name)(spark, folder))
    assert not any(op in plan for op in PAIRWISE_JOINS)
    assert not any(op in plan for op in PYTHON_STAGES)


@pytest.mark.parametrize("name", ["extract_vacancies_from_pages", "collect_listing_links"])
def test_extraction_has_no_pairwise_join(spark, folder, name):
    plan = plan_text(getattr(jobs, name)(spark, folder))
    assert not any(op in plan for op in PAIRWISE_JOINS)


def test_each_payload_is_parsed_once(spark, folder):
    silver = build_silver_frames(tables.read_vacancy_log(spark, folder))
    for table in ("vacancies", "rejected_vacancies"):
        assert plan_text(silver[table]).count("from_json(") == 1


def test_version_window_is_limited_before_the_shuffle(spark, folder):
    plan = plan_text(build_silver_frames(tables.read_vacancy_log(spark, folder))["vacancies"])
    partial = plan.find("WindowGroupLimit")
    assert "Partial" in plan and partial >= 0
    assert plan.count("WindowGroupLimit") >= 2


def test_page_extraction_runs_each_helper_once(spark, folder):
    plan = plan_text(jobs.extract_vacancies_from_pages(spark, folder))
    assert plan.count("BatchEvalPython") == 2
