"""Invariants of the silver and gold builds on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from hirescope.operators import normalize as N
from hirescope.plans.gold import build_gold_frames
from hirescope.plans.silver import build_silver_frames
from hirescope.sources import tables

GRAINS = {
    "vacancies": ["vacancy_uid"],
    "companies": ["company_key"],
    "skills": ["skill_key"],
    "vacancy_skills": ["vacancy_uid", "skill_key"],
    "specializations": ["specialization_key"],
    "vacancy_specializations": ["vacancy_uid", "specialization_key"],
    "locations": ["location_key"],
    "vacancy_locations": ["vacancy_uid", "location_key"],
}
GOLD_GRAINS = {
    "vacancies_enriched": ["vacancy_uid"],
    "vacancy_overview_daily": ["vacancy_date", "source"],
    "skill_demand": ["source", "skill_key"],
    "company_demand": ["source", "company_key"],
    "salary_distribution": [
        "source", "salary_currency", "salary_period", "qualification", "employment",
        "remote", "salary_bucket",
    ],
}


@pytest.fixture(scope="module")
def log(spark, data_dir):
    return tables.read_vacancy_log(spark, os.path.join(data_dir, "sf0.01"))


@pytest.fixture(scope="module")
def silver(log):
    return build_silver_frames(log)


def test_valid_plus_rejected_is_input(log, silver):
    valid = N.key_messages(N.parse_payloads(log)).filter(N.is_valid()).count()
    assert valid + silver["rejected_vacancies"].count() == log.count()


@pytest.mark.parametrize("table", sorted(GRAINS))
def test_silver_grains_are_unique(silver, table):
    df = silver[table]
    assert df.count() == df.select(*GRAINS[table]).distinct().count()


@pytest.mark.parametrize("table", sorted(GOLD_GRAINS))
def test_gold_grains_are_unique(silver, table):
    df = build_gold_frames(silver)[table]
    keys = GOLD_GRAINS[table]
    assert df.count() == df.groupBy(*keys).count().count()


def test_repeated_messages_change_only_rejects(log, silver):
    doubled = build_silver_frames(log.unionByName(log))
    cols = [c for c in silver["vacancies"].columns if c != "silver_processed_at"]
    assert doubled["vacancies"].select(*cols).exceptAll(silver["vacancies"].select(*cols)).count() == 0
    assert doubled["vacancies"].count() == silver["vacancies"].count()
    assert doubled["rejected_vacancies"].count() == 2 * silver["rejected_vacancies"].count()


def test_bucket_counts_sum_to_salaried_vacancies(silver):
    gold = build_gold_frames(silver)
    per_source = {
        r.source: r.n
        for r in gold["salary_distribution"].groupBy("source").agg(F.sum("vacancies_count").alias("n")).collect()
    }
    salaried = {
        r.source: r.n
        for r in silver["vacancies"]
        .filter(F.col("salary_from").isNotNull() | F.col("salary_to").isNotNull())
        .groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    assert per_source == salaried


def test_results_ignore_input_partitioning(log, silver):
    reshuffled = build_gold_frames(build_silver_frames(log.repartition(13, "kafka_offset")))
    original = build_gold_frames(silver)
    cols = [c for c in original["skill_demand"].columns if c != "gold_processed_at"]
    a = original["skill_demand"].select(*cols)
    b = reshuffled["skill_demand"].select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
