"""A hand-worked ten-message log through silver, gold and the headline query."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from hirescope.operators import serving as Q
from hirescope.plans.gold import build_gold_frames
from hirescope.plans.silver import build_silver_frames
from tests.bronze_rows import bronze_log, payload


@pytest.fixture(scope="module")
def layers(spark):
    acme = {"id": 10, "name": "Acme"}
    payloads = [
        payload(source="Board_A", id="1", company=acme, date_posted="2026-05-16", remote=False,
                skills=["Go"], salary={"salary_from": 90000}),
        payload(source=" board_a ", id="1", company=acme, date_posted="2026-05-16", remote=True,
                skills=["Python", " ", "python", "Kafka"],
                salary={"salary_from": 200000, "salary_to": 300000}),
        payload(source="board_a", id="2", company={"id": 10, "name": "Acme Ltd"},
                date_posted="2026-05-16", remote=False, skills=["PYTHON", "SQL"],
                salary={"salary_to": 100000}),
        payload(source="board_a", id="3", published_at="2026-05-17T01:00:00+03:00",
                skills=["SQL"]),
        payload(source="board_b", id="1", company={"name": "Beta"}, date_posted="soon",
                remote=True, skills=[], salary={"salary_from": 49999}),
        "{bad",
        '{"id":"9"}',
        '{"source":"board_a","id":"  "}',
        '{"source":"board_a","id":"2","remote":"true"}',
        "",
    ]
    silver = build_silver_frames(bronze_log(spark, payloads))
    gold = build_gold_frames(silver)
    return silver, gold


def test_current_versions(layers):
    silver, _ = layers
    rows = silver["vacancies"].orderBy("bronze_kafka_offset").collect()
    assert [r.bronze_kafka_offset for r in rows] == [1, 2, 3, 4]
    assert {r.source for r in rows} == {"board_a", "board_b"}


def test_rejects_and_reasons(layers):
    silver, _ = layers
    rows = silver["rejected_vacancies"].orderBy("bronze_kafka_offset").collect()
    assert [(r.bronze_kafka_offset, r.reject_reason) for r in rows] == [
        (5, "invalid_json"),
        (6, "missing_source"),
        (7, "missing_vacancy_id"),
        (8, "invalid_json"),
        (9, "missing_source"),
    ]
    assert rows[0].corrupt_record == "{bad"
    assert rows[1].corrupt_record is None


def test_companies_take_latest_current_vacancy(layers):
    silver, _ = layers
    names = sorted(r.name for r in silver["companies"].collect())
    assert names == ["Acme Ltd", "Beta"]


def test_skill_dimension_and_bridge(layers):
    silver, _ = layers
    assert sorted(r.name for r in silver["skills"].collect()) == ["Kafka", "PYTHON", "SQL"]
    bridge = silver["vacancy_skills"]
    assert bridge.count() == 5
    first = silver["vacancies"].filter(F.col("bronze_kafka_offset") == 1).first().vacancy_uid
    positions = sorted(
        r.skill_position for r in bridge.filter(F.col("vacancy_uid") == first).collect()
    )
    assert positions == [0, 3]


def test_enriched_drops_companyless_and_orders_arrays(layers):
    _, gold = layers
    rows = {r.vacancy_id + r.source: r for r in gold["vacancies_enriched"].collect()}
    assert len(rows) == 3
    assert rows["1board_a"].skills == ["PYTHON", "Kafka"]
    assert rows["1board_b"].skills == []
    assert "3board_a" not in rows


def test_daily_mart(layers):
    _, gold = layers
    rows = {(r.vacancy_date, r.source): r for r in gold["vacancy_overview_daily"].collect()}
    a = rows[(date(2026, 5, 16), "board_a")]
    assert (a.vacancies_count, a.companies_count, a.salary_count) == (3, 1, 2)
    assert a.remote_share == pytest.approx(1 / 3)
    assert a.salary_avg == pytest.approx(175000)
    assert a.salary_median == 100000
    b = rows[(date(2026, 5, 20), "board_b")]
    assert (b.vacancies_count, b.companies_count, b.remote_share) == (1, 1, 1.0)
    assert b.salary_median == 49999


def test_skill_demand(layers):
    _, gold = layers
    rows = {r.skill_name: r for r in gold["skill_demand"].collect()}
    assert rows["PYTHON"].vacancies_count == 2
    assert rows["SQL"].vacancies_count == 2
    assert rows["Kafka"].vacancies_count == 1
    assert rows["PYTHON"].demand_share == pytest.approx(2 / 3)
    assert rows["Kafka"].demand_share == pytest.approx(1 / 3)
    assert rows["PYTHON"].source_vacancies_count == 3


def test_company_demand_null_company_has_no_breadth(layers):
    _, gold = layers
    rows = {r.company_name: r for r in gold["company_demand"].collect()}
    assert rows["Acme Ltd"].vacancies_count == 2
    assert rows["Acme Ltd"].skills_count == 3
    assert rows[None].vacancies_count == 1
    assert (rows[None].skills_count, rows[None].locations_count) == (0, 0)
    assert rows["Beta"].skills_count == 0


def test_salary_buckets(layers):
    _, gold = layers
    buckets = sorted(r.salary_bucket for r in gold["salary_distribution"].collect())
    assert buckets == ["100k-150k", "250k-300k", "<50k"]


def test_headline_metrics_window(layers):
    _, gold = layers
    row = Q.headline_metrics(gold["vacancies_enriched"], date(2026, 5, 20), 4).first()
    assert (row.vacancies_count, row.companies_count) == (3, 2)
    assert row.remote_share == pytest.approx(2 / 3)
    daily_total = gold["vacancy_overview_daily"].agg(F.sum("vacancies_count")).first()[0]
    assert daily_total == 4


def test_headline_metrics_on_empty_window(layers):
    _, gold = layers
    row = Q.headline_metrics(gold["vacancies_enriched"], date(2030, 1, 1), 1).first()
    assert (row.vacancies_count, row.companies_count, row.salary_count) == (0, 0, 0)
    assert row.remote_count is None and row.remote_share is None
