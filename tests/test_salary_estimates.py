"""Salary estimates: held-out error and coverage on made-up salaries, and small cases."""

from __future__ import annotations

import os
import random
from statistics import median

import pytest

from hirescope.operators.salary_estimates import estimate_salaries, held_out_accuracy
from hirescope.plans import jobs

SCHEMA = "vacancy_uid string, source string, known_salary double, qualification string, specialization string"


def estimates(spark, rows):
    found = estimate_salaries(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.estimated_salary is None or 0 < r.range_low <= r.estimated_salary <= r.range_high
    return {r.vacancy_uid: r for r in found}


@pytest.mark.parametrize("by_level", [True, False])
def test_held_out_error_and_coverage(spark, by_level):
    pick = random.Random(7)
    rows = []
    for i in range(3000):
        level = pick.randrange(6)
        salary = 50_000.0 * (level + 1) if by_level else pick.lognormvariate(11, 0.6)
        rows.append((str(i), "s", salary if i % 3 else None, f"level {level}", pick.choice("abcdefgh")))
    known = [r[2] for r in rows if r[2]]
    guess = median(abs(x - median(known)) for x in known)
    report = held_out_accuracy(estimate_salaries(spark.createDataFrame(rows, SCHEMA))).first()
    assert report.known_count == len(known)
    assert report.median_error <= (0.25 if by_level else 1.1) * guess
    assert by_level or 0.7 <= report.share_in_range <= 0.9


def test_own_salary_never_enters_and_few_are_enough(spark):
    def rows(*known):
        return [(f"v{i}", "s", salary, "", "") for i, salary in enumerate(known)]

    assert all(r.estimated_salary is None for r in estimates(spark, rows(None, None)).values())
    alone = estimates(spark, rows(10.0, None))
    assert (alone["v0"].estimated_salary, alone["v1"].estimated_salary) == (None, 10.0)
    two = estimates(spark, rows(10.0, 30.0))
    assert (two["v0"].estimated_salary, two["v1"].estimated_salary) == (30.0, 10.0)
    many = [float(i) for i in range(1, 80)]
    assert estimates(spark, rows(*many))["v0"][3:] == estimates(spark, rows(9e9, *many[1:]))["v0"][3:]
    assert estimates(spark, []) == {}


def test_every_current_vacancy_has_one_row(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    found = jobs.salary_estimates(spark, folder)
    uids = sorted(r.vacancy_uid for r in found.collect())
    assert uids == sorted(r.vacancy_uid for r in jobs.silver_vacancies(spark, folder).select("vacancy_uid").collect())
