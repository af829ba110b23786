"""The audit of stored marts, on a lake that loses a file."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

from hirescope.plans.gold import refresh_gold
from hirescope.plans.reconciliation import reconcile_marts
from hirescope.plans.silver import refresh_silver
from hirescope.sources import tables
from hirescope.sources.lakehouse import GOLD_TABLE_NAMES, Lakehouse


def test_mart_with_a_deleted_file_shows_its_own_count(spark, data_dir):
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lake")
    refresh_silver(lake, tables.read_vacancy_log(spark, os.path.join(data_dir, "sf0.001")))
    refresh_gold(lake)
    complete = reconcile_marts(spark).collect()
    sources = {r.source for r in complete}
    assert len(complete) == len(sources) * len(GOLD_TABLE_NAMES) and all(r.matches for r in complete)

    stored = Path(lake.path("vacancy_overview_daily").removeprefix("file:"))
    next(stored.glob("vacancy_date=*/*.parquet")).unlink()
    lake.overwrite("skill_demand", lake.read("skill_demand").limit(1))
    found = {(r.table_name, r.source): r for r in reconcile_marts(spark).collect()}
    assert len(found) == len(complete)
    wrong = [r for r in found.values() if not r.matches]
    assert {r.table_name for r in wrong} == {"skill_demand", "vacancy_overview_daily"}
    assert all(r.mart_count < r.silver_count for r in wrong)
