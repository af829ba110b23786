"""Refresh of all silver and gold tables from new messages, without reading the old log.

Every refresh of silver keeps the current version of each vacancy with all its parsed
fields. The next one compares newly landed messages with these by key and version,
replaces what has a later version, and builds the tables from the outcome. That equals a
full rebuild over the whole log, as no table depends on superseded versions.

A run that breaks off hasn't recorded its landings, so the next run repeats it, and
merging messages again changes nothing.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.operators import normalize as N
from hirescope.plans.gold import refresh_gold
from hirescope.plans.merged_landings import REFRESHED, landed_messages, record_merged, unmerged_landings
from hirescope.plans.silver import SilverFrames, keep_versions, kept_versions
from hirescope.plans.upsert import later_vacancies, quarantine
from hirescope.session import cut_lineage, release
from hirescope.sources.lakehouse import GOLD_TABLE_NAMES, SILVER_TABLE_NAMES, Lakehouse

#: What identifies a row, where that isn't the table's first column alone.
KEYS = {
    **{kind.bridge_table: ["vacancy_uid", kind.key_col] for kind in N.ITEM_KINDS},
    **{kind.demand_table: ["source", kind.key_col] for kind in N.ITEM_KINDS},
    "vacancies": ["vacancy_uid"],
    "vacancies_enriched": ["vacancy_uid"],
    "vacancy_overview_daily": ["vacancy_date", "source"],
    "company_demand": ["source", "company_key"],
    "salary_distribution": [
        "source", "salary_currency", "salary_period", "qualification", "employment", "remote", "salary_bucket",
    ],
}


def merged_versions(lake: Lakehouse, new: DataFrame) -> DataFrame:
    """The kept versions with those replaced that new settled messages supersede."""
    kept = kept_versions(lake)
    if kept is None:
        return new.where(N.is_valid())
    later = later_vacancies(kept, new.where(N.is_valid()))
    # The changed keys are few, as a rule; then the kept versions aren't shuffled.
    return kept.join(later.select("vacancy_uid"), "vacancy_uid", "left_anti").unionByName(later)


def changed_keys(before: DataFrame, after: DataFrame, keys: list[str]) -> tuple[int, int, int]:
    """Rows after, keys that only ``after`` has, and keys that only ``before`` has."""
    sides = before.select(*keys, F.lit(-1).alias("side")).unionByName(after.select(*keys, F.lit(1).alias("side")))
    both = sides.groupBy(*keys).agg(F.sum("side").alias("side"), F.max("side").alias("last"))
    counts = both.agg(*[F.count_if(test) for test in (F.col("last") == 1, F.col("side") == 1, F.col("side") == -1)])
    return tuple(counts.first())


def incremental_refresh(lake: Lakehouse, stamp: datetime | None = None) -> DataFrame:
    """Bring every table up to date with what has landed since the last refresh.

    Returns, for each of the sixteen tables, its rows and how many keys came and went.
    """
    lake.ensure_provisioned()
    stamp = stamp or datetime.now(timezone.utc)
    names = [name for name in SILVER_TABLE_NAMES + GOLD_TABLE_NAMES if name != "rejected_vacancies"]
    before = {name: lake.read(name) for name in names}
    landings, rejected = unmerged_landings(lake, REFRESHED), 0
    if landings:
        messages = N.key_messages(N.parse_payloads(landed_messages(lake, landings)))
        new = cut_lineage(N.settle_messages(messages))
        rejected = quarantine(lake, new, stamp)
        frames = SilverFrames.over_versions(keep_versions(lake, merged_versions(lake, new)), stamp)
        for name in SILVER_TABLE_NAMES:
            if name != "rejected_vacancies":
                lake.overwrite(name, frames[name])
        release(new)
        refresh_gold(lake, stamp)
        record_merged(lake, landings)
        record_merged(lake, landings, REFRESHED)
    changes = [("rejected_vacancies", lake.read("rejected_vacancies").count(), rejected, 0)]
    for name in names:
        after = lake.read(name)
        changes.append((name, *changed_keys(before[name], after, KEYS.get(name, after.columns[:1]))))
    return lake.spark.createDataFrame(
        changes, "table_name string, row_count bigint, inserted_count bigint, deleted_count bigint"
    )
