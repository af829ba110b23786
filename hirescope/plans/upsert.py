"""Incremental merge of newly landed messages into the vacancy table.

Only messages of landing runs that were not merged before are parsed, never the whole
log. A new valid message replaces a stored vacancy only when it ranks later in the
version order (message time, ingest time, offset, partition; NULL lowest), so the
result equals a full rebuild over old plus new messages. Merging messages again changes
nothing: no vacancy gets a later version, and bad messages that the quarantine holds
are left out.

The comparison with stored vacancies shuffles their keys and versions only. If any
vacancy changes, the table is written once, as a new snapshot; readers keep the old one.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.operators import normalize as N
from hirescope.plans.merged_landings import landed_messages, record_merged, unmerged_landings
from hirescope.session import cut_lineage, release
from hirescope.sources.lakehouse import Lakehouse

#: A message landed again under a new landing stamp is a row of its own in the quarantine.
MESSAGE = ["bronze_kafka_topic", "bronze_kafka_partition", "bronze_kafka_offset", "bronze_ingested_at"]


def version() -> Column:
    """The version columns as one value; structs compare in order, with NULL lowest."""
    return F.struct(*N.VERSION_COLUMNS)


def later_vacancies(current: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidates that are new or rank later than the stored row of their vacancy."""
    stored = current.select("vacancy_uid", version().alias("_stored"))
    joined = candidates.join(stored, "vacancy_uid", "left")
    return joined.where(F.col("_stored").isNull() | (version() > F.col("_stored"))).select(*candidates.columns)


def quarantine(lake: Lakehouse, settled: DataFrame, stamp: datetime) -> int:
    """Append the bad ones of settled messages that the quarantine lacks; returns how many."""
    known = lake.read("rejected_vacancies").select(*MESSAGE)
    rejects = cut_lineage(N.build_rejected_vacancies(settled, stamp).join(known, MESSAGE, "left_anti"))
    count = rejects.count()
    if count:
        lake.append("rejected_vacancies", rejects)
    release(rejects)
    return count


def upsert_vacancies(lake: Lakehouse, new_bronze: DataFrame, stamp: datetime | None = None) -> DataFrame:
    """Merge messages into ``silver.vacancies`` and quarantine the bad ones.

    Returns the vacancy table as stored.
    """
    lake.ensure_provisioned()
    stamp = stamp or datetime.now(timezone.utc)
    settled = cut_lineage(N.settle_messages(N.key_messages(N.parse_payloads(new_bronze))))
    quarantine(lake, settled, stamp)

    current = lake.read("vacancies")
    later = cut_lineage(later_vacancies(current, N.build_vacancies(N.settled_vacancies(settled), stamp)))
    if not later.isEmpty():
        kept = current.join(later.select("vacancy_uid"), "vacancy_uid", "left_anti")
        lake.overwrite("vacancies", kept.unionByName(later))
    for frame in (settled, later):
        release(frame)
    return lake.read("vacancies")


def upsert_new_landings(lake: Lakehouse, stamp: datetime | None = None) -> DataFrame:
    """Merge what has landed in bronze since the last merge or full refresh."""
    lake.ensure_provisioned()
    landings = unmerged_landings(lake)
    if not landings:
        return lake.read("vacancies")
    merged = upsert_vacancies(lake, landed_messages(lake, landings), stamp)
    record_merged(lake, landings)
    return merged
