"""Silver build: the whole bronze log to nine silver tables.

``build_silver_frames`` is lazy and side-effect free; ``refresh_silver``
parses the log once, then overwrites each silver table in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from datetime import datetime, timezone
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from hirescope.operators import normalize as N
from hirescope.plans.merged_landings import MERGED, REFRESHED, record_merged, unmerged_landings
from hirescope.session import cut_lineage, release
from hirescope.sources.lakehouse import CODEC, SILVER_TABLE_NAMES, Lakehouse


def versions_folder(lake: Lakehouse) -> str:
    return f"{lake.root}/_versions"


def keep_versions(lake: Lakehouse, versions: DataFrame) -> DataFrame:
    """Write current versions with all parsed fields for the next refresh, and read them back."""
    path = lake.new_snapshot(versions_folder(lake))
    versions.write.parquet(path, compression=CODEC)
    return lake.spark.read.schema(versions.schema).parquet(path)


def kept_versions(lake: Lakehouse) -> DataFrame | None:
    """What the last refresh kept; None before the first one."""
    snapshots = lake.complete_snapshots(versions_folder(lake))
    return lake.spark.read.parquet(snapshots[-1]).where(N.is_valid()) if snapshots else None


class SilverFrames(Mapping[str, DataFrame]):
    """The nine silver tables over a bronze log, each built only when first asked for.

    Building a DataFrame costs analysis time on the driver, so a query that
    needs one table does not pay for the other eight.
    """

    def __init__(
        self,
        bronze: DataFrame | None,
        stamp: datetime | None = None,
        materialize: bool = False,
        keep: Callable[[DataFrame], DataFrame] = cut_lineage,
    ):
        self._bronze = bronze
        self._keep = keep
        self._stamp = stamp
        self._materialize = materialize
        self._built: dict[str, DataFrame] = {}

    @classmethod
    def over_versions(cls, versions: DataFrame, stamp: datetime | None = None) -> SilverFrames:
        """The tables over current versions that are stored already, without a log."""
        frames = cls(None, stamp, materialize=True)
        frames.settled = versions
        return frames

    @cached_property
    def flat(self) -> DataFrame:
        """Every message keyed; its other fields are still the parsed struct."""
        return N.key_messages(N.parse_payloads(self._bronze))

    @cached_property
    def settled(self) -> DataFrame:
        """Current versions and bad messages, written once so that the log is parsed once."""
        numbered = cut_lineage(N.number_messages(self.flat), CODEC)
        settled = self._keep(N.settle_numbered(numbered))
        release(numbered)
        return settled

    @cached_property
    def latest(self) -> DataFrame:
        if self._materialize:
            return N.settled_vacancies(self.settled)
        return N.select_latest_vacancies(self.flat)

    def _items(self, kind: N.ItemKind) -> DataFrame:
        key = f"_items_{kind.array_col}"
        if key not in self._built:
            self._built[key] = N.explode_items(self.latest, kind)
        return self._built[key]

    def _build(self, name: str) -> DataFrame:
        if name == "rejected_vacancies":
            messages = self.settled if self._materialize else self.flat
            return N.build_rejected_vacancies(messages, self._stamp)
        if name == "vacancies":
            return N.build_vacancies(self.latest, self._stamp)
        if name == "companies":
            return N.build_companies(self.latest, self._stamp)
        for kind in N.ITEM_KINDS:
            if name == kind.dimension_table:
                return N.build_dimension(self._items(kind), kind, self._stamp)
            if name == kind.bridge_table:
                return N.build_bridge(self._items(kind), kind, self._stamp)
        raise KeyError(name)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SILVER_TABLE_NAMES:
            raise KeyError(name)
        if name not in self._built:
            self._built[name] = self._build(name)
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SILVER_TABLE_NAMES)

    def __len__(self) -> int:
        return len(SILVER_TABLE_NAMES)


def build_silver_frames(
    bronze: DataFrame, stamp: datetime | None = None, materialize: bool = False
) -> SilverFrames:
    """The nine silver tables as lazy DataFrames over a bronze log.

    With ``materialize`` the current versions and the bad messages, which feed
    all nine tables, are computed once and reused.
    """
    return SilverFrames(bronze, stamp, materialize)


def table_counts(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def refresh_silver(
    lake: Lakehouse, bronze: DataFrame | None = None, stamp: datetime | None = None
) -> DataFrame:
    """Rebuild every silver table from the whole bronze log and overwrite each in full.

    Returns (table_name, row_count) for the nine tables written. One stamp
    fills every ``silver_processed_at`` of the run. The parsed current versions
    stay in the lake, where an incremental refresh goes on from them.
    """
    lake.ensure_provisioned()
    stamp = stamp or datetime.now(timezone.utc)
    ledgers = (MERGED, REFRESHED) if bronze is None else ()
    landings = {ledger: unmerged_landings(lake, ledger) for ledger in ledgers}
    source = bronze if bronze is not None else lake.read_bronze()
    frames = SilverFrames(source, stamp, materialize=True, keep=partial(keep_versions, lake))
    counts = [(name, lake.overwrite(name, frame)) for name, frame in frames.items()]
    for ledger, merged in landings.items():
        record_merged(lake, merged, ledger)
    return table_counts(lake.spark, counts)
