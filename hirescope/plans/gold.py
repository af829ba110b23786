"""Gold build: eight silver tables to seven marts."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from hirescope.operators import marts as M
from hirescope.operators.normalize import ITEM_KINDS
from hirescope.plans.silver import table_counts
from hirescope.session import cut_lineage, release
from hirescope.sources.lakehouse import GOLD_TABLE_NAMES, Lakehouse


class GoldFrames(Mapping[str, DataFrame]):
    """The seven gold marts over silver frames, each built only when first asked for."""

    def __init__(
        self,
        silver: Mapping[str, DataFrame],
        stamp: datetime | None = None,
        materialize: bool = False,
    ):
        self._silver = silver
        self._stamp = stamp
        self._materialize = materialize
        self._built: dict[str, DataFrame] = {}
        self._facts: DataFrame | None = None

    def facts(self) -> DataFrame:
        """The shared (vacancy, item) join; written once when materialising."""
        if self._facts is None:
            facts = M.item_facts(self._silver["vacancies"], self._bridges())
            self._facts = cut_lineage(facts) if self._materialize else facts
        return self._facts

    def _bridges(self) -> dict[str, DataFrame]:
        return {k.bridge_table: self._silver[k.bridge_table] for k in ITEM_KINDS}

    def _dimensions(self) -> dict[str, DataFrame]:
        return {k.dimension_table: self._silver[k.dimension_table] for k in ITEM_KINDS}

    def _build(self, name: str) -> DataFrame:
        vacancies, stamp = self._silver["vacancies"], self._stamp
        if name == "vacancies_enriched":
            return M.build_vacancies_enriched(
                vacancies, self._silver["companies"], self._bridges(), self._dimensions(), stamp
            )
        if name == "vacancy_overview_daily":
            return M.build_vacancy_overview_daily(vacancies, stamp)
        if name == "company_demand":
            return M.build_company_demand(
                vacancies, self._silver["companies"], self._bridges(), stamp, self.facts()
            )
        if name == "salary_distribution":
            return M.build_salary_distribution(vacancies, stamp)
        for kind in ITEM_KINDS:
            if name == kind.demand_table:
                return M.build_item_demand(
                    vacancies,
                    self._silver[kind.bridge_table],
                    self._silver[kind.dimension_table],
                    kind,
                    stamp,
                    self.facts(),
                )
        raise KeyError(name)

    def release(self) -> None:
        """Free the materialised item join once every mart is written."""
        if self._materialize and self._facts is not None:
            release(self._facts)
            self._facts = None

    def __getitem__(self, name: str) -> DataFrame:
        if name not in GOLD_TABLE_NAMES:
            raise KeyError(name)
        if name not in self._built:
            self._built[name] = self._build(name)
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(GOLD_TABLE_NAMES)

    def __len__(self) -> int:
        return len(GOLD_TABLE_NAMES)


def build_gold_frames(
    silver: Mapping[str, DataFrame], stamp: datetime | None = None, materialize: bool = False
) -> GoldFrames:
    """The seven gold marts as lazy DataFrames over silver frames (rejects unused).

    With ``materialize`` the (vacancy, item) join shared by four marts is
    computed once and reused.
    """
    return GoldFrames(silver, stamp, materialize)


def read_silver(lake: Lakehouse) -> dict[str, DataFrame]:
    names = ["vacancies", "companies"]
    for kind in ITEM_KINDS:
        names += [kind.dimension_table, kind.bridge_table]
    return {name: lake.read(name) for name in names}


def refresh_gold(lake: Lakehouse, stamp: datetime | None = None) -> DataFrame:
    """Rebuild the seven marts from the stored silver tables and overwrite each in full.

    The enriched table and the daily mart are laid out by ``vacancy_date`` so
    day-window queries prune whole folders.
    """
    lake.ensure_provisioned()
    stamp = stamp or datetime.now(timezone.utc)
    frames = build_gold_frames(read_silver(lake), stamp, materialize=True)
    counts = [(name, lake.overwrite(name, frame)) for name, frame in frames.items()]
    frames.release()
    return table_counts(lake.spark, counts)
