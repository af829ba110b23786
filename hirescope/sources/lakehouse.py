"""Lakehouse tables: three namespaces of Parquet tables under one root folder.

Bronze is one Parquet folder, to which the landing stream appends through
Spark's file sink; its commit log makes each micro-batch visible exactly once.

Silver and gold tables are replaced as a whole. Every overwrite writes a new
snapshot, a Parquet folder of its own under ``<root>/<namespace>/<table>``, and
then points the name ``<namespace>.<table>`` at it. The name is a view, which the
catalog replaces in one step. A write that breaks off leaves the earlier rows in
place, and a reader that began on them can finish. The current snapshot is the
newest one that Spark marked as complete, so a new session finds it without a
catalog of its own. Earlier snapshots stay until an operator deletes them;
``superseded_snapshots`` lists them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirescope import schemas
from hirescope.operators.normalize import LOCATIONS, SKILLS, SPECIALIZATIONS
from hirescope.session import lake_root

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"

BRONZE_TABLE = "vacancies_raw"
# Bulk-imported history of the log (rows that were landed before this lake
# existed); the stream-landed part lives in BRONZE_TABLE.
BRONZE_HISTORY_TABLE = "vacancies_raw_history"
INGEST_DATE = "ingest_date"
# Vacancy texts take far less room than with Parquet's default codec.
CODEC = "zstd"


@dataclass(frozen=True)
class TableSpec:
    namespace: str
    name: str
    schema: T.StructType
    partition_by: str | None = None

    @property
    def qualified(self) -> str:
        return f"{self.namespace}.{self.name}"


def _bronze_spec(name: str) -> TableSpec:
    stored = T.StructType(
        schemas.BRONZE_SCHEMA.fields + [T.StructField(INGEST_DATE, T.DateType(), True)]
    )
    return TableSpec(BRONZE, name, stored, INGEST_DATE)


TABLES: dict[str, TableSpec] = {
    "bronze": _bronze_spec(BRONZE_TABLE),
    "rejected_vacancies": TableSpec(SILVER, "rejected_vacancies", schemas.SILVER_REJECTED),
    "vacancies": TableSpec(SILVER, "vacancies", schemas.SILVER_VACANCIES),
    "companies": TableSpec(SILVER, "companies", schemas.SILVER_COMPANIES),
}
for _kind in (SKILLS, SPECIALIZATIONS, LOCATIONS):
    TABLES[_kind.dimension_table] = TableSpec(
        SILVER, _kind.dimension_table, schemas.dimension_schema(_kind.key_col)
    )
    TABLES[_kind.bridge_table] = TableSpec(
        SILVER, _kind.bridge_table, schemas.bridge_schema(_kind.key_col, _kind.position_col)
    )
TABLES.update(
    {
        "vacancies_enriched": TableSpec(
            GOLD, "vacancies_enriched", schemas.GOLD_ENRICHED, "vacancy_date"
        ),
        "vacancy_overview_daily": TableSpec(
            GOLD, "vacancy_overview_daily", schemas.GOLD_DAILY, "vacancy_date"
        ),
        "company_demand": TableSpec(GOLD, "company_demand", schemas.GOLD_COMPANY_DEMAND),
        "salary_distribution": TableSpec(
            GOLD, "salary_distribution", schemas.GOLD_SALARY_DISTRIBUTION
        ),
    }
)
for _kind in (SKILLS, SPECIALIZATIONS, LOCATIONS):
    TABLES[_kind.demand_table] = TableSpec(
        GOLD, _kind.demand_table, schemas.item_demand_schema(_kind.key_col, _kind.name_col)
    )

SILVER_TABLE_NAMES = (
    "rejected_vacancies",
    "vacancies",
    "companies",
    "skills",
    "vacancy_skills",
    "specializations",
    "vacancy_specializations",
    "locations",
    "vacancy_locations",
)
GOLD_TABLE_NAMES = (
    "vacancies_enriched",
    "vacancy_overview_daily",
    "skill_demand",
    "specialization_demand",
    "location_demand",
    "company_demand",
    "salary_distribution",
)


def _ddl(spec: TableSpec) -> str:
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields)
    return cols


class Lakehouse:
    """The bronze, silver and gold tables of one lake root."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or lake_root(spark)).rstrip("/")
        self._provisioned = False

    # ------------------------------------------------------------ layout
    def folder(self, table: str) -> str:
        """Where all files of a table are."""
        spec = TABLES[table]
        return f"{self.root}/{spec.namespace}/{spec.name}"

    def path(self, table: str) -> str:
        """The files to read: bronze's folder, or the current snapshot of another table."""
        if table == "bronze":
            return self.folder(table)
        snapshots = self.complete_snapshots(self.folder(table))
        if not snapshots:
            raise FileNotFoundError(f"{table} has no snapshot under {self.folder(table)}")
        return snapshots[-1]

    def superseded_snapshots(self, table: str) -> list[str]:
        """Snapshots that no new reader opens, oldest first."""
        return self.complete_snapshots(self.folder(table))[:-1]

    def complete_snapshots(self, folder: str) -> list[str]:
        """Snapshots in a folder that Spark marked as complete, oldest first."""
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
        fs = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return sorted(f"{folder}/{m.getPath().getParent().getName()}" for m in fs.globStatus(pattern) or [])

    def new_snapshot(self, folder: str) -> str:
        """A place in the folder whose name sorts after those of earlier snapshots."""
        return f"{folder}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"

    def history_path(self) -> str:
        return f"{self.root}/{BRONZE}/{BRONZE_HISTORY_TABLE}"

    def checkpoint_path(self, job: str) -> str:
        return f"{self.root}/_checkpoints/{job}"

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hadoop_path)

    # ------------------------------------------------------- provisioning
    def provision(self) -> DataFrame:
        """Create the namespaces and the seventeen tables when absent.

        Existing tables and their rows are left untouched. Returns one row per
        table with whether this call created it.
        """
        rows = []
        self._provisioned = True
        for ns in (BRONZE, SILVER, GOLD):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{ns}` LOCATION '{self.root}/{ns}'")
        for key, spec in TABLES.items():
            created = not self._exists(self.folder(key)) if key == "bronze" else not self.complete_snapshots(self.folder(key))
            if created:
                self._write_empty(spec, self.folder(key) if key == "bronze" else self.new_snapshot(self.folder(key)))
            self._register(key)
            rows.append((spec.namespace, spec.name, created))
        return self.spark.createDataFrame(
            rows, "namespace string, table_name string, created boolean"
        )

    def ensure_provisioned(self) -> None:
        """Provision once per Lakehouse object; later calls are free."""
        if not self._provisioned:
            self.provision()

    def _write_empty(self, spec: TableSpec, path: str) -> None:
        # Not laid out by partition: a table without folders would have no file to tell its columns.
        self.spark.createDataFrame([], spec.schema).write.mode("errorifexists").parquet(path)

    def _register(self, table: str) -> None:
        """Point the table's name at the files that ``path`` gives."""
        spec = TABLES[table]
        if table != "bronze":
            columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in spec.schema)
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {spec.qualified} AS SELECT {columns} FROM parquet.`{self.path(table)}`"
            )
            return
        if self.spark.catalog.tableExists(spec.qualified):
            described = self.spark.sql(f"DESCRIBE FORMATTED {spec.qualified}")
            location = described.where("col_name = 'Location'").first().data_type
            if location.rstrip("/").removeprefix("file:") == self.folder(table).removeprefix("file:"):
                return
            # Another lake of this session has the name; its files stay.
            self.spark.sql(f"DROP TABLE {spec.qualified}")
        part = f" PARTITIONED BY (`{spec.partition_by}`)" if spec.partition_by else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {spec.qualified} ({_ddl(spec)}) USING parquet"
            f"{part} LOCATION '{self.folder(table)}'"
        )

    # -------------------------------------------------------------- reads
    def read(self, table: str) -> DataFrame:
        """A table with its declared column order (partition columns in place)."""
        spec = TABLES[table]
        df = self.spark.read.schema(spec.schema).parquet(self.path(table))
        return df.select(*[f.name for f in spec.schema.fields])

    def read_bronze(self) -> DataFrame:
        """The whole bronze log: imported history plus stream-landed messages."""
        cols = [f.name for f in schemas.BRONZE_SCHEMA.fields]
        landed = self.read("bronze").select(*cols)
        if self._exists(self.history_path()):
            history = (
                self.spark.read.schema(TABLES["bronze"].schema)
                .parquet(self.history_path())
                .select(*cols)
            )
            return history.unionByName(landed)
        return landed

    # ------------------------------------------------------------- writes
    def overwrite(self, table: str, df: DataFrame) -> int:
        """Replace every row of a table, so keys that vanished from the input vanish here.

        Returns the number of rows written, as the new files' footers give it.
        Date-partitioned tables are rebalanced by their date first: each date
        folder gets few files, and AQE splits a hot date over several tasks
        instead of writing it from one.
        """
        self.ensure_provisioned()
        spec, snapshot = TABLES[table], self.new_snapshot(self.folder(table))
        ordered = df.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields])
        if spec.partition_by:
            ordered.hint("rebalance", spec.partition_by).write.partitionBy(spec.partition_by).parquet(
                snapshot, compression=CODEC
            )
        else:
            ordered.write.parquet(snapshot, compression=CODEC)
        rows = self.spark.read.schema(spec.schema).parquet(snapshot).count()
        if not rows:
            self._write_empty(spec, self.new_snapshot(self.folder(table)))
        self._register(table)
        return rows

    def append(self, table: str, df: DataFrame) -> None:
        """Add rows to a table that isn't laid out by partition."""
        spec = TABLES[table]
        ordered = df.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields])
        ordered.write.mode("append").parquet(self.path(table), compression=CODEC)

    def import_history(self, log: DataFrame) -> None:
        """Seed bronze with an already-landed log (replacing earlier imports)."""
        (
            log.withColumn(INGEST_DATE, F.to_date("ingested_at"))
            .hint("rebalance", INGEST_DATE)
            .write.mode("overwrite")
            .partitionBy(INGEST_DATE)
            .parquet(self.history_path(), compression=CODEC)
        )
