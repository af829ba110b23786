"""Session settings and the shared folders a job writes to.

Jobs never pick a machine-local folder on their own: lineage cuts go to the
cluster's ``spark.checkpoint.dir`` and tables to the lakehouse root, which
defaults to a folder under ``spark.sql.warehouse.dir``.
"""

from __future__ import annotations

import atexit
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

LAKE_ROOT_CONF = "spark.hirescope.lakeRoot"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the jobs are written for. AQE re-plans joins and coalesces shuffle
# partitions at run time; the session time zone pins date arithmetic to UTC.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(
    app_name: str = "hirescope",
    cores: int | str = "*",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A local session configured as the jobs expect (for tests, benches and demos)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


#: Texts that Python gets at once. Spark's default of 10,000 fills both processes with copies of them.
BATCH_TEXTS = 1000


def limit_batches(spark: SparkSession) -> None:
    """From now on the session hands Python at most ``BATCH_TEXTS`` rows at once, or fewer if it did before."""
    limit = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(limit)) <= BATCH_TEXTS:
        spark.conf.set(limit, BATCH_TEXTS)


def lake_root(spark: SparkSession) -> str:
    """Root folder of the lakehouse tables (a shared file system on a cluster)."""
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/hirescope"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if the session names one."""
    return spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()


# Folders written by cut_lineage in this process, and which frame reads which of them.
_CUT_FOLDERS: set[str] = set()
_FOLDER_OF: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def cut_lineage(df: DataFrame, codec: str | None = None) -> DataFrame:
    """Write a frame that several outputs reuse, and read it back.

    The frame goes once, as a Parquet table, to the cluster's shared
    checkpoint folder (without one, to the lakehouse root): a lost executor
    then costs a re-read rather than a recompute, later readers get column
    pruning, and the planner knows the table's size. Call ``release`` once
    every output is written; what is left is deleted when the process ends.
    ``codec`` is the session's Parquet codec unless given.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark) or lake_root(spark)
    path = f"{folder.rstrip('/')}/frames/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path, compression=codec)
    cut = spark.read.schema(df.schema).parquet(path)
    if not _CUT_FOLDERS:
        atexit.register(_delete_cuts, spark)
    _CUT_FOLDERS.add(path)
    _FOLDER_OF[cut] = path
    return cut


def release(df: DataFrame) -> None:
    """Delete the folder of a frame made by ``cut_lineage``."""
    path = _FOLDER_OF.pop(df, None)
    if path in _CUT_FOLDERS:
        _CUT_FOLDERS.remove(path)
        _delete(df.sparkSession, path)


def _delete(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_path.getFileSystem(conf).delete(hadoop_path, True)


def _delete_cuts(spark: SparkSession) -> None:
    if spark.sparkContext._jsc is None:  # the session has ended before the process
        return
    while _CUT_FOLDERS:
        _delete(spark, _CUT_FOLDERS.pop())


def path_kind(spark: SparkSession, path: str) -> str | None:
    """"folder" or "file", or None where there is neither."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(hadoop_path):
        return None
    return "folder" if files.getFileStatus(hadoop_path).isDirectory() else "file"


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the lakehouse root for one run of a job."""
    return f"{lake_root(spark)}/runs/{purpose}-{uuid.uuid4().hex[:12]}"
