"""Page extraction job: detail pages to vacancy messages plus dead letters.

Good pages become messages for the vacancy topic; failing pages become
messages for a separate error topic, so landing and the silver quarantine
never see them. Both streams are produced by one pass over the page table
and written with Spark's Kafka sink, or to Parquet message files where no
broker is reachable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope import schemas
from hirescope.operators import extract as X
from hirescope.session import cut_lineage, path_kind, release

LEDGER_SCHEMA = "next_offset bigint"


def extraction_messages(
    detail_pages: DataFrame,
    vacancy_topic: str = X.VACANCY_TOPIC,
    error_topic: str = X.ERROR_TOPIC,
) -> DataFrame:
    """Vacancy messages for good pages and dead-letter messages for failing ones.

    One pass over the pages: each row becomes exactly one message, chosen by
    whether the page produced errors, so extraction and its helpers run once.
    """
    assembled = X.assemble_records(detail_pages)
    record_fields = [f"record.{name}" for name in X.RECORD_FIELDS]
    encoded = assembled.withColumn(
        "vacancy_value",
        F.to_json(F.struct(*[F.col(c) for c in record_fields]), {"ignoreNullFields": "false"}),
    )
    parsed_ok = F.size("errors") == 0
    parse_letter = F.to_json(
        F.struct(
            F.lit("parse").alias("stage"),
            F.col("source"),
            F.col("url"),
            F.element_at("errors", 1).alias("error"),
        )
    )
    return encoded.select(
        F.when(parsed_ok, F.col("record.id").cast("binary")).alias("key"),
        F.when(parsed_ok, F.col("vacancy_value"))
        .otherwise(parse_letter)
        .cast("binary")
        .alias("value"),
        F.when(parsed_ok, F.lit(vacancy_topic)).otherwise(F.lit(error_topic)).alias("topic"),
        X.message_headers(F.col("source")).alias("headers"),
    )


def publish_to_kafka(
    messages: DataFrame, bootstrap_servers: str, producer_options: dict[str, str] | None = None
) -> None:
    """Send messages to their topics (the ``topic`` column) with Spark's Kafka sink.

    ``producer_options`` are the producer's own settings, such as ``max.request.size``
    where records can exceed the broker's default limit of 1 MiB.
    """
    (
        messages.write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .options(**{f"kafka.{k}": v for k, v in (producer_options or {}).items()})
        .save()
    )


def first_free_offset(folder: str, messages: DataFrame, landed: DataFrame | None) -> int:
    """Where the messages of a topic folder go on.

    The folder's ledger has a row for each earlier run with the first offset after it.
    Without a ledger the offsets begin above all published and ``landed`` ones.
    """
    spark, ledger = messages.sparkSession, ledger_path(folder)
    if path_kind(spark, ledger):
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger).agg(F.max("next_offset")).first()[0]
    used = [landed.select(F.max("kafka_offset"))] if landed is not None else []
    if path_kind(spark, folder) == "folder":
        used.append(spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(folder).select(F.max("offset")))
    return max((row[0] + 1 for frame in used if (row := frame.first())[0] is not None), default=0)


def ledger_path(folder: str) -> str:
    return folder.rstrip("/") + "_positions"


def publish_to_files(messages: DataFrame, folder: str, landed: DataFrame | None = None) -> int:
    """Append messages as Parquet files, one folder per topic, for a file-fed landing stream.

    Each file holds the broker's columns, so the landing stream reads it as it would
    read the topic. Returns the first offset of the run; its messages follow without
    gaps, above those of earlier runs and, to begin with, above those of ``landed``
    bronze rows. Offsets are reserved in a ledger before anything is written, so a run
    after a crash doesn't use them again.
    """
    fields = [F.col(f.name) for f in schemas.OUTGOING_MESSAGE_SCHEMA.fields]
    # The id holds the task in its upper bits and the row within the task in the lower 33.
    held = cut_lineage(messages.select(*fields, F.monotonically_increasing_id().alias("_id")))
    task = F.shiftright("_id", 33).alias("_task")
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = held.groupBy(task).agg(F.count(F.lit(1)).alias("_rows")).select(  # one row a task
        "_task", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start")
    )
    first = first_free_offset(folder, messages, landed)
    reserved = messages.sparkSession.createDataFrame([(first + held.count(),)], LEDGER_SCHEMA)
    reserved.coalesce(1).write.mode("append").parquet(ledger_path(folder))
    row = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    numbered = held.select("*", task).join(starts, "_task").select(
        *fields,
        F.lit(0).alias("partition"),
        (F.lit(first) + F.col("_start") + row).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    ).select(*[f.name for f in schemas.MESSAGE_SCHEMA.fields])
    numbered.write.mode("append").partitionBy("topic").parquet(folder)
    release(held)
    return first
