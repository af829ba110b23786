"""Incremental landing: the vacancy topic, read as a stream, appended to bronze.

The stream is stateless. Each run drains what is available and stops
(``availableNow``); the checkpoint records the offsets (or files) already
landed, and the file sink's commit log makes each micro-batch visible in
bronze exactly once, so a rerun after a stop or a crash lands only new
messages and never a message twice.

Two sources deliver the same columns (key, value, topic, partition, offset,
timestamp, timestampType, headers): the Kafka source, and a folder of
message files for environments without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirescope import schemas
from hirescope.operators.normalize import decode_message_envelope
from hirescope.sources.lakehouse import INGEST_DATE, Lakehouse

VACANCY_TOPIC = "lake.raw.vacancies"
LANDING_JOB = "land_vacancy_messages"


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = VACANCY_TOPIC,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    fail_on_data_loss: bool = True,
) -> DataFrame:
    """Subscribe to one topic with headers, from the earliest offset by default.

    Needs the spark-sql-kafka connector on the classpath. Messages that
    aged out of the broker before they were landed stop the stream, unless
    ``fail_on_data_loss`` is off.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
        .option("includeHeaders", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    return reader.load()


def read_message_files(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    topic: str = VACANCY_TOPIC,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of message files (Parquet with the broker's columns) for one topic.

    ``file_glob`` restricts the stream to matching file names in ``folder``.
    New matching files dropped into the folder are picked up by the next run.
    ``max_files_per_trigger`` splits a large backlog into several micro-batches
    (``availableNow`` still drains all of it).
    """
    reader = spark.readStream.schema(schemas.MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(folder)
    return stream.filter(F.col("topic") == F.lit(topic))


def to_bronze_events(messages: DataFrame) -> DataFrame:
    """Envelope projection plus the landing stamp.

    ``ingested_at`` is the start time of the micro-batch that lands the row,
    one value for the whole batch; ``ingest_date`` is its day, the bronze
    partition.
    """
    return (
        decode_message_envelope(messages)
        .withColumn("ingested_at", F.current_timestamp())
        .withColumn(INGEST_DATE, F.to_date("ingested_at"))
    )


def start_landing(
    messages: DataFrame, lake: Lakehouse, checkpoint: str | None = None
) -> StreamingQuery:
    """Start the append stream into bronze; it stops once the available input is drained."""
    lake.ensure_provisioned()
    return (
        to_bronze_events(messages)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy(INGEST_DATE)
        .option("checkpointLocation", checkpoint or lake.checkpoint_path(LANDING_JOB))
        .trigger(availableNow=True)
        .start(lake.path("bronze"))
    )


def land_messages(
    messages: DataFrame, lake: Lakehouse, checkpoint: str | None = None
) -> dict | None:
    """Run the landing stream to completion; returns its last progress report."""
    query = start_landing(messages, lake, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query.lastProgress
