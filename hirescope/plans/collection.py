"""Collector run: fetched pages to their topics, and the vacancy topic into bronze.

Pages become messages in one pass; good ones go to the vacancy topic, failing ones to
the error topic. The landing stream then appends the vacancy topic to bronze. Two
records let the next run go on where this one stopped: the ledger of used offsets
beside the topics, and the stream's checkpoint of the files it has landed.

The topics are message files below the lake's root. With a broker, publish by
``publish_to_kafka`` and land ``read_kafka_stream`` in their place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope import schemas
from hirescope.operators.extract import ERROR_TOPIC
from hirescope.plans.extraction import extraction_messages, publish_to_files
from hirescope.sources.lakehouse import Lakehouse
from hirescope.streaming.landing import land_messages, read_message_files


def topics_folder(lake: Lakehouse) -> str:
    return f"{lake.root}/_topics/messages"


def collect_pages(lake: Lakehouse, detail_pages: DataFrame) -> DataFrame:
    """Publish what the pages give and land the new vacancy messages.

    Returns the run's messages as read back from the topics, and for each of them how
    many bronze rows it has: one for a vacancy, none for a dead letter.
    """
    lake.ensure_provisioned()
    topics = topics_folder(lake)
    first = publish_to_files(extraction_messages(detail_pages), topics, lake.read_bronze())
    land_messages(read_message_files(lake.spark, topics), lake)
    return published_messages(lake, first)


def published_messages(lake: Lakehouse, first_offset: int = 0) -> DataFrame:
    """Messages from an offset on: outcome, page, position, and rows in bronze."""
    position = ["topic", "kafka_partition", "kafka_offset"]
    body = F.col("value").cast("string")
    sent = lake.spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(topics_folder(lake))
    sent = sent.where(F.col("offset") >= first_offset).select(
        F.when(F.col("topic") == ERROR_TOPIC, "failed").otherwise("published").alias("outcome"),
        F.get_json_object(body, "$.source").alias("source"),
        F.get_json_object(body, "$.url").alias("url"),
        F.col("key").cast("string").alias("event_key"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        "topic",
    )
    landed = lake.read_bronze().where(F.col("kafka_offset") >= first_offset)
    landed = landed.withColumnRenamed("kafka_topic", "topic").groupBy(*position).agg(
        F.count(F.lit(1)).alias("landed_count")
    )
    return sent.join(landed, position, "left").select(
        "outcome", "source", "url", "event_key", "kafka_partition", "kafka_offset",
        F.coalesce("landed_count", F.lit(0)).alias("landed_count"),
    )
