"""Gaps in the landed log: messages that the broker had but that never arrived.

A consumer may skip offsets without an error, for instance when they expired before a
landing run. The report names each run of missing offsets and the period to crawl again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTITION = ["kafka_topic", "kafka_partition"]
#: Offsets that one task puts in order at a time, so that a partition may hold most of the log.
BLOCK = 1_000_000


def lost_messages(bronze: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per unbroken run of offsets missing between landed ones.

    Each message looks up the next one within its block of offsets. Only the first and
    the last message of a block then look across blocks.
    """
    landed = bronze.select(*PARTITION, "kafka_offset", "kafka_timestamp", F.expr(f"kafka_offset div {block}").alias("block"))
    landed = landed.repartition(*PARTITION, "block").groupBy(*PARTITION, "block", "kafka_offset").agg(
        F.max("kafka_timestamp").alias("kafka_timestamp")
    )
    following = F.lead(F.struct("kafka_offset", "kafka_timestamp"))
    in_block = Window.partitionBy(*PARTITION, "block").orderBy("kafka_offset")
    ordered = landed.withColumns({
        "next": following.over(in_block),
        "edge": F.lag("kafka_offset").over(in_block).isNull() | F.lead("kafka_offset").over(in_block).isNull(),
    })
    gap = F.col("next.kafka_offset") > F.col("kafka_offset") + 1
    # A message inside a block has its neighbour already and stays with its block.
    across = Window.partitionBy(*PARTITION, F.when(~F.col("edge"), F.col("block"))).orderBy("kafka_offset")
    ends = ordered.where(F.col("edge") | gap).withColumn("next", F.coalesce("next", following.over(across)))
    first, last = F.col("kafka_offset") + 1, F.col("next.kafka_offset") - 1
    return ends.where(gap).select(
        *PARTITION,
        first.alias("first_offset"),
        last.alias("last_offset"),
        (last - first + 1).alias("lost_count"),
        F.col("kafka_timestamp").alias("produced_after"),
        F.col("next.kafka_timestamp").alias("produced_before"),
    )
