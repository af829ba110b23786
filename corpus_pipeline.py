"""From raw documents to training sequences.

Each stage takes the documents that the one before it left, and all but the last return
documents again: ``run`` writes every stage's result to the session's shared storage
and reads it back, so a stage starts from a table and not from the work before it.

Defined results: documents with null or empty texts fail the quality rules; of repeated
rows one stays; columns beside those of the stages are passed on as they are; an empty
table gives an empty result.

Python gets the texts in small batches: each stage sets the session's limit for that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.decontamination import without_leaks
from hirescope.llm.near_duplicates import without_near_duplicates
from hirescope.llm.packing import default_tokenizer, pack, token_pieces
from hirescope.llm.quality_rules import passing_documents
from hirescope.llm.repeated_passages import without_repeats
from hirescope.session import cut_lineage, limit_batches

#: Repeated passages of more than 50 words go. In running text they have at least 200 bytes.
PASSAGE_WORDS, PASSAGE_BYTES = 50, 200


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    limit_batches(spark)
    return passing_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates one document stays."""
    limit_batches(spark)
    return without_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Long passages that stand in several places are cut out; emptied documents go."""
    limit_batches(spark)
    left = without_repeats(docs, length=PASSAGE_BYTES, over_words=PASSAGE_WORDS).withColumn("n_chars", F.length("text").cast("long"))
    return left.where("n_chars > 0")


def benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that give away benchmark items go."""
    limit_batches(spark)
    return without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document goes among the training sequences."""
    limit_batches(spark)
    return pack(token_pieces(docs, default_tokenizer()))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark leaks", benchmark_leaks),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder))
    return docs
