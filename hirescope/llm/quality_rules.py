"""Quality rules for documents, judged together with the host they come from.

Each document is measured once (words, symbols, repeated lines and phrases) and
checked against fixed rules. Hosts then pool the evidence: the share of a host's
documents that break a rule is shrunk towards the share that is usual among
hosts, by a beta prior fitted to all of them, so that a host with three
documents isn't condemned on three failures. How far hosts differ decides which
share is too much: one far above that of most hosts, or ``MAX_FAILURE_RATE`` at
the latest. Of a bad host's documents only those that break no rule at all stay.
Elsewhere only the base rules remove a document.

Defined results: a null text has no words and fails; a document without a host
is judged alone; repeated rows are judged one by one; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hirescope.functions.frames import evaluate_once
from hirescope.llm.rows import packed, quoted
from hirescope.session import cut_lineage

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5  # of the words, in three-word phrases seen before
MAX_SYMBOLS_PER_WORD = 0.25
MAX_REPEATED_LINES = 0.3  # of the lines
MAX_FAILURE_RATE = 0.75  # of a host's documents, after shrinking
FAR_OUT = 3  # times the distance between the quartiles of hosts

SYMBOLS = b"#*$%&|<>"
SPACE = b" \t\n\x0b\x0c\r"
#: Bytes that don't begin a code point, and white space.
NOT_COUNTED = bytes(range(0x80, 0xC0)) + SPACE

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def repeated_words(words: list[bytes]) -> int:
    """Words covered by three-word windows that occur at least twice in the list."""
    n = len(words) - 2
    if n < 2:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, n + 2)
    pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
    windows = pairs[:-1] * len(number) + ids[2:]
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    covered = np.zeros(n + 2, bool)
    for shift in range(3):
        covered[shift : n + shift] |= counts[which] > 1
    return int(covered.sum())


def measure(text: bytes | None) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text, given as UTF-8."""
    if not text:
        return (0,) * len(MEASURES)
    words = text.split()  # of bytes: at ASCII white space only
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, NOT_COUNTED)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
    )


@F.arrow_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def measures(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        rows = np.array([measure(t.as_py()) for t in batch], np.int64).reshape(-1, len(MEASURES))
        yield pa.StructArray.from_arrays([pa.array(c) for c in rows.T], names=list(MEASURES))


def base_failure(m: Column) -> Column:
    """Too short, or mostly phrases that it repeats."""
    repeated = m["n_repeat_words"] > MAX_REPEATED_SHARE * m["n_words"]
    return (m["n_words"] < MIN_WORDS) | repeated


def any_failure(m: Column) -> Column:
    """The base rules, heavy use of symbols, and repeated lines."""
    symbols = m["n_symbols"] > MAX_SYMBOLS_PER_WORD * m["n_words"]
    lines = m["n_dup_lines"] > MAX_REPEATED_LINES * m["n_lines"]
    return base_failure(m) | symbols | lines


def failure_limit(low: float, high: float) -> float:
    """The rate from which a host is bad, given the quartiles of all hosts' rates.

    It lies beyond the usual differences and at least half-way from the upper quartile to 1,
    so that hosts which are all alike aren't told apart by chance.
    """
    return min(max(high + FAR_OUT * (high - low), (1 + high) / 2), MAX_FAILURE_RATE)


def bad_hosts(judged: DataFrame) -> DataFrame:
    """Hosts whose shrunken failure rate reaches the limit, with that rate.

    ``judged`` has ``host`` and ``failed``. The prior's mean is the mean rate of
    the hosts; its weight follows from how much more the rates differ than
    chance alone would make them (method of moments).
    """
    counts = judged.where("host IS NOT NULL").groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("failed").cast("long")).alias("k")
    )
    hosts = cut_lineage(counts.withColumn("rate", F.col("k") / F.col("n")))
    total = hosts.agg(F.avg("rate"), F.var_pop("rate"), F.avg(1 / F.col("n"))).first()
    mean, spread, by_chance = (float(x or 0) for x in total)
    beyond = max(spread - mean * (1 - mean) * by_chance, 1e-6)
    weight = min(max(mean * (1 - mean) / beyond - 1, 2.0), 1000.0)
    shrunk = (F.col("k") + mean * weight) / (F.col("n") + weight)
    rates = hosts.select("host", shrunk.alias("host_rate"))
    quartiles = rates.agg(F.percentile_approx("host_rate", [0.25, 0.75])).first()[0] or (1.0, 1.0)
    return cut_lineage(rates.where(F.col("host_rate") >= failure_limit(*quartiles)))


def judge(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """Each document as ``row``, its measures ``m``, ``base_failed``, ``host_rate`` and ``kept``.

    ``host_rate`` is given for bad hosts only. They are few, so the join back
    needs no shuffle of the texts as long as their table is small enough to be
    broadcast; beyond that Spark sorts, and splits a host with very many rows.
    """
    measured = evaluate_once(
        packed(docs, host=quoted(host), m=measures(quoted(text).cast("binary")))
    )
    m = F.col("m")
    narrow = evaluate_once(
        docs.select(quoted(host).alias("host"), measures(quoted(text).cast("binary")).alias("m"))
    )
    bad = bad_hosts(narrow.select("host", any_failure(m).alias("failed")))
    kept = ~base_failure(m) & ~(F.col("host_rate").isNotNull() & any_failure(m))
    return measured.join(bad, "host", "left").select(
        "row", "m", base_failure(m).alias("base_failed"), "host_rate", kept.alias("kept")
    )


def passing_documents(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The documents that the rules keep, with the columns they came with."""
    return judge(docs, text, host).where("kept").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document of the folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return judge(docs).select(
        "row.doc_id",
        *[f"m.{name}" for name in MEASURES[:5]],
        "base_failed",
        "kept",
        "host_rate",
    )
