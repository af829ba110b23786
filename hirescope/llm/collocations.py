"""The phrases of each language whose words stand together more often than apart.

A phrase of two to four words that occurs often enough is scored by its weakest cut:
its occurrences against those of the two parts that the cut leaves. Phrases that
mostly occur inside a longer one are dropped; the best of the rest are returned.

Most phrases can't be among the best, and counting them all would shuffle the corpus
several times over. So phrases grow from shorter ones, best first. A phrase occurs no
more often than the words it begins with, nor than those it ends with; with the count
of its first or last word this bounds its score, and those of everything it can grow
into. A round takes a score that the best phrases probably reach, as read off the
pairs, and grows only what can reach it too. If fewer phrases than wanted
survive at that score, the next round goes lower, in the end down to 0. Whatever
reaches the score of a round is complete, ties included, and so are the longer phrases
that could make it drop out.

While the corpus is read, the phrases to grow are looked up in bitmaps of fixed size.
Two phrases may share a bit; some are then counted in vain, and no result changes.

Defined results: null texts have no words, a null language is ``und``; repeated rows
count as often as they stand there; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.llm.rolling_hash import part_hashes, prefix_hashes
from hirescope.llm.rows import quoted
from hirescope.session import cut_lineage

LONGEST = 4  # words
MIN_COUNT = 30
TOP = 2000

#: Bytes to lower case, with one sign for spaces and one for what parts phrases.
SIGNS = bytes(10 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b | 32 if 65 <= b <= 90 else b for b in range(256))
#: Text that is read at once, in bytes, and phrases that a task counts before it hands them on.
STRETCH, MOST_PHRASES = 1 << 20, 400_000
#: Each bitmap has two to the power of this many bits.
BITS = 27
BUCKET = 32768  # bits that one row of a bitmap in Spark holds
PARTS = 64  # of a language's phrases, when they are ranked
#: The score aimed at is that of the pair with this many times ``TOP`` better ones; None: 0.
ROUNDS = (2, 16, None)

COUNTS = "lang string, phrase binary, n bigint"

#: A phrase without its last word, and without its first.
HEAD = "left(phrase, length(phrase) - position(' ', reverse(phrase)))"
TAIL = "substring(phrase, position(' ', phrase) + 1)"


def places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Where in a bitmap of two to the power of ``bits`` bits hashes have their bit."""
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def bitmap(phrases: DataFrame, bits: int) -> np.ndarray:
    """One bit for every phrase; the bitmap comes to the driver, the phrases don't."""

    @F.arrow_udf("bigint")
    def place(phrases: pa.Array) -> pa.Array:
        texts = phrases.to_pylist()
        ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        starts = np.append(0, ends)[:-1]
        prefixes = prefix_hashes(np.frombuffer(b"".join(texts), np.uint8))
        return pa.array(places(part_hashes(prefixes, starts, ends), bits))

    at = phrases.select(place("phrase").alias("at"))
    rows = at.groupBy((F.col("at") / BUCKET).cast("int").alias("bucket")).agg(
        F.bitmap_construct_agg(F.col("at") % BUCKET).alias("bits")
    )
    table = np.zeros((1 << bits) // 8, np.uint8)
    for row in rows.toLocalIterator():
        start = row.bucket * BUCKET // 8
        table[start : start + BUCKET // 8] = np.frombuffer(row.bits, np.uint8)
    return table


@dataclass
class Growth:
    """Which phrases to count: all parts of ``width`` words must be in ``frequent``, and
    the phrase without its last word in ``left`` or the one without its first in ``right``."""

    width: int
    frequent: np.ndarray
    left: np.ndarray | None = None
    right: np.ndarray | None = None


def stretches(texts: list[bytes]) -> Iterator[bytes]:
    """Normalised text in parts of about ``STRETCH`` bytes that cut no phrase."""
    text = b"\n".join(texts).translate(SIGNS)
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    start = 0
    while start < len(text):
        end = text.find(b"\n", start + STRETCH)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end + 1


def phrases(text: bytes, words: int, growth: Growth) -> list[bytes]:
    """The phrases of so many words in a stretch that ``growth`` lets through."""
    line = np.frombuffer(text, np.uint8)
    inside = np.concatenate([[False], (line != 32) & (line != 10), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if len(starts) < words:
        return []
    near = (starts[1:] - ends[:-1] == 1) & (line[ends[:-1]] == 32)
    prefixes = prefix_hashes(line)

    def within(table: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
        at = places(part_hashes(prefixes, starts[first], ends[first + width - 1]), len(table).bit_length() + 2)
        return (table[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)

    first = np.arange(len(starts) - words + 1)
    for i in range(words - 1):
        first = first[near[first + i]]
    for i in range(words - growth.width + 1):
        first = first[within(growth.frequent, first + i, growth.width)]
    if growth.left is not None and growth.right is not None:
        first = first[within(growth.left, first, words - 1) | within(growth.right, first + 1, words - 1)]
    return [text[a:b] for a, b in zip(starts[first].tolist(), ends[first + words - 1].tolist(), strict=True)]


def count_phrases(docs: DataFrame, words: int, growth: Growth | None, least: int) -> DataFrame:
    """Phrases of so many words with at least ``least`` occurrences, by language.

    Without ``growth`` single words are counted, and all of them together as the
    empty phrase.
    """
    shared = docs.sparkSession.sparkContext.broadcast(growth)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter[bytes]] = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, n in found.items():
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(n), pa.string()), "phrase": pa.array([*n], pa.binary()),
                    "n": pa.array([*n.values()], pa.int64()),
                })
            found.clear()

        for batch in batches:
            texts: dict[str, list[bytes]] = defaultdict(list)
            for lang, text in zip(*batch.columns, strict=True):
                texts[lang.as_py()].append(text.as_py())
            for lang, group in texts.items():
                for text in stretches(group):
                    if shared.value is None:
                        new = text.split()
                        found[lang][b""] += len(new)
                    else:
                        new = phrases(text, words, shared.value)
                    found[lang].update(new)
                    if sum(map(len, found.values())) > MOST_PHRASES:
                        yield from counted()
        yield from counted()

    counts = docs.mapInArrow(count, COUNTS).repartition("lang", "phrase")
    return counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def score(count: Column, parts: Column) -> Column:
    """floor(2000000 count / parts) for a count no larger than its parts, within 64 bits."""
    quotient = F.call_function("div", count * 1000, parts)
    return quotient * 2000 + F.call_function("div", count * 1000 % parts * 2000, parts)


def with_parts(counts: DataFrame, shorter: DataFrame) -> DataFrame:
    """Adds the counts of a phrase's beginnings (``heads``) and endings (``tails``), shortest first.

    They come from the phrases one word shorter. Where one of those wasn't counted,
    the phrase can't reach the score of the round, and its list is null.
    """
    text = counts.select("lang", F.col("phrase").cast("string").alias("phrase"), "n")
    cut = text.withColumns({"head": F.expr(HEAD), "tail": F.expr(TAIL)})
    heads = shorter.select("lang", F.col("phrase").alias("head"), "heads")
    tails = shorter.select("lang", F.col("phrase").alias("tail"), "tails")
    joined = cut.join(heads, ["lang", "head"], "left").join(tails, ["lang", "tail"], "left")
    own = F.array("n")
    return joined.select("lang", "phrase", "n", F.concat("heads", own).alias("heads"), F.concat("tails", own).alias("tails"))


def weakest_cut(words: int) -> Column:
    """(score, k, l, r) of the cut with the lowest score, the first of equal ones."""
    cuts = []
    for k in range(1, words):
        left, right = F.col("heads")[k - 1], F.col("tails")[words - k - 1]
        cuts.append(F.struct(score(F.col("n"), left + right).alias("score"), F.lit(k).alias("k"),
                             left.alias("l"), right.alias("r")))
    return F.array_min(F.array(*cuts))


def reaching(counts: DataFrame, limits: DataFrame, side: str) -> DataFrame:
    """Phrases that can still grow into one that reaches its language's limit.

    What begins (or ends) with the phrase occurs at most as often, and one of its cuts
    leaves the first (or last) word alone.
    """
    bound = score(F.col("n"), F.col(side)[0] + F.col("n"))
    return counts.join(limits, "lang").where(bound >= F.col("limit")).select(F.col("phrase").cast("binary").alias("phrase"))


def leading(rows: DataFrame, top: int, *order: Column | str) -> DataFrame:
    """The first ``top`` rows of each language, with ``rank``.

    A language may have very many phrases, so they are ranked in parts first; the last
    ranking gets ``top`` rows of each part at most.
    """
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    for keys in (["lang", "part"], ["lang"]):
        by_order = Window.partitionBy(*keys).orderBy(*order)
        dealt = dealt.withColumn("rank", F.row_number().over(by_order)).where(F.col("rank") <= top)
    return dealt.drop("part")


def survivors(levels: list[DataFrame], limits: DataFrame) -> DataFrame:
    """Scored phrases that reach the limit and don't mostly occur inside a longer one."""
    result = None
    for words, counts in enumerate(levels, 2):
        scored = counts.withColumn("cut", weakest_cut(words)).join(limits, "lang")
        scored = scored.where(F.col("cut.score") >= F.col("limit")).select("lang", "phrase", "n", "cut")
        if words <= len(levels):
            longer = levels[words - 1].select("lang", F.col("n").alias("longer"), F.explode(F.expr(f"array({HEAD}, {TAIL})")).alias("phrase")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
            scored = scored.join(longer, ["lang", "phrase"], "left").where(
                "longer IS NULL OR 100 * longer < 80 * n"
            ).drop("longer")
        result = scored if result is None else result.unionByName(scored)
    return result


def collocations(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    top: int = TOP,
    min_count: int = MIN_COUNT,
    bits: int = BITS,
) -> DataFrame:
    """The ``top`` phrases of each language with rank, count ``a``, parts ``l`` and ``r``, words ``n``, score."""
    named = docs.select(F.coalesce(quoted(lang).cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(quoted(text).cast("binary"), F.lit(b"")).alias("text"))
    single = cut_lineage(count_phrases(named, 1, None, min_count))
    sizes = single.where("phrase = X''").select("lang", F.col("n").alias("words"))
    words = single.where("phrase <> X''").select("lang", F.col("phrase").cast("string").alias("phrase"), "n",
                                                 F.array("n").alias("heads"), F.array("n").alias("tails"))
    frequent = bitmap(single.select("phrase"), bits)
    pairs = cut_lineage(with_parts(count_phrases(named, 2, Growth(1, frequent), min_count), words))
    frequent = bitmap(pairs.select(F.col("phrase").cast("binary").alias("phrase")), bits)
    results, open_langs = [], sizes.select("lang")
    for times in ROUNDS:
        limits = open_langs.withColumn("limit", F.lit(0).cast("long"))
        if times:
            scores = pairs.select("lang", "phrase", weakest_cut(2)["score"].alias("score"))
            aims = leading(scores, times * top, F.desc("score")).groupBy("lang").agg(
                F.max("rank").alias("pairs"), F.min("score").alias("aim")
            )
            aim = F.when(F.col("pairs") == times * top, F.col("aim")).otherwise(0)
            limits = open_langs.join(aims, "lang", "left").select("lang", F.coalesce(aim, F.lit(0)).alias("limit"))
        limits = cut_lineage(limits)
        levels, texts = [pairs], named.join(limits.select("lang"), "lang", "left_semi") if results else named
        for length in range(3, LONGEST + 1):
            growth = Growth(2, frequent, *(bitmap(reaching(levels[-1], limits, side), bits) for side in ("heads", "tails")))
            levels.append(cut_lineage(with_parts(count_phrases(texts, length, growth, min_count), levels[-1])))
        best = survivors(levels, limits)
        results.append(cut_lineage(leading(best, top, F.desc("cut.score"), F.desc("n"), "phrase")))
        full = results[-1].where(F.col("rank") == top).select("lang")
        open_langs = cut_lineage(limits.where("limit > 0").select("lang").join(full, "lang", "left_anti"))
        results[-1] = results[-1].join(open_langs, "lang", "left_anti")
        if open_langs.isEmpty():
            break
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found.join(sizes, "lang").select(
        "lang", "rank", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", F.col("words").alias("n"), "cut.score"
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best phrases of each language in the folder's documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
