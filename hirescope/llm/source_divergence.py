"""How far the sources of a language differ in the words they use, and by which words.

Of each language the terms found in enough documents are kept. A source uses a term
with a smoothed share, in billionths, and two shares p and q differ by
(p - q)^2 / (p + q), rounded down. Each source is compared with every other one of
its language over all kept terms, and with the language as a whole term by term.

For the comparison of sources only the number of terms matters that one source has
at one count and the other at another. Every (source, count) is an indicator column
over the terms, and the product of the transposed matrix of these columns with itself
holds the joint tables of all sources at once. It is computed in dense blocks of
terms; zeros and ones make it exact. Terms are sorted by how common they are, so that
a block has few different counts. What a source lacks needs no column: its share of
the sum follows from the counts of the other source alone.

Defined results: null texts have no terms, null languages and sources are ''; a
source without terms has shares like any other, from smoothing alone; a language
without kept terms has sums of 0; repeated rows count as often as they stand there;
an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.llm.rows import quoted
from hirescope.session import cut_lineage

MIN_DOCUMENTS = 10
TOP_TERMS = 10

#: Bytes to the bytes that terms are made of: lower-case letters and non-ASCII characters; others part terms.
LETTERS = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: Different terms that a task counts before it hands them on.
MOST_TERMS = 300_000
#: Indicator columns of one matrix product.
MOST_COLUMNS = 512

COUNTS = "lang string, source string, term binary, n bigint, docs bigint"
JOINT = "lang string, a string, i bigint, b string, j bigint, terms bigint"


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term per group, added up within the task."""
    found: dict[tuple[str, str], tuple[Counter[bytes], Counter[bytes]]] = defaultdict(lambda: (Counter(), Counter()))

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in found.items():
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(n), pa.string()), "source": pa.array([source] * len(n), pa.string()),
                "term": pa.array([*n], pa.binary()), "n": pa.array([*n.values()], pa.int64()),
                "docs": pa.array([*map(docs.__getitem__, n)], pa.int64()),
            })
        found.clear()

    held = 0
    for batch in batches:
        for lang, source, text in zip(*batch.columns, strict=True):
            terms = text.as_py().translate(LETTERS).split()
            n, docs = found[lang.as_py(), source.as_py()]
            held -= len(n)
            n.update(terms)
            docs.update(set(terms))
            held += len(n)
            if held > MOST_TERMS:
                yield from counted()
                held = 0
    yield from counted()


def kept_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """Per language and kept term its count, and ``counts`` in the sources that have it."""
    counts = docs.mapInArrow(count_terms, COUNTS).repartition("lang", "term")
    summed = counts.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = summed.groupBy("lang", "term").agg(
        F.sum("n").alias("total"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts")
    )
    return terms.where(F.col("docs") >= min_documents).drop("docs")


def products(rows: np.ndarray, groups: np.ndarray, levels: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Joint tables of a block as (group, level, group, level, terms), each pair of groups once.

    One entry of the arrays says that the term ``rows`` has ``levels`` occurrences in
    ``groups``; rows are sorted. A block with too many columns is halved, and a single
    term of very many groups is multiplied one stripe of columns at a time.
    """
    if not len(rows):
        return
    order = np.lexsort((levels, groups))
    new = np.append(True, (np.diff(groups[order]) != 0) | (np.diff(levels[order]) != 0))
    firsts = order[new]
    if len(firsts) > MOST_COLUMNS and rows[0] != rows[-1]:
        middle = np.searchsorted(rows, (rows[0] + rows[-1]) // 2, "right")
        yield from products(rows[:middle], groups[:middle], levels[:middle])
        yield from products(rows[middle:], groups[middle:], levels[middle:])
        return
    column = np.empty(len(rows), np.int64)
    column[order] = np.cumsum(new) - 1
    indicators = np.zeros((rows[-1] - rows[0] + 1, len(firsts)), np.float32)
    indicators[rows - rows[0], column] = 1
    for start in range(0, len(firsts), MOST_COLUMNS):
        table = indicators[:, start : start + MOST_COLUMNS].T @ indicators
        left, right = np.nonzero(table)
        terms = table[left, right].astype(np.int64)
        a, b = firsts[left + start], firsts[right]
        up = groups[a] < groups[b]
        yield groups[a][up], levels[a][up], groups[b][up], levels[b][up], terms[up]


def joint_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For pairs of sources, how many terms have which two counts; both above zero."""
    for batch in batches:
        counts = batch.column("counts")
        rows = np.repeat(np.arange(len(counts)), np.diff(counts.offsets.to_numpy()))
        sources, levels = counts.flatten().flatten()
        langs = batch.column("lang").dictionary_encode()
        names = sources.dictionary_encode()
        size = len(names.dictionary)
        groups = langs.indices.to_numpy()[rows].astype(np.int64) * size + names.indices.to_numpy()
        for a, i, b, j, terms in products(rows, groups, levels.to_numpy()):
            yield pa.RecordBatch.from_pydict({
                "lang": langs.dictionary.take(pa.array(a // size)), "a": names.dictionary.take(pa.array(a % size)),
                "i": i, "b": names.dictionary.take(pa.array(b % size)), "j": j, "terms": terms,
            })


def share(count: Column | str, total: Column | str) -> Column:
    """1 + floor(10^9 (count + 2) / total), by long division, as the product can pass 64 bits."""
    rest = f"({count} + 2)"
    expression = f"{rest} div {total}"
    for _ in range(3):
        rest = f"({rest} % {total} * 1000)"
        expression = f"({expression}) * 1000 + {rest} div {total}"
    return F.expr(expression) + 1


def difference(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / (p + q))."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def divergence(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """Ranked differences of each (lang, source): part ``pair`` by other source, ``term`` by term."""
    named = docs.select(*[F.coalesce(quoted(c).cast("string"), F.lit("")).alias(n)
                          for c, n in ((lang, "lang"), (source, "source"))],
                        F.coalesce(quoted(text).cast("binary"), F.lit(b"")).alias("text"))
    kept = cut_lineage(kept_terms(named, min_documents))
    levels = kept.select("lang", "term", "total", F.inline("counts"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("v"), F.sum("total").alias("n_lang"))
    sizes = levels.groupBy("lang", "source").agg(F.sum("n").alias("n_source"))
    groups = named.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
    v = F.coalesce("v", F.lit(0))
    groups = cut_lineage(groups.select(
        "lang", "source", v.alias("v"),
        # At least 1: without kept terms there is nothing to divide, and all sums are 0.
        F.greatest(F.coalesce("n_source", F.lit(0)) + 2 * v, F.lit(1)).alias("size"),
        F.greatest(F.coalesce("n_lang", F.lit(0)) + 2 * v, F.lit(1)).alias("lang_size"),
    ))
    parts = source_pairs(kept, levels, groups).unionByName(typical_terms(levels, groups, top_terms))
    return parts.select("lang", "source", "part", "item", "value", F.col("rank").cast("int").alias("rank"))


def ranked(rows: DataFrame) -> DataFrame:
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(by_value))


def source_pairs(kept: DataFrame, levels: DataFrame, groups: DataFrame) -> DataFrame:
    """The summed difference of each source from each other source of its language.

    With d(i, j) for a term of counts i and j, all terms together make v d(0, 0), plus
    d(i, 0) - d(0, 0) for each term that one source has, plus what both having it changes.
    """
    a = groups.select("lang", F.col("source").alias("a"), "v", F.col("size").alias("size_a"))
    b = groups.select("lang", F.col("source").alias("b"), F.col("size").alias("size_b"))
    pairs = a.join(b, "lang").where("a <> b")

    def d(i: str, j: str) -> Column:
        return difference(share(i, "size_a"), share(j, "size_b"))

    neither = pairs.where("a < b").select("lang", "a", "b", (F.col("v") * d("0", "0")).alias("value"))
    marginal = levels.groupBy("lang", F.col("source").alias("a"), F.col("n").alias("i")).agg(F.count("*").alias("terms"))
    pair = "lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    one = marginal.join(pairs, ["lang", "a"]).select(
        *pair, (F.col("terms") * (d("i", "0") - d("0", "0"))).alias("value"),
    )
    tables = kept.select("lang", "total", "counts").sortWithinPartitions("lang", "total").select("lang", "counts")
    joint = tables.mapInArrow(joint_tables, JOINT).groupBy("lang", "a", "i", "b", "j").agg(F.sum("terms").alias("terms"))
    both = joint.join(pairs, ["lang", "a", "b"]).select(
        *pair, (F.col("terms") * (d("i", "j") - d("i", "0") - d("0", "j") + d("0", "0"))).alias("value")
    )
    sums = neither.unionByName(one).unionByName(both).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    ways = F.inline(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                            F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    return ranked(sums.select("lang", "value", ways)).withColumn("part", F.lit("pair"))


def typical_terms(levels: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The terms that a source uses most beyond what is usual in its language."""
    priced = levels.join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").cast("string").alias("item"),
        share("n", "size").alias("p"), share("total", "lang_size").alias("q"),
    )
    more = priced.where("p > q").select("lang", "source", "item", difference(F.col("p"), F.col("q")).alias("value"))
    return ranked(more).where(F.col("rank") <= top).withColumn("part", F.lit("term"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Differences between the sources of the folder's documents, by language."""
    return divergence(spark.read.parquet(f"{folder}/documents.parquet"))
