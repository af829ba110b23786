"""Near duplicates: texts whose sets of five-word shingles are at least 0.8 alike.

Equal texts are one node. Nodes that agree on any of ``BANDS`` groups of MinHash
values are tied together, which leaves unrelated texts alone; the groups of nodes
so found are small as a rule. Within them every pair is judged: MinHash values are
compared a few at a time, and a pair is dropped as soon as the posterior
probability that it reaches the threshold falls below ``TOLERANCE``. For the rest
the Jaccard similarity is computed from the shingles themselves.

Large groups are cut into blocks and pairs of blocks, each a task of bounded size.
Pairs never become rows: a task returns, for each text, how many links it has and
the smallest text that it hangs together with. A pair at exactly 0.8 is missed by
all bands once in 20,000 times, one at 0.85 once in 3 million.

Defined results: a null text counts as empty, and texts without words are alike; texts of under five words have one
shingle, all of it, and so link to nothing but copies; copies link to the same
texts and count as one; rows without an id take part; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirescope.llm.components import connected_components
from hirescope.llm.rolling_hash import part_hashes, prefix_hashes
from hirescope.llm.rows import packed, quoted
from hirescope.session import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_VALUES = 25, 5
#: A pair this unlikely to reach the threshold is dropped.
TOLERANCE = 1e-6
#: MinHash values compared before each decision.
STEP = 25
#: Texts of a block; a task compares two blocks at most.
BLOCK_TEXTS = 400

_random = np.random.default_rng(20)
FACTORS = _random.integers(1, 1 << 32, BANDS * BAND_VALUES, np.uint32) | np.uint32(1)
SHIFTS = _random.integers(0, 1 << 32, BANDS * BAND_VALUES, np.uint32)


def shingles(text: bytes) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text."""
    line = np.frombuffer(b" ".join(text.split()) + b" ", np.uint8)
    ends = np.flatnonzero(line == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    if len(ends) > SHINGLE_WORDS:
        starts, ends = starts[: 1 - SHINGLE_WORDS], ends[SHINGLE_WORDS - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    return np.unique(part_hashes(prefix_hashes(line), starts, ends))


def signature(values: np.ndarray) -> np.ndarray:
    """The MinHash values of a set of shingles."""
    short = (values >> np.uint64(32)).astype(np.uint32)[:, None]
    parts = [short[i : i + 4096] * FACTORS + SHIFTS for i in range(0, len(short), 4096)]
    return np.min([part.min(0) for part in parts], 0)


@F.arrow_udf(T.ArrayType(T.LongType()))
def band_keys(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """One number for each band of a text; equal numbers mean an equal band."""
    band = np.arange(BANDS, dtype=np.uint64)
    for batch in texts:
        keys = []
        for text in batch:
            values = signature(shingles(text.as_py())).reshape(BANDS, BAND_VALUES)
            key = band
            for column in values.T.astype(np.uint64):
                key = (key ^ key >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + column
            keys.append(key.view(np.int64))
        flat = np.concatenate(keys) if keys else np.array([], np.int64)
        yield pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * BANDS, flat)


@cache
def fewest_matches(compared: int) -> int:
    """Matches among so many values below which a pair is dropped.

    With a uniform prior, the similarity after m matches in n has a Beta(m+1, n-m+1)
    distribution; its part above the threshold is summed numerically.
    """
    s = (np.arange(20_000) + 0.5) / 20_000
    for matches in range(compared + 1):
        logs = matches * np.log(s) + (compared - matches) * np.log1p(-s)
        weight = np.exp(logs - logs.max())
        if weight[s >= SIMILARITY].sum() >= TOLERANCE * weight.sum():
            return matches
    return compared


def likely_pairs(left: np.ndarray, right: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two signature tables that can't be ruled out; i < j if they are the same table."""
    matches = np.zeros((len(left), len(right)), np.int16)
    for k in range(STEP):
        matches += left[:, k, None] == right[None, :, k]
    alive = matches >= fewest_matches(STEP)
    i, j = np.nonzero(np.triu(alive, 1) if same else alive)
    found = matches[i, j]
    for k in range(STEP, left.shape[1], STEP):
        found = found + (left[i, k : k + STEP] == right[j, k : k + STEP]).sum(1)
        stay = found >= fewest_matches(k + STEP)
        i, j, found = i[stay], j[stay], found[stay]
    return i, j


def similar_pairs(sets: list[np.ndarray], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Which pairs of sets reach the threshold, by their exact Jaccard similarity."""
    sizes = np.array([len(s) for s in sets])
    ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
    ids = np.split(ids, np.cumsum(sizes)[:-1])
    there = np.zeros(sum(sizes), bool)
    common = np.zeros(len(i), np.int64)
    order = np.argsort(i, kind="stable")
    for at in np.split(order, np.flatnonzero(np.diff(i[order])) + 1):
        if len(at):
            there[ids[i[at[0]]]] = True
            common[at] = [np.count_nonzero(there[ids[other]]) for other in j[at]]
            there[ids[i[at[0]]]] = False
    return common >= SIMILARITY * (sizes[i] + sizes[j] - common) - 1e-9


def smallest_linked(count: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``count`` numbered texts the smallest number that links lead to."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[i], root[j])
        following = root.copy()
        np.minimum.at(following, i, low)
        np.minimum.at(following, j, low)
        following = following[following]
        if (following == root).all():
            return root
        root = following


LINKS = T.StructType(
    [
        T.StructField("node", T.BinaryType()),
        T.StructField("links", T.LongType()),
        T.StructField("root", T.BinaryType()),
    ]
)


def links_of_blocks(table: pa.Table) -> pa.Table:
    """Links among the texts of a block, or between those of two."""
    texts = dict(zip(table["node"].to_pylist(), zip(table["block"].to_pylist(), table["text"].to_pylist())))
    nodes = sorted(texts)
    block = np.array([texts[n][0] for n in nodes])
    sets = [shingles(texts[n][1]) for n in nodes]
    values = np.array([signature(s) for s in sets])
    parts = [np.flatnonzero(block == b) for b in np.unique(block)]
    one = table["i"][0] == table["j"][0]
    if not one and len(parts) < 2:
        return LINKS_EMPTY
    i, j = likely_pairs(values[parts[0]], values[parts[-1]], one)
    i, j = parts[0][i], parts[-1][j]
    same = similar_pairs(sets, i, j)
    i, j = i[same], j[same]
    links = np.bincount(np.concatenate([i, j]), minlength=len(nodes))
    root = smallest_linked(len(nodes), i, j)
    linked = np.flatnonzero(links)
    rows = [[nodes[k] for k in linked], links[linked], [nodes[root[k]] for k in linked]]
    return pa.table([pa.array(c, t) for c, t in zip(rows, LINKS_ARROW.types, strict=True)], schema=LINKS_ARROW)


LINKS_ARROW = pa.schema([("node", pa.binary()), ("links", pa.int64()), ("root", pa.binary())])
LINKS_EMPTY = LINKS_ARROW.empty_table()


def text_node(text: Column) -> Column:
    return F.unhex(F.md5(F.coalesce(text.cast("binary"), F.lit(b""))))


def classes(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row for each distinct text: ``node``, ``first_id`` and ``copies`` of the text,
    ``links`` to other texts, and ``root``, the node that stands for its class."""
    source = docs.select(
        quoted(doc_id).alias("doc_id"),
        F.coalesce(quoted(text).cast("binary"), F.lit(b"")).alias("text"),
        text_node(quoted(text)).alias("node"),
    )
    nodes = cut_lineage(
        source.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    )
    bands = cut_lineage(source.select("node", F.explode(band_keys("text")).alias("band")).distinct())
    shared = bands.groupBy("band").agg(F.min("node").alias("b"), F.max("node").alias("last"))
    ties = bands.join(shared.where("b <> last"), "band").select(F.col("node").alias("a"), "b")
    groups = connected_components(ties)

    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("blocks"))
    groups = groups.join(sizes, "root").join(nodes.select("node", "first_id"), "node")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    groups = groups.select("root", "node", "first_id", "blocks", block.alias("block"))
    # The text comes from one row of each node, so copies don't travel.
    wanted = source.withColumnRenamed("doc_id", "first_id").withColumnRenamed("node", "n")
    same = (F.col("node") == F.col("n")) & groups["first_id"].eqNullSafe(wanted["first_id"])
    texts = wanted.join(groups, same).select("root", "node", "text", "blocks", "block")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = texts.select("root", "node", "text", "block", other).select(
        "root", "node", "text", "block",
        F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
    )
    links = cut_lineage(dealt.groupBy("root", "i", "j").applyInArrow(links_of_blocks, LINKS))
    joined = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    return (
        nodes.join(counts, "node", "left")
        .join(joined, "node", "left")
        .select(
            "node", "first_id", "copies",
            F.coalesce("links", F.lit(0)).alias("links"),
            F.coalesce("root", "node").alias("root"),
        )
    )


def duplicate_classes(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """For each row its id, ``class_id`` (the smallest id of its class), ``n_links`` (other
    texts that it links to) and ``n_copies`` (rows with the same text, itself included)."""
    found = cut_lineage(classes(docs, text, doc_id))
    smallest = found.groupBy("root").agg(F.min("first_id").alias("class_id"))
    named = found.join(smallest, "root").select(
        "node", "class_id", F.col("links").alias("n_links"), F.col("copies").alias("n_copies")
    )
    rows = docs.select(quoted(doc_id).alias("doc_id"), text_node(quoted(text)).alias("node"))
    return rows.join(named, "node").select("doc_id", "class_id", "n_links", "n_copies")


def without_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One document of each class, the one with the smallest id, with all its columns."""
    found = cut_lineage(classes(docs, text, doc_id))
    chosen = found.groupBy("root").agg(F.min(F.struct(F.col("first_id").isNull(), "first_id", "node")).alias("c"))
    chosen = chosen.select(F.col("c.node").alias("n"), F.col("c.first_id").alias("i"))
    rows = packed(docs, node=text_node(quoted(text)), id=quoted(doc_id))
    kept = rows.join(chosen, (F.col("node") == F.col("n")) & F.col("id").eqNullSafe(F.col("i")))
    return kept.dropDuplicates(["n", "i"]).select("row.*")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class and links of every document of the folder."""
    return duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet"))
