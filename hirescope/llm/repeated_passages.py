"""Exact removal of long passages that stand in more than one place.

A byte goes if any string of ``LENGTH`` bytes that covers it also starts somewhere
else, in another document or the same one. To compare every such string (a window)
with every other would shuffle many times the corpus, so windows are gathered by
content first. Of the short strings inside a window the one with the smallest hash is
its anchor; equal windows have equal anchors, and neighbouring windows mostly share
theirs. Only runs of windows with one anchor are shuffled, as a few numbers each:

* an anchor found once has no repeated windows;
* runs that are equal as a whole, by a 128-bit digest of their bytes, are repeated as a whole;
* what is left are the edges of repeats: runs with a common anchor but different text.

For those the text itself is gathered by anchor and its suffixes are sorted, by a
merge sort. Hashes of all prefixes and a binary search tell how far two suffixes
agree, so a comparison takes logarithmic time; neighbours in the sorted order that
agree over ``LENGTH`` bytes are repeats, which is verified byte by byte.

Anchors that very many different runs share are cut into blocks, and pairs of blocks
are sorted, so that no task grows with the corpus.

Defined results: a null text counts as empty; texts shorter than ``LENGTH`` stay whole;
copies of a text, repeated rows included, are repeats of each other; an empty table
gives an empty result.

``LENGTH`` is the default; passages can be shorter, and be counted in words besides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirescope.llm.near_duplicates import text_node
from hirescope.llm.rolling_hash import mixed, part_hashes, powers, prefix_hashes
from hirescope.llm.rows import packed, quoted
from hirescope.session import cut_lineage

LENGTH = 400
#: Windows handled at once; a longer text is taken in parts.
PART = 1 << 18
#: Different runs of one anchor that make a block.
BLOCK_RUNS = 2000
#: Bytes of text that are sorted together; the sort needs some 200 times as much memory.
SORTED_BYTES = 1 << 18

#: Anchors and runs with more than this share of all rows are spread over ``SPREAD`` tasks.
LARGE_SHARE, SPREAD = 0.001, 64

RUN_FIELDS = T.StructType(
    [
        T.StructField("lo", T.IntegerType()),
        T.StructField("hi", T.IntegerType()),
        T.StructField("key", T.LongType()),
        T.StructField("digest", T.BinaryType()),
    ]
)
SPAN = T.StructType([T.StructField("lo", T.IntegerType()), T.StructField("hi", T.IntegerType())])


def window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` values in a row, from minima within fixed blocks."""
    n = len(values)
    padded = np.full(-(-n // size) * size, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    blocks = padded.reshape(-1, size)
    ahead = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, 1).ravel()
    return np.minimum(ahead[: n - size + 1], behind[size - 1 : n])


def anchor_size(length: int) -> int:
    """Bytes of an anchor inside a window of ``length`` bytes."""
    return length // 4


def anchored_runs(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first window, last window, anchor's hash) of each run."""
    found = [
        _runs(np.frombuffer(text[at : at + PART + length - 1], np.uint8), at, length)
        for at in range(0, max(len(text) - length + 1, 0), PART)
    ]
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.array([], np.int64),) * 3


def _runs(text: np.ndarray, offset: int, length: int) -> tuple[np.ndarray, ...]:
    prefixes = prefix_hashes(text)
    anchor = anchor_size(length)
    n = len(text) - anchor + 1
    keys = mixed((prefixes[anchor:] - prefixes[:-anchor]) * powers(len(text))[1][:n])
    # The low bits hold the place: of equal hashes the first one counts.
    low = np.uint64((1 << 20) - 1)
    at = (window_minima((keys & ~low) | np.arange(n, dtype=np.uint64), length - anchor + 1) & low).astype(np.int64)
    lo = np.concatenate([[0], np.flatnonzero(np.diff(at)) + 1])
    hi = np.concatenate([lo[1:], [len(at)]]) - 1
    return lo + offset, hi + offset, keys[at[lo]].view(np.int64)


def digests(text: bytes, lo: np.ndarray, hi: np.ndarray, length: int) -> list[bytes]:
    """What tells the texts of runs apart."""
    parts = zip(lo.tolist(), (hi + length).tolist(), strict=True)
    return [hashlib.blake2b(text[start:end], digest_size=16).digest() for start, end in parts]


def runs_of(text: str, length: int) -> Column:
    """The runs of the texts in a column."""

    @F.arrow_udf(T.ArrayType(RUN_FIELDS))
    def runs(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            rows = [t.as_py() for t in batch]
            found = [anchored_runs(t, length) for t in rows]
            ends = np.cumsum([0, *[len(r[0]) for r in found]]).astype(np.int32)
            columns = [np.concatenate(c) for c in zip(*found)] if found else [np.array([], np.int64)] * 3
            arrays = [pa.array(c).cast(t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.int64()), strict=True)]
            told_apart = [d for t, (lo, hi, _) in zip(rows, found, strict=True) for d in digests(t, lo, hi, length)]
            arrays.append(pa.array(told_apart, pa.binary()))
            yield pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(arrays, names=RUN_FIELDS.names))

    return runs(text)


def anchors_of(text: str, length: int) -> Column:
    """The hash of each run's anchor, alone."""

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def anchors(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = [anchored_runs(t.as_py(), length)[2] for t in batch]
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            yield pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.array([], np.int64), *found])))

    return anchors(text)


def runs_in(runs: DataFrame, groups: DataFrame, by: list[str]) -> DataFrame:
    """The runs whose group is in ``groups``, which has the columns ``by`` and the group's size ``n``.

    A common passage can make one group a large part of all runs. Such groups are dealt out
    over ``SPREAD`` tasks. There are fewer than 1 / ``LARGE_SHARE`` of them, so they are broadcast.
    """
    total = groups.agg(F.sum("n")).first()[0] or 0
    large = F.col("n") > LARGE_SHARE * total
    shares = F.when(large, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    known = groups.select(*by, F.explode(shares).alias("share"))
    dealt = runs.withColumn("deal", F.pmod(F.monotonically_increasing_id(), F.lit(SPREAD)).cast("int"))
    dealt = dealt.join(F.broadcast(groups.where(large).select(*by, F.lit(True).alias("large"))), by, "left")
    share = F.when(F.col("large"), F.col("deal")).otherwise(0)
    return dealt.withColumn("share", share).join(known, [*by, "share"]).select(*runs.columns)


class Suffixes:
    """Suffixes of a text, compared over ``length`` bytes by hashes of its prefixes."""

    def __init__(self, text: np.ndarray, length: int = LENGTH):
        self.text, self.prefixes, self.length = text, prefix_hashes(text), length
        self.down = powers(len(text))[1]

    def agreement(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes two suffixes have in common, by binary search."""
        least, most = np.zeros(len(a), np.int64), np.full(len(a), self.length)
        for _ in range(self.length.bit_length()):
            middle = (least + most + 1) >> 1
            left = (self.prefixes[a + middle] - self.prefixes[a]) * self.down[a]
            right = (self.prefixes[b + middle] - self.prefixes[b]) * self.down[b]
            equal = left == right
            least, most = np.where(equal, middle, least), np.where(equal, most, middle - 1)
        return least

    def before(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether suffix ``a`` sorts before ``b``."""
        n = self.agreement(a, b)
        end = np.minimum(n, self.length - 1)
        return np.where(n == self.length, or_equal, self.text[a + end] < self.text[b + end])

    def sort(self, starts: np.ndarray, group: np.ndarray) -> np.ndarray:
        """The order that sorts suffixes within each group; ``group`` is ascending.

        All groups are merged side by side: every suffix finds its rank in the
        neighbouring run by binary search.
        """
        first = np.searchsorted(group, group)
        size = np.searchsorted(group, group, "right") - first
        order = np.arange(len(starts))
        width = 1
        while width < size.max(initial=0):
            slots = np.flatnonzero(size > width)
            mine, begin, count = starts[order[slots]], first[slots], size[slots]
            run, inside = np.divmod(slots - begin, width)
            other = np.minimum((run ^ 1) * width, count)
            low, high = np.zeros(len(slots), np.int64), np.minimum(width, count - other)
            right = run & 1 == 1  # of equals, those of the left run come first
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) >> 1
                theirs = starts[order[begin[open_] + other[open_] + middle]]
                smaller = self.before(theirs, mine[open_], right[open_])
                low[open_] = np.where(smaller, middle + 1, low[open_])
                high[open_] = np.where(smaller, high[open_], middle)
            target = begin + (run >> 1) * 2 * width + inside + low
            merged = order.copy()
            merged[target] = order[slots]
            order, width = merged, 2 * width
        return order

    def repeated(self, starts: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Which suffixes agree over the whole length with another of their group."""
        order = self.sort(starts, group)
        a, b = starts[order[:-1]], starts[order[1:]]
        same = np.flatnonzero(group[order[:-1]] == group[order[1:]])
        same = same[self.agreement(a[same], b[same]) == self.length]
        windows = np.lib.stride_tricks.sliding_window_view(self.text, self.length)
        out = np.zeros(len(starts), bool)
        for at in range(0, len(same), 4096):
            pair = same[at : at + 4096]
            pair = pair[(windows[a[pair]] == windows[b[pair]]).all(1)]
            out[order[pair]] = out[order[pair + 1]] = True
        return out


SEGMENTS = pa.schema(
    [
        ("key", pa.int64()), ("i", pa.int32()), ("j", pa.int32()), ("node", pa.binary()),
        ("lo", pa.int32()), ("anchor", pa.int32()), ("open", pa.bool_()), ("text", pa.binary()),
    ]
)
SEGMENT_FIELDS = "key long, i int, j int, node binary, lo int, anchor int, open boolean, text binary"
SPANS = pa.schema([("node", pa.binary()), ("lo", pa.int32()), ("hi", pa.int32())])


def segments(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The text of each run to be sorted, once for each pair of blocks it belongs to."""
    size = anchor_size(length)
    for batch in batches:
        for node, text, runs in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            rows = []
            for r in runs:
                part = text[r["lo"] : r["hi"] + length]
                window = np.frombuffer(part[:length], np.uint8)
                prefixes = prefix_hashes(window)
                at = np.arange(length - size + 1)
                keys = part_hashes(prefixes, at, at + size).view(np.int64)
                anchor = int(np.flatnonzero(keys == r["key"])[0])
                own = int.from_bytes(node[:4], "little") % r["blocks"]
                for other in range(r["blocks"]):
                    pair = min(own, other), max(own, other)
                    rows.append((r["key"], *pair, node, r["lo"], anchor, r["open"], part))
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), SEGMENTS.types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, schema=SEGMENTS)


def repeated_spans(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated windows of runs that come sorted by ``key``, ``i`` and ``j``."""
    rows: list[tuple] = []
    held = 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if held > SORTED_BYTES and row[:3] != rows[-1][:3]:
                yield spans_of(rows, length)
                rows, held = [], 0
            rows.append(row)
            held += len(row[-1])
    if rows:
        yield spans_of(rows, length)


def spans_of(rows: list[tuple], length: int) -> pa.RecordBatch:
    bucket = np.cumsum([0, *[a[:3] != b[:3] for a, b in zip(rows, rows[1:])]])
    anchor = np.array([r[5] for r in rows])
    sizes = np.array([len(r[-1]) for r in rows])
    begin = np.cumsum(sizes) - sizes
    windows = sizes - length + 1
    row = np.repeat(np.arange(len(rows)), windows)
    shift = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    # Equal windows have their anchor in the same place.
    group = bucket[row] * (2 * PART) + (anchor[row] - shift + PART)
    by_group = np.argsort(group, kind="stable")
    suffixes = Suffixes(np.frombuffer(b"".join(r[-1] for r in rows), np.uint8), length)
    again = np.zeros(len(row) + 1, bool)
    again[by_group] = suffixes.repeated(begin[row[by_group]] + shift[by_group], group[by_group])
    again[:-1] &= np.array([r[6] for r in rows])[row]
    edge = np.flatnonzero(np.diff(again[:-1].astype(np.int8), prepend=0) | np.diff(row, prepend=-1) * again[:-1])
    edge = edge[again[edge]]
    stops = np.flatnonzero(again[:-1] & (~again[1:] | (np.diff(row, append=-1) != 0)))
    low = np.array([r[4] for r in rows])[row]
    nodes = [rows[k][3] for k in row[edge]]
    spans = [low[edge] + shift[edge], low[stops] + shift[stops]]
    return pa.RecordBatch.from_arrays(
        [pa.array(nodes, pa.binary()), *[pa.array(s).cast(pa.int32()) for s in spans]], schema=SPANS
    )


KEPT = T.StructType(
    [
        T.StructField("n_removed", T.LongType()),
        T.StructField("n_spans", T.LongType()),
        T.StructField("sha256", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)


def keep_rest(text: bytes, spans: list[dict], length: int = LENGTH, over_words: int = 0) -> tuple[int, int, str, str]:
    """The text without the bytes of the repeated windows ``lo`` to ``hi``.

    Of runs of such bytes only those with more than ``over_words`` words go.

    The digest is of all bytes that stay; the text leaves out cut characters.
    """
    change = np.zeros(len(text) + 1, np.int32)
    for s in spans:
        change[s["lo"]] += 1
        change[s["hi"] + length] -= 1
    gone = np.cumsum(change)[:-1] > 0
    if over_words:
        edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
        for start, end in zip(edges[::2], edges[1::2], strict=True):
            gone[start:end] = len(text[start:end].split()) > over_words
    rest = np.frombuffer(text, np.uint8)[~gone].tobytes()
    starts = np.count_nonzero(gone & ~np.concatenate([[False], gone[:-1]]))
    return len(text) - len(rest), starts, hashlib.sha256(rest).hexdigest(), rest.decode("utf-8", "ignore")


def rest_of(text: str, spans: Column, length: int, over_words: int) -> Column:
    """What ``keep_rest`` makes of the texts in a column."""

    @F.arrow_udf(KEPT)
    def rest(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = [keep_rest(t.as_py(), s.as_py() or [], length, over_words) for t, s in zip(texts, spans, strict=True)]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string()]
        columns = zip(*rows) if rows else [[]] * 4
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=KEPT.names
        )

    return rest(text, spans)


def spans_by_text(spans: DataFrame, name: str) -> DataFrame:
    """The different spans of each ``node`` as a list, no longer than the text however many copies it has."""
    return spans.groupBy("node").agg(F.collect_set(F.struct("lo", "hi")).alias(name))


def repeats(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", length: int = LENGTH, over_words: int = 0
) -> DataFrame:
    """``node`` and ``rest`` (the fields of ``KEPT``) of each distinct text with repeated bytes."""
    source = docs.select(
        quoted(doc_id).alias("doc_id"),
        F.coalesce(quoted(text).cast("binary"), F.lit(b"")).alias("text"),
        text_node(quoted(text)).alias("node"),
    )
    long = source.where(F.length("text") >= length)
    runs = long.select("node", F.inline(runs_of("text", length)))
    anchors = long.select(F.explode(anchors_of("text", length)).alias("key"))
    shared = cut_lineage(anchors.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    runs = cut_lineage(runs_in(runs, shared, ["key"]))

    same_text = runs.groupBy("key", "digest").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("node", "lo", "hi")).alias("one")
    )
    same_text = cut_lineage(same_text)
    whole = runs_in(runs, same_text.where("n > 1"), ["key", "digest"])
    edges = same_text.groupBy("key").agg(F.count("*").alias("different"), F.min("n").alias("least"))
    edges = edges.where("different > 1 AND least = 1")
    blocks = F.ceil(F.col("different") / BLOCK_RUNS).cast("int").alias("blocks")
    sort = same_text.join(edges, "key").select(
        "one.node", F.struct("key", "one.lo", "one.hi", (F.col("n") == 1).alias("open"), blocks).alias("run")
    )
    whole = spans_by_text(whole, "whole")
    sort = sort.groupBy("node").agg(F.collect_list("run").alias("sort"))
    ids = long.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    wanted = whole.join(sort, "node", "full").join(ids, "node").withColumnRenamed("node", "n")
    same = (F.col("node") == F.col("n")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    texts = cut_lineage(long.join(wanted, same).select("node", "text", "whole", "sort"))

    cut = texts.where("sort IS NOT NULL").select("node", "text", "sort").mapInArrow(
        partial(segments, length=length), SEGMENT_FIELDS
    )
    bucket = ["key", "i", "j"]
    spans = cut.repartition(*bucket).sortWithinPartitions(*bucket).mapInArrow(
        partial(repeated_spans, length=length), "node binary, lo int, hi int"
    )
    spans = spans_by_text(spans, "parts")
    none = F.array().cast("array<struct<lo:int,hi:int>>")
    all_spans = F.concat(F.coalesce("whole", none), F.coalesce("parts", none))
    found = texts.join(spans, "node", "left").where("whole IS NOT NULL OR parts IS NOT NULL")
    return found.select("node", rest_of("text", all_spans, length, over_words).alias("rest")).dropDuplicates(["node"])


def without_repeats(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", length: int = LENGTH, over_words: int = 0
) -> DataFrame:
    """The documents with repeated passages taken out of their text; all rows stay.

    A passage has at least ``length`` bytes and more than ``over_words`` words.

    Where a cut falls inside a character, what is left of it goes too.
    """
    found = repeats(docs, text, doc_id, length, over_words).select("node", F.col("rest.text").alias("rest"))
    rows = packed(docs, node=text_node(quoted(text))).join(found, "node", "left")
    changed = F.coalesce("rest", F.col("row")[text])
    return rows.select(*[(changed if c == text else F.col("row")[c]).alias(c) for c in docs.columns])


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document of the folder loses, and a digest of what is left."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = repeats(docs).select("node", "rest.n_removed", "rest.n_spans", "rest.sha256")
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = docs.select(
        "doc_id",
        text_node(F.col("text")).alias("node"),
        F.length(text).cast("long").alias("n_bytes"),
        F.sha2(text, 256).alias("whole_sha256"),
    )
    return rows.join(found, "node", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("sha256", "whole_sha256").alias("kept_sha256"),
    )
