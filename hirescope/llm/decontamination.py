"""Documents that give away benchmark items, reworded ones included.

Passages are compared by latent semantics. Words are weighted by TF-IDF, and a
randomised singular value decomposition of all passages against the benchmark's words
gives each word a place in a space of ``RANK`` directions, scaled so that directions
that all texts share count no more than others. A passage lies where the sum of its
words does; passages whose cosine with an item is high are candidates.

A candidate counts once its words are compared in order: the longest common
subsequence with the item, within a stretch about as long as the item, must hold most
of the item, or a good part of it and nearly all of its last words, which carry the
answer.

Statistics come from every document. The decomposition needs one pass: each task adds
to a table of benchmark words by directions, of a size that the benchmark sets. The
benchmark is taken in blocks of ``BLOCK_ITEMS`` items, each searched for in all documents.

Items of under ``ANSWER_WORDS`` words say too little to be recognised when reworded;
documents that hold all their words in a row match them. In scripts without spaces
between words every character counts as a word.

Defined results: null and empty texts match nothing, as documents and as items; repeated
rows are reported as often as they come; empty tables give an empty result. Ids keep
their type.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.partial_sums import summed_table
from hirescope.llm.rows import id_type, packed, quoted
from hirescope.session import cut_lineage

RANK = 64
FITTED_WORDS = 256  # of a passage that the decomposition sees
STRIDE = 8  # words between the passages that are searched
#: A searched passage has so many strides, doubled for longer items until it fits them.
STRIDES = 3
MIN_COSINE = 0.65
MIN_SHARE = 0.8
MIN_SHARE_WITH_ANSWER, MIN_ANSWER = 0.6, 0.8
ANSWER_WORDS = 5
BLOCK_ITEMS = 20_000
PART_WORDS = 1 << 15  # of a long text at a time

#: What is said of a match beside the row of the document (``row_key``) and the item's number.
MEASURES = ("cosine", "share", "answer")


#: ASCII marks, which separate words as white space does.
MARKS = bytes(b for b in range(128) if not chr(b).isalnum())
TO_SPACE = bytes.maketrans(MARKS, b" " * len(MARKS))


#: Characters of Thai, Lao, Burmese, Khmer, Japanese and Chinese, as UTF-8.
UNSPACED = re.compile(
    rb"(?:\xe0[\xb8-\xbb]|\xe1[\x80-\x82\x9e\x9f]|\xe3[\x81-\x83\x90-\xbf]|[\xe4-\xe9][\x80-\xbf])[\x80-\xbf]"
)


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a text, A-Z lowered, without marks; single characters in scripts without spaces."""
    text = text or b""
    if not text.isascii() and np.frombuffer(text, np.uint8).max() >= 0xE0:
        text = UNSPACED.sub(rb" \g<0> ", text)
    return text.lower().translate(TO_SPACE).split()


def rows_of(vocabulary: dict[bytes, int], words: list[bytes]) -> np.ndarray:
    """The number of each word in the vocabulary; one past its end for others."""
    return np.fromiter(map(vocabulary.get, words, repeat(len(vocabulary))), np.int64, len(words))


def latent_words(texts: DataFrame, vocabulary: dict[bytes, int]) -> np.ndarray:
    """The place of each word of the vocabulary, with a row of zeros for all others.

    With X the counts of words in passages and R random, one pass adds up X'XR and how
    many passages have each word. The Nystroem formula makes the leading singular
    vectors of the TF-IDF table of it.
    """
    size = len(vocabulary)
    random = np.random.default_rng(6).normal(size=(size, RANK)).astype(np.float32)

    def add(table: np.ndarray, batch: pa.RecordBatch) -> None:
        for text in batch.column(0):
            rows = rows_of(vocabulary, words_of(text.as_py()))
            for at in range(0, len(rows), 1 << 16):
                part = rows[at : at + (1 << 16)]
                pairs = (np.arange(len(part)) // FITTED_WORDS * size + part)[part < size]
                if not len(pairs):
                    continue
                pairs.sort()
                first = np.flatnonzero(np.diff(pairs, prepend=-1))
                counts = np.diff(np.append(first, len(pairs))).astype(np.float32)
                pairs = pairs[first]
                passage, word = np.divmod(pairs, size)
                starts = np.flatnonzero(np.diff(passage, prepend=-1))
                sums = np.add.reduceat(random[word] * counts[:, None], starts)
                sums = np.repeat(sums, np.diff(np.append(starts, len(pairs))), 0) * counts[:, None]
                order = np.argsort(word, kind="stable")
                first = np.flatnonzero(np.diff(word[order], prepend=-1))
                found = word[order][first]
                table[found, :RANK] += np.add.reduceat(sums[order], first)
                table[found, RANK] += np.diff(np.append(first, len(pairs)))
                table[0, RANK + 1] += len(starts)

    table = summed_table(texts, (size, RANK + 2), add)
    product, has, passages = table[:, :RANK], table[:, RANK], table[0, RANK + 1]
    idf = np.log((passages + 1) / (has + 1)) + 0.1
    values, vectors = np.linalg.eigh((random.T @ product + product.T @ random) / 2)
    usable = values > max(values[-1], 1e-9) * 1e-6  # below that is rounding
    root = vectors[:, usable] / np.sqrt(values[usable])
    left, singular, _ = np.linalg.svd(idf[:, None] * (product @ root), full_matrices=False)
    usable = singular > singular.max(initial=0) * 1e-3
    places = idf[:, None] * left[:, usable] / singular[usable]
    # Words that no document has still tell items apart, but nothing can match them.
    return np.vstack([places, np.zeros((1, places.shape[1]))]).astype(np.float32)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def common_subsequence(text: list[bytes], item: dict[bytes, int], size: int) -> int:
    """Length of the longest common subsequence; ``item`` has the places of each word as bits."""
    full = (1 << size) - 1
    rest = full
    for word in text:
        here = rest & item.get(word, 0)
        rest = (rest + here | rest - here) & full
    return size - rest.bit_count()


def places_of(words: list[bytes]) -> dict[bytes, int]:
    out: dict[bytes, int] = {}
    for at, word in enumerate(words):
        out[word] = out.get(word, 0) | 1 << at
    return out


class Item:
    def __init__(self, item_id: int | str, words: list[bytes]):
        self.item_id, self.words = item_id, words
        self.places = places_of(self.words)
        self.answer = places_of(self.words[-ANSWER_WORDS:])

    def compare(self, text: list[bytes]) -> tuple[float, float]:
        """Shares of the item and of its last words in the best stretch of the text."""
        size = len(self.words)
        if sum(map(set(text).__contains__, self.words)) < MIN_SHARE_WITH_ANSWER * size:
            return 0.0, 0.0  # too few words in common, in whatever order
        stretch, step = size + size // 3, max(size // 4, 1)
        best = (0.0, 0.0)
        for at in range(0, max(len(text) - stretch + step, 1), step):
            part = text[at : at + stretch]
            share = common_subsequence(part, self.places, size) / size
            if share >= max(best[0], MIN_SHARE_WITH_ANSWER):
                answer = common_subsequence(part, self.answer, ANSWER_WORDS) / ANSWER_WORDS
                best = max(best, (share, answer))
        return best


class Items(NamedTuple):
    """Items of about the length of a passage of ``strides``, and their places."""

    strides: int
    items: list[Item]
    places: np.ndarray
    limits: np.ndarray


def by_length(items: list[Item], places: np.ndarray) -> list[Items]:
    def strides(item: Item) -> int:
        return STRIDES << max(0, round(math.log2(len(item.words) / (STRIDES * STRIDE))))

    groups = []
    for n in sorted(set(map(strides, items))):
        chosen = [k for k, item in enumerate(items) if strides(item) == n]
        ratios = np.array([len(items[k].words) / (n * STRIDE) for k in chosen])
        # Where item and passage differ in length, even a copy isn't quite alike.
        limits = MIN_COSINE * np.sqrt(np.minimum(ratios, 1 / ratios))
        groups.append(Items(n, [items[k] for k in chosen], places[chosen].T, limits))
    return groups


def search(words: list[bytes], rows: np.ndarray, places: np.ndarray, groups: list[Items]) -> list[tuple]:
    """(item_id, cosine, share, answer) of the items that a text gives away."""
    best: dict[int | str, tuple[float, float, float]] = {}
    for begin in range(0, len(rows), PART_WORDS):
        # Parts overlap by more than an item, so none is cut in two.
        part = rows[begin : begin + PART_WORDS + 2 * groups[-1].strides * STRIDE]
        strides = np.add.reduceat(places[part], np.arange(0, len(part), STRIDE))
        for n, items, at_items, limits in groups:
            passages = strides.copy()
            for shift in range(1, n):
                passages[:-shift] += strides[shift:]
            cosines = unit(passages) @ at_items
            for passage, k in np.argwhere(cosines >= limits).tolist():
                item, start = items[k], begin + passage * STRIDE
                size = len(item.words)
                share, answer = item.compare(words[max(start - size, 0) : start + n * STRIDE + size])
                if share >= MIN_SHARE or (share >= MIN_SHARE_WITH_ANSWER and answer >= MIN_ANSWER):
                    found = share, answer, float(cosines[passage, k])
                    best[item.item_id] = max(best.get(item.item_id, found), found)
    return [(item_id, cosine, share, answer) for item_id, (share, answer, cosine) in best.items()]


def found_in(texts: DataFrame, item_type: str, hits: Callable[[list[bytes]], list[tuple]]) -> DataFrame:
    """``row_key``, ``item_id`` and ``MEASURES`` of the ``hits`` in the words of each text."""
    arrow = pa.int64() if item_type == "bigint" else pa.string()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, *hit) for row, text in enumerate(batch.column(1)) for hit in hits(words_of(text.as_py()))]
            rows, ids, *measures = zip(*found, strict=True) if found else [()] * 5
            arrays = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(ids, arrow),
                      *[pa.array(m, pa.float64()) for m in measures]]
            yield pa.RecordBatch.from_arrays(arrays, names=["row_key", "item_id", *MEASURES])

    measures = ", ".join(f"{name} double" for name in MEASURES)
    key = texts.schema["row_key"].dataType.simpleString()
    return texts.select("row_key", "text").mapInArrow(find, f"row_key {key}, item_id {item_type}, {measures}")


def exact_matches(texts: DataFrame, items: list[Item], item_type: str) -> DataFrame:
    """Texts that hold all words of a short item in a row."""
    by_first: dict[bytes, list[tuple[int | str, bytes]]] = {}
    for item in items:
        by_first.setdefault(item.words[0], []).append((item.item_id, b" %b " % b" ".join(item.words)))

    def hits(words: list[bytes]) -> list[tuple]:
        line = b" %b " % b" ".join(words)
        present = by_first.keys() & set(words)
        return [(item_id, 1.0, 1.0, 1.0) for word in present for item_id, phrase in by_first[word] if phrase in line]

    return found_in(texts, item_type, hits)


def matches(texts: DataFrame, items: list[Item], item_type: str) -> DataFrame:
    """Matches between ``texts`` (``row_key`` and binary ``text``) and a block of items."""
    vocabulary = {word: at for at, word in enumerate(sorted({w for i in items for w in i.words}))}
    places = latent_words(texts.select("text"), vocabulary)
    at_items = np.array([places[rows_of(vocabulary, i.words)].sum(0) for i in items])
    groups = by_length(items, unit(at_items))

    def hits(words: list[bytes]) -> list[tuple]:
        return search(words, rows_of(vocabulary, words), places, groups)

    return found_in(texts, item_type, hits)


def leaks(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id", item_id: str = "item_id"
) -> DataFrame:
    """``doc_id``, ``item_id``, ``cosine``, ``share`` and ``answer`` of each match."""
    key = quoted(doc_id).cast(id_type(docs, doc_id)).alias("row_key")
    texts = docs.select(key, quoted(text).cast("binary").alias("text"))
    item_type = id_type(benchmark, item_id)
    source = benchmark.select(quoted(item_id).cast(item_type), quoted(text).cast("binary"))
    found = found_in(texts.limit(0), item_type, lambda words: [])
    blocks: dict[Callable[..., DataFrame], list[Item]] = {matches: [], exact_matches: []}
    for number, value in source.toLocalIterator(prefetchPartitions=True):
        if words := words_of(bytes(value or b"")):
            search_for = matches if len(words) >= ANSWER_WORDS else exact_matches
            blocks[search_for].append(Item(number, words))
            if len(blocks[search_for]) == BLOCK_ITEMS:
                found = found.unionByName(search_for(texts, blocks[search_for], item_type))
                blocks[search_for] = []
    for search_for, block in blocks.items():
        if block:
            found = found.unionByName(search_for(texts, block, item_type))
    return found.select(
        F.col("row_key").cast(docs.select(quoted(doc_id)).schema[0].dataType).alias("doc_id"),
        F.col("item_id").cast(benchmark.select(quoted(item_id)).schema[0].dataType).alias("item_id"),
        *MEASURES,
    )


def without_leaks(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """The documents that match no item. Rows without an id are told apart by their text."""
    key = F.xxhash64(quoted(doc_id), quoted(text))
    keyed = docs.select(key.alias("key"), quoted(text).alias("text"))
    found = cut_lineage(leaks(keyed, benchmark, "text", "key").select("doc_id").distinct())
    rows = packed(docs, key=key)
    return rows.join(found, rows["key"] == found["doc_id"], "left_anti").select("row.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder that gives away an item of its benchmark, with the item."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
