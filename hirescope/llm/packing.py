"""Packing of tokenised documents into training sequences of fixed length.

Every document becomes token ids and an end id; what is longer than a sequence
is cut into full pieces and a rest. Placing pieces is bin packing, and pieces of
one length are interchangeable, so the plan needs only how many pieces there are
of each length: at most one number per length, whatever the size of the corpus.

The plan is made by bin completion, a branch-and-bound search. Its incumbent starts as
the best-fit packing. The longest piece left opens a sequence, and fillings for the rest
of it are tried in order of their waste; one is repeated while its pieces last. A branch
ends where its waste is more than a better packing can afford. Fillings that leave room
for a piece, or that use short pieces where a longer one would do as well, are dominated
and don't come up.

Spark numbers the pieces of each length and looks their places up in the plan.

Defined results: a null or empty text is one piece, the end id alone; repeated
rows are packed as documents of their own; an empty table gives an empty result. Ids
are whole numbers or text.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import zlib
from array import array
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from operator import neg
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from hirescope.llm.rows import id_type, quoted
from hirescope.session import cut_lineage

SEQUENCE_TOKENS = 2048
END_ID = 0
#: How often the search for a better packing goes back to try other fillings.
MAX_RETURNS = 500
#: Sequences of one kind: how many there are, and the lengths of their pieces.
type Plan = list[tuple[int, list[int]]]
#: Pieces that one task numbers, on average.
PIECES_A_TASK = 50_000

#: What is known of a piece, after its ``doc_id``.
PIECES = T.StructType(
    [
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
    ]
)
IDS = T.StructField("ids", T.BinaryType())


#: How byte-level vocabularies write bytes: printable ones as they are, the rest from U+0100 on.
#: The space stays, as it parts the words here.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
OTHERS = sorted({*range(256)}.difference(PRINTABLE))
BYTE_SIGNS = "".join(chr(b if b in PRINTABLE or b == 0x20 else 0x100 + OTHERS.index(b)) for b in range(256))

#: The last character of the blocks of Latin letters, which Unicode normalisation leaves as they are.
LAST_LATIN = "\u024f"


def latin_pattern(pattern: str) -> str:
    """A tokenizer's pattern for lower-cased texts in Latin script, with its kinds of characters listed.

    So Python's own expressions, which are faster, can find the words.
    """
    latin = "".join(map(chr, range(ord(LAST_LATIN) + 1)))
    for kind in (r"\p{L}", r"\p{N}", r"\s"):
        listed = "".join(regex.findall(kind, "".join(sorted({*latin, *latin.lower()}))))
        pattern = pattern.replace(f"[{kind}]", f"[{listed}]").replace(f"|{kind}|", f"|[{listed}]|").replace(kind, listed)
    return pattern


class TokenIds:
    """Token ids of texts, as little-endian unsigned 32-bit numbers.

    A lower-case byte-level vocabulary encodes each word by itself, so words are
    encoded once and kept. Words are found here as the tokenizer finds them, for
    texts in Latin script; others, and texts with a control string of the
    tokenizer in them, go through the whole tokenizer.
    """

    MOST_WORDS = 300_000

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.whole = Tokenizer.from_str(tokenizer_json)
        parts = json.loads(tokenizer_json)
        steps = parts["pre_tokenizer"]["pretokenizers"]
        words = next(x["pattern"]["Regex"] for x in steps if x["type"] == "Split")
        self.find = re.compile(latin_pattern(words)).findall
        self.other = re.compile(rf"[^\x00-{LAST_LATIN}]").search
        self.special = [x["content"] for x in parts["added_tokens"]]
        parts |= {"normalizer": None, "pre_tokenizer": None}
        self.word_model = Tokenizer.from_str(json.dumps(parts))
        self.words: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        if self.other(text) or any(x in text for x in self.special):
            return array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()
        found = self.find(text.lower())
        if new := set(found).difference(self.words):
            self._learn(list(new))
        ids = b"".join(map(self.words.__getitem__, found))
        if len(self.words) > self.MOST_WORDS:
            self.words.clear()
        return ids

    def _learn(self, new: list[str]) -> None:
        signs = codecs.charmap_decode(" ".join(new).encode(), "strict", BYTE_SIGNS)[0].split(" ")
        ids = self.word_model.encode_batch_fast(signs, add_special_tokens=False)
        self.words.update((w, array("I", x.ids).tobytes()) for w, x in zip(new, ids, strict=True))


@lru_cache(maxsize=1)
def token_ids(tokenizer_json: str) -> TokenIds:
    """Kept from task to task, with the words that it knows."""
    return TokenIds(tokenizer_json)


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    size: int = SEQUENCE_TOKENS,
    text: str = "text",
    doc_id: str = "doc_id",
    with_ids: bool = False,
) -> DataFrame:
    """One row for each piece of each document; ``with_ids`` adds the ids themselves.

    The tokenizer's file is read here and sent along, so workers needn't have it.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    key_type = id_type(docs, doc_id)
    key_field = T.StructField("doc_id", T.LongType() if key_type == "bigint" else T.StringType())
    schema = T.StructType([key_field, *PIECES.fields, *[IDS] * with_ids])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_ids(tokenizer_json)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for key, text in zip(*batch.columns, strict=True):
                ids = tokens.encode((text.as_py() or b"").decode("utf-8", "replace")) + end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    row = (key.as_py(), piece, at // 4, len(part) // 4, zlib.crc32(part))
                    rows.append((*row, part)[: len(schema)])
            columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
            types = [batch.column(0).type, *arrow_types(with_ids)]
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    source = docs.select(quoted(doc_id).cast(key_type), quoted(text).cast("binary"))
    return source.mapInArrow(cut, schema)


def arrow_types(with_ids: bool) -> list[pa.DataType]:
    return [pa.int32(), pa.int64(), pa.int64(), pa.int64(), *[pa.binary()] * with_ids]


def filled_sequences(left: Counter[int], size: int, most_waste: int) -> Iterator[list[int]]:
    """Sequences around the longest piece left, those with the least waste first.

    ``sums[i]`` has a bit for every total that pieces from the i-th length on can make, so
    no branch is entered that can't end at the total looked for.
    """
    longest = max(n for n, k in left.items() if k)
    room = size - longest
    others = dict(left)
    others[longest] -= 1
    lengths = sorted((n for n, k in others.items() if k and n <= room), reverse=True)
    every = (1 << room + 1) - 1
    sums = [1]
    for n in reversed(lengths):
        made, more, step = sums[-1], min(others[n], room // n), 1
        if made == every:
            sums += [every] * (len(lengths) + 1 - len(sums))
            break
        while more > 0:
            made |= made << n * min(step, more) & every
            more -= step
            step *= 2
        sums.append(made)
    sums.reverse()

    def with_total(total: int, start: int, chosen: list[int]) -> Iterator[list[int]]:
        if not total:
            yield chosen
            return
        for at in range(max(start, bisect_left(lengths, -total, key=neg)), len(lengths)):
            if not sums[at] >> total & 1:
                return
            n = lengths[at]
            for times in range(min(total // n, others[n]), 0, -1):
                if sums[at + 1] >> total - n * times & 1:
                    yield from with_total(total - n * times, at + 1, [*chosen, *[n] * times])

    for waste in range(min(room, most_waste) + 1):
        if sums[0] >> room - waste & 1:
            yield from with_total(room - waste, 0, [longest])


def dominated(filling: list[int], left: Counter[int], size: int) -> bool:
    """Whether a piece left over fits besides, or in place of one shorter or two pieces."""
    used, waste = Counter(filling), size - sum(filling)
    pairs = {a + b for a in used for b in used if a < b or a == b and used[a] > 1}
    replaced = [(0, 1), *((n, n + 1) for n in used), *((n, n) for n in pairs)]
    return any(left.get(n, 0) > used[n] for low, least in replaced for n in range(least, low + waste + 1))


def fewest_sequences(counts: dict[int, int], size: int) -> int:
    """A number that no packing can be below.

    Pieces over half a sequence never share one. Of the others, those of at least ``small``
    tokens fit only beside pieces that leave as much room.
    """
    n, k = (np.array(x, np.int64) for x in (list(counts), list(counts.values())))
    large = n * 2 > size
    least = 0
    for small in {0, *n[~large].tolist()}:
        room = ((size - n) * k)[large & (n <= size - small)].sum()
        more = (n * k)[~large & (n >= small)].sum() - room
        least = max(least, int(k[large].sum() + max(0, -(-more // size))))
    return least


def best_fit_plan(counts: dict[int, int], size: int) -> Plan:
    """Every piece, longest first, goes where it leaves the least room."""
    by_room: dict[int, Plan] = {}
    for n in sorted(counts, reverse=True):
        todo = counts[n]
        while todo:
            room = min((r for r in by_room if r >= n), default=size)
            times, filling = by_room[room].pop() if room in by_room else (-(-todo // (size // n)), [])
            if room in by_room and not by_room[room]:
                del by_room[room]
            each = min(room // n, todo)
            used = min(times, todo // each)
            by_room.setdefault(room - n * each, []).append((used, [*filling, *[n] * each]))
            if times > used:
                by_room.setdefault(room, []).append((times - used, filling))
            todo -= used * each
    return [group for groups in by_room.values() for group in groups if group[1]]


def sequences_in(plan: Plan) -> int:
    return sum(times for times, _ in plan)


def packing_plan(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> Plan:
    """(how many sequences, lengths in each) so that every counted piece has its place.

    The search ends once no packing can be better. Else it goes back or passes over dominated
    fillings, up to ``MAX_RETURNS`` times: the least number can't be proven for all corpora.
    """
    left = Counter({n: k for n, k in counts.items() if k})
    if not left:
        return []
    least, tokens = fewest_sequences(left, size), sum(n * k for n, k in left.items())
    best = best_fit_plan(left, size)
    fewest = sequences_in(best)
    plan: Plan = []
    openings: list[tuple[int, int]] = []  # at each step of the plan: most waste, fillings tried
    fillings: Iterator[list[int]] | None = None  # yet to be tried at the last step
    wasted = returns = 0
    while fewest > least and returns <= MAX_RETURNS:
        spare = (fewest - 1) * size - tokens - wasted
        if spare >= 0 and not any(left.values()):
            best, fewest = [*plan], sequences_in(plan)
        elif spare >= 0 and len(openings) == len(plan):
            openings.append((spare, 0))
            fillings = None
        filling = None
        if len(openings) > len(plan):
            most_waste, tried = openings[-1]
            # Fillings hold sums of all lengths, so only one step's are kept; the others start anew.
            fillings = fillings or islice(filled_sequences(left, size, most_waste), tried, None)
            filling = next(fillings, None)
            openings[-1] = (most_waste, tried + 1)
        if filling and dominated(filling, left, size):
            returns += 1
        elif filling:
            need = Counter(filling)
            times = min(left[n] // k for n, k in need.items())
            plan.append((times, filling))
            wasted += times * (size - sum(filling))
            left.subtract({n: k * times for n, k in need.items()})
        elif plan:
            returns += 1
            del openings[len(plan) :]
            fillings = None
            times, filling = plan.pop()
            wasted -= times * (size - sum(filling))
            left.update({n: k * times for n, k in Counter(filling).items()})
        else:
            break
    return best


def places(plan: Plan) -> np.ndarray:
    """Rows (length, first rank, sequence of that rank, offset), sorted by length and rank."""
    rows, used, sequence = [], Counter(), 0
    for times, filling in plan:
        offset = 0
        for n in filling:
            rows.append((n, used[n], sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def place_of(table: np.ndarray) -> Column:
    """(sequence_id, offset) of the piece with this length and rank."""
    keys = table[:, 0] << 44 | table[:, 1]
    fields = [T.StructField(name, T.LongType()) for name in ("sequence_id", "offset")]

    @F.arrow_udf(T.StructType(fields))
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        n, r = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in (length, rank))
        slot = table[np.searchsorted(keys, n << 44 | r, "right") - 1]
        found = [slot[:, 2] + r - slot[:, 1], slot[:, 3]]
        return pa.StructArray.from_arrays([pa.array(x) for x in found], names=["sequence_id", "offset"])

    return place("length", "rank")


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (at least ``doc_id`` and the columns of ``PIECES``) with ``sequence_id`` and ``offset``.

    Pieces are numbered within their length in groups dealt out by hash, as very
    many may have one length; a running sum over the groups makes ranks of it.
    """
    pieces = cut_lineage(pieces)
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    groups = max(1, sum(counts.values()) // PIECES_A_TASK)
    dealt = pieces.withColumn("deal", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("deal").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "deal").agg(F.count("*").alias("n")).select(
        "length", "deal", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")
    )
    within = Window.partitionBy("length", "deal").orderBy("doc_id", "piece", "ids_crc32")
    ranked = dealt.withColumn("in_deal", F.row_number().over(within) - 1).join(sizes, ["length", "deal"])
    ranked = ranked.withColumn("rank", F.col("earlier") + F.col("in_deal"))
    placed = ranked.withColumn("place", place_of(places(packing_plan(counts, size))))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def training_sequences(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The sequences themselves: ``sequence_id``, ``ids`` and the documents in them, in order."""
    placed = pack(token_pieces(docs, tokenizer_file, size, with_ids=True), size)
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))  # at most ``size``
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda all_ids, ids: F.concat(all_ids, ids)).alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of the folder's documents goes, at 2048 tokens a sequence."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack(token_pieces(docs, default_tokenizer()))
