"""Encoding into vocabulary pieces, each with the part of the source text it came from.

A text is first normalised: at every position the longest entry of the model's
compiled character map that fits is replaced, white space becomes a visible mark,
and a mark is put in front. For every normalised byte the place of the source
character that made it is kept. Pieces are then merged by rank inside stretches
that no piece of the vocabulary can leave; a stretch is merged once in a worker
and remembered. The kept places turn the ends of each piece into a byte span of
the source text, whatever normalisation did to it.

Supported are byte-pair models that write unknown characters as bytes and have no
user-defined pieces; others raise a ValueError.

Defined results: a null or empty text has no pieces; repeated rows are encoded one
by one; an empty table gives an empty result. Invalid UTF-8 counts as U+FFFD.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hirescope.functions.frames import evaluate_once
from hirescope.llm.rows import packed, quoted

MARK = "▁"  # stands for a space
#: Stretches of text whose pieces a worker remembers before it starts afresh.
MOST_STRETCHES = 400_000

PIECES = "struct<ids: array<int>, starts: array<int>, ends: array<int>>"
DIGESTS = "struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string, n_covered: bigint>"

# Field numbers of the model file, a protocol buffer.
PIECE, TRAINER, NORMALIZER = 1, 2, 3
TEXT, SCORE, TYPE = 1, 2, 3
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
MODEL_TYPE, SUFFIX_MARK, BYTE_PAIRS = 3, 24, 2
CHARACTER_MAP, DUMMY_PREFIX, TRIM_SPACES, ESCAPE_SPACES = 2, 3, 4, 5


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(field number, value) of each field of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, message[at : at + size]
            at += size


class CharacterMap:
    """The compiled map: a trie of source strings in a double array, then their replacements.

    A unit of the array holds the byte that leads to it, how far its children are,
    and whether an entry ends there; the entry's unit holds the replacement's place.
    """

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = compiled[4 + size :]

    def longest(self, text: bytes, start: int) -> tuple[bytes, int] | None:
        """The replacement of the longest entry that ``text`` has at ``start``, and the entry's end."""
        units, found, node = self.units, None, 0
        if not units:
            return None
        for at in range(start, len(text)):
            unit = units[node]
            node ^= (unit >> 10 << (8 if unit & 512 else 0)) ^ text[at]
            unit = units[node]
            if unit & 0x800000FF != text[at]:
                break
            if unit & 256:
                found = units[node ^ (unit >> 10 << (8 if unit & 512 else 0))] & 0x7FFFFFFF, at + 1
        if found is None:
            return None
        return self.replacements[found[0] : self.replacements.index(b"\0", found[0])], found[1]


class Remembered(dict[str, tuple[bytes, bytes, str]]):
    """Values by key, made when first asked for."""

    def __init__(self, make: Callable[[str], tuple[bytes, bytes, str]]):
        super().__init__()
        self.make = make

    def __missing__(self, key: str) -> tuple[bytes, bytes, str]:
        self[key] = value = self.make(key)
        return value


class PieceModel:
    """A model file's vocabulary and rules."""

    def __init__(self, model: bytes):
        read = [*fields(model)]
        trainer, rules = ({k: v for n, part in read if n == which for k, v in fields(part)}
                          for which in (TRAINER, NORMALIZER))
        pieces = [dict(fields(part)) for n, part in read if n == PIECE]
        kinds = {p.get(TYPE, NORMAL) for p in pieces}
        if trainer.get(MODEL_TYPE) != BYTE_PAIRS or BYTE not in kinds:
            raise ValueError("only byte-pair models with byte pieces are supported")
        if trainer.get(SUFFIX_MARK) or kinds - {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError("marks at word ends and user-defined or unused pieces are not supported")
        self.ids, self.ranks, self.bytes = {}, {}, {}
        for i, p in enumerate(pieces):
            text = p[TEXT].decode()
            if p.get(TYPE, NORMAL) == NORMAL:
                self.ids[text] = i
                self.ranks[text] = -struct.unpack("<f", p.get(SCORE, bytes(4)))[0]
            elif p.get(TYPE) == BYTE:
                self.bytes[int(text[1:-1], 16)] = i
        self.map = CharacterMap(rules.get(CHARACTER_MAP, b""))
        self.prefix, self.trim = rules.get(DUMMY_PREFIX, 1), rules.get(TRIM_SPACES, 1)
        self.space = (MARK if rules.get(ESCAPE_SPACES, 1) else " ").encode()
        self.stretches = re.compile(self._stretch_pattern()).findall
        self.known = Remembered(self._encoded)
        self.library = SentencePieceProcessor(model_proto=model)

    def _stretch_pattern(self) -> str:
        """Stretches that begin with marks, if no piece has a mark after something else.

        Line ends part stretches too where they are in no longer piece.
        """
        if any(re.search(f"[^{MARK}]{MARK}", piece) for piece in self.ids):
            return r"(?s).+"
        if any("\n" in piece[1:] or "\n" in piece[:-1] for piece in self.ids):
            return rf"{MARK}*[^{MARK}]+|{MARK}+"
        return rf"\n|{MARK}*[^{MARK}\n]+|{MARK}+"

    def normalized(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the place in ``text``."""
        if not text:
            return b"", np.zeros(1, np.int64)
        if self.map.units or self.trim:
            return self._mapped(text)
        line = np.frombuffer(text, np.uint8)
        places = np.arange(len(line))
        characters = np.maximum.accumulate(np.where(line & 0xC0 == 0x80, 0, places))
        places = np.repeat(characters, np.where(line == 32, len(self.space), 1))
        front = self.space if self.prefix else b""
        return front + text.replace(b" ", self.space), np.concatenate([[0] * len(front), places, [len(line)]])

    def _mapped(self, text: bytes) -> tuple[bytes, np.ndarray]:
        parts: list[tuple[bytes, int]] = []
        at, after_space = 0, bool(self.trim)
        while at < len(text):
            new, end = self.map.longest(text, at) or (None, at + 1)
            if new is None:
                while end < len(text) and text[end] & 0xC0 == 0x80:
                    end += 1
                new = text[at:end]
            if after_space:
                new = new.lstrip(b" ")
            if new:
                parts.append((new, at))
                after_space = bool(self.trim) and new.endswith(b" ")
            at = end
        parts = [(new.replace(b" ", self.space), place) for new, place in parts]
        last = len(text)
        while self.trim and parts and parts[-1][0].endswith(self.space):
            new, last = parts.pop()
            if new := new.removesuffix(self.space):
                parts.append((new, last))
        if not parts:
            return b"", np.zeros(1, np.int64)
        if self.prefix:
            parts.insert(0, (self.space, parts[0][1] if self.trim else 0))
        places = np.repeat([place for _, place in parts], [len(new) for new, _ in parts])
        return b"".join(new for new, _ in parts), np.append(places, last)

    def merged(self, stretch: str) -> list[str]:
        """The pieces of a stretch: of all neighbours the best-ranked pair is joined, then the next."""
        parts = list(stretch)
        after, before = [*range(1, len(parts) + 1)], [*range(-1, len(parts) - 1)]
        ranks = self.ranks
        pairs = [(ranks[a + b], i, a + b) for i, (a, b) in enumerate(pairwise(parts)) if a + b in ranks]
        heapify(pairs)
        while pairs:
            _, left, piece = heappop(pairs)
            right = after[left]
            if not parts[left] or right == len(parts) or parts[left] + parts[right] != piece:
                continue  # one of the two has been joined to something else
            parts[left], parts[right] = piece, ""
            after[left] = following = after[right]
            if following < len(parts):
                before[following] = left
                if (pair := piece + parts[following]) in ranks:
                    heappush(pairs, (ranks[pair], left, pair))
            if (first := before[left]) >= 0 and (pair := parts[first] + piece) in ranks:
                heappush(pairs, (ranks[pair], first, pair))
        return [part for part in parts if part]

    def _encoded(self, stretch: str) -> tuple[bytes, bytes, str]:
        """A stretch's ids, their lengths in bytes, and the ids as decimals."""
        ids, lengths = [], []
        for piece in self.merged(stretch):
            raw = piece.encode()
            if (number := self.ids.get(piece)) is None:
                ids += [self.bytes[b] for b in raw]
                lengths += [1] * len(raw)
            else:
                ids.append(number)
                lengths.append(len(raw))
        return array("i", ids).tobytes(), array("i", lengths).tobytes(), ",".join(map(str, ids))

    def encode(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, str]:
        """Ids, the starts and ends of their source spans, and the ids as decimals with commas."""
        text = (text or b"").decode("utf-8", "replace").encode()
        line, places = self.normalized(text)
        if len(self.known) > MOST_STRETCHES:
            self.known.clear()
        found = [*map(self.known.__getitem__, self.stretches(line.decode()))]
        all_ids, all_lengths, decimals = zip(*found, strict=True) if found else ((), (), ())
        ids, lengths = (np.frombuffer(b"".join(x), np.int32) for x in (all_ids, all_lengths))
        ends = np.cumsum(lengths, dtype=np.int64)
        return ids, places[ends - lengths], places[ends], ",".join(decimals)


@lru_cache(maxsize=1)
def piece_model(model: bytes) -> PieceModel:
    """Kept from task to task, with the stretches that it knows."""
    return PieceModel(model)


def encode_texts(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """The documents as ``row``, and in ``pieces`` their ids with starts and ends in bytes.

    The model's file is read here and sent along, so workers needn't have it.
    """
    model = Path(model_file).read_bytes()

    @F.arrow_udf(PIECES)
    def pieces(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            rows = [piece_model(model).encode(t.as_py())[:3] for t in batch]
            lists = [pa.array([r[i] for r in rows], pa.list_(pa.int32())) for i in range(3)]
            yield pa.StructArray.from_arrays(lists, names=["ids", "starts", "ends"])

    return evaluate_once(packed(docs, pieces=pieces(quoted(text).cast("binary"))))


def decode_ids(rows: DataFrame, model_file: str, ids: str = "ids") -> DataFrame:
    """The rows with ``text``, read back from a column of id lists."""
    model = Path(model_file).read_bytes()

    @F.arrow_udf("string")
    def texts(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in lists:
            yield pa.array([piece_model(model).library.decode(x.as_py() or []) for x in batch], pa.string())

    return rows.withColumn("text", texts(quoted(ids)))


def piece_digests(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """The documents as ``row``, and in ``digest`` what tells whether two encodings agree.

    ``n_covered`` counts the source bytes inside the pieces' spans: all of them,
    unless normalisation dropped white space.
    """
    model = Path(model_file).read_bytes()

    @F.arrow_udf(DIGESTS)
    def digests(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = piece_model(model)
        for batch in texts:
            rows = []
            for t in batch:
                ids, starts, ends, decimals = pieces.encode(t.as_py())
                decoded = pieces.library.decode(ids.tolist())
                hashes = [hashlib.sha256(x.encode()).hexdigest() for x in (decimals, decoded)]
                rows.append((len(ids), *hashes, int((ends - starts).sum())))
            columns = [*zip(*rows, strict=True)] or [()] * 4
            types = [pa.int64(), pa.string(), pa.string(), pa.int64()]
            arrays = [pa.array(c, kind) for c, kind in zip(columns, types, strict=True)]
            yield pa.StructArray.from_arrays(
                arrays, names=["n_tokens", "ids_sha256", "decoded_sha256", "n_covered"]
            )

    return evaluate_once(packed(docs, digest=digests(quoted(text).cast("binary"))))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digests of the pieces of every document of the folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return piece_digests(docs, default_model()).select("row.doc_id", "digest.*")
