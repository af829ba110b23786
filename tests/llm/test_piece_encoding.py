"""Piece encoding against the sentencepiece library, for several ways to normalise."""

from __future__ import annotations

import hashlib
import random
from pathlib import Path

import pytest
import sentencepiece

from hirescope.llm import piece_encoding
from tests.llm.odd_texts import SCHEMA, rows

MODEL = Path(piece_encoding.default_model()).read_bytes()
SIGNS = [*" \n\t▁aehnotTHE.,é漢字😀ſﬁ①Ａ́\x00", "  ", "   ", "the", "<s>", "tion"]


def with_rules(name: str, trim: bool) -> bytes:
    """The model with the character map of another rule; a field given twice is merged."""
    rules = sentencepiece.SentencePieceNormalizer(rule_name=name).serialized_normalizer_spec()
    rules += b"\x20\x01" * trim
    return MODEL + b"\x1a" + bytes([len(rules) & 127 | 128, len(rules) >> 7 & 127 | 128, len(rules) >> 14]) + rules


@pytest.mark.parametrize("model", [
    MODEL, with_rules("nmt_nfkc", False), with_rules("nmt_nfkc", True), with_rules("nfkc_cf", True),
], ids=["given", "nfkc", "nfkc trimmed", "folded"])
def test_ids_and_spans_equal_the_library(model):
    own, deal = piece_encoding.PieceModel(model), random.Random(7)
    texts = ["", " ", "▁", "a" * 3000, " " * 100, *("".join(deal.choices(SIGNS, k=12)) for _ in range(3000))]
    for text in texts:
        ids, starts, ends, decimals = own.encode(text.encode())
        expected = own.library.encode(text, return_type="proto").pieces
        assert [*zip(ids.tolist(), starts.tolist(), ends.tolist(), strict=True)] == [
            (p.id, p.begin, p.end) for p in expected
        ]
        assert decimals == ",".join(str(p.id) for p in expected)


def test_documents_with_odd_rows(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    model = piece_encoding.default_model()
    library = piece_encoding.PieceModel(MODEL).library
    encoded = piece_encoding.encode_texts(docs, model).select("row.*", "pieces.*")
    assert encoded.columns == [*docs.columns, "ids", "starts", "ends"]
    for row in piece_encoding.decode_ids(encoded.withColumnRenamed("text", "given"), model).collect():
        given = row.given or ""
        assert row.ids == library.encode(given)
        assert row.text == given
        assert sum(e - s for s, e in zip(row.starts, row.ends, strict=True)) == len(given.encode())
    for row in piece_encoding.piece_digests(docs, model).select("row.text", "digest.*").collect():
        ids = library.encode(row.text or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert piece_encoding.piece_digests(docs.limit(0), model).count() == 0


def test_other_models_are_refused():
    words = b"\x12\x02\x18\x03"  # the trainer's field again, naming another kind of model
    with pytest.raises(ValueError, match="byte-pair"):
        piece_encoding.PieceModel(MODEL + words)
