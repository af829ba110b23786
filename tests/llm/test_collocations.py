"""Collocations against a plain version that counts every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from hirescope.llm import collocations


def plain(rows, top, least):
    counts = {}
    for text, lang in rows:
        n = counts.setdefault(lang or "und", Counter())
        low = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            n.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    result = []
    for lang, n in counts.items():
        total = sum(c for p, c in n.items() if len(p) == 1)
        often = {p: c for p, c in n.items() if c >= least and len(p) > 1}
        hidden = {
            p[i:j] for p, c in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and 100 * c >= 80 * n[p[i:j]]
        }
        rows = []
        for p, a in often.items():
            if p not in hidden:
                cuts = ((2000000 * a // (n[p[:k]] + n[p[k:]]), k) for k in range(1, len(p)))
                score, k = min(cuts)
                rows.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        result += [(lang, rank, p.decode(), -a, left, right, total, -s)
                   for rank, (s, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(result)


def corpus(seed):
    deal = random.Random(seed)
    words = [*"abcdefghijklmnop", "É", "漢字", "x-y", "Q"]
    fixed = ["a b c", "New York City Hall", "b\tc  d", "of the", "é É"]
    rows = []
    for lang, n in (("en", 250), ("de", 120), (None, 60)):
        for _ in range(n):
            parts = [deal.choice(fixed) if deal.random() < 0.4 else deal.choices(words, weights=range(20, 0, -1))[0]
                     for _ in range(deal.randint(0, 25))]
            rows.append(("".join(p + deal.choices([" ", ", ", "\n", "  ", "!? "], [20, 1, 1, 2, 1])[0] for p in parts), lang))
    return [*rows, (None, "en"), ("", None), (None, "fr"), *rows[:9]]


def test_stretches_cut_no_phrase(monkeypatch):
    texts = [text.encode() for text, _ in corpus(1) if text]
    whole = [*collocations.stretches(texts)]
    monkeypatch.setattr(collocations, "STRETCH", 50)
    parts = [*collocations.stretches(texts)]
    assert len(whole) == 1 and len(parts) > 50
    assert b"\n".join(parts) == whole[0]


@pytest.mark.parametrize(("top", "bits"), [(10, 27), (25, 15), (400, 27)], ids=["pruned", "crowded bitmap", "all"])
def test_equals_the_plain_version(spark, top, bits):
    rows = corpus(top)
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    found = sorted(map(tuple, collocations.collocations(docs, top=top, min_count=5, bits=bits).collect()))
    assert found == plain(rows, top, 5)


def test_goes_lower_when_the_best_pairs_drop_out(spark, monkeypatch):
    monkeypatch.setattr(collocations, "ROUNDS", (1, None))
    rows = [("one two three four. " * 9 + "five six seven. " * 8 + "f a, g a, h a. " * 7, "en")]
    docs = spark.createDataFrame(rows, "text string, lang string")
    found = sorted(map(tuple, collocations.collocations(docs, top=4, min_count=5).collect()))
    assert found == plain(rows, 4, 5)
    assert collocations.collocations(docs.limit(0)).count() == 0
