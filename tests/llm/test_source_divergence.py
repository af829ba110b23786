"""Source divergence against a plain version that goes through every term."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from hirescope.llm import source_divergence


def plain(rows, least, top):
    count, docs, groups = Counter(), Counter(), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        low = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", low)
        groups[lang].add(source)
        count.update((lang, source, t) for t in terms)
        docs.update((lang, t) for t in set(terms))
    result = []
    for lang, sources in groups.items():
        kept = [t for (at, t), n in docs.items() if at == lang and n >= least]

        def shares(counts, kept=kept):
            total = sum(counts) + 2 * len(kept)
            return [1 + 10**9 * (c + 2) // total for c in counts]

        def d(p, q):
            return (p - q) ** 2 // (p + q)

        p = {s: shares([count[lang, s, t] for t in kept]) for s in sources}
        whole = shares([sum(count[lang, s, t] for s in sources) for t in kept])
        for s in sources:
            pairs = [(-sum(map(d, p[s], p[o])), o) for o in sources if o != s]
            terms = [(-d(x, y), t) for x, y, t in zip(p[s], whole, kept, strict=True) if count[lang, s, t] and x > y]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result += [(lang, s, part, item, -v, rank) for rank, (v, item) in enumerate(found, 1)]
    return sorted(result)


@pytest.mark.parametrize("columns", [512, 3], ids=["one product", "halves and stripes"])
def test_products_count_terms(monkeypatch, columns):
    monkeypatch.setattr(source_divergence, "MOST_COLUMNS", columns)
    deal = np.random.default_rng(1)
    table = deal.integers(0, 4, (60, 7))
    rows, groups = np.nonzero(table)
    found = Counter()
    for part in source_divergence.products(rows, groups, table[rows, groups]):
        for a, i, b, j, terms in zip(*part, strict=True):
            found[tuple(sorted([(a, i), (b, j)]))] += terms
    assert found == Counter(((a, r[a]), (b, r[b])) for r in table for a in range(7) for b in range(a + 1, 7) if r[a] and r[b])


def test_tasks_hand_on_terms_in_parts(monkeypatch):
    monkeypatch.setattr(source_divergence, "MOST_TERMS", 3)
    texts = [b"a b c", b"A d", b"e f", b"a"]
    batch = pa.RecordBatch.from_pydict({"lang": ["x"] * 4, "source": ["s"] * 4, "text": texts})
    parts = [*source_divergence.count_terms(iter([batch]))]
    assert len(parts) == 2
    found = Counter()
    for part in parts:
        found.update(dict(zip(part["term"].to_pylist(), part["n"].to_pylist(), strict=True)))
    assert found == Counter([b"a", b"b", b"c", b"a", b"d", b"e", b"f", b"a"])


def test_equals_the_plain_version(spark):
    deal = random.Random(3)
    words = [f"W{chr(97 + i)}{'é' * (i % 3)}" for i in range(26)] + ["漢字", "İx", "a1b"]
    rows = [
        (" .".join(deal.choices(words, weights=range(1, 30), k=deal.randint(0, 40))), lang, f"s{deal.randint(0, 5)}")
        for lang in ("en", "de", None) for _ in range(40)
    ]
    rows += [(None, "en", "empty"), ("", "fr", None), ("rare words", "fr", "s1"), (None, None, None), *rows[:5]]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(3)
    found = source_divergence.divergence(docs, min_documents=4, top_terms=3)
    assert sorted(map(tuple, found.collect())) == plain(rows, 4, 3)
    assert source_divergence.divergence(docs.limit(0)).count() == 0


def test_shares_of_counts_past_64_bits(spark):
    frame = spark.createDataFrame([(10**14, 3 * 10**14), (0, 7)], "n long, size long")
    found = [r[0] for r in frame.select(source_divergence.share("n", "size")).collect()]
    assert found == [1 + 10**9 * (10**14 + 2) // (3 * 10**14), 1 + 2 * 10**9 // 7]
