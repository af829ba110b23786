"""Document operators against plain versions of what they compute."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hirescope.llm import (
    decontamination,
    license_scan,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    repeated_passages,
)
from tests.llm.odd_texts import SCHEMA, rows, sentence


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).cache()


def keyed(result):
    return sorted(map(tuple, result), key=str)


def test_repeated_words_and_measures():
    assert quality_rules.measure(b"a b c x a b c") == (7, 7, 0, 0, 6, 1)
    assert quality_rules.measure("é# é#\n \né# é#".encode())[:4] == (4, 8, 4, 1)
    assert quality_rules.measure(None) == quality_rules.measure(b"") == (0,) * 6


def test_quality_rules_keep_columns_and_clean_documents(docs):
    kept = quality_rules.passing_documents(docs)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == {4, 5, 6, 7, 8, 10, 11, None}
    assert quality_rules.passing_documents(docs.limit(0)).count() == 0


def test_bad_host_loses_documents_that_break_any_rule(spark):
    bad = [(i, "x! " * 60, "bad") for i in range(40)]
    good = [(100 + i, sentence(i, 80), f"good{i % 5}") for i in range(40)]
    symbols = " ".join(w + "#" for w in sentence(99, 80).split())
    frame = spark.createDataFrame([*bad, *good, (200, symbols, "bad"), (201, symbols, "good1"),
                                   (202, sentence(98, 80), "bad")], "doc_id long, text string, source string")
    kept = {r.doc_id for r in quality_rules.passing_documents(frame).collect()}
    assert kept == {100 + i for i in range(40)} | {201, 202}


def test_hosts_far_above_the_others_are_bad(spark):
    def hosts(rates):
        return [(f"host{i}", k < 100 * rate) for i, rate in enumerate(rates) for k in range(100)]

    def bad(rates):
        frame = spark.createDataFrame(hosts(rates), "host string, failed boolean")
        return {r.host for r in quality_rules.bad_hosts(frame).collect()}

    usual = [0.08, 0.1, 0.12, 0.1, 0.09, 0.11, 0.15, 0.05]
    assert bad([*usual, 0.65, 0.3]) == {"host8"}
    assert bad(usual) == bad([0.6] * 8) == bad([]) == set()
    assert bad([0.1, 0.3, 0.5, 0.7, 0.2, 0.6, 0.4, 0.65]) == set()


def jaccard_classes(texts):
    def shingles(text):
        words = text.split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}

    sets = {t: shingles(t) for t in set(texts.values())}
    root = {t: t for t in sets}
    links = Counter()
    for a in sets:
        for b in sets:
            if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links.update([a, b])
                old, new = root[b], root[a]
                root = {t: new if r == old else r for t, r in root.items()}
    smallest = defaultdict(lambda: 1 << 60)
    for key, text in texts.items():
        smallest[root[text]] = min(smallest[root[text]], key)
    return sorted((key, smallest[root[t]], links[t]) for key, t in texts.items())


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    texts = {}
    for group in range(12):
        words = sentence(group, 40 + 25 * group).split()
        for copy in range(1 + group % 5):
            for change in range(copy):
                words[(7 * change + 11 * copy) % len(words)] = f"new{copy}"
            texts[len(texts)] = " ".join(words)
    texts |= {100: "", 101: "few words", 102: "few words", 103: texts[5]}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = near_duplicates.duplicate_classes(frame).select("doc_id", "class_id", "n_links")
    assert keyed(found.collect()) == keyed(jaccard_classes(texts))


def test_blocks_of_a_large_group_find_the_same_links():
    import pyarrow as pa

    words = sentence(1, 120).split()
    texts = [" ".join([*words[:k], f"x{k}", *words[k + 1 :]]).encode() for k in range(0, 60, 5)]

    def table(chosen, blocks, i, j):
        n = len(chosen)
        return pa.table({"node": [b"%03d" % k for k in chosen], "text": [texts[k] for k in chosen],
                         "block": blocks, "i": [i] * n, "j": [j] * n})

    everything = range(len(texts))
    whole = near_duplicates.links_of_blocks(table(everything, [0] * len(texts), 0, 0))
    links = Counter(dict(zip(whole["node"].to_pylist(), whole["links"].to_pylist())))
    halves = [k % 2 for k in everything]
    parts = Counter()
    for i, j in ((0, 0), (0, 1), (1, 1)):
        chosen = [k for k in everything if halves[k] in (i, j)]
        found = near_duplicates.links_of_blocks(table(chosen, [halves[k] for k in chosen], i, j))
        parts.update(dict(zip(found["node"].to_pylist(), found["links"].to_pylist())))
    assert links == parts and sum(links.values())


def test_one_document_of_each_class_stays(docs):
    left = near_duplicates.without_near_duplicates(docs)
    assert left.schema == docs.schema
    assert keyed([r.doc_id] for r in left.collect()) == keyed([[i] for i in (0, 3, 4, 7, 8, 9, 10, 11, None)])
    assert near_duplicates.duplicate_classes(docs.limit(0)).count() == 0


def without_repeats(texts, length):
    seen = Counter(t[s : s + length] for t in texts for s in range(len(t) - length + 1))
    for text in texts:
        gone = {b for s in range(len(text) - length + 1) if seen[text[s : s + length]] > 1 for b in range(s, s + length)}
        rest = bytes(b for at, b in enumerate(text) if at not in gone)
        yield len(gone), sum(at - 1 not in gone for at in gone), hashlib.sha256(rest).hexdigest()


def test_repeated_passages_equal_brute_force(docs):
    source = docs.where("doc_id < 11").dropDuplicates(["doc_id"])
    texts = {r.doc_id: (r.text or "").encode() for r in source.collect()}
    found = repeated_passages.repeats(source).select("node", "rest.n_removed", "rest.n_spans", "rest.sha256")
    found = {bytes(r.node): tuple(r)[1:] for r in found.collect()}
    for text, expected in zip(texts.values(), without_repeats(list(texts.values()), 400), strict=True):
        whole = (0, 0, hashlib.sha256(text).hexdigest())
        assert found.get(hashlib.md5(text).digest(), whole) == expected
    left = repeated_passages.without_repeats(docs)
    assert left.columns == docs.columns and left.count() == docs.count()


def test_copies_of_a_text_add_no_spans(spark, monkeypatch):
    gathered = {}
    by_text = repeated_passages.spans_by_text

    def kept(spans, name):
        gathered[name] = by_text(spans, name)
        return gathered[name]

    monkeypatch.setattr(repeated_passages, "spans_by_text", kept)
    docs = spark.createDataFrame([(i, sentence(5, 300)) for i in range(20)], "doc_id long, text string")
    assert repeated_passages.repeats(docs).count() == 1
    (spans,) = [r.whole for r in gathered["whole"].collect()]
    assert len(spans) == len(set(spans)) == len(repeated_passages.anchored_runs(sentence(5, 300).encode())[0])


def test_large_groups_of_runs_are_spread(spark, monkeypatch):
    runs = spark.createDataFrame([(k % 5 and 7, k) for k in range(400)], "key long, lo int")
    groups = runs.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 100")
    for share in (0.5, 2):  # with and without a large group
        monkeypatch.setattr(repeated_passages, "LARGE_SHARE", share)
        found = repeated_passages.runs_in(runs, groups, ["key"])
        assert keyed(found.collect()) == keyed((7, k) for k in range(400) if k % 5)


def test_texts_are_sorted_a_few_at_a_time(monkeypatch):
    monkeypatch.setattr(repeated_passages, "spans_of", lambda rows, length: sum(len(r[-1]) for r in rows))
    rows = [{"key": k, "i": 0, "j": 0, "text": b"x" * 1000} for k in range(1000)]
    sizes = list(repeated_passages.repeated_spans(iter([pa.RecordBatch.from_pylist(rows)]), 400))
    assert sum(sizes) == 1_000_000 and max(sizes) < 300_000


def test_a_cut_inside_a_character_leaves_valid_text(spark):
    passage = sentence(5, 120)
    # The first characters differ, but their last bytes are the same.
    docs = spark.createDataFrame([(1, "one é" + passage), (2, "two ĩ" + passage)], "doc_id long, text string")
    assert keyed(repeated_passages.without_repeats(docs).collect()) == [(1, "one "), (2, "two ")]


def test_packing_is_an_exact_round_trip(docs):
    file = packing.default_tokenizer()
    placed = packing.pack(packing.token_pieces(docs, file, 64, with_ids=True), 64).collect()
    tokenizer = Tokenizer.from_file(file)
    expected = []
    for row in docs.collect():
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0]
        for piece, at in enumerate(range(0, len(ids), 64)):
            raw = b"".join(i.to_bytes(4, "little") for i in ids[at : at + 64])
            expected.append((row.doc_id, piece, at, len(raw) // 4, zlib.crc32(raw), raw))
    assert keyed(tuple(r)[:5] + (bytes(r.ids),) for r in placed) == keyed(expected)
    sequences = defaultdict(list)
    for row in placed:
        sequences[row.sequence_id].append((row.offset, row.length))
    for parts in sequences.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 64
    assert packing.pack(packing.token_pieces(docs.limit(0), file)).count() == 0


def test_words_are_encoded_like_the_whole_text_and_kept_once():
    tokens = packing.TokenIds(Path(packing.default_tokenizer()).read_text(encoding="utf-8"))
    words = ["it's", "Ⱥrbol", "İki", "x2", "\x1cé", "a\xa0b", "<|endoftext|"]
    texts = [a + mark + b for a in words for b in words for mark in ",;:!?"]
    for text in texts:
        ids = tokens.whole.encode(text, add_special_tokens=False).ids
        assert tokens.encode(text) == np.array(ids, "<u4").tobytes()
    kept = sum(len(x) for x in vars(tokens).values() if isinstance(x, dict))
    assert kept < 60  # not what stands between spaces, of which there are more


def test_packing_plan_wastes_nothing_where_that_is_possible():
    plan = packing.packing_plan({7: 10, 3: 10, 5: 6, 2: 5}, 10)
    assert sum(times for times, _ in plan) == 14
    assert packing.packing_plan({}, 10) == []


def fewest_bins(lengths, size):
    """Tries every way to place the pieces one by one."""
    best = len(lengths)

    def place(at, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if at == len(lengths):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= lengths[at]}:
            rest = [*rooms]
            rest.remove(room)
            place(at + 1, [*rest, room - lengths[at]])
        place(at + 1, [*rooms, size - lengths[at]])

    place(0, [])
    return best


def test_packing_plan_needs_no_more_sequences_than_trying_everything():
    random = Random(1)
    for _ in range(300):
        size = random.choice([10, 20, 50, 100])
        lengths = [random.randint(1, size // random.choice([1, 2])) for _ in range(random.randint(1, 9))]
        plan = packing.packing_plan(Counter(lengths), size)
        assert all(sum(filling) <= size for _, filling in plan)
        assert sorted(n for times, filling in plan for n in filling * times) == sorted(lengths)
        assert packing.fewest_sequences(Counter(lengths), size) <= fewest_bins(lengths, size)
        assert packing.sequences_in(plan) == fewest_bins(lengths, size)


def test_search_beats_the_best_fit_packing():
    lengths = Counter([6, 6, 5, 3, 3, 2, 2, 2])
    assert packing.sequences_in(packing.best_fit_plan(lengths, 10)) == 4
    assert packing.sequences_in(packing.packing_plan(lengths, 10)) == 3


def test_search_ends_where_many_fillings_are_dominated():
    lengths = Counter({n: 5 + 3500 // (1 + abs(n - 308)) for n in range(120, 520)})
    plan = packing.packing_plan(lengths)
    assert packing.sequences_in(plan) <= packing.sequences_in(packing.best_fit_plan(lengths, packing.SEQUENCE_TOKENS))


def test_search_keeps_the_fillings_of_one_step_only(monkeypatch):
    alive, most, filled = WeakSet(), [], packing.filled_sequences

    def counted(*given):
        fillings = filled(*given)
        alive.add(fillings)
        most.append(len(alive))
        return fillings

    monkeypatch.setattr(packing, "filled_sequences", counted)
    random = Random(5)
    packing.packing_plan(Counter(random.randint(300, 1500) for _ in range(400)))
    assert len(most) > 20
    assert max(most) <= 2


def test_packing_plan_of_very_short_pieces():
    plan = packing.packing_plan({1: 5000, 2: 3000})
    assert sum(times for times, _ in plan) == 6  # 11,000 tokens
    used = Counter()
    for times, filling in plan:
        assert sum(filling) <= packing.SEQUENCE_TOKENS
        used.update({n: k * times for n, k in Counter(filling).items()})
    assert used == {1: 5000, 2: 3000}


def test_shorter_passages_counted_in_words(spark):
    long, short = sentence(41, 52), "notwithstanding " * 20
    rows = [(i, f"{sentence(50 + i, 60)}\n{passage}\n{sentence(60 + i, 60)}")
            for i, passage in enumerate([long, long, short, short])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = {r.doc_id: r.text for r in repeated_passages.without_repeats(docs, length=200, over_words=50).collect()}
    assert 200 < len(long) < repeated_passages.LENGTH
    assert all(long not in left[i] and len(rows[i][1]) - len(left[i]) - len(long) in (0, 1, 2, 3) for i in (0, 1))
    assert [left[i] for i in (2, 3)] == [text for _, text in rows[2:]]


def test_decontamination_finds_reworded_items_and_leaves_others(spark):
    items = [(i, sentence(1000 + i, 16 + 4 * i)) for i in range(10)] + [(98, None), (99, "not there")]
    corpus = [(i, sentence(i, 150)) for i in range(60)]
    for i, item in items[:10]:
        words = item.split()
        words[3] = "other"  # one word changed
        corpus.append((100 + i, f"{sentence(i, 50)} {' '.join(words)}. {sentence(i + 500, 40)}"))
    corpus += [(200, None), (201, "")]
    docs = spark.createDataFrame(corpus, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.leaks(docs, benchmark).select("doc_id", "item_id")
    assert keyed(found.collect()) == keyed((100 + i, i) for i in range(10))
    assert decontamination.without_leaks(docs, benchmark).count() == len(corpus) - 10
    assert decontamination.leaks(docs, benchmark.limit(0)).count() == 0


def test_short_items_and_scripts_without_spaces(spark):
    items = [("a", "Answer: forty two indeed"), ("b", "今天天气很好我们去公园散步吧"), ("c", "two"), ("d", " ")]
    texts = [
        ("x", "It says: answer forty-two, indeed!"), ("y", "answer indeed forty"), (None, "两个"),
        ("z", f"{sentence(3, 40)} 昨天今天天气很好我们去公园散步了 {sentence(4, 40)}"),
    ]
    docs = spark.createDataFrame(texts, "doc_id string, text string")
    found = decontamination.leaks(docs, spark.createDataFrame(items, "item_id string, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [("x", "a"), ("x", "c"), ("z", "b")]


def test_packing_keeps_text_ids(spark):
    docs = spark.createDataFrame([("a-1", "one two"), (None, "three")], "doc_id string, text string")
    placed = packing.pack(packing.token_pieces(docs, packing.default_tokenizer())).collect()
    assert {r.doc_id for r in placed} == {"a-1", None}


def test_license_phrases_and_notices(spark):
    texts = [
        (1, "The MIT License; mit license"), (2, "General\npublic license"), (3, None), (4, ""),
        (5, "Licensed under CC BY-NC 4.0."),
        (6, "Redistribution and use in source and also binary forms, with or without modification, "
            "are permitted provided that the following conditions are met"),
        (7, "commit license"),
    ]
    found = license_scan.scan(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in found}
    assert got == {
        1: (5, 2, 1, 3, "mit", "mit"), 2: (3, 1, 0, 0, "gpl", "gpl"), 3: (0, 0, None, None, "", ""),
        4: (0, 0, None, None, "", ""), 5: (7, 0, None, None, "", "cc-by-nc"), 6: (22, 0, None, None, "", "bsd"),
        7: (2, 0, None, None, "", ""),
    }


def test_classifier_on_held_out_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    scores = quality_classifier.document_quality_scores(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality IS NOT NULL")
    held = scores.where("held_out").join(labels, "doc_id")
    assert held.agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0] > 0.93


def test_classifier_without_labels_or_text(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, label int")
    assert [r.score for r in quality_classifier.score_documents(docs, labels).collect()] == [0.5] * 3


def test_copies_are_sampled_one_by_one(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(quality_classifier, "MAX_LABELLED", 500)
    monkeypatch.setattr(quality_classifier, "Network", lambda x, y, calibration: sizes.append(len(x)))
    features = F.lit(bytes(4 * quality_classifier.FEATURES)).alias("features")
    quality_classifier.fit(spark.range(2000).select(F.col("id").alias("doc_id"), features, F.lit(1).alias("label")))
    assert len(sizes) == 1 and 400 < sizes[0] < 600
