"""License notices in documents, found by diagonal voting.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowered.
Every three consecutive words of a document look up the same three words in the
notices below. A hit votes for its diagonal, the place in the document less the
place in the notice: a copy of a notice puts all its votes on one diagonal, and
a word added or left out moves the rest to a neighbouring one. Neighbouring
diagonals are merged, and a merged span counts if its hits, compared word by word,
cover enough of the notice.

Besides, three fixed phrases are counted wherever they stand.

Everything is DataFrame functions. The notices are constants of this module, so
broadcasting them is safe at any size of corpus; only hits are shuffled.

Defined results: a null or empty text has no words, no places and no labels;
repeated rows give repeated results; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hirescope.llm.rows import quoted

#: Phrases and the labels that they stand for.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Short notices and the opening words of long ones, by label.
NOTICES = [
    ("mit", "released under the mit license"),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software"
        " and associated documentation files the software to deal in the software without restriction",
    ),
    ("apache", "licensed under the apache license version 2 0"),
    (
        "apache",
        "you may not use this file except in compliance with the license"
        " you may obtain a copy of the license at",
    ),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    (
        "gpl",
        "this program is free software you can redistribute it and or modify it under the terms of"
        " the gnu general public license as published by the free software foundation",
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification"
        " are permitted provided that the following conditions are met",
    ),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
]

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 3
#: Diagonals this far apart are one copy with words added or left out.
NEIGHBOURS = 3
#: Of a notice's words, how many a span must cover.
MIN_COVER = 0.8

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def rolling_grams(words: Column) -> Column:
    """Each run of ``GRAM`` words with its place; the last ones hold nulls."""
    shifted = [F.slice(words, shift + 1, F.size(words)) for shift in range(GRAM)]
    return F.posexplode(F.arrays_zip(*[s.alias(f"w{i}") for i, s in enumerate(shifted)]))


def notice_grams(docs: DataFrame) -> DataFrame:
    """(label, notice, notice_words, at, gram, gram_words) of every notice."""
    rows = [
        (label, number, len(words), at, words[at : at + GRAM])
        for number, (label, text) in enumerate(NOTICES)
        for words in [text.split()]
        for at in range(len(words) - GRAM + 1)
    ]
    schema = "label string, notice int, notice_words int, at int, gram_words array<string>"
    frame = docs.sparkSession.createDataFrame(rows, schema)
    hashed = F.xxhash64(*[F.col("gram_words")[i] for i in range(GRAM)])
    return frame.withColumn("gram", hashed)


def notice_spans(docs: DataFrame, key: list[str], words: str = "words") -> DataFrame:
    """Verified copies of notices: ``key``, ``label``, ``notice``, ``first``, ``last``, ``cover``.

    ``docs`` has the columns of ``key`` and an array of words. ``first`` and
    ``last`` are the span's outer words, ``cover`` its share of the notice.
    """
    grams = docs.select(*key, rolling_grams(F.col(words)).alias("pos", "g"))
    found = [F.col("g")[f"w{i}"] for i in range(GRAM)]
    grams = grams.select(*key, "pos", F.xxhash64(*found).alias("hash"), F.array(*found).alias("found"))
    same = (F.col("hash") == F.col("gram")) & (F.col("found") == F.col("gram_words"))
    hits = grams.join(F.broadcast(notice_grams(docs)), same)
    diagonal = [*key, "label", "notice", "notice_words", (F.col("pos") - F.col("at")).alias("diagonal")]
    votes = hits.groupBy(*diagonal).agg(
        F.min("pos").alias("first"),
        (F.max("pos") + GRAM - 1).alias("last"),
        F.collect_set("at").alias("places"),  # at most the notice's words
    )
    along = Window.partitionBy(*key, "notice").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(along) > NEIGHBOURS
    numbered = votes.withColumn("new", F.coalesce(gap, F.lit(True)).cast("int"))
    numbered = numbered.withColumn("span", F.sum("new").over(along))
    merged = numbered.groupBy(*key, "label", "notice", "notice_words", "span").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"),
    )
    covered = F.array_distinct(
        F.flatten(F.transform("places", lambda at: F.sequence(at, at + GRAM - 1)))
    )
    cover = F.size(covered) / F.col("notice_words")
    return (
        merged.select(*key, "label", "notice", "first", "last", cover.alias("cover"))
        .where(F.col("cover") >= MIN_COVER)
    )


def phrase_places(words: Column) -> dict[str, Column]:
    """How often the fixed phrases stand in a text, where first and last, and their labels."""
    line = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    any_phrase = f"(?:{'|'.join(PHRASES)})(?= )"
    # Few texts have the word; for the others the searches are skipped.
    there = F.array_contains(words, "license")
    places = F.when(there, F.regexp_count(line, F.lit(f" {any_phrase}"))).otherwise(0)

    def words_before(pattern: str) -> Column:
        before = F.regexp_extract(line, pattern, 1)
        spaces = F.length(before) - F.length(F.replace(before, F.lit(" "), F.lit("")))
        return F.when(there & F.regexp_like(line, F.lit(f" {any_phrase}")), spaces.cast("long"))

    labels = F.array(
        *[F.when(there & F.contains(line, F.lit(f" {p} ")), F.lit(label)) for p, label in PHRASES.items()]
    )
    return {
        "n_base": places.cast("long"),
        "first_word": words_before(f"(?s)^(.*?) {any_phrase}"),
        "last_word": words_before(f"(?s)^(.*) {any_phrase}"),
        "base": F.array_sort(F.array_compact(labels)),
    }


def scan(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Words, places of the phrases, labels and score of each document.

    A document is known by its id and a hash of its text, as ids may repeat.
    ``score`` is the largest share of a notice that stands in the text, 1 where a
    phrase does.
    """
    source = docs.select(quoted(doc_id).alias("doc_id"), quoted(text).alias("text"))
    source = source.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words"))
    spans = notice_spans(source, ["doc_id", "text_hash"])
    by_method = spans.groupBy("doc_id", "text_hash").agg(
        F.collect_set("label").alias("found"), F.max("cover").alias("cover")
    ).select(F.col("doc_id").alias("d"), F.col("text_hash").alias("t"), "found", "cover")
    base = source.select(
        "doc_id",
        "text_hash",
        F.size("words").cast("long").alias("n_words"),
        *[c.alias(name) for name, c in phrase_places(F.col("words")).items()],
    )
    same = F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("t"))
    labels = F.array_sort(F.array_union("base", F.coalesce("found", F.array().cast("array<string>"))))
    return base.join(by_method, same, "left").select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("cover", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document of the folder."""
    return scan(spark.read.parquet(f"{folder}/documents.parquet"))
