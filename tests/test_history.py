"""Reports over the whole log against loops in plain Python."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from hirescope import schemas
from hirescope.operators import history as H
from hirescope.operators.extract import collect_listing_links
from hirescope.operators.skill_pairs import item_pairs
from hirescope.plans import jobs
from hirescope.sources import tables
from tests.bronze_rows import BASE_TIME, INGESTED, bronze_log, payload


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def messages(spark, folder):
    """Valid messages of the log, with their times as numbers."""
    micros = [F.unix_micros(c).alias(c) for c in ("bronze_kafka_timestamp", "bronze_ingested_at")]
    rows = H.valid_messages(tables.read_vacancy_log(spark, folder)).select(
        "vacancy_uid", "source", "vacancy_id", "url", "company_name", *H.TERMS, *micros,
        "bronze_kafka_topic", "bronze_kafka_partition", "bronze_kafka_offset",
    )
    return rows.collect()


def low(value):
    """NULL sorts before everything."""
    return (value is not None, value or 0)


def plain_history(messages):
    versions = {}
    for m in messages:
        key = m.vacancy_uid, m.bronze_kafka_topic, m.bronze_kafka_partition, m.bronze_kafka_offset
        if key not in versions or versions[key].bronze_ingested_at < m.bronze_ingested_at:
            versions[key] = m
    by_vacancy = defaultdict(list)
    for m in versions.values():
        by_vacancy[m.vacancy_uid].append(m)
    result = []
    for uid, rows in by_vacancy.items():
        rows.sort(key=lambda m: (low(m.bronze_kafka_timestamp), low(m.bronze_ingested_at), m.bronze_kafka_offset,
                                 m.bronze_kafka_partition))
        periods = []
        for m in rows:
            terms = tuple(m[t] for t in H.TERMS)
            if not periods or periods[-1][0] != terms:
                periods.append([terms, 0, m.bronze_kafka_timestamp])
            periods[-1][1] += 1
        ends = [p[2] for p in periods[1:]] + [None]
        result += [(uid, i, *p[0], *p[1:], end, i == len(periods))
                   for i, (p, end) in enumerate(zip(periods, ends, strict=True), 1)]
    return result


def history_rows(frame):
    times = [F.unix_micros(c) for c in ("valid_from", "valid_to")]
    rows = frame.select("vacancy_uid", "period_number", *H.TERMS, "versions_count", *times, "is_current")
    return sorted(map(tuple, rows.collect()), key=repr)


def test_history_equals_a_loop_over_versions(spark, folder, messages):
    found = jobs.vacancy_history(spark, folder)
    assert history_rows(found) == sorted(plain_history(messages), key=repr)
    current = found.filter("is_current").select("vacancy_uid", *H.TERMS)
    assert current.exceptAll(jobs.silver_vacancies(spark, folder).select("vacancy_uid", *H.TERMS)).isEmpty()


def test_late_and_repeated_messages_in_history(spark):
    def at(title):
        return payload(source="a", id="1", title=title)

    hours = [BASE_TIME + timedelta(hours=h) for h in (1, 4, 2, 2, 5)]
    log = bronze_log(
        spark, [at("x"), at(" X "), at("x"), at("x"), at("x")], times=[*hours[:4], None], offsets=[1, 2, 3, 3, 4],
        ingested=[INGESTED, INGESTED, INGESTED, INGESTED + timedelta(days=1), INGESTED],
    )
    rows = H.vacancy_history(log).orderBy("period_number").collect()
    assert [(r.title, r.versions_count, r.is_current) for r in rows] == [("x", 3, False), ("X", 1, True)]
    assert rows[0].valid_from is None and rows[0].valid_to == rows[1].valid_from


def test_lifetime_equals_a_loop(spark, folder, messages):
    days = defaultdict(set)
    for m in messages:
        if m.bronze_kafka_timestamp is not None:
            days[m.source, m.vacancy_id].add(datetime.fromtimestamp(m.bronze_kafka_timestamp / 1e6, timezone.utc).date())
    weeks = defaultdict(list)
    for (source, _), seen in days.items():
        first = min(seen)
        weeks[source, first - timedelta(days=first.weekday())].append((max(seen) - first).days)
    expected = sorted((*k, len(v), sum(v) / len(v), sorted(v)[math.ceil(len(v) / 2) - 1], max(v)) for k, v in weeks.items())
    assert sorted(map(tuple, jobs.vacancy_lifetime(spark, folder).collect())) == expected


def test_name_variants(spark):
    def message(vacancy, name, company=None, source="a"):
        return payload(source=source, id=vacancy, company={"id": company, "name": name})

    log = bronze_log(spark, [
        message("1", "Big Co", 5), message("1", "Big Co", 5), message("2", "BIG co", 5), message("3", "big  co"),
        message("4", "Big Co", 5, "b"), message("5", "Alone", 6), message("6", None, 7), message("7", " ", 8),
    ])
    rows = H.company_name_variants(log).collect()
    assert {(r.source, r.name_form, r.company_name, r.vacancies_count) for r in rows} == {
        ("a", "bigco", "Big Co", 1), ("a", "bigco", "BIG co", 1), ("a", "bigco", "big co", 1),
    }
    assert len({r.company_key for r in rows}) == 2


def plain_coverage(listing, links, pages, messages):
    start = {}
    for r in listing:
        start[r.crawl_id] = min(start.get(r.crawl_id, r.at), r.at)
    crawls_of = defaultdict(list)
    for r in links:
        crawls_of[r.url.rstrip("/")].append(start[r.crawl_id])
    hits = defaultdict(set)
    for kind, events in (("fetched", pages), ("landed", messages)):
        for url, at in events:
            before = [s for s in crawls_of[url.rstrip("/")] if s <= at] if url and at is not None else []
            if before:
                hits[kind].add((url.rstrip("/"), max(before)))
    result = {c: [0, 0, 0, []] for c in start}
    for r in sorted(links, key=lambda r: r.link_order):
        key, row = (r.url.rstrip("/"), start[r.crawl_id]), result[r.crawl_id]
        row[0] += 1
        row[1] += key in hits["fetched"]
        row[2] += key in hits["landed"]
        if key not in hits["fetched"]:
            row[3].append(r.url)
    return {c: tuple(row) for c, row in result.items()}


def test_coverage_equals_a_loop(spark, folder, messages):
    listing = tables.read_listing_pages(spark, folder)
    links = collect_listing_links(listing).collect()
    pages = tables.read_detail_pages(spark, folder)
    found = jobs.crawl_coverage(spark, folder).collect()
    expected = plain_coverage(
        listing.select("crawl_id", F.unix_micros("fetched_at").alias("at")).collect(), links,
        [tuple(r) for r in pages.where("http_status < 400").select("url", F.unix_micros("fetched_at")).collect()],
        [(m.url, m.bronze_kafka_timestamp) for m in messages],
    )
    assert {r.crawl_id: (r.links_count, r.fetched_count, r.landed_count, r.missed_urls) for r in found} == expected
    # Links collected by several crawls: pages count for one of them only.
    assert len({r.url for r in links}) < len(links)


def test_crawl_without_links(spark):
    at = BASE_TIME
    listing = spark.createDataFrame([(1, "a", 1, "https://a.example/v", at, "<html></html>")], schemas.LISTING_PAGE_SCHEMA)
    pages = spark.createDataFrame([], schemas.DETAIL_PAGE_SCHEMA)
    (row,) = H.crawl_coverage(listing, pages, bronze_log(spark, ["{}"])).collect()
    assert (row.source, row.links_count, row.missed_urls) == ("a", 0, [])


def test_skill_pairs_equal_a_loop(spark, folder):
    silver = jobs.silver(spark, folder)
    names = {r.skill_key: r.name for r in silver["skills"].collect()}
    size = Counter(r.source for r in silver["vacancies"].select("source").collect())
    lists = defaultdict(set)
    for r in silver["vacancy_skills"].collect():
        lists[r.source, r.vacancy_uid].add(names[r.skill_key])
    single, both = Counter(), Counter()
    for (source, _), skills in lists.items():
        single.update((source, s) for s in skills)
        both.update((source, *pair) for pair in combinations(sorted(skills), 2))
    expected = []
    for (source, a, b), n in both.items():
        x, y = single[source, a], single[source, b]
        expected.append((source, a, b, n, x, y, n / x, n / y, n * size[source] / (x * y)))
    assert sorted(map(tuple, jobs.skill_pairs(spark, folder).collect())) == sorted(expected)


def test_long_lists_are_paired_in_blocks(spark):
    items = [("s", "v1", f"k{i}") for i in range(23)] + [("s", "v2", "k1"), ("s", "v2", "k2"), ("s", "v3", "k9")]
    bridge = spark.createDataFrame(items, "source string, vacancy_uid string, skill_key string")
    counts = {(r.a, r.b): r.vacancies_count for r in item_pairs(bridge, "skill_key", block=4).collect()}
    assert len(counts) == 23 * 22 // 2
    assert {pair for pair, n in counts.items() if n == 2} == {("k1", "k2")}
