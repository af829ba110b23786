"""What the whole log tells beyond the current state: terms over time, lifetimes, crawls.

These reports read every valid message, superseded versions included. They parse the
log once and shuffle only the few columns that they need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.columns import utc_date
from hirescope.operators import normalize as N
from hirescope.operators.extract import collect_listing_links

TERMS = (
    "title", "company_key", "remote", "salary_from", "salary_to", "salary_currency", "salary_period",
)


def valid_messages(bronze: DataFrame) -> DataFrame:
    """Every message that can become a vacancy, cleaned, typed and keyed."""
    return N.flatten(N.parse_payloads(bronze)).filter(N.is_valid())


def vacancy_history(bronze: DataFrame) -> DataFrame:
    """One row per period in which a vacancy's terms stayed the same, oldest first.

    Versions stand in the order that also picks the current one. A message that landed
    repeatedly is one version. Where any term differs from the version before, NULL
    being equal to NULL, a period begins; counts and ends follow from the next beginning.
    """
    vacancy = ["vacancy_uid", "source", "vacancy_id"]
    position = ["bronze_kafka_topic", "bronze_kafka_partition", "bronze_kafka_offset"]
    landed = F.max(F.struct("bronze_ingested_at", "bronze_kafka_timestamp", *TERMS)).alias("version")
    # Dealt by vacancy first, so that neither the grouping nor the windows shuffle again.
    messages = valid_messages(bronze).select(*vacancy, *position, "bronze_ingested_at", "bronze_kafka_timestamp", *TERMS)
    versions = messages.repartition("vacancy_uid").groupBy(*vacancy, *position).agg(landed)
    versions = versions.select(*vacancy, *position, "version.*")

    in_order = Window.partitionBy("vacancy_uid").orderBy(*[F.col(c).asc_nulls_first() for c in N.VERSION_COLUMNS])
    number = F.row_number().over(in_order)
    same = F.lit(True)
    for term in TERMS:
        same = same & F.lag(term).over(in_order).eqNullSafe(F.col(term))
    marked = versions.select(
        *vacancy, *TERMS, F.col("bronze_kafka_timestamp").alias("valid_from"), number.alias("_number"),
        F.count(F.lit(1)).over(Window.partitionBy("vacancy_uid")).alias("_versions"),
        (~same | (number == 1)).alias("_begins"),
    )
    periods = Window.partitionBy("vacancy_uid").orderBy("_number")
    following = F.lead("_number").over(periods)
    return marked.filter("_begins").select(
        *vacancy,
        F.row_number().over(periods).alias("period_number"),
        *TERMS,
        (F.coalesce(following, F.col("_versions") + 1) - F.col("_number")).cast("bigint").alias("versions_count"),
        "valid_from",
        F.lead("valid_from").over(periods).alias("valid_to"),
        following.isNull().alias("is_current"),
    )


def crawl_days(bronze: DataFrame) -> DataFrame:
    """The days of each vacancy's first and last message, superseded ones included."""
    day = utc_date("bronze_kafka_timestamp")
    seen = valid_messages(bronze).filter(F.col("bronze_kafka_timestamp").isNotNull())
    return seen.groupBy("source", "vacancy_id").agg(F.min(day).alias("first"), F.max(day).alias("last"))


def open_vacancies_daily(bronze: DataFrame) -> DataFrame:
    """Per source and day, how many vacancies are open, and how many opened and closed.

    A vacancy counts from its first to its last day and closes the day after. Days without
    a change are filled in between the changes, so the calendar needs no join.
    """
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    changes = crawl_days(bronze).select("source", F.inline(F.array(
        F.struct(F.col("first").alias("day"), one.alias("opened"), none.alias("closed")),
        F.struct(F.date_add("last", 1).alias("day"), none.alias("opened"), one.alias("closed")),
    )))
    daily = changes.groupBy("source", "day").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    in_order = Window.partitionBy("source").orderBy("day")
    standing = daily.withColumns({
        "open_count": F.sum(F.col("opened") - F.col("closed")).over(in_order),
        "next": F.lead("day").over(in_order),
    }).filter("next IS NOT NULL")  # the last change is the day after the source's last one
    days = standing.withColumn("date", F.explode(F.sequence("day", F.date_sub("next", 1))))
    return days.select(
        "source",
        F.col("date").alias("day"),
        "open_count",
        F.when(F.col("date") == F.col("day"), F.col("opened")).otherwise(none).alias("opened_count"),
        F.when(F.col("date") == F.col("day"), F.col("closed")).otherwise(none).alias("closed_count"),
    )


def vacancy_lifetime(bronze: DataFrame) -> DataFrame:
    """Per source and week of first sighting, days from a vacancy's first to its last message.

    The median is exact: vacancies are counted by lifetime, and it is the first lifetime
    at which the running count reaches half of them.
    """
    spans = crawl_days(bronze)
    week = ["source", "week_start"]
    by_length = spans.groupBy(
        "source", F.trunc("first", "week").alias("week_start"), F.date_diff("last", "first").alias("days")
    ).agg(F.count(F.lit(1)).alias("n"))
    counted = by_length.withColumns({
        "upto": F.sum("n").over(Window.partitionBy(*week).orderBy("days")),
        "total": F.sum("n").over(Window.partitionBy(*week)),
    })
    return counted.groupBy(*week).agg(
        F.sum("n").alias("vacancies_count"),
        (F.sum(F.col("n") * F.col("days")) / F.sum("n")).alias("lifetime_avg"),
        F.min(F.when(2 * F.col("upto") >= F.col("total"), F.col("days"))).alias("lifetime_median"),
        F.max("days").alias("lifetime_max"),
    )


def company_name_variants(bronze: DataFrame) -> DataFrame:
    """Keys and spellings of one source's companies whose names differ by case or spacing only.

    A group of such names is reported if it holds two keys or two spellings; a row
    counts the vacancies that ever had the key with the spelling.
    """
    # (?U) makes \\s match all white space of Unicode, no-break spaces included.
    form = F.lower(F.regexp_replace("company_name", r"(?U)\s+", ""))
    named = valid_messages(bronze).select(
        "source", form.alias("name_form"), "company_key", "company_name", "vacancy_uid"
    ).filter(F.col("company_key").isNotNull() & (F.col("name_form") != ""))
    spellings = named.distinct().groupBy("source", "name_form", "company_key", "company_name").agg(
        F.count(F.lit(1)).alias("vacancies_count")
    )
    group = Window.partitionBy("source", "name_form")
    several = F.lit(False)
    for name in ("company_key", "company_name"):
        several = several | (F.min(name).over(group) != F.max(name).over(group))
    return spellings.withColumn("_several", several).filter("_several").drop("_several")


def crawl_coverage(listing_pages: DataFrame, detail_pages: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per listing crawl, how many of its links were fetched and landed, and which were missed.

    A fetched page or a message belongs to the latest crawl that had collected its link
    by then. Crawl starts, pages and messages of a link are put in order of time, and
    each takes over the last start before it, so no range join is needed.
    """
    crawls = listing_pages.groupBy("crawl_id").agg(
        F.min("source").alias("source"), F.min("fetched_at").alias("started_at")
    )

    def link(url: str) -> Column:
        return F.rtrim(F.col(url), F.lit("/")).alias("link")

    links = collect_listing_links(listing_pages).select("crawl_id", "url", "link_order", link("url"))
    links = links.join(crawls.select("crawl_id", "started_at"), "crawl_id")
    pages = detail_pages.filter("http_status < 400").select(link("url"), F.col("fetched_at").alias("at"))
    messages = valid_messages(bronze).select(link("url"), F.col("bronze_kafka_timestamp").alias("at"))
    started, fetched, landed = 0, 1, 2
    events = links.select("link", F.col("started_at").alias("at"), F.lit(started).alias("what"))
    events = events.unionByName(pages.withColumn("what", F.lit(fetched)))
    events = events.unionByName(messages.withColumn("what", F.lit(landed))).filter("at IS NOT NULL").distinct()

    so_far = Window.partitionBy("link").orderBy("at", "what").rowsBetween(Window.unboundedPreceding, 0)
    start = F.last(F.when(F.col("what") == started, F.col("at")), ignorenulls=True).over(so_far)
    found = events.withColumn("started_at", start).filter((F.col("what") != started) & F.col("started_at").isNotNull())
    found = found.groupBy("link", "started_at").agg(
        F.max((F.col("what") == fetched).cast("int")).alias("fetched"),
        F.max((F.col("what") == landed).cast("int")).alias("landed"),
    )
    missed = F.when(F.coalesce("fetched", F.lit(0)) == 0, F.struct("link_order", "url"))
    counted = links.join(found, ["link", "started_at"], "left").groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("links"),
        F.sum("fetched").alias("fetched"),
        F.sum("landed").alias("landed"),
        F.array_sort(F.collect_list(missed)).alias("missed"),
    )
    zero = F.lit(0).cast("bigint")
    return crawls.join(counted, "crawl_id", "left").select(
        "crawl_id", "source", "started_at",
        F.coalesce("links", zero).alias("links_count"),
        F.coalesce("fetched", zero).alias("fetched_count"),
        F.coalesce("landed", zero).alias("landed_count"),
        F.coalesce("missed.url", F.array().cast("array<string>")).alias("missed_urls"),
    )
