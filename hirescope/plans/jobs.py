"""Every query of the lake as a function of (spark, folder, parameters).

``folder`` holds the input tables (``vacancy_log``, ``topic_backlog``,
``listing_pages``, ``detail_pages``). Read-only queries build the silver and
gold layers lazily from the log, so one action runs one optimised plan from
the Parquet scan to the answer. Jobs that write (landing, refreshes, upsert)
work in a fresh lake folder under the session's lakehouse root.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.operators import extract as X
from hirescope.operators import history as H
from hirescope.operators import marts as M
from hirescope.operators import normalize as N
from hirescope.operators import serving as Q
from hirescope.operators.lost_messages import lost_messages as find_lost_messages
from hirescope.operators.salary_estimates import estimate_salaries, with_known_salary
from hirescope.operators.skill_mentions import build_skill_mentions
from hirescope.operators.skill_pairs import build_skill_pairs
from hirescope.operators.skill_trend import build_skill_trend
from hirescope.plans.collection import collect_pages
from hirescope.plans.extraction import extraction_messages
from hirescope.plans.gold import build_gold_frames, refresh_gold
from hirescope.plans.incremental import incremental_refresh as run_incremental_refresh
from hirescope.plans.reconciliation import reconcile_marts
from hirescope.plans.refresh import full_refresh as run_full_refresh
from hirescope.plans.silver import build_silver_frames, refresh_silver
from hirescope.plans.upsert import upsert_new_landings
from hirescope.session import path_kind, run_folder
from hirescope.sources import tables
from hirescope.sources.lakehouse import TABLES, Lakehouse
from hirescope.streaming.landing import land_messages, read_message_files


def silver(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Silver tables over the folder's log, fully lazy (one table, one plan)."""
    return build_silver_frames(tables.read_vacancy_log(spark, folder))


def gold(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Gold marts over the folder's log.

    Marts combine several silver tables that all derive from the current
    versions, so those are materialised once (in the shared checkpoint
    folder) and the log is parsed a single time per query.
    """
    log = tables.read_vacancy_log(spark, folder)
    return build_gold_frames(build_silver_frames(log, materialize=True))


# ------------------------------------------------------------ bronze / silver


def decode_message_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Backlog messages as bronze rows: renamed metadata, text key, payload and headers."""
    return N.decode_message_envelope(tables.read_topic_backlog(spark, folder))


def parse_vacancy_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Per logged message: whether its payload is corrupt, and the raw source and id."""
    return N.payload_parse_flags(tables.read_vacancy_log(spark, folder))


def flatten_vacancies(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-corrupt message cleaned, typed and keyed (copies kept)."""
    return N.flatten_vacancies(tables.read_vacancy_log(spark, folder))


def rejected_vacancies(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that cannot become vacancies, with the first reason that applies."""
    return silver(spark, folder)["rejected_vacancies"]


def silver_vacancies(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of every vacancy: its latest valid message, cleaned and keyed."""
    return silver(spark, folder)["vacancies"]


def silver_companies(spark: SparkSession, folder: str) -> DataFrame:
    """One row per company key, attributes from its latest current vacancy."""
    return silver(spark, folder)["companies"]


def silver_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct normalised skills with their key and display spelling."""
    return silver(spark, folder)["skills"]


def silver_vacancy_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Bridge from each current vacancy to its skills, first position kept."""
    return silver(spark, folder)["vacancy_skills"]


def silver_specializations(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct normalised specializations with their key and display spelling."""
    return silver(spark, folder)["specializations"]


def silver_vacancy_specializations(spark: SparkSession, folder: str) -> DataFrame:
    """Bridge from each current vacancy to its specializations."""
    return silver(spark, folder)["vacancy_specializations"]


def silver_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct normalised locations with their key and display spelling."""
    return silver(spark, folder)["locations"]


def silver_vacancy_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Bridge from each current vacancy to its locations."""
    return silver(spark, folder)["vacancy_locations"]


# -------------------------------------------------------------------- gold


def vacancy_salary_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting date, salary presence, midpoint and bucket of each current vacancy."""
    return M.vacancy_salary_fields(silver(spark, folder)["vacancies"])


def vacancies_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Current vacancies with a company: attributes, ordered item arrays, search text."""
    return gold(spark, folder)["vacancies_enriched"]


def vacancy_overview_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and source: vacancies, companies, remote share, salary statistics."""
    return gold(spark, folder)["vacancy_overview_daily"]


def skill_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Per source and skill: vacancies, share of the source, companies, remote, salary."""
    return gold(spark, folder)["skill_demand"]


def specialization_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Per source and specialization: demand, remote and salary figures."""
    return gold(spark, folder)["specialization_demand"]


def location_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Per source and location: demand, remote and salary figures."""
    return gold(spark, folder)["location_demand"]


def company_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Per source and company (NULL company included): demand, salary and breadth."""
    return gold(spark, folder)["company_demand"]


def salary_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Salaried vacancies by source, currency, period, qualification, employment, remote, bucket."""
    return gold(spark, folder)["salary_distribution"]


def salary_by_skill(spark: SparkSession, folder: str) -> DataFrame:
    """Salary midpoint statistics per source, skill, currency and period."""
    s = silver(spark, folder)
    return M.build_item_salary(s["vacancies"], s["vacancy_skills"], s["skills"], N.SKILLS)


def skill_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Skills that current vacancies list together, with shares and lift per source."""
    s = build_silver_frames(tables.read_vacancy_log(spark, folder), materialize=True)
    return build_skill_pairs(s["vacancies"], s["vacancy_skills"], s["skills"])


def salary_estimates(
    spark: SparkSession, folder: str, currency: str = "RUR", period: str = "MONTH"
) -> DataFrame:
    """Estimated salary and range of every current vacancy, stated pay or not."""
    s = build_silver_frames(tables.read_vacancy_log(spark, folder), materialize=True)
    return estimate_salaries(with_known_salary(s["vacancies"], s["vacancy_specializations"], currency, period))


def skill_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each skill's share of a source's vacancies per month, against the month before."""
    s = build_silver_frames(tables.read_vacancy_log(spark, folder), materialize=True)
    return build_skill_trend(s["vacancies"], s["vacancy_skills"], s["skills"])


def skill_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Known skills that current vacancies mention in their title or description."""
    s = build_silver_frames(tables.read_vacancy_log(spark, folder), materialize=True)
    return build_skill_mentions(s["vacancies"], s["vacancy_skills"], s["skills"])


# ----------------------------------------------------------------- history


def vacancy_history(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which a vacancy's title, company, remote flag and salary stayed the same."""
    return H.vacancy_history(tables.read_vacancy_log(spark, folder))


def vacancy_lifetime(spark: SparkSession, folder: str) -> DataFrame:
    """How long vacancies stay open, per source and week of first sighting."""
    return H.vacancy_lifetime(tables.read_vacancy_log(spark, folder))


def open_vacancies_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Vacancies open on each day per source, with those that opened and closed."""
    return H.open_vacancies_daily(tables.read_vacancy_log(spark, folder))


def company_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Companies of one board that may be one, as their names differ by case or spacing."""
    return H.company_name_variants(tables.read_vacancy_log(spark, folder))


def crawl_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per listing crawl: links collected, pages fetched, vacancies landed, links missed."""
    return H.crawl_coverage(
        tables.read_listing_pages(spark, folder),
        tables.read_detail_pages(spark, folder),
        tables.read_vacancy_log(spark, folder),
    )


# ----------------------------------------------------------------- serving


def source_list(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-empty sources of the daily mart, ascending."""
    return Q.source_list(gold(spark, folder)["vacancy_overview_daily"])


def headline_metrics(
    spark: SparkSession,
    folder: str,
    as_of: date | None = None,
    days: int | None = Q.DEFAULT_DAYS,
    source: str | None = None,
) -> DataFrame:
    """One row of headline figures over recent vacancies that have a company."""
    return Q.headline_metrics(gold(spark, folder)["vacancies_enriched"], as_of, days, source)


def daily_trend(
    spark: SparkSession,
    folder: str,
    as_of: date | None = None,
    days: int | None = Q.DEFAULT_DAYS,
    source: str | None = None,
) -> DataFrame:
    """Daily mart rows of the trailing window, by date and source."""
    return Q.daily_trend(gold(spark, folder)["vacancy_overview_daily"], as_of, days, source)


def trend_series(
    spark: SparkSession,
    folder: str,
    as_of: date | None = None,
    days: int | None = Q.DEFAULT_DAYS,
    source: str | None = None,
) -> DataFrame:
    """Chart series of the daily trend: counts, remote percent, medians."""
    return Q.trend_series(daily_trend(spark, folder, as_of, days, source))


def top_skills_across_sources(
    spark: SparkSession, folder: str, source: str | None = None, limit: int | None = None
) -> DataFrame:
    """Top skills over all time, summed across sources."""
    return Q.top_items_across_sources(gold(spark, folder)["skill_demand"], N.SKILLS, source, limit)


def top_specializations_across_sources(
    spark: SparkSession, folder: str, source: str | None = None, limit: int | None = None
) -> DataFrame:
    """Top specializations over all time, summed across sources."""
    return Q.top_items_across_sources(
        gold(spark, folder)["specialization_demand"], N.SPECIALIZATIONS, source, limit
    )


def top_locations_across_sources(
    spark: SparkSession, folder: str, source: str | None = None, limit: int | None = None
) -> DataFrame:
    """Top locations over all time, summed across sources."""
    return Q.top_items_across_sources(
        gold(spark, folder)["location_demand"], N.LOCATIONS, source, limit
    )


def top_companies_across_sources(
    spark: SparkSession, folder: str, source: str | None = None, limit: int | None = None
) -> DataFrame:
    """Top companies by name over all time; the NULL company is hidden."""
    return Q.top_companies_across_sources(gold(spark, folder)["company_demand"], source, limit)


def salary_histogram(spark: SparkSession, folder: str, source: str | None = None) -> DataFrame:
    """Salary mart by bucket, currency and period, in bucket order."""
    return Q.salary_histogram(gold(spark, folder)["salary_distribution"], source)


def recent_vacancies(
    spark: SparkSession,
    folder: str,
    as_of: date | None = None,
    days: int | None = Q.DEFAULT_DAYS,
    source: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Newest vacancies with a company in the window, as display rows."""
    return Q.recent_vacancies(gold(spark, folder)["vacancies_enriched"], as_of, days, source, limit)


def market_overview(
    spark: SparkSession,
    folder: str,
    as_of: date | None = None,
    days: int | None = Q.DEFAULT_DAYS,
    source: str | None = None,
) -> DataFrame:
    """Daily mart rows of the trailing window with the salary range, newest first."""
    return Q.market_overview(gold(spark, folder)["vacancy_overview_daily"], as_of, days, source)


def top_skills(
    spark: SparkSession, folder: str, limit: int | None = None, source: str | None = None
) -> DataFrame:
    """Most demanded skills per source from the skill mart."""
    return Q.top_items(gold(spark, folder)["skill_demand"], N.SKILLS, limit, source)


def top_specializations(
    spark: SparkSession, folder: str, limit: int | None = None, source: str | None = None
) -> DataFrame:
    """Most demanded specializations per source."""
    return Q.top_items(
        gold(spark, folder)["specialization_demand"], N.SPECIALIZATIONS, limit, source
    )


def top_locations(
    spark: SparkSession, folder: str, limit: int | None = None, source: str | None = None
) -> DataFrame:
    """Most demanded locations per source."""
    return Q.top_items(gold(spark, folder)["location_demand"], N.LOCATIONS, limit, source)


def top_companies(
    spark: SparkSession, folder: str, limit: int | None = None, source: str | None = None
) -> DataFrame:
    """Companies with the most vacancies per source, breadth included."""
    return Q.top_companies(gold(spark, folder)["company_demand"], limit, source)


def search_vacancies(
    spark: SparkSession,
    folder: str,
    query: str = "",
    limit: int | None = None,
    remote_only: bool | None = None,
    source: str | None = None,
) -> DataFrame:
    """Vacancies whose search text contains the query pattern, newest first."""
    return Q.search_vacancies(
        gold(spark, folder)["vacancies_enriched"], query, limit, remote_only, source
    )


def salary_distribution_filtered(
    spark: SparkSession,
    folder: str,
    limit: int | None = None,
    source: str | None = None,
    currency: str | None = None,
    period: str | None = None,
    remote_only: bool | None = None,
) -> DataFrame:
    """Salary mart rows under optional filters, largest groups first."""
    return Q.salary_distribution_filtered(
        gold(spark, folder)["salary_distribution"], limit, source, currency, period, remote_only
    )


def dashboard_panels(
    spark: SparkSession,
    folder: str,
    as_of: date | None = None,
    days: int | None = Q.DEFAULT_DAYS,
    source: str | None = None,
    limit: int | None = None,
) -> dict[str, DataFrame]:
    """The eight panels of one dashboard load under one parameter set."""
    g = gold(spark, folder)
    return {
        "headline_metrics": Q.headline_metrics(g["vacancies_enriched"], as_of, days, source),
        "daily_trend": Q.daily_trend(g["vacancy_overview_daily"], as_of, days, source),
        "top_skills": Q.top_items_across_sources(g["skill_demand"], N.SKILLS, source, limit),
        "top_specializations": Q.top_items_across_sources(
            g["specialization_demand"], N.SPECIALIZATIONS, source, limit
        ),
        "top_locations": Q.top_items_across_sources(
            g["location_demand"], N.LOCATIONS, source, limit
        ),
        "top_companies": Q.top_companies_across_sources(g["company_demand"], source, limit),
        "salary_histogram": Q.salary_histogram(g["salary_distribution"], source),
        "recent_vacancies": Q.recent_vacancies(
            g["vacancies_enriched"], as_of, days, source, Q.RECENT_ON_DASHBOARD
        ),
    }


def dashboard_dataset(
    spark: SparkSession,
    folder: str,
    as_of: date | None = None,
    days: int | None = Q.DEFAULT_DAYS,
    source: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """One dashboard load as a single frame: (panel, row_number, row as JSON)."""
    frames = []
    for name, panel in dashboard_panels(spark, folder, as_of, days, source, limit).items():
        ordered = panel.withColumn("_row", F.monotonically_increasing_id())
        frames.append(
            ordered.select(
                F.lit(name).alias("panel"),
                F.col("_row").alias("row_id"),
                F.to_json(F.struct(*[c for c in panel.columns])).alias("row_json"),
            )
        )
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


# ---------------------------------------------------------- writing jobs


def backlog_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's backlog table, one file or a folder of part files, as a message stream."""
    name = f"{tables.TOPIC_BACKLOG}.parquet"
    if path_kind(spark, f"{folder}/{name}") == "folder":
        return read_message_files(spark, f"{folder}/{name}")
    return read_message_files(spark, folder, name)


def new_lake(spark: SparkSession, purpose: str) -> Lakehouse:
    """A provisioned lake in a fresh folder under the session's lakehouse root."""
    lake = Lakehouse(spark, run_folder(spark, purpose))
    lake.provision()
    return lake


def land_vacancy_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Land the folder's backlog into a fresh bronze table; returns bronze."""
    lake = new_lake(spark, "landing")
    land_messages(
        backlog_stream(spark, folder), lake
    )
    return lake.read_bronze()


def lost_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Land the folder's backlog beside its log, then report the offsets that neither holds."""
    landed = land_vacancy_messages(spark, folder)
    return find_lost_messages(tables.read_vacancy_log(spark, folder).unionByName(landed))


def collect_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and land the folder's detail pages, on top of a bronze log that holds its log."""
    lake = new_lake(spark, "collection")
    lake.import_history(tables.read_vacancy_log(spark, folder))
    return collect_pages(lake, tables.read_detail_pages(spark, folder))


def silver_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and overwrite the nine silver tables in a fresh lake; returns row counts."""
    lake = new_lake(spark, "silver")
    return refresh_silver(lake, tables.read_vacancy_log(spark, folder))


def gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild silver, then overwrite the seven gold marts in a fresh lake; returns counts."""
    lake = new_lake(spark, "gold")
    stamp = datetime.now(timezone.utc)
    refresh_silver(lake, tables.read_vacancy_log(spark, folder), stamp)
    return refresh_gold(lake, stamp)


def mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh silver and gold in a fresh lake, then compare the stored marts with silver."""
    gold_refresh(spark, folder)
    return reconcile_marts(spark)


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze seeded with the folder's log, then landing, silver and gold in order."""
    lake = new_lake(spark, "full")
    lake.import_history(tables.read_vacancy_log(spark, folder))
    messages = backlog_stream(spark, folder)
    return run_full_refresh(lake, messages)


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Silver and gold over the log, then brought up to date with the landed backlog."""
    lake = new_lake(spark, "incremental")
    lake.import_history(tables.read_vacancy_log(spark, folder))
    refresh_silver(lake)
    refresh_gold(lake)
    land_messages(backlog_stream(spark, folder), lake)
    return run_incremental_refresh(lake)


def upsert_silver_vacancies(spark: SparkSession, folder: str) -> DataFrame:
    """Silver vacancies over the log, then the landed backlog merged in incrementally."""
    lake = new_lake(spark, "upsert")
    stamp = datetime.now(timezone.utc)
    refresh_silver(lake, tables.read_vacancy_log(spark, folder), stamp)
    land_messages(
        backlog_stream(spark, folder), lake
    )
    return upsert_new_landings(lake, stamp)


def provision_lakehouse_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Provision a fresh lake, fill silver vacancies from the log, provision again.

    The second call must create nothing and leave the stored rows alone; the
    result lists every table with whether that call created it and its rows.
    """
    lake = Lakehouse(spark, run_folder(spark, "provision"))
    lake.provision()
    lake.overwrite("vacancies", silver(spark, folder)["vacancies"])
    by_name = {spec.qualified: key for key, spec in TABLES.items()}
    counts = [
        (row.namespace, row.table_name, row.created,
         lake.read(by_name[f"{row.namespace}.{row.table_name}"]).count())
        for row in lake.provision().collect()
    ]
    return spark.createDataFrame(
        counts, "namespace string, table_name string, created boolean, row_count bigint"
    )


# ------------------------------------------------------------ page extraction


def listing_page_links(spark: SparkSession, folder: str) -> DataFrame:
    """Vacancy links of each listing page in order, plus the next-page flag."""
    return X.listing_page_links(tables.read_listing_pages(spark, folder))


def collect_listing_links(
    spark: SparkSession, folder: str, max_pages: int | None = None
) -> DataFrame:
    """Unique links per crawl in first-seen order up to the stop page."""
    return X.collect_listing_links(tables.read_listing_pages(spark, folder), max_pages)


def embedded_json_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Kinds of the two embedded JSON documents of each page, and the state's id."""
    return X.embedded_json_documents(tables.read_detail_pages(spark, folder))


def description_text(spark: SparkSession, folder: str) -> DataFrame:
    """Description HTML and its visible text for each page that extracts cleanly."""
    return X.description_text(tables.read_detail_pages(spark, folder))


def page_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Location strings of each page's posting, whatever its shape."""
    return X.page_locations(tables.read_detail_pages(spark, folder))


def page_salary(spark: SparkSession, folder: str) -> DataFrame:
    """Salary of each page: the page state's, else the posting's base salary."""
    return X.page_salary(tables.read_detail_pages(spark, folder))


def vacancy_records_from_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The assembled 25-field record of each page that passes validation."""
    return X.vacancy_records_from_pages(tables.read_detail_pages(spark, folder))


def validate_vacancy_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: whether its record is valid and the failures found."""
    return X.validate_vacancy_records(tables.read_detail_pages(spark, folder))


def extraction_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """One dead letter per page that fails extraction."""
    return X.extraction_dead_letters(tables.read_detail_pages(spark, folder))


def extraction_run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counters of one extraction run: links, parsed, published, failed."""
    return X.extraction_run_counts(
        tables.read_listing_pages(spark, folder), tables.read_detail_pages(spark, folder)
    )


def encode_vacancy_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Vacancy-topic messages for the records of good pages."""
    return X.encode_vacancy_messages(vacancy_records_from_pages(spark, folder))


def encode_dead_letter_messages(
    spark: SparkSession, folder: str, topic: str = X.ERROR_TOPIC
) -> DataFrame:
    """Error-topic messages for the pages that fail extraction."""
    return X.encode_dead_letter_messages(extraction_dead_letters(spark, folder), topic)


def extract_vacancies_from_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Vacancy and dead-letter messages of the folder's detail pages, one topic each."""
    return extraction_messages(tables.read_detail_pages(spark, folder))
