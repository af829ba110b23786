"""Bronze log to silver: parse, clean, key, settle versions, split out items.

The heavy steps and why they scale:

* Payload parsing is a per-row ``from_json`` against a fixed schema: no
  inference, no shuffle, and type mismatches flag the row as corrupt.
* The current version of each vacancy is a ``row_number() = 1`` window over
  (source, vacancy_id). Spark plans it with a partial ``WindowGroupLimit``
  before the shuffle, so a vacancy republished millions of times ships at
  most one row per map task.
* Where many tables need the current versions, the parsed messages are stored
  first, and only their keys and times are ranked (``settle_numbered``).
* Item lists (skills, specializations, locations) are de-duplicated inside
  each row with ``array_sort`` + ``filter`` before exploding, so the bridge
  tables need no shuffle at all.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope import schemas
from hirescope.functions.columns import (
    clean_string,
    decode_headers,
    hash_key,
    iso_date,
    iso_timestamp,
    normalized_string,
)
from hirescope.functions.frames import evaluate_once


def processing_stamp(stamp: datetime | None) -> Column:
    """One stamp for every row a run writes; the query start time when not given."""
    if stamp is None:
        return F.current_timestamp()
    return F.lit(stamp).cast("timestamp")


@dataclass(frozen=True)
class ItemKind:
    """One kind of per-vacancy item list and the names of its silver and gold tables."""

    array_col: str
    key_col: str
    position_col: str
    name_col: str
    dimension_table: str
    bridge_table: str
    demand_table: str


SKILLS = ItemKind(
    "skills", "skill_key", "skill_position", "skill_name", "skills", "vacancy_skills",
    "skill_demand",
)
SPECIALIZATIONS = ItemKind(
    "specializations",
    "specialization_key",
    "specialization_position",
    "specialization_name",
    "specializations",
    "vacancy_specializations",
    "specialization_demand",
)
LOCATIONS = ItemKind(
    "locations", "location_key", "location_position", "location_name", "locations",
    "vacancy_locations", "location_demand",
)
ITEM_KINDS = (SKILLS, SPECIALIZATIONS, LOCATIONS)


# ---------------------------------------------------------------- envelope


def decode_message_envelope(messages: DataFrame) -> DataFrame:
    """Broker messages to bronze columns: renamed metadata, text key, payload and headers.

    The payload is not parsed here; bad JSON is kept as it arrived.
    """
    return messages.select(
        F.col("topic").alias("kafka_topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_timestamp"),
        F.col("timestampType").alias("kafka_timestamp_type"),
        F.col("key").cast("string").alias("event_key"),
        F.col("value").cast("string").alias("payload"),
        decode_headers("headers").alias("headers"),
    )


# ----------------------------------------------------------------- parsing

LINEAGE_COLUMNS = (
    ("event_key", "bronze_event_key"),
    ("kafka_topic", "bronze_kafka_topic"),
    ("kafka_partition", "bronze_kafka_partition"),
    ("kafka_offset", "bronze_kafka_offset"),
    ("kafka_timestamp", "bronze_kafka_timestamp"),
    ("ingested_at", "bronze_ingested_at"),
    ("payload", "bronze_payload"),
)


def parse_payloads(bronze: DataFrame) -> DataFrame:
    """Parse each payload against the fixed vacancy schema, keeping lineage.

    ``vacancy`` is the parsed struct (NULL for a NULL, empty or blank payload)
    and ``corrupt_record`` the payload text when it is not a JSON object or a
    field has an incompatible type.
    """
    parsed = F.from_json(
        F.col("payload"),
        schemas.PAYLOAD_READ_SCHEMA,
        {
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": schemas.CORRUPT_COLUMN,
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
        },
    )
    # Parse once per row: without the boundary, filters on parsed fields are
    # pushed down with from_json copied into them.
    staged = bronze.select(
        *[F.col(src).alias(dst) for src, dst in LINEAGE_COLUMNS], parsed.alias("vacancy")
    )
    # The parser stops at the end of the first value; text after it makes the payload corrupt too.
    payload = F.col("bronze_payload")
    values = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]")))
    single = payload.rlike(r"\}\s*$") & (F.coalesce(values, F.lit(0)) == 1)
    # A closing bracket right after the object would end that list early; it can't end an object.
    inside = F.json_object_keys(F.concat(F.lit('{"payload":'), payload, F.lit("}")))
    single &= ~payload.rlike(r"\}\s*\]") | inside.isNotNull()
    trailing = payload.rlike(r"\S") & ~single
    return evaluate_once(staged).withColumn(
        "corrupt_record",
        F.coalesce(
            F.col(f"vacancy.{schemas.CORRUPT_COLUMN}"), F.when(trailing, F.col("bronze_payload"))
        ),
    )


def payload_parse_flags(bronze: DataFrame) -> DataFrame:
    """Per message: whether its payload is corrupt, and the raw source and id it carries."""
    parsed = parse_payloads(bronze)
    corrupt = F.col("corrupt_record").isNotNull()
    return parsed.select(
        F.col("bronze_kafka_topic").alias("kafka_topic"),
        F.col("bronze_kafka_partition").alias("kafka_partition"),
        F.col("bronze_kafka_offset").alias("kafka_offset"),
        F.col("bronze_ingested_at").alias("ingested_at"),
        corrupt.alias("is_corrupt"),
        F.when(~corrupt, F.col("vacancy.source")).alias("raw_source"),
        F.when(~corrupt, F.col("vacancy.id")).alias("raw_id"),
    )


# ---------------------------------------------------------------- flatten

_CLEANED_SCALARS = (
    "url",
    "title",
    "published_title",
    "employment_type_schema",
    "employment",
    "employment_type_text",
    "job_location_type",
    "human_city_names",
    "short_geo",
    "qualification",
    "salary_qualification",
    "description_html",
    "description_text",
    "banner_description",
)


def key_messages(parsed: DataFrame) -> DataFrame:
    """Lineage, corruption flag, cleaned source and id, and the vacancy and company keys.

    Cheap enough to run on every message; the other fields stay in the parsed
    ``vacancy`` struct until ``clean_fields`` runs on the messages that matter.
    """
    v = "vacancy"
    identity = F.coalesce(
        F.col(f"{v}.company.id").cast("bigint").cast("string"),
        normalized_string(F.col(f"{v}.company.name")),
        normalized_string(F.col(f"{v}.company.url")),
        normalized_string(F.col(f"{v}.company.site")),
    )
    keyed = parsed.select(
        *[dst for _, dst in LINEAGE_COLUMNS],
        "corrupt_record",
        normalized_string(F.col(f"{v}.source")).alias("source"),
        clean_string(F.col(f"{v}.id")).alias("vacancy_id"),
        identity.alias("_company_identity"),
        v,
    )
    return keyed.withColumns(
        {
            "company_key": F.when(
                F.col("_company_identity").isNotNull(),
                hash_key(F.col("source"), F.col("_company_identity")),
            ),
            "vacancy_uid": F.when(
                F.col("source").isNotNull() & F.col("vacancy_id").isNotNull(),
                hash_key(F.col("source"), F.col("vacancy_id")),
            ),
        }
    ).drop("_company_identity")


def clean_fields(keyed: DataFrame) -> DataFrame:
    """Unnest, clean and type the fields of keyed messages; the raw struct is dropped.

    Scalar text is cleaned (whitespace runs collapsed, trimmed, "" to NULL);
    only ``source`` is lower-cased (in ``key_messages``); ids keep their case.
    Arrays pass through untouched for the item steps.
    """
    v = "vacancy"
    kept = [c for c in keyed.columns if c != v]
    return keyed.select(
        *kept,
        *[clean_string(F.col(f"{v}.{c}")).alias(c) for c in _CLEANED_SCALARS],
        F.col(f"{v}.company.id").cast("bigint").alias("source_company_id"),
        clean_string(F.col(f"{v}.company.name")).alias("company_name"),
        clean_string(F.col(f"{v}.company.url")).alias("company_url"),
        clean_string(F.col(f"{v}.company.site")).alias("company_site"),
        iso_date(F.col(f"{v}.date_posted")).alias("date_posted"),
        iso_timestamp(F.col(f"{v}.published_at")).alias("published_at"),
        iso_date(F.col(f"{v}.valid_through")).alias("valid_through"),
        F.col(f"{v}.remote").alias("remote"),
        F.col(f"{v}.salary.salary_from").cast("double").alias("salary_from"),
        F.col(f"{v}.salary.salary_to").cast("double").alias("salary_to"),
        clean_string(F.col(f"{v}.salary.currency")).alias("salary_currency"),
        clean_string(F.col(f"{v}.salary.formatted")).alias("salary_formatted"),
        clean_string(F.col(f"{v}.salary.period")).alias("salary_period"),
        F.col(f"{v}.skills").alias("skills"),
        F.col(f"{v}.specializations").alias("specializations"),
        F.col(f"{v}.locations").alias("locations"),
    )


def flatten(parsed: DataFrame) -> DataFrame:
    """Keyed and cleaned view of every parsed message (see key_messages, clean_fields)."""
    return clean_fields(key_messages(parsed))


def flatten_vacancies(bronze: DataFrame) -> DataFrame:
    """Cleaned, typed and keyed view of every non-corrupt message (copies kept)."""
    flat = flatten(parse_payloads(bronze))
    return flat.filter(F.col("corrupt_record").isNull()).select(
        F.col("bronze_kafka_topic").alias("kafka_topic"),
        F.col("bronze_kafka_partition").alias("kafka_partition"),
        F.col("bronze_kafka_offset").alias("kafka_offset"),
        F.col("bronze_ingested_at").alias("ingested_at"),
        "source",
        "vacancy_id",
        "vacancy_uid",
        "company_key",
        "title",
        "date_posted",
        "published_at",
        "remote",
        "salary_from",
        "salary_to",
        "salary_currency",
        "salary_period",
    )


# ------------------------------------------------------------- quarantine

def is_valid() -> Column:
    """A message that can become a vacancy: not corrupt, with a source and an id."""
    return (
        F.col("corrupt_record").isNull()
        & F.col("source").isNotNull()
        & F.col("vacancy_id").isNotNull()
    )


def build_rejected_vacancies(flat: DataFrame, stamp: datetime | None = None) -> DataFrame:
    """Every message that cannot become a vacancy, with the first reason that applies."""
    reason = (
        F.when(F.col("corrupt_record").isNotNull(), F.lit("invalid_json"))
        .when(F.col("source").isNull(), F.lit("missing_source"))
        .otherwise(F.lit("missing_vacancy_id"))
    )
    return flat.filter(~is_valid()).select(
        "bronze_event_key",
        "bronze_kafka_topic",
        "bronze_kafka_partition",
        "bronze_kafka_offset",
        "bronze_kafka_timestamp",
        "bronze_ingested_at",
        reason.alias("reject_reason"),
        "corrupt_record",
        "bronze_payload",
        processing_stamp(stamp).alias("silver_processed_at"),
    )


# ---------------------------------------------------------------- versions

VERSION_COLUMNS = (
    "bronze_kafka_timestamp",
    "bronze_ingested_at",
    "bronze_kafka_offset",
    "bronze_kafka_partition",
)


def version_order() -> list[Column]:
    """Newest first by message time, ingest time, offset, partition; NULL lowest."""
    return [F.col(c).desc_nulls_last() for c in VERSION_COLUMNS]


def latest_per(df: DataFrame, keys: list[str]) -> DataFrame:
    """The latest row per key by message time, ingest time, offset, partition (NULL lowest)."""
    w = Window.partitionBy(*keys).orderBy(*version_order())
    return df.withColumn("_version_rank", F.row_number().over(w)).filter(
        F.col("_version_rank") == 1
    ).drop("_version_rank")


def select_latest_vacancies(keyed: DataFrame) -> DataFrame:
    """Current state: the whole latest valid message per (source, vacancy_id).

    Corrupt and key-less messages are dropped first, so they hide nothing;
    fields are never merged across versions. Takes keyed (or flattened)
    messages; fields are cleaned after the window when still raw, so only
    current versions pay for cleaning.
    """
    latest = latest_per(keyed.filter(is_valid()), ["source", "vacancy_id"])
    latest = latest.drop("bronze_payload", "corrupt_record")
    return clean_fields(latest) if "vacancy" in latest.columns else latest


def settle_messages(keyed: DataFrame) -> DataFrame:
    """The latest valid message of each vacancy, and every message that can't become one.

    Both come from one pass over the parsed log: a bad message is a key of its own, so
    none of them is ranked away. Only bad messages keep their payload; the others lose
    it before they are sorted and shuffled, as it is half of what they hold.
    """
    bad = ~is_valid()
    light = keyed.withColumns(
        {
            "_own": F.when(bad, F.monotonically_increasing_id()),
            "bronze_payload": F.when(bad, F.col("bronze_payload")),
        }
    )
    return clean_fields(latest_per(light, ["source", "vacancy_id", "_own"]).drop("_own"))


def number_messages(keyed: DataFrame) -> DataFrame:
    """Keyed messages with a number each, to be stored; only bad ones keep their payload."""
    return keyed.withColumns(
        {
            "_number": F.monotonically_increasing_id(),
            "bronze_payload": F.when(~is_valid(), F.col("bronze_payload")),
        }
    )


def settle_numbered(numbered: DataFrame) -> DataFrame:
    """The rows of ``settle_messages``, from stored messages of ``number_messages``.

    Whole messages are neither sorted nor shuffled, so a task's memory doesn't grow with
    them: keys and times alone are ranked, and a bitmap, one bit for each message, tells
    the scan which ones are current.
    """
    keys = ["source", "vacancy_id"]
    versions = numbered.filter(is_valid()).select(*keys, *VERSION_COLUMNS, "_number")
    bucket, bit = F.bitmap_bucket_number("_number"), F.bitmap_bit_position("_number")
    current = latest_per(versions, keys).select(bucket.alias("_bucket"), bit.alias("_bit"))
    bitmaps = current.repartition("_bucket").groupBy("_bucket").agg(
        F.bitmap_construct_agg("_bit").alias("_bits")
    )
    byte = F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))
    is_current = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1
    marked = numbered.withColumn("_bucket", bucket).join(F.broadcast(bitmaps), "_bucket", "left")
    settled = marked.filter(~is_valid() | is_current)
    return clean_fields(settled.select(*[c for c in numbered.columns if c != "_number"]))


def settled_vacancies(settled: DataFrame) -> DataFrame:
    """The valid messages of ``settle_messages``, as ``select_latest_vacancies`` gives them."""
    return settled.filter(is_valid()).drop("bronze_payload", "corrupt_record")


VACANCY_COLUMNS = [f.name for f in schemas.SILVER_VACANCIES.fields]


def build_vacancies(latest: DataFrame, stamp: datetime | None = None) -> DataFrame:
    """The silver vacancy fact: one row per vacancy_uid, arrays and company attributes dropped."""
    return latest.select(
        *VACANCY_COLUMNS[:-1], processing_stamp(stamp).alias("silver_processed_at")
    )


def build_companies(latest: DataFrame, stamp: datetime | None = None) -> DataFrame:
    """One row per company key, attributes from its latest current vacancy.

    A newer NULL attribute replaces an older value because the whole row of
    the latest vacancy is taken.
    """
    ranked = latest_per(latest.filter(F.col("company_key").isNotNull()), ["company_key"])
    return ranked.select(
        "company_key",
        "source",
        "source_company_id",
        F.col("company_name").alias("name"),
        F.col("company_url").alias("url"),
        F.col("company_site").alias("site"),
        F.col("bronze_ingested_at").alias("last_seen_at"),
        processing_stamp(stamp).alias("silver_processed_at"),
    )


# ------------------------------------------------------------------- items


def distinct_items(array_col: str) -> Column:
    """Per-row distinct items of a raw list, each at its lowest 0-based position.

    Elements are cleaned and blanks dropped; two elements are the same item
    when their lower-cased cleaned text is equal. The result is an array of
    struct(normalized_name, position, name) ordered by normalized name.
    """
    tagged = F.transform(
        F.col(array_col),
        lambda x, i: F.struct(
            normalized_string(x).alias("normalized_name"),
            i.alias("position"),
            clean_string(x).alias("name"),
        ),
    )
    return F.array_sort(F.filter(tagged, lambda s: s["normalized_name"].isNotNull()))


def explode_items(latest: DataFrame, kind: ItemKind) -> DataFrame:
    """One row per (vacancy, distinct item) with the item's first position and spelling."""
    sorted_col = "_sorted_items"
    staged = latest.select(
        "vacancy_uid", "source", "vacancy_id", distinct_items(kind.array_col).alias(sorted_col)
    )
    # After sorting, the first element of each run of equal names has the lowest position.
    firsts = F.filter(
        F.col(sorted_col),
        lambda s, i: F.when(i == 0, F.lit(True)).otherwise(
            F.element_at(F.col(sorted_col), i)["normalized_name"] != s["normalized_name"]
        ),
    )
    return (
        staged.select("vacancy_uid", "source", "vacancy_id", F.explode(firsts).alias("item"))
        .select(
            "vacancy_uid",
            "source",
            "vacancy_id",
            F.col("item.normalized_name").alias("normalized_name"),
            F.col("item.position").cast("int").alias(kind.position_col),
            F.col("item.name").alias(kind.name_col),
        )
        .withColumn(kind.key_col, hash_key(F.col("normalized_name")))
    )


def build_dimension(items: DataFrame, kind: ItemKind, stamp: datetime | None = None) -> DataFrame:
    """One row per normalised name over all sources; display name = binary-smallest spelling."""
    return (
        items.groupBy(kind.key_col, "normalized_name")
        .agg(F.min(kind.name_col).alias("name"))
        .withColumn("silver_processed_at", processing_stamp(stamp))
    )


def build_bridge(items: DataFrame, kind: ItemKind, stamp: datetime | None = None) -> DataFrame:
    """Bridge from each current vacancy to its distinct items, first position kept."""
    return items.select(
        "vacancy_uid",
        "source",
        "vacancy_id",
        kind.key_col,
        kind.position_col,
        processing_stamp(stamp).alias("silver_processed_at"),
    )
