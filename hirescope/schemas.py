"""Fixed schemas: the vacancy payload, the message envelopes and the lakehouse tables.

Schemas are declared, never inferred, so every reader and every table has the
same types regardless of which rows a file happens to hold.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
INT = T.IntegerType()
D = T.DoubleType()
B = T.BooleanType()
TS = T.TimestampType()
DT = T.DateType()
STR_ARRAY = T.ArrayType(S)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CORRUPT_COLUMN = "_corrupt_record"

COMPANY_SCHEMA = _struct(("id", L), ("name", S), ("url", S), ("site", S))
SALARY_SCHEMA = _struct(
    ("salary_from", D), ("salary_to", D), ("currency", S), ("formatted", S), ("period", S)
)

# The 25 fields of a vacancy record as producers publish it.
VACANCY_RECORD_SCHEMA = _struct(
    ("source", S),
    ("id", S),
    ("url", S),
    ("title", S),
    ("company", COMPANY_SCHEMA),
    ("date_posted", S),
    ("published_at", S),
    ("published_title", S),
    ("valid_through", S),
    ("employment_type_schema", S),
    ("employment", S),
    ("employment_type_text", S),
    ("remote", B),
    ("job_location_type", S),
    ("locations", STR_ARRAY),
    ("human_city_names", S),
    ("short_geo", S),
    ("qualification", S),
    ("salary_qualification", S),
    ("specializations", STR_ARRAY),
    ("skills", STR_ARRAY),
    ("salary", SALARY_SCHEMA),
    ("description_html", S),
    ("description_text", S),
    ("banner_description", S),
)

# Schema-on-read of a payload: the record plus a column that captures corrupt text.
PAYLOAD_READ_SCHEMA = T.StructType(
    VACANCY_RECORD_SCHEMA.fields + [T.StructField(CORRUPT_COLUMN, S, True)]
)

HEADER_TEXT = T.ArrayType(_struct(("key", S), ("value", S)))
HEADER_BINARY = T.ArrayType(_struct(("key", S), ("value", T.BinaryType())))

# Columns of a broker message as the streaming reader delivers them.
MESSAGE_SCHEMA = _struct(
    ("key", T.BinaryType()),
    ("value", T.BinaryType()),
    ("topic", S),
    ("partition", INT),
    ("offset", L),
    ("timestamp", TS),
    ("timestampType", INT),
    ("headers", HEADER_BINARY),
)

OUTGOING_MESSAGE_SCHEMA = _struct(
    ("key", T.BinaryType()), ("value", T.BinaryType()), ("topic", S), ("headers", HEADER_BINARY)
)

BRONZE_SCHEMA = _struct(
    ("kafka_topic", S),
    ("kafka_partition", INT),
    ("kafka_offset", L),
    ("kafka_timestamp", TS),
    ("kafka_timestamp_type", INT),
    ("event_key", S),
    ("payload", S),
    ("headers", HEADER_TEXT),
    ("ingested_at", TS),
)

LISTING_PAGE_SCHEMA = _struct(
    ("crawl_id", L), ("source", S), ("page", INT), ("url", S), ("fetched_at", TS), ("html", S)
)

DETAIL_PAGE_SCHEMA = _struct(("url", S), ("fetched_at", TS), ("http_status", INT), ("html", S))

SILVER_VACANCIES = _struct(
    ("vacancy_uid", S),
    ("source", S),
    ("vacancy_id", S),
    ("url", S),
    ("title", S),
    ("company_key", S),
    ("date_posted", DT),
    ("published_at", TS),
    ("published_title", S),
    ("valid_through", DT),
    ("employment_type_schema", S),
    ("employment", S),
    ("employment_type_text", S),
    ("remote", B),
    ("job_location_type", S),
    ("human_city_names", S),
    ("short_geo", S),
    ("qualification", S),
    ("salary_qualification", S),
    ("salary_from", D),
    ("salary_to", D),
    ("salary_currency", S),
    ("salary_formatted", S),
    ("salary_period", S),
    ("description_html", S),
    ("description_text", S),
    ("banner_description", S),
    ("bronze_event_key", S),
    ("bronze_kafka_topic", S),
    ("bronze_kafka_partition", INT),
    ("bronze_kafka_offset", L),
    ("bronze_kafka_timestamp", TS),
    ("bronze_ingested_at", TS),
    ("silver_processed_at", TS),
)

SILVER_COMPANIES = _struct(
    ("company_key", S),
    ("source", S),
    ("source_company_id", L),
    ("name", S),
    ("url", S),
    ("site", S),
    ("last_seen_at", TS),
    ("silver_processed_at", TS),
)

SILVER_REJECTED = _struct(
    ("bronze_event_key", S),
    ("bronze_kafka_topic", S),
    ("bronze_kafka_partition", INT),
    ("bronze_kafka_offset", L),
    ("bronze_kafka_timestamp", TS),
    ("bronze_ingested_at", TS),
    ("reject_reason", S),
    ("corrupt_record", S),
    ("bronze_payload", S),
    ("silver_processed_at", TS),
)


def dimension_schema(key_col: str) -> T.StructType:
    return _struct((key_col, S), ("normalized_name", S), ("name", S), ("silver_processed_at", TS))


def bridge_schema(key_col: str, position_col: str) -> T.StructType:
    return _struct(
        ("vacancy_uid", S),
        ("source", S),
        ("vacancy_id", S),
        (key_col, S),
        (position_col, INT),
        ("silver_processed_at", TS),
    )


GOLD_ENRICHED = _struct(
    ("vacancy_uid", S),
    ("source", S),
    ("vacancy_id", S),
    ("url", S),
    ("title", S),
    ("company_key", S),
    ("company_name", S),
    ("company_url", S),
    ("company_site", S),
    ("vacancy_date", DT),
    ("published_at", TS),
    ("valid_through", DT),
    ("employment", S),
    ("employment_type_text", S),
    ("remote", B),
    ("job_location_type", S),
    ("qualification", S),
    ("salary_qualification", S),
    ("salary_from", D),
    ("salary_to", D),
    ("salary_midpoint", D),
    ("salary_currency", S),
    ("salary_period", S),
    ("skills", STR_ARRAY),
    ("specializations", STR_ARRAY),
    ("locations", STR_ARRAY),
    ("human_city_names", S),
    ("short_geo", S),
    ("description_text", S),
    ("search_text", S),
    ("gold_processed_at", TS),
)

GOLD_DAILY = _struct(
    ("vacancy_date", DT),
    ("source", S),
    ("vacancies_count", L),
    ("companies_count", L),
    ("remote_count", L),
    ("remote_share", D),
    ("salary_count", L),
    ("salary_avg", D),
    ("salary_median", D),
    ("salary_min", D),
    ("salary_max", D),
    ("gold_processed_at", TS),
)


def item_demand_schema(key_col: str, name_col: str) -> T.StructType:
    return _struct(
        ("source", S),
        (key_col, S),
        (name_col, S),
        ("normalized_name", S),
        ("vacancies_count", L),
        ("source_vacancies_count", L),
        ("demand_share", D),
        ("companies_count", L),
        ("remote_count", L),
        ("remote_share", D),
        ("salary_count", L),
        ("salary_avg", D),
        ("salary_median", D),
        ("first_seen_date", DT),
        ("last_seen_date", DT),
        ("gold_processed_at", TS),
    )


GOLD_COMPANY_DEMAND = _struct(
    ("source", S),
    ("company_key", S),
    ("company_name", S),
    ("company_url", S),
    ("company_site", S),
    ("vacancies_count", L),
    ("remote_count", L),
    ("remote_share", D),
    ("salary_count", L),
    ("salary_avg", D),
    ("salary_median", D),
    ("first_seen_date", DT),
    ("last_seen_date", DT),
    ("skills_count", L),
    ("specializations_count", L),
    ("locations_count", L),
    ("gold_processed_at", TS),
)

GOLD_SALARY_DISTRIBUTION = _struct(
    ("source", S),
    ("salary_currency", S),
    ("salary_period", S),
    ("qualification", S),
    ("employment", S),
    ("remote", B),
    ("salary_bucket", S),
    ("vacancies_count", L),
    ("salary_min", D),
    ("salary_max", D),
    ("salary_avg", D),
    ("salary_median", D),
    ("gold_processed_at", TS),
)
