"""Builders of small bronze logs for tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from hirescope import schemas

BASE_TIME = datetime(2026, 5, 19, 0, 0, tzinfo=timezone.utc)
INGESTED = datetime(2026, 5, 20, 0, 0, tzinfo=timezone.utc)


def payload(**fields) -> str:
    return json.dumps(fields, ensure_ascii=False)


def bronze_log(
    spark: SparkSession,
    payloads: list[str | None],
    partition: int = 0,
    times: list[datetime | None] | None = None,
    ingested: list[datetime] | None = None,
    offsets: list[int] | None = None,
) -> DataFrame:
    """One bronze row per payload; message time rises with the offset unless given."""
    rows = []
    for i, text in enumerate(payloads):
        offset = offsets[i] if offsets else i
        ts = times[i] if times else BASE_TIME + timedelta(minutes=offset)
        ing = ingested[i] if ingested else INGESTED
        headers = [("source", "x"), ("schema_version", "1"), ("content_type", "application/json")]
        rows.append(
            ("lake.raw.vacancies", partition, offset, ts, 0, str(offset), text, headers, ing)
        )
    return spark.createDataFrame(rows, schemas.BRONZE_SCHEMA)
