"""Results must not depend on the session time zone: dates are UTC by rule."""

from __future__ import annotations

import os

from hirescope.plans.gold import build_gold_frames
from hirescope.plans.silver import build_silver_frames
from hirescope.sources import tables


def test_daily_mart_is_the_same_in_any_session_zone(spark, data_dir):
    log = tables.read_vacancy_log(spark, os.path.join(data_dir, "sf0.01"))

    def snapshot():
        silver = build_silver_frames(log)
        daily = build_gold_frames(silver)["vacancy_overview_daily"].drop("gold_processed_at")
        dates = silver["vacancies"].select("vacancy_uid", "date_posted", "valid_through")
        stamps = silver["vacancies"].selectExpr(
            "vacancy_uid", "unix_micros(published_at) AS published_micros"
        )
        return (
            sorted(map(repr, daily.collect())),
            sorted(map(repr, dates.collect())),
            sorted(map(repr, stamps.collect())),
        )

    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = snapshot()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        in_tokyo = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert in_tokyo == in_utc
