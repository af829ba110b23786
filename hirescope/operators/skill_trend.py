"""Which skills rise and which fall, month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.operators.marts import with_gold_fields


def with_month_before(counts: DataFrame, count: str) -> DataFrame:
    """Monthly counts with those of the calendar month before; 0 where there is no row.

    Every count is entered twice, for its own month and as the next month's past, so
    that a month in which something vanished has a row as well.
    """
    others = [c for c in counts.columns if c not in ("month_start", count)]
    zero = F.lit(0).cast("bigint")
    entries = F.array(
        F.struct(F.col("month_start"), F.col(count).alias("now"), zero.alias("before")),
        F.struct(F.add_months("month_start", 1).alias("month_start"), zero.alias("now"), F.col(count).alias("before")),
    )
    entered = counts.select(*others, F.inline(entries))
    return entered.groupBy(*others, "month_start").agg(
        F.sum("now").alias(count), F.sum("before").alias(f"previous_{count}")
    )


def build_skill_trend(vacancies: DataFrame, vacancy_skills: DataFrame, skills: DataFrame) -> DataFrame:
    """Each skill's share of a source's vacancies per month, against the month before.

    A vacancy counts in the month of its reporting date. A skill has a row where it is
    listed in the month or was in the one before, up to the source's last month.
    """
    dated = with_gold_fields(vacancies).select("vacancy_uid", "source", F.trunc("vacancy_date", "month").alias("month_start"))
    dated = dated.where("month_start IS NOT NULL")
    months = dated.groupBy("source", "month_start").agg(F.count(F.lit(1)).alias("all"))
    last = months.groupBy("source").agg(F.max("month_start").alias("last_month"))
    totals = with_month_before(months, "all").join(last, "source").where("month_start <= last_month").drop("last_month")
    listed = vacancy_skills.select("vacancy_uid", "skill_key").join(dated, "vacancy_uid")
    counts = listed.groupBy("source", "month_start", "skill_key").agg(F.count(F.lit(1)).alias("listing"))

    def share(count: str, total: str) -> Column:
        return F.when(F.col(total) > 0, F.col(count) / F.col(total))

    now, before = share("listing", "all"), share("previous_listing", "previous_all")
    trend = with_month_before(counts, "listing").join(totals, ["source", "month_start"])
    return trend.join(skills.select("skill_key", "name"), "skill_key").select(
        "source",
        "month_start",
        "skill_key",
        F.col("name").alias("skill_name"),
        F.col("listing").alias("vacancies_count"),
        F.col("all").alias("month_vacancies_count"),
        now.alias("share"),
        before.alias("previous_share"),
        (now - before).alias("share_change"),
    )
