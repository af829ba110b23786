"""What a vacancy without stated pay would pay, judged by similar ones that state it.

Similar means the same qualification and leading specialization. Where too few of these
state their pay, the qualification alone decides, and then all vacancies. The estimate is
the group's median, and its range holds the middle 80% of the group.

Vacancies that state their pay are dealt into folds, and each is estimated only from the
other folds, so that their errors tell how good the estimates are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.operators.marts import with_gold_fields

FOLDS = 5
#: Vacancies with known pay that a group needs to speak for its members.
GROUP_MINIMUM = 50
EVERYTHING = -1  # the model for vacancies without known pay learns from all folds
LEVELS = (["qualification", "specialization"], ["qualification"], [])


def with_known_salary(
    vacancies: DataFrame, vacancy_specializations: DataFrame, currency: str, period: str
) -> DataFrame:
    """Each vacancy's known salary in this currency and period, and what it is compared by."""
    stated = (F.col("salary_currency") == currency) & (F.col("salary_period") == period) & (F.col("salary_midpoint") > 0)
    leading = vacancy_specializations.groupBy("vacancy_uid").agg(
        F.min_by("specialization_key", "specialization_position").alias("specialization")
    )
    narrow = with_gold_fields(vacancies).select(
        "vacancy_uid", "source", F.when(stated, F.col("salary_midpoint")).alias("known_salary"),
        F.coalesce(F.lower("qualification"), F.lit("")).alias("qualification"),
    )
    return narrow.join(leading, "vacancy_uid", "left").fillna("", ["specialization"])


def estimate_salaries(described: DataFrame, minimum: int = GROUP_MINIMUM) -> DataFrame:
    """Estimates for the rows of ``with_known_salary``; NULL where no other salary is known."""
    place = F.xxhash64("vacancy_uid")
    known = described.where("known_salary IS NOT NULL")
    # Folds end at quantiles, so that even two known salaries are in different ones.
    ends = known.agg(F.percentile_approx(place, [i / FOLDS for i in range(1, FOLDS)], 10000)).first()[0] or []
    fold = sum((F.lit(end) < place).cast("int") for end in ends) if ends else F.lit(0)
    described = described.withColumn("model", F.when(F.col("known_salary").isNull(), EVERYTHING).otherwise(fold))

    learners = F.filter(F.sequence(F.lit(EVERYTHING), F.lit(FOLDS - 1)), lambda model: model != F.col("model"))
    taught = described.where("known_salary IS NOT NULL").select(
        F.explode(learners).alias("learner"), "qualification", "specialization", "known_salary"
    )
    groups = taught.rollup("learner", "qualification", "specialization").agg(
        F.grouping_id().alias("level"),
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("known_salary", [0.1, 0.5, 0.9], 10000).alias("spread"),
    ).withColumnRenamed("learner", "model")

    found = described
    for number, keys in enumerate(LEVELS):
        level = groups.where((F.col("level") == 2**number - 1) & (F.col("n") >= (minimum if keys else 1)))
        found = found.join(level.select("model", *keys, F.col("spread").alias(f"spread_{number}")), ["model", *keys], "left")
    spread = F.coalesce(*[f"spread_{number}" for number in range(len(LEVELS))])
    return found.select(
        "vacancy_uid",
        "source",
        "known_salary",
        spread[1].alias("estimated_salary"),
        spread[0].alias("range_low"),
        spread[2].alias("range_high"),
    )


def held_out_accuracy(estimates: DataFrame) -> DataFrame:
    """One row: known salaries, median error of their estimates, and the share within range."""
    judged = estimates.where("known_salary IS NOT NULL AND estimated_salary IS NOT NULL")
    return judged.agg(
        F.count(F.lit(1)).alias("known_count"),
        F.percentile_approx(F.abs(F.col("known_salary") - F.col("estimated_salary")), 0.5).alias("median_error"),
        F.avg(F.col("known_salary").between(F.col("range_low"), F.col("range_high")).cast("int")).alias("share_in_range"),
    )
