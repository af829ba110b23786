"""Which items of a list are asked for together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Items of one vacancy that are paired with as many others in one place.
BLOCK = 500


def item_pairs(bridge: DataFrame, key: str, block: int = BLOCK) -> DataFrame:
    """(source, a, b, vacancies_count) for items a < b by key that a vacancy lists together.

    The items of a vacancy are dealt into blocks, and blocks are paired with each other:
    a list with thousands of items is spread over many tasks.
    """
    sizes = bridge.groupBy("vacancy_uid").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    dealt = bridge.join(sizes, "vacancy_uid").select(
        "source", "vacancy_uid", F.col(key).alias("item"), "blocks",
        F.pmod(F.xxhash64(key), F.col("blocks")).alias("own"),
    )
    # A pair of items meets once, where its smaller key's block is i and the other's is j.
    others = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    left = dealt.select("source", "vacancy_uid", F.col("item").alias("a"), F.col("own").alias("i"), others.alias("j"))
    right = dealt.select("vacancy_uid", F.col("item").alias("b"), F.col("own").alias("j"), others.alias("i"))
    together = left.join(right, ["vacancy_uid", "i", "j"]).where("a < b")
    return together.groupBy("source", "a", "b").agg(F.count(F.lit(1)).alias("vacancies_count"))


def build_skill_pairs(vacancies: DataFrame, vacancy_skills: DataFrame, skills: DataFrame) -> DataFrame:
    """Per source and pair of skills: shared vacancies, shares of each skill, and lift.

    Lift compares the shared vacancies with what chance would give two independent
    skills. Names are joined to counted pairs, so texts aren't shuffled with every pair.
    """
    totals = vacancies.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    counts = vacancy_skills.groupBy("source", "skill_key").agg(F.count(F.lit(1)).alias("count"))
    named = counts.join(skills.select("skill_key", "name"), "skill_key")
    pairs = item_pairs(vacancy_skills, "skill_key")
    for side in ("a", "b"):
        skill = named.select("source", F.col("skill_key").alias(side), F.struct("name", "count").alias(f"skill_{side}"))
        pairs = pairs.join(skill, ["source", side])
    # By name now: structs compare by their first field.
    pairs = pairs.join(totals, "source").withColumns({
        "x": F.least("skill_a", "skill_b"), "y": F.greatest("skill_a", "skill_b"),
    })
    both = F.col("vacancies_count")
    return pairs.select(
        "source",
        F.col("x.name").alias("skill_a"),
        F.col("y.name").alias("skill_b"),
        both,
        F.col("x.count").alias("skill_a_count"),
        F.col("y.count").alias("skill_b_count"),
        (both / F.col("x.count")).alias("share_of_a"),
        (both / F.col("y.count")).alias("share_of_b"),
        (both.cast("double") * F.col("n") / (F.col("x.count").cast("double") * F.col("y.count"))).alias("lift"),
    )
