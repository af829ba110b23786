"""Known skills that the texts of vacancies ask for, listed there or not.

A text mentions a skill if the skill's name stands in it with no letter, digit, ``+`` or
``#`` directly before or after. Every mention therefore holds each word of the name as a
whole word of the text. Vacancies and skills are joined on one such word, the longest of
the name, and only these candidates are searched for in the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_CHARACTERS = r"\p{L}\p{Nd}+#"
#: Words, and the marks between them for names that have no word.
PARTS = rf"[{WORD_CHARACTERS}]+|[^{WORD_CHARACTERS}\s]"


def parts_of(text: Column) -> Column:
    """The distinct words and marks of a text; none for NULL."""
    return F.array_distinct(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARTS), F.lit(0)))


def longest_part(name: Column) -> Column:
    sized = F.transform(parts_of(name), lambda part: F.struct(F.length(part).alias("size"), part.alias("part")))
    return F.array_max(sized)["part"]


def mentions(text: Column, name: Column) -> Column:
    """Whether the text holds the name with nothing of a word directly beside it."""
    literal = F.concat(F.lit(r"\Q"), F.replace(name, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    alone = F.concat(F.lit(rf"(?<![{WORD_CHARACTERS}])"), literal, F.lit(rf"(?![{WORD_CHARACTERS}])"))
    # Looking for the bare name first spares most candidates the pattern.
    return F.coalesce(F.contains(text, name) & F.regexp_like(text, alone), F.lit(False))


def build_skill_mentions(vacancies: DataFrame, vacancy_skills: DataFrame, skills: DataFrame) -> DataFrame:
    """One row per current vacancy and skill that its title or description mentions.

    The join on words moves keys only; each vacancy's texts are brought in once, for the
    candidates that are left.
    """
    title, description = F.lower("title"), F.lower("description_text")
    words = vacancies.select("vacancy_uid", F.explode(F.array_union(parts_of(title), parts_of(description))).alias("part"))
    named = skills.select("skill_key", "normalized_name", "name", longest_part(F.col("normalized_name")).alias("part"))
    candidates = words.join(named, "part").drop("part")
    texts = vacancies.select("vacancy_uid", "source", title.alias("title"), description.alias("description"))
    found = candidates.join(texts, "vacancy_uid").select(
        "vacancy_uid",
        "skill_key",
        "source",
        F.col("name").alias("skill_name"),
        mentions(F.col("title"), F.col("normalized_name")).alias("in_title"),
        mentions(F.col("description"), F.col("normalized_name")).alias("in_description"),
    )
    listed = vacancy_skills.select("vacancy_uid", "skill_key", F.lit(True).alias("listed"))
    return found.where("in_title OR in_description").join(listed, ["vacancy_uid", "skill_key"], "left").select(
        *found.columns, F.coalesce("listed", F.lit(False)).alias("is_listed")
    )
