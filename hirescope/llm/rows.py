"""Keeping a table's own columns apart from the ones an operator adds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quoted(name: str) -> Column:
    """The column of exactly this name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def id_type(df: DataFrame, name: str) -> str:
    """The type in which ids of a column pass through Python: whole numbers or text."""
    return "bigint" if isinstance(df.select(quoted(name)).schema[0].dataType, T.IntegralType) else "string"


def packed(df: DataFrame, **extra: Column) -> DataFrame:
    """Every row as one struct ``row``, beside new columns made from the table.

    An operator can then name its columns freely: nothing clashes with what the
    table already holds, and ``select("row.*")`` gives the table back.
    """
    row = F.struct(*[quoted(c) for c in df.columns]).alias("row")
    return df.select(row, *[c.alias(name) for name, c in extra.items()])
