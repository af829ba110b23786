"""Frame-level helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame) -> DataFrame:
    """The same rows and columns, with each column computed exactly once.

    Catalyst pushes filters below projections and merges projections, and in
    doing so copies a column's defining expression into every place that
    reads it. For costly expressions (JSON parsing, Python UDF results, long
    validation chains) that means evaluating them several times per row. A
    one-element generator is a boundary neither rewrite crosses, so the
    columns are materialised once in the same stage, without a shuffle.
    """
    cols = df.columns
    packed = F.struct(*[F.col(f"`{c}`") for c in cols])
    return df.select(F.inline(F.array(packed))).toDF(*cols)
