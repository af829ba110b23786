"""Column functions and payload parsing rules on small rows built here."""

from __future__ import annotations

import hashlib
from datetime import date

import pytest
from hypothesis import given
from pyspark.sql import functions as F
from hirescope.operators import normalize as N
from tests.bronze_rows import bronze_log


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("y")).first().y


def python_bucket(m: float) -> str:
    """Plain definition of the salary buckets, lower edges inclusive."""
    edges = [(400000, "400k+"), (300000, "300k-400k"), (250000, "250k-300k"),
             (200000, "200k-250k"), (150000, "150k-200k"), (100000, "100k-150k"),
             (50000, "50k-100k")]
    for edge, label in edges:
        if m >= edge:
            return label
    return "<50k"


@pytest.mark.parametrize(
    "payload,corrupt",
    [
        ('{"source":"a","id":"1"}', False),
        ('{"source":"a","id":2}', False),  # a number in a text field is text
        ('{"remote":"yes"}', True),
        ('{"skills":"python"}', True),
        ('{"company":{"id":"7001"}}', True),
        ('{"company":{"id":1.5}}', True),
        ('{"company":"acme"}', True),
        ('{"salary":{"salary_from":"100"}}', True),
        ('[{"source":"a"}]', True),
        ("null", True),
        ("5", True),
        ('{"source":"a"', True),
        ("", False),
        ("   ", False),
        (None, False),
    ],
)
def test_payload_corruption_rules(spark, payload, corrupt):
    row = N.payload_parse_flags(bronze_log(spark, [payload])).first()
    assert row.is_corrupt is corrupt
