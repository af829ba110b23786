"""Typed readers for the input tables.

Every reader takes a folder and declares its schema, so Spark neither lists
footers to infer types nor drifts when a file lacks a column. Projection and
filters applied downstream are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hirescope import schemas

VACANCY_LOG = "vacancy_log"
TOPIC_BACKLOG = "topic_backlog"
LISTING_PAGES = "listing_pages"
DETAIL_PAGES = "detail_pages"

TABLE_SCHEMAS = {
    VACANCY_LOG: schemas.BRONZE_SCHEMA,
    TOPIC_BACKLOG: schemas.MESSAGE_SCHEMA,
    LISTING_PAGES: schemas.LISTING_PAGE_SCHEMA,
    DETAIL_PAGES: schemas.DETAIL_PAGE_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Path of a table inside a data folder: ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_vacancy_log(spark: SparkSession, folder: str) -> DataFrame:
    """The bronze log: one row per landed message, payload still unparsed."""
    return read_table(spark, folder, VACANCY_LOG)


def read_topic_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Broker messages not yet landed, in the streaming reader's column layout."""
    return read_table(spark, folder, TOPIC_BACKLOG)


def read_listing_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LISTING_PAGES)


def read_detail_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DETAIL_PAGES)
