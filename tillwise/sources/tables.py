"""Readers for the Parquet tables of a data folder.

A data folder holds one Parquet dataset per table, named `<table>.parquet`:
`shop_events` (one row per event line, tagged with its source file),
`item_catalog`, `train_samples`, `score_samples` and `label_lines`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.schemas import EVENT_COLUMNS, MONTHLY_PREFIX


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shop_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event line of every landed file, with `source_file`."""
    return read_table(spark, tables_dir, "shop_events")


def item_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "item_catalog")


def train_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "train_samples")


def score_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "score_samples")


def label_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "label_lines")


def monthly_event_rows(events: DataFrame) -> DataFrame:
    """The event fact rows: lines of monthly files (table name starts with `data_20`).

    This is the union of all monthly tables with repeats kept; side files such as
    a sample file are left out. `startswith` on the file name is pushed down to
    the Parquet scan as a string-prefix filter.
    """
    return events.where(F.col("source_file").startswith(MONTHLY_PREFIX)).select(*EVENT_COLUMNS)


def fact_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event fact table derived from a data folder's landed event lines."""
    return monthly_event_rows(shop_events(spark, tables_dir))
