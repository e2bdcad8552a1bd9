"""Event-level operators: purchases, repeat removal, exact distinct and trimming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import MICROS_PER_SECOND, floor_div, utc_timestamp
from tillwise.schemas import EVENT_KEYS

PURCHASE = "purchase"
CART = "cart"
REMOVE = "remove_from_cart"


def purchases(events: DataFrame, columns=None) -> DataFrame:
    """Rows whose event type is exactly `purchase` (no case or blank folding)."""
    rows = events.where(F.col("event_type") == F.lit(PURCHASE))
    return rows.select(*columns) if columns else rows


def event_times(
    events: DataFrame, keys=tuple(EVENT_KEYS), time_col: str = "event_time", tolerance_seconds: float = 1.0, bucket_seconds: int = 3600
) -> DataFrame:
    """The distinct times of equal events, one row per (keys, time bucket).

    Partial aggregation merges repeats before the shuffle, and a key with a large
    share of all rows is spread over its buckets. Times within the tolerance after a
    bucket's start are also offered to the bucket before (`later` is their minimum),
    whose last time may have its successor there. Rows without a time form a group without
    a bucket; `n` counts the rows of a group, offered ones included.
    """
    tol = int(round(tolerance_seconds * MICROS_PER_SECOND))
    width = int(bucket_seconds) * MICROS_PER_SECOND
    if width <= tol:
        raise ValueError("bucket_seconds must exceed the tolerance")
    us = F.unix_micros(F.col(time_col))
    bucket = floor_div(us, width)
    own = F.struct(bucket.alias("bucket"), us.alias("us"), F.lit(None).cast("long").alias("later"))
    offered = F.struct((bucket - 1).alias("bucket"), F.lit(None).cast("long").alias("us"), us.alias("later"))
    places = F.when(us - bucket * width <= tol, F.array(own, offered)).otherwise(F.array(own))
    return (
        events.select(*keys, F.inline(places))
        .groupBy(*keys, "bucket")
        .agg(F.collect_set("us").alias("times"), F.min("later").alias("later"), F.count(F.lit(1)).alias("n"))
    )


def surviving_events(
    groups: DataFrame, keys=tuple(EVENT_KEYS), time_col: str = "event_time", tolerance_seconds: float = 1.0
) -> DataFrame:
    """Of the groups of `event_times`, the events with no equal one within the tolerance after them."""
    tol = int(round(tolerance_seconds * MICROS_PER_SECOND))

    def survives(t, i):
        following = F.coalesce(F.get("times", i + 1), F.col("later"))
        return following.isNull() | (following - t > tol)

    ordered = groups.withColumn("times", F.array_sort("times"))
    kept = ordered.select(*keys, F.explode(F.filter("times", survives)).alias("_us"))
    return kept.select(F.timestamp_micros("_us").alias(time_col), *keys)


def dedupe_events(
    events: DataFrame,
    keys=tuple(EVENT_KEYS),
    time_col: str = "event_time",
    tolerance_seconds: float = 1.0,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Remove repeated events and server-lag copies.

    Among rows equal on `keys` (NULL equal to NULL) ordered by time, a row is
    kept when its time is NULL, it is the last timed row, or the next timed row
    is more than `tolerance_seconds` later; the last row of every burst
    survives. Exact copies collapse to one row. Timed rows are shuffled once,
    rows without a time pass through untouched.
    """
    timed = events.where(F.col(time_col).isNotNull())
    groups = event_times(timed, keys, time_col, tolerance_seconds, bucket_seconds)
    kept = surviving_events(groups, keys, time_col, tolerance_seconds)
    untimed = events.where(F.col(time_col).isNull())
    return kept.select(*events.columns).unionByName(untimed)


def row_hashes(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes, `a` and `b`, that stand for a row in a comparison; NULL equals NULL only."""
    whole = [*columns, *[F.col(c).isNull() for c in columns]]
    return [F.xxhash64(*whole).alias("a"), F.xxhash64(F.lit(1), *whole).alias("b")]


def count_distinct(rows: DataFrame) -> int:
    """How many different rows there are, NULL equal to NULL; only hashes are shuffled."""
    return rows.select(*row_hashes(rows.columns)).distinct().count()


def event_totals(events: DataFrame, keys=tuple(EVENT_KEYS), time_col: str = "event_time") -> tuple[int, int]:
    """What repeat removal must not change: distinct events apart from their time, and rows without a time."""
    timed = F.col(time_col).isNotNull()
    return count_distinct(events.where(timed).select(*keys)), events.where(~timed).count()


def distinct_events(events: DataFrame) -> DataFrame:
    """Exact duplicate rows removed (NULL equal to NULL, text compared exactly)."""
    return events.distinct()


def trim_events(events: DataFrame, cutoff: str = "2023-02-01", time_col: str = "event_time") -> DataFrame:
    """Rows dated before a UTC cutoff, plus rows without a time.

    The comparison is on the raw timestamp, so it is pushed down to the scan.
    """
    t = F.col(time_col)
    return events.where(t.isNull() | (t < utc_timestamp(cutoff)))
