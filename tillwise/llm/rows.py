"""Helpers shared by the text operators: saved intermediate tables and running totals."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.session import run_dir


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once to the shared folder and read from there.

    Cuts the lineage: a lost executor costs a reread, not a recomputation, and
    steps that read the rows several times don't repeat what made them.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """`name`, followed by as many underscores as it takes to differ from all columns."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def unit_hash(*cols: Column | str) -> Column:
    """A number in [0, 1) that depends on nothing but the columns' values."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / F.lit(float(2**53))


def running_total(df: DataFrame, value: Column, order: str, within: tuple[str, ...] = ()) -> DataFrame:
    """Adds `before`: the sum of `value` over the rows that come earlier by `order`.

    `order` is a column of evenly spread numbers in [0, 1); ties go by the row's
    other columns. The range is cut into sqrt(rows) cells, each summed on its own
    and shifted by the total of the cells before it, so no task sorts the table.
    """
    cells = max(1, math.isqrt(df.count()))
    df = df.withColumns({"_cell": F.floor(F.col(order) * cells), "_value": value})
    keys = [*within, "_cell"]
    earlier = Window.partitionBy(*within).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(*keys).agg(F.sum("_value").alias("_sum"))
    starts = sums.select(*keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    inside = (
        Window.partitionBy(*keys)
        .orderBy(order, *[c for c in df.columns if c not in {order, "_value", *keys}])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.join(starts, keys)
        .withColumn("before", F.col("_start") + F.coalesce(F.sum("_value").over(inside), F.lit(0)))
        .drop("_cell", "_value", "_start")
    )
