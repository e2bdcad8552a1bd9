"""Exact quantiles and box-plot statistics without one task holding every value.

`exact_quantiles` finds order statistics with two distributed passes over the
distinct values of a column:

1. count rows per distinct value (map-side combined, so a hot value is one row),
   range-partition the counts and total each range; only these per-range totals
   reach the driver;
2. inside the few ranges that hold a wanted rank, a running count locates it.

Quantiles interpolate linearly between sorted values at zero-based position
`(n - 1) * p`.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel


def _range_parts(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))


def order_statistics(values: DataFrame, col: str, ranks_for):
    """Values at zero-based ascending ranks (repeats count) and the value count.

    `ranks_for(n)` gives the wanted ranks once the number of values n is known.
    Returns `(n, {rank: value})`; NULL values are ignored.
    """
    counts = values.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
    ranged = counts.repartitionByRange(_range_parts(values), F.col(col)).withColumn(
        "_pid", F.spark_partition_id()
    )
    ranged = ranged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        totals = sorted(
            (r["_pid"], r["_n"]) for r in ranged.groupBy("_pid").agg(F.sum("_c").alias("_n")).collect()
        )
        n = sum(t for _, t in totals)
        wanted = sorted({r for r in ranks_for(n) if 0 <= r < n})
        if not wanted:
            return n, {}
        offsets = {}
        start = 0
        for pid, total in totals:
            offsets[pid] = start
            start += total
        needed = set()
        for r in wanted:
            for pid, total in totals:
                if offsets[pid] <= r < offsets[pid] + total:
                    needed.add(pid)
                    break
        off = F.lit(0).cast("long")
        for pid in sorted(needed):
            off = F.when(F.col("_pid") == pid, F.lit(offsets[pid])).otherwise(off)
        w = Window.partitionBy("_pid").orderBy(col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        located = (
            ranged.where(F.col("_pid").isin(sorted(needed)))
            .withColumn("_end", F.sum("_c").over(w) + off)
            .withColumn("_start", F.col("_end") - F.col("_c"))
        )
        hit = F.lit(False)
        for r in wanted:
            hit = hit | ((F.col("_start") <= r) & (F.lit(r) < F.col("_end")))
        rows = located.where(hit).select(col, "_start", "_end").collect()
        found = {}
        for r in wanted:
            for row in rows:
                if row["_start"] <= r < row["_end"]:
                    found[r] = row[col]
                    break
        return n, found
    finally:
        ranged.unpersist()


def exact_quantiles(values: DataFrame, col: str, probs: list[float]):
    """Linearly interpolated quantiles; returns `(n, [q or None per p])`."""

    def positions(n):
        return [(n - 1) * p for p in probs]

    def ranks_for(n):
        out = []
        for pos in positions(n):
            out.extend([math.floor(pos), math.ceil(pos)])
        return out

    n, found = order_statistics(values, col, ranks_for)
    if n == 0:
        return 0, [None for _ in probs]
    out = []
    for pos in positions(n):
        lo, hi = math.floor(pos), math.ceil(pos)
        a, b = float(found[lo]), float(found[hi])
        out.append(a + (pos - lo) * (b - a))
    return n, out


def box_statistics(values: DataFrame, col: str, whis: float):
    """n, quartiles, whiskers and outlier count of a value column as one-row DataFrame.

    Whiskers end at the most extreme values inside `whis * IQR` of the box and
    never inside the box; outliers are values outside the fences.
    """
    spark = values.sparkSession
    n, (q1, med, q3) = exact_quantiles(values, col, [0.25, 0.5, 0.75])
    schema = (
        "n long, q1 double, median double, q3 double, lower_whisker double, "
        "upper_whisker double, n_outliers long"
    )
    if n == 0:
        return spark.createDataFrame([(0, None, None, None, None, None, 0)], schema)
    iqr = q3 - q1
    lo_fence = q1 - whis * iqr
    hi_fence = q3 + whis * iqr
    v = F.col(col).cast("double")
    row = values.where(F.col(col).isNotNull()).agg(
        F.min(F.when(v >= F.lit(lo_fence), v)).alias("_lw"),
        F.max(F.when(v <= F.lit(hi_fence), v)).alias("_uw"),
        F.count_if((v < F.lit(lo_fence)) | (v > F.lit(hi_fence))).alias("_out"),
    )
    return row.select(
        F.lit(n).cast("long").alias("n"),
        F.lit(q1).cast("double").alias("q1"),
        F.lit(med).cast("double").alias("median"),
        F.lit(q3).cast("double").alias("q3"),
        F.least(F.col("_lw"), F.lit(q1)).cast("double").alias("lower_whisker"),
        F.greatest(F.col("_uw"), F.lit(q3)).cast("double").alias("upper_whisker"),
        F.col("_out").cast("long").alias("n_outliers"),
    )
