"""Checks of incoming data: event files before they are merged, scoring rows before their labels are trusted."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import utc_month_text
from tillwise.operators.events import CART, PURCHASE, REMOVE, row_hashes
from tillwise.schemas import EVENT_COLUMNS, FEATURES

MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()
MONTHLY_NAME = rf"^data_([0-9]{{4}})_({'|'.join(MONTHS)})\.csv$"


def audit_event_files(events: DataFrame, items: DataFrame) -> DataFrame:
    """Per event file: incomplete, mistyped, misplaced and repeated rows, and rows of unknown products.

    A row may count in several columns. `wrong_month` is NULL for a file that isn't named
    after a month. Rows are judged where they are read; two hashes then stand for their
    values. Equal rows are counted per file first; what is compared across files is one
    short entry per file and different row.
    """
    month = F.array_position(F.array(*map(F.lit, MONTHS)), F.regexp_extract("source_file", MONTHLY_NAME, 2))
    named = F.concat_ws("-", F.regexp_extract("source_file", MONTHLY_NAME, 1), F.lpad(month.cast("string"), 2, "0"))
    faults = {
        "incomplete": reduce(lambda a, b: a | b, [F.col(c).isNull() for c in EVENT_COLUMNS]),
        "unknown_type": ~F.col("event_type").isin("view", CART, REMOVE, PURCHASE),
        "misplaced": F.col("event_time").isNotNull() & (utc_month_text("event_time") != named),
    }
    judged = events.select("source_file", *row_hashes(EVENT_COLUMNS), *[fault.alias(name) for name, fault in faults.items()])
    counted = judged.groupBy(*judged.columns).agg(F.count(F.lit(1)).alias("n"))
    rows = counted.withColumn("shared", F.count(F.lit(1)).over(Window.partitionBy("a", "b")) > 1)

    def total(condition: str) -> Column:
        return F.sum(F.when(F.col(condition), F.col("n")).otherwise(0))

    report = rows.groupBy("source_file").agg(
        F.sum("n").alias("n_rows"),
        total("incomplete").alias("incomplete"),
        total("unknown_type").alias("unknown_type"),
        F.when(F.col("source_file").rlike(MONTHLY_NAME), total("misplaced")).alias("wrong_month"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated"),
        total("shared").alias("in_other_file"),
    )
    known = items.select(F.col("product_id").cast("long").alias("product_id")).distinct()
    sold = events.where("product_id IS NOT NULL").groupBy("source_file", "product_id").agg(F.count(F.lit(1)).alias("n"))
    unknown = sold.join(known, "product_id", "left_anti").groupBy("source_file").agg(F.sum("n").alias("unknown_product"))
    return report.join(unknown, "source_file", "left").fillna(0, ["unknown_product"])


def feature_drift(train: DataFrame, score: DataFrame, features=FEATURES, factor: float = 1.883, ranges: int = 64) -> DataFrame:
    """Per feature the largest difference between the two tables' cumulative shares, and whether it is more than chance.

    Both tables are cut into the same ranges of values by approximate quantiles. Shares
    run up within a range and are shifted by the totals of those before it, which is exact
    and never sorts a whole feature in one task. The default factor is the 5% level
    shared among 30 features.
    """
    both = reduce(
        DataFrame.unionByName,
        [df.select(F.lit(side).alias("side"), *[F.col(c).cast("double").alias(c) for c in features]) for side, df in ((0, train), (1, score))],
    )
    quantiles = both.approxQuantile(list(features), [i / ranges for i in range(1, ranges)], 0.01)
    splits = [[-float("inf"), *(sorted(set(q)) or [0.0]), float("inf")] for q in quantiles]
    cut = Bucketizer(splitsArray=splits, inputCols=list(features), outputCols=[f"_{c}" for c in features], handleInvalid="keep").transform(both)
    values = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"_{c}").alias("range"), F.col(c).alias("value")) for c in features]))
    counts = cut.select("side", values).where("value IS NOT NULL").groupBy("feature", "range", "value").agg(
        F.count_if(F.col("side") == 0).alias("a"), F.count_if(F.col("side") == 1).alias("b")
    )
    totals = counts.groupBy("feature", "range").agg(F.sum("a").alias("in_a"), F.sum("b").alias("in_b"))
    before, whole = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy("feature")
    starts = totals.select(
        "feature", "range",
        *[F.coalesce(F.sum(f"in_{s}").over(before), F.lit(0)).alias(f"before_{s}") for s in "ab"],
        *[F.sum(f"in_{s}").over(whole).alias(f"n_{s}") for s in "ab"],
    )
    upto = Window.partitionBy("feature", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    share = {s: F.try_divide(F.col(f"before_{s}") + F.sum(s).over(upto), F.col(f"n_{s}")) for s in "ab"}
    found = counts.join(starts, ["feature", "range"]).withColumn("distance", F.abs(share["a"] - share["b"]))
    found = found.groupBy("feature").agg(F.max("n_a").alias("n_train"), F.max("n_b").alias("n_score"), F.max("distance").alias("distance"))
    names = train.sparkSession.createDataFrame([(c,) for c in features], "feature string")
    found = names.join(found, "feature", "left").fillna(0, ["n_train", "n_score"])
    chance = factor * F.sqrt(F.try_divide(F.col("n_train") + F.col("n_score"), F.col("n_train") * F.col("n_score")))
    return found.withColumn("drifted", F.col("distance") > chance)
