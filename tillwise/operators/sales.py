"""Sales analyses over raw events: shares, daily and monthly series, baskets, histograms.

All purchase analyses read rows whose type is exactly `purchase`, repeats
included. Money is summed as exact two-decimal amounts and only converted to
double at the end, so results do not depend on summation order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import utc_date, utc_month_start, utc_month_text
from tillwise.functions.money import amount, amount_sum, price_sum
from tillwise.operators.events import CART, REMOVE, purchases
from tillwise.operators.stats import box_statistics, exact_quantiles


def event_type_share(events: DataFrame) -> DataFrame:
    """Rows per exact event type and each type's percentage of all typed rows."""
    counts = events.where(F.col("event_type").isNotNull()).groupBy("event_type").agg(F.count(F.lit(1)).alias("n"))
    # One row per type: the window runs over the aggregated rows only.
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("event_type", "n", (F.lit(100.0) * F.col("n") / total).alias("pct"))


def purchase_events(events: DataFrame) -> DataFrame:
    return purchases(events, ["event_time", "product_id", "price", "user_id", "user_session"])


def _timed_purchases(events: DataFrame) -> DataFrame:
    return purchases(events).where(F.col("event_time").isNotNull())


def daily_buyers(events: DataFrame) -> DataFrame:
    """Distinct buyers per UTC day with at least one timed purchase."""
    return (
        _timed_purchases(events)
        .groupBy(utc_date("event_time").alias("event_date"))
        .agg(F.count_distinct("user_id").alias("buyers"))
    )


def approx_daily_buyers(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per UTC day.

    With `rsd = 0.01` the standard error is 1%, so estimates stay well inside a
    5% relative bound; the sketch keeps memory per day constant.
    """
    return (
        _timed_purchases(events)
        .groupBy(utc_date("event_time").alias("event_date"))
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("buyers_estimate"))
    )


def monthly_revenue(events: DataFrame) -> DataFrame:
    """Purchase revenue per UTC month `yyyy-MM`, and in millions."""
    revenue = price_sum("price").cast("double")
    return (
        _timed_purchases(events)
        .groupBy(utc_month_text("event_time").alias("month"))
        .agg(revenue.alias("revenue"))
        .withColumn("revenue_millions", F.col("revenue") / F.lit(1_000_000.0))
    )


def daily_spend_per_buyer(events: DataFrame) -> DataFrame:
    """Each UTC day's purchase revenue divided by that day's distinct buyers."""
    return (
        _timed_purchases(events)
        .groupBy(utc_date("event_time").alias("event_date"))
        .agg(price_sum("price").cast("double").alias("_rev"), F.count_distinct("user_id").alias("_buyers"))
        .select("event_date", F.try_divide(F.col("_rev"), F.col("_buyers")).alias("average_spent"))
    )


def purchase_totals(events: DataFrame) -> DataFrame:
    """Total revenue, purchase rows and purchase rows with a known user, in one pass."""
    return purchases(events).agg(
        price_sum("price").cast("double").alias("revenue"),
        F.count(F.lit(1)).alias("n_purchases"),
        F.count("user_id").alias("n_with_user"),
    )


def price_summary(events: DataFrame) -> DataFrame:
    """Count, total, mean, population deviation, extremes and quartiles of purchase prices."""
    prices = purchases(events).select("price").where(F.col("price").isNotNull())
    n, (q1, med, q3) = exact_quantiles(prices, "price", [0.25, 0.5, 0.75])
    return prices.agg(
        F.count(F.lit(1)).alias("n"),
        price_sum("price").cast("double").alias("total"),
        (price_sum("price").cast("double") / F.count(F.lit(1))).alias("mean"),
        F.stddev_pop("price").alias("std"),
        F.min("price").alias("min"),
        F.lit(q1).cast("double").alias("q1"),
        F.lit(med).cast("double").alias("median"),
        F.lit(q3).cast("double").alias("q3"),
        F.max("price").alias("max"),
    )


def price_box(events: DataFrame, whis: float = 1.5) -> DataFrame:
    """Box-plot statistics of purchase prices."""
    prices = purchases(events).select("price")
    return box_statistics(prices, "price", whis)


def price_outliers(events: DataFrame, whis: float = 1.5) -> DataFrame:
    """Purchase rows whose price lies outside the box-plot fences."""
    rows = purchase_events(events)
    n, (q1, q3) = exact_quantiles(rows.select("price"), "price", [0.25, 0.75])
    if n == 0:
        return rows.limit(0)
    iqr = q3 - q1
    lo, hi = q1 - whis * iqr, q3 + whis * iqr
    return rows.where((F.col("price") < F.lit(lo)) | (F.col("price") > F.lit(hi)))


def approx_price_quartiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of purchase prices from a Greenwald-Khanna sketch.

    The rank error is at most n / accuracy; 10,000 keeps it ten times below a
    0.001 * n bound, with memory independent of n.
    """
    p = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (
        purchases(events)
        .where(F.col("price").isNotNull())
        .agg(p.alias("_q"))
        .select(
            F.col("_q")[0].alias("q1"),
            F.col("_q")[1].alias("median"),
            F.col("_q")[2].alias("q3"),
        )
    )


def net_basket(events: DataFrame, cap: float = 100) -> DataFrame:
    """Per user, cart prices minus removed prices, kept in (0, cap]."""
    amt = amount("price")
    signed = F.when(F.col("event_type") == CART, amt).when(F.col("event_type") == REMOVE, -amt)
    baskets = (
        events.where(F.col("event_type").isin(CART, REMOVE))
        .groupBy("user_id")
        .agg(F.sum(signed).alias("_basket"))
    )
    return baskets.where((F.col("_basket") > 0) & (F.col("_basket") <= F.lit(cap))).select(
        "user_id", F.col("_basket").cast("double").alias("basket")
    )


def basket_box(events: DataFrame, cap: float = 100, whis: float = 1.0) -> DataFrame:
    """Box-plot statistics of the kept net baskets."""
    return box_statistics(net_basket(events, cap).select("basket"), "basket", whis)


def purchases_per_user(events: DataFrame) -> DataFrame:
    """Purchase rows per known buyer."""
    return (
        purchases(events)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def frequency_histogram(events: DataFrame, width: int = 10) -> DataFrame:
    """Buyers per band of `width` purchases (bucket = floor(count / width))."""
    per_user = purchases_per_user(events)
    return (
        per_user.groupBy(F.floor(F.col("n") / F.lit(width)).cast("long").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def spend_histogram(events: DataFrame, width: float = 50, cap: float = 225) -> DataFrame:
    """Buyers with spend in [0, cap] per band centred on multiples of `width`."""
    spend = (
        purchases(events)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(amount_sum("price").alias("spend"))
        .where(F.col("spend").isNotNull() & (F.col("spend") >= 0) & (F.col("spend") <= F.lit(cap)))
    )
    w = F.lit(width).cast("decimal(18,2)")
    bucket = F.floor((F.col("spend") + w / 2) / w).cast("long")
    return spend.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("customers"))


def monthly_user_frequency(events: DataFrame) -> DataFrame:
    """Purchases per buyer and UTC month start, with the buyer's total on every row.

    The window runs over one row per (buyer, month), so even the busiest buyer
    has only as many rows as months.
    """
    monthly = (
        purchases(events)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id", utc_month_start("event_time").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return monthly.withColumn("total", F.sum("n").over(Window.partitionBy("user_id")).cast("long"))
