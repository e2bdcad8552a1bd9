"""What buyers do over time: retention by cohort, the purchase funnel, joint purchases, and who returns."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import MICROS_PER_DAY, micros_of, utc_timestamp
from tillwise.functions.money import price_sum
from tillwise.operators.events import PURCHASE


def _month_number(moment: str) -> Column:
    return F.year(moment) * 12 + F.month(moment) - 1


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Per month of first purchase and month after it: buyers who return, and what they spend.

    Purchases without a buyer or a time don't count. Every cohort has a row for each
    month up to the last purchase of anyone, also where nobody bought.
    """
    known = purchases.where("user_id IS NOT NULL AND event_time IS NOT NULL")
    monthly = known.groupBy("user_id", _month_number("event_time").alias("month")).agg(price_sum("price").alias("spent"))
    first = monthly.groupBy("user_id").agg(F.min("month").alias("start"))
    sizes = first.groupBy("start").agg(F.count(F.lit(1)).alias("cohort_size"))
    last = monthly.agg(F.max("month")).first()[0]
    months = sizes.withColumn("month_offset", F.explode(F.sequence(F.lit(0), F.lit(last).cast("int") - F.col("start"))))
    active = (
        monthly.join(first, "user_id")
        .groupBy("start", (F.col("month") - F.col("start")).alias("month_offset"))
        .agg(F.count(F.lit(1)).alias("buyers"), F.sum("spent").alias("revenue"))
    )
    buyers = F.coalesce("buyers", F.lit(0))
    return months.join(active, ["start", "month_offset"], "left").select(
        F.make_date(F.floor(F.col("start") / 12).cast("int"), (F.col("start") % 12 + 1).cast("int"), F.lit(1)).alias("cohort"),
        "month_offset",
        "cohort_size",
        buyers.alias("buyers"),
        (buyers / F.col("cohort_size")).alias("retention"),
        F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
    )


def category_funnel(events: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: products viewed in a session, then put in the cart, then purchased.

    `products` has one row (product_id, category_code) per product. A visit is one
    session's events with one product, and starts with its first view.
    """

    def times(kind: str) -> Column:
        return F.when(F.col("event_type") == kind, F.col("event_time"))

    visits = (
        events.where("event_time IS NOT NULL AND user_session IS NOT NULL AND product_id IS NOT NULL")
        .groupBy("user_session", "product_id")
        .agg(F.min(times("view")).alias("viewed"), F.collect_set(times("cart")).alias("carts"), F.max(times(PURCHASE)).alias("bought"))
        .where("viewed IS NOT NULL")
        .withColumn("carted", F.array_min(F.filter("carts", lambda t: t >= F.col("viewed"))))
        .withColumn("purchased", F.col("bought") >= F.col("carted"))
    )
    counted = visits.join(products.select("product_id", "category_code"), "product_id", "left").groupBy("category_code").agg(
        F.count(F.lit(1)).alias("viewed"), F.count("carted").alias("carted"), F.count_if("purchased").alias("purchased")
    )
    return counted.select(
        "*", (F.col("carted") / F.col("viewed")).alias("cart_rate"), (F.col("purchased") / F.col("viewed")).alias("purchase_rate")
    )


def bought_together(purchases: DataFrame) -> DataFrame:
    """Pairs of products purchased in one session, with confidence both ways and lift.

    `lift` is how much more often the pair shares a basket than chance would have it.
    """
    baskets = purchases.where("user_session IS NOT NULL AND product_id IS NOT NULL").select("user_session", "product_id").distinct()
    total = baskets.select("user_session").distinct().count()
    holding = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    a, b = [baskets.withColumnRenamed("product_id", f"product_{side}") for side in "ab"]
    pairs = a.join(b, "user_session").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))
    for side in "ab":
        pairs = pairs.join(holding.toDF(f"product_{side}", f"n_{side}"), f"product_{side}")
    return pairs.select(
        "product_a",
        "product_b",
        "baskets",
        (F.col("baskets") / F.col("n_a")).alias("confidence_ab"),
        (F.col("baskets") / F.col("n_b")).alias("confidence_ba"),
        (F.col("baskets") * total / (F.col("n_a") * F.col("n_b"))).alias("lift"),
    )


def buyer_history(events: DataFrame, moment: str) -> DataFrame:
    """Per buyer with a purchase before a moment: how often, how lately and for how much they came."""
    days = (F.lit(micros_of(moment)) - F.unix_micros("event_time")) / MICROS_PER_DAY
    bought = F.col("event_type") == PURCHASE
    past = events.where(F.col("user_id").isNotNull() & (F.col("event_time") < utc_timestamp(moment)))
    measures = past.groupBy("user_id").agg(
        F.count_if(bought).alias("purchases"),
        F.count_if(bought & (days <= 30)).alias("late_purchases"),
        F.count_if(~bought & (days <= 30)).alias("late_visits"),
        F.min(F.when(bought, days)).alias("days_since_last"),
        F.max(F.when(bought, days)).alias("days_since_first"),
        F.greatest(price_sum(F.when(bought, F.col("price"))).cast("double"), F.lit(0.0)).alias("spent"),
    )
    logs = [F.log1p(F.coalesce(F.col(c), F.lit(0)).cast("double")).alias(c) for c in measures.columns[1:]]
    return measures.where("purchases > 0").select("user_id", *logs)


def buyers_between(events: DataFrame, start: str, end: str) -> DataFrame:
    """Each user with a purchase from `start` until before `end`."""
    when = F.col("event_time")
    bought = events.where((F.col("event_type") == PURCHASE) & (when >= utc_timestamp(start)) & (when < utc_timestamp(end)))
    return bought.where("user_id IS NOT NULL").select("user_id", F.lit(True).alias("purchased")).distinct()


def repurchase_forecast(events: DataFrame, months: list[str]) -> DataFrame:
    """How likely each past buyer is to purchase in the last month, and whether they did.

    `months` are the first days of consecutive months and the end of the last one. A
    logistic regression learns from the months before the last who of their past buyers
    came back. Scores are 0.5 where there is nothing to learn from.
    """

    def outcome(start: str, end: str) -> DataFrame:
        seen = buyer_history(events, start).join(buyers_between(events, start, end), "user_id", "left")
        return seen.fillna(False, ["purchased"])

    *earlier, last = [outcome(start, end) for start, end in zip(months, months[1:])]
    known = reduce(DataFrame.unionByName, earlier).withColumn("label", F.col("purchased").cast("double"))
    if known.select("label").distinct().count() < 2:
        return last.select("user_id", F.lit(0.5).alias("score"), "purchased")
    assembler = VectorAssembler(inputCols=[c for c in last.columns if c not in ("user_id", "purchased")], outputCol="measures")
    model = LogisticRegression(featuresCol="measures", regParam=1e-3).fit(assembler.transform(known))
    scored = model.transform(assembler.transform(last))
    return scored.select("user_id", vector_to_array("probability")[1].alias("score"), "purchased")
