"""Sales reports over the landed event lines of a data folder.

Each function takes a Spark session and the folder that holds the Parquet
tables, and returns the report as a DataFrame. They read `shop_events` as it
landed (every file, repeats included), as the analysts' charts do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import sales
from tillwise.session import use_utc
from tillwise.sources.tables import shop_events


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return shop_events(spark, tables_dir)


def purchase_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.purchase_events(_events(spark, tables_dir))


def event_type_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.event_type_share(_events(spark, tables_dir))


def daily_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.daily_buyers(_events(spark, tables_dir))


def approx_daily_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.approx_daily_buyers(_events(spark, tables_dir))


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.monthly_revenue(_events(spark, tables_dir))


def daily_spend_per_buyer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.daily_spend_per_buyer(_events(spark, tables_dir))


def purchase_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.purchase_totals(_events(spark, tables_dir))


def price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.price_summary(_events(spark, tables_dir))


def price_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.price_box(_events(spark, tables_dir), whis=1.5)


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.price_outliers(_events(spark, tables_dir), whis=1.5)


def approx_price_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.approx_price_quartiles(_events(spark, tables_dir))


def net_basket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.net_basket(_events(spark, tables_dir), cap=100)


def basket_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.basket_box(_events(spark, tables_dir), cap=100, whis=1.0)


def purchases_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.purchases_per_user(_events(spark, tables_dir))


def frequency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.frequency_histogram(_events(spark, tables_dir), width=10)


def spend_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.spend_histogram(_events(spark, tables_dir), width=50, cap=225)


def monthly_user_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.monthly_user_frequency(_events(spark, tables_dir))
