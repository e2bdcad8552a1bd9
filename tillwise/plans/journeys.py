"""Reports on buyers' journeys over a data folder, with the SQL that states the same results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import journeys
from tillwise.operators.events import dedupe_events, purchases
from tillwise.operators.items import collapse_items
from tillwise.session import use_utc
from tillwise.sources.tables import fact_events, item_catalog


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention by month of first purchase, without repeats and server-lag copies."""
    use_utc(spark)
    return journeys.cohort_retention(dedupe_events(purchases(fact_events(spark, tables_dir))))


def category_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From view to cart to purchase, per product category."""
    return journeys.category_funnel(fact_events(spark, tables_dir), collapse_items(item_catalog(spark, tables_dir)))


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that share a basket."""
    return journeys.bought_together(purchases(fact_events(spark, tables_dir)))


def repurchase_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who of the past buyers purchases again in February 2023, learned from the two months before."""
    return journeys.repurchase_forecast(fact_events(spark, tables_dir), ["2022-12-01", "2023-01-01", "2023-02-01", "2023-03-01"])


COHORT_RETENTION = """
WITH fact AS (
  SELECT DISTINCT event_type, product_id, price, user_id, user_session, event_time FROM shop_events
  WHERE source_file LIKE 'data\\_20%' ESCAPE '\\' AND event_type = 'purchase' AND event_time IS NOT NULL),
kept AS (
  SELECT *, lead(event_time) OVER (PARTITION BY product_id, price, user_id, user_session ORDER BY event_time) AS later FROM fact),
bought AS (
  SELECT user_id, CAST(price AS DECIMAL(18, 2)) AS price, date_trunc('month', event_time) AS month FROM kept
  WHERE (later IS NULL OR later - event_time > INTERVAL 1 SECOND) AND user_id IS NOT NULL),
firsts AS (SELECT user_id, min(month) AS cohort FROM bought GROUP BY ALL),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY ALL),
months AS (SELECT cohort, cohort_size, unnest(range(0, 1 + date_diff('month', cohort, (SELECT max(month) FROM bought)))) AS month_offset FROM sizes),
active AS (
  SELECT cohort, date_diff('month', cohort, month) AS month_offset, count(DISTINCT user_id) AS buyers, sum(price) AS revenue
  FROM bought JOIN firsts USING (user_id) GROUP BY ALL)
SELECT CAST(cohort AS DATE), month_offset, cohort_size, coalesce(buyers, 0), coalesce(buyers, 0) / cohort_size, CAST(coalesce(revenue, 0) AS DOUBLE)
FROM months LEFT JOIN active USING (cohort, month_offset)
"""

CATEGORY_FUNNEL = """
WITH e AS (
  SELECT user_session, product_id, event_type, event_time FROM shop_events
  WHERE source_file LIKE 'data\\_20%' ESCAPE '\\' AND event_time IS NOT NULL AND user_session IS NOT NULL AND product_id IS NOT NULL),
v AS (SELECT user_session, product_id, min(event_time) AS viewed FROM e WHERE event_type = 'view' GROUP BY ALL),
c AS (SELECT v.user_session, v.product_id, min(event_time) AS carted FROM v JOIN e USING (user_session, product_id)
      WHERE event_type = 'cart' AND event_time >= viewed GROUP BY ALL),
p AS (SELECT DISTINCT c.user_session, c.product_id, true AS purchased FROM c JOIN e USING (user_session, product_id)
      WHERE event_type = 'purchase' AND event_time >= carted),
i AS (SELECT product_id, string_agg(DISTINCT category_code, ', ' ORDER BY category_code) AS category_code FROM item_catalog
      WHERE category_id IS NOT NULL GROUP BY ALL)
SELECT category_code, count(*), count(carted), count(purchased), count(carted) / count(*),
       count(purchased) / count(*)
FROM v LEFT JOIN c USING (user_session, product_id) LEFT JOIN p USING (user_session, product_id) LEFT JOIN i USING (product_id)
GROUP BY category_code
"""

BOUGHT_TOGETHER = """
WITH b AS (
  SELECT DISTINCT user_session, product_id FROM shop_events
  WHERE source_file LIKE 'data\\_20%' ESCAPE '\\' AND event_type = 'purchase' AND user_session IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY ALL),
pairs AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS baskets FROM b x JOIN b y ON x.user_session = y.user_session AND x.product_id < y.product_id GROUP BY ALL)
SELECT a, pairs.b, baskets, baskets / na.n, baskets / nb.n, baskets * (SELECT count(DISTINCT user_session) FROM b) / (na.n * nb.n)
FROM pairs JOIN n na ON na.product_id = a JOIN n nb ON nb.product_id = pairs.b
"""
