"""Checks of incoming data over a data folder, with the SQL that states the same results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import audits
from tillwise.schemas import FEATURES
from tillwise.session import use_utc
from tillwise.sources.tables import item_catalog, score_samples, shop_events, train_samples


def audit_event_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is wrong with each event file, to decide on before the files are merged."""
    use_utc(spark)
    return audits.audit_event_files(shop_events(spark, tables_dir), item_catalog(spark, tables_dir))


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each feature of the scoring rows is distributed as in the training rows."""
    return audits.feature_drift(train_samples(spark, tables_dir), score_samples(spark, tables_dir))


AUDIT_EVENT_FILES = """
WITH r AS (SELECT event_time, event_type, product_id, price, user_id, user_session, count(DISTINCT source_file) AS files FROM shop_events GROUP BY ALL),
m AS (
  SELECT *, CASE WHEN regexp_matches(source_file, '^data_[0-9]{4}_(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)[.]csv$')
                 THEN strptime(source_file, 'data_%Y_%b.csv') END AS month FROM shop_events)
SELECT source_file, count(*),
       count(*) FILTER (m.event_time IS NULL OR m.event_type IS NULL OR m.product_id IS NULL OR m.price IS NULL OR m.user_id IS NULL OR m.user_session IS NULL),
       count(*) FILTER (m.event_type NOT IN ('view', 'cart', 'remove_from_cart', 'purchase')),
       CASE WHEN any_value(month) IS NOT NULL THEN count(*) FILTER (date_trunc('month', m.event_time) <> month) END,
       count(*) - count(DISTINCT (m.event_time, m.event_type, m.product_id, m.price, m.user_id, m.user_session)),
       count(*) FILTER (files > 1),
       count(*) FILTER (m.product_id IS NOT NULL AND m.product_id NOT IN (SELECT product_id FROM item_catalog WHERE product_id IS NOT NULL))
FROM m JOIN r ON m.event_time IS NOT DISTINCT FROM r.event_time AND m.event_type IS NOT DISTINCT FROM r.event_type
  AND m.product_id IS NOT DISTINCT FROM r.product_id AND m.price IS NOT DISTINCT FROM r.price
  AND m.user_id IS NOT DISTINCT FROM r.user_id AND m.user_session IS NOT DISTINCT FROM r.user_session
GROUP BY source_file
"""

FEATURE_DRIFT = f"""
WITH v AS (
  SELECT 0 AS side, * FROM (UNPIVOT (SELECT {", ".join(FEATURES)} FROM train_samples) ON COLUMNS(*) INTO NAME feature VALUE value)
  UNION ALL SELECT 1, * FROM (UNPIVOT (SELECT {", ".join(FEATURES)} FROM score_samples) ON COLUMNS(*) INTO NAME feature VALUE value)),
n AS (SELECT feature, count(*) FILTER (side = 0) AS a, count(*) FILTER (side = 1) AS b FROM v GROUP BY ALL),
c AS (SELECT feature, a, b, sum(1 - side) OVER up / a - sum(side) OVER up / b AS off FROM v JOIN n USING (feature)
      WINDOW up AS (PARTITION BY feature ORDER BY value RANGE UNBOUNDED PRECEDING))
SELECT *, distance > 1.883 * sqrt((a + b) / (a * b)) FROM (SELECT feature, a, b, max(abs(off)) AS distance FROM c GROUP BY feature, a, b)
"""
