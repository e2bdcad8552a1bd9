"""tillwise: retail clickstream warehousing and tabular classification on Spark.

Two workloads share this package:

* a clickstream warehouse: monthly event files are loaded, unioned into one
  event fact table, cleaned of repeated events and server-lag copies, enriched
  with item attributes, and analysed (sales series, price and basket
  distributions, purchase frequency, recency/frequency/monetary segments);
* a two-class tabular classifier: feature profiling, scaling, principal
  components, variance inflation, and decision-tree, nearest-neighbour,
  logistic and voting classifiers with their evaluation.

Every operator takes and returns Spark DataFrames and is written with built-in
column expressions so Catalyst can push filters and prune columns.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
