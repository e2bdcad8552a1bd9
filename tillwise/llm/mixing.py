"""Mixing sources to target weights by repeating documents.

A source's rate is its target divided by its words. Each document is emitted
floor(rate) times, and once more with a probability equal to the fraction, drawn
from a hash of its id: reruns agree, and each source comes near its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.rows import saved, table, unit_hash

#: A word is a run of anything but blanks, tabs and line ends.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float, most: float) -> DataFrame:
    """Adds `target` to (source, source_size, weight): `share` of all words, dealt by weight.

    A target stops at `most` times its source's size; what is beyond goes to the
    other sources by weight, until none is above. Each pass needs two sums only.
    """
    limit = F.col("source_size") * most
    total, level = (sizes.agg(F.sum("source_size")).first()[0] or 0) * share, 0.0
    while True:
        full = limit <= F.col("weight") * level
        used, open_weight = sizes.agg(
            F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0).otherwise(F.col("weight")))
        ).first()
        raised = (total - used) / open_weight if open_weight else level
        if raised <= level:
            return sizes.withColumn("target", F.least(limit, F.col("weight") * level))
        level = raised


def repetitions(docs: DataFrame, weights: DataFrame, share: float = 1.0, most: float = 2.0, seed: int = 0) -> DataFrame:
    """Adds source_size, target and copies to rows of (doc_id, source, size, ...).

    `weights` has one row (source, weight) per source, a NULL source included.
    Sources of no words get rate 0. Repeated ids draw alike.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    sizes = sizes.join(weights.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    targets = source_targets(saved(sizes, "mix-sources"), share, most).drop("weight").withColumnRenamed("source", "_source")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    extra = unit_hash("doc_id", F.lit(seed)) < rate - F.floor(rate)
    return (
        docs.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", (F.floor(rate) + extra.cast("long")).cast("int"))
        .drop("_source")
    )


def emit(docs: DataFrame, copies: str = "copies") -> DataFrame:
    """Each row as often as its `copies` says; rows with 0 go."""
    return docs.withColumn(copies, F.explode(F.array_repeat(F.lit(1), F.col(copies)))).drop(copies)


def cycled_weights(sources: DataFrame, cycle: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """(source, weight): the weights in turn over the sources by code point, NULL last."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1  # one row per source
    return sources.select("source").distinct().select("source", F.array(*map(F.lit, cycle))[place % len(cycle)].alias("weight"))


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words each document gives to a mix of 150% of all words, weighted by source."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    docs = saved(docs, "mix-documents")
    mixed = repetitions(docs, cycled_weights(docs), share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
