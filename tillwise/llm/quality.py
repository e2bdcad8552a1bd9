"""Quality rules for text, and robust outliers of text statistics.

Beside fixed rules, documents are judged against their own kind. Per language and
source, a location and a covariance of transformed statistics are estimated from the
inner part of the documents, so that junk can't widen what counts as normal (the
minimum covariance determinant). Documents far from it by Mahalanobis distance go.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.rows import saved, table
from tillwise.llm.texts import add_columns, shingles

BLANKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MARKS = ".,;:?!"
#: Words in a window that counts as repeated when it occurs again.
WINDOW = 5
#: The share of documents that the estimates rest on, and what scales their covariance to that of all
#: (for four normal measures).
INNER, INNER_SCALE = 0.75, 1.49
#: Measures spread by at least this much: word length, then roots of shares of characters.
FLOOR = (0.25, 0.025, 0.025, 0.025)
#: A small group leans on its language as if on so many further documents.
PRIOR = 50
STEPS = 5
#: Documents beyond this distance are outliers.
LIMIT = 10.0


def text_statistics(text: str) -> tuple[int, ...]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, then capitals and punctuation marks."""
    data = text.encode()
    chars = len(text) - sum(map(text.count, BLANKS))
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    n_words, repeated = len(data.split()), 0
    if n_words >= WINDOW:
        windows = shingles(data, WINDOW)
        counts = Counter(windows)
        if len(counts) < len(windows):
            covered = 0  # words before this one are counted or not repeated
            for i, window in enumerate(windows):
                if counts[window] > 1:
                    repeated += i + WINDOW - max(covered, i)
                    covered = i + WINDOW
    return (
        n_words, chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated,
        sum(map(str.isupper, text)), sum(map(text.count, MARKS)),
    )


def _measures() -> list[Column]:
    """Statistics made comparable: short texts are drawn towards the usual, shares towards a bell shape."""
    share = [F.sqrt(F.col(c) / (F.col("word_chars") + 100)) for c in ("n_symbols", "n_capitals", "n_marks")]
    return [(F.col("word_chars") + 50) / (F.col("n_words") + 10), *share]


def _distance(center: str, precision: str) -> Column:
    """The squared Mahalanobis distance of the column array `x`."""
    off = [F.col("x")[i] - F.col(center)[i] for i in range(len(FLOOR))]
    n = len(off)
    return sum((off[i] * off[j] * F.col(precision)[i * n + j] * (1 if i == j else 2) for i in range(n) for j in range(i, n)), F.lit(0.0))


def _estimates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and inverse covariance from each group's count, sums and sums of products."""
    k = len(FLOOR)
    for groups in batches:
        sums = np.array(groups["sums"].tolist()).reshape(len(groups), -1)
        mean = sums[:, 1 : k + 1] / sums[:, :1]
        products = (sums[:, k + 1 :] / sums[:, :1]).reshape(-1, k, k)
        spread = (products - mean[:, :, None] * mean[:, None]) * INNER_SCALE + np.diag(np.square(FLOOR))
        inverse = np.linalg.inv(spread).reshape(-1, k * k)
        yield pd.DataFrame({"kind": groups["kind"], "center": list(mean), "precision": list(inverse)})


def robust_distances(rows: DataFrame, steps: int = STEPS) -> DataFrame:
    """Adds `distance` to rows of (lang, source, x): how far each is from its group's inner part.

    Starts from medians and quartiles. Each step keeps the nearest share of every
    group and estimates anew from it, which never raises the determinant. All steps
    aggregate sums, so a group of any size is spread over tasks. NULL languages and
    sources are groups of their own.
    """
    k = len(FLOOR)
    kind = F.concat_ws("\x1f", F.coalesce("lang", F.lit("\x1e")), F.coalesce("source", F.lit("\x1e")))
    rows = rows.withColumn("kind", kind)
    quartiles = [F.percentile_approx(F.col("x")[i], F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))) for i in range(k)]
    first = rows.groupBy("kind").agg(F.array(*quartiles).alias("q"))
    spread = [1 / (((F.col("q")[i][2] - F.col("q")[i][0]) / 1.349) ** 2 + FLOOR[i] ** 2) for i in range(k)]
    diagonal = F.array(*[spread[i] if i == j else F.lit(0.0) for i in range(k) for j in range(k)])
    fitted = saved(first.select("kind", F.transform("q", lambda q: q[1]).alias("center"), diagonal.alias("precision")), "quality-fit")

    x = [F.col("x")[i] for i in range(k)]
    terms = [F.lit(1.0), *x, *[a * b for a in x for b in x]]
    by_lang = Window.partitionBy("lang")
    for _ in range(steps):
        placed = rows.join(fitted, "kind").select("kind", "lang", "x", _distance("center", "precision").alias("d"))
        edge = placed.groupBy("kind").agg(F.percentile_approx("d", F.lit(INNER)).alias("edge"))
        # Written first, so that Spark may split a large group's rows in the join.
        inner = placed.join(saved(edge, "quality-edge"), "kind").where("d <= edge")
        sums = inner.groupBy("kind", "lang").agg(*[F.sum(term).alias(f"s{i}") for i, term in enumerate(terms)])
        leaning = [F.col(f"s{i}") + PRIOR * F.sum(f"s{i}").over(by_lang) / F.sum("s0").over(by_lang) for i in range(len(terms))]
        sums = sums.select("kind", F.array(*leaning).alias("sums"))
        fitted = saved(sums.mapInPandas(_estimates, "kind string, center array<double>, precision array<double>"), "quality-fit")
    return rows.join(fitted, "kind").withColumn("distance", F.sqrt(_distance("center", "precision"))).drop("kind", "center", "precision")


def judge_quality(docs: DataFrame, limit: float = LIMIT) -> DataFrame:
    """Statistics, rule verdict, distance and final verdict of every row of (doc_id, text, lang, source).

    Texts of under 10 words, NULL and empty ones included, fail the rules, and so do
    those with over a fifth of their words in repeated passages.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"]
    counted = add_columns(docs, "text", ", ".join(f"{n} long" for n in names), lambda: text_statistics, keep=["doc_id", "lang", "source"])
    rows = saved(counted.withColumn("x", F.array(*_measures())), "quality-statistics")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    found = robust_distances(rows).withColumn("base_failed", failed)
    return found.withColumn("kept", ~failed & (F.col("distance") <= limit)).drop("x")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents pass the quality rules and are no outliers of their language and source."""
    found = judge_quality(table(spark, sf_dir, "documents"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )
