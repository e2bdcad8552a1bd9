"""Quality scores from histogram gradient-boosted trees over document statistics.

Spark describes every document by a dozen numbers. The trees are fitted on a bounded
sample of labelled documents: each number is cut into bins once, and a split is chosen
from sums per bin. The fitted trees are full binary trees laid out in three arrays, so
that a batch of documents passes all trees together, one level at a time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.llm.languages import held_out
from tillwise.llm.rows import saved, table, unit_hash
from tillwise.llm.texts import add_columns

#: The trees are fitted on at most so many labelled documents, drawn by a hash of their ids.
SAMPLE = 20_000
TREES, DEPTH, RATE, BINS = 80, 4, 0.15, 64
#: What a leaf's value is drawn towards zero by, and the least weight (about four undecided documents) of a leaf.
SHRINK, LEAST = 1.0, 1.0
MARKS = re.compile(r"[^\w\s]")
#: Words that end in other marks than sentences do, and runs of marks; linear in a text without blanks.
ODD_WORD = re.compile(r"\b\w++(?:[^\w\s.,;:?!'’\"»)-]++|!{2,})|[^\w\s]{2,}+")


def statistics(text: str) -> list[float]:
    """Length, word lengths, and shares of repeats, capitals, digits, marks and odd words, of a whole text."""
    words = text.split()
    lines = [line for line in text.splitlines() if line.strip()]
    n, chars = len(words) or 1, sum(map(len, words)) or 1
    counts = Counter(words)
    pairs = len(set(zip(words, words[1:])))
    marks = Counter(MARKS.findall(text))
    usual = sum(marks[c] for c in ".,;:?!'\"-")
    sizes = np.fromiter(map(len, counts), dtype=np.int64, count=len(counts))
    often = np.fromiter(counts.values(), dtype=np.int64, count=len(counts))
    return [
        float(np.log1p(len(words))), chars / n, float(sizes.max(initial=0)), float((often * (sizes < 3)).sum() / n),
        len(counts) / n, pairs / n, float(often.max(initial=0) / n), len(set(lines)) / (len(lines) or 1), n / (len(lines) or 1),
        sum(map(str.isupper, text)) / chars, sum(map(str.isdigit, text)) / chars,
        usual / n, (marks.total() - usual) / n, marks["!"] / n, len(ODD_WORD.findall(text)) / n,
    ]


@dataclass(frozen=True)
class Trees:
    """Full binary trees of one depth: row t of each array is tree t, the children of node i are 2i + 1 and 2i + 2.

    A row goes to the second child if its feature exceeds the node's threshold.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of features."""
        n_trees, inner = self.feature.shape
        first = np.arange(n_trees) * inner
        node = np.zeros((len(x), n_trees), dtype=np.int64)
        rows = np.arange(len(x))[:, None]
        for _ in range((inner + 1).bit_length() - 1):
            at = first + node
            node = 2 * node + 1 + (x[rows, self.feature.ravel()[at]] > self.threshold.ravel()[at])
        total = self.start + self.leaf.ravel()[np.arange(n_trees) * (inner + 1) + node - inner].sum(axis=1)
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> Trees:
    """Boosts trees on the logistic loss with second-order steps.

    With one class only, or without rows, the score is the share of class 1 (0 without rows).
    """
    inner = 2**depth - 1
    feature, threshold, leaf = np.zeros((trees, inner), dtype=np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    share = float(y.mean()) if len(y) else 0.0
    with np.errstate(divide="ignore"):
        start = float(np.log(share) - np.log1p(-share))
    if not 0 < share < 1:
        return Trees(feature, threshold, leaf, start)
    width = x.shape[1]
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1], method="lower")) for f in range(width)]
    binned = np.stack([np.searchsorted(edges[f], x[:, f]) for f in range(width)], axis=1) + np.arange(width) * BINS
    total = np.full(len(y), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            n = 2**level
            at = ((node - n + 1)[:, None] * (width * BINS) + binned).ravel()
            g, h = (np.bincount(at, np.repeat(v, width), n * width * BINS).reshape(n, width, BINS).cumsum(axis=2) for v in (slope, weight))
            all_g, all_h = g[:, :1, -1:], h[:, :1, -1:]
            gain = g**2 / (h + SHRINK) + (all_g - g) ** 2 / (all_h - h + SHRINK) - all_g**2 / (all_h + SHRINK)
            gain[(h < LEAST) | (all_h - h < LEAST)] = 0
            best = gain.reshape(n, -1).argmax(axis=1)
            for i in np.flatnonzero(gain.reshape(n, -1).max(axis=1) > 1e-9):
                f, cut = divmod(int(best[i]), BINS)
                feature[t, n - 1 + i], threshold[t, n - 1 + i] = f, edges[f][cut]
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[t, node]] > threshold[t, node])
        g, h = (np.bincount(node - inner, v, inner + 1) for v in (slope, weight))
        leaf[t] = RATE * g / (h + SHRINK)
        total += leaf[t, node - inner]
    return Trees(feature, threshold, leaf, start)


def fit_quality(labelled: DataFrame) -> Trees:
    """Trees fitted on all rows of (text, quality), which must be a bounded sample."""
    described = add_columns(labelled.select("quality", "text"), "text", "x array<double>", lambda: lambda text: (statistics(text),), keep=["quality"])
    rows = sorted(described.select("x", "quality").collect())  # in a fixed order, so that reruns sum alike
    x = np.array([r.x for r in rows]).reshape(len(rows), -1)
    return fit_trees(x, np.array([r.quality for r in rows], dtype=float))


def score_quality(docs: DataFrame, trees: Trees, keep: list[str] | None = None) -> DataFrame:
    """Adds `score`, the probability of good quality, to documents (or to their columns `keep`).

    It is judged by the text alone; NULL texts count as empty ones, and equal texts get
    equal scores. The new column replaces one of the same name.
    """
    names = [c for c in (docs.columns if keep is None else keep) if c != "score"]
    rows = docs.select(*names, docs["text"].alias("_given"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                x = np.array([statistics(text.as_py() or "") for text in batch.column(len(names))])
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(trees.scores(x))], names=[*names, "score"])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields[:-1], T.StructField("score", T.DoubleType())]))


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from four fifths of the labels."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    known = labels.where(~held_out(F.col("doc_id"), 5, 0)).where("quality IS NOT NULL").select("doc_id", "quality")
    drawn = known.orderBy(unit_hash("doc_id"), "doc_id").limit(SAMPLE)  # bounded, so it can be broadcast
    labelled = saved(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"), "quality-labelled")
    scored = score_quality(docs.withColumn("held_out", held_out(F.col("doc_id"), 5, 0)), fit_quality(labelled), ["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
