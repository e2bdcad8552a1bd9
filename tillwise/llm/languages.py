"""Language identification by rank-order profiles of character n-grams.

A language's profile is the list of its most frequent n-grams. A text belongs to the
language whose profile puts the text's own most frequent n-grams least out of place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.rows import table
from tillwise.llm.texts import add_columns

NO_LETTERS = regex.compile(r"\P{L}+")
UNKNOWN = "und"
#: N-grams in a profile.
PROFILE = 400
#: N-grams that a task gathers before it counts them.
GATHERED = 1 << 20


def ngrams(text: str) -> np.ndarray:
    """The text's 1- to 3-grams inside words as integers; words have a blank at each end."""
    letters = NO_LETTERS.sub(" ", text.lower()).strip()
    if not letters:
        return np.empty(0, dtype=np.int64)
    c = np.frombuffer(f" {letters} ".encode("utf-32-le"), dtype="<u4").astype(np.int64)
    blank = c == ord(" ")
    pairs = c[:-1] << 21 | c[1:]
    return np.concatenate([c[~blank], pairs, (pairs[:-1] << 21 | c[2:])[~blank[1:-1]]])


def _counted(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The same counts with every n-gram once."""
    distinct, where = np.unique(np.concatenate(grams), return_inverse=True)
    return [distinct], [np.bincount(where, weights=np.concatenate(counts)).astype(np.int64)]


def _ngram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, gram, n) of each batch of (lang, text)."""
    for batch in batches:
        found: dict[str, tuple[list, list]] = {}
        for lang, text in zip(batch.column(0), batch.column(1)):
            grams, counts = found.setdefault(lang.as_py(), ([], []))
            distinct, n = np.unique(ngrams(text.as_py()), return_counts=True)
            grams.append(distinct)
            counts.append(n)
            if len(distinct) and sum(map(len, grams)) > GATHERED:
                found[lang.as_py()] = _counted(grams, counts)
        for lang, lists in found.items():
            (grams,), (counts,) = _counted(*lists)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], names=["lang", "gram", "n"])


def learn_profiles(labelled: DataFrame, size: int = PROFILE) -> dict[str, np.ndarray]:
    """Per language its most frequent n-grams in order, from all rows of (lang, text)."""
    counts = labelled.select("lang", "text").dropna().mapInArrow(_ngram_counts, "lang string, gram long, n long")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    rows = top.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("rank", "gram"))).gram.alias("grams")).orderBy("lang").collect()
    return {r.lang: np.array(r.grams, dtype=np.int64) for r in rows}


class Profiles:
    """All profiles side by side: the place of each n-gram in each language, or `size` if it has none."""

    def __init__(self, profiles: dict[str, np.ndarray], size: int = PROFILE) -> None:
        self.langs, self.size = list(profiles), size
        self.grams = np.unique(np.concatenate([*profiles.values(), np.empty(0, dtype=np.int64)]))
        self.places = np.full((len(profiles), len(self.grams) + 1), size)
        for row, grams in zip(self.places, profiles.values()):
            row[np.searchsorted(self.grams, grams)] = np.arange(len(grams))

    def closest(self, text: str) -> tuple[str, float]:
        """The language with the least out-of-place distance, and 1 less its share of the largest distance."""
        grams, counts = np.unique(ngrams(text), return_counts=True)
        if not len(grams) or not self.langs:
            return UNKNOWN, 0.0
        grams = grams[np.argsort(-counts, kind="stable")[: self.size]]
        where = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        where[self.grams[where] != grams] = len(self.grams)
        places = self.places[:, where]
        away = np.where(places < self.size, np.minimum(abs(places - np.arange(len(grams))), self.size), self.size).sum(axis=1)
        best = int(away.argmin())
        return self.langs[best], 1.0 - float(away[best]) / (self.size * len(grams))


def identify(
    docs: DataFrame, profiles: dict[str, np.ndarray], keep: list[str] | None = None, to: tuple[str, str] = ("lang_pred", "score")
) -> DataFrame:
    """Adds the language and its score (0 to 1), judged by the text alone.

    Texts that are NULL or have no letter are `und` with score 0, and so are all
    texts when no language was learned. Ties go to the first language by name.
    """

    def prepare():
        return Profiles(profiles).closest

    return add_columns(docs, "text", f"{to[0]} string, {to[1]} double", prepare, keep)


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that nothing is learned from."""
    return F.crc32(doc_id.cast("string")) % folds == fold


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled three quarters of them."""
    docs = table(spark, sf_dir, "documents").withColumn("held_out", held_out(F.col("doc_id"), 4, 2))
    profiles = learn_profiles(docs.where("NOT held_out"))
    return identify(docs, profiles, keep=["doc_id", "held_out"])
