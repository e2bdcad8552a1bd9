"""Toxicity scores from gradient-boosted trees over dense text features.

A lexicon of words that mark toxic documents is learned from labels. The features
say how dense these words are, how near they stand to a second person, and how much
of a text is capitals, punctuation and words spelled to slip past filters. Boosted
trees score them, and isotonic regression turns scores into probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.languages import held_out
from tillwise.llm.rows import saved, table, unit_hash
from tillwise.llm.texts import add_columns

#: The classifier is fitted on at most so many labelled documents, drawn by a hash of their ids.
SAMPLE = 20_000
LEXICON = 200
WORD = re.compile(r"[^\W_](?:[\w@$*!]*[^\W_])?")
#: Signs that stand for letters in disguised words.
DISGUISE = str.maketrans("4301$57@!*", "aeoisstaii")
SECOND_PERSON = frozenset("you your yours yourself ur tu te toi ton tes vous du dich dir dein ihr euch ti tus usted".split())
NEAR = 5


def words(text: str) -> list[str]:
    return WORD.findall(text.lower())


def plain(word: str) -> str:
    """A disguised word's letters; numbers and ordinary words stay."""
    return word if word.isalpha() or word.isdigit() else word.translate(DISGUISE)


def features(text: str, lexicon: dict[str, float]) -> list[float]:
    """Lexicon density, weight and peak, hits near a second person, capitals, punctuation, disguise, length."""
    found = words(text)
    n, chars = len(found) or 1, len(text) or 1
    odd = [i for i, w in enumerate(found) if not (w.isalpha() or w.isdigit())]
    for i in odd:
        found[i] = plain(found[i])
    hits = [i for i, w in enumerate(found) if w in lexicon]
    near = sum(not SECOND_PERSON.isdisjoint(found[max(0, i - NEAR) : i + NEAR + 1]) for i in hits)
    weights = [lexicon[found[i]] for i in hits]
    return [
        len(hits) / n, sum(weights) / n, max(weights, default=0.0), float(len({found[i] for i in hits})), near / n,
        sum(map(str.isupper, text)) / chars, sum(map(text.count, "!?*#$%&")) / chars, len(odd) / n, float(n),
    ]


def learn_lexicon(labelled: DataFrame, size: int = LEXICON) -> dict[str, float]:
    """The words whose share of toxic documents most exceeds that of others, by z-score, from (text, toxic)."""
    totals = labelled.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    toxic, clean = totals[0] or 0, totals[1] - (totals[0] or 0)
    if not toxic or not clean:
        return {}

    def prepare() -> Callable:
        return lambda text: (list(dict.fromkeys(map(plain, words(text)))),)

    seen = add_columns(labelled, "text", "words array<string>", prepare, keep=["toxic"]).select("toxic", F.explode("words").alias("word"))
    counts = seen.groupBy("word").agg(F.sum("toxic").alias("a"), F.count(F.lit(1)).alias("n"))
    share = F.col("n") / (toxic + clean)
    z = (F.col("a") / toxic - (F.col("n") - F.col("a")) / clean) / F.sqrt(share * (1 - share) * (1 / toxic + 1 / clean))
    best = counts.where(f"a > 1 AND n < {toxic + clean}").withColumn("z", z).where("z > 2").orderBy(F.desc("z"), "word").limit(size)
    return {r.word: r.z for r in best.collect()}


def fit(labelled: DataFrame) -> Callable[[DataFrame, list[str]], DataFrame]:
    """Learns from (doc_id, text, toxic) and returns a function that adds `score` to documents.

    A quarter of the rows only calibrates. If the labels lack one of the classes,
    every score is the share of toxic ones (0 without labels).
    """
    part = unit_hash("doc_id", F.lit("calibration")) < 0.25
    fitting, calibrating = labelled.where(~part), labelled.where(part)
    shares = [rows.agg(F.avg("toxic")).first()[0] or 0.0 for rows in (labelled, fitting, calibrating)]
    if not all(0 < share < 1 for share in shares):
        return lambda docs, keep: docs.select(*keep, F.lit(float(shares[0])).alias("score"))
    lexicon = learn_lexicon(fitting)

    def described(docs: DataFrame, keep: list[str]) -> DataFrame:
        found = add_columns(docs, "text", "_x array<double>", lambda: lambda text: (features(text, lexicon),), keep)
        return found.withColumn("_x", array_to_vector("_x"))

    trees = GBTClassifier(labelCol="toxic", featuresCol="_x", maxIter=20, maxDepth=3, seed=7).fit(described(fitting, ["toxic"]))

    def raw(docs: DataFrame, keep: list[str]) -> DataFrame:
        margin = vector_to_array("rawPrediction")[1].alias("_margin")
        return trees.transform(described(docs, keep)).select(*keep, margin)

    curve = IsotonicRegression(labelCol="toxic", featuresCol="_margin", predictionCol="score").fit(
        raw(calibrating, ["toxic"]).withColumn("toxic", F.col("toxic").cast("double"))
    )
    return lambda docs, keep: curve.transform(raw(docs, keep)).select(*keep, F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labels."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    known = labels.where(~held_out(F.col("doc_id"), 5, 0)).where("toxic IS NOT NULL").select("doc_id", "toxic")
    drawn = known.orderBy(unit_hash("doc_id"), "doc_id").limit(SAMPLE)  # bounded, so it can be broadcast
    labelled = saved(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"), "toxicity-labelled")
    scored = fit(labelled)(docs.withColumn("held_out", held_out(F.col("doc_id"), 5, 0)), ["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
