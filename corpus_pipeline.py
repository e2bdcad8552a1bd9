"""From raw documents to token ids: the stages of a training corpus, each written before the next.

Text of no known language goes, of near copies one stays, secrets are blanked out,
sources are repeated to their weights, and what is left is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import byte_bpe, languages, mixing, secret_spans, simhash
from tillwise.llm.rows import saved, table, unused

#: Text that fits its language less than this share of the language's lowest usual fit is in none of the languages.
LEAST_SHARE = 0.7


def least_fits(found: DataFrame, profiles: dict) -> dict[str, float]:
    """Per language the least fit of its texts, from rows of (lang, found, fit).

    The lowest usual fit is the one that 99% of a language's labelled texts exceed. Where
    these are too few to fill a profile, other good texts fit it less, so less is asked.
    """
    usual = found.where("lang = found").groupBy("lang").agg(F.percentile_approx("fit", F.lit(0.01), F.lit(1000)).alias("fit"))
    return {r.lang: LEAST_SHARE * r.fit * len(profiles[r.lang]) / languages.PROFILE for r in usual.collect()}


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the table labels; a missing label is filled in.

    Texts that are NULL or without letters go. If no document has a label, all stay.
    """
    profiles = languages.learn_profiles(docs)
    if not profiles:
        return docs
    names = unused(docs, "_lang"), unused(docs, "_fit")
    judged = saved(languages.identify(docs, profiles, to=names), "corpus-fits")
    found, fit = map(F.col, names)
    least = F.lit(0.0)
    for lang, bound in least_fits(judged.select("lang", found.alias("found"), fit.alias("fit")), profiles).items():
        least = F.when(found == lang, bound).otherwise(least)
    known = judged.where((found != languages.UNKNOWN) & (fit >= least))
    return known.withColumn("lang", F.coalesce("lang", found)).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.one_of_each_group(docs, width=3, max_bits=2)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their secrets blanked out."""
    return secret_spans.redact(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that sources reach their share of 150% of all words."""
    rows = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"), F.struct(*docs.columns).alias("row"))
    mixed = mixing.repetitions(rows, mixing.cycled_weights(docs), share=1.5, most=2.0)
    return mixing.emit(mixed).select("row.*")


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds `ids`, the packed token ids of each text, and their number."""
    found = byte_bpe.encode_texts(docs, byte_bpe.default_ranks())
    return found.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("language", known_language),
    ("near_copies", without_near_copies),
    ("secrets", without_secrets),
    ("mixing", mixed_sources),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
