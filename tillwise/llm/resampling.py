"""Drawing documents that resemble a target: importance resampling on hashed words and word pairs.

Each document's features fall into buckets by their CRC. A bucket gains where the target
holds relatively more of it than the corpus. A document's weight is the mean gain of its
features, and the documents with the highest weights plus a hashed Gumbel draw are taken,
which draws without replacement by weight.

CRCs are computed for all distinct features of a batch at once: those of equal length form
a matrix of bytes, and one step updates the CRCs of a whole column.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.llm.rows import saved, table

BUCKETS = 10_000
#: Bytes of text that are split and hashed at a time; a longer text is one piece.
PIECE = 1 << 20
#: ASCII digits and letters in lower case and all other bytes of UTF-8 letters; 0 between words.
FOLDED = np.array([b if chr(b).isalnum() and b < 128 or b >= 128 else 0 for b in bytes(range(256)).lower()], dtype=np.uint8)


def _crc_steps() -> np.ndarray:
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, steps >> 1 ^ 0xEDB88320, steps >> 1).astype(np.uint32)
    return steps


CRC_STEPS = _crc_steps()


def _parts(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where the values of a large_binary array start and end, and their bytes."""
    _, offsets, data = values.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[values.offset : values.offset + len(values) + 1]
    return ends, np.frombuffer(data or b"", dtype=np.uint8)


def crc32s(values: pa.Array) -> np.ndarray:
    """The CRC-32 of every value of a large_binary array."""
    ends, data = _parts(values)
    sizes = np.diff(ends)
    order = np.argsort(sizes, kind="stable")
    found = np.empty(len(values), dtype=np.uint32)
    for group in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1) if len(order) else []:
        size = int(sizes[group[0]])
        if size > 64 * len(group):  # a few long values are quicker one by one
            found[group] = [zlib.crc32(data[ends[i] : ends[i + 1]]) for i in group]
            continue
        crc = np.full(len(group), 0xFFFFFFFF, dtype=np.uint32)
        for column in data[ends[group] + np.arange(size)[:, None]]:
            crc = CRC_STEPS[(crc ^ column) & 0xFF] ^ (crc >> 8)
        found[group] = ~crc
    return found


def feature_buckets(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of each word of some texts and of each word with the next one, -1 at a text's end.

    The first array holds each text's first word in these lists, and their end.
    """
    ends, data = _parts(texts)
    data = FOLDED[data[ends[0] : ends[-1]]]
    ends = ends - ends[0]
    inside = data > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = ends[:-1][ends[:-1] < len(data)]
    begins[heads] = inside[heads]  # a text's first word doesn't continue the last one of the text before
    begins = np.flatnonzero(begins)
    first = np.searchsorted(begins, ends)
    if not len(begins):
        return first, np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    places = np.concatenate([[0], np.cumsum(np.add.reduceat(inside, begins, dtype=np.int64))])
    words = pa.Array.from_buffers(pa.large_binary(), len(begins), [None, pa.py_buffer(places), pa.py_buffer(data[inside])]).dictionary_encode()
    which, known = words.indices.to_numpy().astype(np.int64), words.dictionary
    pairs = pa.array(which[:-1] * len(known) + which[1:]).dictionary_encode()
    left, right = np.divmod(pairs.dictionary.to_numpy(), len(known))
    joined = pc.binary_join_element_wise(known.take(pa.array(left)), known.take(pa.array(right)), pa.scalar(b" ", pa.large_binary()))
    single = (crc32s(known) % buckets).astype(np.int64)[which]
    double = np.append((crc32s(joined) % buckets).astype(np.int64)[pairs.indices.to_numpy()], -1)
    double[first[1:][first[1:] > 0] - 1] = -1
    return first, single, double


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Rows with some PIECE bytes of text at a time; the text is their last column, empty for NULL."""
    for batch in batches:
        texts = pc.fill_null(batch.column(batch.num_columns - 1).cast(pa.large_binary()), b"")
        cuts = np.flatnonzero(np.diff(_parts(texts)[0][:-1] // PIECE)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            if start < end:
                yield batch.slice(start, end - start), texts.slice(start, end - start)


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket, from a column `text`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets, dtype=np.int64)
        for _, piece in _pieces(batches):
            _, single, double = feature_buckets(piece, buckets)
            found += np.bincount(single, minlength=buckets) + np.bincount(double + 1, minlength=buckets + 1)[1:]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(found)], names=["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    for r in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r.bucket] = r.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much more frequent each bucket is in the target, rounded down."""
    s, t = corpus.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))).astype(np.int64)


def _weighing(gains: np.ndarray, names: list[str]) -> Callable:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, piece in _pieces(batches):
            first, single, double = feature_buckets(piece, len(gains))
            gained = np.append(0, np.cumsum(gains[single] + np.append(gains, 0)[double]))
            words = np.diff(first)
            n = np.maximum(2 * words - 1, 0)
            weight = np.diff(gained[first]) // np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(n), pa.array(weight)], names=[*names, "n_features", "weight"])

    return weigh


def gumbel(key: Column, seed: int) -> Column:
    """1000 times a Gumbel-distributed number that depends on the key and seed alone, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(2**32)
    return F.floor(-1000 * F.log(-F.log(share)))


def weigh_documents(docs: DataFrame, target: DataFrame, keep: list[str] | None = None, buckets: int = BUCKETS, seed: int = 7) -> DataFrame:
    """Adds `n_features`, `weight` and `score` to documents (or to their columns `keep`), by a target's texts.

    All texts of both tables count, repeats included; NULL texts and those without words
    have no features and weight 0. The new columns replace columns of the same name.
    Without documents or without a target, every bucket gains about nothing.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    names = [c for c in (docs.columns if keep is None else keep) if c not in ("n_features", "weight", "score")]
    rows = docs.select(*names, F.col("text").alias("_given"))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("n_features", T.LongType()), T.StructField("weight", T.LongType())])
    return rows.mapInArrow(_weighing(gains, names), schema).withColumn("score", F.col("weight") + gumbel(F.col("doc_id"), seed))


def rank_drawn(weighed: DataFrame, percent: int = 25, least_words: int = 20) -> DataFrame:
    """Adds `rank`: 1, 2, ... for the share of documents with the highest scores, NULL for others.

    Only documents with enough words are drawn or counted; ties go to the smaller doc_id.
    Scores are whole numbers of a narrow range, so their counts are a small table that
    gives each score its first rank, and ranks are dealt within one score at a time.
    """
    weighed = saved(weighed, "resampling-weighed")
    able = F.col("n_features") >= 2 * least_words - 1
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    counts = weighed.where(able).groupBy("score").agg(F.count(F.lit(1)).alias("_n"))
    quota = F.floor(F.sum("_n").over(Window.partitionBy()) * percent / 100)
    starts = counts.select("score", F.coalesce(F.sum("_n").over(above), F.lit(0)).alias("_above"), quota.alias("_quota"))
    starts = saved(starts.where("_above < _quota"), "resampling-starts")
    reached = F.coalesce(able & (F.col("score") >= F.lit(starts.agg(F.min("score")).first()[0])), F.lit(False))
    within = F.row_number().over(Window.partitionBy("score").orderBy("doc_id", "weight"))
    place = F.col("_above") + within
    drawn = weighed.where(reached).join(F.broadcast(starts), "score").withColumn("rank", F.when(place <= F.col("_quota"), place).cast("long"))
    names = [*(c for c in weighed.columns if c != "rank"), "rank"]
    return drawn.select(*names).unionByName(weighed.where(~reached).withColumn("rank", F.lit(None).cast("long")).select(*names))


def resample_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The weight of every document by its likeness to the benchmark's texts, and the rank of the drawn quarter."""
    weighed = weigh_documents(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"), keep=["doc_id"])
    return rank_drawn(weighed).select("doc_id", "n_features", "weight", "score", "rank")
