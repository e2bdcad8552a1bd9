"""Importance resampling against a plain recount on made-up documents."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from tillwise.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BUCKETS = 500


def plain_buckets(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [zlib.crc32(f.encode()) % BUCKETS for f in [*words, *map(" ".join, zip(words, words[1:]))]]


def plain_ranks(docs, target, percent, least_words):
    """(n_features, weight, score, rank) by doc_id, one document at a time."""
    found = {r.doc_id: plain_buckets(r.text) for r in docs.collect()}
    s = Counter(b for features in found.values() for b in features)
    t = Counter(b for r in target.collect() for b in plain_buckets(r.text))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + BUCKETS) / ((s[b] + 1) * (t.total() + BUCKETS)))) for b in range(BUCKETS)]
    rows = {}
    for doc_id, features in found.items():
        weight = sum(gain[b] for b in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        rows[doc_id] = [len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((-row[2], doc_id) for doc_id, row in rows.items() if row[0] >= 2 * least_words - 1)
    for rank, (_, doc_id) in enumerate(able[: percent * len(able) // 100], 1):
        rows[doc_id][3] = rank
    return rows


def test_ranks_equal_a_plain_recount(docs, clashing, monkeypatch):
    monkeypatch.setattr(resampling, "PIECE", 500)  # documents fall into many pieces
    target = docs.where("lang = 'de' OR doc_id IN (90, 91, 96)")
    found = resampling.rank_drawn(resampling.weigh_documents(clashing, target, buckets=BUCKETS), 40, 12)
    rows = found.collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in rows} == plain_ranks(docs, target, 40, 12)
    assert len(rows) == docs.count() and {r.size for r in rows} == {"given"}


def test_repeated_rows_are_ranked_apart_and_empty_tables_stay_empty(docs, no_docs):
    weighed = resampling.weigh_documents(docs.unionByName(docs), docs, keep=["doc_id"])
    ranks = sorted(r["rank"] for r in resampling.rank_drawn(weighed, 100, 1).where("rank IS NOT NULL").collect())
    assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) == 2 * docs.where("text RLIKE '[0-9a-zA-Zé]'").count()
    assert resampling.rank_drawn(resampling.weigh_documents(no_docs, docs)).count() == 0
    assert {r.weight for r in resampling.weigh_documents(docs, docs).collect()} == {0}
    few = resampling.rank_drawn(resampling.weigh_documents(docs, no_docs), least_words=10**6)
    assert few.where("rank IS NOT NULL").count() == 0 and few.count() == docs.count()


def test_crcs_of_any_length():
    values = [b"", b"a", b"ab", b"\x00\xff", "é".encode(), b"x" * 300, b"y" * 300, b"ba", bytes(range(256)) * 40]
    given = pa.array([b"skipped", *values], pa.large_binary())[1:]
    assert resampling.crc32s(given).tolist() == [zlib.crc32(v) for v in values]
    assert resampling.crc32s(given[:0]).tolist() == []


def test_words_never_join_across_texts():
    first, single, double = resampling.feature_buckets(pa.array([b"", b"one two", b"three", b" ", b"Two one"], pa.large_binary()), BUCKETS)
    assert first.tolist() == [0, 0, 2, 3, 3, 5]
    assert single.tolist() == [zlib.crc32(w) % BUCKETS for w in (b"one", b"two", b"three", b"two", b"one")]
    assert double.tolist() == [zlib.crc32(b"one two") % BUCKETS, -1, -1, zlib.crc32(b"two one") % BUCKETS, -1]


def test_documents_like_the_target_come_first(spark):
    words = np.array([f"w{i}" for i in range(400)])
    draw = np.random.default_rng(5)
    texts = [" ".join(draw.choice(words[:200] if i % 4 else words[200:], 60)) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    target = spark.createDataFrame([(" ".join(draw.choice(words[200:], 60)),) for _ in range(50)], "text string")
    drawn = resampling.rank_drawn(resampling.weigh_documents(docs, target)).where("rank IS NOT NULL").collect()
    assert len(drawn) == 100 and sum(r.doc_id % 4 == 0 for r in drawn) > 60
