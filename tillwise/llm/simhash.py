"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A bit of a fingerprint is 1 if it is set in over half of the hashes of a text's
word shingles. Fingerprints that differ in few bits belong to near copies. To find
them, each distinct fingerprint goes to the shards named by most of its bits: two
fingerprints within the distance agree outside some few blocks of bits, so they
meet in at least one shard. Each shard hangs its members in a BK-tree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.graph import components
from tillwise.llm.rows import saved, table, unused
from tillwise.llm.texts import add_columns, shingles

SEED = 42
CHUNK = 1 << 16


def fingerprint(text: bytes, width: int) -> int:
    """The 64-bit SimHash of a text with A-Z in lower case; 0 for a text without words."""
    runs = shingles(text.lower(), width)
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, len(runs), CHUNK):
        hashes = np.array([xxhash.xxh64_intdigest(run, SEED) for run in runs[i : i + CHUNK]], dtype=">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(runs)).tobytes(), "big")


class BKTree:
    """Fingerprints with children keyed by their Hamming distance to the parent."""

    def __init__(self) -> None:
        self.children: dict[int, dict[int, int]] = {}
        self.root: int | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = value
        node = self.root
        while node != value:
            below = self.children.setdefault(node, {})
            node = below.setdefault((node ^ value).bit_count(), value)

    def near(self, value: int, radius: int) -> Iterator[int]:
        """Members at most `radius` bits away; only edges that can lead to one are followed."""
        todo = [] if self.root is None else [self.root]
        while todo:
            node = todo.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                yield node
            if below := self.children.get(node):
                todo += [below[d] for d in range(distance - radius, distance + radius + 1) if d in below]


def shard_links(members: Iterable[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links within the radius that connect what earlier links of the shard have not."""
    tree, parent = BKTree(), {}

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for value in members:
        parent[value] = value
        for other in tree.near(value, radius):
            if (a := top(value)) != (b := top(other)):
                parent[a] = b
                yield value, other
        tree.add(value)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """(a, b): links that connect all distinct fingerprints at most `max_bits` bits apart.

    The 64 bits form max_bits + 4 blocks, and a shard's members agree in all but
    max_bits of them. So a shard's distinct members are bounded whatever the input:
    2^22 at two bits, and in practice a few.
    """
    n = max_bits + 4
    blocks = [sum(1 << bit for bit in range(64 * i // n, 64 * (i + 1) // n)) for i in range(n)]
    masks = [(1 << 64) - 1 - sum(left_out) for left_out in combinations(blocks, max_bits)]
    shard = F.posexplode(F.transform(F.array(*[F.lit(_signed(m)) for m in masks]), lambda m: F.col("fingerprint").bitwiseAND(m)))
    members = (
        fingerprints.select("fingerprint", shard.alias("mask", "bits"))
        .groupBy("mask", "bits").agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1).select("members")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pair for x in batch.column(0) for pair in shard_links((v % (1 << 64) for v in x.as_py()), max_bits)]
            ends = np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    return members.mapInArrow(run, "a long, b long")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, max_bits: int = 2) -> DataFrame:
    """(id, fingerprint, component_id) for every row: the smallest id reachable over links.

    NULL and empty texts have fingerprint 0 and link like any other. Texts of fewer
    than `width` words count as one shingle. Repeated rows keep their own row; a NULL
    id is never a component's id unless the component has no other.
    """
    found = add_columns(
        docs, text_col, "fingerprint long", lambda: lambda text: (_signed(fingerprint(text, width)),), keep=[id_col], binary=True
    )
    docs = saved(found, "simhash-fingerprints")
    distinct = saved(docs.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "simhash-distinct")
    roots = components(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return docs.join(classes, "fingerprint").select(id_col, "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, width: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without near copies: of each group the smallest doc_id stays, whole."""
    key = unused(docs, "_key")
    keyed = docs.withColumn(key, F.struct("doc_id", F.md5(F.coalesce("text", F.lit("")))))  # tells repeated or missing ids apart
    kept = simhash_groups(keyed, key, "text", width, max_bits).select(F.col("component_id").alias(key)).distinct()
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document (3-word shingles, 2 bits)."""
    found = simhash_groups(table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
