"""Near-duplicate embeddings by hashing to the E8 lattice.

Each table projects the unit vectors at random to a few times eight dimensions and
decodes each eight to the nearest point of the E8 lattice; close vectors often share all
their points, which name a cell. Vectors also look into the neighbouring cells that they
nearly fell into. The more vectors, the finer the cells, so that a vector meets some
hundreds of others at any size of the table. Pairs that meet are
checked by their cosine. Links join components, and a vector's links are counted
inside its component, so pairs are never written out.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.graph import components
from tillwise.llm.rows import saved, table

PROBES, SEED = 2, 7


@dataclass(frozen=True)
class Fineness:
    """Cells of `points` lattice points each, in so many tables. A larger scale makes them finer."""

    points: int
    scale: float
    tables: int


#: For tables of up to so many different vectors. With each, vectors of cosine 0.9 meet in some 97 of 100 cases.
FINENESS = {100_000: Fineness(2, 0.4, 9), 1_000_000: Fineness(2, 0.5, 16), 10_000_000: Fineness(3, 0.4, 22), math.inf: Fineness(3, 0.45, 34)}
#: Members of a cell or component that one task compares with as many others.
BLOCK = 1024


def _even(x: np.ndarray) -> np.ndarray:
    """The nearest integer points with an even sum."""
    near = np.rint(x)
    off = x - near
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(off[odd]).argmax(axis=1)
    near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return near


def decode_e8(x: np.ndarray) -> np.ndarray:
    """The nearest E8 points: integers, or halves of odd integers, with an even sum."""
    whole, half = _even(x), _even(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def cells(vectors: np.ndarray, number: int, fine: Fineness) -> list[np.ndarray]:
    """For one table the lattice points of each unit vector, then those of its pushes towards the nearest walls."""
    rng = np.random.default_rng([SEED, number, vectors.shape[1]])
    width = 8 * fine.points
    places = vectors @ rng.normal(scale=fine.scale, size=(vectors.shape[1], width)) + rng.random(width)

    def decode(x: np.ndarray) -> np.ndarray:
        return decode_e8(x.reshape(-1, 8)).reshape(-1, width)

    home = decode(places)
    off, row = places - home, np.arange(len(places))
    found = [home]
    for axis in np.argsort(-np.abs(off), axis=1)[:, :PROBES].T:
        pushed = places.copy()
        pushed[row, axis] += 0.35 * np.where(off[row, axis] >= 0, 1, -1)
        found.append(decode(pushed))
    return found


def _matrix(column: pa.Array) -> np.ndarray:
    """Arrays of one length as unit rows in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares of extreme values stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _hashed(fine: Fineness) -> Callable:
    """(cell, vec_id, vector) for each cell that a vector looks into; its name holds table, dimension and points."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(x) for x in batch.column(1)])
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                unit = _matrix(part.column(1))
                for number in range(fine.tables):
                    found = cells(unit, number, fine)
                    for i, points in enumerate(found):
                        new = np.all([(points != earlier).any(axis=1) for earlier in found[:i]], axis=0) | np.zeros(len(points), dtype=bool)
                        names = (2 * points[new]).astype(np.int16)
                        head = np.tile(np.array([number, size], dtype=np.int32).view(np.int16), (len(names), 1))
                        raw, width = np.hstack([head, names]).tobytes(), 8 + 16 * fine.points
                        cell = pa.array([raw[i : i + width] for i in range(0, len(raw), width)], pa.binary())
                        yield pa.RecordBatch.from_arrays([cell, *part.filter(pa.array(new)).columns], names=["cell", "vec_id", "vector"])

    return run


def in_blocks(rows: DataFrame, key: str, block: int = BLOCK) -> DataFrame:
    """Lists of members such that any two rows with an equal key meet, each of some 2 blocks at most.

    A key with more rows is dealt into blocks, and each pair of blocks is one list, so
    that one key's rows spread over many tasks; `left` tells the two blocks apart and is
    true for all members of a block with itself.
    """
    sizes = rows.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks")).where("blocks > 1")
    dealt = rows.join(saved(sizes, "lattice-large"), key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    keys = [F.col(key), F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")]
    member = F.struct("vec_id", "vector", "copies", (F.col("own") <= F.col("other")).alias("left")).alias("member")
    return (
        dealt.select(*keys, member).repartition(key, "low", "high")
        .groupBy(key, "low", "high").agg(F.collect_list("member").alias("members")).where(F.size("members") > 1)
    )


def _compared(least: float, emit: Callable) -> Callable:
    """Runs `emit(ids, copies, left, linked)` on each list of members; `linked` marks the pairs to count here."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                members = batch.column(0)[i].values
                unit, ids = _matrix(members.field("vector")), members.field("vec_id").to_numpy()
                copies = members.field("copies").to_numpy()
                left = members.field("left").to_numpy(zero_copy_only=False)
                linked = unit @ unit.T >= least
                np.fill_diagonal(linked, False)
                yield from emit(ids, copies, left, linked)

    return run


def _stars(ids, copies, left, linked) -> Iterator[pa.RecordBatch]:
    """Links from each member to the smallest id that it reaches within the list."""
    some = np.flatnonzero(linked.any(axis=1))
    if len(some):
        linked, ids = linked[np.ix_(some, some)], ids[some]
        reach = ids
        while True:
            lower = np.minimum(reach, np.where(linked, reach, ids.max()).min(axis=1))
            if (lower == reach).all():
                break
            reach = lower
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(reach)], names=["a", "b"])


def _degrees(ids, copies, left, linked) -> Iterator[pa.RecordBatch]:
    """How many vectors each member links with in this list."""
    if not left.all():  # two blocks: each with itself is another list
        linked = linked & (left[:, None] != left[None])
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array((linked * copies).sum(axis=1).astype(np.int64))], names=["vec_id", "n"])


def near_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of (vec_id, embedding).

    Equal vectors are compared once and count as links of each other. Vectors that
    are NULL, empty or zero, or hold NULL, NaN or infinite components, link with
    nothing and are their own component. Vectors of different length never link. Repeated
    rows are vectors of their own, but rows that share an id stand for one node of the links.
    """
    x = F.col("embedding")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    rows = saved(vectors.select("vec_id", F.when(sound, x).alias("vector")), "lattice-rows")
    equal = rows.where("vector IS NOT NULL").groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    classes = saved(equal.withColumnRenamed("first_id", "vec_id"), "lattice-classes")

    kind = classes.schema["vector"].dataType.simpleString()
    size = classes.count()
    fine = next(fine for most, fine in FINENESS.items() if size <= most)
    hashed = classes.select("vec_id", "vector").mapInArrow(_hashed(fine), f"cell binary, vec_id long, vector {kind}")
    hashed = saved(hashed.withColumns({"cell": F.xxhash64("cell"), "copies": F.lit(1)}), "lattice-cells")
    links = in_blocks(hashed, "cell").select("members").mapInArrow(_compared(least, _stars), "a long, b long")
    roots = saved(components(links), "lattice-roots")

    linked = classes.join(roots.withColumnRenamed("node", "vec_id"), "vec_id")
    counts = in_blocks(linked, "root").select("members").mapInArrow(_compared(least, _degrees), "vec_id long, n long")
    smallest = roots.groupBy("root").agg(F.min("node").alias("component_id"))
    found = (
        classes.join(counts.groupBy("vec_id").agg(F.sum("n").alias("n")), "vec_id", "left")
        .join(roots.join(smallest, "root").withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(found, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and component of every embedding at a cosine of 0.9 or more."""
    return near_vectors(table(spark, sf_dir, "embeddings"))
