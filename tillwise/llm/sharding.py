"""Even shards that keep linked documents together, by balanced label propagation.

Documents of one group (copies of a text, pages of a site) are neighbours. They
start in shards drawn from their ids. In each round every document asks to move to
the shard that holds most of its group; moves between two shards are granted as far
as the same amount moves back or the target has room. Documents without neighbours
then fill the shards to the same size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.rows import running_total, saved, table, unit_hash

#: A group above this share of a shard can't move as a whole; its documents move one by one.
WHOLE_GROUP_SHARE = 1 / 64


def _granted(flows: dict[tuple[int, int], int], sizes: list[int], capacity: float) -> list[float]:
    """The share of each wanted move (from * shards + to) that keeps every shard within its capacity."""
    n = len(sizes)
    swapped = {(i, j): min(v, flows.get((j, i), 0)) for (i, j), v in flows.items()}
    left = {k: v - swapped[k] for k, v in flows.items()}
    wanted = [sum(v for (_, j), v in left.items() if j == s) for s in range(n)]
    shares = [0.0] * (n * n)
    for (i, j), v in flows.items():
        room = max(0.0, capacity - sizes[j])
        more = left[i, j] * min(1.0, room / wanted[j]) if wanted[j] else 0.0
        shares[i * n + j] = (swapped[i, j] + more) / v
    return shares


def _propagate(linked: DataFrame, shards: int, capacity: float, rounds: int) -> DataFrame:
    """Moves linked documents towards the shard that holds most of their group."""
    for turn in range(rounds):
        held = linked.groupBy("group_key", "shard").agg(F.sum("size").alias("held"))
        best = held.groupBy("group_key").agg(
            F.max_by("shard", F.struct("held", F.xxhash64("group_key", "shard"))).alias("best")
        )
        # Written first, so that Spark may split a large group's rows in the join.
        asking = saved(linked.join(saved(best, "shard-best"), "group_key"), "shard-moves")
        flows = asking.groupBy("shard", "best").agg(F.sum("size").alias("size")).collect()  # shards^2 rows
        sizes = [sum(r["size"] for r in flows if r.shard == s) for s in range(shards)]
        moves = {(r.shard, r.best): r["size"] for r in flows if r.shard != r.best}
        shares = _granted(moves, sizes, capacity)
        granted = F.array(*map(F.lit, shares))[F.col("shard") * shards + F.col("best")]
        moved = unit_hash("draw", F.lit(turn)) < granted
        linked = asking.withColumn("shard", F.when(moved, F.col("best")).otherwise(F.col("shard"))).drop("best")
        if sum(v * shares[i * shards + j] for (i, j), v in moves.items()) < capacity / 1000:
            break
    return linked


def _fill(pool: DataFrame, room: list[float]) -> DataFrame:
    """Deals the pool out in the order of `draw`, each shard taking what fits its room."""
    bounds, total = [], 0.0
    for r in room[:-1]:
        bounds.append(F.lit(total := total + r))
    middle = F.col("before") + F.col("size") / 2
    shard = F.size(F.filter(F.array(*bounds), lambda b: middle >= b)) if bounds else F.lit(0)
    return running_total(pool, F.col("size"), "draw").withColumn("shard", shard.cast("int")).drop("before")


def _sizes(df: DataFrame, shards: int) -> list[int]:
    found = {r.shard: r["size"] for r in df.groupBy("shard").agg(F.sum("size").alias("size")).collect()}
    return [found.get(s, 0) for s in range(shards)]


def balanced_shards(
    docs: DataFrame, id_col: str, size: Column, group: Column, shards: int = 8, rounds: int = 4, keep: dict[str, Column] | None = None
) -> DataFrame:
    """One row per row of `docs`: the id, `keep`'s columns, size, shard and slot.

    Shards hold nearly the same total size, and rows with an equal `group` share a
    shard as far as that allows; a group larger than a shard is spread. A NULL group
    has no neighbours. Slots number a shard's rows from 0 without gaps. Repeated ids
    are separate rows of equal standing; an empty table gives an empty result.
    """
    names = [id_col, *(keep or {})]
    rows = docs.select(F.col(id_col), *[c.alias(n) for n, c in (keep or {}).items()], size.cast("long").alias("size"), group.alias("group_key"))
    rows = saved(rows, "shard-rows")
    total = rows.agg(F.sum("size"), F.count(F.lit(1))).first()
    capacity, mean = (total[0] or 0) / shards, (total[0] or 0) / max(1, total[1])

    groups = rows.where("group_key IS NOT NULL").groupBy("group_key").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("group_size"))
    groups = saved(groups.where("n > 1").drop("n"), "shard-groups")
    rows = saved(rows.join(groups, "group_key", "left"), "shard-rows")
    drawn = F.when(F.col("group_size") > capacity * WHOLE_GROUP_SHARE, unit_hash(id_col, "group_key")).otherwise(unit_hash("group_key"))
    start = F.pmod(F.xxhash64(id_col), F.lit(shards)).cast("int")
    linked = rows.where("group_size IS NOT NULL").withColumns({"draw": drawn, "shard": start}).drop("group_size")
    linked = saved(_propagate(linked, shards, capacity, rounds), "shard-linked")
    sizes = _sizes(linked, shards)

    # What overfull shards hold too much joins the documents without neighbours.
    surplus = F.array(*[F.lit(max(0.0, 1 - capacity / s) if s else 0.0) for s in sizes])[F.col("shard")]
    released = unit_hash("draw", F.lit("release")) < surplus
    single = rows.where("group_size IS NULL").drop("group_size").withColumn("draw", unit_hash(id_col, "group_key"))
    pool = saved(linked.where(released).drop("shard").unionByName(single), "shard-pool")
    placed = linked.where(~released)
    # Large documents first: the small ones then even out what is left.
    for part in (F.col("size") > mean, F.col("size") <= mean):
        here = pool.where(part)
        amount = here.agg(F.sum("size")).first()[0] or 0
        room = [max(0.0, capacity - s) for s in _sizes(placed, shards)]
        scale = amount / sum(room) if sum(room) else 0.0
        placed = saved(placed.unionByName(_fill(here, [r * scale for r in room])), "shard-placed")
    placed = placed.withColumn("draw", unit_hash(id_col, "group_key"))
    slots = running_total(placed, F.lit(1), "draw", ("shard",))
    return slots.select(*names, "size", "shard", F.col("before").cast("long").alias("slot"))


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document in one of 8 shards of nearly equal bytes, copies of a text together."""
    text = F.coalesce("text", F.lit(""))
    found = balanced_shards(
        table(spark, sf_dir, "documents"), "doc_id", F.octet_length(text) + 1, F.md5(text), keep={"text_crc32": F.crc32(text)}
    )
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
