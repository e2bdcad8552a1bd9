"""Training text from logged conversations, without the snapshots of unfinished ones.

Logs often hold a conversation several times: after two turns, after four, and whole.
A rolling hash over the turns names every prefix; conversations whose full hash is a
proper prefix of another's go, equal ones leave one, and the rest are rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.rows import saved, table

TURN = ["turn_missing", "turn", "h1", "h2"]


def _hashed(turns: DataFrame) -> DataFrame:
    """Turns with a place to sort by and two content hashes (128 bits in all)."""
    role, text = F.coalesce("role", F.lit("unknown")), F.coalesce("text", F.lit(""))
    return turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.col("turn").isNull().alias("turn_missing"), "turn",
        F.xxhash64(role, text).alias("h1"), F.xxhash64(text, F.lit(1), role).alias("h2"), role.alias("role"), text.alias("text"),
    )


def prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, place, p1, p2, n_turns): the rolling hash after each turn of each conversation."""
    by_turn = Window.partitionBy("conv_id").orderBy(*TURN)
    so_far = by_turn.rowsBetween(Window.unboundedPreceding, 0)
    again = F.lag(F.struct(*TURN)).over(by_turn).eqNullSafe(F.struct(*TURN))
    placed = (
        _hashed(turns).select("conv_id", *TURN).withColumn("again", again).where("NOT again")
        .withColumn("place", F.row_number().over(by_turn))
    )
    return placed.select(
        "conv_id", "place",
        F.bit_xor(F.xxhash64("place", "h1", "h2")).over(so_far).alias("p1"),
        F.bit_xor(F.xxhash64("h2", "place", "h1")).over(so_far).alias("p2"),
        F.count(F.lit(1)).over(Window.partitionBy("conv_id")).cast("int").alias("n_turns"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, n_logged): conversations that no longer one begins with.

    Of equal conversations the smallest id stays, and n_logged counts them.
    """
    known = saved(prefixes(turns), "chat-prefixes")
    key = ["place", "p1", "p2"]
    whole = known.where("place = n_turns").groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_logged"))
    inner = known.where("place < n_turns").select(*key).distinct()
    return whole.join(inner, key, "left_anti").select("conv_id", F.col("place").alias("n_turns"), "n_logged")


def render_chats(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, n_logged, text): maximal conversations as role-tagged text.

    Turns sort by number, those without one last; exact repeats of a turn row count
    once. A NULL role reads `unknown`, a NULL text is empty, and turns without a
    conversation id belong to none and are left out. Tags inside a text or a role are
    broken up, and a role is one line, so that neither can pose as a turn. Other columns
    are ignored.
    """
    def harmless(value):
        return F.replace(value, F.lit("<|im_"), F.lit("<| im_"))

    def tagged(t):
        role = F.translate(harmless(t["role"]), "\r\n", "  ")
        return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), harmless(t["text"]), F.lit("<|im_end|>\n"))

    whole = _hashed(turns).join(maximal_conversations(turns), "conv_id")
    ordered = F.array_sort(F.collect_set(F.struct(*[F.coalesce("turn", F.lit(0)).alias("turn") if c == "turn" else F.col(c) for c in TURN], "role", "text")))
    return whole.groupBy("conv_id", "n_turns", "n_logged").agg(ordered.alias("turns")).select(
        "conv_id", "n_turns", "n_logged", F.array_join(F.transform("turns", tagged), "").alias("text")
    )


def format_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every maximal conversation of the log as one training text."""
    return render_chats(table(spark, sf_dir, "conversations"))
