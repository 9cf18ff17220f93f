"""Render logged conversations as training texts, without the snapshots they grew from.

Chat logs often hold a conversation once for every turn it had at the time.
A conversation that is the beginning of a longer one adds nothing, so only
conversations that no other one continues are rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwright.llm.tables import stored


def maximal_conversations(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Return (conv_id, n_turns, copies) of the conversations that no longer one begins with.

    Every turn gets two 64-bit hashes of its place, role and text; their
    running exclusive or identifies the conversation up to that turn. A
    conversation goes if its whole hash is that of another's beginning. Of
    equal conversations the smallest conv_id stays and ``copies`` counts them.

    Turns are ordered by ``turn``, null first, then role and text; a repeated
    row counts once, and rows with a null conv_id are left out. Null roles and
    texts differ from empty ones.
    """
    turns = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", "role", "text").distinct()
    whole = Window.partitionBy("conv_id")
    ordered = whole.orderBy("turn", "role", "text")
    hashes = turns.withColumn("place", F.row_number().over(ordered))
    parts = [F.col("place"), F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    hashes = hashes.select("conv_id", "place", *(F.xxhash64(F.lit(k), *parts).alias(f"turn_{k}") for k in (1, 2)))
    running = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefixes = hashes.select("conv_id", "place", F.max("place").over(whole).alias("n_turns"), *(F.bit_xor(f"turn_{k}").over(running).alias(f"hash_{k}") for k in (1, 2)))
    prefixes = stored(spark, prefixes, "prefixes")
    key = ["place", "hash_1", "hash_2"]
    ended = prefixes.where("place = n_turns").groupBy(key).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    continued = prefixes.where("place < n_turns").select(key).distinct()
    return ended.join(continued, key, "left_anti").select("conv_id", F.col("place").alias("n_turns"), "copies")


def render(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Return conv_id, n_turns, copies and ``chat``, the text of every maximal conversation.

    Each turn is written as a role line, its text and an end mark. A null role
    is written as ``unknown`` and a null text as nothing.
    """
    kept = stored(spark, maximal_conversations(spark, turns), "conversations")
    rows = turns.select("conv_id", "turn", "role", "text").distinct().join(kept, "conv_id")
    gathered = rows.groupBy("conv_id", "n_turns", "copies").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    one = lambda t: F.concat(F.lit("<|"), F.coalesce(t["role"], F.lit("unknown")), F.lit("|>\n"), F.coalesce(t["text"], F.lit("")), F.lit("\n<|end|>"))
    return gathered.select("conv_id", "n_turns", "copies", F.array_join(F.transform("turns", one), "\n").alias("chat"))
