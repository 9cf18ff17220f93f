"""How likely a chart setup is to work, learned from hand-labelled ones.

A setup is described by a few words: its pattern, its direction, whether price
moved with that direction inside the window, and how wide the window's range is.
Each word moves the odds by how much more often it stands with setups that
worked than with those that failed. Learning is one grouped count, so the
model is a small table of words and weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.operators.setups import normalized_pattern, window_features

#: Made-up observations that hold rare words close to no effect.
SMOOTHING = 2.0


def described(setups: DataFrame, bars: DataFrame) -> DataFrame:
    """``setups`` with the move and range inside each window and ``words``, the features a model learns from."""
    found = setups.join(window_features(setups, bars), "setup_id", "left")
    side = F.lower(F.trim("direction"))
    move = F.when(side == "short", -F.col("window_move_pct")).otherwise(F.col("window_move_pct"))
    words = {
        "pattern": normalized_pattern(),
        "direction": side,
        "move": F.signum(move).cast("int").cast("string"),
        "range": F.floor(F.log2(F.when(F.col("window_range_pct") > 0, F.col("window_range_pct")))).cast("string"),
    }
    named = F.array(*[F.concat(F.lit(f"{name}="), word) for name, word in words.items()])
    return found.withColumn("words", F.array_compact(named))


def word_weights(judged: DataFrame) -> DataFrame:
    """(word, weight, support) learned from described setups with an ``outcome`` of 0 or 1.

    ``weight`` is the log of how much more frequent the word is among setups that
    worked. The empty word holds the log odds of success over all setups.
    """
    counts = judged.select("outcome", F.explode(F.array_append("words", F.lit(""))).alias("word"))
    counts = counts.groupBy("word").agg(F.sum("outcome").alias("worked"), F.count(F.lit(1)).alias("support"))
    totals = judged.agg(F.sum("outcome").alias("all_worked"), F.count(F.lit(1)).alias("everyone"))
    expected = SMOOTHING * F.col("support") / F.col("everyone")
    worked = (F.col("worked") + expected) / (F.col("all_worked") + SMOOTHING)
    failed = (F.col("support") - F.col("worked") + expected) / (F.col("everyone") - F.col("all_worked") + SMOOTHING)
    overall = (F.col("all_worked") + 0.5) / (F.col("everyone") - F.col("all_worked") + 0.5)
    weight = F.log(F.when(F.col("word") == "", overall).otherwise(worked / failed))
    return counts.crossJoin(F.broadcast(totals)).select("word", weight.alias("weight"), "support")


def success_scores(pending: DataFrame, weights: DataFrame) -> DataFrame:
    """(setup_id, score, support): the estimated probability that each described setup works.

    Unknown words change nothing, so a setup with only such words gets the overall rate; without
    anything learned the score is NULL. ``support`` counts the judged setups of the same pattern.
    """
    words = pending.select("setup_id", F.explode(F.array_append("words", F.lit(""))).alias("word"))
    odds = words.join(weights, "word", "left").groupBy("setup_id").agg(
        F.sum("weight").alias("odds"), F.coalesce(F.max(F.when(F.col("word").startswith("pattern="), F.col("support"))), F.lit(0)).alias("support")
    )
    return odds.select("setup_id", (1 / (1 + F.exp(-F.col("odds")))).alias("score"), "support")


def holdout_scores(setups: DataFrame, bars: DataFrame) -> DataFrame:
    """Scores of the newest fifth of judged setups by a model that learned from those finished before.

    Returns setup_id, outcome, base_rate (the success rate of the setups learned
    from) and score; the last two are NULL if there are none.
    """
    judged = setups.where("outcome IN (0, 1) AND end_ts >= start_ts")
    order = F.struct("start_ts", "setup_id")
    newest = judged.orderBy("start_ts", "setup_id", ascending=False).limit(-(-judged.count() // 5))
    first = newest.agg(F.min(order).alias("first")).first()["first"]
    if first is None:
        return judged.selectExpr("setup_id", "outcome", "CAST(NULL AS DOUBLE) AS base_rate", "CAST(NULL AS DOUBLE) AS score")
    cut = setups.where(F.col("setup_id") == first["setup_id"]).select(F.col("start_ts").alias("_first"))
    marked = described(judged, bars).crossJoin(F.broadcast(cut))
    later = (F.col("start_ts") > F.col("_first")) | ((F.col("start_ts") == F.col("_first")) & (F.col("setup_id") >= first["setup_id"]))
    learned = marked.where(~later & (F.col("end_ts") < F.col("_first")))
    held_out = marked.where(later)
    base = learned.agg(F.avg("outcome").alias("base_rate"))
    scores = success_scores(held_out, word_weights(learned))
    return held_out.select("setup_id", "outcome").crossJoin(F.broadcast(base)).join(scores.drop("support"), "setup_id")
