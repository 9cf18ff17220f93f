"""Mix document sources towards target token weights.

Every source gets a share of all words by its weight. A document is taken
``floor(rate)`` times, where the rate is its source's target over its size,
and once more if its hash falls below a cut. All steps are grouped sums and
joins with the small table of sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwright.llm.tables import stored

#: A word, as sizes count them: anything between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
_BINS = 1 << 16


def size_of(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _draw(seed: int) -> Column:
    """A document's place in [0, 65536), the same in every run."""
    return F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(_BINS)).cast("int")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Give the sources the weights in turn, in code point order with null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def targets(sources: DataFrame, max_repeats: int) -> DataFrame:
    """Add ``target`` to a table of one row per source (source, source_size, weight).

    All words are shared by weight; no source gets more than ``max_repeats``
    times its size, and what that leaves is shared by weight among the others.
    Sources are filled in the order in which they reach their limit, so the
    level that all the unlimited ones share follows from running sums.
    """
    limit = F.col("source_size") * max_repeats
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    filled = (
        sources.withColumn("limit", limit.cast("double"))
        .withColumn("place", F.row_number().over(by_limit))
        .withColumn("spent", F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("limit"))
        .withColumn("open", F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
        .withColumn("level", (F.sum("source_size").over(everything) - F.col("spent")) / F.col("open"))
    )
    free = F.col("limit") >= F.col("weight") * F.col("level")
    level = F.min_by("level", F.when(free, F.col("place"))).over(everything)
    return filled.withColumn("target", F.least("limit", F.col("weight") * level)).select("source", "source_size", "weight", "target")


def source_rates(spark: SparkSession, docs: DataFrame, *, max_repeats: int = 3, seed: int = 1) -> DataFrame:
    """Per source: source_size, target, ``whole`` copies of each document and the ``cut`` below which one more is taken.

    The cut is where the running size of the source's documents, in the order
    of their draws, comes nearest to what the whole copies leave open. It lies
    near the fractional part of the rate but follows the documents' real sizes,
    so that a few long documents do not throw a small source off its target.
    """
    sized = docs.groupBy("source", _draw(seed).alias("bin")).agg(F.sum(size_of(F.col("text"))).alias("size"))
    bins = stored(spark, sized, "mixture-sizes")
    sources = targets(cyclic_weights(bins.groupBy("source").agg(F.sum("size").alias("source_size"))), max_repeats)
    sources = sources.withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.least(F.col("target") / F.col("source_size"), F.lit(max_repeats)) + 1e-12)).otherwise(0))
    sources = stored(spark, sources.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")), "mixture-sources")
    running = F.sum("size").over(Window.partitionBy("source").orderBy("bin"))
    steps = bins.withColumn("taken", running).select(F.col("source").alias("of"), (F.col("bin") + 1).alias("cut"), "taken")
    near = sources.join(steps, F.col("source").eqNullSafe(F.col("of")))
    miss = F.abs(F.col("taken") - F.col("rest"))
    best = near.groupBy("of").agg(F.min(F.struct(miss.alias("miss"), "cut")).alias("best"))
    chosen = sources.join(best, F.col("source").eqNullSafe(F.col("of")))
    cut = F.when(F.col("best.miss") < F.col("rest"), F.col("best.cut")).otherwise(0)
    return stored(spark, chosen.select("source", "source_size", "target", "whole", cut.alias("cut")), "mixture-rates")


def with_copies(docs: DataFrame, rates: DataFrame, seed: int = 1) -> DataFrame:
    """Add source_size, target and ``copies``, the number of times the mix takes each document."""
    rates = rates.withColumnRenamed("source", "_of")
    joined = docs.join(rates, F.col("source").eqNullSafe(F.col("_of")))
    copies = F.col("whole") + F.when(_draw(seed) < F.col("cut"), 1).otherwise(0)
    return joined.withColumn("copies", copies.cast("int")).drop("_of", "whole", "cut")


def mixture(spark: SparkSession, docs: DataFrame, *, max_repeats: int = 3, seed: int = 1) -> DataFrame:
    """Return doc_id, size, source_size, target, taken for every document.

    Sizes are words; a null text has none. ``taken`` is size times copies and
    never exceeds ``max_repeats`` times the size. A null source is a source of
    its own, sources without words get nothing, rows with equal doc_id share
    one draw, and an empty table gives no rows.
    """
    docs = docs.select("doc_id", "source", "text")
    taken = with_copies(docs, source_rates(spark, docs, max_repeats=max_repeats, seed=seed), seed).withColumn("size", size_of(F.col("text")))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed(spark: SparkSession, docs: DataFrame, *, max_repeats: int = 3, seed: int = 1) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns of ``docs``."""
    rates = source_rates(spark, docs, max_repeats=max_repeats, seed=seed)
    plain = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "source")
    taken = with_copies(plain, rates, seed).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
