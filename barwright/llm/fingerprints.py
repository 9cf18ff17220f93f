"""Document fingerprints as invertible Bloom lookup tables of paragraph digests.

A text is cut into 6 to 12 paragraphs, each up to the first sentence end after
a length that depends on the text's size. Every digest goes into one cell of
each of three parts of a small table; a cell keeps a count and the exclusive or
of its digests. The difference of two tables holds only the digests in which
the texts differ, and these are recovered one by one from cells with a single
digest left. Where that gets stuck, larger tables are tried.

Everything is a column expression, so rows are handled where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwright.llm.tables import stored

#: Bits of a digest that choose its cell in each part of a table; a failed table is followed by the next larger one.
SLOT_BITS = (3, 4, 6, 9)
_PARTS = 3
_LOW = (1 << 40) - 1


def paragraph_size(n_chars: Column) -> Column:
    """The least length of a paragraph: a power of two, so that texts of similar size agree."""
    return F.greatest(F.lit(16), F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(n_chars, F.lit(1)) / 6))).cast("int"))


def digests(text: Column, size: Column) -> Column:
    """The distinct 64-bit digests of a text's paragraphs.

    The upper 24 bits are a check of the lower 40: of the exclusive or of
    several digests, the check fails but for one case in 16 million.
    """
    pattern = F.concat(F.lit("(?s).{"), size.cast("string"), F.lit("}[^.!?\\n]*[.!?\\n]?|.+"))
    low = lambda piece: F.xxhash64(piece).bitwiseAND(F.lit(_LOW))
    return F.array_distinct(F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda piece: _checked(low(piece))))


def _checked(low: Column) -> Column:
    return low.bitwiseOR(F.shiftleft(F.xxhash64(low, F.lit(7)), 40))


def _blank(bits: int) -> Column:
    """Empty cells (n, x) that know the bits of a digest they stand for: each part of the table reads bits of its own."""
    cell = lambda k: F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("x"), (F.shiftright(k, bits) * bits).alias("shift"), k.bitwiseAND(F.lit((1 << bits) - 1)).cast("long").alias("slot"))
    return F.transform(F.sequence(F.lit(0), F.lit((_PARTS << bits) - 1)), cell)


def _add(cell: Column, digest: Column, count: Column, bits: int) -> Column:
    """The cell with a digest put in ``count`` times, if it belongs there."""
    own = F.call_function("shiftrightunsigned", digest, cell["shift"]).bitwiseAND(F.lit((1 << bits) - 1)) == cell["slot"]
    return F.when(own, F.struct((cell["n"] + count).alias("n"), cell["x"].bitwiseXOR(digest).alias("x"), cell["shift"].alias("shift"), cell["slot"].alias("slot"))).otherwise(cell)


def table(values: Column, bits: int = SLOT_BITS[0]) -> Column:
    """The cells of a set of digests."""
    return F.transform(_blank(bits), lambda cell: F.aggregate(values, cell, lambda c, d: _add(c, d, F.lit(1), bits)))


def _differing(left: Column, right: Column, bits: int) -> Column:
    """How many digests two tables differ in; null if they cannot all be recovered."""
    cells = F.zip_with(left, right, lambda a, b: F.struct((a["n"] - b["n"]).alias("n"), a["x"].bitwiseXOR(b["x"]).alias("x"), a["shift"].alias("shift"), a["slot"].alias("slot")))
    single = lambda c: (F.abs(c["n"]) == 1) & (c["x"] == _checked(c["x"].bitwiseAND(F.lit(_LOW))))
    alone = lambda cells: F.array_distinct(F.transform(F.filter(cells, single), lambda c: F.struct(c["n"].alias("n"), c["x"].alias("x"))))

    def peel(state: Column, _: Column) -> Column:
        without = F.transform(state["cells"], lambda cell: F.aggregate(state["alone"], cell, lambda c, d: _add(c, d["x"], -d["n"], bits)))
        peeled = F.struct(without.alias("cells"), F.array().cast("array<struct<n:int,x:bigint>>").alias("alone"), (state["found"] + F.size(state["alone"])).alias("found"))
        return F.when(F.size(state["alone"]) > 0, peeled).otherwise(state)

    def look(state: Column) -> Column:
        return F.struct(state["cells"].alias("cells"), alone(state["cells"]).alias("alone"), state["found"].alias("found"))

    def step(state: Column, k: Column) -> Column:  # by turns: find single digests, take them out
        return F.when(k % 2 == 0, peel(state, k)).when((k == 1) | (F.size(state["alone"]) == 0) & F.exists(state["cells"], lambda c: c["n"] != 0), look(state)).otherwise(state)

    start = F.struct(cells.alias("cells"), F.array().cast("array<struct<n:int,x:bigint>>").alias("alone"), F.lit(0).alias("found"))
    over = lambda state: F.when(F.forall(state["cells"], lambda c: (c["n"] == 0) & (c["x"] == 0)), state["found"])
    return F.aggregate(F.sequence(F.lit(1), F.lit(20)), start, step, over)


def likeness(left: Column, right: Column, left_table: Column, right_table: Column) -> Column:
    """The share of two texts' digests that they have in common, from the difference of their tables."""
    larger = [_differing(table(left, bits), table(right, bits), bits) for bits in SLOT_BITS[1:]]
    differing = F.coalesce(_differing(left_table, right_table, SLOT_BITS[0]), *larger)
    both = F.size(left) + F.size(right)
    return F.when(both == 0, 1.0).otherwise(1 - differing / both)


def written(cells: Column) -> Column:
    """A table as text: the count and the hexadecimal content of every cell, empty cells as nothing."""
    return F.array_join(F.transform(cells, lambda c: F.when(c["n"] == 0, "").otherwise(F.concat(c["n"].cast("string"), F.lit(":"), F.hex(c["x"])))), " ")


def followers(spark: SparkSession, ids: DataFrame) -> DataFrame:
    """Add ``next_id`` and ``next_chars`` to rows of (doc_id, n_chars): those of the next smaller doc_id, after the smallest the largest.

    The rows are sorted over all partitions and numbered within each; only the
    ends of the partitions, one row for each, are looked at together.
    """
    placed = stored(spark, ids.orderBy(F.desc("doc_id")).withColumn("at", F.monotonically_increasing_id()), "order")
    part = F.shiftright("at", 33)
    ends = placed.groupBy(part.alias("part")).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    ordered = Window.orderBy("part")
    after = F.coalesce(F.lead("first").over(ordered), F.min("first").over(Window.partitionBy()))
    ends = stored(spark, ends.select("last", after.alias("after")), "ends")
    following = placed.join(ends, placed["at"] == ends["last"], "left").select("doc_id", "n_chars", F.coalesce("after", F.col("at") + 1).alias("next_at"))
    nexts = placed.select(F.col("at").alias("next_at"), F.col("doc_id").alias("next_id"), F.col("n_chars").alias("next_chars"))
    return stored(spark, following.join(nexts, "next_at").drop("next_at"), "followers")


def edited_fingerprints(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Fingerprint every text and a version whose last third comes from the next document.

    Return doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next. The edited text ends with the first
    ``floor(n_chars / 3)`` characters of the next document in descending order
    of doc_id. Two texts are compared by paragraphs of the size that suits the
    longer one. A null text is an empty one, whose table is empty; two empty
    texts are alike. Rows with a null doc_id are left out, and of rows that
    share a doc_id one is used. A document alone is its own next one.
    """
    whole = docs.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text")).dropDuplicates(["doc_id"])
    order = followers(spark, docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max(F.length(F.coalesce("text", F.lit("")))).alias("n_chars")))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    shared = paragraph_size(F.greatest("n_chars", "next_chars"))
    nexts = order.join(whole.select(F.col("doc_id").alias("next_id"), F.col("text").alias("next_text")), "next_id").select(
        "doc_id", "n_chars", shared.alias("next_size"), F.substring(F.col("next_text"), F.lit(1), third).alias("tail"), digests(F.col("next_text"), shared).alias("next_digests")
    )
    rows = whole.join(nexts, "doc_id").withColumn("edited", F.concat(F.substring(F.col("text"), F.lit(1), F.col("n_chars") - third), "tail"))
    rows = rows.withColumn("size", paragraph_size(F.length("text"))).withColumn("edited_size", paragraph_size(F.length("edited")))
    text, edited = F.col("text"), F.col("edited")
    pair_size = F.greatest("size", "edited_size")
    rows = rows.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(edited.cast("binary"), 256).alias("edited_sha256"),
        digests(text, F.col("size")).alias("own"),
        digests(edited, F.col("edited_size")).alias("changed"),
        F.when(F.col("size") != pair_size, digests(text, pair_size)).alias("own_wide"),
        F.when(F.col("edited_size") != pair_size, digests(edited, pair_size)).alias("changed_wide"),
        F.when(F.col("size") != F.col("next_size"), digests(text, F.col("next_size"))).alias("own_next"),
        "next_digests",
    )
    sets = ("own", "changed", "own_wide", "changed_wide", "own_next", "next_digests")
    rows = rows.select("*", *[F.when(F.col(c).isNotNull(), table(F.col(c))).alias(f"{c}_table") for c in sets])
    either = lambda a, b: (F.coalesce(a, b), F.coalesce(f"{a}_table", f"{b}_table"))
    own, own_table = either("own_wide", "own")
    changed, changed_table = either("changed_wide", "changed")
    beside, beside_table = either("own_next", "own")
    return rows.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        written(F.col("own_table")).alias("fingerprint"),
        written(F.col("changed_table")).alias("edited_fingerprint"),
        likeness(own, changed, own_table, changed_table).alias("near_edited"),
        likeness(beside, F.col("next_digests"), beside_table, F.col("next_digests_table")).alias("near_next"),
    )
