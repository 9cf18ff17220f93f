"""Find lines that repeat across documents, also with a few edits, and drop the repeats.

Two lines within ``edits`` edits of each other share at least one of the
``edits + 1`` segments into which either can be cut, at a place that moves by
no more than the edits before it. Each line is therefore indexed by its own
segments and looks up the substrings that a segment of an equally long or
shorter line could match; what meets is checked by edit distance. All lines that
meet are compared, but only link counts and what joins them to groups leave a
task, never a row per pair.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwright.llm.candidates import faces, group_ends, grouped, join_groups, whole_groups
from barwright.llm.graph import components
from barwright.llm.near_dedup import overlaps
from barwright.llm.tables import marked, stored

#: Pairs whose edit distances are computed side by side, and the characters these may hold.
_TOGETHER = 4096
_CHARACTERS = 1 << 22
#: Lines in a block of a large bucket.
_BLOCK = 2000
#: Words as near-duplicate search counts them.
_WORD = r"[^\x20\x09-\x0D]+"


def within_edits(left: list[str], right: list[str], edits: int) -> np.ndarray:
    """Edit distance of each pair of texts, or ``edits + 1`` where it is larger.

    Myers' bit vectors, restricted to a band around the diagonal: one machine
    word per pair holds the band's vertical differences, and all pairs advance
    by one character at a time. The band moves down with every step, so the
    distance is followed along the diagonal that ends in the last cell.
    """
    out = np.full(len(left), edits + 1)
    pairs = [(len(a), k) if len(a) >= len(b) else (len(b), k) for k, (a, b) in enumerate(zip(left, right)) if abs(len(a) - len(b)) <= edits]
    pairs.sort(reverse=True)
    at = 0
    while at < len(pairs):
        some = [k for _, k in pairs[at : at + max(1, min(_TOGETHER, _CHARACTERS // (pairs[at][0] + 1)))]]
        at += len(some)
        longer = [max(left[k], right[k], key=len) for k in some]
        shorter = [min(right[k], left[k], key=len) for k in some]
        out[some] = _band_distances(longer, shorter, edits)
    return np.minimum(out, edits + 1)


def _band_distances(longer: list[str], shorter: list[str], edits: int) -> np.ndarray:
    pad = edits + 1  # rows above and below the diagonal
    width = 2 * pad + 1
    rows, columns = np.array([len(x) for x in longer]), np.array([len(x) for x in shorter])
    steps = int(columns.max(initial=0))
    text = np.full((len(longer), steps + width + pad), 0xFFFFFFFF, np.uint32)
    other = np.full((steps, len(longer)), 0xFFFFFFFE, np.uint32)
    for k, (a, b) in enumerate(zip(longer, shorter)):
        text[k, pad : pad + len(a)] = np.frombuffer(a.encode("utf-32-le", "surrogatepass"), np.uint32)
        other[: len(b), k] = np.frombuffer(b.encode("utf-32-le", "surrogatepass"), np.uint32)
    text = np.ascontiguousarray(text.T)
    one = np.uint64(1)
    band = np.uint64((1 << width) - 1)
    shift = (rows - columns + pad).astype(np.uint64)  # the diagonal that ends in the last cell
    distance = rows - columns
    plus = np.full(len(longer), int(band) & ~((1 << pad) - 1), np.uint64)
    minus = np.zeros(len(longer), np.uint64)
    for j in range(steps):
        match = np.zeros(len(longer), np.uint64)
        for d in range(width):
            match |= (text[j + d] == other[j]).astype(np.uint64) << np.uint64(d)
        same = ((((match & plus) + plus) ^ plus) | match | minus) & band
        right_up = minus | (~(same | plus) & band)
        right_down = same & plus
        plus = right_down | (~((same >> one) | right_up) & band)
        minus = (same >> one) & right_up
        distance = distance + ((j < columns) & ((same >> shift) & one == 0))
    return distance


def lookup_places(edits: int) -> list[tuple[int, int, int]]:
    """(shorter by, segment, shift) of all substrings that a line looks up.

    With ``before`` segments to the left and ``after`` to the right, a segment
    of a line shorter by ``less`` characters has moved by -before..before, and
    by less - after..less + after: an edit outside these has to leave another
    segment whole.
    """
    out = []
    for less in range(edits + 1):
        for before in range(edits + 1):
            after = edits - before
            out += [(less, before, move) for move in range(max(-before, less - after), min(before, less + after) + 1)]
    return out


def _keys(line: Column, length: Column, edits: int) -> Column:
    """The buckets of a line, one for each of ``lookup_places``; where nothing is shorter or moved, it is a segment of its own."""
    keys = []
    for less, segment, move in lookup_places(edits):
        size = length - less
        begin = F.floor(size * segment / (edits + 1))
        piece = F.substring(line, (begin + 1 + move).cast("int"), (F.floor(size * (segment + 1) / (edits + 1)) - begin).cast("int"))
        keys.append(F.xxhash64(size, F.lit(segment), piece))
    return F.array(*keys)


def _own(edits: int) -> list[int]:
    return [k for k, (less, _, move) in enumerate(lookup_places(edits)) if less == 0 and move == 0]


def _first_shared(left: np.ndarray, right: np.ndarray, own: list[int]) -> np.ndarray:
    """The smallest bucket in which each pair of lines meets: a segment of one that the other looks up."""
    first = np.full(len(left), np.iinfo(np.int64).max)
    for one, other in ((left, right), (right, left)):
        for k in own:
            segment = one[:, k]
            first = np.where((other == segment[:, None]).any(axis=1), np.minimum(first, segment), first)
    return first


def _linked(rows: pa.Table, edits: int) -> pa.RecordBatch:
    """Count each line's links (a, links) within whole groups, and name a line (b) that stands for all it is connected with."""
    bucket, side, item = (rows.column(c).to_numpy() for c in ("bucket", "side", "item"))
    texts = rows.column("line").to_pylist()
    n, own = len(item), _own(edits)
    keys = rows.column("keys").combine_chunks().flatten().to_numpy().reshape(n, -1)
    length = np.array([len(t) for t in texts])
    ends = group_ends(rows)
    end = ends[np.searchsorted(ends, np.arange(n), side="right")]
    count, leader = np.zeros(n, np.int64), np.arange(n)
    waiting, size = [], 0
    left, step = np.arange(n), 0
    while len(left):
        step += 1
        left = left[left + step < end[left]]
        right = left + step
        meet = faces(side[left], side[right]) & (np.abs(length[left] - length[right]) <= edits)
        a, b = left[meet], right[meet]
        new = _first_shared(keys[a], keys[b], own) == bucket[a]
        waiting.append((a[new], b[new]))
        size += int(new.sum())
        if size >= 16 * _TOGETHER or not len(left):
            a, b = (np.concatenate(x) for x in zip(*waiting))
            close = within_edits([texts[k] for k in a], [texts[k] for k in b], edits) <= edits
            a, b = a[close], b[close]
            count += np.bincount(a, minlength=n) + np.bincount(b, minlength=n)
            leader = join_groups(leader, a, b)
            waiting, size = [], 0
    found = np.flatnonzero(count)
    return pa.record_batch([pa.array(item[found]), pa.array(item[leader[found]]), pa.array(count[found])], names=["a", "b", "links"])


def _lines(docs: DataFrame, least: int) -> DataFrame:
    """Every line of at least ``least`` characters: doc_id, place, line, length, item."""
    rows = docs.where("doc_id IS NOT NULL").select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
    rows = rows.withColumn("line", F.btrim("line")).withColumn("length", F.length("line")).where(F.col("length") >= least)
    return rows.withColumn("item", F.xxhash64("line"))


def _met(keyed: DataFrame) -> DataFrame:
    """Each (item, bucket) once, of buckets that hold different items; one pass over the sorted buckets finds them."""
    bucket = Window.partitionBy("bucket").orderBy("item")
    first = F.first("item").over(bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ends = keyed.select("item", "bucket", F.lead("item").over(bucket).alias("following"), first.alias("first"))
    return ends.where("following != item OR (following IS NULL AND first != item)").select("item", "bucket")


def line_links(spark: SparkSession, lines: DataFrame, edits: int) -> DataFrame:
    """Return (a, b, links) for lines (item, line, length) within ``edits`` edits of others.

    Rows (a, b) connect exactly the lines that links connect, and ``links``
    adds up, over the rows of an a, to the number of different lines within the
    edits of it. Lines may repeat.

    A pair counts in the smallest bucket that it shares.
    """
    keyed = lines.select("item", F.explode(_keys(F.col("line"), F.col("length"), edits)).alias("bucket"))
    met = stored(spark, _met(keyed), "met")
    items = stored(spark, met.select("item").distinct(), "met-items")
    held = marked(lines, "item", items).where("_wanted").drop("_wanted").join(items, "item", "left_semi").select("item", "line", "length").distinct()
    held = stored(spark, held.select("item", "line", _keys(F.col("line"), F.col("length"), edits).alias("keys")), "held")
    blocks = met.groupBy("bucket").agg(F.ceil(F.count("*") / _BLOCK).alias("blocks"))
    compare = whole_groups(partial(_linked, edits=edits))
    return stored(spark, grouped(met, blocks, held).mapInArrow(compare, "a long, b long, links long"), "line-links")


def repeated_lines(spark: SparkSession, docs: DataFrame, *, edits: int = 2, least: int = 20, near: int = 40) -> DataFrame:
    """Return every line that repeats an earlier one: doc_id, place, length, words, first_doc, class_id, n_links.

    Lines are compared without white space around them. Equal lines of at least
    ``least`` characters and lines of at least ``near`` characters within
    ``edits`` edits are linked, and linked lines form a class. The first line
    of a class, by doc_id and place, is not a repeat; ``first_doc`` names its
    document. ``n_links`` counts all different lines within the edits. A null
    text has no lines; rows that share a doc_id count as one document.
    """
    lines = _lines(docs, least)
    links = line_links(spark, lines.where(F.col("length") >= near), edits)
    counts = links.groupBy(F.col("a").alias("item")).agg(F.sum("links").alias("n_links"))
    linked = components(spark, links).withColumnRenamed("node", "item").join(counts, "item")
    distinct = lines.groupBy("item").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("times"))
    classed = distinct.join(linked, "item", "left").where("times > 1 OR component IS NOT NULL")
    classed = stored(spark, classed.select("item", "first", F.coalesce("component", "item").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")), "line-classes")
    firsts = classed.groupBy("class_id").agg(F.min("first").alias("first"))
    classed = stored(spark, classed.drop("first").join(firsts, "class_id"), "repeats")
    lines = lines.select("doc_id", "place", "length", F.regexp_count("line", F.lit(_WORD)).alias("words"), "item")
    found = lines.join(classed, "item").where(F.struct("doc_id", "place") != F.col("first"))
    return found.select("doc_id", "place", "length", "words", F.col("first.doc_id").alias("first_doc"), "class_id", "n_links")


def line_report(spark: SparkSession, docs: DataFrame, **settings) -> DataFrame:
    """Return one row per document: doc_id, n_lines, n_repeated, n_links, repeated_places, first_docs.

    ``repeated_places`` lists the lines, from 0, that repeat an earlier line,
    and ``first_docs`` the documents that hold those first.
    """
    found = repeated_lines(spark, docs, **settings).groupBy("doc_id").agg(
        F.count("*").alias("n_repeated"),
        F.sum("n_links").alias("n_links"),
        F.array_sort(F.collect_set("place")).alias("repeated_places"),
        F.array_sort(F.collect_set("first_doc")).alias("first_docs"),
    )
    count = F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n", -1)))
    return docs.select("doc_id", count.alias("n_lines")).join(found, "doc_id", "left").fillna(0, ["n_repeated", "n_links"])


def _shingles(words: Column, width: int) -> Column:
    return F.greatest(words - (width - 1), F.least(words, F.lit(1)))


def _sources(docs: DataFrame, found: DataFrame, alike: float, width: int) -> DataFrame:
    """Each document (a) with the earlier one (b) that most of its repeats come from, unless their lengths rule out a copy.

    Two texts are no more alike than the shorter one's share of the longer, in
    shingles. Of rows that share a doc_id nothing is ruled out.
    """
    shared = found.where("first_doc < doc_id").groupBy("doc_id", "first_doc").agg(F.sum("length").alias("shared"))
    pairs = shared.groupBy(F.col("doc_id").alias("a")).agg(F.max_by("first_doc", F.struct("shared", -F.col("first_doc"))).alias("b"))
    sizes = docs.groupBy("doc_id").agg(F.count("*").alias("rows"), F.max(F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0))).alias("words"))
    cut = found.groupBy("doc_id").agg(F.sum("words").alias("cut"))
    left = sizes.select(F.col("doc_id").alias("a"), F.col("rows").alias("a_rows"), _shingles(F.col("words"), width).alias("a_size"))
    right = sizes.join(cut, "doc_id", "left").select(F.col("doc_id").alias("b"), F.col("rows").alias("b_rows"), _shingles(F.col("words") - F.coalesce("cut", F.lit(0)), width).alias("b_size"))
    near = F.least("a_size", "b_size") >= F.greatest("a_size", "b_size") * alike - 1e-6
    return pairs.join(left, "a").join(right, "b").where(near | (F.col("a_rows") > 1) | (F.col("b_rows") > 1)).select("a", "b")


def without_repeats(spark: SparkSession, docs: DataFrame, *, alike: float = 0.8, width: int = 5, **settings) -> DataFrame:
    """Drop repeated lines from the texts; all other columns stay.

    Only a near copy of one earlier document is left whole, for document
    deduplication to drop: cut, it would leave scraps that no longer resemble
    anything. It has to be at least ``alike``, by shingles of ``width`` words,
    to what is left of the earlier document, which must not be such a copy
    itself. With the same settings, deduplication then finds the two alike.
    """
    found = stored(spark, repeated_lines(spark, docs, **settings), "repeated")
    repeats = stored(spark, found.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("place").alias("_repeats")), "repeats")
    kept = F.array_join(F.filter(F.split("row.text", "\n", -1), lambda line, k: ~F.array_contains("_repeats", k)), "\n")

    def cut(docs: DataFrame, repeats: DataFrame) -> DataFrame:
        parted = marked(docs, "doc_id", repeats.select(F.col("_doc").alias("doc_id")))
        touched = parted.where("_wanted").drop("_wanted")
        joined = touched.select(F.struct("*").alias("row")).join(repeats, F.col("row.doc_id") == F.col("_doc"), "left")
        text = F.when(F.col("_repeats").isNull(), F.col("row.text")).otherwise(kept)
        changed = joined.select(F.col("row").withField("text", text).alias("row")).select("row.*")
        return changed.union(parted.where("NOT _wanted").drop("_wanted"))

    pairs = stored(spark, _sources(docs, found, alike, width), "sources")
    sources = pairs.select(F.col("b").alias("doc_id")).distinct()
    texts = docs.select("doc_id", "text")
    earlier = cut(marked(texts, "doc_id", sources).where("_wanted").drop("_wanted").join(sources, "doc_id", "left_semi"), repeats.join(sources, F.col("_doc") == F.col("doc_id"), "left_semi"))
    later = marked(texts, "doc_id", pairs.select(F.col("a").alias("doc_id"))).where("_wanted")
    later = later.select(F.col("doc_id").alias("a"), F.col("text").alias("left_text")).join(pairs, "a")
    compared = later.join(earlier.select(F.col("doc_id").alias("b"), F.col("text").alias("right_text")), "b").select("a", "b", "left_text", "right_text")
    compared = compared.mapInArrow(overlaps(width), "a long, b long, similarity double")
    copies = stored(spark, compared.groupBy("a", "b").agg(F.min("similarity").alias("similarity")).where(F.col("similarity") >= alike), "copies")
    whole = copies.join(copies.select(F.col("a").alias("b")), "b", "left_anti").select(F.col("a").alias("_copy"))
    return cut(docs, repeats.join(whole, F.col("_doc") == F.col("_copy"), "left_anti"))
