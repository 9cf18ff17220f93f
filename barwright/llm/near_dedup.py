"""Near-duplicate documents by weighted minwise signatures.

A text is the multiset of its five-word shingles. Its signature has one value
per register: the earliest arrival of Poisson processes that run over the
shingle's weight, cut at the powers of two, so that a shingle occurring w times
costs a number of processes that grows with log w. Two texts agree in a
register with a probability equal to their weighted Jaccard similarity.
Registers are joined into bands; texts that share a band are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm.candidates import faces, group_ends, grouped, join_groups, whole_groups
from barwright.llm.graph import components
from barwright.llm.tables import stored
from barwright.llm.text_arrays import mix, shingles, text_slices, words

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Texts in a block of a large bucket, and the shingles these may have.
_BLOCK = 1000
_BLOCK_SHINGLES = 1_000_000


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def weighted_sets(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (shingle, text) pairs with their number of occurrences, ordered by text."""
    order = np.lexsort((keys, docs))
    keys, docs = keys[order], docs[order]
    new = np.concatenate(([True], (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1])))[: len(keys)]
    at = np.flatnonzero(new)
    return keys[at], docs[at], np.diff(np.append(at, len(keys)))


def signatures(keys: np.ndarray, docs: np.ndarray, n_docs: int, registers: int) -> np.ndarray:
    """One row of ``registers`` arrival times per text; infinity where a text has no shingle.

    The weight of a shingle is cut into the blocks [0,1), [1,2), [2,4), [4,8)...
    Each block has a process of its own whose rate is its size; a point beyond
    the weight is passed over. Points are drawn in order of time up to a limit
    at which nearly all registers are filled; texts with an empty register are
    drawn again up to twice the limit, which never changes a filled register.
    """
    times = np.full((n_docs, registers), np.inf)
    keys, docs, weights = weighted_sets(keys, docs)
    total = np.bincount(docs, weights, n_docs)
    limit = np.zeros(n_docs)
    limit[total > 0] = (np.log(registers) + 3) / total[total > 0]
    blocks = [(keys, docs, weights, 0, 1)]
    low = 1
    while len(heavy := np.flatnonzero(weights > low)):
        blocks.append((keys[heavy], docs[heavy], weights[heavy], low, low))
        low *= 2
    key, doc, weight = (np.concatenate([b[i] for b in blocks]) for i in range(3))
    begin = np.concatenate([np.full(len(b[0]), b[3]) for b in blocks])
    size = np.concatenate([np.full(len(b[0]), b[4]) for b in blocks])
    seed = mix(key ^ mix(begin.astype(np.uint64) + np.uint64(77)))
    while len(doc):
        at, state, time = np.arange(len(doc)), seed.copy(), np.zeros(len(doc))
        while len(at):
            state = mix(state + _STEP)
            time = time - np.log(_uniform(state)) / (registers * size[at])
            alive = time <= limit[doc[at]]
            at, state, time = at[alive], state[alive], time[alive]
            where = mix(state ^ _STEP)
            inside = begin[at] + _uniform(mix(where)) * size[at] < weight[at]
            register = (where[inside] % np.uint64(registers)).astype(np.int64)
            np.minimum.at(times.reshape(-1), doc[at[inside]] * registers + register, time[inside])
        again = np.isinf(times).any(axis=1)[doc]
        doc, weight, begin, size, seed = doc[again], weight[again], begin[again], size[again], seed[again]
        limit *= 2
    return times


def band_keys(times: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each run of ``rows`` registers."""
    bits = np.ascontiguousarray(times).view(np.uint64).reshape(len(times), -1, rows)
    key = np.broadcast_to(np.arange(bits.shape[1], dtype=np.uint64), bits.shape[:2])
    for k in range(rows):
        key = mix(key * _STEP + bits[:, :, k])
    return key


def _signed(width: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = words(part.column("text"), fold_case=True)
                keys, docs = shingles(found, width)
                n = part.num_rows
                whole = [np.zeros(n, np.uint64), np.zeros(n, np.uint64)]
                place = np.arange(len(found.hash)) - np.searchsorted(found.doc, np.arange(n))[found.doc]
                for k, digest in enumerate(whole):  # of the words in their order
                    np.add.at(digest, found.doc, mix(found.hash ^ mix(place.astype(np.uint64) + np.uint64((k + 1) << 40))))
                key = band_keys(signatures(keys, docs, n, bands * rows), rows)
                filled = np.bincount(docs, minlength=n) > 0
                ends = np.concatenate(([0], np.cumsum(filled * bands))).astype(np.int32)
                yield pa.record_batch(
                    [part.column("doc_id"), *(pa.array(x.view(np.int64)) for x in whole), pa.array(np.bincount(docs, minlength=n)), pa.ListArray.from_arrays(pa.array(ends), pa.array(key[filled].reshape(-1).view(np.int64)))],
                    names=["doc_id", "text_a", "text_b", "size", "bands"],
                )

    return run


def overlaps(width: int):
    """Turn batches of (a, b, left_text, right_text) into (a, b, similarity): the weighted Jaccard similarity of their shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "left_text"):
                n = part.num_rows
                sides = [shingles(words(part.column(c), fold_case=True), width) for c in ("left_text", "right_text")]
                keys, pair = np.concatenate([s[0] for s in sides]), np.concatenate([s[1] for s in sides])
                left = np.arange(len(keys)) < len(sides[0][0])
                order = np.lexsort((keys, pair))
                keys, pair, left = keys[order], pair[order], left[order]
                at = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]) | (pair[1:] != pair[:-1]))))
                a = np.add.reduceat(left.astype(np.int64), at)
                b = np.add.reduceat((~left).astype(np.int64), at)
                shared, either = (np.bincount(pair[at], f(a, b), n) for f in (np.minimum, np.maximum))
                yield pa.record_batch([part.column("a"), part.column("b"), pa.array(shared / np.maximum(either, 1))], names=["a", "b", "similarity"])

    return run


def _linked(rows: pa.Table, width: int, threshold: float) -> pa.RecordBatch:
    """Compare the texts of whole groups that share a band, each pair in the smallest band key it shares.

    For each text (a) with links: their number, the best similarity, and a text
    (b) that stands for all it is connected with.
    """
    bucket, side, item = (rows.column(c).to_numpy() for c in ("bucket", "side", "item"))
    n = len(item)
    bands = rows.column("bands").combine_chunks().flatten().to_numpy().reshape(n, -1)
    sets, before = [], 0
    for batch in rows.select(["text"]).to_batches():
        for part in text_slices(batch, "text"):
            keys, docs, weights = weighted_sets(*shingles(words(part.column("text"), fold_case=True), width))
            sets.append((keys, docs + before, weights))
            before += part.num_rows
    keys, docs, weights = (np.concatenate(x) for x in zip(*sets))
    size = np.bincount(docs, weights, n)
    at = np.searchsorted(docs, np.arange(n + 1))
    count, best, links = np.zeros(n, np.int64), np.zeros(n), []
    begin = 0
    for end in group_ends(rows):
        distinct, number = np.unique(keys[at[begin] : at[end]], return_inverse=True)
        own = np.zeros(len(distinct), np.int64)  # the current text's weights
        for k in range(begin, end - 1):
            others = slice(k + 1, end)
            first = np.where(bands[others] == bands[k], bands[k], np.iinfo(np.int64).max).min(axis=1)
            meet = faces(side[k], side[others]) & (first == bucket[k])
            if not meet.any():
                continue
            mine, theirs = (slice(at[x] - at[begin], at[y] - at[begin]) for x, y in ((k, k + 1), (k + 1, end)))
            own[number[mine]] = weights[at[k] : at[k + 1]]
            shared = np.bincount(docs[at[k + 1] : at[end]] - k - 1, np.minimum(own[number[theirs]], weights[at[k + 1] : at[end]]), end - k - 1)
            own[number[mine]] = 0
            similarity = shared / (size[k] + size[others] - shared)
            linked = np.flatnonzero(meet & (similarity >= threshold))
            if len(linked):
                count[k] += len(linked)
                count[linked + k + 1] += 1
                best[k] = max(best[k], similarity[linked].max())
                best[linked + k + 1] = np.maximum(best[linked + k + 1], similarity[linked])
                links.append((np.full(len(linked), k), linked + k + 1))
        begin = end
    leader = join_groups(np.arange(n), *(np.concatenate(x) for x in zip(*links))) if links else np.arange(n)
    found = np.flatnonzero(count)
    return pa.record_batch([pa.array(x[found]) for x in (item, item[leader], count, best)], names=["a", "b", "links", "similarity"])


def _text_links(spark: SparkSession, docs: DataFrame, texts: DataFrame, width: int, threshold: float) -> DataFrame:
    """Return (a, b, links, similarity) for the texts (item, size, bands) that are similar to others; see ``_linked``.

    Buckets with the same members count as one, the smallest, so that the texts
    of a small group are sent to a single task.
    """
    members = texts.select("item", "size", F.explode("bands").alias("bucket"))
    same = [F.count("*").alias("texts"), F.min("item").alias("low"), F.max("item").alias("high"), F.bit_xor(F.xxhash64("item")).alias("all"), F.sum("size").alias("size")]
    shared = members.groupBy("bucket").agg(*same).where("texts > 1")
    blocks = F.ceil(F.greatest(F.col("texts") / _BLOCK, F.col("size") / _BLOCK_SHINGLES))
    blocks = stored(spark, shared.groupBy("texts", "low", "high", "all", "size").agg(F.min("bucket").alias("bucket")).select("bucket", F.least("texts", blocks).alias("blocks")), "shared-buckets")
    met = stored(spark, members.select("bucket", "item").join(blocks, "bucket", "left_semi"), "met")
    needed = stored(spark, met.select("item").distinct(), "needed")
    held = docs.withColumnRenamed("doc_id", "item").join(needed, "item", "left_semi").dropDuplicates(["item"])
    held = stored(spark, held.join(texts.select("item", "bands"), "item"), "held")
    compare = whole_groups(partial(_linked, width=width, threshold=threshold))
    return stored(spark, grouped(met, blocks, held).mapInArrow(compare, "a long, b long, links long, similarity double"), "text-links")


def near_duplicates(
    spark: SparkSession, docs: DataFrame, *, threshold: float = 0.8, width: int = 5, bands: int = 25, rows: int = 5
) -> DataFrame:
    """Return one row per document: doc_id, class_id, n_links, similarity.

    ``class_id`` is the smallest doc_id that the document is linked to, itself
    included; ``n_links`` counts the other texts that are similar to it, and ``similarity`` is the best of those (1 for a copy, null for
    a document alone). Texts count as equal when their words are, without
    regard to ASCII case and white space; copies join one class by grouping and
    only their first document enters the search. All texts that share a band are
    compared. With the defaults, two texts at the threshold share a bucket with a probability over 0.9999.

    A null text counts as empty; documents without words are copies of each
    other. Other columns are ignored, rows with a null doc_id are left out, and
    a repeated doc_id gives one row for each of its rows.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    signed = stored(spark, docs.mapInArrow(_signed(width, bands, rows), "doc_id long, text_a long, text_b long, size long, bands array<long>"), "signatures")
    first = stored(spark, signed.groupBy("text_a", "text_b").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")), "texts")
    texts = signed.join(first.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    links = _text_links(spark, docs, texts.withColumnRenamed("doc_id", "item"), width, threshold)
    classes = components(spark, links)
    counts = links.groupBy(F.col("a").alias("first_id")).agg(F.sum("links").alias("n_links"), F.max("similarity").alias("best"))
    texts = first.join(classes.withColumnRenamed("node", "first_id"), "first_id", "left").join(counts, "first_id", "left")
    return signed.select("doc_id", "text_a", "text_b").join(texts, ["text_a", "text_b"]).select(
        "doc_id",
        F.coalesce("component", "first_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("copies") > 1, 1.0).otherwise(F.col("best")).alias("similarity"),
    )


def keep_one(spark: SparkSession, docs: DataFrame, **settings) -> DataFrame:
    """Keep the document with the smallest doc_id of every class, with all its columns.

    Rows with a null doc_id go, and of rows that share a doc_id one stays.
    """
    classes = near_duplicates(spark, docs, **settings)
    kept = stored(spark, classes.where("doc_id = class_id").select("doc_id").distinct(), "kept")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
