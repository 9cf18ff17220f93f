"""Nearest neighbours by inner product, along shifted space-filling curves.

Vectors are projected to a few dimensions and ordered along a Hilbert curve,
several times with other projections and shifts. Windows of neighbouring keys
are merged and ranked by their true inner products. That gives every query a
floor: the score of its k-th best vector so far. A last pass compares queries and
vectors block by block and keeps only what reaches the floor, which makes the
result exact for data without structure too, where curves alone find little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwright.llm.tables import stored

_DIMENSIONS, _BITS = 8, 7
#: Vectors that meet a block of as many queries at once.
BLOCK = 8192


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions along the Hilbert curve of grid cells, one row of ``bits``-bit coordinates each."""
    x = cells.T.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):  # undo the turns and reflections of every level
        below = (1 << level) - 1
        for axis in x:
            upper = (axis >> level) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(upper, below, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> level) & 1
    return key


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    rows = column.to_pylist() if isinstance(column, pa.Array) else column
    return np.frombuffer(b"".join(rows), np.float64).reshape(len(rows), -1)


def best_matches(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, vector id, score) of each query's k best vectors with a score of at least its floor.

    Equal vectors are scored once, and at most k + 1 of them, the smallest ids,
    can matter to a query. Scores are summed in the same order for every pair,
    so equal vectors tie exactly.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], np.ascontiguousarray(vectors[order])
    _, first, group = np.unique(vectors.view(np.dtype((np.void, vectors.shape[1] * 8))).ravel(), return_index=True, return_inverse=True)
    distinct = vectors[first]
    members = np.argsort(group, kind="stable")  # by group, then by id
    starts = np.searchsorted(group[members], np.arange(len(first)))
    sizes = np.minimum(np.bincount(group, minlength=len(first)), k + 1)
    found = []
    top = min(k + 1, len(first))
    for at in range(0, len(queries), 256):
        some = queries[at : at + 256]
        scores = some @ distinct.T
        slack = 1e-9 * (1 + np.abs(scores).max(axis=1))
        least = np.maximum(np.partition(scores, -top, axis=1)[:, -top], floors[at : at + 256]) - slack
        row, vector = np.nonzero(scores >= least[:, None])
        exact = np.einsum("ij,ij->i", some[row], distinct[vector])
        count = sizes[vector]
        row, exact = np.repeat(row, count), np.repeat(exact, count)
        inside = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        vec = ids[members[np.repeat(starts[vector], count) + inside]]
        other = vec != query_ids[at + row]
        row, vec, exact = row[other], vec[other], exact[other]
        order = np.lexsort((vec, -exact, row))
        row, vec, exact = row[order], vec[order], exact[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        keep = place < k
        found.append((query_ids[at + row[keep]], vec[keep], exact[keep]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else _no_matches()


def _placed(curves: int, dimension: int, longest: float, every: int):
    """Rows (curve, key, vec_id, query, vector); a query is also placed as a query, on the sphere of the longest vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch.column("vec_id").to_numpy(), _matrix(batch.column("vector"))
            norms = np.linalg.norm(vectors, axis=1)
            lifted = np.column_stack((vectors, np.sqrt(np.maximum(longest**2 - norms**2, 0))))
            asks = ids % every == 0
            aimed = np.column_stack((vectors[asks] * (longest / norms[asks])[:, None], np.zeros(asks.sum())))
            points = np.concatenate((lifted, aimed)) / longest * np.sqrt(dimension + 1)
            rows = np.concatenate((np.arange(len(ids)), np.flatnonzero(asks)))
            for curve in range(curves):
                random = np.random.default_rng(curve)
                axes = np.linalg.qr(random.normal(size=(dimension + 1, min(_DIMENSIONS, dimension + 1))))[0]
                cells = (points @ axes + 3 + random.random(axes.shape[1])) / 7 * (1 << _BITS)
                keys = hilbert_keys(np.clip(cells, 0, (1 << _BITS) - 1).astype(np.int64), _BITS)
                columns = [pa.array(np.full(len(rows), curve, np.int32)), pa.array(keys), pa.array(ids[rows]), pa.array(np.arange(len(rows)) >= len(ids)), batch.column("vector").take(pa.array(rows))]
                yield pa.record_batch(columns, names=["curve", "key", "vec_id", "query", "vector"])

    return run


def _along_curves(k: int, window: int):
    """Rank each window's queries against its own vectors and those of both neighbouring windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = (batch.slice(at, window) for batch in batches for at in range(0, batch.num_rows, window))
        before, own = None, next(windows, None)
        while own is not None:
            after = next(windows, None)
            yield ranked(own, [w for w in (before, own, after) if w is not None])
            before, own = own, after

    def ranked(own: pa.RecordBatch, near: list[pa.RecordBatch]) -> pa.RecordBatch:
        asks = own.filter(own.column("query"))
        data = pa.Table.from_batches(near).filter(pc.invert(pc.field("query"))).combine_chunks()
        found = _no_matches()
        if asks.num_rows and data.num_rows:
            floors = np.full(asks.num_rows, -np.inf)
            vectors = np.concatenate([_matrix(c) for c in data.column("vector").chunks])
            found = best_matches(asks.column("vec_id").to_numpy(), _matrix(asks.column("vector")), data.column("vec_id").to_numpy(), vectors, k, floors)
        return pa.record_batch([pa.array(x) for x in found], names=_FOUND)

    return run


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and ``vector`` (64-bit floats as bytes) of the rows that can be searched.

    Left out are nulls, vectors with null or non-finite components, zero
    vectors, and vectors whose length is not the most frequent one.
    """
    values = F.transform("embedding", lambda x: x.cast("double"))
    good = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.where(F.col("vec_id").isNotNull() & good).select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("values"))
    common = rows.groupBy(F.size("values").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("values") == (common["n"] if common else 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = np.ascontiguousarray(batch.column("values").flatten().to_numpy(zero_copy_only=False)).astype(np.float64)
            packed = [row.tobytes() for row in flat.reshape(batch.num_rows, -1)] if batch.num_rows else []
            yield pa.record_batch([batch.column("vec_id"), pa.array(packed, pa.binary())], names=["vec_id", "vector"])

    return rows.mapInArrow(run, "vec_id long, vector binary")


def nearest(spark: SparkSession, vectors: DataFrame, *, every: int = 20, k: int = 20, curves: int = 4, window: int = 256, complete: bool = True) -> DataFrame:
    """Return query_id, rank, vec_id, score: the k nearest vectors of each query.

    ``vectors`` has (vec_id, embedding); the queries are the rows whose vec_id
    is divisible by ``every``, and a query is not its own neighbour. Nearest
    first, ties to the smaller vec_id. With ``complete`` the result is exact;
    without it, it is what the curves find. Rows that ``usable`` leaves out
    take no part, and fewer than k candidates give fewer rows.
    """
    points = stored(spark, usable(vectors), "vectors")
    total, longest, dimension = points.mapInArrow(_measured, "n long, longest double, dimension int").agg(F.sum("n"), F.max("longest"), F.max("dimension")).first()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    placed = points.mapInArrow(_placed(curves, dimension, longest, every), "curve int, key long, vec_id long, query boolean, vector binary")
    ordered = placed.repartitionByRange("curve", "key", "vec_id").sortWithinPartitions("curve", "key", "vec_id")
    found = stored(spark, ordered.mapInArrow(_along_curves(k, window), _FOUND_SCHEMA).distinct(), "near-curves")
    if complete:
        found = found.union(_completed(points, _ranked(found, k), total, every, k)).distinct()
    return _ranked(found, k)


_FOUND = ["query_id", "vec_id", "score"]
_FOUND_SCHEMA = "query_id long, vec_id long, score double"


def _no_matches() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            vectors = _matrix(batch.column("vector"))
            longest = float(np.linalg.norm(vectors, axis=1).max())
            yield pa.record_batch([pa.array([len(vectors)]), pa.array([longest]), pa.array([vectors.shape[1]], pa.int32())], names=["n", "longest", "dimension"])


def _ranked(found: DataFrame, k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _completed(points: DataFrame, found: DataFrame, total: int, every: int, k: int) -> DataFrame:
    """All matches that reach their query's floor, from every block of queries against every block of vectors."""
    floors = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("floor"))
    queries = points.where(F.col("vec_id") % every == 0).join(floors, "vec_id", "left").fillna(float("-inf"), ["floor"])
    n_blocks, n_asks = (total // BLOCK + 1, total // every // BLOCK + 1)
    block = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("*", block(n_asks, 1).alias("asks"), all_of(n_blocks).alias("block"))
    right = points.toDF("vec_id", "vector").select("*", block(n_blocks, 2).alias("block"), all_of(n_asks).alias("asks"))

    def meet(asks: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        found = _no_matches()
        if len(asks) and len(data):
            found = best_matches(asks["vec_id"].to_numpy(), _matrix(asks["vector"]), data["vec_id"].to_numpy(), _matrix(data["vector"]), k, asks["floor"].to_numpy())
        return pd.DataFrame(dict(zip(_FOUND, found)))

    return left.groupBy("asks", "block").cogroup(right.groupBy("asks", "block")).applyInPandas(meet, _FOUND_SCHEMA)
