"""Find near-duplicate vectors exactly, by a metric range join.

On the unit sphere a cosine is a distance, so near duplicates are the points
within a fixed range of each other. Pivots part the points into cells: each
point belongs to its nearest pivot. The triangle inequality tells which points
can have a partner across a cell's border, and only these are copied to
that cell. Then every cell is joined by itself, and no pair is missed or met twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from barwright.llm.graph import components
from barwright.llm.tables import stored

#: Vectors for each pivot, and the most pivots, which every task holds in memory.
CELL, MOST_PIVOTS = 2048, 4096
#: Points of a cell that one task compares with as many others; larger cells are dealt into blocks.
BLOCK = 4096
#: Distances are widened by this much, so that rounding never hides a partner.
_SLACK = 1e-6


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id, embedding and ``kind`` of every row that can have partners.

    ``kind`` joins label and number of components; only vectors of one kind are compared.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    return vectors.where(F.col("label").isNotNull() & finite).select("vec_id", F.concat_ws("/", "label", F.size("embedding")).alias("kind"), "embedding")


def unit(column: pa.Array | pd.Series) -> np.ndarray:
    """Vectors of one size as rows of length 1, in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else np.concatenate(column.to_list())
    x = flat.astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # the squares of very large or small components stay finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def chosen_pivots(points: DataFrame, total: int, reach: float, cell: int) -> dict[str, np.ndarray]:
    """For every kind, pivots in proportion to its points, at most ``MOST_PIVOTS`` in all.

    They are picked by a hash, and none lies within twice the range of another,
    so that a crowd of copies gets one pivot and not thousands. A kind may have none.
    """
    every = max(cell, -(-total // MOST_PIVOTS))
    picked = points.where(F.pmod(F.xxhash64("vec_id", F.lit("pivot")), F.lit(every)) == 0).limit(2 * MOST_PIVOTS).toPandas()
    pivots = {}
    for kind, rows in picked.sort_values("vec_id").groupby("kind"):
        near = np.zeros(len(rows), bool)
        places = unit(rows["embedding"])
        for k in range(len(rows)):
            if not near[k]:
                near[k + 1 :] |= places[k + 1 :] @ places[k] > 1 - 2 * reach**2
        pivots[kind] = places[~near]
    return pivots


def cells_of(points: np.ndarray, pivots: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(point, cell, at home) of every cell that a point belongs or is copied to.

    A point goes to its nearest pivot's cell, and to earlier cells where it may
    have a partner. From a partner x within ``reach``, whose nearest pivot is q,
    to the point y at pivot p, the squared distances to q and p trade places by at
    most 2 * reach * |p - q|: the triangle inequality along the line through both pivots.
    """
    squares = np.maximum(2 - 2 * points @ pivots.T, 0)
    home = squares.argmin(axis=1)
    between = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))
    lead = squares - squares[np.arange(len(points)), home][:, None]
    copied = (lead <= 2 * (reach + _SLACK) * between[home] + _SLACK) & (np.arange(len(pivots)) < home[:, None])
    point, cell = np.nonzero(copied)
    everyone = np.arange(len(points))
    return np.concatenate((everyone, point)), np.concatenate((home, cell)), np.repeat([True, False], [len(points), len(point)])


def joined(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the rows and the columns of a link matrix, one column of the group that links join each to."""
    rows, columns = np.zeros(len(links), np.int64), np.arange(links.shape[1])
    some = np.flatnonzero(links.any(axis=1))
    for k in some:
        touched = np.zeros(len(columns), bool)
        touched[columns[links[k]]] = True
        rows[k] = np.argmax(touched)
        columns[touched[columns]] = rows[k]
    rows[some] = columns[rows[some]]
    return rows, columns


def _compare(least: float):
    """Links between the points of two blocks: how many each point has, and another point of its group."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows["block"] == rows["a"]
        own = bool(rows["a"].iloc[0] == rows["b"].iloc[0])
        left, right = rows[first], rows[first if own else ~first]
        if not len(left) or not len(right):
            return pd.DataFrame({"vec_id": [], "n_links": [], "near": []})
        at_home = [x["home"].to_numpy() for x in (left, right)]
        vectors, others = unit(left["embedding"]), unit(right["embedding"])
        links = np.concatenate([vectors[k : k + 512] @ others.T >= least for k in range(0, len(left), 512)])
        links &= at_home[0][:, None] | at_home[1][None, :]
        if own:
            np.fill_diagonal(links, True)  # joins every point to its own links
        groups = joined(links)
        sides = [(left, links @ right["copies"].to_numpy(), groups[0]), (right, left["copies"].to_numpy() @ links, groups[1])]
        if own:
            sides = [(right, sides[1][1] - right["copies"].to_numpy(), groups[1])]
        ids, counts, near = (np.concatenate(x) for x in zip(*((x["vec_id"].to_numpy(), n, g) for x, n, g in sides)))
        some = counts > 0
        return pd.DataFrame({"vec_id": ids[some], "n_links": counts[some], "near": right["vec_id"].to_numpy()[near[some]]})

    return run


def _placed(pivots: dict[str, np.ndarray], reach: float):
    """Rows of every point in every cell that it belongs or is copied to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                kinds = np.array(batch.column("kind").to_pylist(), object)
                for kind in dict.fromkeys(kinds):
                    own = np.flatnonzero(kinds == kind)
                    point, cells, home = np.arange(len(own)), np.zeros(len(own), np.int64), np.ones(len(own), bool)
                    if kind in pivots:
                        point, cells, home = cells_of(unit(batch.column("embedding").take(pa.array(own))), pivots[kind], reach)
                    taken = batch.take(pa.array(own[point]))
                    yield pa.record_batch([*taken.columns, pa.array(cells), pa.array(home)], names=[*taken.schema.names, "cell", "home"])

    return run


def _one_row_each(vectors: DataFrame) -> DataFrame:
    """vec_id, label, embedding, with one row for a repeated vec_id."""
    rows = vectors.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    repeated = rows.groupBy("vec_id").count().where("count > 1").select("vec_id")
    smallest = rows.join(repeated, "vec_id").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    return rows.join(repeated, "vec_id", "left_anti").union(smallest.select("vec_id", "row.label", "row.embedding"))


def near_duplicate_vectors(spark: SparkSession, vectors: DataFrame, *, least: float = 0.98, cell: int = CELL, block: int = BLOCK) -> DataFrame:
    """Return vec_id, n_links, component_id, kept for every vector of ``vectors`` (vec_id, embedding, label).

    Vectors of one label link when their cosine, in double precision, is at
    least ``least`` (above 0). ``n_links`` counts the other vectors a vector
    links to, ``component_id`` is the smallest vec_id that links lead to, and
    ``kept`` marks the vector of that id, so that one of each group stays.

    Null, empty and zero vectors, those with null or non-finite components and
    those without a label link with nothing; neither do vectors of different
    numbers of components. A repeated vec_id is one vector, the smallest of its rows
    by label and components; rows with a null vec_id are left out. An empty
    table gives no rows.

    Equal vectors are compared once for all of them. Links are never written
    out pair by pair: a task compares two blocks of a cell and returns each
    point's number of links and one edge to its group.
    """
    reach = float(np.sqrt(2 - 2 * least))
    rows = stored(spark, _one_row_each(vectors), "vectors")
    points = usable(rows)
    value = [F.xxhash64(F.lit(k), "kind", "embedding").alias(f"value_{k}") for k in (1, 2)]
    values = points.select("vec_id", *value)
    copied = values.groupBy("value_1", "value_2").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    copies = stored(spark, values.join(copied, ["value_1", "value_2"]).select("vec_id", "first", "copies"), "equal-vectors")
    points = points.join(copies.where("vec_id != first").select("vec_id"), "vec_id", "left_anti")
    points = points.join(copies.where("vec_id = first").select("vec_id", "copies"), "vec_id", "left").fillna(1, ["copies"])

    pivots = chosen_pivots(points, rows.count(), reach, cell)
    schema = StructType([*points.schema, StructField("cell", LongType()), StructField("home", BooleanType())])
    placed = stored(spark, points.mapInArrow(_placed(pivots, reach), schema), "cells")
    n_blocks = placed.groupBy("kind", "cell").agg(F.ceil(F.count("*") / block).alias("n_blocks"))
    dealt = placed.join(n_blocks, ["kind", "cell"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), "n_blocks"))
    met = dealt.withColumn("other", F.explode(F.expr("sequence(0L, n_blocks - 1)")))
    pairs = met.withColumns({"a": F.least("block", "other"), "b": F.greatest("block", "other")}).drop("other", "n_blocks")
    found = stored(spark, pairs.groupBy("kind", "cell", "a", "b").applyInPandas(_compare(least), "vec_id long, n_links long, near long"), "vector-links")

    edges = found.select(F.col("vec_id").alias("a"), F.col("near").alias("b")).union(copies.select("vec_id", "first"))
    groups = components(spark, edges).withColumnRenamed("node", "vec_id")
    counts = found.groupBy(F.col("vec_id").alias("first")).agg(F.sum("n_links").alias("others"))
    result = rows.select("vec_id").join(copies, "vec_id", "left").withColumn("first", F.coalesce("first", "vec_id"))
    result = result.join(counts, "first", "left").join(groups, "vec_id", "left")
    n_links = F.coalesce("others", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
    component = F.coalesce("component", "vec_id")
    return result.select("vec_id", n_links.alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
