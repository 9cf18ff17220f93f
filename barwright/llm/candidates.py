"""Compare all items that share a bucket, without a row per pair.

The items of a bucket form a group that one task compares. A large bucket is
dealt into blocks, and each pair of blocks is a group of its own, so no task
holds more than two blocks. Only counts per item leave a task, and for each
linked item another one that stands for all it is connected with.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The value of ``side`` where a block is compared with itself.
_WITHIN = 2


def grouped(members: DataFrame, blocks: DataFrame, held: DataFrame) -> DataFrame:
    """Return the rows of all groups, group by group: bucket, part, side, item and the columns of ``held``.

    ``members`` has (bucket, item) without repeats, ``blocks`` the number of
    blocks (bucket, blocks: long), and ``held`` what a comparison needs of each
    item.
    """
    dealt = members.join(blocks, "bucket").withColumn("block", F.pmod(F.xxhash64("item"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    part = F.least("block", "other") * F.col("blocks") + F.greatest("block", "other")
    side = F.when(F.col("block") == F.col("other"), _WITHIN).otherwise((F.col("block") > F.col("other")).cast("int"))
    rows = dealt.select("bucket", part.alias("part"), side.alias("side"), "item").join(held, "item")
    return rows.repartition("bucket", "part").sortWithinPartitions("bucket", "part")


def faces(side: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether rows of one group are to be compared: those of different blocks, or all of a single one."""
    return (side != other) | (other == _WITHIN)


def group_ends(rows: pa.Table) -> np.ndarray:
    """Where each group of the table ends."""
    bucket, part = (rows.column(c).to_numpy() for c in ("bucket", "part"))
    return np.append(np.flatnonzero((bucket[1:] != bucket[:-1]) | (part[1:] != part[:-1])) + 1, len(bucket))


def whole_groups(compare: Callable[[pa.Table], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Apply ``compare`` to tables that hold whole groups only, however the batches cut them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            ends = group_ends(held)
            if len(ends) > 1:  # the last group may go on in the next batch
                yield compare(held.slice(0, ends[-2]))
                held = held.slice(ends[-2])
        if held is not None:
            yield compare(held)

    return run


def join_groups(leader: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Let rows that links (a, b) connect have the same leader, their first row."""
    while True:
        one, other = leader[a], leader[b]
        if (one == other).all():
            return leader
        np.minimum.at(leader, np.maximum(one, other), np.minimum(one, other))
        while (leader[leader] != leader).any():
            leader = leader[leader]
