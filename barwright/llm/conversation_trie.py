"""Build the prefix trie of a table of conversations, as a burst trie.

Conversations that begin alike share the nodes of their first turns. Each
conversation is a path of turn ids. Paths start out in one container, the
root's. A container with too many turns bursts: the turns its paths share
become nodes, and the paths move to smaller containers by their next turn. What remains is
sorted and swept into nodes, many containers at the same time. Sums
over subtrees are carried up from the containers to the burst nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwright.llm.tables import stored

#: Turns that a container may hold before it bursts.
CONTAINER_TURNS = 10_000
#: Bytes of a turn's id: twelve of a checksum of role and text, then the text's number of words.
_ID = 16
_NO_IDS = hashlib.sha256(b"").hexdigest()
_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path): the ids of each conversation's turns in order, as bytes.

    Turns are ordered by ``turn``, null first; equal ones by their ids.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    turn_id = F.concat(F.substring(F.sha2(F.concat_ws(":", F.length(role), role, text), 256), 1, 24), F.lpad(F.hex(words), 8, "0"))
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", F.struct("turn", turn_id.alias("id")).alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.where("conv_id IS NOT NULL").select("conv_id", F.lit(None)))
    path = F.array_join(F.transform(F.array_sort(F.collect_list("turn")), lambda t: t["id"]), "")
    return rows.groupBy("conv_id").agg(F.unhex(path).alias("path"))


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each key's parts in order, however many there are."""
    key, digest = None, None
    for batch in batches:
        done = []
        for new, part in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
            if new != key:
                done += [(key, digest.hexdigest())] if digest else []
                key, digest = new, hashlib.sha256(part.encode())
            else:
                digest.update(b"," + part.encode())
        yield pa.record_batch([pa.array([r[k] for r in done], pa.string()) for k in (0, 1)], names=["key", "ends_sha256"])
    if digest:
        yield pa.record_batch([pa.array([key]), pa.array([digest.hexdigest()])], names=["key", "ends_sha256"])


def distinct_paths(paths: DataFrame) -> DataFrame:
    """(path, size, conv_id, n, ends_sha256): every different path once, with the smallest and the number of its conversations.

    ``ends_sha256`` is the SHA-256 of their ids, ascending and joined by commas.
    Ranges of ids are joined first, so the conversations of one path are spread over tasks.
    """
    keyed = paths.withColumn("key", F.md5("path"))
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    ranges = keyed.groupBy("key", F.shiftright("conv_id", 16).alias("range")).agg(ids.alias("ids"))
    hashed = ranges.repartition("key").sortWithinPartitions("key", "range").mapInArrow(_hashed, "key string, ends_sha256 string")
    each = keyed.groupBy("key").agg(F.first("path").alias("path"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n"))
    return each.join(hashed, "key").select("path", (F.length("path") / _ID).cast("long").alias("size"), "conv_id", "n", "ends_sha256")


def _shared(low: str, high: str, start: str) -> Column:
    """How many turns two different paths share, when they share the first ``start``; ``low`` sorts before ``high``."""
    turn = lambda path, k: F.substring(path, k * _ID + 1, F.lit(_ID))
    places = F.sequence(F.col(start), (F.length(low) / _ID).cast("long"))
    return F.array_min(F.filter(places, lambda k: turn(low, k) != turn(high, k)))


def _swept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn sorted containers into nodes. Only one container is held at a time."""
    columns = ["container", "depth", "parent", "heads", "path", "conv_id", "n", "ends_sha256"]
    held, last = [], None
    for batch in batches:
        done = []
        for row in zip(*(batch.column(c).to_pylist() for c in columns)):
            if row[0] != last:
                done += _nodes(held)
                held, last = [], row[0]
            held.append(row[1:])
        yield _as_batch(done)
    yield _as_batch(_nodes(held))


def _as_batch(nodes: list[tuple]) -> pa.RecordBatch:
    types = [*[pa.int64()] * 7, pa.string(), pa.list_(pa.string())]
    return pa.record_batch([pa.array([n[k] for n in nodes], t) for k, t in enumerate(types)], names=[*(c.split()[0] for c in _NODE.split(", ")), "heads"])


def _nodes(rows: list[tuple]) -> list[tuple]:
    """The nodes of one container, whose rows are sorted by path. Its top node carries the burst nodes above it."""
    if not rows:
        return []
    top, top_parent, heads = rows[0][:3]
    nodes: list[list] = []  # [smallest member, depth, parent's place, members, children, leaves, saved words, hash of ends, words]
    branch: list[int] = []  # places of the nodes from the top to the last path's end
    before = b""
    for _, _, _, path, conv_id, n, ends in rows:
        size, shared = len(path) // _ID, top
        if branch:
            most = min(size, top + len(branch) - 1)
            while shared < most and path[shared * _ID : shared * _ID + _ID] == before[shared * _ID : shared * _ID + _ID]:
                shared += 1
            del branch[shared - top + 1 :]
        for depth in range(top + len(branch), size + 1):
            words = int.from_bytes(path[depth * _ID - 4 : depth * _ID], "big") if depth else 0
            nodes.append([conv_id, depth, branch[-1] if branch else -1, 0, 0, 0, 0, _NO_IDS, words])
            branch.append(len(nodes) - 1)
        end = nodes[branch[-1]]
        end[0], end[3], end[7] = min(end[0], conv_id), end[3] + n, ends
        before = path
    for node in reversed(nodes):  # children stand after their parents
        node[5] = node[5] or 1
        node[6] += (node[3] - 1) * node[8]
        if node[2] >= 0:
            parent = nodes[node[2]]
            parent[0] = min(parent[0], node[0])
            parent[3] += node[3]
            parent[4] += 1
            parent[5] += node[5]
            parent[6] += node[6]
    return [(n[0], n[1], nodes[n[2]][0] if n[2] >= 0 else top_parent, *n[3:8], None if n[2] >= 0 else heads) for n in nodes]


def conversation_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None, *, container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """Return one row per node of the trie of ``turns`` (conv_id, turn, role, text).

    A node of depth d stands for one sequence of d turns (role and text); its
    members are the conversations that begin with it, and the root, of depth 0,
    has them all. Columns: ``conv_id``, the smallest member; ``depth``;
    ``parent_conv_id``, the parent's conv_id (null at the root); ``n_convs``,
    the number of members; ``n_children``; ``n_leaves``, the childless nodes below it, or itself;
    ``saved_tokens``, the words that need not be stored or computed again because the
    members of the node and of those below it share their turns; ``ends_sha256``, the SHA-256 of the
    ids of the members that end here, ascending and joined by commas.

    ``conversations`` (conv_id) adds conversations that may have no turn and
    end at the root. Null roles and texts count as empty; every row is a turn, repeated ones too;
    equal turn numbers are ordered by content; rows with a null conv_id are
    left out. No conversation gives no rows. A container's turn ids, and those of a single conversation, must fit in a task's memory.
    """
    paths = stored(spark, distinct_paths(stored(spark, conversation_paths(turns, conversations), "paths")), "distinct-paths")
    opened = paths.select(F.lit("").alias("container"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent"), F.array().cast("array<string>").alias("heads"), *paths.columns)
    settled, bursts = None, None
    while True:
        sizes = opened.groupBy("container", "depth", "parent", "heads").agg(
            F.sum(F.col("size") - F.col("depth")).alias("turns"), F.min("path").alias("low"), F.max("path").alias("high"), F.min("conv_id").alias("top"), F.sum("n").alias("n_convs"))
        large = sizes.where((F.col("turns") > container_turns) & (F.col("low") != F.col("high")))
        large = stored(spark, large.withColumn("split", _shared("low", "high", "depth")), "bursting")
        own = opened.join(large.select("container"), "container", "left_anti")
        settled = own if settled is None else settled.unionByName(own)
        if large.isEmpty():
            break
        bursts = large if bursts is None else bursts.unionByName(large)
        moved = opened.drop("depth", "parent", "heads").join(large.select("container", "split", "heads", F.col("top").alias("parent")), "container").where("size > split")
        below = F.md5(F.substring("path", F.lit(1), (F.col("split") + 1) * _ID))
        moved = moved.select(below.alias("container"), (F.col("split") + 1).alias("depth"), "parent", F.array_append("heads", F.col("container")).alias("heads"), *paths.columns)
        opened = stored(spark, moved, "containers")
    swept = settled.repartition("container").sortWithinPartitions("container", "path").mapInArrow(_swept, f"{_NODE}, heads array<string>")
    if bursts is None:
        return swept.drop("heads")
    swept = stored(spark, swept, "nodes")
    return swept.drop("heads").union(_burst_nodes(bursts, swept, paths))


def _burst_nodes(bursts: DataFrame, swept: DataFrame, paths: DataFrame) -> DataFrame:
    """The nodes of burst containers: a chain of the turns that all their paths share."""
    words = lambda k: F.conv(F.hex(F.substring("low", k * _ID - 3, F.lit(4))), 16, 10).cast("long")
    saved = F.when(F.col("place") > 0, (F.col("n_convs") - 1) * words(F.col("place"))).otherwise(0)
    chain = bursts.select("*", F.explode(F.sequence("depth", "split")).alias("place")).withColumn("saved", saved)
    own = chain.groupBy("container", "heads").agg(F.sum("saved").alias("saved"))
    tops = swept.where("heads IS NOT NULL").select("heads", "n_leaves", "saved_tokens")
    parts = tops.union(own.select("heads", F.lit(0), "saved"))
    below = parts.select(F.explode("heads").alias("container"), "n_leaves", "saved_tokens").groupBy("container").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("below"))
    children = parts.where(F.size("heads") > 0).groupBy(F.element_at("heads", -1).alias("container")).agg(F.count("*").alias("children"))
    ends = paths.select(F.col("path").alias("low"), "ends_sha256")
    chain = chain.join(below, "container").join(children, "container").join(ends, "low")
    last, first = F.col("place") == F.col("split"), F.col("place") == F.col("depth")
    onward = F.sum("saved").over(Window.partitionBy("container").orderBy(F.desc("place")))
    return chain.select(
        F.col("top").alias("conv_id"), F.col("place").alias("depth"), F.when(first, F.col("parent")).otherwise(F.col("top")).alias("parent_conv_id"), "n_convs",
        F.when(last, F.col("children")).otherwise(1).alias("n_children"), "n_leaves", (F.col("below") + onward).alias("saved_tokens"),
        F.when(last & (F.length("low") == F.col("split") * _ID), F.col("ends_sha256")).otherwise(_NO_IDS).alias("ends_sha256"))
