"""Pack tokenised documents into sequences whose sources keep their proportions.

Documents are tokenised once, dealt over shards by a hash, and each shard is
packed by deficit round robin: every source has a queue and a deficit that
grows with each window by the source's share and shrinks by what it sends. A
shard starts from the deficits that all shards before it leave, so proportions
hold across the whole corpus although shards are packed at the same time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwright.llm.tables import stored
from barwright.llm.text_arrays import text_slices, words

SHARD_TOKENS = 1 << 20
#: A source sends at least this much of a document at a time, so that short documents stay whole.
LEAST_PIECE = 512
#: Distinct words a worker remembers the tokens of before it starts afresh.
KNOWN_WORDS = 1_000_000
#: A control character that parts words given to the tokenizer together.
_MARK = "\x7f"


class WordTokens:
    """Token ids of texts, with each distinct word tokenised once.

    Right for tokenizers that drop white space and never join what it parts.
    """

    def __init__(self, model: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        mark = self.tokenizer.encode(_MARK, add_special_tokens=False).ids
        self.mark = mark[0] if len(mark) == 1 else None
        self.forget()

    def forget(self) -> None:
        self.rows: dict[int, int] = {}
        self.pool = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1 << 14, np.int64)  # entry k + 1: where word k's tokens end

    def _learn(self, hashes: list[int], texts: list[str]) -> None:
        ids, lengths = self._encoded(texts)
        n = len(self.rows)
        ends = self.ends[n] + np.cumsum(lengths)
        while len(self.ends) <= n + len(texts):
            self.ends = np.concatenate((self.ends, np.zeros_like(self.ends)))
        while len(self.pool) < ends[-1]:
            self.pool = np.concatenate((self.pool, np.zeros_like(self.pool)))
        self.pool[self.ends[n] : ends[-1]] = ids
        self.ends[n + 1 : n + 1 + len(texts)] = ends
        self.rows.update(zip(hashes, range(n, n + len(texts))))

    def _encoded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids and the number of each word's; many words go to the tokenizer as one text, parted by marks."""
        if self.mark is not None and not any(_MARK in t for t in texts):
            lines = [f" {_MARK} ".join(texts[at : at + 64]) + f" {_MARK}" for at in range(0, len(texts), 64)]
            ids = np.concatenate([np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)])
            marks = np.flatnonzero(ids == self.mark)
            if len(marks) == len(texts):  # else a word has the mark's id too
                return np.delete(ids, marks), np.diff(marks, prepend=-1) - 1
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter((i for x in ids for i in x), np.uint32), np.array([len(x) for x in ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the number of ids of each text."""
        found = words(texts)
        if not len(found.hash):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        distinct, first, word = np.unique(found.hash, return_index=True, return_inverse=True)
        if len(self.rows) > KNOWN_WORDS:
            self.forget()
        hashes = distinct.tolist()
        new = [k for k, h in enumerate(hashes) if h not in self.rows]
        if new:
            data = found.data.tobytes()
            at = first[new]
            self._learn([hashes[k] for k in new], [data[a:b].decode() for a, b in zip(found.start[at].tolist(), found.end[at].tolist())])
        row = np.fromiter(map(self.rows.__getitem__, hashes), np.int64, len(hashes))[word]
        start, length = self.ends[row], self.ends[row + 1] - self.ends[row]
        place = np.cumsum(length) - length
        ids = self.pool[np.arange(length.sum()) + np.repeat(start - place, length)]
        return ids, np.bincount(found.doc, length, len(texts)).astype(np.int64)


_encoders: dict[str, WordTokens] = {}


def tokenised(docs: DataFrame, model: str, end_id: int) -> DataFrame:
    """Return doc_id, source, n_tokens and ``ids`` (little-endian 32-bit) of every document, each ended by ``end_id``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        if model not in _encoders:
            _encoders[model] = WordTokens(model)
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids, counts = _encoders[model].encode(part.column("text"))
                ends = np.cumsum(counts)
                ids = np.insert(ids, ends, end_id).astype("<u4")
                offsets = np.concatenate(([0], (ends + np.arange(1, len(ends) + 1)) * 4))
                values = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(ids)])
                yield pa.record_batch([part.column("doc_id"), part.column("source"), pa.array(counts + 1), values.cast(pa.binary())], names=["doc_id", "source", "n_tokens", "ids"])

    return docs.select("doc_id", "source", "text").mapInArrow(run, "doc_id long, source string, n_tokens long, ids binary")


def fill_windows(lengths: list[int], queues: list[list[int]], shares: list[float], deficits: list[float], window: int) -> list[tuple[int, int, int, int, int]]:
    """Deficit round robin: pieces (document, start, length, sequence, offset).

    ``queues`` lists the documents of each source. A source in turn sends from
    its next document while its deficit is above zero, as much as the deficit
    but at least ``LEAST_PIECE``; a document is also cut at the window's end. What is left after
    the last full window is cut into sequences of descending powers of two,
    which need no padding.
    """
    left = sum(lengths)
    sizes = [window] * (left // window)
    rest = left % window
    while rest:
        sizes.append(1 << (rest.bit_length() - 1))
        rest -= sizes[-1]
    pieces = []
    heads, sent = [0] * len(queues), [0] * len(lengths)
    turn = 0
    for sequence, size in enumerate(sizes):
        deficits = [d + s * size for d, s in zip(deficits, shares)]
        offset = 0
        while offset < size:
            ready = [q for q in range(len(queues)) if heads[q] < len(queues[q])]
            while deficits[turn] <= 0 or heads[turn] == len(queues[turn]):
                turn = (turn + 1) % len(queues)
                if all(deficits[q] <= 0 for q in ready):  # only sources ahead of their share are left: raise them together
                    lift = 1 - max(deficits[q] for q in ready)
                    deficits = [d + lift for d in deficits]
            doc = queues[turn][heads[turn]]
            length = min(size - offset, lengths[doc] - sent[doc], max(LEAST_PIECE, int(deficits[turn]) + 1))
            pieces.append((doc, sent[doc], length, sequence, offset))
            sent[doc] += length
            offset += length
            deficits[turn] -= length
            heads[turn] += sent[doc] == lengths[doc]
    return pieces


def packed(spark: SparkSession, docs: DataFrame, model: str, *, window: int = 4096, end_id: int = 2) -> DataFrame:
    """Return one row per piece: doc_id, source, start, length, doc_tokens, sequence_id, offset, ids.

    ``model`` is the text of a tokenizer's JSON file. Every token of every
    document lies in exactly one piece; a document's tokens end with
    ``end_id``, so a null or empty text is that one token. Sequences hold
    ``window`` tokens, or a smaller power of two at the end of a shard.
    ``ids`` are little-endian 32-bit integers. A null source is a source of its
    own; rows that share a doc_id are packed one by one; no rows give no pieces.
    """
    tokens = stored(spark, tokenised(docs, model, end_id), "tokens")
    total = tokens.agg(F.sum("n_tokens")).first()[0] or 0
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(total // SHARD_TOKENS + 1))
    sums = stored(spark, tokens.groupBy(shard.alias("shard"), "source").agg(F.sum("n_tokens").alias("n")), "shard-sums")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = sums.groupBy("shard").agg(F.sum("n").alias("shard_n")).withColumn("all_before", F.coalesce(F.sum("shard_n").over(before), F.lit(0)))
    sources = sums.groupBy("source").agg((F.sum("n") / F.lit(max(total, 1))).alias("share"))
    grid = shards.crossJoin(sources).join(sums.withColumnsRenamed({"shard": "_shard", "source": "_source"}), F.col("shard").eqNullSafe(F.col("_shard")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    own = F.coalesce(F.sum(F.coalesce("n", F.lit(0))).over(Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    carried = stored(spark, grid.select("shard", "source", "share", (F.col("share") * F.col("all_before") - own).alias("deficit")), "deficits")

    def pack(rows: pd.DataFrame, plan: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id", kind="stable", ignore_index=True)
        of = {None if pd.isna(s) else s: k for k, s in enumerate(plan["source"])}
        queues: list[list[int]] = [[] for _ in of]
        for doc, source in enumerate(rows["source"]):
            queues[of[None if pd.isna(source) else source]].append(doc)
        pieces = fill_windows(rows["n_tokens"].tolist(), queues, plan["share"].tolist(), plan["deficit"].tolist(), window)
        doc, start, length, sequence, offset = (np.array(x, np.int64) for x in zip(*pieces))
        ids = rows["ids"].tolist()
        return pd.DataFrame({
            "doc_id": rows["doc_id"].array[doc], "source": rows["source"].array[doc], "start": start, "length": length,
            "doc_tokens": rows["n_tokens"].array[doc], "sequence_id": int(rows["shard"].iloc[0]) * (1 << 32) + sequence, "offset": offset,
            "ids": [ids[d][4 * a : 4 * (a + n)] for d, a, n in zip(doc.tolist(), start.tolist(), length.tolist())],
        })

    schema = "doc_id long, source string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return tokens.withColumn("shard", shard).groupBy("shard").cogroup(carried.groupBy("shard")).applyInPandas(pack, schema)
