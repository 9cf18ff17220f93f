"""A text quality classifier: logistic regression over hashed word n-grams.

The features are single words, word pairs, and runs of up to three word forms
(upper case, digits, symbols, length, repetition of the word before), hashed
into one weight table. The model is trained by follow-the-regularised-leader
updates on a bounded sample of labelled documents, in one task; scoring looks up
one weight per n-gram and runs wherever the documents are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm.text_arrays import Words, mix, text_slices, words

_FEATURE_BITS = 18
_STEP = np.uint64(0x9E3779B97F4A7C15)
_KINDS = np.zeros((3, 256), np.int64)  # capital letters, digits, other ASCII signs
_KINDS[0, 65:91] = 1
_KINDS[1, 48:58] = 1
_KINDS[2, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 1


def word_forms(found: Words) -> np.ndarray:
    """A small code for how each word is written."""
    length = found.end - found.start
    code = np.minimum(length, 12) // 4
    for table in _KINDS:
        total = np.concatenate(([0], np.cumsum(table[found.data])))
        count = total[found.end] - total[found.start]
        code = code * 4 + np.where(count == 0, 0, np.where(count == 1, 1, np.where(2 * count < length, 2, 3)))
    again = np.zeros(len(length), bool)
    again[1:] = (found.hash[1:] == found.hash[:-1]) & (found.doc[1:] == found.doc[:-1])
    return code * 2 + again


def ngram_features(found: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """(feature index, text index) of all n-grams, one pair of arrays for each kind."""
    forms = mix(word_forms(found).astype(np.uint64) + np.uint64(1 << 32))
    out = []
    for salt, (tokens, longest) in enumerate(((found.hash, 2), (forms, 3))):
        rolled, doc = tokens, found.doc
        for n in range(1, longest + 1):
            if n > 1:
                rolled = mix(rolled[:-1] * _STEP + tokens[n - 1 :])
                same = found.doc[: len(found.doc) - n + 1] == found.doc[n - 1 :]
            else:
                same = slice(None)
            index = mix(rolled + np.uint64(10 * salt + n)) >> np.uint64(64 - _FEATURE_BITS)
            out.append((index[same].astype(np.int64), doc[: len(index)][same]))
    return out


def ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 4, alpha: float = 0.5, beta: float = 1.0, l1: float = 1e-4, l2: float = 1e-4) -> np.ndarray:
    """Weights of a logistic regression after passes of FTRL-proximal updates; rows: feature indexes, values, label."""
    z, n = np.zeros(1 << _FEATURE_BITS), np.zeros(1 << _FEATURE_BITS)

    def weight(zi: np.ndarray, ni: np.ndarray) -> np.ndarray:
        return np.where(np.abs(zi) <= l1, 0.0, -(zi - np.sign(zi) * l1) / ((beta + np.sqrt(ni)) / alpha + l2))

    order = np.random.default_rng(1)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            at, value, label = rows[k]
            zi, ni = z[at], n[at]
            w = weight(zi, ni)
            slope = (1 / (1 + np.exp(-np.clip(w @ value, -30, 30))) - label) * value
            more = ni + slope * slope
            z[at] = zi + slope - (np.sqrt(more) - np.sqrt(ni)) / alpha * w
            n[at] = more
    return weight(z, n)


_BIAS = 0  # this index also serves as the constant feature


def _examples(frame: pd.DataFrame) -> list[tuple[np.ndarray, np.ndarray, int]]:
    rows = []
    frame = frame.sort_values(["doc_id", "quality"])
    batch = pa.record_batch([pa.array(frame["text"], pa.large_string()), pa.array(frame["quality"], pa.int64())], names=["text", "quality"])
    for part in text_slices(batch, "text"):
        found = words(part.column("text"), fold_case=True)
        index, doc = (np.concatenate(x) for x in zip(*ngram_features(found)))
        order = np.argsort(doc, kind="stable")
        ends = np.searchsorted(doc[order], np.arange(part.num_rows + 1))
        sizes = np.maximum(np.bincount(found.doc, minlength=part.num_rows), 1)
        for k, label in enumerate(part.column("quality").to_pylist()):
            at, count = np.unique(index[order[ends[k] : ends[k + 1]]], return_counts=True)
            rows.append((np.append(at, _BIAS).astype(np.int32), np.append(count / sizes[k], 1.0).astype(np.float32), label))
    return rows


def train(docs: DataFrame, labels: DataFrame, *, max_rows: int = 4096) -> np.ndarray:
    """Learn weights from labelled documents (labels: doc_id, quality 0 or 1).

    At most ``max_rows`` labels are used, chosen by a hash of their doc_id;
    labels that are null or of another value don't count. With no labelled
    document all weights are zero, and every score is one half.
    """
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").cast("long").alias("quality"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id")

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"weights": [ftrl(_examples(frame)).astype(np.float32).tobytes()]})

    learnt = texts.groupBy().applyInPandas(fit, "weights binary").first()
    return np.frombuffer(learnt.weights, np.float32) if learnt else np.zeros(1 << _FEATURE_BITS, np.float32)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return doc_id and ``score``, the probability that a document is of good quality.

    A null text counts as empty, and an empty text gets the score that the
    constant feature alone gives.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = words(part.column("text"), fold_case=True)
                total = np.zeros(part.num_rows)
                if len(found.hash):
                    for index, doc in ngram_features(found):
                        total += np.bincount(doc, weights[index], part.num_rows)
                total = total / np.maximum(np.bincount(found.doc, minlength=part.num_rows), 1) + weights[_BIAS]
                yield pa.record_batch([part.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
