"""Score texts with a log-bilinear language model learnt from the corpus itself.

The model predicts a token's class from the two tokens before it: each of the
most frequent words is a class of its own, and all others share one, within
which a word has its smoothed frequency. Every partition trains a copy in numpy
by noise-contrastive estimation over all of its training texts, and the copies
are averaged. Because the two context words add up in the exponent, the
normalisers of all contexts are one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm.tables import stored
from barwright.llm.text_arrays import Words, text_slices, words

CLASSES = 1024
_OTHER, _END = 0, 1
_WIDTH = 32
#: Words whose counts travel to every task; the counts of all others are joined.
FREQUENT = 1 << 18
_BATCH, _NOISE = 2048, 64


class Vocabulary(NamedTuple):
    """Frequent words by hash, in ascending order, with their counts and classes."""

    hash: np.ndarray
    count: np.ndarray
    label: np.ndarray
    class_counts: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each hash and whether it is there."""
        if not len(self.hash):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hash, hashes), len(self.hash) - 1)
        return at, self.hash[at] == hashes

    def classes(self, found: Words) -> tuple[np.ndarray, np.ndarray]:
        """The classes of all tokens, an end token after each text, and the text of each token."""
        at, known = self.find(found.hash)
        label = np.where(known, self.label[at] if len(self.label) else 0, _OTHER)
        ends = np.searchsorted(found.doc, np.arange(found.n_docs), side="right")
        return np.insert(label, ends, _END), np.insert(found.doc, ends, np.arange(found.n_docs))


def _contexts(label: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes of the token before each token and of the one before that; a text starts after two ends."""
    one, two = (np.concatenate((np.full(k, _END), label[:-k]))[: len(label)] for k in (1, 2))
    before = np.concatenate(([-1], doc[:-1]))[: len(doc)]
    start = before != doc
    second = np.concatenate(([True], start[:-1]))[: len(doc)]
    return np.where(start, _END, one), np.where(start | second, _END, two)


class Model:
    """Vectors of context and target classes, one matrix for each context place, and biases."""

    shapes = ((CLASSES, _WIDTH), (CLASSES, _WIDTH), (2, _WIDTH, _WIDTH), (CLASSES,))

    def __init__(self, values: np.ndarray):
        cuts = np.cumsum([int(np.prod(s)) for s in self.shapes])[:-1]
        self.values = values
        self.context, self.target, self.places, self.bias = (x.reshape(s) for x, s in zip(np.split(values, cuts), self.shapes))

    @classmethod
    def start(cls, noise: np.ndarray) -> Model:
        random = np.random.default_rng(5)
        parts = [random.normal(0, 0.1, s) for s in cls.shapes[:2]] + [np.stack([np.eye(_WIDTH)] * 2), np.log(noise)]
        return cls(np.concatenate([p.ravel() for p in parts]).astype(np.float32))

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores of every target after every class in either place, and the logarithm of every context's normaliser."""
        near, far = (self.context @ self.places[k] @ self.target.T for k in (0, 1))
        far = far + self.bias
        top, other = near.max(axis=1, keepdims=True), far.max(axis=1, keepdims=True)
        total = np.exp(near - top, dtype=np.float64) @ np.exp(far - other, dtype=np.float64).T
        return near, far, np.log(total) + top + other.T


class Trainer:
    """Noise-contrastive estimation with per-parameter step sizes; a batch shares its noise words."""

    def __init__(self, model: Model, noise: np.ndarray, rate: float = 0.1):
        self.model, self.noise, self.rate = model, noise, rate
        self.squares = np.full(len(model.values), 1e-6, np.float32)
        self.random = np.random.default_rng(7)
        self.offset = np.log(_NOISE * noise).astype(np.float32)

    def learn(self, label: np.ndarray, near: np.ndarray, far: np.ndarray) -> None:
        order = self.random.permutation(len(label))
        for at in range(0, len(order), _BATCH):
            self._step(*(x[order[at : at + _BATCH]] for x in (label, near, far)))

    def _step(self, label: np.ndarray, near: np.ndarray, far: np.ndarray) -> None:
        m = self.model
        slope = Model(np.zeros_like(m.values))
        seen = [m.context[near], m.context[far]]
        guess = seen[0] @ m.places[0] + seen[1] @ m.places[1]
        own = m.target[label]
        drawn = self.random.choice(CLASSES, _NOISE, p=self.noise)
        true = 1 / (1 + np.exp(-((guess * own).sum(axis=1) + m.bias[label] - self.offset[label]))) - 1
        false = 1 / (1 + np.exp(-(guess @ m.target[drawn].T + m.bias[drawn] - self.offset[drawn])))
        back = true[:, None] * own + false @ m.target[drawn]
        columns = np.arange(_WIDTH)
        add = lambda table, rows, values: np.add.at(table.reshape(-1), (rows[:, None] * _WIDTH + columns).ravel(), values.ravel())
        add(slope.target, label, true[:, None] * guess)
        add(slope.target, drawn, false.T @ guess)
        np.add.at(slope.bias, label, true)
        np.add.at(slope.bias, drawn, false.sum(axis=0))
        for k, rows in enumerate((near, far)):
            slope.places[k] = seen[k].T @ back
            add(slope.context, rows, back @ m.places[k].T)
        step = slope.values / len(label)
        self.squares += step * step
        m.values -= self.rate * step / np.sqrt(self.squares)


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word, by its hash, occurs in the texts: word, n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.unique(words(p.column("text"), fold_case=True).hash, return_counts=True) for p in text_slices(batch, "text")]
            if parts:
                word, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
                total = np.bincount(at, np.concatenate([p[1] for p in parts]), len(word)).astype(np.int64)
                yield pa.record_batch([pa.array(word.view(np.int64)), pa.array(total)], names=["word", "n"])

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def vocabulary(counts: DataFrame, n_texts: int) -> Vocabulary:
    """The ``FREQUENT`` most frequent words, ties settled by their hashes."""
    rows = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    word, count = rows["word"].to_numpy().view(np.uint64), rows["n"].to_numpy()
    order = np.argsort(word)
    word, count = word[order], count[order]
    label = np.zeros(len(word), np.int64)
    top = np.lexsort((word, -count))[: CLASSES - 2]
    label[top] = np.arange(2, 2 + len(top))
    own = np.zeros(CLASSES)
    own[2 : 2 + len(top)] = count[top]
    own[_END] = n_texts
    return Vocabulary(word, count, label, own)


def train(spark: SparkSession, docs: DataFrame, known: Vocabulary, all_tokens: int) -> np.ndarray:
    """The averaged parameters of the models that all partitions learn from their texts."""
    noise = known.class_counts.copy()
    noise[_OTHER] = all_tokens - noise.sum()
    noise = (noise + 0.5) / (noise + 0.5).sum()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, seen = Trainer(Model.start(noise), noise), 0
        for batch in batches:
            for part in text_slices(batch, "text"):
                label, doc = known.classes(words(part.column("text"), fold_case=True))
                trainer.learn(label, *_contexts(label, doc))
                seen += len(label)
        if seen:
            yield pa.record_batch([pa.array([seen]), pa.array([trainer.model.values.tobytes()])], names=["seen", "model"])

    def average(rows: pd.DataFrame) -> pd.DataFrame:
        share = rows["seen"] / rows["seen"].sum()
        mean = sum(s * np.frombuffer(m, np.float32).astype(np.float64) for s, m in zip(share, rows["model"]))
        return pd.DataFrame({"seen": [rows["seen"].sum()], "model": [mean.astype(np.float32).tobytes()]})

    schema = "seen long, model binary"
    models = stored(spark, docs.select("text").mapInArrow(run, schema), "models")
    while (n := models.count()) > 1:  # at most 64 models meet in a task
        group = F.pmod(F.xxhash64("model"), F.lit(n // 32)) if n > 64 else F.lit("all")
        models = stored(spark, models.groupBy(group.alias("part")).applyInPandas(average, schema), "models")
    learnt = models.first()
    return np.frombuffer(learnt.model, np.float32) if learnt else Model.start(noise).values


def scores(spark: SparkSession, docs: DataFrame, held_out: Column) -> DataFrame:
    """Return doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score for every document.

    The model learns from the rows where ``held_out`` is false. Tokens are the
    text's words, A-Z read as a-z, and one end. ``base_score`` is the sum of
    log10((c + 0.5) / (N + 0.5 (V + 1))) over a text's tokens, from a token's
    count c, the number N and the variety V of training tokens; ``score`` is
    the model's log10 probability of the text. A null text is an empty one,
    rows that share a doc_id are scored one by one, and with no training text
    every count is zero.
    """
    docs = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    training = docs.where(~F.col("held_out"))
    counts = stored(spark, word_counts(training), "word-counts")
    n_texts = training.count()
    variety, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    variety, total = variety + (n_texts > 0), total + n_texts
    known = vocabulary(counts, n_texts)
    values = train(spark, training, known, total)
    all_base = np.log10(total + 0.5 * (variety + 1))
    named = known.class_counts > 0
    other = np.log10(total - known.class_counts.sum() + 0.5 * (variety - named.sum() + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near_scores, far_scores, normaliser = Model(values).tables()
        weight = np.log10(known.count + 0.5)
        for batch in batches:
            for part in text_slices(batch, "text"):
                found, n = words(part.column("text"), fold_case=True), part.num_rows
                label, doc = known.classes(found)
                near, far = _contexts(label, doc)
                logs = near_scores[near, label] + far_scores[far, label] - normaliser[near, far]
                tokens = np.bincount(doc, minlength=n)
                at, there = known.find(found.hash)
                common = np.bincount(found.doc[there], weight[at[there]], n)
                shared = there & (known.label[at] == _OTHER) if len(known.hash) else there
                in_other = np.bincount(found.doc[shared], weight[at[shared]], n)
                rare = np.flatnonzero(~there)
                columns = {
                    "doc_id": part.column("doc_id"),
                    "held_out": part.column("held_out"),
                    "n_tokens": pa.array(tokens),
                    "n_known": pa.array(np.bincount(found.doc[there], minlength=n) + int(n_texts > 0)),
                    "base": pa.array(common + np.log10(n_texts + 0.5) - tokens * all_base),
                    "model": pa.array(np.bincount(doc, logs, n) / np.log(10) + in_other - np.bincount(doc[label == _OTHER], minlength=n) * other),
                    "rare": pa.ListArray.from_arrays(pa.array(np.searchsorted(found.doc[rare], np.arange(n + 1)).astype(np.int32)), pa.array(found.hash[rare].view(np.int64))),
                }
                yield pa.record_batch(list(columns.values()), names=list(columns))

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, base double, model double, rare array<long>"
    parts = stored(spark, docs.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()), "scored")
    missing = parts.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
    missing = missing.groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rest"), F.count("n").alias("more"))
    rest = F.coalesce("rest", F.lit(0.0))
    return parts.join(missing, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + rest).alias("base_score"),
        (F.col("model") + rest).alias("score"),
    )
