"""Align the tokens that two tokenizers make of the same text.

Both tokenizers cut the same bytes, so their tokens meet wherever a token of
each ends at the same byte. These places are found by a galloping intersection
of the two sorted lists of ends, and they slice a text into groups: the fewest
neighbouring tokens of one side that cover the same bytes as those of the other.
A corpus-wide count of the pairs that end together tells which token of the one
tokenizer usually stands for a token of the other.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm.tables import stored
from barwright.llm.text_arrays import text_slices

#: How byte-level tokenizers part a text before they merge bytes: contractions, words, numbers, signs, white space.
_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Aligned(NamedTuple):
    """One text's token ids on both sides, and how many tokens of each precede every common end."""

    a: np.ndarray
    b: np.ndarray
    a_cuts: np.ndarray
    b_cuts: np.ndarray


def byte_level_tokens(model: str) -> dict[bytes, int]:
    """The bytes of every ordinary token of a byte-level tokenizer's JSON file.

    Its vocabulary writes printable bytes as the letters they are in Latin-1 and
    the others, in order, as the letters from U+0100 on. Raises ValueError if the
    ids don't follow the order of the merges, which this module relies on.
    """
    content = json.loads(model)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)) - set(plain))
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    special = {t["content"] for t in content["added_tokens"]}
    vocabulary = content["model"]["vocab"]
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in content["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the tokenizer's ids do not follow the order of its merges")
    return {bytes(byte_of[c] for c in token): k for token, k in vocabulary.items() if token not in special}


class TokenPair:
    """Two loaded tokenizers with the bytes of all their tokens."""

    def __init__(self, byte_model: str, piece_model: bytes):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        ranks = byte_level_tokens(byte_model)
        self.bytes_encoder = tiktoken.Encoding("byte-level", pat_str=_PARTS, mergeable_ranks=ranks, special_tokens={})
        self.pieces = SentencePieceProcessor(model_proto=piece_model)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, k in ranks.items():
            self.a_bytes[k] = token
        names = [self.pieces.id_to_piece(k) for k in range(self.pieces.get_piece_size())]
        self.b_bytes = [bytes([int(n[3:5], 16)]) if self.pieces.is_byte(k) else n.replace("▁", " ").encode() for k, n in enumerate(names)]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in t]) for t in (self.a_bytes, self.b_bytes))
        self.pair_type = np.min_scalar_type(len(self.a_bytes) * len(self.b_bytes))
        n = max(len(self.a_bytes), len(self.b_bytes))
        self.written = [f"{k}{mark}" for mark in ",|;" for k in range(n)]

    def align(self, texts: list[str | None]) -> Iterator[Aligned | None]:
        """The aligned tokens of every text; None for an empty one and for one that a tokenizer changes."""
        for text, pieces in zip(texts, self.pieces.encode([t or "" for t in texts], num_threads=1)):
            whole = f" {text}"
            tokens = self.bytes_encoder.encode_ordinary(whole) if text else []
            data = whole.encode()
            if not text or b"".join(map(self.a_bytes.__getitem__, tokens)) != data or b"".join(map(self.b_bytes.__getitem__, pieces)) != data:
                yield None
                continue
            a, b = np.array(tokens, np.int64), np.array(pieces, np.int64)
            yield Aligned(a, b, *common_places(np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])))

    def written_groups(self, found: Aligned) -> str:
        """The groups as text: ids of one side, ``|``, ids of the other, groups parted by ``;``."""
        codes = np.zeros(len(found.a) + len(found.b), np.int64)
        size = len(self.written) // 3
        a, b = found.a.copy(), found.b.copy()
        a[found.a_cuts - 1] += size
        b[found.b_cuts - 1] += 2 * size
        a_before, b_before = np.concatenate(([0], found.a_cuts)), np.concatenate(([0], found.b_cuts))
        codes[np.arange(len(a)) + np.repeat(b_before[:-1], np.diff(a_before))] = a
        codes[np.arange(len(b)) + np.repeat(a_before[1:], np.diff(b_before))] = b
        return "".join(map(self.written.__getitem__, codes.tolist()))[:-1]


def gallop(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Where in ``values`` the first one not below each key stands; both are sorted.

    Every key starts at its share of the way, doubles its steps until it is
    between two values seen, and halves the gap from there. All keys move at once.
    """
    n = len(values)
    low = np.arange(len(keys)) * n // max(len(keys), 1)
    high, step = low.copy(), 1
    while True:
        back = (low > 0) & (values[low] >= keys)
        ahead = (high < n) & (values[np.minimum(high, n - 1)] < keys)
        if not (back.any() or ahead.any()):
            break
        low = np.where(back, np.maximum(low - step, 0), low)
        high = np.where(ahead, np.minimum(high + step, n), high)
        step *= 2
    while (low < high).any():
        middle = (low + high) // 2
        below = (low < high) & (values[np.minimum(middle, n - 1)] < keys)
        low, high = np.where(below, middle + 1, low), np.where(below, high, middle)
    return low


def common_places(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many of each list's ends are not above each end they share; the shorter list is looked up in the longer."""
    if len(a_ends) > len(b_ends):
        return common_places(b_ends, a_ends)[::-1]
    place = gallop(a_ends, b_ends)
    met = np.flatnonzero(b_ends[np.minimum(place, len(b_ends) - 1)] == a_ends) if len(a_ends) else place
    return met + 1, place[met] + 1


_loaded: dict[int, TokenPair] = {}


def _tokenizers(byte_model: str, piece_model: bytes) -> TokenPair:
    key = hash((byte_model, piece_model))
    if key not in _loaded:
        _loaded[key] = TokenPair(byte_model, piece_model)
    return _loaded[key]


def aligned(docs: DataFrame, byte_model: str, piece_model: bytes) -> DataFrame:
    """Return doc_id, a_ids, b_ids, a_cuts, b_cuts: both token lists of every document and where they meet.

    Group k holds the tokens ``a_ids[a_cuts[k-1]:a_cuts[k]]`` on one side and
    ``b_ids[b_cuts[k-1]:b_cuts[k]]`` on the other. Texts that are null, empty, or
    changed by a tokenizer have four empty lists.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _tokenizers(byte_model, piece_model)
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = [x or ([], [], [], []) for x in pair.align(part.column("text").to_pylist())]
                lists = [pa.array(column, pa.list_(pa.int32())) for column in zip(*found)]
                yield pa.record_batch([part.column("doc_id"), *lists], names=["doc_id", "a_ids", "b_ids", "a_cuts", "b_cuts"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, a_ids array<int>, b_ids array<int>, a_cuts array<int>, b_cuts array<int>")


def _grouped(docs: DataFrame, byte_model: str, piece_model: bytes) -> DataFrame:
    """Per document: token counts, a checksum of its groups, and ``links``, a number for each pair that ends together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _tokenizers(byte_model, piece_model)
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows = []
                for found in pair.align(part.column("text").to_pylist()):
                    if found is None:
                        rows.append((0, 0, 0, "", b""))
                        continue
                    links = found.a[found.a_cuts - 1] * len(pair.b_bytes) + found.b[found.b_cuts - 1]
                    digest = hashlib.sha256(pair.written_groups(found).encode()).hexdigest()
                    rows.append((len(found.a), len(found.b), len(links), digest, links.astype(pair.pair_type).tobytes()))
                yield pa.record_batch([part.column("doc_id"), *map(pa.array, zip(*rows))], names=["doc_id", "n_a", "n_b", "n_links", "groups_sha256", "links"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_a long, n_b long, n_links long, groups_sha256 string, links binary")


def _merged(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs, place = np.unique(pairs, return_inverse=True)
    return pairs, np.bincount(place, counts, len(pairs)).astype(np.int64)


def pair_counts(grouped: DataFrame, pair_type: np.dtype) -> DataFrame:
    """Return (pair, n): how many links hold each pair. Tasks count before anything is shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            links = np.frombuffer(b"".join(batch.column("links").to_pylist()), pair_type)
            new, times = np.unique(links, return_counts=True)
            pairs, counts = _merged(np.concatenate((pairs, new.astype(np.int64))), np.concatenate((counts, times)))
        yield pa.record_batch([pa.array(pairs), pa.array(counts)], names=["pair", "n"])

    return grouped.select("links").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def alignment_report(spark: SparkSession, docs: DataFrame, byte_model: str, piece_model: bytes) -> DataFrame:
    """Return one row per document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    ``byte_model`` is the JSON text of a byte-level tokenizer (side a), which
    encodes a space and the text; ``piece_model`` holds a piece tokenizer's model
    (side b), which adds that space itself. A link is a pair of tokens, one of each side,
    that end at the same byte. ``count_sum`` adds up how often each link's pair
    is linked in all documents; ``n_best`` counts the links whose pair is the most
    frequent one of its b token, ties included.

    Texts that are null, empty, or changed by a tokenizer have no tokens: zeros
    and an empty ``groups_sha256``. Repeated rows count each time, also in the
    corpus-wide counts; an empty table gives no rows.

    The counts of all pairs pass through the driver. Of two tokens that end
    together, one's bytes end with the other's, so there are at most as many pairs
    as both vocabularies have bytes, however large the corpus is.
    """
    pair = _tokenizers(byte_model, piece_model)
    pair_type, n_b = pair.pair_type, len(pair.b_bytes)
    grouped = stored(spark, _grouped(docs, byte_model, piece_model), "token-groups")
    table = pair_counts(grouped, pair_type).toPandas().sort_values("pair")
    pairs, counts = table["pair"].to_numpy(np.int64), table["n"].to_numpy(np.int64)
    most = np.zeros(n_b, np.int64)
    np.maximum.at(most, pairs % n_b, counts)
    best = counts == most[pairs % n_b]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = np.frombuffer(b"".join(batch.column("links").to_pylist()), pair_type)
            place = np.searchsorted(pairs, links)
            doc = np.repeat(np.arange(batch.num_rows), batch.column("n_links").to_numpy())
            sums = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(sums[0], doc, best[place])
            np.add.at(sums[1], doc, counts[place])
            kept = [batch.column(c) for c in ("doc_id", "n_a", "n_b", "n_links", "n_links")]
            yield pa.record_batch([*kept, pa.array(sums[0]), pa.array(sums[1]), batch.column("groups_sha256")], names=_REPORT)

    return grouped.mapInArrow(run, ", ".join(f"{c} {'string' if c == 'groups_sha256' else 'long'}" for c in _REPORT))


_REPORT = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
