"""Conversation tries, token alignment and vector near duplicates against plain versions, on made-up rows."""

import hashlib
import itertools
import os
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwright.llm import conversation_trie, token_alignment, vector_dedup


def plain_trie(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children, leaves, saved = defaultdict(list), {}, {}
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    return {
        (min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(node)).encode()).hexdigest())
        for node, m in members.items()
    }


@pytest.mark.parametrize("container_turns", [4, 40, 100_000])
def test_trie_against_a_plain_one(spark, container_turns):
    random = np.random.default_rng(3)
    made_up = [("user", "one  word"), ("user", "two\nmore words"), ("assistant", ""), ("", "same"), ("user", "one  word again")]
    conversations = {k: [made_up[x] for x in random.integers(0, 2 + k % 4, random.integers(0, 9))] for k in range(300)}
    conversations |= {1000 + k: [made_up[0]] * 30 for k in range(20)}  # copies of a long one
    conversations |= {70_000 * k: [made_up[0]] * (3 + k) for k in range(1, 9)}  # each continues the one before
    rows = [(c, k, role or None, text or None, 1) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", 1)], "conv_id long, turn long, role string, text string, path long")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = conversation_trie.conversation_trie(spark, turns, ids, container_turns=container_turns).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_trie(conversations)


def test_trie_orders_turns_and_takes_empty_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    turns = spark.createDataFrame([(1, 5, "b", "2"), (1, None, "a", "1"), (2, 1, "a", "1"), (2, 2, "b", "2"), (2, 2, "b", "2")], schema)
    found = {(r.depth, r.conv_id, r.n_convs) for r in conversation_trie.conversation_trie(spark, turns).collect()}
    assert found == {(0, 1, 2), (1, 1, 2), (2, 1, 2), (3, 2, 1)}
    assert conversation_trie.conversation_trie(spark, turns.limit(0)).count() == 0


@pytest.fixture(scope="module")
def models():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return (folder / "byte_bpe_50k.json").read_text(), (folder / "piece_bpe_32k.model").read_bytes()


TEXTS = [None, "", " ", "word", "word", "Ünïcode ẞ　text \n\n of   two lines\t", "don't <s> <|endoftext|> </s> 12345 🙂🙃", "x\x00y\r\n", "ab" * 20_000, "the quick brown fox, " * 300, "▁ stands for a space"]


def test_token_alignment_against_a_plain_one(spark, models):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    tokenizer, pieces = Tokenizer.from_str(models[0]), SentencePieceProcessor(model_proto=models[1])
    tokenizer.encode_special_tokens = True
    a_bytes = {k: t for t, k in token_alignment.byte_level_tokens(models[0]).items()}
    b_bytes = lambda k: bytes([int(pieces.id_to_piece(k)[1:-1], 16)]) if pieces.is_byte(k) else pieces.id_to_piece(k).replace("▁", " ").encode()
    groups, pairs = {}, {}
    for doc, text in enumerate(TEXTS):
        a = tokenizer.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        whole = f" {text}".encode()
        if not text or b"".join(map(a_bytes.get, a)) != whole or b"".join(map(b_bytes, b)) != whole:
            groups[doc], pairs[doc] = ([], [], []), []
            continue
        a_ends = dict(zip(itertools.accumulate(len(a_bytes[k]) for k in a), range(len(a))))
        b_ends = dict(zip(itertools.accumulate(len(b_bytes(k)) for k in b), range(len(b))))
        met = [(a_ends[e], b_ends[e]) for e in sorted(a_ends.keys() & b_ends.keys())]
        pairs[doc] = [(a[i], b[j]) for i, j in met]
        cuts = [(-1, -1), *met]
        groups[doc] = (a, b, [(a[i + 1 : k + 1], b[j + 1 : n + 1]) for (i, j), (k, n) in zip(cuts, met)])
    counts = Counter(p for x in pairs.values() for p in x)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(TEXTS)], "doc_id long, text string, links long")
    found = {r.doc_id: r for r in token_alignment.alignment_report(spark, docs, *models).collect()}
    for doc, (a, b, parts) in groups.items():
        text = ";".join("|".join(",".join(map(str, side)) for side in part) for part in parts)
        digest = hashlib.sha256(text.encode()).hexdigest() if parts else ""
        sums = sum(counts[p] == best[p[1]] for p in pairs[doc]), sum(counts[p] for p in pairs[doc])
        assert tuple(found[doc]) == (doc, len(a), len(b), len(parts), len(pairs[doc]), *sums, digest)
    assert sum(bool(x[2]) for x in groups.values()) >= 6
    lists = {r.doc_id: r for r in token_alignment.aligned(docs, *models).collect()}
    assert all(lists[doc].a_ids == a and len(lists[doc].b_cuts) == len(parts) for doc, (a, _, parts) in groups.items())
    assert token_alignment.alignment_report(spark, docs.limit(0), *models).count() == 0


def test_galloping_finds_every_place():
    random = np.random.default_rng(5)
    for n, m in ((0, 5), (1, 1), (7, 400), (300, 310)):
        keys, values = (np.unique(random.integers(0, 900, size)) for size in (n, m))
        assert token_alignment.gallop(keys, values).tolist() == np.searchsorted(values, keys).tolist()
    skewed = np.concatenate((np.arange(500), [10_000]))
    assert token_alignment.gallop(np.array([0, 1, 499, 9_000, 20_000]), skewed).tolist() == [0, 1, 499, 500, 501]


@pytest.mark.parametrize("sizes", [{}, {"cell": 20}, {"cell": 40, "block": 16}])
def test_vector_dedup_against_all_pairs(spark, sizes):
    random = np.random.default_rng(0)
    spread = random.normal(size=(200, 8))
    near = spread[random.integers(0, 30, 300)] + random.normal(size=(300, 8)) * 0.12
    crowd = np.ones(8) + random.normal(size=(100, 8)) * 0.05
    chain = [[float(np.cos(k / 8)), float(np.sin(k / 8)), *[0.0] * 6] for k in range(40)]
    rows = [(k, [float(y) for y in x], k % 2) for k, x in enumerate([*spread, *near, *spread[:40], *spread[:40], *crowd])]
    rows += [(5000 - k, x, 7) for k, x in enumerate(chain)]
    odd = [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [float("inf")] * 8, [1.0] * 4, [1e200] * 8, [1e-200] * 8]
    rows += [(9000 + k, x, 1) for k, x in enumerate(odd)] + [(9100, [1.0] * 8, None)]
    usable = [(k, np.array(x) / np.abs(x).max(), label) for k, x, label in rows if label is not None and x and None not in x and np.isfinite(x).all() and any(x)]
    n_links, group = Counter(), {k: k for k, _, _ in rows}
    for (i, x, label), (j, y, other) in itertools.combinations(usable, 2):
        if label == other and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98:
            n_links.update((i, j))
            low, high = sorted((group[i], group[j]))
            if low != high:
                group = {k: low if g == high else g for k, g in group.items()}
    vectors = spark.createDataFrame([*rows, rows[0], (None, [1.0] * 8, 1)], "vec_id long, embedding array<double>, label int").withColumn("home", F.lit("x"))
    found = vector_dedup.near_duplicate_vectors(spark, vectors, **sizes).collect()
    assert sorted(map(tuple, found)) == sorted((k, n_links[k], group[k], group[k] == k) for k, _, _ in rows)
    assert group[5000] == 4961 and n_links[9007] > 50
    assert vector_dedup.near_duplicate_vectors(spark, vectors.limit(0)).count() == 0
