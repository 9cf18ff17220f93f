"""The corpus operators on small made-up rows, against plain versions of the same question."""

import itertools
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwright.llm import chat, fingerprints, language_model, licenses, line_dedup, mixing, near_dedup, neighbours, packing, quality, queries
from barwright.llm.graph import components
from barwright.llm.tables import marked

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
#: Null, empty, blank, one-word, repeated and very long texts; the longest is made up of one word.
ODD = [None, "", " \n ", "one", "one", "Ünïcode ẞ text\nof two lines", "word " * 30_000]


def documents(spark, texts, sources=("a", None, "b")):
    return spark.createDataFrame([(k, t, "en", sources[k % len(sources)], None) for k, t in enumerate(texts)], COLUMNS)


def made_up_text(random, n, vocabulary=400):
    return " ".join(f"w{k}" for k in random.integers(0, vocabulary, n))


def bag(text, width=5):
    w = text.lower().split()
    return Counter(tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))) if w else Counter()


def test_near_duplicates_against_all_pairs(spark):
    random = np.random.default_rng(1)
    texts = list(ODD)
    for _ in range(12):
        base = made_up_text(random, 120).split()
        texts.append(" ".join(base))
        for _ in range(4):
            changed = list(base)
            for place in random.integers(0, len(base), random.integers(0, 4)):
                changed[place] = "changed"
            texts.append("  ".join(changed).upper())
    bags = [bag(t or "") for t in texts]
    label = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        union = sum((bags[a] | bags[b]).values())
        if not union or sum((bags[a] & bags[b]).values()) / union >= 0.8:
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    docs = documents(spark, texts).withColumn("item", F.lit(1))
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(spark, docs).collect()}
    assert [found[k] for k in range(len(texts))] == label
    kept = near_dedup.keep_one(spark, docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(label)) and kept.columns == docs.columns
    assert near_dedup.near_duplicates(spark, docs.limit(0)).count() == 0


def test_copies_alike_only_through_their_original(spark):
    random = np.random.default_rng(8)
    original = made_up_text(random, 200).split()
    line = "".join(random.choice(list("abcdefghij"), 150))
    texts, lines = [], []
    for k in range(60):
        words, letters = list(original), list(line)
        for part in range(4 if k != 30 else 0):  # the original is neither first nor last
            words[5 + 50 * part + random.integers(0, 40)] = f"new{k}-{part}"
        for part in range(2 if k != 30 else 0):
            letters[75 * part + random.integers(0, 75)] = "XYZ"[k % 3]
        texts.append(" ".join(words))
        lines.append("".join(letters))
    classes = near_dedup.near_duplicates(spark, documents(spark, texts)).collect()
    assert {r.class_id for r in classes} == {0}
    repeats = line_dedup.repeated_lines(spark, documents(spark, lines)).collect()
    assert {r.doc_id for r in repeats} == set(range(1, 60)) and {r.first_doc for r in repeats} == {0}


def test_groups_joined_by_a_single_pair(spark):
    original = made_up_text(np.random.default_rng(11), 200, 10_000).split()

    def changed(places):
        return " ".join(f"new{k}" if k in places else word for k, word in enumerate(original))

    one = [changed({10, 20, 50 + 5 * k}) for k in range(25)]
    other = [changed({30, 40, 52 + 5 * k}) for k in range(25)]
    texts = [*one, changed({10, 20}), changed({30, 40}), *other]
    bags = [bag(t) for t in texts]
    assert [(a, b) for a in range(26) for b in range(26, 52) if sum((bags[a] & bags[b]).values()) >= 0.8 * sum((bags[a] | bags[b]).values())] == [(25, 26)]
    assert {r.class_id for r in near_dedup.near_duplicates(spark, documents(spark, texts)).collect()} == {0}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    assert {r.node: r.component for r in components(spark, links).collect()} == {**dict.fromkeys(range(1, 41), 1), 100: 100, 101: 100}


def test_packing_is_an_exact_round_trip(spark):
    from tokenizers import Tokenizer

    model = queries.word_tokenizer()
    texts = [*ODD, *(made_up_text(np.random.default_rng(k), 700) for k in range(20)), "<|endoftext|> don't \x7f ́e"]
    pieces = packing.packed(spark, documents(spark, texts), model).collect()
    encode = Tokenizer.from_str(model).encode
    for k, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == k), key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == [*encode(text or "", add_special_tokens=False).ids, 2]
        assert [p.start for p in own] == list(np.cumsum([0, *(p.length for p in own)])[:-1])
    for _, own in itertools.groupby(sorted(pieces, key=lambda p: (p.sequence_id, p.offset)), key=lambda p: p.sequence_id):
        own = list(own)
        total = sum(p.length for p in own)
        assert [p.offset for p in own] == list(np.cumsum([0, *(p.length for p in own)])[:-1]) and total <= 4096 and total & (total - 1) == 0
    assert packing.packed(spark, documents(spark, texts).limit(0), model).count() == 0


def test_windows_hold_the_sources_in_proportion():
    lengths = [300] * 400
    queues = [[k for k in range(400) if k % 4], [k for k in range(400) if k % 4 == 0]]
    pieces = packing.fill_windows(lengths, queues, [0.75, 0.25], [0.0, 0.0], 4096)
    for window in range(20):
        minor = sum(n for doc, _, n, sequence, _ in pieces if sequence == window and doc % 4 == 0)
        assert 0.1 < minor / 4096 < 0.4


def test_mixture_meets_its_targets(spark):
    random = np.random.default_rng(2)
    texts = [*ODD[:6], *(made_up_text(random, int(n)) for n in random.integers(1, 60, 900))]
    docs = documents(spark, texts, sources=("a", "b", "b", None, "c", "c", "c"))
    rows = mixing.mixture(spark, docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    sizes = Counter()
    for r in rows:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")) and r.taken <= 3 * r.size
        sizes[r.source] += r.size
    weights, target, free = {"a": 1, "b": 2, "c": 3, None: 1}, {}, sum(sizes.values())
    while True:
        share = {s: free * w / sum(weights.values()) for s, w in weights.items()}
        full = [s for s in weights if share[s] > 3 * sizes[s]]
        if not full:
            break
        for s in full:
            target[s] = 3 * sizes[s]
            free -= target[s]
            del weights[s]
    target |= share
    for s, size in sizes.items():
        own = [r for r in rows if r.source == s]
        assert {round(r.target, 6) for r in own} == {round(target[s], 6)} and own[0].source_size == size
        assert abs(sum(r.taken for r in own) - target[s]) <= 60
    assert mixing.mixed(spark, docs).count() == sum(r.taken // r.size for r in rows if r.size) + sum(1 for r in mixing.mixed(spark, docs).collect() if not (r.text or "").split())
    assert mixing.mixture(spark, docs.limit(0)).count() == 0


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_repeated_lines_against_all_pairs(spark):
    random = np.random.default_rng(3)
    lines = ["".join(random.choice(list("abcd "), 60)).strip() for _ in range(30)]
    lines += [lines[k][:at] + "x" + lines[k][at + skip :] for k, at, skip in ((0, 5, 1), (1, 40, 0), (2, 59, 1), (3, 0, 2), (0, 30, 3))]
    texts = [*ODD[:6], *("\n".join(pair) for pair in zip(lines, lines[7:] + lines[:7]))]
    seen, expected = [], set()
    for doc, text in enumerate(texts):
        for place, line in enumerate((text or "").split("\n") if text is not None else []):
            line = line.strip(" ")
            if len(line) >= 20:
                if any(line == s or min(len(line), len(s)) >= 40 and distance(line, s) <= 2 for s in seen):
                    expected.add((doc, place))
                seen.append(line)
    docs = documents(spark, texts)
    assert {(r.doc_id, r.place) for r in line_dedup.repeated_lines(spark, docs).collect()} == expected
    assert line_dedup.line_report(spark, docs).count() == len(texts)
    assert line_dedup.without_repeats(spark, docs).columns == docs.columns
    assert line_dedup.repeated_lines(spark, docs.limit(0)).count() == 0


def test_lines_that_meet_are_found_in_one_pass(spark):
    keyed = spark.createDataFrame([(1, 7), (1, 7), (2, 7), (1, 8), (1, 8), (3, 9), (4, 9), (4, 9), (5, 9), (6, 10)], "item long, bucket long")
    met = line_dedup._met(keyed)
    assert met._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(tuple(r) for r in met.collect()) == [(1, 7), (2, 7), (3, 9), (4, 9), (5, 9)]


def test_links_count_all_lines_within_the_edits(spark):
    random = np.random.default_rng(10)
    line = "".join(random.choice(list("abcdefghij"), 90))
    lines = [line[:at] + "X" + line[at + 1 :] for at in range(90)]
    found = line_dedup.repeated_lines(spark, documents(spark, lines)).collect()
    assert {r.doc_id: r.n_links for r in found} == dict.fromkeys(range(1, 90), 89)


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_BLOCK", 7)
    monkeypatch.setattr(near_dedup, "_BLOCK", 7)
    random = np.random.default_rng(13)
    line = "".join(random.choice(list("abcdefghij"), 60))
    lines = [line[:at] + "X" + line[at + 1 :] for at in range(40)]
    found = line_dedup.repeated_lines(spark, documents(spark, lines)).collect()
    assert {r.doc_id: r.n_links for r in found} == dict.fromkeys(range(1, 40), 39)
    words = made_up_text(random, 200, 10_000).split()
    texts = [" ".join([*words[: 5 * k], "changed", *words[5 * k + 1 :]]) for k in range(40)]
    classes = near_dedup.near_duplicates(spark, documents(spark, texts)).collect()
    assert {(r.class_id, r.n_links) for r in classes} == {(0, 39)}


def test_repeated_lines_go_from_all_but_near_copies(spark):
    random = np.random.default_rng(9)
    lines = [made_up_text(random, 12) for _ in range(61)]
    first, second, third = lines[:20], lines[20:40], lines[40:60]
    mostly_shared = [*first[:6], *second[:6], *third[:6], lines[60]]
    half = first[:10]
    texts = ["\n".join(t) for t in (first, second, third, mostly_shared, half, [*first[:19], "another end"])]
    found = {r.doc_id: r.text for r in line_dedup.without_repeats(spark, documents(spark, texts)).collect()}
    assert found == {0: texts[0], 1: texts[1], 2: texts[2], 3: lines[60], 4: "", 5: texts[5]}
    kept = near_dedup.keep_one(spark, line_dedup.without_repeats(spark, documents(spark, texts)))
    assert {r.doc_id for r in kept.collect()} == {0, 1, 2, 3, 4}


def test_edit_distances_in_a_band():
    random = np.random.default_rng(4)
    left = ["".join(random.choice(list("ab"), random.integers(0, 12))) for _ in range(1500)]
    right = ["".join(random.choice(list("ab"), random.integers(0, 12))) for _ in left]
    for edits in (1, 2, 3):
        assert line_dedup.within_edits(left, right, edits).tolist() == [min(distance(a, b), edits + 1) for a, b in zip(left, right)]


@pytest.mark.parametrize("complete", [True, False])
def test_neighbours_against_all_vectors(spark, complete):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(400, 16)).astype(np.float32)
    vectors[50:120] = vectors[40]  # many equal vectors tie
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [None] * 16), (1080, [1.0])]
    found = neighbours.nearest(spark, spark.createDataFrame(rows, "vec_id long, embedding array<float>"), complete=complete, window=64)
    result = {(r.query_id, r.rank): (r.vec_id, r.score) for r in found.collect()}
    scores, hits = vectors.astype(np.float64) @ vectors.astype(np.float64).T, 0
    for query in range(0, 400, 20):
        order = sorted((k for k in range(400) if k != query), key=lambda k: (-round(scores[query, k], 9), k))[:20]
        got = [result.get((query, rank + 1), (None,))[0] for rank in range(20)]
        hits += len(set(got) & set(order))
        assert got == order or not complete
    assert hits >= (400 if complete else 200)


def test_fingerprints_and_edited_texts(spark):
    random = np.random.default_rng(6)
    texts = [*ODD[:6], *(". ".join(made_up_text(random, 9) for _ in range(30)) for _ in range(12))]
    texts.append(texts[-1])
    rows = {r.doc_id: r for r in fingerprints.edited_fingerprints(spark, documents(spark, texts)).collect()}
    import hashlib

    for k, text in enumerate(t or "" for t in texts):
        third, following = len(text) // 3, texts[k - 1] or ""
        edited = text[: len(text) - third] + following[:third]
        assert rows[k].n_chars == len(text) and rows[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[k].near_next <= 1 and 0 <= rows[k].near_edited <= 1
    assert rows[18].fingerprint == rows[17].fingerprint != rows[16].fingerprint and rows[18].near_next == 1
    assert all(rows[k].near_edited > rows[k].near_next for k in range(8, 18))


def test_language_model_beats_word_frequencies(spark):
    random = np.random.default_rng(7)
    texts = [" ".join(f"t{(k * 7 + step) % 50}" for step in range(random.integers(20, 60))) for k in random.integers(0, 50, 500)] + ODD[:6]
    docs = documents(spark, texts)
    rows = language_model.scores(spark, docs, queries.fifth() == 1).collect()
    held = [zlib.crc32(str(k).encode()) % 5 == 1 for k in range(len(texts))]
    tokens = [[*(w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")), None] for t in texts]
    counts = Counter(w for t, h in zip(tokens, held) if not h for w in t)
    total, variety = sum(counts.values()), len(counts)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (variety + 1))) for w in own))
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_only_maximal_conversations_are_rendered(spark):
    # Made-up chat turns: 2 begins 1, 3 equals 1, 4 differs in its last turn, 5 has a null text.
    turns = [(c, k, "user" if k % 2 == 0 else "assistant", t) for c, texts in {1: "abc", 2: "ab", 3: "abc", 4: "abd", 5: [None]}.items() for k, t in enumerate(texts)]
    rows = chat.render(spark, spark.createDataFrame([*turns, turns[0], (None, 0, "user", "x")], "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: (r.n_turns, r.copies, r.chat) for r in rows.collect()}
    assert {k: v[:2] for k, v in found.items()} == {1: (3, 2), 4: (3, 1), 5: (1, 1)}
    assert found[1][2] == "<|user|>\na\n<|end|>\n<|assistant|>\nb\n<|end|>\n<|user|>\nc\n<|end|>"


def test_license_phrases_and_their_places(spark):
    texts = [*ODD, "MIT-License, the Apache\nLicense; mit license", "licensed under CC BY-NC 4.0.", "GNU Lesser General Public License", "permit license"]
    rows = {r.doc_id: r for r in licenses.license_statements(documents(spark, texts)).collect()}
    assert (rows[7].n_words, rows[7].n_base, rows[7].first_word, rows[7].last_word, rows[7].base_labels) == (7, 3, 0, 5, "apache,mit")
    assert rows[8].labels == "cc-by-nc" and rows[8].base_labels == "" and rows[8].first_word is None and rows[8].score == 1
    assert (rows[9].base_labels, rows[9].labels) == ("gpl", "gpl,lgpl")
    assert rows[10].labels == "" and rows[10].score == 0 and len(rows) == len(texts)
    assert rows[5].n_words == len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[5])))


def test_license_names_without_the_word_license(spark):
    texts = {"Released under the GNU GPL v3.": "gpl", "Distributed under CC BY 4.0": "cc-by", "It is available under the MPL 2.0": "mpl", "published under MIT": "mit", "provided under the terms of the zlib": "zlib", "released under water": ""}
    rows = {r.doc_id: r for r in licenses.license_statements(documents(spark, list(texts))).collect()}
    assert [rows[k].labels for k in range(len(texts))] == list(texts.values())
    assert [rows[k].score for k in range(len(texts))] == [1, 1, 1, 1, 1, 0]


def test_quality_on_labels_held_out(spark, data_root):
    rows = queries.document_quality(spark, os.path.join(data_root, "sf0.01"))
    labels = spark.read.parquet(os.path.join(data_root, "sf0.01", "labels.parquet")).join(rows.where("held_out"), "doc_id")
    right, total = labels.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert total > 50 and right > 0.93
    docs = documents(spark, ODD)
    weights = quality.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in quality.score(docs, weights).collect()} == {0.5}


def test_license_texts_without_a_name_and_long_repetitions(spark):
    numbers = " ".join(str(k) for k in range(20_000))
    texts = {  # made-up documents around the sentences of well-known licenses
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
        "Redistribution and use in source and binary forms,\n with or without\n modification, are permitted provided": "bsd",
        "you can redistribute it and/or modify it under the terms of": "gpl",
        f"MIT License {numbers}": "mit",
        "licensed under creative commons " + "attribution " * 20_000: "creative-commons",
        "the source and binary forms of a word": "",
    }
    rows = {r.doc_id: r for r in licenses.license_statements(documents(spark, list(texts))).collect()}
    assert [rows[k].labels for k in range(len(texts))] == list(texts.values())


def test_base_license_phrases_against_a_plain_scanner(spark):
    random = np.random.default_rng(4)
    pieces = ["MIT", "license", "Apache", "General", "public", "GNU", "lesser", "-", "\n", ", ", "é", "x1", "permit", "License:"]
    texts = [*ODD, *(" ".join(random.choice(pieces, 60)) for _ in range(60))]
    rows = {r.doc_id: r for r in licenses.license_statements(documents(spark, texts)).collect()}
    for doc, text in enumerate(texts):
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
        places = {label: [k for k in range(len(found)) if found[k : k + phrase.count(" ") + 1] == phrase.split()] for phrase, label in licenses.BASE.items()}
        starts = sorted(k for p in places.values() for k in p)
        expected = (len(found), len(starts), starts[0] if starts else None, starts[-1] if starts else None, ",".join(sorted(k for k, p in places.items() if p)))
        assert tuple(rows[doc])[1:6] == expected


def test_a_vocabulary_larger_than_the_limit_keeps_its_most_frequent_words(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 5)
    counts = spark.createDataFrame([(k, 200_000 + k // 4) for k in range(40)], "word long, n long")
    known = language_model.vocabulary(counts, 3)
    assert sorted(known.hash.tolist()) == [32, 36, 37, 38, 39]


def test_rows_without_a_wanted_key_are_told_before_a_join(spark):
    rows = spark.range(20_000).selectExpr("IF(id = 7, NULL, id % 10000) AS key", "id AS `odd.name`")
    found = marked(rows, "key", spark.range(0, 10_000, 100).union(spark.range(0, 500, 100)).toDF("key"))
    assert found.columns == ["key", "odd.name", "_wanted"] and found.count() == 20_000
    assert found.where("key % 100 = 0 AND _wanted").count() == 200
    assert found.where("_wanted").count() < 220
    assert marked(rows, "key", spark.range(0).toDF("key")).where("_wanted").count() == 0
