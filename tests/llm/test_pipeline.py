"""The corpus pipeline from end to end, on made-up documents and labels."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from barwright.llm import line_dedup
from barwright.sources import files

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_every_stage_takes_effect(spark):
    random = np.random.default_rng(12)
    clean = ["\n".join(" ".join(f"word{k}" for k in random.integers(0, 3000, 12)) for _ in range(8)) for _ in range(60)]
    shared = "this made up line stands in several documents of the test"
    texts = [*clean[:50], *(f"{t}\n{shared}" for t in clean[50:]), clean[0], clean[1] + " end", *["buy now click here $$$ " * 12 + str(k) for k in range(30)], None]
    folder = files.new_workspace(spark, "made-up-corpus")
    spark.createDataFrame([(k, t, "en", "ab"[k % 2], None) for k, t in enumerate(texts)], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k < 62), 0) for k in range(92)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({"_doc": F.lit(1), "_repeats": F.lit("x"), "row": F.lit(2)})
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns
        path = f"{folder}/{name.replace(' ', '-')}"
        found.write.parquet(path)
        docs = spark.read.parquet(path)
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    first, lines, near, mixed = kept.values()
    assert set(range(62)) <= set(first) and not set(range(62, 92)) & set(first)
    assert sum(shared in (t or "") for t in lines.values()) == 1 and set(lines) == set(first)
    assert set(near) == set(first) - {60, 61}
    assert set(mixed) <= set(near)
    pieces = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == set(mixed)


def test_line_dedup_of_an_empty_table(spark):
    assert line_dedup.without_repeats(spark, spark.createDataFrame([], SCHEMA)).count() == 0
