"""Clashing column names, equal keys and the stages of the corpus pipeline on small made-up tables."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventlens.llm import mixing, near_duplicates, shared_lines, top_k
from eventlens.llm.language import letter_words

NAMES = ["rate", "steps", "draw", "order", "source_", "a.b", "copy", "part", "kept", "tick`s"]


def table(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return df.select("*", *(F.lit(i).alias(name) for i, name in enumerate(NAMES)))


def test_any_column_names(spark):
    docs = table(spark, [(i, f"text {i}", "en", "x") for i in range(20)])
    mixed = mixing.mix_sources(docs)
    assert sorted(mixed.columns) == sorted(docs.columns)
    assert {tuple(r[n] for n in NAMES if n != "copy") for r in mixed.collect()} == {tuple(i for i, n in enumerate(NAMES) if n != "copy")}
    assert near_duplicates.drop_near_duplicates(docs).columns == docs.columns


def test_lines_with_equal_keys_are_told_apart():
    keys = np.array([5, 5, 9, 7], dtype=np.uint64)
    prints, keepers = np.array([1, 2, 3, 4]), np.array([10, 20, 30, 40])
    index = shared_lines.LineIndex.build(keys, prints, np.full(4, 3, dtype=np.uint32), keepers)
    for found in (index, shared_lines.LineIndex.load(index.dump())):
        known, at = found.keeper_of(np.array([5, 9, 5, 5, 7], dtype=np.uint64), np.array([2, 3, 1, 8, 4]))
        assert known.tolist() == [True, True, True, False, True]
        assert at[known].tolist() == [20, 30, 10, 40]


def test_number_signs_are_no_letters():
    assert letter_words("½ ² 7 m² Ⅷ") == ["m"]


def test_candidates_are_scored_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(top_k, "CANDIDATE_BLOCK", 16)
    draw = random.Random(2)
    vectors = spark.createDataFrame([(i, [draw.randint(-9, 9) for _ in range(3)]) for i in range(600)], "vec_id long, vector array<long>")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = top_k.top_k(vectors, F.col("vec_id") % 50 == 0, 5).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    rows = {r["vec_id"]: r["vector"] for r in vectors.collect()}
    wanted = set()
    for q in range(0, 600, 50):
        scores = sorted((-sum(a * b for a, b in zip(rows[q], v)), i) for i, v in rows.items() if i != q)
        wanted |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)}
    assert set(map(tuple, found)) == wanted


def test_pipeline_stages(spark):
    """Every stage takes odd rows, keeps all columns and does its work."""
    words = "river stone light house green winter market garden silver window bridge candle".split()
    draw = random.Random(4)

    def prose(n):
        return " ".join(draw.choice(words) + str(draw.randrange(40)) for _ in range(n))

    shared, copied = "This line stands in many of the documents", prose(90)
    texts = [None, "", "few words", "word " * 300, copied, copied, *(f"{prose(80)}\n{shared}" for _ in range(6))]
    docs = table(spark, [(i, text, (None, "en")[i % 2], (None, "a")[i % 2]) for i, text in enumerate(texts)] + [(4, copied, "en", "a")])
    stages = dict(corpus_pipeline.STAGES)
    assert all(stage(spark, docs.limit(0), "").count() == 0 for stage in stages.values())
    kept = stages["quality rules"](spark, docs, "")
    assert {r["doc_id"] for r in kept.collect()} == set(range(4, 12)) and kept.columns == docs.columns
    lines = stages["line dedup"](spark, kept, "")
    assert [r["doc_id"] for r in lines.collect() if shared in r["text"]] == [11] and lines.columns == docs.columns
    single = stages["near-duplicate removal"](spark, lines, "")
    assert {r["doc_id"] for r in single.collect()} == {4, *range(6, 12)} and single.columns == docs.columns
    mixed = stages["source mixing"](spark, single, "")
    assert {r["doc_id"] for r in mixed.collect()} <= {4, *range(6, 12)} and mixed.columns == docs.columns
    tokens = stages["tokenization"](spark, single, "")
    assert all(len(r["token_ids"]) > 0 for r in tokens.collect()) and set(docs.columns) <= set(tokens.columns)
