"""The corpus pipeline on small documents built here; all texts are made up."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from reelkit.llm.ngram_join import keep_one_per_class
from reelkit.sources.locations import run_folder


def sentence(r, n=120):
    return " ".join("w%d" % r.randrange(10**6) for _ in range(n))


def test_near_duplicates_without_or_with_repeated_ids(spark):
    r = random.Random(5)
    a, b, c, d = (sentence(r) for _ in range(4))
    rows = [(None, a), (1, b), (2, c), (2, c), (None, b + " more"), (3, b + " end"), (4, ""), (5, None), (None, None), (6, d), (6, a + " x"), (None, "only " + c[9:])]
    df = spark.createDataFrame([(i, t, k, "y") for k, (i, t) in enumerate(rows)], "doc_id long, text string, key long, class_id string")
    kept = keep_one_per_class(df)
    assert kept.columns == df.columns
    found = {x.key for x in kept.collect()}
    assert found - {0, 10, 2, 3, 11} == {1, 6, 7, 8, 9}
    assert len(found & {0, 10}) == len(found & {2, 3, 11}) == 1
    assert keep_one_per_class(df.limit(0)).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer")
def test_every_stage_takes_effect(spark):
    r = random.Random(6)
    item, notice = sentence(r, 40), "notice " + sentence(r, 12)
    texts = [sentence(r) + "\n" + notice + "\n" + sentence(r) for _ in range(40)]
    near = texts[0].replace(texts[0].split()[5], "changed")
    leaking = sentence(r) + " " + item + " " + sentence(r)
    rows = [(i, t) for i, t in enumerate([*texts, near, leaking, "too short", None, texts[1]])] + [(None, sentence(r) + "\n" + sentence(r)), (7, texts[7])]
    folder = run_folder(spark, "corpus")
    schema = "doc_id long, text string, lang string, source string, n_chars long, _key int, _copies int, _source string"
    spark.createDataFrame([(i, t, "en", "s", len(t or ""), 1, 9, "z") for i, t in rows], schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs, counts = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == schema.replace(",", "").split()[::2]
        found = docs.collect()
        assert all(x["_key"] == 1 and x["_copies"] == 9 and x["_source"] == "z" for x in found)
        counts.append(sorted((x["doc_id"] is None, x["doc_id"] or 0) for x in found))
    clean = [(False, i) for i in range(40)]
    assert counts[0] == sorted([*clean, (False, 7), (False, 40), (False, 41), (False, 44), (True, 0)])
    assert counts[1] == [*clean, (False, 41), (True, 0)]
    assert counts[2] == counts[3] == [*clean, (True, 0)]
    tokens = corpus_pipeline.run(spark, folder).collect()
    assert len(tokens) == 41 and all(x["n_tokens"] > 1 for x in tokens)
