"""The corpus pipeline from end to end, on made-up documents."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lodgeflow.llm import line_runs, mixing
from sample_text import word_text


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the rank files of a tokenizer")
def test_stages_drop_bad_texts_and_copies(spark, make_docs, tmp_path):
    rng = random.Random(9)
    texts = {i: word_text(rng, 60) + "." for i in range(400)}
    bad = {i for i in texts if i % 5 == 0}
    for i in bad:  # made-up junk: marks after every word
        texts[i] = " ".join(word + "###" for word in texts[i].split())
    texts |= {1000: texts[1], 1001: texts[2], 1002: None, 1003: ""}
    make_docs(texts).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i not in bad), 0) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {row["doc_id"]: row for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    kept = set(found) & set(range(400))
    assert len(kept & bad) <= 4 and len(set(range(400)) - bad - kept) <= 12
    assert not {1000, 1001} & {i for i, row in found.items() if row["n_tokens"]}


def test_columns_may_have_any_names(spark, make_docs):
    names = ("_runs", "_kept", "_rate", "_copy", "runs", "kept", "row", "rate")
    docs = make_docs({1: "a b " * 60, 2: "a b " * 60, 3: None}).withColumns({name: F.lit(name) for name in names})
    rates = spark.createDataFrame([(1, 2.0)], "doc_id long, rate double")
    for result in (line_runs.drop_repeats(docs), mixing.repeat_documents(docs, rates)):
        assert result.columns == docs.columns
        assert {tuple(row[name] for name in names) for row in result.collect()} == {names}
