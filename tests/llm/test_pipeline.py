"""The whole way from raw documents to packed sequences."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from retail_star.llm import near_duplicates
from retail_star.session import new_work_dir
from tests.conftest import data_root

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer files")


def test_repeated_ids_lose_no_text_and_repeated_rows_leave_one(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(1, text("a"), "x"), (1, text("b"), "x"), (2, text("a"), "x"), (3, text("c"), "x"), (3, text("c"), "x"),
            (4, None, "x"), (4, None, "x"), (None, text("a"), "x"), (0, text("b") + " more", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, row string")
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[3], rows[5], rows[6], rows[7], rows[8]], key=str)


@needs_tokenizers
def test_stages_pass_on_what_they_keep(spark, monkeypatch):
    folder, counts = f"{data_root()}/odd", []
    documents = spark.read.parquet(f"{folder}/documents.parquet")

    def watched(stage):
        def run(spark, docs, folder):
            counts.append((docs.columns, docs.count()))
            return stage(spark, docs, folder)
        return run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, watched(stage)) for name, stage in corpus_pipeline.STAGES])
    pieces = corpus_pipeline.run(spark, folder)
    assert all(columns == documents.columns for columns, _ in counts)
    raw, good, single, redacted, mixed = (n for _, n in counts)
    assert raw == documents.count() > good >= single == redacted > 0 and mixed > 0
    used = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert used.where("n != end or n > 2048").isEmpty() and not used.isEmpty()
    assert pieces.join(documents, "doc_id", "left_anti").isEmpty()


@needs_tokenizers
def test_no_documents_give_no_pieces(spark):
    folder = new_work_dir(spark, "no_documents")
    for name in ("documents", "labels"):
        spark.read.parquet(f"{data_root()}/odd/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
