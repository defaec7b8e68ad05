"""Registered forms of the document operators over odd and empty tables, against plain Python."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from retail_star.llm import queries
from retail_star.session import new_work_dir
from tests.conftest import data_root

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer files")


@pytest.fixture(scope="module")
def odd():
    return f"{data_root()}/odd"


@pytest.fixture(scope="module")
def texts(spark, odd):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}


def _ids(texts, name, end):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return {d: np.array([*tokenizer.encode(t, add_special_tokens=False).ids, end], "<u4") for d, t in texts.items()}


def test_token_files_hold_every_document_in_order(spark, odd, texts):
    start, expected = 0, []
    for doc, ids in sorted(_ids(texts, "byte_bpe_50k.json", 2).items()):
        expected.append((doc, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, queries.token_file_documents(spark, odd).collect())) == expected


def test_packed_pieces_fill_sequences_without_gaps(spark, odd, texts):
    ids, sequences, pieces = _ids(texts, "word_bpe_49k.json", 0), {}, {}
    for r in queries.packed_sequences(spark, odd).collect():
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
    for doc, own in ids.items():
        assert sorted(pieces[doc]) == [(i, at, min(2048, len(own) - at)) for i, at in enumerate(range(0, len(own), 2048))]
    for own in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(own))]
        assert [offset for offset, _ in sorted(own)] == ends[:-1] and ends[-1] <= 2048
    assert len(sequences) <= 1.05 * sum(map(len, ids.values())) / 2048 + 1


def test_shards_list_every_document_once(spark, odd, texts):
    rows = queries.byte_balanced_shards(spark, odd).collect()
    size = lambda text: len(text.encode()) + 1
    assert sorted((r.doc_id, r["size"], r.text_crc32) for r in rows) == sorted(
        (d, size(t), zlib.crc32(t.encode())) for d, t in texts.items())
    for shard in {r.shard for r in rows}:
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own))) and 0 <= shard < 8


@pytest.mark.parametrize("query", ["token_file_documents", "packed_sequences", "byte_balanced_shards", "quality_rules", "near_duplicate_classes"])
def test_empty_documents_give_no_rows(spark, odd, query):
    folder = new_work_dir(spark, "empty")
    spark.read.parquet(f"{odd}/documents.parquet").limit(0).write.parquet(f"{folder}/documents.parquet")
    assert getattr(queries, query)(spark, folder).collect() == []
