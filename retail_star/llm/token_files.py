"""Token files: the ids of all documents, in doc_id order, as wavelet matrices.

A folder of Parquet files, each one shard: a range of documents with their
lengths and one wavelet matrix over their ids (see ``wavelet``). Shards are
numbered in doc_id order. They are written and read by Spark tasks, a shard
at a time, so any shared storage serves.

Defined results: a null or empty text is a document of just the end id.
Repeated rows are written each; a null doc_id comes first. An empty table
gives an empty folder that reads as no documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_star.llm.tokens import encoder, share_tokenizer, tokenizer_path
from retail_star.llm.wavelet import WaveletMatrix

#: Ids after which a shard ends, with the document that reaches it.
SHARD_IDS = 2_000_000
#: Documents encoded at once.
BATCH = 1000

SHARDS = ("shard bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, "
          "zeros array<bigint>, planes array<binary>, ranks array<binary>")
DOCUMENTS = "doc_id bigint, shard bigint, start_in_shard bigint, ids binary"


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 2) -> None:
    """Encode every whole text, append ``end_id`` and write the shards to the
    new folder ``path``.

    ``tokenizer`` is a tokenizer file, by default byte_bpe_50k.json in the
    folder TOKENIZER_DIR names. Texts are range-partitioned by doc_id before
    they are encoded, once.
    """
    spark = docs.sparkSession
    shared = share_tokenizer(spark, tokenizer or tokenizer_path("byte_bpe_50k.json"))
    end = np.array([end_id], "<u4").tobytes()

    def shard(number: int, doc_ids: list, ids: list[bytes]) -> pd.DataFrame:
        flat = np.frombuffer(b"".join(ids), "<u4")
        matrix = WaveletMatrix.build(flat, max(1, int(flat.max()).bit_length()))
        return pd.DataFrame([{
            "shard": number, "n_ids": len(flat), "doc_ids": doc_ids, "lengths": [len(x) // 4 for x in ids],
            "zeros": matrix.zeros, "planes": matrix.planes, "ranks": matrix.ranks}])

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        doc_ids, ids, size = [], [], 0
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                part = batch.iloc[at:at + BATCH]
                encoded = [x + end for x in encoder(shared.value).encode(part["text"].tolist())]
                for doc, own in zip(part["doc_id"], encoded):
                    doc_ids.append(None if pd.isna(doc) else int(doc))
                    ids.append(own)
                    size += len(own) // 4
                    if size >= SHARD_IDS:
                        yield shard(number, doc_ids, ids)
                        number, doc_ids, ids, size = number + 1, [], [], 0
        if ids:
            yield shard(number, doc_ids, ids)

    (docs.select("doc_id", "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInPandas(encode, SHARDS)
     .write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder of token files: doc_id, shard, the ids before
    the document in its shard, and its own ids (little-endian unsigned 32-bit)."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                matrix = WaveletMatrix(row.n_ids, list(row.zeros), list(row.planes), list(row.ranks))
                ids = matrix.ids().tobytes()
                ends = np.cumsum(np.asarray(row.lengths, "int64"))
                starts = ends - np.asarray(row.lengths, "int64")
                yield pd.DataFrame({
                    "doc_id": pd.array(list(row.doc_ids), "Int64"), "shard": row.shard,
                    "start_in_shard": starts,
                    "ids": [ids[4 * a:4 * b] for a, b in zip(starts, ends)]})

    shards = spark.read.schema(SHARDS).parquet(path)
    return shards.mapInPandas(decode, DOCUMENTS)


def shard_starts(spark: SparkSession, path: str) -> DataFrame:
    """Per shard, the ids of all shards before it (reads no ids)."""
    before: Column = F.sum("n_ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    return (spark.read.schema(SHARDS).parquet(path)
            .select("shard", F.coalesce(before, F.lit(0)).alias("shard_start")))
