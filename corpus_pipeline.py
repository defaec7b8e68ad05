"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder), with ``docs`` what the stage before
has kept, and returns a DataFrame. ``run`` writes each stage's result as Parquet
below ``spark.checkpoint.dir`` and reads it again for the next.

Defined results: a document without text has no words, so the quality rules reject it. Of
repeated rows one stays. Rows that share a doc_id but not their text are documents of their own.
No documents give no pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_star.llm import mixing, near_duplicates, packing, personal_data, quality
from retail_star.llm.queries import MIXTURE, labelled_languages
from retail_star.llm.text import read_table
from retail_star.session import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without documents that the quality rules reject."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Personal data replaced by its kind."""
    return personal_data.redact(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the target mixture of languages takes them."""
    return mixing.mix(docs, labelled_languages(spark, folder, docs), MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents with their places in the sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
