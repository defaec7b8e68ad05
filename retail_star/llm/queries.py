"""Queries over a folder of tables, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_star.llm.chat import format_chats
from retail_star.llm.mixing import document_rates
from retail_star.llm.near_duplicates import duplicate_classes
from retail_star.llm.neighbours import nearest_neighbours
from retail_star.llm.packing import pack_documents
from retail_star.llm.personal_data import BASE_KINDS, personal_data
from retail_star.llm.phrases import mine_phrases
from retail_star.llm.quality import quality_verdicts
from retail_star.llm.secret_scan import BASE_KINDS as SECRET_KINDS, scan_secrets
from retail_star.llm.sharding import shard_documents
from retail_star.llm.text import read_table
from retail_star.llm.token_files import read_token_files, shard_starts, write_token_files
from retail_star.llm.toxicity import fit_toxicity, score_toxicity
from retail_star.session import materialize, new_work_dir


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_verdicts(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return pack_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents to token files and lists what the files hold."""
    path = new_work_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path)
    found = read_token_files(spark, path).select(
        "doc_id", "shard", "start_in_shard", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
    return found.join(shard_starts(spark, path), "shard").select(
        "doc_id", (F.col("shard_start") + F.col("start_in_shard")).alias("start"), "n_tokens", "ids_crc32")


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot, shards being of near-equal bytes."""
    return shard_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Rendered texts of all conversations that no other one continues."""
    return format_chats(read_table(spark, folder, "conversations"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a third of them, by a hash of the
    doc_id, is held out of the fitting."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out).distinct()
    model = fit_toxicity(docs, labels)
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, among all vectors."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the class of near-duplicates that it belongs to."""
    return duplicate_classes(read_table(spark, folder, "documents"))


def _written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = personal_data(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *[F.size(F.col("base")[kind]).cast("bigint").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_written(base), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document; the digest covers
    those that stand in the text itself."""
    found = materialize(scan_secrets(read_table(spark, folder, "documents")))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(kind) for kind in SECRET_KINDS],
        F.sha2(_written(F.filter("spans", lambda s: s["kind"].isin(*SECRET_KINDS))), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of two and three words of each language."""
    return mine_phrases(read_table(spark, folder, "documents"))


#: Shares of the tokens that a mixture takes from each language.
MIXTURE = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}


def labelled_languages(spark: SparkSession, folder: str, docs: DataFrame) -> DataFrame:
    """The documents of ``docs`` that the labels table knows to be of good
    quality, with their language as the domain."""
    good = read_table(spark, folder, "labels").where("quality = 1").select("doc_id").distinct()
    return docs.select("doc_id", "text", F.col("lang").alias("domain")).join(good, "doc_id")


def mixture_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mixture takes each document."""
    docs = read_table(spark, folder, "documents")
    return document_rates(docs, labelled_languages(spark, folder, docs), MIXTURE)
