"""The corpus operators applied to the tables of a folder.

Each query takes ``(spark, data_dir)``, reads ``<data_dir>/<table>.parquet``
whole and returns one digest row per record, so that results can be compared
without moving texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.credentials import secrets
from marquee.llm.languages import identify_languages, learn_languages
from marquee.llm.near_duplicates import near_duplicate_groups
from marquee.llm.nearest import top_inner_products
from marquee.llm.personal_data import personal_data
from marquee.llm.pieces import encode_pieces
from marquee.llm.phrases import benchmark_overlap
from marquee.llm.quality import learn_quality, score_quality
from marquee.llm.repeated_lines import remove_repeated_lines
from marquee.llm.repeated_passages import remove_repeated_passages
from marquee.llm.source_terms import source_divergence
from marquee.llm.web_archive import archive_pages, read_archives


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many a smaller document already has, and a digest of the rest."""
    kept = remove_repeated_passages(_table(spark, data_dir, "documents"), window=13)
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how much personal data of each kind it holds, and where."""
    found = personal_data(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.col("core_sha256").alias("base_sha256"),
                        "spans", "n_link", "n_account")


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many secrets of each kind it holds, and where."""
    found = secrets(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.col("core_sha256").alias("base_sha256"),
                        "spans", "n_random")


def document_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its token count, and digests of its token ids and of the text decoded from them."""
    return encode_pieces(_table(spark, data_dir, "documents"),
                         outputs=("n_tokens", "ids_sha256", "decoded_sha256", "covered_bytes"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list the records as read back from the archives."""
    return read_archives(archive_pages(_table(spark, data_dir, "pages")), with_payload=False)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its language, learned from two thirds of the documents and judged for all."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the highest inner products."""
    data = _table(spark, data_dir, "embeddings")
    return top_inner_products(data.where("vec_id % 50 = 0"), data, k=5)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the group of documents sharing at least 85% of its three-word shingles."""
    groups = near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=3, share=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def documents_with_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many of its words stand in passages of benchmark items, and of which."""
    found = benchmark_overlap(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many nearly repeat an earlier line, and a digest of the rest."""
    kept = remove_repeated_lines(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def differences_between_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language and source: how far it differs from each other source, and its ten most typical terms."""
    return source_divergence(_table(spark, data_dir, "documents"), least_documents=10, most_terms=10)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how likely it is good text, learned from two thirds of the labels and judged for all."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    # Documents without an id are in neither part.
    scored = score_quality(docs, learn_quality(docs, labels.where(~held_out)))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
