"""From raw documents to token ids: the corpus pipeline, stage by stage.

Each stage is a function of ``(spark, docs, sf_dir)`` that returns a DataFrame.
All but the last return the columns of ``docs``.  ``run`` writes the result of
every stage to the shared folder and reads it back for the next, so a lost
executor never costs more than the stage at hand.

Null and empty texts have no language and go with the first stage.  Rows that
repeat a ``doc_id`` are expected to repeat its text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.columns import free_name, store
from marquee.llm.languages import identify_languages, learn_languages
from marquee.llm.near_duplicates import near_duplicate_groups
from marquee.llm.phrases import benchmark_overlap
from marquee.llm.pieces import encode_pieces
from marquee.llm.repeated_lines import remove_repeated_lines
from marquee.operators.joins import join_lookup


def _without(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """The documents whose id is not in ``ids`` (one column, stored first)."""
    key = free_name(docs, "rejected_id")
    kept = join_lookup(docs.withColumn(key, F.col("doc_id").cast("long")), store(ids.toDF(key).distinct(), name), key, "left_anti")
    return kept.drop(key).select(*(F.col(f"`{c}`") for c in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which a language can be told; texts without letters go.

    If no document is labelled, there is no language to tell them by, and every
    text with a letter stays.
    """
    model = learn_languages(docs)
    if not model.names:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return _without(docs, identify_languages(docs, model).where("spans = ''").select("doc_id"), "without-language")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without lines that nearly repeat an earlier one; documents left without any word go."""
    left = remove_repeated_lines(docs)
    return left.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(
        *(F.col(f"`{c}`") for c in docs.columns if c != "n_chars"),
        *([F.length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars")] if "n_chars" in docs.columns else []),
    ).select(*(F.col(f"`{c}`") for c in docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group that shares 80% of its five-word shingles."""
    groups = near_duplicate_groups(docs, shingle_words=5, share=80)
    return _without(docs, groups.where("doc_id <> component_id").select("doc_id"), "near-duplicates")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of ten words that stands in a benchmark item."""
    found = benchmark_overlap(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), window=10)
    return _without(docs, found.where("n_hit > 0").select("doc_id"), "contaminated")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the remaining documents: ``doc_id, n_tokens, ids``."""
    return encode_pieces(docs, outputs=("n_tokens", "ids"))


STAGES = [
    ("language", keep_known_languages),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_passages", drop_benchmark_passages),
    ("piece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage in turn to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
