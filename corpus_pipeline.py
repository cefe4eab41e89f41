"""From raw documents to packed training sequences.

Every stage takes (spark, docs, folder), works on all documents that the one before kept, and returns
the columns of `docs`; the last returns the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattpanel.llm.decontamination import find_benchmark_passages
from wattpanel.llm.hot_keys import numbered_rows
from wattpanel.llm.language_id import identify_language, train_language_model
from wattpanel.llm.ngram_join import group_similar_documents
from wattpanel.llm.packing import pack_documents
from wattpanel.llm.repeated_passages import remove_repeated_passages
from wattpanel.sources.store import materialize

#: Ids to drop are broadcast up to this many, 8 bytes each; beyond that both sides are shuffled.
BROADCAST_IDS = 1_000_000


def _without(docs: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """The documents whose id isn't among `ids`; those without an id stay."""
    ids = materialize(ids.distinct(), "dropped-ids")
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, id_col, "left_anti")


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language the model, trained on the labelled ones, accepts."""
    return identify_language(docs, train_language_model(docs)).where("accepted").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the least id; null ids come last.

    Rows are told apart by numbers of their own, since ids may be missing or occur twice."""
    rows = numbered_rows(docs, "doc_id", "_row")
    groups = group_similar_documents(rows, "_row").select(F.col("doc_id").alias("_row"), F.col("component_id").alias("_group"))
    members = materialize(groups.join(rows.select("_row", "doc_id"), "_row"), "members")
    first = members.groupBy("_group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first")).select("first._row")
    return _without(rows, members.select("_row").join(first, "_row", "left_anti"), "_row").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that an earlier row holds, and documents of which nothing is left.

    Rows are in order of their ids if all have one of their own."""
    kept = remove_repeated_passages(numbered_rows(docs, "doc_id", "_row"), "_row").where("n_removed = 0 or n_removed < n_words")
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return kept.select(docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    rows = numbered_rows(docs, "doc_id", "_row")
    found = find_benchmark_passages(rows, spark.read.parquet(f"{folder}/benchmark.parquet"), "_row")
    return _without(rows, found.select(F.col("doc_id").alias("_row")), "_row").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 4,096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("benchmark passages", without_benchmark_passages),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is stored and read again by the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
