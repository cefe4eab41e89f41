"""Jobs over a folder of training data, each a function of (spark, folder) that returns a table.

The folder holds `documents` (doc_id, text, lang, source), `pages` (page_id, url, html),
`embeddings` (vec_id, embedding) and `benchmark` (item_id, text) as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattpanel.llm.decontamination import find_benchmark_passages
from wattpanel.llm.language_id import identify_language, train_language_model
from wattpanel.llm.lexical_search import rank_documents
from wattpanel.llm.licences import find_licences
from wattpanel.llm.minhash_dedup import find_near_duplicates
from wattpanel.llm.ngram_join import group_similar_documents
from wattpanel.llm.packing import pack_documents
from wattpanel.llm.repeated_passages import remove_repeated_passages
from wattpanel.llm.token_counts import count_section_tokens
from wattpanel.llm.topk_search import top_k_products
from wattpanel.llm.url_filter import judge_urls

#: Sections of hosts that are always taken or left.
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number of its 5-word shingles and the least id of its similarity group."""
    return group_similar_documents(_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how many words go because an earlier one has the passage, and a digest of the words kept."""
    kept = remove_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))
    spaced = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    text = F.when(F.col("n_removed") > 0, F.col("text")).otherwise(spaced)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(text, 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language; those whose id has a CRC-32 of 2 modulo 4 are held out of the training."""
    documents = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train_language_model(documents.where(~held_out))
    read = identify_language(documents.select("doc_id", "text"), model)
    return read.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Pieces of all documents in sequences of 4,096 tokens, with a checksum of each piece's ids.

    `tokenizers` is the folder of tokenizer files, by default the one that TOKENIZER_DIR names."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(_table(spark, folder, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds a passage of."""
    return find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the documents that reads like a licence notice, with the licence it names."""
    return find_licences(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector with all others, in 64ths rounded down."""
    finite = "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    rows = _table(spark, folder, "embeddings").where(finite)
    vectors = rows.select(F.col("vec_id").alias("id"), F.expr("transform(embedding, x -> cast(floor(64 * cast(x as double)) as long))").alias("vector"))
    return top_k_products(vectors, vectors.where("id % 20 = 0"), 20)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host and path, the rule that fits its URL, and whether to take or to block it."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def section_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every line of all documents; `tokenizers` is the folder of rank files, by default TOKENIZER_DIR."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_section_tokens(_table(spark, folder, "documents"), path)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item's text."""
    return rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group by word pairs, four fifths of them shared, and whether it stays as the group's first."""
    return find_near_duplicates(_table(spark, folder, "documents"))
