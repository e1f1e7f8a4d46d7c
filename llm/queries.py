"""The operators over whole tables, each a function (spark, tables folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from llm import bpe, decontamination, hamming, licenses, lines, neardup, quality, sharding, simhash, unigram, urls


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of unigram tokens of every document."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return unigram.count_tokens(documents, _vocabulary("piece_bpe_32k.model")).select("doc_id", "n_tokens")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 uniformly shuffled shards whose row counts differ by one at most."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return sharding.shuffle_into_shards(documents).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's url with its host, path, deciding rule and verdict."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    judged = urls.judge_urls(
        pages, blocked=["net/", "example.com/de/"], allowed=["example.net/en/", "org/fr/"]
    )
    return judged.select("page_id", "host", "path", "rule", "verdict")


def lines_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines whose template recurs in other documents."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return lines.drop_recurring_lines(documents)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The known licence that each document is, and the licence notices among its lines."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return licenses.find_licenses(documents).select("doc_id", "digest", "license", "notices")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten embeddings with the nearest sign codes for every embedding whose id is divisible by 20."""
    codes = _table(spark, folder, "embeddings").select("vec_id", hamming.sign_code(F.col("embedding")).alias("code"))
    return hamming.nearest_codes(codes.where("vec_id % 20 = 0"), codes)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document and its size."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return neardup.near_duplicate_groups(documents).select("doc_id", "group_id", "group_size")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is unfit for training, and whether it is rejected."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", quality.is_unfit().alias("unfit"))
    return quality.score_documents(documents, labels).select("doc_id", "p_unfit", "rejected")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies inside passages of the benchmark, and of which items."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_passages(documents, _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("hit_items").cast("bigint").alias("n_items"),
        _sha256(F.array_join("hit_items", ",")).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    encoded = bpe.encode_and_decode(documents, _vocabulary("word_bpe_49k.json"))
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        _sha256(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias("ids_sha256"),
        _sha256(F.col("decoded_text")).alias("decoded_sha256"),
    )


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint in hexadecimal digits and the near-duplicates it is linked with."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return simhash.group_by_fingerprint(documents).select("doc_id", digits.alias("fingerprint"), "component_id")
