"""Clean a document corpus for language-model training and encode it.

Each stage takes the documents that its predecessor kept and returns those it keeps, with the same
columns; the last one returns token ids. `run` writes every stage to the session's shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from llm import bpe, decontamination, lines, neardup, quality
from llm.components import stored


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fit_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality scorer doesn't reject."""
    labels = _table(spark, sf_dir, "labels").select("doc_id", quality.is_unfit().alias("unfit"))
    return quality.score_documents(docs, labels).where("NOT rejected").select(docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that recur in others; n_chars follows the text."""
    cleaned = lines.drop_recurring_lines(docs)
    n_chars = F.when(F.col("dropped_lines") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
    kept = cleaned.withColumn("n_chars", n_chars).where("dropped_lines = 0 OR text <> ''")
    return kept.select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return neardup.drop_near_duplicates(docs).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passages of the benchmark to speak of."""
    found = decontamination.find_benchmark_passages(docs, _table(spark, sf_dir, "benchmark"))
    return found.where(~decontamination.is_contaminated()).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document that is left."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = bpe.encode_and_decode(docs, vocabulary)
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").cast("bigint").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality classifier", fit_documents),
    ("line dedup", without_boilerplate),
    ("near-duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of the folder `sf_dir`."""
    docs = _table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
