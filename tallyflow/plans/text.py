"""Free-text jobs over ``text_msgs`` (msg_offset, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.transforms import tokenize
from ..sources.tables import read_table

TABLE = "text_msgs"


def tokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per token: line offset, 1-based position and the token itself."""
    lines = read_table(spark, root, TABLE, ["msg_offset", "value"]).dropDuplicates(["msg_offset"])
    return tokenize(lines, "value", "msg_offset")


TOKENS_SQL = """
WITH d AS (SELECT DISTINCT msg_offset, value FROM text_msgs),
k AS (SELECT msg_offset, rtrim(value, ' ') AS t FROM d
      WHERE value IS NOT NULL AND (value = '' OR rtrim(value, ' ') <> '')),
s AS (SELECT msg_offset, string_split(t, ' ') AS w FROM k)
SELECT msg_offset, CAST(g.i AS INTEGER) AS pos, w[g.i] AS word
FROM s, LATERAL (SELECT unnest(range(1, len(w) + 1)) AS i) g
"""


TOP_WORDS = 100
TRACKED_WORDS = 10000


def word_count_resumable(spark: SparkSession, root: str, target: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Continuous word count that resumes from its checkpoint (totals and source position).

    Counts live in the stream's state store (RocksDB); every micro-batch publishes the
    changed totals, and the current table keeps the latest total per word.
    """
    from ..session import fresh_dir
    from ..sources.tables import table_path, table_stream_path
    from ..streaming.jobs import current_counts, run_word_count
    from ..streaming.runner import file_topic

    target = target or fresh_dir(spark, "word_count")
    checkpoint = checkpoint or f"{target}/_checkpoint"
    schema = spark.read.parquet(table_path(root, TABLE)).schema
    lines = file_topic(spark, table_stream_path(root, TABLE), schema).select("msg_offset", "value")
    run_word_count(lines, target, checkpoint)
    return current_counts(spark, target)


def word_count_top_approx(spark: SparkSession, root: str, k: int = TOP_WORDS,
                          tracked: int = TRACKED_WORDS) -> DataFrame:
    """Approximate heavy hitters: the ``k`` most frequent tokens, empty ones included, with estimated counts.

    ``approx_top_k`` keeps a frequent-items sketch of at most ``tracked`` items per task and
    merges the sketches, so memory stays bounded however many distinct words there are.
    """
    top = tokens(spark, root).agg(F.expr(f"approx_top_k(word, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("word"), F.col("t.count").cast("bigint").alias("count_est"))


WORD_COUNT_SQL = TOKENS_SQL.replace(
    "SELECT msg_offset, CAST(g.i AS INTEGER) AS pos, w[g.i] AS word",
    ", tok AS (SELECT w[g.i] AS word") + " ) SELECT word, count(*) AS count FROM tok GROUP BY word"
