"""Score changelog jobs over ``score_changes`` (``KIND|name|score`` records).

INSERT and UPDATE_AFTER add a row, DELETE and UPDATE_BEFORE remove one. Kinds are
case-sensitive; a line that does not decode goes to the rejects output. A redelivered copy
(same ``msg_offset``) counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.changelog import snapshot_by_key, snapshot_multiset
from ..operators.ingest import REASON, changelog_ingest
from ..sources.tables import read_table

TABLE = "score_changes"
TOP_PLAYERS = 10


def decoded(raw: DataFrame) -> DataFrame:
    """Decode change lines; works on batch and streaming input alike."""
    return changelog_ingest(raw, "value", "|")


def _decoded(spark: SparkSession, root: str) -> DataFrame:
    return decoded(read_table(spark, root, TABLE, ["msg_offset", "value"]))


def accepted_changes(spark: SparkSession, root: str) -> DataFrame:
    """Typed change rows: msg_offset, op, name, score (plus ``sign``), one per offset."""
    rows = _decoded(spark, root).where(F.col(REASON).isNull())
    return rows.select("msg_offset", "op", "name", "score", "sign").dropDuplicates(["msg_offset"])


def change_rows(spark: SparkSession, root: str) -> DataFrame:
    """Batch form of the changelog decoding job: accepted change rows."""
    return accepted_changes(spark, root).drop("sign")


def rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of change lines that cannot be decoded, raw value kept."""
    bad = _decoded(spark, root).where(F.col(REASON).isNotNull())
    return bad.select("msg_offset", "value").dropDuplicates(["msg_offset"])


def snapshot_multiset_table(spark: SparkSession, root: str) -> DataFrame:
    """Current table of the keyless stream: each (name, score) repeated by its net count."""
    return snapshot_multiset(accepted_changes(spark, root), ["name", "score"])


def snapshot_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Current score per player when the changelog is keyed on the name."""
    return snapshot_by_key(accepted_changes(spark, root), ["name"], "msg_offset", ["score"])


def top_players(spark: SparkSession, root: str, n: int = TOP_PLAYERS) -> DataFrame:
    """The ``n`` players with the highest current score (ties by name)."""
    current = snapshot_by_name(spark, root)
    order = [F.col("score").desc(), F.col("name").asc()]
    top = current.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rk"), "name", "score")


# ---------------------------------------------------------------------------------------
# The same results as SQL (DuckDB dialect) over the landed tables; the tests compare them.

DECODED_SQL = """
WITH d AS (SELECT DISTINCT msg_offset, value FROM score_changes),
p AS (SELECT msg_offset, value, string_split(value, '|') AS f FROM d),
t AS (SELECT msg_offset, value, f[1] AS op, f[2] AS name,
        CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS score,
        CASE WHEN f[1] IN ('INSERT', 'UPDATE_AFTER') THEN 1 WHEN f[1] IN ('DELETE', 'UPDATE_BEFORE') THEN -1 END AS sign,
        len(f) AS n FROM p),
a AS (SELECT *, (value IS NOT NULL AND sign IS NOT NULL AND n >= 3 AND score IS NOT NULL) AS ok FROM t)
"""

CHANGE_ROWS_SQL = DECODED_SQL + "SELECT msg_offset, op, name, score FROM a WHERE ok"

REJECTS_SQL = DECODED_SQL + "SELECT msg_offset, value FROM a WHERE NOT coalesce(ok, false)"

SNAPSHOT_MULTISET_SQL = DECODED_SQL + """
, n AS (SELECT name, score, sum(sign) AS net FROM a WHERE ok GROUP BY name, score)
SELECT name, score FROM n, LATERAL (SELECT unnest(range(CAST(net AS BIGINT)))) WHERE net > 0
"""

SNAPSHOT_BY_NAME_SQL = DECODED_SQL + """
, r AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY msg_offset DESC) AS k FROM a WHERE ok)
SELECT name, score FROM r WHERE k = 1 AND sign > 0
"""

TOP_PLAYERS_SQL = SNAPSHOT_BY_NAME_SQL.replace(
    "SELECT name, score FROM r WHERE k = 1 AND sign > 0",
    ", c AS (SELECT name, score FROM r WHERE k = 1 AND sign > 0)\n"
    "SELECT CAST(row_number() OVER (ORDER BY score DESC, name) AS INTEGER) AS rk, name, score FROM c "
    "ORDER BY score DESC, name LIMIT 10")


def changelog_job(spark: SparkSession, root: str, target: str | None = None,
                  checkpoint: str | None = None) -> DataFrame:
    """Streaming: decode the change records; undecodable lines go to a rejects output.

    Returns the typed change rows, one per source offset.
    """
    from ..session import fresh_dir
    from ..sources.tables import table_path, table_stream_path
    from ..streaming.jobs import read_batches, reject_split, run_batches
    from ..streaming.runner import file_topic

    target = target or fresh_dir(spark, "score_changes")
    checkpoint = checkpoint or f"{target}/_checkpoint"
    schema = spark.read.parquet(table_path(root, TABLE)).schema
    stream = file_topic(spark, table_stream_path(root, TABLE), schema).select("msg_offset", "value")

    def outputs(batch: DataFrame) -> dict[str, DataFrame]:
        return reject_split(decoded(batch), "msg_offset", ["msg_offset", "op", "name", "score"])

    run_batches(stream, target, checkpoint, outputs)
    return read_batches(spark, target, "accepted", ["msg_offset"])
