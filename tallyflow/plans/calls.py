"""API calls of known users, read from the gateway log: member versions, sessions, documents.

A call is a log record whose ``log_time`` is a valid time and whose embedded message names the
caller in ``uid``. A redelivered record (same ``log_offset``) is one call.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import json as J
from ..session import fresh_dir
from ..sinks.documents import document_sink, read_documents
from ..sources.tables import read_table, table_schema, table_stream_path
from ..streaming.jobs import read_batches, run_batches
from ..streaming.runner import batch_folder, file_topic, run
from .gateway import KEPT_LOGS_SQL, TABLE, records

SESSION_GAP_MINUTES = 30
DOCUMENT_FIELDS = "log_offset bigint, log_time string, level string, midmsg string, message string"


def log_instant(log_time: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss,SSS`` in UTC as a timestamp, whatever the session's time zone; else NULL."""
    shaped = log_time.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}\z")
    return F.when(shaped, F.concat(F.translate(log_time, ",", "."), F.lit("Z")).try_cast("timestamp"))


def user_calls(raw: DataFrame) -> DataFrame:
    """``log_offset, call_ts, uid`` of every call, copies not yet removed; works on streams too."""
    logs = records(raw).select("log_offset", log_instant(F.col("log_time")).alias("call_ts"),
                               J.parse_object(F.col("message")).alias("call"))
    calls = logs.select("log_offset", "call_ts", J.field_identifier(F.col("call"), "uid").alias("uid"))
    return calls.where(F.col("call_ts").isNotNull() & F.col("uid").isNotNull())


def member_asof(spark: SparkSession, root: str) -> DataFrame:
    """Every call with the caller's member record as it stood at the time of the call.

    Each version of a member is valid from its own update to the next one, so a call meets one
    version at most and the join keeps the number of calls. It is a plain join on the user, whose
    large partitions Spark splits when one user makes many calls.
    """
    calls = user_calls(read_table(spark, root, TABLE, ["log_offset", "value"])).distinct()
    versions = (read_table(spark, root, "members").where(F.col("updated_at").isNotNull())
                .groupBy("member_id", F.col("updated_at").alias("version_at"))
                .agg(F.max(F.struct("name", "age", "city")).alias("member")))
    until = F.lead("version_at").over(Window.partitionBy("member_id").orderBy("version_at"))
    versions = versions.select(F.col("member_id").cast("string").alias("member_uid"), "version_at",
                               until.alias("until"), "member")
    valid = ((F.col("uid") == F.col("member_uid")) & (F.col("call_ts") >= F.col("version_at"))
             & (F.col("until").isNull() | (F.col("call_ts") < F.col("until"))))
    return calls.join(versions, valid, "left").select("log_offset", "call_ts", "uid", "member.*", "version_at")


def sessions(calls: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions of each user: a call more than the gap after the previous one starts a new session.

    Calls are first reduced to one row per user and slot of the gap's length. Calls of one slot
    are never further apart than the gap, so a slot lies in one session, and a busy user's window
    holds a row per slot, not per call.
    """
    gap = gap_minutes * 60_000_000
    at = F.unix_micros("call_ts")
    slots = calls.distinct().groupBy("uid", F.floor(at / F.lit(gap)).alias("slot")).agg(
        F.min("call_ts").alias("first"), F.max("call_ts").alias("last"), F.count(F.lit(1)).alias("calls"))
    order = Window.partitionBy("uid").orderBy("slot")
    apart = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order)) > gap
    numbered = (slots.withColumn("starts", F.coalesce(apart.cast("int"), F.lit(1)))
                .withColumn("session", F.sum("starts").over(order)))
    return (numbered.groupBy("uid", "session")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"),
                 F.sum("calls").alias("calls")).drop("session"))


def user_sessions(spark: SparkSession, root: str, target: str | None = None,
                  checkpoint: str | None = None) -> DataFrame:
    """Streaming: store the calls of the log as they arrive and return all sessions so far.

    Sessions are formed from the stored calls, so a late call still joins or connects sessions.
    A job started again with the same ``target`` and ``checkpoint`` goes on after its last record.
    """
    target = target or fresh_dir(spark, "user_calls")
    stream = file_topic(spark, table_stream_path(root, TABLE), table_schema(spark, root, TABLE))
    run_batches(stream.select("log_offset", "value"), target, checkpoint or f"{target}/_checkpoint",
                lambda batch: {"calls": user_calls(batch)})
    return sessions(read_batches(spark, target, "calls"))


class DocumentBatches:
    """``foreachBatch`` callback that appends a JSON document per log record to a document folder.

    A micro-batch's documents are complete before its checkpoint is. One that is repeated after a
    failure replaces its own documents.
    """

    def __init__(self, target: str, batch_size: int):
        self.target = target.rstrip("/")
        self.batch_size = batch_size

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        doc = F.col("doc")
        names = ["log_time", "level", "midmsg", "message"]
        kept = batch.select("log_offset", J.parse_object(F.col("value")).alias("doc")).where(doc.isNotNull())
        rows = kept.select("log_offset", *[J.field_text(doc, name).alias(name) for name in names])
        document_sink(rows, batch_folder(batch, batch_id, self.target, "documents"), self.batch_size, mode="overwrite")


def log_documents(spark: SparkSession, root: str, target: str | None = None, checkpoint: str | None = None,
                  batch_size: int = 1024) -> DataFrame:
    """Streaming: one document per log record in a document folder; returns the folder read back."""
    target = target or fresh_dir(spark, "log_documents")
    stream = file_topic(spark, table_stream_path(root, TABLE), table_schema(spark, root, TABLE))
    writer = stream.select("log_offset", "value").writeStream.foreachBatch(DocumentBatches(target, batch_size))
    run(writer, checkpoint or f"{target}/_checkpoint")
    docs = read_documents(spark, f"{target}/documents")
    return (docs.select(F.from_json("doc", DOCUMENT_FIELDS).alias("fields"), "doc").select("fields.*", "doc")
            .dropDuplicates(["log_offset"]))


# ---------------------------------------------------------------------------------------
# The same results as SQL (DuckDB dialect) over the landed tables; the tests compare them.

USER_CALLS_SQL = KEPT_LOGS_SQL + """
, u AS (SELECT log_offset,
          CASE WHEN regexp_full_match(log_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}')
               THEN TRY_CAST(replace(log_time, ',', '.') AS TIMESTAMP) END AS call_ts,
          CASE WHEN json_type(mj, '$.uid') = 'ARRAY' AND json_array_length(mj, '$.uid') = 1
               THEN json_extract(mj, '$.uid[0]') ELSE json_extract(mj, '$.uid') END AS j FROM m),
calls AS (SELECT log_offset, call_ts, json_extract_string(j, '$') AS uid FROM u
          WHERE call_ts IS NOT NULL AND json_type(j) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'))
"""

MEMBER_ASOF_SQL = USER_CALLS_SQL + """
, v AS (SELECT DISTINCT member_id, name, age, city, CAST(updated_at AS TIMESTAMP) AS version_at FROM members)
SELECT log_offset, call_ts, uid, name, age, city, version_at
FROM calls LEFT JOIN v ON CAST(v.member_id AS VARCHAR) = uid AND version_at <= call_ts
QUALIFY row_number() OVER (PARTITION BY log_offset ORDER BY version_at DESC NULLS LAST, (name, age, city) DESC) = 1
"""

USER_SESSIONS_SQL = USER_CALLS_SQL + f"""
, s AS (SELECT *, coalesce(call_ts - lag(call_ts) OVER w > INTERVAL {SESSION_GAP_MINUTES} MINUTE, true) AS starts
        FROM calls WINDOW w AS (PARTITION BY uid ORDER BY call_ts, log_offset)),
n AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY uid ORDER BY call_ts, log_offset) AS session FROM s)
SELECT uid, min(call_ts) AS session_start, max(call_ts) AS session_end, count(*) AS calls
FROM n GROUP BY uid, session
"""
