"""Bill jobs over the ``bill_msgs`` CSV topic (``company_id,create_at,bill_date,end_amt``).

Strict reads reject a line with the wrong field count or a non-integer amount; tolerant
reads keep every non-empty line. A redelivered copy (same ``msg_offset``) counts once.
Dates are compared as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import parse_day, utc_day
from ..operators.ingest import BILL_FIELDS, REASON, csv_ingest
from ..operators.running import distinct_rows, keyed_running_sum, ordered_row_number
from ..sources.tables import read_table
from ..streaming.runner import batch_folder

TABLE = "bill_msgs"


def bill_order() -> list:
    """Earliest first: bill date, then creation time, then offset; NULLs first."""
    return [F.col("bill_date").asc_nulls_first(), F.col("create_at").asc_nulls_first(), F.col("msg_offset").asc()]

EARLIEST_PER_COMPANY = 3
LATE_AFTER_DAYS = 31


def parsed_bills(spark: SparkSession, root: str, strict: bool = True, *keep: str) -> DataFrame:
    raw = read_table(spark, root, TABLE, ["msg_offset", "value", *keep])
    return csv_ingest(raw, "value", BILL_FIELDS, strict=strict)


def accepted_bills(spark: SparkSession, root: str, *keep: str) -> DataFrame:
    """Strictly accepted bills, one per offset: ``msg_offset`` plus the four typed fields."""
    bills = parsed_bills(spark, root, True, *keep)
    return distinct_rows(bills.where(F.col(REASON).isNull()).select("msg_offset", *keep, *BILL_FIELDS),
                         ["msg_offset"])


def csv_strict(spark: SparkSession, root: str) -> DataFrame:
    """Typed bills; malformed lines are left out (see :func:`csv_rejects`)."""
    return accepted_bills(spark, root)


def csv_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of the lines the strict reader rejects, raw value kept."""
    bills = parsed_bills(spark, root, True)
    return bills.where(F.col(REASON).isNotNull()).select("msg_offset", "value").dropDuplicates(["msg_offset"])


def csv_tolerant(spark: SparkSession, root: str) -> DataFrame:
    """Tolerant read: bad or missing fields become NULL; only NULL or empty lines are dropped."""
    bills = parsed_bills(spark, root, False)
    return (bills.where(F.col(REASON).isNull()).select("msg_offset", *BILL_FIELDS)
            .dropDuplicates(["msg_offset"]))


def row_number(spark: SparkSession, root: str) -> DataFrame:
    """Number every accepted bill by (bill_date, create_at, msg_offset), NULLs first.

    Ranges of the order are numbered side by side, however many bills share a date or a minute.
    """
    return ordered_row_number(accepted_bills(spark, root), bill_order()).select("msg_offset", *BILL_FIELDS, "rk")


def earliest_per_company(spark: SparkSession, root: str, n: int = EARLIEST_PER_COMPANY) -> DataFrame:
    """The ``n`` earliest bills of each company (NULL company is its own group).

    A rank filter on ``row_number`` lets Spark insert a partial per-partition limit
    before the shuffle, so a hot company sends only ``n`` rows per task.
    """
    w = Window.partitionBy("company_id").orderBy(*bill_order())
    ranked = accepted_bills(spark, root).withColumn("rk", F.row_number().over(w))
    return ranked.where(F.col("rk") <= n).select("rk", "msg_offset", *BILL_FIELDS)


def latest_per_company_day(spark: SparkSession, root: str) -> DataFrame:
    """Per (company, bill date): number of bills and the latest (create_at, offset) amount."""
    bills = accepted_bills(spark, root)
    latest = F.max_by(F.struct("create_at", "end_amt"), F.struct("create_at", "msg_offset"))
    return (bills.groupBy("company_id", "bill_date")
            .agg(F.count(F.lit(1)).alias("bills"), latest.alias("_l"))
            .select("company_id", "bill_date", "bills", F.col("_l.create_at").alias("create_at"),
                    F.col("_l.end_amt").alias("end_amt")))


def late_entries(spark: SparkSession, root: str, max_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Bills created more than ``max_days`` after their bill date (both parse as days)."""
    bills = accepted_bills(spark, root)
    late = F.datediff(parse_day(F.substring("create_at", 1, 10)), parse_day(F.col("bill_date")))
    return (bills.withColumn("days_late", late.cast("int"))
            .where(F.col("days_late") > max_days)
            .select("msg_offset", "company_id", "bill_date", "create_at", "days_late"))


def company_totals(spark: SparkSession, root: str) -> DataFrame:
    """Final keyed reduce: bills and total amount per company (partial aggregation)."""
    return (accepted_bills(spark, root).groupBy("company_id")
            .agg(F.count(F.lit(1)).alias("bills"), F.sum("end_amt").alias("total")))


def company_running_total(spark: SparkSession, root: str, span: int = 1 << 20) -> DataFrame:
    """Keyed reduce emitting after every bill: running amount per company in arrival order."""
    raw = parsed_bills(spark, root, True)
    bills = raw.where(F.col(REASON).isNull()).select("msg_offset", "company_id", "end_amt")
    out = keyed_running_sum(bills, ["company_id"], "msg_offset", "end_amt", "running_total", span)
    return out.select("msg_offset", "company_id", "end_amt", "running_total")


# ---------------------------------------------------------------------------------------
# The same results as SQL (DuckDB dialect) over the landed tables; the tests compare them.

_FIELD = "CASE WHEN f[{i}] = '' THEN NULL WHEN regexp_full_match(f[{i}], '\"(.*)\"') THEN f[{i}][2:-2] ELSE f[{i}] END"

PARSED_BILLS_SQL = """
WITH d AS (SELECT DISTINCT msg_offset, msg_ts, value FROM bill_msgs),
p AS (SELECT *, string_split(value, ',') AS f FROM d),
q AS (SELECT msg_offset, msg_ts, value, len(f) AS n,
        {c1} AS company_id, {c2} AS create_at, {c3} AS bill_date, {c4} AS amt_text FROM p),
t AS (SELECT *, CASE WHEN regexp_full_match(amt_text, '-?[0-9]+') THEN TRY_CAST(amt_text AS BIGINT) END AS end_amt,
        (value IS NOT NULL AND value <> '' AND n = 4
         AND regexp_full_match(amt_text, '-?[0-9]+') AND TRY_CAST(amt_text AS BIGINT) IS NOT NULL) AS ok
      FROM q)
""".format(c1=_FIELD.format(i=1), c2=_FIELD.format(i=2), c3=_FIELD.format(i=3), c4=_FIELD.format(i=4))

CSV_STRICT_SQL = PARSED_BILLS_SQL + """
SELECT msg_offset, company_id, create_at, bill_date, end_amt FROM t WHERE ok
"""

CSV_REJECTS_SQL = PARSED_BILLS_SQL + """
SELECT msg_offset, value FROM t WHERE NOT ok OR ok IS NULL
"""

CSV_TOLERANT_SQL = PARSED_BILLS_SQL + """
SELECT msg_offset, company_id, create_at, bill_date, end_amt FROM t WHERE value IS NOT NULL AND value <> ''
"""

ROW_NUMBER_SQL = PARSED_BILLS_SQL + """
SELECT msg_offset, company_id, create_at, bill_date, end_amt,
  row_number() OVER (ORDER BY bill_date ASC NULLS FIRST, create_at ASC NULLS FIRST, msg_offset) AS rk
FROM t WHERE ok
"""

EARLIEST_PER_COMPANY_SQL = PARSED_BILLS_SQL + """
, r AS (SELECT CAST(row_number() OVER (PARTITION BY company_id
          ORDER BY bill_date ASC NULLS FIRST, create_at ASC NULLS FIRST, msg_offset) AS INTEGER) AS rk,
          msg_offset, company_id, create_at, bill_date, end_amt FROM t WHERE ok)
SELECT * FROM r WHERE rk <= 3
"""

LATEST_PER_COMPANY_DAY_SQL = PARSED_BILLS_SQL + """
, r AS (SELECT *, row_number() OVER (PARTITION BY company_id, bill_date
          ORDER BY create_at DESC NULLS LAST, msg_offset DESC) AS k,
          count(*) OVER (PARTITION BY company_id, bill_date) AS bills FROM t WHERE ok)
SELECT company_id, bill_date, bills, create_at, end_amt FROM r WHERE k = 1
"""

LATE_ENTRIES_SQL = PARSED_BILLS_SQL + """
, l AS (SELECT *, CAST(TRY_CAST(create_at[1:10] AS DATE) - TRY_CAST(bill_date AS DATE) AS INTEGER) AS days_late
        FROM t WHERE ok AND regexp_full_match(bill_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          AND regexp_full_match(create_at[1:10], '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
SELECT msg_offset, company_id, bill_date, create_at, days_late FROM l WHERE days_late > 31
"""

COMPANY_TOTALS_SQL = PARSED_BILLS_SQL + """
SELECT company_id, count(*) AS bills, CAST(sum(end_amt) AS BIGINT) AS total FROM t WHERE ok GROUP BY company_id
"""

COMPANY_RUNNING_TOTAL_SQL = PARSED_BILLS_SQL + """
SELECT msg_offset, company_id, end_amt,
  CAST(sum(end_amt) OVER (PARTITION BY company_id ORDER BY msg_offset ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_total
FROM t WHERE ok
"""


# ---------------------------------------------------------------------------------------
# Continuous top 99 earliest bills.

TOP_BILLS = 99
TOP_COLUMNS = ["company_id", "create_at", "bill_date", "end_amt"]


def _prepare_bills(batch: DataFrame, batch_id: int, target: str) -> DataFrame:
    """Parse one micro-batch strictly; rejected lines go to the batch's quarantine folder."""
    parsed = csv_ingest(batch, "value", BILL_FIELDS, strict=True)
    (parsed.where(F.col(REASON).isNotNull()).select("msg_offset", "value")
     .write.mode("overwrite").parquet(batch_folder(batch, batch_id, target, "rejects")))
    return parsed.where(F.col(REASON).isNull()).select("msg_offset", *BILL_FIELDS)


def top99_upsert_job(spark: SparkSession, root: str, target: str | None = None,
                     checkpoint: str | None = None, n: int = TOP_BILLS, publish=None) -> DataFrame:
    """Streaming: rank the earliest ``n`` bills continuously and publish changed ranks.

    The upsert messages are stored below ``target``, and ``publish`` gets those of each micro-batch.
    Returns the keyed table left after the stream (one row per rank).
    """
    from ..session import fresh_dir
    from ..sources.tables import table_path, table_stream_path
    from ..streaming.runner import file_topic, run
    from ..streaming.top_n import TopNBatchWriter

    target = target or fresh_dir(spark, "bill_top")
    checkpoint = checkpoint or f"{target}/_checkpoint"
    schema = spark.read.parquet(table_path(root, TABLE)).schema
    stream = file_topic(spark, table_stream_path(root, TABLE), schema).select("msg_offset", "value")
    writer = stream.writeStream.foreachBatch(
        TopNBatchWriter(target, bill_order, n, "msg_offset", TOP_COLUMNS, prepare=_prepare_bills, publish=publish))
    run(writer, checkpoint)
    from ..sinks.keyed import read_current
    return read_current(spark, f"{target}/top").select("rk", *TOP_COLUMNS)


def top99_change_log(spark: SparkSession, root: str, n: int = TOP_BILLS) -> DataFrame:
    """The upsert messages of the continuous top ``n`` with one micro-batch per arrival day.

    Columns: batch_day, rk, key and value (CSV texts as published), the offset and fields.
    """
    from ..streaming.top_n import top_n_change_log

    bills = accepted_bills(spark, root, "msg_ts").withColumn("batch_day", utc_day(F.col("msg_ts"))).drop("msg_ts")
    return top_n_change_log(bills, "batch_day", bill_order, n, "msg_offset", TOP_COLUMNS)


TOP99_UPSERT_SQL = PARSED_BILLS_SQL + """
, r AS (SELECT row_number() OVER (ORDER BY bill_date ASC NULLS FIRST, create_at ASC NULLS FIRST, msg_offset) AS rk,
          company_id, create_at, bill_date, end_amt FROM t WHERE ok)
SELECT * FROM r WHERE rk < 100
"""


# ---------------------------------------------------------------------------------------
# Restated amounts

def restatements(spark: SparkSession, root: str, target: str | None = None, span: int = 1 << 20) -> DataFrame:
    """Streaming: every bill whose amount differs from the one last reported for its company and bill date.

    ``total_change`` is the difference from the amount first reported. A restart with the same
    ``target`` goes on after the last bill read.
    """
    from ..session import fresh_dir
    from ..sources.tables import table_schema, table_stream_path
    from ..streaming.runner import file_topic, run
    from ..streaming.running import PreviousValueWriter, summed_rows

    target = target or fresh_dir(spark, "bill_restatements")
    topic = file_topic(spark, table_stream_path(root, TABLE), table_schema(spark, root, TABLE)).select("msg_offset", "value")
    bills = csv_ingest(topic, "value", BILL_FIELDS).where(
        F.col(REASON).isNull() & F.col("company_id").isNotNull() & F.col("bill_date").isNotNull())
    writer = PreviousValueWriter(target, ["company_id", "bill_date"], "msg_offset", "end_amt", "previous_amt", "first_amt",
                                 F.expr(f"msg_offset div {int(span)}"))
    run(bills.select("msg_offset", "company_id", "bill_date", "end_amt").writeStream.foreachBatch(writer), f"{target}/_checkpoint")
    return summed_rows(spark, target).where("end_amt <> previous_amt").select(
        "msg_offset", "company_id", "bill_date", "previous_amt", "end_amt", (F.col("end_amt") - F.col("first_amt")).alias("total_change"))


RESTATEMENTS_SQL = PARSED_BILLS_SQL + """
, r AS (SELECT msg_offset, company_id, bill_date, lag(end_amt) OVER w AS previous_amt, end_amt,
          end_amt - first_value(end_amt) OVER w AS total_change
        FROM t WHERE ok AND company_id IS NOT NULL AND bill_date IS NOT NULL
        WINDOW w AS (PARTITION BY company_id, bill_date ORDER BY msg_offset))
SELECT * FROM r WHERE end_amt <> previous_amt
"""
