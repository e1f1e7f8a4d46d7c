"""Company jobs over the wide tables ``company_adjust`` and ``company_dim``.

``company_adjust``: ``row_key`` (company, time and sequence; sorts in arrival order within
a company) plus the ``info`` family (company_id, code, total_amt, create_at, bill_date,
tag, end_amt, all text). ``company_dim``: ``row_key`` plus ``info`` (id, corp_id).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import truncated_int
from ..functions.text import row_key
from ..operators.running import running_sum_and_previous
from ..session import fresh_dir
from ..sinks.keyed import keyed_upsert, read_current
from ..sources.calendar import entity_date_spine, register_date_range
from ..sources.tables import read_table, table_schema, table_stream_path
from ..sources.wide import nest_columns, wide_table_scan
from ..streaming.runner import file_topic
from ..streaming.running import run_running_sums, summed_rows

ADJUST = "company_adjust"
DIM = "company_dim"
ADJUST_FIELDS = ["company_id", "code", "total_amt", "create_at", "bill_date", "tag", "end_amt"]
HALF_YEAR = ("2024-01-01", "2024-06-30")
UDTF_RANGE = ("2024-06-01", "2024-06-30")


def with_amounts(adjust: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Adjustment rows as flat columns with the lenient ``amount`` of each."""
    flat = wide_table_scan(adjust, {"info": fields or ADJUST_FIELDS})
    return flat.withColumn("amount", truncated_int(F.col("total_amt")))


def adjustments(spark: SparkSession, root: str, fields: list[str] | None = None) -> DataFrame:
    """Flat scan of the adjustment table with the lenient ``amount`` of each row."""
    return with_amounts(read_table(spark, root, ADJUST), fields)


def wide_scan_flat(spark: SparkSession, root: str) -> DataFrame:
    """Row key plus the seven family fields as flat text columns."""
    return wide_table_scan(read_table(spark, root, ADJUST), {"info": ADJUST_FIELDS})


def daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per (company, bill date): adjustments, their total and unreadable amounts."""
    adj = adjustments(spark, root, ["company_id", "bill_date", "total_amt"])
    return adj.groupBy("company_id", "bill_date").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("amount").alias("total"),
        F.count_if(F.col("amount").isNull()).alias("unreadable"))


# A row key is company, time and sequence; up to the day, it holds a company's rows of that day.
ROW_KEY_DAY = "substring(row_key, 1, instr(row_key, '_') + 8)"


def _running(adj: DataFrame) -> DataFrame:
    """Running amount per (company, bill date) in row-key order, and the previous one.

    A hot company-day is split into row-key prefix blocks, so no task holds a whole group.
    """
    return running_sum_and_previous(adj, ["company_id", "bill_date"], "row_key", "amount",
                                    "end_amt_computed", "last_end_amt", prefix=F.expr(ROW_KEY_DAY))


def running_sum_lag(spark: SparkSession, root: str) -> DataFrame:
    """Running sum of adjustment amounts per company and bill date, with the previous sum."""
    out = _running(adjustments(spark, root, ["company_id", "bill_date", "total_amt"]))
    return out.select("row_key", "company_id", "bill_date", F.col("end_amt_computed").alias("end_amt"),
                      "last_end_amt")


def running_sum_stream(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The same sums from adjustments that arrive as a stream, emitted once for each row.

    A restart with the same ``target`` goes on after the last row read.
    """
    target = target or fresh_dir(spark, "running_sums")
    stream = file_topic(spark, table_stream_path(root, ADJUST), table_schema(spark, root, ADJUST))
    rows = with_amounts(stream, ["company_id", "bill_date", "total_amt"]).drop("total_amt")
    run_running_sums(rows, target, f"{target}/_checkpoint", ["company_id", "bill_date"], "row_key", "amount",
                     "end_amt", "last_end_amt", F.expr(ROW_KEY_DAY))
    return summed_rows(spark, target).select("row_key", "company_id", "bill_date", "end_amt", "last_end_amt")


def end_amt_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose stored running value disagrees with the recomputed running sum."""
    out = _running(adjustments(spark, root, ["company_id", "bill_date", "total_amt", "end_amt"]))
    stored = truncated_int(F.col("end_amt"))
    return (out.withColumn("stored", stored)
            .where(~F.col("stored").eqNullSafe(F.col("end_amt_computed")))
            .select("row_key", F.col("end_amt").alias("stored_text"), "stored",
                    F.col("end_amt_computed").alias("computed")))


def daily_adjust_spine(spark: SparkSession, root: str, start: str = HALF_YEAR[0],
                       end: str = HALF_YEAR[1]) -> DataFrame:
    """Per company and every day of the range: adjustment count and total (zeros on quiet days)."""
    companies = (read_table(spark, root, DIM).select(F.col("info.id").alias("company_id"))
                 .where(F.col("company_id").isNotNull()).distinct())
    spine = entity_date_spine(companies, start, end, "day_text")
    adj = adjustments(spark, root, ["company_id", "bill_date", "total_amt"])
    per_day = adj.groupBy("company_id", F.col("bill_date").alias("day_text")).agg(
        F.count(F.lit(1)).alias("entries"), F.sum("amount").alias("total"))
    joined = spine.join(per_day, on=["company_id", "day_text"], how="left")
    return joined.select("company_id", F.to_date("day_text").alias("day"),
                         F.coalesce("entries", F.lit(0).cast("bigint")).alias("entries"),
                         F.coalesce("total", F.lit(0).cast("bigint")).alias("total"))


def _dim_view(spark: SparkSession, root: str) -> str:
    view = f"company_dim_{uuid.uuid4().hex[:8]}"
    read_table(spark, root, DIM).createOrReplaceTempView(view)
    return view


def date_range_udtf(spark: SparkSession, root: str, start: str = UDTF_RANGE[0],
                    end: str = UDTF_RANGE[1]) -> DataFrame:
    """The registered ``date_range`` table function called laterally for every company row."""
    fn = register_date_range(spark)
    view = _dim_view(spark, root)
    return spark.sql(
        f"SELECT c.row_key, t.s1, t.s2, t.bill_date FROM {view} c, "
        f"LATERAL {fn}(c.info.id, c.info.corp_id, :start, :end) t", args={"start": start, "end": end})


def company_day_rows(spark: SparkSession, root: str, start: str, end: str) -> DataFrame:
    """Keyed spine rows ``corp_id || id || day`` with the ``info`` family; NULL keys dropped."""
    fn = register_date_range(spark)
    view = _dim_view(spark, root)
    days = spark.sql(
        f"SELECT c.row_key AS dim_key, t.s2 AS corp_id, t.s1 AS company_id, t.bill_date FROM {view} c, "
        f"LATERAL {fn}(c.info.id, c.info.corp_id, :start, :end) t", args={"start": start, "end": end})
    keyed = days.withColumn("row_key", row_key(F.col("corp_id"), F.col("company_id"), F.col("bill_date")))
    return keyed.where(F.col("row_key").isNotNull())


def date_spine_job(spark: SparkSession, root: str, target: str | None = None,
                   start: str = HALF_YEAR[0], end: str = HALF_YEAR[1]) -> DataFrame:
    """Expand every company into one keyed row per day and upsert the rows into a wide table.

    When two companies produce the same key (ids are concatenated without a separator),
    the company whose dimension row key sorts last wins. Rewriting gives the same table.
    """
    rows = company_day_rows(spark, root, start, end)
    target = target or fresh_dir(spark, "company_date_spine")
    wide = rows.select("row_key", "dim_key", F.struct("corp_id", "company_id", "bill_date").alias("info"))
    keyed_upsert(wide, target, key=["row_key"], seq=["dim_key"], rare_copies=True)
    current = read_current(spark, target)
    return nest_columns(current.select("row_key", "info.*"), "info", ["corp_id", "company_id", "bill_date"])


# ---------------------------------------------------------------------------------------
# The same results as SQL (DuckDB dialect) over the landed tables; the tests compare them.

_AMOUNT = ("CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN "
           "TRY_CAST((CASE WHEN starts_with(trim({c}), '-') THEN '-' ELSE '' END) || "
           "coalesce(nullif(regexp_extract(trim({c}), '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) END")

ADJUST_SQL = """
WITH a AS (SELECT row_key, info.company_id AS company_id, info.code AS code, info.total_amt AS total_amt,
             info.create_at AS create_at, info.bill_date AS bill_date, info.tag AS tag, info.end_amt AS end_amt,
             {amt} AS amount, {stored} AS stored FROM company_adjust)
""".format(amt=_AMOUNT.format(c="info.total_amt"), stored=_AMOUNT.format(c="info.end_amt"))

WIDE_SCAN_FLAT_SQL = ADJUST_SQL + """
SELECT row_key, company_id, code, total_amt, create_at, bill_date, tag, end_amt FROM a
"""

DAILY_TOTALS_SQL = ADJUST_SQL + """
SELECT company_id, bill_date, count(*) AS entries, CAST(sum(amount) AS BIGINT) AS total,
  count(*) FILTER (WHERE amount IS NULL) AS unreadable
FROM a GROUP BY company_id, bill_date
"""

RUNNING_SUM_LAG_SQL = ADJUST_SQL + """
, r AS (SELECT row_key, company_id, bill_date, stored, end_amt AS stored_text,
          CAST(sum(amount) OVER (PARTITION BY company_id, bill_date ORDER BY row_key
               ROWS UNBOUNDED PRECEDING) AS BIGINT) AS end_amt FROM a)
SELECT row_key, company_id, bill_date, end_amt,
  lag(end_amt) OVER (PARTITION BY company_id, bill_date ORDER BY row_key) AS last_end_amt FROM r
"""

END_AMT_RECONCILE_SQL = RUNNING_SUM_LAG_SQL.split("SELECT row_key, company_id, bill_date, end_amt,\n")[0] + """
SELECT row_key, stored_text, stored, end_amt AS computed FROM r WHERE stored IS DISTINCT FROM end_amt
"""

DAILY_ADJUST_SPINE_SQL = ADJUST_SQL + """
, c AS (SELECT DISTINCT info.id AS company_id FROM company_dim WHERE info.id IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-06-30', INTERVAL 1 DAY)) AS DATE) AS day),
t AS (SELECT company_id, bill_date, count(*) AS entries, sum(amount) AS total FROM a GROUP BY ALL)
SELECT c.company_id, d.day, coalesce(t.entries, 0) AS entries, CAST(coalesce(t.total, 0) AS BIGINT) AS total
FROM c CROSS JOIN d LEFT JOIN t ON t.company_id = c.company_id AND t.bill_date = strftime(d.day, '%Y-%m-%d')
"""

DATE_RANGE_UDTF_SQL = """
SELECT c.row_key, c.info.id AS s1, c.info.corp_id AS s2, strftime(d, '%Y-%m-%d') AS bill_date
FROM company_dim c, (SELECT unnest(generate_series(DATE '2024-06-01', DATE '2024-06-30', INTERVAL 1 DAY)) AS d)
"""

DATE_SPINE_JOB_SQL = """
WITH s AS (SELECT c.row_key AS dim_key, c.info.corp_id AS corp_id, c.info.id AS company_id,
             strftime(d, '%Y-%m-%d') AS bill_date
           FROM company_dim c, (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-06-30', INTERVAL 1 DAY)) AS d)),
k AS (SELECT corp_id || company_id || bill_date AS row_key, * FROM s WHERE corp_id IS NOT NULL AND company_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY dim_key DESC) AS n FROM k)
SELECT row_key, struct_pack(corp_id := corp_id, company_id := company_id, bill_date := bill_date) AS info
FROM r WHERE n = 1
"""
