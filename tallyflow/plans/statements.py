"""Statements that put the bills of a company beside its adjustments and its corporation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import parse_day
from ..operators.ingest import REASON
from ..sources.tables import read_table
from .bills import CSV_STRICT_SQL, accepted_bills, parsed_bills
from .companies import DAILY_TOTALS_SQL, DIM, adjustments


def company_day_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Per company and bill date: the amount last reported, the sum of adjustments, their difference.

    A day that only one side has keeps its row. The last bill is found with ``max_by``, which
    redelivered copies don't change, so the bills are shuffled once, already reduced.
    """
    bills = parsed_bills(spark, root).where(F.col(REASON).isNull())
    known = F.col("company_id").isNotNull() & F.col("bill_date").isNotNull()
    reported = bills.where(known).groupBy("company_id", "bill_date").agg(
        F.max_by("end_amt", F.struct("create_at", "msg_offset")).alias("reported"))
    adjusted = (adjustments(spark, root, ["company_id", "bill_date", "total_amt"]).where(known)
                .groupBy("company_id", "bill_date").agg(F.sum("amount").alias("adjusted")))
    return (reported.join(adjusted, on=["company_id", "bill_date"], how="full")
            .select("company_id", "bill_date", "reported", "adjusted",
                    (F.col("reported") - F.col("adjusted")).alias("difference")))


def corp_bill_statement(spark: SparkSession, root: str) -> DataFrame:
    """Per corporation and bill month: companies with bills, bills and the amount billed.

    Bills of a company without a corporation, and those without a valid bill date, are kept in
    groups of their own (NULL). Bills are summed per company and month before the dimension is
    joined, so a company with many bills is one row a month in the join.
    """
    month = F.when(parse_day(F.col("bill_date")).isNotNull(), F.substring("bill_date", 1, 7))
    monthly = (accepted_bills(spark, root).groupBy("company_id", month.alias("bill_month"))
               .agg(F.count(F.lit(1)).alias("bills"), F.sum("end_amt").alias("billed")))
    corporations = (read_table(spark, root, DIM).groupBy(F.col("row_key").alias("company_id"))
                    .agg(F.max("info.corp_id").alias("corp_id")))
    return (monthly.join(corporations, on="company_id", how="left").groupBy("corp_id", "bill_month")
            .agg(F.count("company_id").alias("companies"), F.sum("bills").alias("bills"),
                 F.sum("billed").alias("billed")))


def corp_daily_position(spark: SparkSession, root: str, first_day: str = "2024-01-01", last_day: str = "2024-06-30") -> DataFrame:
    """Per corporation and day: companies with a balance and the sum of what each reported last.

    A company keeps its last reported amount on days without bills. Only changes are summed: a
    company gives one row per day with bills, a corporation one per day with changes, and quiet
    days are filled in at the end. Companies without a corporation form a group of their own (NULL).
    """
    start, end = F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day))
    day = F.greatest(parse_day(F.col("bill_date")), start)  # earlier bills make up the balance of the first day
    bills = parsed_bills(spark, root).where(F.col(REASON).isNull() & F.col("company_id").isNotNull())
    reported = (bills.where(parse_day(F.col("bill_date")) <= end).groupBy("company_id", day.alias("day"))
                .agg(F.max_by("end_amt", F.struct("bill_date", "create_at", "msg_offset")).alias("balance")))
    before = F.lag("balance").over(Window.partitionBy("company_id").orderBy("day"))
    changes = reported.select("company_id", "day", (F.col("balance") - F.coalesce(before, F.lit(0))).alias("change"),
                              F.when(before.isNull(), 1).otherwise(0).alias("joined"))
    corporations = read_table(spark, root, DIM).select(F.col("row_key").alias("company_id"), F.col("info.corp_id").alias("corp_id"))
    daily = (changes.join(corporations, on="company_id", how="left").groupBy("corp_id", "day")
             .agg(F.sum("change").alias("change"), F.sum("joined").alias("joined")))
    in_order = Window.partitionBy("corp_id").orderBy("day")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.date_sub(F.lead("day").over(in_order), 1), end)
    return daily.select("corp_id", "day", until.alias("until"), F.sum("joined").over(so_far).alias("companies"),
                        F.sum("change").over(so_far).alias("position")).select(
        "corp_id", F.explode(F.sequence("day", "until")).alias("day"), "companies", "position")


# ---------------------------------------------------------------------------------------
# The same results as SQL (DuckDB dialect) over the landed tables; the tests compare them.

COMPANY_DAY_RECONCILE_SQL = f"""
WITH b AS ({CSV_STRICT_SQL}),
r AS (SELECT company_id, bill_date, end_amt AS reported FROM b
      WHERE company_id IS NOT NULL AND bill_date IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY company_id, bill_date
                                 ORDER BY create_at DESC NULLS LAST, msg_offset DESC) = 1),
a AS (SELECT company_id, bill_date, CAST(total AS BIGINT) AS adjusted FROM ({DAILY_TOTALS_SQL})
      WHERE company_id IS NOT NULL AND bill_date IS NOT NULL)
SELECT company_id, bill_date, reported, adjusted, reported - adjusted AS difference
FROM r FULL JOIN a USING (company_id, bill_date)
"""

CORP_BILL_STATEMENT_SQL = f"""
WITH b AS ({CSV_STRICT_SQL}),
c AS (SELECT row_key, max(info.corp_id) AS corp_id FROM company_dim GROUP BY row_key)
SELECT corp_id,
  CASE WHEN regexp_full_match(bill_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            AND TRY_CAST(bill_date AS DATE) IS NOT NULL THEN bill_date[1:7] END AS bill_month,
  count(DISTINCT company_id) AS companies, count(*) AS bills, CAST(sum(end_amt) AS BIGINT) AS billed
FROM b LEFT JOIN c ON c.row_key = b.company_id GROUP BY ALL
"""

CORP_DAILY_POSITION_SQL = f"""
WITH b AS ({CSV_STRICT_SQL}),
d AS (SELECT CAST(range AS DATE) AS day FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-07-01', INTERVAL 1 DAY)),
k AS (SELECT company_id, bill_date, create_at, msg_offset, end_amt FROM b
      WHERE company_id IS NOT NULL AND regexp_full_match(bill_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND TRY_CAST(bill_date AS DATE) IS NOT NULL),
l AS (SELECT company_id, bill_date, end_amt FROM k QUALIFY row_number() OVER (
        PARTITION BY company_id, bill_date ORDER BY create_at DESC NULLS LAST, msg_offset DESC) = 1),
p AS (SELECT day, company_id, arg_max(end_amt, bill_date) AS balance
      FROM d JOIN l ON CAST(bill_date AS DATE) <= day GROUP BY ALL)
SELECT c.info.corp_id AS corp_id, day, count(*) AS companies, CAST(sum(balance) AS BIGINT) AS position
FROM p LEFT JOIN company_dim c ON c.row_key = company_id GROUP BY ALL
"""
