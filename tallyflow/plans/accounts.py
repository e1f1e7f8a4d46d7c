"""Jobs that watch ledger accounts: overdrafts, corrected statements, early payments of new shop accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import compact_day
from ..operators import ledger as L
from ..operators.running import running_sum_and_previous
from ..session import fresh_dir
from ..sources.tables import read_if_present, read_table, table_schema, table_stream_path
from ..streaming.jobs import read_batches, run_batches
from ..streaming.runner import file_topic
from ..streaming.running import run_running_sums, summed_rows
from . import shop_accounts
from .ledger import TABLE, VALID_ENTRIES_SQL
from .shop_accounts import KEPT_MESSAGES_SQL


def _topic(spark: SparkSession, root: str, table: str) -> DataFrame:
    return file_topic(spark, table_stream_path(root, table), table_schema(spark, root, table)).select("msg_offset", "msg_ts", "value")


def _block(span: int) -> Column:
    """Blocks of ``span`` offsets, as text that sorts like the offsets."""
    return F.lpad(F.expr(f"seq div {int(span)}").cast("string"), 20, "0")


# ---------------------------------------------------------------------------------------
# Overdrafts

def overdrafts(balances: DataFrame, span: int = L.DEFAULT_SPAN) -> DataFrame:
    """One row per overdraft: from the entry that takes a balance below zero to the one that clears it.

    ``balances`` holds entries with ``balance`` and ``previous``, the balance before the entry. An open
    overdraft has no end yet. Entries are numbered by the overdraft they belong to, so an
    overdraft of any length is one partial aggregation.
    """
    before = F.coalesce(F.col("previous"), F.lit(0))
    within = balances.where((F.col("balance") < 0) | (before < 0)).select(
        "account", "seq", "msg_ts", "balance", F.when(before >= 0, 1).otherwise(0).cast("bigint").alias("opened"))
    numbered = running_sum_and_previous(within, ["account"], "seq", "opened", "overdraft", "earlier", _block(span))
    cleared = F.col("balance") >= 0
    return numbered.groupBy("account", "overdraft").agg(
        F.min("seq").alias("start_seq"), F.min_by("msg_ts", "seq").alias("start_ts"),
        F.max(F.when(cleared, F.col("seq"))).alias("end_seq"), F.max(F.when(cleared, F.col("msg_ts"))).alias("end_ts"),
        F.min("balance").alias("lowest_balance")).drop("overdraft")


def overdraft_periods(spark: SparkSession, root: str, target: str | None = None, span: int = L.DEFAULT_SPAN) -> DataFrame:
    """Overdrafts of all accounts, followed on the entry stream.

    The stream adds each entry's balance to ``target``, and overdrafts are formed from those below
    zero when read: one is listed from the micro-batch on that opens it. A restart with the same
    ``target`` goes on after the last entry read.
    """
    target = target or fresh_dir(spark, "overdrafts")
    entries = L.valid_entries(_topic(spark, root, TABLE), keep=("msg_ts",))
    run_running_sums(entries, target, f"{target}/_checkpoint", ["account"], "seq", "amount", "balance", "previous", _block(span))
    return overdrafts(summed_rows(spark, target), span).select(
        "account", "start_seq", "start_ts", "end_seq", "end_ts", "lowest_balance")


# ---------------------------------------------------------------------------------------
# Month-end statements and their corrections

STATEMENT_MONTHS = [202401, 202402, 202403, 202404, 202405, 202406]


def _closes(months: list[int]) -> list[int]:
    """The first day after each month, as ``yyyyMMdd``."""
    return [(m + 1 if m % 100 < 12 else m + 89) * 100 + 1 for m in months]


def month_totals(entries: DataFrame, months: list[int] = STATEMENT_MONTHS) -> DataFrame:
    """Entries and their sum per account, first statement that covers them and first one they were in time for.

    Both are positions in ``months``. At most one row per account and pair of months is left, however
    many entries an account has.
    """
    def closed_before(day: Column) -> Column:
        return sum((F.when(day >= close, 1).otherwise(0) for close in _closes(months)), F.lit(0))

    arrived = F.date_format(F.timestamp_seconds(F.unix_micros("msg_ts") / 1_000_000), "yyyyMMdd").cast("int")
    return (L.distinct_entries(entries)
            .groupBy("account", closed_before(F.col("bill_date")).alias("covered"), closed_before(arrived).alias("in_time"))
            .agg(F.count(F.lit(1)).alias("entries"), F.sum("amount").alias("amount"))
            .where(F.col("covered") < len(months)))


def _per_statement(totals: DataFrame, months: list[int]) -> DataFrame:
    """Each total once for every statement that covers it, with the ``month`` and whether it came ``late``."""
    spread = totals.withColumn("at", F.explode(F.sequence("covered", F.lit(len(months) - 1))))
    month = compact_day(F.element_at(F.array(*[F.lit(m * 100 + 1) for m in months]), F.col("at") + 1))
    return spread.select("account", month.alias("month"), "entries", "amount", (F.col("at") < F.col("in_time")).alias("late"))


def issue_statements(totals: DataFrame, target: str, months: list[int] = STATEMENT_MONTHS) -> DataFrame:
    """Write the statements of the months that ``target`` doesn't hold yet; issued ones never change.

    A statement is the account's balance at the end of the month from the entries that had arrived.
    """
    spark = totals.sparkSession
    schema = "account string, issued_close bigint, month date"
    issued = read_if_present(spark, target, schema).select("month").distinct()
    due = _per_statement(totals, months).where("NOT late").groupBy("account", "month").agg(F.sum("amount").alias("issued_close"))
    held = [row.month for row in issued.collect()]  # at most one row per month
    due = due.where(~F.col("month").isin(held)) if held else due
    due.hint("rebalance", "month").write.mode("append").partitionBy("month").parquet(target)
    return spark.read.schema(schema).parquet(target)


def statement_corrections(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Month-end statements that entries arriving later correct, with the issued and the right balance."""
    entries = L.valid_entries(read_table(spark, root, TABLE, ["msg_offset", "msg_ts", "value"]), keep=("msg_ts",))
    totals = month_totals(entries)
    issued = issue_statements(totals, target or fresh_dir(spark, "statements"))
    corrected = (_per_statement(totals, STATEMENT_MONTHS).groupBy("account", "month")
                 .agg(F.sum(F.when(F.col("late"), F.col("entries"))).alias("late_entries"), F.sum("amount").alias("corrected_close"))
                 .where("late_entries > 0"))
    return (corrected.join(issued, on=["account", "month"], how="left")
            .select("account", "month", F.coalesce("issued_close", F.lit(0).cast("bigint")).alias("issued_close"),
                    "late_entries", "corrected_close"))


# ---------------------------------------------------------------------------------------
# Payments of accounts that are new to a shop

def early_payments(payments: DataFrame, registrations: DataFrame) -> DataFrame:
    """Pairs of a payment and a registration of its account at most a day before; for two streams.

    Both sides also carry the day, which keeps an account with very many rows from meeting in one task:
    a registration counts on its own day and the next. No watermark limits the join, as
    nothing may be lost as late, so its state grows with the streams.
    """
    def day(ts: str) -> Column:
        return F.floor(F.unix_micros(ts) / 86_400_000_000)

    one = payments.withColumn("day", day("paid_at"))
    two = registrations.withColumn("day", F.explode(F.array(day("registered_at"), day("registered_at") + 1)))
    two = two.select(F.col("account_id"), "registered_at", F.col("day").alias("on_day"))
    return one.join(two, F.expr("account = account_id AND day = on_day AND paid_at >= registered_at "
                                "AND paid_at <= registered_at + INTERVAL 24 HOURS")).drop("account_id", "day", "on_day")


def new_account_payments(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Payments within a day after their account was registered for a shop, from both topics as streams.

    The stream writes each match once it has both sides; of several registrations the latest counts.
    A restart with the same ``target`` goes on where it stopped.
    """
    target = target or fresh_dir(spark, "new_account_payments")
    payments = L.valid_entries(_topic(spark, root, TABLE), keep=("msg_ts",)).where("amount < 0").select(
        F.col("seq").alias("msg_offset"), "account", "amount", F.col("msg_ts").alias("paid_at"))
    registered = shop_accounts.elements(_topic(spark, root, shop_accounts.TABLE), "msg_ts").where("type = 'INSERT'").select(
        "account_id", F.col("msg_ts").alias("registered_at"))
    run_batches(early_payments(payments, registered), target, f"{target}/_checkpoint", lambda batch: {"matches": batch})
    return (read_batches(spark, target, "matches").groupBy("msg_offset", "account", "amount", "paid_at")
            .agg(F.max("registered_at").alias("registered_at")))


# ---------------------------------------------------------------------------------------
# The same results as SQL (DuckDB dialect) over the landed tables; the tests compare them.

OVERDRAFT_PERIODS_SQL = VALID_ENTRIES_SQL + """
, b AS (SELECT account, seq, msg_ts, sum(amount) OVER (PARTITION BY account ORDER BY seq) AS balance FROM v),
s AS (SELECT *, balance < 0 AND coalesce(lag(balance) OVER (PARTITION BY account ORDER BY seq), 0) >= 0 AS opens FROM b),
o AS (SELECT account, seq AS start_seq, msg_ts AS start_ts,
        (SELECT min(e.seq) FROM b e WHERE e.account = s.account AND e.seq > s.seq AND e.balance >= 0) AS end_seq
      FROM s WHERE opens)
SELECT o.account, start_seq, start_ts, end_seq, (SELECT any_value(e.msg_ts) FROM b e WHERE e.seq = o.end_seq) AS end_ts,
  CAST((SELECT min(balance) FROM b e WHERE e.account = o.account AND e.seq >= start_seq
        AND (end_seq IS NULL OR e.seq <= end_seq)) AS BIGINT) AS lowest_balance
FROM o
"""

STATEMENT_CORRECTIONS_SQL = VALID_ENTRIES_SQL + """
, m AS (SELECT CAST(range AS DATE) AS month, CAST(range + INTERVAL 1 MONTH AS DATE) AS next
        FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-07-01', INTERVAL 1 MONTH)),
c AS (SELECT account, month, amount, CAST(msg_ts AS TIMESTAMP) >= next AS late
      FROM v JOIN m ON bill_date < CAST(strftime(next, '%Y%m%d') AS INTEGER))
SELECT account, month, CAST(coalesce(sum(amount) FILTER (NOT late), 0) AS BIGINT) AS issued_close,
  count(*) FILTER (late) AS late_entries, CAST(sum(amount) AS BIGINT) AS corrected_close
FROM c GROUP BY account, month HAVING count(*) FILTER (late) > 0
"""

NEW_ACCOUNT_PAYMENTS_SQL = KEPT_MESSAGES_SQL + """
, r AS (SELECT account_id, msg_ts AS registered_at FROM el WHERE type = 'INSERT'),
e AS (""" + VALID_ENTRIES_SQL + """SELECT * FROM v WHERE amount < 0)
SELECT seq AS msg_offset, account, amount, msg_ts AS paid_at, max(registered_at) AS registered_at
FROM e JOIN r ON account = account_id AND msg_ts BETWEEN registered_at AND registered_at + INTERVAL 24 HOURS
GROUP BY ALL
"""
