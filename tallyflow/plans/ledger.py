"""Ledger jobs over the ``fund_entries`` topic.

Every job reads the landed topic records (``msg_offset, msg_partition, msg_ts, value``),
parses the ``account,created_on,bill_date,amount`` lines, drops malformed ones and counts a
redelivered copy (same ``msg_offset``) once. ``seq`` is the offset: the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import compact_day, day_on_or_after, utc_day
from ..operators import ledger as L
from ..operators.ingest import REASON
from ..sources.tables import read_table

TABLE = "fund_entries"
SPINE_END = "2024-06-30"
BATCH_FIRST_MONTH = "2024-01-01"
BATCH_LAST_MONTH = "2024-06-01"
EXPIRY_EVENTS = 101
TOP_ACCOUNTS = 100


def _raw(spark: SparkSession, root: str, *extra: str) -> DataFrame:
    return read_table(spark, root, TABLE, ["msg_offset", "value", *extra])


def _entries(spark: SparkSession, root: str, *keep: str) -> DataFrame:
    return L.valid_entries(_raw(spark, root, *keep), keep=keep)


def _records(spark: SparkSession, root: str) -> int:
    """Number of landed records; the files hold it, so no record is read."""
    return read_table(spark, root, TABLE).count()


def entry_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed ledger entries by position, with source partition and broker time."""
    entries = L.distinct_entries(_entries(spark, root, "msg_partition", "msg_ts"))
    return entries.select(F.col("seq").alias("msg_offset"), "msg_partition", "msg_ts", "account",
                          "created_on", "bill_date", "amount")


def entry_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine: every malformed line once, with its partition and the first failing rule."""
    lines = L.ledger_lines(_raw(spark, root, "msg_partition"), keep=("msg_partition",))
    bad = lines.where(F.col(REASON).isNotNull())
    return (bad.select(F.col("seq").alias("msg_offset"), "msg_partition", "value", REASON)
            .dropDuplicates(["msg_offset"]))


def arrival_balance(spark: SparkSession, root: str, span: int = L.DEFAULT_SPAN) -> DataFrame:
    """Running balance per account in arrival order, as the keyed state emits it."""
    out = L.balances(_entries(spark, root), span, restated=None, day_close=None, arrival="balance",
                     expected=_records(spark, root))
    return out.select(*L.ENTRY_COLUMNS, "balance")


def arrival_balance_stream(spark: SparkSession, root: str, target: str | None = None, span: int = L.DEFAULT_SPAN) -> DataFrame:
    """The arrival balances from the topic read as a stream, each emitted with its entry.

    Accounts of any size are spread over tasks. A restart with the same ``target`` goes on
    after the last entry read.
    """
    from ..session import fresh_dir
    from ..sources.tables import table_schema, table_stream_path
    from ..streaming.runner import file_topic
    from ..streaming.running import run_running_sums, summed_rows

    target = target or fresh_dir(spark, "arrival_balance")
    topic = file_topic(spark, table_stream_path(root, TABLE), table_schema(spark, root, TABLE))
    entries = L.valid_entries(topic.select("msg_offset", "value"))
    block = F.lpad(F.expr(f"seq div {int(span)}").cast("string"), 20, "0")
    run_running_sums(entries, target, f"{target}/_checkpoint", ["account"], "seq", "amount", "balance", "previous", block)
    return summed_rows(spark, target).select(*L.ENTRY_COLUMNS, "balance")


def restated_balance(spark: SparkSession, root: str, span: int = L.DEFAULT_SPAN) -> DataFrame:
    """Balance with back-dated entries at their bill date, plus the day's closing balance."""
    out = L.balances(_entries(spark, root), span, arrival=None, expected=_records(spark, root))
    return out.select(*L.ENTRY_COLUMNS, "balance", "day_close_balance")


def backdated_entries(spark: SparkSession, root: str) -> DataFrame:
    """Side output: entries whose bill date differs from their creation date."""
    entries = L.distinct_entries(_entries(spark, root))
    return entries.where(F.col("created_on") != F.col("bill_date")).select(*L.ENTRY_COLUMNS)


def expiring_balance(spark: SparkSession, root: str, max_events: int = EXPIRY_EVENTS,
                     span: int = L.DEFAULT_SPAN) -> DataFrame:
    """Arrival balance whose per-account state is cleared after every ``max_events`` entries."""
    out = L.expiring_balance(_entries(spark, root), max_events, span, expected=_records(spark, root))
    return out.select(*L.ENTRY_COLUMNS, "balance")


def day_close(spark: SparkSession, root: str) -> DataFrame:
    """Closing balance per account and bill date, back-dated entries included."""
    return L.day_close(_entries(spark, root)).select(
        "account", "bill_date", "entries", "day_amount", "close_balance")


def overdrawn_days(spark: SparkSession, root: str) -> DataFrame:
    """Account days whose restated closing balance is negative."""
    closes = L.day_close(_entries(spark, root))
    return closes.where(F.col("close_balance") < 0).select("account", "bill_date", "close_balance")


def daily_balance_spine(spark: SparkSession, root: str, end_date: str = SPINE_END) -> DataFrame:
    """Statement: one row per account and calendar day with movement and closing balance.

    Days run from the account's first bill date through the later of ``end_date`` and its
    last bill date. Entries are first reduced to one row per account and day (a hot
    account's window then holds one row per day); each such row carries its closing
    balance forward over the quiet days up to the account's next active day.
    """
    # A bill date that is no calendar day (such as 20240231) is no day's movement, but its amount
    # counts in the balances from the next day on. Dates before the year 1000 count from the
    # account's first day on.
    first = F.min("day").over(Window.partitionBy("account"))
    totals = (L.day_totals(_entries(spark, root)).where(F.col("bill_date") <= 99991231)
              .withColumn("day", day_on_or_after(F.col("bill_date"))).withColumn("day", F.coalesce("day", first))
              .where(F.col("day").isNotNull())
              .withColumn("moved", F.when(compact_day(F.col("bill_date")).isNotNull(), F.col("day_amount")).otherwise(0))
              .groupBy("account", "day").agg(F.sum("moved").alias("day_amount"), F.sum("day_amount").alias("change")))
    w = Window.partitionBy("account").orderBy("day")
    end = F.to_date(F.lit(end_date))
    stretch_to = F.coalesce(F.date_sub(F.lead("day").over(w), 1), F.greatest(F.col("day"), end))
    active = totals.select("account", "day", "day_amount",
                           F.sum("change").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
                           .alias("close_balance"), stretch_to.alias("_to"))
    days = active.select("account", "day", "day_amount", "close_balance",
                         F.explode(F.sequence("day", "_to")).alias("bill_date"))
    movement = F.when(F.col("bill_date") == F.col("day"), F.col("day_amount")).otherwise(F.lit(0).cast("bigint"))
    return days.select("account", "bill_date", movement.alias("day_amount"), "close_balance")


def account_totals(spark: SparkSession, root: str) -> DataFrame:
    """Final rolling-reduce result per account: entry count and balance."""
    return L.account_totals(_entries(spark, root)).select("account", "entries", "balance")


def restatement_impact(spark: SparkSession, root: str, span: int = L.DEFAULT_SPAN) -> DataFrame:
    """Per account: back-dated entries, entries whose balance restatement changed, largest change."""
    both = L.balances(_entries(spark, root), span, day_close=None, expected=_records(spark, root))
    diff = F.abs(F.col("balance") - F.col("arrival_balance"))
    return both.groupBy("account").agg(
        F.count_if(F.col("created_on") != F.col("bill_date")).alias("backdated"),
        F.count_if(diff != 0).alias("changed"),
        F.coalesce(F.max(F.when(diff != 0, diff)), F.lit(0).cast("bigint")).alias("max_abs_change"))


def monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly statement per account by bill month: opening, inflow, outflow, closing."""
    entries = L.distinct_entries(_entries(spark, root))
    month = compact_day(F.expr("bill_date div 100 * 100 + 1"))
    monthly = (entries.withColumn("month", month).groupBy("account", "month")
               .agg(F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), F.lit(0).cast("bigint"))
                    .alias("inflow"),
                    F.coalesce(F.sum(F.when(F.col("amount") < 0, F.col("amount"))), F.lit(0).cast("bigint"))
                    .alias("outflow"),
                    F.count(F.lit(1)).alias("entries")))
    before = Window.partitionBy("account").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.coalesce(F.sum(F.col("inflow") + F.col("outflow")).over(before), F.lit(0).cast("bigint"))
    return (monthly.withColumn("opening", opening)
            .select("account", "month", "opening", "inflow", "outflow",
                    (F.col("opening") + F.col("inflow") + F.col("outflow")).alias("closing"), "entries"))


def backdated_daily_share(spark: SparkSession, root: str) -> DataFrame:
    """Per creation day: entries, back-dated ones and future-dated ones."""
    entries = L.distinct_entries(_entries(spark, root))
    return entries.groupBy("created_on").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("bill_date") < F.col("created_on")).alias("backdated"),
        F.count_if(F.col("bill_date") > F.col("created_on")).alias("future_dated"))


def amount_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th/90th/99th amount percentiles per account (mergeable sketches).

    ``percentile_approx`` keeps a bounded sketch per group and merges partial sketches,
    so a hot account is summarised map-side instead of being gathered in one task. The
    rank error is at most ``n / accuracy``.
    """
    entries = L.distinct_entries(_entries(spark, root))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (entries.groupBy("account").agg(F.count(F.lit(1)).alias("entries"), q.alias("q"))
            .select("account", "entries", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def restate_by_batch(spark: SparkSession, root: str, first_month: str = BATCH_FIRST_MONTH,
                     last_month: str = BATCH_LAST_MONTH, span: int = L.DEFAULT_SPAN) -> DataFrame:
    """Stored restated balances after each monthly batch of arrivals.

    An entry delivered in month m is part of every batch from m on; each batch's ledger is
    the restated running sum over what had been delivered by its end. Entries are fanned
    out to their batches and the skew-safe balance runs keyed by (batch_month, account).
    """
    entries = _entries(spark, root, "msg_ts")
    delivered = F.trunc(utc_day(F.col("msg_ts")), "month")
    first, last = F.to_date(F.lit(first_month)), F.to_date(F.lit(last_month))
    fanned = (entries.where(delivered <= last)
              .withColumn("batch_month", F.explode(F.sequence(F.greatest(delivered, first), last,
                                                              F.expr("INTERVAL 1 MONTH"))))
              .drop("msg_ts"))
    months = (int(last_month[:4]) - int(first_month[:4])) * 12 + int(last_month[5:7]) - int(first_month[5:7]) + 1
    out = L.balances(fanned, span, keys=("batch_month", "account"), arrival=None, day_close=None,
                     expected=_records(spark, root) * months)
    return out.select("batch_month", "account", "seq", "balance")


def top_accounts_by_balance(spark: SparkSession, root: str, n: int = TOP_ACCOUNTS) -> DataFrame:
    """The ``n`` accounts with the highest final balance (ties by account)."""
    totals = L.account_totals(_entries(spark, root))
    top = totals.orderBy(F.col("balance").desc(), F.col("account").asc()).limit(n)
    w = Window.orderBy(F.col("balance").desc(), F.col("account").asc())
    return top.select(F.row_number().over(w).alias("rk"), "account", "balance")


def daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per bill date across accounts: entries, active accounts, inflow, outflow and net."""
    entries = L.distinct_entries(_entries(spark, root))
    inflow = F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), F.lit(0).cast("bigint"))
    outflow = F.coalesce(F.sum(F.when(F.col("amount") < 0, F.col("amount"))), F.lit(0).cast("bigint"))
    return (entries.groupBy("bill_date")
            .agg(F.count(F.lit(1)).alias("entries"), F.countDistinct("account").alias("accounts"),
                 inflow.alias("inflow"), outflow.alias("outflow"))
            .withColumn("net", F.col("inflow") + F.col("outflow")))


# ---------------------------------------------------------------------------------------
# The same results as SQL (DuckDB dialect) over the landed tables; the tests compare them.

VALID_ENTRIES_SQL = """
WITH d AS (SELECT DISTINCT msg_offset, msg_partition, msg_ts, value FROM fund_entries),
p AS (SELECT *, string_split(value, ',') AS f FROM d WHERE value IS NOT NULL),
v AS (
  SELECT msg_offset AS seq, msg_partition, msg_ts, f[1] AS account,
         TRY_CAST(f[2] AS INTEGER) AS created_on, TRY_CAST(f[3] AS INTEGER) AS bill_date,
         TRY_CAST(f[4] AS BIGINT) AS amount
  FROM p
  WHERE len(f) >= 4
    AND regexp_full_match(f[2], '-?[0-9]+') AND regexp_full_match(f[3], '-?[0-9]+')
    AND regexp_full_match(f[4], '-?[0-9]+')
    AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
    AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL)
"""

ENTRY_PARSE_SQL = VALID_ENTRIES_SQL + """
SELECT seq AS msg_offset, msg_partition, msg_ts, account, created_on, bill_date, amount FROM v
"""

ENTRY_REJECTS_SQL = """
WITH d AS (SELECT DISTINCT msg_offset, msg_partition, value FROM fund_entries),
p AS (SELECT *, string_split(value, ',') AS f FROM d)
SELECT msg_offset, msg_partition, value,
  CASE WHEN value IS NULL OR value = '' THEN 'empty'
       WHEN len(f) < 4 THEN 'too_few_fields'
       ELSE 'bad_number' END AS reason
FROM p
WHERE value IS NULL OR len(f) < 4
   OR NOT (regexp_full_match(f[2], '-?[0-9]+') AND regexp_full_match(f[3], '-?[0-9]+')
           AND regexp_full_match(f[4], '-?[0-9]+')
           AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
           AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL)
"""

ARRIVAL_BALANCE_SQL = VALID_ENTRIES_SQL + """
SELECT account, seq, created_on, bill_date, amount,
  CAST(sum(amount) OVER (PARTITION BY account ORDER BY seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS balance
FROM v
"""

RESTATED_BALANCE_SQL = VALID_ENTRIES_SQL + """
SELECT account, seq, created_on, bill_date, amount,
  CAST(sum(amount) OVER (PARTITION BY account ORDER BY bill_date, seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS balance,
  CAST(sum(amount) OVER (PARTITION BY account ORDER BY bill_date
       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS day_close_balance
FROM v
"""

BACKDATED_ENTRIES_SQL = VALID_ENTRIES_SQL + """
SELECT account, seq, created_on, bill_date, amount FROM v WHERE created_on <> bill_date
"""

EXPIRING_BALANCE_SQL = VALID_ENTRIES_SQL + """
, n AS (SELECT *, row_number() OVER (PARTITION BY account ORDER BY seq) AS n FROM v)
SELECT account, seq, created_on, bill_date, amount,
  CAST(sum(amount) OVER (PARTITION BY account, (n - 1) // 101 ORDER BY seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS balance
FROM n
"""

DAY_CLOSE_SQL = VALID_ENTRIES_SQL + """
, t AS (SELECT account, bill_date, count(*) AS entries, CAST(sum(amount) AS BIGINT) AS day_amount
        FROM v GROUP BY account, bill_date)
SELECT account, bill_date, entries, day_amount,
  CAST(sum(day_amount) OVER (PARTITION BY account ORDER BY bill_date) AS BIGINT) AS close_balance
FROM t
"""

OVERDRAWN_DAYS_SQL = VALID_ENTRIES_SQL + """
, t AS (SELECT account, bill_date, sum(amount) AS day_amount FROM v GROUP BY account, bill_date),
c AS (SELECT account, bill_date,
        CAST(sum(day_amount) OVER (PARTITION BY account ORDER BY bill_date) AS BIGINT) AS close_balance FROM t)
SELECT * FROM c WHERE close_balance < 0
"""

DAILY_BALANCE_SPINE_SQL = VALID_ENTRIES_SQL + """
, t AS (SELECT account, strptime(CAST(bill_date AS VARCHAR), '%Y%m%d')::DATE AS day,
               sum(amount) AS day_amount FROM v GROUP BY ALL),
b AS (SELECT account, min(day) AS first, max(day) AS last FROM t GROUP BY account),
s AS (SELECT account, CAST(unnest(generate_series(first, greatest(last, DATE '2024-06-30'),
                                                   INTERVAL 1 DAY)) AS DATE) AS day FROM b)
SELECT s.account, s.day AS bill_date, CAST(coalesce(t.day_amount, 0) AS BIGINT) AS day_amount,
  CAST(sum(coalesce(t.day_amount, 0)) OVER (PARTITION BY s.account ORDER BY s.day) AS BIGINT) AS close_balance
FROM s LEFT JOIN t ON s.account = t.account AND s.day = t.day
"""

ACCOUNT_TOTALS_SQL = VALID_ENTRIES_SQL + """
SELECT account, count(*) AS entries, CAST(sum(amount) AS BIGINT) AS balance FROM v GROUP BY account
"""

RESTATEMENT_IMPACT_SQL = VALID_ENTRIES_SQL + """
, b AS (SELECT account, created_on, bill_date,
          sum(amount) OVER (PARTITION BY account ORDER BY seq ROWS UNBOUNDED PRECEDING) AS arrival,
          sum(amount) OVER (PARTITION BY account ORDER BY bill_date, seq ROWS UNBOUNDED PRECEDING) AS restated
        FROM v)
SELECT account, count(*) FILTER (WHERE created_on <> bill_date) AS backdated,
  count(*) FILTER (WHERE arrival <> restated) AS changed,
  CAST(coalesce(max(abs(arrival - restated)), 0) AS BIGINT) AS max_abs_change
FROM b GROUP BY account
"""

MONTHLY_SUMMARY_SQL = VALID_ENTRIES_SQL + """
, m AS (SELECT account, strptime(CAST(bill_date // 100 * 100 + 1 AS VARCHAR), '%Y%m%d')::DATE AS month,
          CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS BIGINT) AS inflow,
          CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS BIGINT) AS outflow,
          count(*) AS entries
        FROM v GROUP BY ALL)
SELECT account, month,
  CAST(coalesce(sum(inflow + outflow) OVER (PARTITION BY account ORDER BY month
       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS opening,
  inflow, outflow,
  CAST(sum(inflow + outflow) OVER (PARTITION BY account ORDER BY month) AS BIGINT) AS closing,
  entries
FROM m
"""

BACKDATED_DAILY_SHARE_SQL = VALID_ENTRIES_SQL + """
SELECT created_on, count(*) AS entries,
  count(*) FILTER (WHERE bill_date < created_on) AS backdated,
  count(*) FILTER (WHERE bill_date > created_on) AS future_dated
FROM v GROUP BY created_on
"""

RESTATE_BY_BATCH_SQL = VALID_ENTRIES_SQL + """
, months AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-06-01', INTERVAL 1 MONTH)) AS DATE) AS m),
f AS (SELECT m AS batch_month, v.* FROM months JOIN v
      ON CAST(v.msg_ts AT TIME ZONE 'UTC' AS TIMESTAMP) < CAST(m + INTERVAL 1 MONTH AS TIMESTAMP))
SELECT batch_month, account, seq,
  CAST(sum(amount) OVER (PARTITION BY batch_month, account ORDER BY bill_date, seq
       ROWS UNBOUNDED PRECEDING) AS BIGINT) AS balance
FROM f
"""

TOP_ACCOUNTS_BY_BALANCE_SQL = VALID_ENTRIES_SQL + """
, t AS (SELECT account, CAST(sum(amount) AS BIGINT) AS balance FROM v GROUP BY account),
r AS (SELECT CAST(row_number() OVER (ORDER BY balance DESC, account ASC) AS INTEGER) AS rk, account, balance FROM t)
SELECT * FROM r WHERE rk <= 100
"""

DAILY_TOTALS_SQL = VALID_ENTRIES_SQL + """
SELECT bill_date, count(*) AS entries, count(DISTINCT account) AS accounts,
  CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS BIGINT) AS inflow,
  CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS BIGINT) AS outflow,
  CAST(coalesce(sum(amount), 0) AS BIGINT) AS net
FROM v GROUP BY bill_date
"""


def balance_job(spark: SparkSession, root: str, target: str | None = None,
                checkpoint: str | None = None) -> DataFrame:
    """End-to-end streaming ledger over the landed topic; returns the stored ledger.

    Reads ``fund_entries`` as a stream, quarantines malformed lines, writes back-dated
    entries to a side table and upserts the restated ledger on (account, seq).
    """
    from ..session import fresh_dir
    from ..sources.tables import table_path, table_stream_path
    from ..streaming.ledger_job import run_ledger_job, stored_ledger

    target = target or fresh_dir(spark, "ledger_job")
    checkpoint = checkpoint or f"{target}/_checkpoint"
    schema = spark.read.parquet(table_path(root, TABLE)).schema
    run_ledger_job(spark, table_stream_path(root, TABLE), target, checkpoint, schema=schema)
    return stored_ledger(spark, target)


BALANCE_JOB_SQL = VALID_ENTRIES_SQL + """
SELECT account, seq, created_on, bill_date, amount,
  CAST(sum(amount) OVER (PARTITION BY account ORDER BY bill_date, seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS balance,
  created_on <> bill_date AS backdated
FROM v
"""


REPLAY_START = "2024-04-01T00:00:00Z"


def topic_replay(spark: SparkSession, root: str, start: str = REPLAY_START, target: str | None = None) -> DataFrame:
    """Consume the ledger topic as raw text records from a point in time.

    Every partition starts at its first record at or after ``start``; a restart with the
    same ``target`` goes on after the last record consumed. Redelivered records count once.
    """
    from ..session import fresh_dir
    from ..sources.tables import table_path, table_stream_path
    from ..streaming.jobs import read_batches, run_batches
    from ..streaming.runner import file_topic

    target = target or fresh_dir(spark, "topic_replay")
    schema = spark.read.parquet(table_path(root, TABLE)).schema
    stream = file_topic(spark, table_stream_path(root, TABLE), schema)
    records = stream.where(F.col("msg_ts") >= F.lit(start).cast("timestamp")).select("msg_offset", "msg_partition", "value")
    run_batches(records, target, f"{target}/_checkpoint", lambda batch: {"records": batch})
    return read_batches(spark, target, "records", ["msg_offset"])


TOPIC_REPLAY_SQL = """
SELECT DISTINCT msg_offset, msg_partition, value FROM fund_entries
WHERE msg_ts >= TIMESTAMPTZ '2024-04-01 00:00:00+00'
"""
