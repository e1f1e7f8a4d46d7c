"""The streaming ledger: stored entries and day totals, from which balances are formed when read.

Per micro-batch (``foreachBatch``) the job writes, below ``stream=<id>/batch=<id>`` of each table:

* ``rejects``: malformed lines with offset and raw value;
* ``backdated``: new entries whose bill date differs from their creation date (they also count
  in the balances);
* ``entries``: the valid entries that are not stored yet, by month of their bill date;
* ``totals``: what these add to the total of each account and bill date.

A balance is the sum of the totals of earlier days plus the entries of the same day up to
this one. So a back-dated entry changes one day's total and thereby every later balance of
its account, and what a batch writes follows the batch, however long the history is.

Replays are harmless: a batch overwrites its own folders only, and an entry delivered again,
in whatever batch or stream, is not stored a second time. To find such entries the job reads
just the offsets of the batch's own range and months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import ledger as L
from ..operators.ingest import REASON
from ..sources.tables import read_if_present
from .runner import batch_folder, file_topic, run, stream_id

LEDGER_COLUMNS = [*L.ENTRY_COLUMNS, "balance", "backdated"]
ENTRY_SCHEMA = ("account string, seq bigint, created_on int, bill_date int, amount bigint, "
                "stream string, batch bigint, bill_month int")
TOTAL_SCHEMA = "account string, bill_date int, amount bigint, entries bigint, stream string, batch bigint"
FIRST_DAY, LAST_DAY = 19000101, 21001231


def bill_month(bill_date: Column) -> Column:
    """The month (``yyyyMM``) that an entry is stored under; dates far off share one folder at each end."""
    return (F.when(bill_date < FIRST_DAY, 0).when(bill_date > LAST_DAY, 999999)
            .otherwise(F.floor(bill_date / 100)).cast("int"))


def _entries(spark: SparkSession, target: str) -> DataFrame:
    return read_if_present(spark, f"{target.rstrip('/')}/entries", ENTRY_SCHEMA)


def _totals(spark: SparkSession, target: str) -> DataFrame:
    return read_if_present(spark, f"{target.rstrip('/')}/totals", TOTAL_SCHEMA)


def new_entries(batch_entries: DataFrame, stored: DataFrame) -> DataFrame:
    """The entries of a batch, once each, that are not among the ``stored`` ones; adds ``bill_month``."""
    entries = L.distinct_entries(batch_entries).withColumn("bill_month", bill_month(F.col("bill_date")))
    # Copies don't change the ranges, so these need no second pass of removing them.
    month = bill_month(F.col("bill_date"))
    low, high, first, last = batch_entries.agg(F.min("seq"), F.max("seq"), F.min(month), F.max(month)).first()
    if low is None:
        return entries
    # Copies have the same offset and month, so files and row groups outside both ranges are skipped.
    known = stored.where(F.col("seq").between(low, high) & F.col("bill_month").between(first, last))
    return entries.join(known.select("seq"), on="seq", how="left_anti")


class LedgerBatchWriter:
    """``foreachBatch`` callback writing the four tables of the ledger."""

    def __init__(self, target: str):
        self.target = target.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        folder = {name: batch_folder(batch, batch_id, self.target, name)
                  for name in ("rejects", "backdated", "entries", "totals")}
        stream = stream_id(batch)
        # Parsed once and kept while the outputs are written.
        lines = L.ledger_lines(batch, keep=("msg_partition",)).persist()
        fresh = None
        try:
            (lines.where(F.col(REASON).isNotNull())
             .select(F.col("seq").alias("msg_offset"), "msg_partition", "value", REASON)
             .write.mode("overwrite").parquet(folder["rejects"]))
            entries = lines.where(F.col(REASON).isNull()).select(*L.ENTRY_COLUMNS)
            # What an earlier attempt at this batch has stored doesn't count as stored.
            others = _entries(batch.sparkSession, self.target).where(
                ~((F.col("stream") == stream) & (F.col("batch") == batch_id)))
            fresh = new_entries(entries, others).persist()
            # Before the entries: what is stored as an entry is never looked at again.
            (fresh.where(F.col("created_on") != F.col("bill_date")).select(*L.ENTRY_COLUMNS).hint("rebalance")
             .write.mode("overwrite").parquet(folder["backdated"]))
            # Few files for each month, but a month of many entries is split.
            (fresh.select(*L.ENTRY_COLUMNS, "bill_month").hint("rebalance", "bill_month")
             .write.mode("overwrite").partitionBy("bill_month").parquet(folder["entries"]))
            (fresh.groupBy("account", "bill_date")
             .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("entries"))
             .write.mode("overwrite").parquet(folder["totals"]))
        finally:
            if fresh is not None:
                fresh.unpersist()
            lines.unpersist()


def run_ledger_job(spark: SparkSession, source, target: str, checkpoint: str, schema=None,
                   max_files_per_trigger: int | None = None, available_now: bool = True,
                   base_path: str | None = None):
    """Run the ledger job.

    ``source`` is either a path of landed ``fund_entries`` files or a streaming DataFrame
    with ``msg_offset``, ``msg_partition`` and ``value`` (for example
    :func:`tallyflow.streaming.runner.kafka_topic`). With ``available_now=False`` the job
    keeps running on the default trigger. One job writes to a target at a time.
    """
    if isinstance(source, DataFrame):
        stream = source
    else:
        schema = schema or spark.read.parquet(source).schema
        stream = file_topic(spark, source, schema, max_files_per_trigger, base_path)
    writer = stream.select("msg_offset", "msg_partition", "value").writeStream \
        .foreachBatch(LedgerBatchWriter(target))
    return run(writer, checkpoint, available_now)


def stored_ledger(spark: SparkSession, target: str, first: int | None = None, last: int | None = None,
                  span: int = L.DEFAULT_SPAN) -> DataFrame:
    """Every stored entry with its balance, back-dated entries in their place.

    With ``first`` or ``last`` (``yyyyMMdd``), only the entries of these bill dates: earlier
    ones are read as day totals, and the files of other months not at all.
    """
    entries = _entries(spark, target)
    if first is not None:
        entries = entries.where((F.col("bill_date") >= first) & (F.col("bill_month") >= bill_month(F.lit(first))))
    if last is not None:
        entries = entries.where((F.col("bill_date") <= last) & (F.col("bill_month") <= bill_month(F.lit(last))))
    if first is None and last is None:  # the day totals know it, in fewer rows than there are entries
        expected = _totals(spark, target).agg(F.sum("entries")).first()[0] or 0
    else:
        expected = entries.count()
    ledger = L.balances(entries.select(*L.ENTRY_COLUMNS), span, arrival=None, day_close=None, expected=expected)
    if first is not None:
        opening = (_totals(spark, target).where(F.col("bill_date") < first)
                   .groupBy("account").agg(F.sum("amount").alias("_open")))
        ledger = (ledger.join(opening, on="account", how="left")
                  .withColumn("balance", F.col("balance") + F.coalesce("_open", F.lit(0))))
    return L.backdated_flag(ledger).select(*LEDGER_COLUMNS)


def stored_day_close(spark: SparkSession, target: str) -> DataFrame:
    """``account, bill_date, entries, day_amount, close_balance`` from the stored day totals alone."""
    days = _totals(spark, target).groupBy("account", "bill_date").agg(
        F.sum("entries").alias("entries"), F.sum("amount").alias("day_amount"))
    upto = Window.partitionBy("account").orderBy("bill_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("close_balance", F.sum("day_amount").over(upto))


def side_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The ``rejects`` or ``backdated`` side output across batches, one row per offset."""
    key = "msg_offset" if name == "rejects" else "seq"
    return spark.read.parquet(f"{target.rstrip('/')}/{name}").drop("stream", "batch").dropDuplicates([key])
