"""The fund ledger: running balances, back-dated restatement and statements.

Entries are ``(account, seq, created_on, bill_date, amount)`` where ``seq`` is the unique
arrival position (the topic offset) and dates are ``yyyyMMdd`` integers.

Balances come in two orders:

* arrival balance: the sum of the account's entries with ``seq <=`` this one, as a keyed
  running state emits it;
* restated balance: the sum over the account's entries ordered by ``(bill_date, seq)``,
  so a back-dated entry lands at its business date and shifts every later balance.

Scale design. One account may hold a large share of all entries, so nothing is windowed
over a whole account. Entries are hash-partitioned once on ``(account, seq div span)``,
where ``span`` bounds the rows of one block (offsets are unique per account's partition,
so a block holds at most ``span`` entries). Redelivered copies are removed inside that
partitioning (copies share the offset, hence the block). A small table with one row per
``(account, block, bill_date)`` yields every offset needed by both orders:

* arrival offset: totals of earlier blocks;
* restated offset: totals of earlier ``(bill_date, block)`` pairs;
* day close: totals of all pairs with ``bill_date <=`` the row's bill date.

The row-level windows then run per ``(account, block)`` or ``(account, block, bill_date)``,
which the one shuffle already satisfies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ingest import REASON, parse_ledger_lines
from .running import CURRENT, UNBOUNDED

DEFAULT_SPAN = 1 << 20
#: About as many entries as one task gets, if their number is known.
ENTRIES_PER_TASK = 1 << 18
ENTRY_COLUMNS = ["account", "seq", "created_on", "bill_date", "amount"]


def ledger_lines(raw: DataFrame, value: str = "value", offset: str = "msg_offset",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse topic records into entry columns plus ``reason`` (NULL for a valid entry)."""
    parsed = parse_ledger_lines(raw.select(offset, value, *keep), value)
    return parsed.select(F.col(offset).alias("seq"), *keep, "account", "created_on", "bill_date",
                         "amount", value, REASON)


def valid_entries(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid ledger entries, copies not yet removed: ``ENTRY_COLUMNS`` plus ``keep``."""
    parsed = ledger_lines(raw, keep=keep)
    return parsed.where(F.col(REASON).isNull()).select(*ENTRY_COLUMNS, *keep)


def distinct_entries(entries: DataFrame) -> DataFrame:
    """One row per ``seq``; redelivered copies are identical, so any copy will do."""
    return entries.dropDuplicates(["seq"])


def backdated_flag(entries: DataFrame, out: str = "backdated") -> DataFrame:
    """Flag entries whose bill date differs from the creation date (earlier or later).

    Flagged entries are copied to the side output; they still count in every balance.
    """
    return entries.withColumn(out, F.col("created_on") != F.col("bill_date"))


def _dealt(rows: DataFrame, expected: int, *keys: str) -> DataFrame:
    """Rows hash-partitioned on ``keys``, over more tasks the more are ``expected``.

    Without a number Spark merges partitions until there is about one for each core, so a
    task's memory would grow with the table.
    """
    if expected <= ENTRIES_PER_TASK:
        return rows.repartition(*keys)
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(usual, -(-expected // ENTRIES_PER_TASK)), *keys)


def blocked_entries(entries: DataFrame, span: int = DEFAULT_SPAN,
                    keys: tuple[str, ...] = ("account",), expected: int = 0) -> DataFrame:
    """Entries hash-partitioned on ``(keys, seq div span)`` with copies removed.

    Adds ``_gk`` (the keys as one struct) and ``_sblk`` (the block). Both are non-nullable
    and every other column travels inside one struct through the exchange, so the
    branches that read this table (block totals and row-level windows) need exactly the
    same shuffle and Spark reuses it instead of scanning and shuffling twice.
    """
    others = [c for c in entries.columns if c != "seq"]
    packed = entries.select(
        F.struct(*keys).alias("_gk"), "seq",
        F.coalesce(F.expr(f"seq div {int(span)}"), F.lit(0).cast("bigint")).alias("_sblk"),
        F.struct(*others).alias("_row"))
    part = _dealt(packed, expected, "_gk", "_sblk").distinct()  # copies are identical
    return part.select("_gk", "_sblk", "seq", "_row.*")


def balances(entries: DataFrame, span: int = DEFAULT_SPAN, keys: tuple[str, ...] = ("account",),
             arrival: str | None = "arrival_balance", restated: str | None = "balance",
             day_close: str | None = "day_close_balance", number: str | None = None,
             expected: int = 0) -> DataFrame:
    """Arrival balance, restated balance and day-close balance of every entry.

    ``keys`` is the account key (extra leading keys, such as a batch id, are allowed).
    ``number`` optionally names the entry's 1-based position in its account's arrival
    order. Pass ``None`` for an output that is not needed. Copies of one ``seq`` are removed.
    ``expected`` is roughly how many entries there are; large tables need it to spread them.

    The offsets of one block travel as a map keyed by bill date, so the join back to the
    entries is on exactly the partitioning keys and the large side is not shuffled again.
    """
    part = blocked_entries(entries, span, tuple(keys), expected)
    pair = part.groupBy("_gk", "_sblk", "bill_date").agg(F.sum("amount").alias("_pair_sum"),
                                                         F.count(F.lit(1)).alias("_pair_n"))
    by_key = Window.partitionBy("_gk")
    restated_off = F.sum("_pair_sum").over(by_key.orderBy("bill_date", "_sblk").rowsBetween(UNBOUNDED, -1))
    close = F.sum("_pair_sum").over(by_key.orderBy("bill_date").rangeBetween(UNBOUNDED, CURRENT))
    earlier_blocks = by_key.orderBy("_sblk").rangeBetween(UNBOUNDED, -1)
    arrival_off = F.sum("_pair_sum").over(earlier_blocks)
    number_off = F.sum("_pair_n").over(earlier_blocks)
    pair_offsets = pair.select("_gk", "_sblk", "bill_date", restated_off.alias("r"), close.alias("c"),
                               arrival_off.alias("a"), number_off.alias("n"))
    block_offsets = (pair_offsets.groupBy("_gk", "_sblk")
                     .agg(F.first("a").alias("_off_arrival"), F.first("n").alias("_off_number"),
                          F.map_from_entries(F.collect_list(F.struct("bill_date", F.struct("r", "c"))))
                          .alias("_by_day")))
    # Only the row's own day goes on into the windows' sorts, not the map.
    rows = (part.join(block_offsets, on=["_gk", "_sblk"], how="left")
            .withColumn("_at_day", F.element_at("_by_day", F.col("bill_date"))).drop("_by_day"))
    at_day = F.col("_at_day")
    outs = {}
    if restated:
        w = Window.partitionBy("_gk", "_sblk", "bill_date").orderBy("seq").rowsBetween(UNBOUNDED, CURRENT)
        outs[restated] = F.coalesce(at_day["r"], F.lit(0)) + F.sum("amount").over(w)
    if day_close:
        outs[day_close] = at_day["c"]
    if arrival:
        w = Window.partitionBy("_gk", "_sblk").orderBy("seq").rowsBetween(UNBOUNDED, CURRENT)
        outs[arrival] = F.coalesce(F.col("_off_arrival"), F.lit(0)) + F.sum("amount").over(w)
    if number:
        w = Window.partitionBy("_gk", "_sblk").orderBy("seq")
        outs[number] = F.coalesce(F.col("_off_number"), F.lit(0)) + F.row_number().over(w)
    return rows.withColumns(outs).drop("_gk", "_sblk", "_off_arrival", "_off_number", "_at_day")


def entry_numbers(entries: DataFrame, span: int = DEFAULT_SPAN, out: str = "n", expected: int = 0) -> DataFrame:
    """Number each account's distinct entries 1, 2, ... in ``seq`` order, skew-safely."""
    return balances(entries, span, arrival=None, restated=None, day_close=None, number=out, expected=expected)


def expiring_balance(entries: DataFrame, max_events: int, span: int = DEFAULT_SPAN,
                     out: str = "balance", expected: int = 0) -> DataFrame:
    """Running balance whose state is cleared after every ``max_events`` entries of an account.

    Entry ``n`` (1-based, arrival order) belongs to block ``(n - 1) div max_events``; the
    balance sums the account's entries of that block up to this one. Blocks hold at most
    ``max_events`` rows, so the second window is evenly spread whatever the key skew.
    """
    numbered = entry_numbers(entries, span, expected=expected)
    block = F.expr(f"(n - 1) div {int(max_events)}")
    w = Window.partitionBy("account", "_eblk").orderBy("seq").rowsBetween(UNBOUNDED, CURRENT)
    return (_dealt(numbered.withColumn("_eblk", block), expected, "account", "_eblk")
            .withColumn(out, F.sum("amount").over(w))
            .drop("_eblk", "n"))


def day_totals(entries: DataFrame) -> DataFrame:
    """Per (account, bill_date): entries and day amount, from distinct entries."""
    return (distinct_entries(entries).groupBy("account", "bill_date")
            .agg(F.count(F.lit(1)).alias("entries"), F.sum("amount").alias("day_amount")))


def day_close(entries: DataFrame) -> DataFrame:
    """Closing balance per account and bill date: all entries with ``bill_date <=`` that day.

    Aggregates to one row per account and day before the window, so a hot account's
    window holds one row per day rather than one per entry.
    """
    totals = day_totals(entries)
    w = Window.partitionBy("account").orderBy("bill_date").rowsBetween(UNBOUNDED, CURRENT)
    return totals.withColumn("close_balance", F.sum("day_amount").over(w))


def account_totals(entries: DataFrame) -> DataFrame:
    """Final rolling-reduce per account: entry count and balance (partial aggregation)."""
    return (distinct_entries(entries).groupBy("account")
            .agg(F.count(F.lit(1)).alias("entries"), F.sum("amount").alias("balance")))
