"""Account jobs and previous values over several micro-batches, restarts and repeated runs.

All rows are made up for the tests.
"""

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from tallyflow.operators.running import ordered_row_number
from tallyflow.operators.transforms import project
from tallyflow.plans import accounts
from tallyflow.sinks.upsert_log import upsert_log_sink
from tallyflow.streaming.runner import file_topic, run
from tallyflow.streaming.running import PreviousValueWriter, summed_rows
from tallyflow.streaming.top_n import TopNBatchWriter


def rows_of(df, *columns):
    return sorted((tuple(row) for row in df.select(*columns).collect()), key=str)


def test_previous_values_go_on_across_batches_and_restarts(spark):
    rng = random.Random(11)
    rows = [(i, rng.choice(("a", "a", "b", None)), rng.choice((None, 1, 2))) for i in range(120)]
    schema = "at long, key string, amount long"
    want, seen, first = [], {}, {}
    for at, key, amount in rows:
        first.setdefault(key, amount)
        want.append((at, seen.get(key), first[key]))
        seen[key] = amount
    land_dir, target = tempfile.mkdtemp(prefix="previous-land-"), tempfile.mkdtemp(prefix="previous-")
    writer = PreviousValueWriter(target, ["key"], "at", "amount", "previous", "first", F.expr("at div 10"))
    for name, begin, end in (("0", 0, 55), ("1", 50, 120)):  # five rows come again, and each run is a restart
        spark.createDataFrame(rows[begin:end] * 2, schema).coalesce(1).write.parquet(os.path.join(land_dir, name))
        stream = file_topic(spark, land_dir + "/*", spark.createDataFrame([], schema).schema, 1)
        run(stream.writeStream.foreachBatch(writer), f"{target}/_cp")
        assert rows_of(summed_rows(spark, target), "at", "previous", "first") == sorted(want[:end], key=str)


def test_overdrafts_open_clear_and_stay_open(spark):
    balances = [("a", 0, None, -5), ("a", 1, -5, -9), ("a", 2, -9, 0), ("a", 3, 0, -1), ("b", 4, None, 3), ("b", 5, 3, -2), ("b", 30, -2, 7)]
    rows = [(account, seq, dt.datetime(2024, 1, 1, 0, seq), previous, balance) for account, seq, previous, balance in balances]
    found = accounts.overdrafts(spark.createDataFrame(rows, "account string, seq long, msg_ts timestamp, previous long, balance long"), span=2)
    assert rows_of(found, "account", "start_seq", "end_seq", "lowest_balance") == [("a", 0, 2, -9), ("a", 3, None, -1), ("b", 5, 30, -2)]


def test_issued_statements_never_change(spark):
    def totals(*rows):
        schema = "account string, seq long, created_on int, bill_date int, amount long, msg_ts timestamp"
        return accounts.month_totals(spark.createDataFrame([(a, i, d, d, n, ts) for i, (a, d, n, ts) in enumerate(rows)], schema), [202312, 202401])

    target = tempfile.mkdtemp(prefix="statements-") + "/issued"
    first = ("a", 20231205, 10, dt.datetime(2023, 12, 5))
    early = accounts.issue_statements(totals(first).where("in_time = 0"), target, [202312])
    assert rows_of(early, "account", "month", "issued_close") == [("a", dt.date(2023, 12, 1), 10)]
    late = ("a", 20231299, 5, dt.datetime(2023, 12, 31, 23))  # in time by its date, but the month has been issued
    both = accounts.issue_statements(totals(first, late), target, [202312, 202401])
    assert rows_of(both, "month", "issued_close") == [(dt.date(2023, 12, 1), 10), (dt.date(2024, 1, 1), 15)]


def test_row_numbers_of_one_value_shared_by_most_rows(spark):
    rows = [(i, None if i % 7 == 0 else "same", i % 3) for i in range(500)]
    table = spark.createDataFrame(rows, "id long, day string, part int").repartition(5)
    order = [F.col("day").asc_nulls_first(), F.col("part").desc(), F.col("id")]
    want = sorted(rows, key=lambda row: (row[1] is not None, -row[2], row[0]))
    assert [tuple(row) for row in ordered_row_number(table, order).orderBy("rk").collect()] == [(*row, i + 1) for i, row in enumerate(want)]
    assert ordered_row_number(table.limit(0), order).count() == 0


def test_published_rank_messages_lead_to_the_final_ranking(spark):
    folder = tempfile.mkdtemp(prefix="ranks-")
    batches = [[(5, 50), (6, 60)], [(1, 10), (7, 70)], [(2, 55), (1, 10)], [(9, 99)]]
    sent = iter(range(len(batches)))
    writer = TopNBatchWriter(f"{folder}/target", lambda: [F.col("amount")], 3, "id", ["amount"],
                             publish=lambda messages: upsert_log_sink(messages, f"{folder}/log/part={next(sent)}"))
    for batch_id, rows in enumerate(batches):
        writer(spark.createDataFrame(rows, "id long, amount long"), batch_id)
    log = spark.read.parquet(f"{folder}/log")
    assert rows_of(log.groupBy("key").agg(F.max_by("value", "part").alias("value")), "key", "value") == [("1", "10"), ("2", "50"), ("3", "55")]
    assert log.count() == 2 + 3 + 1


def test_project_takes_columns_and_expressions(spark):
    people = spark.createDataFrame([("Ida", 3)], "name string, age int")
    assert tuple(project(people, "upper(name) AS name", (F.col("age") + 1).alias("next"), "age").first()) == ("IDA", 4, 3)
