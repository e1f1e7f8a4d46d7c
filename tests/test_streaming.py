"""Streams equal their batch forms across micro-batches, restarts and replays.

Input topics are landed as several Parquet files built from made-up rows, one micro-batch
per file.
"""

import os
import random
import tempfile

from pyspark.sql import functions as F

from tallyflow.operators import ledger as L
from tallyflow.plans import bills, companies
from tallyflow.streaming.ledger_job import (LedgerBatchWriter, run_ledger_job, side_table, stored_day_close,
                                            stored_ledger)
from tallyflow.streaming.runner import file_topic, run

from .oracle import data_root


def land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_ledger_stream_equals_batch_across_restart_and_replay(spark):
    root = data_root("sf0.01")
    raw = spark.read.parquet(f"{root}/fund_entries.parquet")
    months = [r.m for r in raw.select(F.month("msg_ts").alias("m")).distinct().orderBy("m").collect()]
    land_dir = tempfile.mkdtemp(prefix="ledger-land-")
    target = tempfile.mkdtemp(prefix="ledger-target-")
    checkpoint = os.path.join(target, "_checkpoint")
    half = len(months) // 2
    for m in months[:half]:
        land(raw.where(F.month("msg_ts") == m), land_dir, f"m={m:02d}")
    run_ledger_job(spark, land_dir + "/*", target, checkpoint, schema=raw.schema, max_files_per_trigger=1)
    for m in months[half:]:
        land(raw.where(F.month("msg_ts") == m), land_dir, f"m={m:02d}")
    run_ledger_job(spark, land_dir + "/*", target, checkpoint, schema=raw.schema, max_files_per_trigger=1)
    got = stored_ledger(spark, target)
    want = L.backdated_flag(L.balances(L.valid_entries(raw), arrival=None, day_close=None))
    cols = ["account", "seq", "balance", "backdated"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))
    # Replaying a batch that is already committed changes nothing.
    writer = LedgerBatchWriter(target)
    before = got.count()
    writer(raw.where(F.month("msg_ts") == months[0]).select("msg_offset", "msg_partition", "value"), 0)
    assert stored_ledger(spark, target).count() == before
    backdated = side_table(spark, target, "backdated")
    assert backdated.count() == want.where("backdated").count()
    # Totals alone give the closing balances, and a range of days is the same part of the whole.
    closes = stored_day_close(spark, target)
    assert sorted(map(tuple, closes.collect())) == sorted(map(tuple, L.day_close(L.valid_entries(raw)).select(closes.columns).collect()))
    part = stored_ledger(spark, target, 20240315, 20240410).select(cols)
    assert sorted(map(tuple, part.collect())) == sorted(
        map(tuple, want.where("bill_date BETWEEN 20240315 AND 20240410").select(cols).collect()))


def test_a_batch_writes_no_more_than_it_brings(spark):
    # Made-up entries: a long history, then one back-dated entry and copies of stored ones.
    schema = "msg_offset long, msg_partition int, value string"
    history = [(i, 0, f"{i % 3},20240301,{20240101 + i % 28},{i}") for i in range(3_000)]
    target = tempfile.mkdtemp(prefix="ledger-small-")
    writer = LedgerBatchWriter(target)
    writer(spark.createDataFrame(history, schema), 0)
    late = [(3_000, 0, "1,20240302,20240102,5000"), *history[10:20]]
    for _ in range(2):  # the second time as a replay
        writer(spark.createDataFrame(late, schema), 1)
        stored = spark.read.parquet(f"{target}/entries"), spark.read.parquet(f"{target}/totals")
        assert [table.where("batch = 1").count() for table in stored] == [1, 1]
    want = L.balances(L.valid_entries(spark.createDataFrame([*history, late[0]], schema)), arrival=None, day_close=None)
    columns = ["account", "seq", "balance"]
    got = stored_ledger(spark, target).select(columns).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want.select(columns).collect()))


def test_backdated_entries_are_listed_with_the_batch_that_stores_them(spark):
    # Made-up lines: entries delivered twice in one batch and again in the next, and lines without a value.
    schema = "msg_offset long, msg_partition int, value string"
    one = [(1, 0, "a,20240301,20240301,5"), (2, 0, "a,20240301,20240215,7"), (2, 0, "a,20240301,20240215,7"), (3, 0, None)]
    two = [(2, 0, "a,20240301,20240215,7"), (4, 0, "b,20240302,20240401,1"), (5, 0, None)]
    target = tempfile.mkdtemp(prefix="ledger-backdated-")
    writer = LedgerBatchWriter(target)
    for number, lines in enumerate([one, two, [(6, 0, None)]]):
        writer(spark.createDataFrame(lines, schema), number)
    listed = spark.read.parquet(f"{target}/backdated")
    assert sorted((r.batch, r.seq) for r in listed.collect()) == [(0, 2), (1, 4)]
    assert sorted(r.seq for r in side_table(spark, target, "backdated").collect()) == [2, 4]
    assert sorted((r.seq, r.balance) for r in stored_ledger(spark, target).collect()) == [(1, 12), (2, 7), (4, 1)]


def test_running_sums_go_on_across_batches_and_restarts(spark):
    from tallyflow.operators.running import running_sum_and_previous
    from tallyflow.streaming.running import RunningSumWriter, run_running_sums, summed_rows

    # Made-up rows with NULL keys and values; a key's first value may come late, and some rows come twice.
    rng = random.Random(3)
    rows = [(f"{i:04d}", rng.choice(("a", "a", "b", None)), rng.choice((None, 1, 5, -7)) if i > 20 else None) for i in range(400)]
    schema = "at string, key string, amount long"
    land_dir, target = tempfile.mkdtemp(prefix="sums-land-"), tempfile.mkdtemp(prefix="sums-")
    names = (["key"], "at", "amount", "total", "previous")
    for run_no, cuts in enumerate(((0, 15, 90), (90, 300, 400))):
        for i, (begin, end) in enumerate(zip(cuts, cuts[1:])):
            land(spark.createDataFrame(rows[max(0, begin - 5):end] * 2, schema), land_dir, f"p={run_no}{i}")
        stream = file_topic(spark, land_dir + "/*", spark.createDataFrame([], schema).schema, 1)
        run_running_sums(stream, target, f"{target}/_cp", *names, prefix=F.substring("at", 1, 3))
    want = sorted(map(str, running_sum_and_previous(spark.createDataFrame(rows, schema), *names).select("at", "total", "previous").collect()))
    got = lambda: sorted(map(str, summed_rows(spark, target).select("at", "total", "previous").collect()))
    assert got() == want
    RunningSumWriter(target, *names)(spark.createDataFrame(rows[:50], schema), 7)  # all known
    assert got() == want


def test_running_sums_read_a_batch_once(spark):
    from tallyflow.streaming.running import RunningSumWriter, summed_rows

    # Made-up rows; one comes twice, one has no place in the order, and the second batch repeats two of the first.
    rows = [(1, "a", 5), (1, "a", 5), (2, None, 3), (3, "a", None), (4, "b", 2), (None, "b", 9)]
    later = [(3, "a", None), (4, "b", 2), (5, "a", 1), (6, None, 4)]
    target = tempfile.mkdtemp(prefix="sums-once-")
    writer = RunningSumWriter(target, ["key"], "at", "amount", "total", "previous")
    for number, batch in enumerate([rows, later]):
        reads = spark.sparkContext.accumulator(0)

        def counted(row, reads=reads):
            reads.add(1)
            return row

        source = spark.sparkContext.parallelize(batch, 2).map(counted)
        writer(spark.createDataFrame(source, "at long, key string, amount long"), number)
        assert reads.value == len(batch)
    got = sorted((r.at, r.total, r.previous) for r in summed_rows(spark, target).collect())
    assert got == [(1, 5, None), (2, 3, None), (3, 5, 5), (4, 2, None), (5, 6, 5), (6, 7, 3)]


def test_date_spine_keeps_the_last_company_of_a_key(spark):
    # Made-up companies: two pairs of ids that read alike when joined, ids that are missing or empty, and a row that comes twice.
    dim = [("k1", ("23", "1")), ("k2", ("3", "12")), ("k3", (None, "1")), ("k4", ("5", None)), ("k5", None), ("k6", ("", "7")),
           ("k7", ("7", "")), ("k8", ("9", "9")), ("k8", ("9", "9"))]
    root, target = tempfile.mkdtemp(prefix="dim-"), tempfile.mkdtemp(prefix="spine-")
    spark.createDataFrame(dim, "row_key string, info struct<id: string, corp_id: string>").write.parquet(f"{root}/company_dim.parquet")
    for _ in range(2):  # writing again gives the same table
        spine = companies.date_spine_job(spark, root, target, "2024-02-28", "2024-03-01")
        got = sorted((r.row_key, r.info.corp_id, r.info.company_id) for r in spine.collect())
        days = ("2024-02-28", "2024-02-29", "2024-03-01")
        assert got == sorted((corp + company + day, corp, company) for corp, company in (("12", "3"), ("", "7"), ("9", "9")) for day in days)


def _land_ledger_months(spark, raw, land_dir):
    months = [r.m for r in raw.select(F.month("msg_ts").alias("m")).distinct().orderBy("m").collect()]
    for m in months:
        land(raw.where(F.month("msg_ts") == m), land_dir, f"m={m:02d}")


def test_changelog_snapshots_stream_equals_batch(spark):
    from tallyflow.operators.changelog import snapshot_by_key, snapshot_multiset
    from tallyflow.plans import scores
    from tallyflow.streaming.changelog import (read_keyed_snapshot, read_multiset_snapshot, run_keyed_snapshot,
                                               run_multiset_snapshot)

    raw = spark.read.parquet(f"{data_root('sf0.01')}/score_changes.parquet")
    land_dir = tempfile.mkdtemp(prefix="changes-land-")
    for i in range(3):
        land(raw.where(F.pmod(F.col("msg_offset"), F.lit(3)) == i), land_dir, f"p={i}")
    ok = scores.decoded(raw).where("reason IS NULL").dropDuplicates(["msg_offset"])
    target = tempfile.mkdtemp(prefix="changes-")
    stream = scores.decoded(file_topic(spark, land_dir + "/*", raw.schema, 1)).where("reason IS NULL")
    run_multiset_snapshot(stream.dropDuplicates(["msg_offset"]), ["name", "score"], f"{target}/m", f"{target}/m_cp")
    got = sorted(map(tuple, read_multiset_snapshot(spark, f"{target}/m", ["name", "score"]).collect()))
    assert got == sorted(map(tuple, snapshot_multiset(ok, ["name", "score"]).collect()))
    run_keyed_snapshot(stream, ["name"], "msg_offset", ["score"], f"{target}/k", f"{target}/k_cp")
    got = sorted(map(tuple, read_keyed_snapshot(spark, f"{target}/k", ["name"], ["score"]).collect()))
    assert got == sorted(map(tuple, snapshot_by_key(ok, ["name"], "msg_offset", ["score"]).collect()))


def test_change_log_replays_to_final_ranking(spark):
    root = data_root("sf0.01")
    changes = bills.top99_change_log(spark, root)
    w_last = changes.groupBy("rk").agg(F.max_by("msg_offset", "batch_day").alias("msg_offset"))
    final = bills.row_number(spark, root).where("rk < 100").select("rk", "msg_offset")
    assert sorted(map(tuple, w_last.collect())) == sorted(map(tuple, final.collect()))
    # Each message changes its rank's occupant: no two consecutive messages of one rank agree.
    per_rank = {}
    for r in changes.orderBy("rk", "batch_day").collect():
        assert per_rank.get(r.rk) != r.msg_offset
        per_rank[r.rk] = r.msg_offset


def test_ledger_job_accepts_a_stream_dataframe(spark):
    from tallyflow.sources.tables import table_stream_path

    root = data_root("odd")
    raw = spark.read.parquet(f"{root}/fund_entries.parquet")
    stream = file_topic(spark, table_stream_path(root, "fund_entries"), raw.schema)
    target = tempfile.mkdtemp(prefix="ledger-df-")
    run_ledger_job(spark, stream.select("msg_offset", "msg_partition", "value"), target, f"{target}/_cp")
    got = stored_ledger(spark, target).select("seq", "balance")
    want = L.balances(L.valid_entries(raw), arrival=None, day_close=None).select("seq", "balance")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    rejects = side_table(spark, target, "rejects")
    assert rejects.count() == L.ledger_lines(raw).where("reason IS NOT NULL").dropDuplicates(["seq"]).count()


def test_ledger_goes_on_with_a_new_checkpoint(spark):
    # Made-up entries; a new checkpoint starts its batch ids at 0 again.
    schema = "msg_offset long, msg_partition int, value string"
    target = tempfile.mkdtemp(prefix="ledger-again-")
    for run_no, values in enumerate((["7,20240105,20240105,100", "bad"], ["7,20240106,20240104,40", "worse"])):
        land_dir = tempfile.mkdtemp(prefix="ledger-land-")
        rows = [(10 * run_no + i, 0, value) for i, value in enumerate(values)]
        land(spark.createDataFrame(rows, schema), land_dir, "p=0")
        stream = file_topic(spark, land_dir + "/*", spark.createDataFrame([], schema).schema)
        for _ in range(2):  # the second run finds nothing new
            run_ledger_job(spark, stream, target, f"{target}/_cp{run_no}")
    assert sorted((r.seq, r.balance) for r in stored_ledger(spark, target).collect()) == [(0, 140), (10, 40)]
    assert sorted(r.value for r in side_table(spark, target, "rejects").collect()) == ["bad", "worse"]
    assert [r.seq for r in side_table(spark, target, "backdated").collect()] == [10]
