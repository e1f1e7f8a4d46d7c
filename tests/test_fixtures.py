"""Hand-built cases for the operators, including edge rows.

All rows below are made up for the tests.
"""

from pyspark.sql import functions as F

from tallyflow.functions import json as J
from tallyflow.functions.numbers import strict_int, truncated_int
from tallyflow.functions.text import row_key, shift_date
from tallyflow.operators import ledger as L
from tallyflow.operators.changelog import snapshot_by_key, snapshot_multiset
from tallyflow.operators.ingest import changelog_ingest, csv_ingest, explode_elements, json_ingest
from tallyflow.operators.running import keyed_running_sum, ordered_row_number, previous_value, running_sum
from tallyflow.operators.transforms import filter_rows, keyed_reduce, tokenize, unnest_rows
from tallyflow.plans import ledger
from tallyflow.sources.calendar import date_dimension, entity_date_spine, register_date_range

from .oracle import data_root


def ledger_rows(spark, rows):
    data = [(f"{a},{c},{b},{amt}", i) for i, (a, c, b, amt) in enumerate(rows)]
    raw = spark.createDataFrame(data, "value string, msg_offset long")
    return L.valid_entries(raw)


def balances_by_seq(df, col):
    return [r[col] for r in df.orderBy("seq").collect()]


def test_filter_people(spark):
    people = spark.createDataFrame([("Ines", 41), ("Tomasz", 18), ("Noor", 17)], "name string, age int")
    assert sorted(r.name for r in filter_rows(people, F.col("age") >= 18).collect()) == ["Ines", "Tomasz"]


def test_keyed_reduce_each_and_final(spark):
    pairs = spark.createDataFrame([("north", 4, 1), ("south", 7, 2), ("north", 9, 3), ("east", 2, 4), ("south", -3, 5)],
                                  "key string, value int, seq int")
    each = keyed_reduce(pairs, ["key"], "value", "total", seq="seq", emit="each")
    assert [(r.key, r.total) for r in each.orderBy("seq").collect()] == [
        ("north", 4), ("south", 7), ("north", 13), ("east", 2), ("south", 4)]
    final = keyed_reduce(pairs, ["key"], "value")
    assert {r.key: r.total for r in final.collect()} == {"north": 13, "south": 4, "east": 2}


def test_tokens(spark):
    lines = spark.createDataFrame([(1, "a b a"), (2, " a  b  "), (3, ""), (4, "  "), (5, None), (6, "x\ty")],
                                  "k int, v string")
    got = {}
    for r in tokenize(lines, "v", "k").orderBy("k", "pos").collect():
        got.setdefault(r.k, []).append(r.word)
    assert got == {1: ["a", "b", "a"], 2: ["", "a", "", "b"], 3: [""], 6: ["x\ty"]}


LEDGER_CASES = [
    # rows (account, created_on, bill_date, amount), arrival, restated, day close
    ([("A", 1, 1, 100), ("A", 3, 3, 50), ("A", 4, 4, -30), ("A", 5, 2, 20)],
     [100, 150, 120, 140], [100, 170, 140, 120], [100, 170, 140, 120]),
    ([("A", 1, 1, 100), ("A", 2, 2, 50), ("A", 3, 3, 10), ("A", 4, 2, 20)],
     [100, 150, 160, 180], [100, 150, 180, 170], [100, 170, 180, 170]),
    ([("A", 1, 1, 100), ("B", 3, 3, 7), ("A", 4, 2, 20)], [100, 7, 120], [100, 7, 120], [100, 7, 120]),
    ([("A", 1, 1, 100), ("A", 3, 2, 20)], [100, 120], [100, 120], [100, 120]),
]


def test_ledger_cases(spark):
    for rows, arrival, restated, close in LEDGER_CASES:
        for span in (L.DEFAULT_SPAN, 1, 2):
            out = L.balances(ledger_rows(spark, rows), span)
            assert balances_by_seq(out, "arrival_balance") == arrival
            assert balances_by_seq(out, "balance") == restated
            assert balances_by_seq(out, "day_close_balance") == close
        side = L.backdated_flag(ledger_rows(spark, rows)).where("backdated")
        assert [r.seq for r in side.collect()] == [len(rows) - 1]


def test_ledger_copies_count_once(spark):
    raw = spark.createDataFrame([("A,1,1,100", 0), ("A,1,1,100", 0), ("A,2,2,5", 1), ("A,2,2,5", 1)],
                                "value string, msg_offset long")
    out = L.balances(L.valid_entries(raw), 1)
    assert balances_by_seq(out, "balance") == [100, 105]


def test_expiring_balance(spark):
    rows = [("A", 1, 1, 1)] * 104
    out = L.expiring_balance(ledger_rows(spark, rows), 101, span=7)
    assert balances_by_seq(out, "balance") == list(range(1, 102)) + [1, 2, 3]
    arrival = L.balances(ledger_rows(spark, rows), 7, restated=None, day_close=None)
    assert balances_by_seq(arrival, "arrival_balance") == list(range(1, 105))


def most_in_a_task(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_large_ledgers_are_spread_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(L, "ENTRIES_PER_TASK", 50)
    entries = ledger_rows(spark, [(f"A{i % 100}", 1, 1, 1) for i in range(2000)])
    assert most_in_a_task(L.blocked_entries(entries, expected=2000)) < 200


def test_arrival_balances_are_spread_by_the_size_of_the_ledger(spark, monkeypatch):
    monkeypatch.setattr(L, "ENTRIES_PER_TASK", 50)
    assert most_in_a_task(ledger.arrival_balance(spark, data_root("sf0.001"))) < 300


def test_expiring_balances_are_spread_by_the_size_of_the_ledger(spark, monkeypatch):
    monkeypatch.setattr(L, "ENTRIES_PER_TASK", 50)
    assert most_in_a_task(ledger.expiring_balance(spark, data_root("sf0.001"))) < 300


def test_malformed_ledger_lines(spark):
    # Made-up dirty lines: each is rejected for the reason given.
    lines = [("", "empty"), (None, "empty"), ("A,1,2", "too_few_fields"), ("A,1,2,abc", "bad_number"),
             ("A,1,2, 5", "bad_number"), ("A,1,2,12.50", "bad_number"), ("A,1,2,--5", "bad_number"),
             ("A,1,2,+5", "bad_number"), ("A,99999999999,2,5", "bad_number"), ("A,1,2,5,APP", None),
             ("A,1,2,-5", None)]
    raw = spark.createDataFrame([(v, i) for i, (v, _) in enumerate(lines)], "value string, msg_offset long")
    got = [r.reason for r in L.ledger_lines(raw).orderBy("seq").collect()]
    assert got == [reason for _, reason in lines]


def test_running_sum_and_previous_value(spark):
    rows = [("r1", "c1", "2021-12-01", "10"), ("r2", "c1", "2021-12-01", "5"), ("r3", "c1", "2021-12-01", None),
            ("r4", "c1", "2021-12-02", "7"), ("r5", "c2", "2021-12-01", "-3")]
    df = spark.createDataFrame(rows, "row_key string, company_id string, bill_date string, total_amt string")
    df = df.withColumn("amount", truncated_int(F.col("total_amt")))
    out = previous_value(running_sum(df, ["company_id", "bill_date"], ["row_key"], "amount", "end_amt"),
                         ["company_id", "bill_date"], ["row_key"], "end_amt", "last_end_amt")
    got = [(r.row_key, r.end_amt, r.last_end_amt) for r in out.orderBy("row_key").collect()]
    assert got == [("r1", 10, None), ("r2", 15, 10), ("r3", 15, 15), ("r4", 7, None), ("r5", -3, None)]


def test_keyed_running_sum_blocks_and_null_keys(spark):
    rows = [(i, None if i % 3 == 0 else f"k{i % 2}", i) for i in range(1, 40)] + [(5, "k1", 5)]
    df = spark.createDataFrame(rows, "seq long, k string, v long")
    out = keyed_running_sum(df, ["k"], "seq", "v", "run", span=4)
    got = {r.seq: r.run for r in out.collect()}
    expect, totals = {}, {}
    for seq, k, v in sorted(set(rows)):
        totals[k] = totals.get(k, 0) + v
        expect[seq] = totals[k]
    assert got == expect


def test_ordered_row_number(spark):
    rows = [(i, None if i % 5 == 0 else f"d{i % 3}", f"c{i % 4}") for i in range(30)]
    df = spark.createDataFrame(rows, "off long, d string, c string")
    order = [F.col("d").asc_nulls_first(), F.col("c").asc_nulls_first(), F.col("off")]
    out = ordered_row_number(df, order, "rk")
    got = [r.off for r in out.orderBy("rk").collect()]
    expect = [r[0] for r in sorted(rows, key=lambda r: (r[1] is not None, r[1] or "", r[2], r[0]))]
    assert got == expect


def test_date_ranges(spark):
    cases = [("2021-06-01", "2021-12-08", 191), ("2021-06-01", "2021-06-02", 2), ("2020-02-28", "2020-03-01", 3),
             ("2021-06-01", "2021-06-01", 0), ("2021-06-02", "2021-06-01", 0), ("null", "null", 0),
             ("2021-02-30", "2021-03-03", 0)]
    for start, end, n in cases:
        assert date_dimension(spark, start, end).count() == n, (start, end)


def test_row_key_and_spine(spark):
    companies = spark.createDataFrame([("7", "42")], "id string, corp_id string")
    spine = entity_date_spine(companies, "2021-06-01", "2021-06-03")
    keys = [r.k for r in spine.select(row_key(F.col("corp_id"), F.col("id"), F.col("bill_date")).alias("k"))
            .orderBy("k").collect()]
    assert keys[0] == "4272021-06-01" and len(keys) == 3
    assert spark.range(1).select(row_key(F.lit("1"), F.lit(None).cast("string")).alias("k")).first().k is None


def test_date_range_table_function(spark):
    name = register_date_range(spark, "date_range_test")
    spark.createDataFrame([("r1", "7", "42"), ("r2", None, "1")], "row_key string, id string, corp string") \
        .createOrReplaceTempView("dim_test")
    got = spark.sql(f"SELECT d.row_key, t.* FROM dim_test d, LATERAL {name}(d.id, d.corp, '2024-06-01', '2024-06-30') t")
    assert got.count() == 60 and got.where("s1 IS NULL").count() == 30
    none = spark.sql(f"SELECT t.* FROM dim_test d, LATERAL {name}(d.id, d.corp, '2024-06-30', '2024-06-01') t")
    assert none.count() == 0


def test_shift_date(spark):
    out = spark.createDataFrame([("2021-02-28",), ("bad",)], "d string").select(shift_date(F.col("d"), 1).alias("x"))
    assert [r.x for r in out.collect()] == ["2021-03-01", None]


def test_nested_message(spark):
    # A made-up change message with two elements and undeclared fields, plus broken ones.
    msg = ('{"data":[{"id":"7001","corp_id":"88","shop_id":"1","init_amt":"1.0",'
           '"is_default":"1","status":"1","seq":"1"},{"id":"7002","corp_id":"88",'
           '"shop_id":"41","init_amt":1.0,"is_default":"0","status":"1","seq":"2"},"x"]}')
    raw = spark.createDataFrame([(1, msg), (2, '{"data":[]}'), (3, "{}"), (4, "oops"), (5, '{"data":{"id":1}}')],
                                "msg_offset long, value string")
    out = explode_elements(json_ingest(raw), "doc", ["id", "corp_id", "shop_id", "init_amt"])
    got = [(r.msg_offset, r.pos, r.id, r.shop_id, r.init_amt) for r in out.orderBy("msg_offset", "pos").collect()]
    assert got == [(1, 1, "7001", "1", "1.0"), (1, 2, "7002", "41", "1.0")]


def test_embedded_json_keys(spark):
    # Made-up log messages covering every extraction rule.
    cases = [('{"uid":5150,"corp-id":612,"method":"POST"}', ["5150", "612"]),
             ('{"uid":1}', ["1", None]), ('{"uid":1,"corp-id":[7]}', ["1", "7"]), ('{"uid":1,"corp-id":null}', None),
             ('{"uid":1,"corp-id":{"a":2}}', None), ('{"uid":1,"corp-id":[7,8]}', None), ("oops", None),
             ("[1]", None), (None, None), ('{"uid":1} and more', None), (' {"uid":1}\n', ["1", None]),
             ('{"uid":"u1","corp-id":"c"}', ["u1", "c"])]
    df = spark.createDataFrame([(i, m) for i, (m, _) in enumerate(cases)], "i int, m string")
    keys = df.orderBy("i").select(J.extract_keys(F.col("m"), ["uid", "corp-id"]).alias("k"))
    by_col = [r.k for r in keys.collect()]
    assert by_col == [want for _, want in cases]
    staged = J.with_extracted_keys(df, "m", ["uid", "corp-id"], ["u", "c"], ok_out="ok").orderBy("i").collect()
    assert [[r.u, r.c] if r.ok else None for r in staged] == [want for _, want in cases]


def test_strict_csv_and_rejects(spark):
    # Made-up bill lines: quoted, short, long, bad amount, empty, NULL.
    lines = ['1,2024-01-01 00:00:00,2023-12-01,5', '"1","2024-01-01 00:00:00","2023-12-01",5', '1,x,y',
             '1,x,y,5,extra', '1,x,y,n/a', '', None, ',x,"",7']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "msg_offset long, value string")
    strict = csv_ingest(df, strict=True).orderBy("msg_offset").collect()
    assert [r.reason is None for r in strict] == [True, True, False, False, False, False, False, True]
    assert (strict[1].company_id, strict[1].end_amt) == ("1", 5)
    assert (strict[7].company_id, strict[7].bill_date) == (None, "")
    tolerant = csv_ingest(df, strict=False).orderBy("msg_offset").collect()
    assert [r.reason is None for r in tolerant] == [True, True, True, True, True, False, False, True]
    assert tolerant[4].end_amt is None and tolerant[2].end_amt is None


def test_csv_quotes(spark):
    # Made-up lines: separators and doubled quotes inside quotes, stray quotes, an empty first field.
    lines = {'"a,b","say ""hi""",c,5': ("a,b", 'say "hi"', "c", 5), ',"",x"y,6': (None, "", 'x"y', 6),
             '"open,b,c,7': ('"open', "b", "c", 7), '"' + "q," * 20_000 + '",b,c,8': ("q," * 20_000, "b", "c", 8)}
    df = spark.createDataFrame([(line,) for line in lines], "value string")
    for row in csv_ingest(df).collect():
        assert row.reason is None
        assert (row.company_id, row.create_at, row.bill_date, row.end_amt) == lines[row.value]


def test_changelog_kinds_and_tables(spark):
    # A removal may come before its row, an update is a removal and an addition, and equal rows count.
    lines = {
        9: "DELETE|Tove|5", 2: "INSERT|Tove|5", 3: "UPDATE_BEFORE|Tove|5", 4: "UPDATE_AFTER|Tove|-8", 5: "UPDATE_AFTER|Kai|12|late",
        6: "INSERT|Kai|12", 7: "INSERT| Kai|12", 8: "DELETE|nobody|0", 10: "INSERT|Tove|5", 11: "Insert|Kai|1", 12: "UPSERT|Kai|1",
        13: "INSERT|Kai|2147483648", 14: "INSERT|Kai| 1", 15: "INSERT", 16: "", 17: None}
    df = changelog_ingest(spark.createDataFrame(list(lines.items()), "msg_offset long, value string"))
    assert sorted(r.msg_offset for r in df.where("reason IS NOT NULL").collect()) == list(range(11, 18))
    ok = df.where("reason IS NULL")
    multiset = sorted((r.name, r.score) for r in snapshot_multiset(ok, ["name", "score"]).collect())
    assert multiset == [(" Kai", 12), ("Kai", 12), ("Kai", 12), ("Tove", -8)]
    keyed = sorted((r.name, r.score) for r in snapshot_by_key(ok, ["name"], "msg_offset", ["score"]).collect())
    assert keyed == [(" Kai", 12), ("Kai", 12), ("Tove", 5)]


def test_impossible_bill_dates_count_from_the_next_day(spark, tmp_path):
    import datetime as dt

    from tallyflow.plans.ledger import daily_balance_spine
    values = ["x,20240101,20240228,5", "x,20240101,20240231,100", "x,20240101,20240302,1", "y,20240101,20241301,7", "y,20240101,99,2", "z,20240101,99,2"]
    rows = spark.createDataFrame(list(enumerate(values)), "msg_offset long, value string")
    rows.write.parquet(f"{tmp_path}/fund_entries.parquet")
    found = {(r.account, r.bill_date): (r.day_amount, r.close_balance) for r in daily_balance_spine(spark, str(tmp_path), "2024-03-03").collect()}
    day = lambda month, day, year=2024: dt.date(year, month, day)
    assert found == {("x", day(2, 28)): (5, 5), ("x", day(2, 29)): (0, 5), ("x", day(3, 1)): (0, 105), ("x", day(3, 2)): (1, 106),
                     ("x", day(3, 3)): (0, 106), ("y", day(1, 1, 2025)): (0, 9)}


def test_unnest_rows(spark):
    df = spark.createDataFrame([(1, [(1, "a"), (2, "b")]), (2, []), (3, None)],
                               "k int, arr array<struct<x:int,y:string>>")
    assert sorted(tuple(r) for r in unnest_rows(df, "arr", "k").collect()) == [(1, 1, "a"), (1, 2, "b")]


def test_strict_int_ranges(spark):
    df = spark.createDataFrame([("2147483647",), ("2147483648",), ("-0",), ("007",)], "s string")
    assert [r.v for r in df.select(strict_int(F.col("s"), 32).alias("v")).collect()] == [2147483647, None, 0, 7]


def test_generated_table(spark):
    from tallyflow.sources.generator import generate_table
    rows = generate_table(spark, 1000, seed=7).collect()
    assert sorted(r.f_sequence for r in rows) == list(range(1, 1001))
    assert all(1 <= r.f_random <= 1000 and len(r.f_random_str) == 10 for r in rows)
    again = generate_table(spark, 1000, seed=7, partitions=3).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))


def test_upsert_messages(spark):
    from tallyflow.sinks.upsert_log import upsert_messages
    df = spark.createDataFrame([(1, "a", False), (2, "b", True)], "rk long, v string, gone boolean")
    got = sorted(map(tuple, upsert_messages(df, ["rk"], ["rk", "v"], deleted="gone").collect()))
    assert got == [("1", "1,a"), ("2", None)]


def test_running_sum_and_previous_across_prefix_blocks(spark):
    import random

    from tallyflow.operators.running import running_sum_and_previous
    rnd = random.Random(5)
    rows = [(f"{rnd.randint(0, 99):02d}{i:04d}", rnd.choice(["c1", "c2", None]), rnd.choice([None, 1, -2, 7]))
            for i in range(200)]
    df = spark.createDataFrame(rows, "rk string, g string, v long")
    out = running_sum_and_previous(df, ["g"], "rk", "v", "run", "prev", prefix=F.substring("rk", 1, 2))
    got = {r.rk: (r.run, r.prev) for r in out.collect()}
    want, state = {}, {}
    for rk, g, v in sorted(rows):
        run, seen = state.get(g, (None, False))
        prev = run if seen else None
        run = v if run is None else (run if v is None else run + v)
        state[g] = (run, True)
        want[rk] = (run, prev)
    assert got == want


def test_per_key_extraction(spark):
    # Made-up messages: per-key mode keeps the good key when the other one is bad.
    df = spark.createDataFrame([(1, '{"uid":1,"corp-id":{"a":2}}'), (2, '{"uid":[3],"corp-id":"c"}')],
                               "i int, m string")
    rows = J.with_extracted_keys(df, "m", ["uid", "corp-id"], ["u", "c"], per_key=True).orderBy("i").collect()
    assert [(r.u, r.c) for r in rows] == [("1", None), ("3", "c")]
    strict = J.with_extracted_keys(df, "m", ["uid", "corp-id"], ["u", "c"]).orderBy("i").collect()
    assert [(r.u, r.c) for r in strict] == [(None, None), ("3", "c")]


def test_catalog_lists_documented_jobs():
    from tallyflow.plans.catalog import JOBS
    assert len(JOBS) >= 60
    assert all(callable(fn) and (fn.__doc__ or "").strip() for fn in JOBS.values())


def test_delimited_records_keep_order_empties_and_tail(spark, tmp_path):
    from tallyflow.sources.delimited import delimited_records
    # Made-up landed byte streams: two files, an empty record, an unterminated tail.
    (tmp_path / "part-0.txt").write_text("a#b##c#", encoding="utf-8")
    (tmp_path / "part-1.txt").write_text("é#\n#tail", encoding="utf-8")
    rows = delimited_records(spark, str(tmp_path), "#").orderBy("seq").collect()
    assert [(r.seq, r.value) for r in rows] == [(1, "a"), (2, "b"), (3, ""), (4, "c"), (5, "é"), (6, "\n"),
                                                 (7, "tail")]
    (tmp_path / "multi").mkdir()
    (tmp_path / "multi" / "p.txt").write_text("x<>y<><>z", encoding="utf-8")
    got = [r.value for r in delimited_records(spark, str(tmp_path / "multi"), "<>").orderBy("seq").collect()]
    assert got == ["x", "y", "", "z"]


def test_delimited_records_of_split_files(spark, tmp_path):
    from tallyflow.sources.delimited import delimited_records
    conf = "spark.sql.files.maxPartitionBytes"
    whole = spark.conf.get(conf)
    for name, sep in (("one", "#"), ("two", "<>")):
        records = [["" if i % 7 == 0 else "\u00e4 < > \n" * (i % 5) + str(i) for i in range(200 * part, 200 * part + 150)] for part in (1, 2)]
        (tmp_path / name).mkdir()
        for part, values in enumerate(records):
            (tmp_path / name / f"{part}.txt").write_text(sep.join(values) + sep * part, encoding="utf-8")
        spark.conf.set(conf, "97")  # most records lie near a border
        try:
            found = delimited_records(spark, str(tmp_path / name), sep).orderBy("seq").collect()
        finally:
            spark.conf.set(conf, whole)
        assert [(r.seq, r.value) for r in found] == list(enumerate(sum(records, []), 1))
        assert [r.pos for r in found] == [*range(1, 151)] * 2



def test_replay_from_positions(spark):
    from tallyflow.sources.topic import kafka_starting_offsets, replay_from
    # Made-up topic records in two partitions.
    rows = [(p, o, f"v{p}-{o}") for p in (0, 1) for o in range(5)]
    df = spark.createDataFrame(rows, "msg_partition int, msg_offset long, value string")
    got = sorted((r.msg_partition, r.msg_offset) for r in replay_from(df, {0: 3}).collect())
    assert got == [(0, 3), (0, 4)] + [(1, o) for o in range(5)]
    assert replay_from(df, None).count() == 10
    assert kafka_starting_offsets("t", {1: 7, 0: -2}) == '{"t": {"0": -2, "1": 7}}'


def test_arrival_and_event_time(spark):
    from tallyflow.streaming.time import with_arrival, with_event_time
    df = spark.createDataFrame([(5, "2024-01-01 00:00:00")], "off long, ts string")
    row = with_arrival(df, "off").first()
    assert row.seq == 5 and row.pt is not None
    stream = spark.readStream.format("rate").option("rowsPerSecond", "1").load()
    timed = with_event_time(stream, "timestamp", "10 seconds", out="event_time")
    assert timed.isStreaming and dict(timed.dtypes)["event_time"] == "timestamp"
