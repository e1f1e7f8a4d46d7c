"""Streaming jobs that end in a document store and in a table of separately updated cells."""

import json

from pyspark.sql import functions as F

from tallyflow.operators.ingest import csv_record_ingest
from tallyflow.plans import calls, profiles
from tallyflow.session import fresh_dir
from tallyflow.sources.tables import read_table

from .oracle import data_root


def read_record(line):
    """The fields of one CSV record, read character by character; None if it is malformed."""
    fields, i = [], 0
    while line:
        text, quoted = "", line[i : i + 1] == '"'
        i += quoted
        while i < len(line) and (quoted or line[i] not in ",\r\n"):
            if quoted and line[i] == '"':
                if line[i + 1 : i + 2] != '"':
                    break
                i += 1
            text += line[i]
            i += 1
        if quoted:
            if i == len(line):
                return None
            i += 1
        fields.append(text if quoted or text else None)
        if i == len(line):
            return fields if len(fields) == 5 and fields[0] else None
        if line[i] != ",":
            return None
        i += 1
    return None


def test_profiles_keep_the_latest_of_each_cell(spark):
    root, target = data_root(), fresh_dir(spark, "profiles_test")
    messages = read_table(spark, root, profiles.TABLE, ["msg_offset", "value"]).distinct().orderBy("msg_offset").collect()
    want, rejected = {}, set()
    for offset, value in messages:
        if record := read_record(value):
            cells = want.setdefault(record[0], [None] * 4)
            cells[:] = [new if new is not None else old for new, old in zip(record[1:], cells, strict=True)]
        else:
            rejected.add(offset)
    for _ in range(2):  # the second run finds nothing new
        got = {r.row_key: list(r.info) for r in profiles.profile_upserts(spark, root, target).collect()}
        assert got == want
    assert {r.msg_offset for r in profiles.read_batches(spark, target, "rejects").collect()} == rejected


def test_csv_records_with_quotes_and_line_breaks(spark):
    # Made-up records, well-formed and broken ones.
    lines = ['7,"a, b","line 1\nline 2","say ""hi""",', '7,a"b,,"", c ', '7,a,b,c', '7,a,b,c,d,e', '7,"a,b,c,d', '7,"a"x,b,c,d',
             '7,a\nb,c,d,e', '"",a,b,c,d', ',a,b,c,d', "", None, '7,a,b,c,"' + 'x""' * 20_000 + '"']
    df = csv_record_ingest(spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, v string"), "v",
                           ["company_id", *profiles.CELLS])
    for row in df.orderBy("i").collect():
        fields = [row.company_id, *(row[c] for c in profiles.CELLS)] if row.reason is None and row.company_id else None
        assert fields == read_record(lines[row.i]), lines[row.i]


def test_sessions_join_at_the_gap_and_end_beyond_it(spark):
    minutes = {"a": [0, 30, 60, 91, 500], "b": [10]}
    rows = [(i, user, m) for user, all_of_it in minutes.items() for i, m in enumerate(all_of_it, start=len(user) * ord(user))]
    df = spark.createDataFrame(rows + rows[:2], "log_offset long, uid string, m int")
    df = df.select("log_offset", "uid", F.timestamp_seconds(F.col("m") * 60).alias("call_ts"))
    got = sorted((r.uid, r.session_start.minute, r.calls) for r in calls.sessions(df).collect())
    assert got == [("a", 0, 3), ("a", 20, 1), ("a", 31, 1), ("b", 10, 1)]
