"""Property tests against brute-force Python versions of the ledger and changelog rules.

Entries and change records are generated (made up) by Hypothesis.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyflow.operators import ledger as L
from tallyflow.operators.changelog import snapshot_multiset
from tallyflow.operators.ingest import changelog_ingest

entry = st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(1, 6), st.integers(1, 6),
                  st.integers(-1000, 1000))
ledger_rows = st.lists(entry, min_size=1, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def brute_force(rows):
    arrival, restated, close, totals = {}, {}, {}, {}
    for seq, (acct, _, _, amt) in enumerate(rows):
        totals[acct] = totals.get(acct, 0) + amt
        arrival[seq] = totals[acct]
    for seq, (acct, _, bill, _) in enumerate(rows):
        mine = [(b, s, a) for s, (ac, _, b, a) in enumerate(rows) if ac == acct]
        restated[seq] = sum(a for b, s, a in mine if (b, s) <= (bill, seq))
        close[seq] = sum(a for b, s, a in mine if b <= bill)
    return arrival, restated, close


def spark_ledger(spark, rows, span, partitions):
    data = [(f"{a},{c},{b},{amt}", i) for i, (a, c, b, amt) in enumerate(rows)]
    raw = spark.createDataFrame(data, "value string, msg_offset long").repartition(partitions)
    return {r.seq: r for r in L.balances(L.valid_entries(raw), span).collect()}


@SETTINGS
@given(rows=ledger_rows, span=st.sampled_from([1, 3, L.DEFAULT_SPAN]), partitions=st.sampled_from([1, 3]))
def test_balances_match_brute_force(spark, rows, span, partitions):
    got = spark_ledger(spark, rows, span, partitions)
    arrival, restated, close = brute_force(rows)
    assert {s: r.arrival_balance for s, r in got.items()} == arrival
    assert {s: r.balance for s, r in got.items()} == restated
    assert {s: r.day_close_balance for s, r in got.items()} == close
    # The entry with the greatest (bill_date, seq) carries the account's total.
    for acct in {a for a, *_ in rows}:
        last = max((r for r in got.values() if r.account == acct), key=lambda r: (r.bill_date, r.seq))
        assert last.balance == sum(amt for a, _, _, amt in rows if a == acct)


change = st.tuples(st.sampled_from(["INSERT", "DELETE", "UPDATE_BEFORE", "UPDATE_AFTER"]),
                   st.sampled_from(["x", "y"]), st.integers(0, 3))


@SETTINGS
@given(changes=st.lists(change, max_size=30))
def test_multiset_snapshot_matches_brute_force(spark, changes):
    lines = [(i, f"{k}|{n}|{s}") for i, (k, n, s) in enumerate(changes)]
    df = changelog_ingest(spark.createDataFrame(lines, "msg_offset long, value string")) if lines else None
    net = {}
    for k, n, s in changes:
        net[(n, s)] = net.get((n, s), 0) + (1 if k in ("INSERT", "UPDATE_AFTER") else -1)
    want = sorted(row for row, c in net.items() for _ in range(max(c, 0)))
    got = sorted(tuple(r) for r in snapshot_multiset(df, ["name", "score"]).collect()) if df else []
    assert got == want
    if df is not None:
        # Appending an insert and its delete for every row changes nothing.
        extra = [(1000 + 2 * i + j, f"{op}|{n}|{s}") for i, (n, s) in enumerate(sorted(net))
                 for j, op in enumerate(("INSERT", "DELETE"))]
        both = changelog_ingest(spark.createDataFrame(lines + extra, "msg_offset long, value string"))
        assert sorted(tuple(r) for r in snapshot_multiset(both, ["name", "score"]).collect()) == want
