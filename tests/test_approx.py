"""Approximate queries stay within their stated error against exact computations."""

import math

from tallyflow.operators import ledger as L
from tallyflow.plans import ledger, text
from tallyflow.sources.tables import read_table

from .oracle import data_root


def _rank_ok(sorted_values, value, q):
    n = len(sorted_values)
    target = math.ceil(q * n)
    tol = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(r - target) <= tol for r in ranks)


def test_amount_quantiles_within_rank_error(spark):
    root = data_root("sf0.01")
    got = {r.account: r for r in ledger.amount_quantiles(spark, root).collect()}
    amounts = {}
    for r in L.distinct_entries(L.valid_entries(read_table(spark, root, "fund_entries"))).collect():
        amounts.setdefault(r.account, []).append(r.amount)
    assert set(got) == set(amounts)
    for account, values in amounts.items():
        values.sort()
        row = got[account]
        assert row.entries == len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(values, v, q), (account, q)


def test_top_words_stay_within_their_error_bounds(spark):
    root = data_root("sf0.01")
    top = {r.word: r.count_est for r in text.word_count_top_approx(spark, root).collect()}
    exact = {r.word: r["count"] for r in text.tokens(spark, root).groupBy("word").count().collect()}
    total, least = sum(exact.values()), sorted(exact.values(), reverse=True)[99]
    assert len(top) == min(100, len(exact)) and "" in top
    for word, estimate in top.items():
        assert exact[word] >= least - 0.002 * total and abs(estimate - exact[word]) <= 0.001 * total
    assert {word for word, n in exact.items() if n > least + 0.002 * total} <= set(top)
