"""Physical plan properties: no Python evaluation, pushdown and pruning, bounded windows."""

import io
from contextlib import redirect_stdout

import pytest

from tallyflow.plans import bills, companies, ledger, scores, text

from .oracle import data_root

BATCH_QUERIES = [ledger.restated_balance, ledger.arrival_balance, ledger.expiring_balance,
                 ledger.restatement_impact, ledger.daily_balance_spine, ledger.restate_by_batch,
                 
                 bills.row_number, bills.earliest_per_company, bills.company_running_total,
                 companies.running_sum_lag, companies.daily_adjust_spine, scores.snapshot_multiset_table,
                 text.tokens]


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("fn", BATCH_QUERIES, ids=[f.__name__ for f in BATCH_QUERIES])
def test_no_python_and_no_single_partition_shuffle_of_rows(spark, fn):
    plan = plan_text(fn(spark, data_root("sf0.01")))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    # Nothing is gathered into one partition, except the per-bucket counts of a global
    # numbering (one small row per bucket).
    singles = plan.count("SinglePartition")
    assert singles == (1 if fn is bills.row_number else 0), plan


def test_ledger_scan_reads_only_needed_columns(spark):
    plan = plan_text(ledger.restated_balance(spark, data_root("sf0.01")))
    assert "ReadSchema: struct<msg_offset:bigint,value:string>" in plan


def test_top_n_plans_as_take_ordered(spark):
    plan = plan_text(ledger.top_accounts_by_balance(spark, data_root("sf0.01")))
    assert "TakeOrderedAndProject" in plan
