"""All named jobs, by the name a data team schedules them under."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from . import (accounts, bills, calls, companies, feeds, gateway, ledger, members, profiles, scores, shop_accounts,
               statements, text)

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "ledger_balance_job": ledger.balance_job,
    "ledger_restated_balance": ledger.restated_balance,
    "ledger_arrival_balance": ledger.arrival_balance,
    "ledger_arrival_balance_stream": ledger.arrival_balance_stream,
    "ledger_backdated_entries": ledger.backdated_entries,
    "ledger_expiring_balance": ledger.expiring_balance,
    "ledger_day_close": ledger.day_close,
    "ledger_daily_balance_spine": ledger.daily_balance_spine,
    "ledger_account_totals": ledger.account_totals,
    "ledger_restatement_impact": ledger.restatement_impact,
    "ledger_monthly_summary": ledger.monthly_summary,
    "fund_entry_rejects": ledger.entry_rejects,
    "ledger_backdated_daily_share": ledger.backdated_daily_share,
    "ledger_amount_quantiles_approx": ledger.amount_quantiles,
    "ledger_restate_by_batch": ledger.restate_by_batch,
    "ledger_top_accounts_by_balance": ledger.top_accounts_by_balance,
    "ledger_entry_parse": ledger.entry_parse,
    "ledger_daily_totals": ledger.daily_totals,
    "ledger_overdrawn_days": ledger.overdrawn_days,
    "topic_replay_from_position": ledger.topic_replay,
    "word_count_resumable": text.word_count_resumable,
    "word_count_top_approx": text.word_count_top_approx,
    "tokenize_lines": text.tokens,
    "shop_account_unnest_job": shop_accounts.unnest_job,
    "shop_account_json_typed": shop_accounts.json_typed,
    "shop_account_msg_rejects": shop_accounts.msg_rejects,
    "shop_account_latest_state": shop_accounts.latest_state,
    "shop_account_elements_flat": shop_accounts.elements_flat,
    "shop_account_revision_counts": shop_accounts.revision_counts,
    "corp_shop_balance_totals": shop_accounts.corp_balance_totals,
    "account_shop_ledger_balance": shop_accounts.ledger_balance,
    "gateway_log_keys_job": gateway.log_keys_job,
    "gateway_json_values": gateway.json_values,
    "gateway_json_ingest": gateway.json_ingest_typed,
    "gateway_calls_per_corp_day": gateway.calls_per_corp_day,
    "gateway_distinct_users_approx": gateway.distinct_users_approx,
    "gateway_level_counts_daily": gateway.level_counts_daily,
    "gateway_log_rejects": gateway.rejects,
    "gateway_path_cost_quantiles_approx": gateway.path_cost_quantiles,
    "gateway_path_status_daily": gateway.path_status_daily,
    "bill_top99_upsert_job": bills.top99_upsert_job,
    "bill_top99_change_log": bills.top99_change_log,
    "bill_row_number": bills.row_number,
    "bill_earliest_per_company": bills.earliest_per_company,
    "bill_csv_strict": bills.csv_strict,
    "bill_csv_rejects": bills.csv_rejects,
    "bill_csv_tolerant": bills.csv_tolerant,
    "bill_latest_per_company_day": bills.latest_per_company_day,
    "bill_late_entries": bills.late_entries,
    "company_bill_totals": bills.company_totals,
    "company_bill_running_total": bills.company_running_total,
    "adjust_running_sum_lag": companies.running_sum_lag,
    "adjust_running_sum_stream": companies.running_sum_stream,
    "adjust_wide_scan_flat": companies.wide_scan_flat,
    "adjust_daily_totals": companies.daily_totals,
    "adjust_end_amt_reconcile": companies.end_amt_reconcile,
    "company_date_spine_job": companies.date_spine_job,
    "date_range_udtf": companies.date_range_udtf,
    "company_daily_adjust_spine": companies.daily_adjust_spine,
    "changelog_scores_job": scores.changelog_job,
    "score_changelog_rejects": scores.rejects,
    "score_snapshot_multiset": scores.snapshot_multiset_table,
    "score_snapshot_by_name": scores.snapshot_by_name,
    "score_top10": scores.top_players,
    "adult_member_filter": members.adults,
    "member_latest_version": members.latest_version,
    "member_jdbc_load": members.jdbc_load,
    "member_document_export": members.document_export,
    "member_quality_issues": members.quality_issues,
    "company_day_reconcile_job": statements.company_day_reconcile,
    "corp_bill_statement_job": statements.corp_bill_statement,
    "gateway_member_asof_job": calls.member_asof,
    "gateway_user_sessions_job": calls.user_sessions,
    "gateway_log_document_job": calls.log_documents,
    "company_profile_upsert_job": profiles.profile_upserts,
    "corp_daily_position_job": statements.corp_daily_position,
    "feed_quality_job": feeds.feed_quality,
    "ledger_overdraft_periods_job": accounts.overdraft_periods,
    "ledger_statement_correction_job": accounts.statement_corrections,
    "new_shop_account_payments_job": accounts.new_account_payments,
    "bill_restatement_job": bills.restatements,
    "shop_account_history_job": shop_accounts.account_history,
}
