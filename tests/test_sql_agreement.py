"""Each job agrees with its plain-SQL statement on the shared tables."""

import pytest
from compare import diff, duck

from cardwatch.plans import jobs
from cardwatch.plans import sql_specs as sql

ALL = {
    "blacklist_upsert": sql.BLACKLIST_ROWS,
    "blacklist_by_day": sql.BLACKLIST_EACH_DAY,
    "terminal_scd2_history": sql.TERMINAL_HISTORY,
    "terminal_scd2_history_null_safe": sql.TERMINAL_HISTORY_NULL_SAFE,
    "terminal_scd2_merge": sql.TERMINAL_HISTORY,
    "terminal_snapshot_diff": sql.SNAPSHOT_CHANGES,
    "terminal_as_of": sql.TERMINALS_AT_LAST_NOON,
    "feed_discovery": sql.FEED_DELIVERIES,
    "fact_append": sql.FACT_ROWS,
    "fact_quarantine": sql.QUARANTINED_LINES,
    "txn_feed_validate": sql.TXN_LINE_PROBLEMS,
    "late_arrivals": sql.LATE_LINES,
    "terminal_snapshot_check": sql.SNAPSHOT_KEY_PROBLEMS,
    "scd2_integrity_check": sql.HISTORY_DEFECTS,
    "terminal_snapshot_reconcile": sql.SNAPSHOT_MISMATCHES,
    "master_orphans": sql.MASTER_ORPHAN_ROWS,
    "orphan_transactions": sql.UNATTRIBUTED_TRANSACTIONS,
    "card_owners": sql.CARD_OWNERS,
    "enriched_transactions": sql.ENRICHED_TRANSACTIONS,
    "client_next_city": sql.NEXT_CLIENT_OPERATION,
    "rule_bad_passport": sql.BAD_PASSPORT_ROWS,
    "rule_bad_account": sql.BAD_ACCOUNT_ROWS,
    "rule_cities_anchor": sql.CITY_ANCHOR_ROWS,
    "rule_cities_pair": sql.CITY_PAIR_ROWS,
    "rule_cities_consecutive": sql.CITY_CONSECUTIVE_ROWS,
    "rule_cities_current_terminals": sql.CITY_ANCHOR_CURRENT_TERMINAL_ROWS,
    "rule_probing_global": sql.PROBING_DAY_WIDE_ROWS,
    "rule_probing_per_card": sql.PROBING_PER_CARD_ROWS,
    "rule_probing_per_card_min3": sql.PROBING_PER_CARD_SHORT_ROWS,
    "master_changes_load": sql.MASTERS_AFTER_CHANGES,
    "report_daily": sql.FRAUD_REPORT_LAST_DAY,
    "report_backfill": sql.FRAUD_REPORT_ALL_DAYS,
    "report_as_run_daily": sql.FRAUD_REPORT_AS_RUN_DAILY,
    "report_rerun_delta": sql.REPORT_RERUN_CHANGES,
    "load_backfill": sql.FACT_ROWS,
    "daily_load": sql.LAST_FEED_DATE_FACT_ROWS,
    "entry_run": sql.FRAUD_REPORT_FIRST_THREE_DAYS_AS_RUN,
    "report_export": sql.REPORT_EXPORT_TEXT,
    "double_charges": sql.REPEATED_CHARGES,
    "compromised_terminals": sql.TERMINALS_OF_MISUSED_CARDS,
    "redelivery_check": sql.REPEATED_DELIVERIES,
}

# The rules and reports are checked again on the larger tables, where chains and pairs are plentiful.
LARGER = [
    "terminal_scd2_history", "terminal_snapshot_diff", "client_next_city", "rule_cities_anchor",
    "rule_cities_pair", "rule_cities_consecutive", "rule_probing_global", "rule_probing_per_card",
    "report_backfill", "report_rerun_delta", "master_changes_load",
    "double_charges", "compromised_terminals", "redelivery_check",
]


@pytest.mark.parametrize("name", sorted(ALL))
def test_small_tables(spark, sf001, name):
    assert diff(getattr(jobs, name)(spark, sf001), duck(sf001), ALL[name]) is None


@pytest.mark.parametrize("name", LARGER)
def test_larger_tables(spark, sf01, name):
    assert diff(getattr(jobs, name)(spark, sf01), duck(sf01), ALL[name]) is None
