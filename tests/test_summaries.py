"""Summaries against counting the rows that they sum up."""

from collections import Counter, defaultdict

from cardwatch.plans import jobs, rules


def test_summary_and_flagged_transactions_follow_the_report(spark, sf001):
    report = jobs.report_backfill(spark, sf001).collect()
    hits = Counter((r.report_dt, r.event_type) for r in report)
    summary = jobs.report_summary_by_day(spark, sf001).collect()
    assert {(r.report_dt, r.event_type): r.n_hits for r in summary if r.n_hits} == dict(hits)
    assert len(summary) == 4 * len({r.report_dt for r in summary})

    flagged = jobs.flagged_transactions(spark, sf001).collect()
    assert len({(r.transaction_id, r.event_type) for r in flagged}) == len(flagged)

    def rows(table, time):
        return Counter((r[time], r.passport, r.fio, r.phone, r.event_type, r.report_dt) for r in table if r.event_type != rules.DIFF_CITIES)

    assert rows(flagged, "transaction_date") == rows(report, "event_dt")
    in_pairs = {(r.passport, r.event_dt) for r in jobs.rule_cities_pair(spark, sf001).collect()}
    assert in_pairs <= {(r.passport, r.transaction_date) for r in flagged if r.event_type == rules.DIFF_CITIES}

    by_client = defaultdict(dict)
    for r in flagged:
        by_client[r.client_id].setdefault(r.transaction_id, []).append(r)
    suspects = {r.client_id: r for r in jobs.suspect_list(spark, sf001).collect()}
    assert suspects.keys() == by_client.keys()
    for client, own in by_client.items():
        got, all_rows = suspects[client], [r for rs in own.values() for r in rs]
        assert got.n_transactions == len(own)
        assert got.n_bad_passport + got.n_bad_account + got.n_diff_cities + got.n_amount_probing == len(all_rows)
        assert got.amount_success == sum(rs[0].amount for rs in own.values() if rs[0].oper_result == "SUCCESS")
        assert (got.first_event, got.last_event) == (min(r.transaction_date for r in all_rows), max(r.transaction_date for r in all_rows))


def test_terminal_changes_match_the_snapshot_differences(spark, sf001):
    log = jobs.terminal_change_log(spark, sf001).collect()
    diff = jobs.terminal_snapshot_diff(spark, sf001).collect()
    assert Counter((r.changed_at.date(), r.terminal_id, r.change_type, r.new_city, r.new_address) for r in log) == Counter(
        (r.feed_date, r.terminal_id, r.change_type, r.terminal_city, r.terminal_address) for r in diff)
    assert all((r.old_city is None) == (r.change_type == "new") for r in log)


def test_load_summary_adds_up(spark, sf001):
    days = jobs.load_summary_by_day(spark, sf001).collect()
    fact = Counter(r.feed_date for r in jobs.fact_append(spark, sf001).select("feed_date").collect())
    assert {r.feed_date: r.txn_loaded for r in days} == dict(fact)
    assert all(r.n_files == 3 and r.txn_loaded + r.txn_quarantined == r.txn_lines for r in days)
    assert sum(r.txn_late for r in days) == jobs.late_arrivals(spark, sf001).count()
    assert sum(r.blacklist_new for r in days) == jobs.blacklist_upsert(spark, sf001).count()
