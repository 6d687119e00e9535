"""Physical plans keep to the scale rules: no cartesian products, no single-task windows, pruned scans."""

import re
import tempfile

from cardwatch.plans import jobs, rules
from cardwatch.plans.warehouse import Warehouse
from cardwatch.sources.feeds import Feeds
from cardwatch.sources.tables import Inputs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_has_no_cartesian_or_single_partition_work(spark, sf001):
    text = plan(rules.fraud_report(jobs.Context(spark, sf001).rule_inputs()))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    assert "SinglePartition" not in text


def test_pair_and_chain_plans_have_no_single_partition_window(spark, sf001):
    for job in (jobs.rule_cities_pair, jobs.rule_cities_consecutive, jobs.rule_probing_per_card, jobs.client_next_city):
        text = plan(job(spark, sf001))
        assert "SinglePartition" not in text and "CartesianProduct" not in text


def test_stored_fact_is_pruned_by_day(spark, sf001):
    inputs = Inputs(spark, sf001)
    feeds = Feeds.of(inputs)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="cardwatch-wh-", dir="/tmp"))
    wh.load_master(inputs)
    wh.backfill(feeds)
    day = feeds.feed_dates()[-1]
    text = plan(wh.rule_inputs(day, day).day_transactions())
    assert "PartitionFilters: [" in text and "txn_day" in text.split("PartitionFilters: [")[1].split("]")[0]


def test_projection_reaches_the_scan(spark, sf001):
    text = plan(jobs.card_owners(spark, sf001))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "card_holders" in line]
    assert scans
    for line in scans:
        read = line.split("ReadSchema:")[1]
        assert "date_of_birth" not in read and "create_dt" not in read


def test_chain_rules_read_the_transactions_once(spark, sf001):
    df = jobs.rule_probing_per_card(spark, sf001)
    df.collect()
    scans = [line for line in plan(df).split("Initial Plan")[0].splitlines() if "FileScan parquet" in line and "transaction_date#" in line]
    assert len(scans) == 1


def test_owner_rules_pick_the_owners_before_the_join(spark, sf001):
    text = plan(jobs.rule_bad_account(spark, sf001))
    accounts = [line for line in text.splitlines() if "FileScan parquet" in line and "valid_to" in line.split("ReadSchema:")[-1]]
    assert accounts and all("LessThanOrEqual(valid_to" in line for line in accounts)


def test_city_search_carries_no_owner_texts(spark, sf001):
    text = plan(jobs.rule_cities_anchor(spark, sf001))
    copies = [line for line in text.splitlines() if "Generate explode" in line or " Window " in line]
    assert copies and not any(name in line for line in copies for name in ("fio", "phone", "passport_num"))


def test_pair_and_consecutive_search_carry_no_owner_texts(spark, sf001):
    for job in (jobs.rule_cities_pair, jobs.rule_cities_consecutive):
        text = plan(job(spark, sf001))
        searched = [line for line in text.splitlines() if "Generate explode" in line or " Window " in line or "_b#" in line]
        assert searched and not any(name in line for line in searched for name in ("fio", "phone", "passport_num"))


def test_lone_operations_are_left_out_before_terminals_are_looked_up(spark, sf001):
    inputs = jobs.Context(spark, sf001).rule_inputs()
    assert 0 < inputs.enriched().count() < inputs.owned().count() / 2


def test_flagged_transactions_are_searched_without_owner_texts(spark, sf001):
    inputs = jobs.Context(spark, sf001).rule_inputs()
    text = plan(rules.misuse_hits(inputs))
    assert " Window " in text and not any(name in line for line in text.splitlines() if " Window " in line or "Exchange hashpartitioning(client_id" in line for name in ("fio", "phone"))


def test_report_moves_no_card_numbers_as_text(spark, sf001):
    text = plan(rules.fraud_report(jobs.Context(spark, sf001).rule_inputs()))
    assert "_card_no" in text and "Exchange hashpartitioning(card_num" not in text


def transaction_scans(df):
    return sum("FileScan parquet" in line and "transaction_date#" in line for line in plan(df).splitlines())


def test_both_reports_come_from_one_pass(spark, sf001):
    report = rules.fraud_report(jobs.Context(spark, sf001).rule_inputs())
    assert transaction_scans(jobs.report_rerun_delta(spark, sf001)) == transaction_scans(report)


def test_operations_are_dealt_by_card_once_for_their_terminals(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(jobs.compromised_terminals(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert re.search(r"hashpartitioning\(terminal#\d+, \d+\)", text) and not re.search(r"hashpartitioning\(terminal#\d+, [a-z_]", text)
