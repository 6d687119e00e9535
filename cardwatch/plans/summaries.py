"""Summaries of the loads and the report, for those who watch over them or follow up its hits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.functions import feed_date_of
from cardwatch.operators.scd2 import is_open
from cardwatch.plans import blacklist as bl
from cardwatch.plans import facts, rules, terminals
from cardwatch.sources.deliveries import first_deliveries, first_delivery_lines
from cardwatch.sources.tables import Inputs

LABELS = [rules.BAD_PASSPORT, rules.BAD_ACCOUNT, rules.DIFF_CITIES, rules.AMOUNT_PROBING]


def report_summary(report: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Hits per report date and rule; a rule without hits on a date shows with 0."""
    days = report.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("report_dt"))
    grid = days.select("report_dt", F.explode(F.array(*map(F.lit, LABELS))).alias("event_type"))
    hits = report.groupBy("report_dt", "event_type").agg(F.count("*").alias("n_hits"))
    return grid.join(hits, ["report_dt", "event_type"], "left").select("report_dt", "event_type", F.coalesce("n_hits", F.lit(0)).cast("bigint").alias("n_hits"))


def suspects(flagged: DataFrame) -> DataFrame:
    """One row per client behind the flagged transactions; a transaction counts once, whatever the number of rules."""
    by_rule = [F.max((F.col("event_type") == label).cast("int")).alias(f"n_{label.lower()}") for label in LABELS]
    once = flagged.groupBy("client_id", "transaction_id").agg(
        *[F.max(c).alias(c) for c in ("passport", "fio", "phone", "amount", "oper_result", "transaction_date")], *by_rule)
    moved = F.sum(F.when(F.col("oper_result") == "SUCCESS", F.col("amount")))
    return once.groupBy("client_id").agg(
        *[F.max(c).alias(c) for c in ("passport", "fio", "phone")], F.count("*").alias("n_transactions"),
        *[F.sum(f"n_{label.lower()}").alias(f"n_{label.lower()}") for label in LABELS],
        F.coalesce(moved, F.lit(0)).cast("decimal(28,2)").alias("amount_success"),
        F.min("transaction_date").alias("first_event"), F.max("transaction_date").alias("last_event"))


def terminal_changes(history: DataFrame) -> DataFrame:
    """Every change of a terminal's valid version, with the values before and after it."""
    versions = Window.partitionBy(terminals.KEY).orderBy("effective_from")
    values = F.struct(*terminals.TRACKED)
    after = F.timestamp_add("SECOND", F.lit(1), "effective_to")
    h = history.select(
        terminals.KEY, "effective_from", after.alias("after"), is_open().alias("open"), values.alias("own"),
        F.lag(values).over(versions).alias("old"), F.lag(after).over(versions).alias("old_after"),
        F.lead("effective_from").over(versions).alias("next_from"))
    none = F.lit(None).cast(h.schema["own"].dataType)
    follows = F.coalesce(F.col("old_after") == F.col("effective_from"), F.lit(False))
    begins = F.struct(F.col("effective_from").alias("changed_at"), F.when(follows, "changed").otherwise("new").alias("change_type"),
                      F.when(follows, F.col("old")).otherwise(none).alias("old"), F.col("own").alias("new"))
    ends = F.struct(F.col("after").alias("changed_at"), F.lit("deleted").alias("change_type"), F.col("own").alias("old"), none.alias("new"))
    gone = ~F.col("open") & ~F.coalesce(F.col("next_from") == F.col("after"), F.lit(False))
    events = h.select(terminals.KEY, F.explode(F.array_compact(F.array(begins, F.when(gone, ends)))).alias("e"))
    return events.select("e.changed_at", terminals.KEY, "e.change_type", *[
        F.col(f"e.{side}.terminal_{what}").alias(f"{side}_{what}") for what in ("type", "city", "address") for side in ("old", "new")])


def load_summary(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """For each feed date, what its files held and what the load made of them."""
    files = first_deliveries(inputs.feed_files()).withColumn("feed_date", feed_date_of("source_file"))
    lines = facts.staged_lines(inputs.txn_feed())
    has_id = F.col("transaction_id").isNotNull()
    late = F.to_date("transaction_date") < F.col("feed_date")
    listed = bl.blacklist_upsert(inputs.blacklist_feed()).withColumnRenamed("first_feed_date", "feed_date")
    change = terminals.snapshot_diff(spark, inputs.terminal_feed())
    parts = [
        files.groupBy("feed_date").agg(F.count("*").alias("n_files")),
        lines.groupBy("feed_date").agg(F.count("*").alias("txn_lines"), F.count_if(has_id).alias("txn_loaded"),
                                       F.count_if(~has_id).alias("txn_quarantined"), F.count_if(late).alias("txn_late")),
        first_delivery_lines(inputs.blacklist_feed()).groupBy("feed_date").agg(F.count("*").alias("blacklist_lines")),
        listed.groupBy("feed_date").agg(F.count("*").alias("blacklist_new")),
        terminals.snapshot_lines(inputs.terminal_feed()).groupBy("feed_date").agg(F.count("*").alias("terminal_lines")),
        change.groupBy("feed_date").agg(*[F.count_if(F.col("change_type") == c).alias(f"terminals_{c}") for c in ("new", "deleted", "changed")]),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.join(part, "feed_date", "left")
    counts = [c for c in out.columns if c not in ("feed_date", "n_files")]
    return out.select("feed_date", F.col("n_files").cast("int"), *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])
