"""Follow-ups on loaded data: charges to refund, terminals where cards are stolen, and repeated deliveries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions import epoch_seconds
from cardwatch.operators.sequence import time_bucket, with_previous
from cardwatch.plans.owners import CARD_KEY, with_card_key
from cardwatch.sources.deliveries import deliveries
from cardwatch.sources.tables import Inputs

CHARGE = ["card_num", "terminal", "oper_type", "amount"]


def double_charges(fact: DataFrame, gap: int = 60, bucket_seconds: int = 3600) -> DataFrame:
    """Accepted operations that repeat an equal one at most ``gap`` seconds after it, with the one that began the series.

    Equal are operations with the same card, terminal, type and amount.  A busy card's
    operations are split by hour: one hour takes over the series left open by those before
    it from a summary with one row per hour.  Operations without an equal one, which are
    most, are told by a hash and left out before anything is sorted.
    """
    sound = fact.where(F.col("oper_result") == "SUCCESS").dropna(subset=[*CHARGE, "transaction_date"]).withColumn("_s", epoch_seconds("transaction_date"))
    sound = sound.withColumn("_equal", F.xxhash64(*CHARGE))
    several = sound.groupBy("_equal").agg(F.count("*").alias("n")).where("n > 1")
    sound = sound.join(several, "_equal", "left_semi").select("_s", "transaction_id", "transaction_date", *CHARGE)
    order, bucket = ["transaction_date", "transaction_id"], time_bucket(F.col("_s"), bucket_seconds)
    begins = F.coalesce(F.col("_s") - F.col("prev1__s") > gap, F.lit(True))
    rows = with_previous(sound, CHARGE, order, bucket, ["_s"], 1).select(
        "*", bucket.alias("_bucket"), begins.alias("_begins"), F.when(begins, F.struct(*order, "_s")).alias("_first"))
    here = Window.partitionBy(*CHARGE, "_bucket").orderBy(*order)
    rows = rows.withColumn("_first", F.last("_first", ignorenulls=True).over(here))
    before = Window.partitionBy(*CHARGE).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    left_open = rows.groupBy(*CHARGE, "_bucket").agg(F.max("_first").alias("_last")).select(
        *CHARGE, "_bucket", F.last("_last", ignorenulls=True).over(before).alias("_earlier"))
    repeats = rows.where(~F.col("_begins")).join(left_open, [*CHARGE, "_bucket"]).withColumn("_first", F.coalesce("_first", "_earlier"))
    return repeats.select("transaction_id", F.col("_first.transaction_id").alias("original_id"), (F.col("_s") - F.col("_first._s")).alias("seconds_after"),
                          "transaction_date", "amount", "card_num", "terminal", "oper_type")


def compromised_terminals(fact: DataFrame, misused: DataFrame) -> DataFrame:
    """Each terminal with its cards, and those of them that were misused on a later day.

    ``misused`` holds the transactions that point to a stolen card.  Operations are dealt by card once, to meet
    the misused cards and to be reduced to one row per terminal and card.
    """
    hit = with_card_key(misused.groupBy("card_num").agg(F.min("txn_day").alias("hit_day"))).drop("card_num")
    used = with_card_key(fact.where(F.col("terminal").isNotNull() & F.col("card_num").isNotNull())).select(*CARD_KEY, "terminal", "txn_day", "transaction_date")
    early = F.when(F.col("txn_day") < F.col("hit_day"), F.col("transaction_date"))
    cards = used.join(hit, CARD_KEY, "left").groupBy("terminal", *CARD_KEY).agg(F.min(early).alias("first"), F.max(early).alias("last"))
    found = cards.groupBy("terminal").agg(
        F.count("*").alias("n_cards"), F.count("first").alias("n_hit_cards"), F.min("first").alias("first_use"), F.max("last").alias("last_use"))
    return found.select("terminal", "n_cards", "n_hit_cards", (F.col("n_hit_cards") / F.col("n_cards")).alias("share"), "first_use", "last_use")


def redelivery_check(inputs: Inputs) -> DataFrame:
    """Each repeated delivery of a file against the one that was loaded: lines added and removed.

    Only files with several deliveries have their lines compared, as counted texts, so
    their order does not matter and repeated lines count by their number.
    """
    feeds = [inputs.txn_feed(), inputs.terminal_feed(), inputs.blacklist_feed()]
    key = ["source_file", "arrived_at"]
    listed = inputs.feed_files().select(*key, F.lit(0).cast("bigint").alias("n_lines"))
    arrived = deliveries(*feeds).select(*key, "n_lines").unionByName(listed).groupBy(*key).agg(F.sum("n_lines").alias("n_lines"))
    # The first delivery with lines is the one that was loaded.
    by_name = Window.partitionBy("source_file").orderBy(F.col("n_lines") == 0, "arrived_at")
    again = arrived.select("*", F.row_number().over(by_name).alias("_n"), F.first("arrived_at").over(by_name).alias("loaded_at"),
                           F.first("n_lines").over(by_name).alias("n_loaded")).where(F.col("_n") > 1).drop("_n")
    # One row per file name: it grows with the calendar, not with the lines.
    names = F.broadcast(again.select("source_file").distinct())

    def contents(feed: DataFrame) -> DataFrame:
        compared = [c for c in feed.columns if c not in (*key, "line_no", "row_no")]
        text = F.to_json(F.struct(*compared), {"ignoreNullFields": "false"})
        return feed.join(names, "source_file", "left_semi").groupBy(*key, text.alias("line")).agg(F.count("*").alias("n"))

    lines = reduce(DataFrame.unionByName, map(contents, feeds))
    loaded = lines.select("source_file", F.col("arrived_at").alias("loaded_at"), "line", F.col("n").alias("n_there"))
    same = lines.join(again.select(*key, "loaded_at"), key).join(loaded, ["source_file", "loaded_at", "line"])
    same = same.groupBy(*key).agg(F.sum(F.least("n", "n_there")).alias("same"))
    kept = F.coalesce("same", F.lit(0))
    return again.join(same, key, "left").select(
        *key, "loaded_at", "n_lines", "n_loaded", (F.col("n_lines") - kept).alias("n_added"), (F.col("n_loaded") - kept).alias("n_removed"))
