"""The transaction fact: typed, keyed lines of the first delivery of every daily file.

Checks run before anything is written.  A line without ``transaction_id`` goes to
a quarantine output; a repeated id or an amount that is not a number refuses the
whole load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import amount_is_valid, parse_amount
from cardwatch.operators.guards import refuse_if_any
from cardwatch.sources.deliveries import first_delivery_lines

FACT_COLUMNS = [
    "transaction_id", "transaction_date", "amount", "card_num",
    "oper_type", "oper_result", "terminal", "txn_day", "feed_date",
]


def staged_lines(txn_feed: DataFrame) -> DataFrame:
    """Raw lines of every first-delivered transaction file, amount still as delivered text."""
    return first_delivery_lines(txn_feed).select(
        "source_file", "line_no", "transaction_id", "transaction_date", "amount",
        "card_num", "oper_type", "oper_result", "terminal", "feed_date",
    )


def line_problems(lines: DataFrame) -> DataFrame:
    """Every (line, failed check) of staged transaction lines.

    Reasons: ``null_id``, ``repeated_id`` (every occurrence of an id seen on two or
    more lines, in one file or several), ``null_date`` and ``bad_amount``.
    Repeats are found by counting ids, a shuffle of one narrow column.
    """
    key = ["source_file", "line_no", "transaction_id"]
    single = lines.select(
        *key,
        F.explode(
            F.array(
                F.when(F.col("transaction_id").isNull(), F.lit("null_id")),
                F.when(F.col("transaction_date").isNull(), F.lit("null_date")),
                F.when(~amount_is_valid("amount"), F.lit("bad_amount")),
            )
        ).alias("reason"),
    ).where(F.col("reason").isNotNull())
    repeated_ids = (
        lines.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("transaction_id")
    )
    repeated = lines.join(repeated_ids, "transaction_id", "left_semi").select(*key, F.lit("repeated_id").alias("reason"))
    return single.unionByName(repeated)


def load_problems(lines: DataFrame, stored_ids: DataFrame | None = None) -> DataFrame:
    """Lines that refuse a fact load: repeated ids and bad amounts among lines with an id.

    Repeated ids are found by one aggregation over the id column (each reported
    once, at its first line); nothing is joined back to the lines.  With
    ``stored_ids`` (the ids already in the fact), an id that is already stored
    also refuses the load.
    """
    keyed = lines.where(F.col("transaction_id").isNotNull())
    bad = keyed.where(~amount_is_valid("amount")).select(
        "source_file", "line_no", "transaction_id", F.lit("bad_amount").alias("reason")
    )
    first = F.min(F.struct("source_file", "line_no"))
    repeated = (
        keyed.groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("n"), first.alias("at"))
        .where(F.col("n") > 1)
        .select("at.source_file", "at.line_no", "transaction_id", F.lit("repeated_id").alias("reason"))
    )
    problems = bad.unionByName(repeated)
    if stored_ids is not None:
        again = keyed.join(stored_ids.select("transaction_id"), "transaction_id", "left_semi").select(
            "source_file", "line_no", "transaction_id", F.lit("already_stored").alias("reason")
        )
        problems = problems.unionByName(again)
    return problems


def typed_fact(lines: DataFrame) -> DataFrame:
    """Fact rows of staged lines that carry an id: texts as delivered, amount as DECIMAL(18,2).

    ``txn_day`` is the calendar day of ``transaction_date``; a late line keeps its
    own day.  The amount expression fails the job on a value that is not a number.
    """
    return lines.where(F.col("transaction_id").isNotNull()).select(
        "transaction_id",
        "transaction_date",
        parse_amount("amount").alias("amount"),
        "card_num",
        "oper_type",
        "oper_result",
        "terminal",
        F.to_date("transaction_date").alias("txn_day"),
        "feed_date",
    )


def quarantine(lines: DataFrame) -> DataFrame:
    """Staged lines without a ``transaction_id``; they never reach the fact."""
    return lines.where(F.col("transaction_id").isNull())


def checked_lines(txn_feed: DataFrame) -> DataFrame:
    """The lines of every first-delivered file, refused if any of them breaks the load."""
    lines = staged_lines(txn_feed)
    refuse_if_any(load_problems(lines), "transaction feed refused")
    return lines


def late_arrivals(txn_feed: DataFrame) -> DataFrame:
    """First-delivered lines whose own day is before the feed date of their file.

    These lines are stored with their own ``txn_day`` but the report of that day,
    run right after its own load, never sees them.
    """
    lines = staged_lines(txn_feed).where(F.col("transaction_date").isNotNull())
    day = F.to_date("transaction_date")
    return lines.where(day < F.col("feed_date")).select(
        "source_file",
        "line_no",
        "transaction_id",
        "transaction_date",
        day.alias("txn_day"),
        "feed_date",
        F.datediff("feed_date", day).cast("int").alias("days_late"),
    )
