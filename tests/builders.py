"""Small hand-built inputs for rule and history tests.

All names, passports, cards and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cardwatch.functions import parse_amount

D = dt.date(2025, 3, 20)


def ts(day: dt.date, hhmmss: str) -> dt.datetime:
    h, m, s = (int(x) for x in (hhmmss.split(":") + ["0"])[:3])
    return dt.datetime.combine(day, dt.time(h, m, s))


def fact(spark, rows):
    """rows: (id, datetime, amount text, card, result, terminal)."""
    df = spark.createDataFrame(
        rows, "transaction_id string, transaction_date timestamp_ntz, amount string, card_num string, "
        "oper_result string, terminal string",
    )
    return df.select(
        "transaction_id", "transaction_date", parse_amount("amount").alias("amount"), "card_num",
        F.lit("PAYMENT").alias("oper_type"), "oper_result", "terminal",
        F.to_date("transaction_date").alias("txn_day"), F.to_date("transaction_date").alias("feed_date"),
    )


def owners(spark, rows):
    """rows: (card, account_valid_to, client, passport, passport_valid_to, fio, listed_from)."""
    return spark.createDataFrame(
        [(c, "A" + c, avt, cl, p, pvt, fio, "+7 900", lf) for c, avt, cl, p, pvt, fio, lf in rows],
        "card_num string, account string, account_valid_to date, client_id string, passport_num string, "
        "passport_valid_to date, fio string, phone string, listed_from date",
    )


def history(spark, rows):
    """rows: (terminal, city, from, to)."""
    return spark.createDataFrame(
        [(t, "ATM", c, "addr", 0, f, to) for t, c, f, to in rows],
        "terminal_id string, terminal_type string, terminal_city string, terminal_address string, "
        "deleted_flg int, effective_from timestamp_ntz, effective_to timestamp_ntz",
    )


def open_history(spark, cities: dict[str, str]):
    start = dt.datetime(2025, 1, 1)
    end = dt.datetime(2999, 12, 31, 23, 59, 59)
    return history(spark, [(t, c, start, end) for t, c in cities.items()])
