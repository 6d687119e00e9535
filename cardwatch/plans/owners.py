"""Card owners and the transaction enrichment every rule shares.

Master tables are joined on exact text: a trailing blank or a case difference is
no match, and such cards simply have no owner.  Client ids stay text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import epoch_seconds, full_name
from cardwatch.operators.sequence import time_bucket, with_previous

OWNER_COLUMNS = [
    "card_num", "account", "account_valid_to", "client_id",
    "passport_num", "passport_valid_to", "fio", "phone",
]


# What stands for a card number where many transactions are moved.
CARD_KEY = ["_card_no", "_card_text"]
PLAIN_CARD = r"\A[0-9]{4}( [0-9]{4}){3}\z"


def with_card_key(rows: DataFrame) -> DataFrame:
    """Rows with ``CARD_KEY``: sixteen digits in groups of four as a number, any other card number as the text it is.

    Together the two columns are equal exactly where the texts are, and NULL stays NULL.
    The number takes a third of the text's room in a shuffle.
    """
    card = F.col("card_num")
    plain = card.rlike(PLAIN_CARD)
    number = F.when(plain, F.replace(card, F.lit(" "), F.lit("")).try_cast("bigint")).otherwise(F.lit(-1))
    return rows.withColumns(dict(zip(CARD_KEY, (number, F.when(plain, F.lit("")).otherwise(card)), strict=True)))


def with_owner(transactions: DataFrame, owners: DataFrame) -> DataFrame:
    """Transactions, with ``card_num`` or already with ``CARD_KEY``, joined to their card's owner; others drop out."""
    keyed = transactions if CARD_KEY[0] in transactions.columns else with_card_key(transactions)
    return keyed.drop("card_num").join(with_card_key(owners), CARD_KEY).drop(*CARD_KEY)


def card_owners(cards: DataFrame, accounts: DataFrame, holders: DataFrame) -> DataFrame:
    """Every card resolved to its account and client; cards without both give no row."""
    c = cards.select("card_num", "account")
    a = accounts.select("account", F.col("valid_to").alias("account_valid_to"), F.col("client").alias("client_id"))
    h = holders.select(
        "client_id",
        "passport_num",
        "passport_valid_to",
        full_name("first_name", "patronymic", "last_name").alias("fio"),
        "phone",
    )
    return c.join(a, "account").join(h, "client_id").select(*OWNER_COLUMNS)


def owners_with_listing(owners: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Owners with ``listed_from``: the first feed date on which their passport was blacklisted.

    Joining the blacklist to the owners (a dimension) rather than to the
    transactions keeps the fact to a single owner join.
    """
    bl = blacklist.select(F.col("passport_num"), F.col("first_feed_date").alias("listed_from"))
    return owners.join(bl, "passport_num", "left")


def master_rows(holders: DataFrame, accounts: DataFrame, cards: DataFrame) -> DataFrame:
    """The three master tables as one list: ``ref`` is an account's client or a card's account."""
    h = holders.select(F.lit("client").alias("master"), F.col("client_id").alias("id"), F.lit(None).cast("string").alias("ref"),
                       F.col("passport_valid_to").alias("valid_to"), "last_name", "first_name", "patronymic", "date_of_birth",
                       "passport_num", "phone", "create_dt", "update_dt")
    a = accounts.select(F.lit("account").alias("master"), F.col("account").alias("id"), F.col("client").alias("ref"), "valid_to", "create_dt", "update_dt")
    c = cards.select(F.lit("card").alias("master"), F.col("card_num").alias("id"), F.col("account").alias("ref"), "create_dt", "update_dt")
    return h.unionByName(a, allowMissingColumns=True).unionByName(c, allowMissingColumns=True)


def master_orphans(cards: DataFrame, accounts: DataFrame, holders: DataFrame) -> DataFrame:
    """Accounts whose client is no holder and cards whose account is no account (NULL counts)."""
    acc = accounts.join(holders.select(F.col("client_id").alias("client")), "client", "left_anti").select(
        F.lit("account_without_client").alias("problem"), F.col("account").alias("key"), F.col("client").alias("ref")
    )
    crd = cards.join(accounts.select("account"), "account", "left_anti").select(
        F.lit("card_without_account").alias("problem"), F.col("card_num").alias("key"), F.col("account").alias("ref")
    )
    return acc.unionByName(crd)


def terminal_cities(history: DataFrame) -> DataFrame:
    """Terminal versions reduced to what the as-of join needs.

    Spark broadcasts them while they are small; beyond that, its skew handling splits
    the lines of a busy terminal.
    """
    return history.select("terminal_id", "terminal_city", "effective_from", "effective_to")


def with_terminal_city(owned: DataFrame, history: DataFrame) -> DataFrame:
    """Transactions joined to the terminal version valid at their time (ends inclusive).

    The flag ``deleted_flg`` is not consulted: a version closed by deletion was
    still valid until it closed.
    """
    h = terminal_cities(history)
    cond = (
        (owned["terminal"] == h["terminal_id"])
        & (h["effective_from"] <= owned["transaction_date"])
        & (owned["transaction_date"] <= h["effective_to"])
    )
    return owned.join(h, cond).drop("terminal_id", "effective_from", "effective_to")


def enriched_transactions(fact: DataFrame, owners: DataFrame, history: DataFrame) -> DataFrame:
    """Each transaction with its owner and the city of its terminal at the transaction's time."""
    owned = fact.join(owners, "card_num")
    return with_terminal_city(owned, history).select(
        "transaction_id", "transaction_date", "txn_day", "card_num", "client_id",
        "passport_num", "fio", "phone", "terminal", "terminal_city",
    )


def orphan_transactions(fact: DataFrame, owners: DataFrame, history: DataFrame) -> DataFrame:
    """Transactions no rule can attribute: ``no_owner`` and/or ``no_terminal``."""
    base = fact.select("transaction_id", "txn_day", "card_num", "terminal", "transaction_date")
    no_owner = base.join(owners.select("card_num"), "card_num", "left_anti").withColumn("reason", F.lit("no_owner"))
    h = terminal_cities(history)
    cond = (
        (base["terminal"] == h["terminal_id"])
        & (h["effective_from"] <= base["transaction_date"])
        & (base["transaction_date"] <= h["effective_to"])
    )
    no_terminal = base.join(h, cond, "left_anti").withColumn("reason", F.lit("no_terminal"))
    cols = ["transaction_id", "txn_day", "card_num", "terminal", "reason"]
    return no_owner.select(*cols).unionByName(no_terminal.select(*cols))


def client_next_city(enriched: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Each client's operation with the time and city of the client's next operation that day.

    Order is (transaction_date, transaction_id); the last operation of a day has
    no next one.  Built on :func:`with_previous` in descending order, so a busy
    client's day is split by hour.
    """
    e = enriched.where(F.col("transaction_date").isNotNull()).withColumn("_s", epoch_seconds("transaction_date"))
    nxt = with_previous(
        e,
        ["client_id", "txn_day"],
        ["transaction_date", "transaction_id"],
        time_bucket(F.col("_s"), bucket_seconds),
        ["transaction_id", "transaction_date", "terminal_city"],
        1,
        prefix="next",
        descending=True,
    )
    return nxt.select(
        "transaction_id", "client_id", "transaction_date", "terminal_city",
        F.col("next1_transaction_id").alias("next_id"),
        F.col("next1_transaction_date").alias("next_date"),
        F.col("next1_terminal_city").alias("next_city"),
    )
