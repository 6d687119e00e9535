"""The fraud rules, evaluated for a range of report days in one plan.

Every rule reads the transactions whose own day (``txn_day``) is a report day
and yields report rows ``(event_dt, passport, fio, phone, event_type,
report_dt)`` with ``report_dt`` the transaction's day.  Rejected operations
count and ``oper_type`` is ignored.  Putting the day into every join, window and
bucket key lets a backfill of many days run as one job, and each day sees only
its own operations; state that changes over time (blacklist, terminal versions)
is joined as it stood on that day.

Rules:
    bad_passport       expired (on or before the day) or blacklisted passport
    bad_account        expired account contract
    cities_anchor      different cities within an hour, one row per anchor
    cities_pair        different cities within an hour, one row per pair
    cities_consecutive a city change between consecutive operations within an hour
    probing            falling amounts, rejected then accepted, within twenty minutes
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import epoch_seconds
from cardwatch.operators.band import band_anchors, band_pairs, seconds_to_ts, with_neighbour, with_partner
from cardwatch.operators.scd2 import is_open
from cardwatch.operators.sequence import time_bucket, with_previous
from cardwatch.plans import facts
from cardwatch.plans.owners import CARD_KEY, with_card_key, with_owner, with_terminal_city

REPORT_COLUMNS = ["event_dt", "passport", "fio", "phone", "event_type", "report_dt"]
REPORT_SCHEMA = (
    "event_dt timestamp_ntz, passport string, fio string, phone string, event_type string, report_dt date"
)

# What the report says of a card's owner.
PERSON = ["passport_num", "fio", "phone"]

# Report labels of the four rules.
BAD_PASSPORT = "BAD_PASSPORT"
BAD_ACCOUNT = "BAD_ACCOUNT"
DIFF_CITIES = "DIFF_CITIES"
AMOUNT_PROBING = "AMOUNT_PROBING"

CITY_BAND_SECONDS = 3600
PROBING_SPAN_SECONDS = 1200


def report_rows(df: DataFrame, event_dt: Column | str, label: str, keep: Sequence[str] = ()) -> DataFrame:
    """Project owner-carrying rows to the six report columns, and those to ``keep``."""
    ev = F.col(event_dt) if isinstance(event_dt, str) else event_dt
    return df.select(
        ev.alias("event_dt"),
        F.col("passport_num").alias("passport"),
        "fio",
        "phone",
        F.lit(label).alias("event_type"),
        F.col("txn_day").alias("report_dt"),
        *keep,
    )


class RuleInputs:
    """What the rules read: the fact, the owners (with blacklist listing), terminal history (for the city rules only) and report days.

    Rules that take no day into account can do without report days: then every transaction counts.
    """

    def __init__(self, fact: DataFrame, owners: DataFrame, history: DataFrame | None, first_day: dt.date | None = None, last_day: dt.date | None = None):
        self.fact = fact
        # Rules that move many transactions carry this number instead of a person's texts.
        texts = [F.col(c) for c in PERSON]
        self.owners = owners.withColumn("person", F.xxhash64(*texts, *[c.isNull() for c in texts]))
        self.history = history
        self.first_day = first_day
        self.last_day = last_day

    def day_transactions(self) -> DataFrame:
        """Transactions of the report days; partition pruning applies on a stored fact."""
        if self.first_day is None:
            return self.fact
        day = F.col("txn_day")
        return self.fact.where((day >= F.lit(self.first_day)) & (day <= F.lit(self.last_day)))

    def on_time(self) -> RuleInputs:
        """The same inputs restricted to lines that arrived by the end of their own day.

        Reporting a date right after loading it sees exactly these: later files
        only add late lines, blacklist entries listed after the date, and
        terminal versions that start after it, none of which that report reads.
        """
        fact = self.fact.where(F.col("feed_date") <= F.col("txn_day"))
        return RuleInputs(fact, self.owners, self.history, self.first_day, self.last_day)

    def owned(self) -> DataFrame:
        """Report-day transactions with their card's owner; cards without an owner drop out."""
        return with_owner(self.day_transactions(), self.owners)

    def owned_by(self, *suspect: Callable[[Column], Column]) -> DataFrame:
        """Report-day transactions of owners who meet one of the conditions by the last report day.

        Conditions take a day and only ever turn from false to true, so they can pick
        the few owners of interest before the join; the caller applies them by day.
        """
        picked = reduce(Column.__or__, [condition(F.lit(self.last_day)) for condition in suspect])
        return with_owner(self.day_transactions(), self.owners.where(picked))

    def enriched(self, band: int = CITY_BAND_SECONDS) -> DataFrame:
        """What the city rules compare: owned transactions with their terminal's city at the transaction's time.

        A client's operation without another one within the band can't be in two cities, so
        it is left out before terminals are looked up.
        """
        return with_terminal_city(with_neighbour(self.owned(), ["client_id", "txn_day"], "transaction_date", band), self.history)

    def enriched_current(self) -> DataFrame:
        """Owned transactions with the city of their terminal's open version, whatever the time."""
        h = self.history.where(is_open()).select("terminal_id", "terminal_city")
        o = self.owned()
        return o.join(h, o["terminal"] == h["terminal_id"]).drop("terminal_id")


def passport_is_bad(day: Column) -> Column:
    """Whether an owner's passport had expired or was blacklisted by ``day``; NULL counts as no."""
    return (F.col("passport_valid_to") <= day) | (F.col("listed_from") <= day)


def account_is_bad(day: Column) -> Column:
    """Whether a card's account contract had ended by ``day``; NULL counts as no."""
    return F.col("account_valid_to") <= day


def bad_passport(inputs: RuleInputs) -> DataFrame:
    """Operations whose owner's passport expired on or before the day, or was listed by then.

    ``listed_from`` (first feed date that listed the passport) must be on or
    before the day, so a backfilled day never sees a later listing.  A passport
    both expired and listed gives one row.
    """
    return report_rows(inputs.owned_by(passport_is_bad).where(passport_is_bad(F.col("txn_day"))), "transaction_date", BAD_PASSPORT)


def bad_account(inputs: RuleInputs) -> DataFrame:
    """Operations on a card whose account contract ended on or before the day."""
    return report_rows(inputs.owned_by(account_is_bad).where(account_is_bad(F.col("txn_day"))), "transaction_date", BAD_ACCOUNT)


def _city_events(enriched: DataFrame) -> DataFrame:
    return enriched.where(F.col("transaction_date").isNotNull()).withColumn("_s", epoch_seconds("transaction_date"))


def cities_anchor(enriched: DataFrame, owners: DataFrame, band: int = CITY_BAND_SECONDS, apart: Sequence[str] = ()) -> DataFrame:
    """One row per anchor: a distinct (client, day, city, time) with an operation elsewhere within the band.

    ``event_dt`` is the later of the anchor's time and its earliest partner's
    time, so one simple pair gives two identical rows.  The search carries client ids
    only; names, phones and passports join the anchors that it finds.  Operations that differ
    in the columns ``apart`` are searched apart, and the rows keep these columns.
    """
    anchors = band_anchors(_city_events(enriched), ["client_id", "txn_day", *apart], "terminal_city", "_s", band)
    clients = owners.select("client_id", "passport_num", "fio", "phone").distinct()
    return report_rows(anchors.join(clients, "client_id"), seconds_to_ts(F.col("partner_seconds")), DIFF_CITIES, apart)


def _with_person(hits: DataFrame, owners: DataFrame) -> DataFrame:
    """Hits that carry ``client_id`` and ``person`` with the person's passport, name and phone."""
    return hits.join(owners.select("client_id", "person", *PERSON).distinct(), ["client_id", "person"])


def city_pairs(enriched: DataFrame, owners: DataFrame | None = None, band: int = CITY_BAND_SECONDS) -> DataFrame:
    """The pairs of :func:`cities_pair` with their ``client_id`` and the person's texts.

    Names, phones and passports join the pairs once found, from ``owners`` or else from the operations.
    """
    events = _city_events(enriched).where(F.col("client_id").isNotNull())
    pairs = band_pairs(events, ["client_id", "txn_day"], "terminal_city", "_s", "transaction_id", band, carry=["person"])
    return _with_person(pairs, enriched if owners is None else owners)


def cities_pair(enriched: DataFrame, owners: DataFrame | None = None, band: int = CITY_BAND_SECONDS) -> DataFrame:
    """One row per unordered pair of a client's operations in different cities within the band."""
    return report_rows(city_pairs(enriched, owners, band), seconds_to_ts(F.col("second__s")), DIFF_CITIES)


def cities_consecutive(enriched: DataFrame, owners: DataFrame | None = None, band: int = CITY_BAND_SECONDS) -> DataFrame:
    """The second of two consecutive operations of a client's day in different cities within the band.

    Names, phones and passports join as in :func:`cities_pair`.
    """
    e = _city_events(enriched).select("client_id", "person", "txn_day", "transaction_date", "transaction_id", "terminal_city", "_s")
    prev = with_previous(
        e, ["client_id", "txn_day"], ["transaction_date", "transaction_id"],
        time_bucket(F.col("_s"), band), ["terminal_city", "_s"], 1,
    )
    hit = prev.where((F.col("prev1_terminal_city") != F.col("terminal_city")) & (F.col("_s") - F.col("prev1__s") <= band))
    return report_rows(_with_person(hit, enriched if owners is None else owners), "transaction_date", DIFF_CITIES)


def minute_of(time: str) -> Column:
    return time_bucket(epoch_seconds(time), 60)


def probing_chains(
    transactions: DataFrame,
    partition_by: Sequence[str],
    n_ops: int,
    span: int = PROBING_SPAN_SECONDS,
    bucket: Column | None = None,
) -> DataFrame:
    """The last operation of every chain of ``n_ops`` consecutive operations that probes amounts.

    Consecutive in (transaction_date, transaction_id) order within
    ``partition_by`` (plus the day); amounts strictly fall, every operation but
    the last is exactly ``REJECT``, the last exactly ``SUCCESS``, and the first
    is at most ``span`` seconds before the last.  Operations are split by ``bucket``,
    their minute by default, so a busy card, or a day-wide order, spreads out.
    """
    t = transactions.where(F.col("transaction_date").isNotNull())
    for c in partition_by:
        t = t.where(F.col(c).isNotNull())
    k = n_ops - 1
    prev = with_previous(
        t, [*partition_by, "txn_day"], ["transaction_date", "transaction_id"],
        minute_of("transaction_date") if bucket is None else bucket, ["amount", "oper_result", "transaction_date"], k,
    )
    took = epoch_seconds("transaction_date") - epoch_seconds(f"prev{k}_transaction_date")
    cond = (F.col("oper_result") == "SUCCESS") & (took <= span)
    newer = F.col("amount")
    for i in range(1, k + 1):
        cond = cond & (F.col(f"prev{i}_oper_result") == "REJECT") & (F.col(f"prev{i}_amount") > newer)
        newer = F.col(f"prev{i}_amount")
    return prev.where(F.coalesce(cond, F.lit(False))).drop(*[c for c in prev.columns if c.startswith("prev")])


def probing(inputs: RuleInputs, partition_by: Sequence[str] = (), n_ops: int = 3, span: int = PROBING_SPAN_SECONDS) -> DataFrame:
    """Amount probing reported on the chain's last operation and its card's owner.

    With no ``partition_by`` the chain runs over all operations of the day,
    across cards, including those of unknown cards, which can form or break a
    chain; ``("card_num",)`` looks at each card on its own.
    """
    keys = [key for c in partition_by for key in (CARD_KEY if c == "card_num" else [c])]
    last = probing_chains(with_card_key(inputs.day_transactions()), keys, n_ops, span)
    return report_rows(with_owner(last, inputs.owners), "transaction_date", AMOUNT_PROBING)


def owner_hits(inputs: RuleInputs) -> DataFrame:
    """Owned transactions that meet ``bad_passport`` or ``bad_account``, with the rule's label in ``event_type``.

    An operation meeting both gives one row of each, as the two rules would.
    """
    passport, account = passport_is_bad(F.col("txn_day")), account_is_bad(F.col("txn_day"))
    return inputs.owned_by(passport_is_bad, account_is_bad).where(passport | account).select(
        "*",
        F.explode(
            F.array_compact(F.array(F.when(passport, F.lit(BAD_PASSPORT)), F.when(account, F.lit(BAD_ACCOUNT))))
        ).alias("event_type"),
    )


def owner_rules(inputs: RuleInputs) -> DataFrame:
    """``bad_passport`` and ``bad_account`` rows from one pass over the owned transactions."""
    return _owner_rows(owner_hits(inputs))


def _owner_rows(hits: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return hits.select(
        F.col("transaction_date").alias("event_dt"), F.col("passport_num").alias("passport"), "fio", "phone", "event_type",
        F.col("txn_day").alias("report_dt"), *keep,
    )


FLAGGED_COLUMNS = ["transaction_id", "event_type", "report_dt", "transaction_date", "amount", "oper_type", "oper_result",
                   "card_num", "terminal", "client_id", "passport", "fio", "phone"]


def _flagged(hits: DataFrame) -> DataFrame:
    renamed = {"report_dt": F.col("txn_day").alias("report_dt"), "passport": F.col("passport_num").alias("passport")}
    return hits.select(*[renamed.get(c, c) for c in FLAGGED_COLUMNS])


def misuse_hits(inputs: RuleInputs) -> DataFrame:
    """The transactions behind the city and the probing rule, which point to a stolen card.

    They carry the owner's ``client_id`` and ``person``; texts join the few that are found.
    Both operations of a city pair are flagged, each once however many partners it has.
    """
    columns = [*facts.FACT_COLUMNS, "client_id", "person"]
    cities = with_partner(_city_events(inputs.enriched()).select(*columns, "terminal_city", "_s"), ["client_id", "txn_day"], "terminal_city", "_s", CITY_BAND_SECONDS)
    probes = with_owner(probing_chains(with_card_key(inputs.day_transactions()), (), 3), inputs.owners)
    return cities.select(*columns, F.lit(DIFF_CITIES).alias("event_type")).unionByName(
        probes.select(*columns, F.lit(AMOUNT_PROBING).alias("event_type")))


def flagged_transactions(inputs: RuleInputs) -> DataFrame:
    """The transactions behind the report: one row per transaction and rule."""
    return _flagged(owner_hits(inputs)).unionByName(_flagged(_with_person(misuse_hits(inputs), inputs.owners)))


def fraud_report(inputs: RuleInputs) -> DataFrame:
    """The four reported rules for every report day: union with duplicates kept."""
    cities = cities_anchor(inputs.enriched(), inputs.owners)
    return owner_rules(inputs).unionByName(cities).unionByName(probing(inputs))


def _for_both(transactions: DataFrame) -> DataFrame:
    """Each transaction for the report after all loads, and with ``on_time`` once more if the report right after its day's load saw it."""
    seen = F.col("feed_date") <= F.col("txn_day")
    return transactions.withColumn("on_time", F.explode(F.when(seen, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))))


def both_reports(inputs: RuleInputs) -> DataFrame:
    """The rows of :func:`fraud_report` over all lines, and those over the on-time lines, told apart by ``on_time``.

    The transactions are joined and dealt out once for both, and copied only then.
    """
    apart = ["on_time"]
    cities = cities_anchor(_for_both(inputs.enriched()), inputs.owners, apart=apart)
    minutes = with_card_key(inputs.day_transactions()).withColumn("_minute", minute_of("transaction_date")).repartition("txn_day", "_minute")
    probes = with_owner(probing_chains(_for_both(minutes), apart, 3, bucket=F.col("_minute")), inputs.owners)
    return _owner_rows(_for_both(owner_hits(inputs)), apart).unionByName(cities).unionByName(report_rows(probes, "transaction_date", AMOUNT_PROBING, apart))
