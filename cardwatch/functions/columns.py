"""Column expressions used across the warehouse.

All of them compile to JVM expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The open end of a type-2 version: a version still valid carries this effective_to.
OPEN_END = "2999-12-31 23:59:59"

# Feed files are named <entity>_DDMMYYYY.<ext>; the date in the name is the feed date.
FEED_NAME_PATTERN = r"^(.*)_([0-9]{8})\.([^.]+)$"

# An amount is digits, optionally followed by one '.' or ',' and one or two digits.
AMOUNT_PATTERN = r"^[0-9]+([.,][0-9]{1,2})?$"

_EPOCH = "1970-01-01 00:00:00"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def open_end() -> Column:
    """The open-end timestamp as a TIMESTAMP_NTZ literal."""
    return F.lit(dt.datetime(2999, 12, 31, 23, 59, 59)).cast("timestamp_ntz")


def feed_entity_of(name) -> Column:
    """Entity part of a feed file name: transactions, terminals or passport_blacklist."""
    return F.regexp_extract(_col(name), FEED_NAME_PATTERN, 1)


def feed_date_of(name) -> Column:
    """Feed date read from the DDMMYYYY part of a feed file name (NULL if absent)."""
    digits = F.regexp_extract(_col(name), FEED_NAME_PATTERN, 2)
    return F.try_to_date(F.when(digits != "", digits), "ddMMyyyy")


def feed_ext_of(name) -> Column:
    """Extension of a feed file name without the dot (txt, xlsx)."""
    return F.regexp_extract(_col(name), FEED_NAME_PATTERN, 3)


def _amount(amount) -> Column:
    """Delivered amount text as DECIMAL(18,2), NULL where it is no number or too large for the type."""
    text = F.trim(_col(amount))
    return F.when(text.rlike(AMOUNT_PATTERN), F.regexp_replace(text, ",", ".").try_cast("decimal(18,2)"))


def amount_is_valid(amount) -> Column:
    """True when the delivered amount text is a number with '.' or ',' as decimal mark that the fact can hold.

    Surrounding blanks are ignored; NULL is not valid.
    """
    return _amount(amount).isNotNull()


def parse_amount(amount, fail: bool = True) -> Column:
    """Delivered amount text as DECIMAL(18,2).

    With ``fail`` the expression raises at run time on a value that is not valid, so a
    bad line stops the job instead of loading a NULL.
    """
    if not fail:
        return _amount(amount)
    return F.coalesce(_amount(amount), F.raise_error(F.concat(F.lit("not a valid amount: "), F.coalesce(_col(amount), F.lit("NULL")))).cast("decimal(18,2)"))


def full_name(first, patronymic, last) -> Column:
    """First name, patronymic and last name joined by single blanks; NULL if any part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(patronymic), F.lit(" "), _col(last))


def epoch_seconds(ts) -> Column:
    """Whole seconds of a TIMESTAMP_NTZ since 1970-01-01, independent of the session zone."""
    return F.timestamp_diff("SECOND", F.lit(_EPOCH).cast("timestamp_ntz"), _col(ts))


def midnight(day) -> Column:
    """The TIMESTAMP_NTZ at 00:00:00 of a DATE."""
    return _col(day).cast("timestamp_ntz")
