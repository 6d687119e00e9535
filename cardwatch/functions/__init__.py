"""Column expressions shared by the jobs; all of them are built-in Spark functions."""

from cardwatch.functions.columns import (
    OPEN_END,
    amount_is_valid,
    epoch_seconds,
    feed_date_of,
    feed_entity_of,
    feed_ext_of,
    full_name,
    midnight,
    open_end,
    parse_amount,
)

__all__ = [
    "OPEN_END",
    "amount_is_valid",
    "epoch_seconds",
    "feed_date_of",
    "feed_entity_of",
    "feed_ext_of",
    "full_name",
    "midnight",
    "open_end",
    "parse_amount",
]
