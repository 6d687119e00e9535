"""Fail-fast validation of loads."""

from __future__ import annotations

from pyspark.sql import DataFrame


class LoadRefused(ValueError):
    """Raised when a feed fails its checks; nothing has been written."""


def refuse_if_any(violations: DataFrame, what: str, sample: int = 5) -> None:
    """Raise :class:`LoadRefused` when ``violations`` has any row.

    Only a handful of offending rows are fetched for the message.
    """
    rows = violations.limit(sample).collect()
    if rows:
        shown = "; ".join(str(r.asDict()) for r in rows)
        raise LoadRefused(f"{what}: {shown}")
