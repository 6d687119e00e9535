"""Keyed tables maintained by last-write-wins upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(rows: DataFrame, key: str, values: Sequence[str], order: Sequence[str], earliest: Sequence[str] = ()) -> DataFrame:
    """One row per ``key``: ``values`` of its last row in ``order``, and the minimum of ``earliest``.

    ``max_by`` over a struct of the order columns is an ordinary aggregate, so
    Spark combines map-side before the shuffle and a hot key costs one small
    partial row per task.  A NULL value on the last row is kept as NULL.
    """
    ordering = F.struct(*[F.col(c) for c in order])
    aggs = [F.max_by(F.col(v), ordering).alias(v) for v in values]
    aggs += [F.min(F.col(c)).alias(c) for c in earliest]
    return rows.groupBy(key).agg(*aggs)


def upsert(stored: DataFrame, incoming: DataFrame, key: str, keep_earliest: Sequence[str] = ()) -> DataFrame:
    """``stored`` with ``incoming`` applied: incoming rows replace stored rows of the same key.

    Keys absent from ``incoming`` stay.  Columns in ``keep_earliest`` keep the
    smaller of the stored and incoming values (for example the first date a key
    was seen).  One full outer join on the key.
    """
    cols = stored.columns
    s = stored.select(*[F.col(c).alias(f"s_{c}") for c in cols])
    i = incoming.select(*[F.col(c).alias(f"i_{c}") for c in cols])
    j = s.join(i, F.col(f"s_{key}") == F.col(f"i_{key}"), "full_outer")
    has_new = F.col(f"i_{key}").isNotNull()
    out = []
    for c in cols:
        if c in keep_earliest:
            out.append(F.least(F.col(f"s_{c}"), F.col(f"i_{c}")).alias(c))
        else:
            out.append(F.when(has_new, F.col(f"i_{c}")).otherwise(F.col(f"s_{c}")).alias(c))
    return j.select(*out)
