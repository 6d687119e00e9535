"""Type-1 upsert of master data with audit dates.

The stored table takes the incoming values in place: a new key is inserted with
``create_dt`` set to the load date, a key whose tracked values changed (NULL
equal to NULL) keeps its ``create_dt`` and gets ``update_dt`` set to the load
date, and everything else stays as stored.  Keys missing from the incoming rows
are kept.  One full outer join on the key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.sequence import with_previous


def scd1_merge(
    stored: DataFrame,
    incoming: DataFrame,
    key: str,
    tracked: Sequence[str],
    load_date: dt.date,
    created: str = "create_dt",
    updated: str = "update_dt",
) -> DataFrame:
    cols = [key, *tracked]
    s = stored.select(*[F.col(c).alias(f"s_{c}") for c in [*cols, created, updated]])
    i = incoming.select(*[F.col(c).alias(f"i_{c}") for c in cols])
    j = s.join(i, F.col(f"s_{key}") == F.col(f"i_{key}"), "full_outer")
    has_old, has_new = F.col(f"s_{key}").isNotNull(), F.col(f"i_{key}").isNotNull()
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(f"s_{c}").eqNullSafe(F.col(f"i_{c}"))
    changed = has_old & has_new & ~same
    day = F.lit(load_date)
    return j.select(
        *[F.when(has_new, F.col(f"i_{c}")).otherwise(F.col(f"s_{c}")).alias(c) for c in cols],
        F.when(has_old, F.col(f"s_{created}")).otherwise(day).alias(created),
        F.when(changed, day).otherwise(F.col(f"s_{updated}")).alias(updated),
    )


def apply_changes(
    stored: DataFrame,
    changes: DataFrame,
    key: str,
    tracked: Sequence[str],
    created: str = "create_dt",
    updated: str = "update_dt",
) -> DataFrame:
    """The stored table after a log of whole-row changes (``change_no``, ``change_day``), applied in their order.

    Each change is compared with the row before it, stored or changed, by the same
    rule as in :func:`scd1_merge`, so no change has to wait for another.  A key with
    very many changes is split by their number.
    """
    before_all = F.lit(-1).cast("long")
    rows = stored.select(key, *tracked, before_all.alias("_no"), created, updated).unionByName(
        changes.select(key, *tracked, F.col("change_no").alias("_no"), F.col("change_day").alias(created), F.lit(None).cast("date").alias(updated))
    )
    steps = with_previous(rows, [key], ["_no"], F.floor(F.col("_no") / 10_000), [*tracked, "_no"], 1)
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"prev1_{c}"))
    when = F.when(F.col("prev1__no").isNotNull() & ~same, F.col(created)).otherwise(F.col(updated))
    latest = steps.withColumn("_when", when).groupBy(key).agg(
        F.max_by(F.struct(*tracked), "_no").alias("_row"),
        F.min_by(created, "_no").alias(created),
        F.max_by("_when", F.when(F.col("_when").isNotNull(), F.col("_no"))).alias(updated),
    )
    return latest.select(key, "_row.*", created, updated)
