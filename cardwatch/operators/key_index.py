"""The keys of a growing table, stored so that new keys can be looked up without moving the old ones."""

from __future__ import annotations

import datetime as dt
import hashlib
import threading
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.sources.tables import read_or_empty

RANGES_SCHEMA = "feed_date date, lowest string, highest string"


class KeyIndex:
    """Text keys below ``path``, a partition for each feed date, bucketed by hash and sorted.

    New keys are dealt to the same buckets and joined bucket by bucket, so stored keys are
    read where they lie.  The range of each date's keys is kept as well: where keys grow
    with time, as running numbers do, a look-up reads a few dates only, however many there are.

    The buckets are known to Spark through an external table of the session's catalog.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, buckets: int = 16):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.buckets = buckets
        self._ranges: list[tuple] | None = None
        self._noting = threading.Lock()
        self.name = f"key_index_{hashlib.sha256(self.path.encode()).hexdigest()[:16]}"

    def _table(self, days: Iterable[dt.date] = ()) -> str:
        """The name of the table, which knows at least the partitions of these dates."""
        place = self.path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.key} STRING, feed_date DATE) USING parquet PARTITIONED BY (feed_date) "
            f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.buckets} BUCKETS LOCATION '{place}/keys'"
        )
        parts = " ".join(f"PARTITION (feed_date = DATE'{d.isoformat()}')" for d in days)
        if parts:
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {parts}")
        return self.name

    def add(self, keys: DataFrame) -> None:
        """Store (key, feed_date); what these dates had before is replaced."""
        rows = keys.select(self.key, "feed_date")
        rows.repartition(self.buckets, self.key).write.option("partitionOverwriteMode", "dynamic").insertInto(self._table(), overwrite=True)
        found = rows.groupBy("feed_date").agg(F.min(self.key).alias("lowest"), F.max(self.key).alias("highest")).collect()
        self.spark.createDataFrame(found, RANGES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/ranges")
        with self._noting:
            self._ranges = None if self._ranges is None else self._ranges + [tuple(r) for r in found]

    def dates_between(self, lowest: str, highest: str) -> set[dt.date]:
        """The dates that may hold a key of this range (one range per date, read once, then kept up to date)."""
        with self._noting:
            if self._ranges is None:
                self._ranges = [tuple(r) for r in read_or_empty(self.spark, f"{self.path}/ranges", RANGES_SCHEMA).collect()]
            return {day for day, low, high in self._ranges if low <= highest and high >= lowest}

    def held(self, rows: DataFrame, days: Iterable[dt.date]) -> DataFrame:
        """The ``rows`` whose key is stored under one of these feed dates."""
        lowest, highest = rows.agg(F.min(self.key), F.max(self.key)).first()
        near = sorted(self.dates_between(lowest, highest) & set(days)) if lowest is not None else []
        if not near:
            return rows.limit(0)
        stored = self.spark.table(self._table(near)).where(F.col("feed_date").isin(near))
        return rows.repartition(self.buckets, self.key).join(stored.select(self.key), self.key, "left_semi")
