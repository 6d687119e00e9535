"""A keyed table stored as what each feed date changed in it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.sources.tables import read_or_empty


class ChangeTable:
    """Rows by key below ``path``: small daily changes on top of the whole table of some earlier date.

        changes/feed_date=F/   rows that date F added or replaced
        whole/feed_date=F/     all rows as they stood after date F
        folds/                 one row for each date whose whole table is complete

    A date without changes writes an empty file.  ``stays`` tells which rows count: one for
    which it is false removes its key, unless the same date brings the key again.  The table
    can be read as of every date, and reading takes the changes since the last whole table.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, schema: str, stays: Column | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.schema = schema
        self.stays = F.lit(True) if stays is None else stays
        self._folds: set[dt.date] | None = None

    def changes(self, until: dt.date, after: dt.date | None = None) -> DataFrame:
        """Every change of the dates up to ``until``, with its ``feed_date``."""
        rows = read_or_empty(self.spark, f"{self.path}/changes", f"{self.schema}, feed_date date").where(F.col("feed_date") <= F.lit(until))
        return rows if after is None else rows.where(F.col("feed_date") > F.lit(after))

    def folded(self, until: dt.date) -> dt.date | None:
        """The last date up to ``until`` whose whole table is stored (the dates are read once, then kept up to date)."""
        if self._folds is None:
            self._folds = {r["feed_date"] for r in read_or_empty(self.spark, f"{self.path}/folds", "feed_date date").collect()}
        return max((d for d in self._folds if d <= until), default=None)

    def as_of(self, day: dt.date) -> DataFrame:
        """The table as it stood after ``day``."""
        base = self.folded(day)
        changes = self.changes(day, base)
        row = F.struct(*[c for c in changes.columns if c != "feed_date"])
        latest = changes.groupBy(self.key).agg(F.max_by(row, F.struct("feed_date", self.stays.alias("stays"))).alias("row")).select("row.*")
        if base is None:
            return latest.where(self.stays)
        whole = self.spark.read.schema(self.schema).parquet(f"{self.path}/whole/feed_date={base.isoformat()}")
        return whole.join(latest.select(self.key), self.key, "left_anti").unionByName(latest.where(self.stays))

    def change(self, rows: DataFrame, day: dt.date) -> None:
        """Store what ``day`` changed; what an interrupted load of the date left is replaced."""
        rows.write.mode("overwrite").parquet(f"{self.path}/changes/feed_date={day.isoformat()}")

    def change_all(self, rows: DataFrame) -> None:
        """Store the changes of many dates, each row with its ``feed_date``."""
        rows.hint("rebalance", "feed_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("feed_date").parquet(f"{self.path}/changes")

    def fold(self, day: dt.date) -> None:
        """Store the whole table as of ``day``, so that readers need none of the changes before."""
        self.as_of(day).write.mode("overwrite").parquet(f"{self.path}/whole/feed_date={day.isoformat()}")
        self.spark.createDataFrame([(day,)], "feed_date date").coalesce(1).write.mode("append").parquet(f"{self.path}/folds")
        self._folds = None
