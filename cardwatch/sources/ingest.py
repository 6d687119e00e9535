"""Consume-once staging of delivered files.

Each file name is staged once, from its first delivery; re-deliveries and names
already consumed are skipped.  Lines are written first, partitioned by file
(overwriting that file's partition, so a retry replaces rather than repeats),
and the file is recorded as consumed afterwards.  Readers only see files that
are recorded, so a stop at any point resumes without loss or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions import feed_date_of
from cardwatch.sources.deliveries import first_deliveries
from cardwatch.sources.tables import read_or_empty

CONSUMED_SCHEMA = "source_file string, arrived_at timestamp_ntz, consumed_at timestamp"


class StagingArea:
    """Staged lines and the record of consumed files below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def consumed(self) -> DataFrame:
        return read_or_empty(self.spark, self._path("consumed"), CONSUMED_SCHEMA)

    def pending(self, feed: DataFrame) -> DataFrame:
        """First deliveries of names not yet consumed."""
        return first_deliveries(feed).join(self.consumed().select("source_file"), "source_file", "left_anti")

    def ingest(self, feed: DataFrame) -> list[str]:
        """Stage every pending file of ``feed``; returns the names staged by this run."""
        todo = self.pending(feed).persist()
        names = [r["source_file"] for r in todo.select("source_file").collect()]
        if names:
            lines = feed.join(F.broadcast(todo), ["source_file", "arrived_at"], "left_semi")
            lines.withColumn("feed_date", feed_date_of("source_file")).drop("arrived_at").write.mode(
                "overwrite"
            ).option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(self._path("lines"))
            self.mark(todo)
        todo.unpersist()
        return names

    def mark(self, files: DataFrame) -> None:
        files.select("source_file", "arrived_at").withColumn("consumed_at", F.current_timestamp()).write.mode(
            "append"
        ).parquet(self._path("consumed"))

    def staged(self) -> DataFrame:
        """Lines of every consumed file."""
        if self.consumed().isEmpty():
            return self.spark.createDataFrame([], "source_file string")
        lines = self.spark.read.parquet(self._path("lines"))
        return lines.join(F.broadcast(self.consumed().select("source_file").distinct()), "source_file", "left_semi")

