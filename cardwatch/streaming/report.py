"""The daily load and report, driven by file arrivals.

The lines of the three feeds and the list of delivered files are stored as they
arrive.  A file is listed once it has landed whole, also if it has no lines, so the
list is read last.  A feed date is loaded and reported, exactly as the production loop
does, once its three files are listed and every earlier date is done, also one whose
files are still to come.  Files dated before the first loaded date are set aside.  The
warehouse records what it has loaded, reported and exported, so a restart goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardwatch.plans.warehouse import Warehouse, new_run_id
from cardwatch.sources.feeds import Feeds
from cardwatch.sources.tables import Inputs
from cardwatch.streaming.feeds import Store, lines_of, run_stream

# The order in which landed files are taken: the list of files comes last.
FEEDS = ("txn", "terminals", "blacklist", "files")


class ReportStream:
    def __init__(self, spark: SparkSession, root: str, master: Inputs):
        self.spark = spark
        self.root = root.rstrip("/")
        self.stages = {feed: Store(spark, f"{self.root}/staged/{feed}") for feed in FEEDS}
        self.warehouse = Warehouse(spark, f"{self.root}/warehouse")
        self.warehouse.load_master(master)

    def _stage(self, feed: str):
        store = self.stages[feed]

        def handle(batch: DataFrame, batch_id: int) -> None:
            files = store.new_files(batch, batch_id)
            if files is not None:
                run = new_run_id()
                store.append("lines", lines_of(batch, files).drop("feed_date"), run)
                store.record(files, batch_id, run)

        return handle

    def run(self, landings: dict[str, str], schemas: dict[str, StructType]) -> None:
        """Take what has landed for each feed, then load and report every date that is ready, in order."""
        for feed in FEEDS:
            store = self.stages[feed]
            run_stream(self.spark, landings[feed], schemas[feed], store.checkpoint(), self._stage(feed))
        staged = [self.stages[f].read("lines", ", ".join(f"{c.name} {c.dataType.simpleString()}" for c in schemas[f])) for f in FEEDS]
        feeds = Feeds(*staged)
        # Loaded dates go along, as a stop may have left their report or export undone.
        self.warehouse.run(feeds, self.warehouse.loaded_days() + self.warehouse.ready(feeds))
