"""Raw inputs: the three bank master tables and the three delivered feeds.

Each table is one Parquet dataset ``<folder>/<name>.parquet``.  Feeds arrive as
rows of delivered files: every line carries its ``source_file``, the delivery's
``arrived_at`` and its position in the file (``line_no`` or ``row_no``).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

HOLDERS = "card_holders"
ACCOUNTS = "bank_accounts"
CARDS = "bank_cards"
TXN_FEED = "txn_feed"
TERMINAL_FEED = "terminal_feed"
BLACKLIST_FEED = "blacklist_feed"
FEED_FILES = "feed_files"
# The change log of each master table.
CHANGES = {HOLDERS: "holder_changes", ACCOUNTS: "account_changes", CARDS: "card_changes"}

# Column lists picked by name; extra columns in a source are ignored.
HOLDER_COLUMNS = [
    "client_id", "last_name", "first_name", "patronymic", "date_of_birth",
    "passport_num", "passport_valid_to", "phone", "create_dt", "update_dt",
]
ACCOUNT_COLUMNS = ["account", "valid_to", "client", "create_dt", "update_dt"]
CARD_COLUMNS = ["card_num", "account", "create_dt", "update_dt"]
# The key and the columns of each master table, and those that only say when a row was written.
MASTERS = {HOLDERS: ("client_id", HOLDER_COLUMNS), ACCOUNTS: ("account", ACCOUNT_COLUMNS), CARDS: ("card_num", CARD_COLUMNS)}
AUDIT_COLUMNS = ("create_dt", "update_dt")
TXN_COLUMNS = [
    "transaction_id", "transaction_date", "amount", "card_num",
    "oper_type", "oper_result", "terminal",
]
TERMINAL_COLUMNS = ["terminal_id", "terminal_type", "terminal_city", "terminal_address"]
BLACKLIST_COLUMNS = ["passport", "date"]


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored table, or an empty one where nothing has been written yet; any other failure is raised.

    The schema is given, so that no job has to look it up in the files.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of a folder of Parquet datasets."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Inputs:
    """The raw tables of one folder, read lazily and pruned by the jobs that use them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def holders(self) -> DataFrame:
        return self._read(HOLDERS).select(*HOLDER_COLUMNS)

    def accounts(self) -> DataFrame:
        return self._read(ACCOUNTS).select(*ACCOUNT_COLUMNS)

    def cards(self) -> DataFrame:
        return self._read(CARDS).select(*CARD_COLUMNS)

    def changes(self, master: str) -> DataFrame:
        """The change log of a master table: whole rows with change_no and change_day."""
        return self._read(CHANGES[master])

    def txn_feed(self) -> DataFrame:
        return self._read(TXN_FEED)

    def terminal_feed(self) -> DataFrame:
        return self._read(TERMINAL_FEED)

    def blacklist_feed(self) -> DataFrame:
        return self._read(BLACKLIST_FEED)

    def feed_files(self) -> DataFrame:
        """Every landed piece of every delivered feed file, also of files without lines."""
        return self._read(FEED_FILES)
