"""Delimited (CSV) transaction files: ``transactions_DDMMYYYY.txt``, ';'-separated with a header.

Columns are picked by each file's own header and read as text, so leading zeros and
blanks survive; empty fields become NULL.  The amount is parsed with either decimal
mark and fails the job when it is not a number, and so does an expected file that is
missing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions import feed_date_of, parse_amount

TXN_TEXT_COLUMNS = [
    "transaction_id", "transaction_date", "amount", "card_num", "oper_type", "oper_result", "terminal",
]

# Files whose header is read at the same time.
HEADERS_AT_ONCE = 16


class FirstLine(NamedTuple):
    path: str
    line: str


def first_lines(spark: SparkSession, folder: str, pattern: str) -> list[FirstLine]:
    """The path and first line of every matching file of a folder; nothing else of the files is read."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def read(status) -> FirstLine:
        stream = fs.open(status.getPath())
        try:
            line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
        finally:
            stream.close()
        return FirstLine(status.getPath().toString(), line or "")

    files = [s for s in fs.globStatus(jvm.org.apache.hadoop.fs.Path(root, pattern)) or [] if s.isFile()]
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        return list(pool.map(read, files))


def read_delimited(
    spark: SparkSession, path: str, pattern: str, columns: list[str], sep: str = ";", expected: Iterable[str] = ()
) -> DataFrame:
    """These columns of every matching file under ``path`` as text, plus ``source_file``.

    A file's first line is its header; files without all of these columns are left out.
    Files are read together with those that have the same header, so the order of
    columns may differ between files and further columns are ignored.
    """
    found = [f for f in first_lines(spark, path, pattern) if set(columns) <= set(f.line.split(sep))]
    missing = sorted(set(expected) - {f.path.rpartition("/")[2] for f in found})
    if missing or not found:
        raise FileNotFoundError(f"no file with a complete header: {', '.join(missing) or pattern}")
    by_header = defaultdict(list)
    for f in found:
        by_header[f.line].append(f.path)
    reader = spark.read.options(header=True, sep=sep, mode="FAILFAST", enforceSchema=False, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    parts = [
        reader.schema(", ".join(f"`{c}` string" for c in header.split(sep))).csv(paths).select(*columns, F.col("_metadata.file_name").alias("source_file"))
        for header, paths in by_header.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def read_transaction_files(spark: SparkSession, path: str, expected: Iterable[str] = ()) -> DataFrame:
    """Typed rows of every ``transactions_*.txt`` file under ``path``; the job fails if an expected file is missing."""
    raw = read_delimited(spark, path, "transactions_*.txt", TXN_TEXT_COLUMNS, expected=expected)
    return raw.select(
        "source_file",
        "transaction_id",
        F.to_timestamp_ntz("transaction_date", F.lit("yyyy-MM-dd HH:mm:ss")).alias("transaction_date"),
        parse_amount("amount").alias("amount"),
        "card_num",
        "oper_type",
        "oper_result",
        "terminal",
        feed_date_of("source_file").alias("feed_date"),
    )
