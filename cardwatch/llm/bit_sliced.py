"""Exact top-k inner-product search over a bit-sliced index.

Each component of the vectors is cut into bit slices: one bitmap over all rows for each
of its highest bits.  A query adds the slices, weighed by its own bits, with bitmap
arithmetic, which scores 64 rows in one machine word.  The best rows are then selected
from the most significant slice of the sums downward.  The bits that were left out bound
each row's error, and every row that this bound leaves open is resolved exactly.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICES = 6
# The most rows and queries in a block.  Each row is copied once per block of queries, and each query once per block of rows.
ROWS_PER_BLOCK = 65_536
QUERIES_PER_BLOCK = 32_768
# A table that fits few blocks is cut further, down to this many rows, to give all cores work.
ROWS_WORTH_A_BLOCK = 8_192


class SlicedBlock:
    """The bit slices of one block of whole-number vectors, and the vectors for the exact last step."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        above = values - values.min()
        self.shift = max(0, int(above.max()).bit_length() - SLICES)
        top = np.zeros((values.shape[1], -(-len(ids) // 64) * 64), dtype=np.uint8)
        top[:, : len(ids)] = (above >> self.shift).T
        bits = [np.packbits(top >> s & 1, axis=1, bitorder="little").view(np.uint64) for s in range(SLICES)]
        # By sign of the query's component: the slices, or their complement.
        self.slices = np.stack([np.stack(bits), ~np.stack(bits)])
        inside = np.zeros(top.shape[1], dtype=np.uint8)
        inside[: len(ids)] = 1
        self.rows = np.packbits(inside, bitorder="little").view(np.uint64)

    def sums(self, query: np.ndarray) -> list[np.ndarray]:
        """Bit slices, lowest first, of each row's sum of slices weighed by the query's magnitudes."""
        size, sign = np.abs(query), (query < 0).astype(np.int64)
        columns: list[list[np.ndarray]] = [[] for _ in range(SLICES + int(size.max()).bit_length())]
        for bit in range(int(size.max()).bit_length()):
            at = np.flatnonzero(size >> bit & 1)
            for s in range(SLICES if at.size else 0):
                columns[bit + s].append(self.slices[sign[at], s, at])
        out, place = [], 0
        while place < len(columns):
            column = np.concatenate(columns[place]) if columns[place] else np.zeros((1, len(self.rows)), dtype=np.uint64)
            while len(column) > 1:
                third = len(column) // 3
                a, b, c = (column[:third], column[third : 2 * third], column[2 * third : 3 * third]) if third else (column[:1], column[1:], np.uint64(0))
                odd = a ^ b
                if place + 1 == len(columns):
                    columns.append([])
                columns[place + 1].append((a & b) | (odd & c))
                column = np.concatenate([odd ^ c, column[3 * third :]]) if third else odd
            out.append(column[0])
            place += 1
        return out

    def best(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """(id, score) of the k rows with the highest inner products, ties to smaller ids, without the query's own id."""
        sums = self.sums(query)
        # The value of the row in place k + 1 (one may be the query's own), from the highest slice down.
        open_rows, places, value = self.rows, min(k + 1, len(self.ids)), 0
        for place in range(len(sums) - 1, -1, -1):
            ones = open_rows & sums[place]
            count = int(np.bitwise_count(ones).sum())
            if count >= places:
                open_rows, value = ones, value | 1 << place
            else:
                open_rows, places = open_rows & ~sums[place], places - count
        # The left-out bits can lift a row by less than the query's total magnitude in the lowest slice.
        least = max(0, value - int(np.abs(query).sum()))
        higher, equal = np.zeros_like(self.rows), self.rows
        for place in range(max(len(sums), least.bit_length()) - 1, -1, -1):
            if least >> place & 1:
                equal = equal & sums[place]
            else:
                higher = higher | (equal & sums[place])
                equal = equal & ~sums[place]
        rows = np.flatnonzero(np.unpackbits((higher | equal).view(np.uint8), bitorder="little"))
        rows = rows[self.ids[rows] != query_id]
        scores = self.values[rows] @ query
        order = np.lexsort((self.ids[rows], -scores))[:k]
        return list(zip(self.ids[rows][order].tolist(), scores[order].tolist(), strict=True))


def whole_vectors(df: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """(id, vector): each component as floor(scale * component); vectors with a null or non-finite part are left out."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long"))
    return df.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & F.col(key).isNotNull()).where(sound).select(F.col(key).alias("id"), whole.alias("vector"))


def matrix(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a table; shorter vectors get zeros at their end."""
    lists = table.column("vector").combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    values = np.zeros((len(lengths), width), dtype=np.int64)
    values[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return table.column("id").to_numpy(), values


def top_k(df: DataFrame, is_query, k: int = 10, key: str = "vec_id", vector: str = "embedding", scale: int = 1024,
          rows_per_block: int = ROWS_PER_BLOCK, queries_per_block: int = QUERIES_PER_BLOCK) -> DataFrame:
    """(query_id, rank, key, score): for each row where ``is_query`` holds, the k others with the highest inner products.

    All rows are candidates.  Rows and queries are dealt to blocks of bounded size, and
    each pair of blocks is one group; its best rows meet the other blocks' in the end.
    Only the key and the vector are read.  Rows that repeat a key are candidates each for
    itself, but never for their own key; as a query the key stands once, with its smallest vector.
    """
    vectors = whole_vectors(df, key, vector, scale)
    queries = whole_vectors(df.where(is_query), key, vector, scale).groupBy("id").agg(F.min("vector").alias("vector"))
    n_rows, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    cores = df.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, -(-n_rows // rows_per_block), min(2 * cores, n_rows // ROWS_WORTH_A_BLOCK))
    query_blocks = -(-queries.count() // queries_per_block) or 1

    def dealt(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Each row in its own block, once for each block of the other side."""
        block = F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int")
        return rows.select("id", "vector", block.alias(own), F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))

    left = dealt(vectors, "block", blocks, "queries", query_blocks).groupBy("block", "queries")
    right = dealt(queries, "queries", query_blocks, "block", blocks).groupBy("block", "queries")

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and asked.num_rows:
            index = SlicedBlock(*matrix(rows, width))
            for query_id, query in zip(*matrix(asked, width), strict=True):
                found += [(int(query_id), i, score) for i, score in index.best(int(query_id), query, k)]
        return pa.table({name: pa.array([f[n] for f in found], type=pa.int64()) for n, name in enumerate(("query_id", "id", "score"))})

    found = left.cogroup(right).applyInArrow(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
