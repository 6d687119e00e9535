"""Mixing sources to target weights by pivotal dependent rounding.

A source's target asks for each of its documents a fractional number of copies.  The
whole copies are taken; the fractions are rounded in pairs: one document passes words to
the other, by a chance that keeps both expectations, until one of them is taken whole or
not at all.  The words taken so far never change, so a source ends within half a
document of its target.  Blocks round by themselves and hand on one open document each, which
meet in the next level of a tree.  All chances follow from the seed and the rows, so a
rerun takes the same documents.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
# Documents that one task rounds together, and the most copies of any document.
BLOCK = 512
MOST_COPIES = 3


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = MOST_COPIES) -> DataFrame:
    """(source, source_size, target) from (source, size).

    Sources in code point order, null last, weigh ``weights`` in turn and share all words
    by weight.  None gets more than ``most`` times its size; what is over is shared again
    among the others until all fit.
    """
    spark = sizes.sparkSession
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).checkpoint()
    numbered = sources.orderBy(F.asc_nulls_last("source")).rdd.zipWithIndex().map(lambda x: (x[0].source, x[0].source_size, x[1]))
    ranked = spark.createDataFrame(numbered, "source string, source_size long, place long")
    weight = F.get(F.array(*map(F.lit, weights)), (F.col("place") % len(weights)).cast("int"))
    ranked = ranked.withColumn("weight", weight).checkpoint()
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    full_before, share = None, 0.0
    full = F.lit(most) * F.col("source_size") < F.lit(share) * F.col("weight")
    while True:
        now = ranked.agg(F.sum(F.when(full, F.lit(most) * F.col("source_size")).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight"))), F.count_if(full)).first()
        if not now[1] or now[2] == full_before:
            break
        full_before, share = now[2], (total - now[0]) / now[1]
        full = F.lit(most) * F.col("source_size") < F.lit(share) * F.col("weight")
    return ranked.select("source", "source_size", F.least(F.lit(most) * F.col("source_size"), F.lit(share) * F.col("weight")).cast("double").alias("target"))


def round_block(rows: pa.Table, seed: int) -> pa.Table:
    """Round the open documents of one block; all but one at most come out decided.

    ``mass`` is the number of words that a document is to give, between 0 and its size.
    """
    rows = rows.sort_by([(c, "ascending") for c in ("chance", "key", "size", "mass")])
    size, mass = (rows.column(c).to_numpy().astype(float) for c in ("size", "mass"))
    draws = np.random.default_rng([seed, rows["level"][0].as_py(), rows["block"][0].as_py()]).random(len(rows))
    unset = -1
    for i in np.flatnonzero((mass > 0) & (mass < size)).tolist():
        if unset < 0:
            unset = i
            continue
        up, down = min(size[unset] - mass[unset], mass[i]), min(size[i] - mass[i], mass[unset])
        move = up if draws[i] * (up + down) < down else -down
        for k, m in ((unset, mass[unset] + move), (i, mass[i] - move)):
            mass[k] = 0.0 if m < 1e-6 else size[k] if m > size[k] - 1e-6 else m
        unset = next((k for k in (unset, i) if 0 < mass[k] < size[k]), -1)
    return rows.set_column(rows.schema.get_field_index("mass"), "mass", pa.array(mass))


def mix(documents: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", seed: int = 11, block: int = BLOCK) -> DataFrame:
    """(key, size, source_size, target, copies, taken): how often the mix takes each document.

    ``size`` counts words, ``taken`` is copies times size.  Documents without words have
    no part in the weights and are taken once.  Repeated rows and null keys are documents
    like any other.  Only these three columns are read.
    """
    checkpoint_root(documents.sparkSession)
    sizes = documents.select(
        F.col(key).alias("key"), F.col(source).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).checkpoint()
    targets = source_targets(sizes).checkpoint()
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = sizes.join(targets, sizes.source.eqNullSafe(targets.source)).drop(targets.source).withColumn("rate", rate)
    rows = rows.withColumn("copies", F.floor("rate")).withColumn("mass", (F.col("rate") - F.col("copies")) * F.col("size"))
    rows = rows.withColumn("chance", F.xxhash64("key", "size", F.lit(seed))).drop("rate")
    most = sizes.where("size > 0").groupBy("source").count().agg(F.max("count")).first()[0] or 0
    done, level = [rows.where("size = 0").withColumn("copies", F.lit(1).cast("long"))], 0
    left = rows.where("size > 0")
    while True:
        blocks = -(-most // block) or 1
        dealt = left.withColumn("level", F.lit(level)).withColumn("block", F.pmod(F.xxhash64("chance", F.lit(level)), F.lit(blocks)))
        rounded = dealt.groupBy("source", "block").applyInArrow(lambda table: round_block(table, seed), dealt.schema)
        rounded = rounded.drop("level", "block").checkpoint()
        unset = (F.col("mass") > 0) & (F.col("mass") < F.col("size"))
        done.append(rounded.where(~unset))
        left, level = rounded.where(unset), level + 1
        if blocks == 1:
            break
        most = blocks
    # One open document is left of each source at most: it is taken if that brings the source nearer to its target.
    done.append(left.withColumn("mass", F.when(F.col("mass") * 2 >= F.col("size"), F.col("size")).otherwise(0).cast("double")))
    out = reduce(DataFrame.unionByName, done)
    copies = F.col("copies") + F.when((F.col("size") > 0) & (F.col("mass") > 0), 1).otherwise(0)
    return out.select(F.col("key").alias(key), "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))
