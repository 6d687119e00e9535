"""Near-duplicates by shared word shingles: a forest of sorted signatures finds them, full sets confirm them.

A text's set is its distinct runs of five words.  Its signature has 96 bytes, each from the
smallest of the set's values under another hash function, so two signatures agree in about
as many places as the sets have in common.  The forest holds each signature in several
orders, each beginning at another byte.  In every order a text's candidates are the
neighbours with the longest common prefix.  How long that is depends on the region: where
few texts begin alike, five bytes suffice; in a crowd the nearest ones share far more.

A crowd, such as thousands of edited copies of one text, is also compared with its centre:
the text whose signature agrees most with what is common there.  Edited copies resemble the
original more than each other, so this joins most of what neighbours alone would miss.
Texts that are in no group with most of their crowd after that are compared with all of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.batches import slices
from cardwatch.llm.components import components
from cardwatch.llm.words import Words
from cardwatch.session import checkpoint_root

WIDTH = 5
PLACES = 96
ORDERS = 16
MIN_PREFIX = 5
NEIGHBOURS = 8
DRAWS = 4
# What either side holds when parts of a crowd are compared: shingles, and as many as these for each text's other data.
CROWD_BLOCK = 4_000_000
TEXT_WEIGHT = 1000
# Texts that are alike to 85 percent agree in fewer places once in 50,000 pairs.
MIN_PLACES = 67
MIX = np.uint64(0x9E3779B97F4A7C15)
FACTORS = np.random.default_rng(96).integers(0, 2**63, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def folded(hashes: np.ndarray, width: int, count: int) -> np.ndarray:
    """One value for each run of ``width`` word hashes that starts at one of the first ``count``."""
    value = np.full(count, width, dtype=np.uint64)
    for i in range(width):
        value = (value ^ (value >> np.uint64(31)) ^ hashes[i : i + count]) * MIX
    return value


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct runs of five words as sorted hashes; all its words if it has fewer, nothing if it has none."""
    words = Words(pa.compute.ascii_lower(texts))
    known = np.fromiter(map(xxhash.xxh64_intdigest, words.vocabulary.to_pylist()), dtype=np.uint64, count=len(words.vocabulary))
    hashes = known[words.ids]
    values = folded(hashes, WIDTH, max(0, len(hashes) - WIDTH + 1))
    for end, count in zip(words.ends.tolist(), words.counts.tolist(), strict=True):
        if count >= WIDTH:
            yield np.unique(values[end - count : end - WIDTH + 1])
        else:
            yield folded(hashes[end - count : end], count, 1) if count else np.zeros(0, dtype=np.uint64)


def signature(shingles: np.ndarray) -> bytes:
    least = np.full(PLACES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for begin in range(0, len(shingles), 4096):
        part = shingles[begin : begin + 4096, None]
        least = np.minimum(least, (part * FACTORS).min(axis=0))
    return ((least * MIX) >> np.uint64(56)).astype(np.uint8).tobytes()


def with_signatures(docs: DataFrame) -> DataFrame:
    """(key, n_shingles, shingle_set, signature) of (key, text); ``shingle_set`` names the set, null if it is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            names, sizes, signatures = [], [], []
            for shingles in shingle_sets(part.column("text")):
                sizes.append(len(shingles))
                names.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                signatures.append(signature(shingles) if len(shingles) else None)
            columns = [part.column("key"), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), pa.array(signatures, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "n_shingles", "shingle_set", "signature"])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(run, f"key {kind}, n_shingles bigint, shingle_set binary, signature binary")


def as_bytes(places: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row of bytes for each place, the order's number first."""
    return np.frombuffer(b"".join(places.to_pylist()), dtype=np.uint8).reshape(len(places), 1 + PLACES)


def in_orders(distinct: DataFrame) -> DataFrame:
    """(place, shingle_set): each signature once for every order; ``place`` has the order's number and the bytes from its first on."""
    step = PLACES // ORDERS
    places = [F.concat(F.lit(bytes([n])), F.substring("signature", n * step + 1, PLACES), F.substring("signature", 1, n * step)) for n in range(ORDERS)]
    return distinct.select("shingle_set", F.explode(F.array(*places)).alias("place"))


def neighbours(places: DataFrame) -> DataFrame:
    """Candidates in each order, as (a, b); texts in a crowd also come with their ``place`` and no ``b``."""
    shared = 1 + MIN_PREFIX
    reach = NEIGHBOURS + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last rows of a batch wait for their neighbours, behind those that were their neighbours already.
        rest, new_from, begin = None, 0, None
        for batch in batches:
            rows = pa.Table.from_batches([*([rest] if rest else []), batch]).combine_chunks().to_batches()[0] if batch.num_rows else rest
            if rows is not None:
                begin = begin or rows.column("place")[0].as_py()[:shared]
                upto = max(new_from, rows.num_rows - reach)
                yield found(rows, new_from, upto, [begin])
                rest = rows.slice(max(0, upto - reach))
                new_from = upto - max(0, upto - reach)
        if rest is not None:
            yield found(rest, new_from, rest.num_rows, [begin, rest.column("place")[-1].as_py()[:shared]])

    def found(rows: pa.RecordBatch, first: int, last: int, cut: list[bytes]) -> pa.RecordBatch:
        n = rows.num_rows
        place = as_bytes(rows.column("place"))
        at = np.arange(first, last)
        left, right, crowded = [], [], np.zeros(n, dtype=bool)
        for lag in range(1, reach + 1):
            for a, b in ((at[at + lag < n], lag), (at[at >= lag], -lag)):
                alike = a[(place[a, :shared] == place[a + b, :shared]).all(axis=1)]
                if lag == reach:
                    crowded[alike] = True
                elif b > 0:
                    near = alike[(place[alike, 1:] == place[alike + b, 1:]).sum(axis=1) >= MIN_PLACES]
                    left.append(near)
                    right.append(near + b)
        # A region at either end of a task's rows may go on in another task.
        for region in cut:
            crowded[at[(place[at, :shared] == np.frombuffer(region, dtype=np.uint8)).all(axis=1)]] = True
        sets, crowd = rows.column("shingle_set"), pa.array(np.flatnonzero(crowded))
        a = pa.concat_arrays([sets.take(pa.array(np.concatenate(left))), sets.take(crowd)])
        none = pa.nulls(len(crowd), pa.binary())
        b = pa.concat_arrays([sets.take(pa.array(np.concatenate(right))), none])
        where = pa.concat_arrays([pa.nulls(len(a) - len(crowd), pa.binary()), rows.column("place").take(crowd)])
        return pa.RecordBatch.from_arrays([a, b, where], names=["a", "b", "place"])

    ordered = places.repartitionByRange("place").sortWithinPartitions("place")
    return ordered.mapInArrow(run, "a binary, b binary, place binary")


def agreeing(one: Column, other: Column) -> Column:
    """In how many bytes two places agree."""
    return F.size(F.filter(F.sequence(F.lit(2), F.lit(PLACES + 1)), lambda i: F.substring(one, i, F.lit(1)) == F.substring(other, i, F.lit(1))))


def in_regions(crowded: DataFrame) -> DataFrame:
    """(region, a, place): a region is an order with the first bytes that its texts share."""
    return crowded.select(F.substring("place", 1, 1 + MIN_PREFIX).alias("region"), "a", "place")


def centres(crowded: DataFrame) -> DataFrame:
    """(a, b): the texts of each crowd with its centre, as far as their signatures allow them to be alike."""
    rows = in_regions(crowded)
    most = [F.mode(F.substring("place", i, 1), True) for i in range(1, PLACES + 2)]
    common = rows.groupBy("region").agg(F.concat(*most).alias("common"))
    # Slightly edited copies can have the original's signature, so several of the best are drawn in each order.
    rated = rows.join(common, "region").withColumn("agree", agreeing(F.col("place"), F.col("common")))
    best = [F.max(F.struct("agree", F.xxhash64("region", "a", F.lit(draw)).alias("draw"), "a", "place")) for draw in range(DRAWS)]
    centre = rated.groupBy("region").agg(F.array(*best).alias("best")).select("region", F.explode("best").alias("centre"))
    near = rows.join(centre, "region").where(agreeing(F.col("place"), F.col("centre.place")) >= MIN_PLACES)
    return near.select("a", F.col("centre.a").alias("b"))


def common_before(same: np.ndarray, order: int) -> np.ndarray:
    """Which rows of ``same`` (where two places of this order agree) already share a region in an order before it."""
    regions = same[:, 1:].reshape(len(same), ORDERS, PLACES // ORDERS)[:, :, :MIN_PREFIX].all(axis=2)
    return regions[:, ORDERS - order :].any(axis=1)


def joined(crowd: pa.Table, apart: pa.Table, percent: int) -> pa.Table:
    """Confirmed links (a, b) that join the groups of two parts of a crowd: as many as it takes, not all there are."""
    left, right = [], []
    n = crowd.num_rows
    if n and apart.num_rows:
        group = pa.chunked_array([*crowd["root"].chunks, *apart["root"].chunks]).combine_chunks().dictionary_encode().indices.to_numpy().copy()
        (places, values, ends, names, main), (places_b, values_b, ends_b, names_b, _) = map(unpacked, (crowd, apart))
        for i, place in enumerate(places_b):
            # Two texts that are both outside the main group meet twice.
            near = np.flatnonzero((group[:n] != group[n + i]) & (main | (names <= names_b[i])))
            same = places[near] == place
            near = near[(same.sum(axis=1) > MIN_PLACES) & ~common_before(same, int(place[0]))]
            if not len(near):
                continue
            shingles = values_b[ends_b[i] : ends_b[i + 1]]
            sizes = ends[near + 1] - ends[near]
            others = np.concatenate([values[ends[j] : ends[j + 1]] for j in near])
            held = shingles[np.minimum(np.searchsorted(shingles, others), len(shingles) - 1)] == others
            shared = np.add.reduceat(held, np.cumsum(sizes) - sizes, dtype=np.int64)
            for j in near[100 * shared >= percent * (sizes + len(shingles) - shared)]:
                if group[j] != group[n + i]:
                    left.append(j)
                    right.append(i)
                    group[group == group[j]] = group[n + i]
    a, b = (side["a"].take(pa.array(at, pa.int64())) for side, at in ((crowd, left), (apart, right)))
    return pa.table({"a": a, "b": b})


def unpacked(side: pa.Table) -> tuple[np.ndarray, ...]:
    """Places, all shingles with the ends of each text's, a number for each text, and whether it is in the main group."""
    sets = pa.chunked_array(side["shingles"].chunks).combine_chunks()
    ends = np.concatenate([[0], np.cumsum(pa.compute.list_value_length(sets).to_numpy(), dtype=np.int64)])
    names = np.frombuffer(b"".join(name[:8] for name in side["a"].to_pylist()), dtype=np.uint64)
    return as_bytes(side["place"]), sets.flatten().to_numpy().view(np.uint64), ends, names, side["in_main"].to_numpy()


def still_apart(crowded: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links (a, b) that join what is in no group together yet, from a comparison of whole crowds.

    ``roots`` names the groups (node, root) found so far.  Most of a crowd is in one of them, and
    only the other texts are compared with the whole crowd, in blocks of bounded size.
    """
    weight = F.size("shingles") + TEXT_WEIGHT
    rows = in_regions(crowded).join(roots, F.col("a") == F.col("node"), "left").select("region", "a", "place", F.coalesce("root", "a").alias("root"))
    sizes = sets.select(F.col("shingle_set").alias("a"), weight.cast("bigint").alias("weight"))
    groups = rows.join(sizes, "a").groupBy("region", "root").agg(F.sum("weight").alias("n"))
    crowds = groups.groupBy("region").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.sum("n").alias("n"), F.max("n").alias("n_main"))
    blocks, others = F.ceil(F.col("n") / CROWD_BLOCK), F.ceil((F.col("n") - F.col("n_main")) / CROWD_BLOCK)
    crowds = crowds.where("n > n_main").select("region", "main", blocks.alias("blocks"), others.alias("others"))
    rows = rows.join(crowds, "region").join(sets.withColumnRenamed("shingle_set", "a"), "a")
    rows = rows.select("region", "a", "place", "root", "shingles", (F.col("root") == F.col("main")).alias("in_main"), "blocks", "others")

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        """Each text in one of its side's blocks, once for every block of the other side."""
        copies = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other) - 1)).alias(other)
        kept = [c for c in side.columns if c not in (own, other)]
        return side.select(*kept, F.pmod(F.xxhash64("a"), own).alias(own), copies).groupBy("region", "blocks", "others")

    # Spark tells the two sides apart by their columns, so one of them gets new ones.
    apart = dealt(rows.where("not in_main").toDF(*[f"{c}_" for c in rows.columns]).toDF(*rows.columns), "others", "blocks")
    return dealt(rows, "blocks", "others").cogroup(apart).applyInArrow(lambda a, b: joined(a, b, percent), "a binary, b binary")


def once(pairs: DataFrame) -> DataFrame:
    return pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def sets_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(shingle_set, shingles) of the wanted (key, shingle_set), made from the whole texts again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = list(shingle_sets(part.column("text")))
            names = pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([names, pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], names=["shingle_set", "shingles"])

    keys = wanted.select(F.col("key").alias("wanted")).distinct()
    texts = docs.join(keys, F.col("key").eqNullSafe(F.col("wanted")), "left_semi").select("text")
    made = texts.mapInArrow(run, "shingle_set binary, shingles array<bigint>")
    # Rows that share a key, or have none, can bring other sets than the wanted ones.
    return made.join(wanted.select("shingle_set"), "shingle_set", "left_semi").dropDuplicates(["shingle_set"])


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets share at least ``percent`` of what either holds."""
    one, other = (sets.select(F.col("shingle_set").alias(n), F.col("shingles").alias(f"{n}_set")) for n in ("a", "b"))
    both = pairs.join(one, "a").join(other, "b")
    shared = F.size(F.array_intersect("a_set", "b_set"))
    return both.where(100 * shared >= percent * (F.size("a_set") + F.size("b_set") - shared)).select("a", "b")


def near_duplicates(df: DataFrame, text: str = "text", key: str = "doc_id", percent: int = 85) -> DataFrame:
    """(key, n_shingles, component_id, kept) for every row; component_id is the smallest key reachable by links.

    Texts are linked if their sets of five-word runs share at least ``percent`` (85 or
    more) of what either holds.  A-Z count as a-z.  A text with fewer words has them all as its only
    run; texts without words, null ones included, are linked with nothing.  The row whose
    key is the component_id is kept.  Rows with a null key join a component but never name
    it; one of them alone has a null component_id.  Other columns are left out.
    """
    if percent < 85:
        raise ValueError("signatures are compared too strictly for less than 85 percent")
    checkpoint_root(df.sparkSession)
    docs = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    marked = with_signatures(docs).checkpoint()
    distinct = marked.where("n_shingles > 0").groupBy("shingle_set").agg(F.min("key").alias("key"), F.first("signature").alias("signature"))
    found = neighbours(in_orders(distinct)).checkpoint()
    candidates, crowded = once(found.where("b is not null")), found.where("b is null")
    central = once(centres(crowded)).checkpoint()
    ends = found.select(F.explode(F.array_compact(F.array("a", "b"))).alias("shingle_set")).distinct()
    sets = sets_of(docs, distinct.select("shingle_set", "key").join(ends, "shingle_set", "left_semi").checkpoint()).checkpoint()

    # Most of a crowd hangs on its centre, so few of its other candidates are still to be confirmed.
    links = confirmed(central, sets, percent).checkpoint()
    if not crowded.isEmpty():
        root = (links.selectExpr("a node", "b root") if links.isEmpty() else components(links)).checkpoint()
        near, far = (root.select(F.col("node").alias(n), F.col("root").alias(f"{n}_root")) for n in ("a", "b"))
        apart = candidates.join(near, "a", "left").join(far, "b", "left")
        candidates = apart.where("coalesce(a_root, a) <> coalesce(b_root, b)").select("a", "b")
        links = links.unionByName(still_apart(crowded, root, sets, percent))
    roots = components(links.unionByName(confirmed(candidates, sets, percent)))

    rooted = distinct.select("shingle_set", "key").join(roots, F.col("shingle_set") == F.col("node"), "left")
    rooted = rooted.select("shingle_set", "key", F.coalesce("root", "shingle_set").alias("root"))
    named = rooted.groupBy("root").agg(F.min("key").alias("component_id"))
    named = rooted.join(named, "root").select("shingle_set", "component_id")
    out = marked.join(named, "shingle_set", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("key"))
    return out.select(F.col("key").alias(key), "n_shingles", component.alias("component_id"), F.col("key").eqNullSafe(component).alias("kept"))
