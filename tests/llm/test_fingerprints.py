"""Threshold-scaled sketches against their definition."""

from pyspark.sql import functions as F

from cardwatch.llm import fingerprints as fp


def sketches(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    return [r.s for r in df.orderBy("n").select(fp.sketch(F.col("text")).alias("s")).collect()]


def test_a_sketch_keeps_every_small_hash(spark):
    words = [f"w{i}" for i in range(400)]
    runs = spark.createDataFrame([tuple(words[i : i + 5]) for i in range(396)], "a string, b string, c string, d string, e string")
    hashes = [r[0] & (fp.HASH_RANGE - 1) for r in runs.select(F.xxhash64("a", "b", "c", "d", "e")).collect()]
    [got] = sketches(spark, [" ".join(words)])
    assert got == sorted(h for h in hashes if h < fp.HASH_RANGE // fp.SCALE)


def test_odd_texts(spark):
    empty, null, blank, one, same, spaced = sketches(spark, ["", None, " \n\t ", "Word", "word", "  word\n"])
    assert empty == null == blank == []
    assert len(one) == 1 and one == same == spaced


def test_containment_of_unequal_texts_and_merging(spark):
    long = " ".join(f"w{i}" for i in range(4000))
    short = " ".join(f"w{i}" for i in range(1000, 1400))
    other = " ".join(f"x{i}" for i in range(400))
    df = spark.createDataFrame([(long, short, other, "")], "long string, short string, other string, none string")
    df = df.select(*[fp.sketch(F.col(c)).alias(c) for c in df.columns])
    row = df.select(
        fp.containment(F.col("short"), F.col("long")), fp.containment(F.col("long"), F.col("short")), fp.containment(F.col("short"), F.col("other")),
        fp.containment(F.col("none"), F.col("none")), fp.containment(F.col("none"), F.col("long")),
        fp.containment(F.col("short"), fp.merged(F.col("short"), F.col("other"))), F.size(fp.merged(F.col("short"), F.col("other"))),
        F.size("short") + F.size("other"), fp.spelled(F.col("none"))).first()
    assert row[0] == 1.0 and 0.05 < row[1] < 0.2 and row[2] == 0.0
    assert row[3] == 1.0 and row[4] == 0.0 and row[5] == 1.0 and row[6] == row[7] and row[8] == ""
