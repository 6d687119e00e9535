"""Held-out accuracy on the given documents, and odd texts."""

from pyspark.sql import functions as F

from cardwatch.llm import language


def test_held_out_accuracy(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language.identify(docs, learn_from=~held_out).where(held_out & F.col("lang").isNotNull())
    right, n = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert n > 200 and right / n > 0.98


def test_odd_texts(spark):
    rows = [(1, "the cat and the dog", "en", 0.5), (2, "le chat et le chien", "fr", 0.5), (3, None, "en", 0.5), (4, "123 !", None, 0.5), (5, "the the", None, 0.5), (6, "x" * 50_000, None, 0.5), (7, "½ ² Ⅳ", None, 0.5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(df).collect()}
    assert got[1][0] == got[5][0] == "en" and got[2][0] == "fr"
    assert got[3] == got[4] == got[7] == ("und", 0.0) and got[6][0] in ("en", "fr")
    assert all(0 <= score <= 1 for _, score in got.values())
    assert {r.lang_pred for r in language.identify(df.withColumn("lang", F.lit(None).cast("string"))).collect()} == {"und"}
    assert language.identify(df.limit(0)).count() == 0
