"""From raw documents to token ids: language, near copies, personal data, mix, encoding.

Each stage takes (spark, docs, folder) and returns a table; ``run`` writes each result to
the session's shared folder and reads it again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import language, mixing, personal_data, sentencepiece, simhash
from cardwatch.llm.queries import vocabulary
from cardwatch.session import scratch_path
from cardwatch.sources.tables import read_table


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set each document's language, unknown if no document has one to learn from; those without any letter go."""
    found = language.identify(docs).where((F.col("lang_pred") != language.UNKNOWN) | F.rlike("text", F.lit(r"\p{L}")))
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    first = simhash.near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the kind of data in place of each e-mail address, network address, card and phone number."""
    return personal_data.redact(docs, personal_data.fit()).withColumn("n_chars", F.char_length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents until each source has its share of the words."""
    copies = mixing.mix(docs).select("doc_id", "copies").where("copies > 0").dropDuplicates(["doc_id"])
    taken = docs.join(copies, "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return taken.select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The piece ids of each document of the mix."""
    return sentencepiece.encode(docs, vocabulary()).select("doc_id", "source", "lang", "pieces")


STAGES = [
    ("language", keep_languages),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("mix", mix_sources),
    ("encode", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
