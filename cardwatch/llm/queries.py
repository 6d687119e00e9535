"""Each operator on its whole table; every job takes (spark, folder of Parquet tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import bit_sliced, forest, language, mixing, pieces, repeats, sentencepiece, simhash, token_counts, warc
from cardwatch.session import scratch_path
from cardwatch.sources.tables import read_table


def vocabulary(folder: str | None = None) -> pieces.Vocabulary:
    """The piece vocabulary in a folder of tokenizer files, by default the one that TOKENIZER_DIR names."""
    return pieces.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, decoded again to show that nothing is lost."""
    v = vocabulary()
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    both = sentencepiece.decode(sentencepiece.encode(docs, v), v)
    same = F.col("decoded") == F.translate(F.coalesce("text", F.lit("")), pieces.MARK, " ")
    return both.select("doc_id", "pieces", F.size("pieces").cast("long").alias("n_pieces"), same.alias("decodes_to_text"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id of its group of near copies."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives, then read each back through the capture index."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    target = scratch_path(spark, "archives")
    captures = warc.look_up(pages, target, warc.write(pages, target))
    return captures.select("page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
                           F.sha2("payload", 256).alias("payload_digest"), "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    return bit_sliced.top_k(read_table(spark, folder, "embeddings").select("vec_id", "embedding"), F.col("vec_id") % 100 == 0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language.identify(docs, learn_from=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mix of the sources by weight."""
    return mixing.mix(read_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of pieces that each document would take."""
    return token_counts.count_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), vocabulary()).select("doc_id", "n_tokens")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id of its group of documents that share most word sequences."""
    return forest.near_duplicates(read_table(spark, folder, "documents"))


def repeats_in(docs: DataFrame) -> DataFrame:
    """The number of repeating stretches of every (doc_id, text), the longest one, and hashes of all and of the collapsed text."""
    found = repeats.find(docs.select("doc_id", "text"))
    rated = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.withColumn("longest", F.array_max(rated))
    length, period = F.col("longest.length"), -F.col("longest.period")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), length.alias("length"),
                        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
                        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
