"""Each operator applied to a folder of Parquet tables, with production settings.

Every function takes a session and the folder, and covers all rows and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm import (
    language_mixture,
    line_dedup,
    packing,
    page_text,
    passage_dedup,
    piece_encoding,
    quality_ranking,
    secret_spans,
    simhash_dedup,
    source_divergence,
    vector_dedup,
)
from ridelens.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_file(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A document's fold by the checksum of its id, which keeps documents for testing apart from those for learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def rank_quality(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, held_out, score, predicted): the quality of every document; a quarter isn't learned from."""
    docs = _table(spark, folder, "documents")
    rated = _table(spark, folder, "labels").select("doc_id", "quality").dropna().filter(_fold(4) != 2)
    # Measured before the join, so that no texts are shuffled.
    measured = docs.filter(_fold(4) != 2).select("doc_id", quality_ranking.measure(F.col("text")).alias("x"))
    ranker = quality_ranking.fit_measured(measured.join(rated, "doc_id"))
    scored = docs.select("doc_id", (_fold(4) == 2).alias("held_out"), quality_ranking.score(F.col("text"), ranker).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality_ranking.PASS_SCORE).cast("int"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, held_out, lang_pred, score, languages) of every document; a third isn't learned from."""
    docs = _table(spark, folder, "documents")
    model = language_mixture.fit(language_mixture.sample_labelled(docs.filter(_fold(3) != 1)))
    found = docs.select("doc_id", (_fold(3) == 1).alias("held_out"), language_mixture.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def link_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """(vec_id, n_links, component_id, kept): vectors with a cosine of 0.9 or more to each other."""
    return vector_dedup.link_vectors(_table(spark, folder, "embeddings"), threshold=0.9)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of every document in sequences of 2048 tokens."""
    return packing.pack(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json")).drop("ids")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, url, text, n_chars): the main text of every page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", page_text.extract(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256, covered_bytes, spans_sha256): digests of every document's ids, of the text they decode to and of the bytes each covers."""
    found = piece_encoding.digest(F.col("text"), tokenizer_file("piece_bpe_32k.model"))
    return _table(spark, folder, "documents").select("doc_id", found.alias("found")).select("doc_id", "found.*")


def group_by_simhash(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, fingerprint, component_id): groups of near-duplicate documents."""
    return simhash_dedup.group_documents(_table(spark, folder, "documents"), shingle_words=3, max_bits=3)


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans): the credentials in every document."""
    found = _table(spark, folder, "documents").select("doc_id", secret_spans.find_spans(F.col("text")).alias("found"))
    certain = F.filter("found", lambda s: s["kind"] < len(secret_spans.CERTAIN))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == secret_spans.ORDER.index(kind))).cast("bigint").alias(f"n_{kind}")

    digest = F.sha2(secret_spans.listed(certain), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, secret_spans.CERTAIN), digest, secret_spans.listed(F.col("found")).alias("spans"))


def classify_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, line_no, n_links, first_doc_id, first_line_no, kept): repeated and nearly repeated lines of all documents."""
    return line_dedup.line_classes(_table(spark, folder, "documents"))


def compare_sources(spark: SparkSession, folder: str) -> DataFrame:
    """(lang, source, part, item, value, rank): how far the sources of each language are apart, and by which terms."""
    return source_divergence.divergence(_table(spark, folder, "documents"))


def drop_passages(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256): every document without passages of 50 words that an earlier one holds."""
    left = passage_dedup.drop_repeated_passages(_table(spark, folder, "documents"), words=50)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
