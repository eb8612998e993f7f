"""Corpus jobs over the stored tables: each takes a session and a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import (
    compression_quality,
    exact_dedup,
    filter_audit,
    license_scan,
    line_dedup,
    line_labels,
    mixing,
    near_dedup,
    packing,
    pseudonyms,
    repeated_spans,
    vector_codes,
)
from courtside.sources.tables import read_table


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one of its exact copies that stays."""
    return exact_dedup.mark_copies(read_table(spark, folder, "documents"))


def held_out(doc_id: str = "doc_id"):
    """A fifth of the ids, by checksum, never used for fitting."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score; four fifths of the ids may give labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    model = compression_quality.fit_quality(docs.join(labels, "doc_id").where(~held_out()))
    return compression_quality.score_quality(docs, model).select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= compression_quality.GOOD).cast("int").alias("predicted"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in training sequences."""
    docs = read_table(spark, folder, "documents")
    return packing.pack_documents(docs, packing.tokenizer_file(), with_ids=False)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into the mix of sources."""
    return mixing.mix_plan(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates, by shingles of three words."""
    return near_dedup.near_duplicates(
        read_table(spark, folder, "documents"), shingle_words=3, percent=85
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's license notices."""
    return license_scan.license_notices(read_table(spark, folder, "documents"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms.

    The key comes from the setting courtside.pseudonym.key; without it, a
    fixed one is used, which hides nothing from readers of this code.
    """
    key = spark.conf.get("courtside.pseudonym.key", "unset")
    return pseudonyms.pseudonymise(read_table(spark, folder, "documents"), key)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that earlier ones have."""
    return line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's rule counts and the line labeller's verdict."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    field = line_labels.fit_lines(docs.join(labels, "doc_id").where(~held_out()))
    return line_labels.apply_rules(docs, field)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the strings that occur elsewhere too, and how much that removes."""
    found = repeated_spans.repeated_spans(read_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        "kept_sha256",
        "kept_text",
    )


def vector_codes_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete embedding's code, with a checksum of the codebooks."""
    vectors = read_table(spark, folder, "embeddings")
    books = vector_codes.fit_codebooks(vectors)
    entries = ",".join(map(str, books.ravel().tolist()))
    return vector_codes.compress_vectors(vectors, books).select(
        "vec_id",
        "code",
        "error",
        "label_error",
        F.sha2(F.lit(entries), 256).alias("codebooks_sha256"),
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What every filter removes at every place of every order, for every language."""
    return filter_audit.audit_orders(
        filter_audit.failure_cells(
            read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
        )
    )
