"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept and
the folder of the stored tables, and returns the documents it keeps with their
columns unchanged; the last one returns packed token sequences.

An empty table gives an empty one at every stage. A null text counts as an empty
one, and other columns may be null or have any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.llm import compression_quality, exact_dedup, mixing, near_dedup, packing
from courtside.sources.tables import read_table
from courtside.workspace import fresh_folder


def drop_poor_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the compression classifier takes for good text.

    It learns from those documents that the table ``labels`` covers; where these are
    all good or all bad, every text gets the same verdict. Equal texts share theirs.
    """
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    labelled = docs.select("doc_id", "text").join(labels, "doc_id")
    return compression_quality.keep_good(docs, compression_quality.fit_quality(labelled))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each distinct text: the one with the largest doc_id.

    Of rows stored twice one stays, and one of all null and empty texts.
    """
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id.

    Texts without words, and rows without a doc_id, always stay.
    """
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights.

    A null source is a source. Texts without words add nothing to a mix and go.
    """
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the documents with their places in fixed-length sequences.

    Every row is packed, repeated ones too; an empty text is its end mark alone.
    """
    return packing.pack_documents(docs, packing.tokenizer_file())


STAGES = [
    ("quality classifier", drop_poor_text),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the stored documents, each reading what the last one wrote."""
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = fresh_folder(spark, f"corpus-stage-{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
