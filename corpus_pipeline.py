"""Prepares a text corpus for training: five stages, each over all that the one before it kept.

Every stage takes ``(spark, docs, data_dir)``; all but the last return rows with
the columns of ``documents``.  ``run`` writes each stage's result as Parquet in
the shared folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anchorage.llm.exact_dedup import drop_exact_duplicates
from anchorage.llm.near_dedup import drop_near_duplicates
from anchorage.llm.pattern_packing import pack_by_patterns
from anchorage.llm.queries import toxicity_model
from anchorage.llm.secret_scan import mask_secrets
from anchorage.llm.toxicity import drop_toxic
from anchorage.session import saved
from anchorage.sources.tables import read_table


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out the documents that the model learned from the labels calls toxic."""
    return drop_toxic(docs, toxicity_model(spark, data_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first of all documents with the same text."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return drop_near_duplicates(docs)


def mask_found_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts, keep every document, and bring ``n_chars`` up to date."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every piece of every document its place in a training sequence."""
    return pack_by_patterns(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("secrets", mask_found_secrets),
    ("packing", pack_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed pieces of ``documents`` after all stages."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), "corpus")
    return docs
