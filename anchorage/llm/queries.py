"""The corpus operators over the stored tables, each as ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from anchorage.llm.best_fit_packing import pack_best_fit
from anchorage.llm.centroid_clustering import cluster_vectors
from anchorage.llm.exact_dedup import exact_duplicates
from anchorage.llm.inner_product_search import top_inner_products
from anchorage.llm.language_id import fit_languages, identify_languages
from anchorage.llm.near_dedup import near_duplicates
from anchorage.llm.pattern_packing import pack_by_patterns
from anchorage.llm.repeated_passages import remove_repeated_passages
from anchorage.llm.secret_scan import scan_secrets
from anchorage.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from anchorage.llm.url_templates import filter_urls
from anchorage.llm.whitening import whiten_vectors
from anchorage.llm.word_bpe import encode_words
from anchorage.sources.tables import read_table

# Host, path and verdict of the fixed URL rules.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def id_fold(folds: int) -> Column:
    """The fold of a row: the CRC-32 of its ``doc_id`` as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return pack_best_fit(read_table(spark, data_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_secrets(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    return pack_by_patterns(read_table(spark, data_dir, "documents"))


def word_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode_words(read_table(spark, data_dir, "documents"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    held_out = id_fold(3) == 1
    model = fit_languages(docs.where(~held_out))
    return (identify_languages(docs, model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_inner_products(read_table(spark, data_dir, "embeddings"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicates(read_table(spark, data_dir, "documents"), width=3, percent=85)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """The model learned from the labelled documents outside the held-out fold."""
    return fit_toxicity(read_table(spark, data_dir, "documents"),
                        read_table(spark, data_dir, "labels").where(id_fold(5) != 0))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = score_toxicity(read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir))
    return scored.select("doc_id", (id_fold(5) == 0).alias("held_out"), "score", "predicted")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return whiten_vectors(read_table(spark, data_dir, "embeddings"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).drop("kept")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))
