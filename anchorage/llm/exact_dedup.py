"""Exact deduplication in three stages, none of which gathers a large group of copies in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anchorage.session import saved


def normalised(text: Column) -> Column:
    """Each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def with_stored_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs``, written once, with a key that tells all rows apart, also those without or with equal ids.

    Returns the name of the key's column too, one that ``docs`` does not have.
    """
    name = "row_key"
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return saved(docs.withColumn(name, F.monotonically_increasing_id()), "keyed-documents"), name


def first_row(key: str) -> Column:
    """Aggregate: the ``key`` of the row with the smallest ``doc_id``, then key; rows without an id come last."""
    return F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key))[key]


def exact_duplicates(docs: DataFrame, *, salts: int | None = None, digest_bits: int = 256) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Texts are equal when their normalised forms are identical, and one row of
    each group stays, that with the smallest ``doc_id``; rows without an id come
    last, and of rows that share the smallest id one stays.  Copies are combined first within each map
    task, then per digest and salt, then per digest; every stage groups by the
    whole text besides the digest, so texts that share a digest stay apart.
    Rows then find their group by its SHA-256 and a second, 64-bit hash instead
    of moving their texts again.  ``salts`` (default: the number of shuffle
    partitions) spreads one group over that many keys.  Null, empty and
    blank-only texts: null equals empty, and a text of white space alone equals
    a single space.  An empty table gives an empty result.
    """
    salts = salts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    content = normalised(F.col("text"))
    keyed = docs.select("doc_id", "text").withColumn("row_key", F.monotonically_increasing_id()).select(
        "row_key", "doc_id", content.alias("content"), F.sha2(content, 256).alias("text_sha256"),
        F.pmod(F.xxhash64(F.coalesce("doc_id", "row_key")), F.lit(salts)).cast("int").alias("salt"),
    ).withColumns({"digest": F.substring("text_sha256", 1, digest_bits // 4),
                   "check": F.xxhash64("content", F.length("content"))})

    # The partial aggregate keeps one row per text and salt in each map task.
    salted = (keyed.groupBy("digest", "salt", "content")
              .agg(F.min("doc_id").alias("winner"), F.count("*").alias("copies"), F.first("check").alias("check")))
    winners = (salted.groupBy("digest", "content")
               .agg(F.min("winner").alias("keep_id"), F.sum("copies").alias("group_size"),
                    F.first("check").alias("check"))
               .drop("content"))

    # A large group arrives in as many parts as there are salts.
    members = saved(keyed.drop("content"), "digests")
    parts = members.groupBy("digest", "check", "salt").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first"))
    firsts = parts.groupBy("digest", "check").agg(F.min("first")["row_key"].alias("first_key"))
    routes = (parts.drop("first").join(winners.join(firsts, ["digest", "check"]), ["digest", "check"]))
    return (members.join(routes, ["digest", "check", "salt"])
            .select("doc_id", "keep_id", "group_size", (F.col("row_key") == F.col("first_key")).alias("kept"),
                    "text_sha256"))


def drop_exact_duplicates(docs: DataFrame, *, salts: int | None = None) -> DataFrame:
    """One row of ``docs`` for each text, that with the smallest ``doc_id``, with all its columns.

    Texts are compared as in ``exact_duplicates`` and combined in the same three
    stages; each stage carries the whole row that leads its group, so no row has
    to be found again.  Columns may have any name and type.
    """
    salts = salts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.struct(*map(_column, docs.columns)).alias("row"), normalised(F.col("text")).alias("content"),
                       F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.monotonically_increasing_id())
                       .alias("place"))
    salted = (rows.withColumns({"digest": F.xxhash64("content"), "salt": F.pmod(F.xxhash64("place"), F.lit(salts))})
              .groupBy("digest", "salt", "content")
              .agg(F.min_by("row", "place").alias("row"), F.min("place").alias("place")))
    return salted.groupBy("digest", "content").agg(F.min_by("row", "place").alias("row")).select("row.*")


def _column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")
