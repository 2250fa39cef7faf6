"""Near-duplicate documents by circulant MinHash, banding and exact comparison of shingle sets.

All signature coordinates come from two permutations: the first places a
shingle on a circle, the second, shifted by one position per coordinate, orders
the circle.  Documents that agree in one band of coordinates are candidates,
and every link is confirmed on the full shingle sets.

Large groups never become lists of pairs.  Identical sets are one document from
the start.  In every band bucket the members are first compared with the
smallest id, which joins most of a group in as many comparisons as it has
members; only where a bucket still holds several components are these compared
with each other, in blocks of bounded size that return links, not pairs.

Hopeless pairs never meet.  Every document has a sketch in which each of its
shingles flips one bit.  Two sketches differ in at most as many bits as there are
shingles in only one of the two sets, so a pair whose sketches differ in more
bits than the threshold allows is no link, and only the texts of the others move.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anchorage.llm.exact_dedup import first_row, with_stored_key
from anchorage.llm.text_cache import TextCache
from anchorage.operators.graph_algos import component_labels
from anchorage.session import saved

ROWS_PER_BAND = 5
MISSED_LINKS = 1e-6
SKETCH_WORDS = 16
# Documents compared by sketch in one block, and shingles compared in full in one.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 20_000, 2_000_000
_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
_MULTIPLIERS = np.array([pow(0x9E3779B97F4A7C15, 2 * i + 1, 1 << 64) for i in range(64)], np.uint64)


_WORDS = TextCache()


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles; of the whole sequence if it is shorter."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    for word in _WORDS.missing(set(words)):
        _WORDS[word] = xxhash.xxh3_64_intdigest(word)
    hashes = np.fromiter(map(_WORDS.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    shingles = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        shingles ^= shingles >> np.uint64(29)
        shingles = shingles * _MULTIPLIERS[0] + hashes[i:len(hashes) - width + 1 + i]
    shingles *= _MULTIPLIERS[1]
    return np.unique(shingles ^ (shingles >> np.uint64(32)))


def circulant_signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """``coordinates`` minimum hashes: of the places ``p + k`` under one fixed permutation, for k = 0, 1, ..."""
    shifts = np.arange(coordinates, dtype=np.uint32)
    signature = np.full(coordinates, np.iinfo(np.uint32).max, np.uint32)
    places = ((shingles * _MULTIPLIERS[2]) >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(places), 512):
        z = places[start:start + 512, None] + shifts
        z ^= z >> np.uint32(16)
        z *= np.uint32(0x85EBCA6B)
        z ^= z >> np.uint32(13)
        z *= np.uint32(0xC2B2AE35)
        z ^= z >> np.uint32(16)
        np.minimum(signature, z.min(axis=0), out=signature)
    return signature


def bands_needed(similarity: float) -> int:
    """Bands for which a pair at the threshold shares none with a chance of at most ``MISSED_LINKS``."""
    return math.ceil(math.log(MISSED_LINKS) / math.log(1 - similarity ** ROWS_PER_BAND))


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """``SKETCH_WORDS`` 64-bit words in which every shingle flips one bit."""
    bits = np.bincount((shingles >> np.uint64(17)) % np.uint64(64 * SKETCH_WORDS), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _signatures(docs: DataFrame, width: int, bands: int) -> DataFrame:
    """``doc_id``, set size, a digest of the whole set, its sketch, and a key per band; no keys for an empty set."""
    band_marks = _MULTIPLIERS[10] * np.arange(1, bands + 1, dtype=np.uint64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, sketches, keys = [], [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), width)
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                sketches.append(parity_sketch(shingles))
                if len(shingles):
                    rows = circulant_signature(shingles, bands * ROWS_PER_BAND).reshape(bands, ROWS_PER_BAND)
                    keys.append(((rows * _MULTIPLIERS[3:3 + ROWS_PER_BAND]).sum(axis=1) ^ band_marks).view(np.int64))
                else:
                    keys.append(np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(sketches, pa.list_(pa.int64())), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_digest", "sketch", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_digest binary, sketch array<long>, bands array<long>")


def _could_link(pairs: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """The ``pairs (a, b)`` whose sketches do not rule out a link."""
    def side(name: str) -> DataFrame:
        return signed.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"{name}_size"),
                             F.col("sketch").alias(f"{name}_sketch"))

    differing = F.aggregate(F.zip_with("a_sketch", "b_sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                            F.lit(0), lambda total, n: total + n)
    # A similarity of s leaves at most (1 - s) / (1 + s) of the two sizes' sum in one set only.
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(differing * (100 + percent) <= (F.col("a_size") + F.col("b_size")) * (100 - percent))
            .select("a", "b"))


def _similar_sets(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The ``pairs (a, b)`` whose full shingle sets are similar enough."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, right = None, None
        for batch in batches:
            keep = []
            for b, x_text, y_text in zip(batch.column(1), batch.column(2), batch.column(3), strict=True):
                if b != last:
                    last, right = b, shingle_set(y_text.as_py(), width)
                left = shingle_set(x_text.as_py(), width)
                shared = len(left) + len(right) - len(np.unique(np.concatenate([left, right])))
                keep.append(100 * shared >= percent * (len(left) + len(right) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(
                pa.array(keep, pa.bool_()))

    texts = docs.select("doc_id", "text")
    return (pairs.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b")
            .select("a", "b", "left", "right").mapInArrow(confirm, "a long, b long"))


def _shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([shingle_set(t.as_py(), width).tobytes() for t in batch.column(1)],
                                           pa.binary())], ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(sets, "doc_id long, shingles binary")


def links_between(components: np.ndarray, sets: list[np.ndarray], sides: np.ndarray,
                  percent: int) -> list[tuple[int, int]]:
    """Pairs of components that hold similar documents, enough to join all such components.

    With two ``sides`` in the rows only documents of different sides are compared.
    """
    sizes = np.array([len(s) for s in sets])
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])[:-1]
    labels = np.unique(components, return_inverse=True)[1]
    largest = np.argmax(np.bincount(labels))
    two_sides = sides.min() != sides.max()
    marked = np.zeros(tokens.max() + 1, bool)
    links = []
    # Of two documents in different components, at least one is outside the largest.
    for i in np.flatnonzero(labels != largest):
        own = tokens[starts[i]:starts[i] + sizes[i]]
        marked[own] = True
        shared = np.add.reduceat(marked[tokens], starts)
        marked[own] = False
        similar = (100 * shared >= percent * (sizes + sizes[i] - shared)) & (labels != labels[i])
        if two_sides:
            similar &= sides != sides[i]
        for other in np.unique(labels[similar]):
            j = np.flatnonzero(similar & (labels == other))[0]
            links.append((int(components[i]), int(components[j])))
            labels[labels == other] = labels[i]
    return links


def possible_across(components: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, sides: np.ndarray,
                    percent: int) -> np.ndarray:
    """Which rows have a row of another component that their sketches do not rule out as a link.

    With two ``sides`` in the rows only documents of different sides are compared.
    """
    labels = np.unique(components, return_inverse=True)[1]
    largest = np.argmax(np.bincount(labels))
    two_sides = sides.min() != sides.max()
    found = np.zeros(len(labels), bool)
    # Of two documents in different components, at least one is outside the largest.
    for i in np.flatnonzero(labels != largest):
        other = labels != labels[i]
        other &= 100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])
        if two_sides:
            other &= sides != sides[i]
        at = np.flatnonzero(other)
        differing = np.bitwise_count(sketches[at] ^ sketches[i]).sum(axis=1, dtype=np.int64)
        at = at[differing * (100 + percent) <= (sizes[at] + sizes[i]) * (100 - percent)]
        if len(at):
            found[i] = found[at] = True
    return found


def _in_blocks(members: DataFrame, blocks: Column) -> DataFrame:
    """``members`` of each bucket dealt over its ``blocks``; blocks i and j meet once, under (i, j) with i <= j."""
    return (members.withColumn("blocks", blocks.cast("int"))
            .withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
            .withColumn("block", F.explode(F.transform(
                F.sequence(F.lit(0), F.col("blocks") - 1),
                lambda other: F.struct(F.least("own", other).alias("i"), F.greatest("own", other).alias("j"))))))


def _links_within_buckets(members: DataFrame, signed: DataFrame, docs: DataFrame, width: int, percent: int,
                          block_documents: int, block_shingles: int) -> DataFrame:
    """Links between the components that meet in a bucket; ``members`` has ``bucket, size, doc_id, component``."""
    def possible(rows: pd.DataFrame) -> pd.DataFrame:
        found = possible_across(rows["component"].to_numpy(), rows["n_shingles"].to_numpy(),
                                np.stack(rows["sketch"].to_numpy()), rows["own"].to_numpy(), percent)
        return rows.loc[found, ["bucket", "doc_id", "component", "n_shingles"]]

    sketched = members.join(signed.select("doc_id", "n_shingles", "sketch"), "doc_id")
    left = saved(_in_blocks(sketched, F.ceil(F.col("size") / block_documents))
                 .select("bucket", "doc_id", "component", "n_shingles", "sketch", "own", "block")
                 .groupBy("bucket", "block")
                 .applyInPandas(possible, "bucket long, doc_id long, component long, n_shingles long").distinct(),
                 "possible-links")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = links_between(rows["component"].to_numpy(),
                              [np.frombuffer(s, np.uint64) for s in rows["shingles"]], rows["own"].to_numpy(), percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    sets = _shingle_sets(docs.join(left.select("doc_id").distinct(), "doc_id", "left_semi"), width)
    totals = left.groupBy("bucket").agg(F.sum("n_shingles").alias("total"))
    return (_in_blocks(left.join(totals, "bucket"), F.ceil(F.col("total") / block_shingles))
            .select("bucket", "doc_id", "component", "own", "block").join(sets, "doc_id")
            .groupBy("bucket", "block").applyInPandas(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, *, width: int = 5, percent: int = 80, block_documents: int = BLOCK_DOCUMENTS,
                    block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Two documents are linked when their sets of ``width``-word shingles (words
    between ASCII white space, A-Z in lower case) have a Jaccard similarity of
    ``percent`` or more; components are joined along links and named by their
    smallest ``doc_id``, which is kept.  A text with fewer words is one shingle,
    a null text or one without words has none and stays alone.  A link at the
    threshold is missed with a chance of one in a million, a closer one more
    rarely.  ``doc_id`` must be unique and not null (``drop_near_duplicates``
    takes any).  An empty table gives an empty result.
    """
    bands = bands_needed(percent / 100)
    signed = saved(_signatures(docs, width, bands), "signatures")
    alike = signed.where("n_shingles > 0").groupBy("set_digest").agg(F.min("doc_id").alias("first_id"))
    firsts = signed.join(alike.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")

    in_buckets = firsts.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    hubs = (in_buckets.groupBy("bucket")
            .agg(F.min(F.struct("doc_id", "n_shingles")).alias("hub"), F.count("*").alias("size"),
                 F.bit_xor(F.xxhash64("doc_id")).alias("who"))
            .where("size > 1"))
    # Buckets that hold the same documents need one look.
    hubs = hubs.groupBy("hub", "size", "who").agg(F.min("bucket").alias("bucket")).drop("who")
    members = saved(in_buckets.join(hubs, "bucket"), "buckets")

    small, large = F.least("n_shingles", "hub.n_shingles"), F.greatest("n_shingles", "hub.n_shingles")
    pairs = (members.where(F.col("doc_id") != F.col("hub.doc_id")).where(100 * small >= percent * large)
             .select(F.col("doc_id").alias("a"), F.col("hub.doc_id").alias("b")).distinct())
    hopeful = saved(_could_link(pairs, signed, percent), "pairs")
    links = saved(_similar_sets(hopeful, docs, width, percent), "hub-links")
    joined = component_labels(links).withColumnRenamed("vertex", "doc_id")
    # A bucket of two was settled by its hub.
    labelled = saved(members.where("size > 2").select("bucket", "size", "doc_id").join(joined, "doc_id", "left")
                     .withColumn("component", F.coalesce("component", "doc_id")), "labelled")
    apart = (labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select("bucket"))
    more = _links_within_buckets(labelled.join(apart, "bucket", "left_semi"), signed, docs, width, percent,
                                 block_documents, block_shingles)
    merged = component_labels(more).select(F.col("vertex").alias("component"), F.col("component").alias("whole"))

    named = (alike.join(joined.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
             .select("set_digest", F.coalesce("component", "first_id").alias("component"))
             .join(merged, "component", "left")
             .select("set_digest", F.coalesce("whole", "component").alias("component")))
    return (signed.join(named, "set_digest", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, *, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that with the smallest ``doc_id``.

    Rows are told apart by a key of their own, so ids may be null or repeated;
    rows without an id come last.
    """
    keyed, key = with_stored_key(docs)
    groups = near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text"), width=width, percent=percent)
    members = (groups.select(F.col("doc_id").alias(key), "component_id")
               .join(keyed.select(key, "doc_id"), key))
    firsts = members.groupBy("component_id").agg(first_row(key).alias("first_key"), F.count("*").alias("size"))
    dropped = (members.join(firsts.where("size > 1"), "component_id").where(F.col(key) != F.col("first_key"))
               .select(key))
    return keyed.join(dropped, key, "left_anti").drop(key)
