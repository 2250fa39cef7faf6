"""Removal of passages that an earlier document already holds, found with run-length compressed indexes.

Every string of ``width`` bytes has an anchor: the smallest hash among its
16-byte pieces.  Equal strings have equal anchors, so neighbouring strings with
one anchor travel as one chunk to the task that handles this anchor.  Two passes
keep the traffic small: the first sends only anchors and learns which occur in
several texts, the second sends the chunks at these.

A task drops the parts of its distinct chunks whose 32-byte anchors no other
document shares.  Of the rest it builds a run-length compressed Burrows-Wheeler
transform, with the earliest document sampled at the start of every run, and
streams each text through it from right to left: at every position the match that
counts is ``width`` bytes long, and the sample tells which document had it first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anchorage.session import saved

PIECE, LONG_PIECE = 16, 32
# Texts are worked on in stretches of so many bytes, and chunks hold so many strings at most.
STRETCH, LONGEST_CHUNK = 1_000_000, 64
# Texts are read in portions of so many bytes, or one text if that is longer.
PORTION = 8_000_000
# Text handled by one task of the first pass, and bytes of chunks by one of the second.
ANCHOR_BYTES, INDEX_BYTES = 32_000_000, 1_000_000
_LAST = np.iinfo(np.int64).max
_ODD = [np.uint64(n) for n in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def _mixed(values: np.ndarray) -> np.ndarray:
    values *= _ODD[0]
    values ^= values >> np.uint64(29)
    return values


def string_anchors(text: np.ndarray, width: int, piece: int) -> np.ndarray:
    """The anchor of every string of ``width`` bytes: the smallest hash of its pieces; their length is a power of two."""
    values, size = _mixed(text.astype(np.uint64) + _ODD[1]), 1
    while size < piece:
        values = _mixed(values[:-size] * _ODD[2] + values[size:])
        size *= 2
    window, reach = width - piece + 1, 1
    while 2 * reach <= window:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (window - reach)], values[window - reach:]) if window > reach else values


def anchored_runs(text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first start and number of the strings of ``width`` bytes in every chunk of ``text``."""
    anchors = string_anchors(text, width, PIECE)
    starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    counts = np.diff(np.concatenate([starts, [len(anchors)]]))
    parts = -(-counts // LONGEST_CHUNK)
    if parts.max() > 1:
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        ends = np.repeat(starts + counts, parts)
        starts = np.repeat(starts, parts) + nth * LONGEST_CHUNK
        counts = np.minimum(ends - starts, LONGEST_CHUNK)
    return anchors[starts], starts, counts


def _stretches(text: bytes, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """``text`` in overlapping stretches that hold each of its strings once, with their offsets."""
    for start in range(0, len(text) - width + 1, STRETCH):
        yield start, np.frombuffer(text, np.uint8, min(STRETCH + width - 1, len(text) - start), start)


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, whose second column holds texts, cut so that memory does not follow their size."""
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // PORTION
        bounds = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), batch.num_rows]
        for start, end in zip(bounds, bounds[1:], strict=False):
            if end > start:
                yield batch.slice(start, end - start)


def gathered(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices of ``text`` one after another."""
    ends = np.cumsum(lengths)
    return text[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)]


def _chunk_hashes(text: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each of the chunks that follow one another in ``text``."""
    first = np.cumsum(lengths) - lengths
    place = (np.arange(len(text)) - np.repeat(first, lengths)).astype(np.uint64)
    return np.add.reduceat(_mixed(_mixed(place * _ODD[1] + text) + _ODD[2]), first) ^ lengths.astype(np.uint64)


class RunLengthIndex:
    """The transform of texts (arrays of bytes 1 to 255 in the order of their documents), sorted ``width`` bytes deep.

    Equal strings stand in one run or several, the one of the earliest document first.
    """

    def __init__(self, texts: np.ndarray, lengths: np.ndarray, documents: np.ndarray, width: int) -> None:
        self._width, self._lengths = width, lengths
        # Every text ends with a byte 0, which no string looked for holds.
        whole = np.zeros(len(texts) + len(lengths), np.uint8)
        whole[np.arange(len(texts)) + np.repeat(np.arange(len(lengths)), lengths)] = texts
        n = self._size = len(whole)
        owner = np.repeat(np.arange(len(lengths)), lengths + 1)
        self._letters, self._ends = whole.astype(np.int64), np.cumsum(lengths + 1) - 1

        key = np.zeros(n, np.uint64)
        for j in range(8):
            key = key << np.uint64(8) | np.roll(whole, -j)
        rank, depth = self._ranked(key), 8
        while 2 * depth <= width - 1:
            rank, depth = self._ranked(rank << np.uint64(32) | np.roll(rank, -depth)), 2 * depth
        shorter, key = (rank << np.uint64(32) | np.roll(rank, depth - w) for w in (width - 1, width))
        order = np.argsort(key, kind="stable")
        changes = np.concatenate([[True], key[order[1:]] != key[order[:-1]]])
        before = whole[order - 1]

        runs = np.flatnonzero(changes | np.concatenate([[True], before[1:] != before[:-1]]))
        self._runs, self._samples = runs, documents[owner[order[runs]]]
        sizes, letters = np.diff(np.concatenate([runs, [n]])), before[runs].astype(np.int64)
        by_letter = np.argsort(letters, kind="stable")
        self._keys, self._sizes = (letters * n + runs)[by_letter], sizes[by_letter]
        self._ranks = np.cumsum(self._sizes) - self._sizes
        # Rows that agree in all but their last byte.
        groups = np.flatnonzero(np.concatenate([[True], shorter[order[1:]] != shorter[order[:-1]]]))
        spans = np.diff(np.concatenate([groups, [n]]))
        self._low, self._high = np.repeat(groups, spans), np.repeat(groups + spans, spans)
        # Where the last string of every text stands, and all equal to it.
        row = np.empty(n, np.int64)
        row[order] = np.arange(n)
        last = row[self._ends - width]
        bounds = np.concatenate([np.flatnonzero(changes), [n]])
        at = np.searchsorted(bounds, last, "right")
        self._start = bounds[at - 1], bounds[at]

    @staticmethod
    def _ranked(key: np.ndarray) -> np.ndarray:
        return np.unique(key, return_inverse=True)[1].astype(np.uint64)

    def _step(self, letters: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Where rows come to stand when ``letters`` are put before their strings."""
        wanted = letters * self._size + rows
        run = np.searchsorted(self._keys, wanted) - 1
        found = self._ranks[run] + np.minimum(wanted - self._keys[run], self._sizes[run])
        return np.where(run < 0, 0, found)

    def earliest(self) -> np.ndarray:
        """The first document with each string of ``width`` bytes, for all texts one after another."""
        counts = self._lengths - self._width + 1
        out = np.cumsum(counts) - 1
        found = np.zeros(counts.sum(), np.int64)
        at, (low, high) = np.arange(len(counts)), self._start
        for back in range(int(counts.max())):
            if back:
                going = counts[at] > back
                at, low, high = at[going], low[going], high[going]
                letters = self._letters[self._ends[at] - self._width - back]
                low, high = self._step(letters, self._low[low]), self._step(letters, self._high[high - 1])
            found[out[at] - back] = self._samples[np.searchsorted(self._runs, low)]
        return found


def _ranges(marked: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of every run of ``marked`` places with one owner."""
    same = owner[1:] == owner[:-1]
    joined = marked[1:] & marked[:-1] & same
    return (np.flatnonzero(marked & ~np.concatenate([[False], joined])),
            np.flatnonzero(marked & ~np.concatenate([joined, [False]])))


def earliest_documents(texts: np.ndarray, lengths: np.ndarray, documents: np.ndarray, width: int) -> np.ndarray:
    """The first document with each string of ``width`` bytes of the distinct texts, given in their documents' order."""
    counts = lengths - width + 1
    starts = gathered(np.arange(len(texts)), np.cumsum(lengths) - lengths, counts)
    owner = np.repeat(np.arange(len(lengths)), counts)
    firsts = documents[owner]
    order, first, sizes = _by_group(string_anchors(texts, width, LONG_PIECE)[starts])
    several = np.minimum.reduceat(firsts[order], first) < np.maximum.reduceat(firsts[order], first)
    shared = np.zeros(len(order), bool)
    shared[order] = np.repeat(several, sizes)
    opens, closes = _ranges(shared, owner)
    if len(opens):
        sizes = closes - opens + width
        firsts[shared] = RunLengthIndex(gathered(texts, starts[opens], sizes), sizes, documents[owner[opens]],
                                        width).earliest()
    return firsts


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values))


def _by_group(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that sorts ``keys``, where each distinct key starts in it, and how often it occurs."""
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.concatenate([[True], keys[order[1:]] != keys[order[:-1]]])) if len(keys) else order
    return order, first, np.diff(np.concatenate([first, [len(keys)]])).astype(np.int64)


def _by_text_bucket(keys: np.ndarray, buckets: int, **values: np.ndarray) -> pa.Table:
    """One row per bucket of texts with what was found of them: ``bucket, keys`` and each of ``values``.

    So a task returns no more rows than there are buckets, however many texts it found something of.
    """
    to = keys.astype(np.int64).view(np.uint64) % np.uint64(buckets)
    order, first, sizes = _by_group(to)
    return pa.table({"bucket": pa.array(to[order][first].astype(np.int32)), "keys": _lists(keys[order], sizes)}
                    | {name: _lists(v[order], sizes) for name, v in values.items()})


def _by_text(found: DataFrame) -> DataFrame:
    """``text_key`` and the other lists of ``found``, the rows of ``_by_text_bucket``, for each text."""
    names = [c for c in found.columns if c not in ("bucket", "keys")]

    def gather(table: pa.Table) -> pa.Table:
        def column(name: str) -> np.ndarray:
            return table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)

        keys = column("keys")
        order, first, sizes = _by_group(keys)
        return pa.table({"text_key": pa.array(keys[order][first], pa.int64())}
                        | {name: _lists(column(name)[order], sizes) for name in names})

    types = dict(found.dtypes)
    return found.groupBy("bucket").applyInArrow(
        gather, ", ".join(["text_key long", *(f"{name} {types[name]}" for name in names)]))


def _shared_anchors(texts: DataFrame, width: int, tasks: int) -> DataFrame:
    """``text_key, anchors``: for every text, those of its anchors that other texts have too."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches):
            pairs = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = [anchored_runs(part, width)[0] for _, part in _stretches((text.as_py() or "").encode(), width)]
                if found:
                    anchors = np.unique(np.concatenate(found))
                    pairs.append((anchors, np.full(len(anchors), key)))
            if not pairs:
                continue
            anchors, keys = map(np.concatenate, zip(*pairs, strict=True))
            order, first, sizes = _by_group(anchors)
            several = np.repeat(np.minimum.reduceat(keys[order], first) < np.maximum.reduceat(keys[order], first), sizes)
            # What several texts of this batch share is settled here; one row per anchor goes to the others.
            known, sent = order[several], order[first]
            for own, rows in ((True, known), (False, sent)):
                to = (keys[rows].view(np.uint64) if own else anchors[rows]) % np.uint64(tasks)
                by_task, at, n = _by_group(to)
                rows = rows[by_task]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(to[by_task][at].astype(np.int32)), pa.array([own] * len(at), pa.bool_()),
                     _lists(anchors[rows].view(np.int64) >> 32, n).cast(pa.list_(pa.int32())), _lists(keys[rows], n)],
                    ["task", "known", "anchors", "keys"])

    def meet(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        known = table["known"].combine_chunks()
        anchors, keys = [], []
        for rows, own in ((table.filter(known), True), (table.filter(pa.compute.invert(known)), False)):
            a = rows["anchors"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
            k = rows["keys"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
            if not own and len(a):
                order, first, sizes = _by_group(a)
                several = np.minimum.reduceat(k[order], first) < np.maximum.reduceat(k[order], first)
                order = order[np.repeat(several, sizes)]
                a, k = a[order], k[order]
            anchors.append(a)
            keys.append(k)
        return _by_text_bucket(np.concatenate(keys).astype(np.int64), tasks,
                               anchors=np.concatenate(anchors).astype(np.int32))

    return _by_text(texts.select("text_key", "text")
                    .mapInArrow(send, "task int, known boolean, anchors array<int>, keys array<long>")
                    .groupBy("task").applyInArrow(meet, "bucket int, keys array<long>, anchors array<int>")
                    ).withColumn("anchors", F.array_distinct("anchors"))


def _earlier_strings(texts: DataFrame, width: int, tasks: int) -> DataFrame:
    """``text_key, starts, ends``: ranges of starts whose strings an earlier document holds.

    ``texts`` has ``text_key, text, document`` and the ``anchors`` that other texts share.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches):
            parts = []
            for row, (text, anchors) in enumerate(zip(batch.column(1), batch.column(3), strict=True)):
                wanted = np.unique(anchors.values.to_numpy())
                for offset, part in _stretches((text.as_py() or "").encode(), width):
                    anchor, starts, counts = anchored_runs(part, width)
                    here = np.isin((anchor.view(np.int64) >> 32).astype(np.int32), wanted)
                    anchor, starts, lengths = anchor[here], starts[here], counts[here] + width - 1
                    parts.append((gathered(part, starts, lengths), anchor, starts + offset, lengths,
                                  np.full(len(starts), row)))
            if not parts or not sum(len(p[1]) for p in parts):
                continue
            chunks, anchor, starts, lengths, row = map(np.concatenate, zip(*parts, strict=True))
            keys, documents = (batch.column(i).to_numpy(zero_copy_only=False)[row] for i in (0, 2))
            # Of equal chunks of this batch, those of the earliest document stand for all: the others hold nothing new.
            order, first, sizes = _by_group(_chunk_hashes(chunks, lengths))
            leader = np.empty(len(order), np.int64)
            leader[order] = np.repeat(np.minimum.reduceat(documents[order], first), sizes)
            sent = documents == leader
            begin = np.cumsum(lengths) - lengths
            for own, rows in ((True, np.flatnonzero(~sent)), (False, np.flatnonzero(sent))):
                to = (keys[rows].view(np.uint64) if own else anchor[rows]) % np.uint64(tasks)
                by_task, at, n = _by_group(to)
                rows = rows[by_task]
                bounds = np.concatenate([at, [len(rows)]])
                text = [b"" if own else gathered(chunks, begin[rows[a:b]], lengths[rows[a:b]]).tobytes()
                        for a, b in zip(bounds, bounds[1:], strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(to[by_task][at].astype(np.int32)), pa.array([own] * len(at), pa.bool_()),
                     pa.array(text, pa.binary()), *(_lists(c[rows], n) for c in (lengths, keys, documents, starts))],
                    ["task", "known", "chunks", "lengths", "keys", "documents", "starts"])

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by([("known", "ascending")]).combine_chunks()
        lengths, keys, documents, starts = (
            table[c].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            for c in ("lengths", "keys", "documents", "starts"))
        text = np.frombuffer(b"".join(table["chunks"].to_pylist()), np.uint8)
        sent = int(np.searchsorted(np.cumsum(lengths), len(text), "right")) if len(text) else 0
        counts = lengths - width + 1
        result = [(keys[sent:], starts[sent:], starts[sent:] + counts[sent:])]
        if sent:
            # UTF-8 has no byte 255, so it can stand for the byte 0.
            text = np.where(text == 0, 255, text).astype(np.uint8)
            hashes = _chunk_hashes(text, lengths[:sent])
            order = np.lexsort((documents[:sent], hashes))
            new = np.concatenate([[True], hashes[order[1:]] != hashes[order[:-1]]])
            leaders = order[new]
            group = np.empty(sent, np.int64)
            group[order] = np.cumsum(new) - 1
            # The index takes its texts in the order of their documents.
            ranked = np.argsort(documents[leaders], kind="stable")
            place = np.empty(len(ranked), np.int64)
            place[ranked] = np.arange(len(ranked))
            leaders, group = leaders[ranked], place[group]
            begin = np.cumsum(lengths[:sent]) - lengths[:sent]
            distinct, sizes = gathered(text, begin[leaders], lengths[leaders]), lengths[leaders]
            firsts = earliest_documents(distinct, sizes, documents[leaders], width)
            at = np.cumsum(sizes - width + 1) - (sizes - width + 1)
            chunk = np.repeat(np.arange(sent), counts[:sent])
            place = gathered(np.arange(LONGEST_CHUNK), np.zeros(sent, np.int64), counts[:sent])
            opens, closes = _ranges(gathered(firsts, at[group], counts[:sent]) < documents[chunk], chunk)
            begin = starts[chunk[opens]]
            result.append((keys[chunk[opens]], begin + place[opens], begin + place[closes] + 1))
        keys, starts, ends = map(np.concatenate, zip(*result, strict=True))
        return _by_text_bucket(keys, tasks, starts=starts, ends=ends)

    return _by_text(texts.select("text_key", "text", "document", "anchors")
                    .mapInArrow(send, "task int, known boolean, chunks binary, lengths array<long>, keys array<long>, "
                                      "documents array<long>, starts array<long>")
                    .groupBy("task").applyInArrow(search, "bucket int, keys array<long>, starts array<long>, ends array<long>"))


def cut_text(text: bytes, starts: np.ndarray, ends: np.ndarray, width: int) -> tuple[bytes, int]:
    """``text`` without the strings that start in the given ranges, and the number of gaps."""
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends + width - 1, -1)
    gone = np.cumsum(change[:-1]) > 0
    gaps = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), gaps


def remove_repeated_passages(docs: DataFrame, *, width: int = 50) -> DataFrame:
    """What is left of every text without the strings of ``width`` bytes that an earlier document holds.

    Texts are taken as UTF-8 bytes, null as empty.  A byte goes if any string of
    ``width`` bytes over it also starts in a document with a smaller ``doc_id``;
    strings are judged on the input, overlapping ones count, and none crosses
    documents.  Rows with equal ids are not earlier than one another, rows
    without an id come after all others.  Equal texts are told by a 64-bit hash
    and their length.  ``width`` is 33 to 64.  An empty table gives an empty result.

    Returns ``doc_id, n_bytes, n_removed, n_spans`` (maximal runs of removed
    bytes), ``kept_sha256`` and ``kept`` (the bytes that are left).
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumns(
        {"text_key": F.xxhash64("text"), "n_bytes": F.octet_length("text").cast("long"),
         "document": F.coalesce("doc_id", F.lit(_LAST))})
    firsts = saved(texts.groupBy("text_key", "n_bytes").agg(F.min("document").alias("first")), "distinct-texts")
    total = firsts.agg(F.sum("n_bytes")).first()[0] or 0
    # No fewer tasks than the session's shuffles have, so that small inputs are spread like large ones.
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + total // ANCHOR_BYTES)
    shared = saved(_shared_anchors(texts.where(F.col("n_bytes") >= width), width, tasks), "shared-anchors")
    chunk_bytes = (shared.agg(F.sum(F.size("anchors"))).first()[0] or 0) * (width + LONGEST_CHUNK // 4)
    sources = texts.join(firsts.where(F.col("n_bytes") >= width).join(shared, "text_key"), ["text_key", "n_bytes"])
    earlier = saved(_earlier_strings(sources.where("document = first"), width,
                                     max(tasks, 1 + chunk_bytes // INDEX_BYTES)), "earlier-strings")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, copy, starts, ends in zip(*batch.columns[1:], strict=True):
                text = text.as_py().encode()
                if copy.as_py():
                    kept, gaps = (b"", 1) if len(text) >= width else (text, 0)
                elif starts.is_valid:
                    kept, gaps = cut_text(text, starts.values.to_numpy(), ends.values.to_numpy(), width)
                else:
                    kept, gaps = text, 0
                rows.append((len(text), len(text) - len(kept), gaps, hashlib.sha256(kept).hexdigest(), kept))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string()),
                 pa.array(columns[4], pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return (texts.join(firsts, ["text_key", "n_bytes"]).join(earlier, "text_key", "left")
            .select("doc_id", "text", (F.col("document") > F.col("first")).alias("copy"), "starts", "ends")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"))
