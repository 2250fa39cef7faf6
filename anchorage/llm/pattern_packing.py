"""Packing as a cutting-stock problem: a few filling patterns chosen by column generation, applied to all documents.

The lengths of all pieces are counted into a histogram.  A linear program over
filling patterns covers it with the fewest sequences; a knapsack dynamic
program finds the next pattern worth adding from the program's prices.  The
histogram has one entry per length class whatever the number of documents, so
only the patterns are worked out in one place.  Pieces are then ranked within
their class, shorter ones first, and take the slots of the patterns in order, in
parallel.  The ranks also tell the lengths of a piece's neighbours, so its offset
is worked out where it lies and no token has to move.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anchorage.llm.byte_tokens import vocabulary_text, worker_tokens
from anchorage.session import saved

PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                "chunk long, place long, input_ids array<int>")


def best_pattern(prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack: the most valuable filling, as its value and a count per size 1..capacity."""
    value, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        offers = prices[:room] + value[room - 1::-1]
        best = int(np.argmax(offers))
        value[room], last[room] = offers[best], best + 1
    counts, room = np.zeros(capacity, np.int64), capacity
    while room > 0:
        counts[last[room] - 1] += prices[last[room] - 1] > 0
        room -= last[room]
    return float(value[capacity]), counts


def fractional_patterns(demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The linear program's patterns (columns, a count per size) and how often each is used.

    Stops when no pattern could lower the number of sequences by more than a
    thousandth.
    """
    capacity = len(demand)
    wanted = np.flatnonzero(demand)
    basis = np.diag((capacity // (wanted + 1)).astype(float))
    # Slightly unequal demands keep the exchange of patterns from going in circles.
    uses = (demand[wanted] + 1e-4 * np.sqrt(np.arange(2, len(wanted) + 2))) / np.diag(basis)
    inverse = np.diag(1 / np.diag(basis))
    total = [uses.sum()]
    # The patterns at hand always cover the demand; stop when a round of exchanges gains next to nothing.
    while len(total) <= capacity or total[-1] < total[-capacity - 1] * (1 - 1e-4):
        prices = np.zeros(capacity)
        prices[wanted] = np.maximum(inverse.sum(axis=0), 0)
        value, pattern = best_pattern(prices, capacity)
        if value <= 1 + 1e-3:
            break
        change = inverse @ pattern[wanted]
        growing = change > 1e-9
        ratios = np.where(growing, uses / np.where(growing, change, 1), np.inf)
        leaves = int(np.argmin(ratios))
        step = ratios[leaves]
        uses = np.maximum(uses - step * change, 0)
        uses[leaves] = step
        basis[:, leaves] = pattern[wanted]
        row = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, row)
        inverse[leaves] = row
        total.append(uses.sum())
    patterns = np.zeros((capacity, len(wanted)), np.int64)
    patterns[wanted] = np.rint(basis)
    return patterns, np.maximum(np.linalg.solve(basis, demand[wanted]), 0)


def whole_patterns(demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Patterns and whole use counts with a slot for every piece of ``demand`` (pieces per size 1..capacity).

    The fractional uses are rounded down; the few pieces then left over fill
    further sequences, longest first.
    """
    capacity = len(demand)
    if not demand.any():
        return np.zeros((capacity, 0), np.int64), np.zeros(0, np.int64)
    patterns, uses = fractional_patterns(demand)
    uses = np.floor(uses + 1e-9).astype(np.int64)
    left = np.maximum(demand - patterns @ uses, 0)
    extra = []
    while left.any():
        fill, room = np.zeros(capacity, np.int64), capacity
        for size in np.flatnonzero(left)[::-1] + 1:
            take = min(int(left[size - 1]), room // size)
            fill[size - 1] += take
            room -= take * size
        times = int(np.min(left[fill > 0] // fill[fill > 0]))
        left -= times * fill
        extra.append((fill, times))
    patterns = np.column_stack([patterns, *[p for p, _ in extra]])
    uses = np.concatenate([uses, np.array([n for _, n in extra], np.int64)])
    return patterns[:, uses > 0], uses[uses > 0]


@dataclass(frozen=True)
class Slots:
    """Where the ranked pieces of every class go.

    ``lengths`` counts the pieces of every exact length from 0 on; a class holds ``unit`` lengths.
    """

    patterns: np.ndarray
    uses: np.ndarray
    lengths: np.ndarray
    unit: int

    def tokens_before(self, size: int, ranks: np.ndarray) -> np.ndarray:
        """The total length of the pieces of class ``size`` that rank below ``ranks``; shorter pieces rank first."""
        exact = np.arange((size - 1) * self.unit + 1, size * self.unit + 1)
        counts = self.lengths[exact]
        pieces, tokens = (np.concatenate([[0], np.cumsum(x)]) for x in (counts, counts * exact))
        ranks = np.minimum(ranks, pieces[-1])
        at = np.minimum(np.searchsorted(pieces, ranks, side="right") - 1, len(exact) - 1)
        return tokens[at] + (ranks - pieces[at]) * exact[at]

    def place(self, sizes: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(sequence, offset)`` of pieces by their class and their rank in it, counted from 0.

        A sequence holds its pieces by falling class, then by rising rank.
        """
        bounds = np.concatenate([np.zeros((len(self.patterns), 1), np.int64),
                                 np.cumsum(self.patterns * self.uses, axis=1)], axis=1)
        pattern = np.zeros(len(sizes), np.int64)
        for size in np.unique(sizes):
            own = sizes == size
            pattern[own] = np.searchsorted(bounds[size - 1], ranks[own], side="right") - 1
        # Which sequence of its pattern it is.
        turn = (ranks - bounds[sizes - 1, pattern]) // self.patterns[sizes - 1, pattern]
        offset = np.zeros(len(sizes), np.int64)
        for size in np.flatnonzero(self.patterns.any(axis=1)) + 1:
            each = self.patterns[size - 1, pattern]
            at = np.flatnonzero((each > 0) & (sizes <= size))
            first = bounds[size - 1, pattern[at]] + turn[at] * each[at]
            end = np.where(sizes[at] == size, ranks[at], first + each[at])
            offset[at] += self.tokens_before(size, end) - self.tokens_before(size, first)
        return np.concatenate([[0], np.cumsum(self.uses)])[pattern] + turn, offset


def token_pieces(docs: DataFrame, *, length: int, end_id: int, vocabulary: str) -> DataFrame:
    """Each document's ids and ``end_id``, cut into full sequences and a rest, with the ids and checksum of every piece.

    ``place`` numbers the pieces of one length within their ``chunk``, the task that made them.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, chunk = worker_tokens(vocabulary), TaskContext.get().partitionId()
        seen = np.zeros(length + 1, np.int64)
        for batch in batches:
            rows, texts_ids = [], []
            for doc_id, encoded in zip(batch.column(0).to_pylist(), tokens.encode(
                    x.as_py() for x in batch.column(1)), strict=True):
                ids = encoded + end
                n = len(ids) // 4
                texts_ids.append(ids)
                for start in range(0, n, length):
                    piece = ids[4 * start:4 * (start + length)]
                    size = len(piece) // 4
                    rows.append((doc_id, start, size, zlib.crc32(piece), n, chunk, seen[size]))
                    seen[size] += 1
            columns = list(zip(*rows, strict=True)) or [[]] * 7
            # Pieces follow each other without gaps, so their lengths cut the joined ids.
            bounds = np.concatenate([[0], np.cumsum(columns[2], dtype=np.int64)]).astype(np.int32)
            input_ids = pa.ListArray.from_arrays(bounds, np.frombuffer(b"".join(texts_ids), "<i4"))
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), input_ids],
                                             [f.split()[0] for f in PIECE_SCHEMA.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


def pack_by_patterns(docs: DataFrame, *, length: int = 2048, unit: int = 16, end_id: int = 1,
                     vocabulary: str | None = None) -> DataFrame:
    """A place in a sequence of at most ``length`` tokens for every piece of every document.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, input_ids,
    sequence_id, offset``: ``input_ids`` are the document's ids from ``start``
    on and lie at ``offset`` of their sequence, without gaps, so the pieces of a
    sequence in this order are its tokens.  Each document ends with ``end_id``; a null or empty text is that id alone.  Pieces count in units of
    ``unit`` tokens when patterns are chosen, which bounds the padding lost to
    rounding.  An empty table gives no piece; repeated rows are packed as often
    as they occur.
    """
    pieces = saved(token_pieces(docs, length=length, end_id=end_id,
                                vocabulary=vocabulary or vocabulary_text("byte_bpe_50k.json")), "pieces")
    # Pieces of one length are ranked on from one task's to the next one's.
    counts = saved(pieces.groupBy("length", "chunk").agg(F.count("*").alias("pieces")), "piece-counts")
    lengths = np.zeros(length + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect():
        lengths[row["length"]] = row["pieces"]
    demand = lengths[1:].reshape(-1, unit).sum(axis=1)
    slots = Slots(*whole_patterns(demand), lengths, unit)
    # Pieces of the same class that are shorter.
    shorter = np.concatenate([[0], (np.cumsum(lengths[1:].reshape(-1, unit), axis=1) - lengths[1:].reshape(-1, unit)).ravel()])
    order = Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    # One small row per task.
    before = (counts.select("chunk", "length", F.coalesce(F.sum("pieces").over(order), F.lit(0)).alias("before"))
              .groupBy("chunk").agg(F.map_from_entries(F.collect_list(F.struct("length", "before"))).alias("before")))

    def assign(sizes: pa.Array, ranks: pa.Array) -> pa.Array:
        exact = sizes.to_numpy()
        sequence, offset = slots.place(-(-exact // unit), shorter[exact] + ranks.to_numpy())
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    piece = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "input_ids"]
    place = F.arrow_udf(assign, "struct<sequence_id:long,offset:long>")
    return (pieces.join(F.broadcast(before), "chunk")
            .select(*piece, place("length", F.element_at("before", F.col("length")) + F.col("place")).alias("at"))
            .select(*piece, "at.sequence_id", "at.offset"))
