"""Best-fit-decreasing packing of tokenised documents into fixed-length sequences.

Each task packs the documents it reads, a bounded window of tokens at a time,
so token ids never cross the network and no document waits for another task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from anchorage.llm.byte_tokens import vocabulary_text, worker_tokens

PACKED_SCHEMA = ("sequence_id long, doc_ids array<long>, doc_offsets array<long>, input_ids array<int>, "
                 "cu_seqlens array<int>, position_resets array<int>")


class CapacityTree:
    """Open sequences by free tokens; a segment tree over the capacities finds the tightest fit.

    Leaf ``c`` counts the open sequences with ``c`` free tokens, and every inner
    node the sequences below it.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, sequence: int, free: int) -> None:
        self._open[free].append(sequence)
        self._change(free, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return ``(sequence, free)`` with the least free tokens that are at least ``length``."""
        count, node = self._count, self._leaves + length
        if not count[node]:
            while node > 1 and (node & 1 or not count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if count[2 * node] else 2 * node + 1
        free = node - self._leaves
        self._change(free, -1)
        return self._open[free].pop(), free

    def _change(self, free: int, by: int) -> None:
        node = self._leaves + free
        while node:
            self._count[node] += by
            node >>= 1


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indices of ``lengths`` by sequence; every length lies between 1 and ``capacity``."""
    sequences: list[list[int]] = []
    tree = CapacityTree(capacity)
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        found = tree.take(lengths[i])
        if found is None:
            found = len(sequences), capacity
            sequences.append([])
        sequence, free = found
        sequences[sequence].append(i)
        tree.add(sequence, free - lengths[i])
    return sequences


def pack_best_fit(docs: DataFrame, *, length: int = 2048, end_id: int = 50256, window_tokens: int = 2_000_000,
                  vocabulary: str | None = None) -> DataFrame:
    """One row per packed sequence of the ``doc_id`` and ``text`` in ``docs``.

    ``input_ids`` holds ``length`` ids, padded with ``end_id``; ``cu_seqlens``
    the cumulative segment lengths from 0 to the last real token, and
    ``position_resets`` the offsets where the position count starts again.
    Segment ``i`` continues document ``doc_ids[i]`` at its token
    ``doc_offsets[i]``.  A document is its ids and one ``end_id``; one longer
    than ``length`` is split into full sequences and a rest, with no token lost
    or repeated.  A null or empty text is the single ``end_id``.  An empty table
    gives no sequence, and repeated rows are packed as often as they occur.
    """
    vocabulary = vocabulary or vocabulary_text("byte_bpe_50k.json")

    def packed(window: list[tuple[int, int, np.ndarray]], first_id: int) -> pa.RecordBatch:
        sequences = best_fit_decreasing([len(ids) for _, _, ids in window], length)
        matrix = np.full((len(sequences), length), end_id, np.int32)
        doc_ids, starts, ends, bounds = [], [], [], []
        for row, members in zip(matrix, sequences, strict=True):
            at = [0]
            for i in members:
                doc_id, start, ids = window[i]
                row[at[-1]:at[-1] + len(ids)] = ids
                at.append(at[-1] + len(ids))
                doc_ids.append(doc_id)
                starts.append(start)
            ends.append(at)
            bounds.append(len(members))
        cuts = np.concatenate([[0], np.cumsum(bounds)]).astype(np.int32)
        return pa.RecordBatch.from_arrays([
            pa.array(np.arange(first_id, first_id + len(sequences))),
            pa.ListArray.from_arrays(cuts, pa.array(doc_ids, pa.int64())),
            pa.ListArray.from_arrays(cuts, pa.array(starts, pa.int64())),
            pa.ListArray.from_arrays(np.arange(len(sequences) + 1, dtype=np.int32) * length, matrix.ravel()),
            pa.array(ends, pa.list_(pa.int32())),
            pa.array([at[:-1] for at in ends], pa.list_(pa.int32())),
        ], ["sequence_id", "doc_ids", "doc_offsets", "input_ids", "cu_seqlens", "position_resets"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, window, held = worker_tokens(vocabulary), [], 0
        next_id = TaskContext.get().partitionId() << 33
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for doc_id, encoded in zip(batch.column(0).to_pylist(), tokens.encode(
                    x.as_py() for x in batch.column(1)), strict=True):
                ids = np.frombuffer(encoded + end, "<u4")
                for start in range(0, len(ids), length):
                    window.append((doc_id, start, ids[start:start + length]))
                held += len(ids)
                if held >= window_tokens:
                    out = packed(window, next_id)
                    yield out
                    next_id, window, held = next_id + out.num_rows, [], 0
        if window:
            yield packed(window, next_id)

    return docs.select("doc_id", "text").mapInArrow(pack, PACKED_SCHEMA)
