"""Packing of tokenized documents into fixed-length training windows by best fit decreasing.

Overlong documents are first cut into full windows. What is left of each
document is placed, longest first, into the open window with the least room
that still holds it; a segment tree over the windows' remaining capacity
finds that window. Every task packs the documents it reads, in batches of
bounded size, so there is no shuffle and no task sees more than its share.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labcat.llm.blocks import lists_of, text_blocks
from labcat.llm.tokens import shared_encoder

PIECES = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
          "token_ids array<int>")


class OpenWindows:
    """Open windows by remaining capacity: a segment tree that counts the windows below each node."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.by_room: dict[int, list[int]] = defaultdict(list)

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, room: int, window: int) -> None:
        if room:
            self.by_room[room].append(window)
            self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Removes the window with the least room that is at least ``length``; (room, window) or None."""
        node, count = length + self.leaves, self.count
        if not count[node]:
            while node > 1 and (node & 1 or not count[node + 1]):  # up until a right neighbour has windows
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return room, self.by_room[room].pop()


def best_fit_decreasing(lengths: list[int], capacity: int) -> tuple[list[int], list[int], int]:
    """Each piece's window and its offset there, and the number of windows; lengths are 1 to ``capacity``."""
    windows, offsets, used = [0] * len(lengths), [0] * len(lengths), 0
    open_windows = OpenWindows(capacity)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room, window = open_windows.take(lengths[i]) or (capacity, used)
        used += window == used
        windows[i], offsets[i] = window, capacity - room
        open_windows.put(room - lengths[i], window)
    return windows, offsets, used


def pack_documents(docs: DataFrame, rank_file: str, capacity: int = 2048, end_id: int = 1,
                   batch_tokens: int = 4_000_000) -> DataFrame:
    """Pieces of all documents (doc_id, text) with their token ids, window (``sequence_id``) and offset there.

    A document is its text's ids and ``end_id``; a null or empty text is
    ``end_id`` alone. Repeated rows are packed once for each row. Windows
    are numbered by task, so ids are unique but not consecutive. Each task
    packs after every ``batch_tokens`` tokens, which bounds its memory.
    """
    def run(batches) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(rank_file)
        end = np.asarray([end_id], "<u4").tobytes()
        next_id = TaskContext.get().partitionId() << 36
        rows, held = [], 0
        for block in text_blocks(batches):
            for doc, ids in zip(block.column("doc_id").to_pylist(), encoder.encode(block.column("text").to_pylist())):
                rows.append((doc, ids + end))
                held += len(ids) // 4 + 1
                if held >= batch_tokens:
                    out, next_id = _pack(rows, capacity, next_id)
                    yield from out
                    rows, held = [], 0
        encoder.forget()  # the worker may live on for other work
        if rows:
            yield from _pack(rows, capacity, next_id)[0]

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, PIECES)


def _pack(rows: list[tuple[int, bytes]], capacity: int, next_id: int) -> tuple[list[pa.RecordBatch], int]:
    pieces = [(row, start, min(capacity, len(ids) // 4 - start))
              for row, (_, ids) in enumerate(rows) for start in range(0, len(ids) // 4, capacity)]
    lengths = [length for _, _, length in pieces]
    windows, offsets, used = best_fit_decreasing(lengths, capacity)
    out = []
    for at in range(0, len(pieces), 2000):
        part = pieces[at:at + 2000]
        ids = b"".join(rows[row][1][4 * start:4 * (start + length)] for row, start, length in part)
        out.append(pa.RecordBatch.from_arrays([
            pa.array([rows[row][0] for row, _, _ in part], pa.int64()),
            pa.array([start for _, start, _ in part], pa.int64()),
            pa.array(lengths[at:at + 2000], pa.int64()),
            pa.array([len(rows[row][1]) // 4 for row, _, _ in part], pa.int64()),
            pa.array([next_id + window for window in windows[at:at + 2000]], pa.int64()),
            pa.array(offsets[at:at + 2000], pa.int64()),
            lists_of(np.frombuffer(ids, "<i4"), lengths[at:at + 2000], pa.int32()),
        ], names=[field.split()[0] for field in PIECES.split(", ")]))
    return out, next_id + used


def default_rank_file() -> str:
    """The byte-level BPE ranks in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
