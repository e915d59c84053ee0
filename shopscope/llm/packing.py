"""Packing documents into sequences of a fixed length with little padding.

A document longer than a sequence gives full sequences first. What remains of the documents is
packed in groups of about ``windows`` sequences by Karmarkar-Karp differencing: every piece
starts as a partition of its own with one filled and otherwise empty windows; the two
partitions with the largest imbalance are merged, fullest windows onto emptiest, until one is
left whose windows are nearly equal. If one of them exceeds the sequence length, the group is
packed again with one window more.

Groups are formed within a task as documents stream by, so nothing is shuffled and memory holds
one group. Pieces are at most a quarter of a sequence, which is what makes the windows even.

Defined results: a null text has only its end id; every row is packed, repeated ones too;
documents without an id keep a null id. Columns other than the id and the text are ignored.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from itertools import count
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from shopscope.llm.tokens import word_encoder

#: Pieces that a task hands on together.
AT_ONCE = 1024


def near_equal_windows(sizes: list[int], windows: int) -> list[list[int]]:
    """Split the items into ``windows`` sets of nearly equal total size; returns their indexes."""
    order = count()
    heap = []
    for item, size in enumerate(sizes):
        totals = np.zeros(windows, np.int64)
        totals[0] = size
        heap.append((-size, next(order), totals, [(item,), *[()] * (windows - 1)]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, totals, items = heapq.heappop(heap)
        _, _, others, more = heapq.heappop(heap)
        totals = totals + others[::-1]
        ranked = (-totals).argsort(kind="stable")
        totals = totals[ranked]
        both = [*map(add, items, reversed(more))]
        items = [both[i] for i in ranked.tolist()]
        heapq.heappush(heap, (int(totals[-1] - totals[0]), next(order), totals, items))
    return [list(window) for window in heap[0][3]] if heap else []


def pack_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """The fewest near-equal windows that hold the items without exceeding ``capacity``."""
    windows = -(-sum(sizes) // capacity)
    while True:
        packed = near_equal_windows(sizes, windows)
        if all(sum(sizes[i] for i in window) <= capacity for window in packed):
            return packed
        windows += 1


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 1024,
    windows: int = 32,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    ``start`` and ``length`` say which of the document's ids the piece has, ``offset`` where it
    lies in sequence ``sequence_id``, ``ids_crc32`` is a checksum of the ids as little-endian
    32-bit numbers, and ``doc_tokens`` counts the document's ids with its end id. ``with_ids``
    adds the ids themselves.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    names = [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * with_ids]

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        numbers = count(TaskContext.get().partitionId() << 40)  # room for 2^40 sequences per task
        out: list[tuple] = []
        pool: list[tuple] = []
        pooled = 0

        def place(window: list[tuple]) -> None:
            number, offset = next(numbers), 0
            for doc_id, start, ids, tokens in window:
                length = len(ids) // 4
                out.append((doc_id, start, length, zlib.crc32(ids), tokens, number, offset, *[ids] * with_ids))
                offset += length

        def placed() -> pa.RecordBatch:
            columns = list(zip(*out, strict=True))
            out.clear()
            kinds = [kind, *[pa.int64()] * 6, *[pa.binary()] * with_ids]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        def pack_pool() -> None:
            for window in pack_windows([len(ids) // 4 for _, _, ids, _ in pool], capacity):
                place([pool[i] for i in window])
            pool.clear()

        for part in (batch.slice(at, 256) for batch in rows for at in range(0, batch.num_rows, 256)):
            kind = part.column(0).type
            for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist()), strict=True):
                ids += end
                tokens = len(ids) // 4
                full = tokens - tokens % capacity
                for start in range(0, full, capacity):
                    place([(doc_id, start, ids[4 * start : 4 * (start + capacity)], tokens)])
                    if len(out) >= AT_ONCE:
                        yield placed()
                step = capacity // 4
                for start in range(full, tokens, step):
                    pool.append((doc_id, start, ids[4 * start : 4 * min(start + step, tokens)], tokens))
                pooled += tokens - full
                if pooled >= 0.99 * windows * capacity:
                    pack_pool()
                    pooled = 0
                if len(out) >= AT_ONCE:
                    yield placed()
        pack_pool()
        if out:
            yield placed()

    schema = f"{id_col} {id_type}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return docs.select(id_col, text_col).mapInArrow(run, schema + ", ids binary" * with_ids)
