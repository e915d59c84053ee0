"""Vectors compressed to one byte per part, with codebooks learned from all of them.

Components become whole numbers (times ``scale``, rounded down) and vectors are cut into equal
consecutive parts. Each part position has a codebook of up to 256 entries, and a part is stored as
the number of its nearest entry. Codebooks start as the parts of the vectors with the smallest ids;
every round assigns all parts to their nearest entries and moves each entry to the mean of its
parts, rounded down. Tasks add up their own parts, so only one sum per entry is shuffled.

Nearest entries are found with a geometric near-neighbour access tree over the codebook. A node has
split points, and every other entry belongs to the child of its nearest one. For each split point
and child the node keeps the range of distances from the point to the child's entries. A part's
distance to a split point then tells, by the triangle inequality, which children can hold no entry
as near as the best one so far. Those are left out only when they are strictly farther, with
distances rounded against leaving out; all others are compared by exact integer distances, where
equal ones go to the lower entry.

Defined results: vectors that are null, empty, or hold a null or non-finite component take no part,
nor do those of another length than the vector with the smallest id, or with a component so large
that distances would no longer be exact; rows without an id come last among the starting entries;
repeated rows are encoded each; without any vector the result is empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopscope.llm.staging import staged
from shopscope.llm.worker_memory import make_room

ENTRIES = 256
#: Split points of a node; a node with no more entries is a leaf.
SPLITS = 16
#: Components stay below this after scaling, which keeps squared distances exact.
LARGEST = 1 << 21
#: Parts that walk the tree together.
CHUNK = 4096


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Between whole-number rows, exact below 2^53."""
    return (points**2).sum(1)[:, None] + (entries**2).sum(1) - 2 * (points @ entries.T)


class EntryTree:
    """A geometric near-neighbour access tree over the rows of ``entries``."""

    def __init__(self, entries: np.ndarray, numbers: np.ndarray | None = None):
        if numbers is None:  # of equal entries only the lowest is ever the answer
            entries, numbers = np.unique(entries, axis=0, return_index=True)
        self.numbers, self.points, self.children = numbers, entries, []
        if len(entries) <= SPLITS:
            return
        chosen, nearest = [0], squared_distances(entries, entries[:1])[:, 0]
        while len(chosen) < SPLITS:
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, squared_distances(entries, entries[chosen[-1:]])[:, 0])
        chosen.sort()
        away = squared_distances(entries, entries[chosen])
        rest = np.setdiff1d(np.arange(len(entries)), chosen)
        owner = away[rest].argmin(1)
        groups = [rest[owner == i] for i in range(len(chosen))]
        groups = [group for group in groups if len(group)]
        # Rows are split points, columns children: the nearest and farthest entry of the child.
        self.low = np.sqrt(np.stack([away[group].min(0) for group in groups], 1))
        self.high = np.sqrt(np.stack([away[group].max(0) for group in groups], 1))
        self.children = [EntryTree(entries[group], numbers[group]) for group in groups]
        self.points, self.numbers = entries[chosen], numbers[chosen]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(entry, squared distance)`` of each part; equal distances go to the lower entry."""
        entry = np.full(len(parts), np.iinfo(np.int64).max)
        distance = np.full(len(parts), np.inf)
        for at in range(0, len(parts), CHUNK):
            self._walk(parts, np.arange(at, min(at + CHUNK, len(parts))), entry, distance)
        return entry, distance.astype(np.int64)

    def _walk(self, parts: np.ndarray, rows: np.ndarray, entry: np.ndarray, distance: np.ndarray) -> None:
        away = squared_distances(parts[rows], self.points)
        least = away.min(1)
        number = np.where(away == least[:, None], self.numbers, np.iinfo(np.int64).max).min(1)
        better = (least < distance[rows]) | ((least == distance[rows]) & (number < entry[rows]))
        entry[rows[better]], distance[rows[better]] = number[better], least[better]
        if not self.children:
            return
        away = np.sqrt(away)[:, :, None]
        for i, child in enumerate(self.children):
            reach = np.sqrt(distance[rows])[:, None]
            gap = np.maximum(away[:, :, 0] - self.high[:, i], self.low[:, i] - away[:, :, 0])
            # The slack covers the rounding of all four square roots.
            near = (gap <= reach + 1e-12 * (away[:, :, 0] + self.high[:, i] + reach)).all(1)
            if near.any():
                child._walk(parts, rows[near], entry, distance)


def _usable(vector: Column, largest: float) -> Column:
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < largest)) & (F.size(vector) > 0)


def _matrix(vectors: pa.Array, scale: int) -> np.ndarray:
    flat = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    return np.floor(scale * flat).reshape(len(vectors), -1)


def _next_codebooks(vectors: DataFrame, books: np.ndarray, scale: int) -> np.ndarray:
    """Every entry as the mean of the parts nearest to it; entries without parts stay."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_room()
        trees = [EntryTree(book) for book in books]
        sums = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            matrix = _matrix(batch.column(0), scale)
            for i, tree in enumerate(trees):
                part = matrix[:, i * width : (i + 1) * width]
                slot = tree.nearest(part)[0] + i * entries
                np.add.at(sums, slot, np.column_stack([np.ones(len(part)), part]).astype(np.int64))
        used = np.flatnonzero(sums[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(sums[used]), pa.list_(pa.int64()))], ["slot", "sums"])

    found = vectors.select("vector").mapInArrow(run, "slot long, sums array<long>")
    totals = [F.sum(F.col("sums")[i]) for i in range(width + 1)]
    moved = books.reshape(-1, width).copy()
    for slot, count, *sums in found.groupBy("slot").agg(*totals).collect():
        moved[slot] = [total // count for total in sums]
    return moved.reshape(books.shape)


def learn_codebooks(vectors: DataFrame, first: np.ndarray, parts: int, rounds: int, scale: int) -> np.ndarray:
    """Codebooks (part, entry, component) after ``rounds`` rounds from the rows of ``first``."""
    books = np.stack(np.split(first, parts, axis=1))
    for _ in range(rounds):
        books = _next_codebooks(vectors, books, scale)
    return books


def compress_vectors(
    vectors: DataFrame,
    parts: int = 4,
    rounds: int = 4,
    scale: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``id, code, error, label_error, codebooks_sha256`` for every vector.

    ``code`` has two hexadecimal digits per part, ``error`` is the squared distance between the
    vector and what its code stands for, and ``label_error`` the sum of errors over all vectors with
    the same label. ``codebooks_sha256`` tells codebooks apart. The vectors' length must be a
    multiple of ``parts``.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    kinds = {c: rows.schema[c].dataType.simpleString() for c in ("id", "label")}
    rows = rows.where(_usable(F.col("vector"), LARGEST / scale))
    start = rows.orderBy(F.col("id").asc_nulls_last(), "vector")
    length = start.select(F.size("vector")).first()
    if length is None:
        return vectors.sparkSession.createDataFrame(
            [], f"{id_col} {kinds['id']}, code string, error long, label_error long, codebooks_sha256 string"
        )
    if length[0] % parts:
        raise ValueError(f"vectors of {length[0]} components cannot be cut into {parts} equal parts")
    rows = rows.where(F.size("vector") == length[0])
    start = start.where(F.size("vector") == length[0]).limit(ENTRIES)
    first = np.floor(scale * np.array([row["vector"] for row in start.select("vector").collect()], np.float64))
    books = learn_codebooks(rows, first, parts, rounds, scale)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_room()
        trees = [EntryTree(book) for book in books]
        for batch in batches:
            pieces = np.split(_matrix(batch.column(1), scale), parts, axis=1)
            found = [tree.nearest(piece) for tree, piece in zip(trees, pieces, strict=True)]
            codes = np.column_stack([entry for entry, _ in found]).astype(np.uint8)
            error = sum(distance for _, distance in found)
            columns = [batch.column(0), batch.column(2), pa.array([c.tobytes().hex() for c in codes]), pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "label", "code", "error"])

    coded = staged(rows.mapInArrow(run, f"id {kinds['id']}, label {kinds['label']}, code string, error long"), "vector-codes")
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(str(int(x)) for x in books.ravel()).encode()).hexdigest()
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
