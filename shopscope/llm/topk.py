"""Exact nearest vectors by distributed histogram selection.

Every query is scored against every vector, but scores are never sorted or shuffled. Each task
counts its scores in a histogram per query; the sums of those histograms tell in which bin a
query's k-th best score lies. That bin is split into finer bins and the scores are counted again
until a bin is a single value: the exact k-th score. A last pass picks the vectors above it and,
where several have just that score, those with the smallest ids.

A task's histogram is needed only from the top down to the bin in which the task itself has k
scores, as the k-th best of all cannot lie lower, so it sends at most k bins per query.
Queries go to the tasks in blocks of bounded size.

Vectors are turned into whole numbers first (each component times ``scale``, rounded down), so
scores are exact and do not depend on the order of summation.

Defined results: vectors that are null, empty, or hold a null or non-finite component take no
part; vectors of another length than the query's are not compared with it; rows without an id
take no part. Of query rows that repeat an id one is used; candidates that repeat an id are ranked each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopscope.session import new_work_dir

BINS = 512
NONE = np.iinfo(np.int64).min


def whole_vectors(ids: pa.Array, vectors: pa.Array, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(ids, matrix)`` for each vector length in a batch, without the rows that take no part."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    lengths = np.where(ids.is_null().to_numpy(zero_copy_only=False), 0, lengths)
    for length in np.unique(lengths[lengths > 0]):
        rows = pa.array(np.flatnonzero(lengths == length))
        flat = vectors.take(rows).flatten().cast(pa.float64())
        matrix = flat.to_numpy(zero_copy_only=False).reshape(-1, length)
        finite = np.isfinite(matrix).all(1)
        yield ids.take(rows).to_numpy(zero_copy_only=False)[finite], np.floor(scale * matrix[finite])


def exact_scores(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Inner products of whole-number rows, exact: in floating point only where nothing rounds."""
    largest = np.abs(vectors).max(initial=0) * np.abs(queries).max(initial=0) * vectors.shape[1]
    if largest < 2**53:
        return (vectors @ queries.T).astype(np.int64)
    return vectors.astype(np.int64) @ queries.astype(np.int64).T


class _Block:
    """A block of queries and what is known of each one's k-th best score."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, scale: int):
        self.ids, self.vectors, self.k, self.scale = ids, vectors, k, scale
        self.low = np.full(len(ids), NONE)  # where the bin of the k-th score begins
        self.need = np.full(len(ids), k)  # its rank within that bin

    def scored(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids, scores by query, and whether a score counts: not for the query itself."""
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                for ids, vectors in whole_vectors(part.column(0), part.column(1), self.scale):
                    if len(ids) and vectors.shape[1] == self.vectors.shape[1]:
                        yield ids, exact_scores(vectors, self.vectors), ids[:, None] != self.ids


def _bounds(vectors: DataFrame, block: _Block) -> tuple[int, int]:
    """Lowest and highest score of any query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, scores, _ in block.scored(batches):
            yield pa.RecordBatch.from_arrays([pa.array([scores.min()]), pa.array([scores.max()])], ["low", "high"])

    row = vectors.mapInArrow(run, "low long, high long").agg(F.min("low"), F.max("high")).first()
    return row[0] or 0, row[1] or 0


def _histograms(vectors: DataFrame, block: _Block, width: int) -> DataFrame:
    """``(query, bin, n)``: the scores of each query in the ``BINS`` bins above its ``low``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = len(block.ids)
        counts = np.zeros(queries * BINS, np.int64)
        for _, scores, valid in block.scored(batches):
            bins = (scores - block.low) // width
            inside = valid & (bins >= 0) & (bins < BINS)
            counts += np.bincount((bins + np.arange(queries) * BINS)[inside], minlength=counts.size)
        counts = counts.reshape(queries, BINS)
        above = counts[:, ::-1].cumsum(1)[:, ::-1] - counts
        query, bin_ = np.nonzero((counts > 0) & (above < block.need[:, None]))
        columns = [pa.array(query), pa.array(bin_), pa.array(counts[query, bin_])]
        yield pa.RecordBatch.from_arrays(columns, ["query", "bin", "n"])

    return vectors.mapInArrow(run, "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))


def _refine(vectors: DataFrame, block: _Block) -> None:
    """Narrow every query's bin down to the value of its k-th best score."""
    lowest, highest = _bounds(vectors, block)
    block.low[:] = lowest
    width = 1
    while width * BINS <= highest - lowest:
        width *= BINS
    down = Window.partitionBy("query").orderBy(F.desc("bin"))
    while width:
        ranked = _histograms(vectors, block, width).withColumn("upto", F.sum("n").over(down))
        needed = ranked.where(F.col("upto") - F.col("n") < block.k).orderBy("query", F.desc("bin")).collect()
        found: set[int] = set()
        for query, bin_, n, upto in needed:
            if upto >= block.need[query] and query not in found:
                found.add(query)
                block.low[query] += bin_ * width
                block.need[query] -= upto - n
        width //= BINS


def _best(vectors: DataFrame, block: _Block) -> DataFrame:
    """``(query_id, vec_id, score)``: all above the k-th score and each task's first ones at it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ties = np.empty((0, 2), np.int64)
        for ids, scores, valid in block.scored(batches):
            row, query = np.nonzero(valid & (scores > block.low))
            yield _rows(query, ids[row], scores[row, query])
            row, query = np.nonzero(valid & (scores == block.low))
            ties = np.concatenate([ties, np.column_stack([query, ids[row]])])
            ties = ties[np.lexsort((ties[:, 1], ties[:, 0]))]
            rank = np.arange(len(ties)) - np.searchsorted(ties[:, 0], ties[:, 0])
            ties = ties[rank < block.k]
        yield _rows(ties[:, 0], ties[:, 1], block.low[ties[:, 0]])

    def _rows(query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array(x.astype(np.int64)) for x in (block.ids[query], ids, scores)]
        return pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    return vectors.mapInArrow(run, "query_id long, vec_id long, score long")


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_size: int = 2048,
) -> DataFrame:
    """The ``k`` best vectors for each query: ``query_id, rank, vec_id, score``.

    ``queries`` has the same two columns. A query is not compared with the row of its own id;
    equal scores rank by id. ``block_size`` bounds the queries that go to the tasks at a time;
    each block reads the vectors a few times.
    """
    spark = vectors.sparkSession
    candidates = vectors.select(F.col(id_col).cast("long"), vector_col)
    queries = queries.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("id"))
    queries = queries.agg(F.min(vector_col).alias("vector"))
    blocks = max(1, -(-queries.count() // block_size))
    place = new_work_dir(spark, "top-k")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    spark.createDataFrame([], "query_id long, rank int, vec_id long, score long").write.parquet(place)
    for number in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).toArrow().combine_chunks().to_batches()
        for ids, matrix in (found for r in rows for found in whole_vectors(r.column(0), r.column(1), scale)):
            if len(ids):
                block = _Block(ids, matrix, k, scale)
                _refine(candidates, block)
                ranked = _best(candidates, block).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
                ranked.select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(place)
    return spark.read.parquet(place)
