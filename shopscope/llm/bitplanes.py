"""Token ids stored as compressed planes.

The ids of all documents, in ascending order of document id, form one long sequence. It is cut
into blocks of a fixed number of ids. A block is transposed: the first plane holds one byte (or
one bit) of every id, the next plane the next, and each plane is compressed with zstandard.
The high planes of a vocabulary are nearly constant and cost almost nothing.

A stored folder is a Parquet table with one row per block, which makes up the index:

========== =====================================================================
shard      range of document ids; shards are in ascending order
first      ids in the shard before this block
n_ids      ids in this block
width      planes per block: 4 for bytes, 32 for bits
planes     the compressed planes, lowest first
doc_ids    documents that begin in this block
starts     where they begin, in ids of the shard
open_start where the document begins that the block starts in, null if none
========== =====================================================================

Defined results: a null text has only its end id; documents without an id come first; rows
that repeat an id are documents of their own, ordered by text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopscope.llm.staging import staged
from shopscope.llm.tokens import word_encoder

BLOCK = 1 << 16
_INDEX = [("shard", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int32()), ("width", pa.int32())]
_INDEX += [("planes", pa.list_(pa.binary())), ("doc_ids", pa.list_(pa.int64())), ("starts", pa.list_(pa.int64()))]
BLOCKS = pa.schema([*_INDEX, ("open_start", pa.int64())])
_BLOCKS_DDL = (
    "shard int, first long, n_ids int, width int, planes array<binary>, "
    "doc_ids array<long>, starts array<long>, open_start long"
)


def to_planes(ids: np.ndarray, width: int = 4) -> list[bytes]:
    """The compressed byte planes (``width`` 4) or bit planes (``width`` 32) of 32-bit ids."""
    table = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if width == 32:
        table = np.unpackbits(table, axis=1, bitorder="little")
    compressor = zstandard.ZstdCompressor(level=3)
    planes = np.ascontiguousarray(table.T)
    return [compressor.compress((np.packbits(p) if width == 32 else p).tobytes()) for p in planes]


def from_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    """The ids that :func:`to_planes` was given."""
    restore = zstandard.ZstdDecompressor()
    table = np.stack([np.frombuffer(restore.decompress(p), np.uint8) for p in planes])
    if len(planes) == 32:
        table = np.packbits(np.unpackbits(table, axis=1, count=n_ids), axis=0, bitorder="little")
    return np.ascontiguousarray(table.T).view("<u4").ravel()


def write_ids(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 4,
    block: int = BLOCK,
    docs_per_shard: int = 100_000,
) -> DataFrame:
    """Encode every document, write the blocks, and return the written table."""

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = word_encoder(tokenizer_path), TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        waiting, first, at, open_start = bytearray(), 0, 0, None
        doc_ids: list[int | None] = []
        starts: list[int] = []

        def cut(n: int) -> pa.RecordBatch:
            nonlocal first, open_start, doc_ids, starts
            inside = int(np.searchsorted(starts, first + n))
            planes = to_planes(np.frombuffer(bytes(waiting[: 4 * n]), "<u4"), width)
            row = [shard, first, n, width, planes, doc_ids[:inside], starts[:inside], open_start]
            open_start = starts[inside - 1] if inside else open_start
            doc_ids, starts, first = doc_ids[inside:], starts[inside:], first + n
            del waiting[: 4 * n]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, BLOCKS)], schema=BLOCKS)

        for part in (batch.slice(i, 256) for batch in rows for i in range(0, batch.num_rows, 256)):
            for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist()), strict=True):
                doc_ids.append(doc_id)
                starts.append(at)
                waiting += ids + end
                at += len(ids) // 4 + 1
                while len(waiting) >= 4 * block:
                    yield cut(block)
        if waiting:
            yield cut(len(waiting) // 4)

    shards = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), docs.count() // docs_per_shard)
    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = ordered.repartitionByRange(shards, "id").sortWithinPartitions("id", "text")
    return staged(ordered.mapInArrow(run, _BLOCKS_DDL), "token-planes")


def read_pieces(blocks: DataFrame) -> DataFrame:
    """The documents' ids as stored, cut where a block ends.

    ``shard, doc_start, doc_id, start, ids`` with the ids as little-endian 32-bit numbers; only
    a document's first piece has its id. ``start`` and ``doc_start`` count ids of the shard.
    """

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids in _decoded(rows):
            yield _table(_pieces(block, ids), ["shard", "doc_start", "doc_id", "start", "ids"], pa.binary())

    return blocks.mapInArrow(run, "shard int, doc_start long, doc_id long, start long, ids binary")


def _decoded(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, bytes]]:
    for batch in rows:
        for i in range(batch.num_rows):
            block = batch.slice(i, 1).to_pylist()[0]
            yield block, from_planes(block["planes"], block["n_ids"]).tobytes()


def _pieces(block: dict, ids: bytes) -> Iterator[tuple]:
    first, end = block["first"], block["first"] + block["n_ids"]
    starts, doc_ids = list(block["starts"]), list(block["doc_ids"])
    if not starts or starts[0] > first:
        yield block["shard"], block["open_start"], None, first, ids[: 4 * ((starts or [end])[0] - first)]
    for doc_id, start, stop in zip(doc_ids, starts, [*starts, end][1:], strict=True):
        yield block["shard"], start, doc_id, start, ids[4 * (start - first) : 4 * (stop - first)]


def _table(rows: Iterator[tuple], names: list[str], last: pa.DataType, *more: pa.DataType) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), last, *more]
    columns = list(zip(*rows, strict=True))
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def stored_documents(blocks: DataFrame) -> DataFrame:
    """Per stored document: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it. Documents inside one block are
    summed up where the block is read; only the pieces of those that cross a block's end meet.
    """

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids in _decoded(rows):
            pieces = list(_pieces(block, ids))
            last = len(pieces) - 1
            out = []
            for i, (shard, doc_start, doc_id, start, part) in enumerate(pieces):
                row = (shard, doc_start, doc_id, len(part) // 4)
                inside = i < last and doc_start == start
                out.append((*row, zlib.crc32(part), None, None) if inside else (*row, None, start, part))
            names = ["shard", "doc_start", "doc_id", "n", "crc", "start", "ids"]
            yield _table(iter(out), names, pa.int64(), pa.int64(), pa.binary())

    schema = "shard int, doc_start long, doc_id long, n long, crc long, start long, ids binary"
    parts = F.array_sort(F.collect_list(F.when(F.col("ids").isNotNull(), F.struct("start", "ids"))))
    joined = F.aggregate(parts, F.lit(b""), lambda so_far, part: F.concat(so_far, part["ids"]))
    docs = (
        blocks.mapInArrow(run, schema)
        .groupBy("shard", "doc_start")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.sum("n").alias("n_tokens"),
            F.coalesce(F.max("crc"), F.crc32(joined)).alias("ids_crc32"),
        )
    )
    sizes = blocks.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    before = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    offsets = sizes.select("shard", before.alias("before"))
    return docs.join(offsets, "shard").select(
        "doc_id", (F.col("before") + F.col("doc_start")).alias("start"), "n_tokens", "ids_crc32"
    )
