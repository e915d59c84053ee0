"""Ranked lexical search with posting lists cut into blocks of similar documents.

A document's score for a query is the sum of what each of the query's terms is worth in it: rare
terms weigh more, repetition and short documents count in a term's favour. All of it is integer
arithmetic, so scores are exact and equal scores are real ties.

The best documents are found without scoring most of the others. The posting list of a term is
clustered by how alike its documents are, and each block of the list keeps a summary: for every
term the most that it is worth in any document of the block. The summary's values for a query add
up to a bound that no document of the block can exceed. Only blocks whose bound reaches the
query's k-th best score so far are opened, and their documents scored in full. A term's list is
not read at all where all documents without the query's stronger terms stay below that score.

Documents are indexed where they lie, some thousands at a time, so no posting list is shuffled and
none grows with the corpus. Summaries are larger than the documents themselves; they live as long
as their documents are searched. A first search over one document in 64 gives every query a score
that its k-th best reaches for certain, so that tasks send only documents that may be among the
best. Queries go to the tasks in blocks with a bounded number of terms.

Defined results: a null text has no terms; a query without terms, or whose terms occur nowhere,
finds nothing; documents without an id count in the statistics but are not found; documents that
repeat an id are ranked each; of queries that repeat an id one is used, and those without an id
are left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopscope.llm.staging import staged
from shopscope.llm.worker_memory import make_room
from shopscope.session import new_work_dir

#: Letters and digits of ASCII in lower case, all other ASCII characters as spaces.
_FOLD = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
#: Cells of the table of documents by terms that is indexed at a time: 128 MB.
CELLS = 1 << 24
#: Documents per block of a posting list.
BLOCK = 16


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8: runs of letters, digits and characters beyond ASCII."""
    return text.translate(_FOLD).split() if text else []


def term_counts(docs: DataFrame, vocabulary: list[bytes], id_col: str, text_col: str) -> DataFrame:
    """``(id, n, terms, counts)`` per document.

    ``n`` counts all its terms. ``terms`` are places in ``vocabulary`` and ``counts`` their
    occurrences, as 32-bit numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_room()
        place = {term: i for i, term in enumerate(vocabulary)}
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(1).cast(pa.binary()):
                words = terms(text.as_py())
                sizes.append(len(words))
                places = np.fromiter(map(place.get, words, repeat(-1)), np.int32, len(words))
                found.append(np.unique(places[places >= 0], return_counts=True))
            columns = [[part[i].astype("<i4").tobytes() for part in found] for i in (0, 1)]
            arrays = [batch.column(0), pa.array(sizes, pa.int64()), *[pa.array(c, pa.binary()) for c in columns]]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "n", "terms", "counts"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, n long, terms binary, counts binary")


def document_frequencies(counted: DataFrame, size: int) -> np.ndarray:
    """In how many documents each term of the vocabulary occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4"), minlength=size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["term", "docs"])

    sums = counted.select("terms").mapInArrow(run, "term long, docs long").groupBy("term").agg(F.sum("docs"))
    frequencies = np.zeros(size, np.int64)
    for term, docs in sums.collect():
        frequencies[term] = docs
    return frequencies


class Segment:
    """Some documents by the worth of each term in them, with their posting lists in blocks."""

    def __init__(self, ids: np.ndarray, worth: np.ndarray, companions: dict[int, np.ndarray]):
        self.ids, self.worth, self.companions = ids, worth, companions
        self.most = worth.max(0)
        directions = np.random.default_rng(0).choice([-1.0, 1.0], (worth.shape[1], 16))
        self.sketch = worth @ directions
        self.sketch /= np.maximum(np.linalg.norm(self.sketch, axis=1, keepdims=True), 1e-9)
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents with ``term``, a row per block of similar ones, and the blocks' summaries.

        A summary has a column for each of the term's companions: the terms that some query asks
        for together with it. The last row repeats its last document.
        """
        if term not in self.lists:
            docs = np.flatnonzero(self.worth[:, term])
            nearest = (self.sketch[docs] @ self.sketch[docs[::BLOCK]].T).argmax(1)
            docs = docs[np.argsort(nearest, kind="stable")]
            docs = np.pad(docs, (0, -len(docs) % BLOCK), "edge").reshape(-1, BLOCK)
            worth = self.worth[docs[:, :, None], self.companions[term]]
            self.lists[term] = docs, worth.max(1)
        return self.lists[term]

    def search(self, query: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """``(documents, scores)`` of all that score ``least`` or more for the terms of ``query``."""
        order = np.argsort(self.most[query], kind="stable")
        needed = query[order][self.most[query][order].cumsum() >= least]
        opened = []
        for term in needed:
            docs, summaries = self.blocks(term)
            own = np.searchsorted(self.companions[term], query)
            opened.append(docs[summaries[:, own].sum(1) >= least].ravel())
        docs = np.unique(np.concatenate(opened)) if opened else np.empty(0, np.int64)
        scores = self.worth[np.ix_(docs, query)].sum(1)
        good = scores >= least
        return docs[good], scores[good]


def companions(queries: Iterable[np.ndarray]) -> dict[int, np.ndarray]:
    """For each term the terms of all queries that hold it, in ascending order."""
    found: dict[int, set[int]] = {}
    for query in queries:
        for term in query.tolist():
            found.setdefault(term, set()).update(query.tolist())
    return {term: np.array(sorted(together)) for term, together in found.items()}


def _segments(
    batches: Iterator[pa.RecordBatch], together: dict[int, np.ndarray], weights: np.ndarray, docs: int, total: int
) -> Iterator[Segment]:
    """The rows of :func:`term_counts` as segments of at most :data:`CELLS` cells."""
    rows = max(1, CELLS // len(weights))
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            lengths, found, counts = part.column(1).to_numpy(), part.column(2).to_pylist(), part.column(3).to_pylist()
            row = np.repeat(np.arange(part.num_rows), [len(x) // 4 for x in found])
            term = np.frombuffer(b"".join(found), "<i4")
            count = np.frombuffer(b"".join(counts), "<i4").astype(np.int64)
            size = (100 - 50 + 50 * lengths * docs // total)[row]
            worth = np.zeros((part.num_rows, len(weights)))
            worth[row, term] = weights[term] * (1_000_000_000 * count // (1000 * count + 20 * size))
            yield Segment(part.column(0).to_numpy(zero_copy_only=False), worth, together)


def _best(
    counted: DataFrame,
    queries: dict[int, np.ndarray],
    weights: np.ndarray,
    docs: int,
    total: int,
    k: int,
    least: dict[int, int],
) -> DataFrame:
    """``(query, id, score)``: each task's ``k`` best documents that reach a query's ``least`` score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_room()
        floor = {number: least.get(number, 1) for number in queries}
        best = {number: np.empty((2, 0), np.int64) for number in queries}
        for segment in _segments(batches, companions(queries.values()), weights, docs, total):
            for number, query in queries.items():
                found, scores = segment.search(query, floor[number])
                if len(found):
                    both = np.concatenate([best[number], [segment.ids[found], scores.astype(np.int64)]], axis=1)
                    best[number] = both = both[:, np.lexsort((both[0], -both[1]))[:k]]
                    if both.shape[1] == k:
                        floor[number] = max(floor[number], int(both[1, -1]))
        query = np.repeat(np.array(list(queries)), [found.shape[1] for found in best.values()])
        columns = [pa.array(x) for x in (query, *np.concatenate(list(best.values()), axis=1))]
        yield pa.RecordBatch.from_arrays(columns, ["query", "id", "score"])

    return counted.mapInArrow(run, "query long, id long, score long")


def _ranked(best: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _query_blocks(queries: DataFrame, most_terms: int) -> Iterator[dict[int, set[bytes]]]:
    """The terms of each query, in blocks of at most ``most_terms`` different ones where one query has no more."""
    block: dict[int, set[bytes]] = {}
    known: set[bytes] = set()
    for query_id, text in queries.toLocalIterator(prefetchPartitions=True):
        own = set(terms(text.encode()))
        if block and len(known | own) > most_terms:
            yield block
            block, known = {}, set()
        block[query_id] = own
        known |= own
    if block:
        yield block


def search_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
    most_terms: int = 8192,
) -> DataFrame:
    """The ``k`` best documents of each query: ``query id, rank, id, score``.

    Ranks go by score, equal scores by the smaller id. Each block of queries reads the documents
    once and their term counts three times.
    """
    spark = docs.sparkSession
    place = new_work_dir(spark, "lexical-search")
    schema = f"{query_id_col} long, rank int, {id_col} long, score long"
    spark.createDataFrame([], schema).write.parquet(place)
    asked = queries.where(F.col(query_id_col).isNotNull() & F.col(query_text_col).isNotNull())
    asked = asked.groupBy(F.col(query_id_col).cast("long").alias("id")).agg(F.min(query_text_col).alias("text"))
    for block in _query_blocks(asked, most_terms):
        vocabulary = sorted(set().union(*block.values()))
        counted = staged(term_counts(docs, vocabulary, id_col, text_col), "term-counts")
        n_docs, total = counted.where("n > 0").agg(F.count("*"), F.sum("n")).first()
        if not vocabulary or not n_docs:
            continue
        frequencies = document_frequencies(counted, len(vocabulary))
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(f) + 1))) for f in frequencies])
        number = {term: i for i, term in enumerate(vocabulary)}
        wanted = {query: np.array(sorted(number[t] for t in own), np.int64) for query, own in block.items()}
        found = counted.where("id IS NOT NULL").withColumn("id", F.col("id").cast("long"))
        some = found.where(F.pmod(F.xxhash64("id"), F.lit(64)) == 0)
        first = _ranked(_best(some, wanted, weights, n_docs, total, k, {}), k).where(F.col("rank") == k)
        least = {row["query"]: row["score"] for row in first.collect()}
        best = _ranked(_best(found, wanted, weights, n_docs, total, k, least), k)
        result = best.select(F.col("query").alias(query_id_col), "rank", F.col("id").alias(id_col), "score")
        result.write.mode("append").parquet(place)
    return spark.read.schema(schema).parquet(place)
