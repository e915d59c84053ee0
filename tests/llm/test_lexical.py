"""Ranked lexical search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from shopscope.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counted(text: str | None) -> Counter:
    return Counter(TERM.findall((text or "").translate(LOWER)))


def score_all(docs: list[tuple], query: str, k: int) -> list[tuple[int, int]]:
    """The best ``(id, score)`` by the definition of the score."""
    found = [(i, counted(text)) for i, text in docs]
    sizes = [sum(c.values()) for _, c in found]
    n_docs, total = sum(size > 0 for size in sizes), sum(sizes)
    weight = {
        t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for _, c in found) + 1))) for t in counted(query)
    }
    scores = []
    for (doc, counts), size in zip(found, sizes, strict=True):
        m = 100 - 50 + (50 * size * n_docs) // total
        score = sum(w * ((1_000_000_000 * counts[t]) // (1000 * counts[t] + 20 * m)) for t, w in weight.items() if counts[t])
        if score > 0 and doc is not None:
            scores.append((doc, score))
    return sorted(scores, key=lambda row: (-row[1], row[0]))[:k]


def search(docs, queries, **settings) -> dict[int, list[tuple[int, int]]]:
    found: dict[int, list] = {}
    for row in sorted(lexical.search_documents(docs, queries, **settings).collect(), key=lambda r: (r["item_id"], r["rank"])):
        ranked = found.setdefault(row["item_id"], [])
        ranked.append((row["doc_id"], row["score"]))
        assert row["rank"] == len(ranked)
    return found


@pytest.fixture()
def small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("most_terms", [8192, 15])
def test_finds_what_scoring_every_document_finds(spark, small_batches, most_terms):
    """Invented words with common and rare ones, equal documents, and several segments in a task."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(80)]
    docs = [
        (i, " ".join(rng.choices(words, [1 / (j + 1) for j in range(80)], k=rng.choice([1, 5, 40, 300])))) for i in range(400)
    ]
    docs += [(1000 + i, "W3 w70, w70; w3") for i in range(30)] + [(i, None) for i in range(2000, 2010)]
    queries = [(i, " ".join(rng.sample(words, 12))) for i in range(12)] + [(50, "w70 w70 w3"), (51, "w0")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    found = search(frame, spark.createDataFrame(queries, "item_id long, text string"), k=20, most_terms=most_terms)
    assert found == {i: score_all(docs, text, 20) for i, text in queries}


def test_odd_documents_and_queries(spark, odd_documents, no_documents):
    docs = [(r["doc_id"], r["text"]) for r in odd_documents.collect()]
    asked = [(1, "seven ELEVEN word"), (2, "é ÀÉ 東京"), (3, ""), (4, None), (5, "nowhere at all"), (None, "word"), (1, "zzz")]
    queries = spark.createDataFrame([(i, t, "x") for i, t in asked], "item_id long, text string, rank string")
    found = search(odd_documents.withColumn("score", odd_documents["lang"]), queries)
    assert found == {1: score_all(docs, "seven ELEVEN word", 50), 2: score_all(docs, "é ÀÉ 東京", 50)}
    assert [doc for doc, _ in found[2]] == [7, 7]
    assert search(no_documents, queries) == {}
    assert search(odd_documents, queries.where("false")) == {}


def test_summaries_bound_every_document_of_their_block():
    rng = np.random.default_rng(1)
    worth = rng.integers(0, 5, (100, 12)) * rng.integers(0, 2, (100, 12)).astype(float)
    together = lexical.companions([np.array([0, 2, 5]), np.array([2, 7])])
    assert {t: c.tolist() for t, c in together.items()} == {0: [0, 2, 5], 2: [0, 2, 5, 7], 5: [0, 2, 5], 7: [2, 7]}
    segment = lexical.Segment(np.arange(100), worth, together)
    docs, summaries = segment.blocks(2)
    assert set(docs.ravel()) == set(np.flatnonzero(worth[:, 2]))
    for block, summary in zip(docs, summaries, strict=True):
        assert (worth[block][:, together[2]].max(0) == summary).all()
