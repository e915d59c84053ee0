"""Vector codes against comparing every part with every entry."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from shopscope.llm import vector_codes

VECTORS = "vec_id long, embedding array<float>, label int"


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    away = ((parts[:, None] - book) ** 2).sum(2)
    return away.argmin(1), away.min(1)


def by_hand(rows: list[tuple], parts: int) -> dict:
    """``id: (code, error, label_error, codebooks_sha256)``, every step as defined."""
    rows = sorted(rows)
    whole = np.floor(1024 * np.array([np.float32(v) for _, v, _ in rows]).astype(float)).astype(int)
    pieces = np.split(whole, parts, axis=1)
    books = [piece[:256].copy() for piece in pieces]
    for _ in range(4):
        for piece, book in zip(pieces, books, strict=True):
            entry = nearest(piece, book)[0]
            for i in set(entry.tolist()):
                book[i] = piece[entry == i].sum(0) // (entry == i).sum()
    found = [nearest(piece, book) for piece, book in zip(pieces, books, strict=True)]
    errors, labels = sum(distance for _, distance in found).tolist(), defaultdict(int)
    for (_, _, label), error in zip(rows, errors, strict=True):
        labels[label] += error
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
    codes = ["".join(f"{entry[i]:02x}" for entry, _ in found) for i in range(len(rows))]
    return {i: (code, e, labels[label], digest) for (i, _, label), code, e in zip(rows, codes, errors, strict=True)}


def compressed(frame) -> dict:
    rows = vector_codes.compress_vectors(frame).collect()
    return {r["vec_id"]: (r["code"], r["error"], r["label_error"], r["codebooks_sha256"]) for r in rows}


def test_codes_equal_those_of_comparing_everything(spark):
    """Coarse values, so that equal distances are common, and one vector in many copies."""
    rng = np.random.default_rng(5)
    rows = [(i, (rng.integers(-3, 4, 16) / 8).tolist(), int(rng.integers(3))) for i in range(900)]
    rows += [(i, [0.125] * 16, None) for i in range(900, 1300)]
    odd = [(2000, None, 1), (2001, [float("nan")] * 16, 1), (2002, [None] * 16, 1), (2003, [float("inf")] * 16, 0)]
    odd += [(2004, [], 0), (2005, [1.0] * 8, 0)]
    assert compressed(spark.createDataFrame(rows + odd, VECTORS).repartition(4)) == by_hand(rows, 4)


def test_few_vectors_and_none(spark):
    rows = [(1, [0.5, -0.5, 0.25, 1.0], None), (7, [0.5, -0.5, 0.25, 0.0], 2)]
    assert compressed(spark.createDataFrame(rows, VECTORS)) == by_hand(rows, 4)
    empty = vector_codes.compress_vectors(spark.createDataFrame([(1, None, 1)], VECTORS))
    assert empty.count() == 0
    assert empty.columns == vector_codes.compress_vectors(spark.createDataFrame(rows, VECTORS)).columns
    with pytest.raises(ValueError, match="5 components"):
        vector_codes.compress_vectors(spark.createDataFrame([(1, [0.5] * 5, 1)], VECTORS))


@pytest.mark.parametrize("width", [1, 4, 16])
def test_tree_finds_the_lowest_of_the_nearest_entries(width):
    rng = np.random.default_rng(width)
    entries = rng.integers(-9, 10, (256, width)).astype(float)
    entries[100:140] = entries[7]
    parts = np.concatenate([rng.integers(-12, 13, (5000, width)).astype(float), entries])
    entry, distance = vector_codes.EntryTree(entries).nearest(parts)
    expected = nearest(parts, entries)
    assert (entry == expected[0]).all()
    assert (distance == expected[1]).all()


def test_tree_leaves_out_far_subtrees(monkeypatch):
    rng = np.random.default_rng(0)
    centres = rng.integers(-1000, 1000, (16, 4)) * 100.0
    entries = (centres[:, None] + rng.integers(-9, 9, (16, 16, 4))).reshape(-1, 4)
    compared = []
    measure = vector_codes.squared_distances
    tree = vector_codes.EntryTree(entries)
    monkeypatch.setattr(vector_codes, "squared_distances", lambda a, b: compared.append(len(a) * len(b)) or measure(a, b))
    tree.nearest(entries)
    assert sum(compared) < 256 * 256 / 4
