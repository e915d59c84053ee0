"""The whole way from raw documents to packed sequences."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

import corpus_pipeline
from shopscope.sources.tables import read_table


@pytest.fixture()
def folder_with(spark, small_dir, scratch_dir):
    """Makes a data folder of the given documents and the labels of the test data."""

    def build(docs) -> str:
        read_table(spark, small_dir, "labels").write.parquet(f"{scratch_dir}/labels.parquet")
        docs.write.parquet(f"{scratch_dir}/documents.parquet")
        return scratch_dir

    return build


def sequences(packed) -> dict[int, int]:
    """Checks every piece and returns the tokens in each sequence."""
    filled: dict[int, int] = {}
    for piece in packed.orderBy("sequence_id", "offset").collect():
        assert piece.offset == filled.get(piece.sequence_id, 0)
        assert piece.length == len(piece.ids) // 4 == len(np.frombuffer(piece.ids, "<u4"))
        assert piece.ids_crc32 == zlib.crc32(piece.ids)
        filled[piece.sequence_id] = piece.offset + piece.length
    assert all(0 < n <= 1024 for n in filled.values())
    return filled


def test_documents_become_sequences_with_little_padding(spark, small_dir):
    filled = sequences(corpus_pipeline.run(spark, small_dir))
    assert sum(filled.values()) > 0.9 * 1024 * len(filled)


def test_odd_documents(spark, folder_with, odd_documents):
    assert sequences(corpus_pipeline.run(spark, folder_with(odd_documents)))


def test_no_documents(spark, folder_with, no_documents):
    assert corpus_pipeline.run(spark, folder_with(no_documents)).count() == 0
