"""The corpus operators applied to the tables of a data folder.

Each job takes ``(spark, data_dir)`` and reads whole tables. Those that need a public
vocabulary take the folder of tokenizer files, by default the one that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm import (
    bitplanes,
    chat,
    exact_dedup,
    language,
    lexical,
    mixing,
    packing,
    quality,
    secrets,
    simhash_dedup,
    spans,
    topk,
    vector_codes,
)
from shopscope.llm.staging import staged
from shopscope.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most similar vectors for every fiftieth vector of ``embeddings``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return topk.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5, scale=256)


def stored_token_ids(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token ids of ``documents`` as compressed planes and list what the files hold."""
    docs = read_table(spark, data_dir, "documents")
    blocks = bitplanes.write_ids(docs, tokenizer_file("word_bpe_49k.json", tokenizers), end_id=1)
    return bitplanes.stored_documents(blocks)


def identify_languages(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones.

    The others are marked ``held_out``; on them the predictions can be judged.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    with open(tokenizer_file("byte_bpe_50k.tiktoken", tokenizers)) as file:
        model = language.learn_languages(docs.where(~held_out), file.read())
    found = language.predict_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def _classifier(spark: SparkSession, data_dir: str) -> quality.Classifier:
    """Trained on the labelled documents of the data folder."""
    return quality.train_classifier(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, from its text, its source and the source's language edition."""
    return quality.document_quality(read_table(spark, data_dir, "documents"), _classifier(spark, data_dir))


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without those of low quality."""
    return quality.drop_low_quality(docs, _classifier(spark, data_dir))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix weighted 5 : 2 : 1, three epochs at most."""
    return mixing.mix_sizes(read_table(spark, data_dir, "documents"), weights=(5, 2, 1), max_epochs=3)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of each other but for the case of A to Z, and which one stays."""
    return exact_dedup.exact_groups(read_table(spark, data_dir, "documents"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds what looks like a password, key or token."""
    return secrets.secret_report(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles differ in two bits or fewer."""
    return simhash_dedup.near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle=3, max_distance=2)


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` with passages that an earlier document already has taken out."""
    return spans.drop_repeated_spans(read_table(spark, data_dir, "documents"))


def pack_sequences(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return pack(read_table(spark, data_dir, "documents"), tokenizers)


def pack(docs: DataFrame, tokenizers: str | None = None, **settings) -> DataFrame:
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json", tokenizers), end_id=0, capacity=1024, **settings)


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty best documents for the text of every item of ``benchmark``."""
    return lexical.search_documents(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=50
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes for ``embeddings``, with their error per vector and per label."""
    return vector_codes.compress_vectors(read_table(spark, data_dir, "embeddings"), parts=4, rounds=4, scale=1024)


def formatted_conversations(turns: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Write conversations as token ids with a loss mask, and list what the written rows say."""
    path = tokenizer_file("byte_bpe_50k.json", tokenizers)
    return chat.read_back(staged(chat.format_conversations(turns, path), "conversations"), path)
