"""Removing passages that repeat across documents.

A document is cut into sentences, and every run of ``run`` consecutive sentences is hashed.
Hashes that occur in more than one document mark repeated spans; the document with the smallest
id keeps them, and all others lose what such spans cover. Within one document a span that comes
again is removed the same way.

A passage may begin or end inside a sentence, so a sentence of over ``longest`` words is cut into
several units, at places that the words around them choose: the same words are cut alike in every
document, whatever stands before them. Units are removed on their own. With the default settings
every repeated stretch of 50 or more words holds a run of units; at an end that lies inside a
sentence, up to ``longest`` words of it can stay. Stretches of fewer than ``least_words`` words
stay: short lines such as a licence note repeat without being copied passages. In scripts written
without spaces every character is cut like a word, and two to five of them count as one.

Spans are counted per hash before the shuffle. The hashes that occur most often, a fixed number,
are then looked up where their spans lie, and only the others are joined by hash, so a passage
that millions of documents share never gathers in one task.

Defined results: a null text stays null and an empty one empty; texts without a repeated span
stay as they are to the last character; rows that repeat an id count as one document whose
text each of them has, and lose the same passages; documents without an id are left alone.
Other columns are passed through.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from shopscope.llm.staging import fresh_name, staged

#: A sentence ends after its closing marks or at a line break; the white space belongs to it.
_SENTENCE = re.compile(r"[^\n]*?(?:[.!?]+\s+|[。！？｡]+\s*)|[^\n]*\n\s*|[^\n]+$")
#: Thai, Lao, Burmese and Khmer letters, of which about five make a word.
_LETTERS = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff"
#: Chinese and Japanese characters and full-width marks, of which about two make a word.
_CHARACTERS = "\u3001-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff01-\uff9f\U00020000-\U0003ffff"
_UNSPACED = re.compile(f"[{_LETTERS}{_CHARACTERS}]")
#: A word with the white space around it, or one character of a script without spaces; joined
#: they give the text.
_WORD = re.compile(rf"\s*(?:[{_LETTERS}{_CHARACTERS}]|[^\s{_LETTERS}{_CHARACTERS}]+)\s*")


def sentences(text: str) -> list[str]:
    """The sentences of ``text`` with the white space after them; joined they give the text."""
    return _SENTENCE.findall(text)


def _split(sentence: str) -> list[str]:
    """The words of :data:`_WORD` without white space."""
    return (sentence if sentence.isascii() else _UNSPACED.sub(r" \g<0> ", sentence)).split()


def _length(words: list[str]) -> float:
    """Number of words, with characters of scripts without spaces as parts of one."""
    text = "".join(words)
    if text.isascii():
        return len(words)
    letters, unspaced = len(re.findall(f"[{_LETTERS}]", text)), len(_UNSPACED.findall(text))
    return len(words) - unspaced + letters / 5 + (unspaced - letters) / 2


def _cuts(words: list[str], starts: list[int], longest: int) -> np.ndarray:
    """The words that begin a unit: those in ``starts``, and more where these are far apart.

    Of any ``longest`` words in a row without a start, the one with the smallest hash of itself and
    the word before it begins a unit. So no unit is longer, and equal stretches are cut alike.
    """
    if max(np.diff([*starts, len(words)]), default=0) <= longest:
        return np.array(starts, np.int64)
    hashes = np.array([xxhash.xxh3_64_intdigest(word) for word in words], np.uint64)
    pairs = hashes.copy()
    pairs[1:] += hashes[:-1] * np.uint64(0x9E3779B97F4A7C15)
    pairs[starts] = 0
    # The place in the lower half tells which word was smallest, and the first of equals wins.
    least, width = pairs >> np.uint64(32) << np.uint64(32) | np.arange(len(words), dtype=np.uint64), 1
    while width < longest:
        step = min(width, longest - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return np.union1d(starts, (least & np.uint64(0xFFFFFFFF)).astype(np.int64))


def _units(text: str, longest: int) -> tuple[list[bytes], np.ndarray, list[int]]:
    """Normalised units, the word at which each begins (and the end), and where sentences begin."""
    words, starts = [], []
    for sentence in sentences(text.encode().lower().decode()):
        if split := _split(sentence):
            starts.append(len(words))
            words += split
    begins = np.append(_cuts(words, starts, longest), len(words))
    places = begins.tolist()
    return [" ".join(words[a:b]).encode() for a, b in zip(places, places[1:])], begins, starts


def span_hashes(docs: DataFrame, id_col: str, text_col: str, run: int, longest: int) -> DataFrame:
    """``(id, at, high, low, again)``: the 128-bit hash of every run of units, by position.

    ``again`` marks a run that came before in the same document.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                yield _hash_rows(batch.slice(at, 500))

    def _hash_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, starts, again, digests = [], [], [], []
        for row, text in enumerate(batch.column(1).to_pylist()):
            units = _units(text or "", longest)[0]
            seen: set[bytes] = set()
            for at, grams in enumerate(zip(*[units[i:] for i in range(run)])):
                digest = xxhash.xxh3_128_digest(b"\n".join(grams))
                ids.append(row)
                starts.append(at)
                again.append(digest in seen)
                digests.append(digest)
                seen.add(digest)
        halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        columns = [batch.column(0).take(pa.array(ids, pa.int64())), pa.array(starts, pa.int32())]
        columns += [pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(again, pa.bool_())]
        return pa.RecordBatch.from_arrays(columns, ["id", "at", "high", "low", "again"])

    kind = docs.schema[id_col].dataType.simpleString()
    known = docs.where(F.col(id_col).isNotNull()).select(id_col, text_col)
    return known.mapInArrow(hashed, f"id {kind}, at int, high long, low long, again boolean")


def drop_repeated_spans(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    run: int = 3,
    longest: int = 12,
    least_words: int = 25,
    frequent: int = 10_000,
) -> DataFrame:
    """``docs`` with repeated spans taken out of the texts, and ``removed_sentences``.

    That is the number of sentences that lost words, be it all or some. ``frequent`` is the number
    of hashes that every task gets a copy of.
    """
    spans = staged(span_hashes(docs, id_col, text_col, run, longest), "span-hashes")
    shared = (
        spans.where("NOT again")
        .groupBy("high", "low")
        .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.count("*").alias("times"))
        .where("first_id != last_id")
    )
    shared = staged(shared.select("high", "low", "first_id", "times"), "span-shared")
    top = staged(shared.orderBy(F.desc("times"), "high", "low").limit(frequent), "span-frequent")
    top, key = F.broadcast(top.drop("times")), ["high", "low"]
    others = spans.join(top, key, "left_anti").join(shared.join(top, key, "left_anti"), key)
    elsewhere = spans.join(top, key).select("id", "at", "first_id").union(others.select("id", "at", "first_id"))
    covered = elsewhere.where("id != first_id").select("id", "at").union(spans.where("again").select("id", "at"))
    covered = covered.groupBy("id").agg(F.collect_set("at").alias("at"))

    ats, removed, key = (fresh_name(docs, n) for n in ("span_starts", "removed_sentences", "span_id"))
    covered = staged(covered.select(F.col("id").alias(key), F.col("at").alias(ats)), "span-covered")
    joined = docs.join(covered, docs[id_col] == covered[key], "left").drop(key)

    names = docs.columns

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, starts = batch.column(text_col).to_pylist(), batch.column(ats).to_pylist()
            results = [
                _without(text, at, run, longest, least_words) if at else (text, 0)
                for text, at in zip(texts, starts, strict=True)
            ]
            columns = {c: batch.column(c) for c in names}
            columns[text_col] = pa.array([text for text, _ in results], batch.column(text_col).type)
            columns[removed] = pa.array([n for _, n in results], pa.int32())
            yield pa.RecordBatch.from_pydict(columns)

    return joined.mapInArrow(rewrite, StructType([*docs.schema.fields, StructField(removed, IntegerType())]))


def _without(text: str, starts: list[int], run: int, longest: int, least_words: int) -> tuple[str, int]:
    """``text`` without what the spans at ``starts`` cover, and the number of sentences that lost words."""
    units, begins, sentence_starts = _units(text, longest)
    covered = np.zeros(len(units) + 1, bool)
    for i in range(run):
        covered[np.asarray(starts) + i] = True
    edges = begins[np.flatnonzero(np.diff(covered.astype(np.int8), prepend=0))]
    words, kept, at, touched = _WORD.findall(text), [], 0, set()
    for begin, end in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        if _length(words[begin:end]) < least_words:
            continue
        kept += words[at:begin]
        at = end
        first, last = np.searchsorted(sentence_starts, [begin, end - 1], "right")
        touched.update(range(first, last + 1))
        if begin not in sentence_starts:
            # What is left of a line still ends where the line did.
            kept.append("\n" if "\n" in words[end - 1] else "")
    return "".join(kept + words[at:]), len(touched)
