"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A word can be
put together from pieces in many ways; its probability in a language is the sum over all of
them, which a forward pass over its bytes computes without listing them. A text goes to the
language in which its words are likeliest together.

The piece probabilities are learned by expectation maximisation from labelled texts: how often
each piece is expected to be used in the words' segmentations gives its next probability. The
learning sample is bounded by ``texts_per_language``.

Words are runs of up to 16 letters in lower case; digits and marks say nothing about language.

Defined results: a null text or one without a letter is ``und`` with score 0, as is every text
when nothing could be learned; labels that are null teach nothing; repeated rows count each.
"""

from __future__ import annotations

import base64
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.llm.staging import staged

UNKNOWN = "und"
#: Bytes that are looked up as one number; longer pieces are found by these first.
HEAD = 8
#: Words remembered per worker process.
REMEMBERED = 500_000
#: Likelihoods below this count as this, which keeps sums of logarithms finite.
FLOOR = 1e-300
_WORD = re.compile(r"[^\W\d_]{1,16}")


def words_of(text: str | None) -> list[str]:
    """The words that speak for a language."""
    return _WORD.findall(text.lower()) if text else []


class Pieces:
    """The vocabulary: byte strings, numbered in their order."""

    def __init__(self, ranks: str):
        pieces = sorted({base64.b64decode(line.split()[0]) for line in ranks.splitlines() if line})
        self.size = len(pieces)
        self.longest = max(map(len, pieces), default=0)
        self.codes, self.numbers = [], []
        for length in range(1, HEAD + 1):
            own = [(int.from_bytes(p, "little"), n) for n, p in enumerate(pieces) if len(p) == length]
            own.sort()
            self.codes.append(np.array([code for code, _ in own] or [0], np.uint64))
            self.numbers.append(np.array([n for _, n in own] or [self.size], np.int64))
        self.longer = {p: n for n, p in enumerate(pieces) if len(p) > HEAD}
        self.heads = np.array(sorted({int.from_bytes(p[:HEAD], "little") for p in self.longer}) or [0], np.uint64)

    def matches(self, words: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """``(begin, end, piece)`` for words of one length, a row of bytes each.

        ``piece`` has each word's piece between the two positions, :attr:`size` for none.
        """
        width = words.shape[1]
        for begin in range(width):
            code = np.zeros(len(words), np.uint64)
            for length in range(1, min(HEAD, width - begin) + 1):
                code |= words[:, begin + length - 1].astype(np.uint64) << np.uint64(8 * (length - 1))
                at = np.searchsorted(self.codes[length - 1], code).clip(max=len(self.codes[length - 1]) - 1)
                piece = np.where(self.codes[length - 1][at] == code, self.numbers[length - 1][at], self.size)
                yield begin, begin + length, piece
            if begin + HEAD < width:
                at = np.searchsorted(self.heads, code).clip(max=len(self.heads) - 1)
                some = np.flatnonzero(self.heads[at] == code)
                rest = [row.tobytes() for row in words[some, begin:]]
                for length in range(HEAD + 1, min(self.longest, width - begin) + 1):
                    found = np.array([self.longer.get(r[:length], self.size) for r in rest], np.int64)
                    if (found < self.size).any():
                        piece = np.full(len(words), self.size)
                        piece[some] = found
                        yield begin, begin + length, piece


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and bytes of the words of each length; a space in front marks a word's beginning."""
    raw = [b" " + word.encode() for word in words]
    lengths = np.array([len(r) for r in raw])
    for length in np.unique(lengths):
        where = np.flatnonzero(lengths == length)
        yield where, np.frombuffer(b"".join(raw[i] for i in where), np.uint8).reshape(-1, length)


@dataclass
class LanguageModel:
    """Piece probabilities by language, with one row more for pieces that do not exist."""

    languages: list[str]
    ranks: str
    chances: np.ndarray
    _pieces: Pieces | None = field(default=None, repr=False)
    _known: dict[str, int] = field(default_factory=dict, repr=False)
    _logs: np.ndarray | None = field(default=None, repr=False)

    @property
    def pieces(self) -> Pieces:
        if self._pieces is None:
            self._pieces = Pieces(self.ranks)
        return self._pieces

    def log_likelihoods(self, words: list[str]) -> np.ndarray:
        """Logarithm of each word's probability in each language."""
        out = np.empty((len(words), len(self.languages)))
        for where, raw in _by_length(words):
            ways = np.zeros((raw.shape[1] + 1, len(raw), len(self.languages)))
            ways[0] = 1
            for begin, end, piece in self.pieces.matches(raw):
                ways[end] += ways[begin] * self.chances[piece]
            out[where] = np.log(np.maximum(ways[-1], FLOOR))
        return out

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Sum of the words' logarithms for each text and language."""
        if self._logs is None or len(self._known) > REMEMBERED:
            self._known, self._logs = {}, np.empty((0, len(self.languages)))
        split = [words_of(text) for text in texts]
        new = [word for word in dict.fromkeys(w for words in split for w in words) if word not in self._known]
        if new:
            self._known.update(zip(new, range(len(self._known), len(self._known) + len(new)), strict=True))
            self._logs = np.concatenate([self._logs, self.log_likelihoods(new)])
        known, logs = self._known, self._logs
        return np.stack([logs[[known[w] for w in words]].sum(0) if words else 0 * self.chances[0] for words in split])


def _word_counts(labelled: DataFrame, languages: list[str]) -> DataFrame:
    numbers = {language: i for i, language in enumerate(languages)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                counts.update((numbers[lang], word) for word in words_of(text))
            rows = [(lang, word, n) for (lang, word), n in counts.items()]
            lang, word, n = zip(*rows, strict=True) if rows else ((), (), ())
            columns = [pa.array(lang, pa.int32()), pa.array(word, pa.string()), pa.array(n, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "n"])

    counted = labelled.select("lang", "text").mapInArrow(run, "lang int, word string, n long")
    return counted.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _expected_uses(counts: DataFrame, model: LanguageModel) -> np.ndarray:
    """How often each piece is expected in the segmentations of the counted words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = np.zeros(model.chances.shape)
        for batch in batches:
            langs, times = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            for where, raw in _by_length(batch.column(1).to_pylist()):
                lang, matches = langs[where], list(model.pieces.matches(raw))
                before = np.zeros((raw.shape[1] + 1, len(raw)))
                after = before.copy()
                before[0] = after[-1] = 1
                for begin, end, piece in matches:
                    before[end] += before[begin] * model.chances[piece, lang]
                for begin, end, piece in reversed(matches):
                    after[begin] += after[end] * model.chances[piece, lang]
                share = times[where] / np.maximum(before[-1], FLOOR)
                for begin, end, piece in matches:
                    np.add.at(uses, (piece, lang), share * before[begin] * model.chances[piece, lang] * after[end])
        piece, lang = np.nonzero(uses)
        columns = [pa.array(piece), pa.array(lang), pa.array(uses[piece, lang])]
        yield pa.RecordBatch.from_arrays(columns, ["piece", "lang", "uses"])

    summed = counts.mapInArrow(run, "piece long, lang long, uses double").groupBy("piece", "lang").agg(F.sum("uses"))
    table = summed.toArrow()
    uses = np.zeros(model.chances.shape)
    uses[table.column(0).to_numpy(), table.column(1).to_numpy()] = table.column(2).to_numpy()
    return uses


def learn_languages(
    labelled: DataFrame,
    ranks: str,
    text_col: str = "text",
    lang_col: str = "lang",
    id_col: str = "doc_id",
    texts_per_language: int = 1000,
    rounds: int = 3,
) -> LanguageModel:
    """Learn from labelled texts; ``ranks`` is the content of a vocabulary file of base64 pieces.

    About ``texts_per_language`` texts of each language are used, chosen by a hash of the id.
    """
    known = labelled.where(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(F.col(id_col)).alias("draw")
    )
    sizes = staged(known.groupBy("lang").agg(F.count("*").alias("texts")), "language-sizes")
    languages = sorted(row["lang"] for row in sizes.collect())
    share = F.pmod("draw", F.lit(1 << 20)) * F.col("texts") < texts_per_language * float(1 << 20)
    size = Pieces(ranks).size
    model = LanguageModel(languages, ranks, np.full((size + 1, len(languages)), 1 / size))
    model.chances[-1] = 0
    if languages:
        counts = staged(_word_counts(known.join(sizes, "lang").where(share), languages), "language-words")
        for _ in range(rounds):
            uses = _expected_uses(counts, model)[:-1] + 0.01
            model = LanguageModel(languages, ranks, np.vstack([uses / uses.sum(0), np.zeros(len(languages))]))
    return model


def predict_languages(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id, lang_pred, score`` per document; the score is the language's posterior probability."""
    spark, languages = docs.sparkSession, np.array([*model.languages, UNKNOWN], object)
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = part.column(1).to_pylist()
                some = np.array([any(map(str.isalpha, text or "")) for text in texts]) & bool(model_languages)
                best, score = np.full(len(texts), model_languages), np.zeros(len(texts))
                if some.any():
                    logs = shared.value.score([text for text, s in zip(texts, some, strict=True) if s])
                    best[some] = logs.argmax(1)
                    score[some] = 1 / np.exp(logs - logs.max(1, keepdims=True)).sum(1)
                columns = [part.column(0), pa.array(languages[best], pa.string()), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, [id_col, "lang_pred", "score"])

    model_languages = len(model.languages)
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"{id_col} {kind}, lang_pred string, score double")
