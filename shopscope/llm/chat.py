"""Conversations formatted as training examples with a mask over what the model should learn.

A conversation is rendered whole: every turn is its role and its text between three control
strings. The control strings are tokens of their own, added to the tokenizer behind its vocabulary,
so no token reaches across the edge of a text. Wherever a text or role holds what could begin a
control string, a backslash is put inside; reading takes it out again.

The rendered conversation is encoded once, and the tokenizer tells which characters each token
covers. Turns and tokens are both in order, so binary search finds the tokens of every turn to be
learned, which make up the mask.

Turns are dealt to tasks by conversation and thousand of turns and pass in order, so a conversation
with very many turns is spread over tasks and none is held in memory whole. What such a
conversation gives are several rows, whose ids joined are those of the whole.

Defined results: a null text or role counts as an empty one; turns without a number come first;
repeated rows are turns of their own, and turns of one number are ordered by role and text; turns
without a conversation id form one conversation.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import AddedToken, Tokenizer

from shopscope.llm.staging import staged
from shopscope.llm.worker_memory import remembered

#: Before a turn's role, between role and text, and after the text.
TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
_READ = re.compile(f"{re.escape(TURN)}(.*?){re.escape(SAYS)}(.*?){re.escape(END)}", re.DOTALL)
#: Characters of a conversation after which a new row begins, and that are encoded together.
LONGEST, TOGETHER = 4_000_000, 500_000


def escape(text: str) -> str:
    """``text`` without the beginning of any control string."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render(turns: Sequence[tuple[str, str]], learn: Sequence[str]) -> tuple[str, list[tuple[int, int]]]:
    """A conversation of ``(role, text)`` as one string, and where in it the texts to be learned lie."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{SAYS}", escape(text)
        if role in learn:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += head, body, END
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns that :func:`render` was given."""
    return [(unescape(role), unescape(text)) for role, text in _READ.findall(formatted)]


def covering_tokens(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which of the tokens with character ``offsets`` (start, end) lie in one of the sorted ``spans``."""
    bounds = np.array(spans, np.int64).reshape(-1, 2)
    first = np.searchsorted(offsets[:, 1], bounds[:, 0], "right")
    after = np.searchsorted(offsets[:, 0], bounds[:, 1], "left")
    edges = np.zeros(len(offsets) + 1, np.int64)
    np.add.at(edges, first, 1)
    np.add.at(edges, np.maximum(first, after), -1)
    return edges.cumsum()[:-1] > 0


def chat_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of this worker process with the control strings as further tokens."""

    def build() -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        tokenizer = Tokenizer.from_file(path)
        tokenizer.add_special_tokens([AddedToken(control, normalized=False) for control in (TURN, SAYS, END)])
        return tokenizer

    return remembered(("chat", path), build)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns], strict=True)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """``(conversation, section, piece, turns)`` from ordered rows, none much over :data:`LONGEST`."""
    for (conversation, section), rows in groupby(_rows(batches), itemgetter(0, 1)):
        piece, turns, size = 0, [], 0
        for _, _, role, text in rows:
            if size > LONGEST:
                yield conversation, section, piece, turns
                piece, turns, size = piece + 1, [], 0
            turns.append((role or "", text or ""))
            size += len(text or "")
        yield conversation, section, piece, turns


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    learn: Sequence[str] = ("assistant",),
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    section_turns: int = 1000,
) -> DataFrame:
    """One row per conversation: ``id, section, piece, n_turns, formatted, ids, loss``.

    ``formatted`` is the rendered string, ``ids`` its token ids and ``loss`` whether a token belongs
    to a text of one of the roles in ``learn``. Only conversations of over ``section_turns`` turns
    or some million characters take more rows, in the order of ``section`` and ``piece``.
    """
    id_field = turns.schema[id_col]
    id_type = to_arrow_type(id_field.dataType)
    whole = pa.int64()
    kinds = [id_type, whole, whole, whole, pa.string(), pa.list_(pa.int32()), pa.list_(pa.bool_())]
    names = [id_col, "section", "piece", "n_turns", "formatted", "ids", "loss"]

    def encoded(tokenizer: Tokenizer, waiting: list[tuple]) -> pa.RecordBatch:
        texts, spans = zip(*[render(said, learn) for *_, said in waiting], strict=True)
        tokens = tokenizer.encode_batch(list(texts), add_special_tokens=False)
        masks = [covering_tokens(np.array(t.offsets).reshape(-1, 2), s) for t, s in zip(tokens, spans, strict=True)]
        places = zip(*[(*place, len(said)) for *place, said in waiting], strict=True)
        columns = [*places, texts, [t.ids for t in tokens], masks]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(tokenizer_path)
        waiting, size = [], 0
        for piece in _pieces(batches):
            waiting.append(piece)
            size += sum(len(text) for _, text in piece[3])
            if size > TOGETHER or len(waiting) == 1000:
                yield encoded(tokenizer, waiting)
                waiting, size = [], 0
        if waiting:
            yield encoded(tokenizer, waiting)

    section = F.coalesce(F.floor(F.col(turn_col) / section_turns), F.lit(0)).cast("long")
    given = {"id": id_col, "role": role_col, "text": text_col, "turn": turn_col}
    rows = turns.select(*[F.col(c).alias(name) for name, c in given.items()], section.alias("section"))
    rows = rows.repartition("id", "section").sortWithinPartitions("id", "section", "turn", "role", "text")
    rows = rows.select("id", "section", "role", "text")
    schema = f"{id_col} {id_field.dataType.simpleString()}, section long, piece long, n_turns long, formatted string, ids array<int>, loss array<boolean>"
    return rows.mapInArrow(run, schema)


class _Digest:
    """Checksums of a conversation that is read piece by piece."""

    def __init__(self):
        self.said, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0

    def add(self, tokenizer: Tokenizer, ids: list[int], loss: list[bool]) -> None:
        edges = np.flatnonzero(np.diff(np.array([False, *loss, False], np.int8))).tolist()
        runs = [ids[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)]
        text, *learned = tokenizer.decode_batch([ids, *runs], skip_special_tokens=False)
        turns = parse(text)
        self.chars += len(text)
        self.n_turns += len(turns)
        for role, said in turns:
            self.said.update(f"{role}\n{said}\n".encode())
        for part in map(unescape, learned):
            self.loss.update(part.encode())
            self.loss_chars += len(part)

    def row(self) -> tuple:
        return self.n_turns, self.said.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def read_back(formatted: DataFrame, tokenizer_path: str, id_col: str = "conv_id") -> DataFrame:
    """What the token ids and masks of formatted conversations say, one row per conversation.

    ``turns_sha256`` covers role and text of every turn, each with a line break after it;
    ``loss_chars`` and ``loss_sha256`` cover the text under the mask; ``formatted_chars`` counts the
    characters of the rendered string.
    """
    id_field = formatted.schema[id_col]
    kinds = [to_arrow_type(id_field.dataType), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    names = [id_col, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digests(tokenizer: Tokenizer, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conversation, rows in groupby(_rows(batches), itemgetter(0)):
            digest = _Digest()
            for _, ids, loss in rows:
                digest.add(tokenizer, ids, loss)
            yield conversation, *digest.row()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = digests(chat_tokenizer(tokenizer_path), batches)
        while rows := list(islice(found, 1000)):
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    long = formatted.groupBy(F.col(id_col).alias("long")).agg(F.count("*").alias("rows")).where("rows > 1")
    long = staged(long.select("long"), "long-conversations")
    is_long = formatted[id_col].eqNullSafe(long["long"])
    cut = formatted.join(long, is_long, "left_semi").repartition(id_col).sortWithinPartitions(id_col, "section", "piece")
    rows = formatted.join(long, is_long, "left_anti").union(cut).select(id_col, "ids", "loss")
    schema = f"{id_col} {id_field.dataType.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return rows.mapInArrow(run, schema)
