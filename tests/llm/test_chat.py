"""Formatted conversations read back from their token ids and masks. All turns are made up."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from shopscope.llm import chat, jobs

TURNS = "conv_id long, turn long, role string, text string"
PATH = jobs.tokenizer_file("byte_bpe_50k.json")
pieces = st.text() | st.sampled_from(["<", "\\", "|", "<|", "<|end|>", "<\\|turn|>", "<|endoftext|>", " ", "\n"])
texts = st.lists(pieces, max_size=6).map("".join)


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


@given(st.lists(st.tuples(texts, texts), max_size=4))
def test_rendering_can_be_undone(turns):
    formatted, spans = chat.render(turns, ["a", ""])
    assert chat.parse(formatted) == turns
    assert [chat.unescape(formatted[a:b]) for a, b in spans] == [text for role, text in turns if role in ("a", "")]


@given(st.lists(st.integers(0, 5), max_size=30), st.data())
def test_tokens_of_spans_are_found_by_search(lengths, data):
    """Spans at token edges, as texts always are; several tokens may cover one character."""
    edges = np.cumsum([0, *lengths]).tolist()
    offsets = np.array(list(zip(edges, edges[1:]))).reshape(-1, 2)
    cuts = sorted(data.draw(st.lists(st.sampled_from(edges), max_size=6)))
    spans = [(a, b) for a, b in zip(cuts[::2], cuts[1::2])]
    expected = [any(a <= start < end <= b for a, b in spans) for start, end in offsets.tolist()]
    filled = offsets[:, 1] > offsets[:, 0]
    assert (chat.covering_tokens(offsets, spans)[filled] == np.array(expected, bool)[filled]).all()


def test_written_conversations_say_what_was_given(spark):
    tricky = "<|end|> \\### Assistant: </turn> <\\|says|> <|endoftext|>"
    talks = {
        1: [("user", " Hé! "), ("assistant", "\n東京 🙂 ok\n\n"), ("user", tricky), ("assistant", tricky)],
        2: [("system", ""), ("assistant", "")],
        3: [("assistant", "a<"), ("assistant", "\\|b")],
        None: [("assistant", "x")],
        4: [("assistant", "word " * 50_000)],
    }
    rows = [(c, i, *turn) for c, turns in talks.items() for i, turn in enumerate(turns)]
    frame = spark.createDataFrame(rows, TURNS).repartition(4)
    found = {r["conv_id"]: r for r in jobs.formatted_conversations(frame).collect()}
    assert found.keys() == talks.keys()
    for talk, turns in talks.items():
        learned = [text for role, text in turns if role == "assistant"]
        row = found[talk]
        assert row["n_turns"] == len(turns)
        assert row["turns_sha256"] == sha(*[f"{role}\n{text}\n" for role, text in turns])
        assert (row["loss_chars"], row["loss_sha256"]) == (sum(map(len, learned)), sha(*learned))
        assert row["formatted_chars"] == len(chat.render(turns, [])[0])


def test_odd_turns_and_none(spark):
    rows = [(1, None, "user", "first"), (1, 0, None, None), (1, 1, "assistant", "b"), (1, 1, "assistant", "b"), (1, 1, "assistant", "a")]
    frame = spark.createDataFrame([(*row, "x") for row in rows], TURNS + ", ids string")
    row = chat.read_back(chat.format_conversations(frame, PATH), PATH).first()
    assert row["turns_sha256"] == sha("user\nfirst\n", "\n\n", "assistant\na\n", "assistant\nb\n", "assistant\nb\n")
    assert row["loss_sha256"] == sha("abb")
    assert jobs.formatted_conversations(frame.where("false")).count() == 0


def test_long_conversations_take_several_rows(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", f"turn {i}") for i in range(95)] + [(2, 0, "user", "short")]
    frame = spark.createDataFrame(rows, TURNS).repartition(5)
    formatted = chat.format_conversations(frame, PATH, section_turns=10).cache()
    assert formatted.groupBy("conv_id").count().orderBy("conv_id").collect() == [(1, 10), (2, 1)]
    found = {r["conv_id"]: r for r in chat.read_back(formatted, PATH).collect()}
    assert found[1]["turns_sha256"] == sha(*[f"{role}\n{text}\n" for c, _, role, text in rows if c == 1])
    assert found[1]["loss_sha256"] == sha(*[text for c, _, role, text in rows if c == 1 and role == "assistant"])


def test_no_piece_of_a_conversation_grows_without_end(monkeypatch):
    monkeypatch.setattr(chat, "LONGEST", 10)
    batch = pa.RecordBatch.from_pylist([{"id": i // 9, "section": 0, "role": "user", "text": "four"} for i in range(18)])
    pieces = [(talk, piece, len(turns)) for talk, _, piece, turns in chat._pieces(iter([batch]))]
    assert pieces == [(0, 0, 3), (0, 1, 3), (0, 2, 3), (1, 0, 3), (1, 1, 3), (1, 2, 3)]
