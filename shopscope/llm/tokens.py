"""Token ids of whole texts, word by word.

A text splits before spaces, around line breaks and before marks that follow a letter or digit. The
tokenizer treats these stretches independently: none of its pieces reaches across them. Most
stretches are words seen before, so their ids are remembered and only new ones are encoded. Texts
with longer runs of white space or the tokenizer's special strings, where that independence does
not hold, are encoded as they are.
"""

from __future__ import annotations

import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shopscope.llm.worker_memory import remembered

#: Stretches remembered per worker process, about 35 MB, and the longest one worth it.
REMEMBERED, LONGEST = 200_000, 100
#: New stretches encoded as one text, which costs less than a text for each.
TOGETHER = 100
_BYTES = np.arange(256, dtype=np.uint8)
_ALNUM = np.array([chr(b).isalnum() and b < 128 for b in _BYTES])
_MARK = (_BYTES > ord(" ")) & (_BYTES < 127) & ~_ALNUM
_LOWER = np.where((_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES + 32, _BYTES).astype(np.uint8)
#: White space other than the space and the line break.
_RARE = r"\t\x0b-\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
#: White space that belongs together with other white space or with the end of the text.
_RUN = rf"[ {_RARE}](?:[ \n{_RARE}]|\z)|\n(?:[\n{_RARE}]|  )"


class WordEncoder:
    """Encodes texts to 32-bit ids with a tokenizer file."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        # A new stretch is on trial; one that comes again is known. When half of the room is full of
        # known ones, they go on trial again. So words that come once do not push out the others.
        self.known: dict[str, bytes] = {}
        self.on_trial: dict[str, bytes] = {}
        added = self.tokenizer.get_added_tokens_decoder()
        self.special = [token.content for token in added.values()]
        # A special string that takes nothing from its surroundings can stand between stretches.
        plain = [(i, t.content) for i, t in added.items() if not (t.lstrip or t.rstrip or t.single_word or t.normalized)]
        self.between = min(plain, default=None)
        normalizer = self.tokenizer.normalizer
        self.ignores_case = normalizer is not None and normalizer.normalize_str("AZ") == "az"

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; none for null."""
        column = pa.array([text or "" for text in texts], pa.large_string())
        whole = pc.match_substring_regex(column, _RUN)
        for token in self.special:
            whole = pc.or_(whole, pc.match_substring(column, token, ignore_case=self.ignores_case))
        as_they_are = iter(self._encode_whole(column.filter(whole).to_pylist()))
        by_words = iter(self._encode_by_words(column.filter(pc.invert(whole))))
        return [next(as_they_are if w else by_words) for w in whole.to_pylist()]

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]

    def _encode(self, words: list[str]) -> list[bytes]:
        """The ids of each stretch; none of them may hold a special string."""
        if self.between is None:
            return self._encode_whole(words)
        number, mark = self.between
        texts = [mark.join([*words[i : i + TOGETHER], ""]) for i in range(0, len(words), TOGETHER)]
        found = []
        for ids in self._encode_whole(texts):
            start = 0
            for end in np.flatnonzero(np.frombuffer(ids, np.uint32) == number).tolist():
                found.append(ids[start : 4 * end])
                start = 4 * end + 4
        return found

    def _encode_by_words(self, texts: pa.LargeStringArray) -> list[bytes]:
        stretches, first = self._stretches(texts)
        coded = stretches.dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(self._ids(words), pa.large_binary()).take(coded.indices)
        _, ends, joined = ids.buffers()
        ends = np.frombuffer(ends, np.int64)[first].tolist() if len(ids) else [0] * len(first)
        joined = memoryview(joined or b"")
        return [bytes(joined[start:end]) for start, end in zip(ends, ends[1:])]

    def _ids(self, words: list[str]) -> list[bytes]:
        """The ids of different stretches, remembered or new."""
        found = [self.known.get(word) for word in words]
        unseen = []
        for i in [i for i, ids in enumerate(found) if ids is None]:
            if (ids := self.on_trial.pop(words[i], None)) is None:
                unseen.append(i)
            else:
                found[i] = self.known[words[i]] = ids
        for i, ids in zip(unseen, self._encode([words[i] for i in unseen]), strict=True):
            found[i] = ids
            if len(words[i]) <= LONGEST:
                self.on_trial[words[i]] = ids
        if len(self.on_trial) > REMEMBERED // 2:
            self.on_trial = {}
        if len(self.known) > REMEMBERED // 2:
            self.on_trial, self.known = self.known, {}
        return found

    def _stretches(self, texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
        """The stretches of all texts, and the number of the first one of each text and of the end."""
        _, starts, data = texts.buffers()
        starts = np.frombuffer(starts, np.int64)[: len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        data = np.frombuffer(data or b"", np.uint8)[: starts[-1]]
        breaks = data == ord("\n")
        begins = breaks | (data == ord(" "))
        begins[1:] |= breaks[:-1]
        # Letters of two bytes are told apart up to U+00FF; after others, marks stay with their word.
        word = _ALNUM[data]
        word[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)  # all but × and ÷
        begins[1:] |= word[:-1] & _MARK[data[1:]]
        begins[starts[starts < len(data)]] = True
        begins = np.flatnonzero(begins)
        if self.ignores_case:
            data = _LOWER[data]
        buffers = pa.py_buffer(np.append(begins, len(data))), pa.py_buffer(data)
        return pa.LargeStringArray.from_buffers(len(begins), *buffers), np.searchsorted(begins, starts)


def word_encoder(path: str) -> WordEncoder:
    """The encoder of this worker process for a tokenizer file."""
    return remembered(("words", path), lambda: WordEncoder(path))
