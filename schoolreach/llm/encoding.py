"""Exact token ids at corpus speed, from public tokenizer files.

A byte-level BPE tokenizer first splits a text into short runs of letters,
digits or signs. Text is cut here at places where that split always cuts too,
each distinct unit is encoded once by the tokenizers library, and the ids of a
text are the joined ids of its units.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa

# The characters that \s matches in the tokenizers library.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
LETTER = "A-Za-z\\xc0-\\xd6\\xd8-\\xf6\\xf8-\\xff"
# A word up to a space, full stop or comma; any other run without spaces; a lone
# line feed; longer white space with the run after it.
UNIT = re.compile(rf" ?[{LETTER}]+(?![^{SPACE}.,])| ?[^{SPACE}]+|\n(?=[^{SPACE}])|[{SPACE}]+[^{SPACE}]*")
WORD = re.compile(rf" ?[{LETTER}]+")
SAFE_CUT = re.compile(rf"(?<=[^{SPACE}])(?=[{SPACE}])")

BATCH_CHARS = 1_000_000
CACHED_UNITS = 300_000
CACHED_LENGTH = 64
KEPT_UNITS = 60_000
WORDS_AT_ONCE = 50


def _byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def parts(text: str, size: int = BATCH_CHARS) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, cut only before white space."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def strings(column: pa.Array) -> Iterator[str]:
    """The values of an Arrow column, some at a time, as Python strings take much more memory."""
    for first in range(0, len(column), 500):
        yield from column.slice(first, 500).to_pylist()


class Encoder:
    """Ids of whole texts, without begin, end, truncation or padding."""

    def __init__(self, model: bytes, kind: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.splits = False
        if kind == "model":
            import sentencepiece

            pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
            self._whole = lambda texts: pieces.encode(texts, num_threads=1)
            self.greatest = pieces.get_piece_size() - 1
            return
        from tokenizers import Tokenizer, pre_tokenizers

        full = Tokenizer.from_str(model.decode("utf-8"))
        full.no_truncation()
        full.no_padding()
        self._whole = lambda texts: [e.ids for e in full.encode_batch_fast(texts, add_special_tokens=False)]
        self.greatest = max(full.get_vocab(with_added_tokens=True).values(), default=0)
        before = full.pre_tokenizer
        added = full.get_added_tokens_decoder().values()
        self.splits = (
            full.normalizer is None and isinstance(before, pre_tokenizers.ByteLevel)
            and before.use_regex and not before.add_prefix_space
            and not any(t.lstrip or t.rstrip or re.search(rf"[{SPACE}.,]", t.content) or WORD.fullmatch(t.content)
                        for t in added)
        )
        if self.splits:
            self._bare = Tokenizer(full.model)
            self._symbols = _byte_symbols()
            merged = [token for token in full.get_vocab() if len(token) > 1]
            self._between = next(b for b in range(32) if not any(self._symbols[b] in token for token in merged))
            self._between_id = full.token_to_id(self._symbols[self._between])
            self._new: dict[str, bytes] = {}
            self._old: dict[str, bytes] = {}

    def _learn(self, units: set[str]) -> dict[str, bytes]:
        """Encode the units not met lately; returns those too long to keep."""
        if len(self._new) > CACHED_UNITS:
            self._old, self._new = self._new, {}
        missing = units.difference(self._new)
        again = {u: self._old[u] for u in missing if u in self._old}
        self._new.update(again)
        missing.difference_update(again)
        long: dict[str, bytes] = {}
        words = [u for u in missing if WORD.fullmatch(u)]
        others = list(missing.difference(words))
        found = [*self._ids_of_words(words), *zip(others, (np.array(ids, "<u4").tobytes() for ids in self._whole(others)))]
        for unit, ids in found:
            (self._new if len(unit) <= CACHED_LENGTH else long)[unit] = ids
        return long

    def _ids_of_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Encode many words in one string, parted by a byte that no merge of the vocabulary contains."""
        groups = [words[i:i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE)]
        joined = [chr(self._between).join(g).encode().decode("latin-1").translate(self._symbols) for g in groups]
        for group, encoded in zip(groups, self._bare.encode_batch_fast(joined, add_special_tokens=False), strict=True):
            ids = np.array(encoded.ids, "<u4")
            data, start = ids.tobytes(), 0
            for word, stop in zip(group, [*(4 * np.flatnonzero(ids == self._between_id)).tolist(), len(data)], strict=True):
                yield word, data[start:stop]
                start = stop + 4

    def _batch(self, texts: list[str]) -> list[bytes]:
        if not self.splits:
            return [np.array(ids, "<u4").tobytes() for ids in self._whole(texts)]
        cut = [UNIT.findall(text) for text in texts]
        long = self._learn(set().union(*cut))
        known = self._new
        if long:
            return [b"".join([long[u] if u in long else known[u] for u in units]) for units in cut]
        return [b"".join(map(known.__getitem__, units)) for units in cut]

    def encode(self, texts: Iterable[str]) -> Iterator[tuple[int, bytes]]:
        """(index of the text, ids of its next part as little-endian unsigned 32-bit integers).

        Parts come in order, and batches hold about the same number of characters.
        """
        batch: list[tuple[int, str]] = []
        held = 0
        for i, text in enumerate(texts):
            for part in parts(text) if self.splits else (text,):
                batch.append((i, part))
                held += len(part)
                if held >= BATCH_CHARS:
                    yield from zip([k for k, _ in batch], self._batch([t for _, t in batch]))
                    batch, held = [], 0
        yield from zip([k for k, _ in batch], self._batch([t for _, t in batch]))

    def counts(self, texts: Iterable[str], n: int) -> np.ndarray:
        """Number of ids of each of ``n`` texts."""
        total = np.zeros(n, np.int64)
        for i, ids in self.encode(texts):
            total[i] += len(ids) // 4
        return total

    def ids(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        at, held = 0, []
        for i, ids in self.encode(texts):
            while i > at:
                yield b"".join(held)
                at, held = at + 1, []
            held.append(ids)
        if held:
            yield b"".join(held)


    def rest(self) -> None:
        """Forget all but the first units met, which are the most frequent ones: idle workers keep their memory."""
        if self.splits:
            self._old, self._new = {}, dict(islice(self._new.items(), KEPT_UNITS))


@lru_cache(maxsize=2)
def encoder(model: bytes, kind: str) -> Encoder:
    """One encoder for each tokenizer and Python process, so that its units stay known."""
    return Encoder(model, kind)


def read_tokenizer(path: str) -> tuple[bytes, str]:
    """Contents and kind of a tokenizer file, to send to the tasks."""
    with open(path, "rb") as file:
        return file.read(), path.rpartition(".")[2]
