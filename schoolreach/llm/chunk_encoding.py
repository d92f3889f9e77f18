"""Token ids of whole texts from chunks that documents share, and the texts that these ids decode to.

Texts are cut where a rolling hash of the last bytes says so, thus in the same
places wherever a passage is repeated. Each task encodes a chunk once for all its
documents. A cut may part a word, so the text around each join is encoded again.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import read_table
from .encoding import read_tokenizer

TOKENIZER = "word_bpe_49k.json"
WINDOW = 16
MEAN_BYTES = 512
LEAST_BYTES = 192
# A cut needs a space within so many bytes on either side.
REACH = 64
BATCH_BYTES = 2_000_000
CACHED_BYTES = 48_000_000
CACHED_WORDS = 400_000
WORDS_AT_ONCE = 64
# A character that texts hardly hold; words around it are encoded in one string.
BETWEEN = b"\x01"


class Join(NamedTuple):
    """A cut, and the ends of the text around it that is encoded again."""

    first: int
    cut: int
    end: int


def rolling_cuts(data: np.ndarray) -> np.ndarray:
    """Places after which the hash of the last ``WINDOW`` bytes falls below its share; one in ``MEAN_BYTES``."""
    hashes, step = data.astype(np.uint32) * np.uint32(2654435761) + np.uint32(40503), 1
    while step < WINDOW:
        factor = np.uint32(pow(1664525, step, 1 << 32))
        hashes = hashes[:-step] * factor + hashes[step:]
        step *= 2
    mixed = (hashes ^ hashes >> np.uint32(15)) * np.uint32(2246822519)
    return np.flatnonzero(mixed < (1 << 32) // MEAN_BYTES) + WINDOW


def joins(text: bytes, cuts: Iterable[int]) -> list[Join]:
    """The cuts that are used: between whole characters, with spaces near, and ``LEAST_BYTES`` apart."""
    out, last = [], 0
    for cut in cuts:
        if cut - last < LEAST_BYTES or len(text) - cut < LEAST_BYTES or text[cut] & 0xC0 == 0x80:
            continue
        first, end = text.rfind(b" ", cut - REACH, cut), text.find(b" ", cut, cut + REACH)
        if first >= 0 and end >= 0:
            out.append(Join(first, cut, end))
            last = cut
    return out


def wider(text: bytes, join: Join, last: int, following: int) -> Join | None:
    """``join`` with the text around it a word longer on both sides; None where that reaches the middle of a chunk."""
    first, end = text.rfind(b" ", (last + join.cut) // 2, join.first), text.find(b" ", join.end + 1, (join.cut + following) // 2)
    return Join(first, join.cut, end) if first >= 0 and end >= 0 else None


class ChunkEncoder:
    """Encodes texts by their chunks with a tokenizer of the tokenizers library, and decodes ids."""

    def __init__(self, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(model.decode("utf-8"))
        self.library.no_truncation()
        self.library.no_padding()
        before = self.library.pre_tokenizer
        added = self.library.get_added_tokens_decoder()
        # Where white space only parts words, a new chunk is joined from its words, each encoded once.
        self.by_word = before is not None and [p for p, _ in before.pre_tokenize_str("a b\tc\n d")] == list("abcd") and not any(
            t.lstrip or t.rstrip or len(t.content.split()) != 1 for t in added.values())
        signs = [self._whole([c])[0] for c in (BETWEEN, b"\x02")]
        self.between = signs[0] if len(signs[0]) == 4 and signs[0] != signs[1] else None
        names = self.library.get_vocab(with_added_tokens=True)
        tokens: list[str | None] = [None] * (max(names.values(), default=-1) + 1)
        for token, number in names.items():
            tokens[number] = token
        self.tokens = pa.array(tokens, pa.string())
        self.words: dict[bytes, bytes] = {}
        self.chunks: dict[bytes, bytes] = {}
        self.held = 0

    def _whole(self, texts: list[bytes]) -> list[bytes]:
        """Ids of ``texts``, as the library gives them."""
        found = self.library.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def plain(self, texts: list[bytes]) -> list[bytes]:
        """Ids of ``texts`` as little-endian unsigned 32-bit integers."""
        if not self.by_word:
            return self._whole(texts)
        parted = [t.split() for t in texts]
        if len(self.words) > CACHED_WORDS:
            self.words = {}
        self.words.update(self._new_words(set().union(*parted).difference(self.words)))
        return [b"".join(map(self.words.__getitem__, words)) for words in parted]

    def _new_words(self, words: set[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Words and their ids, many of them encoded together and told apart by the id between them."""
        apart = [w for w in words if self.between is None or BETWEEN in w]
        yield from zip(apart, self._whole(apart))
        new = list(words.difference(apart))
        groups = [new[i:i + WORDS_AT_ONCE] for i in range(0, len(new), WORDS_AT_ONCE)]
        for group, ids in zip(groups, self._whole([(b" " + BETWEEN + b" ").join(g) for g in groups])):
            stops = 4 * np.flatnonzero(np.frombuffer(ids, "<u4") == np.frombuffer(self.between, "<u4"))
            start = 0
            for word, stop in zip(group, [*stops.tolist(), len(ids)], strict=True):
                yield word, ids[start:stop]
                start = stop + 4

    def _encode_chunks(self, chunks: set[bytes]) -> None:
        if self.held > CACHED_BYTES:
            self.chunks, self.held = {}, 0
        new = list(chunks.difference(self.chunks))
        self.chunks.update(zip(new, self.plain(new)))
        self.held += sum(map(len, new))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of whole ``texts``.

        The text around a join is encoded together and as its two sides. If the
        chunks end and begin with the ids of these sides, the ids of the whole take their
        place. Otherwise the text around it grows word by word; where it would reach the middle
        of a chunk, that document is encoded without chunks.
        """
        marks = rolling_cuts(np.frombuffer(b"".join(texts), np.uint8))
        cut, start = [], 0
        for text in texts:
            low, high = np.searchsorted(marks, [start + WINDOW, start + len(text)])
            cut.append(joins(text, (marks[low:high] - start).tolist()))
            start += len(text)
        edges = [[0, *(j.cut for j in own), len(t)] for t, own in zip(texts, cut)]
        pieces = [[t[a:b] for a, b in zip(e, e[1:])] for t, e in zip(texts, edges)]
        self._encode_chunks(set().union(*pieces))
        ids = [list(map(self.chunks.__getitem__, p)) for p in pieces]

        whole: set[int] = set()
        found: dict[tuple[int, int], tuple[int, bytes, int]] = {}
        open_ = [(i, k, j) for i, own in enumerate(cut) for k, j in enumerate(own)]
        while open_:
            around = [p for i, _, j in open_ for p in (texts[i][j.first:j.cut], texts[i][j.cut:j.end], texts[i][j.first:j.end])]
            again, rest = self.plain(around), []
            for n, (i, k, j) in enumerate(open_):
                left, right, both = again[3 * n:3 * n + 3]
                if ids[i][k].endswith(left) and ids[i][k + 1].startswith(right):
                    found[i, k] = len(left), both, len(right)
                elif (grown := wider(texts[i], j, edges[i][k], edges[i][k + 2])) is not None:
                    rest.append((i, k, grown))
                else:
                    whole.add(i)
            open_ = rest
        out = []
        for i, own in enumerate(ids):
            if i in whole:
                out += self.plain([texts[i]])
                continue
            parts, skip = [], 0
            for k, chunk in enumerate(own[:-1]):
                left, both, right = found[i, k]
                parts += [chunk[skip:len(chunk) - left], both]
                skip = right
            out.append(b"".join([*parts, own[-1][skip:]]))
        return out

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids, special tokens included."""
        if self.library.decoder is None:
            # Without a decoder, the library joins tokens by a space.
            return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.tokens.take(ids.values)), " ")
        return pa.array(self.library.decode_batch(ids.to_pylist(), skip_special_tokens=False), pa.string())


@lru_cache(maxsize=2)
def chunk_encoder(model: bytes) -> ChunkEncoder:
    """One encoder for each tokenizer and Python process, so that its chunks stay known."""
    return ChunkEncoder(model)


def encode_and_decode(documents: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ids (int array) and decoded (the text that these give) for each row of ``documents``.

    ``tokenizer`` is a .json file of the tokenizers library; no special tokens are
    added, nothing is cut or padded. A null text is empty. Null and repeated ids stay,
    other columns are not read. Chunks are shared within a task; known ones are dropped when they take too much memory.
    """
    model, kind = read_tokenizer(tokenizer)
    if kind != "json":
        raise ValueError(f"not a tokenizer of the tokenizers library: {tokenizer}")
    rows = documents.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    schema = T.StructType([rows.schema[0], *T.DataType.fromDDL("ids array<int>, decoded string")])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = chunk_encoder(model)
        for batch in batches:
            held, size, done = [], 0, 0
            for k, text in enumerate(batch.column(1).cast(pa.binary())):
                held.append(text.as_py())
                size += len(held[-1])
                if size >= BATCH_BYTES or k == batch.num_rows - 1:
                    found = known.encode(held)
                    stops = np.cumsum([0, *(len(ids) // 4 for ids in found)], dtype=np.int32)
                    ids = pa.ListArray.from_arrays(pa.array(stops), pa.array(np.frombuffer(b"".join(found), "<i4")))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(done, len(held)), ids, known.decode(ids)], names=schema.names)
                    held, size, done = [], 0, k + 1

    return rows.mapInArrow(encoded, schema)


def round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    found = encode_and_decode(read_table(spark, folder, "documents"), path)
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
