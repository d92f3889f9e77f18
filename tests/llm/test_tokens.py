"""Token counts, packing and token files against the tokenizers library itself."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from schoolreach.llm import encoding, packing, token_counts, token_files
from schoolreach.llm.elias_fano import EliasFano, encode
from schoolreach.llm.store import new_path

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(PATH)
# Made-up texts for the tests, odd on purpose.
TEXTS = [
    "", None, " ", "\n", "a", "  two  spaces ", "tabs\t\t and\n\n\nlines \n x", "it's we'll DON'T x.y,z ,a .5 3.14",
    "<|endoftext|> before<|endoftext|>after <|endoftext|>", "naïve café Ærø ½ µm ß", "日本語 テキスト。混ぜ", "a\x1cb \x1f c\x85d\xa0e　f",
    "word " * 3000, "x" * 5000, "same", "same", "é" * 300 + ". " * 400, "🙂🙂 emoji\r\nline\r",
]


@pytest.fixture(scope="module")
def library():
    return lambda text: LIBRARY.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "extra", i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, offset int")


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from(" \n\t.,'s\x1c\x85\xa0aé1|<_"), st.characters(codec="utf-8"))))
def test_units_give_the_ids_of_the_whole_text(text):
    own = encoding.encoder(*encoding.read_tokenizer(PATH))
    assert own.splits
    assert np.frombuffer(next(own.ids([text])), "<u4").tolist() == LIBRARY.encode(text, add_special_tokens=False).ids


def test_long_texts_are_cut_safely(library):
    text = "Some words, with  space\n and more. " * 300
    assert "".join(encoding.parts(text, 1000)) == text
    assert sum((library(p) for p in encoding.parts(text, 1000)), []) == library(text)


def test_counts(spark, documents, library):
    found = {r["doc_id"]: r for r in token_counts.token_counts(documents, PATH).collect()}
    for i, text in enumerate(TEXTS):
        assert (found[i]["n_bytes"], found[i]["n_tokens"]) == (len((text or "").encode()), len(library(text)))
    assert token_counts.token_counts(documents.limit(0), PATH).count() == 0


def test_counts_with_other_tokenizers(spark, documents):
    folder = os.environ["TOKENIZER_DIR"]
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    words = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    for name, count in (("piece_bpe_32k.model", lambda t: len(pieces.encode(t))),
                        ("word_bpe_49k.json", lambda t: len(words.encode(t, add_special_tokens=False).ids))):
        found = {r["doc_id"]: r["n_tokens"] for r in token_counts.token_counts(documents, f"{folder}/{name}").collect()}
        assert found == {i: count(t or "") for i, t in enumerate(TEXTS)}


def best_fit_one_by_one(lengths, size):
    """Remaining capacities after plain best-fit decreasing."""
    free = []
    for length in sorted(lengths, reverse=True):
        fits = [c for c in free if c >= length]
        if fits:
            free.remove(min(fits))
        free.append((min(fits) if fits else size) - length)
    return sorted(free)


def test_plan_equals_plain_best_fit():
    chance = random.Random(5)
    for size in (1, 7, 16, 100):
        for _ in range(40):
            lengths = [min(size, 1 + int(chance.paretovariate(0.7))) for _ in range(chance.randrange(200))]
            counts = {n: lengths.count(n) for n in set(lengths)}
            used = defaultdict(int)
            for run in packing.best_fit_plan(counts, size):
                for i in range(run.last - run.first):
                    assert used[run.bin + i // run.per_bin] == run.offset + i % run.per_bin * run.length
                    used[run.bin + i // run.per_bin] += run.length
            assert sorted(size - n for n in used.values()) == best_fit_one_by_one(lengths, size)


def test_packed_pieces_hold_all_ids(documents, library):
    pieces = packing.token_pieces(documents.repartition(3), PATH, 64, 2)
    rows = packing.pack(pieces, 64).collect()
    ids, placed = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(ids[r["doc_id"]]) and r["length"] * 4 == len(r["ids"])
        ids[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
        placed[r["sequence_id"]].append((r["offset"], r["length"]))
    assert ids == {i: library(t) + [2] for i, t in enumerate(TEXTS)}
    for own in placed.values():
        own.sort()
        assert [a for a, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= 64
    assert sorted(64 - sum(n for _, n in own) for own in placed.values()) == best_fit_one_by_one([r["length"] for r in rows], 64)


def test_pieces_that_fit_nowhere_have_no_place(spark):
    rows = spark.createDataFrame([("a", None), ("b", 0), ("c", 9), ("d", 8), ("d", 8)], "name string, length int")
    found = [(r["name"], r["sequence_id"] is None) for r in packing.pack(rows, 8).collect()]
    assert sorted(found) == [("a", True), ("b", True), ("c", True), ("d", False), ("d", False)]
    assert packing.pack(rows.limit(0), 8).count() == 0


@given(st.lists(st.integers(0, 10_000)).map(sorted))
def test_elias_fano_round_trip(values):
    coded = EliasFano(encode(np.array(values, np.int64)))
    assert values == [coded[i] for i in range(len(coded))]
    for first in range(0, len(values), 7):
        assert coded.select(first, len(values)).tolist() == values[first:]


def test_elias_fano_is_small():
    values = np.sort(np.random.default_rng(1).integers(0, 3_000_000, 5000))
    assert len(encode(values)) * 8 / len(values) < 2 + np.log2(600) + 1.5


def test_token_files_round_trip(spark, documents, library, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 500)
    path = new_path(spark, "test-token-files")
    token_files.write_token_files(documents, path, PATH)
    starts = {(r["part"], r["block"]): r["start"] for r in token_files.block_starts(spark, path).collect()}
    rows = {r["doc_id"]: r for r in token_files.read_token_files(spark, path).collect()}
    start = 0
    for i, text in enumerate(TEXTS):
        ids, r = library(text) + [2], rows[i]
        assert starts[r["part"], r["block"]] + r["at"] == start
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids and r["n_tokens"] == len(ids)
        start += len(ids)


def test_token_files_of_repeated_ids_and_no_rows(spark, library):
    rows = [(7, "one two"), (None, "three"), (7, "one two"), (None, None), (7, ""), (2, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    path, none = new_path(spark, "test-token-files"), new_path(spark, "test-token-files")
    token_files.write_token_files(documents, path, PATH)
    found = token_files.read_token_files(spark, path).orderBy("part", "block", "at").collect()
    assert [r["doc_id"] for r in found] == [None, None, 2, 7, 7, 7]
    assert sorted(map(str, (np.frombuffer(r["ids"], "<u4").tolist() for r in found))) == sorted(str(library(t or "") + [2]) for _, t in rows)
    token_files.write_token_files(documents.limit(0), none, PATH)
    assert token_files.read_token_files(spark, none).count() == 0


def test_checksums_of_documents(spark, data_dir, library):
    folder = str(data_dir / "sf0.001")
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    start = 0
    for r in token_files.stored_token_ids(spark, folder).orderBy("doc_id").collect():
        ids = np.array(library(texts[r["doc_id"]]) + [2], "<u4")
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert packing.packed_documents(spark, folder).agg({"length": "sum"}).first()[0] == start
