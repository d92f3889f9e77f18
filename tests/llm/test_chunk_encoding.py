"""Ids from shared chunks against the tokenizers library on whole texts."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from schoolreach.llm import chunk_encoding as ce

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = [f"{FOLDER}/word_bpe_49k.json", f"{FOLDER}/byte_bpe_50k.json"]


def made_up_texts():
    """Texts with shared passages, special strings, other scripts and odd white space."""
    chance = random.Random(8)
    units = ["word", "Don't", "it's", "<|startoftext|>", "x<|endoftext|>y", "é", "é", "́", "Straße", "İ", "日本語", "🙂", "3.14", "a\xa0b",
             "...", " ", "fi", "internationalisation"]
    passages = [chance.choice([" ", "  ", "\n"]).join(chance.choices(units, k=200)) for _ in range(4)]
    texts = ["".join(chance.choice(passages)[chance.randrange(300):] for _ in range(4)) for _ in range(40)]
    return ["", None, " ", "a", "x" * 4000, "語" * 2000, "a b" * 900, *texts, texts[0]]


@pytest.mark.parametrize("path", PATHS)
def test_ids_and_text_equal_the_library(spark, path):
    texts, library = made_up_texts(), Tokenizer.from_file(path)
    rows = spark.createDataFrame([(i, t, "extra", 1) for i, t in enumerate(texts)], "doc_id long, text string, ids string, decoded int")
    found = {r["doc_id"]: r for r in ce.encode_and_decode(rows.repartition(3), path).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i]["ids"] == ids and found[i]["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert ce.encode_and_decode(rows.limit(0), path).count() == 0


@pytest.mark.parametrize("path", PATHS)
def test_joins_anywhere(path, monkeypatch):
    monkeypatch.setattr(ce, "LEAST_BYTES", 8)
    monkeypatch.setattr(ce, "rolling_cuts", lambda data: np.arange(ce.WINDOW, len(data)))
    known, library = ce.ChunkEncoder(open(path, "rb").read()), Tokenizer.from_file(path)

    @settings(max_examples=300, deadline=None)
    @given(st.text(alphabet=st.one_of(st.sampled_from("   \n\t.,'stab\x1c\x85\xa0é́1|<"), st.characters(codec="utf-8")), max_size=90))
    def check(text):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(known.encode([text.encode()])[0], "<u4").tolist() == expected

    check()


def test_shared_passages_are_encoded_once():
    known = ce.ChunkEncoder(open(PATHS[0], "rb").read())
    chance = random.Random(1)
    shared = " ".join("".join(chance.choices("abcdef", k=6)) for _ in range(5000)).encode()
    known.encode([b"one start " + shared])
    before = known.held
    known.encode([b"quite another start " + shared])
    assert known.held - before < 0.1 * before


def test_digests(spark, data_dir):
    folder, library = str(data_dir / "sf0.001"), Tokenizer.from_file(PATHS[0])
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = ce.round_trips(spark, folder).collect()
    assert len(found) == len(texts)
    for r in found:
        ids = library.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) == (
            len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())


def test_empty_lists_decode_to_empty_texts():
    known = ce.ChunkEncoder(open(PATHS[0], "rb").read())
    assert known.decode(pa.array([[], [320], []], pa.list_(pa.int32()))).to_pylist() == ["", known.library.id_to_token(320), ""]
