"""Byte-level BPE by tree reduction against the tiktoken library, and back to the texts."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import tiktoken

from haat.llm import byte_bpe

RANK_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    ranks = byte_bpe.parse_ranks(byte_bpe.read_ranks(RANK_FILE))
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def texts():
    """Made-up texts: runs of one letter, mixed scripts, white space and marks that look special."""
    draw = random.Random(5)
    alphabets = ["a", "ab", "the in an re", " \n\t", "aé ß🙂", "αβγδ中文日本語", "0123 ", "!?.-='s", "aeiounrtsl"]
    out = ["".join(draw.choices(draw.choice(alphabets), k=draw.choice([1, 3, 10, 60, 300]))) for _ in range(1_500)]
    return out + ["<|endoftext|>", "a" * 20_000, "".join(draw.choices("abcdefgh", k=20_000)), " " * 500 + "x", "", None]


def test_ids_are_those_of_the_library_and_lead_back_to_the_text(spark, library):
    rows = [(i if i % 7 else None, text, "kept") for i, text in enumerate(texts())]
    df = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, ids string")  # the name is taken over
    found = byte_bpe.decode_ids(byte_bpe.encode_texts(df, RANK_FILE), RANK_FILE)
    assert found.columns == ["doc_id", "ids", "decoded"]
    got = sorted((repr(r["doc_id"]), bytes(r["decoded"]), list(r["ids"])) for r in found.collect())
    want = sorted((repr(i), (text or "").encode(), library.encode_ordinary(text or "")) for i, text, _ in rows + rows[:3])
    assert got == want


def test_joining_any_two_encodings_gives_that_of_both(library):
    encoder, draw = byte_bpe.ByteEncoder(byte_bpe.parse_ranks(byte_bpe.read_ranks(RANK_FILE)), limit=500), random.Random(6)
    for _ in range(1_500):
        letters = draw.choice(["a", "ab", "aeinrst", "-=", "0189"])
        left, right = ("".join(draw.choices(letters, k=draw.randint(1, 40))).encode() for _ in range(2))
        assert encoder.join(encoder.merge(left), encoder.merge(right)) == encoder.merge(left + right)


def test_documents(spark, library, tmp_path):
    spark.createDataFrame([(1, "Some  text, näive."), (2, None)], "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    one, two = byte_bpe.document_byte_tokens(spark, str(tmp_path)).orderBy("doc_id").collect()
    ids = library.encode_ordinary("Some  text, näive.")
    assert one.asDict() == {
        "doc_id": 1, "n_tokens": len(ids), "ids_sha256": hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
        "decoded_sha256": hashlib.sha256("Some  text, näive.".encode()).hexdigest()}
    nothing = hashlib.sha256(b"").hexdigest()
    assert (two["n_tokens"], two["ids_sha256"], two["decoded_sha256"]) == (0, nothing, nothing)
    assert byte_bpe.encode_texts(spark.createDataFrame([], "doc_id long, text string"), RANK_FILE).count() == 0
