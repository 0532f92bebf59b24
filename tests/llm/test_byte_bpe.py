"""Byte-level BPE against the tiktoken library, which implements it on its own."""

from __future__ import annotations

import base64
import os

import pytest
import tiktoken
from pyspark.sql import functions as F

from logfan.llm import byte_bpe

#: Made up for the test: nulls, control characters, special tokens as text, long words and runs.
TEXTS = [
    None,
    "",
    " ",
    "Hello world, it's 2024!  \n\n\t x",
    "<|endoftext|> <s> ▁ Ġ Ā",
    "über naïve 東京 🤖👩‍👩‍👧 ﷽ ١٢٣",
    "\x00\x01\x1c\x85 ﻿",
    "a" * 30_000,
    "ab" * 5_000 + " " * 4_000 + "!?" * 3_000,
    "Hello world, it's 2024!  \n\n\t x",
]


@pytest.fixture(scope="module")
def reference():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("reference", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_tokens_match_and_decode(spark, reference):
    rows = [(None if k == 3 else k, text) for k, text in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"ids": F.lit("x"), "decoded": F.lit(1)})
    model = byte_bpe.load_model(spark)
    encoded = byte_bpe.encode_texts(documents, model)
    found = {(r.doc_id, tuple(r.ids)) for r in encoded.collect()}
    assert found == {(doc, tuple(reference.encode_ordinary(text or ""))) for doc, text in rows}
    decoded = byte_bpe.decode_ids(encoded.withColumn("extra", F.size("ids")), model)
    assert decoded.columns == ["doc_id", "extra", "decoded"]
    assert sorted((str(r.doc_id), bytes(r.decoded)) for r in decoded.collect()) == sorted((str(d), (t or "").encode()) for d, t in rows)
    assert byte_bpe.decode_ids(byte_bpe.encode_texts(documents.limit(0), model), model).count() == 0
    nothing = byte_bpe.decode_ids(spark.createDataFrame([(1, None)], "doc_id int, ids array<int>"), model)
    assert bytes(nothing.first().decoded) == b""


def test_whole_corpus(spark, sf0001, reference):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    found = {r.doc_id: r.ids for r in byte_bpe.encode_texts(documents, byte_bpe.load_model(spark)).collect()}
    assert found == {r.doc_id: reference.encode_ordinary(r.text or "") for r in documents.collect()}


def test_incomplete_rank_file_is_refused(scratch_dir):
    path = f"{scratch_dir}/ranks"
    with open(path, "wb") as file:
        file.write(b"YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError, match="lacks"):
        byte_bpe.read_ranks(path)
