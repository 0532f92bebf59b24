"""Encode texts with a byte-level BPE vocabulary, and decode the token ids again.

The vocabulary is a rank file: one token a line, its bytes in base64 and its rank, which is
also its id.  A sentencepiece model is written directly from it: each byte stands for one
character, a token's score is its negative rank, and texts are not normalized.  The model
then merges the pair of lowest rank first, as byte-level BPE does.  Texts are first split by
a pattern, and each match is encoded on its own.

A vocabulary has a fixed size (about a megabyte for 50,000 tokens); the driver reads the
file and broadcasts the model, so executors need no copy of the file.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

#: The pattern that the vocabulary's texts were split by: English endings, words, numbers,
#: other characters and white space, each with the space before it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Character that stands for byte 0; the other bytes follow it.
FIRST = 0x100
TO_PIECE = {byte: chr(FIRST + byte) for byte in range(256)}
TO_BYTE = {FIRST + byte: chr(byte) for byte in range(256)}
CACHED_WORDS = 1 << 17

# Field numbers and values of a sentencepiece model file, which is a protocol buffer.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
TEXT, SCORE, KIND = 1, 2, 3
NORMAL, UNKNOWN = 1, 2
MODEL_TYPE, UNK_ID, BOS_ID, EOS_ID, PAD_ID, BPE = 3, 40, 41, 42, 43, 2
NAME, DUMMY_PREFIX, REMOVE_SPACES, ESCAPE_SPACES = 1, 3, 4, 5
NO_ID = (1 << 64) - 1


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes([*out, n])


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _message(field: int, content: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(content)) + content


def _piece(text: str, score: float, kind: int) -> bytes:
    content = _message(TEXT, text.encode()) + _varint(SCORE << 3 | 5) + struct.pack("<f", score) + _number(KIND, kind)
    return _message(PIECES, content)


def piece_of(token: bytes) -> str:
    """The token's bytes as characters of the model."""
    return token.decode("latin-1").translate(TO_PIECE)


def serialize_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece model of the tokens, which are in order of rank."""
    pieces = [_piece(piece_of(token), -rank, NORMAL) for rank, token in enumerate(tokens)]
    ids = _number(UNK_ID, len(tokens)) + b"".join(_number(field, NO_ID) for field in (BOS_ID, EOS_ID, PAD_ID))
    trainer = _number(MODEL_TYPE, BPE) + ids
    identity = _message(NAME, b"identity") + b"".join(_number(field, 0) for field in (DUMMY_PREFIX, REMOVE_SPACES, ESCAPE_SPACES))
    return b"".join([*pieces, _piece("<unk>", 0.0, UNKNOWN), _message(TRAINER, trainer), _message(NORMALIZER, identity)])


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file in order of rank; every byte must be a token, and no rank may be missing."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    tokens = [ranks[rank] for rank in sorted(ranks)]
    if sorted(ranks) != list(range(len(ranks))) or not {bytes([b]) for b in range(256)} <= set(tokens):
        raise ValueError(f"{path} lacks a rank or a single byte")
    return tokens


def load_model(spark: SparkSession, path: str | None = None) -> Broadcast[bytes]:
    """The model of a rank file, by default the one in the folder ``TOKENIZER_DIR``."""
    return spark.sparkContext.broadcast(serialize_model(read_ranks(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))))


class _WordIds(dict):
    """Token ids of each match of the pattern, as little-endian 32-bit numbers; frequent ones are looked up."""

    def __init__(self, model: bytes):
        super().__init__()
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def __missing__(self, word: str) -> bytes:
        piece = piece_of(word.encode())
        whole = self.processor.piece_to_id(piece)  # a word that is a token is never split
        ids = self.processor.encode(piece) if whole == self.processor.unk_id() else [whole]
        found = np.array(ids, "<i4").tobytes()
        if len(word) <= 64:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = found
        return found


def encode_texts(documents: DataFrame, model: Broadcast[bytes], pattern: str = SPLIT) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole ``text``, of each row of ``documents``.

    A null or empty text has no tokens.  Special tokens have no meaning: their strings are
    ordinary text.  Other columns are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, known = regex.compile(pattern), _WordIds(model.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                found = [b"".join(map(known.__getitem__, split.findall(text or ""))) for text in rows.column("text").to_pylist()]
                bounds = np.r_[0, np.cumsum([len(ids) // 4 for ids in found])].astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(found), "<i4")))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), ids], ["doc_id", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, model: Broadcast[bytes]) -> DataFrame:
    """Replaces ``ids`` by ``decoded``, the bytes that the tokens stand for; null ids give no bytes."""
    others = [c for c in encoded.columns if c != "ids"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        pieces = (processor.id_to_piece(token) for token in range(processor.unk_id()))
        tokens = pa.array([piece.translate(TO_BYTE).encode("latin-1") for piece in pieces], pa.binary())
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                ids = pc.fill_null(rows.column("ids"), pa.scalar([], rows.column("ids").type))
                bounds = np.r_[0, np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False))].astype(np.int32)
                words = pa.ListArray.from_arrays(pa.array(bounds), tokens.take(pc.list_flatten(ids)))
                columns = [rows.column(c) for c in others]
                yield pa.RecordBatch.from_arrays([*columns, pc.binary_join(words, b"")], [*others, "decoded"])

    schema = ", ".join(f"`{c}` {encoded.schema[c].dataType.simpleString()}" for c in others)
    return encoded.select(*(f"`{c}`" for c in others), "ids").mapInArrow(decode, f"{schema}, decoded binary")
