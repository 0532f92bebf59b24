"""The hash by which message brokers deal keyed messages to partitions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED, FACTOR, WORD = 0x9747B28C, 0x5BD1E995, 0xFFFFFFFF


def _times(x: Column) -> Column:
    """Product with the hash's factor in 32 bits; it fits a long before it is cut."""
    return (x * F.lit(FACTOR).cast("long")).bitwiseAND(F.lit(WORD))


def _fold(x: Column, bits: int) -> Column:
    return x.bitwiseXOR(F.shiftrightunsigned(x, bits))


def murmur2(text: Column) -> Column:
    """32-bit MurmurHash2 of the text's UTF-8 bytes, as a number from 0 to 2^32 - 1."""
    digits = F.hex(F.encode(text, "UTF-8"))
    length = F.octet_length(text)
    n_words = F.floor(length / 4).cast("int")

    def word(k: Column) -> Column:
        """The k-th four bytes, the last byte first; fewer at the end of the text."""
        pairs = [F.substring(digits, k * 8 + at, F.lit(2)) for at in (7, 5, 3, 1)]
        return F.conv(F.concat(*pairs), 16, 10).cast("long")

    def add(state: Column, k: Column) -> Column:
        return _times(state).bitwiseXOR(_times(_fold(_times(word(k)), 24)))

    words = F.when(n_words > 0, F.sequence(F.lit(0), n_words - 1)).otherwise(F.array().cast("array<int>"))
    state = F.aggregate(words, F.lit(SEED).bitwiseXOR(length.cast("long")), add)

    def finish(state: Column) -> Column:
        whole = F.when(length % 4 == 0, state).otherwise(_times(state.bitwiseXOR(word(n_words))))
        return _fold(_times(_fold(whole, 13)), 15)

    return F.get(F.transform(F.array(state), finish), F.lit(0))  # so that the words are read once


def broker_partition(key: Column, partitions: int) -> Column:
    """The partition that the broker's default partitioner gives a key; null for a null key."""
    return (murmur2(key).bitwiseAND(F.lit(0x7FFFFFFF)) % partitions).cast("int")
