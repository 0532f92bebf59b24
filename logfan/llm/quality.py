"""Quality rules for documents: length, symbols and repetition coverage.

Repetition is measured as the share of a text's characters that lie inside word n-grams
or lines the same text holds more than once.  The n-grams of all documents of a block
are compared at once by rolling hashes over their words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from types import MappingProxyType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfan.llm.buffers import IS_SPACE, blocks, covered, lines, mix, prefix_sums, ranges, span_hash, words

IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True

MIN_WORDS = 50
#: Largest accepted share of word characters inside repeated n-grams, by n.  Published
#: rule sets use 0.10 to 0.15 for web pages of some hundred words; these leave room for
#: short texts that repeat one sentence.
MAX_NGRAM_SHARE: Mapping[int, float] = MappingProxyType({5: 0.3, 10: 0.2})
MAX_LINE_SHARE = 0.4
MAX_SYMBOLS_PER_WORD = 0.25

_DDL = "doc_id long, text_hash long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, line_share double"


def _later_copies(keys: np.ndarray, all_copies: bool) -> np.ndarray:
    """Marks values that occurred before, or all values that occur more than once."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    hit = np.zeros(len(keys), bool)
    hit[order[1:][same]] = True
    if all_copies:
        hit[order[:-1][same]] = True
    return hit


def _repeated_words(sums: np.ndarray, firsts: np.ndarray, n: int) -> np.ndarray:
    """Words inside an n-gram that their own document holds at least twice."""
    begin, owner = ranges(firsts[:-1], np.maximum(0, np.diff(firsts) - n + 1))
    keys = mix(span_hash(sums, begin, begin + n) + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    begin = begin[_later_copies(keys, all_copies=True)]
    return covered(int(firsts[-1]), begin, begin + n)


def measure_block(data: np.ndarray, bounds: np.ndarray, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """Columns of ``_DDL`` after the first two, then one share of repeated characters for each n-gram length."""
    space = IS_SPACE[data]
    starts, ends, firsts = words(data, bounds, ~space)
    chars = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
    size = chars[ends] - chars[starts]
    total = lambda values, at: np.diff(np.r_[0, np.cumsum(values)][at])
    word_chars = total(size, firsts)

    line_starts, line_ends, owner = lines(data, bounds, space)
    inked = np.r_[0, np.cumsum(~space)]
    keys = mix(span_hash(prefix_sums(data), line_starts, line_ends) + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    again = _later_copies(keys, all_copies=False)
    n = len(bounds) - 1
    dup_lines = np.bincount(owner[again], minlength=n)
    dup_chars = np.bincount(owner[again], (inked[line_ends] - inked[line_starts])[again], minlength=n)

    sums = prefix_sums(span_hash(prefix_sums(data), starts, ends))
    share = lambda part, whole: part / np.maximum(whole, 1)
    out = [
        np.diff(firsts),
        word_chars,
        np.diff(np.r_[0, np.cumsum(IS_SYMBOL[data])][bounds]),
        dup_lines,
        total(_repeated_words(sums, firsts, 3), firsts),
        share(dup_chars, np.diff(inked[bounds])),
    ]
    return out + [share(total(size * _repeated_words(sums, firsts, k), firsts), word_chars) for k in lengths]


def _measure(lengths: tuple[int, ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = [c.split()[0] for c in _DDL.split(", ")] + [f"share_{k}" for k in lengths]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in blocks(batch, "text"):
                columns = measure_block(data, bounds, lengths)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("text_hash"), *map(pa.array, columns)], names)

    return run


def measure_quality(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    max_ngram_share: Mapping[int, float] = MAX_NGRAM_SHARE,
    max_line_share: float = MAX_LINE_SHARE,
    max_symbols_per_word: float = MAX_SYMBOLS_PER_WORD,
) -> DataFrame:
    """Measure every document and decide whether to keep it.

    Needs the columns ``doc_id`` and ``text`` and ignores others.  Returns one row per
    input row: ``doc_id`` and ``text_hash`` (``xxhash64(text)``); counts of words, their characters, symbols, repeated lines and words in
    repeated 3-grams; ``base_failed`` (too short, or over half of the words repeat);
    the shares of characters in repeated n-grams and lines; and ``kept``.  A null or
    empty text has no words and is not kept.
    """
    lengths = tuple(max_ngram_share)
    shares = "".join(f", share_{k} double" for k in lengths)
    texts = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    found = texts.mapInArrow(_measure(lengths), _DDL + shares)
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    fine = (F.col("line_share") <= max_line_share) & (F.col("n_symbols") <= max_symbols_per_word * F.col("n_words"))
    for k, most in max_ngram_share.items():
        fine &= F.col(f"share_{k}") <= most
    return found.withColumn("base_failed", base_failed).withColumn("kept", ~F.col("base_failed") & fine)
