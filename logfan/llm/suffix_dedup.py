"""Remove text that occurs anywhere else in the corpus, by sorting hashes of suffixes.

A byte goes if any string of ``length`` bytes that covers it also starts at another
position, in the same document or in another.  ``repeats`` deals candidate suffixes
out to buckets by a hash of their content; here a bucket's suffixes are sorted by the
hash of their first part, then within ties by that of the next, and neighbours that are
still tied at the full length repeat each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfan.llm.buffers import blocks, mix, prefix_sums, span_hash
from logfan.llm.repeats import GROUP_PIECES, NO_ID, Unit, kept_values, keyed, repeated_spans, with_spans

SORT_TOKENS = 4


def tied_suffixes(group: np.ndarray, values: np.ndarray, ends: np.ndarray, at: np.ndarray, piece: np.ndarray, length: int) -> np.ndarray:
    """Which suffixes share their first ``length`` values with another one of their group."""
    sums = prefix_sums(values)
    cuts = np.linspace(0, length, min(SORT_TOKENS, length) + 1).astype(np.int64)
    live, run = np.arange(len(at)), group[piece].view(np.uint64)
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        if not len(live):
            break
        key = mix(run * np.uint64(0x9E3779B97F4A7C15) + span_hash(sums, at[live] + a, at[live] + b))
        order = np.argsort(key)
        key = key[order]
        same = key[1:] == key[:-1]
        tied = np.r_[False, same] | np.r_[same, False]
        live, run = live[order][tied], key[tied]
    hit = np.zeros(len(at), bool)
    hit[live] = True
    return hit


def _drop_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, bounds in blocks(batch, "text"):
            keep = kept_values(rows, bounds)
            left = np.r_[0, np.cumsum(keep)][bounds]
            edge = np.zeros(len(keep) + 1, np.int64)
            begins = ~keep
            begins[1:] &= keep[:-1]
            first = bounds[:-1][np.diff(bounds) > 0]
            begins[first] = ~keep[first]
            np.cumsum(begins, out=edge[1:])
            body = data[keep]
            kept = pa.Array.from_buffers(
                pa.binary(), rows.num_rows, [None, pa.py_buffer(left.astype(np.int32)), pa.py_buffer(body)]
            )
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc"), pa.array(np.diff(bounds)), pa.array(np.diff(bounds) - np.diff(left)), pa.array(np.diff(edge[bounds])), kept],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )


def drop_repeated_bytes(documents: DataFrame, length: int = 400, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere.

    Needs the columns ``doc_id`` and ``text`` and ignores others.  Returns one row per
    document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs)
    and ``kept``, the bytes left over as binary, because a cut may fall inside a
    character.  Strings are judged on the input and never cross documents.  A null text
    is empty, texts shorter than ``length`` stay whole, all copies of a text go (none is
    kept as the original), and a repeated row counts as another copy.
    """
    texts = keyed(documents)
    spans = repeated_spans(texts, Unit(by_word=False, length=length), False, tied_suffixes, group_pieces)
    return (
        with_spans(texts, spans)
        .select("doc", "text", "starts", "ends")
        .mapInArrow(_drop_spans, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
        .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
    )
