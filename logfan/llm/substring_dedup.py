"""Remove passages that occurred earlier in the corpus, with suffix automata.

A word goes if any window of ``length`` words that covers it also starts earlier: in a
document with a smaller id, or before it in the same document.  ``repeats`` cuts the
repeated material of the corpus into shards; each shard streams its pieces, earliest
first, through a suffix automaton of what came before, and reads off how long a match
ends at each word (the matching statistics).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfan.llm.buffers import IS_SPACE, blocks, covered, words
from logfan.llm.repeats import GROUP_PIECES, NO_ID, Unit, kept_values, keyed, repeated_spans, with_spans


class SuffixAutomaton:
    """All substrings of a growing token sequence; ``extend`` tells what occurred before."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.last = 0

    def extend(self, token: int) -> int:
        """Append ``token``; length of the longest suffix that also ends at an earlier position."""
        nexts, link, length = self.next, self.link, self.length
        new = len(nexts)
        nexts.append({})
        length.append(length[self.last] + 1)
        link.append(0)
        state = self.last
        while state >= 0 and token not in nexts[state]:
            nexts[state][token] = new
            state = link[state]
        self.last = new
        if state < 0:
            return 0
        target = nexts[state][token]
        if length[target] != length[state] + 1:
            copy = len(nexts)
            nexts.append(nexts[target].copy())
            length.append(length[state] + 1)
            link.append(link[target])
            link[target] = copy
            while state >= 0 and nexts[state].get(token) == target:
                nexts[state][token] = copy
                state = link[state]
            target = copy
        link[new] = target
        return length[target]


def seen_windows(group: np.ndarray, values: np.ndarray, ends: np.ndarray, at: np.ndarray, piece: np.ndarray, length: int) -> np.ndarray:
    """Which windows occurred in an earlier piece of their group, or before in the same piece."""
    tokens = values.tolist()
    matched = np.zeros(len(tokens), np.int64)
    automaton, current, begin = SuffixAutomaton(), None, 0
    for k, (key, end) in enumerate(zip(group.tolist(), ends.tolist(), strict=True)):
        if key != current:
            automaton, current = SuffixAutomaton(), key
        else:
            automaton.extend(-k - 1)  # no other token is negative, so no match crosses pieces
        matched[begin:end] = [automaton.extend(token) for token in tokens[begin:end]]
        begin = end
    return matched[at + length - 1] >= length


def _drop_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, bounds in blocks(batch, "text"):
            starts, ends, firsts = words(data, bounds, ~IS_SPACE[data])
            keep = kept_values(rows, firsts)
            left = np.r_[0, np.cumsum(keep)][firsts]
            begins, stops = starts[keep], ends[keep].copy()
            owner = np.repeat(np.arange(rows.num_rows), np.diff(left))
            inner = np.r_[owner[1:] == owner[:-1], False] if len(owner) else np.zeros(0, bool)
            data = data.copy()
            data[stops[inner]] = 0x20  # the one space after a word that another word follows
            stops[inner] += 1
            chosen = covered(len(data), begins, stops)
            offsets = np.r_[0, np.cumsum(chosen)][bounds].astype(np.int32)
            kept = pa.Array.from_buffers(pa.string(), rows.num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(data[chosen])])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc"), pa.array(np.diff(firsts)), pa.array(np.diff(firsts) - np.diff(left)), kept],
                ["doc_id", "n_words", "n_removed", "kept"],
            )


def drop_repeated_passages(documents: DataFrame, length: int = 20, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Remove every word covered by a window of ``length`` words that also starts earlier.

    Needs the columns ``doc_id`` and ``text`` and ignores others.  Returns one row per
    document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words
    joined by one space.  Words are runs of anything but ASCII white space; case counts.
    Windows are judged on the input.  A null text has no words, a null id comes before
    all others, and rows equal in id and text count as one document, so neither is an
    earlier copy of the other.
    """
    texts = keyed(documents)
    spans = repeated_spans(texts, Unit(by_word=True, length=length), True, seen_windows, group_pieces)
    return (
        with_spans(texts, spans)
        .select("doc", "text", "starts", "ends")
        .mapInArrow(_drop_words, "doc_id long, n_words long, n_removed long, kept string")
        .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
    )
