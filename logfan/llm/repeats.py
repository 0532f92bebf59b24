"""Find every window of a given length that occurs more than once in a corpus.

Comparing all windows of a corpus would shuffle many times its size, so windows
are compared through *anchors*.  The anchor of a window is the position with the
smallest hash among the middle positions of the window.  It depends on the
window's content alone: equal windows have equal anchors, and neighbouring windows
mostly share one.  One row per anchor therefore stands for a run of windows:

``shared``   content that all windows of the run contain; equal windows have it equal
``whole``    hash of everything the run's windows cover
``start``    first window of the run, ``count`` how many windows there are

1. Runs whose ``shared`` content occurs once hold no repeated window.  They go.
2. Runs that are equal as a whole repeat each other in every window.
3. Of the different runs with the same shared content one piece each is compared
   window by window.  Pieces are range-partitioned by their shared content (Spark
   samples the splitters), and each bucket is compared locally.  A content with more
   than ``group_pieces`` different pieces is cut into several groups; what repeats across
   their boundaries is found by a grouping on the windows themselves.

So the size of what a task compares at once is bounded, whatever the number of copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logfan.llm.buffers import (
    BLOCK_BYTES,
    IS_SPACE,
    blocks,
    covered,
    prefix_sums,
    ranges,
    signed,
    span_hash,
    words,
)
from logfan.sources.work import checkpoint_frame

NO_ID = -(1 << 63)
_POSITION = np.uint64((1 << 31) - 1)
_RUN_DDL = "doc long, tag long, start int, count int, shared long, whole long"
_PIECE_DDL = "doc long, tag long, start int, count int, shared long, part int, piece binary"
GROUP_PIECES = 8192
#: Marks a group that holds all pieces of its content.
ALL = -1


class Unit(NamedTuple):
    """What windows are made of and how long they are."""

    by_word: bool
    length: int

    @property
    def reach(self) -> int:
        """How many middle positions of a window can be its anchor."""
        return max(1, self.length * 2 // 3)

    @property
    def low(self) -> int:
        return (self.length - self.reach) // 2

    def values(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The texts as numbers: their bytes, or one hash for each word."""
        if not self.by_word:
            return data, bounds
        starts, ends, bounds = words(data, bounds, ~IS_SPACE[data])
        return span_hash(prefix_sums(data), starts, ends), bounds


def keyed(documents: DataFrame) -> DataFrame:
    """Documents by id and a hash of the text, so rows that share an id stay apart.

    A null id sorts before all others; rows equal in id and text count as one document
    that occurs several times.
    """
    return documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.xxhash64("text").alias("tag"), "text"
    )


def _anchors(values: np.ndarray, starts: np.ndarray, unit: Unit) -> np.ndarray:
    """The anchor of each window."""
    spread = values.astype(np.uint64) + np.uint64(1)
    gram = spread.copy()
    for k in range(1, 2 if unit.by_word else 8):
        gram[:-k] = gram[:-k] * np.uint64(0x9E3779B97F4A7C15) + spread[k:]
    gram ^= gram >> np.uint64(29)
    gram *= np.uint64(0xD6E8FEB86659FD93)
    best = (gram & ~_POSITION) | np.arange(len(gram), dtype=np.uint64)
    have = 1
    while have < unit.reach:
        step = min(have, unit.reach - have)
        best = np.minimum(best[:-step], best[step:])
        have += step
    return (best[starts + unit.low] & _POSITION).astype(np.int64)


def window_runs(values: np.ndarray, bounds: np.ndarray, unit: Unit) -> tuple[np.ndarray, ...] | None:
    """Document, first window, number of windows, shared and whole hash of each anchor's run."""
    counts = np.maximum(0, np.diff(bounds) - unit.length + 1)
    starts, owner = ranges(bounds[:-1], counts)
    if not len(starts):
        return None
    anchors = _anchors(values, starts, unit)
    firsts = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])])
    lasts = np.r_[firsts[1:], len(starts)] - 1
    sums = prefix_sums(values)
    at, begin, end = anchors[firsts], starts[firsts], starts[lasts] + unit.length
    shared = span_hash(sums, at - unit.low, at - unit.low - unit.reach + 1 + unit.length)
    whole = span_hash(sums, begin, end) + (at - begin).astype(np.uint64)
    return owner[firsts], begin - bounds[owner[firsts]], lasts - firsts + 1, shared, whole


def _find_runs(unit: Unit) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in blocks(batch, "text"):
                found = window_runs(*unit.values(data, bounds), unit)
                if found is None:
                    continue
                owner, start, count, shared, whole = found
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc").take(pa.array(owner)),
                        rows.column("tag").take(pa.array(owner)),
                        pa.array(start.astype(np.int32)),
                        pa.array(count.astype(np.int32)),
                        signed(shared),
                        signed(whole),
                    ],
                    ["doc", "tag", "start", "count", "shared", "whole"],
                )

    return run


def _cut_pieces(unit: Unit) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut the listed runs out of their documents."""
    size = 8 if unit.by_word else 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("runs").is_valid())
            for rows, data, bounds in blocks(batch, "text"):
                values, bounds = unit.values(data, bounds)
                runs = rows.column("runs")
                of = pa.array(np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy(zero_copy_only=False)))
                runs = runs.flatten()
                start, count = (runs.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in (0, 1))
                lengths = (count + unit.length - 1) * size
                at, _ = ranges((bounds[of.to_numpy()] + start) * size, lengths)
                body = np.ascontiguousarray(values).view(np.uint8)[at]
                offsets = np.zeros(len(lengths) + 1, np.int32)
                np.cumsum(lengths, out=offsets[1:])
                piece = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(body)])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc").take(of), rows.column("tag").take(of), *(runs.field(k) for k in range(4)), piece],
                    ["doc", "tag", "start", "count", "shared", "part", "piece"],
                )

    return run


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted pieces in blocks of whole groups, without further copies of a piece (of rows equal in id and text)."""
    held: list[pa.RecordBatch] = []

    def joined() -> tuple[pa.RecordBatch, np.ndarray]:
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        changes = {c: np.r_[True, np.diff(rows.column(c).to_numpy()) != 0] for c in ("shared", "part", "doc", "start", "tag")}
        new = np.logical_or.reduce(list(changes.values()))
        return rows.filter(pa.array(new)), np.flatnonzero((changes["shared"] | changes["part"])[new])

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.nbytes for b in held) >= 4 * BLOCK_BYTES:
            rows, firsts = joined()
            if firsts[-1]:
                yield rows.slice(0, firsts[-1])
            held = [rows.slice(firsts[-1])]
    if held:
        yield joined()[0]


def _unpack(rows: pa.RecordBatch, unit: Unit) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Values of the pieces end to end, and each window's position, piece and offset in the piece."""
    column = rows.column("piece").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    body = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    values = np.frombuffer(body.tobytes(), np.uint64) if unit.by_word else body
    starts = (offsets[:-1] - offsets[0]) // (8 if unit.by_word else 1)
    at, piece = ranges(starts, rows.column("count").to_numpy().astype(np.int64))
    return values, at, piece, at - starts[piece]


#: Marks the repeated windows of whole groups: (group of each piece, values, end of each piece, window positions, piece of each window, length) -> mask.
Matcher = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]


def _match_inside(unit: Unit, matcher: Matcher):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches):
            values, at, piece, offset = _unpack(rows, unit)
            ends = np.cumsum(rows.column("count").to_numpy().astype(np.int64) + unit.length - 1)
            group = rows.column("shared").to_numpy() + rows.column("part").to_numpy()
            hit = matcher(group, values, ends, at, piece, unit.length)
            piece, offset = piece[hit], offset[hit]
            if not len(piece):
                continue
            first = np.flatnonzero(np.r_[True, piece[1:] != piece[:-1]])
            last = np.r_[first[1:], len(piece)] - 1
            of = pa.array(piece[first])
            start = rows.column("start").to_numpy()[piece[first]]
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc").take(of),
                    rows.column("tag").take(of),
                    pa.array((start + offset[first]).astype(np.int32)),
                    pa.array((start + offset[last] + unit.length).astype(np.int32)),
                ],
                ["doc", "tag", "start", "end"],
            )

    return run


def _cut_group_windows(unit: Unit):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches):
            values, at, piece, offset = _unpack(rows, unit)
            of = pa.array(piece)
            start = rows.column("start").take(of)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc").take(of),
                    rows.column("tag").take(of),
                    start,
                    pa.array((start.to_numpy() + offset).astype(np.int32)),
                    rows.column("shared").take(of),
                    signed(span_hash(prefix_sums(values), at, at + unit.length)),
                ],
                ["doc", "tag", "run", "start", "shared", "window"],
            )

    return run


def join_groups(rows: DataFrame, groups: DataFrame, *keys: str) -> DataFrame:
    """Join rows with an aggregate over ``keys``, the first of them a long.

    Spark can't split a hot key of a join while one side is still dealt out by the grouping.  The
    first key is therefore negated after it, so both sides are dealt out anew and can be split.
    """
    others = [F.col(c) for c in groups.columns if c not in keys]
    renamed = groups.select(F.bitwise_not(keys[0]).alias("_key_0"), *(F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys[1:], 1)), *others)
    same = F.bitwise_not(keys[0]) == F.col("_key_0")
    for i, key in enumerate(keys[1:], 1):
        same &= F.col(key) == F.col(f"_key_{i}")
    return rows.join(renamed, same).drop(*(f"_key_{i}" for i in range(len(keys))))


def merged(spans: DataFrame) -> DataFrame:
    """Spans ``doc, tag, start, end`` without overlaps: those of a document that overlap or touch become one."""
    in_order = Window.partitionBy("doc", "tag").orderBy("start")
    reach = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") > reach, F.lit(True)).cast("long")
    return (
        spans.withColumn("opens", opens)
        .withColumn("span", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc", "tag", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("span")
    )


def repeated_spans(
    documents: DataFrame, unit: Unit, keep_first: bool, matcher: Matcher, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """Ranges covered by repeated windows, as ``doc, tag, start, end`` in units of ``unit``.

    ``documents`` comes from ``keyed``.  A window counts as repeated if it occurs
    anywhere else or, with ``keep_first``, if it occurs earlier: in a document with a
    smaller id, or before it in the same one.  Ranges of one document neither overlap nor touch.
    """
    runs = documents.select("doc", "tag", "text").mapInArrow(_find_runs(unit), _RUN_DDL)
    place = F.struct("doc", "start")
    again = runs.groupBy("shared").agg(F.count("*").alias("n")).where("n > 1").select("shared")
    runs = checkpoint_frame(join_groups(runs, again, "shared"))
    alike = runs.groupBy("shared", "whole").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc", "start", "tag", "count")).alias("first")
    )

    def repeats(first: Column, copies: Column) -> Column:
        return (place > F.struct(first["doc"], first["start"])) if keep_first else copies > 1

    copies = (
        join_groups(runs, alike.where("copies > 1"), "shared", "whole")
        .where(repeats(F.col("first"), F.col("copies")))
        .select("doc", "tag", "start", (F.col("start") + F.col("count") + (unit.length - 1)).alias("end"))
    )

    # Only contents that occur in different surroundings need a look at single windows.
    several = alike.groupBy("shared").agg(F.count("*").alias("n")).where("n > 1")
    part = F.pmod(F.xxhash64("first.doc", "first.start"), F.ceil(F.col("n") / group_pieces)).cast("int")
    part = F.when(F.col("n") <= group_pieces, ALL).otherwise(part)
    listed = (
        alike.join(several, "shared")
        .groupBy(F.col("first.doc").alias("doc"), F.col("first.tag").alias("tag"))
        .agg(F.collect_list(F.struct("first.start", "first.count", "shared", part.alias("part"))).alias("runs"))
    )
    pieces = (
        documents.join(listed, ["doc", "tag"], "left")
        .select("doc", "tag", "text", "runs")
        .mapInArrow(_cut_pieces(unit), _PIECE_DDL)
        .repartitionByRange("shared", "part")
        .sortWithinPartitions("shared", "part", "doc", "start", "tag")
    )
    inside = pieces.mapInArrow(_match_inside(unit, matcher), "doc long, tag long, start int, end int")
    cut = pieces.where(F.col("part") != ALL).mapInArrow(
        _cut_group_windows(unit), "doc long, tag long, run int, start int, shared long, window long"
    )
    counted = cut.groupBy("shared", "window").agg(F.count("*").alias("copies"), F.min(place).alias("first")).where("copies > 1")
    across = (
        join_groups(cut, counted, "shared", "window")
        .where(repeats(F.col("first"), F.col("copies")))
        .groupBy("shared", "doc", "tag", "run")
        .agg(F.min("start").alias("start"), (F.max("start") + unit.length).cast("int").alias("end"))
        .select("doc", "tag", "start", "end")
    )
    return merged(copies.unionByName(inside).unionByName(across))


def with_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Each document with the starts and ends of its spans (null if it has none)."""
    listed = spans.groupBy("doc", "tag").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    return documents.join(listed, ["doc", "tag"], "left")


def kept_values(rows: pa.RecordBatch, bounds: np.ndarray) -> np.ndarray:
    """Which positions of a block's documents no span covers."""
    starts, ends = rows.column("starts"), rows.column("ends")
    lengths = starts.value_lengths().fill_null(0).to_numpy()
    base, limit = np.repeat(bounds[:-1], lengths), np.repeat(bounds[1:], lengths)
    return ~covered(int(bounds[-1]), base + starts.flatten().to_numpy(), np.minimum(limit, base + ends.flatten().to_numpy()))
