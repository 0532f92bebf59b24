"""Remove lines that repeat an earlier line of the corpus, exactly or up to one word.

Two lines are near copies if one becomes the other by changing, adding or dropping one
word.  Each line is looked up by its deletion neighbourhood, the hashes of the line with
one word left out:

* lines that differ in one word are equal without it, at the same position;
* a line with one word more is equal to the other line once that word is left out.

The key of a variant includes its kind and the position, so equal keys are one edit
apart and the edit distance needs no further check.  Only the earliest line of each key
is passed on, never pairs, so a template line with countless fillings costs one row each.

Variants multiply the corpus, so they are made only for lines with a possible partner: one
edit leaves the beginning or the end of a line as it is, and a line whose beginning and end
occur in no other line has no near copy.  If only its beginning occurs elsewhere, the edit
lies behind it, and those words stay in every variant; likewise for the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logfan.llm.buffers import (
    IS_SPACE,
    blocks,
    lines,
    mix,
    prefix_sums,
    ranges,
    signed,
    span_hash,
    span_hash_without,
    words,
)
from logfan.llm.repeats import NO_ID, join_groups, kept_values, with_spans
from logfan.sources.work import checkpoint_frame

MIN_WORDS = 8
_LINE_DDL = "doc long, tag long, start int, end int, whole long"
_VARIANT_DDL = "doc long, tag long, start int, end int, role int, variant long"
SAME_PLACE, WHOLE, SHORTENED = 0, 1, 2


def _salted(values: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """Keys that differ between salts for equal values."""
    return mix(values + np.asarray(salt).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def common_end(n_words: np.ndarray) -> np.ndarray:
    """How many words at the beginning or the end two near copies share; equal for most neighbouring lengths."""
    step = np.floor(np.log(np.maximum(n_words, 2)) / np.log(1.5) + 1e-9)
    return np.maximum(1, np.ceil(1.5**step - 1e-6).astype(np.int64) // 2)


def _line_words(data: np.ndarray, bounds: np.ndarray):
    space = IS_SPACE[data]
    starts, ends, _ = words(data, bounds, ~space)
    begin, end, owner = lines(data, bounds, space)
    sums = prefix_sums(span_hash(prefix_sums(data), starts, ends))
    return begin, end, owner, sums, np.searchsorted(starts, begin), np.searchsorted(starts, end)


def _end_keys(sums: np.ndarray, first: np.ndarray, last: np.ndarray, min_words: int) -> pa.Array:
    """Keys of each line's beginning (even places) and end (odd ones); none for a short line."""
    n = last - first
    own, shorter = common_end(n), common_end(n - 1)
    keys, used = [], []
    for size, here in ((own, n >= min_words), (shorter, (n > min_words) & (shorter != own))):
        size = np.minimum(size, n)
        keys += [_salted(span_hash(sums, first, first + size), 1), _salted(span_hash(sums, last - size, last), 2)]
        used += [here, here]
    values, used = np.stack(keys, axis=1), np.stack(used, axis=1)
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(used.sum(axis=1))].astype(np.int32)), signed(values[used]))


def _find_lines(min_words: int | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """All lines; with ``min_words`` also the keys of the ends of those that can have near copies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in blocks(batch, "text"):
                begin, end, owner, sums, first, last = _line_words(data, bounds)
                of = pa.array(owner)
                columns = {
                    "doc": rows.column("doc").take(of),
                    "tag": rows.column("tag").take(of),
                    "start": pa.array((begin - bounds[owner]).astype(np.int32)),
                    "end": pa.array((end - bounds[owner]).astype(np.int32)),
                    "whole": signed(span_hash(sums, first, last)),
                }
                if min_words is not None:
                    columns["ends_of"] = _end_keys(sums, first, last, min_words)
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return run


def _make_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The deletion neighbourhood of the listed lines."""
    for batch in batches:
        batch = batch.filter(batch.column("chosen").is_valid())
        for rows, data, bounds in blocks(batch, "text"):
            begin, end, owner, sums, first, last = _line_words(data, bounds)
            chosen = rows.column("chosen")
            lengths = chosen.value_lengths().to_numpy(zero_copy_only=False)
            chosen = chosen.flatten()
            wanted = np.repeat(bounds[:-1], lengths) + chosen.field("start").to_numpy()
            behind = np.isin(begin, wanted[chosen.field("side").to_numpy() == 0])
            before = np.isin(begin, wanted[chosen.field("side").to_numpy() == 1])
            here = behind | before
            begin, end, owner, first, last, behind, before = (x[here] for x in (begin, end, owner, first, last, behind, before))
            n = last - first
            same = np.minimum(common_end(n), common_end(n - 1))
            edit = first + np.where(before, 0, same)
            at, line = ranges(edit, last - np.where(behind, 0, same) - edit)
            place = at - first[line]
            rest = span_hash_without(sums, first[line], last[line], at)
            line = np.r_[line, np.arange(len(n)), line]
            variant = np.r_[_salted(rest, place + 1), span_hash(sums, first, last), rest]
            role = np.repeat(np.array([SAME_PLACE, WHOLE, SHORTENED], np.int32), [len(at), len(n), len(at)])
            of = pa.array(owner[line])
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc").take(of),
                    rows.column("tag").take(of),
                    pa.array((begin - bounds[owner])[line].astype(np.int32)),
                    pa.array((end - bounds[owner])[line].astype(np.int32)),
                    pa.array(role),
                    signed(variant),
                ],
                ["doc", "tag", "start", "end", "role", "variant"],
            )


def _drop_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, bounds in blocks(batch, "text"):
            keep = kept_values(rows, bounds)
            offsets = np.r_[0, np.cumsum(keep)][bounds].astype(np.int32)
            text = pa.Array.from_buffers(pa.string(), rows.num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(data[keep])])
            _, _, owner = lines(data, bounds, IS_SPACE[data])
            removed = rows.column("starts").value_lengths().fill_null(0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [text, pa.array(np.bincount(owner, minlength=rows.num_rows)), removed, rows.column("rest")],
                ["text", "n_lines", "n_removed", "rest"],
            )


def drop_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Documents without the lines that repeat an earlier line of the corpus.

    Needs the columns ``doc_id`` and ``text``.  Returns ``text`` (what is left), ``n_lines``
    and ``n_removed`` (lines with a word, before and removed) and ``rest``, a struct of all
    other columns, one row per input row.  Earlier means a smaller doc_id, or above in the
    same document.  Lines of ``min_words`` words or more also go if an earlier line differs
    by one word; shorter ones only if their words are equal.  White space does not count,
    lines without words stay, a null text becomes empty, a null id comes before all others,
    and rows equal in id and text count as one document.
    """
    rest = F.struct(*(F.col(f"`{c}`") for c in documents.columns if c != "text"))
    texts = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.xxhash64("text").alias("tag"), "text", rest.alias("rest")
    )
    place = F.struct("doc", "start")
    bare = texts.select("doc", "tag", "text")
    found = bare.mapInArrow(_find_lines(min_words), f"{_LINE_DDL}, ends_of array<long>")
    first = checkpoint_frame(
        found.groupBy("whole").agg(F.count("*").alias("n"), F.min(F.struct("doc", "start", "tag", "ends_of")).alias("first"))
    )
    copies = (
        bare.mapInArrow(_find_lines(), _LINE_DDL)
        .join(first.where("n > 1").select("whole", F.struct("first.doc", "first.start").alias("first")), "whole")
        .where(place > F.col("first"))
        .select("doc", "tag", "start", "end")
    )

    ends_of = first.select("first.doc", "first.tag", "first.start", F.posexplode("first.ends_of").alias("side", "key"))
    shared = ends_of.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    side = F.struct("start", (F.col("side") % 2).alias("side"))
    chosen = ends_of.join(shared, "key").groupBy("doc", "tag").agg(F.collect_set(side).alias("chosen"))
    # Takes all columns of ``texts``, as the join with the lines to drop does, so that Spark
    # shuffles the texts once for both.
    variants = texts.join(chosen, ["doc", "tag"], "left").mapInArrow(_make_variants, _VARIANT_DDL)
    same_place = F.col("role") == SAME_PLACE
    variants = variants.withColumn("same_place", same_place)
    earliest = (
        variants.groupBy("variant", "same_place")
        .agg(
            F.count("*").alias("n"),
            F.min(F.when(F.col("role") != SHORTENED, place)).alias("longer_sees"),
            F.min(F.when(F.col("role") != WHOLE, place)).alias("shorter_sees"),
        )
        .where("n > 1")
    )
    near = (
        join_groups(variants, earliest, "variant", "same_place")
        .where(place > F.when(F.col("role") == SHORTENED, F.col("longer_sees")).otherwise(F.col("shorter_sees")))
        .select("doc", "tag", "start", "end")
    )
    gone = copies.unionByName(near).distinct().withColumn("end", F.col("end") + 1)  # with the line feed
    schema = T.StructType(
        [
            T.StructField("text", T.StringType()),
            T.StructField("n_lines", T.LongType()),
            T.StructField("n_removed", T.LongType()),
            T.StructField("rest", texts.schema["rest"].dataType),
        ]
    )
    return with_spans(texts, gone).select("text", "starts", "ends", "rest").mapInArrow(_drop_lines, schema)
