"""Find benchmark text in training documents with a prefix-filtered join.

Each benchmark item is cut into windows of ``length`` words.  A document can hold a
window only if it holds every word shingle of it, so it is enough to look for the
window's rarest shingle, its prefix:

1. count the items' shingles over the whole corpus and order each window's by rarity;
2. join documents and windows on the rarest shingle;
3. drop candidates whose window would stick out of the document, and compare all words
   of the window with the document's words at that place.

Documents first drop shingles that no window asks for.  They test a bitmap of fixed size,
so what tasks receive stays bounded whatever the size of the benchmark; a full bitmap
only lets more rows into the join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfan.llm.buffers import IS_WORD, LOWER, blocks, prefix_sums, ranges, signed, span_hash, words
from logfan.llm.repeats import NO_ID, keyed
from logfan.sources.work import checkpoint_frame

SHINGLE = 3
FILTER_BITS = 22


def _word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = LOWER[data]
    starts, ends, firsts = words(data, bounds, IS_WORD[data])
    return span_hash(prefix_sums(data), starts, ends), firsts


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)), signed(values))


def _cut_windows(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each item's windows as word hashes, with the hashes of their shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in blocks(batch, "text"):
                hashes, firsts = _word_hashes(data, bounds)
                n_words = np.diff(firsts)
                begin, owner = ranges(firsts[:-1], np.where(n_words > 0, np.maximum(1, n_words - length + 1), 0))
                size = np.minimum(length, n_words[owner])
                sums = prefix_sums(hashes)
                gram = np.minimum(SHINGLE, size)
                start, window = ranges(begin, size - gram + 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("item_id").take(pa.array(owner)),
                        _lists(hashes[ranges(begin, size)[0]], size),
                        _lists(span_hash(sums, start, start + gram[window]), size - gram + 1),
                    ],
                    ["item_id", "window", "shingles"],
                )

    return run


def _bitmap(shingles: DataFrame) -> np.ndarray:
    """A bit for each value that some shingle's low bits have."""
    slot = F.col("shingle").bitwiseAND((1 << FILTER_BITS) - 1)
    cells = shingles.select(F.shiftright(slot, 5).alias("cell"), F.expr("shiftleft(1L, int(shingle & 31))").alias("bit"))
    out = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    for row in cells.groupBy("cell").agg(F.bit_or("bit").alias("bits")).collect():  # one row for each cell at most
        out[row.cell] = row.bits
    return np.unpackbits(out.view(np.uint8), bitorder="little").astype(bool)


def _shingles(hashes: np.ndarray, firsts: np.ndarray, sizes: list[int], wanted: np.ndarray):
    """Positions, documents and hashes of a block's shingles that may be wanted."""
    sums = prefix_sums(hashes)
    for size in sizes:
        at, owner = ranges(firsts[:-1], np.maximum(0, np.diff(firsts) - size + 1))
        values = span_hash(sums, at, at + size)
        hit = wanted[(values & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)]
        yield at[hit], owner[hit], values[hit], size


def _count_shingles(sizes: list[int], wanted) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds in blocks(batch, "text"):
                for _, _, values, _ in _shingles(*_word_hashes(data, bounds), sizes, wanted.value):
                    values, n = np.unique(values, return_counts=True)
                    yield pa.RecordBatch.from_arrays([signed(values), pa.array(n)], ["shingle", "n"])

    return run


_PLACE_DDL = "doc long, tag long, n_words long, shingle long, place long, lead int, around array<long>"


def _find_places(sizes: list[int], wanted, length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A row for each document, and one for each wanted shingle with the words around it."""
    names = [c.split()[0] for c in _PLACE_DDL.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in blocks(batch, "text"):
                hashes, firsts = _word_hashes(data, bounds)
                n_words = np.diff(firsts)
                rest = [pa.nulls(rows.num_rows, kind) for kind in (pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([rows.column("doc"), rows.column("tag"), pa.array(n_words), *rest], names)
                for at, owner, values, size in _shingles(hashes, firsts, sizes, wanted.value):
                    # A shingle shorter than SHINGLE is a whole window, so its own words are enough.
                    reach = length - 1 if size == SHINGLE else 0
                    first = np.maximum(at - reach, firsts[owner])
                    counts = np.minimum(at + size + reach, firsts[owner + 1]) - first
                    of = pa.array(owner)
                    yield pa.RecordBatch.from_arrays(
                        [
                            rows.column("doc").take(of),
                            rows.column("tag").take(of),
                            pa.array(n_words[owner]),
                            signed(values),
                            pa.array(at - firsts[owner]),
                            pa.array((at - first).astype(np.int32)),
                            _lists(hashes[ranges(first, counts)[0]], counts),
                        ],
                        names,
                    )

    return run


def find_contamination(documents: DataFrame, benchmark: DataFrame, length: int = 13, one_in: int = 20) -> DataFrame:
    """Which words of each document lie in a window of a benchmark item.

    Needs ``doc_id`` and ``text`` of ``documents`` and ``item_id`` and ``text`` of
    ``benchmark``, and ignores other columns.  Returns one row per document: ``doc_id``,
    ``n_words``, ``n_hit`` (words inside a window), ``items`` (sorted ids, as text, of the
    items with a window here), ``text_hash`` (``xxhash64(text)``) and ``contaminated`` (at least
    one in ``one_in`` words is hit).  Words are runs of ASCII letters and digits and non-ASCII characters, A-Z in
    lower case.  An item shorter than a window is one window; items and documents without
    words match nothing.  An item without an id marks words but is not listed, and rows
    equal in id and text give one row each with the same result.
    """
    context = documents.sparkSession.sparkContext
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    windows = items.mapInArrow(_cut_windows(length), "item_id string, window array<long>, shingles array<long>")
    windows = checkpoint_frame(windows.distinct())
    gram = F.least(F.size("window"), F.lit(SHINGLE))
    sizes = sorted(row[0] for row in windows.select(gram).distinct().collect())
    texts = keyed(documents)

    wanted = context.broadcast(_bitmap(windows.select(F.explode("shingles").alias("shingle"))))
    counts = texts.select("text").mapInArrow(_count_shingles(sizes, wanted), "shingle long, n long")
    listed = windows.select("item_id", "window", F.posexplode("shingles").alias("offset", "shingle"))
    prefixes = checkpoint_frame(
        listed.join(counts.groupBy("shingle").agg(F.sum("n").alias("n")), "shingle")
        .groupBy("item_id", "window")
        .agg(F.min(F.struct("n", "offset", "shingle")).alias("rarest"), F.count("*").alias("found"))
        .where(F.col("found") == F.size("window") - gram + 1)  # else no document has all shingles
        .select("item_id", "window", "rarest.offset", "rarest.shingle")
    )

    wanted = context.broadcast(_bitmap(prefixes.select("shingle")))
    places = checkpoint_frame(texts.mapInArrow(_find_places(sizes, wanted, length), _PLACE_DDL))
    begin = F.col("lead") - F.col("offset")
    fits = (begin >= 0) & (begin + F.size("window") <= F.size("around"))
    equal = F.slice("around", F.greatest(begin, F.lit(0)) + 1, F.size("window")) == F.col("window")
    start = F.col("place") - F.col("offset")
    hits = (
        places.join(prefixes, "shingle")
        .where(fits & equal)
        .groupBy("doc", "tag")
        .agg(
            F.collect_set(F.struct(start.alias("start"), (start + F.size("window")).alias("end"))).alias("spans"),
            F.array_sort(F.collect_set("item_id")).alias("items"),
        )
    )
    n_hit = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto")),
        lambda sum_, span: F.struct(
            (sum_.n + F.greatest(F.lit(0), span.end - F.greatest(span.start, sum_.upto))).alias("n"),
            F.greatest(sum_.upto, span.end).alias("upto"),
        ),
        lambda sum_: sum_.n,
    )
    return (
        places.where("shingle IS NULL")
        .select("doc", "tag", "n_words")
        .join(hits, ["doc", "tag"], "left")
        .select(
            F.nullif("doc", F.lit(NO_ID)).alias("doc_id"),
            "n_words",
            F.coalesce(n_hit, F.lit(0)).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            F.col("tag").alias("text_hash"),
        )
        .withColumn("contaminated", (F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words")))
    )
