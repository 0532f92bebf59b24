"""Find sources whose vocabulary differs from that of their language.

Texts of one language come from many sources.  ``audit_sources`` measures how far each pair
of sources of a language lies apart, and which terms a source uses most above the language's
average: signs of boilerplate, of a wrong language label or of a narrow subject.

Terms are counted once, in one pass over the texts.  Distances between sources are summed
over blocks of terms, each a small matrix.  The top terms of a source come from skybands: a
term can only be among the first k if fewer than k others have at least its count in the
source, at most its count in the language and an earlier text.  Each partition keeps only
such terms, the survivors of all partitions are reduced once more, and the rest is ranked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logfan.llm.buffers import LOWER, blocks, prefix_sums, span_hash, strings_at, words
from logfan.sources.work import checkpoint_frame

#: ASCII letters and every byte of a non-ASCII character.
IS_TERM = np.zeros(256, bool)
IS_TERM[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
GROUP = ["lang", "source"]
#: Fewest and most terms times sources that one task compares at once.
MATRIX_CELLS = (1 << 16, 1 << 22)
#: Terms that are compared at once with those kept so far.
SKYBAND_ROWS = 512


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, bounds in blocks(batch, "text", 1 << 22):
            langs, sources = (rows.column(c).dictionary_encode() for c in GROUP)
            group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
            data = LOWER[data]
            starts, ends, first = words(data, bounds, IS_TERM[data])
            _, example, term = np.unique(span_hash(prefix_sums(data), starts, ends), return_index=True, return_inverse=True)
            n_terms = max(1, len(example))
            owner = np.repeat(np.arange(rows.num_rows), np.diff(first))
            used, times = np.unique(owner * n_terms + term, return_counts=True)  # once for each document and term
            cells, cell = np.unique(group[used // n_terms] * n_terms + used % n_terms, return_inverse=True)
            at = example[cells % n_terms]
            seen = np.unique(group)  # a group without terms counts too
            of = np.r_[cells // n_terms, seen]
            none = np.zeros(len(seen), np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    langs.dictionary.take(pa.array(of // len(sources.dictionary))),
                    sources.dictionary.take(pa.array(of % len(sources.dictionary))),
                    pa.concat_arrays([strings_at(data, starts[at], ends[at]), pa.array([""] * len(seen), pa.string())]),
                    pa.array(np.r_[np.bincount(cell, times, len(cells)).astype(np.int64), none]),
                    pa.array(np.r_[np.bincount(cell, minlength=len(cells)), none]),
                ],
                [*GROUP, "term", "n", "docs"],
            )


def count_terms(documents: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each term, and its documents ``docs``, for each language and source.

    Every language and source that occurs also has a row with an empty term and no count.
    """
    texts = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", *GROUP)))
    found = texts.mapInArrow(_count, "lang string, source string, term string, n long, docs long")
    return found.groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _share(n: Column, total: Column, n_terms: Column) -> Column:
    """Smoothed share of a count in all counts, in parts of a billion.

    The billion is multiplied in two steps, with the remainder of the first carried into the
    second, which is exact in 64 bits for up to 10^14 occurrences.
    """
    first, second = F.lit(31_250).cast("long"), F.lit(32_000).cast("long")
    whole, scaled = F.greatest(total + 2 * n_terms, F.lit(1)), (n + 2) * first
    return 1 + _div(scaled, whole) * second + _div(scaled % whole * second, whole)


def _distances(key: tuple, table: pa.Table) -> pa.Table:
    """Distance of each pair of sources over the terms of one block, the earlier source first."""
    term = table.column("term").combine_chunks()
    plain = table.filter(pc.is_null(term)).sort_by("source")  # what an unused term counts in each source
    cells = table.filter(pc.is_valid(term))
    names = plain.column("source").combine_chunks()
    source = pc.index_in(cells.column("source"), names).to_numpy()
    row = cells.column("term").combine_chunks().dictionary_encode()
    share = np.tile(plain.column("p").to_numpy().astype(np.uint64), (len(row.dictionary), 1))
    share[row.indices.to_numpy(), source] = cells.column("p").to_numpy()
    first, second, value = [], [], []
    for k in range(len(names) - 1):
        p, q = share[:, k : k + 1], share[:, k + 1 :]
        gap = np.maximum(p, q) - np.minimum(p, q)
        value.append((gap * gap // (p + q)).sum(axis=0))
        first.append(np.full(len(names) - 1 - k, k))
        second.append(np.arange(k + 1, len(names)))
    join = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts]).astype(np.int64)
    pairs = [names.take(pa.array(join(first))), names.take(pa.array(join(second))), pa.array(join(value))]
    langs = pa.array([key[0].as_py()] * len(pairs[2]), pa.string())
    return pa.table([langs, *pairs], ["lang", "source", "item", "value"])


def _skyband(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keeps the terms that fewer than ``k`` others of their source dominate.

    Rows arrive in order of source, count (highest first), count in the language (lowest
    first) and term, so whatever dominates a term came before it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, counts, terms = None, np.zeros(0, np.int64), pa.array([], pa.string())
        for batch in batches:
            codes = [batch.column(c).dictionary_encode().indices.to_numpy() for c in GROUP]
            changed = np.flatnonzero((np.diff(codes[0]) != 0) | (np.diff(codes[1]) != 0)) + 1
            cuts = np.unique(np.r_[changed, np.arange(0, batch.num_rows, SKYBAND_ROWS), batch.num_rows])
            for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                rows = batch.slice(start, end - start)
                this = tuple(rows.column(c)[0].as_py() for c in GROUP)
                if this != group:
                    group, counts, terms = this, counts[:0], terms[:0]
                old = len(counts)
                counts = np.r_[counts, rows.column("lang_n").to_numpy()]
                terms = pa.concat_arrays([terms, rows.column("term")])
                place = pc.rank(terms, tiebreaker="dense").to_numpy()
                earlier = np.arange(len(counts)) < np.arange(old, len(counts))[:, None]
                dominates = (counts <= counts[old:, None]) & (place < place[old:, None]) & earlier
                kept = dominates.sum(axis=1) < k
                both = np.r_[np.ones(old, bool), kept]
                counts, terms = counts[both], terms.filter(pa.array(both))
                yield rows.filter(pa.array(kept))

    return run


def top_terms(shares: DataFrame, top: int) -> DataFrame:
    """The ``top`` terms of each source that exceed their share ``q`` in the language most."""
    p, q = F.col("p"), F.col("q")
    value = _div((p - q) * (p - q), p + q).alias("value")
    above = shares.where("p > q").select(*GROUP, "term", "n", "lang_n", value)
    order = [*GROUP, F.desc("n"), "lang_n", "term"]

    def reduce(terms: DataFrame) -> DataFrame:
        return terms.sortWithinPartitions(*order).mapInArrow(_skyband(top), above.schema)

    found = reduce(reduce(above).repartition(*GROUP))
    place = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "term"))
    return found.select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), "value", place.alias("rank")).where(
        F.col("rank") <= top
    )


def source_distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """The distance of each source to every other source of its language, the farthest first."""
    sources = groups.groupBy("lang").agg(F.count("*").alias("n_sources"))
    n_sources = F.col("n_sources")
    cells = F.greatest(F.lit(MATRIX_CELLS[0]), F.least(F.lit(MATRIX_CELLS[1]), n_sources * n_sources))
    sized = groups.join(sources, "lang").withColumn("blocks", 1 + _div(F.col("n_terms") * n_sources, cells))
    cells = shares.join(sized.select(*GROUP, "blocks"), GROUP).select(
        "lang", F.pmod(F.xxhash64("term"), F.col("blocks")).alias("block"), "source", "term", "p"
    )
    unused = sized.select(
        "lang",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
        "source",
        F.lit(None).cast("string").alias("term"),
        _share(F.lit(0), F.col("total"), F.col("n_terms")).alias("p"),
    )
    sums = cells.unionByName(unused).groupBy("lang", "block").applyInArrow(_distances, "lang string, source string, item string, value long")
    sums = sums.groupBy(*GROUP, "item").agg(F.sum("value").alias("value"))
    ways = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    both = sums.select("lang", "value", F.inline(ways))
    place = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item"))
    return both.select(*GROUP, F.lit("pair").alias("part"), "item", "value", place.alias("rank"))


def audit_sources(documents: DataFrame, min_documents: int = 10, top: int = 10) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that set each one apart.

    Needs the columns ``text``, ``lang`` and ``source``; others are ignored, and null reads as
    an empty text.  A language's vocabulary is its terms (letters, with A-Z lower-cased) in at
    least ``min_documents`` of its documents.  A term's share is 1 + floor(10^9 (count + 2) /
    (N + 2V)), with V terms in the vocabulary and N occurrences of them, and two shares p and
    q lie floor((p - q)^2 / (p + q)) apart.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  Part ``pair`` lists
    every other source of the language with its distance over the whole vocabulary; it is 0 if
    there is none.  Part ``term`` lists the ``top`` terms that the source uses more than its
    language does.  Equal values rank by text.  An empty table gives no rows.
    """
    over = Window.partitionBy("lang", "term")
    counted = count_terms(documents).withColumns({"lang_n": F.sum("n").over(over), "lang_docs": F.sum("docs").over(over)})
    counted = checkpoint_frame(counted.where((F.col("term") == "") | (F.col("lang_docs") >= min_documents)).drop("docs", "lang_docs"))
    kept = counted.where("term <> ''")
    sizes = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_distinct("term").alias("n_terms"))
    totals = kept.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    groups = counted.where("term = ''").select(*GROUP).join(totals, GROUP, "left").join(sizes, "lang", "left").na.fill(0)
    groups = checkpoint_frame(groups)  # one row for each source of a language
    shares = kept.join(groups, GROUP).select(
        *GROUP,
        "term",
        "n",
        "lang_n",
        _share(F.col("n"), F.col("total"), F.col("n_terms")).alias("p"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms")).alias("q"),
    )
    return source_distances(shares, groups).unionByName(top_terms(shares, top))
