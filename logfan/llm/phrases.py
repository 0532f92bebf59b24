"""Mine phrases whose words occur together far more often than apart.

Phrases of several lengths are counted at once, by dynamic itemset counting.  The documents
are dealt into shards, which are scanned one after the other, in circles.  Single words are
counted from the first shard on.  As soon as both parts of a longer phrase (all but its last
and all but its first word) have reached the threshold, the phrase becomes active, at the
next shard and not only after a full pass.  A phrase is complete once all shards were scanned
since, and is dropped if it stayed below the threshold.

A task learns what is active from a table of fixed size, which maps a phrase's hash to the
scan in which it reached the threshold.  Two phrases may share an entry.  Then a phrase is
counted too early or for nothing, but always over one full circle, so no count is wrong.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logfan.llm.buffers import LOWER, blocks, flat, mix, prefix_sums, span_hash, strings_at, words
from logfan.sources.work import new_run_dir

SPACES = b" \t"
BREAKS = b".,;:!?\n\x0b\x0c\r"
IS_BREAK = np.zeros(256, bool)
IS_BREAK[list(BREAKS)] = True
IS_WORD = np.ones(256, bool)
IS_WORD[list(SPACES + BREAKS)] = False
STATE = "lang string, phrase string, n_words int, start int, n long, before long"


def _entry(codes: np.ndarray, langs: np.ndarray, size: int) -> np.ndarray:
    """Where phrases of a language are found in a table of ``size`` entries."""
    return (mix(codes ^ langs) % np.uint64(size)).astype(np.int64)


def _unsigned(column: pa.Array) -> np.ndarray:
    return column.to_numpy().astype(np.int64).view(np.uint64)


def _scan(table: Broadcast[np.ndarray], step: int, n_shards: int, longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the phrases that are active in this scan, for each few megabytes of text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached = table.value
        for batch in batches:
            for rows, data, bounds in blocks(batch, "text", 1 << 22):
                data = LOWER[data]
                starts, ends, first = words(data, bounds, IS_WORD[data])
                owner = np.repeat(np.arange(rows.num_rows), np.diff(first))
                # A phrase lies in one piece: no break and no document bound between its words.
                piece = np.cumsum(IS_BREAK[data])[starts] + owner
                # Keep the words and one space after each, so that equal phrases have equal bytes.
                used = IS_WORD[data]
                after = ends[(ends < len(data))]
                data[after] = np.where(used[after], data[after], 0x20)
                used[after] = True
                lengths, starts = ends - starts, np.r_[0, np.cumsum(used)][starts]
                data, ends = data[used], starts + lengths
                sums, langs = prefix_sums(data), _unsigned(rows.column("lang_code"))[owner]
                active, since = np.arange(len(starts)), np.zeros(len(starts), np.int64)
                for length in range(1, longest + 1):
                    codes = span_hash(sums, starts[active], ends[active + length - 1])
                    counted = since >= step - n_shards
                    _, example, n = np.unique(codes[counted] ^ langs[active[counted]], return_index=True, return_counts=True)
                    word = active[counted][example]
                    yield pa.RecordBatch.from_arrays(
                        [
                            rows.column("lang").take(pa.array(owner[word])),
                            strings_at(data, starts[word], ends[word + length - 1]),
                            pa.array(np.full(len(word), length, np.int32)),
                            pa.array((since[counted][example] + 1).astype(np.int32)),
                            pa.array(n),
                        ],
                        ["lang", "phrase", "n_words", "start", "n"],
                    )
                    # No earlier than its own parts: an entry may have been set by another phrase.
                    when = reached[_entry(codes, langs[active], len(reached))].astype(np.int64)
                    when = np.where(when > 0, np.maximum(when, since), 0)
                    follows = np.flatnonzero((when[:-1] > 0) & (when[1:] > 0) & (np.diff(active) == 1))
                    follows = follows[piece[active[follows]] == piece[active[follows] + length]]
                    since, active = np.maximum(when[follows], when[follows + 1]), active[follows]

    return run


def _entries(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = flat(batch.column("phrase"))
            codes = span_hash(prefix_sums(data), bounds[:-1], bounds[1:])
            entries = np.unique(_entry(codes, _unsigned(batch.column("lang_code")), size))
            yield pa.RecordBatch.from_arrays([pa.array(entries)], ["entry"])

    return run


def count_phrases(
    documents: DataFrame, min_count: int, longest: int = 5, n_shards: int = 4, table_size: int = 1 << 24
) -> DataFrame:
    """``lang``, ``phrase``, ``n_words`` and ``n`` of all phrases that occur ``min_count`` times or more.

    Phrases have up to ``longest`` words, joined by one space.  They are counted for each
    language, overlaps included.  A row with an empty phrase holds a language's word count.
    The table of active phrases, one byte for each of its ``table_size`` entries, is broadcast.
    """
    if n_shards * longest > np.iinfo(np.uint8).max:
        raise ValueError("too many scans for the table of active phrases")
    spark = documents.sparkSession
    folder = new_run_dir(spark, "phrases")
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    texts = documents.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_code"), "text")
    texts.withColumn("shard", F.monotonically_increasing_id() % n_shards).write.partitionBy("shard").parquet(f"{folder}/texts")
    shards = spark.read.schema("lang string, lang_code long, text string, shard int").parquet(f"{folder}/texts")

    reached = np.zeros(table_size, np.uint8)
    counted = totals = spark.createDataFrame([], STATE)
    step = last = 0
    while step < last + n_shards:
        step += 1
        table = spark.sparkContext.broadcast(reached)
        shard = shards.where(F.col("shard") == step % n_shards).drop("shard")
        found = shard.mapInArrow(_scan(table, step, n_shards, longest), "lang string, phrase string, n_words int, start int, n long")
        known = counted.drop("before").withColumn("before", F.col("n"))
        merged = known.unionByName(found.withColumn("before", F.lit(0).cast("long")))
        merged = merged.groupBy("lang", "phrase", "n_words", "start").agg(F.sum("n").alias("n"), F.sum("before").alias("before"))
        merged.write.parquet(f"{folder}/step={step}")
        merged = spark.read.schema(STATE).parquet(f"{folder}/step={step}")
        if step == n_shards:  # all words are complete, and rare ones still there
            totals = merged.where("n_words = 1").groupBy("lang").agg(F.sum("n").alias("n"))
            totals = totals.select("lang", F.lit("").alias("phrase"), F.lit(0).alias("n_words"), "n")
        counted = merged.where((F.col("n") >= min_count) | (F.col("start") > step - n_shards + 1))
        new = merged.where((F.col("n") >= min_count) & (F.col("before") < min_count) & (F.col("n_words") < longest))
        entries = new.select("phrase", F.xxhash64("lang").alias("lang_code")).mapInArrow(_entries(table_size), "entry long")
        entries = entries.distinct().toArrow().column("entry").to_numpy()  # at most one for each entry of the table
        table.destroy()
        if len(entries):
            reached, last = reached.copy(), step
            reached[entries[reached[entries] == 0]] = step
    return counted.where(F.col("n") >= min_count).select("lang", "phrase", "n_words", "n").unionByName(totals)


def find_collocations(
    documents: DataFrame, min_count: int = 100, top: int = 2000, longest: int = 5, n_shards: int = 4
) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their parts meet than by chance.

    Reads ``text`` and ``lang`` (null: ``und``); a null text is empty.  A-Z are lower-cased, and
    words are separated by spaces and tabs.  No phrase goes beyond a punctuation mark of
    ``.,;:!?`` or a line end.  A phrase of 2 to ``longest`` words with ``a`` >= ``min_count``
    occurrences is cut in two where ``score`` = floor(1000 a n / (l r)) is lowest, first at the
    smallest place; l and r count the two parts and n all words of the language.  Phrases
    that occur only inside one longer phrase are left out.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``, ranked by
    score, then a, then phrase.  Arithmetic is exact.  An empty table gives no rows.
    """
    counts = count_phrases(documents, min_count, longest, n_shards)
    totals = counts.where("n_words = 0").select("lang", F.col("n").alias("total"))
    counts = counts.where("n_words > 0")
    phrases = counts.where("n_words > 1").select("lang", "phrase", "n_words", F.col("n").alias("a"))

    def part(first: int | F.Column, length: F.Column) -> F.Column:
        return F.array_join(F.slice(F.split("phrase", " "), first, length), " ")

    shorter = F.explode(F.array(part(1, F.col("n_words") - 1), part(2, F.col("n_words") - 1))).alias("phrase")
    inner = phrases.where("n_words > 2").select("lang", "a", shorter)  # a longer phrase holds it just as often
    cut = F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k")
    cuts = phrases.join(inner, ["lang", "phrase", "a"], "left_anti").select("*", cut)
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, F.col("n_words") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    exact = lambda c: F.col(c).cast("decimal(18,0)")
    score = F.call_function("div", exact("a") * exact("total") * 1000, exact("l") * exact("r"))
    best = cuts.join(totals, "lang").groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    scored = best.select("lang", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # A language may hold most phrases: the best of each of its parts first, then the best of all.
    scored = scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(200)))
    scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return scored.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
