"""Identify the language of texts with multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of each language; only the summed counts reach the driver, a
table of fixed width for each language.  Languages are learned and scored in blocks.  Each
block's matrix of log probabilities is broadcast, and a task scores its documents by looking
up their n-grams in one of them.  Of every block a document keeps the best language and the
sum of probabilities, from which its posterior over all languages follows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from logfan.llm.buffers import LOWER, blocks, ranges
from logfan.llm.repeats import NO_ID

BINS = 1 << 14
GRAMS = (2, 3)
UNKNOWN = "und"
SMOOTHING = 0.5


class LanguageBlock(NamedTuple):
    languages: list[str]
    #: One row for each n-gram bin, one column for each language.
    log_share: np.ndarray
    log_prior: np.ndarray


def ngram_bins(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the document of every character n-gram of a block, by n-gram length."""
    data = LOWER[data]
    at = np.r_[0, np.cumsum((data & 0xC0) != 0x80)][bounds]
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    codes = codes.astype(np.uint64) + np.uint64(1)
    found, owners = [], []
    for n in GRAMS:
        start, owner = ranges(at[:-1], np.maximum(0, np.diff(at) - n + 1))
        value = np.full(len(start), n, np.uint64)
        for k in range(n):
            value = (value + codes[start + k]) * np.uint64(0x9E3779B97F4A7C15)
            value ^= value >> np.uint64(31)
        found.append((value >> np.uint64(7)) % np.uint64(BINS))
        owners.append(owner)
    return np.concatenate(found).astype(np.int64), np.concatenate(owners)


def _count(languages: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(languages) * BINS, np.int64)
        known = pa.array(languages, pa.string())
        for batch in batches:
            for rows, data, bounds in blocks(batch, "text", 1 << 18):
                label = pa.compute.index_in(rows.column("lang"), known).to_numpy(zero_copy_only=False).astype(np.int64)
                bins, owner = ngram_bins(data, bounds)
                total += np.bincount(label[owner] * BINS + bins, minlength=len(total))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    return run


def _learn(labelled: DataFrame, found: list[Row], n_documents: int) -> LanguageBlock:
    languages = [row["lang"] for row in found]
    counts = np.zeros(len(languages) * BINS)
    cells = labelled.where(F.col("lang").isin(languages)).mapInArrow(_count(languages), "cell long, n long")
    for row in cells.groupBy("cell").agg(F.sum("n").alias("n")).collect():  # at most one row for each cell
        counts[row.cell] = row.n
    counts = counts.reshape(len(languages), BINS) + SMOOTHING
    share = np.log(counts / counts.sum(axis=1, keepdims=True)).T.astype(np.float32)
    documents = np.array([row["count"] for row in found], float)
    return LanguageBlock(languages, np.ascontiguousarray(share), np.log(documents / n_documents))


def train(labelled: DataFrame, block_languages: int = 200) -> list[Broadcast[LanguageBlock]]:
    """Learn every language from all rows of ``labelled`` (``text``, ``lang``) that have both.

    The driver and each task hold one block at a time, at most ``block_languages`` times
    ``BINS`` numbers, however many languages there are.
    """
    labelled = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    found = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()  # one row for each language
    n_documents = sum(row["count"] for row in found)
    parts = (found[k : k + block_languages] for k in range(0, len(found), block_languages))
    return [labelled.sparkSession.sparkContext.broadcast(_learn(labelled, part, n_documents)) for part in parts]


def _has_letter(rows: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    lower = LOWER[data]
    letters = np.diff(np.r_[0, np.cumsum((lower >= 0x61) & (lower <= 0x7A))][bounds]) > 0
    for k in np.flatnonzero(~letters & (np.diff(bounds) > 0)):
        letters[k] = any(map(str.isalpha, rows.column("text")[int(k)].as_py()))
    return letters


def _score(block: Broadcast[LanguageBlock]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Best language of a block, its log probability ``top``, and the sum of all relative to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, log_share, log_prior = block.value
        names = pa.array([*languages, UNKNOWN], pa.string())
        for batch in batches:
            for rows, data, bounds in blocks(batch, "text", 1 << 18):
                n = rows.num_rows
                best, top, odds = np.full(n, len(languages)), np.zeros(n), np.full(n, np.inf)
                known = _has_letter(rows, data, bounds)
                if known.any():
                    bins, owner = ngram_bins(data, bounds)
                    total = np.stack([np.bincount(owner, log_share[bins, k], minlength=n) for k in range(len(languages))], axis=1)
                    total += log_prior
                    best = np.where(known, total.argmax(axis=1), best)
                    top = np.where(known, total.max(axis=1), top)
                    odds = np.where(known, np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1), odds)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc"), rows.column("tag"), names.take(pa.array(best)), pa.array(top), pa.array(odds)],
                    ["doc", "tag", "lang_pred", "top", "odds"],
                )

    return run


def predict(documents: DataFrame, model: list[Broadcast[LanguageBlock]]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the posterior probability) of each row.

    Only ``text`` is read for a prediction.  A text that is null or has no letter gets
    ``und`` with score 0, and so does every text if nothing was learned.
    """
    doc_id = F.nullif("doc", F.lit(NO_ID)).alias("doc_id")
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc")
    texts = documents.select(doc, F.xxhash64("text").alias("tag"), "text")
    if not model:
        return texts.select(doc_id, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    scored = [texts.mapInArrow(_score(block), "doc long, tag long, lang_pred string, top double, odds double") for block in model]
    if len(scored) == 1:
        return scored[0].select(doc_id, "lang_pred", (1 / F.col("odds")).alias("score"))
    # Rows equal in id and text count once for each block; the join gives each its row again.
    parts = reduce(DataFrame.unionByName, (part.withColumn("rank", F.lit(-k)) for k, part in enumerate(scored)))
    parts = parts.groupBy("doc", "tag", "rank").agg(F.max(F.struct("top", "rank", "lang_pred", "odds")).alias("part"))
    parts = parts.groupBy("doc", "tag").agg(F.max("part").alias("best"), F.collect_list("part").alias("parts"))
    odds = F.aggregate("parts", F.lit(0.0), lambda total, part: total + part["odds"] * F.exp(part["top"] - F.col("best.top")))
    merged = parts.select("doc", "tag", "best.lang_pred", (1 / odds).alias("score"))
    return texts.select("doc", "tag").join(merged, ["doc", "tag"]).select(doc_id, "lang_pred", "score")
