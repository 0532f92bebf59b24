"""Group near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit per hash bit of the document's word shingles, set where most
shingles have it set, so similar texts differ in few bits.  All pairs of fingerprints
within ``max_distance`` bits are found by the generalised pigeonhole principle: cut the
64 bits into m parts with a threshold each, and let the thresholds add up to
``max_distance - m + 1``; then any such pair is within the threshold in at least one part.

* Bits that correlate go into the same part, which keeps the parts independent.
* Each fingerprint gets its own thresholds.  Dynamic programming picks those with the
  fewest expected probes and candidates, estimated from value counts of each byte.
* A fingerprint probes each part with all values within its threshold; candidates are
  verified on all 64 bits.

Equal fingerprints count once, so groups of exact copies cost nothing here.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfan.llm.buffers import IS_SPACE, LOWER, blocks, mix, ranges, signed, words
from logfan.operators.components import connected_components
from logfan.sources.work import checkpoint_frame

BITS = 64
SHINGLE_SEED = 42


def text_fingerprints(data: np.ndarray, bounds: np.ndarray, shingle: int, n: int = 1) -> np.ndarray:
    """``n`` 64-bit fingerprints for each text of a block, one row of them for each hash; zero for a text without words."""
    data = LOWER[data]
    inside = ~IS_SPACE[data]
    starts, ends, firsts = words(data, bounds, inside)
    sizes = ends - starts
    at = np.cumsum(sizes + 1) - sizes - 1
    spaced = np.full(int(sizes.sum() + len(sizes)), 0x20, np.uint8)
    spaced[ranges(at, sizes)[0]] = data[inside]
    spaced = spaced.tobytes()

    n_words = np.diff(firsts)
    counts = np.where(n_words > 0, np.maximum(1, n_words - shingle + 1), 0)
    begin, owner = ranges(firsts[:-1], counts)
    last = np.minimum(begin + shingle, firsts[1:][owner]) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(spaced[a:b], SHINGLE_SEED) for a, b in zip(at[begin].tolist(), (at + sizes)[last].tolist(), strict=True)], np.uint64
    )
    out = np.zeros((n, len(counts)), np.uint64)
    some = np.flatnonzero(counts)
    for k in range(n if len(some) else 0):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, (np.cumsum(counts) - counts)[some], axis=0, dtype=np.int32)
        out[k, some] = np.packbits(2 * ones > counts[some, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
        hashes = mix(hashes + np.uint64(SHINGLE_SEED))  # the next fingerprint's hash of each shingle
    return out


def _fingerprint(shingle: int, n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in blocks(batch, "text", 1 << 18):
                code, *others = map(signed, text_fingerprints(data, bounds, shingle, n))
                names = ["doc_id", "text_hash", "code", *(f"code_{k}" for k in range(1, n))]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("text_hash"), code, *others], names)

    return run


def _codes(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("code").to_numpy().view(np.uint64)


def _count_bit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each two bits are set together, and in the last cell the number of codes."""
    total, n = np.zeros((BITS, BITS)), 0
    for batch in batches:
        bits = np.unpackbits(_codes(batch).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
        total += bits.T @ bits
        n += len(bits)
    cells = np.append(total.ravel(), n).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "n"])


def group_bits(pairs: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Cut the bits into equal parts, each grown from its seed by the most correlated bit."""
    share = pairs.diagonal() / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(pairs / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = list(range(BITS)), []
    for k in range(parts):
        size = len(left) // (parts - k)
        seed = max(left, key=lambda b: (related[b, left].sum(), -b))
        group = [seed]
        left.remove(seed)
        while len(group) < size:
            best = max(left, key=lambda b: (related[b, group].sum(), -b))
            group.append(best)
            left.remove(best)
        groups.append(group)
    return groups


def reorder_bits(codes: np.ndarray, order: list[int]) -> np.ndarray:
    """Codes with bit ``order[k]`` moved to position k; distances stay the same."""
    bits = np.unpackbits(codes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits[:, order], axis=1, bitorder="little")).view(np.uint64)[:, 0]


def _reorder(order: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("code"), signed(reorder_bits(_codes(batch), order))], ["code", "moved"])

    return run


def expected_matches(codes: np.ndarray, bounds: list[int], counts: np.ndarray, max_distance: int) -> np.ndarray:
    """Expected number of codes within 0..max_distance bits of each code, in each part.

    ``counts[k, v]`` tells how many codes have value v in byte k; bytes are taken as
    independent.  A byte on the border of two parts is masked for each.
    """
    n = max(1, int(counts[0].sum()))
    values = np.arange(256)
    out = np.zeros((len(bounds) - 1, max_distance + 1, len(codes)))
    own = codes.view(np.uint8).reshape(-1, 8)
    for part, (first, last) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        near = np.zeros((max_distance + 1, len(codes)))
        near[0] = 1
        for k in range(first // 8, (last + 7) // 8):
            mask = sum(1 << b for b in range(8) if first <= 8 * k + b < last)
            apart = np.bitwise_count((values[:, None] ^ values[None, :]) & mask)
            table = np.stack([(apart == d) @ counts[k] / n for d in range(max_distance + 1)])[:, own[:, k]]
            near = np.stack([sum(near[d - e] * table[e] for e in range(d + 1)) for d in range(max_distance + 1)])
        out[part] = n * np.cumsum(near, axis=0)
    return out


def allocate(matches: np.ndarray, widths: list[int], max_distance: int) -> np.ndarray:
    """Cheapest thresholds of each code, one row per part; -1 leaves the part out.

    Dynamic programming over the parts: ``best[s]`` is the least cost of the parts so far
    with thresholds that add up to s.
    """
    parts, n = len(widths), matches.shape[2]
    total = max_distance - parts + 1
    steps = range(-1, max_distance + 1)
    best = {0: np.zeros(n)}
    choices: list[dict[int, np.ndarray]] = []
    for part, width in enumerate(widths):
        cost = {-1: np.zeros(n)}
        probes = 1
        for t in range(max_distance + 1):
            cost[t] = probes + matches[part, t]
            probes += math.comb(width, t + 1)
        new: dict[int, np.ndarray] = {}
        choice: dict[int, np.ndarray] = {}
        for s, so_far in best.items():
            for t in steps:
                value = so_far + cost[t]
                if s + t not in new:
                    new[s + t], choice[s + t] = value, np.full(n, t)
                else:
                    less = value < new[s + t]
                    new[s + t] = np.where(less, value, new[s + t])
                    choice[s + t] = np.where(less, t, choice[s + t])
        best = new
        choices.append(choice)
    out = np.zeros((parts, n), np.int64)
    left = np.full(n, total)
    for part in range(parts - 1, -1, -1):
        for s, choice in choices[part].items():
            here = left == s
            out[part, here] = choice[here]
        left = left - out[part]
    return out


def _probe(order: list[int], bounds: list[int], counts: np.ndarray, max_distance: int):
    """Rows ``part, value, code``: every value that a code, its bits reordered, looks up in each part.

    It reorders the bits itself: with one Python step on top of another, each task would hold two workers.
    """
    widths = [b - a for a, b in zip(bounds[:-1], bounds[1:], strict=True)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = reorder_bits(_codes(batch), order)
            chosen = allocate(expected_matches(codes, bounds, counts, max_distance), widths, max_distance)
            for part, width in enumerate(widths):
                values = (codes >> np.uint64(bounds[part])) & np.uint64((1 << width) - 1)
                for flips in range(max_distance + 1):
                    here = chosen[part] >= flips
                    if not here.any():
                        continue
                    masks = np.array([sum(1 << b for b in bits) for bits in combinations(range(width), flips)], np.uint64)
                    for some in np.array_split(np.flatnonzero(here), 1 + here.sum() * len(masks) // 500_000):
                        probes = (values[some, None] ^ masks).ravel()
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(probes), part, np.int32)), signed(probes), signed(np.repeat(codes[some], len(masks)))],
                            ["part", "value", "code"],
                        )

    return run


def close_codes(codes: DataFrame, max_distance: int = 3, parts: int = 2) -> DataFrame:
    """All pairs of distinct 64-bit codes (column ``code``) at most ``max_distance`` bits apart."""
    pairs = codes.mapInArrow(_count_bit_pairs, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    cells = np.zeros(BITS * BITS + 1, np.int64)
    for row in pairs.collect():  # one row for each two bits, whatever the corpus
        cells[row.cell] = row.n
    groups = group_bits(cells[:-1].reshape(BITS, BITS).astype(float), int(cells[-1]), parts)
    bounds = np.cumsum([0, *map(len, groups)]).tolist()
    order = [b for group in groups for b in group]
    moved = codes.select("code").mapInArrow(_reorder(order), "code long, moved long")

    byte = F.explode(F.array(*(F.shiftrightunsigned("moved", 8 * k).bitwiseAND(255) + 256 * k for k in range(8))))
    counts = np.zeros(8 * 256, np.int64)
    for row in moved.select(byte.alias("cell")).groupBy("cell").count().collect():  # at most 2,048 rows
        counts[row.cell] = row["count"]

    probe = _probe(order, bounds, counts.reshape(8, 256), max_distance)
    probes = codes.select("code").mapInArrow(probe, "part int, value long, code long")
    index = moved.select(
        F.inline(
            F.array(
                *(
                    F.struct(
                        F.lit(k).alias("part"),
                        F.shiftrightunsigned("moved", a).bitwiseAND((1 << (b - a)) - 1 if b - a < BITS else -1).alias("value"),
                        F.col("moved").alias("other"),
                    )
                    for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True))
                )
            )
        )
    )
    found = (
        probes.join(index, ["part", "value"])
        .where((F.col("code") < F.col("other")) & (F.bit_count(F.col("code").bitwiseXOR(F.col("other"))) <= max_distance))
        .select(F.col("code").alias("moved"), "other")
        .distinct()
    )
    names = moved.select(F.col("moved").alias("other"), F.col("code").alias("b"))
    return found.join(moved, "moved").join(names, "other").select(F.col("code").alias("a"), "b")


def _links_by_any(prints: DataFrame, columns: list[str], max_distance: int, parts: int) -> DataFrame:
    """Links between the first codes of documents that are close by any of their fingerprints.

    All fingerprints go through one search.  That two different ones are close by chance is as
    rare as for two documents.
    """
    known = checkpoint_frame(prints.select(F.explode(F.array(*columns)).alias("any"), "code").distinct())
    named = checkpoint_frame(known.groupBy("any").agg(F.min("code").alias("least")))  # stands for all with this fingerprint
    equal = known.join(named, "any").where("code <> least").select(F.col("least").alias("a"), F.col("code").alias("b"))
    ends = [named.select(F.col("any").alias(side), F.col("least").alias(f"code_{side}")) for side in ("a", "b")]
    close = close_codes(named.select(F.col("any").alias("code")), max_distance, parts).join(ends[0], "a").join(ends[1], "b")
    return equal.unionByName(close.select(F.col("code_a").alias("a"), F.col("code_b").alias("b")))


def near_duplicate_groups(
    documents: DataFrame, shingle: int = 3, max_distance: int = 3, parts: int = 2, fingerprints: int = 1
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_distance`` bits.

    Needs the columns ``doc_id`` and ``text`` and ignores others.  Returns one row per
    input row: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``, the
    smallest doc_id of the group, ``text_hash`` (``xxhash64(text)``) and ``is_first``, true for
    one document of each group and rows equal to it in id and text.  Shingles are
    ``shingle`` words with A-Z in lower case; a shorter text is one shingle, and texts
    without words (null, empty, white space) have fingerprint zero and so form a group like
    any other.  Null ids never name a group unless it has no other.

    One changed word moves about half of all texts by more than three bits.  With several
    ``fingerprints``, each from another hash of the shingles, documents are linked if any of
    them is close, which finds most of the rest; ``fingerprint`` is the first.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    others = [f"code_{k}" for k in range(1, fingerprints)]
    schema = ", ".join(f"{c} long" for c in ("doc_id", "text_hash", "code", *others))
    prints = checkpoint_frame(texts.mapInArrow(_fingerprint(shingle, fingerprints), schema))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    classes = checkpoint_frame(prints.groupBy("code").agg(F.min(place).alias("smallest")))
    if others:
        links = _links_by_any(prints, ["code", *others], max_distance, parts)
    else:
        links = close_codes(classes.select("code"), max_distance, parts)
    linked = connected_components(links).withColumnRenamed("node", "code")
    members = linked.join(classes, "code")
    named = members.join(members.groupBy("component").agg(F.min("smallest").alias("least")), "component").select("code", "least")
    labels = classes.join(named, "code", "left").select("code", F.coalesce("least", "smallest").alias("first"))
    return prints.join(labels, "code").select(
        "doc_id",
        F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        "text_hash",
        place.eqNullSafe(F.col("first")).alias("is_first"),
    )
