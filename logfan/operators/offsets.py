"""Consumer progress as tables: batch offset ranges, the commit ledger, start
positions, lag and the coverage of recorded micro-batches.

The ledger is append-only: a commit adds one row per partition with a shared,
rising ``commit_seq``; the current position of a partition is the row with the
highest ``commit_seq``, even when a later commit is lower (a manual rewind).
Topic and group are separate columns, so ("AB", "C") and ("A", "BC") never mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Row, Window
from pyspark.sql import functions as F

from logfan.functions.schemas import LOG_GROUP, LOG_TOPIC
from logfan.operators.ranges import prefix_sum_at

# Kafka's "earliest" position in a startingOffsets specification.
EARLIEST = -2
PARTITION_KEYS = ["topic", "partition"]
LEDGER_KEYS = ["topic", "group_id", "partition"]


def batch_offset_ranges(raw: DataFrame) -> DataFrame:
    """Half-open offset range and record count of each topic partition in the input."""
    return raw.groupBy(*PARTITION_KEYS).agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("records"),
    )


def read_offsets(ledger: DataFrame) -> DataFrame:
    """Current committed offset of every (topic, group, partition): the latest commit wins."""
    return ledger.groupBy(*LEDGER_KEYS).agg(
        F.max_by("until_offset", "commit_seq").alias("until_offset")
    )


def next_commit_seq(ledger: DataFrame) -> int:
    """One more than the largest commit number in the ledger (1 for an empty ledger)."""
    row = ledger.agg(F.max("commit_seq").alias("m")).first()
    return (row["m"] or 0) + 1


def commit_rows(ranges: DataFrame, group_id: str, commit_seq: int, topic: str | None = None) -> DataFrame:
    """Ledger rows of one commit: every range's end offset, sharing ``commit_seq``."""
    if topic is not None:
        ranges = ranges.where(F.col("topic") == F.lit(topic))
    return ranges.select(
        "topic",
        F.lit(group_id).alias("group_id"),
        "partition",
        F.col("until_offset").cast("long").alias("until_offset"),
        F.lit(commit_seq).cast("long").alias("commit_seq"),
        F.current_timestamp().alias("committed_at"),
    )


def starting_offsets(
    raw: DataFrame, ledger: DataFrame, topic: str = LOG_TOPIC, group_id: str = LOG_GROUP
) -> DataFrame:
    """Start position per partition of ``topic``: committed offset, or earliest when never committed."""
    present = raw.where(F.col("topic") == F.lit(topic)).select(*PARTITION_KEYS).distinct()
    committed = (
        read_offsets(ledger.where((F.col("topic") == F.lit(topic)) & (F.col("group_id") == F.lit(group_id))))
        .select(*PARTITION_KEYS, "until_offset")
    )
    return present.join(committed, PARTITION_KEYS, "full_outer").select(
        *PARTITION_KEYS,
        F.coalesce(F.col("until_offset"), F.lit(EARLIEST)).cast("long").alias("start_offset"),
    )


def committed_positions(ledger: DataFrame, topic: str, group_id: str) -> dict[int, int]:
    """The group's committed offset of each partition of ``topic``: one row per partition."""
    of_group = ledger.where((F.col("topic") == F.lit(topic)) & (F.col("group_id") == F.lit(group_id)))
    return {row["partition"]: row["until_offset"] for row in read_offsets(of_group).collect()}


def _any_of(conditions: list[Column]) -> Column:
    """Conditions joined by OR as a balanced tree, which stays shallow for topics of many partitions."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    half = len(conditions) // 2
    return _any_of(conditions[:half]) | _any_of(conditions[half:])


def from_positions(starts: dict[int, int]) -> Column:
    """Whether a record of one topic lies at or above its partition's start.

    Partitions without a start pass whole.  All bounds are literals, so the scan skips row
    groups that were read before.  Partitions without a start are described by the gaps
    between the known ones, which the statistics of a row group can rule out.
    """
    partition, offset = F.col("partition"), F.col("offset")
    known = sorted(starts)
    if not known:
        return F.lit(True)
    wanted = [(partition == p) & (offset >= F.lit(starts[p])) for p in known]
    gaps = [(partition > a) & (partition < b) for a, b in zip(known, known[1:], strict=False) if b - a > 1]
    return _any_of([*wanted, partition < known[0], partition > known[-1], *gaps])


def in_ranges(ranges: list[Row]) -> Column:
    """Whether a record lies in its partition's range [from_offset, until_offset), as literals."""
    partition, offset = F.col("partition"), F.col("offset")
    return _any_of(
        [(partition == r["partition"]) & (offset >= F.lit(r["from_offset"])) & (offset < F.lit(r["until_offset"])) for r in ranges]
    )


class ObservedOffsets:
    """End offsets and record count of a batch, measured by the job that reads the batch anyway.

    Spark's observed metrics have no groups, so each partition number below ``n_partitions``
    has its own.  If a batch holds a higher one, ``ends`` reads its offsets once more.
    """

    def __init__(self, batch: DataFrame, topic: str, n_partitions: int):
        self.batch, self.topic, self.n_partitions = batch, topic, n_partitions
        self.observation = Observation()
        of_topic = F.col("topic") == F.lit(topic)
        ends = [F.max(F.when(of_topic & (F.col("partition") == p), F.col("offset"))).alias(f"last_{p}") for p in range(n_partitions)]
        highest = F.max(F.when(of_topic, F.col("partition"))).alias("highest")
        #: The batch to write; the numbers are known once it was read in full.
        self.records = batch.observe(self.observation, F.count_if(of_topic).alias("records"), highest, *ends)

    def count(self) -> int:
        return self.observation.get.get("records") or 0

    def ends(self) -> DataFrame:
        """``topic``, ``partition`` and ``until_offset`` of each partition in the batch."""
        seen = self.observation.get
        if (seen.get("highest") or 0) >= self.n_partitions:
            return batch_offset_ranges(self.batch.where(F.col("topic") == F.lit(self.topic))).select(*PARTITION_KEYS, "until_offset")
        last = {p: seen.get(f"last_{p}") for p in range(self.n_partitions)}
        rows = [(self.topic, p, offset + 1) for p, offset in last.items() if offset is not None]
        return self.batch.sparkSession.createDataFrame(rows, "topic string, partition int, until_offset long").coalesce(1)


def consumer_lag(raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """How far each group's committed position trails the end of each partition."""
    positions = read_offsets(ledger)
    ends = raw.groupBy(*PARTITION_KEYS).agg((F.max("offset") + 1).alias("end_offset"))
    with_end = positions.join(ends, PARTITION_KEYS)
    # Distinct offsets at or above the committed position: distinct offsets in
    # the partition minus distinct offsets below it, both as prefix counts.
    distinct_offsets = raw.select(*PARTITION_KEYS, F.col("offset").alias("pos")).distinct().withColumn(
        "w", F.lit(1)
    )
    below = prefix_sum_at(
        distinct_offsets,
        with_end.select(*PARTITION_KEYS, F.col("until_offset").alias("pos"), "group_id"),
        inclusive=False,
        out="below",
    ).withColumnRenamed("pos", "committed")
    totals = distinct_offsets.groupBy(*PARTITION_KEYS).agg(F.count(F.lit(1)).alias("distinct_offsets"))
    return (
        with_end.join(below, [*PARTITION_KEYS, "group_id"])
        .join(totals, PARTITION_KEYS)
        .select(
            "topic",
            "group_id",
            "partition",
            "end_offset",
            F.col("until_offset").alias("committed"),
            (F.col("end_offset") - F.col("until_offset")).alias("offset_lag"),
            (F.col("distinct_offsets") - F.col("below")).alias("records_behind"),
        )
    )


def ledger_rewinds(ledger: DataFrame) -> DataFrame:
    """Commits that moved a group's position backwards in a partition."""
    order = Window.partitionBy(*LEDGER_KEYS).orderBy("commit_seq")
    commits = ledger.select(*LEDGER_KEYS, "commit_seq", "until_offset").distinct()
    return (
        commits.withColumn("previous_until_offset", F.lag("until_offset").over(order))
        .where(F.col("until_offset") < F.col("previous_until_offset"))
        .select(*LEDGER_KEYS, "commit_seq", "until_offset", "previous_until_offset")
    )


def _range_events(extents: DataFrame) -> DataFrame:
    """+1 at each non-empty range's start and -1 at its end."""
    ranges = extents.where(F.col("from_offset") < F.col("until_offset"))
    return ranges.select(
        *PARTITION_KEYS,
        F.inline(
            F.array(
                F.struct(F.col("from_offset").alias("pos"), F.lit(1).alias("w")),
                F.struct(F.col("until_offset").alias("pos"), F.lit(-1).alias("w")),
            )
        ),
    )


def coverage_counts(records: DataFrame, extents: DataFrame) -> DataFrame:
    """Number of recorded batch ranges covering each distinct record position."""
    positions = records.select(*PARTITION_KEYS, F.col("offset").alias("pos")).distinct()
    return prefix_sum_at(_range_events(extents), positions, inclusive=True, out="times").withColumnRenamed(
        "pos", "offset"
    )


def records_in_ranges(records: DataFrame, extents: DataFrame, range_keys: list[str]) -> DataFrame:
    """Records (with repeats) inside each range [from_offset, until_offset) of ``extents``."""
    points = records.select(*PARTITION_KEYS, F.col("offset").alias("pos"), F.lit(1).alias("w"))
    ends = extents.select(
        *PARTITION_KEYS,
        *range_keys,
        F.inline(
            F.array(
                F.struct(F.col("from_offset").alias("pos"), F.lit(-1).alias("sign")),
                F.struct(F.col("until_offset").alias("pos"), F.lit(1).alias("sign")),
            )
        ),
    )
    below = prefix_sum_at(points, ends, inclusive=False, out="below")
    return below.groupBy(*PARTITION_KEYS, *range_keys).agg(
        F.sum(F.col("sign") * F.col("below")).alias("records")
    )
