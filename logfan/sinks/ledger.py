"""The offset ledger as an append-only table with snapshots.

A ledger is an optional read-only seed table (for example an exported history) plus a folder
of commits that this library appends to.  A commit writes new files only; old rows are never
rewritten.  ``commit_seq`` is one more than the largest in the ledger; one writer per topic
and group is assumed.

A split that commits every five seconds adds 17,280 commits a day.  ``compact`` condenses
them into a snapshot of the current positions, from which ``latest`` goes on, so reading a
position opens the snapshot and later commits only.  Commits lie in folders named after the
snapshot that was the newest when they began.  One that began just before a new snapshot may
be missing in it, so the folder before the newest snapshot is read as well.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfan.functions.schemas import LEDGER_DDL
from logfan.operators.offsets import LEDGER_KEYS, commit_rows, next_commit_seq, read_offsets
from logfan.sinks.versions import VersionedTable

COLUMNS = ["topic", "group_id", "partition", "until_offset", "commit_seq", "committed_at"]


def latest_commits(ledger: DataFrame) -> DataFrame:
    """The whole ledger row of each partition's latest commit."""
    last = F.max_by(F.struct("until_offset", "commit_seq", "committed_at"), "commit_seq").alias("last")
    return ledger.groupBy(*LEDGER_KEYS).agg(last).select(*LEDGER_KEYS, "last.*")


class Ledger:
    def __init__(self, spark: SparkSession, commits_dir: str, seed: DataFrame | None = None):
        self.spark = spark
        self.commits_dir = commits_dir
        self.seed = seed
        self.snapshots = VersionedTable(spark, f"{commits_dir}-snapshots", LEDGER_DDL)
        self.last_seq: int | None = None

    def _commits(self, since: int = 0) -> list[DataFrame]:
        """Commits of the snapshots from number ``since`` on; none if nothing was committed."""
        try:
            found = self.spark.read.schema(f"{LEDGER_DDL}, snapshot INT").parquet(self.commits_dir)
            return [found.where(F.col("snapshot") >= since).select(*COLUMNS)]
        except AnalysisException:
            return []

    def _union(self, parts: list[DataFrame]) -> DataFrame:
        rows = self.spark.createDataFrame([], LEDGER_DDL)
        for part in parts:
            rows = rows.unionByName(part)
        return rows

    def read(self) -> DataFrame:
        """Every commit ever made."""
        return self._union([*([] if self.seed is None else [self.seed]), *self._commits()])

    def latest(self) -> DataFrame:
        """Rows that hold at least the latest commit of every partition."""
        version = self.snapshots.version()
        if version == 0:
            return self.read()
        return self._union([self.snapshots.read(), *self._commits(version - 1)])

    def compact(self) -> DataFrame:
        """Write the latest commit of every partition as a new snapshot, and return it.

        Until it is complete, readers use the previous one.  The commits themselves stay.
        """
        self.snapshots.replace(latest_commits(self.latest()).coalesce(1))
        return self.snapshots.read()

    def commit(self, ranges: DataFrame, group_id: str, topic: str | None = None) -> int:
        """Append one commit of every range's end offset; an empty batch appends nothing."""
        if self.last_seq is None:  # one writer, so the table is read only for the first commit
            self.last_seq = next_commit_seq(self.latest()) - 1
        seq = self.last_seq = self.last_seq + 1
        rows = commit_rows(ranges, group_id, seq, topic)
        rows.write.mode("append").parquet(f"{self.commits_dir}/snapshot={self.snapshots.version()}")
        return seq

    def positions(self, topic: str, group_id: str) -> DataFrame:
        return read_offsets(
            self.latest().where((F.col("topic") == F.lit(topic)) & (F.col("group_id") == F.lit(group_id)))
        )
