"""Keep the continuous split's messages per output topic and day, in few large files.

Micro-batches of a few seconds leave thousands of small files a day.  A merge replaces them by
one file per topic and day, or by several where a day is large:

* ``<root>/small/batch=<n>`` is one micro-batch's output, which a replay overwrites;
* ``<root>/merged/run=<id>`` holds the days that one merge wrote;
* ``<root>/merges`` lists the merges that are complete, in one file each.

Readers take each day from its newest listed merge, and later batches from their small files.
A merge counts only once it is listed, so one that stops halfway changes nothing, and the next
starts from the same batches.  A merge rewrites only days that new batches touch.

Small files up to ``merged_until`` and merges that are the newest of no day have no readers any
more; they stay until the storage's retention rule removes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logfan.functions.coerce import ts_utc_day
from logfan.operators.parse import parse_envelopes
from logfan.operators.routing import Topics, split_log
from logfan.sinks.topics import CODEC, unsorted_writes
from logfan.sources.tables import stream_topic
from logfan.sources.work import checkpoint_frame, new_run_dir

FILE_BYTES = 128 << 20
MESSAGE_DDL = "value STRING, `partition` INT, offset BIGINT, topic STRING, day DATE"
MERGE_DDL = "run STRING, until_batch INT, topic STRING, day DATE, bytes BIGINT"
MESSAGE = ["topic", "day", "value", "partition", "offset"]


def _same_day(a: DataFrame, b: DataFrame) -> Column:
    return (a["topic"] == b["topic"]) & a["day"].eqNullSafe(b["day"])


class DetailArchive:
    """Messages of one stream.  One job at a time may merge; the stream can go on meanwhile."""

    def __init__(self, spark: SparkSession, root: str, topics: Topics = Topics()):
        self.spark = spark
        self.root = root
        self.topics = topics

    def start(self, records: DataFrame, trigger_seconds: int | None = None) -> StreamingQuery:
        """Split a stream of raw records; without ``trigger_seconds`` it stops at its end."""
        writer = records.writeStream.foreachBatch(self._keep).option("checkpointLocation", f"{self.root}/checkpoint")
        trigger = {"processingTime": f"{trigger_seconds} seconds"} if trigger_seconds else {"availableNow": True}
        return writer.trigger(**trigger).start()

    def _keep(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_envelopes(batch.withColumn("day", ts_utc_day(F.col("broker_ts"))))
        messages = split_log(parsed, self.topics, keep=("day", "partition", "offset"))
        with unsorted_writes(batch.sparkSession):
            messages.write.mode("overwrite").partitionBy("topic").parquet(f"{self.root}/small/batch={batch_id}", compression=CODEC)

    def finished_until(self) -> int:
        """The last batch that the stream has finished, -1 if there is none."""
        try:
            commits = self.spark.read.text(f"{self.root}/checkpoint/commits")
        except AnalysisException:
            return -1
        last = commits.agg(F.max(F.col("_metadata.file_name").try_cast("int"))).first()[0]
        return -1 if last is None else last

    def _merges(self) -> DataFrame:
        try:
            return self.spark.read.schema(MERGE_DDL).parquet(f"{self.root}/merges")
        except AnalysisException:
            return self.spark.createDataFrame([], MERGE_DDL)

    def merged_until(self) -> int:
        """The last batch whose messages are in merged files, -1 if there is none."""
        last = self._merges().agg(F.max("until_batch")).first()[0]
        return -1 if last is None else last

    def _newest(self) -> DataFrame:
        """The merge that holds each topic and day."""
        newest = F.max_by(F.struct("run", "bytes"), "until_batch").alias("newest")
        return self._merges().groupBy("topic", "day").agg(newest).select("topic", "day", "newest.*")

    def _merged(self, newest: DataFrame) -> DataFrame:
        """Messages of the listed days; only the folders of their merges are opened."""
        folders = [f"{self.root}/merged/run={row.run}" for row in newest.select("run").distinct().collect()]
        if not folders:
            return self.spark.createDataFrame([], MESSAGE_DDL).select(MESSAGE)
        reader = self.spark.read.schema(f"{MESSAGE_DDL}, run STRING").option("basePath", f"{self.root}/merged")
        found = reader.parquet(*folders)
        # One row per topic and day, so it is small however many messages there are.
        return found.join(F.broadcast(newest), _same_day(found, newest) & (found["run"] == newest["run"]), "left_semi").select(MESSAGE)

    def _small(self, after: int, until: int) -> DataFrame:
        if until <= after:
            return self.spark.createDataFrame([], MESSAGE_DDL).select(MESSAGE)
        found = self.spark.read.schema(f"{MESSAGE_DDL}, batch INT").parquet(f"{self.root}/small")
        return found.where(F.col("batch").between(after + 1, until)).select(MESSAGE)

    def read(self) -> DataFrame:
        """All messages of finished batches: ``topic, day, value`` and the record's ``partition, offset``."""
        return self._merged(self._newest()).unionByName(self._small(self.merged_until(), self.finished_until()))

    def merge(self, file_bytes: int = FILE_BYTES) -> None:
        """Merge the batches finished since the last merge into the files of their days.

        A topic's day becomes one file per ``file_bytes`` of message text.
        """
        after, until = self.merged_until(), self.finished_until()
        new, newest = self._small(after, until), self._newest()
        added = new.groupBy("topic", "day").agg(F.sum(F.octet_length("value")).alias("added"))
        days = checkpoint_frame(
            added.join(newest, _same_day(added, newest), "left").select(
                added["topic"], added["day"], "run", (F.col("added") + F.coalesce("bytes", F.lit(0))).alias("bytes")
            )
        )
        if days.isEmpty():
            return
        messages = new.unionByName(self._merged(days.where("run IS NOT NULL")))
        # The part follows from the message alone, so a task that runs again deals out the same rows.
        part = F.pmod(F.xxhash64("partition", "offset", "value"), F.ceil(F.col("bytes") / file_bytes))
        sizes = days.select(F.col("topic").alias("of_topic"), F.col("day").alias("of_day"), "bytes")
        dealt = messages.join(F.broadcast(sizes), (F.col("topic") == F.col("of_topic")) & F.col("day").eqNullSafe(F.col("of_day")))
        run = f"merge-{uuid.uuid4().hex}"
        parts = dealt.select(*MESSAGE, part.alias("part")).repartition("topic", "day", "part")
        with unsorted_writes(self.spark):
            parts.write.partitionBy("topic", "day", "part").parquet(f"{self.root}/merged/run={run}", compression=CODEC)
        self._list(days.select(F.lit(run).alias("run"), F.lit(until).alias("until_batch"), "topic", "day", "bytes"))

    def _list(self, merge: DataFrame) -> None:
        """From here on, readers take the merge's days from its files."""
        merge.coalesce(1).write.mode("append").parquet(f"{self.root}/merges")


def compact_detail_output(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    max_bytes_per_trigger: int = 64 << 30,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Split the log stream in micro-batches, merge their outputs per topic and day, and read them back."""
    archive = DetailArchive(spark, output_root or new_run_dir(spark, "compact_detail_output"))
    archive.start(stream_topic(spark, data_dir, max_bytes_per_trigger=max_bytes_per_trigger)).awaitTermination()
    archive.merge(file_bytes)
    return archive.read().select("topic", "day", "value")
