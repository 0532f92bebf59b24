"""Structured Streaming jobs: the continuous log split, resuming from the
ledger, running counts, deduplication, alerts and windowed aggregates.

The split runs the same DataFrame transforms as the batch job inside
``foreachBatch``.  Each micro-batch writes to its own folder, keyed by a run key
that is stable for one checkpoint and by the batch id, in overwrite mode, so a
batch replayed after a crash replaces its earlier output instead of adding to
it.  The batch's end offsets, observed while its messages are written, are appended
to the ledger afterwards.  Stateful queries keep their state in the checkpoint; their final
tables are rebuilt from per-batch update folders (latest batch wins per key).

Every query function here runs its stream with ``availableNow`` (process what
is there, then stop) and returns the final result; ``trigger_seconds`` switches
to a processing-time trigger for a continuous job.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logfan.functions.coerce import utc_day, utc_timestamp, utc_trunc
from logfan.functions.schemas import LOG_GROUP, LOG_TOPIC
from logfan.operators import details as D
from logfan.operators import offsets as O
from logfan.operators.parse import env, has_page, is_error, is_valid, parse_envelopes
from logfan.operators.routing import Topics
from logfan.plans.batch_jobs import QUARANTINE, split_to_folder
from logfan.sinks.ledger import Ledger
from logfan.sinks.topics import MESSAGE_DDL, read_topic_table, write_kafka
from logfan.sources.tables import read_ledger, stream_topic
from logfan.sources.work import new_run_dir

DEFAULT_TRIGGER_SECONDS = 5


def _start(writer, trigger_seconds: int | None) -> StreamingQuery:
    if trigger_seconds:
        return writer.trigger(processingTime=f"{trigger_seconds} seconds").start()
    return writer.trigger(availableNow=True).start()


def _query_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the query when it first used this checkpoint.

    It names the query's output, so batch ids of a new checkpoint, which restart at 0,
    never overwrite older batches, not even if the new one lies in the same folder.
    """
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


class SplitSink:
    """``foreachBatch`` body of the continuous split."""

    def __init__(
        self,
        output_root: str,
        ledger: Ledger,
        checkpoint: str,
        group_id: str,
        topics: Topics,
        send: Callable[[DataFrame], None] | None = None,
        report: bool = False,
    ):
        self.send = send
        self.report = report
        self.n_partitions = 64
        self.output_root = output_root
        self.ledger = ledger
        self.checkpoint = checkpoint
        self.group_id = group_id
        self.topics = topics

    @cached_property
    def run_key(self) -> str:
        return _query_id(self.ledger.spark, self.checkpoint)

    def batch_dir(self, batch_id: int) -> str:
        return f"{self.output_root}/batches/run={self.run_key}/batch={batch_id}"

    def messages_dir(self, batch_id: int) -> str:
        return f"{self.output_root}/messages/run={self.run_key}/batch={batch_id}"

    def report_dir(self, batch_id: int) -> str:
        return f"{self.output_root}/reports/run={self.run_key}/batch={batch_id}"

    def _report(self, batch_id: int, records: int, started_at: datetime) -> None:
        """One row about the batch, in its own folder, which a replay of the batch overwrites."""
        taken = datetime.now(timezone.utc) - started_at
        row = (records, started_at, int(taken.total_seconds() * 1000))
        rows = self.ledger.spark.createDataFrame([row], "records long, started_at timestamp, duration_ms long")
        rows.coalesce(1).write.mode("overwrite").parquet(self.report_dir(batch_id))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        started_at = datetime.now(timezone.utc)
        observed = O.ObservedOffsets(batch, LOG_TOPIC, self.n_partitions)
        split_to_folder(
            observed.records,
            self.batch_dir(batch_id),
            self.topics,
            typed_tables=False,
            messages_dir=self.messages_dir(batch_id),
            identify=self.send is not None,
        )
        if self.send:
            written = read_topic_table(self.ledger.spark, self.messages_dir(batch_id), headers=True)
            self.send(written.where(F.col("topic") != F.lit(QUARANTINE)))
        if self.report:
            self._report(batch_id, observed.count(), started_at)
        # Written first, committed second: a crash in between replays the batch into
        # the same folder.  An empty batch commits nothing.
        if observed.count():
            self.ledger.commit(observed.ends(), self.group_id, LOG_TOPIC)


def split_stream(
    spark: SparkSession,
    source: DataFrame,
    output_root: str,
    ledger: Ledger,
    checkpoint: str | None = None,
    group_id: str = LOG_GROUP,
    topics: Topics = Topics(),
    trigger_seconds: int | None = None,
    send: Callable[[DataFrame], None] | None = None,
    report: bool = False,
) -> StreamingQuery:
    """Start the continuous split of a streaming raw source.

    ``send`` gets each batch's messages before its offsets are committed, for example to
    pass them to a broker with ``write_kafka``; if it fails, so does the batch, and a restart
    sends the batch again.  Its messages then carry the same identities (see ``read_once``).
    With ``report``, each batch leaves a row about its size and duration.
    """
    checkpoint = checkpoint or f"{output_root}/checkpoint"
    sink = SplitSink(output_root, ledger, checkpoint, group_id, topics, send, report)
    writer = source.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _start(writer, trigger_seconds)


def stream_messages(spark: SparkSession, output_root: str) -> DataFrame:
    """All messages written by every batch of every run under ``output_root``."""
    path = f"{output_root}/messages"
    return (
        spark.read.schema("key STRING, value STRING, run STRING, batch BIGINT, topic STRING")
        .parquet(path)
        .where(F.col("topic") != F.lit(QUARANTINE))
        .select("topic", "value")
    )


def streaming_split(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    trigger_seconds: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Run the split over the log topic as a stream until caught up; returns all messages."""
    root = output_root or new_run_dir(spark, "streaming_split")
    ledger = Ledger(spark, f"{root}/ledger", seed=read_ledger(spark, data_dir))
    source = stream_topic(spark, data_dir, max_bytes_per_trigger=max_bytes_per_trigger)
    query = split_stream(spark, source, root, ledger, trigger_seconds=trigger_seconds)
    if not trigger_seconds:
        query.awaitTermination()
    return stream_messages(spark, root)


def streaming_split_to_broker(
    spark: SparkSession, data_dir: str, bootstrap_servers: str | None = None, output_root: str | None = None
) -> DataFrame:
    """Run the split over the log topic with the message broker as its output, until caught up.

    A batch's offsets are committed once the broker has acknowledged all its messages; a
    batch that fails is sent again, so messages may repeat but are never missing.  Returns
    the messages handed over.  Without ``bootstrap_servers`` they are only recorded.
    """
    root = output_root or new_run_dir(spark, "streaming_split_to_broker")
    handed_over = f"{root}/handed_over"

    def send(messages: DataFrame) -> None:
        if bootstrap_servers:
            write_kafka(messages, bootstrap_servers)
        messages.write.mode("append").parquet(handed_over)

    ledger = Ledger(spark, f"{root}/ledger", seed=read_ledger(spark, data_dir))
    query = split_stream(
        spark, stream_topic(spark, data_dir), root, ledger, trigger_seconds=DEFAULT_TRIGGER_SECONDS, send=send
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return spark.read.schema(MESSAGE_DDL).parquet(handed_over).select("topic", "key", "value")


def resume_source(
    spark: SparkSession, data_dir: str, ledger: Ledger, group_id: str = LOG_GROUP, max_bytes_per_trigger: int = 64 << 30
) -> DataFrame:
    """The log stream from the group's committed offsets, fixed when the job starts.

    Start positions are read once, so commits made while the job runs do not move them, and
    become literal bounds of the scan, which skips what was read before.  A long backlog is
    worked off in batches of ``max_bytes_per_trigger``.
    """
    starts = O.committed_positions(ledger.latest(), LOG_TOPIC, group_id)
    return stream_topic(spark, data_dir, max_bytes_per_trigger=max_bytes_per_trigger).where(O.from_positions(starts))


def streaming_resume(
    spark: SparkSession, data_dir: str, group_id: str = LOG_GROUP, output_root: str | None = None
) -> DataFrame:
    """Start the split with no checkpoint from the ledger's committed offsets; returns its messages."""
    root = output_root or new_run_dir(spark, "streaming_resume")
    ledger = Ledger(spark, f"{root}/ledger", seed=read_ledger(spark, data_dir))
    source = resume_source(spark, data_dir, ledger, group_id)
    split_stream(spark, source, root, ledger, group_id=group_id).awaitTermination()
    return stream_messages(spark, root)


# --- stateful streams -----------------------------------------------------------


class UpdateLog:
    """``foreachBatch`` body that keeps each batch's updated rows in its own folder."""

    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")

    def latest(self, spark: SparkSession, keys: list[str], values: list[str]) -> DataFrame:
        """Final table: for every key, the values of the last batch that updated it."""
        updates = spark.read.option("basePath", self.root).parquet(f"{self.root}/batch=*")
        last = F.max_by(F.struct(*values), F.col("batch")).alias("_v")
        return updates.groupBy(*keys).agg(last).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def run_update_stream(agg: DataFrame, root: str, trigger_seconds: int | None) -> UpdateLog:
    log = UpdateLog(f"{root}/updates")
    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(log)
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    query = _start(writer, trigger_seconds)
    if not trigger_seconds:
        query.awaitTermination()
    return log


def _stream_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.page_log(parse_envelopes(stream_topic(spark, data_dir)))


def _timed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device and times of each page view: ``event_time`` is client time, but never later than the arrival.

    One device clock a year ahead would otherwise move the watermark a year ahead, and
    everything after it would be dropped as late.
    """
    logs = parse_envelopes(stream_topic(spark, data_dir)).where(is_valid() & has_page())
    pages = logs.select(env("common.mid").alias("mid"), D.ts_field()["ts"].alias("ts"), "broker_ts")
    return pages.withColumn("event_time", F.least(F.coalesce(utc_timestamp(F.col("ts")), "broker_ts"), "broker_ts"))


def stream_page_views_minutely(
    spark: SparkSession, data_dir: str, output_root: str | None = None, trigger_seconds: int | None = None
) -> DataFrame:
    """Running page views per page and client minute; late logs are never dropped."""
    root = output_root or new_run_dir(spark, "stream_page_views_minutely")
    counts = (
        _stream_pages(spark, data_dir)
        .groupBy("page_id", utc_trunc("minute", F.col("ts")).alias("minute"))
        .agg(F.count(F.lit(1)).alias("views"))
    )
    log = run_update_stream(counts, root, trigger_seconds)
    return log.latest(spark, ["page_id", "minute"], ["views"])


def stream_active_devices_daily(
    spark: SparkSession, data_dir: str, output_root: str | None = None, trigger_seconds: int | None = None
) -> DataFrame:
    """Distinct active devices per day, kept in checkpointed state as page logs stream in."""
    root = output_root or new_run_dir(spark, "stream_active_devices_daily")
    devices = (
        _stream_pages(spark, data_dir)
        .where(F.col("mid").isNotNull())
        .select(utc_day(F.col("ts")).alias("day"), "mid")
        .dropDuplicates(["day", "mid"])
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("devices"))
    )
    log = run_update_stream(devices, root, trigger_seconds)
    return log.latest(spark, ["day"], ["devices"])


def stream_dedup_records(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    watermark: str | None = None,
    trigger_seconds: int | None = None,
) -> DataFrame:
    """Each topic position of the raw log stream exactly once.

    By default every position is remembered, so no copy passes twice and no late record
    is lost; state grows with the topic, so long-running jobs keep it in RocksDB
    (``spark.sql.streaming.stateStore.providerClass``).  A ``watermark`` on broker time
    bounds the state, but then records that arrive later than it are dropped.  The file
    sink with a checkpoint commits each batch exactly once.
    """
    root = output_root or new_run_dir(spark, "stream_dedup_records")
    records, position = stream_topic(spark, data_dir), ["topic", "partition", "offset"]
    if watermark:  # copies have equal broker times, which lets Spark forget old positions
        records, position = records.withWatermark("broker_ts", watermark), [*position, "broker_ts"]
    unique = records.dropDuplicates(position)
    writer = (
        unique.writeStream.format("parquet")
        .option("path", f"{root}/records")
        .option("checkpointLocation", f"{root}/checkpoint")
        .outputMode("append")
    )
    query = _start(writer, trigger_seconds)
    if not trigger_seconds:
        query.awaitTermination()
    return spark.read.schema(unique.schema).parquet(f"{root}/records")


def stream_error_alerts(
    spark: SparkSession,
    data_dir: str,
    threshold: int = 20,
    output_root: str | None = None,
    trigger_seconds: int | None = None,
) -> DataFrame:
    """Alerts for arrival minutes in which an app version sends at least ``threshold`` error logs.

    Counts are updated every batch and an alert row is emitted (or updated) as
    soon as its count reaches the threshold.  All minutes stay open, so late records
    count; state is one row per minute and version.
    """
    root = output_root or new_run_dir(spark, "stream_error_alerts")
    errors = parse_envelopes(stream_topic(spark, data_dir)).where(is_error())
    counts = (
        errors.groupBy(F.window("broker_ts", "1 minute").alias("w"), env("common.vc").alias("version_code"))
        .agg(F.count(F.lit(1)).alias("errors"))
        .select(F.col("w.start").alias("minute"), "version_code", "errors")
        .where(F.col("errors") >= threshold)
    )
    log = run_update_stream(counts, root, trigger_seconds)
    return log.latest(spark, ["minute", "version_code"], ["errors"])


def stream_windowed_views_watermark(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    watermark: str = "10 minutes",
    trigger_seconds: int | None = None,
) -> DataFrame:
    """Page views per one-minute client-time window, closed by a ten-minute watermark.

    Append mode emits a window once the watermark passes its end; logs older than
    the watermark are dropped, so windows still open when the input ends are not
    emitted.  A clock that runs ahead counts at its arrival (see ``_timed_pages``).
    """
    root = output_root or new_run_dir(spark, "stream_windowed_views")
    pages = _timed_pages(spark, data_dir)
    counts = (
        pages.withWatermark("event_time", watermark)
        .groupBy(F.window("event_time", "1 minute").alias("w"))
        .agg(F.count(F.lit(1)).alias("views"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "views")
    )
    writer = (
        counts.writeStream.format("parquet")
        .option("path", f"{root}/windows")
        .option("checkpointLocation", f"{root}/checkpoint")
        .outputMode("append")
    )
    query = _start(writer, trigger_seconds)
    if not trigger_seconds:
        query.awaitTermination()
    return spark.read.schema(counts.schema).parquet(f"{root}/windows")


def stream_sessionize(
    spark: SparkSession,
    data_dir: str,
    gap: str = "30 minutes",
    watermark: str = "30 minutes",
    output_root: str | None = None,
    trigger_seconds: int | None = None,
) -> DataFrame:
    """Device visits from the log stream with session windows closed by an event-time watermark."""
    root = output_root or new_run_dir(spark, "stream_sessionize")
    pages = _timed_pages(spark, data_dir).where(F.col("mid").isNotNull())
    sessions = (
        pages.withWatermark("event_time", watermark)
        .groupBy("mid", F.session_window("event_time", gap).alias("s"))
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            F.count(F.lit(1)).alias("page_views"),
        )
        .select("mid", "session_start", "session_end", "page_views")
    )
    writer = (
        sessions.writeStream.format("parquet")
        .option("path", f"{root}/sessions")
        .option("checkpointLocation", f"{root}/checkpoint")
        .outputMode("append")
    )
    query = _start(writer, trigger_seconds)
    if not trigger_seconds:
        query.awaitTermination()
    return spark.read.schema(sessions.schema).parquet(f"{root}/sessions")
