"""Streams that watch other streams: duration and backlog of each batch of the split, topic
partitions that fall silent, and checkpoints that disagree with the offset ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logfan.functions.schemas import LOG_GROUP, LOG_TOPIC
from logfan.operators import offsets as O
from logfan.sinks.ledger import Ledger
from logfan.sources.tables import read_ledger, stream_raw, stream_topic, topic_source
from logfan.sources.work import new_run_dir
from logfan.streaming.split_stream import DEFAULT_TRIGGER_SECONDS, run_update_stream, split_stream

REPORT_DDL = "run STRING, batch BIGINT, records BIGINT, started_at TIMESTAMP, duration_ms BIGINT"


def batch_reports(reports_dir: str, total: int, interval_ms: int, spark: SparkSession) -> DataFrame:
    """Size, duration and backlog of each batch that read records, of ``total`` records in the topic."""
    so_far = Window.partitionBy("run").orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    return (
        spark.read.schema(REPORT_DDL)
        .parquet(reports_dir)
        .where("records > 0")
        .select(
            F.col("batch").alias("batch_id"),
            "started_at",
            "records",
            "duration_ms",
            (F.lit(total) - F.sum("records").over(so_far)).alias("records_behind"),
            (F.col("duration_ms") > interval_ms).alias("slow"),
        )
    )


def split_batch_report(
    spark: SparkSession,
    data_dir: str,
    interval_ms: int = DEFAULT_TRIGGER_SECONDS * 1000,
    output_root: str | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Run the continuous split to the topic's end and report how each micro-batch did.

    Each batch writes its row into a folder of its own once its output is there, so the report
    outlives the stream, and a batch replayed after a crash keeps one row.
    """
    root = output_root or new_run_dir(spark, "split_batch_report")
    ledger = Ledger(spark, f"{root}/ledger")
    source = stream_topic(spark, data_dir, max_bytes_per_trigger=max_bytes_per_trigger)
    split_stream(spark, source, root, ledger, report=True).awaitTermination()
    return batch_reports(f"{root}/reports", topic_source(spark, data_dir).count(), interval_ms, spark)


def silences(activity: DataFrame, limit_seconds: int) -> DataFrame:
    """Gaps of more than ``limit_seconds`` between the records of a partition.

    ``activity`` has the ``first`` and ``last`` record time of each partition and ``bucket``; a
    bucket is no longer than the limit, so gaps lie only between buckets.  A partition silent
    up to the latest record of all has no ``resumed_at`` yet.
    """
    latest = activity.agg(F.max("last").alias("latest"))
    limit = F.make_dt_interval(secs=F.lit(limit_seconds))
    following = F.lead("first").over(Window.partitionBy("topic", "partition").orderBy("bucket"))
    return (
        activity.select("topic", "partition", F.col("last").alias("silent_since"), following.alias("resumed_at"))
        .join(F.broadcast(latest))  # one row
        .where(F.coalesce("resumed_at", "latest") > F.col("silent_since") + limit)
        .drop("latest")
    )


def stream_silent_partitions(
    spark: SparkSession,
    data_dir: str,
    limit_seconds: int = 600,
    output_root: str | None = None,
    trigger_seconds: int | None = None,
) -> DataFrame:
    """Times in which a topic partition received nothing for more than ten minutes.

    The stream keeps the first and last record time of each partition and ten-minute bucket in
    its checkpoint, whatever order records arrive in.  Read after any batch, the result lists
    running silences too; their end is added once records come again.
    """
    root = output_root or new_run_dir(spark, "stream_silent_partitions")
    bucket = F.floor(F.unix_micros("broker_ts") / F.lit(limit_seconds * 1_000_000)).alias("bucket")
    activity = (
        stream_raw(spark, data_dir)
        .groupBy("topic", "partition", bucket)
        .agg(F.min("broker_ts").alias("first"), F.max("broker_ts").alias("last"))
    )
    log = run_update_stream(activity, root, trigger_seconds)
    return silences(log.latest(spark, ["topic", "partition", "bucket"], ["first", "last"]), limit_seconds)


def checkpoint_positions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``partition`` and ``checkpoint_offset`` from the state that a position-tracking stream left."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.partition", F.col("value.max").alias("checkpoint_offset"))


def checkpoint_ledger_diff(
    spark: SparkSession, data_dir: str, group_id: str = LOG_GROUP, output_root: str | None = None
) -> DataFrame:
    """Partitions where a stream's checkpoint and the group's committed offset differ.

    A restarted stream follows its checkpoint, so a manual rewind of the ledger has no effect
    until the two agree.  Positions come from Spark's own state files in the checkpoint.
    """
    root = output_root or new_run_dir(spark, "checkpoint_ledger_diff")
    positions = stream_topic(spark, data_dir).groupBy("partition").agg(F.max(F.col("offset") + 1).alias("next_offset"))
    run_update_stream(positions, root, None)
    committed = O.read_offsets(
        read_ledger(spark, data_dir).where((F.col("topic") == F.lit(LOG_TOPIC)) & (F.col("group_id") == F.lit(group_id)))
    ).select("partition", F.col("until_offset").alias("committed"))
    both = checkpoint_positions(spark, f"{root}/checkpoint").join(committed, "partition", "full_outer")
    return both.where(~F.col("checkpoint_offset").eqNullSafe(F.col("committed")))
