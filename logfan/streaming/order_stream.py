"""Watch the shop's orders while their change events stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfan.plans.order_queries import ORDER_DDL, ORDER_TABLE, order_records
from logfan.sources.tables import stream_table
from logfan.sources.work import new_run_dir
from logfan.streaming.split_stream import UpdateLog, run_update_stream

WAIT_MINUTES = 30


def order_progress(rows: DataFrame) -> DataFrame:
    """Per order, its earliest insert, its earliest change and its latest record.

    All three are minima or maxima, so late, repeated and reordered events lead to the same
    row.  Records that belong to no order share a row without an id, which only tells the time.
    """
    inserted = F.when((F.col("type") == "insert") & F.col("broker_ts").isNotNull(), F.struct("broker_ts", "position", "user_id"))
    changed = F.when(F.col("type").isin("update", "delete"), F.col("broker_ts"))
    return (
        order_records(rows)
        .groupBy("order_id")
        .agg(F.min(inserted).alias("inserted"), F.min(changed).alias("changed_at"), F.max("broker_ts").alias("seen_at"))
    )


def stalled_orders(progress: DataFrame, wait_minutes: int = WAIT_MINUTES) -> DataFrame:
    """Orders that nobody changed until their due time, ``wait_minutes`` after they were placed.

    ``progress`` has the columns of ``order_progress``.  The time is that of the latest record,
    so an order shows as soon as any record arrives after its due time.
    """
    now = progress.agg(F.max("seen_at").alias("now"))
    created_at = F.col("inserted.broker_ts")
    due = progress.where("order_id IS NOT NULL AND inserted IS NOT NULL").select(
        "order_id",
        F.col("inserted.user_id").alias("user_id"),
        created_at.alias("created_at"),
        (created_at + F.make_dt_interval(mins=F.lit(wait_minutes))).alias("due_at"),
        "changed_at",
    )
    untouched = F.col("changed_at").isNull() | (F.col("changed_at") > F.col("due_at"))
    return due.where(untouched).join(F.broadcast(now), F.col("due_at") < F.col("now")).drop("changed_at", "now")


def read_stalled_orders(spark: SparkSession, root: str, wait_minutes: int = WAIT_MINUTES) -> DataFrame:
    """The orders that are stalled as of the last micro-batch of the stream under ``root``."""
    progress = UpdateLog(f"{root}/updates").latest(spark, ["order_id"], ["inserted", "changed_at", "seen_at"])
    return stalled_orders(progress, wait_minutes)


def stream_stalled_orders(
    spark: SparkSession,
    data_dir: str,
    wait_minutes: int = WAIT_MINUTES,
    output_root: str | None = None,
    trigger_seconds: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """New orders that nobody pays, changes or cancels in time, so that buyers can be reminded.

    Waiting orders are kept in the stream's checkpoint, so a restart forgets none.  With
    ``trigger_seconds`` the stream goes on; ``read_stalled_orders`` gives the report after
    each of its batches.
    """
    root = output_root or new_run_dir(spark, "stream_stalled_orders")
    rows = stream_table(spark, data_dir, ORDER_TABLE, ORDER_DDL, max_bytes_per_trigger)
    run_update_stream(order_progress(rows), root, trigger_seconds)
    return read_stalled_orders(spark, root, wait_minutes)
