"""Queries over what the split delivers and how far it got: messages that were sent more than
once or never, keyed partitions, and the condensed ledger.  Each takes ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfan.functions.murmur import broker_partition
from logfan.functions.schemas import LOG_GROUP, LOG_TOPIC
from logfan.operators import details as D
from logfan.operators import offsets as O
from logfan.operators.parse import parse_envelopes
from logfan.plans.batch_jobs import QUARANTINE, fan_out, split_messages, split_to_folder
from logfan.plans.progress_queries import uncommitted_batches
from logfan.sinks.ledger import Ledger
from logfan.sinks.topics import DEFAULT_KEY_PARTITIONS, read_once, stream_topic_table, write_topic_table
from logfan.sources.tables import read_extents, read_ledger, topic_source
from logfan.sources.work import new_run_dir, work_dir

POSITION = ["topic", "partition", "offset"]


def _log_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extents(spark, data_dir).where(F.col("topic") == F.lit(LOG_TOPIC))


def recorded_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of every recorded micro-batch, once for each batch whose range holds them."""
    records = topic_source(spark, data_dir)
    times = O.coverage_counts(records, _log_extents(spark, data_dir)).where("times > 0")
    # Only the short positions are held in memory; sorting whole records would spill them.
    found = records.join(times.hint("shuffle_hash"), POSITION)
    return found.select(records["*"], F.explode(F.sequence(F.lit(1).cast("long"), "times")))


def send_recorded_batches(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the messages of every recorded micro-batch, with their identities, to a topic table.

    A record in the ranges of several batches is sent once for each, as after a crash.
    """
    messages = fan_out(parse_envelopes(recorded_deliveries(spark, data_dir)), identify=True)
    write_topic_table(messages.where(F.col("topic") != F.lit(QUARANTINE)), path)


def read_messages_once(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """The messages of all recorded micro-batches, each once, however often its batch was sent."""
    root = output_root or new_run_dir(spark, "read_messages_once")
    send_recorded_batches(spark, data_dir, f"{root}/sent")
    return read_once(stream_topic_table(spark, f"{root}/sent"), f"{root}/reader")


def keyed_partition_load(spark: SparkSession, data_dir: str, partitions: int = DEFAULT_KEY_PARTITIONS) -> DataFrame:
    """Messages and devices in each broker partition if page messages are keyed by device.

    Names the device with the most messages in each, the smallest one on ties.
    """
    pages = D.page_log(parse_envelopes(topic_source(spark, data_dir))).where("mid IS NOT NULL")
    keys = pages.groupBy("mid").agg(F.count("*").alias("n"))  # so that each key is hashed once
    load = keys.groupBy(broker_partition(F.col("mid"), partitions).alias("partition")).agg(
        F.sum("n").alias("messages"),
        F.count("*").alias("keys"),
        F.min(F.struct((-F.col("n")).alias("n"), "mid")).alias("top"),
    )
    every = spark.range(partitions).select(F.col("id").cast("int").alias("partition"))
    return every.join(load, "partition", "left").select(
        "partition",
        F.coalesce("messages", F.lit(0)).alias("messages"),
        F.coalesce("keys", F.lit(0)).alias("keys"),
        F.col("top.mid").alias("top_key"),
        F.coalesce(-F.col("top.n"), F.lit(0)).alias("top_key_messages"),
    )


def compact_offset_ledger(spark: SparkSession, data_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Condense the ledger into a snapshot of each partition's latest commit, and return it."""
    commits = ledger_dir or f"{new_run_dir(spark, 'compact_offset_ledger')}/commits"
    return Ledger(spark, commits, seed=read_ledger(spark, data_dir)).compact()


def missed_records(spark: SparkSession, data_dir: str, group_id: str = LOG_GROUP) -> DataFrame:
    """Log records below the group's committed offset that no committed micro-batch covered."""
    committed = O.committed_positions(read_ledger(spark, data_dir), LOG_TOPIC, group_id)
    ranges = [{"partition": p, "from_offset": 0, "until_offset": end} for p, end in committed.items()]
    records = topic_source(spark, data_dir).where(O.in_ranges(ranges))
    batch = ["query_id", "batch_id"]
    done = _log_extents(spark, data_dir).join(uncommitted_batches(spark, data_dir, group_id), batch, "left_anti")
    missed = O.coverage_counts(records, done).where("times = 0").select(*POSITION)
    return records.join(missed, POSITION, "left_semi")


def backfill_missed_records(
    spark: SparkSession, data_dir: str, group_id: str = LOG_GROUP, output_dir: str | None = None
) -> DataFrame:
    """Split the log records that the continuous split skipped, for example after a lost checkpoint.

    Output and quarantine go to a folder of their own beside the batches' output.  A second run
    overwrites it.  The ledger is not touched.
    """
    root = output_dir or work_dir(spark, "backfill_missed", f"group={group_id}")
    return split_messages(spark, split_to_folder(missed_records(spark, data_dir, group_id), root, typed_tables=False))
