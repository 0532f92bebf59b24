"""Batch jobs of the log split that write tables: the full ODS-to-detail split,
the six typed tables, batch replays, time-window backfills, topic sinks, ledger
commits and the device dimension merge.

`split_to_folder` is the one write path.  It parses a raw batch once and writes
every outcome of every record, messages and quarantined rejects alike, in a
single pass to a topic table partitioned by topic (rejects in a reserved
quarantine partition).  Typed tables are then decoded from their own partition
of that table with a declared schema, so they cost one read of the output, not
another parse of the input.  Folders are overwritten, so re-running a batch
replaces its output.  Offsets are committed only after every write succeeded.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logfan.functions.schemas import (
    ACTION_COLUMNS,
    DISPLAY_COLUMNS,
    LOG_GROUP,
    LOG_TOPIC,
    PAGE_COLUMNS,
    RAW_COLUMNS,
    RAW_SCHEMA,
    START_COLUMNS,
    ddl,
    names,
)
from logfan.operators import details as D
from logfan.operators import offsets as O
from logfan.operators.parse import STATUS, fail_on_reject, is_reject, parse_envelopes
from logfan.operators.routing import MESSAGE_TYPE, Topics, message_array, with_message_fields
from logfan.sinks.ledger import Ledger
from logfan.sinks.topics import (
    identity_headers,
    read_keyed_topic_table,
    read_topic_table,
    write_keyed_topic_table,
    write_topic_table,
)
from logfan.sources.tables import read_extents, read_ledger, topic_source
from logfan.sources.work import new_run_dir, work_dir

# Partition of the staged topic table that holds rejected records.
QUARANTINE = "_quarantine"
REJECT_COLUMNS = [(f.name, f.dataType.simpleString()) for f in RAW_SCHEMA.fields] + [("reason", "string")]


@dataclass(frozen=True)
class SplitOutput:
    """Folders written by one split of one batch."""

    root: str
    messages_dir: str | None = None

    @property
    def messages(self) -> str:
        return self.messages_dir or f"{self.root}/messages"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"


def fan_out(parsed: DataFrame, topics: Topics = Topics(), identify: bool = False) -> DataFrame:
    """Every message of every record plus one quarantine row per reject, in one pass.

    With ``identify``, messages carry their identity in ``headers``.
    """
    raw_json = F.to_json(F.struct(*[F.col(c) for c in RAW_COLUMNS], F.col(STATUS).alias("reason")))
    reject = F.when(
        is_reject(), F.array(F.struct(F.lit(QUARANTINE).alias("topic"), raw_json.alias("value")))
    )
    everything = F.concat(message_array(topics), F.coalesce(reject.cast(MESSAGE_TYPE), F.array().cast(MESSAGE_TYPE)))
    if not identify:
        return with_message_fields(parsed).select(F.inline(everything))
    numbered = with_message_fields(parsed).select("partition", "offset", F.posexplode(everything).alias("no", "message"))
    headers = identity_headers(F.col("partition"), F.col("offset"), F.col("no"))
    return numbered.select("message.topic", "message.value", headers.alias("headers"))


def _decode(spark: SparkSession, out: SplitOutput, topic: str, columns: list[tuple[str, str]]) -> DataFrame:
    msgs = read_topic_table(spark, out.messages).where(F.col("topic") == F.lit(topic))
    rows = msgs.select(F.from_json(F.col("value"), ddl(columns)).alias("r"))
    return rows.select(*[F.col(f"r.`{c}`").alias(c) for c in names(columns)])


def split_to_folder(
    raw: DataFrame,
    root: str,
    topics: Topics = Topics(),
    on_invalid: str = "quarantine",
    typed_tables: bool = True,
    messages_dir: str | None = None,
    identify: bool = False,
) -> SplitOutput:
    """Split a raw batch into messages, quarantine and (optionally) typed tables under ``root``."""
    spark = raw.sparkSession
    parsed = parse_envelopes(raw)
    if on_invalid == "fail":
        parsed = fail_on_reject(parsed)
    elif on_invalid != "quarantine":
        raise ValueError("on_invalid must be 'quarantine' or 'fail'")
    out = SplitOutput(root, messages_dir)
    write_topic_table(fan_out(parsed, topics, identify), out.messages)
    if typed_tables:
        tables = {
            "page": (topics.page, PAGE_COLUMNS),
            "display": (topics.display, DISPLAY_COLUMNS),
            "action": (topics.action, ACTION_COLUMNS),
            "start": (topics.start, START_COLUMNS),
            "reject": (QUARANTINE, REJECT_COLUMNS),
        }
        for name, (topic, columns) in tables.items():
            _decode(spark, out, topic, columns).write.mode("overwrite").parquet(out.table(name))
        errors = read_topic_table(spark, out.messages).where(F.col("topic") == F.lit(topics.error))
        errors.select("value").write.mode("overwrite").parquet(out.table("error"))
    return out


def split_messages(spark: SparkSession, out: SplitOutput) -> DataFrame:
    """The detail-topic messages of a split, read back: ``(topic, value)``."""
    return read_topic_table(spark, out.messages).where(F.col("topic") != F.lit(QUARANTINE)).select("topic", "value")


def ods_to_dwd_batch(
    spark: SparkSession,
    data_dir: str,
    group_id: str = LOG_GROUP,
    topics: Topics = Topics(),
    on_invalid: str = "quarantine",
    output_dir: str | None = None,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Split the whole log topic into the detail layer and commit its offsets.

    Writes messages per topic, the five typed detail tables and the quarantine
    table, records each partition's processed offset range, and only then appends
    one ledger commit for ``group_id``.
    """
    root = output_dir or new_run_dir(spark, "ods_to_dwd")
    raw = topic_source(spark, data_dir)
    out = split_to_folder(raw, root, topics, on_invalid)
    ranges_path = f"{root}/offset_ranges"
    O.batch_offset_ranges(raw).write.mode("overwrite").parquet(ranges_path)
    ledger = Ledger(spark, ledger_dir or f"{root}/ledger", seed=read_ledger(spark, data_dir))
    ledger.commit(spark.read.parquet(ranges_path), group_id, LOG_TOPIC)
    return split_messages(spark, out)


def split_to_detail_tables(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the five detail tables and the reject table; one row count per table."""
    root = output_dir or new_run_dir(spark, "detail_tables")
    out = split_to_folder(topic_source(spark, data_dir), root)
    counts = None
    for name in ("page", "display", "action", "start", "error", "reject"):
        # A global aggregate yields one row even for an empty table.
        c = spark.read.parquet(out.table(name)).groupBy().agg(F.count(F.lit(1)).alias("rows"))
        c = c.select(F.lit(name).alias("output"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def default_replay_batch(spark: SparkSession, data_dir: str) -> tuple[str, int]:
    """The earliest planned recorded batch of the log topic that read any offsets."""
    row = (
        read_extents(spark, data_dir)
        .where((F.col("topic") == F.lit(LOG_TOPIC)) & (F.col("from_offset") < F.col("until_offset")))
        .orderBy("planned_at", "query_id", "batch_id")
        .select("query_id", "batch_id")
        .first()
    )
    return (row["query_id"], row["batch_id"]) if row else ("", -1)


def replay_batch(
    spark: SparkSession,
    data_dir: str,
    query_id: str | None = None,
    batch_id: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Re-split exactly the offset ranges one recorded micro-batch covered.

    Output goes to the batch's own folder and is overwritten, so a second replay
    leaves one copy.  The ledger is not touched.
    """
    if query_id is None or batch_id is None:
        query_id, batch_id = default_replay_batch(spark, data_dir)
    ranges = read_extents(spark, data_dir).where(
        (F.col("query_id") == F.lit(query_id))
        & (F.col("batch_id") == F.lit(batch_id))
        & (F.col("topic") == F.lit(LOG_TOPIC))
    )
    root = output_dir or work_dir(spark, "replay", f"query_id={query_id}", f"batch_id={batch_id}")
    inside = O.in_ranges(ranges.collect())  # at most one row for each partition
    out = split_to_folder(topic_source(spark, data_dir).where(inside), root, typed_tables=False)
    return split_messages(spark, out)


def default_backfill_window(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """The first UTC day on which log records reached the broker."""
    first = topic_source(spark, data_dir).agg(F.min("broker_ts").alias("t")).first()["t"]
    if first is None:
        return ("1970-01-01 00:00:00", "1970-01-01 00:00:00")
    day = first.astimezone(timezone.utc).date()
    return (f"{day} 00:00:00", f"{day + timedelta(days=1)} 00:00:00")


def utc_micros(text: str) -> int:
    """Epoch microseconds of a UTC wall-clock time such as '2026-03-02 00:00:00'."""
    t = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    return int(t.timestamp()) * 1_000_000 + t.microsecond


def broker_window(raw: DataFrame, start: str, end: str) -> DataFrame:
    """Records that reached the broker in [start, end), UTC; the bounds are
    timestamp literals, so Parquet row groups outside the window are skipped."""
    lo = F.timestamp_micros(F.lit(utc_micros(start)))
    hi = F.timestamp_micros(F.lit(utc_micros(end)))
    return raw.where((F.col("broker_ts") >= lo) & (F.col("broker_ts") < hi))


def backfill_time_range(
    spark: SparkSession,
    data_dir: str,
    start: str | None = None,
    end: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Re-split the log records that reached the broker in [start, end) (UTC).

    Output goes to the window's own folder and is overwritten; the ledger is not touched.
    """
    if start is None or end is None:
        start, end = default_backfill_window(spark, data_dir)
    tag = f"{start}_{end}".replace(" ", "T").replace(":", "")
    root = output_dir or work_dir(spark, "backfill", f"window={tag}")
    out = split_to_folder(broker_window(topic_source(spark, data_dir), start, end), root, typed_tables=False)
    return split_messages(spark, out)


def topic_sink(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every split message to its topic (a topic table here) and read back what was written."""
    from logfan.operators.routing import split_log

    root = output_dir or new_run_dir(spark, "topic_sink")
    write_topic_table(split_log(parse_envelopes(topic_source(spark, data_dir))), root)
    return read_topic_table(spark, root)


def keyed_topic_sink(
    spark: SparkSession, data_dir: str, partitions: int = 6, output_dir: str | None = None
) -> DataFrame:
    """Write page messages keyed by device so that one key lands in one partition."""
    from logfan.operators import details as D

    page = D.page_log(parse_envelopes(topic_source(spark, data_dir)))
    keyed = page.select(
        F.lit(Topics().page).alias("topic"),
        F.col("mid").alias("key"),
        F.to_json(F.struct(*[F.col(c) for c in sorted(page.columns)])).alias("value"),
    )
    root = output_dir or new_run_dir(spark, "keyed_topic_sink")
    write_keyed_topic_table(keyed, root, partitions)
    return read_keyed_topic_table(spark, root)


def commit_offsets(
    spark: SparkSession, data_dir: str, group_id: str = LOG_GROUP, ledger_dir: str | None = None
) -> DataFrame:
    """Append one commit of the log topic's end offsets for ``group_id``; returns the whole ledger."""
    ledger = Ledger(spark, ledger_dir or f"{new_run_dir(spark, 'ledger')}/commits", seed=read_ledger(spark, data_dir))
    ranges = O.batch_offset_ranges(topic_source(spark, data_dir))
    ledger.commit(ranges, group_id, LOG_TOPIC)
    return ledger.read()


# --- device dimension ----------------------------------------------------------

PROFILE_DDL = (
    "mid STRING, first_ts BIGINT, last_ts BIGINT, page_views BIGINT,"
    " last_version_code STRING, last_brand STRING"
)


def profile_of(pages: DataFrame) -> DataFrame:
    """Device profile rows of a batch of page views.

    The last version and brand come from the rows at the device's last time;
    ordering by (ts, is-not-null, value) picks the largest non-null value there.
    """
    return (
        pages.where(F.col("mid").isNotNull())
        .groupBy("mid")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count(F.lit(1)).alias("page_views"),
            F.max(F.struct("ts", F.col("version_code").isNotNull(), "version_code")).alias("_v"),
            F.max(F.struct("ts", F.col("brand").isNotNull(), "brand")).alias("_b"),
        )
        .select(
            "mid",
            "first_ts",
            "last_ts",
            "page_views",
            F.col("_v.version_code").alias("last_version_code"),
            F.col("_b.brand").alias("last_brand"),
        )
    )


def merge_profiles(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch's device profiles into the dimension (commutative and associative)."""
    a = current.alias("a")
    b = batch.alias("b")
    joined = a.join(b, "mid", "full_outer")

    def latest(col: str) -> Column:
        ta, tb = F.col("a.last_ts"), F.col("b.last_ts")
        va, vb = F.col(f"a.{col}"), F.col(f"b.{col}")
        return (
            F.when(ta.isNull(), vb)
            .when(tb.isNull(), va)
            .when(ta > tb, va)
            .when(tb > ta, vb)
            .otherwise(F.greatest(va, vb))
        )

    return joined.select(
        "mid",
        F.least("a.first_ts", "b.first_ts").alias("first_ts"),
        F.greatest("a.last_ts", "b.last_ts").alias("last_ts"),
        (F.coalesce("a.page_views", F.lit(0)) + F.coalesce("b.page_views", F.lit(0))).alias("page_views"),
        latest("last_version_code").alias("last_version_code"),
        latest("last_brand").alias("last_brand"),
    )


MERGED_DDL = "topic STRING, partition INT, bucket BIGINT, offsets BINARY, version INT"


def _is_marked(bitmap: Column, position: Column) -> Column:
    """Whether a bit is set in a bitmap of ``bitmap_construct_agg``."""
    byte = F.conv(F.hex(F.substring(bitmap, F.expr("position div 8 + 1"), F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, position % 8) == 1


class DeviceDimension:
    """A persistent device table, rewritten as a new version for each merged batch.

    Versions live in ``<root>/v=<n>``.  ``<root>/merged`` marks the offsets merged so far, one
    bit for each, so a record counts once, whenever it arrives and however batches are cut.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def merged(self) -> DataFrame:
        try:
            found = self.spark.read.schema(MERGED_DDL).parquet(f"{self.root}/merged")
            found.schema  # resolve the path now
            return found
        except AnalysisException:
            return self.spark.createDataFrame([], MERGED_DDL)

    def version(self) -> int:
        return self.merged().agg(F.max("version")).first()[0] or 0

    def table(self) -> DataFrame:
        v = self.version()
        if v == 0:
            return self.spark.createDataFrame([], PROFILE_DDL)
        return self.spark.read.schema(PROFILE_DDL).parquet(f"{self.root}/v={v}")

    def merge(self, raw: DataFrame) -> bool:
        """Merge the raw log records whose offsets weren't merged before; False if there are none.

        Batches may come in any order and interleave.  Repeats of a record, which share its
        offset, count if they come in the same batch.
        """
        keys = ["topic", "partition", "bucket"]
        raw = raw.withColumns(
            {"bucket": F.bitmap_bucket_number("offset"), "position": F.bitmap_bit_position("offset").cast("int")}
        )
        done = self.merged().select(*(F.col(c).alias(f"_{c}") for c in keys), "offsets")
        same = [F.col(c) == F.col(f"_{c}") for c in keys]
        new = raw.join(done, [*same, _is_marked(F.col("offsets"), F.col("position"))], "left_anti")
        version = self.version() + 1
        marks = new.groupBy(*keys).agg(F.bitmap_construct_agg("position").alias("offsets")).withColumn("version", F.lit(version))
        staged = f"{self.root}/marks={version}"
        marks.write.mode("overwrite").parquet(staged)
        marks = self.spark.read.schema(MERGED_DDL).parquet(staged)
        if marks.isEmpty():
            return False
        pages = D.page_log(parse_envelopes(new.select(*RAW_COLUMNS)))
        merge_profiles(self.table(), profile_of(pages)).write.mode("overwrite").parquet(f"{self.root}/v={version}")
        marks.write.mode("append").parquet(f"{self.root}/merged")
        return True


def device_profile_upsert(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Bring the device dimension up to date with all records of the log topic not merged before."""
    dimension = DeviceDimension(spark, output_dir or new_run_dir(spark, "device_dimension"))
    dimension.merge(topic_source(spark, data_dir))
    return dimension.table()
