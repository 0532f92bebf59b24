"""Tables that follow their source over time: rows of a changing database, app versions of devices.

Both jobs merge batches into a persistent table.  Merging the same records in several
batches, in any order or twice, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logfan.functions.schemas import JSON_OPTIONS
from logfan.operators import details as D
from logfan.operators.parse import is_one_object, parse_envelopes
from logfan.sinks.versions import VersionedTable
from logfan.sources.tables import topic_source
from logfan.sources.work import new_run_dir

CHANGE_TOPIC = "ODS_BASE_DB"
CHANGE_TYPES = ("insert", "bootstrap-insert", "update", "delete")

_ROW_KEY = ("database", "source_table", "row_id")
_ROWS_DDL = (
    "database STRING, source_table STRING, row_id STRING, data STRING, deleted BOOLEAN,"
    " position STRUCT<broker_ts: TIMESTAMP, partition: INT, offset: BIGINT>"
)


def _is_text(value: Column) -> Column:
    return (F.schema_of_variant(value) == "STRING") & (value.cast("string") != "")


def read_change_events(raw: DataFrame) -> DataFrame:
    """Change events with their row's key, and ``reason``, null for events that can be applied.

    Members keep their JSON type, as a number can identify a row but not name a table.
    """
    members = "database variant, `table` variant, type variant, data variant"
    event = F.from_json("value", members, JSON_OPTIONS)
    read = raw.select("*", F.inline(F.array(event)), is_one_object(F.col("value")).alias("one"))
    row_id = F.try_variant_get("data", "$.id", "variant")
    holds = lambda check: F.coalesce(check, F.lit(False))
    is_number = F.regexp_like(F.schema_of_variant(row_id), F.lit("^(BIGINT|DECIMAL|FLOAT|DOUBLE)"))
    reason = (
        F.when(~holds(F.col("one")), "malformed")
        .when(~holds(_is_text(F.col("database")) & _is_text(F.col("table"))), "no_table")
        .when(~holds(_is_text(F.col("type")) & F.col("type").cast("string").isin(*CHANGE_TYPES)), "unknown_type")
        .when(~holds(F.startswith(F.schema_of_variant("data"), F.lit("OBJECT"))), "no_data")
        .when(~holds(is_number | _is_text(row_id)), "no_row_id")
    )
    return read.select(
        *raw.columns,
        F.col("database").cast("string").alias("database"),
        F.col("table").cast("string").alias("source_table"),
        row_id.cast("string").alias("row_id"),
        F.to_json("data").alias("data"),
        (F.col("type").cast("string") == "delete").alias("deleted"),
        F.struct("broker_ts", "partition", "offset").alias("position"),
        reason.alias("reason"),
    )


class DatabaseCopy:
    """Current rows of every source table, rebuilt from change events.

    Deleted rows stay in the table as marks, so an older event that arrives late never
    revives them.  Events that can't be applied go to ``<root>/quarantine`` with a reason.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.latest = VersionedTable(spark, f"{root}/rows", _ROWS_DDL)

    def apply(self, raw: DataFrame) -> None:
        events = read_change_events(raw)
        version = self.latest.version() + 1
        unusable = events.where(F.col("reason").isNotNull()).select(*raw.columns, "reason")
        unusable.write.mode("overwrite").parquet(f"{self.root}/quarantine/v={version}")
        names = [*_ROW_KEY, "data", "deleted", "position"]
        rows = self.latest.read().unionByName(events.where(F.col("reason").isNull()).select(*names))
        newest = F.max_by(F.struct("data", "deleted", "position"), "position").alias("newest")
        self.latest.replace(rows.groupBy(*_ROW_KEY).agg(newest).select(*_ROW_KEY, "newest.*"))

    def rows(self) -> DataFrame:
        return self.latest.read().where(~F.col("deleted")).select(*_ROW_KEY, "data", F.col("position.broker_ts").alias("changed_at"))


def apply_db_changes(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Current rows of the source database, from its change events: each row's latest data and when it changed."""
    copy = DatabaseCopy(spark, output_dir or new_run_dir(spark, "database_copy"))
    copy.apply(topic_source(spark, data_dir, CHANGE_TOPIC))
    return copy.rows()


_SEEN_DDL = "mid STRING, ts BIGINT, version_code STRING"
_PERIODS_DDL = "mid STRING, version_code STRING, valid_from BIGINT, valid_to BIGINT"
HOUR_MS = 3_600_000


def version_periods(seen: DataFrame) -> DataFrame:
    """Unbroken runs of one app version on a device, from rows of ``mid, ts, version_code``.

    Changes are first looked for inside each device's hours.  Only an hour's first row and
    its changes go on to the window over the whole device, so a device that sends a large
    part of all logs needs no large task.
    """
    times = seen.groupBy("mid", "ts").agg(F.max("version_code").alias("version_code"))
    hours = Window.partitionBy("mid", F.floor(F.col("ts") / F.lit(HOUR_MS))).orderBy("ts")
    device = Window.partitionBy("mid").orderBy("ts")
    changed = lambda over: ~F.col("version_code").eqNullSafe(F.lag("version_code").over(over))
    for over in (hours, device):
        times = times.withColumn("changed", changed(over)).where("changed").drop("changed")
    return times.select("mid", "version_code", F.col("ts").alias("valid_from"), F.lead("ts").over(device).alias("valid_to"))


class VersionHistory:
    """Which app version each device ran from when to when.

    A late log can split a period, and where its second part starts depends on the times
    inside it.  So all times seen are kept in ``<root>/seen``, to which merges only add, and
    the periods of the devices in a batch are worked out anew from them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.seen = f"{root}/seen"
        self.periods = VersionedTable(spark, f"{root}/periods", _PERIODS_DDL)

    def merge(self, pages: DataFrame) -> None:
        known = pages.where("mid IS NOT NULL AND version_code IS NOT NULL AND ts IS NOT NULL")
        batch = f"{self.seen}/batch={self.periods.version() + 1}"
        known.select("mid", "ts", "version_code").distinct().write.mode("overwrite").parquet(batch)
        devices = self.spark.read.schema(_SEEN_DDL).parquet(batch).select("mid").distinct()
        seen = self.spark.read.schema(_SEEN_DDL).parquet(self.seen).select("mid", "ts", "version_code")
        others = self.periods.read().join(devices, "mid", "left_anti")
        self.periods.replace(others.unionByName(version_periods(seen.join(devices, "mid", "left_semi"))))


def device_version_history(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Periods in which each device ran one app version, corrected by logs that arrive late."""
    history = VersionHistory(spark, output_dir or new_run_dir(spark, "version_history"))
    history.merge(D.page_log(parse_envelopes(topic_source(spark, data_dir))))
    return history.periods.read()
