"""Queries over consumer progress and the raw topic: offset ranges, the commit
ledger, start positions, lag, batch coverage, duplicates and arrival traffic.
Each takes ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfan.functions.coerce import long_or_zero, ts_utc_day, ts_utc_trunc
from logfan.functions.schemas import JSON_OPTIONS, LOG_GROUP, LOG_TOPIC
from logfan.operators import offsets as O
from logfan.operators.parse import env, is_error, is_one_object, is_valid, parse_envelopes
from logfan.sinks.topics import start_position
from logfan.sources.tables import read_extents, read_ledger, read_raw, topic_source


def batch_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset range and record count of every topic partition, before any filtering."""
    return O.batch_offset_ranges(read_raw(spark, data_dir))


def read_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.read_offsets(read_ledger(spark, data_dir))


def starting_offsets(
    spark: SparkSession, data_dir: str, topic: str = LOG_TOPIC, group_id: str = LOG_GROUP
) -> DataFrame:
    return O.starting_offsets(read_raw(spark, data_dir), read_ledger(spark, data_dir), topic, group_id)


def broker_stream_source(
    spark: SparkSession, data_dir: str, topic: str = LOG_TOPIC, group_id: str = LOG_GROUP
) -> DataFrame:
    """Where a broker's stream reader has to start to go on after a group's last commit.

    The position goes to ``logfan.sinks.topics.stream_kafka``, which opens the topic there.
    """
    position = start_position(starting_offsets(spark, data_dir, topic, group_id))
    return position.select("topic", F.lit(group_id).alias("group_id"), "start_position")


def db_change_events_summary(spark: SparkSession, data_dir: str, topic: str = "ODS_BASE_DB") -> DataFrame:
    """Change events per source table and kind of change; unreadable ones count under null."""
    value = F.col("value")
    event = F.when(is_one_object(value), F.from_json(value, "`table` string, type string", JSON_OPTIONS))
    return (
        topic_source(spark, data_dir, topic)
        .groupBy(event["table"].alias("source_table"), event["type"].alias("change_type"))
        .agg(F.count("*").alias("events"))
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.consumer_lag(read_raw(spark, data_dir), read_ledger(spark, data_dir))


def ledger_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.ledger_rewinds(read_ledger(spark, data_dir))


def topic_source_query(spark: SparkSession, data_dir: str, topic: str = LOG_TOPIC) -> DataFrame:
    """All six raw columns of one topic's records."""
    return topic_source(spark, data_dir, topic)


def topic_source_from_offsets(
    spark: SparkSession, data_dir: str, topic: str = LOG_TOPIC, group_id: str = LOG_GROUP
) -> DataFrame:
    """Records of ``topic`` from the group's committed offsets on, inclusive."""
    committed = O.committed_positions(read_ledger(spark, data_dir), topic, group_id)
    return topic_source(spark, data_dir, topic).where(O.from_positions(committed))


def _log_extents(spark: SparkSession, data_dir: str, topic: str = LOG_TOPIC) -> DataFrame:
    return read_extents(spark, data_dir).where(F.col("topic") == F.lit(topic))


def extent_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log records that no recorded micro-batch ever covered."""
    counts = O.coverage_counts(topic_source(spark, data_dir), _log_extents(spark, data_dir))
    return counts.where(F.col("times") == 0).select("partition", "offset")


def extent_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log records covered by two or more recorded micro-batches."""
    counts = O.coverage_counts(topic_source(spark, data_dir), _log_extents(spark, data_dir))
    return counts.where(F.col("times") >= 2).select("partition", "offset", "times")


def uncommitted_batches(spark: SparkSession, data_dir: str, group_id: str = LOG_GROUP) -> DataFrame:
    """Recorded batches whose end offsets never reached the ledger, with their record counts."""
    extents = read_extents(spark, data_dir)
    non_empty = extents.where(F.col("from_offset") < F.col("until_offset"))
    committed_ends = (
        read_ledger(spark, data_dir)
        .where(F.col("group_id") == F.lit(group_id))
        .select("topic", "partition", "until_offset", F.lit(1).alias("_hit"))
        .distinct()
    )
    batch = ["query_id", "batch_id"]
    open_batches = (
        non_empty.join(committed_ends, ["topic", "partition", "until_offset"], "left")
        .groupBy(*batch)
        .agg(F.min(F.coalesce(F.col("_hit"), F.lit(0))).alias("_all_hit"))
        .where(F.col("_all_hit") == 0)
        .select(*batch)
    )
    planned = extents.join(open_batches, batch, "left_semi").groupBy(*batch).agg(
        F.min("planned_at").alias("planned_at")
    )
    open_ranges = non_empty.join(open_batches, batch, "left_semi")
    raw = read_raw(spark, data_dir)
    counts = O.records_in_ranges(raw, open_ranges, batch).groupBy(*batch).agg(
        F.sum("records").alias("records")
    )
    return planned.join(counts, batch, "left").select(
        *batch, "planned_at", F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records")
    )


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic positions held by more than one raw row."""
    return (
        read_raw(spark, data_dir)
        .groupBy("topic", "partition", "offset")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def redelivered_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log texts delivered at two or more distinct topic positions.

    Positions are grouped by a SHA-256 digest of the text, so the shuffle moves
    32-byte digests instead of whole (possibly very long) log texts; the text of
    each redelivered group is then taken from its first position.
    """
    rows = topic_source(spark, data_dir).where(F.col("value").isNotNull() & (F.col("value") != ""))
    digested = rows.select("partition", "offset", F.sha2(F.col("value"), 256).alias("_h"))
    groups = (
        digested.groupBy("_h")
        .agg(
            F.count_distinct("partition", "offset").alias("positions"),
            F.min(F.struct("partition", "offset")).alias("_first"),
        )
        .where(F.col("positions") >= 2)
        .select(
            "_h",
            "positions",
            F.col("_first.partition").alias("first_partition"),
            F.col("_first.offset").alias("first_offset"),
        )
    )
    texts = rows.select(
        F.col("partition").alias("first_partition"),
        F.col("offset").alias("first_offset"),
        F.sha2(F.col("value"), 256).alias("_h"),
        "value",
    ).dropDuplicates(["first_partition", "first_offset", "_h"])
    return groups.join(texts, ["_h", "first_partition", "first_offset"]).select(
        "value", "positions", "first_partition", "first_offset"
    )


def partition_traffic_minutely(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and bytes arriving per topic partition per broker minute."""
    return (
        read_raw(spark, data_dir)
        .groupBy("topic", "partition", ts_utc_trunc("minute", F.col("broker_ts")).alias("minute"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("value_bytes"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
        )
    )


def late_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late valid client logs reach the broker, per broker day.

    Lateness beyond 64 bits, of a client time near the smallest long, counts as the largest long.
    """
    p = parse_envelopes(topic_source(spark, data_dir)).where(is_valid())
    lateness = F.try_subtract(F.unix_millis("broker_ts"), long_or_zero(env("ts")))
    lateness = F.coalesce(lateness, F.lit((1 << 63) - 1))
    return (
        p.select(ts_utc_day(F.col("broker_ts")).alias("day"), lateness.alias("lateness_ms"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("logs"),
            F.count_if(F.col("lateness_ms") > 3_600_000).alias("late_logs"),
            F.count_if(F.col("lateness_ms") < -60_000).alias("future_logs"),
            F.max("lateness_ms").alias("max_lateness_ms"),
        )
    )


# Member names the split reads, at the top of a log and inside `common`.
KNOWN_TOP_MEMBERS = ("common", "page", "displays", "actions", "start", "err", "ts")
KNOWN_COMMON_MEMBERS = ("ar", "uid", "os", "ch", "is_new", "md", "mid", "vc", "ba")


def schema_drift_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which member names appear at the top level and in `common` of accepted logs."""
    from logfan.functions.schemas import JSON_OPTIONS

    p = parse_envelopes(topic_source(spark, data_dir)).where(is_valid() | is_error())
    as_map = F.from_json(F.col("value"), "MAP<STRING, STRING>", JSON_OPTIONS)
    top = p.select(F.array_distinct(F.map_keys(as_map)).alias("top"), as_map.alias("_m"))
    common_map = F.from_json(F.element_at(F.col("_m"), F.lit("common")), "MAP<STRING, STRING>", JSON_OPTIONS)
    names = top.select(
        F.inline(
            F.concat(
                F.transform(F.coalesce("top", F.array().cast("array<string>")), lambda k: F.struct(F.lit("top").alias("path"), k.alias("name"))),
                F.transform(
                    F.coalesce(F.array_distinct(F.map_keys(common_map)), F.array().cast("array<string>")),
                    lambda k: F.struct(F.lit("common").alias("path"), k.alias("name")),
                ),
            )
        )
    )
    known = (
        (F.col("path") == "top") & F.col("name").isin(*KNOWN_TOP_MEMBERS)
    ) | ((F.col("path") == "common") & F.col("name").isin(*KNOWN_COMMON_MEMBERS))
    return names.groupBy("path", "name").agg(F.count(F.lit(1)).alias("logs")).select(
        "path", "name", "logs", known.alias("known")
    )


# DuckDB statements of what some of the queries above return, over the same
# tables registered as views under their names; tests compare the two.
DUPLICATE_RECORDS_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM ods_base_log GROUP BY topic, "partition", "offset" HAVING count(*) >= 2
"""

BATCH_OFFSET_RANGES_SQL = """
SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       count(*) AS records
FROM ods_base_log GROUP BY topic, "partition"
"""

READ_OFFSETS_SQL = """
SELECT topic, group_id, "partition", arg_max(until_offset, commit_seq) AS until_offset
FROM offset_ledger GROUP BY topic, group_id, "partition"
"""

STARTING_OFFSETS_SQL = """
WITH committed AS (
  SELECT "partition", arg_max(until_offset, commit_seq) AS until_offset FROM offset_ledger
  WHERE topic = 'ODS_BASE_LOG' AND group_id = 'ODS_BASE_LOG_GROUP' GROUP BY "partition"),
present AS (SELECT DISTINCT "partition" FROM ods_base_log WHERE topic = 'ODS_BASE_LOG')
SELECT 'ODS_BASE_LOG' AS topic, coalesce(p."partition", c."partition") AS "partition",
       coalesce(c.until_offset, -2) AS start_offset
FROM present p FULL OUTER JOIN committed c ON p."partition" = c."partition"
"""

TOPIC_SOURCE_SQL = """
SELECT topic, "partition", "offset", key, value, broker_ts FROM ods_base_log WHERE topic = 'ODS_BASE_LOG'
"""

TOPIC_SOURCE_FROM_OFFSETS_SQL = """
WITH s AS (
  SELECT "partition", arg_max(until_offset, commit_seq) AS start_offset FROM offset_ledger
  WHERE topic = 'ODS_BASE_LOG' AND group_id = 'ODS_BASE_LOG_GROUP' GROUP BY "partition")
SELECT o.topic, o."partition", o."offset", o.key, o.value, o.broker_ts
FROM ods_base_log o LEFT JOIN s ON o."partition" = s."partition"
WHERE o.topic = 'ODS_BASE_LOG' AND (s.start_offset IS NULL OR o."offset" >= s.start_offset)
"""

LEDGER_REWINDS_SQL = """
WITH c AS (SELECT DISTINCT topic, group_id, "partition", commit_seq, until_offset FROM offset_ledger),
l AS (SELECT *, lag(until_offset) OVER (PARTITION BY topic, group_id, "partition" ORDER BY commit_seq)
        AS previous_until_offset FROM c)
SELECT topic, group_id, "partition", commit_seq, until_offset, previous_until_offset
FROM l WHERE until_offset < previous_until_offset
"""

EXTENT_COVERAGE_GAPS_SQL = """
SELECT DISTINCT o."partition", o."offset" FROM ods_base_log o
WHERE o.topic = 'ODS_BASE_LOG' AND NOT EXISTS (
  SELECT 1 FROM batch_extents e WHERE e.topic = o.topic AND e."partition" = o."partition"
    AND o."offset" >= e.from_offset AND o."offset" < e.until_offset)
"""

EXTENT_OVERLAPS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset" FROM ods_base_log WHERE topic = 'ODS_BASE_LOG')
SELECT r."partition", r."offset", count(*) AS times FROM r JOIN batch_extents e
  ON e.topic = r.topic AND e."partition" = r."partition"
 AND r."offset" >= e.from_offset AND r."offset" < e.until_offset
GROUP BY r."partition", r."offset" HAVING count(*) >= 2
"""

CONSUMER_LAG_SQL = """
WITH pos AS (SELECT topic, group_id, "partition", arg_max(until_offset, commit_seq) AS committed
             FROM offset_ledger GROUP BY ALL),
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM ods_base_log GROUP BY ALL),
offs AS (SELECT DISTINCT topic, "partition", "offset" FROM ods_base_log)
SELECT p.topic, p.group_id, p."partition", e.end_offset, p.committed, e.end_offset - p.committed AS offset_lag,
       (SELECT count(*) FROM offs o WHERE o.topic = p.topic AND o."partition" = p."partition"
          AND o."offset" >= p.committed) AS records_behind
FROM pos p JOIN ends e ON e.topic = p.topic AND e."partition" = p."partition"
"""

UNCOMMITTED_BATCHES_SQL = """
WITH ne AS (SELECT * FROM batch_extents WHERE from_offset < until_offset),
hit AS (SELECT ne.query_id, ne.batch_id,
               bool_and(EXISTS (SELECT 1 FROM offset_ledger l WHERE l.topic = ne.topic
                 AND l."partition" = ne."partition" AND l.group_id = 'ODS_BASE_LOG_GROUP'
                 AND l.until_offset = ne.until_offset)) AS committed
        FROM ne GROUP BY ALL),
open AS (SELECT query_id, batch_id FROM hit WHERE NOT committed)
SELECT o.query_id, o.batch_id,
       (SELECT min(planned_at) FROM batch_extents b WHERE b.query_id = o.query_id AND b.batch_id = o.batch_id) AS planned_at,
       (SELECT count(*) FROM ne JOIN ods_base_log r ON r.topic = ne.topic AND r."partition" = ne."partition"
          AND r."offset" >= ne.from_offset AND r."offset" < ne.until_offset
        WHERE ne.query_id = o.query_id AND ne.batch_id = o.batch_id) AS records
FROM open o
"""

REDELIVERED_LOGS_SQL = """
WITH p AS (SELECT DISTINCT value, "partition", "offset" FROM ods_base_log
           WHERE topic = 'ODS_BASE_LOG' AND value IS NOT NULL AND value <> '')
SELECT value, count(*) AS positions, min({'p': "partition", 'o': "offset"}).p AS first_partition,
       min({'p': "partition", 'o': "offset"}).o AS first_offset
FROM p GROUP BY value HAVING count(*) >= 2
"""
