"""Queries over the split of the log topic: classification, detail tables,
messages and rejects.  Each takes ``(spark, data_dir)`` and returns a DataFrame
over the whole log topic of ``<data_dir>/ods_base_log.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfan.functions.coerce import long_or_zero
from logfan.functions.schemas import DISPLAY_COLUMNS, DISPLAY_TOPIC, ddl, names
from logfan.operators import details as D
from logfan.operators import routing
from logfan.operators.parse import STATUS, env, is_valid, output_counts, parse_envelopes
from logfan.sources.tables import topic_source


def parsed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log topic, parsed and classified once."""
    return parse_envelopes(topic_source(spark, data_dir))


def parse_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every log record and the detail rows it yields to each output."""
    return output_counts(parsed_log(spark, data_dir))


def coerce_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed number and text members of every valid log."""
    p = parsed_log(spark, data_dir)
    start = env("start")
    return p.where(is_valid()).select(
        "partition",
        "offset",
        long_or_zero(env("ts")).alias("ts"),
        long_or_zero(env("page.during_time")).alias("during_time"),
        long_or_zero(F.element_at(start, F.lit("loading_time"))).alias("loading_time"),
        long_or_zero(F.element_at(start, F.lit("open_ad_id"))).alias("open_ad_id"),
        long_or_zero(F.element_at(start, F.lit("open_ad_ms"))).alias("open_ad_ms"),
        long_or_zero(F.element_at(start, F.lit("open_ad_skip_ms"))).alias("open_ad_skip_ms"),
        env("common.uid").alias("user_id"),
        env("common.is_new").alias("is_new"),
    )


def common_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.common_dimensions(parsed_log(spark, data_dir))


def page_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.page_log(parsed_log(spark, data_dir))


def page_display_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.page_display_log(parsed_log(spark, data_dir))


def page_action_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.page_action_log(parsed_log(spark, data_dir))


def start_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.start_log(parsed_log(spark, data_dir))


def error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.error_log(parsed_log(spark, data_dir))


def reject_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.reject_log(parsed_log(spark, data_dir))


def split_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of the log topic, routed in one pass."""
    return routing.split_log(parsed_log(spark, data_dir))


def dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of the log topic with each topic position processed once.

    Copies at one position are identical rows, so any one is kept; a log re-sent
    at another offset is another position and is split again.
    """
    unique = topic_source(spark, data_dir).dropDuplicates(["topic", "partition", "offset"])
    return routing.split_log(parse_envelopes(unique))


def encode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON messages of the page, display, action and start tables."""
    return routing.encode_records(parsed_log(spark, data_dir))


def decode_display_messages(messages: DataFrame, topic: str = DISPLAY_TOPIC) -> DataFrame:
    """Typed display rows from display messages, with the declared 21-column schema."""
    rows = messages.where(F.col("topic") == F.lit(topic)).select(
        F.from_json(F.col("value"), ddl(DISPLAY_COLUMNS)).alias("r")
    )
    return rows.select(*[F.col(f"r.`{c}`").alias(c) for c in names(DISPLAY_COLUMNS)])


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display messages read back into typed rows, as a downstream consumer does."""
    return decode_display_messages(split_log(spark, data_dir))


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined records per partition and reason."""
    return (
        reject_log(spark, data_dir)
        .groupBy("partition", "reason")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
    )


