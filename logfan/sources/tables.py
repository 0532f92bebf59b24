"""Readers of the raw topic table, the offset ledger and the batch extents.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Every reader declares its schema, so no inference pass runs and a batch read
and a streaming read of the same table agree on columns.  Filters on
``topic``/``partition``/``offset`` are plain column predicates, so Catalyst
pushes them into the Parquet scan (row-group skipping on offsets).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfan.functions.schemas import EXTENT_DDL, LEDGER_DDL, LOG_TOPIC, RAW_SCHEMA

RAW_TABLE = "ods_base_log"
LEDGER_TABLE = "offset_ledger"
EXTENT_TABLE = "batch_extents"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """All records of every topic, with the fixed raw schema."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(data_dir, RAW_TABLE))


def topic_source(spark: SparkSession, data_dir: str, topic: str = LOG_TOPIC) -> DataFrame:
    """Records of one topic, compared exactly (case-sensitive); repeats and nulls kept."""
    return read_raw(spark, data_dir).where(F.col("topic") == F.lit(topic))


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LEDGER_DDL).parquet(table_path(data_dir, LEDGER_TABLE))


def read_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(EXTENT_DDL).parquet(table_path(data_dir, EXTENT_TABLE))


def _is_local_file(path: str) -> bool:
    local = path[len("file:") :] if path.startswith("file:") else path
    return "://" not in path and os.path.isfile(local)


def stream_table(spark: SparkSession, data_dir: str, name: str, schema, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A table read as a stream of appended files.

    A table stored as a folder is streamed as is; a table stored as one file is
    streamed from its folder with a file-name filter, because a streaming file
    source watches folders.  ``max_bytes_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    path = table_path(data_dir, name)
    if _is_local_file(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def stream_raw(spark: SparkSession, data_dir: str, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """The raw topic table as a stream, with the fixed raw schema."""
    return stream_table(spark, data_dir, RAW_TABLE, RAW_SCHEMA, max_bytes_per_trigger)


def stream_topic(spark: SparkSession, data_dir: str, topic: str = LOG_TOPIC, **kw) -> DataFrame:
    return stream_raw(spark, data_dir, **kw).where(F.col("topic") == F.lit(topic))
