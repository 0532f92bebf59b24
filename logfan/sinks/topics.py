"""Message sinks: Kafka topics, or topic tables where no broker is reachable.

A *topic table* is a Parquet folder partitioned by ``topic`` (and, for keyed
messages, ``partition``), with Kafka's message columns.  Writes overwrite the
target folder, so a replayed batch replaces its earlier output instead of adding
to it; a failed write raises and fails the batch before any offset commit.

A message can carry its identity in its headers: the partition and offset of the record it
came from, and its number among that record's messages.  A batch that is sent again after a
crash repeats identities, so ``read_once`` passes each message on only the first time.

The Kafka writer uses full acknowledgement and idempotent delivery; it needs the
spark-sql-kafka connector on the classpath.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logfan.functions.murmur import broker_partition

DEFAULT_KEY_PARTITIONS = 6
MESSAGE_DDL = "key STRING, value STRING, topic STRING"
HEADERS_DDL = "headers ARRAY<STRUCT<key: STRING, value: BINARY>>"
#: JSON messages repeat their member names, which this codec packs best.
CODEC = "zstd"
#: A task writes to so many folders at a time; only rows for more folders are sorted first.
OPEN_FOLDERS = 64
IDENTITY = {"source_partition": "int", "source_offset": "bigint", "message_no": "int"}


def identity_headers(*identity: Column) -> Column:
    """Message headers with the values of ``IDENTITY``, in its order, as text."""
    pairs = zip(IDENTITY, identity, strict=True)
    return F.array(*(F.struct(F.lit(name).alias("key"), F.encode(value.cast("string"), "UTF-8").alias("value")) for name, value in pairs))


def identity_of(headers: Column) -> list[Column]:
    """The columns of ``IDENTITY`` from a message's headers; null where one is missing."""

    def value(name: str) -> Column:
        return F.decode(F.get(F.filter(headers, lambda h: h["key"] == name), F.lit(0))["value"], "UTF-8")

    return [value(name).cast(kind).alias(name) for name, kind in IDENTITY.items()]


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Within it, rows go to their partition folders as they come.

    Spark would otherwise sort each task's messages by folder, and large tasks spill them to disk.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, OPEN_FOLDERS)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_topic_table(messages: DataFrame, path: str) -> None:
    """Write keyless ``(topic, value, [headers])`` messages to a topic table, replacing ``path``."""
    headers = [c for c in messages.columns if c == "headers"]
    table = messages.select(F.lit(None).cast("string").alias("key"), "value", *headers, "topic")
    with unsorted_writes(messages.sparkSession):
        table.write.mode("overwrite").partitionBy("topic").parquet(path, compression=CODEC)


def read_topic_table(spark: SparkSession, path: str, headers: bool = False) -> DataFrame:
    """Messages of a topic table: ``(topic, key, value)``, and ``headers`` if asked for."""
    return (
        spark.read.schema(f"{MESSAGE_DDL}, {HEADERS_DDL}")
        .option("basePath", path)
        .parquet(path)
        .select("topic", "key", "value", *(["headers"] if headers else []))
    )


def stream_topic_table(spark: SparkSession, path: str) -> DataFrame:
    """The topic table as a stream of ``(topic, key, value, headers)``."""
    return spark.readStream.schema(f"{MESSAGE_DDL}, {HEADERS_DDL}").parquet(path)


def read_once(messages: DataFrame, root: str) -> DataFrame:
    """Read a stream of messages to its end, each only the first time that it was sent.

    The identities read so far stay in the checkpoint under ``root``, so a restarted reader
    drops what it had read before too.  They grow with the topics; long-running readers keep
    them in RocksDB (``spark.sql.streaming.stateStore.providerClass``).  Returns all messages
    read so far, with the columns of ``IDENTITY``.
    """
    known = messages.select(*identity_of(F.col("headers")), "topic", "value")
    new = known.dropDuplicates(list(IDENTITY))
    writer = new.writeStream.format("parquet").options(checkpointLocation=f"{root}/checkpoint", compression=CODEC)
    writer.trigger(availableNow=True).start(f"{root}/messages").awaitTermination()
    return messages.sparkSession.read.schema(new.schema).parquet(f"{root}/messages")


def key_partition(key: Column, partitions: int, value: Column | None = None) -> Column:
    """The partition that a broker gives a message key; messages without a key spread by ``value``."""
    spread = F.lit(0) if value is None else F.pmod(F.xxhash64(value), F.lit(partitions))
    return F.coalesce(broker_partition(key, partitions), spread.cast("int"))


def write_keyed_topic_table(messages: DataFrame, path: str, partitions: int = DEFAULT_KEY_PARTITIONS) -> None:
    """Write ``(topic, key, value)`` messages so that all messages of one key share a partition."""
    (
        messages.select("key", "value", "topic", key_partition(F.col("key"), partitions, F.col("value")).alias("partition"))
        .write.mode("overwrite")
        .partitionBy("topic", "partition")
        .parquet(path)
    )


def read_keyed_topic_table(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(f"{MESSAGE_DDL}, `partition` INT")
        .option("basePath", path)
        .parquet(path)
        .select("topic", "key", "value", "partition")
    )


#: A message counts as sent once all replicas have it, and a retry does not send it twice.
WRITE_OPTIONS = {"kafka.acks": "all", "kafka.enable.idempotence": "true"}


def write_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Send ``(topic, [key], value, [headers])`` messages to Kafka; returns once all are acknowledged."""
    options = {"kafka.bootstrap.servers": bootstrap_servers, **WRITE_OPTIONS}
    messages.write.format("kafka").options(**options).save()


def start_position(starts: DataFrame) -> DataFrame:
    """Start offsets as the JSON text that Kafka's reader takes: ``topic, start_position``.

    ``starts`` has ``topic, partition, start_offset``; -2 means the earliest offset.
    """
    offset = F.struct(F.col("partition").cast("string"), F.col("start_offset"))
    by_partition = starts.groupBy("topic").agg(F.map_from_entries(F.array_sort(F.collect_list(offset))).alias("offsets"))
    return by_partition.select("topic", F.to_json(F.create_map("topic", "offsets")).alias("start_position"))


def read_options(bootstrap_servers: str, topic: str, position: str = "earliest") -> dict[str, str]:
    return {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic, "startingOffsets": position}


def _as_raw(records: DataFrame) -> DataFrame:
    """Kafka records with the raw topic schema (key and value as text)."""
    return records.select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("broker_ts"),
    )


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str, position: str = "earliest") -> DataFrame:
    """One Kafka topic as a table."""
    return _as_raw(spark.read.format("kafka").options(**read_options(bootstrap_servers, topic, position)).load())


def stream_kafka(spark: SparkSession, bootstrap_servers: str, topic: str, position: str = "earliest") -> DataFrame:
    """One Kafka topic as a stream; ``position`` counts only until the stream has a checkpoint."""
    return _as_raw(spark.readStream.format("kafka").options(**read_options(bootstrap_servers, topic, position)).load())
