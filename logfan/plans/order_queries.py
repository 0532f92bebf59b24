"""Queries over the change events of the shop's order table.  Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logfan.functions.coerce import ts_utc_day
from logfan.functions.schemas import JSON_OPTIONS
from logfan.operators.parse import is_one_object
from logfan.sources.tables import table_path

ORDER_TABLE = "ods_order_log"
ORDER_DDL = "position BIGINT, value STRING, broker_ts TIMESTAMP"


def _identifier(event: Column, truth: Column, name: str) -> Column:
    """A member that is a number or a non-empty text, as text; null for anything else."""
    text = event["data"][name]
    nested = F.startswith(text, F.lit("{")) | F.startswith(text, F.lit("["))
    return F.when((text != "") & ~nested & truth["data"][name].isNull(), text)


def order_records(rows: DataFrame) -> DataFrame:
    """Every record of the change log as ``type``, ``order_id``, ``user_id``, ``broker_ts``, ``position``.

    ``order_id`` is null in records that aren't usable events of the order table: a text that
    isn't exactly one JSON object, another table's event, or an event without an order id.
    Ids are text, so 7 equals '7'.
    """
    value = F.col("value")
    event = F.from_json(value, "`table` string, type string, data struct<id:string,user_id:string>", JSON_OPTIONS)
    truth = F.from_json(value, "data struct<id:boolean,user_id:boolean>", JSON_OPTIONS)  # true and false are no ids
    checked = F.struct(event.alias("event"), truth.alias("truth"), is_one_object(value).alias("whole"))
    usable = F.col("whole") & (F.col("event.table") == "order_info")
    return rows.select("position", "broker_ts", F.inline(F.array(checked))).select(
        F.col("event.type").alias("type"),
        F.when(usable, _identifier(F.col("event"), F.col("truth"), "id")).alias("order_id"),
        _identifier(F.col("event"), F.col("truth"), "user_id").alias("user_id"),
        "broker_ts",
        "position",
    )


def order_events(rows: DataFrame) -> DataFrame:
    """The usable change events of the order table among ``order_records``."""
    return order_records(rows).where("order_id IS NOT NULL")


def repeat_buyers_weekly(spark: SparkSession, data_dir: str, least: int = 2) -> DataFrame:
    """Users who placed two or more orders in a week (from Monday, UTC).

    An order counts once, when it was first placed, however often its event was delivered.
    Guest orders have no user and are left out.
    """
    rows = spark.read.schema(ORDER_DDL).parquet(table_path(data_dir, ORDER_TABLE))
    placed = order_events(rows).where("type = 'insert' AND user_id IS NOT NULL")
    first = placed.groupBy("order_id").agg(F.min(F.struct("broker_ts", "position", "user_id")).alias("first"))
    day = ts_utc_day(F.col("first.broker_ts"))
    monday = F.date_sub(day, F.weekday(day))
    weekly = first.groupBy(monday.alias("week_start"), F.col("first.user_id").alias("user_id")).agg(F.count("*").alias("orders"))
    return weekly.where(F.col("orders") >= least)
