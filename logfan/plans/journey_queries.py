"""What a device or user does next, or did last: launch latency, item suggestions, order credit.

All three pair an event with its neighbour in time.  A window over a whole device would put
the busiest one in a single task, so windows run inside a device's hours; the first or last
event of each hour, a few rows whatever the traffic, links one hour to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logfan.functions.schemas import JSON_OPTIONS
from logfan.operators import details as D
from logfan.operators.parse import env, has_page, has_start, is_one_object, is_valid
from logfan.plans.behaviour_queries import nearest_rank_percentiles
from logfan.plans.split_queries import parsed_log
from logfan.sources.tables import topic_source
from logfan.sources.work import checkpoint_frame

HOUR_MS = 60 * 60 * 1000
MOVE_GAP_MS = 30 * 60 * 1000
CREDIT_MS = 24 * HOUR_MS
DB_TOPIC = "ODS_BASE_DB"


def _hour(ts: Column) -> Column:
    return F.floor(ts / F.lit(HOUR_MS))


def with_next(events: DataFrame, owner: str, order: list[str]) -> DataFrame:
    """Adds ``next``, the ``order`` columns of the owner's following event (null for the last).

    ``order`` starts with ``ts`` in milliseconds; events that are equal in it must not repeat.
    The events are read twice, so they are written to the checkpoint folder first.
    """
    event = F.struct(*order)
    hourly = checkpoint_frame(events.withColumn("_hour", _hour(F.col("ts"))))
    firsts = hourly.groupBy(owner, "_hour").agg(F.min(event).alias("_first"))
    later = firsts.select(
        owner, "_hour", F.lead("_first").over(Window.partitionBy(owner).orderBy("_hour")).alias("_later")
    )
    inside = F.lead(event).over(Window.partitionBy(owner, "_hour").orderBy(*order))
    return (
        hourly.withColumn("next", inside)
        .join(later, [owner, "_hour"])
        .withColumn("next", F.coalesce("next", "_later"))
        .drop("_hour", "_later")
    )


def start_to_first_page_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time from an app launch to the device's first page view, per app version.

    A launch has a first page view if one follows before the device's next launch.  Repeated
    and re-sent logs count once; percentiles are nearest-rank, in milliseconds.
    """
    kinds = F.array_compact(F.array(F.when(has_start(), F.lit(0)), F.when(has_page(), F.lit(1))))
    events = (
        parsed_log(spark, data_dir)
        .where(is_valid() & env("common.mid").isNotNull())
        .select(env("common.mid").alias("mid"), D.ts_field()["ts"].alias("ts"), env("common.vc").alias("vc"), F.explode(kinds).alias("is_page"))
        .groupBy("mid", "ts", "is_page")
        .agg(F.collect_set(F.when(F.col("is_page") == 0, F.struct("vc"))).alias("versions"))
    )
    latency = F.when(F.col("next.is_page") == 1, F.try_subtract("next.ts", "ts"))
    timed = (
        with_next(events, "mid", ["ts", "is_page"])
        .where("is_page = 0")
        .select(latency.alias("latency_ms"), F.inline("versions"))
        .withColumnRenamed("vc", "version_code")
    )
    counts = timed.groupBy("version_code").agg(
        F.count("*").alias("launches"), F.count("latency_ms").alias("launches_with_page")
    )
    latency = nearest_rank_percentiles(
        timed.where("latency_ms IS NOT NULL"), "version_code", "latency_ms", {"p50_ms": 50, "p90_ms": 90}
    ).withColumnRenamed("version_code", "_version")
    return counts.join(latency, F.col("version_code").eqNullSafe(F.col("_version")), "left").select(
        "version_code", "launches", "launches_with_page", "p50_ms", "p90_ms"
    )


def next_item_suggestions(
    spark: SparkSession, data_dir: str, top: int = 10, gap_ms: int = MOVE_GAP_MS
) -> DataFrame:
    """The products that most devices open right after each product, best first.

    A device counts once for each pair of products, however often it repeats the move.
    """
    views = (
        D.page_log(parsed_log(spark, data_dir))
        .where("page_id = 'detail' AND page_item_type = 'sku_id' AND mid IS NOT NULL AND page_item IS NOT NULL")
        .select("mid", "ts", "page_item")
        .distinct()
    )
    moves = (
        with_next(views, "mid", ["ts", "page_item"])
        .where((F.try_subtract("next.ts", "ts") <= gap_ms) & (F.col("next.page_item") != F.col("page_item")))
        .select("mid", F.col("page_item").alias("item"), F.col("next.page_item").alias("next_item"))
        .distinct()
    )
    best = Window.partitionBy("item").orderBy(F.desc("devices"), "next_item")
    return (
        moves.groupBy("item", "next_item")
        .agg(F.count("*").alias("devices"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
        .select("item", "rank", "next_item", "devices")
    )


def _new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders inserted into the shop's database: user, time in microseconds and amount."""
    event = F.from_json("value", "`table` string, type string, data struct<user_id:string,amount:string>", JSON_OPTIONS)
    amount = F.replace("event.data.amount", F.lit(","), F.lit(""))
    is_number = F.regexp_like(amount, F.lit(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"))
    return (
        topic_source(spark, data_dir, DB_TOPIC)
        .dropDuplicates(["partition", "offset"])
        .where(is_one_object(F.col("value")))
        .select("broker_ts", event.alias("event"))
        .where("event.table = 'order_info' AND event.type = 'insert' AND event.data IS NOT NULL")
        .select(
            F.col("event.data.user_id").alias("user_id"),
            F.unix_micros("broker_ts").alias("at_us"),
            F.when(is_number, amount.try_cast("double")).otherwise(0.0).alias("amount"),
        )
    )


def order_attribution(spark: SparkSession, data_dir: str, within_ms: int = CREDIT_MS) -> DataFrame:
    """Orders and their amount per traffic source that last brought the user to a page.

    Only page views in the ``within_ms`` before the order count; orders without one are
    listed under null.  If several sources share the latest time, the smallest one wins.
    """
    views = (
        D.page_log(parsed_log(spark, data_dir))
        .where("user_id IS NOT NULL AND source_type IS NOT NULL")
        .groupBy("user_id", "ts")
        .agg(F.min("source_type").alias("source_type"))
        .select("user_id", "ts", F.struct("ts", "source_type").alias("view"))
    )
    orders = _new_orders(spark, data_dir)
    placed = orders.where("user_id IS NOT NULL").withColumn("ts", F.expr("at_us div 1000"))
    events = views.unionByName(placed, allowMissingColumns=True).withColumn("_hour", _hour(F.col("ts")))
    events = checkpoint_frame(events)  # read twice

    by_hour = Window.partitionBy("user_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        events.groupBy("user_id", "_hour")
        .agg(F.max("view").alias("_last"))
        .select("user_id", "_hour", F.last("_last", ignorenulls=True).over(by_hour).alias("_before"))
    )
    upto = Window.partitionBy("user_id", "_hour").orderBy("ts")  # with all events of the same time
    oldest = F.expr("(at_us + 999) div 1000") - within_ms
    credited = (
        events.withColumn("view", F.max("view").over(upto))
        .where("at_us IS NOT NULL")
        .join(before, ["user_id", "_hour"])
        .withColumn("view", F.coalesce("view", "_before"))
        .select(F.when(F.col("view.ts") >= oldest, F.col("view.source_type")).alias("source_type"), "amount")
    )
    unknown = orders.where("user_id IS NULL").select(F.lit(None).cast("string").alias("source_type"), "amount")
    return (
        credited.unionByName(unknown)
        .groupBy("source_type")
        .agg(F.count("*").alias("orders"), F.sum("amount").alias("amount"))
    )
