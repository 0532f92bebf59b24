"""Analytics over the detail tables: traffic, devices, pages, impressions,
actions, launches and errors.  Each query takes ``(spark, data_dir)`` and parses
the log topic once; aggregates are ordinary ``groupBy`` plans, so Spark combines
them map-side before the shuffle and a hot key (one test rig sends a tenth of
all logs) only ever sends one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logfan.functions.coerce import long_or_null, ts_utc_trunc, utc_day, utc_trunc
from logfan.functions.text import normalize_keyword
from logfan.operators import details as D
from logfan.operators.parse import env, has_page, has_start, is_error, is_valid
from logfan.plans.split_queries import parsed_log


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.page_log(parsed_log(spark, data_dir))


def _displays(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.page_display_log(parsed_log(spark, data_dir))


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.page_action_log(parsed_log(spark, data_dir))


def _starts(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.start_log(parsed_log(spark, data_dir))


def _count() -> Column:
    return F.count(F.lit(1))


def _day() -> Column:
    return utc_day(F.col("ts")).alias("day")


# --- page views ----------------------------------------------------------------


def page_views_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views, devices and users per page per client hour."""
    return (
        _pages(spark, data_dir)
        .groupBy("page_id", utc_trunc("hour", F.col("ts")).alias("hour"))
        .agg(
            _count().alias("views"),
            F.count_distinct("mid").alias("devices"),
            F.count_distinct("user_id").alias("users"),
        )
    )


def daily_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active devices, users, page views and launches per day, in one pass over the logs."""
    p = parsed_log(spark, data_dir).where(is_valid())
    page = has_page()
    start = has_start()
    rows = p.where(page | start).select(
        utc_day(D.ts_field()["ts"]).alias("day"),
        F.when(page, env("common.mid")).alias("mid"),
        env("common.uid").alias("user_id"),
        page.cast("int").alias("is_page"),
        start.cast("int").alias("is_start"),
    )
    return rows.groupBy("day").agg(
        F.count_distinct("mid").alias("devices"),
        F.count_distinct("user_id").alias("users"),
        F.sum("is_page").cast("long").alias("page_views"),
        F.sum("is_start").cast("long").alias("starts"),
    )


# Relative standard deviation of the HyperLogLog++ sketches; ~1% keeps every
# estimate well inside a 5% error bound with a fixed-size sketch per group.
SKETCH_RSD = 0.01


def daily_active_devices_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active devices per day from a fixed-size HyperLogLog++ sketch."""
    return (
        _pages(spark, data_dir)
        .where(F.col("mid").isNotNull())
        .groupBy(_day())
        .agg(F.approx_count_distinct("mid", SKETCH_RSD).cast("double").alias("approx_devices"))
    )


def first_visit_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's first page view of each day."""
    first = F.min(F.struct(F.col("ts"), F.col("page_id").isNull(), F.col("page_id"))).alias("_f")
    return (
        _pages(spark, data_dir)
        .where(F.col("mid").isNotNull())
        .groupBy("mid", _day())
        .agg(first)
        .select("mid", "day", F.col("_f.ts").alias("first_ts"), F.col("_f.page_id").alias("page_id"))
    )


def new_device_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices flagged new, and all devices, per day and channel."""
    return (
        _pages(spark, data_dir)
        .where(F.col("mid").isNotNull())
        .groupBy(_day(), "channel")
        .agg(
            F.count_distinct("mid").alias("devices"),
            F.count_distinct(F.when(F.col("is_new") == "1", F.col("mid"))).alias("new_devices"),
        )
    )


def province_channel_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily page traffic per province and channel."""
    return (
        _pages(spark, data_dir)
        .groupBy(_day(), "province_id", "channel")
        .agg(
            _count().alias("page_views"),
            F.count_distinct("mid").alias("devices"),
            F.count_distinct("user_id").alias("users"),
            F.sum("during_time").alias("total_during_ms"),
        )
    )


def version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active devices per app version per day, and their share of the day's devices."""
    pages = _pages(spark, data_dir).where(F.col("mid").isNotNull()).select(_day(), "version_code", "mid")
    per_version = pages.groupBy("day", "version_code").agg(F.count_distinct("mid").alias("devices"))
    per_day = pages.groupBy(F.col("day").alias("_day")).agg(F.count_distinct("mid").alias("_day_devices"))
    return per_version.join(per_day, F.col("day").eqNullSafe(F.col("_day"))).select(
        "day", "version_code", "devices", (F.col("devices") / F.col("_day_devices")).alias("share")
    )


def page_dwell_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time spent on each page."""
    return (
        _pages(spark, data_dir)
        .groupBy("page_id")
        .agg(
            _count().alias("views"),
            F.sum("during_time").alias("total_during_ms"),
            F.max("during_time").alias("max_during_ms"),
        )
        .select(
            "page_id",
            "views",
            "total_during_ms",
            (F.col("total_during_ms") / F.col("views")).alias("avg_during_ms"),
            "max_during_ms",
        )
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves from each previous page to each page."""
    return (
        _pages(spark, data_dir)
        .groupBy("last_page_id", "page_id")
        .agg(_count().alias("transitions"), F.count_distinct("mid").alias("devices"))
    )


def hot_device_hours(
    spark: SparkSession, data_dir: str, min_views: int = 50, min_share: float = 0.05
) -> DataFrame:
    """Device-hours with abnormally many page views (test rigs, crawlers)."""
    pages = _pages(spark, data_dir).select("mid", utc_trunc("hour", F.col("ts")).alias("hour"))
    per_device = pages.where(F.col("mid").isNotNull()).groupBy("mid", "hour").agg(_count().alias("views"))
    per_hour = pages.groupBy("hour").agg(_count().alias("_hour_views"))
    return (
        per_device.where(F.col("views") >= min_views)
        .join(per_hour, "hour")
        .select("mid", "hour", "views", (F.col("views") / F.col("_hour_views")).alias("hour_share"))
        .where(F.col("hour_share") >= min_share)
    )


def user_device_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which logged-in users used which devices, and when."""
    return (
        _pages(spark, data_dir)
        .where(F.col("user_id").isNotNull() & F.col("mid").isNotNull())
        .groupBy("user_id", "mid")
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), _count().alias("views"))
    )


def item_detail_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product detail-page views, devices and users per product."""
    return (
        _pages(spark, data_dir)
        .where((F.col("page_id") == "detail") & (F.col("page_item_type") == "sku_id"))
        .groupBy("page_item")
        .agg(
            _count().alias("views"),
            F.count_distinct("mid").alias("devices"),
            F.count_distinct("user_id").alias("users"),
            F.count_if(F.col("source_type") == "promotion").alias("from_promotion"),
        )
    )


def search_keyword_top(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The most searched keywords after case, white-space and Unicode normalization.

    Searches are first counted per (raw text, device), so the Python
    normalization runs once per distinct text and device instead of once per log.
    """
    raw = (
        _pages(spark, data_dir)
        .where((F.col("page_item_type") == "keyword") & F.col("page_item").isNotNull())
        .groupBy("page_item", "mid")
        .agg(_count().alias("_n"))
    )
    keyed = raw.withColumn("keyword", normalize_keyword(F.col("page_item"))).where(F.col("keyword") != "")
    totals = keyed.groupBy("keyword").agg(
        F.sum("_n").alias("searches"), F.count_distinct("mid").alias("devices")
    )
    best = totals.orderBy(F.col("searches").desc(), F.col("keyword").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("searches").desc(), F.col("keyword").asc()))
    return best.select(rank.cast("int").alias("rank"), "keyword", "searches", "devices")


# --- impressions and actions ----------------------------------------------------


def display_impressions_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _displays(spark, data_dir)
        .groupBy("display_item", "display_item_type")
        .agg(
            _count().alias("impressions"),
            F.count_distinct("mid").alias("devices"),
            F.count_distinct("page_id").alias("pages"),
        )
    )


def top_displayed_items_daily(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The most displayed products of each day (ties by item text)."""
    per_item = (
        _displays(spark, data_dir)
        .where((F.col("display_item_type") == "sku_id") & F.col("display_item").isNotNull())
        .groupBy(_day(), "display_item")
        .agg(_count().alias("impressions"))
    )
    order = Window.partitionBy("day").orderBy(F.col("impressions").desc(), F.col("display_item").asc())
    return (
        per_item.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= top)
        .select("day", "rank", "display_item", "impressions")
    )


def display_position_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _displays(spark, data_dir)
        .groupBy("page_id", "display_pos_id")
        .agg(
            _count().alias("impressions"),
            F.count_distinct("display_item").alias("items"),
            F.avg("display_order").alias("avg_order"),
        )
    )


def distinct_devices_per_item_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct viewing devices per displayed product from fixed-size sketches."""
    return (
        _displays(spark, data_dir)
        .where(
            (F.col("display_item_type") == "sku_id")
            & F.col("display_item").isNotNull()
            & F.col("mid").isNotNull()
        )
        .groupBy("display_item")
        .agg(F.approx_count_distinct("mid", SKETCH_RSD).cast("double").alias("approx_devices"))
    )


def cart_add_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add-to-cart actions relative to detail views, per product."""
    p = parsed_log(spark, data_dir)
    views = (
        D.page_log(p)
        .where((F.col("page_id") == "detail") & (F.col("page_item_type") == "sku_id"))
        .where(F.col("page_item").isNotNull())
        .groupBy(F.col("page_item").alias("sku"))
        .agg(_count().alias("detail_views"))
    )
    adds = (
        D.page_action_log(p)
        .where((F.col("action_id") == "cart_add") & (F.col("action_item_type") == "sku_id"))
        .where(F.col("action_item").isNotNull())
        .groupBy(F.col("action_item").alias("sku"))
        .agg(_count().alias("cart_adds"))
    )
    both = views.join(adds, "sku", "full_outer").select(
        "sku",
        F.coalesce("detail_views", F.lit(0)).alias("detail_views"),
        F.coalesce("cart_adds", F.lit(0)).alias("cart_adds"),
    )
    return both.select(
        "sku",
        "detail_views",
        "cart_adds",
        F.when(F.col("detail_views") > 0, F.col("cart_adds") / F.col("detail_views")).alias("conversion"),
    )


def coupon_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _actions(spark, data_dir)
        .where((F.col("action_id") == "coupon_claim") & (F.col("action_item_type") == "coupon_id"))
        .groupBy("action_item")
        .agg(
            _count().alias("claims"),
            F.count_distinct("user_id").alias("users"),
            F.count_if(F.col("user_id").isNull()).alias("anonymous_claims"),
        )
    )


# --- app launches ---------------------------------------------------------------


def ad_skip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _starts(spark, data_dir)
        .groupBy("open_ad_id")
        .agg(
            _count().alias("starts"),
            F.count_if(F.col("open_ad_skip_ms") > 0).alias("skipped"),
            F.avg("open_ad_ms").alias("avg_open_ad_ms"),
        )
        .select(
            "open_ad_id",
            "starts",
            "skipped",
            (F.col("skipped") / F.col("starts")).alias("skip_rate"),
            "avg_open_ad_ms",
        )
    )


def start_entry_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _starts(spark, data_dir)
        .groupBy("channel", "entry")
        .agg(_count().alias("starts"), F.count_if(F.col("is_new") == "1").alias("new_starts"))
    )


def nearest_rank_percentiles(
    df: DataFrame, group: str, value: str, percents: dict[str, int]
) -> DataFrame:
    """Exact nearest-rank percentiles per group: the smallest value with at least
    p percent of the group's rows at or below it.

    Rows are first counted per (group, value), so the window that accumulates
    ranks holds one row per distinct value of a group, never one per record.
    Ranks are compared in integers (100 * rank >= p * rows), so no rounding of
    p * rows can move a percentile.
    """
    counted = df.groupBy(group, value).agg(_count().alias("_n"))
    order = Window.partitionBy(group).orderBy(value)
    whole = Window.partitionBy(group)
    ranked = counted.select(
        group,
        value,
        F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
        F.sum("_n").over(whole).alias("_total"),
    )
    picks = [
        F.min(
            F.when(F.col("_cum") * F.lit(100) >= F.col("_total") * F.lit(p), F.col(value))
        ).alias(name)
        for name, p in percents.items()
    ]
    return ranked.groupBy(group).agg(F.max("_total").alias("_total"), *picks)


def start_loading_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank loading-time percentiles per app version."""
    pct = nearest_rank_percentiles(
        _starts(spark, data_dir),
        "version_code",
        "loading_time_ms",
        {"p50_ms": 50, "p90_ms": 90, "p99_ms": 99},
    )
    return pct.select("version_code", F.col("_total").alias("starts"), "p50_ms", "p90_ms", "p99_ms")


# Rank accuracy of the one-pass quantile sketch: rank error about 1/accuracy.
QUANTILE_ACCURACY = 10_000


def start_loading_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loading-time quantiles per app version from a bounded-size sketch."""
    q = F.percentile_approx("loading_time_ms", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        _starts(spark, data_dir)
        .groupBy("version_code")
        .agg(_count().alias("starts"), q.alias("_q"))
        .select(
            "version_code",
            "starts",
            F.col("_q")[0].alias("q50_ms"),
            F.col("_q")[1].alias("q90_ms"),
            F.col("_q")[2].alias("q99_ms"),
        )
    )


# --- errors ---------------------------------------------------------------------

ERR_DDL = "error_code STRING, msg STRING"


def _errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error logs with their envelope fields and the decoded err object."""
    p = parsed_log(spark, data_dir).where(is_error())
    return p.select(
        "broker_ts",
        env("ts").alias("_ts"),
        env("common.vc").alias("version_code"),
        F.from_json(env("err"), ERR_DDL).alias("_err"),
    )


def error_code_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error logs per day, error code and app version."""
    e = _errors(spark, data_dir)
    return e.groupBy(
        utc_day(long_or_null(F.col("_ts"))).alias("day"),
        long_or_null(F.col("_err.error_code")).alias("error_code"),
        "version_code",
    ).agg(_count().alias("errors"))


def error_rate_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    p = parsed_log(spark, data_dir).where(is_valid() | is_error())
    return (
        p.groupBy(env("common.vc").alias("version_code"))
        .agg(_count().alias("logs"), F.count_if(is_error()).alias("errors"))
        .select("version_code", "logs", "errors", (F.col("errors") / F.col("logs")).alias("error_rate"))
    )


def crash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error messages grouped by their first line, digits masked."""
    e = _errors(spark, data_dir).select(
        F.col("_err.msg").alias("msg"), F.col("_err.error_code").alias("code")
    )
    first_line = F.regexp_replace(F.substring_index(F.col("msg"), "\n", 1), r"^\s+|\s+$", "")
    signature = F.regexp_replace(first_line, "[0-9]+", "#")
    return e.groupBy(signature.alias("signature")).agg(
        _count().alias("errors"),
        F.count_distinct("code").alias("codes"),
        F.max(F.char_length("msg")).cast("long").alias("longest_msg"),
    )


def error_spike_detection(
    spark: SparkSession, data_dir: str, min_errors: int = 5, deviations: float = 5.0
) -> DataFrame:
    """Arrival hours in which an app version sends far more error logs than usual.

    The normal level of a version is the median of its hourly error counts, and its usual
    spread their median distance from it, so a spike barely moves either.  Hours without
    errors count as zero, from the first to the last hour with any error.  An hour is
    flagged when it has ``min_errors`` or more and lies over ``deviations`` spreads
    (one error at least) above the median.  Returns the hours with errors.
    """
    hourly = (
        _errors(spark, data_dir)
        .groupBy("version_code", ts_utc_trunc("hour", F.col("broker_ts")).alias("hour"))
        .agg(_count().alias("errors"))
    )
    seconds = F.unix_timestamp(F.max("hour")) - F.unix_timestamp(F.min("hour"))
    n_hours = hourly.agg((seconds / 3600 + 1).cast("long").alias("n_hours"))  # one row
    versions = hourly.groupBy("version_code").agg(F.count("*").alias("hours_with_errors"))
    # The counts of a version with its empty hours, as (errors, how many hours).
    levels = hourly.groupBy("version_code", "errors").agg(F.count("*").alias("hours"))
    empty = versions.join(F.broadcast(n_hours)).select(
        "version_code", F.lit(0).cast("long").alias("errors"), (F.col("n_hours") - F.col("hours_with_errors")).alias("hours")
    )
    levels = levels.unionByName(empty.where("hours > 0"))
    medians = levels.groupBy("version_code").agg(F.expr("percentile(errors, 0.5, hours)").alias("median_errors"))
    spread = (
        levels.join(medians.withColumnRenamed("version_code", "_v"), F.col("version_code").eqNullSafe(F.col("_v")))
        .groupBy("version_code", "median_errors")
        .agg(F.expr("percentile(abs(errors - median_errors), 0.5, hours)").alias("median_distance"))
        .withColumnRenamed("version_code", "_v")
    )
    threshold = F.col("median_errors") + deviations * F.greatest(F.lit(1.0), F.col("median_distance"))
    return hourly.join(spread, F.col("version_code").eqNullSafe(F.col("_v"))).select(
        "version_code",
        "hour",
        "errors",
        "median_errors",
        "median_distance",
        threshold.alias("threshold"),
        ((F.col("errors") > threshold) & (F.col("errors") >= min_errors)).alias("is_spike"),
    )


def log_volume_by_source_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and devices per day and page source, to see which entries bring traffic."""
    pages = D.page_log(parsed_log(spark, data_dir))
    return pages.groupBy(utc_day(F.col("ts")).alias("day"), "source_type").agg(
        _count().alias("page_views"), F.count_distinct("mid").alias("devices")
    )
