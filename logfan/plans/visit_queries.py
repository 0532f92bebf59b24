"""Visits, funnels, retention, click-through and identity clusters.

These questions follow one device through time.  A window over a whole device
would put the busiest device (a test rig sending a tenth of all logs) in one
task, so each operator first cuts a device's rows by time bucket and
pre-aggregates inside the bucket; windows then run over per-bucket summaries,
whose number per device is bounded by the time span, not by the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logfan.functions.coerce import MS_PER_DAY, floor_div, utc_day
from logfan.operators import details as D
from logfan.operators.components import connected_components
from logfan.plans.split_queries import parsed_log

SESSION_GAP_MS = 30 * 60 * 1000
CLICK_WINDOW_MS = 10 * 60 * 1000
FUNNEL_STAGES = ("detail", "cart", "checkout", "payment", "paid")


def _device_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.page_log(parsed_log(spark, data_dir)).where(F.col("mid").isNotNull())


def _first_page(ts: Column, page_id: Column) -> Column:
    """Orders rows by time, then non-null page before null, then page text."""
    return F.struct(ts.alias("t"), page_id.isNull().alias("n"), page_id.alias("p"))


def sessionize(pages: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Cut each device's rows (mid, ts, page_id) into visits split by gaps above ``gap_ms``.

    Rows are grouped per (device, bucket of ``gap_ms``).  Two rows of one bucket
    are less than ``gap_ms`` apart, so a visit never splits inside a bucket; it
    splits between consecutive non-empty buckets when the last time of one and
    the first of the next differ by more than ``gap_ms``.
    """
    buckets = pages.groupBy("mid", F.floor(F.col("ts") / F.lit(gap_ms)).alias("_b")).agg(
        F.min("ts").alias("_lo"),
        F.max("ts").alias("_hi"),
        F.count(F.lit(1)).alias("_n"),
        F.min(_first_page(F.col("ts"), F.col("page_id"))).alias("_entry"),
        # Inverted bits order times backwards, even the smallest one, which has no negative.
        F.min(_first_page(F.bitwise_not("ts"), F.col("page_id"))).alias("_exit"),
    )
    order = Window.partitionBy("mid").orderBy("_b")
    prev_hi = F.lag("_hi").over(order)
    within = F.try_subtract("_lo", prev_hi) <= gap_ms  # null for a first bucket and beyond 64 bits
    starts = F.when(within, 0).otherwise(1)
    numbered = buckets.withColumn("_new", starts).withColumn(
        "_sid", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy("mid", "_sid").agg(
        F.min("_lo").alias("session_start"),
        F.max("_hi").alias("session_end"),
        F.sum("_n").cast("long").alias("page_views"),
        F.min("_entry").alias("_entry"),
        F.min("_exit").alias("_exit"),
    ).select(
        "mid",
        "session_start",
        "session_end",
        "page_views",
        F.col("_entry.p").alias("entry_page"),
        F.col("_exit.p").alias("exit_page"),
    )


def sessionize_devices(spark: SparkSession, data_dir: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Device visits: runs of page views with no gap above thirty minutes."""
    return sessionize(_device_pages(spark, data_dir), gap_ms).drop("exit_page")


def session_summary_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per day: count, depth, duration and bounce rate."""
    s = sessionize(_device_pages(spark, data_dir))
    return (
        s.groupBy(utc_day(F.col("session_start")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("page_views").cast("long").alias("page_views"),
            F.count_if(F.col("page_views") == 1).alias("bounces"),
            F.avg(F.col("session_end") - F.col("session_start")).alias("avg_duration_ms"),
        )
        .select(
            "day",
            "sessions",
            "page_views",
            "bounces",
            (F.col("bounces") / F.col("sessions")).alias("bounce_rate"),
            "avg_duration_ms",
        )
    )


def entry_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """On which pages visits start and end."""
    s = sessionize(_device_pages(spark, data_dir))
    ends = s.select(
        F.inline(
            F.array(
                F.struct(F.col("entry_page").alias("page_id"), F.lit(1).alias("e"), F.lit(0).alias("x")),
                F.struct(F.col("exit_page").alias("page_id"), F.lit(0).alias("e"), F.lit(1).alias("x")),
            )
        )
    )
    return ends.groupBy("page_id").agg(
        F.sum("e").cast("long").alias("entries"), F.sum("x").cast("long").alias("exits")
    )


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices reaching each checkout step in order, per day.

    A device reaches stage k on a day when it has rows for stages 1..k whose times do not
    decrease.  Each minute of a device is read once for every stage it may start from,
    which tells the stage it ends at; the day then chains its minutes.  So one task
    holds a minute of a device or the minutes of a day at most, however busy the device is.
    """
    stage = F.array_position(F.array(*map(F.lit, FUNNEL_STAGES)), F.col("page_id"))
    pages = _device_pages(spark, data_dir).select("mid", utc_day(F.col("ts")).alias("day"), "ts", stage.alias("stage"))
    # Other pages only tell that the day has page views; they collapse to one row per day.
    on_way = F.col("stage") > 0
    minute = F.floor(F.col("ts") / F.lit(60_000))
    step = F.struct("ts", F.col("stage").cast("int").alias("stage"))
    advance = lambda ends, seen: F.transform(ends, lambda at: F.when(seen["stage"] == at + 1, at + 1).otherwise(at))
    minutes = (
        pages.groupBy(F.when(on_way, F.col("mid")).alias("mid"), "day", F.when(on_way, minute).alias("minute"))
        .agg(F.array_sort(F.collect_set(F.when(on_way, step))).alias("seen"))
        .withColumn("ends", F.aggregate("seen", F.array(*map(F.lit, range(len(FUNNEL_STAGES) + 1))), advance))
    )
    days = (
        minutes.groupBy("mid", "day")
        .agg(F.array_sort(F.collect_list(F.struct("minute", "ends"))).alias("minutes"))
        .select("day", F.aggregate("minutes", F.lit(0), lambda at, m: F.get(m["ends"], at)).alias("reached"))
    )
    counts = [F.count_if(F.col("reached") >= k).alias(f"stage_{k}") for k in range(1, len(FUNNEL_STAGES) + 1)]
    rows = [
        F.struct(F.lit(k).alias("stage"), F.lit(page).alias("page_id"), F.col(f"stage_{k}").alias("devices"))
        for k, page in enumerate(FUNNEL_STAGES, start=1)
    ]
    return days.groupBy("day").agg(*counts).select("day", F.inline(F.array(*rows)))


def device_retention(spark: SparkSession, data_dir: str, days_after: int = 7) -> DataFrame:
    """Devices first seen on a day that return on each of the following days."""
    active = _device_pages(spark, data_dir).select("mid", utc_day(F.col("ts")).alias("day")).distinct()
    cohort = active.groupBy("mid").agg(F.min("day").alias("cohort_day"))
    returns = (
        active.join(cohort, "mid")
        .select("cohort_day", F.datediff("day", "cohort_day").alias("day_offset"))
        .where(F.col("day_offset") <= days_after)
        .groupBy("cohort_day", "day_offset")
        .agg(F.count(F.lit(1)).alias("retained"))
    )
    sizes = cohort.groupBy("cohort_day").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.select("cohort_day", "cohort_size", F.explode(F.sequence(F.lit(0), F.lit(days_after))).alias("day_offset"))
    return grid.join(returns, ["cohort_day", "day_offset"], "left").select(
        "cohort_day",
        F.col("day_offset").cast("int").alias("day_offset"),
        "cohort_size",
        F.coalesce(F.col("retained"), F.lit(0)).cast("long").alias("retained"),
    )


def display_click_through(spark: SparkSession, data_dir: str, window_ms: int = CLICK_WINDOW_MS) -> DataFrame:
    """Share of product impressions followed by the device opening that product within ten minutes.

    The follow-up of an impression at t lies in (t, t + window], so in the
    impression's time bucket or the next one.  Each detail view is placed in
    its own bucket and in the previous one; a range window over one
    (device, product, bucket) then checks for a view in (t, t + window] without
    pairing impressions and views.
    """
    p = parsed_log(spark, data_dir)
    imps = (
        D.page_display_log(p)
        .where(
            (F.col("display_item_type") == "sku_id")
            & F.col("mid").isNotNull()
            & F.col("display_item").isNotNull()
        )
        .select("display_type", "mid", F.col("display_item").alias("item"), "ts")
    )
    views = (
        D.page_log(p)
        .where((F.col("page_id") == "detail") & F.col("mid").isNotNull() & F.col("page_item").isNotNull())
        .select("mid", F.col("page_item").alias("item"), "ts")
        .distinct()
    )
    # Times count from the start of their bucket, so that no window ends beyond 64 bits.
    since = F.pmod("ts", F.lit(window_ms).cast("long"))
    bucket = floor_div(F.col("ts"), window_ms)
    imp_rows = imps.select(
        "mid", "item", since.alias("_since"), bucket.alias("_g"), "display_type", F.lit(1).alias("_imp"), F.lit(0).alias("_view")
    )
    view_rows = views.select(
        "mid",
        "item",
        F.inline(F.array(F.struct(since.alias("_since"), bucket.alias("_g")), F.struct((since + window_ms).alias("_since"), (bucket - 1).alias("_g")))),
        F.lit(None).cast("string").alias("display_type"),
        F.lit(0).alias("_imp"),
        F.lit(1).alias("_view"),
    )
    ahead = Window.partitionBy("mid", "item", "_g").orderBy("_since").rangeBetween(1, window_ms)
    marked = imp_rows.unionByName(view_rows).withColumn("_clicked", F.max("_view").over(ahead))
    return (
        marked.where(F.col("_imp") == 1)
        .groupBy("display_type")
        .agg(
            F.count(F.lit(1)).alias("impressions"),
            F.count_if(F.col("_clicked") == 1).alias("clicked"),
        )
        .select("display_type", "impressions", "clicked", (F.col("clicked") / F.col("impressions")).alias("ctr"))
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and devices linked by shared use, labelled by the smallest device id of their component.

    Nodes are named by kind and id; ``device`` sorts before ``user``, so the smallest
    node of a component is its smallest device.
    """
    links = (
        _device_pages(spark, data_dir)
        .where(F.col("user_id").isNotNull())
        .select(F.concat(F.lit("device:"), "mid").alias("device"), F.concat(F.lit("user:"), "user_id").alias("user"))
        .distinct()
    )
    return connected_components(links).select(
        F.substring_index("node", ":", 1).alias("node_type"),
        F.expr("substr(node, instr(node, ':') + 1)").alias("node_id"),
        F.expr("substr(component, instr(component, ':') + 1)").alias("cluster_id"),
    )


def heavy_hitter_items_approx(
    spark: SparkSession, data_dir: str, share: float = 0.01, slack: float = 0.0025, tracked: int = 10_000
) -> DataFrame:
    """Products holding about ``share`` of all impressions or more, from one frequent-items sketch.

    The sketch tracks ``tracked`` items, whatever the number of products.  Its counts may be
    off by a small part of all impressions, so products down to ``share - slack`` are listed.
    """
    least = share - slack
    found = (
        D.page_display_log(parsed_log(spark, data_dir))
        .where((F.col("display_item_type") == "sku_id") & F.col("display_item").isNotNull())
        .agg(
            F.count("*").alias("all"),
            F.expr(f"approx_top_k(display_item, {min(tracked, int(2 / least))}, {tracked})").alias("top"),
        )
    )
    return (
        found.select("all", F.inline("top"))
        .where(F.col("count") >= least * F.col("all"))
        .select(F.col("item").alias("display_item"), F.col("count").alias("est_impressions"))
    )


def correct_new_device_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views whose new-device flag holds only on the first day that the device was seen.

    A reinstalled app reports a known device as new again.  'true' and 'false' become '1' and
    '0' first.  Page views without a device or a time keep their flag, and a missing time
    (0) is no earlier day.
    """
    pages = D.page_log(parsed_log(spark, data_dir))
    day = floor_div(F.col("ts"), MS_PER_DAY)
    seen = pages.where("mid IS NOT NULL AND ts <> 0").groupBy(F.col("mid").alias("_mid")).agg(F.min(day).alias("_first_day"))
    flag = F.when(F.col("is_new") == "true", "1").when(F.col("is_new") == "false", "0").otherwise(F.col("is_new"))
    known = (flag == "1") & (F.col("ts") != 0) & (F.col("_first_day") < day)
    corrected = pages.join(seen, F.col("mid") == F.col("_mid"), "left").withColumn("is_new", F.when(known, "0").otherwise(flag))
    return corrected.select(*pages.columns)
