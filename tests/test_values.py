"""Values of the detail tables and reports against hand-written answers for made-up logs."""

import json
from datetime import date, datetime, timedelta

import pytest

from logfan.functions.schemas import RAW_SCHEMA
from logfan.plans import behaviour_queries as B
from logfan.plans import progress_queries as P
from logfan.plans import split_queries as S
from logfan.plans import visit_queries as V
from logfan.sinks.topics import WRITE_OPTIONS, key_partition, read_options
from tests.conftest import write_raw

T0 = 1772409600000  # 2026-03-02 00:00 UTC
COMMON = {"mid": "m1", "uid": "u1", "ar": "11", "ch": "web", "is_new": "0", "md": "model", "os": "os", "vc": "v1", "ba": "brand"}
PAGE = {"page_id": "detail", "last_page_id": "home", "item": "5", "item_type": "sku_id", "source_type": "query", "during_time": "8,100"}
COMMON_VALUES = ("m1", "u1", "11", "web", "0", "model", "os", "v1", "brand")
PAGE_VALUES = ("detail", "home", "5", "sku_id", "query", 8100)


def log(**members):
    return json.dumps({"common": COMMON, "ts": T0, **members})


@pytest.fixture()
def data(spark, scratch_dir):
    def write(values, topic="ODS_BASE_LOG", at=lambda k: datetime(2026, 3, 2)):
        return write_raw(spark, scratch_dir, [(topic, 0, k, None, v, at(k)) for k, v in enumerate(values)])

    return write


def test_every_column_of_the_detail_tables(spark, data):
    display = {"display_type": "promo", "item": "7", "item_type": "sku_id", "pos_id": 3, "order": "4"}
    action = {"action_id": "cart_add", "item": "8", "item_type": "sku_id", "ts": 5}
    start = {"entry": "icon", "open_ad_id": 21, "loading_time": 22, "open_ad_ms": 23, "open_ad_skip_ms": 24}
    folder = data([log(page=PAGE, displays=[display], actions=[action]), log(start=start), log(err={"error_code": 9})])
    rows = lambda query: [tuple(r) for r in query(spark, folder).collect()]
    assert rows(S.page_log) == [(*COMMON_VALUES, *PAGE_VALUES, T0)]
    assert rows(S.page_display_log) == [(*COMMON_VALUES, *PAGE_VALUES, "promo", "7", "sku_id", 4, 3, T0)]
    assert rows(S.page_action_log) == [(*COMMON_VALUES, *PAGE_VALUES, "cart_add", "8", "sku_id", T0)]
    assert rows(S.start_log) == [("u1", "11", "web", "0", "model", "os", "v1", "icon", 21, 22, 23, 24, T0)]
    assert rows(S.common_dimensions) == [(*COMMON_VALUES, T0)] * 2
    assert [json.loads(r[0]) for r in rows(S.error_log)] == [{"error_code": 9}]


def test_what_is_not_exactly_one_object(spark, data):
    good = log(page={})
    bad = [good + " tail", good + good, good + "," + good, good + "}", good + " ]", log(err="{not an object"), log(err="text"), "[1]", "", None]
    folder = data([*bad, good, good + " \n", log(err="{}").replace('"{}"', "{}")])
    status = {r.offset: r.status for r in S.parse_log(spark, folder).collect()}
    assert [status[k] for k in range(len(bad) + 3)] == ["malformed"] * len(bad) + ["valid", "valid", "error"]


def test_times_that_no_timestamp_holds(spark, data):
    folder = data([log(page=PAGE), log(page=PAGE, ts=T0 * 1_000_000), log(page=PAGE, ts=-T0 * 100)])
    days = {r.day: r.devices for r in B.daily_active_devices(spark, folder).collect()}
    assert days[date(2026, 3, 2)] == 1
    for query in (B.page_views_hourly, B.first_visit_per_day, B.new_device_daily, B.province_channel_traffic, B.version_adoption,
                  B.hot_device_hours, B.log_volume_by_source_type, V.session_summary_daily, V.checkout_funnel, V.device_retention,
                  P.late_log_report, B.top_displayed_items_daily, B.error_code_daily):
        query(spark, folder).collect()


def test_log_volume_by_source_type(spark, data):
    pages = [log(page=PAGE), log(page=PAGE), log(page={}), log(page=PAGE, common={**COMMON, "mid": "m2"})]
    rows = {r.source_type: (r.day, r.page_views, r.devices) for r in B.log_volume_by_source_type(spark, data(pages)).collect()}
    assert rows == {"query": (date(2026, 3, 2), 3, 2), None: (date(2026, 3, 2), 1, 1)}


def test_db_change_events_summary(spark, data):
    events = ['{"table":"a","type":"insert"}'] * 2 + ['{"table":"a","type":"Insert"}', '{"type":"x"}', "broken", None, '{"table":"a"} {}']
    rows = {(r.source_table, r.change_type): r.events for r in P.db_change_events_summary(spark, data(events, "ODS_BASE_DB")).collect()}
    assert rows == {("a", "insert"): 2, ("a", "Insert"): 1, (None, "x"): 1, (None, None): 3}


def test_a_spike_in_a_quiet_version_is_flagged(spark, data):
    hours = [0] * 2 + [3] * 2 + [9] * 12 + [20] * 2  # errors of version v1 by hour; other hours have none
    folder = data([log(err={}) for _ in hours], at=lambda k: datetime(2026, 3, 2) + timedelta(hours=hours[k]))
    rows = B.error_spike_detection(spark, folder).collect()
    assert sorted((r.errors, r.is_spike) for r in rows) == [(2, False), (2, False), (2, False), (12, True)]
    assert {r.median_errors for r in rows} == {0.0}


def test_a_long_chain_of_shared_devices_is_one_cluster(spark, data):
    chain = [(k, k) for k in range(100)] + [(k + 1, k) for k in range(99)]
    logs = [log(page={}, common={"mid": f"m{(d * 37) % 100:03}", "uid": f"u{u}"}) for d, u in chain]
    logs.append(log(page={}, common={"mid": "alone"}))
    rows = V.identity_clusters(spark, data(logs)).collect()
    assert {(r.node_type, r.cluster_id) for r in rows} == {("device", "m000"), ("user", "m000")}
    assert len(rows) == 200


def test_heavy_hitters(spark, data):
    items = ["big"] * 300 + ["mid"] * 20 + [f"i{k}" for k in range(1000)]
    displays = [{"item": i, "item_type": "sku_id"} for i in items]
    rows = {r.display_item: r.est_impressions for r in V.heavy_hitter_items_approx(spark, data([log(page={}, displays=displays)])).collect()}
    assert rows == {"big": 300, "mid": 20}


def test_position_and_options_for_a_broker(spark, data):
    folder = data([log(page={})])
    spark.createDataFrame(
        [("ODS_BASE_LOG", "ODS_BASE_LOG_GROUP", 3, 17, 1, datetime(2026, 3, 2))],
        "topic string, group_id string, partition int, until_offset long, commit_seq long, committed_at timestamp",
    ).write.parquet(f"{folder}/offset_ledger.parquet")
    row = P.broker_stream_source(spark, folder).first()
    assert json.loads(row.start_position) == {"ODS_BASE_LOG": {"0": -2, "3": 17}}
    assert read_options("host:1", "t", row.start_position) == {
        "kafka.bootstrap.servers": "host:1",
        "subscribe": "t",
        "startingOffsets": row.start_position,
    }
    assert WRITE_OPTIONS == {"kafka.acks": "all", "kafka.enable.idempotence": "true"}


def test_messages_without_a_key_spread_over_partitions(spark):
    df = spark.range(100).selectExpr("if(id < 50, null, 'k') AS key", "string(id) AS value")
    parts = df.select("key", key_partition(df["key"], 6, df["value"]).alias("p")).distinct().collect()
    assert len([r for r in parts if r.key is None]) == 6 and len([r for r in parts if r.key]) == 1
