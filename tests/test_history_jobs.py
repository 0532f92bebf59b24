"""Persistent tables that follow their source: any cut and order of batches gives the same table."""

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from logfan.functions.schemas import RAW_SCHEMA
from logfan.operators.details import page_log
from logfan.operators.parse import parse_envelopes
from logfan.plans import history_jobs as H
from logfan.plans import split_queries as S
from logfan.sources.tables import read_ledger, topic_source
from logfan.streaming import split_stream as ST

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def _event(minute, value, partition=0):
    return ("ODS_BASE_DB", partition, minute, None, value, START + timedelta(minutes=minute))


def _change(kind, row_id, amount, **more):
    return json.dumps({"database": "shop", "table": "orders", "type": kind, "data": {"id": row_id, "amount": amount}} | more)


# Change events made up for these tests.
EVENTS = [
    _event(1, _change("insert", 7, "1.50")),
    _event(2, _change("update", "7", "2.50")),
    _event(3, _change("insert", 8, "9")),
    _event(4, _change("delete", 8, "9")),
    _event(5, _change("bootstrap-insert", "a", None)),
    _event(5, _change("update", "a", 3), partition=1),
]
UNUSABLE = [
    (_change("insert", 1, "1") + " tail", "malformed"),
    (None, "malformed"),
    (_change("insert", 1, "1", database=5), "no_table"),
    (_change("insert", 1, "1", table=""), "no_table"),
    (_change("INSERT", 1, "1"), "unknown_type"),
    (_change("insert", 1, "1", data='{"id": 1}'), "no_data"),
    (_change("insert", True, "1"), "no_row_id"),
    (_change("insert", None, "1"), "no_row_id"),
    (_change("insert", "", "1"), "no_row_id"),
]


def test_database_copy_in_any_order(spark, scratch_dir):
    rows = EVENTS + [_event(100 + k, value) for k, (value, _) in enumerate(UNUSABLE)]
    batches = {"one": [rows], "reversed": [rows[4:], rows[2:4][::-1], rows[:3], rows[2:3]]}
    for name, parts in batches.items():
        copy = H.DatabaseCopy(spark, f"{scratch_dir}/{name}")
        for part in parts:
            copy.apply(spark.createDataFrame(part, RAW_SCHEMA))
        found = {(r.database, r.source_table, r.row_id): (json.loads(r.data), r.changed_at.minute) for r in copy.rows().collect()}
        assert found == {
            ("shop", "orders", "7"): ({"id": "7", "amount": "2.50"}, 2),
            ("shop", "orders", "a"): ({"id": "a", "amount": 3}, 5),
        }, name
        reasons = spark.read.parquet(f"{scratch_dir}/{name}/quarantine").select("offset", "reason").collect()
        assert {r.offset - 100: r.reason for r in reasons} == dict(enumerate(reason for _, reason in UNUSABLE))


def test_database_copy_of_the_whole_topic(spark, sf0001):
    latest = {}
    for r in topic_source(spark, sf0001, "ODS_BASE_DB").collect():
        event = json.loads(r.value)
        key = (event["database"], event["table"], str(event["data"]["id"]))
        latest[key] = max(latest.get(key, ((),)), ((r.broker_ts, r.partition, r.offset), event["type"], json.dumps(event["data"], sort_keys=True)))
    expected = {(*k, v[2], v[0][0]) for k, v in latest.items() if v[1] != "delete"}
    found = H.apply_db_changes(spark, sf0001).collect()
    assert {(r.database, r.source_table, r.row_id, json.dumps(json.loads(r.data), sort_keys=True), r.changed_at) for r in found} == expected
    assert len(found) == len(expected) > 0


def _periods(rows):
    best = {}
    for mid, ts, version in rows:
        if mid is not None and version is not None:
            best[mid, ts] = max(best.get((mid, ts), ""), version)
    out = []
    for (mid, ts), version in sorted(best.items()):
        if out and out[-1][0] == mid:
            if out[-1][1] == version:
                continue
            out[-1][3] = ts
        out.append([mid, version, ts, None])
    return sorted(map(tuple, out))


def test_version_history_corrected_by_late_logs(spark, scratch_dir):
    hour = H.HOUR_MS
    rows = [("a", 0, "1"), ("a", 2 * hour, "1"), ("a", 5 * hour, "1"), ("b", 5, "2"), ("b", 5, "10"), (None, 1, "1"), ("c", 1, None)]
    late = [("a", 3 * hour, "2"), ("b", 7, "2"), ("b", 9, "10")]
    history = H.VersionHistory(spark, f"{scratch_dir}/history")
    read = lambda: sorted(tuple(r) for r in history.periods.read().collect())
    for batch, seen in ((rows, rows), (late, rows + late), (rows, rows + late)):
        history.merge(spark.createDataFrame(batch, "mid string, ts long, version_code string"))
        assert read() == _periods(seen)


def test_version_history_of_the_whole_log(spark, sf0001):
    pages = page_log(parse_envelopes(topic_source(spark, sf0001))).select("mid", "ts", "version_code").collect()
    assert sorted(tuple(r) for r in H.device_version_history(spark, sf0001).collect()) == _periods(map(tuple, pages))


def test_split_to_broker_hands_over_every_message_then_commits(spark, sf0001, scratch_dir):
    bag = lambda df: sorted((r.topic, r.value) for r in df.collect())
    sent = ST.streaming_split_to_broker(spark, sf0001, output_root=f"{scratch_dir}/out")
    assert bag(sent) == bag(S.split_log(spark, sf0001)) and sent.where("key IS NOT NULL").isEmpty()
    ledger = ST.Ledger(spark, f"{scratch_dir}/out/ledger", seed=read_ledger(spark, sf0001)).read()
    before = read_ledger(spark, sf0001).agg(F.max("commit_seq")).first()[0]
    assert ledger.where(F.col("commit_seq") > before).count() > 0
