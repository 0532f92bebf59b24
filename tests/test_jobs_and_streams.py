"""Jobs that write: reruns replace output, commits follow writes, streams survive restarts."""

import os
import shutil
import tempfile
from collections import Counter
from datetime import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from logfan.functions.schemas import RAW_SCHEMA
from logfan.operators.offsets import read_offsets
from logfan.plans import batch_jobs as J
from logfan.plans import split_queries as S
from logfan.sinks.ledger import Ledger
from logfan.sources import tables as T
from logfan.sources.tables import read_ledger, read_raw
from logfan.streaming import split_stream as ST


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_ods_to_dwd_batch_writes_everything_then_commits(spark, sf0001, scratch_dir):
    out = f"{scratch_dir}/run"
    msgs = J.ods_to_dwd_batch(spark, sf0001, output_dir=out)
    assert _bag(msgs) == _bag(S.split_log(spark, sf0001))
    for table, query in [("page", S.page_log), ("display", S.page_display_log), ("action", S.page_action_log),
                         ("start", S.start_log), ("error", S.error_log), ("reject", S.reject_log)]:
        assert _bag(spark.read.parquet(f"{out}/tables/{table}")) == _bag(query(spark, sf0001)), table
    ledger = Ledger(spark, f"{out}/ledger", seed=read_ledger(spark, sf0001)).read()
    seed_max = read_ledger(spark, sf0001).agg(F.max("commit_seq")).first()[0]
    new = ledger.where(F.col("commit_seq") == seed_max + 1)
    ends = read_raw(spark, sf0001).where("topic = 'ODS_BASE_LOG'").groupBy("partition").agg((F.max("offset") + 1).alias("u"))
    assert {(r["partition"], r["until_offset"]) for r in new.collect()} == {tuple(r) for r in ends.collect()}
    assert ledger.count() == read_ledger(spark, sf0001).count() + new.count()


def test_split_to_detail_tables_counts(spark, sf0001):
    counts = {r["output"]: r["rows"] for r in J.split_to_detail_tables(spark, sf0001).collect()}
    assert counts == {
        "page": S.page_log(spark, sf0001).count(),
        "display": S.page_display_log(spark, sf0001).count(),
        "action": S.page_action_log(spark, sf0001).count(),
        "start": S.start_log(spark, sf0001).count(),
        "error": S.error_log(spark, sf0001).count(),
        "reject": S.reject_log(spark, sf0001).count(),
    }


def test_replay_twice_leaves_one_copy(spark, sf0001, scratch_dir):
    first = _bag(J.replay_batch(spark, sf0001, output_dir=f"{scratch_dir}/b"))
    again = _bag(J.replay_batch(spark, sf0001, output_dir=f"{scratch_dir}/b"))
    assert first == again and sum(first.values()) > 0
    assert J.replay_batch(spark, sf0001, "no-such-run", 0, output_dir=f"{scratch_dir}/x").count() == 0


def test_backfill_windows_add_up(spark, sf0001, scratch_dir):
    a = _bag(J.backfill_time_range(spark, sf0001, "2026-03-02 00:00:00", "2026-03-04 00:00:00", output_dir=f"{scratch_dir}/a"))
    b = _bag(J.backfill_time_range(spark, sf0001, "2026-03-04 00:00:00", "2026-03-20 00:00:00", output_dir=f"{scratch_dir}/b"))
    before = _bag(J.backfill_time_range(spark, sf0001, "2020-01-01 00:00:00", "2026-03-02 00:00:00", output_dir=f"{scratch_dir}/c"))
    assert a + b + before == _bag(S.split_log(spark, sf0001))
    rerun = _bag(J.backfill_time_range(spark, sf0001, "2026-03-02 00:00:00", "2026-03-04 00:00:00", output_dir=f"{scratch_dir}/a"))
    assert rerun == a


def test_keyed_sink_keeps_a_key_in_one_partition(spark, sf0001):
    rows = J.keyed_topic_sink(spark, sf0001, partitions=6).collect()
    seen = {}
    for r in rows:
        assert 0 <= r["partition"] < 6
        if r["key"] is not None:
            assert seen.setdefault(r["key"], r["partition"]) == r["partition"]
    assert len(rows) == S.page_log(spark, sf0001).count()


def test_topic_sink_round_trip(spark, sf0001):
    back = J.topic_sink(spark, sf0001)
    assert back.where(F.col("key").isNotNull()).count() == 0
    assert _bag(back.select("topic", "value")) == _bag(S.split_log(spark, sf0001))


def test_device_dimension_merge_order_and_rerun(spark, sf0001, scratch_dir):
    from logfan.sources.tables import topic_source

    raw = topic_source(spark, sf0001)
    middle = F.col("offset") < raw.agg(F.median("offset")).first()[0]
    one = J.DeviceDimension(spark, f"{scratch_dir}/one")
    one.merge(raw)
    two = J.DeviceDimension(spark, f"{scratch_dir}/two")
    assert two.merge(raw.where(~middle)) and two.merge(raw.where(middle))
    assert not two.merge(raw.where(middle)) and not two.merge(raw)
    assert _bag(one.table()) == _bag(two.table())


def test_a_record_on_a_merged_day_counts_once(spark, scratch_dir):
    raw = [("ODS_BASE_LOG", 0, k, None, '{"common":{"mid":"m"},"page":{},"ts":%d}' % k, datetime(2026, 3, 2)) for k in range(2)]
    dimension = J.DeviceDimension(spark, f"{scratch_dir}/late")
    assert dimension.merge(spark.createDataFrame(raw[:1], RAW_SCHEMA))
    assert dimension.merge(spark.createDataFrame(raw, RAW_SCHEMA))
    assert [r.page_views for r in dimension.table().collect()] == [2]


def scattered(spark, data_dir, folder):
    """The log topic as one file per partition, so that file order is far from time order."""
    raw = read_raw(spark, data_dir).where("topic = 'ODS_BASE_LOG'")
    raw.repartition(64, "partition").sortWithinPartitions("offset").write.parquet(f"{folder}/ods_base_log.parquet")
    return folder


def test_streams_lose_nothing_when_files_come_out_of_order(spark, sf0001, scratch_dir, monkeypatch):
    src = scattered(spark, sf0001, scratch_dir)
    monkeypatch.setattr(ST, "stream_topic", lambda s, d, **kw: T.stream_topic(s, d, max_bytes_per_trigger="1"))
    want = read_raw(spark, sf0001).where("topic = 'ODS_BASE_LOG'").select("partition", "offset").distinct().count()
    assert ST.stream_dedup_records(spark, src).count() == want
    alerts = {(r.minute, r.version_code): r.errors for r in ST.stream_error_alerts(spark, src, threshold=1).collect()}
    errors = S.parsed_log(spark, sf0001).where("status = 'error'")
    full = errors.groupBy(F.date_trunc("minute", "broker_ts").alias("m"), F.col("env.common.vc").alias("v")).count()
    assert alerts == {(r.m, r.v): r["count"] for r in full.collect()}


def test_a_new_checkpoint_keeps_earlier_messages(spark, scratch_dir):
    out, checkpoint = f"{scratch_dir}/out", f"{scratch_dir}/checkpoint"
    sent = []

    def run(k):
        row = ("ODS_BASE_LOG", 0, k, None, '{"common":{},"page":{"page_id":"p%d"},"ts":1}' % k, datetime(2026, 3, 2))
        spark.createDataFrame([row], RAW_SCHEMA).write.parquet(f"{scratch_dir}/{k}/ods_base_log.parquet")
        source = T.stream_topic(spark, f"{scratch_dir}/{k}")
        ledger = Ledger(spark, f"{out}/ledger")
        ST.split_stream(spark, source, out, ledger, checkpoint, send=lambda m: sent.extend(m.collect())).awaitTermination()

    run(0)
    os.rename(checkpoint, f"{checkpoint}-lost")
    run(1)
    pages = [r.value for r in ST.stream_messages(spark, out).where("topic = 'DWD_PAGE_LOG_TOPIC'").collect()]
    assert sorted("p0" in v for v in pages) == [False, True]
    assert len(sent) == 2 and all(r.key is None for r in sent)


def test_a_clock_ahead_costs_no_other_rows(spark, scratch_dir, monkeypatch):
    start = 1772409600000  # 2026-03-02, in UTC
    log = '{"common":{"mid":"%s"},"page":{},"ts":%d}'
    rows = [("ODS_BASE_LOG", 0, k, None, log % ("m", start + k * 60000), datetime(2026, 3, 2, 0, k)) for k in range(40)]
    rows[3] = (*rows[3][:4], log % ("ahead", start + 31536000000), rows[3][5])
    rows.append(("ODS_BASE_LOG", 0, 40, None, log % ("m", start + 7200000), datetime(2026, 3, 2, 2)))
    for k, row in enumerate(rows):
        spark.createDataFrame([row], RAW_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/ods_base_log.parquet")
    views = ST.stream_windowed_views_watermark(spark, scratch_dir).collect()
    assert sum(r.views for r in views) == 40


def test_stream_split_equals_batch_and_survives_restart(spark, sf0001, scratch_dir):
    # Feed the log topic as three files in offset order, restart between them.
    src = f"{scratch_dir}/src"
    raw = read_raw(spark, sf0001).where("topic = 'ODS_BASE_LOG'")
    parts = raw.select("*", F.ntile(3).over(Window.orderBy("offset", "partition")).alias("_p"))
    stream_dir = f"{src}/ods_base_log.parquet"
    os.makedirs(stream_dir, exist_ok=True)
    for i in (1, 2, 3):
        tmp = tempfile.mkdtemp(dir=scratch_dir)
        parts.where(F.col("_p") == i).drop("_p").coalesce(1).write.mode("overwrite").parquet(f"{tmp}/f")
        f = [n for n in os.listdir(f"{tmp}/f") if n.endswith(".parquet")][0]
        if i == 3:
            third = (f"{tmp}/f/{f}", f"{stream_dir}/part-{i}.parquet")
            continue
        shutil.copy(f"{tmp}/f/{f}", f"{stream_dir}/part-{i}.parquet")
    shutil.copy(f"{sf0001}/offset_ledger.parquet", f"{src}/offset_ledger.parquet")
    out = f"{scratch_dir}/out"
    ST.streaming_split(spark, src, output_root=out)
    ST.streaming_split(spark, src, output_root=out)  # restart with nothing new
    shutil.copy(*third)
    got = ST.streaming_split(spark, src, output_root=out)  # restart picks up only the new file
    assert _bag(got) == _bag(S.split_log(spark, sf0001))
    ledger = Ledger(spark, f"{out}/ledger", seed=read_ledger(spark, src))
    pos = {r["partition"]: r["until_offset"] for r in read_offsets(ledger.read()).where("group_id = 'ODS_BASE_LOG_GROUP'").collect()}
    ends = {r[0]: r[1] for r in raw.groupBy("partition").agg(F.max("offset") + 1).collect()}
    assert pos == ends


def test_stream_resume_reads_only_uncommitted(spark, sf001):
    got = ST.streaming_resume(spark, sf001)
    from logfan.plans.progress_queries import topic_source_from_offsets
    from logfan.operators.parse import parse_envelopes
    from logfan.operators.routing import split_log

    want = split_log(parse_envelopes(topic_source_from_offsets(spark, sf001)))
    assert _bag(got) == _bag(want)


def test_stateful_streams_match_batch(spark, sf001):
    from logfan.plans import behaviour_queries as B

    views = {(r["page_id"], r["minute"]): r["views"] for r in ST.stream_page_views_minutely(spark, sf001).collect()}
    pages = S.page_log(spark, sf001).groupBy(
        "page_id", F.timestamp_millis(F.col("ts") - F.pmod("ts", F.lit(60000))).alias("m")
    ).count()
    assert views == {(r["page_id"], r["m"]): r["count"] for r in pages.collect()}
    dau = {r["day"]: r["devices"] for r in ST.stream_active_devices_daily(spark, sf001).collect()}
    batch = {r["day"]: r["devices"] for r in B.daily_active_devices(spark, sf001).collect() if r["devices"] > 0}
    assert dau == batch
    dedup = ST.stream_dedup_records(spark, sf001)
    assert dedup.count() == read_raw(spark, sf001).where("topic = 'ODS_BASE_LOG'").select("partition", "offset").distinct().count()
