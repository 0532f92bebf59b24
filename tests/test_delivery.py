"""What was delivered and how far: pruned scans, the condensed ledger, messages sent again,
missed records, silent partitions and extreme client times."""

from __future__ import annotations

import inspect
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logfan.functions.murmur import murmur2
from logfan.operators import offsets as O
from logfan.operators.parse import parse_envelopes
from logfan.operators.routing import split_log
from logfan.plans import behaviour_queries, delivery_queries, journey_queries, order_queries, progress_queries, split_queries, visit_queries
from logfan.plans.batch_jobs import DeviceDimension, replay_batch
from logfan.sinks.ledger import Ledger
from logfan.sinks.topics import read_once, stream_topic_table
from logfan.sources.tables import read_extents, read_ledger, read_raw, topic_source
from logfan.streaming import monitoring, split_stream
from tests.conftest import write_raw

T0 = datetime(2026, 3, 2, 12)
LOG = '{"common":{"mid":"%s","is_new":"%s"},"page":{"page_id":"home"},"ts":%d}'


def split(records):
    return split_log(parse_envelopes(records))


def bag(df):
    return Counter(tuple(row) for row in df.collect())


def test_offset_bounds_reach_the_scan(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", 100_000)
    plan = progress_queries.topic_source_from_offsets(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(offset," in plan.split("PushedFilters")[1]
    starts = {0: 5, 2: 7, 3: 0}
    rows = spark.createDataFrame([(p, o) for p in range(6) for o in range(10)], "partition int, offset long")
    kept = {tuple(r) for r in rows.where(O.from_positions(starts)).collect()}
    assert kept == {(p, o) for p in range(6) for o in range(10) if o >= starts.get(p, 0)}
    assert rows.where(O.from_positions({})).count() == 60 and rows.where(O.in_ranges([])).count() == 0
    assert replay_batch(spark, sf0001).count() > 0


def test_observed_offsets(spark, scratch_dir):
    rows = [("t", p, o, None, "x", T0) for p, o in [(0, 4), (0, 9), (2, 1), (70, 3)]] + [("other", 1, 50, None, "x", T0)]
    raw = read_raw(spark, write_raw(spark, scratch_dir, rows))
    for n_partitions in (3, 71):  # with partition 70 beyond the metrics, and within them
        observed = O.ObservedOffsets(raw, "t", n_partitions)
        observed.records.write.format("noop").mode("overwrite").save()
        assert observed.count() == 4
        assert bag(observed.ends()) == Counter([("t", 0, 10), ("t", 2, 2), ("t", 70, 4)])


def test_a_batch_is_read_once(spark, sf0001, scratch_dir):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def seen(_):
        reads.add(1)
        return True

    batch = topic_source(spark, sf0001).where(seen(F.col("offset")))
    sink = split_stream.SplitSink(f"{scratch_dir}/out", Ledger(spark, f"{scratch_dir}/ledger"), "", "g", split_stream.Topics())
    sink.run_key = "run"
    sink(batch, 0)
    assert reads.value == topic_source(spark, sf0001).count()
    ends = topic_source(spark, sf0001).groupBy("topic", "partition").agg(F.max("offset") + 1)
    assert bag(sink.ledger.read().select("topic", "partition", "until_offset")) == bag(ends)


def test_snapshots_give_the_positions_of_the_full_ledger(spark, sf0001, scratch_dir):
    seed = read_ledger(spark, sf0001)
    ledger = Ledger(spark, f"{scratch_dir}/commits", seed)
    first = ledger.compact()
    assert bag(first) == bag(Ledger(spark, f"{scratch_dir}/none", seed).compact()) == bag(ledger.compact())
    assert first.count() == O.read_offsets(seed).count()
    ranges = lambda end: spark.createDataFrame([("ODS_BASE_LOG", 0, end), ("ODS_BASE_LOG", 99, end)], "topic string, partition int, until_offset long")
    for end in (10**9, 5, 7):  # far ahead, then rewound twice
        ledger.commit(ranges(end), "ODS_BASE_LOG_GROUP")
        assert bag(O.read_offsets(ledger.latest())) == bag(O.read_offsets(ledger.read()))
        late = Ledger(spark, f"{scratch_dir}/commits", seed)  # began before the snapshot, ends after it
        late.snapshots.version = lambda version=ledger.snapshots.version(): version
        ledger.compact()
        late.commit(ranges(end + 1), "late_group")
        assert bag(O.read_offsets(ledger.latest())) == bag(O.read_offsets(ledger.read()))
    assert ledger.latest().count() < ledger.read().count()


def test_interleaved_batches_build_the_same_devices(spark, scratch_dir):
    rows = [("ODS_BASE_LOG", 0, k, None, LOG % (f"m{k % 3}", "0", k), T0) for k in [*range(10), 3, 40_000, 10**12]]
    raw = read_raw(spark, write_raw(spark, scratch_dir, rows))
    whole, parts = DeviceDimension(spark, f"{scratch_dir}/whole"), DeviceDimension(spark, f"{scratch_dir}/parts")
    assert whole.merge(raw)
    assert parts.merge(raw.where("offset % 2 = 0")) and parts.merge(raw.where("offset % 2 = 1"))
    assert not parts.merge(raw)
    assert bag(parts.table()) == bag(whole.table())
    assert parts.table().agg(F.sum("page_views")).first()[0] == len(rows)


def test_murmur2(spark):
    """Values published with the hash's reference tests, and a plain version for every length."""

    def plain(data: bytes) -> int:
        state, length = 0x9747B28C ^ len(data), len(data)
        for k in range(0, length - length % 4, 4):
            word = int.from_bytes(data[k : k + 4], "little") * 0x5BD1E995 % 2**32
            state = state * 0x5BD1E995 % 2**32 ^ (word ^ word >> 24) * 0x5BD1E995 % 2**32
        if length % 4:
            state = (state ^ int.from_bytes(data[length - length % 4 :], "little")) * 0x5BD1E995 % 2**32
        state = (state ^ state >> 13) * 0x5BD1E995 % 2**32
        return state ^ state >> 15

    keys = ["21", "foobar", "a-little-bit-long-string", "abc", "", "é", "mid_7777777777", "日本語", "x" * 1001]
    found = {r.k: r.h for r in spark.createDataFrame([(k,) for k in keys], "k string").select("k", murmur2(F.col("k")).alias("h")).collect()}
    assert found == {k: plain(k.encode()) for k in keys}
    assert [found[k] - 2**32 * (found[k] >> 31) for k in keys[:4]] == [-973932308, -790332482, -985981536, 479470107]


def test_keyed_partition_load(spark, sf0001):
    mids = Counter(r.mid for r in split_queries.page_log(spark, sf0001).where("mid IS NOT NULL").select("mid").collect())
    hashes = {r.k: r.h for r in spark.createDataFrame([(m,) for m in mids], "k string").select("k", murmur2(F.col("k")).alias("h")).collect()}
    load = defaultdict(Counter)
    for mid, n in mids.items():
        load[(hashes[mid] & 0x7FFFFFFF) % 200][mid] = n
    expected = Counter()
    for p in range(200):
        top = min(((-n, m) for m, n in load[p].items()), default=(0, None))
        expected[p, sum(load[p].values()), len(load[p]), top[1], -top[0]] += 1
    assert bag(delivery_queries.keyed_partition_load(spark, sf0001, 200)) == expected


def test_messages_sent_again_are_read_once(spark, sf0001, scratch_dir):
    found = delivery_queries.read_messages_once(spark, sf0001, scratch_dir)
    extents = [r for r in read_extents(spark, sf0001).collect() if r.topic == "ODS_BASE_LOG"]
    records = topic_source(spark, sf0001).dropDuplicates(["partition", "offset"])
    covered = {
        (r.partition, r.offset)
        for r in records.select("partition", "offset").collect()
        if any(e.partition == r.partition and e.from_offset <= r.offset < e.until_offset for e in extents)
    }
    wanted = spark.createDataFrame(sorted(covered), "partition int, offset long")
    messages = split(records.join(wanted, ["partition", "offset"], "left_semi"))
    assert bag(found.select("topic", "value")) == bag(messages)
    numbers = found.groupBy("source_partition", "source_offset").agg(F.sort_array(F.collect_list("message_no")).alias("n"))
    assert numbers.where("n <> sequence(0, size(n) - 1)").count() == 0
    # All of it once more, after the reader stopped.
    spark.read.parquet(f"{scratch_dir}/sent").write.mode("append").partitionBy("topic").parquet(f"{scratch_dir}/sent")
    assert bag(read_once(stream_topic_table(spark, f"{scratch_dir}/sent"), f"{scratch_dir}/reader")) == bag(found)


def test_sending_and_reading_keep_messages_small(spark, sf0001, scratch_dir):
    plan = delivery_queries.recorded_deliveries(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    records = next(line for line in plan.splitlines() if "Join" in line)
    assert "ShuffledHashJoin" in records
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    delivery_queries.read_messages_once(spark, sf0001, scratch_dir)
    assert spark.conf.get(setting) == before
    for folder in ("sent", "reader/messages"):
        files = list(Path(scratch_dir, folder).rglob("*.parquet"))
        assert files and {pq.read_metadata(f).row_group(0).column(0).compression for f in files if pq.read_metadata(f).num_rows} == {"ZSTD"}


def test_missed_records(spark, sf001, scratch_dir):
    ledger, extents = read_ledger(spark, sf001).collect(), read_extents(spark, sf001).collect()
    ours = [r for r in ledger if r.group_id == "ODS_BASE_LOG_GROUP" and r.topic == "ODS_BASE_LOG"]
    ends = {(r.partition, r.until_offset) for r in ours}
    position = {p: max((r.commit_seq, r.until_offset) for r in ours if r.partition == p)[1] for p in {r.partition for r in ours}}
    uncommitted = {(e.query_id, e.batch_id) for e in extents if e.from_offset < e.until_offset and (e.partition, e.until_offset) not in ends}
    done = [e for e in extents if (e.query_id, e.batch_id) not in uncommitted]
    records = topic_source(spark, sf001).select("partition", "offset").collect()
    expected = Counter(
        (r.partition, r.offset)
        for r in records
        if r.offset < position.get(r.partition, 0)
        and not any(e.partition == r.partition and e.from_offset <= r.offset < e.until_offset for e in done)
    )
    assert expected
    assert bag(delivery_queries.missed_records(spark, sf001).select("partition", "offset")) == expected
    once = bag(delivery_queries.backfill_missed_records(spark, sf001, output_dir=scratch_dir))
    assert once == bag(delivery_queries.backfill_missed_records(spark, sf001, output_dir=scratch_dir))
    assert once == bag(split(delivery_queries.missed_records(spark, sf001)))


def test_silent_partitions(spark, sf001, scratch_dir):
    times = defaultdict(set)
    for r in read_raw(spark, sf001).select("topic", "partition", "broker_ts").collect():
        times[r.topic, r.partition].add(r.broker_ts)
    latest, limit = max(max(t) for t in times.values()), timedelta(minutes=10)
    expected = Counter()
    for key, found in times.items():
        ordered = [*sorted(found), None]
        expected.update((*key, a, b) for a, b in zip(ordered, ordered[1:]) if (b or latest) - a > limit)
    assert bag(monitoring.stream_silent_partitions(spark, sf001)) == expected


def test_silence_of_exactly_the_limit_and_a_running_one(spark, scratch_dir):
    minutes = {0: [0, 10, 21], 1: [0, 40]}
    rows = [("t", p, m, None, None, T0 + timedelta(minutes=m)) for p, ms in minutes.items() for m in ms]
    found = bag(monitoring.stream_silent_partitions(spark, write_raw(spark, scratch_dir, rows)))
    at = lambda m: T0 + timedelta(minutes=m)
    assert found == Counter([("t", 0, at(10), at(21)), ("t", 0, at(21), None), ("t", 1, at(0), at(40))])


def test_batch_report_survives_a_restart(spark, sf0001, scratch_dir):
    raw = read_raw(spark, sf0001)
    raw.repartition(3).write.parquet(f"{scratch_dir}/in/ods_base_log.parquet")
    total = topic_source(spark, sf0001).count()
    for _ in range(2):
        found = monitoring.split_batch_report(spark, f"{scratch_dir}/in", 0, f"{scratch_dir}/out", max_bytes_per_trigger=1)
        rows = found.orderBy("batch_id").collect()
        assert [r.batch_id for r in rows] == [0, 1, 2] and sum(r.records for r in rows) == total
        assert [r.records_behind for r in rows] == [total - rows[0].records, rows[2].records, 0]
        assert all(r.slow and r.duration_ms > 0 for r in rows)


def test_checkpoint_and_ledger_differ_where_they_should(spark, sf001):
    ends = {r.partition: r.e for r in topic_source(spark, sf001).groupBy("partition").agg((F.max("offset") + 1).alias("e")).collect()}
    committed = O.committed_positions(read_ledger(spark, sf001), "ODS_BASE_LOG", "ODS_BASE_LOG_GROUP")
    for group, known in (("ODS_BASE_LOG_GROUP", committed), ("nobody", {})):
        expected = Counter((p, ends.get(p), known.get(p)) for p in ends.keys() | known.keys() if ends.get(p) != known.get(p))
        assert bag(monitoring.checkpoint_ledger_diff(spark, sf001, group)) == expected


def test_extreme_client_times_stop_no_query(spark, sf0001, scratch_dir):
    """Made-up logs at both ends of the long range, and next to usual ones."""
    times = [-(2**63), -(2**63) + 1, -1, 0, 1, 1772452800000, 2**63 - 2, 2**63 - 1]
    detail = '{"common":{"mid":"m","uid":"u","vc":"1"},"page":{"page_id":"detail","item":"%d","item_type":"sku_id"},"displays":[{"item":"1","item_type":"sku_id"}],"ts":%d}'
    start = '{"common":{"mid":"m","vc":"1"},"start":{"entry":"icon"},"ts":%d}'
    logs = [*(detail % (k % 2, ts) for k, ts in enumerate(times)), *(start % ts for ts in times)]
    write_raw(spark, scratch_dir, [("ODS_BASE_LOG", 0, k, None, log, T0) for k, log in enumerate(logs)])
    for name in ("offset_ledger", "batch_extents", "ods_order_log"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{scratch_dir}/{name}.parquet")
    modules = (behaviour_queries, journey_queries, progress_queries, split_queries, visit_queries, order_queries, delivery_queries)
    jobs = [f for m in modules for _, f in inspect.getmembers(m, inspect.isfunction) if f.__module__ == m.__name__]
    jobs = [f for f in jobs if list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"] and not f.__name__.startswith("_")]
    for job in [*jobs, split_stream.stream_page_views_minutely, split_stream.stream_sessionize]:
        if job is not delivery_queries.send_recorded_batches:
            job(spark, scratch_dir).collect()
    visits = visit_queries.sessionize_devices(spark, scratch_dir)
    assert {(r.session_start, r.page_views) for r in visits.collect()} == {(times[0], 2), (-1, 3), (times[5], 1), (times[6], 2)}
    assert sum(r.devices for r in behaviour_queries.version_adoption(spark, scratch_dir).collect() if r.day is None) == 1


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_new_flag(spark, data_root, scale):
    pages = split_queries.page_log(spark, f"{data_root}/{scale}").collect()
    first = {}
    for r in pages:
        if r.mid is not None and r.ts:
            first[r.mid] = min(first.get(r.mid, r.ts // 86_400_000), r.ts // 86_400_000)
    expected = Counter()
    for r in pages:
        flag = {"true": "1", "false": "0"}.get(r.is_new, r.is_new)
        late = flag == "1" and r.mid is not None and r.ts and first[r.mid] < r.ts // 86_400_000
        expected[tuple({**r.asDict(), "is_new": "0" if late else flag}.values())] += 1
    assert bag(visit_queries.correct_new_device_flag(spark, f"{data_root}/{scale}")) == expected


def test_repeat_buyers(spark, scratch_dir):
    """Made-up orders: text and number ids, repeats in a later week, guests and broken events."""
    event = '{"table":"order_info","type":"%s","data":{"id":%s,"user_id":%s}}'
    sunday, monday = datetime(2026, 3, 1, 23, 59), datetime(2026, 3, 2)
    rows = [
        (1, event % ("insert", 1, 7), sunday),
        (2, event % ("insert", '"2"', '"7"'), sunday),
        (3, event % ("insert", 1, 7), monday),
        (4, event % ("insert", 3, 7), monday),
        (5, event % ("insert", 4, 8), monday),
        (6, event % ("insert", 5, 8), monday + timedelta(days=6, hours=23)),
        (7, event % ("insert", 6, "null"), monday),
        (8, event % ("insert", 7, "true"), monday),
        (9, event % ("insert", 8, "true"), monday),
        (10, event % ("update", 9, 7), monday),
        (11, (event % ("insert", 10, 7))[:-1], monday),
        (12, None, monday),
        (13, event % ("insert", 11, '""'), monday),
    ]
    table = spark.createDataFrame([*rows, rows[0]], "position long, value string, broker_ts timestamp")
    table.write.parquet(f"{scratch_dir}/ods_order_log.parquet")
    found = {(str(r.week_start), r.user_id, r.orders) for r in order_queries.repeat_buyers_weekly(spark, scratch_dir).collect()}
    assert found == {("2026-02-23", "7", 2), ("2026-03-02", "8", 2)}
