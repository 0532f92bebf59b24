"""Small outputs merged per topic and day, in any number of batches and after an interrupted merge."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from logfan.functions.schemas import RAW_SCHEMA
from logfan.operators.parse import parse_envelopes
from logfan.operators.routing import encode_records, split_log
from logfan.plans.split_queries import parsed_log
from logfan.sources.tables import stream_topic, topic_source
from logfan.streaming.detail_archive import DetailArchive, compact_detail_output

T0 = datetime(2026, 3, 2, 12)
# Made-up logs: a page view with an impression, a launch and an error.
LOGS = [
    '{"common":{"mid":"m%d"},"page":{"page_id":"home"},"displays":[{"item":"1"}],"ts":1}',
    '{"common":{"mid":"m%d"},"start":{"entry":"icon"},"ts":2}',
    '{"err":{"code":%d}}',
]


def add_file(spark, folder, first, n, day):
    """One more file of raw records; each record comes twice, and the last has no broker time."""
    at = [T0 + timedelta(days=day + k % 2) for k in range(n - 1)] + [None]
    rows = [("ODS_BASE_LOG", k % 3, first + k, None, LOGS[k % 3] % (k % 5), at[k]) for k in range(n)]
    spark.createDataFrame(rows * 2, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/ods_base_log.parquet")


def messages(df):
    return Counter((r.topic, r.value) for r in df.select("topic", "value").collect())


def files_per_day(archive):
    days = archive._newest().collect()
    return {len(list(Path(archive.root).glob(f"merged/run={d.run}/topic={d.topic}/day={d.day or '__*'}/*/*.parquet"))) for d in days}


def test_batches_merge_into_one_file_per_topic_and_day(spark, scratch_dir):
    archive = DetailArchive(spark, f"{scratch_dir}/archive")
    assert archive.read().count() == 0
    archive.merge()
    add_file(spark, scratch_dir, 0, 12, 0)
    add_file(spark, scratch_dir, 100, 12, 0)
    for step in range(2):
        archive.start(stream_topic(spark, scratch_dir, max_bytes_per_trigger=1)).awaitTermination()
        expected = messages(split_log(parse_envelopes(topic_source(spark, scratch_dir))))
        assert archive.finished_until() == 1 + step
        assert messages(archive.read()) == expected
        archive.merge()
        assert messages(archive.read()) == expected
        assert archive.merged_until() == 1 + step and files_per_day(archive) == {1}
        listed = archive._merges().count()
        archive.merge()
        assert archive._merges().count() == listed
        add_file(spark, scratch_dir, 200, 9, 1)  # touches one of the merged days and a new one


def test_small_and_merged_files_are_packed_tightly(spark, scratch_dir):
    add_file(spark, scratch_dir, 0, 30, 0)
    archive = DetailArchive(spark, f"{scratch_dir}/archive")
    archive.start(stream_topic(spark, scratch_dir)).awaitTermination()
    archive.merge()
    for folder in ("small", "merged"):
        files = list(Path(archive.root, folder).rglob("*.parquet"))
        assert files and {pq.read_metadata(f).row_group(0).column(0).compression for f in files} == {"ZSTD"}


def test_interrupted_merge_changes_nothing(spark, scratch_dir):
    class Interrupted(DetailArchive):
        def _list(self, merge):
            raise RuntimeError("stopped after writing the files")

    add_file(spark, scratch_dir, 0, 30, 0)
    archive = DetailArchive(spark, f"{scratch_dir}/archive")
    archive.start(stream_topic(spark, scratch_dir)).awaitTermination()
    expected = messages(archive.read())
    with pytest.raises(RuntimeError):
        Interrupted(spark, archive.root).merge()
    assert archive.merged_until() == -1 and messages(archive.read()) == expected
    archive.merge(file_bytes=200)
    assert messages(archive.read()) == expected and max(files_per_day(archive)) > 1


def test_query_and_single_scan_encoding(spark, sf0001):
    parsed = parsed_log(spark, sf0001)
    merged = compact_detail_output(spark, sf0001)
    expected = messages(split_log(parsed))
    assert messages(merged) == expected
    encoded = encode_records(parsed)
    assert messages(encoded) == Counter({k: n for k, n in expected.items() if k[0] != "DWD_ERROR_LOG_TOPIC"})
    assert encoded._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
