"""Progress and raw-topic queries against their DuckDB statements of expected results."""

import duckdb
import pytest

from logfan.plans import progress_queries as P
from logfan.plans.expected_sql import ALL

TABLES = ("ods_base_log", "offset_ledger", "batch_extents")


def _duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None) if v.utcoffset() is None else (v - v.utcoffset()).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


QUERIES = {
    "duplicate_records": P.duplicate_records,
    "batch_offset_ranges": P.batch_offset_ranges,
    "read_offsets": P.read_offsets,
    "starting_offsets": P.starting_offsets,
    "topic_source": P.topic_source_query,
    "topic_source_from_offsets": P.topic_source_from_offsets,
    "ledger_rewinds": P.ledger_rewinds,
    "extent_coverage_gaps": P.extent_coverage_gaps,
    "extent_overlaps": P.extent_overlaps,
    "consumer_lag": P.consumer_lag,
    "uncommitted_batches": P.uncommitted_batches,
    "redelivered_logs": P.redelivered_logs,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_expected_sql(spark, data_root, name, scale):
    data_dir = f"{data_root}/{scale}" if scale != "odd" else _odd_dir(data_root)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = _rows(r for r in QUERIES[name](spark, data_dir).collect())
    want = _rows(_duck(data_dir).execute(ALL[name]).fetchall())
    assert got == want


def _odd_dir(data_root):
    import os

    candidate = os.path.join(os.path.dirname(data_root), "odd")
    return candidate if os.path.isdir(candidate) else os.path.join(data_root, "odd")
