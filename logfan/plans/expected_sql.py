"""Registry of the DuckDB statements of expected results kept beside their queries."""

from logfan.plans import progress_queries as P

ALL: dict[str, str] = {
    "duplicate_records": P.DUPLICATE_RECORDS_SQL,
    "batch_offset_ranges": P.BATCH_OFFSET_RANGES_SQL,
    "read_offsets": P.READ_OFFSETS_SQL,
    "starting_offsets": P.STARTING_OFFSETS_SQL,
    "topic_source": P.TOPIC_SOURCE_SQL,
    "topic_source_from_offsets": P.TOPIC_SOURCE_FROM_OFFSETS_SQL,
    "ledger_rewinds": P.LEDGER_REWINDS_SQL,
    "extent_coverage_gaps": P.EXTENT_COVERAGE_GAPS_SQL,
    "extent_overlaps": P.EXTENT_OVERLAPS_SQL,
    "consumer_lag": P.CONSUMER_LAG_SQL,
    "uncommitted_batches": P.UNCOMMITTED_BATCHES_SQL,
    "redelivered_logs": P.REDELIVERED_LOGS_SQL,
}
