"""Fixed schemas, column orders and default topic names of the log split.

The raw topic schema is declared, never inferred, so a streaming read and a
batch read of the same folder see identical columns.  The envelope schema reads
every leaf as text: numbers are coerced afterwards by
:mod:`logfan.functions.coerce`, which accepts numbers sent as text, decimals
and thousands separators, and spots text that is not a number.
"""

from __future__ import annotations

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Kafka-shaped record as a consumer sees it, plus the broker append time.
RAW_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("key", StringType()),
        StructField("value", StringType()),
        StructField("broker_ts", TimestampType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

CORRUPT_COLUMN = "_corrupt_record"

# One app log.  `start` is a map so that `{}` (no launch) and `{"entry": null}`
# (a launch) stay apart; `err` is text so that unknown error members survive.
ENVELOPE_DDL = (
    "common STRUCT<ar:STRING, uid:STRING, os:STRING, ch:STRING, is_new:STRING,"
    " md:STRING, mid:STRING, vc:STRING, ba:STRING>,"
    " page STRUCT<page_id:STRING, item:STRING, item_type:STRING, during_time:STRING,"
    " last_page_id:STRING, source_type:STRING>,"
    " displays ARRAY<STRUCT<display_type:STRING, item:STRING, item_type:STRING,"
    " pos_id:STRING, `order`:STRING>>,"
    " actions ARRAY<STRUCT<action_id:STRING, item:STRING, item_type:STRING>>,"
    " start MAP<STRING, STRING>,"
    " err STRING,"
    " ts STRING,"
    f" {CORRUPT_COLUMN} STRING"
)

# Collectors send unquoted member names; the log format tolerates them.
JSON_OPTIONS = {
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "true",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
}

# Detail-record columns, in output order: (name, type).
COMMON_COLUMNS = [
    ("mid", "string"),
    ("user_id", "string"),
    ("province_id", "string"),
    ("channel", "string"),
    ("is_new", "string"),
    ("model", "string"),
    ("operate_system", "string"),
    ("version_code", "string"),
    ("brand", "string"),
]
PAGE_ONLY_COLUMNS = [
    ("page_id", "string"),
    ("last_page_id", "string"),
    ("page_item", "string"),
    ("page_item_type", "string"),
    ("source_type", "string"),
    ("during_time", "bigint"),
]
DISPLAY_ONLY_COLUMNS = [
    ("display_type", "string"),
    ("display_item", "string"),
    ("display_item_type", "string"),
    ("display_order", "bigint"),
    ("display_pos_id", "bigint"),
]
ACTION_ONLY_COLUMNS = [
    ("action_id", "string"),
    ("action_item", "string"),
    ("action_item_type", "string"),
]
START_ONLY_COLUMNS = [
    ("entry", "string"),
    ("open_ad_id", "bigint"),
    ("loading_time_ms", "bigint"),
    ("open_ad_ms", "bigint"),
    ("open_ad_skip_ms", "bigint"),
]
TS_COLUMN = [("ts", "bigint")]

COMMON_DIMENSION_COLUMNS = COMMON_COLUMNS + TS_COLUMN
PAGE_COLUMNS = COMMON_COLUMNS + PAGE_ONLY_COLUMNS + TS_COLUMN
DISPLAY_COLUMNS = COMMON_COLUMNS + PAGE_ONLY_COLUMNS + DISPLAY_ONLY_COLUMNS + TS_COLUMN
ACTION_COLUMNS = COMMON_COLUMNS + PAGE_ONLY_COLUMNS + ACTION_ONLY_COLUMNS + TS_COLUMN
# A launch record has no device id and no brand.
START_COLUMNS = (
    [c for c in COMMON_COLUMNS if c[0] not in ("mid", "brand")] + START_ONLY_COLUMNS + TS_COLUMN
)


def ddl(columns: list[tuple[str, str]]) -> str:
    """DDL string of a column list, for declared-schema reads."""
    return ", ".join(f"`{name}` {kind}" for name, kind in columns)


def names(columns: list[tuple[str, str]]) -> list[str]:
    return [name for name, _ in columns]


# Default topic and group names of the log split.
LOG_TOPIC = "ODS_BASE_LOG"
LOG_GROUP = "ODS_BASE_LOG_GROUP"
PAGE_TOPIC = "DWD_PAGE_LOG_TOPIC"
DISPLAY_TOPIC = "DWD_PAGE_DISPLAY_TOPIC"
ACTION_TOPIC = "DWD_PAGE_ACTION_TOPIC"
START_TOPIC = "DWD_START_LOG_TOPIC"
ERROR_TOPIC = "DWD_ERROR_LOG_TOPIC"

# Parse outcomes; everything but valid and error is a reject reason.
VALID = "valid"
ERROR = "error"
MALFORMED = "malformed"
MISSING_COMMON = "missing_common"
NULL_ELEMENT = "null_element"
BAD_NUMBER = "bad_number"
REJECT_REASONS = (MALFORMED, MISSING_COMMON, NULL_ELEMENT, BAD_NUMBER)

# Offset ledger and batch extent tables.
LEDGER_DDL = (
    "topic STRING, group_id STRING, `partition` INT, until_offset BIGINT,"
    " commit_seq BIGINT, committed_at TIMESTAMP"
)
EXTENT_DDL = (
    "query_id STRING, batch_id BIGINT, topic STRING, `partition` INT,"
    " from_offset BIGINT, until_offset BIGINT, planned_at TIMESTAMP"
)
