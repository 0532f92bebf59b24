"""Encode detail rows as JSON messages and route every log to its output topics.

`split_log` is the one-pass fan-out: per parsed record it builds an array of
``(topic, value)`` messages (one page message, one per display, one per action,
one start message, or the error alone) and expands it with a single ``inline``.
The record is parsed once and the plan has no shuffle.

Messages name each member after its column, in alphabetical order, and leave out
null columns (``to_json`` drops null fields), so decoding a message with the
table's columns restores the row exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logfan.functions.schemas import (
    ACTION_TOPIC,
    DISPLAY_TOPIC,
    ERROR_TOPIC,
    PAGE_TOPIC,
    START_TOPIC,
)
from logfan.operators import details as D
from logfan.operators.parse import env, has_page, has_start, is_error, is_valid

MESSAGE_TYPE = "array<struct<topic:string,value:string>>"


@dataclass(frozen=True)
class Topics:
    """Output topic names of the split; the defaults are the detail-layer topics."""

    page: str = PAGE_TOPIC
    display: str = DISPLAY_TOPIC
    action: str = ACTION_TOPIC
    start: str = START_TOPIC
    error: str = ERROR_TOPIC


def encode_struct(fields: dict[str, Column]) -> Column:
    """JSON text of the fields, members in alphabetical order, nulls left out."""
    return F.to_json(F.struct(*[fields[k].alias(k) for k in sorted(fields)]))


PAGE_PREFIX = "_pf_"
START_PREFIX = "_sf_"


def with_message_fields(parsed: DataFrame) -> DataFrame:
    """Adds the page and start message fields as columns, computed once per log.

    Display and action messages repeat every page field; computing them here
    keeps the coercions out of the per-element lambdas.
    """
    page_fields = {**D.common_fields(), **D.page_fields(), **D.ts_field()}
    start_fields = {**D.start_fields(), **D.ts_field()}
    return parsed.select(
        "*",
        *[e.alias(PAGE_PREFIX + k) for k, e in page_fields.items()],
        *[e.alias(START_PREFIX + k) for k, e in start_fields.items()],
    )


def message_array(topics: Topics = Topics(), errors: bool = True) -> Column:
    """All messages a record of :func:`with_message_fields` yields, as one array column.

    Without ``errors``, only those of the page, display, action and start tables.
    """
    page_fields = {
        k: F.col(PAGE_PREFIX + k) for k in {**D.common_fields(), **D.page_fields(), **D.ts_field()}
    }
    start_fields = {k: F.col(START_PREFIX + k) for k in {**D.start_fields(), **D.ts_field()}}
    empty = F.array().cast(MESSAGE_TYPE)

    def msg(topic: str, value: Column) -> Column:
        return F.struct(F.lit(topic).alias("topic"), value.alias("value"))

    def element_msgs(arr: Column, topic: str, element_fields) -> Column:
        return F.transform(
            F.coalesce(arr, F.array()),
            lambda x: msg(topic, encode_struct({**page_fields, **element_fields(x)})),
        )

    page_rows = is_valid() & has_page()
    parts = [
        F.when(page_rows, F.array(msg(topics.page, encode_struct(page_fields)))),
        F.when(page_rows, element_msgs(env("displays"), topics.display, D.display_fields)),
        F.when(page_rows, element_msgs(env("actions"), topics.action, D.action_fields)),
        F.when(is_valid() & has_start(), F.array(msg(topics.start, encode_struct(start_fields)))),
    ]
    if errors:
        parts.append(F.when(is_error(), F.array(msg(topics.error, env("err")))))
    return F.concat(*[F.coalesce(p.cast(MESSAGE_TYPE), empty) for p in parts])


def split_log(parsed: DataFrame, topics: Topics = Topics(), keep: tuple[str, ...] = ()) -> DataFrame:
    """Keyless messages of every log, routed in one pass, with the columns ``keep`` of their record."""
    return with_message_fields(parsed).select(*keep, F.inline(message_array(topics)))


def encode_records(parsed: DataFrame, topics: Topics = Topics()) -> DataFrame:
    """Messages of the page, display, action and start tables, encoded in one pass."""
    return with_message_fields(parsed).select(F.inline(message_array(topics, errors=False)))
