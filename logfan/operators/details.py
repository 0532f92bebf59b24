"""Detail records of the split: common dimensions, page views, impressions,
actions, app launches, error objects and rejects.

Each function takes the output of :func:`logfan.operators.parse.parse_envelopes`
and is a narrow transformation (filter, project, explode): no shuffle, so the
same code runs per micro-batch in a stream and over a whole table in batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logfan.functions.coerce import long_or_zero
from logfan.functions.schemas import (
    COMMON_COLUMNS,
    PAGE_ONLY_COLUMNS,
    RAW_COLUMNS,
    START_COLUMNS,
    names,
)
from logfan.operators.parse import (
    STATUS,
    env,
    has_page,
    has_start,
    is_error,
    is_reject,
    is_valid,
)


def common_fields() -> dict[str, Column]:
    """The nine device and user dimensions, by output name."""
    return {
        "mid": env("common.mid"),
        "user_id": env("common.uid"),
        "province_id": env("common.ar"),
        "channel": env("common.ch"),
        "is_new": env("common.is_new"),
        "model": env("common.md"),
        "operate_system": env("common.os"),
        "version_code": env("common.vc"),
        "brand": env("common.ba"),
    }


def page_fields() -> dict[str, Column]:
    return {
        "page_id": env("page.page_id"),
        "last_page_id": env("page.last_page_id"),
        "page_item": env("page.item"),
        "page_item_type": env("page.item_type"),
        "source_type": env("page.source_type"),
        "during_time": long_or_zero(env("page.during_time")),
    }


def ts_field() -> dict[str, Column]:
    return {"ts": long_or_zero(env("ts"))}


def start_fields() -> dict[str, Column]:
    """Launch records carry neither device id nor brand."""
    start = env("start")

    def num(key: str) -> Column:
        return long_or_zero(F.element_at(start, F.lit(key)))

    common = {k: v for k, v in common_fields().items() if k in set(names(START_COLUMNS))}
    return {
        **common,
        "entry": F.element_at(start, F.lit("entry")),
        "open_ad_id": num("open_ad_id"),
        "loading_time_ms": num("loading_time"),
        "open_ad_ms": num("open_ad_ms"),
        "open_ad_skip_ms": num("open_ad_skip_ms"),
    }


def display_fields(d: Column) -> dict[str, Column]:
    """Columns of one `displays` element (a struct column or lambda variable)."""
    return {
        "display_type": d["display_type"],
        "display_item": d["item"],
        "display_item_type": d["item_type"],
        "display_order": long_or_zero(d["order"]),
        "display_pos_id": long_or_zero(d["pos_id"]),
    }


def action_fields(a: Column) -> dict[str, Column]:
    return {
        "action_id": a["action_id"],
        "action_item": a["item"],
        "action_item_type": a["item_type"],
    }


def aliased(fields: dict[str, Column]) -> list[Column]:
    return [expr.alias(name) for name, expr in fields.items()]


# Columns a page log passes on to its display and action rows.
PAGE_CARRIED = names(COMMON_COLUMNS + PAGE_ONLY_COLUMNS)


def common_dimensions(parsed: DataFrame) -> DataFrame:
    """Dimensions and client time of every valid log, including those that yield no detail row."""
    return parsed.where(is_valid()).select(*aliased({**common_fields(), **ts_field()}))


def page_log(parsed: DataFrame) -> DataFrame:
    """One row per valid log with a page object, even an empty one."""
    return parsed.where(is_valid() & has_page()).select(
        *aliased({**common_fields(), **page_fields(), **ts_field()})
    )


def page_display_log(parsed: DataFrame) -> DataFrame:
    """One row per element of a page log's top-level `displays` array."""
    rows = parsed.where(is_valid() & has_page()).select(
        *aliased({**common_fields(), **page_fields(), **ts_field()}),
        F.explode(env("displays")).alias("_d"),
    )
    d = F.col("_d")
    return rows.select(
        *[F.col(c) for c in PAGE_CARRIED],
        *aliased(display_fields(d)),
        F.col("ts"),
    )


def page_action_log(parsed: DataFrame) -> DataFrame:
    """One row per element of a page log's `actions`, stamped with the log's own ts."""
    rows = parsed.where(is_valid() & has_page()).select(
        *aliased({**common_fields(), **page_fields(), **ts_field()}),
        F.explode(env("actions")).alias("_a"),
    )
    a = F.col("_a")
    return rows.select(
        *[F.col(c) for c in PAGE_CARRIED],
        *aliased(action_fields(a)),
        F.col("ts"),
    )


def start_log(parsed: DataFrame) -> DataFrame:
    """One row per valid log whose start object has at least one member."""
    return parsed.where(is_valid() & has_start()).select(
        *aliased({**start_fields(), **ts_field()})
    )


def error_log(parsed: DataFrame) -> DataFrame:
    """The `err` object of each error log, alone, as JSON text."""
    return parsed.where(is_error()).select(env("err").alias("value"))


def reject_log(parsed: DataFrame) -> DataFrame:
    """Raw columns of every rejected record, with the reason."""
    return parsed.where(is_reject()).select(*RAW_COLUMNS, F.col(STATUS).alias("reason"))
