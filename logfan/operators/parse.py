"""Parse raw log records once and classify them.

`parse_envelopes` adds an `env` struct (the parsed log) and a `status` column to
the raw records.  Every later operator of the split (detail tables, messages,
rejects) reads these two columns, so a record is parsed exactly once per plan.

The parse is wrapped in ``explode(array(from_json(...)))``.  A generator output
is opaque to Catalyst's JSON schema pruning, which would otherwise (a) clone the
``from_json`` call into every consumer and (b) prune away the members whose
type mismatch marks a record corrupt, hiding bad records.

Status is the first rule that holds:

1. ``error``: the value is a JSON object whose ``err`` is an object, even ``{}``.
   The rest of an error log is not checked.
2. ``malformed``: null, blank or not one JSON object; ``err`` is other non-empty
   text; ``common``, ``page`` or ``start`` is not an object; ``displays`` or
   ``actions`` is not an array of objects and nulls.
3. ``missing_common``: there is no ``common``.
4. ``null_element``: a page log whose ``displays`` or ``actions`` holds a null.
5. ``bad_number``: a number member the split reads is not a number.
6. ``valid``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logfan.functions.coerce import is_bad_number
from logfan.functions.schemas import (
    BAD_NUMBER,
    CORRUPT_COLUMN,
    ENVELOPE_DDL,
    ERROR,
    JSON_OPTIONS,
    MALFORMED,
    MISSING_COMMON,
    NULL_ELEMENT,
    REJECT_REASONS,
    VALID,
)

ENV = "env"
STATUS = "status"
ONE_OBJECT, ERR_OBJECT = "_one_object", "_err_object"

# Number members of a start object that the split reads.
START_NUMBER_KEYS = ("loading_time", "open_ad_id", "open_ad_ms", "open_ad_skip_ms")


def env(path: str) -> Column:
    """A member of the parsed envelope, e.g. ``env("page.page_id")``."""
    return F.col(f"{ENV}.{path}")


def has_page() -> Column:
    return env("page").isNotNull()


def has_start() -> Column:
    """A start object with at least one member, even one whose value is null."""
    return F.coalesce(F.size(env("start")) > 0, F.lit(False))


def is_one_object(value: Column) -> Column:
    """Nothing but white space stands around the first JSON object.

    The parser stops after one value, so the text is read once more as the first element of
    an array with an end marker behind it.  Only if both are found, and nothing else, did the
    text hold just one object.
    """
    marked = F.from_json(F.concat(F.lit("["), value, F.lit(',{"_end":1}]')), "array<struct<_end:int>>", JSON_OPTIONS)
    is_whole = F.transform(F.array(marked), lambda found: (F.size(found) == 2) & (F.get(found, F.lit(1))["_end"] == 1))
    return F.coalesce(F.get(is_whole, F.lit(0)), F.lit(False))


def _err_is_object(envelope: Column, value: Column) -> Column:
    """Objects and texts both arrive as text; only a text that looks like an object needs a second look."""
    again = F.from_json(value, "err map<string,string>", JSON_OPTIONS)["err"].isNotNull()
    return F.when(F.startswith(envelope["err"], F.lit("{")), again).otherwise(F.lit(False))


def _has_null_element() -> Column:
    def nulls_in(arr: Column) -> Column:
        return F.coalesce(F.exists(arr, lambda x: x.isNull()), F.lit(False))

    return nulls_in(env("displays")) | nulls_in(env("actions"))


def _has_bad_number() -> Column:
    page_bad = (
        is_bad_number(env("page.during_time"))
        | F.coalesce(
            F.exists(
                env("displays"),
                lambda d: is_bad_number(d["pos_id"]) | is_bad_number(d["order"]),
            ),
            F.lit(False),
        )
    )
    start_bad = F.lit(False)
    for key in START_NUMBER_KEYS:
        start_bad = start_bad | is_bad_number(F.element_at(env("start"), F.lit(key)))
    return (
        is_bad_number(env("ts"))
        | (has_page() & page_bad)
        | (has_start() & start_bad)
    )


def status_expr() -> Column:
    return (
        F.when(F.col(ENV).isNull(), F.lit(MALFORMED))
        .when(~F.col(ONE_OBJECT), F.lit(MALFORMED))
        .when(F.col(ERR_OBJECT), F.lit(ERROR))
        .when(env(CORRUPT_COLUMN).isNotNull() | (env("err") != F.lit("")), F.lit(MALFORMED))
        .when(env("common").isNull(), F.lit(MISSING_COMMON))
        .when(has_page() & _has_null_element(), F.lit(NULL_ELEMENT))
        .when(_has_bad_number(), F.lit(BAD_NUMBER))
        .otherwise(F.lit(VALID))
    )


def parse_envelopes(raw: DataFrame) -> DataFrame:
    """Raw records plus ``env`` (parsed log) and ``status``; one row per input row."""
    value = F.col("value")
    parsed = raw.select("*", F.explode(F.array(F.from_json(value, ENVELOPE_DDL, JSON_OPTIONS))).alias(ENV))
    checks = F.struct(is_one_object(value).alias(ONE_OBJECT), _err_is_object(F.col(ENV), value).alias(ERR_OBJECT))
    return parsed.select("*", F.inline(F.array(checks))).withColumn(STATUS, status_expr()).drop(ONE_OBJECT, ERR_OBJECT)


def is_valid() -> Column:
    return F.col(STATUS) == F.lit(VALID)


def is_error() -> Column:
    return F.col(STATUS) == F.lit(ERROR)


def is_reject() -> Column:
    return F.col(STATUS).isin(*REJECT_REASONS)


def fail_on_reject(parsed: DataFrame) -> DataFrame:
    """Stop the job at the first rejected record instead of quarantining it."""
    guard = F.when(
        is_reject(),
        F.raise_error(
            F.concat(
                F.lit("rejected log record ("),
                F.col(STATUS),
                F.lit(") at partition "),
                F.col("partition").cast("string"),
                F.lit(" offset "),
                F.col("offset").cast("string"),
            )
        ),
    )
    # A filter cannot be pruned away, so the check runs on every record.
    return parsed.where(F.coalesce(guard.cast("boolean"), F.lit(True)))


def output_counts(parsed: DataFrame) -> DataFrame:
    """Per record: status and how many rows it yields to each detail output."""
    page_rows = is_valid() & has_page()

    def count_if(cond: Column, n: Column) -> Column:
        return F.when(cond, n).otherwise(F.lit(0)).cast("int")

    def arr_len(arr: Column) -> Column:
        return F.coalesce(F.size(arr), F.lit(0))

    return parsed.select(
        F.col("partition"),
        F.col("offset"),
        F.col(STATUS),
        count_if(page_rows, F.lit(1)).alias("n_page"),
        count_if(page_rows, arr_len(env("displays"))).alias("n_display"),
        count_if(page_rows, arr_len(env("actions"))).alias("n_action"),
        count_if(is_valid() & has_start(), F.lit(1)).alias("n_start"),
        count_if(is_error(), F.lit(1)).alias("n_error"),
    )
