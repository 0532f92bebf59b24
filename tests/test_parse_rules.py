"""Routing and coercion rules of the split on hand-written logs.

Every log below is made up for the test; each case states how many rows the log
yields to each output, or the reason it is rejected.
"""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from logfan.operators import details as D
from logfan.operators import routing
from logfan.operators.parse import output_counts, parse_envelopes

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)

# value, (page, display, action, start, error), reject reason or None
CASES = [
    ('{"common":{},"page":{}}', (1, 0, 0, 0, 0), None),
    ('{"common":{},"page":{},"displays":[],"actions":null}', (1, 0, 0, 0, 0), None),
    ('{"common":{},"page":{},"displays":[{},{},{}],"actions":[{},{}]}', (1, 3, 2, 0, 0), None),
    ('{"common":{},"page":{},"actions":[{"ts":99}],"ts":5}', (1, 0, 1, 0, 0), None),
    ('{"common":{},"displays":[{}],"actions":[{}]}', (0, 0, 0, 0, 0), None),
    ('{"common":{},"page":{"displays":[{}]}}', (1, 0, 0, 0, 0), None),
    ('{"common":{},"start":{}}', (0, 0, 0, 0, 0), None),
    ('{"common":{},"start":{"foo":1}}', (0, 0, 0, 1, 0), None),
    ('{"common":{},"start":{"entry":null}}', (0, 0, 0, 1, 0), None),
    ('{"common":{},"page":{},"start":{"loading_time":7}}', (1, 0, 0, 1, 0), None),
    ('{"common":{},"page":{},"displays":[{}],"start":{"entry":"icon"},"err":{"x":[1]}}', (0, 0, 0, 0, 1), None),
    ('{"err":{}}', (0, 0, 0, 0, 1), None),
    ('{"common":5,"err":{"a":1}}', (0, 0, 0, 0, 1), None),
    ('{"common":{},"page":{},"err":null}', (1, 0, 0, 0, 0), None),
    ('{"common":{"uid":7,"is_new":true},"page":{"during_time":1.9},"ts":"1,000"}', (1, 0, 0, 0, 0), None),
    ('{"common":{},"page":{"during_time":""},"ts":"null"}', (1, 0, 0, 0, 0), None),
    ("{common:{},'page':{}}", (1, 0, 0, 0, 0), None),
    ('{"page":{},"ts":1}', (0, 0, 0, 0, 0), "missing_common"),
    ('{"common":{},"page":{},"displays":[null]}', (0, 0, 0, 0, 0), "null_element"),
    ('{"common":{},"page":{},"ts":"abc"}', (0, 0, 0, 0, 0), "bad_number"),
    ('{"common":{},"page":{},"displays":[{"pos_id":"n/a"}]}', (0, 0, 0, 0, 0), "bad_number"),
    ('{"common":{},"start":{"open_ad_ms":"x"}}', (0, 0, 0, 0, 0), "bad_number"),
    ('{"common":{},"start":{},"page":{},"displays":[{"order":1}]}', (1, 1, 0, 0, 0), None),
    ('{"err":{"a":1},"ts":', (0, 0, 0, 0, 0), "malformed"),
    ('[{"ts":1}]', (0, 0, 0, 0, 0), "malformed"),
    ('{"common":{},"err":"boom"}', (0, 0, 0, 0, 0), "malformed"),
    ('{"common":{},"page":"x"}', (0, 0, 0, 0, 0), "malformed"),
    ('{"common":{},"page":{},"displays":[5]}', (0, 0, 0, 0, 0), "malformed"),
    ('{"common":{},"page":{}}] }', (0, 0, 0, 0, 0), "malformed"),
    ('{"common":{},"page":{}}] {"x":1}', (0, 0, 0, 0, 0), "malformed"),
    ('{"common":{},"page":{}} {"x":1}', (0, 0, 0, 0, 0), "malformed"),
    ('{"common":{},"page":{}},{"_end":1}', (0, 0, 0, 0, 0), "malformed"),
    (' {"common":{},"page":{},"_end":2} \n', (1, 0, 0, 0, 0), None),
    ("null", (0, 0, 0, 0, 0), "malformed"),
    ("", (0, 0, 0, 0, 0), "malformed"),
    (None, (0, 0, 0, 0, 0), "malformed"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [("ODS_BASE_LOG", 0, i, None, v, T0) for i, (v, _, _) in enumerate(CASES)]
    raw = spark.createDataFrame(rows, "topic string, partition int, offset long, key string, value string, broker_ts timestamp")
    return parse_envelopes(raw).cache()


def test_every_case_routes_as_specified(parsed):
    got = {r["offset"]: r for r in output_counts(parsed).collect()}
    for i, (value, counts, reason) in enumerate(CASES):
        r = got[i]
        assert (r["n_page"], r["n_display"], r["n_action"], r["n_start"], r["n_error"]) == counts, value
        if reason is None:
            assert r["status"] in ("valid", "error"), value
        else:
            assert r["status"] == reason, value


def test_coercion_of_numbers_and_text(parsed):
    page = D.page_log(parsed.where(F.col("offset") == 14)).first()
    assert page["user_id"] == "7"
    assert page["is_new"] == "true"
    assert page["during_time"] == 1
    assert page["ts"] == 1000
    empty = D.page_log(parsed.where(F.col("offset") == 15)).first()
    assert (empty["during_time"], empty["ts"]) == (0, 0)


def test_action_takes_the_log_time_and_start_keeps_loading_time(parsed):
    action = D.page_action_log(parsed.where(F.col("offset") == 3)).first()
    assert action["ts"] == 5
    start = D.start_log(parsed.where(F.col("offset") == 9)).first()
    assert start["loading_time_ms"] == 7


def test_error_output_is_the_err_object_alone(parsed):
    values = {r["value"] for r in D.error_log(parsed).collect()}
    assert '{"x":[1]}' in values
    assert "{}" in values


def test_empty_page_encodes_zero_numbers(parsed):
    msgs = routing.split_log(parsed.where(F.col("offset") == 0)).collect()
    assert [(m["topic"], m["value"]) for m in msgs] == [("DWD_PAGE_LOG_TOPIC", '{"during_time":0,"ts":0}')]


def test_split_equals_union_of_outputs(parsed):
    split = routing.split_log(parsed)
    union = routing.encode_records(parsed).unionByName(
        D.error_log(parsed).select(F.lit("DWD_ERROR_LOG_TOPIC").alias("topic"), "value")
    )
    assert sorted(split.collect()) == sorted(union.collect())


def test_single_parse_and_no_shuffle(spark):
    rows = [("ODS_BASE_LOG", 0, i, None, v, T0) for i, (v, _, _) in enumerate(CASES)]
    raw = spark.createDataFrame(rows, "topic string, partition int, offset long, key string, value string, broker_ts timestamp")
    plan = routing.split_log(parse_envelopes(raw))._jdf.queryExecution().executedPlan().toString()
    # One parse keeps members; the checks for one whole object and for an err object keep none.
    assert plan.count("from_json(StructField(common") == 1 and plan.count("from_json") == 3
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_fail_on_reject_raises(spark):
    from logfan.operators.parse import fail_on_reject

    rows = [("ODS_BASE_LOG", 0, 0, None, '{"page":{}}', T0)]
    raw = spark.createDataFrame(rows, "topic string, partition int, offset long, key string, value string, broker_ts timestamp")
    with pytest.raises(Exception, match="rejected log record"):
        fail_on_reject(parse_envelopes(raw)).count()
