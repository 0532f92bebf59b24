"""Group-by reports against plain-Python versions over the same detail rows at sf0.01."""

import json
import re
from collections import defaultdict
from datetime import datetime, timezone

import pytest

from logfan.plans import behaviour_queries as B
from logfan.plans import split_queries as S


def _day(ts):
    return datetime.fromtimestamp(ts / 1000, tz=timezone.utc).date()


def _hour(ts):
    return datetime.fromtimestamp((ts - ts % 3_600_000) / 1000, tz=timezone.utc).replace(tzinfo=None)


@pytest.fixture(scope="module")
def pages(spark, sf001):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return [r.asDict() for r in S.page_log(spark, sf001).collect()]


def _group(rows, key, **aggs):
    acc = defaultdict(list)
    for r in rows:
        acc[key(r)].append(r)
    return {k: tuple(f(v) for f in aggs.values()) for k, v in acc.items()}


def _distinct(col):
    return lambda rows: len({r[col] for r in rows if r[col] is not None})


def test_page_views_hourly(spark, sf001, pages):
    want = _group(pages, lambda r: (r["page_id"], _hour(r["ts"])), n=len, d=_distinct("mid"), u=_distinct("user_id"))
    got = {(r["page_id"], r["hour"]): (r["views"], r["devices"], r["users"]) for r in B.page_views_hourly(spark, sf001).collect()}
    assert got == want


def test_province_channel_traffic(spark, sf001, pages):
    want = _group(
        pages,
        lambda r: (_day(r["ts"]), r["province_id"], r["channel"]),
        n=len,
        d=_distinct("mid"),
        u=_distinct("user_id"),
        t=lambda rows: sum(r["during_time"] for r in rows),
    )
    got = {
        (r["day"], r["province_id"], r["channel"]): (r["page_views"], r["devices"], r["users"], r["total_during_ms"])
        for r in B.province_channel_traffic(spark, sf001).collect()
    }
    assert got == want


def test_page_transitions_and_dwell(spark, sf001, pages):
    want = _group(pages, lambda r: (r["last_page_id"], r["page_id"]), n=len, d=_distinct("mid"))
    got = {(r["last_page_id"], r["page_id"]): (r["transitions"], r["devices"]) for r in B.page_transitions(spark, sf001).collect()}
    assert got == want
    dwell = _group(pages, lambda r: r["page_id"], n=len, t=lambda rows: sum(r["during_time"] for r in rows),
                   m=lambda rows: max(r["during_time"] for r in rows))
    got = {r["page_id"]: (r["views"], r["total_during_ms"], r["max_during_ms"]) for r in B.page_dwell_stats(spark, sf001).collect()}
    assert got == dwell


def test_daily_active_devices(spark, sf001, pages):
    starts = [r.asDict() for r in S.start_log(spark, sf001).collect()]
    days = defaultdict(lambda: [set(), set(), 0, 0])
    for p in pages:
        d = days[_day(p["ts"])]
        if p["mid"] is not None:
            d[0].add(p["mid"])
        if p["user_id"] is not None:
            d[1].add(p["user_id"])
        d[2] += 1
    for s in starts:
        d = days[_day(s["ts"])]
        if s["user_id"] is not None:
            d[1].add(s["user_id"])
        d[3] += 1
    want = {k: (len(v[0]), len(v[1]), v[2], v[3]) for k, v in days.items()}
    got = {r["day"]: (r["devices"], r["users"], r["page_views"], r["starts"]) for r in B.daily_active_devices(spark, sf001).collect()}
    assert got == want
    approx = {r["day"]: r["approx_devices"] for r in B.daily_active_devices_approx(spark, sf001).collect()}
    for day, (devices, *_rest) in want.items():
        if devices:
            assert abs(approx[day] - devices) <= 0.05 * devices


def test_new_devices_and_versions(spark, sf001, pages):
    rows = [p for p in pages if p["mid"] is not None]
    want = _group(rows, lambda r: (_day(r["ts"]), r["channel"]), d=_distinct("mid"),
                  n=lambda rs: len({r["mid"] for r in rs if r["is_new"] == "1"}))
    got = {(r["day"], r["channel"]): (r["devices"], r["new_devices"]) for r in B.new_device_daily(spark, sf001).collect()}
    assert got == want
    per_day = _group(rows, lambda r: _day(r["ts"]), d=_distinct("mid"))
    ver = _group(rows, lambda r: (_day(r["ts"]), r["version_code"]), d=_distinct("mid"))
    got = {(r["day"], r["version_code"]): (r["devices"], r["share"]) for r in B.version_adoption(spark, sf001).collect()}
    assert got == {k: (v[0], v[0] / per_day[k[0]][0]) for k, v in ver.items()}


def test_first_visit_and_links(spark, sf001, pages):
    rows = [p for p in pages if p["mid"] is not None]
    want = {}
    for (mid, day), rs in _group(rows, lambda r: (r["mid"], _day(r["ts"])), all=lambda x: x).items():
        rs = rs[0]
        first = min(r["ts"] for r in rs)
        cands = [r["page_id"] for r in rs if r["ts"] == first and r["page_id"] is not None]
        want[(mid, day)] = (first, min(cands, key=str.encode) if cands else None)
    got = {(r["mid"], r["day"]): (r["first_ts"], r["page_id"]) for r in B.first_visit_per_day(spark, sf001).collect()}
    assert got == want
    linked = [p for p in rows if p["user_id"] is not None]
    links = _group(linked, lambda r: (r["user_id"], r["mid"]), a=lambda rs: min(r["ts"] for r in rs),
                   b=lambda rs: max(r["ts"] for r in rs), n=len)
    got = {(r["user_id"], r["mid"]): (r["first_ts"], r["last_ts"], r["views"]) for r in B.user_device_links(spark, sf001).collect()}
    assert got == links


def test_launch_reports(spark, sf001):
    starts = [r.asDict() for r in S.start_log(spark, sf001).collect()]
    ads = _group(starts, lambda r: r["open_ad_id"], n=len, s=lambda rs: sum(r["open_ad_skip_ms"] > 0 for r in rs),
                 a=lambda rs: sum(r["open_ad_ms"] for r in rs) / len(rs))
    got = {r["open_ad_id"]: (r["starts"], r["skipped"], r["avg_open_ad_ms"]) for r in B.ad_skip_rate(spark, sf001).collect()}
    assert got.keys() == ads.keys()
    for k, (n, s, a) in ads.items():
        assert got[k][:2] == (n, s) and abs(got[k][2] - a) < 1e-6
    mix = _group(starts, lambda r: (r["channel"], r["entry"]), n=len, k=lambda rs: sum(r["is_new"] == "1" for r in rs))
    got = {(r["channel"], r["entry"]): (r["starts"], r["new_starts"]) for r in B.start_entry_mix(spark, sf001).collect()}
    assert got == mix


def test_error_reports(spark, sf001):
    from logfan.operators.parse import env, is_error
    from logfan.plans.split_queries import parsed_log

    rows = parsed_log(spark, sf001).where(is_error()).select(
        env("err").alias("err"), env("ts").alias("ts"), env("common.vc").alias("vc")
    ).collect()

    def as_long(text, missing=0):
        if text is None or text in ("", "null", "NULL"):
            return missing
        try:
            from decimal import Decimal

            return int(Decimal(str(text).replace(",", "")))
        except Exception:
            return None

    codes = defaultdict(int)
    sigs = defaultdict(lambda: [0, set(), 0])
    for r in rows:
        err = json.loads(r["err"])
        code = err.get("error_code")
        code_text = None if code is None else (code if isinstance(code, str) else json.dumps(code))
        ts = as_long(r["ts"])
        day = _day(ts) if ts is not None else None
        codes[(day, as_long(code_text), r["vc"])] += 1
        msg = err.get("msg")
        msg = None if msg is None else (msg if isinstance(msg, str) else json.dumps(msg))
        sig = None if msg is None else re.sub(r"[0-9]+", "#", re.sub(r"^\s+|\s+$", "", msg.split("\n", 1)[0]))
        s = sigs[sig]
        s[0] += 1
        if code_text is not None:
            s[1].add(code_text)
        s[2] = max(s[2], len(msg) if msg is not None else 0)
    got = {(r["day"], r["error_code"], r["version_code"]): r["errors"] for r in B.error_code_daily(spark, sf001).collect()}
    assert got == dict(codes)
    got = {r["signature"]: (r["errors"], r["codes"], r["longest_msg"] or 0) for r in B.crash_signatures(spark, sf001).collect()}
    assert got == {k: (v[0], len(v[1]), v[2]) for k, v in sigs.items()}
