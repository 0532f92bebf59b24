"""Per-device and ranking analytics against plain-Python versions computed from
the same detail rows at sf0.01 (the rows come from the tested split, so these
tests check the aggregation logic, not the parse)."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timezone

import pytest

from logfan.plans import behaviour_queries as B
from logfan.plans import split_queries as S
from logfan.plans import visit_queries as V


def _day(ts):
    return datetime.fromtimestamp(ts / 1000, tz=timezone.utc).date() if ts >= 0 else date.fromordinal(
        date(1970, 1, 1).toordinal() + math.floor(ts / 86_400_000)
    )


@pytest.fixture(scope="module")
def pages(spark, sf001):
    return [r.asDict() for r in S.page_log(spark, sf001).collect()]


def _sessions(pages, gap=1_800_000):
    by_dev = defaultdict(list)
    for p in pages:
        if p["mid"] is not None:
            by_dev[p["mid"]].append((p["ts"], p["page_id"]))
    out = {}
    for mid, rows in by_dev.items():
        rows.sort(key=lambda r: r[0])
        cur = [rows[0]]
        for r in rows[1:]:
            if r[0] - cur[-1][0] > gap:
                out[(mid, cur[0][0])] = cur
                cur = [r]
            else:
                cur.append(r)
        out[(mid, cur[0][0])] = cur
    return out


def _pick(rows, ts):
    cands = [p for t, p in rows if t == ts]
    non_null = [p for p in cands if p is not None]
    return min(non_null, key=lambda s: s.encode()) if non_null else None


def test_sessionize_devices(spark, sf001, pages):
    want = {}
    for (mid, start), rows in _sessions(pages).items():
        want[(mid, start)] = (rows[-1][0], len(rows), _pick(rows, start))
    got = {
        (r["mid"], r["session_start"]): (r["session_end"], r["page_views"], r["entry_page"])
        for r in V.sessionize_devices(spark, sf001).collect()
    }
    assert got == want


def test_entry_exit_pages(spark, sf001, pages):
    entries, exits = Counter(), Counter()
    for (_, start), rows in _sessions(pages).items():
        entries[_pick(rows, start)] += 1
        exits[_pick(rows, rows[-1][0])] += 1
    got = {r["page_id"]: (r["entries"], r["exits"]) for r in V.entry_exit_pages(spark, sf001).collect()}
    keys = set(entries) | set(exits)
    assert got == {k: (entries[k], exits[k]) for k in keys}


def test_checkout_funnel(spark, sf001, pages):
    stages = ["detail", "cart", "checkout", "payment", "paid"]
    by = defaultdict(lambda: defaultdict(list))
    days = set()
    for p in pages:
        if p["mid"] is None:
            continue
        d = _day(p["ts"])
        days.add(d)
        if p["page_id"] in stages:
            by[(p["mid"], d)][p["page_id"]].append(p["ts"])
    reach = Counter()
    for (mid, d), st in by.items():
        t = None
        for k, s in enumerate(stages, start=1):
            cands = [x for x in st.get(s, []) if t is None or x >= t]
            if not cands:
                break
            t = min(cands)
            reach[(d, k)] += 1
    want = {(d, k): reach[(d, k)] for d in days for k in range(1, 6)}
    got = {(r["day"], r["stage"]): r["devices"] for r in V.checkout_funnel(spark, sf001).collect()}
    assert got == want


def test_display_click_through(spark, sf001, pages):
    displays = S.page_display_log(spark, sf001).collect()
    views = defaultdict(list)
    for p in pages:
        if p["page_id"] == "detail" and p["mid"] is not None and p["page_item"] is not None:
            views[(p["mid"], p["page_item"])].append(p["ts"])
    imps, clicked = Counter(), Counter()
    for d in displays:
        if d["display_item_type"] != "sku_id" or d["mid"] is None or d["display_item"] is None:
            continue
        imps[d["display_type"]] += 1
        if any(0 < t - d["ts"] <= 600_000 for t in views[(d["mid"], d["display_item"])]):
            clicked[d["display_type"]] += 1
    got = {r["display_type"]: (r["impressions"], r["clicked"]) for r in V.display_click_through(spark, sf001).collect()}
    assert got == {k: (imps[k], clicked[k]) for k in imps}


def test_start_loading_percentiles(spark, sf001):
    starts = S.start_log(spark, sf001).collect()
    groups = defaultdict(list)
    for s in starts:
        groups[s["version_code"]].append(s["loading_time_ms"])

    def nearest_rank(values, p):
        v = sorted(values)
        return v[math.ceil(p * len(v) / 100) - 1]

    want = {k: (len(v), nearest_rank(v, 50), nearest_rank(v, 90), nearest_rank(v, 99)) for k, v in groups.items()}
    got = {
        r["version_code"]: (r["starts"], r["p50_ms"], r["p90_ms"], r["p99_ms"])
        for r in B.start_loading_percentiles(spark, sf001).collect()
    }
    assert got == want


def test_quantile_sketch_rank_error(spark, sf001):
    starts = S.start_log(spark, sf001).collect()
    groups = defaultdict(list)
    for s in starts:
        groups[s["version_code"]].append(s["loading_time_ms"])
    for r in B.start_loading_quantiles_approx(spark, sf001).collect():
        values = groups[r["version_code"]]
        n = len(values)
        for p, q in ((0.5, r["q50_ms"]), (0.9, r["q90_ms"]), (0.99, r["q99_ms"])):
            assert sum(v < q for v in values) / n <= p + 0.01
            assert sum(v <= q for v in values) / n >= p - 0.01


def test_top_displayed_items_daily(spark, sf001):
    counts = Counter()
    for d in S.page_display_log(spark, sf001).collect():
        if d["display_item_type"] == "sku_id" and d["display_item"] is not None:
            counts[(_day(d["ts"]), d["display_item"])] += 1
    per_day = defaultdict(list)
    for (day, item), n in counts.items():
        per_day[day].append((-n, item.encode(), item, n))
    want = set()
    for day, items in per_day.items():
        for rank, (_, _, item, n) in enumerate(sorted(items)[:10], start=1):
            want.add((day, rank, item, n))
    got = {tuple(r) for r in B.top_displayed_items_daily(spark, sf001).collect()}
    assert got == want


def test_device_retention(spark, sf001, pages):
    active = defaultdict(set)
    for p in pages:
        if p["mid"] is not None:
            active[p["mid"]].add(_day(p["ts"]))
    want = Counter()
    sizes = Counter()
    for mid, days in active.items():
        c = min(days)
        sizes[c] += 1
        for d in days:
            off = (d - c).days
            if off <= 7:
                want[(c, off)] += 1
    expected = {(c, o): (sizes[c], want[(c, o)]) for c in sizes for o in range(8)}
    got = {(r["cohort_day"], r["day_offset"]): (r["cohort_size"], r["retained"]) for r in V.device_retention(spark, sf001).collect()}
    assert got == expected


def test_heavy_hitters_guarantees(spark, sf001):
    items = Counter(
        d["display_item"]
        for d in S.page_display_log(spark, sf001).collect()
        if d["display_item_type"] == "sku_id" and d["display_item"] is not None
    )
    n = sum(items.values())
    got = {r["display_item"]: r["est_impressions"] for r in V.heavy_hitter_items_approx(spark, sf001).collect()}
    for item, c in items.items():
        if c >= 0.01 * n:
            assert item in got
    for item, est in got.items():
        assert items[item] >= 0.005 * n
        assert abs(est - items[item]) <= 0.002 * n


def test_identity_clusters(spark, sf001, pages):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p in pages:
        if p["mid"] is not None and p["user_id"] is not None:
            a, b = find(("device", p["mid"])), find(("user", p["user_id"]))
            if a != b:
                parent[a] = b
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    want = {}
    for nodes in members.values():
        cluster = min((n[1] for n in nodes if n[0] == "device"), key=lambda s: s.encode())
        for n in nodes:
            want[n] = cluster
    got = {(r["node_type"], r["node_id"]): r["cluster_id"] for r in V.identity_clusters(spark, sf001).collect()}
    assert got == want


def test_search_keywords_ignore_case_space_and_width(spark, scratch_dir):
    from datetime import datetime as dt

    from tests.conftest import write_raw

    # Made-up search logs: the same keyword in different case, spacing and width.
    texts = ["Phone  Case", "phone case", "ＰＨＯＮＥ case", " phone\tcase ", "café", "café", "desk"]
    rows = [
        ("ODS_BASE_LOG", 0, i, None,
         '{"common":{"mid":"m%d"},"page":{"page_id":"search","item":"%s","item_type":"keyword"},"ts":1}'
         % (i % 2, t.replace("\t", "\\t")), dt(2026, 3, 2, tzinfo=timezone.utc))
        for i, t in enumerate(texts)
    ]
    folder = write_raw(spark, scratch_dir, rows)
    got = [tuple(r) for r in B.search_keyword_top(spark, folder).collect()]
    assert got == [(1, "phone case", 4, 2), (2, "café", 2, 2), (3, "desk", 1, 1)]
