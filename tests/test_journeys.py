"""Launch latency, item suggestions and order credit against plain Python over made-up logs."""

import json
import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from logfan.plans import journey_queries as J
from tests.conftest import write_raw

START = datetime(2026, 3, 2, tzinfo=timezone.utc)
START_MS = int(START.timestamp() * 1000)
HOUR = 3_600_000


@pytest.fixture(scope="module")
def made_up():
    """Logs of a few devices and users, some sent twice, and orders in the change-event topic."""
    rng = random.Random(4)
    logs, orders = [], []
    for _ in range(900):
        mid = rng.choice([None, "m1", "m1", "m1", "m2", "m3"])
        common = {"mid": mid, "uid": rng.choice([None, "1", "2"]), "vc": rng.choice(["v1", "v2", None])}
        common = {k: v for k, v in common.items() if v is not None} | {"os": "x"}
        log = {"common": common, "ts": START_MS + rng.randrange(0, 60 * HOUR, HOUR // 12)}
        if rng.random() < 0.3:
            log["start"] = {"entry": "icon"}
        else:
            log["page"] = {"page_id": rng.choice(["detail", "detail", "home"]), "item": rng.choice("ABCD"), "item_type": "sku_id"}
            if rng.random() < 0.3:
                log["page"]["source_type"] = rng.choice(["promotion", "query", "recommend"])
        logs += [log] * rng.choice([1, 1, 1, 2])
    for k in range(120):
        data = {"id": k, "user_id": rng.choice([1, "2", 3, None]), "amount": rng.choice([5, "1,000.5", "free", 2.25])}
        event = {"table": rng.choice(["order_info", "order_info", "cart"]), "type": rng.choice(["insert", "insert", "update"]), "data": data}
        orders.append((event, START + timedelta(seconds=rng.randrange(80 * 3600), microseconds=rng.choice([0, 1]))))
    return logs, orders


@pytest.fixture(scope="module")
def folder(spark, made_up, tmp_path_factory):
    logs, orders = made_up
    rows = [("ODS_BASE_LOG", 0, k, None, json.dumps(log), START) for k, log in enumerate(logs)]
    events = [("ODS_BASE_DB", 0, k, None, json.dumps(event), at) for k, (event, at) in enumerate(orders)]
    events += [events[0], ("ODS_BASE_DB", 0, 999, None, '{"table": "order_info", "type": "insert", "data": 3}', START)]
    return write_raw(spark, str(tmp_path_factory.mktemp("journeys")), rows + events)


def test_start_to_first_page_latency(spark, folder, made_up):
    launches = {(x["common"]["mid"], x["common"].get("vc"), x["ts"]) for x in made_up[0] if "start" in x and "mid" in x["common"]}
    pages = {(x["common"]["mid"], x["ts"]) for x in made_up[0] if "page" in x and "mid" in x["common"]}
    found = defaultdict(list)
    for mid, version, ts in launches:
        end = min((t for m, _, t in launches if m == mid and t > ts), default=math.inf)
        found[version].append(min((t - ts for m, t in pages if m == mid and ts <= t < end), default=None))
    want = set()
    for version, latencies in found.items():
        some = sorted(x for x in latencies if x is not None)
        rank = lambda p: some[math.ceil(p * len(some) / 100) - 1] if some else None
        want.add((version, len(latencies), len(some), rank(50), rank(90)))
    assert {tuple(r) for r in J.start_to_first_page_latency(spark, folder).collect()} == want


def test_next_item_suggestions(spark, folder, made_up):
    views = defaultdict(set)
    for x in made_up[0]:
        if x.get("page", {}).get("page_id") == "detail" and "mid" in x["common"]:
            views[x["common"]["mid"]].add((x["ts"], x["page"]["item"]))
    moves = set()
    for mid, seen in views.items():
        seen = sorted(seen)
        moves |= {(mid, a, b) for (s, a), (t, b) in zip(seen, seen[1:]) if t - s <= HOUR // 2 and a != b}
    devices, want = Counter((a, b) for _, a, b in moves), set()
    for item in "ABCD":
        ranked = sorted((-n, b) for (a, b), n in devices.items() if a == item)
        want |= {(item, k, b, -n) for k, (n, b) in enumerate(ranked[:2], start=1)}
    assert want
    assert {tuple(r) for r in J.next_item_suggestions(spark, folder, top=2).collect()} == want


def test_order_attribution(spark, folder, made_up):
    views = [(x["common"]["uid"], x["ts"], x["page"]["source_type"]) for x in made_up[0] if "source_type" in x.get("page", {}) and "uid" in x["common"]]
    orders, amounts = Counter(), Counter()
    for event, at in made_up[1]:
        if event["table"] != "order_info" or event["type"] != "insert":
            continue
        user, ms = event["data"]["user_id"], (at - START) / timedelta(milliseconds=1) + START_MS
        seen = [(-t, source) for u, t, source in views if user is not None and u == str(user) and ms - 24 * HOUR <= t <= ms]
        source = min(seen)[1] if seen else None
        orders[source] += 1
        amounts[source] += {5: 5, "1,000.5": 1000.5, "free": 0, 2.25: 2.25}[event["data"]["amount"]]
    assert len(orders) > 2
    found = J.order_attribution(spark, folder).collect()
    assert {r.source_type: (r.orders, r.amount) for r in found} == {s: (n, amounts[s]) for s, n in orders.items()}
