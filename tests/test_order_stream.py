"""Stalled orders against plain Python, in one batch and in several."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from logfan.plans.order_queries import ORDER_DDL
from logfan.streaming.order_stream import stream_stalled_orders

T0 = datetime(2026, 3, 2, 12)


def made_up_events(seed):
    """Made-up change events: reordered, repeated, of other tables, and broken ones."""
    rng = random.Random(seed)
    rows = []
    for k in range(200):
        order = rng.randrange(60)
        kind = rng.choice(["insert", "insert", "update", "delete", "bootstrap-insert", "Insert"])
        event = {"table": rng.choice(["order_info"] * 5 + ["sku_info"]), "type": kind, "data": {"id": rng.choice([order, str(order)]), "user_id": k}}
        rows.append((k, json.dumps(event), T0 + timedelta(minutes=rng.randrange(300))))
    odd = ["", None, "{", '{"table":"order_info","type":"insert","data":{"id":""}}', '{"table":"order_info","type":"insert"}']
    rows += [(300 + k, text, T0 + timedelta(minutes=330)) for k, text in enumerate(odd)]
    rows += rows[:20]
    rng.shuffle(rows)
    return rows


def expected(rows, wait):
    orders, now = {}, max(r[2] for r in rows)
    for position, text, at in rows:
        event = json.loads(text) if text and len(text) > 1 else {}
        key = event.get("data", {}).get("id", "")
        if event.get("table") == "order_info" and key != "":
            inserts, changes = orders.setdefault(str(key), ([], []))
            if event["type"] == "insert":
                inserts.append((at, position, str(event["data"]["user_id"])))
            elif event["type"] in ("update", "delete"):
                changes.append(at)
    found = set()
    for key, (inserts, changes) in orders.items():
        if inserts:
            created, _, user = min(inserts)
            due = created + timedelta(minutes=wait)
            if due < now and not any(at <= due for at in changes):
                found.add((key, user, created, due))
    return found


def test_stalled_orders_in_any_batches(spark, scratch_dir):
    rows = made_up_events(1)
    path = f"{scratch_dir}/ods_order_log.parquet"
    for part in (rows[:90], rows[90:]):  # the second run goes on from the first one's checkpoint
        spark.createDataFrame(part, ORDER_DDL).coalesce(1).write.mode("append").parquet(path)
        found = stream_stalled_orders(spark, scratch_dir, output_root=f"{scratch_dir}/run")
    want = expected(rows, 30)
    assert len(want) > 5 and {tuple(r) for r in found.collect()} == want and found.count() == len(want)
    other = stream_stalled_orders(spark, scratch_dir, wait_minutes=90)
    assert {tuple(r) for r in other.collect()} == expected(rows, 90)
