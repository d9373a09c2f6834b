"""Order events taken in separate runs, against plain definitions. All events are made up."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import re
import tempfile

from pyspark.errors import StreamingQueryException

from dimload.plans.order_status import OrderStatus

SCHEMA = "file_path string, arrived_at timestamp_ntz, line_no long, record string"
DAY = dt.datetime(2024, 1, 1)


def _event(rng: random.Random) -> str:
    fields = {
        "order_number": rng.choice(["A", "B", "C", "D", None]), "account": rng.choice(["x", "y", None]), "event_type": rng.choice(["paid", "sent", None]),
        "event_time": rng.choice(["2024-01-0%dT10:00:00.000" % rng.randint(1, 9), "2024-01-05T10:00", "2024-01-05", "soon", None]),
    }
    text = json.dumps({k: v for k, v in fields.items() if v is not None or rng.random() < 0.5})
    return text[: rng.randint(1, len(text) - 1)] if rng.random() < 0.1 else text


def _plain_status(rows: list[tuple]) -> tuple[set, set]:
    first = {}
    for path, at, line, record in sorted(rows, key=lambda r: r[1]):
        first.setdefault((path, line), record)
    orders, unusable = {}, set()
    for key, record in first.items():
        try:
            event = json.loads(record)
        except ValueError:
            event = {}
        time = event.get("event_time") or ""
        if event.get("order_number") is None or not re.match(r"\d{4}-\d\d-\d\dT\d\d:\d\d", time):
            unusable.add((*key, record))
            continue
        latest = (dt.datetime.fromisoformat(time), event.get("event_type") or "", event.get("account") or "")
        orders.setdefault(event["order_number"], []).append(latest)
    return {(o, max(e)[1] or None, max(e)[2] or None, min(e)[0], max(e)[0], len(e)) for o, e in orders.items()}, unusable


def test_order_status_counts_each_event_once(spark, monkeypatch):
    rng = random.Random(5)
    root = tempfile.mkdtemp(prefix="dimload-orders-")
    source = f"{root}/landed"
    orders = OrderStatus(spark, "made_up", root)
    rows: list[tuple] = []
    broken = {"at": None, "stopped": 0}
    real = OrderStatus.after

    def stop_once(self, batch):  # after the lines are written, before the status is
        if broken["at"] == batch:
            broken.update(at=None, stopped=1)
            raise RuntimeError("executor lost")
        return real(self, batch)

    monkeypatch.setattr(OrderStatus, "after", stop_once)
    for run in range(5):
        new = [(f"f{rng.randint(0, 5)}", DAY + dt.timedelta(days=rng.randint(0, 30), seconds=len(rows) + i), rng.randint(1, 12), _event(rng)) for i in range(30)]
        new += [(p, at + dt.timedelta(days=40), n, r) for p, at, n, r in rng.sample(rows, min(len(rows), 10))]  # delivered again
        rows += new
        spark.createDataFrame(new, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(SCHEMA).parquet(source)
        broken["at"] = 2 if run == 3 else None
        try:
            last = orders.run(stream)
        except StreamingQueryException:
            last = orders.run(stream)
        status, unusable = _plain_status(rows)
        assert {tuple(r) for r in orders.after(last).collect()} == status
        got = orders.valid_lines(last + 1).filter("unusable is not null")
        assert {(r.file_path, r.line_no, r.unusable) for r in got.collect()} == unusable
    assert broken["stopped"]
    assert orders.run(spark.readStream.schema(SCHEMA).parquet(source)) == last
