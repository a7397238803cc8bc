"""Streaming ingest of landed files: each line once, under one id, across landings and restarts."""
from __future__ import annotations

import os
import tempfile
from pathlib import Path

from caratflow.plans.star import Star
from caratflow.sources import files
from caratflow.streaming import live_sessions

EVENT = '{"time_stamp": %d, "collection": "view_home_page", "ip": "1.2.3.4", "device_id": "d", "store_id": "1"}'


def land(folder: str, name: str, lines: list[str], landed_at: int = 1_590_000_000) -> None:
    file = Path(folder, "landing", name)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text("\n".join(lines) + "\n", encoding="utf-8")
    os.utime(file, (landed_at, landed_at))


def sessions(rows) -> list[tuple]:
    return sorted(map(tuple, rows.collect()))


def test_sessions_follow_the_landed_files(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table, day = f"{folder}/table", 86_400

    def event(device: str, time: int, kind: str = "view_home_page") -> str:  # made-up landed lines
        return f'{{"time_stamp": {time}, "collection": "{kind}", "device_id": {device}}}'

    def load(name: str, landed_at: int, *lines: str) -> None:
        land(folder, name, list(lines), landed_at)
        live_sessions.stream_sessions(spark, f"{folder}/landing", table, f"{folder}/checkpoint").awaitTermination()

    load("a", 10 * day, event('"x"', 10 * day), event('"x"', 10 * day + 1800, "add_to_cart_action"),
         event('"x"', 10 * day + 5401), event('"y"', 10 * day, "add_to_cart_action"), event("null", 10 * day),
         event('"x"', 10 * day), '{"device_id": "x"}')
    first, second, cart = (("x", 10 * day, 10 * day + 1800, 3, 1, False), ("x", 10 * day + 5401, 10 * day + 5401, 1, 0, False),
                           ("y", 10 * day, 10 * day, 1, 1, False))
    assert sessions(live_sessions.live_sessions(spark, table)) == [first, second, cart]
    load("b", 10 * day + 60, event('"y"', 10 * day + 50, "checkout_success"))
    bought = ("y", 10 * day, 10 * day + 50, 2, 1, True)
    assert sessions(live_sessions.carts_left(spark, table)) == [first]
    load("c", 30 * day, "no event")  # a batch without events leaves the sessions live
    assert sessions(live_sessions.live_sessions(spark, table)) == [first, second, bought]
    load("d", 30 * day, event('"z"', 30 * day))
    assert sessions(live_sessions.live_sessions(spark, table)) == [("z", 30 * day, 30 * day, 1, 0, False)]
    load("e", 30 * day, event('"x"', 10 * day + 3601))  # weeks late, and joins two closed sessions
    assert sessions(live_sessions.live_sessions(spark, table)) == [("z", 30 * day, 30 * day, 1, 0, False)]
    assert sessions(live_sessions.device_sessions(spark, table)) == [
        ("x", 10 * day, 10 * day + 1800, 3, 1, False), ("x", 10 * day + 3601, 10 * day + 5401, 2, 0, False), bought,
        ("z", 30 * day, 30 * day, 1, 0, False)]
    load("f", 30 * day, event('"x"', 10 * day + 2000))
    assert sessions(live_sessions.device_sessions(spark, table))[0] == ("x", 10 * day, 10 * day + 5401, 6, 1, False)
    assert spark.read.parquet(f"{table}/late").count() == 2


def test_publish_view(spark):
    v = files.publish_view(spark.range(3), "tests_view")
    assert v.count() == 3 and spark.table("tests_view").count() == 3
