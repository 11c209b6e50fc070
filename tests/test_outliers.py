"""Unusual callers among ordinary ones; all calls are made up for the test."""

import datetime as dt
import random

from quarry.operators import outliers
from quarry.schemas import CALL_LOG


def test_planted_callers_come_first_with_their_habit(spark):
    rng = random.Random(6)

    def call(number, to, hour, duration):
        start = dt.datetime(2026, 4, rng.randrange(1, 29), hour, rng.randrange(60), rng.randrange(60))
        return {"start_timest": start, "from": number, "to": to, "duration": duration, "region": "north",
                "position": f"cell-{rng.randrange(4)}"}

    rows = [call(f"n{i:03}", f"friend{i}-{rng.randrange(8)}", rng.randrange(6, 23), rng.randrange(30, 400))
            for i in range(150) for _ in range(rng.randrange(10, 40))]
    rows += [call("dialler", f"stranger{k}", 12, 100) for k in range(3000)]
    rows += [call("sleepless", f"friend-{k % 8}", 3, 200) for k in range(30)]
    rows += [call("endless", f"friend-{k % 8}", 15, 30_000) for k in range(25)]
    rows += [call("once", "friend", 3, 60), call(None, "friend", 9, 60), call("n001", None, 9, None)] + rows[-10:]
    df = spark.createDataFrame([tuple(row[name] for name in CALL_LOG.names) for row in rows], CALL_LOG)
    found = outliers.unusual_callers(df, 10).orderBy("rank").collect()
    assert [r["rank"] for r in found] == list(range(1, 11))
    assert {r.number: r.habit for r in found[:3]}.keys() == {"dialler", "sleepless", "endless"}
    habits = {r.number: r.habit for r in found}
    assert habits["sleepless"] == "night_share" and habits["endless"] == "mean_duration"
    assert next(r.calls for r in found if r.number == "endless") == 25
    assert outliers.unusual_callers(df.limit(0)).count() == 0
