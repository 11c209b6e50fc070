import datetime as dt
import random

from quarry import schemas
from quarry.operators import sessions
from quarry.sources import versioned

DAY = dt.datetime(2026, 4, 3)


def _expected(calls):
    found = []
    for number, start, length in sorted((c[1], c[0], max(c[3] or 0, 0)) for c in calls if c[0]):
        end = start + dt.timedelta(seconds=length)
        if found and found[-1][0] == number and start <= found[-1][2] + dt.timedelta(minutes=30):
            _, first, last, count, total = found.pop()
            found.append((number, first, max(last, end), count + 1, total + length))
        else:
            found.append((number, start, end, 1, length))
    return found


def test_late_calls_join_earlier_sessions_whatever_the_order(spark, tmp_dir):
    # Made-up calls: edges of half an hour, one long call that spans others, missing and negative durations.
    minutes = [(0, 60), (31, 0), (61, None), (92, -5), (200, 7200), (210, 10), (350, 1)]
    rng = random.Random(2)
    calls = [(DAY + dt.timedelta(minutes=m), "a", "x", length, None, None) for m, length in minutes]
    calls += [(DAY + dt.timedelta(minutes=rng.randrange(3000)), rng.choice("bc"), "x", rng.randrange(900), None, None) for _ in range(150)]
    calls += [(None, "a", "x", 5, None, None), calls[0]]
    expected = _expected(calls)
    assert sorted(map(tuple, sessions.calling_sessions(spark.createDataFrame(calls, schemas.CALL_LOG)).collect())) == expected
    rng.shuffle(calls)
    for i in range(3):
        batch = spark.createDataFrame(calls[i::3], schemas.CALL_LOG)
        assert sessions.add_calls(batch, i, tmp_dir) and not sessions.add_calls(batch, i, tmp_dir)
    assert sorted(map(tuple, sessions.read_sessions(spark, tmp_dir).collect())) == expected


def test_busy_numbers_merge_per_hour_and_parts_follow_the_first_batch(spark, tmp_dir, monkeypatch):
    # Made-up calls: one busy number, calls across full hours, and a few ordinary numbers.
    rng = random.Random(5)
    calls = [(DAY + dt.timedelta(minutes=rng.randrange(20000)), rng.choice(["busy"] * 3 + ["a", "b", "c"]), "x", rng.randrange(4000), None, None)
             for _ in range(400)]
    monkeypatch.setattr(sessions, "CALLS_PER_PART", 5)
    for i in range(2):
        assert sessions.add_calls(spark.createDataFrame(calls[i::2], schemas.CALL_LOG), i, tmp_dir, busy_calls=50)
    assert sorted(map(tuple, sessions.read_sessions(spark, tmp_dir).collect())) == _expected(calls)
    assert len(versioned._manifest(spark, tmp_dir, 1)[1]) == 40


def test_a_batch_is_read_no_more_often_than_its_numbers_need(spark, tmp_dir):
    # Made-up calls, counted whenever they are read: once per number, once to merge, and once more only if a number is busy.
    calls = [(DAY + dt.timedelta(minutes=10 * i), "busy" if i % 2 else f"n{i % 7}", "x", 60, None, None) for i in range(60)]
    calls.append((None, "a", "x", 5, None, None))
    for batch, (busy_calls, passes) in enumerate([(1000, 2), (20, 3)]):
        read = spark.sparkContext.accumulator(0)

        def counted(call, read=read):
            read.add(1)
            return call

        rows = spark.createDataFrame(spark.sparkContext.parallelize(calls, 2).map(counted), schemas.CALL_LOG)
        target = f"{tmp_dir}/{batch}"
        assert sessions.add_calls(rows, 0, target, busy_calls=busy_calls)
        assert read.value == passes * len(calls)
        assert sorted(map(tuple, sessions.read_sessions(spark, target).collect())) == _expected(calls)


def test_a_batch_without_starts_leaves_no_sessions(spark, tmp_dir):
    # Made-up calls that have no start.
    calls = spark.createDataFrame([(None, "a", "x", 5, None, None)], schemas.CALL_LOG)
    assert sessions.add_calls(calls, 0, tmp_dir) and not sessions.add_calls(calls, 0, tmp_dir)
    assert sessions.read_sessions(spark, tmp_dir).count() == sessions.calling_sessions(calls).count() == 0
