"""Purchase sequences, moves between cells, reach of hosts and the sales forecast on small rows made up for the tests."""

import collections
import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from quarry.operators import demand, reach, sequences, travel
from quarry.operators.customers import DATE_FORMAT
from quarry.sources import read_table


def _follows(days, products):
    """Whether a customer with ``days`` (day to products) bought ``products`` in order on later and later days."""
    rest = list(products)
    for day in sorted(days):
        if rest and rest[0] in days[day]:
            rest.pop(0)
    return not rest


def test_sequences_equal_brute_force(spark):
    rng = random.Random(3)
    bought = {c: {d: set(rng.sample(range(4), rng.randrange(0, 3))) for d in range(1, 7)} for c in range(12)}
    rows = [(c, p, dt.date(2026, 4, d)) for c, days in bought.items() for d, products in days.items() for p in products]
    df = spark.createDataFrame(rows + rows[:5], "customer_id long, product_id long, day date")
    expected = {}
    for length in range(2, 7):
        for products in itertools.product(range(4), repeat=length):
            count = sum(_follows(days, products) for days in bought.values())
            if count / 12 >= 0.25:
                expected[products] = (count, count / 12)
    found = sequences.frequent_sequences(df, 12, 0.25).collect()
    assert {tuple(r.products): (r.customers, r.support) for r in found} == expected and len(found) == len(expected)
    assert max(map(len, expected)) > 2
    assert sequences.frequent_sequences(df.limit(0), 0, 0.25).count() == 0


def test_moves_across_hours_and_at_the_same_moment(spark):
    rows = [("a", "2026-04-01 10:00:00", "y"), ("a", "2026-04-01 10:00:00", "x"), ("a", "2026-04-01 10:59:00", "x"),
            ("a", "2026-04-03 00:00:00", "y"), ("a", "2026-04-03 00:00:00", "y"), ("a", None, "z"), ("a", "2026-04-02 00:00:00", None),
            ("b", "2026-04-01 10:00:00", "x"), ("b", "2026-04-01 11:00:00", "y"), ("c", "2026-04-01 10:00:00", "x")]
    df = spark.createDataFrame(rows, "from string, start string, position string").withColumn(
        "start_timest", F.to_timestamp("start"))
    found = {(r.origin, r.destination): (r.moves, r.callers) for r in travel.cell_flows(df).collect()}
    assert found == {("x", "y"): (3, 2), ("y", "x"): (1, 1)}


def _moves_by_hand(calls):
    """Moves and callers between cells, one number after the other."""
    moves, callers = collections.Counter(), collections.defaultdict(set)
    whole = {call for call in calls if None not in call[1:]}
    for number in {call[0] for call in whole}:
        for (_, _, origin), (_, _, cell) in itertools.pairwise(sorted(call for call in whole if call[0] == number)):
            if origin != cell:
                moves[origin, cell] += 1
                callers[origin, cell].add(number)
    return {pair: (n, len(callers[pair])) for pair, n in moves.items()}


def test_moves_of_busy_and_quiet_numbers_equal_a_walk(spark):
    rng = random.Random(6)
    calls = [(rng.choice(["busy"] * 4 + ["also busy"] * 3 + ["a", "b", None]), dt.datetime(2026, 4, 1) + dt.timedelta(minutes=20 * rng.randrange(400)),
              rng.choice(["x", "y", "z", None])) for _ in range(500)]
    calls += calls[:40] + [("a", None, "x")]
    df = spark.createDataFrame(calls, "from string, start_timest timestamp, position string")
    for busy_calls in (100, travel.BUSY_CALLS):
        found = {(r.origin, r.destination): (r.moves, r.callers) for r in travel.cell_flows(df, busy_calls).collect()}
        assert found == _moves_by_hand(calls)
    assert travel._busy_numbers(df, 100) == ["busy", "also busy"]
    assert travel.cell_flows(df.limit(0)).count() == 0


def _shuffles(node):
    """Shuffles of a plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        node = node.executedPlan()
    return (node.nodeName() == "Exchange") + sum(_shuffles(node.children().apply(i)) for i in range(node.children().size()))


def test_moves_of_quiet_numbers_shuffle_calls_once(spark):
    df = spark.createDataFrame([("a", dt.datetime(2026, 4, 1), "x")], "from string, start_timest timestamp, position string")
    # One shuffle of the calls by number, one of the counts by cells.
    assert _shuffles(travel.cell_flows(df)._jdf.queryExecution().executedPlan()) == 2


def test_reach_equals_a_search(spark):
    rng = random.Random(4)
    links = [(f"h{rng.randrange(80)}", f"h{rng.randrange(80)}") for _ in range(120)] + [("alone", "alone"), ("", "h1")]
    targets = collections.defaultdict(set)
    for src, dst in links:
        targets[src].add(dst)
    expected = {}
    for node in {host for link in links for host in link}:
        seen, edge = {node}, {node}
        for _ in range(3):
            edge = {dst for src in edge for dst in targets.get(src, ())} - seen
            seen |= edge
        expected[node] = len(seen) - 1
    df = spark.createDataFrame(links + links[:9], "src string, dst string")
    assert {r.node: r.hosts for r in reach.hosts_within(df).collect()} == expected


def test_reach_over_many_groups_equals_a_search(spark):
    rng = random.Random(5)
    links = [(f"h{rng.randrange(60)}", f"h{rng.randrange(60)}") for _ in range(90)] + [("h0", f"h{i}") for i in range(30)]
    targets = collections.defaultdict(set)
    for src, dst in links:
        targets[src].add(dst)
    df = spark.createDataFrame(links, "src string, dst string")
    for within in (1, 2, 4):
        expected = {}
        for node in {host for link in links for host in link}:
            seen = {node}
            for _ in range(within):
                seen |= {dst for src in seen for dst in targets.get(src, ())}
            expected[node] = len(seen) - 1
        assert {r.node: r.hosts for r in reach.hosts_within(df, within, per_group=9).collect()} == expected


def _largest_shuffle(node):
    """Bytes that the largest shuffle of a finished plan took in."""
    if node.nodeName() == "AdaptiveSparkPlan":
        node = node.executedPlan()
    while node.nodeName().endswith("QueryStage"):
        node = node.plan()
    own = node.metrics().apply("dataSize").value() if node.nodeName() == "Exchange" else 0
    return max([own] + [_largest_shuffle(node.children().apply(i)) for i in range(node.children().size())])


def test_reach_sends_a_sketch_once_for_many_links(spark):
    hubs = spark.range(10).select(F.concat(F.lit("hub"), "id").alias("hub"))
    pages = spark.range(2000).select(F.concat(F.lit("page"), "id").alias("page"))
    fans = spark.range(800).select(F.concat(F.lit("fan"), "id").alias("fan"))
    df = hubs.join(pages).select(F.col("hub").alias("src"), F.concat("hub", F.lit("-"), "page").alias("dst")).union(
        fans.join(hubs).select("fan", "hub"))
    found = reach.hosts_within(df)
    hosts = {r.node: r.hosts for r in found.collect()}
    assert all(abs(hosts[f"fan{i}"] / 20010 - 1) < 0.05 for i in range(800)) and hosts["hub3-page7"] == 0
    # A full sketch takes 8 KB: one for each fan would be 6.4 MB.
    assert 0 < _largest_shuffle(found._jdf.queryExecution().executedPlan()) < 5_000_000


def test_forecast_beats_repeating_the_last_week(spark, data_root):
    folder = f"{data_root}/sf0.1"
    orders, items = read_table(spark, folder, "shop_orders"), read_table(spark, folder, "order_items")
    day = F.to_date(F.try_to_timestamp("creation_tmst", F.lit(DATE_FORMAT)))
    sales = demand.daily_units(orders, items).cache()
    for until in (dt.date(2026, 4, 15), dt.date(2026, 4, 19), dt.date(2026, 4, 23)):
        forecast = demand.demand_forecast(orders.where(day <= until), items)
        apart = F.datediff("day", F.lit(until))
        weeks = sales.groupBy("product_id").agg(
            F.sum(F.when(apart.between(1, 7), F.col("units")).otherwise(0)).alias("next"),
            F.sum(F.when(apart.between(-6, 0), F.col("units")).otherwise(0)).alias("last"))
        error = forecast.join(weeks, "product_id").agg(
            F.sqrt(F.avg((F.col("units") - F.col("next")) ** 2)).alias("forecast"),
            F.sqrt(F.avg((F.col("last") - F.col("next")) ** 2)).alias("repeated"), F.min("units").alias("least")).first()
        print(until, error)
        assert error.forecast < error.repeated and error.least >= 0
    sales.unpersist()
    assert demand.demand_forecast(orders.limit(0), items).count() == 0
