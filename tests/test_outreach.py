"""Gains of new links against a full recalculation, on small link lists made up for the tests."""

import random

import pytest

from quarry.operators import outreach


def _rank(links, host, rounds=10):
    nodes = {node for link in links for node in link}
    degree = {node: sum(src == node for src, _ in links) for node in nodes}
    ranks = dict.fromkeys(nodes, 1.0)
    for _ in range(rounds):
        received = dict.fromkeys(nodes, 0.0)
        for src, dst in links:
            received[dst] += ranks[src] / degree[src]
        ranks = {node: 0.15 + 0.85 * value for node, value in received.items()}
    return ranks[host]


def _best(links, host, n):
    links = set(links)
    before = _rank(links, host)
    sources = {node for link in links for node in link} - {host} - {src for src, dst in links if dst == host}
    gains = {source: round(_rank(links | {(source, host)}, host) - before, 6) for source in sources}
    return sorted(gains.items(), key=lambda item: (-item[1], item[0]))[:n]


@pytest.mark.parametrize("seed", range(3))
def test_gains_equal_a_full_recalculation(spark, seed):
    rng = random.Random(seed)
    links = [(f"h{rng.randrange(25)}", f"h{int(rng.random() ** 2 * 30)}") for _ in range(60)]
    # Hosts that only link to each other or to themselves get much of their own rank back.
    links += [("pair", "other"), ("other", "pair"), ("self", "self"), ("h3", "pair"), ("h0", "leaf"), ("leaf", "h0")]
    df = spark.createDataFrame(links + links[:7], "src string, dst string")
    found = outreach.best_new_links(spark, df, "h0", n=12, partitions=4).orderBy("rank").collect()
    expected = _best(links, "h0", 12)
    assert [r["rank"] for r in found] == list(range(1, 13))
    assert [r.source for r in found] == [source for source, _ in expected]
    assert [r.gain for r in found] == pytest.approx([gain for _, gain in expected], abs=1e-9)


def test_hosts_without_candidates_and_unknown_hosts(spark):
    df = spark.createDataFrame([("a", "b"), ("b", "b")], "src string, dst string")
    assert outreach.best_new_links(spark, df, "b", partitions=2).count() == 0
    assert outreach.best_new_links(spark, df, "nobody", partitions=2).count() == 0
    assert outreach.best_new_links(spark, df.limit(0), "b", partitions=2).count() == 0
    assert [r.source for r in outreach.best_new_links(spark, df, "a", partitions=2).collect()] == ["b"]
