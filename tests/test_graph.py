from collections import Counter

import pytest

from quarry.operators import graph
from quarry.plans import links
from tests.bruteforce import pagerank_rounds


def _edges(spark, lines):
    return graph.edges(spark.createDataFrame([(x,) for x in lines], "value string"))


def _ranks(df):
    return {r["node"]: r["rank"] for r in df.collect()}


def test_parse_keeps_two_tokens_and_sets_aside_short_lines(spark):
    lines = spark.createDataFrame([("a b c",), ("  a\tb ",), ("a",), ("   ",), ("a a",)], "value string")
    assert sorted(tuple(r) for r in graph.edges(lines).collect()) == [("a", "a"), ("a", "b"), ("a", "b")]
    assert sorted(r[0] for r in graph.malformed_lines(lines).collect()) == ["   ", "a"]


def test_adjacency_distinct_sorted(spark):
    adj = graph.adjacency(_edges(spark, ["a c", "a b", "a c", "b a", "B a"])).collect()
    assert sorted((r["src"], r["targets"], r["out_degree"]) for r in adj) == [
        ("B", ["a"], 1), ("a", ["b", "c"], 2), ("b", ["a"], 1)]


def test_two_cycle_with_repeated_edge_is_stable(spark):
    ranks = _ranks(graph.pagerank(spark, _edges(spark, ["a b", "a b", "b a"])))
    assert ranks == {"a": 1.0, "b": 1.0}


def test_chain_drops_out(spark):
    e = _edges(spark, ["a b", "b c"])
    assert _ranks(graph.pagerank(spark, e, rounds=1)) == {"b": 1.0, "c": 1.0}
    assert _ranks(graph.pagerank(spark, e, rounds=2)) == {"c": 1.0}
    assert _ranks(graph.pagerank(spark, e, rounds=3)) == {}


def test_keep_all_nodes(spark):
    ranks = _ranks(graph.pagerank(spark, _edges(spark, ["a b", "b c"]), rounds=3, keep_all_nodes=True))
    assert ranks == {"a": 0.15, "b": 0.28, "c": 0.39}


def test_pagerank_independent_of_partitioning(spark):
    lines = [f"n{i % 37} n{(i * 7) % 41}" for i in range(300)]
    a = _ranks(graph.pagerank(spark, _edges(spark, lines), partitions=1))
    b = _ranks(graph.pagerank(spark, _edges(spark, lines), partitions=7))
    expected, _ = pagerank_rounds(lines, 10, until_stable=False)
    assert a == b == expected


def test_salted_hub_matches_brute_force(spark):
    # One hub sends a third of all links and receives many; small chunks split it over salts.
    lines = [f"hub n{i}" for i in range(60)] + [f"n{i} hub" for i in range(0, 60, 2)]
    lines += [f"n{i} n{(i * 11) % 60}" for i in range(60)] + ["hub hub", "n3 n3"]
    expected, _ = pagerank_rounds(lines, 10, until_stable=False)
    for chunk in (1, 2, 3, 1000):
        assert _ranks(graph.pagerank(spark, _edges(spark, lines), partitions=5, chunk=chunk)) == expected
    kept, _ = pagerank_rounds(lines, 10, until_stable=False, keep_all=True)
    assert _ranks(graph.pagerank(spark, _edges(spark, lines), keep_all_nodes=True, chunk=2)) == kept
    stable, rounds = pagerank_rounds(lines, 100, until_stable=True)
    got = graph.pagerank_until_stable(spark, _edges(spark, lines), chunk=2).collect()
    assert {r["node"]: r["rank"] for r in got} == stable
    assert {r["rounds"] for r in got} == {rounds}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_until_stable_matches_brute_force(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    lines = [r[0] for r in spark.read.parquet(f"{data_dir}/link_lines.parquet").collect()]
    expected, rounds = pagerank_rounds(lines, 100, until_stable=True)
    got = links.pagerank_until_stable(spark, data_dir).collect()
    assert {r["node"]: r["rank"] for r in got} == expected
    assert {r["rounds"] for r in got} == {rounds}


def test_until_stable_small_cycle(spark):
    got = graph.pagerank_until_stable(spark, _edges(spark, ["a b", "b a"])).collect()
    assert sorted(tuple(r) for r in got) == [("a", 1.0, 1), ("b", 1.0, 1)]


def test_stable_rounds_follow_only_links_of_changed_hosts(spark):
    table = graph.LinkTable(spark, _edges(spark, ["a b", "a c", "b a", "c a", "c b", "d a", "d b", "d c"]),
                            buckets=2, chunk=1)
    try:
        state = spark.createDataFrame(
            [("a", 1.5, 2, 1.0, 1.5, 2), ("b", 1.0, 2, 1.0, 1.0, 1), ("c", 0.0, 0, 1.0, None, 2),
             ("d", 0.4, 1, 1.0, 0.5, 3)],
            "node string, share double, senders long, old_rank double, rank double, out_degree long")
        state = graph._moves(state.selectExpr("*", "out_degree AS n_salts", "NOT old_rank <=> rank AS changed"))
        found = sorted((r.node, str(r.share), r.senders) for r in graph._differences(table, state).collect())
    finally:
        table.release()
    assert found == sorted([("a", "-0.500000000000", -1), ("b", "-0.500000000000", -1), ("b", "0.250000000000", 0),
                            ("c", "0.250000000000", 0), *((n, "-0.166666666666", 0) for n in "abc")])


def test_pagerank_round_one_on_sample_graph(spark):
    # a, b, c have no in-links and vanish after round 1
    lines = ["a x", "b x", "c y", "x y", "y x", "y z"]
    ranks = _ranks(graph.pagerank(spark, _edges(spark, lines), rounds=1))
    expected, _ = pagerank_rounds(lines, 1, until_stable=False)
    assert ranks == expected
    assert set(ranks) == {"x", "y", "z"}


def test_pagerank_file_sets_aside_short_lines(spark, tmp_dir):
    # Made-up link file: padded, tab-separated and three-field lines, plus short ones.
    path = f"{tmp_dir}/links.txt"
    with open(path, "w") as handle:
        handle.write("a b\n  b\tc rel=nofollow\nc a\nlonely\n\n   \nc   b\n")
    quarantine = f"{tmp_dir}/quarantine"
    ranks = _ranks(links.pagerank_file(spark, path, quarantine=quarantine))
    expected, _ = pagerank_rounds(["a b", "b c", "c a", "c b"], 10, until_stable=False)
    assert ranks == expected
    set_aside = sorted(r["value"] for r in spark.read.parquet(quarantine).collect())
    assert set_aside == ["", "   ", "lonely"]


def test_word_count_file_reads_text_lines(spark, tmp_dir):
    from quarry.plans import text
    path = f"{tmp_dir}/words.txt"
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("Hello hello, hello\n\n  　x\tHello \n")
    got = {r["word"]: r["count"] for r in text.word_count_file(spark, path).collect()}
    assert got == {"Hello": 2, "hello,": 1, "hello": 1, "　x": 1}


def test_round_joins_bucketed_links_without_moving_them(spark):
    lines = [f"h{i % 13} h{(i * 5) % 17}" for i in range(200)]
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        table = graph.LinkTable(spark, _edges(spark, lines), buckets=4)
        plan = graph._received(table, table.ranked_sources(), 0.85, 2)._jdf.queryExecution() \
            .executedPlan().toString()
        table.release()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "Bucketed: true" in plan
    lines = plan.splitlines()
    join = next(i for i, line in enumerate(lines) if "ShuffledHashJoin" in line)
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line)
    assert join < scan
    assert not any("Exchange" in line or "Sort" in line for line in lines[join + 1:scan])


def test_large_shares_stay_exact(spark):
    table = graph.LinkTable(spark, _edges(spark, ["hub a"]), buckets=2)
    try:
        ranks = spark.createDataFrame([("hub", 20_000_000.0)], "node string, rank double")
        assert [str(r.share) for r in graph._shares(table, ranks).collect()] == ["20000000.000000000000"]
    finally:
        table.release()


def test_clusters_match_union_find(spark, sf0001):
    edges = [(r.src, r.dst) for r in graph.edges(spark.read.parquet(f"{sf0001}/link_lines.parquet")).collect()]
    root = {node: node for edge in edges for node in edge}

    def find(node):
        while root[node] != node:
            root[node] = root[root[node]]
            node = root[node]
        return node

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    sizes = Counter(map(find, root))
    found = links.link_clusters(spark, sf0001).collect()
    assert sorted(map(tuple, found)) == sorted((n, find(n), sizes[find(n)]) for n in root)


def test_clusters_of_self_links_and_chains(spark):
    rows = graph.clusters(_edges(spark, ["a a", "d c", "c b", "b e", "Z Z"])).collect()
    assert sorted(map(tuple, rows)) == [("Z", "Z", 1), ("a", "a", 1), *((n, "b", 4) for n in "bcde")]
