"""Link graphs and PageRank.

A link file holds one edge per line: a source host, whitespace, a target host,
optionally more fields that are ignored.  Hosts are exact text.  Repeated
edges count once and self-links stay.

PageRank keeps the distinct links in a bucketed table, written once, so the
rounds never shuffle them:

* A source's out-links are spread over ``ceil(out_degree / chunk)`` salts by
  a hash of the target, and the table is bucketed by ``(src, salt)``.  A host
  holding a third of all links is split over many buckets instead of one task.
* Each round expands every rank into one row per salt of its host (a small
  table: hosts plus links / chunk rows), shuffles only those rows to the
  buckets, joins them bucket by bucket and sums the shares per target with
  map-side partial sums.
* Shares are rounded to 12 decimals and summed as exact fixed-point decimals,
  so results do not depend on partitioning or summation order.
* Ranks are written to a reliable checkpoint every few rounds and at the end,
  which cuts the lineage and survives the loss of any executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.functions.rounding import round_half_up
from quarry.functions.text import SPACE, WORD
from quarry.operators.components import connected_components
from quarry.session import checkpoint_root, materialize, scratch_dir

SHARE_TYPE = "decimal(38,12)"  # contributions are rounded to 12 decimals
LINKS_PER_SALT = 100_000  # out-links of one host joined together in one group


def parse_edge_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Take the first two tokens of each line; adds ``src``, ``dst`` and ``valid`` (two tokens).

    The tokens are pulled out by anchored regular expressions rather than a
    split into an array, so a very long line costs no array and the whole
    parse stays inside generated code.  ``src`` and ``dst`` are empty strings
    on lines without them.
    """
    text = F.col(col)
    src = F.regexp_extract(text, f"^{SPACE}*({WORD}+)", 1)
    dst = F.regexp_extract(text, f"^{SPACE}*{WORD}+{SPACE}+({WORD}+)", 1)
    return lines.select(text.alias("line"), src.alias("src"), dst.alias("dst"),
                        (dst != F.lit("")).alias("valid"))


def edges(lines: DataFrame, col: str = "value") -> DataFrame:
    """(src, dst) per well-formed line; repeated lines give repeated rows."""
    return parse_edge_lines(lines, col).where("valid").select("src", "dst")


def malformed_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Lines with fewer than two tokens, set aside from the edge list."""
    return parse_edge_lines(lines, col).where(~F.col("valid")).select(F.col("line").alias(col))


def adjacency(edge_rows: DataFrame) -> DataFrame:
    """(src, targets, out_degree): distinct targets sorted by code point, and their number.

    One aggregation: ``collect_set`` drops repeated targets map-side, so the
    edges are shuffled once, already deduplicated within each task.
    """
    return (edge_rows.groupBy("src")
            .agg(F.array_sort(F.collect_set("dst")).alias("targets"))
            .select("src", "targets", F.size("targets").cast("bigint").alias("out_degree")))


def clusters(edge_rows: DataFrame) -> DataFrame:
    """(node, cluster, hosts): hosts that links join in either direction, named by the smallest of them.

    ``hosts`` is the number of hosts in the cluster.  A host that only links to itself is a cluster of one.
    """
    nodes = edge_rows.select(F.col("src").alias("node")).union(edge_rows.select("dst")).distinct()
    found = connected_components(edge_rows.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    named = materialize(nodes.join(found.withColumnRenamed("id", "node"), "node", "left")
                        .select("node", F.coalesce("component", "node").alias("cluster")))
    # Written first: one cluster often holds most hosts, and adaptive execution can then split it.
    sizes = materialize(named.groupBy("cluster").agg(F.count(F.lit(1)).alias("hosts")))
    return named.join(sizes, "cluster").select("node", "cluster", "hosts")


class LinkTable:
    """Distinct links in a bucketed table keyed by ``(src, salt)``, for the PageRank rounds.

    Columns: src, salt, dst and out_degree (of src).  ``salts`` has the number of salts of every host with an
    out-link, ``sources`` its out-degree too.  The out-degrees are written before they are joined to the links, so
    adaptive execution can split a host that holds many of them.  The table is external, in a fresh folder under the
    checkpoint root; :meth:`release` drops its catalog entry and leaves the files.
    """

    def __init__(self, spark: SparkSession, edge_rows: DataFrame, buckets: int,
                 chunk: int = LINKS_PER_SALT):
        self.spark = spark
        self.name = f"pagerank_links_{uuid.uuid4().hex[:12]}"
        # Written once: the links are counted and salted from this copy, not parsed again.
        distinct_edges = materialize(edge_rows.select("src", "dst").distinct())
        degree = materialize(distinct_edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree")))
        n_salts = F.ceil(F.col("out_degree") / F.lit(chunk)).cast("long")
        self.sources = degree.select(F.col("src").alias("node"), "out_degree", n_salts.alias("n_salts"))
        self.salts = self.sources.select("node", "n_salts")
        (distinct_edges.join(degree, "src")
         .select("src", F.pmod(F.xxhash64("dst"), n_salts).alias("salt"), "dst", "out_degree")
         .repartition(buckets, "src", "salt")
         .write.bucketBy(buckets, "src", "salt")
         .option("path", scratch_dir(spark, "pagerank-links"))
         .mode("errorifexists").saveAsTable(self.name))
        self.links = spark.table(self.name)

    def ranked_sources(self, rank: float = 1.0) -> DataFrame:
        """(node, rank) for every host with an out-link."""
        return self.salts.select("node", F.lit(rank).alias("rank"))

    def hosts(self) -> DataFrame:
        """(node) for every host seen as a source or a target."""
        return self.links.select(F.col("src").alias("node")).union(self.links.select("dst")).distinct()

    def release(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")


def _base(damping: float) -> float:
    """1 - damping without binary noise (1 - 0.85 is 0.15000000000000002 in doubles)."""
    return round(1.0 - damping, 12)


def _shares(table: LinkTable, ranks: DataFrame) -> DataFrame:
    """(node, share): one row per link, the exact decimal share its source sends to ``node``.

    The join builds a hash table from the expanded ranks of each bucket (one
    row per host and salt, so every bucket's share is small and even) and
    streams the bucketed links through it: the links are neither shuffled nor
    sorted in any round.
    """
    expanded = (ranks.join(table.salts, "node")
                .select(F.col("node").alias("src"),
                        F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_salts") - F.lit(1)))
                        .alias("salt"),
                        "rank"))
    return (table.links.join(expanded.hint("shuffle_hash"), ["src", "salt"])
            .select(F.col("dst").alias("node"),
                    (F.col("rank") / F.col("out_degree")).cast(SHARE_TYPE).alias("share")))


def _new_rank(share: Column, damping: float, digits: int) -> Column:
    return round_half_up(F.lit(_base(damping)) + F.lit(damping) * share.cast("double"), digits)


def _received(table: LinkTable, ranks: DataFrame, damping: float, digits: int) -> DataFrame:
    """(node, rank) of the hosts that received a share this round."""
    return (_shares(table, ranks).groupBy("node").agg(F.sum("share").alias("share"))
            .select("node", _new_rank(F.col("share"), damping, digits).alias("rank")))


def _with_moves(sums: DataFrame, damping: float, digits: int) -> DataFrame:
    """Rank every host from its sum and tell what its next round sends differently from the last one.

    ``sums`` has node, share and senders (what it received, and from how many ranked hosts), old_rank, out_degree and n_salts.
    Adds rank (null for a host that received nothing), changed, and for hosts whose share differs ``more_share`` and
    ``more_senders``, the differences for each target.
    """
    ranked = sums.withColumn("rank", F.when(F.col("senders") > F.lit(0), _new_rank(F.col("share"), damping, digits)))
    return _moves(ranked.withColumn("changed", ~F.col("old_rank").eqNullSafe(F.col("rank"))))


def _moves(ranked: DataFrame) -> DataFrame:
    """Add ``more_share`` and ``more_senders``: what each target of a host gets more than in the round before."""
    def sent(rank: str) -> Column:
        # One digit less than SHARE_TYPE: a difference of two 38-digit decimals would lose its last decimal.
        return F.coalesce((F.col(rank) / F.col("out_degree")).cast("decimal(37,12)"), F.lit(0).cast("decimal(37,12)"))

    return ranked.select(
        "node", "share", "senders", "rank", "changed", "out_degree", "n_salts",
        (sent("rank") - sent("old_rank")).cast(SHARE_TYPE).alias("more_share"),
        (F.col("rank").isNotNull().cast("long") - F.col("old_rank").isNotNull().cast("long")).alias("more_senders"))


def _differences(table: LinkTable, state: DataFrame) -> DataFrame:
    """(node, share, senders): one row per link of a changed host, with what its target gets more than in the round before.

    ``state`` already holds the salts, so nothing but the bucketed links is joined.
    """
    moved = (state.where(F.col("changed") & F.col("out_degree").isNotNull())
             .select(F.col("node").alias("src"),
                     F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_salts") - F.lit(1))).alias("salt"),
                     F.col("more_share").alias("share"), F.col("more_senders").alias("senders")))
    return (table.links.select("src", "salt", "dst").join(moved.hint("shuffle_hash"), ["src", "salt"])
            .select(F.col("dst").alias("node"), "share", "senders"))


def _next_sums(table: LinkTable, state: DataFrame) -> DataFrame:
    """The sums of the next round: those of ``state`` plus the differences that changed hosts send.

    The sums are exact decimals, so adding differences gives what adding all shares anew would give.
    """
    known = state.select("node", "share", "senders", F.col("rank").alias("old_rank"), "out_degree", "n_salts")
    return (known.unionByName(_differences(table, state), allowMissingColumns=True).groupBy("node")
            .agg(F.sum("share").alias("share"), F.sum("senders").alias("senders"), F.max("old_rank").alias("old_rank"),
                 F.max("out_degree").alias("out_degree"), F.max("n_salts").alias("n_salts")))


def _keep_all(hosts: DataFrame, received: DataFrame, damping: float, digits: int) -> DataFrame:
    """Every host: its received rank, or 1 - damping when it received nothing."""
    return (hosts.join(received, "node", "left")
            .select("node",
                    F.coalesce(F.col("rank"), round_half_up(F.lit(_base(damping)), digits))
                    .alias("rank")))


def _partitions(spark: SparkSession, partitions: int | None) -> int:
    return partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))


def pagerank(spark: SparkSession, edge_rows: DataFrame, rounds: int = 10, damping: float = 0.85,
             digits: int = 2, keep_all_nodes: bool = False, checkpoint_every: int = 5,
             partitions: int | None = None, chunk: int = LINKS_PER_SALT) -> DataFrame:
    """Fixed-round PageRank, ranks rounded half-up to ``digits`` after every round.

    Round 0 ranks every host with an out-link at 1.0.  Each round every ranked
    host sends rank / out-degree to each distinct target; a host receiving
    something gets ``(1 - damping) + damping * sum``.  By default a host that
    receives nothing drops out, and a host without out-links keeps its rank but
    sends nothing.  With ``keep_all_nodes`` every host seen in an edge starts
    at 1.0 and stays, at ``1 - damping`` when it receives nothing.  Ranks are
    not normalised.

    ``partitions`` is the bucket count of the link table (default: the
    session's shuffle partitions) and ``chunk`` the most out-links of one host
    joined in one group.  Returns (node, rank), read from a reliable checkpoint.
    """
    checkpoint_root(spark)
    table = LinkTable(spark, edge_rows, _partitions(spark, partitions), chunk)
    try:
        if keep_all_nodes:
            hosts = table.hosts().checkpoint(eager=True)
            ranks = hosts.select("node", F.lit(1.0).alias("rank"))
        else:
            hosts = None
            ranks = table.ranked_sources()
        for i in range(1, rounds + 1):
            ranks = _received(table, ranks, damping, digits)
            if keep_all_nodes:
                ranks = _keep_all(hosts, ranks, damping, digits)
            if i % checkpoint_every == 0 or i == rounds:
                ranks = ranks.checkpoint(eager=True)
        return ranks.select("node", "rank")
    finally:
        table.release()


def pagerank_until_stable(spark: SparkSession, edge_rows: DataFrame, max_rounds: int = 100,
                          damping: float = 0.85, digits: int = 2,
                          partitions: int | None = None, chunk: int = LINKS_PER_SALT) -> DataFrame:
    """PageRank with dropout, repeated until a round changes no rank and drops no host.

    Returns (node, rank, rounds), ``rounds`` being the number of rounds run
    (at most ``max_rounds``).  A round only follows the links of hosts whose
    rank changed in the round before, and adds the differences to what each
    host received so far.  The number of changed hosts is observed while the
    round's checkpoint is written, so a round is one job; that count is the
    only value brought to the Spark driver.
    """
    checkpoint_root(spark)
    table = LinkTable(spark, edge_rows, _partitions(spark, partitions), chunk)
    try:
        nothing = F.lit(0).cast(SHARE_TYPE)
        state = _moves(table.sources.select(
            "*", nothing.alias("share"), F.lit(0).cast("long").alias("senders"), F.lit(1.0).alias("rank"),
            F.lit(None).cast("double").alias("old_rank"), F.lit(True).alias("changed")))
        done = 0
        for i in range(1, max_rounds + 1):
            changes = Observation(f"pagerank_round_{i}")
            state = (_with_moves(_next_sums(table, state), damping, digits)
                     .observe(changes, F.count_if(F.col("changed")).alias("changed"))
                     .checkpoint(eager=True))
            done = i
            if changes.get["changed"] == 0:
                break
        ranks = state.where(F.col("rank").isNotNull())
        return ranks.select("node", "rank", F.lit(done).cast("int").alias("rounds"))
    finally:
        table.release()
