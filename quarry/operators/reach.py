"""How many hosts lie within a few links of each host.

Every host holds one sketch of the hosts it reaches.  A round merges the sketches of the hosts it links to, so reach grows by one
link a round while a host stays one row of bounded size, however many hosts it reaches.

Sketches are far larger than links, so linking hosts are dealt into groups, and a sketch is sent once to each group that needs
it, with the list of the hosts there that link to it.  Hosts with very many links are spread over several groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize

#: Sketches of 2^13 buckets estimate with a standard error of about 1%; sets of a few hundred hosts are almost exact.
REACH_LG_K = 13
#: One task merges the sketches of about so many links; a full sketch takes 8 KB.
LINKS_PER_GROUP = 100_000


def _sketch(host: str, lg_k: int) -> Column:
    """Aggregate: sketch of the hosts in a column.  Sketches skip empty strings, so every name gets a fixed character in front."""
    return F.hll_sketch_agg(F.concat(F.lit("="), host), lg_k)


def _other_hosts(sketch: Column) -> Column:
    """Estimated number of hosts in the sketch of a host, which always holds the host itself, without that host."""
    return (F.hll_sketch_estimate(sketch) - 1).cast("long")


def _grouped_links(links: DataFrame, hosts: DataFrame, groups: int, per_group: int) -> DataFrame:
    """(group, dst, cut, linked, others): the hosts of each group that link to ``dst``, by whether any host links to them.

    ``cut`` holds for hosts with more than ``per_group`` links, which are spread over several groups.
    """
    pieces = F.ceil(F.col("n_links") / F.lit(per_group))
    piece = F.pmod(F.xxhash64("dst"), F.greatest(pieces, F.lit(1)))
    return (links.join(hosts, "src")
            .select(F.pmod(F.xxhash64("src", piece), F.lit(groups)).cast("int").alias("group"), "dst",
                    (pieces > 1).alias("cut"), "linked", "src")
            .groupBy("group", "dst", "cut").agg(F.collect_list(F.when(F.col("linked"), F.col("src"))).alias("linked"),
                                                F.collect_list(F.when(~F.col("linked"), F.col("src"))).alias("others")))


def hosts_within(edge_rows: DataFrame, links: int = 3, lg_k: int = REACH_LG_K, per_group: int = LINKS_PER_GROUP) -> DataFrame:
    """(node, hosts): about how many other hosts can be reached from each host by one to ``links`` links.

    The sketch of a host always holds the host itself, which is then taken off, so a host in a circle of links never counts
    itself and a host without links has 0.
    """
    distinct = materialize(edge_rows.select("src", "dst").distinct())
    other = (F.col("src") != F.col("dst"))
    hosts = materialize(distinct.select("src", other.cast("long").alias("out"), F.lit(False).alias("in"))
                        .union(distinct.select("dst", F.lit(0).cast("long"), other))
                        .groupBy("src").agg(F.sum("out").alias("n_links"), (F.max("in") | (F.sum("out") == 0)).alias("linked")))
    # A host without links to others counts as linking to itself, so that it has a sketch too.
    between = distinct.where(other).union(hosts.where("n_links = 0").select("src", F.col("src").alias("dst")))
    reached = between.groupBy("src").agg(F.hll_union(_sketch("dst", lg_k), _sketch("src", lg_k)).alias("sketch"))
    if links == 1:
        return reached.select(F.col("src").alias("node"), _other_hosts(F.col("sketch")).alias("hosts"))

    groups = between.count() // per_group + 1
    grouped = materialize(_grouped_links(between, hosts, groups, per_group))
    merged = F.hll_union(F.hll_union_agg("sketch"), _sketch("src", lg_k)).alias("sketch")

    def sent(sources: Column) -> DataFrame:
        """(group, cut, src, sketch): each link's source with the sketch of its target, which went to the group once."""
        return (grouped.join(reached.withColumnRenamed("src", "dst"), "dst").repartitionById(groups, F.col("group"))
                .select("group", "cut", F.explode(sources).alias("src"), "sketch"))

    for _ in range(links - 2):  # Only hosts that others link to pass their reach on.
        reached = sent(F.col("linked")).groupBy("src").agg(merged)
    # The group has the whole answer for its hosts; only hosts spread over several groups send their sketches on.
    parts = sent(F.concat("linked", "others")).groupBy("group", "cut", "src").agg(merged).select(
        F.col("src").alias("node"), F.when(~F.col("cut"), _other_hosts(F.col("sketch"))).alias("hosts"),
        F.when(F.col("cut"), F.col("sketch")).alias("sketch"))
    return parts.groupBy("node").agg(F.coalesce(F.max("hosts"), _other_hosts(F.hll_union_agg("sketch"))).alias("hosts"))
