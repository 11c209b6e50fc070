"""Which new links would raise the PageRank of a host most.

A link from S adds to the target host H and thins out what S sends to the others, and some of that returns to S.  Ranking
the whole graph again for every S is out of the question, so the gain is worked out from quantities that are the
same for all of them, all carried along the links in the same rounds:

* the ``rank`` of every host as it is,
* the ``pull`` of every host: the part of a unit of rank that arrives at H some rounds later,
* the ``echo`` of H: the part of a unit of H's rank that arrives at every host some rounds later.

Only what S sends and gets back itself is missing then.  It lies between zero and a bound that follows from the links to S, which
gives a lowest and a highest gain.  Sources that can still be among the best are followed link by link to make their gain exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.graph import LinkTable
from quarry.operators.ranking import top_k
from quarry.session import materialize

#: Gains are compared after rounding to this many decimals.
DIGITS = 6


def _spread(table: LinkTable, amounts: DataFrame, *names: str) -> DataFrame:
    """Send the columns ``names`` of every ``node`` along its links and add them up per receiving ``node``."""
    sent = amounts.join(table.salts, "node").select(
        F.col("node").alias("src"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_salts") - 1)).alias("salt"), *names)
    return (table.links.join(sent.hint("shuffle_hash"), ["src", "salt"])
            .groupBy(F.col("dst").alias("node")).agg(*[F.sum(name).alias(name) for name in names]))


def _histories(outgoing: LinkTable, incoming: LinkTable, host: str, rounds: int, damping: float) -> DataFrame:
    """(node, degree, inflow, ranks, pulls, echoes): the three quantities of every host after 0 to ``rounds`` rounds.

    ``inflow`` is the largest part of its rank that any one host sends to ``node``.
    """
    degrees = outgoing.links.groupBy(F.col("src").alias("node")).agg(F.first("out_degree").alias("degree"))
    inflow = outgoing.links.groupBy(F.col("dst").alias("node")).agg(F.max(1 / F.col("out_degree")).alias("inflow"))
    hosts = materialize(outgoing.hosts().join(degrees, "node", "left").join(inflow, "node", "left")
                        .na.fill(0, ["degree", "inflow"]))
    is_host = (F.col("node") == F.lit(host)).cast("double")
    now = hosts.select("node", "degree", F.lit(1.0).alias("rank"), is_host.alias("pull"), is_host.alias("echo"))
    steps = [now.withColumn("round", F.lit(0))]
    for number in range(1, rounds + 1):
        shares = now.where("degree > 0").select(
            "node", (F.col("rank") / F.col("degree")).alias("rank"), (F.col("echo") / F.col("degree")).alias("echo"))
        forward = _spread(outgoing, shares, "rank", "echo").withColumn("pull", F.lit(0.0))
        backward = _spread(incoming, now.where("pull > 0").select("node", "pull"), "pull").select(
            "node", F.lit(0.0).alias("rank"), F.lit(0.0).alias("echo"), "pull")
        received = forward.unionByName(backward).groupBy("node").agg(*[F.sum(c).alias(c) for c in ("rank", "echo", "pull")])
        now = materialize(hosts.select("node", "degree").join(received, "node", "left").na.fill(0.0).select(
            "node", "degree", (F.lit(round(1 - damping, 12)) + damping * F.col("rank")).alias("rank"),
            F.when(F.col("degree") > 0, damping * F.col("pull") / F.col("degree")).otherwise(0.0).alias("pull"),
            (damping * F.col("echo")).alias("echo")))
        steps.append(now.withColumn("round", F.lit(number)))
    history = steps[0]
    for step in steps[1:]:
        history = history.unionByName(step)

    def by_round(name: str) -> Column:
        return F.array(*[F.max(F.when(F.col("round") == k, F.col(name))) for k in range(rounds + 1)])

    return hosts.join(history.groupBy("node").agg(
        by_round("rank").alias("ranks"), by_round("pull").alias("pulls"), by_round("echo").alias("echoes")), "node")


def _convolve(kernel: Column, series: Column, at: Column) -> Column:
    """Sum of kernel[at - 1 - u] * series[u] over all u below ``at``."""
    return F.aggregate(F.sequence(F.lit(0), at - 1), F.lit(0.0), lambda total, u: total + F.get(kernel, at - 1 - u) * F.get(series, u))


def _changed_ranks(ranks: Column, returned: Column, rounds: int, lost: Column | None = None) -> Column:
    """Ranks of S after 0 to ``rounds`` - 1 rounds with the new link, where ``returned`` says which part comes back after each.

    ``lost`` (optional) is taken off in each round.
    """
    def add(done: Column, number: Column) -> Column:
        after = F.get(ranks, number) + F.when(number > 0, _convolve(returned, done, number)).otherwise(0.0)
        return F.concat(done, F.array(after if lost is None else F.greatest(F.lit(0.0), after - F.get(lost, number))))

    return F.aggregate(F.sequence(F.lit(0), F.lit(rounds - 1)), F.array().cast("array<double>"), add)


def _gain_bounds(sources: DataFrame, rounds: int, damping: float) -> DataFrame:
    """Adds ``lowest`` and ``highest``, between which the gain of each source lies."""
    links = F.col("degree") + 1
    numbers = F.sequence(F.lit(0), F.lit(rounds - 1))
    # What one unit of S's rank changes at H, and at S itself, after each number of rounds.
    effect = F.transform(numbers, lambda k: (damping * F.get("host_pulls", k) - F.get("pulls", k + 1)) / links)
    gained = F.transform(numbers, lambda k: damping * F.get("echoes", k) / links)
    # At most this part of S's rank comes back to S over its own links.
    own = F.transform(numbers, lambda k: F.when(F.col("degree") > 0, F.pow(F.lit(damping), k + 1) * F.col("inflow") / links).otherwise(0.0))
    bounded = (sources.withColumns({"effect": effect, "gained": gained, "own": own})
               .withColumn("high", _changed_ranks(F.col("ranks"), F.col("gained"), rounds))
               .withColumn("lost", F.transform(numbers, lambda t: F.when(t > 0, _convolve(F.col("own"), F.col("high"), t)).otherwise(0.0)))
               .withColumn("low", _changed_ranks(F.col("ranks"), F.col("gained"), rounds, F.col("lost"))))

    def total(raising: str, lowering: str) -> Column:
        return F.aggregate(numbers, F.lit(0.0), lambda s, t: s + F.get("effect", rounds - 1 - t) * F.when(
            F.get("effect", rounds - 1 - t) > 0, F.get(raising, t)).otherwise(F.get(lowering, t)))

    return bounded.withColumns({"lowest": total("low", "high"), "highest": total("high", "low")})


def _returns(outgoing: LinkTable, sources: DataFrame, rounds: int, damping: float) -> DataFrame:
    """(node, round, part): the part of a unit of rank that is back at each of ``sources`` after 1 to ``rounds`` - 1 rounds."""
    links = outgoing.links.select("src", "dst", "out_degree")
    walks = sources.select(F.col("node").alias("origin"), F.col("node").alias("src"), F.lit(1.0).alias("part"))
    found = None
    for number in range(1, rounds):
        walks = materialize(walks.join(links, "src").groupBy("origin", "dst").agg(
            F.sum(damping * F.col("part") / F.col("out_degree")).alias("part")).withColumnRenamed("dst", "src"))
        back = walks.where("src = origin").select(F.col("origin").alias("node"), F.lit(number).alias("round"), "part")
        found = back if found is None else found.union(back)
    return found


def best_new_links(spark: SparkSession, edge_rows: DataFrame, host: str, n: int = 20, rounds: int = 10, damping: float = 0.85,
                   partitions: int | None = None) -> DataFrame:
    """(source, gain, rank): the ``n`` hosts whose new link to ``host`` would raise its PageRank most, best first.

    Every host starts at 1.0 and gets ``1 - damping`` plus what others send it in each of ``rounds`` (at least 2), unrounded;
    repeated links count once.  Hosts that already link to ``host`` are left out, hosts without links are not.
    ``gain`` is rounded to 6 decimals, ties go to the smaller name.  A ``host`` that no link names gives no rows.

    The rounds read all links twice each and move one row per host.  Only sources whose highest possible gain reaches the
    ``n``-th best certain one are followed over their own links; that step grows with their number times the hosts they reach.
    """
    buckets = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    outgoing = LinkTable(spark, edge_rows, buckets)
    incoming = LinkTable(spark, outgoing.links.select(F.col("dst").alias("src"), F.col("src").alias("dst")), buckets)
    try:
        hosts = materialize(_histories(outgoing, incoming, host, rounds, damping))
        target = hosts.where(F.col("node") == F.lit(host)).select(F.col("pulls").alias("host_pulls"))
        linked = outgoing.links.where(F.col("dst") == F.lit(host)).select(F.col("src").alias("node"))
        sources = (hosts.where(F.col("node") != F.lit(host)).join(linked, "node", "left_anti")
                   .crossJoin(F.broadcast(target)))  # One row, or none for an unknown host.
        bounded = materialize(_gain_bounds(sources, rounds, damping).select(
            "node", "degree", "ranks", "gained", "effect", "lowest", "highest"))
        certain = bounded.orderBy(F.col("lowest").desc()).limit(n).agg(
            F.when(F.count(F.lit(1)) == n, F.min("lowest")).alias("certain"))
        # Twice the last decimal: gains that differ by less can be equal once they are rounded.
        chosen = materialize(bounded.crossJoin(F.broadcast(certain)).where(
            F.col("certain").isNull() | (F.col("highest") >= F.col("certain") - 2 * 10.0 ** -DIGITS)))
        open_sources = chosen.where(F.col("highest") - F.col("lowest") > 1e-12)
        returns = _returns(outgoing, open_sources, rounds, damping).groupBy("node").agg(
            F.map_from_entries(F.collect_list(F.struct("round", "part"))).alias("parts"))
        back = F.transform(F.sequence(F.lit(0), F.lit(rounds - 1)), lambda k: F.get("gained", k) - F.coalesce(
            F.try_element_at("parts", k + 1), F.lit(0.0)) / (F.col("degree") + 1))
        exact = (chosen.join(returns, "node", "left").withColumn("back", back)
                 .withColumn("changed", _changed_ranks(F.col("ranks"), F.col("back"), rounds))
                 .select(F.col("node").alias("source"),
                         F.round(_convolve(F.col("effect"), F.col("changed"), F.lit(rounds)), DIGITS).alias("gain")))
        return materialize(top_k(exact, [F.col("gain").desc(), F.col("source")], n, "rank"))
    finally:
        incoming.release()
        outgoing.release()
