"""Link-graph jobs over ``link_lines``: edge parsing, adjacency and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph, outreach, reach
from quarry.operators.ranking import top_k
from quarry.session import scratch_dir
from quarry.sources import read_table, read_text, write_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "link_lines")


def read_link_file(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a link text file (or a folder of them), one row per line in ``value``."""
    return read_text(spark, path)


def set_aside_malformed(spark: SparkSession, lines: DataFrame, quarantine: str | None = None) -> str:
    """Write lines with fewer than two fields to ``quarantine`` (or a fresh folder); return its path.

    This is a filter-only pass over the lines: only the malformed lines are
    written, so it stays small however large the link file is.
    """
    target = quarantine or scratch_dir(spark, "link-quarantine")
    write_table(graph.malformed_lines(lines), target)
    return target


def edge_list_parse(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """(src, dst) per well-formed link line; lines with fewer than two fields go to a quarantine.

    The quarantine (``quarantine``, or a fresh folder under the checkpoint
    root) is written as Parquet; the edge rows are returned lazily.
    """
    lines = _lines(spark, data_dir)
    set_aside_malformed(spark, lines, quarantine)
    return graph.edges(lines)


def edge_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct outgoing links of each host: sorted targets and out-degree."""
    return graph.adjacency(graph.edges(_lines(spark, data_dir)))


def pagerank_over_lines(spark: SparkSession, lines: DataFrame, rounds: int = 10,
                        quarantine: str | None = None, **options) -> DataFrame:
    """PageRank over link lines: malformed lines are set aside, the rest ranked.

    ``options`` go to :func:`quarry.operators.graph.pagerank` (damping,
    digits, keep_all_nodes, checkpoint_every, partitions).
    """
    set_aside_malformed(spark, lines, quarantine)
    return graph.pagerank(spark, graph.edges(lines), rounds=rounds, **options)


def link_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of hosts that hang together through links in either direction."""
    return graph.clusters(graph.edges(_lines(spark, data_dir)))


def host_reach(spark: SparkSession, data_dir: str, within: int = 3) -> DataFrame:
    """About how many other hosts lie within ``within`` links of each host."""
    return reach.hosts_within(graph.edges(_lines(spark, data_dir)), within)


def host_authority_gain(spark: SparkSession, data_dir: str, host: str = "hub-00.portal.example", n: int = 20) -> DataFrame:
    """The ``n`` hosts whose new link to ``host`` would raise its PageRank most, as a list of sites to ask for a link."""
    return outreach.best_new_links(spark, graph.edges(_lines(spark, data_dir)), host, n)


def pagerank(spark: SparkSession, data_dir: str, rounds: int = 10,
             quarantine: str | None = None) -> DataFrame:
    """Ten rounds of PageRank with per-round rounding; hosts receiving nothing drop out."""
    return pagerank_over_lines(spark, _lines(spark, data_dir), rounds, quarantine)


def pagerank_file(spark: SparkSession, path: str, rounds: int = 10,
                  quarantine: str | None = None) -> DataFrame:
    """:func:`pagerank` over a link text file read as lines."""
    return pagerank_over_lines(spark, read_link_file(spark, path), rounds, quarantine)


def top_ranked_hosts(spark: SparkSession, data_dir: str, k: int = 10,
                     quarantine: str | None = None) -> DataFrame:
    """The ``k`` hosts with the highest ten-round PageRank; ties go to the smaller host name."""
    ranks = pagerank(spark, data_dir, quarantine=quarantine)
    return top_k(ranks, [F.col("rank").desc(), F.col("node").asc()], k)


def pagerank_keep_all_nodes(spark: SparkSession, data_dir: str, rounds: int = 10,
                            quarantine: str | None = None) -> DataFrame:
    """Ten rounds of PageRank where every host in any edge keeps a rank."""
    return pagerank_over_lines(spark, _lines(spark, data_dir), rounds, quarantine,
                               keep_all_nodes=True)


def pagerank_until_stable(spark: SparkSession, data_dir: str, max_rounds: int = 100,
                          quarantine: str | None = None) -> DataFrame:
    """PageRank with dropout repeated until a round changes nothing (at most ``max_rounds``)."""
    lines = _lines(spark, data_dir)
    set_aside_malformed(spark, lines, quarantine)
    return graph.pagerank_until_stable(spark, graph.edges(lines), max_rounds=max_rounds)


# Token split on runs of the six ASCII whitespace characters, empty tokens removed.
_EDGES_SQL = r"""
edges_raw AS (
  SELECT list_filter(regexp_split_to_array(value, '[ \t\n\v\f\r]+'), lambda t: t <> '') AS parts
  FROM link_lines
)"""

EDGE_LIST_PARSE_SQL = "WITH" + _EDGES_SQL + """
SELECT parts[1] AS src, parts[2] AS dst FROM edges_raw WHERE len(parts) >= 2
"""

EDGE_ADJACENCY_SQL = "WITH" + _EDGES_SQL + """,
edges AS (SELECT DISTINCT parts[1] AS src, parts[2] AS dst FROM edges_raw WHERE len(parts) >= 2)
SELECT src, list_sort(list(dst)) AS targets, CAST(COUNT(*) AS BIGINT) AS out_degree
FROM edges GROUP BY src
"""


def _pagerank_sql(rounds: int, keep_all: bool) -> str:
    """DuckDB statement for fixed-round PageRank, one CTE per round."""
    parts = ["WITH" + _EDGES_SQL + """,
edges AS (SELECT DISTINCT parts[1] AS src, parts[2] AS dst FROM edges_raw WHERE len(parts) >= 2),
links AS (SELECT e.src, e.dst, d.deg FROM edges e
          JOIN (SELECT src, COUNT(*) AS deg FROM edges GROUP BY src) d ON e.src = d.src),
nodes AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges)"""]
    if keep_all:
        parts.append(",\nr0 AS (SELECT node, 1.0::DOUBLE AS rank FROM nodes)")
    else:
        parts.append(",\nr0 AS (SELECT DISTINCT src AS node, 1.0::DOUBLE AS rank FROM edges)")
    for i in range(1, rounds + 1):
        received = (f"SELECT l.dst AS node, SUM(CAST(floor(r.rank / l.deg * 1e12 + 0.5) AS DECIMAL(28,0))) AS units "
                    f"FROM links l JOIN r{i - 1} r ON l.src = r.node GROUP BY l.dst")
        value = "floor((0.15::DOUBLE + 0.85::DOUBLE * (CAST(s.units AS DOUBLE) / 1e12)) * 100 + 0.5) / 100"
        if keep_all:
            parts.append(f",\nr{i} AS (SELECT n.node, COALESCE({value}, 0.15::DOUBLE) AS rank "
                         f"FROM nodes n LEFT JOIN ({received}) s ON n.node = s.node)")
        else:
            parts.append(f",\nr{i} AS (SELECT s.node, {value} AS rank FROM ({received}) s)")
    parts.append(f"\nSELECT node, rank FROM r{rounds}\n")
    return "".join(parts)


PAGERANK_SQL = _pagerank_sql(10, keep_all=False)
PAGERANK_KEEP_ALL_NODES_SQL = _pagerank_sql(10, keep_all=True)

TOP_RANKED_HOSTS_SQL = ("SELECT node, rank, CAST(ROW_NUMBER() OVER (ORDER BY rank DESC, node) AS INTEGER) "
                        "AS position FROM (" + PAGERANK_SQL + ") ranks QUALIFY position <= 10\n")
