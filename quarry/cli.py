"""Command-line runner: compute one batch job over a data folder and write its result.

    spark-submit --py-files quarry.zip quarry/__main__.py top_products_per_category \
        /data/tables /data/out/top
    python -m quarry pagerank /data/tables /data/out/ranks --master "local[*]" --format csv

The session's master and resources come from ``spark-submit`` (or
``--master``); the session gets the settings of
:func:`quarry.session.build_session`, and everything else, including
``spark.checkpoint.dir`` for the jobs' intermediate tables, comes from the
cluster's configuration.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import calls, links, people, sales, scores, text
from quarry.session import build_session
from quarry.sources import write_table

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "top_products_per_category": sales.top_products_per_category,
    "top_products_by_name_sql": sales.top_products_by_name_sql,
    "product_revenue": sales.product_revenue,
    "category_name_revenue": sales.category_name_revenue,
    "products_bought_together": sales.products_bought_together,
    "customer_value_scores": sales.customer_value_scores,
    "daily_sales_report": sales.daily_sales_report,
    "purchase_sequences": sales.purchase_sequences,
    "product_demand_forecast": sales.product_demand_forecast,
    "order_items_validation": sales.order_items_validation,
    "top_callers_per_region": calls.top_callers_per_region,
    "caller_region_duration": calls.caller_region_duration,
    "call_log_validation": calls.call_log_validation,
    "call_log_cleanup": calls.call_log_cleanup,
    "region_call_length_test": calls.region_call_length_test,
    "peak_concurrent_calls": calls.peak_concurrent_calls,
    "caller_travel_flows": calls.caller_travel_flows,
    "unusual_callers": calls.unusual_callers,
    "region_uniformity_chi_square": calls.region_uniformity_chi_square,
    "match_rate": calls.match_rate,
    "approx_top_callers_per_region": calls.approx_top_callers_per_region,
    "approx_distinct_callers_per_region": calls.approx_distinct_callers_per_region,
    "word_count": text.word_count,
    "top_words": text.top_words,
    "top_words_per_language": text.top_words_per_language,
    "document_keywords": text.document_keywords,
    "contains_union": text.contains_union,
    "approx_distinct_words": text.approx_distinct_words,
    "edge_list_parse": links.edge_list_parse,
    "edge_adjacency": links.edge_adjacency,
    "pagerank": links.pagerank,
    "pagerank_keep_all_nodes": links.pagerank_keep_all_nodes,
    "pagerank_until_stable": links.pagerank_until_stable,
    "top_ranked_hosts": links.top_ranked_hosts,
    "link_clusters": links.link_clusters,
    "host_reach": links.host_reach,
    "host_authority_gain": links.host_authority_gain,
    "score_frequency_table": scores.score_frequency_table,
    "score_moments": scores.score_moments,
    "normal_expected_frequencies": scores.normal_expected_frequencies,
    "normality_test": scores.normality_test,
    "normality_test_ddof": scores.normality_test_ddof,
    "students_validation": scores.students_validation,
    "approx_score_quantiles": scores.approx_score_quantiles,
    "people_age_between_sql": people.people_age_between_sql,
    "people_accounts_join": people.people_accounts_join,
}


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="quarry", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS), help="job to run")
    parser.add_argument("data_dir", help="folder with one Parquet table per input")
    parser.add_argument("output", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--mode", default="errorifexists",
                        choices=["errorifexists", "overwrite", "append", "ignore"],
                        help="what to do when the output folder exists (default: fail)")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    parser.add_argument("--top", type=int, default=None,
                        help="how many rows per group (or in all) a top-N job keeps")
    return parser.parse_args(argv)


def _top_parameter(job: str) -> str | None:
    """The name under which ``job`` takes its row count (``n`` or ``k``), if it has one."""
    names = inspect.signature(JOBS[job]).parameters
    return next((name for name in ("n", "k") if name in names), None)


def run(spark: SparkSession, job: str, data_dir: str, output: str, fmt: str = "parquet",
        mode: str = "errorifexists", top: int | None = None) -> None:
    """Compute ``job`` over ``data_dir`` and write its rows to ``output`` in parallel."""
    options = {}
    if top is not None:
        name = _top_parameter(job)
        if name is None:
            raise ValueError(f"{job} keeps no top rows; --top does not apply")
        options[name] = top
    write_table(JOBS[job](spark, data_dir, **options), output, fmt, mode=mode)


def main(argv: Sequence[str] | None = None) -> int:
    args = parse_args(argv)
    spark = build_session(args.master, f"quarry-{args.job}")
    try:
        run(spark, args.job, args.data_dir, args.output, args.format, args.mode, args.top)
    finally:
        spark.stop()
    return 0
