"""Every job with a SQL statement of its result, compared with DuckDB on the test tables."""

import pytest

from quarry.plans import calls, links, people, sales, scores, text
from tests.oracle import assert_same_rows, duckdb_rows, spark_rows

CASES = {
    "product_revenue": (sales.product_revenue, sales.PRODUCT_REVENUE_SQL),
    "peak_concurrent_calls": (calls.peak_concurrent_calls, calls.PEAK_CONCURRENT_CALLS_SQL),
    "products_bought_together": (sales.products_bought_together, sales.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "customer_value_scores": (sales.customer_value_scores, sales.CUSTOMER_VALUE_SCORES_SQL),
    "daily_sales_report": (sales.daily_sales_report, sales.DAILY_SALES_REPORT_SQL),
    "caller_travel_flows": (calls.caller_travel_flows, calls.CALLER_TRAVEL_FLOWS_SQL),
    "document_keywords": (text.document_keywords, text.DOCUMENT_KEYWORDS_SQL),
    "call_log_cleanup": (calls.call_log_cleanup, calls.CALL_LOG_CLEANUP_SQL),
    "region_call_length_test": (calls.region_call_length_test, calls.REGION_CALL_LENGTH_TEST_SQL),
    "category_name_revenue": (sales.category_name_revenue, sales.CATEGORY_NAME_REVENUE_SQL),
    "top_products_per_category": (sales.top_products_per_category, sales.TOP_PRODUCTS_PER_CATEGORY_SQL),
    "top_products_by_name_sql": (sales.top_products_by_name_sql, sales.TOP_PRODUCT_NAMES_SQL),
    "order_items_validation": (sales.order_items_validation, sales.ORDER_ITEMS_VALIDATION_SQL),
    "top_callers_per_region": (calls.top_callers_per_region, calls.TOP_CALLERS_PER_REGION_SQL),
    "caller_region_duration": (calls.caller_region_duration, calls.CALLER_REGION_DURATION_SQL),
    "call_log_validation": (calls.call_log_validation, calls.CALL_LOG_VALIDATION_SQL),
    "match_rate": (calls.match_rate, calls.MATCH_RATE_SQL),
    "call_log_csv_export": (calls.call_log_csv_export, calls.CALL_LOG_SQL),
    "word_count": (text.word_count, text.WORD_COUNT_SQL),
    "contains_union": (text.contains_union, text.CONTAINS_UNION_SQL),
    "top_words": (text.top_words, text.TOP_WORDS_SQL),
    "top_words_per_language": (text.top_words_per_language, text.TOP_WORDS_PER_LANGUAGE_SQL),
    "edge_list_parse": (links.edge_list_parse, links.EDGE_LIST_PARSE_SQL),
    "edge_adjacency": (links.edge_adjacency, links.EDGE_ADJACENCY_SQL),
    "pagerank": (links.pagerank, links.PAGERANK_SQL),
    "pagerank_keep_all_nodes": (links.pagerank_keep_all_nodes, links.PAGERANK_KEEP_ALL_NODES_SQL),
    "top_ranked_hosts": (links.top_ranked_hosts, links.TOP_RANKED_HOSTS_SQL),
    "score_frequency_table": (scores.score_frequency_table, scores.SCORE_FREQUENCY_TABLE_SQL),
    "score_moments": (scores.score_moments, scores.SCORE_MOMENTS_SQL),
    "normal_expected_frequencies": (scores.normal_expected_frequencies,
                                    scores.NORMAL_EXPECTED_FREQUENCIES_SQL),
    "students_validation": (scores.students_validation, scores.STUDENTS_VALIDATION_SQL),
    "people_age_between_sql": (people.people_age_between_sql, people.PEOPLE_AGE_BETWEEN_SQL),
    "people_accounts_join": (people.people_accounts_join, people.PEOPLE_ACCOUNTS_JOIN_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_sf001(spark, sf001, name):
    job, sql = CASES[name]
    assert_same_rows(spark_rows(job(spark, sf001)), duckdb_rows(sf001, sql))


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_odd(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same_rows(spark_rows(job(spark, odd_dir)), duckdb_rows(odd_dir, sql))
