"""Every batch job runs inside the JVM except the one documented Python step."""

import re

import pytest

from quarry.plans import calls, links, people, sales, scores, text

PYTHON_NODES = re.compile(r"EvalPython|MapInPandas|MapInArrow|InPandas|PythonUDF")

JOBS = {
    "top_products_per_category": sales.top_products_per_category,
    "top_products_by_name_sql": sales.top_products_by_name_sql,
    "product_revenue": sales.product_revenue,
    "category_name_revenue": sales.category_name_revenue,
    "order_items_validation": sales.order_items_validation,
    "top_callers_per_region": calls.top_callers_per_region,
    "caller_region_duration": calls.caller_region_duration,
    "call_log_validation": calls.call_log_validation,
    "region_uniformity_chi_square": calls.region_uniformity_chi_square,
    "match_rate": calls.match_rate,
    "approx_top_callers_per_region": calls.approx_top_callers_per_region,
    "approx_distinct_callers_per_region": calls.approx_distinct_callers_per_region,
    "word_count": text.word_count,
    "top_words": text.top_words,
    "top_words_per_language": text.top_words_per_language,
    "contains_union": text.contains_union,
    "approx_distinct_words": text.approx_distinct_words,
    "edge_list_parse": links.edge_list_parse,
    "edge_adjacency": links.edge_adjacency,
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


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_python_only_where_documented(spark, sf0001, name):
    uses_python = bool(PYTHON_NODES.search(_plan(JOBS[name](spark, sf0001))))
    assert not uses_python


def test_scans_prune_columns_and_push_filters(spark, sf0001):
    plan = _plan(calls.match_rate(spark, sf0001))
    assert "ReadSchema: struct<duration:int>" in plan
    plan = _plan(people.people_age_between_sql(spark, sf0001))
    assert "PushedFilters: [IsNotNull(age), GreaterThanOrEqual(age,13), LessThanOrEqual(age,20)]" in plan
