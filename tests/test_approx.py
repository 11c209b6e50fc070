from pyspark.sql import functions as F

from quarry.operators import calls as call_ops
from quarry.functions.sketches import approx_distinct_per_group
from quarry.operators import words
from quarry.plans import calls, text


def test_distinct_words_within_two_percent(spark, sf001):
    exact = words.words(spark.read.parquet(f"{sf001}/word_lines.parquet")).distinct().count()
    est = text.approx_distinct_words(spark, sf001).first()["distinct_words"]
    assert abs(est - exact) <= 0.02 * exact


def test_distinct_callers_within_two_percent(spark, sf001):
    df = spark.read.parquet(f"{sf001}/call_log.parquet")
    exact = {r[0]: r[1] for r in df.groupBy("region").agg(F.countDistinct("from")).collect()}
    got = {r[0]: r[1] for r in calls.approx_distinct_callers_per_region(spark, sf001).collect()}
    assert set(got) == set(exact)
    for region, n in exact.items():
        assert abs(got[region] - n) <= 0.02 * n


def _check_top_callers(spark, calls_df, approx_df, n=5):
    totals = call_ops.caller_region_duration(calls_df).toPandas()
    region_total = calls_df.groupBy("region").agg(F.sum("duration").alias("t")).toPandas()
    t_of = {r.region: (r.t or 0) for r in region_total.itertuples()}
    got = approx_df.toPandas()
    for region, group in got.groupby("region", dropna=False):
        truth = totals[totals["region"].isna()] if region is None or region != region else totals[totals["region"] == region]
        true_sums = truth.set_index("from")["sum_duration"]
        t = abs(t_of.get(region if region == region else None, 0) or 0)
        nth = true_sums.sort_values(ascending=False).iloc[min(n, len(true_sums)) - 1]
        assert list(group.sort_values("rank")["rank"]) == list(range(1, len(group) + 1))
        assert len(group) == min(n, len(true_sums))
        for row in group.itertuples():
            true = true_sums[row._1] if hasattr(row, "_1") else true_sums[row[1]]
            assert abs(row.sum_duration - true) <= 0.001 * t
            assert true >= nth - 0.002 * t


def test_approx_top_callers_bounds(spark, sf001):
    df = spark.read.parquet(f"{sf001}/call_log.parquet")
    _check_top_callers(spark, df, calls.approx_top_callers_per_region(spark, sf001))


def test_distinct_counts_on_odd_rows(spark, odd_dir):
    df = spark.read.parquet(f"{odd_dir}/call_log.parquet")
    exact = {r[0]: r[1] for r in df.groupBy("region").agg(F.countDistinct("from")).collect()}
    got = {r[0]: r[1] for r in calls.approx_distinct_callers_per_region(spark, odd_dir).collect()}
    assert set(got) == set(exact)
    for region, n in exact.items():
        assert abs(got[region] - n) <= 0.02 * n
    lines = spark.read.parquet(f"{odd_dir}/word_lines.parquet")
    exact_words = words.words(lines).distinct().count()
    est = text.approx_distinct_words(spark, odd_dir).first()["distinct_words"]
    assert abs(est - exact_words) <= 0.02 * exact_words


def test_empty_callers_count(spark):
    df = spark.createDataFrame([("north", c) for c in ["", "a", "b", "a", None]], "region string, `from` string")
    assert approx_distinct_per_group(df, "region", "from", "callers").first()["callers"] == 3
