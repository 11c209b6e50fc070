import pytest

from quarry.operators import stats
from quarry.plans import calls, scores
from tests.bruteforce import chi_square_sf_series, normality
from tests.oracle import duckdb_rows


def test_frequency_table_sorted_and_bounded(spark):
    df = spark.createDataFrame([(0.9,), (1.0,), (1.0,), (10.0,), (10.1,), (None,), (5.04,), (5.0,)], "score double")
    got = [tuple(r) for r in stats.frequency_table(df).collect()]
    assert got == [(1.0, 2), (5.0, 1), (5.04, 1), (10.0, 1)]


def test_moments_rounded(spark):
    df = spark.createDataFrame([(0.9,), (1.0,), (1.0,), (10.0,), (10.1,), (None,)], "score double")
    bins = stats.bins_in_range(stats.value_counts(df, "score"))
    row = stats.weighted_moments(bins).first()
    assert (row["mean"], row["variance"], row["n"]) == (4.0, 18.0, 3)


def test_empty_and_single_value_give_null_statistic(spark):
    empty = spark.createDataFrame([(None,), (11.0,)], "score double")
    row = stats.normality_test(empty).first()
    assert row["statistic"] is None and row["p_value"] is None and row["bins"] == 0 and row["size"] == 2
    single = spark.createDataFrame([(5.0,), (5.0,)], "score double")
    row = stats.normality_test(single).first()
    assert row["statistic"] is None and row["p_value"] is None and row["variance"] == 0.0


def test_chi_square_gof_uniform_example(spark):
    df = spark.createDataFrame([(10, 1.0), (20, 1.0), (30, 1.0)], "observed long, expected double")
    # expected 1,1,1 rescaled is not applied by the plain test: use counts against 20 each
    df = spark.createDataFrame([(10, 20.0), (20, 20.0), (30, 20.0)], "observed long, expected double")
    row = stats.chi_square_gof(df).first()
    assert row["statistic"] == pytest.approx(10.0)
    assert row["degrees_of_freedom"] == 2
    assert row["p_value"] == pytest.approx(0.006737947, rel=1e-6)


def test_zero_expectation_gives_infinite_statistic(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 3.0)], "observed long, expected double")
    row = stats.chi_square_gof(df).first()
    assert row["statistic"] == float("inf") and row["p_value"] == 0.0


@pytest.mark.parametrize("ddof", [0, 2])
def test_normality_matches_pandas(spark, sf001, ddof):
    pdf = spark.read.parquet(f"{sf001}/students.parquet").toPandas()
    expected = normality(pdf["score"], ddof)
    job = scores.normality_test if ddof == 0 else scores.normality_test_ddof
    row = job(spark, sf001).first()
    for key in ("degrees_of_freedom", "bins", "mean", "variance", "size"):
        assert row[key] == expected[key], key
    assert row["statistic"] == pytest.approx(expected["statistic"], rel=1e-9)
    assert row["p_value"] == pytest.approx(
        chi_square_sf_series(expected["statistic"], expected["degrees_of_freedom"]), abs=1e-9)


def test_region_uniformity_matches_sql(spark, sf001):
    row = calls.region_uniformity_chi_square(spark, sf001).first()
    stat, dof, bins = duckdb_rows(sf001, calls.REGION_UNIFORMITY_STATISTIC_SQL)[0]
    assert (row["degrees_of_freedom"], row["bins"]) == (dof, bins)
    assert row["statistic"] == pytest.approx(stat, rel=1e-9)
    assert row["p_value"] == pytest.approx(chi_square_sf_series(stat, dof), abs=1e-9)


def test_uniformity_needs_two_bins(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "region string")
    row = stats.uniformity_chi_square(df, "region").first()
    assert row["statistic"] is None and row["p_value"] is None and row["bins"] == 1


def test_quantiles_within_rank_error(spark, sf001):
    pdf = spark.read.parquet(f"{sf001}/students.parquet").toPandas()
    values = pdf["score"].dropna().sort_values().to_numpy()
    n = len(values)
    got = scores.approx_score_quantiles(spark, sf001).collect()
    assert [r["probability"] for r in got] == list(scores.QUANTILE_PROBABILITIES)
    for r in got:
        p, v = r["probability"], r["score"]
        assert v in set(values)
        below = (values < v).sum()
        at_or_below = (values <= v).sum()
        assert below <= p * n + 0.001 * n and at_or_below >= p * n - 0.001 * n


def test_match_rate_nulls_and_empty(spark):
    df = spark.createDataFrame([(700,), (None,), (10,), (600,)], "duration int")
    from pyspark.sql import functions as F
    row = stats.match_rate(df, F.col("duration") >= 600).first()
    assert tuple(row) == (2, 4, 0.5)
    row = stats.match_rate(df.limit(0), F.col("duration") >= 600).first()
    assert tuple(row) == (0, 0, None)


def test_degrees_of_freedom_count_observed_bins_only(spark):
    # Five distinct scores with a gap between them: bins are the observed values only.
    values = [2.0] * 3 + [4.0] * 7 + [5.0] * 9 + [6.0] * 6 + [9.0] * 2
    df = spark.createDataFrame([(v,) for v in values], "score double")
    plain = stats.normality_test(df).first()
    assert plain["bins"] == 5 and plain["degrees_of_freedom"] == 4
    fitted = stats.normality_test(df, ddof=2).first()
    assert fitted["degrees_of_freedom"] == 2 and fitted["statistic"] == plain["statistic"]


def test_age_ending_in_a_line_break_is_bad(spark):
    from quarry.operators.validation import check_students

    # Made-up record with a deliberately broken age.
    df = spark.createDataFrame([("s1", "A", "B", "12\n", 5.0), ("s2", "A", "B", " 12 ", 5.0)],
                               "student_id string, first_name string, last_name string, age string, score double")
    assert {r.student_id: r.reasons for r in check_students(df).collect()} == {"s1": ["bad_age"], "s2": []}
