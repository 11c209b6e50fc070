import pytest

from quarry import cli
from quarry.plans import calls
from tests.oracle import assert_same_rows, spark_rows


def test_arguments():
    args = cli.parse_args(["pagerank", "/in", "/out", "--format", "csv"])
    assert (args.job, args.data_dir, args.output, args.format, args.mode, args.master) == (
        "pagerank", "/in", "/out", "csv", "errorifexists", None)
    with pytest.raises(SystemExit):
        cli.parse_args(["no_such_job", "/in", "/out"])


def test_run_writes_the_job_result(spark, sf0001, tmp_dir):
    out = f"{tmp_dir}/top"
    cli.run(spark, "top_callers_per_region", sf0001, out)
    assert_same_rows(spark_rows(spark.read.parquet(out)),
                     spark_rows(calls.top_callers_per_region(spark, sf0001)))
    with pytest.raises(Exception):
        cli.run(spark, "top_callers_per_region", sf0001, out)


def test_top_option_reaches_the_job(spark, sf0001, tmp_dir):
    cli.run(spark, "top_callers_per_region", sf0001, f"{tmp_dir}/top2", top=2)
    ranks = {r["rank"] for r in spark.read.parquet(f"{tmp_dir}/top2").collect()}
    assert ranks == {1, 2}
    cli.run(spark, "top_words", sf0001, f"{tmp_dir}/words3", top=3)
    assert spark.read.parquet(f"{tmp_dir}/words3").count() == 3
    with pytest.raises(ValueError):
        cli.run(spark, "word_count", sf0001, f"{tmp_dir}/none", top=3)
