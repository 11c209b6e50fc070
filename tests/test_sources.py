import datetime as dt

import pytest
from pyspark.sql.utils import AnalysisException

from quarry import schemas
from quarry.operators.calls import top_callers
from quarry.plans import calls
from quarry.sources import csv_to_parquet, detect_format, read_by_path_format, read_csv, write_table


def _awkward_calls(spark):
    # Made-up call records with values that are easy to lose in a CSV round trip.
    t = dt.datetime(2026, 4, 3, 7, 8, 9, 123456)
    rows = [
        (t, "+999 1", "a,b", 5, "north", '  say "hi"  '),
        (t, "+999 2", "", 0, " south ", "line one\nline two"),
        (None, "+999 3", None, None, None, "carriage\r\nreturn"),
        (t, "+999 4", "ünïcödé", -1, "ŋorth", "tab\there"),
        (t, "+999 4", "ünïcödé", -1, "ŋorth", "tab\there"),
    ]
    return spark.createDataFrame(rows, schemas.CALL_LOG)


def test_csv_export_reads_back_unchanged(spark, tmp_dir):
    df = _awkward_calls(spark).repartition(2)
    back = calls.export_call_log_csv(spark, df, f"{tmp_dir}/calls")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_csv_export_refuses_existing_target_unless_told(spark, tmp_dir):
    df = _awkward_calls(spark)
    calls.export_call_log_csv(spark, df, f"{tmp_dir}/calls")
    with pytest.raises(AnalysisException):
        calls.export_call_log_csv(spark, df, f"{tmp_dir}/calls")
    assert calls.export_call_log_csv(spark, df, f"{tmp_dir}/calls", overwrite=True).count() == 5


def test_multi_line_csv_keeps_records_whole(spark, tmp_dir):
    write_table(_awkward_calls(spark), f"{tmp_dir}/calls", "csv")
    assert read_csv(spark, f"{tmp_dir}/calls", schema=schemas.CALL_LOG).count() == 5


def test_awkward_csv_records_survive_conversion_and_ranking(spark, tmp_dir):
    source = _awkward_calls(spark)
    write_table(source, f"{tmp_dir}/calls", "csv")
    rows = sorted(map(tuple, source.collect()), key=repr)
    for back in (csv_to_parquet(spark, f"{tmp_dir}/calls", f"{tmp_dir}/calls.parquet"),
                 read_by_path_format(spark, f"{tmp_dir}/calls")):
        assert dict(back.dtypes)["duration"] == "int"
        assert sorted(map(tuple, back.collect()), key=repr) == rows
    ranked = calls.top_callers_from_file(spark, f"{tmp_dir}/calls")
    assert sorted(map(tuple, ranked.collect()), key=repr) == sorted(
        map(tuple, top_callers(source).collect()), key=repr)


def test_format_follows_last_path_segment():
    assert detect_format("/x/calls.parquet") == "parquet"
    assert detect_format("/x/calls.PARQUET/") == "parquet"
    assert detect_format("/x/a.parquet.d/calls.csv") == "csv"
    assert detect_format("/x/calls") == "csv"


def test_latest_version_skips_an_uncommitted_write(spark, tmp_dir):
    import os

    from quarry.sources import versioned
    root = f"{tmp_dir}/table"
    df = spark.createDataFrame([(1,)], "x int")
    assert versioned.latest_version(spark, root) is None
    versioned.write_version(df, root, 3)
    versioned.write_version(df, root, 7)
    # A newer version folder without its commit marker, as a crashed write leaves it.
    os.makedirs(versioned.version_path(root, 9))
    assert versioned.latest_version(spark, root) == 7
    assert versioned.committed_versions(spark, root) == [3, 7]


def test_jdbc_reader_splits_by_key_range_without_a_database(spark, monkeypatch):
    # No database runs in the tests: Spark's JDBC reader is replaced by a recorder.
    from pyspark.sql import Row
    from pyspark.sql.readwriter import DataFrameReader

    from quarry.sources import jdbc

    calls = []

    class Bounds:
        def __init__(self, lo, hi):
            self.row = Row(lo=lo, hi=hi)

        def first(self):
            return self.row

    def fake_jdbc(self, url, table, column=None, lowerBound=None, upperBound=None,
                  numPartitions=None, predicates=None, properties=None):
        calls.append((table, column, lowerBound, upperBound, numPartitions))
        if table.startswith("(SELECT MIN(id)"):
            return Bounds(*fake_jdbc.bounds)
        return "table"

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    props = {"user": "reader", "password": "made-up", "driver": "org.example.Driver"}

    fake_jdbc.bounds = (5, 905)
    assert jdbc.read_jdbc(spark, "jdbc:example://db", "accounts", props, "id", 4) == "table"
    assert calls[-1] == ("accounts", "id", 5, 905, 4)
    assert calls[-2][0].startswith("(SELECT MIN(id) AS lo, MAX(id) AS hi FROM accounts)")

    calls.clear()
    jdbc.read_jdbc(spark, "jdbc:example://db", "accounts", props, "id", 8, 1, 1)
    assert calls == [("accounts", "id", 1, 2, 8)]

    calls.clear()
    fake_jdbc.bounds = (None, None)
    jdbc.read_jdbc(spark, "jdbc:example://db", "accounts", props, "id", 4)
    assert calls[-1] == ("accounts", None, None, None, None)


def test_one_large_csv_file_is_read_by_many_tasks(spark, tmp_dir):
    rows = spark.range(20_000).selectExpr("concat('n', id % 7) as `from`", "'north' as region", "cast(id % 50 as int) as duration")
    write_table(rows.coalesce(1), f"{tmp_dir}/calls", "csv")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        whole = read_by_path_format(spark, f"{tmp_dir}/calls")
        split = read_by_path_format(spark, f"{tmp_dir}/calls", multi_line=False)
        assert whole.rdd.getNumPartitions() == 1 and split.rdd.getNumPartitions() > 4
        top = calls.top_callers_from_file(spark, f"{tmp_dir}/calls", multi_line=False).collect()
        assert top == calls.top_callers_from_file(spark, f"{tmp_dir}/calls").collect() and len(top) == 5
        assert csv_to_parquet(spark, f"{tmp_dir}/calls", f"{tmp_dir}/copy.parquet", multi_line=False).count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
