"""Input tables stored as one Parquet folder or file per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarry import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    The declared schema (from :mod:`quarry.schemas` unless given) fixes column
    types, so jobs never depend on inference; Parquet still prunes columns and
    takes pushed filters.
    """
    declared = schema if schema is not None else schemas.TABLES.get(name)
    reader = spark.read
    if declared is not None:
        reader = reader.schema(declared)
    return reader.parquet(table_path(data_dir, name))


def read_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the schema stored in its Parquet footers.

    No inference pass is needed: Parquet files carry their own schema.
    """
    return spark.read.parquet(table_path(data_dir, name))
