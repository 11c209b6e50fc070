"""File formats: Parquet, CSV with a header, JSON Lines and plain text.

CSV is written so that it reads back unchanged: nulls as unquoted empty
fields, empty strings as ``""``, surrounding spaces kept and timestamps with
microseconds and a UTC offset.  The reader's null marker is a NUL character
rather than the empty string: Spark's CSV parser already turns unquoted empty
fields into null, and this keeps a quoted ``""`` an empty string (only a value
consisting of a single NUL character would read back as null).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Timestamp text used in CSV files: ISO 8601 with microseconds and offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# One task reads a whole CSV file, because a quoted line break can stand anywhere in it.
CSV_ROWS_PER_FILE = 1_000_000

_CSV_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}

_CSV_READ_OPTIONS = {
    "header": "true",
    "nullValue": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             infer_schema: bool = True, multi_line: bool = True) -> DataFrame:
    """Read CSV with a header; a declared schema wins over inference.

    Inference costs an extra pass over the files, so production jobs pass the
    schema; the inferring form exists for exports whose types are not known.
    Quoted values may contain line breaks, so each file is read by one task; :func:`write_table` limits the rows
    per file.  Without ``multi_line`` Spark splits large files, which is right only
    for files known to hold one record per line.
    """
    reader = spark.read.options(**_CSV_READ_OPTIONS)
    if multi_line:
        reader = reader.option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    elif infer_schema:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def read_json(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read JSON Lines; without a schema, fields are inferred and ordered by name."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per line in a column ``value``."""
    return spark.read.text(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    """Write a DataFrame as a folder of part files, in parallel.

    ``mode`` defaults to failing when the target exists; pass ``"overwrite"``
    to replace it.  CSV gets a header and loss-free value formatting.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.options(**_CSV_WRITE_OPTIONS).option("maxRecordsPerFile", CSV_ROWS_PER_FILE).csv(path)
    elif fmt == "json":
        writer.option("timestampFormat", TIMESTAMP_FORMAT).json(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        writer.format(fmt).save(path)


def detect_format(path: str) -> str:
    """Parquet when the last path segment ends in ``.parquet`` (any case), else CSV."""
    last = path.rstrip("/").rsplit("/", 1)[-1]
    return "parquet" if last.lower().endswith(".parquet") else "csv"


def read_by_path_format(spark: SparkSession, path: str, fmt: str | None = None,
                        schema: StructType | None = None, multi_line: bool = True) -> DataFrame:
    """Read a table whose format is given, or else follows from its path.

    Parquet keeps its stored schema; CSV is read with its header and, unless a
    schema is declared, inferred types.  ``multi_line`` applies to CSV, as in :func:`read_csv`.
    """
    chosen = (fmt or detect_format(path)).lower()
    if chosen == "parquet":
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    if chosen == "csv":
        return read_csv(spark, path, schema=schema, multi_line=multi_line)
    if chosen == "json":
        return read_json(spark, path, schema=schema)
    raise ValueError(f"unsupported format {chosen!r}")


def csv_to_parquet(spark: SparkSession, source: str, target: str,
                   schema: StructType | None = None, mode: str = "errorifexists",
                   multi_line: bool = True) -> DataFrame:
    """Convert a CSV folder with a header into Parquet; fail if the target exists.

    Returns the converted table read back from the target.  The check for an
    existing target is Spark's own ``errorifexists`` save mode, so a failed
    call leaves the target untouched.  Pass ``multi_line=False`` for one large file
    with one record per line, so that many tasks read it.
    """
    df = read_csv(spark, source, schema=schema, multi_line=multi_line)
    write_table(df, target, "parquet", mode=mode)
    return spark.read.parquet(target)
