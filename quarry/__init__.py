"""quarry: batch and streaming analytics for retail and telecom tables on Apache Spark.

The library is a set of plain functions: DataFrames (or table folders) in, a lazy
DataFrame out.  Library code never creates its own session except through
:func:`quarry.session.build_session`, prints nothing and never collects data rows
to the Spark driver; the few scalar results it needs (a round count, a stop
flag) are single aggregated values.

Subpackages
-----------
functions  column expressions: rounding, tokenising, statistical helpers
sources    table readers and writers: Parquet, CSV, JSON, text, JDBC, versioned tables
operators  relational building blocks: ranking, revenue, graphs, statistics, validation
plans      complete jobs over a folder of input tables, one function per job
streaming  Structured Streaming jobs with checkpointed progress and state
llm        corpus preparation for language models
cli        command-line runner for the batch jobs (``python -m quarry``)
"""

__version__ = "0.1.0"
