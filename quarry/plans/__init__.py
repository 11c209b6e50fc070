"""Complete jobs: each reads the input tables of a data folder and returns its result.

Every job is a function ``job(spark, data_dir, ...) -> DataFrame``.  Jobs that
must persist tables (results, clean and quarantine tables) write them under a
fresh folder in the session's checkpoint root and return the rows read back.
Where a job's result can be stated in SQL, its module holds that statement
(in DuckDB's dialect, over views named like the input tables) as a constant
beside the job; the test suite runs both and compares them.
"""
