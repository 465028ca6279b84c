"""End-to-end jobs.

Functions named after a job take ``(spark, folder)`` - the folder holding the
tables - and return the job's result as a DataFrame.  Functions taking
DataFrames hold the logic, so the same code runs over batch tables, streams
or micro-batches.  Where a job's result can be stated in SQL, a constant
beside it holds that SQL (DuckDB dialect, over views named like the tables);
tests compare the two.
"""
