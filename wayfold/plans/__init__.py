"""Runnable jobs: each reads the tables from a folder and applies standard parameters.

Every job is a function ``job(spark, tables_dir) -> DataFrame`` so it can be
scheduled by name.  Parameters that a job fixes are module constants, and
where a query's answer can be stated in SQL, the SQL statement of it (DuckDB
dialect, over views named after the tables) sits beside the job as a
constant named for what it computes.
"""
