"""Jobs: each composes operators over the landed tables.

Every job has a DataFrame-level function (inputs in, result out) and a
``*_job(spark, base_dir)`` form that reads the tables under ``base_dir``.
Reference SQL constants beside a job state its result for DuckDB over the
same tables, registered as views under their table names.
"""
