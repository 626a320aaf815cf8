"""End-to-end jobs that compute a result from the tables in a data directory.

Every job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also take
``out_dir``. When rerun with the same ``out_dir``, a streaming job resumes and a batch job overwrites its output.
If it is omitted, jobs write to a temporary directory that lasts until the application ends.

Where a job can be expressed in plain SQL, a reference query is defined next to it as ``<JOB>_SQL``. These queries
target DuckDB and are not designed to scale. The tests validate each job's output against its reference query.
"""
