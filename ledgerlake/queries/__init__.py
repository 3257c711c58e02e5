"""Entry points for every job and report, each a function of ``(spark, data_dir)``.

``data_dir`` holds a dump of a lake and its source systems, one Parquet table per name in
``queries.tables.SCHEMAS``. It is treated as read-only: jobs that modify files run on a working copy
and return the results read back from it, so these functions are a safe way to dry-run a job.

Where a result can be expressed in SQL, an adjacent ``..._SQL`` constant holds the DuckDB query.
"""
