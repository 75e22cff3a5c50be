"""Predefined plans that run on a dataset folder (see `clickmill.sources.dataset`).

Each plan is a function of `(spark, data_dir)` that returns a DataFrame. Plans that write output take a third
argument, `work_dir`. Rerunning with the same folder overwrites the outputs or resumes the previous run.
If it is omitted, they use a temporary folder under `spark.checkpoint.dir` for the lifetime of the application.

The `*_sql` modules contain equivalent DuckDB reference queries, and the tests compare the results.
"""
