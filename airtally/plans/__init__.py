"""Batch jobs and reports, grouped by the team that runs them.

Functions that take ``(spark, data_dir)`` run on a dataset directory and write intermediate tables
to scratch space. The underlying functions take DataFrames or paths, for use in production.
"""
