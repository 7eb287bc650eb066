"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame, a table path and a ``StreamRun``, and returns
the running query. A companion function taking ``(spark, data_dir)`` replays a dataset through the job
and returns the output table.
"""
