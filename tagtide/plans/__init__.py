"""Batch jobs.

A job takes ``(spark, data_dir)`` and returns a DataFrame. Most also take ``work_dir``, the
directory containing the store, the lake and the warehouse, where jobs write their output and read
that of upstream jobs. Each job's transformation is a plain function of DataFrames in the same
module.
"""
