"""Batch jobs, grouped by business area.

A job is a function that takes a SparkSession and a data directory and returns a DataFrame. Jobs that
publish output also take ``out_dir`` and a run date.
"""
