"""The football jobs.

Each public job is a function of ``(spark, data_dir)`` that reads the input
tables under ``data_dir`` and returns a DataFrame.
"""
