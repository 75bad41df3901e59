"""Pipeline jobs, organized by domain.

Functions that take DataFrames contain a job's transformation logic. Functions that take ``(spark, data_dir)`` run
the job end to end on a directory of raw feeds, using a scratch lake for any writes.
"""
