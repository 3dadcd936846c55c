"""End-to-end batch jobs.

Each job has a pure transform taking DataFrames, a convenience form taking
``(spark, data_dir)`` that reads the raw line tables, and, where the job
writes results, a ``run_*`` function performing the writes.
"""
