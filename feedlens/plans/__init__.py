"""Whole jobs and reports.

Job functions in :mod:`feedlens.plans.jobs` take DataFrames and return
DataFrames.  The other modules hold the runnable reports: functions of
``(spark, tables_dir)`` that read the project's tables from ``tables_dir``.
"""
