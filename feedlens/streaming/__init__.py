"""Structured Streaming variants of the jobs.

The transformations are the batch ones from :mod:`feedlens.plans.jobs`; only
sources and sinks differ.  Every query keeps its progress in its own
checkpoint folder and writes through a sink that commits each micro-batch
once (the file sink's log, table appends, or idempotent overwrites in
``foreachBatch``), so a stopped or failed query resumes without loss or
duplicates.
"""
