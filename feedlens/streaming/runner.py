"""Starting and finishing streaming queries."""

from __future__ import annotations

import logging

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

log = logging.getLogger("feedlens")


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Start a streaming query with its checkpoint.

    Without ``interval`` it processes everything available now and stops (a
    bounded catch-up run, for backfills, schedules and tests) and returns the
    finished query.  With ``interval`` (e.g. ``"30 seconds"``) it keeps
    running with a micro-batch every interval and the running query is
    returned.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    query = writer.start()
    if not interval:
        query.awaitTermination()
        log_progress(query)
    return query


def log_progress(query: StreamingQuery) -> dict:
    """Log and return the counters observed in each micro-batch of ``query``."""
    metrics: dict = {}
    for progress in query.recentProgress:
        for name, values in (progress.get("observedMetrics") or {}).items():
            row = values.asDict() if hasattr(values, "asDict") else dict(values)
            for key, value in row.items():
                metrics[f"{name}.{key}"] = metrics.get(f"{name}.{key}", 0) + (value or 0)
    if metrics:
        log.info("%s: %s", query.name or query.id, metrics)
    return metrics
