"""feedlens: keyword-tracked social feed analytics on Spark.

The library reads raw feed lines and broker messages, selects posts by
keyword, language and originality, binds them to a nested post schema,
scores their sentiment with a lexicon (or a model you supply), appends
them to a scored table and summarises that table over time.  Every
operator is a ``DataFrame -> DataFrame`` function built from Spark's
native expressions, so the same code runs in batch and in Structured
Streaming.

Layout:

* ``feedlens.functions`` - column expressions (tokens, feed dates, JSON
  key tests, lexicon scoring).
* ``feedlens.sources`` - readers and writers (feed lines, broker
  messages, the scored table, text/CSV/partitioned exports).
* ``feedlens.operators`` - filters, parsers, projections, scoring and
  aggregation operators.
* ``feedlens.plans`` - whole jobs and reports, each a function of
  ``(spark, tables_dir)``.
* ``feedlens.streaming`` - the streaming variants of the jobs.
"""

__version__ = "0.1.0"
