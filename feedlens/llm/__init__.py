"""Operators for preparing language-model training text.

Each module holds one operator with its own general interface and, below it,
the function of ``(spark, tables_dir)`` that applies it to a table folder.
Texts are read whole; work that has to look at single bytes runs on Arrow
batches inside Spark tasks (``bytetext``), everything else is DataFrame code.
"""
