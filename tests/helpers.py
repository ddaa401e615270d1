from collections import Counter

from pyspark.sql import Row


def plain(value):
    """Spark rows and nested rows as plain tuples; floats rounded for comparison."""
    if isinstance(value, Row):
        return tuple(plain(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(plain(v) for v in value)
    if isinstance(value, float):
        return round(value, 9)
    return value


def bag(rows):
    return Counter(plain(r) for r in rows)


def diff(expected, actual, limit=5):
    e, a = bag(expected), bag(actual)
    missing = list((e - a).items())[:limit]
    extra = list((a - e).items())[:limit]
    return missing, extra
