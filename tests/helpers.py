import datetime as dt
import decimal
from collections import Counter


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(tuple(v))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same_rows(spark_rows, other_rows):
    a, b = bag(spark_rows), bag(other_rows)
    only_a = a - b
    only_b = b - a
    assert not only_a and not only_b, f"only in spark: {list(only_a)[:5]}; only in SQL: {list(only_b)[:5]}"
