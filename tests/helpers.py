"""Comparison helpers for tests."""

import collections
import datetime as dt
from decimal import Decimal


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def spark_rows(df):
    """Rows of a Spark DataFrame with timestamps as naive UTC.

    The session runs in a non-UTC zone, so timestamps are taken as epoch
    microseconds and rebuilt in UTC rather than trusting local conversion.
    """
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    ts = {f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)}
    out = []
    for r in df.select(*cols).collect():
        vals = []
        for name, v in zip(df.columns, r):
            if name in ts and v is not None:
                v = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=v)
            vals.append(_norm(v))
        out.append(tuple(vals))
    return out


def duck_rows(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def same_multiset(a, b):
    ca, cb = collections.Counter(map(repr, a)), collections.Counter(map(repr, b))
    if ca != cb:
        only_a = list((ca - cb).elements())[:3]
        only_b = list((cb - ca).elements())[:3]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only left: {only_a}; only right: {only_b}")
    return True
