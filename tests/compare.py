"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import Decimal

from pyspark.sql import Row


def norm(v, json_text: bool = False):
    """Normalise a value for comparison: numbers to rounded floats, structs to tuples."""
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted(((norm(k), norm(x)) for k, x in v.items()), key=repr))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, Decimal)) and not isinstance(v, bool):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if json_text and isinstance(v, str):
        return json.dumps(json.loads(v), sort_keys=True)
    return v


def rows_of_spark(df, json_cols=()):
    names = df.columns
    out = []
    for r in df.collect():
        out.append(tuple(norm(r[i], names[i] in json_cols) for i in range(len(names))))
    return names, out


def rows_of_duck(con, sql, json_cols=(), struct_cols=()):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    out = []
    for r in cur.fetchall():
        vals = []
        for i, x in enumerate(r):
            if names[i] in struct_cols:
                vals.append(_struct_tuple(x))
            else:
                vals.append(norm(x, names[i] in json_cols))
        out.append(tuple(vals))
    return names, out


def _struct_tuple(x):
    if x is None:
        return None
    if isinstance(x, dict):
        return tuple(_struct_tuple(v) for v in x.values())
    if isinstance(x, list):
        return tuple(_struct_tuple(v) for v in x)
    return norm(x)


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same(spark_df, con, sql, json_cols=(), struct_cols=(), check_names=True):
    s_names, s_rows = rows_of_spark(spark_df, json_cols)
    d_names, d_rows = rows_of_duck(con, sql, json_cols, struct_cols)
    if check_names:
        assert s_names == d_names, (s_names, d_names)
    s_sorted = sorted(s_rows, key=_key)
    d_sorted = sorted(d_rows, key=_key)
    missing = [r for r in d_sorted if r not in set(s_sorted)] if len(s_sorted) < 5000 else []
    assert len(s_sorted) == len(d_sorted), f"row counts differ: spark {len(s_sorted)} duckdb {len(d_sorted)}; e.g. {missing[:3]}"
    for a, b in zip(s_sorted, d_sorted):
        assert a == b, f"first difference:\n spark  {a}\n duckdb {b}"
