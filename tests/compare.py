"""Comparing result sets from Spark and DuckDB as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return ("n", format(v.normalize(), "f") if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("n", format(decimal.Decimal(repr(round(v, 9))).normalize(), "f") if v != 0 else "0")
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", str(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", str(v))


def normalise(rows, columns):
    out = []
    for r in rows:
        out.append(tuple(_norm(r[c]) for c in columns))
    return sorted(out, key=repr)


def spark_rows(df, drop=("_silver_timestamp", "_gold_timestamp")):
    cols = [c for c in df.columns if c not in drop]
    return cols, [r.asDict() for r in df.select(*cols).collect()]


def duckdb_rows(sql: str, root: str, tables, columns, time_zone: str = "UTC"):
    import duckdb

    con = duckdb.connect()
    con.execute(f"SET TimeZone='{time_zone}'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    data = [dict(zip(names, row)) for row in rel.fetchall()]
    return data


def diff(a, b, limit=5):
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return only_a, only_b
