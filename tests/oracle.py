"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import collections
import math

import duckdb

TABLES = ("corpora", "source_files", "raw_lines", "doc_lines", "search_requests", "documents")


def duck_connection(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v, sig: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{sig}g}")
    if isinstance(v, dict):
        return tuple(sorted((_norm(k, sig), _norm(x, sig)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, sig) for x in v)
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2 and not isinstance(v, tuple):
            return tuple(_norm(x, sig) for x in v)
        return tuple(_norm(x, sig) for x in v)
    if hasattr(v, "tz_localize") or hasattr(v, "tzinfo"):
        try:
            return v.replace(tzinfo=None).isoformat()
        except Exception:
            return str(v)
    return v


def _duck_rows(con, sql: str, columns: list[str]):
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    out = []
    for r in rows:
        vals = []
        for i in idx:
            v = r[i]
            if isinstance(v, dict) and set(v.keys()) == {"key", "value"}:
                v = dict(zip(v["key"], v["value"]))
            if isinstance(v, list) and v and isinstance(v[0], dict):
                v = [tuple(x.values()) for x in v]
            vals.append(v)
        out.append(vals)
    return out


def compare(spark_df, con, sql: str, sig: int = 10, show: int = 5):
    """Return (ok, message).  Rows compared as multisets; doubles to ``sig`` digits."""
    columns = spark_df.columns
    s_rows = [[_norm(v, sig) for v in r] for r in spark_df.collect()]
    d_rows = [[_norm(v, sig) for v in r] for r in _duck_rows(con, sql, columns)]
    s_count = collections.Counter(tuple(r) for r in s_rows)
    d_count = collections.Counter(tuple(r) for r in d_rows)
    if s_count == d_count:
        return True, f"{len(s_rows)} rows match"
    only_s = list((s_count - d_count).elements())
    only_d = list((d_count - s_count).elements())
    return False, (f"spark {len(s_rows)} rows, duckdb {len(d_rows)} rows; "
                   f"only in spark {len(only_s)}: {sorted(only_s, key=str)[:show]}; "
                   f"only in duckdb {len(only_d)}: {sorted(only_d, key=str)[:show]}")
