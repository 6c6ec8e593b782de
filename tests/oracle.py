"""Compare a Spark query with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["taxi_trips", "trip_scores", "trip_requests", "natality", "embeddings", "orders", "lineitem", "request_tips"]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, list):
        return [_norm(x, digits) for x in v]
    return v


def rows_of(values, digits=6):
    return sorted((tuple(_norm(v, digits) for v in row) for row in values), key=repr)


def close(a, b, rel=1e-6, abs_tol=1e-9):
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol):
                    return False, f"{ra} != {rb}"
            elif x != y:
                return False, f"{ra} != {rb}"
    return True, ""


def compare(spark_df, con, sql, digits=9, rel=1e-6):
    got = rows_of([tuple(r) for r in spark_df.collect()], digits)
    want = rows_of(con.execute(sql).fetchall(), digits)
    return close(got, want, rel)
