"""Compare a Spark result with a DuckDB statement over the same tables."""

import datetime as dt
import math
import os

import duckdb

TABLES = ["wine_measurements", "lab_csv_lines", "score_requests", "experiments", "tracked_runs", "run_params",
          "run_metrics", "run_tags", "run_updates", "stored_models", "tree_nodes"]


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v, digits=6):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, digits) + 0.0) if digits is not None else ("f", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x, digits) for x in v))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, norm(x, digits)) for k, x in v.items())))
    if v is None:
        return ("null",)
    if hasattr(v, "asDict"):
        return norm(tuple(v), digits)
    return ("v", v)


def _sorted(rows):
    # sort on values rounded to 5 digits, compare the unrounded ones with a tolerance
    return [tuple(norm(x, None) for x in r) for r in sorted(rows, key=lambda r: repr(tuple(norm(x, 5) for x in r)))]


def rows_of_spark(df):
    return _sorted(df.collect())


def rows_of_duck(con, sql):
    return _sorted(con.execute(sql).fetchall())


def close(a, b):
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        if a and a[0] == "f" and b[0] == "f":
            return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=2e-6)
        return all(close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, root, sql):
    got = rows_of_spark(df)
    want = rows_of_duck(duck(root), sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert close(a, b), f"\nspark : {a}\nduckdb: {b}"
