"""Comparing a Spark job's rows with its reference SQL run by DuckDB."""

import math

import duckdb

TABLES = ("loan_book", "score_log", "applications", "scorecard_bins", "scorecard_terms", "grade_edges",
          "hard_rules")


def duck(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    return v


def same(a, b, tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            a, b = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(same(a[k], b[k], tol) for k in a)
    return a == b


def compare(spark_df, base: str, sql: str, key, tol=1e-9, columns=None):
    """Assert equal rows by key; returns the number of rows compared."""
    key = [key] if isinstance(key, str) else list(key)
    got = [_norm(r.asDict(recursive=True)) for r in spark_df.collect()]
    want = [_norm(r) for r in duck(base, sql)]
    cols = columns or list(spark_df.columns)
    g = {tuple(r[k] for k in key): r for r in got}
    w = {tuple(r[k] for k in key): r for r in want}
    assert len(g) == len(got), "duplicate keys in the Spark result"
    assert len(w) == len(want), "duplicate keys in the reference result"
    missing = set(w) - set(g)
    extra = set(g) - set(w)
    assert not missing and not extra, f"keys differ: missing {list(missing)[:5]} extra {list(extra)[:5]}"
    bad = []
    for k, row in g.items():
        for c in cols:
            if not same(row[c], w[k][c], tol):
                bad.append((k, c, row[c], w[k][c]))
    assert not bad, f"{len(bad)} cells differ, e.g. {bad[:5]}"
    return len(got)
