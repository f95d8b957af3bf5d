"""Compare a Spark answer with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["bid_log", "bidder_train", "bidder_test", "features_train", "features_test", "events", "customer"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _close(a, b, rel, abs_tol):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same(spark_df, con, sql, key, rel=1e-9, abs_tol=1e-9, columns=None):
    """Rows match by ``key``; numbers within tolerance, everything else exactly."""
    got = [r.asDict() for r in spark_df.collect()]
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = [dict(zip(names, row)) for row in res.fetchall()]
    columns = columns or list(spark_df.columns)
    assert [c for c in names] == list(spark_df.columns) or set(names) == set(spark_df.columns), (names, spark_df.columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    index = {tuple(w[k] for k in key): w for w in want}
    assert len(index) == len(want), "oracle key not unique"
    bad = []
    for g in got:
        k = tuple(g[c] for c in key)
        w = index.get(k)
        if w is None:
            bad.append(("missing key", k))
            continue
        for c in columns:
            if not _close(g[c], w[c], rel, abs_tol):
                bad.append((k, c, g[c], w[c]))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
