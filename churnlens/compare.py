"""Compare a DataFrame with the result of a DuckDB query over the same tables.

Used to check a job against its reference SQL: tables are registered as
DuckDB views under their names, both results are normalised (doubles rounded,
arrays as tuples, rows sorted) and compared as multisets.
"""

from __future__ import annotations

import glob
import math
import os

import pandas as pd


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist(), places)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _close(x, y) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
    if isinstance(x, float) and isinstance(y, (int, float)) or isinstance(y, float) and isinstance(x, (int, float)):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)
    return x == y


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def normalised(rows, places=6):
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def frame_vs_sql(df, sql: str, data_dir: str, places: int = 6):
    """Return (ok, message) comparing a Spark DataFrame with DuckDB SQL."""
    cols, expected = duckdb_rows(sql, data_dir)
    got_rows = [tuple(r) for r in df.select(*df.columns).collect()]
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return False, f"columns differ: spark {df.columns} vs sql {cols}"
    a, b = normalised(got_rows, places), normalised(expected, places)
    if a == b or (len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))):
        return True, f"{len(a)} rows match"
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:5]
    only_b = [r for r in b if r not in sa][:5]
    return False, f"{len(a)} vs {len(b)} rows; spark-only {only_a}; sql-only {only_b}"
