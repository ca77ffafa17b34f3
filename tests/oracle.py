"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables.

The Spark result is written to Parquet and both sides are compared inside
DuckDB with ``EXCEPT ALL`` in both directions, doubles rounded to
``digits`` decimals, so large results never pass through Python rows.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb

TABLES = ["incident_tasks", "hourly_series", "model_registry", "result_files",
          "service_regions", "holiday_calendar"]


def tables_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _rounded(con, relation: str, columns, digits: int) -> str:
    described = con.execute(f"DESCRIBE SELECT {', '.join(columns)} FROM {relation}").fetchall()
    types = {r[0]: r[1] for r in described}
    exprs = []
    for c in columns:
        t = types[c].upper()
        if t in ("DOUBLE", "FLOAT", "REAL"):
            exprs.append(f"CASE WHEN isnan({c}) THEN NULL ELSE round({c}, {digits}) END AS {c}")
        elif t.startswith("DOUBLE[") or t.startswith("FLOAT["):
            exprs.append(f"list_transform({c}, lambda x: round(x, {digits})) AS {c}")
        else:
            exprs.append(c)
    return f"SELECT {', '.join(exprs)} FROM {relation}"


def assert_same(df, con, sql: str, digits: int = 6) -> None:
    cols = df.columns
    out = tempfile.mkdtemp(prefix="loadcast-cmp-")
    df.write.mode("overwrite").parquet(out)
    con.execute(f"CREATE OR REPLACE TEMP VIEW got AS SELECT {', '.join(cols)} FROM read_parquet('{out}/*.parquet')")
    con.execute(f"CREATE OR REPLACE TEMP VIEW want AS SELECT {', '.join(cols)} FROM ({sql})")
    n_got = con.execute("SELECT count(*) FROM got").fetchone()[0]
    n_want = con.execute("SELECT count(*) FROM want").fetchone()[0]
    assert n_got == n_want, f"row count {n_got} != {n_want}"
    g, w = _rounded(con, "got", cols, digits), _rounded(con, "want", cols, digits)
    extra = con.execute(f"SELECT * FROM ({g} EXCEPT ALL {w}) LIMIT 3").fetchall()
    missing = con.execute(f"SELECT * FROM ({w} EXCEPT ALL {g}) LIMIT 3").fetchall()
    if (extra or missing) and n_got <= 500_000:
        # Rounding can split two values a hair apart; compare those with a tolerance.
        order = ", ".join(f"{c} NULLS FIRST" for c in cols)
        a = con.execute(f"SELECT * FROM got ORDER BY {order}").fetchall()
        b = con.execute(f"SELECT * FROM want ORDER BY {order}").fetchall()
        bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
        assert not bad, f"{len(bad)} rows differ, first {bad[0]}"
        return
    assert not extra and not missing, f"unexpected {extra}; missing {missing}"


def _close(a, b, rel: float = 1e-9) -> bool:
    if isinstance(a, (tuple, list)) and isinstance(b, (tuple, list)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b
