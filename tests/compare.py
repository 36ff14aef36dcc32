"""Helpers that compare a Spark result with the same result computed by DuckDB SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("equipment", "equipment_targets", "telemetry", "downtime", "lab_assays", "power_prices", "feed_lines",
          "product_samples")


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((1, str(v)))
    return out


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    import datetime as dt

    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        row = []
        for v in rec:
            v = _norm(v)
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                v = v.replace(tzinfo=None)
            if isinstance(v, pd.Timestamp):
                v = v.to_pydatetime()
            if isinstance(v, dt.datetime):
                v = v.isoformat(sep=" ")
            elif isinstance(v, dt.date):
                v = v.isoformat() + " 00:00:00"
            if isinstance(v, bool):
                row.append(v)
            elif isinstance(v, int):
                row.append(float(v))
            else:
                row.append(v)
        out.append(tuple(row))
    return sorted(out, key=_sort_key)


def _close(a, b, rel=1e-7, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(spark_df, tables_dir: str, sql: str) -> int:
    """Assert that the Spark DataFrame and the SQL give the same multiset of rows."""
    columns = spark_df.columns
    left = spark_df.toPandas()
    right = duckdb_result(tables_dir, sql)
    assert list(right.columns) == columns, (list(right.columns), columns)
    a, b = rows_of(left, columns), rows_of(right, columns)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for i, (ra, rb) in enumerate(zip(a, b)):
        for c, x, y in zip(columns, ra, rb):
            assert _close(x, y), f"row {i} column {c}: spark {x!r} vs sql {y!r}\n{ra}\n{rb}"
    return len(a)
