"""Helpers that compare Spark results with DuckDB results row by row."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter

import duckdb

TABLES = ["de_sheets", "gmt_lines", "rnk_lines", "report_rows", "run_logs"]


def canonical(value):
    """A comparable form of one value: doubles rounded to nine places,
    -0.0 as 0.0, NaN and infinities as text, arrays as tuples, timestamps as
    naive UTC."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        return round(value, 9) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "item"):
        return canonical(value.item())
    return value


def canonical_rows(rows) -> Counter:
    return Counter(tuple(canonical(v) for v in row) for row in rows)


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _projection(con, table: str) -> str:
    """Columns of ``table`` with doubles rounded to six places and -0.0
    turned into 0.0, so tiny rounding differences between engines vanish."""
    cols = con.execute(f"DESCRIBE {table}").fetchall()
    parts = []
    for name, dtype, *_ in cols:
        q = f'"{name}"'
        parts.append(f"round({q}, 6) + 0.0 AS {q}" if dtype in ("DOUBLE", "FLOAT") else q)
    return ", ".join(parts)


def assert_same_rows(spark_df, tables_dir: str, sql: str) -> None:
    """The DataFrame and the SQL give the same multiset of rows.

    The Spark result is written to Parquet and compared inside DuckDB, so
    large results never pass through Python objects.
    """
    out = os.path.join(tempfile.mkdtemp(prefix="compare-"), "got")
    spark_df.write.mode("overwrite").parquet(out)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    con.execute(f"CREATE TABLE want AS {sql}")
    con.execute(f"CREATE TABLE got AS SELECT * FROM read_parquet('{out}/*.parquet')")
    names = [c[0] for c in con.execute("DESCRIBE got").fetchall()]
    want_names = [c[0] for c in con.execute("DESCRIBE want").fetchall()]
    assert names == want_names, f"columns differ: {names} vs {want_names}"
    got_cols, want_cols = _projection(con, "got"), _projection(con, "want")
    missing = con.execute(
        f"SELECT * FROM (SELECT {want_cols} FROM want EXCEPT ALL SELECT {got_cols} FROM got) "
        "LIMIT 3").fetchall()
    extra = con.execute(
        f"SELECT * FROM (SELECT {got_cols} FROM got EXCEPT ALL SELECT {want_cols} FROM want) "
        "LIMIT 3").fetchall()
    n_got = con.execute("SELECT count(*) FROM got").fetchall()[0][0]
    n_want = con.execute("SELECT count(*) FROM want").fetchall()[0][0]
    assert not missing and not extra and n_got == n_want, (
        f"{n_got} rows vs {n_want} expected; missing e.g. {missing}; extra e.g. {extra}")


def assert_close_rows(spark_df, tables_dir: str, sql: str, keys: list[str],
                      tolerance: float = 1e-9) -> None:
    """Rows match one to one on ``keys`` and every double agrees within
    ``tolerance`` (for values that both engines sum in different orders)."""
    out = os.path.join(tempfile.mkdtemp(prefix="compare-"), "got")
    spark_df.write.mode("overwrite").parquet(out)
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    con.execute(f"CREATE TABLE want AS {sql}")
    con.execute(f"CREATE TABLE got AS SELECT * FROM read_parquet('{out}/*.parquet')")
    cols = con.execute("DESCRIBE want").fetchall()
    on = " AND ".join(f'w."{k}" IS NOT DISTINCT FROM g."{k}"' for k in keys)
    checks = []
    for name, dtype, *_ in cols:
        if name in keys:
            continue
        if dtype in ("DOUBLE", "FLOAT"):
            checks.append(f'NOT (abs(w."{name}" - g."{name}") <= {tolerance} '
                          f'OR (w."{name}" IS NULL AND g."{name}" IS NULL))')
        else:
            checks.append(f'w."{name}" IS DISTINCT FROM g."{name}"')
    n_want = con.execute("SELECT count(*) FROM want").fetchall()[0][0]
    n_got = con.execute("SELECT count(*) FROM got").fetchall()[0][0]
    matched = con.execute(f"SELECT count(*) FROM want w JOIN got g ON {on}").fetchall()[0][0]
    bad = con.execute(
        f"SELECT * FROM want w JOIN got g ON {on} WHERE {' OR '.join(checks) or 'false'} "
        "LIMIT 3").fetchall()
    assert n_want == n_got == matched and not bad, (
        f"{n_got} rows, {n_want} expected, {matched} matched on keys; differing e.g. {bad}")
