"""Comparison helpers: Spark results against DuckDB statements."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pyarrow.parquet as pq

INPUT_TABLES = ("ratings", "rating_updates", "movies", "movie_details", "tag_lines", "posts", "movie_pages", "requests")


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``odd`` ...) of the test tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item(), digits)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalized(rows, digits: int = 6):
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=lambda r: repr(_key(r)))


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def sql_rows(con, sql: str):
    return con.execute(sql).fetchall()


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, con, sql: str, digits: int = 4, tol: float = 1e-6):
    """The Spark result and the SQL result hold the same multiset of rows
    (floats equal within ``tol``, relative)."""
    got = [tuple(_norm(v, 12) for v in r) for r in spark_rows(df)]
    want = [tuple(_norm(v, 12) for v in r) for r in sql_rows(con, sql)]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    order = lambda r: repr(_key(tuple(_norm(v, digits) for v in r)))
    got.sort(key=order)
    want.sort(key=order)
    diff = [(g, w) for g, w in zip(got, want) if not _close(g, w, tol)]
    assert not diff, f"{len(diff)} differing rows, first: {diff[:3]}"


def land_in_parts(table_path: str, folder: str, name: str, parts: int, sort_by: str | None = None):
    """Split one input file into ``parts`` files landed in ``folder``."""
    table = pq.read_table(table_path)
    if sort_by:
        table = table.sort_by(sort_by)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths
