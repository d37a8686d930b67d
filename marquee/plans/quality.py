"""Data-quality checks, returned as report rows rather than raised.

A check is one aggregate per table (row count plus key minimums in the same
scan), so checking a table costs one pass and only the small report reaches
the driver when a caller gates on it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NON_EMPTY_COLUMNS = ["table_name", "row_count", "column_count", "passed"]
MIN_KEY_COLUMNS = ["table_name", "column_name", "row_count", "min_key", "min_value", "passed"]


def check_non_empty(df: DataFrame, name: str) -> DataFrame:
    """``(table_name, row_count, column_count, passed)`` for one table."""
    n_cols = len(df.columns)
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"),
        "row_count",
        F.lit(n_cols).cast("int").alias("column_count"),
        ((F.col("row_count") >= 1) & F.lit(n_cols >= 1)).alias("passed"),
    )


def check_min_keys(df: DataFrame, name: str, minimums: dict[str, int]) -> DataFrame:
    """One row per checked column: the smallest non-NULL value against its
    minimum.  All columns of one table are checked in one scan."""
    mins = [F.min(F.col(c)).cast("bigint").alias(f"_min_{i}") for i, c in enumerate(minimums)]
    stats = df.agg(F.count(F.lit(1)).alias("row_count"), *mins)
    rows = [
        stats.select(
            F.lit(name).alias("table_name"),
            F.lit(column).alias("column_name"),
            "row_count",
            F.col(f"_min_{i}").alias("min_key"),
            F.lit(minimum).cast("bigint").alias("min_value"),
            (F.col(f"_min_{i}").isNotNull() & (F.col(f"_min_{i}") >= minimum)).alias("passed"),
        )
        for i, (column, minimum) in enumerate(minimums.items())
    ]
    return reduce(DataFrame.unionByName, rows)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# Reference SQL (DuckDB dialect).

CHECK_NON_EMPTY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS column_count, "
    f"count(*) >= 1 AS passed FROM {t}"
    for t in ("ratings", "rating_updates", "movies", "movie_details", "tag_lines", "posts", "movie_pages", "requests")
)

CHECK_MIN_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, min({c}) AS min_key, "
    f"CAST(1 AS BIGINT) AS min_value, coalesce(min({c}) >= 1, false) AS passed FROM {t}"
    for t, c in (
        ("ratings", "user_id"), ("ratings", "movie_id"), ("movies", "movie_id"),
        ("movie_details", "ext_id"), ("posts", "post_id"), ("requests", "request_id"),
    )
)
