"""Ordering operators: per-group top-k and dense sorted ids.

Top-k uses a ranking window followed by a filter on a literal bound, which
Spark plans with a partial ``WindowGroupLimit`` before the shuffle: every map
task forwards at most k rows per group, so a hot group never ships more than
k rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.sources.store import materialize


def top_k(df: DataFrame, k: int, order: list[Column], by: list[str] | None = None, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k by ``order`` within each ``by`` group (globally when
    ``by`` is empty); ``order`` must end in a key so the ranking is total."""
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
    # A global top-k is a TakeOrderedAndProject: partial top-k per task.
    limited = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return limited.withColumn(rank_col, F.row_number().over(w))


def sorted_index(df: DataFrame, order: list[str], index_col: str = "idx") -> DataFrame:
    """Number the rows of ``df`` 0, 1, 2 ... in ascending ``order``.

    ``order`` must be unique per row.  The rows are range-partitioned and
    sorted, each row takes its position inside its partition, and a
    per-partition offset (one row per partition, so always small) turns that
    into a global position.  Range partitioning on a unique key balances the
    tasks whatever the value skew.  The tagged rows are written once to the
    shared storage root first, so both passes see the same partitioning even
    when a task is retried on another executor.
    """
    tagged = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id()),
        "sorted",
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_part", "_first", F.coalesce(before, F.lit(0)).alias("_before"))
    return tagged.join(F.broadcast(offsets), "_part").select(
        *[c for c in df.columns],
        (F.col("_before") + F.col("_mono") - F.col("_first")).alias(index_col),
    )


def dense_index(df: DataFrame, key: str, index_col: str = "idx") -> DataFrame:
    """Number the distinct non-NULL values of ``key`` 0, 1, 2 ... in ascending
    order (code point order for strings)."""
    values = df.select(key).where(F.col(key).isNotNull()).distinct()
    return sorted_index(values, [key], index_col)


# Positions generated per row before the generated rows are spread out.
RANGE_CHUNK = 4096


def explode_range(df: DataFrame, count: Column, out_col: str, start: Column | None = None) -> DataFrame:
    """One row per position ``start .. start + count - 1`` of each input row.

    A row asking for millions of positions (a user with a third of all
    ratings) would otherwise generate them all in one task; the range is
    cut into chunks first and the chunks are spread over the cluster before
    each expands.
    """
    start = F.lit(0) if start is None else start
    chunked = df.withColumn("_n", count).withColumn("_from", start).where(F.col("_n") > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / RANGE_CHUNK).cast("long")))
    )
    big = chunked.where(F.col("_n") > RANGE_CHUNK).repartition("_chunk", *df.columns[:1])
    small = chunked.where(F.col("_n") <= RANGE_CHUNK)
    expanded = small.unionByName(big).withColumn(
        out_col,
        F.explode(
            F.sequence(
                F.col("_from") + F.col("_chunk") * RANGE_CHUNK,
                F.col("_from") + F.least(F.col("_n"), (F.col("_chunk") + 1) * RANGE_CHUNK) - 1,
            )
        ),
    )
    return expanded.drop("_n", "_from", "_chunk")
