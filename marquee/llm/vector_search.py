"""Exact nearest vectors by inner product, pruned with segment statistics.

Vectors are cut into segments.  The means and deviations of two vectors'
segments bound their distance from below, and so their inner product from
above: within a segment it is at most the length times (mean * mean +
deviation * deviation).  Few long segments are tried first, then more short
ones; exact products are computed for the pairs that could still be among a
query's best.

Vectors that are null, hold null or non-finite components or have another
length than most take no part.  Equal scores are ranked by the smaller id.  A
vector is never its own neighbour; rows that repeat its id count as itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.texts import map_batches, read_table

SEGMENTS = (4, 16)


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Rows whose inner products bound those of ``vectors`` from above."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    means = [p.mean(1) * p.shape[1] ** 0.5 for p in parts]
    deviations = [p.std(1) * p.shape[1] ** 0.5 for p in parts]
    return np.stack(means + deviations, 1)


def best_in_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query: the ids and scores of its best ``k`` among ``vectors``."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    rounding = 1e-9 * np.abs(vectors).max(initial=1) * np.abs(queries).max(initial=1) * vectors.shape[1]
    statistics = [(segment_statistics(queries, s), segment_statistics(vectors, s)) for s in SEGMENTS]
    coarse = statistics[0][0] @ statistics[0][1].T
    for i, query in enumerate(queries):
        left = np.flatnonzero(ids != query_ids[i])
        if len(left) > k:
            # The k best by the coarse bound give the score that others must reach.
            likely = left[np.argpartition(-coarse[i, left], k - 1)[:k]]
            least = (vectors[likely] @ query).min() - rounding
            left = left[coarse[i, left] >= least]
            for of_queries, of_vectors in statistics[1:]:
                left = left[of_vectors[left] @ of_queries[i] >= least]
        scores = np.rint(vectors[left] @ query).astype(np.int64)
        best = np.argsort(-scores, kind="stable")[:k]
        yield int(query_ids[i]), ids[left[best]], scores[best]


def nearest(vectors: DataFrame, is_query, k: int = 20, query_block: int = 2048, block: int = 4096) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best for each
    row where ``is_query`` holds.  ``vectors`` has ``vec_id`` and whole-number
    ``components`` whose products sum to less than 2^53."""
    size = vectors.groupBy(F.size("components").alias("size")).count().orderBy(F.desc("count"), "size").first()
    vectors = vectors.where(F.size("components") == (size["size"] if size else 0))
    n, n_queries = vectors.agg(F.count("*"), F.count_if(is_query)).first()

    def blocks(rows: DataFrame, n_rows: int, per_block: int, name: str) -> DataFrame:
        number = F.pmod(F.xxhash64("vec_id", "components"), F.lit(max(1, ceil(n_rows / per_block)))).alias(f"{name}_block")
        rows = rows.groupBy(number).agg(F.collect_list(F.struct("vec_id", "components")).alias("rows"))
        return rows.select(f"{name}_block", F.col("rows.vec_id").alias(f"{name}_ids"), F.flatten("rows.components").alias(name))

    query_blocks = max(1, ceil(n_queries / query_block))
    queries = blocks(vectors.where(is_query), n_queries, query_block, "query")
    others = blocks(vectors, n, block, "other")
    # Every block of vectors meets every block of queries, each pair in a row of its own.
    others = others.withColumn("query_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))))
    pairs = others.join(queries, "query_block").repartition("query_block", "other_block")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                arrays = [batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in ("query_ids", "query", "other_ids", "other")]
                query_ids, queries, ids, others = arrays
                matrix = lambda flat, n: flat.astype(np.float64).reshape(n, -1)
                found = best_in_block(query_ids, matrix(queries, len(query_ids)), ids, matrix(others, len(ids)), k)
                query_id, vec_ids, scores = zip(*found)
                counts = [len(x) for x in vec_ids]
                columns = [np.repeat(query_id, counts), np.concatenate(vec_ids), np.concatenate(scores)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    found = map_batches(pairs.select("query_ids", "query", "other_ids", "other"), run, "query_id long, vec_id long, score long")
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", ranked).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, root: str, every: int = 20, k: int = 20, steps: int = 64) -> DataFrame:
    """The ``k`` best neighbours of every ``every``-th embedding among all
    others, components rounded down to ``1 / steps``."""
    rows = read_table(spark, root, "embeddings").select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.forall("embedding", finite))
    rows = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x * steps)).alias("components"))
    return nearest(rows, F.col("vec_id") % every == 0, k)
