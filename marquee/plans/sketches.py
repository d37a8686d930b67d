"""Approximate aggregates with stated error bounds.

* Distinct raters per movie use HyperLogLog sketches of 2^15 registers, whose
  relative standard deviation of 0.6% makes 2% more than three of them.
  Sketches of rarely rated movies stay small, and partial ones are merged, so
  the movie holding a tenth of all rows is no burden to one task.
* Heavy-hitter names use lossy counting: each Arrow batch of mentions
  counts its names locally and forwards only names seen more than
  ``epsilon`` times its row count.  A name loses fewer than ``epsilon``
  times the batch size per batch, so every total is under-counted by less
  than ``epsilon * M`` over all M mentions, and the long tail of rare names
  never crosses the shuffle.
"""

from __future__ import annotations

import sys
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.ranking import top_k
from marquee.plans.trending import NOISE_MARKERS

# Python steps of this module run on executors that may not have the package
# installed, so its functions are shipped by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Binary logarithm of the registers of a distinct-count sketch.
RATERS_LOG_REGISTERS = 15

# Count error allowed per mention, as a fraction of all mentions.
MENTION_EPSILON = 0.001


def approx_distinct_raters(ratings: DataFrame, log_registers: int = RATERS_LOG_REGISTERS) -> DataFrame:
    """``(movie_id, raters_est)``: estimated distinct users per rated movie."""
    sketch = F.hll_sketch_agg("user_id", F.lit(log_registers))
    return ratings.groupBy("movie_id").agg(F.hll_sketch_estimate(sketch).alias("raters_est"))


def _lossy_counts(epsilon: float):
    def count(batches):
        for batch in batches:
            if batch.empty:
                continue
            counts = batch["person"].value_counts()
            floor = int(epsilon * len(batch))
            kept = counts[counts > floor]
            yield pd.DataFrame({"person": kept.index.astype(str), "n": kept.values.astype("int64")})

    return count


def approx_top_mentions(mentions: DataFrame, n: int = 20, epsilon: float = MENTION_EPSILON) -> DataFrame:
    """``(rank, person, mentions_est)``: the n names with the highest
    estimates (ties by name), then without handles, hashtags and links."""
    local = mentions.select("person").mapInPandas(_lossy_counts(epsilon), "person string, n long")
    totals = local.groupBy("person").agg(F.sum("n").alias("mentions_est"))
    ranked = top_k(totals, n, [F.desc("mentions_est"), F.col("person")])
    noisy = None
    for marker in NOISE_MARKERS:
        hit = F.col("person").contains(marker)
        noisy = hit if noisy is None else noisy | hit
    return ranked.where(~noisy).select(F.col("rank").cast("int"), "person", "mentions_est")
