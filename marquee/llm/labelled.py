"""Labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.sources.store import materialize


def in_fold(fold: int, folds: int) -> Column:
    """Whether ``doc_id`` falls in ``fold``, by the crc32 of its text form."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, held_out: Column, per_class: int) -> DataFrame:
    """The rows of ``docs`` to learn from, with their ``label`` 0 or 1, stored
    for repeated reading.

    At most ``per_class`` labelled ids of each class are taken, in the order of
    a hash of the id, so the sample stays small at any size of the corpus.
    """
    usable = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(~held_out)
    picked = [usable.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    picks = picked[0].union(picked[1]).dropDuplicates(["doc_id"])
    return materialize(docs.join(F.broadcast(picks), "doc_id"), "labelled")
