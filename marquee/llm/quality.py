"""Quality scores from a factorisation machine.

Features are hashed words, statistics of the text's structure and the length
that the table records, the last two cut into classes.  Each feature has a
weight and a short vector, and every pair of features interacts by the product
of their vectors.  The sum over all pairs takes linear time, since twice that
sum is the square of the summed vectors less the sum of their squares.

A null or empty text has no words; its structure alone is scored.  A null
``n_chars`` is a class of its own.  Repeated rows get equal scores.  If the
training rows lack one of the classes, every text gets the class they have,
and 1 without any, which keeps all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import FMClassifier
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.labelled import in_fold, labelled_sample
from marquee.llm.texts import SPACED_WORDS, TextBlock, map_batches, read_table, text_blocks

WORD_BUCKETS = 1 << 13
CLASSES = 12
#: Byte classes whose share of the text is a statistic.
BYTE_CLASSES = {
    "digits": range(0x30, 0x3A),
    "capitals": range(0x41, 0x5B),
    "sentence marks": b".,;:!?'\"-()",
    "other symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "line feeds": b"\n",
    "outside ASCII": range(0x80, 0x100),
}
N_STATISTICS = len(BYTE_CLASSES) + 6
N_FEATURES = WORD_BUCKETS + CLASSES * N_STATISTICS


def _share_class(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Class of a share: 0 for none, then finer steps near 0."""
    share = part / np.maximum(whole, 1)
    return np.where(part > 0, 1 + np.clip(CLASSES - 2 + np.log2(np.maximum(share, 1e-9)) * 1.5, 0, CLASSES - 2), 0)


def text_features(block: TextBlock, n_chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents, features and values of a block, in the order of documents.
    The words of a document weigh one together."""
    n = block.last - block.first
    words = block.words(SPACED_WORDS)
    n_words = np.diff(words.offsets)
    owner = np.repeat(np.arange(n), n_words)
    pairs = np.unique(owner << 32 | (words.hashes >> np.uint64(32)).astype(np.int64))
    distinct = np.bincount(pairs >> 32, minlength=n)
    again = np.zeros(len(owner), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    sizes = np.diff(block.offsets)
    at = np.repeat(np.arange(n), sizes)
    statistics = [
        np.log2(n_words + 1),
        np.where(n_chars < 0, 0, 1 + np.log2(np.maximum(n_chars, 0) + 1) / 1.6),
        _share_class(np.bincount(owner, again, n), n_words),
        _share_class(distinct, n_words),
        np.bincount(owner, words.ends - words.starts, n) / np.maximum(n_words, 1) / 1.5,
        _share_class(np.bincount(owner, words.ends - words.starts == 1, n), n_words),
    ]
    for members in BYTE_CLASSES.values():
        table = np.zeros(256, bool)
        table[list(members)] = True
        statistics.append(_share_class(np.bincount(at[table[block.data]], minlength=n), sizes))
    classes = np.clip(np.stack(statistics, 1), 0, CLASSES - 1).astype(np.int64)
    classes += WORD_BUCKETS + CLASSES * np.arange(N_STATISTICS)
    buckets = np.unique(pairs >> 32 << 32 | pairs % WORD_BUCKETS)
    docs, features = buckets >> 32, buckets & 0xFFFFFFFF
    values = 1 / np.bincount(docs, minlength=n)[docs]
    docs = np.concatenate([docs, np.repeat(np.arange(n), N_STATISTICS)])
    order = np.argsort(docs, kind="stable")
    return docs[order], np.concatenate([features, classes.ravel()])[order], np.concatenate([values, np.ones(classes.size)])[order]


@dataclass
class FactorisationMachine:
    intercept: float
    weights: np.ndarray  # a number for each feature
    factors: np.ndarray  # a row for each feature

    def scores(self, block: TextBlock, n_chars: np.ndarray) -> np.ndarray:
        docs, features, values = text_features(block, n_chars)
        n = block.last - block.first
        margin = self.intercept + np.bincount(docs, self.weights[features] * values, n)
        for factor in self.factors.T:
            part = factor[features] * values
            margin += (np.bincount(docs, part, n) ** 2 - np.bincount(docs, part * part, n)) / 2
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def _lengths(batch: pa.RecordBatch, block: TextBlock) -> np.ndarray:
    return batch.column("n_chars").cast(pa.int64()).fill_null(-1).to_numpy(zero_copy_only=False)[block.first : block.last]


def fit(sample: DataFrame, factors: int = 4, iterations: int = 120) -> FactorisationMachine:
    """Learn from a sample with ``text``, ``n_chars`` and ``label``."""
    found = [row["label"] for row in sample.select("label").distinct().collect()]
    if len(found) < 2:
        return FactorisationMachine(-20.0 if found == [0] else 20.0, np.zeros(N_FEATURES), np.zeros((N_FEATURES, 0)))

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                docs, features, values = text_features(block, _lengths(batch, block))
                cuts = np.searchsorted(docs, np.arange(1, block.last - block.first))
                labels = batch.column("label").slice(block.first, block.last - block.first)
                parts = [pa.array(np.split(x, cuts), pa.list_(t)) for x, t in ((features, pa.int32()), (values, pa.float64()))]
                yield pa.RecordBatch.from_arrays([labels, *parts], ["label", "features", "values"])

    rows = map_batches(
        sample.select("text", F.col("n_chars").cast("long"), "label"), featurise, "label int, features array<int>, values array<double>"
    )
    vector = F.udf(lambda features, values: Vectors.sparse(N_FEATURES, features, values), VectorUDT())
    rows = rows.select(F.col("label").cast("double").alias("label"), vector("features", "values").alias("features")).cache()
    machine = FMClassifier(factorSize=factors, maxIter=iterations, stepSize=0.05, regParam=1e-4, initStd=0.05, seed=7, tol=1e-5).fit(rows)
    rows.unpersist()
    return FactorisationMachine(float(machine.intercept), machine.linear.toArray(), machine.factors.toArray())


def score(docs: DataFrame, machine: FactorisationMachine) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [machine.scores(block, _lengths(batch, block)) for block in text_blocks(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(scores or [[]]))], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("n_chars").cast("long"))
    return map_batches(rows, run, "doc_id long, score double")


def keep_good(docs: DataFrame, machine: FactorisationMachine, threshold: float) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [machine.scores(block, _lengths(batch, block)) for block in text_blocks(batch.column("text"))]
            yield batch.filter(pa.array(np.concatenate(scores or [[]]) >= threshold))

    return map_batches(docs, run, docs.schema)


HELD_OUT = (0, 5)


def fit_documents(spark: SparkSession, root: str, per_class: int = 2000) -> FactorisationMachine:
    """A machine learnt from the labelled documents outside the held-out fifth."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "n_chars")
    return fit(labelled_sample(docs, read_table(spark, root, "labels"), "quality", in_fold(*HELD_OUT), per_class))


def score_documents(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every document; ``held_out`` marks the rows kept for measuring."""
    scored = score(read_table(spark, root, "documents"), fit_documents(spark, root))
    return scored.select(
        "doc_id", in_fold(*HELD_OUT).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
