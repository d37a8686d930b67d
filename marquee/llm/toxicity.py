"""Toxicity scores from character n-grams weighted by naive Bayes.

Each distinct n-gram of a text is a feature whose value is the logarithm of how
much more often toxic training texts hold it than others; a logistic regression
learns a weight for each.  The n-grams that tell the classes apart best are
kept.  Texts are scored whole: every n-gram of a text counts once, so a few
words stand out in a long text as much as in a short one.

A null or empty text has no n-grams and gets the model's base score.  Repeated
rows get equal scores.  If the training rows lack one of the classes, the score
is the share of toxic rows among them, 0 without any.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.labelled import in_fold, labelled_sample
from marquee.llm.texts import TextBlock, map_batches, read_table, text_blocks

ORDERS = (4, 6, 8)
TABLE_BITS = 22
#: Texts are counted in blocks of about this size, and the counts leave in slices.
COUNTED_BYTES, SLICE_ROWS = 1 << 18, 1 << 16
#: Longer texts are read in pieces.
PIECE_BYTES = 1 << 20


def distinct(values: list[np.ndarray]) -> np.ndarray:
    """The different values of all arrays, in order."""
    values = np.sort(np.concatenate(values), kind="stable") if values else np.zeros(0, np.int64)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def pieces(block: TextBlock) -> Iterator[TextBlock]:
    """The block, or overlapping pieces of its only text if that is long; together
    they have the same distinct n-grams."""
    size = len(block.data)
    if size <= 2 * PIECE_BYTES or block.last - block.first > 1:
        yield block
        return
    begins = np.append((block.data & 0xC0) != 0x80, True)  # of characters
    for at in range(0, size, PIECE_BYTES):
        start = at + int(np.argmax(begins[at:]))
        stop = min(size, at + PIECE_BYTES + 4 * max(ORDERS))
        stop += int(np.argmax(begins[stop:]))
        yield TextBlock(block.first, block.last, block.data[start:stop], np.array([0, stop - start]))


def character_ngrams(block: TextBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order: a 32-bit hash of every n-gram of the block, ASCII in
    lower case, and the document it belongs to (-1 if it spans two)."""
    chars = np.frombuffer(block.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    begins = np.flatnonzero((block.data & 0xC0) != 0x80)
    offsets = np.searchsorted(begins, block.offsets)
    chars = np.where((chars >= 65) & (chars <= 90), chars + 32, chars).astype(np.uint32)
    owner = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    hashes = np.full(len(chars), 17, np.uint32)
    for order in range(1, max(ORDERS) + 1):
        if len(chars) < order:
            return
        hashes = hashes[: len(chars) - order + 1] * np.uint32(0x01000193) + chars[order - 1 :]
        if order in ORDERS:
            mixed = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * order)
            last = owner[order - 1 :]
            yield mixed ^ (mixed >> np.uint32(13)), np.where(owner[: len(last)] == last, last, -1)


@dataclass
class NgramModel:
    """Kept n-grams by hash, the value and the learnt weight of each."""

    hashes: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def __post_init__(self):
        # Numbers from 1, found by the low bits of the hash and confirmed by the whole of it.
        self.table = np.zeros(1 << TABLE_BITS, np.uint16)
        self.table[self.hashes & np.uint32((1 << TABLE_BITS) - 1)] = np.arange(1, len(self.hashes) + 1)
        self.keys = np.concatenate([np.zeros(1, np.uint32), self.hashes])

    def features(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Documents and numbers of the kept n-grams in them, each pair once."""
        pairs = [np.zeros(0, np.int64)]
        for hashes, owner in (ngrams for piece in pieces(block) for ngrams in character_ngrams(piece)):
            number = self.table[hashes & np.uint32((1 << TABLE_BITS) - 1)]
            at = np.flatnonzero(number)
            at = at[(self.keys[number[at]] == hashes[at]) & (owner[at] >= 0)]
            pairs.append(distinct([owner[at].astype(np.int64) << 16 | number[at] - 1]))
        pairs = distinct(pairs)
        return pairs >> 16, pairs & 0xFFFF

    def scores(self, block: TextBlock) -> np.ndarray:
        docs, numbers = self.features(block)
        effect = (self.ratios * self.weights)[numbers]
        return 1 / (1 + np.exp(-self.intercept - np.bincount(docs, effect, block.last - block.first)))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each class hold each n-gram, summed over a small block,
    for one order at a time."""
    for batch in batches:
        labels = batch.column("label").to_numpy(zero_copy_only=False)
        for block in text_blocks(batch.column("text"), COUNTED_BYTES):
            parts = [[] for _ in ORDERS]
            for piece in pieces(block):
                for order, (hashes, owner) in zip(parts, character_ngrams(piece)):
                    order.append(distinct([hashes[owner >= 0].astype(np.int64) << 32 | owner[owner >= 0]]))
                    if len(order) == 4:
                        order[:] = [distinct(order)]
            while parts:
                pairs = distinct(parts.pop())
                new = np.append(True, pairs[1:] >> 32 != pairs[:-1] >> 32)[: len(pairs)]
                found, where = pairs[new] >> 32 & 0xFFFFFFFF, np.cumsum(new) - 1
                is_toxic = labels[block.first + (pairs & 0xFFFFFFFF)] == 1
                every = np.bincount(where, minlength=len(found))
                toxic = np.bincount(where[is_toxic], minlength=len(found))
                for at in range(0, len(found), SLICE_ROWS):
                    counts = (x[at : at + SLICE_ROWS] for x in (found, toxic, every - toxic))
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in counts], ["ngram", "toxic", "clean"])


def evidence(toxic: Column, clean: Column, n_toxic: int, n_clean: int) -> Column:
    """The G statistic of an n-gram that so many of the toxic and clean texts
    hold: how surely its rates in the two classes differ."""
    held, n = toxic + clean, n_toxic + n_clean
    term = lambda seen, all_held, size: F.when(seen > 0, seen * F.log(seen * n / (all_held * size))).otherwise(0.0)
    with_it = term(toxic, held, n_toxic) + term(clean, held, n_clean)
    return 2 * (with_it + term(n_toxic - toxic, n - held, n_toxic) + term(n_clean - clean, n - held, n_clean))


def fit(sample: DataFrame, n_features: int = 8000, least_evidence: float = 15.0, smoothing: float = 1.0, penalty: float = 1e-3) -> NgramModel:
    """Learn from a sample with ``text`` and ``label``; it is read in passes.

    N-grams whose ``evidence`` is below ``least_evidence`` are left out: among
    so many, weaker differences arise by chance, above all in small samples.
    """
    sizes = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    if len(sizes) < 2:
        share = min(max(float(sizes.get(1, 0) > 0), 1e-9), 1 - 1e-9)
        none = np.zeros(0)
        return NgramModel(np.zeros(0, np.uint32), none, none, float(np.log(share / (1 - share))))
    counts = map_batches(sample.select("text", "label"), _count_ngrams, "ngram long, toxic long, clean long")
    counts = counts.groupBy("ngram").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    rate = lambda column, n: (F.col(column) + smoothing) / (n + 2 * smoothing)
    ratio = F.log(rate("toxic", sizes[1]) / rate("clean", sizes[0]))
    kept = (
        counts.withColumn("evidence", evidence(F.col("toxic"), F.col("clean"), sizes[1], sizes[0]))
        .where(F.col("evidence") >= least_evidence)
        .withColumn("ratio", ratio)
        .orderBy(F.desc("evidence"), "ngram")
        .limit(n_features)
        .collect()
    )
    if not kept:  # nothing tells the classes apart
        none = np.zeros(0)
        return NgramModel(np.zeros(0, np.uint32), none, none, float(np.log(sizes[1] / sizes[0])))
    hashes = np.array([row["ngram"] for row in kept], np.uint32)
    ratios = np.array([row["ratio"] for row in kept])
    model = NgramModel(hashes, ratios, np.zeros(len(kept)), 0.0)

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                docs, numbers = model.features(block)
                parts = np.split(numbers, np.searchsorted(docs, np.arange(1, block.last - block.first)))
                labels = batch.column("label").slice(block.first, block.last - block.first)
                yield pa.RecordBatch.from_arrays([labels, pa.array(parts, pa.list_(pa.int32()))], ["label", "held"])

    vector = F.udf(lambda held: Vectors.sparse(len(ratios), held, ratios[held]), VectorUDT())
    rows = map_batches(sample.select("text", "label"), featurise, "label int, held array<int>")
    rows = rows.select(F.col("label").cast("double").alias("label"), vector("held").alias("features")).cache()
    fitted = LogisticRegression(maxIter=40, regParam=penalty, standardization=False).fit(rows)
    rows.unpersist()
    return NgramModel(hashes, ratios, fitted.coefficients.toArray(), float(fitted.intercept))


def score(docs: DataFrame, model: NgramModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.scores(block) for block in text_blocks(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(scores or [[]]))], ["doc_id", "score"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run, "doc_id long, score double")


def score_documents(spark: SparkSession, root: str, per_class: int = 3000, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labelled ones;
    ``held_out`` marks the third kept for measuring."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = in_fold(1, 3)
    model = fit(labelled_sample(docs, read_table(spark, root, "labels"), "toxic", held_out, per_class))
    scored = score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
