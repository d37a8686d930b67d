"""From raw documents to token ids, in stages that can be run one by one.

Documents of low quality go, one document of each group of near duplicates
stays, documents that hold benchmark questions go, credentials are blanked out,
and what is left is encoded.  Every stage takes and returns a table; all but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import bpe, decontaminate, jaccard, quality, secret_scan
from marquee.llm.texts import read_table
from marquee.sources.store import materialize


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, quality.fit_documents(spark, root), threshold=0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose word 5-grams are similar to 0.8 or more."""
    return jaccard.keep_one(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without benchmark questions."""
    found = decontaminate.find_items(docs, read_table(spark, root, "benchmark")).select("doc_id").distinct()
    return docs.join(materialize(found, "contaminated"), "doc_id", "left_anti").select(docs.columns)


def blank_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with a mark in place of every credential."""
    return secret_scan.redact(docs, secret_scan.find_secrets(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of every document (32-bit little-endian), and the
    length of the text that they decode to."""
    coded = bpe.round_trip(docs, bpe.default_tokenizer("byte_bpe_50k.json"))
    return coded.select("doc_id", "n_tokens", "ids", F.length("decoded").cast("long").alias("n_chars"))


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("secrets", blank_secrets),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each is stored before the next reads it."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
