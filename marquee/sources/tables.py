"""Reading the raw inputs.

An input root holds one Parquet table per input, ``<root>/<name>.parquet``
(a file or a folder of files).  ``Inputs`` reads them lazily with the
declared schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.schemas import INPUTS


def input_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(INPUTS[name]).parquet(input_path(root, name))


class Inputs:
    """Lazy accessors for every input table under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUTS:
            return read_input(self.spark, self.root, name)
        raise AttributeError(name)
