"""File-stream readers with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.schemas import INPUTS
from marquee.sources.store import hadoop_fs
from marquee.sources.tables import input_path


def landing_place(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """Where the files of input ``name`` land: its own folder, or ``root`` with
    the file's name when the table is a single file."""
    fs, path = hadoop_fs(spark, input_path(root, name))
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        return path.toString(), None
    return root, path.getName()


def file_stream(spark: SparkSession, name: str, folder: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files landing in ``folder`` (optionally only those
    whose name matches ``glob``) with the declared schema of input ``name``."""
    reader = spark.readStream.schema(INPUTS[name])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_available(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
