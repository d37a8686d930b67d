"""A versioned Parquet table store.

A table lives in ``<root>/<name>/`` as a set of snapshots,
``snapshot=<run id>``.  Writing a table writes a complete new snapshot; it
becomes current only when Spark commits it (its ``_SUCCESS`` marker exists),
so readers never see a half-written table and a failed write leaves the old
one in place.  Nothing is deleted: old snapshots are left for retention
tooling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.config import new_run_id, storage_root


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new snapshot of table ``name``; return its path."""
    path = f"{root.rstrip('/')}/{name}/snapshot={new_run_id()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def latest_snapshot(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the newest committed snapshot of ``name``, or None."""
    fs, table = hadoop_fs(spark, f"{root.rstrip('/')}/{name}")
    if not fs.exists(table):
        return None
    committed = []
    for status in fs.listStatus(table):
        child = status.getPath()
        if status.isDirectory() and child.getName().startswith("snapshot="):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
                committed.append(child.toString())
    return max(committed) if committed else None


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the current snapshot of table ``name``."""
    path = latest_snapshot(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no committed snapshot of {name} under {root}")
    return spark.read.parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared storage root and read it
    back.

    Used for intermediate tables that several branches of a plan read: it
    cuts their lineage like a checkpoint, and unlike a checkpoint the read
    carries file sizes, so the planner sizes joins on it correctly (a small
    table is broadcast rather than streamed through one task).  The files
    stay with the other scratch data under the storage root.
    """
    spark = df.sparkSession
    path = f"{storage_root(spark)}/marquee/scratch/{new_run_id()}-{label}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
