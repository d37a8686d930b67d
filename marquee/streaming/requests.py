"""Answering form requests as they arrive.

Each micro-batch opens the release of the model and the feed that is current when it
starts, answers from that one alone, and writes the answers as the partition of its
epoch.  A replay replaces that partition, so every request is answered exactly once
across restarts, and a new release takes effect with the next batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.routing import ROUTE_COLUMNS
from marquee.plans.serving import answer_requests, open_release
from marquee.sources.store import hadoop_fs
from marquee.streaming.sources import file_stream, run_available

ANSWERS = "request_id long, user_id long, route string, rank int, movie_id long, title string, score double, epoch long"


def run_router(spark: SparkSession, folder: str, root: str, checkpoint: str, store: str, updates: DataFrame | None = None,
               glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Answer every request landed so far from the releases under ``store``; return
    all answers, which are kept in ``root``.  ``updates`` are ratings since."""
    path = f"{root.rstrip('/')}/answers"

    def answer(batch: DataFrame, epoch_id: int) -> None:
        answers = answer_requests(open_release(batch.sparkSession, store), batch, updates)
        answers.withColumn("epoch", F.lit(epoch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("epoch").parquet(path)

    query = (
        file_stream(spark, "requests", folder, glob, max_files_per_trigger)
        .writeStream.foreachBatch(answer)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return read_answers(spark, path)


def read_answers(spark: SparkSession, path: str) -> DataFrame:
    fs, folder = hadoop_fs(spark, path)
    stored = spark.read.schema(ANSWERS).parquet(path) if fs.exists(folder) else spark.createDataFrame([], ANSWERS)
    return stored.select(*ROUTE_COLUMNS)
