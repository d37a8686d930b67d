"""Streaming merge of rating update deliveries into the stored ratings.

Each delivery is first stored as it came, under the number of its micro-batch.  From
time to time, and at the end of a run, the waiting deliveries are merged into the
ratings.  Ratings lie in buckets of users, and only buckets with updates are written
anew.  One row of the table ``ratings_versions`` then names the files of every bucket
and the last merged delivery, so a merge counts as a whole or not at all, and reading
never meets more than a few waiting deliveries.

Merged rows keep the number of the delivery that they came from.  Which update wins
thus depends neither on the order in which files land nor on how a delivery is split.
The store belongs to one checkpoint.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.ratings_merge import KEY, RATING_COLUMNS
from marquee.sources.store import hadoop_fs, read_table, write_table
from marquee.streaming.sources import file_stream, run_available

TABLE = "ratings"
UPDATES = "rating_updates"
VERSIONS = "ratings_versions"
ROWS_PER_BUCKET = 4_000_000
STORED = "user_id long, movie_id long, rating double, ts timestamp_ntz, batch_id int"
#: Deliveries without a number rank below all others, but above the first ratings.
NO_NUMBER = -(2**31)


def _commit(spark: SparkSession, root: str, n_buckets: int, merged_to: int, rows: DataFrame, paths: dict[int, str]) -> None:
    """Store ``rows`` as the new content of their buckets, and make it current."""
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("user_id"), F.lit(n_buckets)).cast("int"))
    rows = rows.hint("rebalance", F.col("bucket")).sortWithinPartitions("bucket", "user_id")
    path = write_table(rows, root, TABLE, ["bucket"])
    written = spark.read.schema(f"{STORED}, bucket int").parquet(path).select("bucket").distinct().collect()
    paths = paths | {row["bucket"]: f"{path}/bucket={row['bucket']}" for row in written}
    version = spark.createDataFrame([(n_buckets, merged_to, paths)], "n_buckets int, merged_to long, paths map<int,string>")
    write_table(version.coalesce(1), root, VERSIONS)


def seed_ratings(ratings: DataFrame, root: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> None:
    """Store the ratings that updates are merged into."""
    rows = ratings.select(*RATING_COLUMNS, F.lit(None).cast("int").alias("batch_id"))
    _commit(ratings.sparkSession, root, max(1, ceil(ratings.count() / rows_per_bucket)), -1, rows, {})


def _merge(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """``stored`` with every updated key replaced by the winner among all its updates."""
    earlier = stored.where("batch_id is not null").join(updates.select(*KEY).distinct(), KEY, "left_semi")
    best = F.max(F.struct("batch_id", "ts", "rating")).alias("w")
    winners = updates.select(stored.columns).unionByName(earlier).groupBy(*KEY).agg(best)
    kept = stored.join(winners.select(*KEY), KEY, "left_anti")
    return kept.unionByName(winners.select(*KEY, "w.rating", "w.ts", "w.batch_id"))


class StoredRatings:
    """The current version of the ratings under ``root``, and the updates since."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.n_buckets, self.merged_to, self.paths = read_table(spark, root, VERSIONS).select("n_buckets", "merged_to", "paths").first()

    def rows(self, buckets: list[int] | None = None) -> DataFrame:
        paths = [path for bucket, path in self.paths.items() if buckets is None or bucket in buckets]
        return self.spark.read.schema(STORED).parquet(*paths) if paths else self.spark.createDataFrame([], STORED)

    def waiting(self) -> DataFrame:
        fs, path = hadoop_fs(self.spark, f"{self.root}/{UPDATES}")
        if not fs.exists(path):
            return self.spark.createDataFrame([], f"{STORED}, epoch long")
        updates = self.spark.read.schema(f"{STORED}, epoch long").parquet(f"{self.root}/{UPDATES}")
        return updates.where(F.col("epoch") > self.merged_to)

    def merged(self) -> DataFrame:
        return _merge(self.rows(), self.waiting()).select(*RATING_COLUMNS)


def compact(spark: SparkSession, root: str) -> None:
    """Merge the waiting deliveries into the stored ratings."""
    stored = StoredRatings(spark, root)
    waiting = stored.waiting()
    last = waiting.agg(F.max("epoch")).first()[0]
    if last is None:
        return
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(stored.n_buckets)).cast("int").alias("bucket")
    touched = [row["bucket"] for row in waiting.select(bucket).distinct().collect()]
    _commit(spark, root, stored.n_buckets, last, _merge(stored.rows(touched), waiting), stored.paths)


def merged_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The stored ratings with all updates landed so far."""
    return StoredRatings(spark, root).merged()


def run_merge(spark: SparkSession, folder: str, root: str, checkpoint: str, glob: str | None = None,
              max_files_per_trigger: int | None = None, compact_every: int = 16) -> DataFrame:
    """Merge every delivery landed so far; return the merged ratings."""
    path = f"{root.rstrip('/')}/{UPDATES}"

    def store(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.select(*RATING_COLUMNS, F.coalesce("batch_id", F.lit(NO_NUMBER)).alias("batch_id"))
        rows.withColumn("epoch", F.lit(epoch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("epoch").parquet(path)
        if epoch_id % compact_every == compact_every - 1:
            compact(batch.sparkSession, root)

    query = (
        file_stream(spark, "rating_updates", folder, glob, max_files_per_trigger)
        .writeStream.foreachBatch(store)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    compact(spark, root)
    return merged_ratings(spark, root)
