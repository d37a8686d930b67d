"""Streaming post jobs: landing posts and keeping hourly mention tables.

``land_posts`` appends every landed row to a stored table through the file
sink, whose commit log makes the append exactly-once across restarts.

``HourlyPosts`` keeps, per UTC hour of post time, the mention counts, the top
names and the trending feed.  Counts of different batches add up: a batch counts
the names in its own new posts alone, adds them to the stored counts of the hours
that it touches, and writes a new version of just these hours.  A late post thus
rewrites its own hour however late it lands, and neither old texts nor other hours
are read again.  Of several landed copies of a post, the earliest scraped one
counts, once; if that copy lands after a later one was counted, its hour is
counted anew from the stored posts.

Versions are named by the batch that wrote them, and an hour's version holds once
its row in ``hours`` is written, so a replayed batch replaces what its first try
left.  The tables thus belong to one checkpoint.  Copies of a post have one post time.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans import name_model as names_model
from marquee.plans import trending as tr
from marquee.sources.schemas import POSTS
from marquee.sources.store import hadoop_fs, materialize
from marquee.streaming.sources import file_stream, run_available

#: Columns of the stored tables.  All are partitioned by UTC day of post time and by batch.
PARTITIONS = "day string, epoch long"
TABLES = {
    "posts": "post_id long, ts timestamp, scraped_at timestamp, text string, window_start timestamp, replaces boolean",
    "hours": "window_start timestamp",
    "hourly_mention_counts": "window_start timestamp, person string, mentions long, "
    "first struct<ts:timestamp,post_id:long,pos:int>",
    "hourly_top_mentions": "window_start timestamp, rank int, person string, mentions long",
    "trending_feed_hourly": "window_start timestamp, rank int, movie_id long, title string, average_vote double, source string",
}


def land_posts(spark: SparkSession, folder: str, store: str, checkpoint: str, glob: str | None = None) -> DataFrame:
    """Append every landed post row to ``store``; return the stored table."""
    stream = file_stream(spark, "posts", folder, glob)
    query = (
        stream.writeStream.format("parquet")
        .option("path", store)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return spark.read.schema(POSTS).parquet(store)


def _part_key(ts) -> F.Column:
    # From the UTC instant, whatever the session's time zone.
    days = F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int")
    return F.replace(F.date_add(F.lit("1970-01-01").cast("date"), days).cast("string"), F.lit("-"), F.lit(""))


class HourlyPosts:
    """``foreachBatch`` handler maintaining the hourly tables under ``root``.

    ``outputs`` selects among ``counts``, ``top`` and ``feed``; the feed
    needs the catalogue (``movies`` and ``details``).  With a ``tagger``
    (a trained name tagger, see ``marquee.plans.name_model``) names are
    found by the tagger instead of the stated pattern.
    """

    def __init__(self, root: str, outputs=("counts", "top", "feed"), movies: DataFrame | None = None,
                 details: DataFrame | None = None, tagger: PipelineModel | None = None):
        self.root = root.rstrip("/")
        self.outputs = tuple(outputs)
        self.tagger = tagger
        self.participants = None
        self.catalogue = None
        self.started = False
        if "feed" in self.outputs:
            self.participants = materialize(tr.movie_participants(movies, details), "participants")
            self.catalogue = materialize(tr.feed_catalogue(movies, details), "feed-catalogue")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _stored(self, spark: SparkSession, table: str) -> DataFrame:
        """All versions in ``table``, which may not exist yet."""
        schema = f"{TABLES[table]}, {PARTITIONS}"
        fs, path = hadoop_fs(spark, self.path(table))
        if not fs.exists(path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self.path(table))

    def _current(self, spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
        """Each hour's last version in ``table`` (of the batches before ``before``)."""
        hours, rows = self._stored(spark, "hours"), self._stored(spark, table)
        if before is not None:
            hours = hours.where(F.col("epoch") < before)
        last = hours.groupBy("day", "window_start").agg(F.max("epoch").alias("epoch"))
        return rows.join(last, ["day", "window_start", "epoch"], "left_semi")

    def _write(self, rows: DataFrame, table: str, epoch: int) -> None:
        """Store the batch's version of some hours; large days are written by several tasks."""
        columns = [c.split()[0] for c in TABLES[table].split(", ")]
        rows = rows.select(*columns, _part_key(F.col("window_start")).alias("day"), F.lit(epoch).alias("epoch"))
        rows.hint("rebalance", F.col("day")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "day", "epoch"
        ).parquet(self.path(table))

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        if not self.started and not self._stored(spark, "hours").where(F.col("epoch") > epoch_id).isEmpty():
            raise ValueError(f"the tables under {self.root} belong to another checkpoint")
        self.started = True
        posts = tr.distinct_posts(batch.where("ts is not null")).withColumn("window_start", tr.hour_of(F.col("ts")))
        days = posts.select(_part_key(F.col("ts")).alias("day")).distinct()
        days = [row["day"] for row in days.collect()]
        if not days:
            return
        stored = self._stored(spark, "posts").where(F.col("day").isin(days))
        seen = stored.where(F.col("epoch") < epoch_id).groupBy("post_id").agg(F.min("scraped_at").alias("seen_at"))
        posts = posts.join(seen, "post_id", "left").where("seen_at is null or scraped_at < seen_at")
        self._write(posts.withColumn("replaces", F.col("seen_at").isNotNull()), "posts", epoch_id)

        stored = self._stored(spark, "posts").where(F.col("day").isin(days) & (F.col("epoch") <= epoch_id))
        posts = stored.where(F.col("epoch") == epoch_id)
        hours = posts.select("window_start").distinct()
        known = self._current(spark, "hourly_mention_counts", epoch_id).where(F.col("day").isin(days)).join(hours, "window_start", "left_semi")
        replaced = posts.where("replaces").select("window_start").distinct()
        if not replaced.isEmpty():
            anew = tr.distinct_posts(stored.join(replaced, "window_start", "left_semi"))
            posts = posts.join(replaced, "window_start", "left_anti").select(anew.columns).unionByName(anew)
            known = known.join(replaced, "window_start", "left_anti")
        counts = tr.mention_counts(self._mentions(posts), ["window_start"])
        columns = ["window_start", "person", "mentions", "first"]
        counts = counts.select(columns).unionByName(known.select(columns)).groupBy("window_start", "person")
        self._write(counts.agg(F.sum("mentions").alias("mentions"), F.min("first").alias("first")), "hourly_mention_counts", epoch_id)

        counts = self._stored(spark, "hourly_mention_counts").where(F.col("day").isin(days) & (F.col("epoch") == epoch_id))
        if "top" in self.outputs or "feed" in self.outputs:
            by = ["window_start"]
            top = tr.top_mentions(counts, by)
            if "top" in self.outputs:
                self._write(top, "hourly_top_mentions", epoch_id)
            if "feed" in self.outputs:
                matched = tr.best_matched_movies(self.participants, top, self.catalogue, by)
                feed = tr.trending_feed(matched, self.catalogue, by, groups=counts.select("window_start").distinct())
                self._write(feed, "trending_feed_hourly", epoch_id)
        self._write(hours, "hours", epoch_id)

    def _mentions(self, posts: DataFrame) -> DataFrame:
        posts = posts.select(POSTS.names)
        if self.tagger is None:
            mentions = tr.person_mentions(posts, distinct=False)
        else:
            pairs = names_model.candidate_pairs(posts, distinct=False)
            mentions = names_model.tag_names(self.tagger, pairs).select("post_id", "ts", "pos", "person")
        return mentions.withColumn("window_start", tr.hour_of(F.col("ts")))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """The hourly table as it stands; empty if no post had a name."""
        return self._current(spark, table).drop("day", "epoch", "first")


def run_hourly(spark: SparkSession, folder: str, root: str, checkpoint: str, outputs, movies=None, details=None,
               glob: str | None = None, max_files_per_trigger: int | None = None,
               tagger: PipelineModel | None = None) -> HourlyPosts:
    """Process every post landed so far (``availableNow``) into the hourly
    tables; rerunning with the same checkpoint picks up only new files."""
    handler = HourlyPosts(root, outputs, movies, details, tagger)
    stream = file_stream(spark, "posts", folder, glob, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return handler


# Reference SQL (DuckDB dialect): the landed table is every posts row.
LAND_POSTS_SQL = "SELECT post_id, ts, scraped_at, text FROM posts"
