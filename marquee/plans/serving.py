"""Answering requests from a stored release of the model and the feed.

A release is everything that answers need: the catalogue and its genre sets, the
average taste, the trending feed, and each user's taste and watched movies.  All
its tables are written first and named in one row of the table ``releases``, which
makes them current together; whoever opened an older release keeps reading that
one.  No answer mixes two, and none aggregates all ratings.

Rows of users lie in buckets of bounded size, so that a few users are served from a
few files.  Movies that a user rated after the release are left out of the answers
too, while tastes and scores stay those of the release.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.model import ContentModel, genre_mean_profile
from marquee.plans.routing import ROUTE_REQUESTS_SQL, route_requests
from marquee.sources.store import materialize, read_table, write_table

RELEASES = "releases"
ROWS_PER_BUCKET = 4_000_000


@dataclass
class Release:
    """The tables of one release, by the paths of their snapshots."""

    spark: SparkSession
    n_movies: int
    n_buckets: int
    paths: dict[str, str]

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.paths[name])

    def of_users(self, name: str, users: DataFrame) -> DataFrame:
        """The rows of ``users`` (distinct), read from their buckets alone."""
        buckets = users.select(_bucket(self.n_buckets)).distinct().collect()
        rows = self.table(name).where(F.col("bucket").isin([row["bucket"] for row in buckets]))
        return rows.drop("bucket").join(users, "user_id", "left_semi")


def _bucket(n_buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("user_id"), F.lit(n_buckets)).cast("int").alias("bucket")


def publish(spark: SparkSession, store: str, model: ContentModel, feed: DataFrame,
            rows_per_bucket: int = ROWS_PER_BUCKET) -> Release:
    """Store ``model`` and ``feed`` under ``store`` as the current release."""
    n_buckets = max(1, ceil(model.pairs.count() / rows_per_bucket))
    profiles = materialize(model.user_profile, "profiles")
    shared = {
        "served_catalogue": model.movies.select("movie_id", "title"),
        "served_sets": model.sets,
        "served_set_genres": model.set_genres,
        "served_mean_profile": genre_mean_profile(profiles),
        "served_feed": feed,
    }
    paths = {name: write_table(table, store, name) for name, table in shared.items()}
    for name, table in (("served_profiles", profiles), ("served_watched", model.pairs.select("user_id", "movie_id"))):
        table = table.withColumn("bucket", _bucket(n_buckets)).hint("rebalance", F.col("bucket"))
        paths[name] = write_table(table.sortWithinPartitions("bucket", "user_id"), store, name, ["bucket"])
    row = [(model.n_movies, n_buckets, paths)]
    write_table(spark.createDataFrame(row, "n_movies long, n_buckets int, paths map<string,string>").coalesce(1), store, RELEASES)
    return Release(spark, *row[0])


def open_release(spark: SparkSession, store: str) -> Release:
    """The release that is current now."""
    return Release(spark, *read_table(spark, store, RELEASES).select("n_movies", "n_buckets", "paths").first())


def answer_requests(release: Release, requests: DataFrame, updates: DataFrame | None = None) -> DataFrame:
    """The rows of ``route_requests`` for ``requests``.

    ``updates`` are ratings that came after the release: their movies are not
    recommended to the users who rated them.  A user without ratings in the
    release is still new.
    """
    users = materialize(requests.select("user_id").distinct(), "requesting")
    watched = materialize(release.of_users("served_watched", users), "watched")
    pairs = watched
    if updates is not None:
        since = updates.join(watched.select("user_id").distinct(), "user_id", "left_semi")
        pairs = materialize(watched.unionByName(since.select("user_id", "movie_id")).distinct(), "watched-since")
    model = ContentModel(
        movies=release.table("served_catalogue"),
        n_movies=release.n_movies,
        profile=None,
        idf=None,
        pairs=pairs,
        user_profile=release.of_users("served_profiles", users),
        sets=release.table("served_sets"),
        set_genres=release.table("served_set_genres"),
    )
    return route_requests(model, requests, watched, release.table("served_feed"), release.table("served_mean_profile"))


# Reference SQL (DuckDB dialect): requests are routed as ever, and what known users
# rated in the updates is left out as well.
ANSWER_REQUESTS_SQL = ROUTE_REQUESTS_SQL.replace(
    "r.user_id = u.user_id AND r.movie_id = m.movie_id)",
    "r.user_id = u.user_id AND r.movie_id = m.movie_id)\n"
    "           AND NOT EXISTS (SELECT 1 FROM rating_updates r WHERE r.user_id = u.user_id AND r.movie_id = m.movie_id)",
)
