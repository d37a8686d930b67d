"""Streams against their batch forms, across restarts; merge properties;
error bounds of the sketches."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marquee.plans import ratings_merge as merge
from marquee.plans import sketches as sk
from marquee.plans import trending as tr
from marquee.sources.tables import Inputs
from marquee.streaming import posts as stream_posts
from marquee.streaming import ratings as stream_ratings
from tests.helpers import data_dir, land_in_parts, normalized


def test_hourly_stream_equals_batch_across_restart(spark):
    root = data_dir("sf0.001")
    staging = tempfile.mkdtemp(prefix="stage-")
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="hourly-")
    parts = land_in_parts(os.path.join(root, "posts.parquet"), staging, "posts", 4, sort_by="scraped_at")
    i = Inputs(spark, root)
    # First run sees half of the files, the restart the rest.
    for path in parts[:2]:
        os.link(path, os.path.join(landing, os.path.basename(path)))
    stream_posts.run_hourly(spark, landing, out, f"{out}/_ck", ("counts", "top", "feed"), i.movies, i.movie_details,
                            max_files_per_trigger=1)
    for path in parts[2:]:
        os.link(path, os.path.join(landing, os.path.basename(path)))
    handler = stream_posts.run_hourly(spark, landing, out, f"{out}/_ck", ("counts", "top", "feed"), i.movies,
                                      i.movie_details, max_files_per_trigger=1)
    mentions = tr.person_mentions(i.posts).withColumn("window_start", tr.hour_of(F.col("ts")))
    counts = tr.mention_counts(mentions, ["window_start"]).select("window_start", "person", "mentions")
    assert normalized(handler.read(spark, "hourly_mention_counts").collect()) == normalized(counts.collect())
    feed = tr.feed_from_posts(i.posts, i.movies, i.movie_details, hourly=True)
    got = handler.read(spark, "trending_feed_hourly").select(*feed.columns)
    assert normalized(got.collect()) == normalized(feed.collect())
    stored = spark.read.parquet(f"{out}/posts")
    assert stored.count() == stored.select("post_id").distinct().count() == tr.distinct_posts(i.posts).count()


def test_land_posts_keeps_every_row_once(spark):
    root = data_dir("odd")
    landing = tempfile.mkdtemp(prefix="landing-")
    land_in_parts(os.path.join(root, "posts.parquet"), landing, "posts", 3)
    out = tempfile.mkdtemp(prefix="land-")
    stream_posts.land_posts(spark, landing, f"{out}/posts", f"{out}/_ck")
    again = stream_posts.land_posts(spark, landing, f"{out}/posts", f"{out}/_ck")
    assert normalized(again.collect()) == normalized(Inputs(spark, root).posts.collect())


def test_upsert_is_idempotent_and_incremental(spark):
    i = Inputs(spark, data_dir("odd"))
    once = merge.upsert_ratings(i.ratings, i.rating_updates)
    twice = merge.upsert_ratings(once, i.rating_updates)
    assert normalized(once.collect()) == normalized(twice.collect())
    stepwise = i.ratings
    for batch in range(1, 9):
        stepwise = merge.upsert_ratings(stepwise, i.rating_updates.where(F.col("batch_id") == batch))
    assert normalized(stepwise.collect()) == normalized(once.collect())


def test_rating_stream_per_delivery_with_restart(spark):
    root = data_dir("sf0.001")
    i = Inputs(spark, root)
    staging = tempfile.mkdtemp(prefix="stage-")
    landing = tempfile.mkdtemp(prefix="landing-")
    updates = pq.read_table(os.path.join(root, "rating_updates.parquet"))
    paths = []
    for batch in range(1, 9):
        path = os.path.join(staging, f"updates-{batch:02d}.parquet")
        pq.write_table(updates.filter(pc.equal(updates["batch_id"], batch)), path)
        paths.append(path)
    store = tempfile.mkdtemp(prefix="ratings-")
    stream_ratings.seed_ratings(i.ratings, store)
    for path in paths[:3]:
        os.link(path, os.path.join(landing, os.path.basename(path)))
    stream_ratings.run_merge(spark, landing, store, f"{store}/_ck")
    for path in paths[3:]:
        os.link(path, os.path.join(landing, os.path.basename(path)))
    result = stream_ratings.run_merge(spark, landing, store, f"{store}/_ck")
    expected = merge.upsert_ratings(i.ratings, i.rating_updates)
    assert normalized(result.collect()) == normalized(expected.collect())


def test_distinct_raters_within_bound(spark):
    ratings = Inputs(spark, data_dir("sf0.01")).ratings
    exact = ratings.groupBy("movie_id").agg(F.countDistinct("user_id").alias("n"))
    both = sk.approx_distinct_raters(ratings).join(exact, "movie_id")
    errors = [abs(r.raters_est - r.n) / r.n for r in both.collect()]
    assert len(errors) == ratings.select("movie_id").distinct().count()
    assert max(errors) <= 0.05
    assert sum(e <= 0.02 for e in errors) >= 0.99 * len(errors)


def test_approx_top_mentions_within_bound(spark):
    posts = Inputs(spark, data_dir("sf0.01")).posts
    mentions = tr.person_mentions(posts)
    total = mentions.count()
    exact = {r.person: r.n for r in mentions.groupBy("person").agg(F.count("*").alias("n")).collect()}
    got = sk.approx_top_mentions(mentions).collect()
    c20 = sorted(exact.values(), reverse=True)[19]
    for r in got:
        assert abs(r.mentions_est - exact[r.person]) <= 0.001 * total
        assert exact[r.person] >= c20 - 0.002 * total
    returned = {r.person for r in got}
    for person, n in exact.items():
        if n >= c20 + 0.002 * total and not any(m in person for m in ("http", "@", "#")):
            assert person in returned
