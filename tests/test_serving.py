"""Scoring in blocks, the stored model, stored tables on a rerun, and rating
deliveries that land split or out of order."""

import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.plans import ratings_merge
from marquee.sources.store import latest_snapshot, read_table
from marquee.sources.tables import Inputs
from marquee.streaming import ratings as stream_ratings
from tests.helpers import data_dir, normalized


def test_listed_users_are_served_from_the_stored_model(spark, tmp_path):
    root, store = data_dir("sf0.001"), str(tmp_path)
    everyone = jobs.recommend_known_users(spark, root).collect()
    some = sorted({r.user_id for r in everyone})[:3]
    jobs.build_content_model(spark, root, store)
    served = jobs.recommend_for_user_ids(spark, root, [*some, some[0], -5], store)
    assert normalized(served.collect()) == normalized(r for r in everyone if r.user_id in some)
    assert jobs.recommend_for_user_ids(spark, root, [], store).isEmpty()


def test_a_rerun_becomes_current(spark, tmp_path):
    root, store = data_dir("sf0.001"), str(tmp_path)
    jobs.dim_user(spark, root, store)
    first = latest_snapshot(spark, store, "dim_user")
    again = jobs.dim_user(spark, root, store)
    assert latest_snapshot(spark, store, "dim_user") > first
    assert normalized(read_table(spark, store, "dim_user").collect()) == normalized(again.collect())


def test_split_and_late_deliveries(spark, tmp_path):
    i = Inputs(spark, data_dir("odd"))
    stream_ratings.seed_ratings(i.ratings, f"{tmp_path}/store")
    landing = f"{tmp_path}/landing"
    run = lambda: stream_ratings.run_merge(spark, landing, f"{tmp_path}/store", f"{tmp_path}/checkpoint", max_files_per_trigger=1)
    i.rating_updates.limit(0).write.parquet(landing)
    assert normalized(run().collect()) == normalized(i.ratings.collect())
    for part in (F.col("batch_id") > 4, F.coalesce(F.col("batch_id") <= 4, F.lit(True))):
        i.rating_updates.where(part).orderBy(F.desc("ts")).repartition(3).write.mode("append").parquet(landing)
        merged = run()
    assert normalized(merged.collect()) == normalized(ratings_merge.upsert_ratings(i.ratings, i.rating_updates).collect())
