"""Requests answered from stored releases."""

from marquee import jobs
from marquee.plans import serving
from marquee.plans import trending as tr
from marquee.sources.tables import Inputs
from marquee.streaming.requests import run_router
from tests.helpers import assert_same_rows, data_dir, duck, normalized


def test_answers_between_rebuilds_and_from_few_files(spark, tmp_path):
    root, store = data_dir("sf0.001"), str(tmp_path)
    i, m = jobs._model(spark, root)
    feed = tr.feed_from_posts(i.posts, i.movies, i.movie_details)
    release = serving.publish(spark, store, m, feed, rows_per_bucket=100)
    answers = jobs.answer_requests_between_rebuilds(spark, root, store)
    assert_same_rows(answers, duck(root), serving.ANSWER_REQUESTS_SQL)
    one = i.requests.join(i.ratings, "user_id", "left_semi").select("user_id").limit(1)
    plan = release.of_users("served_watched", one)._jdf.queryExecution().toString()
    assert release.n_buckets > 20 and "PartitionFilters: [isnotnull(bucket" in plan
    assert serving.answer_requests(release, i.requests.limit(0)).count() == 0


def test_the_stream_keeps_to_one_release_and_restarts(spark, tmp_path):
    root = data_dir("sf0.001")
    i = Inputs(spark, root)
    store, landing = f"{tmp_path}/store", f"{tmp_path}/landing"
    run = lambda: run_router(spark, landing, f"{tmp_path}/out", f"{tmp_path}/checkpoint", store)
    jobs.publish_release(spark, root, store)
    older = serving.open_release(spark, store)
    before = jobs.route_requests(spark, root, store).collect()
    half = i.requests.where("request_id % 2 = 0")
    half.write.parquet(landing)
    first = {r["request_id"] for r in half.collect()}
    assert normalized(run().collect()) == normalized(r for r in before if r["request_id"] in first)
    # The next release knows no feed; an opened one stays as it was.
    model = jobs._model(spark, root)[1]
    serving.publish(spark, store, model, older.table("served_feed").limit(0))
    assert older.table("served_feed").count() > 0
    i.requests.where("request_id % 2 = 1").write.mode("append").parquet(landing)
    expected = [r for r in before if r["request_id"] in first or r["route"] != "feed"]
    assert normalized(run().collect()) == normalized(expected)
    assert normalized(run().collect()) == normalized(expected)
