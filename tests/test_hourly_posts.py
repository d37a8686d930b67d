"""Hourly tables of posts: late posts, copies, replays and empty input."""

from datetime import datetime, timedelta

import pytest

from marquee import jobs
from marquee.plans import trending as tr
from marquee.sources.schemas import MOVIE_DETAILS, MOVIES, POSTS
from marquee.streaming.posts import HourlyPosts

START = datetime(2021, 3, 1, 12)


def post(post_id, hours, text, landed=0):
    return post_id, START + timedelta(hours=hours), START + timedelta(hours=hours, minutes=landed), text


def counts(spark, handler):
    rows = handler.read(spark, "hourly_mention_counts").collect()
    return {((r["window_start"] - START) // timedelta(hours=1), r["person"]): r["mentions"] for r in rows}


def test_batches_add_up_hour_by_hour(spark, tmp_path):
    handler = HourlyPosts(str(tmp_path), ("counts", "top"))
    batch = lambda *rows: spark.createDataFrame(rows, POSTS)
    first = batch(post(1, 0, "movie Ann Lee, Bob Ray", 5), post(1, 0, "movie Ann Lee, Bob Ray", 9), post(2, 30, "film Ann Lee"), post(3, 1, None))
    handler(first, 0)
    assert counts(spark, handler) == {(0, "Ann Lee"): 1, (0, "Bob Ray"): 1, (30, "Ann Lee"): 1}
    late = batch(post(4, 0, "film Ann Lee"), post(1, 0, "movie Ann Lee, Bob Ray", 20))
    for _ in range(2):  # the second call replays the batch
        handler(late, 1)
        assert counts(spark, handler) == {(0, "Ann Lee"): 2, (0, "Bob Ray"): 1, (30, "Ann Lee"): 1}
    written = spark.read.parquet(f"{tmp_path}/hourly_top_mentions").where("epoch = 1").select("window_start").distinct()
    assert [r[0] for r in written.collect()] == [START]
    # An earlier copy that lands last takes the place of the counted one.
    handler(batch(post(1, 0, "movie Cy Fox", 1)), 2)
    assert counts(spark, handler) == {(0, "Ann Lee"): 1, (0, "Cy Fox"): 1, (30, "Ann Lee"): 1}
    with pytest.raises(ValueError):
        HourlyPosts(str(tmp_path), ("counts",))(late, 0)


@pytest.mark.parametrize("rows", [[], [post(1, 0, "nothing to see"), post(2, 0, None)]])
def test_posts_without_names_give_empty_tables(spark, tmp_path, rows):
    for name, schema, table in (("posts", POSTS, rows), ("movies", MOVIES, []), ("movie_details", MOVIE_DETAILS, [])):
        spark.createDataFrame(table, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (jobs.hourly_mention_counts, jobs.hourly_top_mentions, jobs.trending_feed_hourly):
        result = job(spark, str(tmp_path))
        assert result.count() == 0 and result.columns[0] == "window_start"


def test_feed_takes_few_movies_of_a_popular_person(spark):
    # Made-up people: one in 500 movies, one in three, of which two are among the best of the first.
    participants = [(m, "cast", "Ann Bell") for m in range(500)] + [(m, "director", "Bo Cole") for m in (7, 499, 900)]
    participants = spark.createDataFrame(participants, "movie_id long, role string, person string")
    catalogue = spark.createDataFrame(
        [(m, f"M{m}", m, None if m % 5 == 0 else m % 9 / 1.0) for m in range(1000)],
        "movie_id long, title string, num_votes long, average_vote double",
    )
    names = spark.createDataFrame([(h, p) for h in range(40) for p in ("Ann Bell", "Bo Cole")[h % 3 // 2:]], "hour int, person string")
    best = tr.best_matched_movies(participants, names, catalogue, ["hour"])
    assert best.groupBy("hour").count().agg({"count": "max"}).first()[0] <= 2 * tr.FEED_SIZE
    every = tr.matched_movies(participants, names, ["hour"])
    feeds = [sorted(tr.trending_feed(m, catalogue, ["hour"], groups=names.select("hour").distinct()).collect()) for m in (best, every)]
    assert feeds[0] == feeds[1] and len(feeds[0]) == 400
