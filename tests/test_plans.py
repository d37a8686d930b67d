"""Plan checks: no all-pairs joins anywhere, Python only where intended."""

import contextlib
import io
import re

import pytest

from marquee import jobs
from marquee.plans import model
from tests.helpers import data_dir

ALL_PAIRS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")

# Jobs allowed a Python step: the HTML parse, lossy counting and the
# vectorised set scoring.
PYTHON_ALLOWED = {"poster_urls", "request_movie_cards", "approx_top_mentions", "predict_scores",
                  "scores_for_requesting_users"}

CHECKED = [
    "recommend_known_users", "recommend_cold_start", "route_requests", "predict_scores", "dim_movie", "dim_actor",
    "encode_genres", "encode_cast", "movies_by_people", "popular_pool", "top_mentions", "user_profile_wide",
    "cold_start_preference", "poster_urls", "approx_top_mentions", "approx_distinct_raters_per_movie",
    "recommend_after_updates", "title_to_ext_id", "known_users", "user_history",
]


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", CHECKED)
def test_plan_shape(spark, name):
    plan = physical_plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not [w for w in ALL_PAIRS if w in plan]
    if name not in PYTHON_ALLOWED:
        assert not [w for w in PYTHON_NODES if w in plan]


@pytest.mark.parametrize("name", ["rating_matrix", "user_profile", "genre_ratings_by_month"])
def test_small_groups_form_after_the_shuffle(spark, name):
    """Groups of few rows are not held in memory before the rows of each come together."""
    lines = physical_plan(getattr(jobs, name)(spark, data_dir("sf0.001"))).splitlines()
    dealt = [k for k, line in enumerate(lines) if "REPARTITION_BY_NUM" in line]
    assert dealt
    assert not [k for k in dealt if "HashAggregate" in lines[k + 1]]


def test_new_ratings_are_gathered_once(spark):
    """The back-test stores its new ratings instead of repeating their plan in every branch that reads them."""
    read = " ".join(jobs.evaluate_recommendations(spark, data_dir("sf0.001")).inputFiles())
    assert "new-movies" in read and "rating_updates" not in read


def test_parts_grow_with_the_ratings(spark):
    """A task that groups ratings does not get more of them when there are more."""
    ratings = spark.range(1000).selectExpr("id % 50 as user_id", "id as movie_id", "1.0D as rating")
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert model.parts_for(ratings) == least
    parts = model.parts_for(ratings, ratings, rows_per_part=20)
    assert parts == 100
    genres = ratings.selectExpr("movie_id", "'drama' as genre")
    matrix = model.rating_matrix(ratings, parts)
    assert "hashpartitioning(user_id" in re.sub(r"#\d+L?", "", physical_plan(matrix)) and ", 100), REPARTITION_BY_NUM" in physical_plan(matrix)
    taste = physical_plan(model.user_profile(matrix, genres, parts))
    assert taste.count(", 100), REPARTITION_BY_NUM") == 2


def test_tastes_are_spread_without_another_shuffle(spark):
    """A user's tastes already lie together when they become columns."""
    lines = physical_plan(jobs.user_profile_wide(spark, data_dir("sf0.001"))).splitlines()
    first_shuffle = next(line for line in lines if "Exchange" in line)
    assert "REPARTITION_BY_NUM" in first_shuffle


def test_scored_pairs_are_neither_joined_nor_shuffled(spark):
    """Pairs of users and movies are far more rows than any table, so they leave the task that scores them as results."""
    for query in (jobs.predict_scores, jobs.scores_for_requesting_users):
        after_scoring = physical_plan(query(spark, data_dir("sf0.001"))).split("FlatMapCoGroupsInPandas")[0]
        assert "Join" not in after_scoring and "Exchange" not in after_scoring


def test_tastes_become_columns_in_one_aggregate(spark):
    """Each further aggregate would hold a task's users in memory once more."""
    plan = physical_plan(jobs.user_profile_wide(spark, data_dir("sf0.001")))
    # Tastes and columns, each in two steps, all before rows move again.
    assert plan.split("REPARTITION_BY_NUM")[0].count("HashAggregate") == 4
