"""The hand-worked five-movie example: every model step checked on paper."""

import math

import pytest
from pyspark.sql import functions as F

from marquee.plans import model as mdl
from marquee.plans import recommend as rec

MOVIES = [(1, "Alpha (1995)", "x"), (2, "Beta (2001)", "x"), (3, "Gamma", "x"),
          (4, "Delta (1999) (2000)", "x"), (5, "Omega (2010)", "x")]
DETAILS = [
    (11, "Alpha", "action, comedy", "Ann Lee", "Bo Ray", 10, 7.0),
    (12, "Beta", "action", None, None, 5, 6.0),
    (13, "Gamma", " drama ", "Cy Dee", "Bo Ray", 7, 8.0),
    (14, "Delta", "comedy,tv movie", "Ann Lee, Cy Dee", None, 1, None),
    (15, "Nobody", "war", None, None, 0, 0.0),
]
TAG_LINES = [(1, "tagId,tag"), (2, "1,action"), (3, "2,comedy"), (4, "3,drama"), (5, "4,war"), (6, "9,drama")]
RATINGS = [(1, 1, 4.0), (1, 1, 5.0), (1, 2, 3.0), (1, 3, 0.0), (2, 3, 2.0), (2, 4, 5.0), (3, 99, 4.0), (4, 2, None)]


@pytest.fixture(scope="module")
def example(spark):
    movies = spark.createDataFrame(MOVIES, "movie_id long, title string, genres string")
    details = spark.createDataFrame(
        DETAILS,
        "ext_id long, title string, genres string, cast_names string, director string, num_votes long, average_vote double",
    )
    tags = spark.createDataFrame(TAG_LINES, "line_no long, line string")
    ratings = spark.createDataFrame(RATINGS, "user_id long, movie_id long, rating double").withColumn(
        "ts", F.lit(None).cast("timestamp_ntz")
    )
    return movies, details, tags, ratings, mdl.build_model(movies, details, tags, ratings)


def as_dict(df, *key, value):
    return {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: r[value] for r in df.collect()}


def test_rating_matrix_averages_repeats(example):
    *_, m = example
    matrix = as_dict(m.matrix, "user_id", "movie_id", value="rating")
    assert matrix[(1, 1)] == 4.5
    assert (4, 2) not in matrix


def test_user_profile(example):
    *_, m = example
    weights = as_dict(m.user_profile, "user_id", "genre", value="weight")
    assert weights == {(1, "action"): 3.75, (1, "comedy"): 4.5, (2, "comedy"): 5.0, (2, "drama"): 2.0,
                       (2, "tv movie"): 5.0}


def test_idf_counts_movies_without_genres(example):
    *_, m = example
    idf = as_dict(m.idf, "genre", value="idf")
    assert idf["action"] == pytest.approx(math.log(5 / 2))
    assert idf["drama"] == pytest.approx(math.log(5))
    assert "war" not in idf


def test_scores(example):
    *_, m = example
    scores = as_dict(mdl.predict_scores(m), "user_id", "movie_id", value="score")
    assert scores[(1, 1)] == pytest.approx(7.559399, abs=1e-6)
    assert scores[(1, 2)] == pytest.approx(3.436090, abs=1e-6)
    assert scores[(2, 4)] == pytest.approx(12.628643, abs=1e-6)
    assert (1, 3) not in scores


def test_recommendations_skip_rated_and_fill_with_zero_scores(example):
    movies, details, tags, ratings, m = example
    recs = rec.recommend_known(m).collect()
    lists = {}
    for r in sorted(recs, key=lambda r: (r.user_id, r["rank"])):
        lists.setdefault(r.user_id, []).append(r.movie_id)
    assert lists == {1: [4, 5], 2: [1, 2, 5], 3: [1, 2, 3, 4, 5], 4: [1, 3, 4, 5]}
    titles = {r.movie_id: r.title for r in recs}
    assert titles[4] == "Delta"


def test_cold_start(example, spark):
    movies, details, tags, ratings, m = example
    requests = spark.createDataFrame(
        [(1, 50, False, ["comedy", "drama", "comedy", None]), (2, 51, False, None), (3, 1, False, ["war"])],
        "request_id long, user_id long, use_default boolean, genres array<string>",
    )
    rows = rec.recommend_cold_start(m, requests, ratings).collect()
    first = [(r.movie_id, r.score) for r in sorted(rows, key=lambda r: r["rank"]) if r.request_id == 1]
    assert [x[0] for x in first] == [1, 4, 3, 2, 5]
    assert first[0][1] == pytest.approx(4.352381, abs=1e-6)
    assert first[2][1] == pytest.approx(3.218876, abs=1e-6)
    no_picks = [r.movie_id for r in sorted(rows, key=lambda r: r["rank"]) if r.request_id == 2]
    assert no_picks == [1, 2, 3, 4, 5]
    assert not [r for r in rows if r.request_id == 3]
