"""Every job with a reference statement returns the statement's rows, on the
small tables and on the copy with nulls, repeats and repeated keys."""

import pytest

from marquee import jobs
from marquee.plans import (
    cards, catalogue, model, quality, ratings_merge, recommend, reports, routing, similar, trending, warehouse,
)
from marquee.streaming import posts as stream_posts
from tests.helpers import assert_same_rows, data_dir, duck

SQL_MODULES = (catalogue, model, recommend, routing, trending, warehouse, quality, ratings_merge, cards, stream_posts,
               similar, reports)

# Jobs whose reference statement is the one of the batch job they stream.
SAME_AS = {"route_requests_stream": "route_requests", "upsert_ratings_stream": "upsert_ratings"}

CHECKED = [
    "clean_titles", "split_genre_lists", "split_cast_lists", "normalize_post_text", "keyword_posts",
    "movie_links", "poster_urls", "user_history", "title_left_join", "first_details_per_title",
    "encode_genres", "encode_cast", "known_users", "movies_by_people", "title_to_ext_id",
    "genre_vocabulary", "genre_doc_freq", "rating_matrix", "genre_mean_profile", "limit_catalog",
    "route_requests_stream", "scores_for_requesting_users", "user_profile_after_updates",
    "recommend_after_updates", "catalogue_movie_cards", "build_warehouse", "build_content_model",
    "recommend_known_users", "recommend_cold_start", "route_requests", "trending_feed",
    "trending_feed_hourly", "upsert_ratings", "upsert_ratings_stream", "movie_profile", "user_profile",
    "user_profile_wide", "genre_idf", "movie_tfidf", "predict_scores", "cold_start_preference",
    "popular_pool", "recommend_known_users_capped", "land_posts", "distinct_posts", "person_mentions",
    "mention_counts", "top_mentions", "movie_participants", "hourly_mention_counts", "hourly_top_mentions",
    "tag_csv_unquoted", "dim_user", "dim_tag", "dim_actor", "dim_time", "dim_movie", "fact_rating",
    "check_non_empty", "check_min_key", "similar_movies", "genre_ratings_by_month", "recover_title_matches",
    "evaluate_recommendations",
]


def reference_sql(name: str) -> str:
    const = SAME_AS.get(name, name).upper() + "_SQL"
    for module in SQL_MODULES:
        if hasattr(module, const):
            return getattr(module, const)
    raise KeyError(const)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    root = data_dir(request.param)
    return root, duck(root)


@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference(spark, tables, name):
    root, con = tables
    assert_same_rows(getattr(jobs, name)(spark, root), con, reference_sql(name))
