"""Runnable jobs: each reads the inputs under ``root`` and returns a DataFrame.

Every function takes ``(spark, root)``, where ``root`` is the folder holding
the input tables (``ratings.parquet``, ``movies.parquet`` ...).  Jobs that
store tables or run streams write under the shared storage root named by
``spark.checkpoint.dir`` and return the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.config import run_folder
from marquee.plans import cards
from marquee.plans import catalogue as cat
from marquee.plans import model as mdl
from marquee.plans import quality as qc
from marquee.plans import ratings_merge as merge
from marquee.plans import recommend as rec
from marquee.plans import people, reports, serving, similar
from marquee.plans import sketches as sk
from marquee.plans import trending as tr
from marquee.plans import warehouse as wh
from marquee.sources.store import read_table, write_table
from marquee.sources.tables import Inputs
from marquee.sources.tag_csv import parse_tags_quoted, parse_tags_unquoted
from marquee.streaming import posts as hourly
from marquee.streaming import ratings as stream_ratings
from marquee.streaming import requests as stream_requests
from marquee.streaming.sources import landing_place


def _stored(spark: SparkSession, table: DataFrame, name: str, store: str | None) -> DataFrame:
    """Make ``table`` the current snapshot of ``name`` under the storage root
    ``store`` (a new run folder if there is none) and read it back."""
    store = store or run_folder(spark, name)
    write_table(table, store, name)
    return read_table(spark, store, name)


def _model(spark: SparkSession, root: str, movies: DataFrame | None = None,
           ratings: DataFrame | None = None, parts: int | None = None) -> tuple[Inputs, mdl.ContentModel]:
    i = Inputs(spark, root)
    m = mdl.build_model(
        i.movies if movies is None else movies,
        i.movie_details,
        i.tag_lines,
        i.ratings if ratings is None else ratings,
        parts,
    )
    return i, m


# -- catalogue -------------------------------------------------------------

def clean_titles(spark: SparkSession, root: str) -> DataFrame:
    return cat.clean_titles(Inputs(spark, root).movies)


def split_genre_lists(spark: SparkSession, root: str) -> DataFrame:
    return cat.split_genre_lists(Inputs(spark, root).movie_details)


def split_cast_lists(spark: SparkSession, root: str) -> DataFrame:
    return cat.split_cast_lists(Inputs(spark, root).movie_details)


def title_left_join(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return cat.title_left_join(i.movies, i.movie_details)


def first_details_per_title(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return cat.first_details_per_title(i.movies, i.movie_details)


def tag_csv_unquoted(spark: SparkSession, root: str) -> DataFrame:
    return parse_tags_unquoted(Inputs(spark, root).tag_lines)


def tag_csv_quoted(spark: SparkSession, root: str) -> DataFrame:
    return parse_tags_quoted(Inputs(spark, root).tag_lines)


def encode_genres(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return cat.encode_genres(i.movie_details, i.tag_lines)


def encode_cast(spark: SparkSession, root: str) -> DataFrame:
    return cat.encode_cast(Inputs(spark, root).movie_details)


def genre_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return cat.genre_vocabulary(Inputs(spark, root).movie_details)


def limit_catalog(spark: SparkSession, root: str) -> DataFrame:
    return cat.limit_catalog(Inputs(spark, root).movies.select("movie_id", "title"), 1000)


def dim_movie(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    i = Inputs(spark, root)
    return _stored(spark, cat.dim_movie(i.movies, i.movie_details, i.tag_lines), "dim_movie", store)


def dim_actor(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _stored(spark, cat.dim_actor(Inputs(spark, root).movie_details), "dim_actor", store)


def dim_tag(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    tags = parse_tags_unquoted(Inputs(spark, root).tag_lines).select("tag_id", "tag")
    return _stored(spark, tags, "dim_tag", store)


def title_to_ext_id(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    movies = cat.first_details_per_title(i.movies, i.movie_details)
    first = F.min(F.struct("movie_id", "ext_id")).alias("f")
    return movies.where(F.col("title").isNotNull()).groupBy("title").agg(first).select("title", "f.movie_id", "f.ext_id")


# -- model -----------------------------------------------------------------

def movie_profile(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return mdl.movie_profile(i.movies, i.movie_details, i.tag_lines)


def genre_doc_freq(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return mdl.genre_doc_freq(mdl.movie_profile(i.movies, i.movie_details, i.tag_lines))


def genre_idf(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    profile = mdl.movie_profile(i.movies, i.movie_details, i.tag_lines)
    return mdl.genre_idf(profile, i.movies.count())


def movie_tfidf(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    profile = mdl.movie_profile(i.movies, i.movie_details, i.tag_lines)
    return mdl.movie_tfidf(profile, mdl.genre_idf(profile, i.movies.count()))


def rating_matrix(spark: SparkSession, root: str) -> DataFrame:
    ratings = Inputs(spark, root).ratings
    return mdl.rating_matrix(ratings, mdl.parts_for(ratings))


def user_profile(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    profile = mdl.movie_profile(i.movies, i.movie_details, i.tag_lines)
    parts = mdl.parts_for(i.ratings)
    return mdl.user_profile(mdl.rating_matrix(i.ratings, parts), profile, parts)


def user_profile_wide(spark: SparkSession, root: str) -> DataFrame:
    return mdl.user_profile_wide(user_profile(spark, root), mdl.OFFERED_GENRES)


def genre_mean_profile(spark: SparkSession, root: str) -> DataFrame:
    return mdl.genre_mean_profile(user_profile(spark, root))


def predict_scores(spark: SparkSession, root: str) -> DataFrame:
    _, m = _model(spark, root)
    return mdl.predict_scores(m)


def scores_for_requesting_users(spark: SparkSession, root: str) -> DataFrame:
    i, m = _model(spark, root)
    return mdl.predict_scores(m, users=i.requests)


# -- recommendations -------------------------------------------------------

def recommend_known_users(spark: SparkSession, root: str) -> DataFrame:
    i, m = _model(spark, root)
    return rec.recommend_known(m)


def recommend_known_users_capped(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    capped = cat.limit_catalog(i.movies, 1000)
    _, m = _model(spark, root, movies=capped)
    return rec.recommend_known(m)


def recommend_cold_start(spark: SparkSession, root: str) -> DataFrame:
    i, m = _model(spark, root)
    return rec.recommend_cold_start(m, i.requests, i.ratings)


def cold_start_preference(spark: SparkSession, root: str) -> DataFrame:
    i, m = _model(spark, root)
    return rec.cold_start_preference(m, i.requests, i.ratings, mdl.OFFERED_GENRES)


# -- warehouse and quality ---------------------------------------------------

def dim_user(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _stored(spark, wh.dim_user(Inputs(spark, root).ratings), "dim_user", store)


def dim_time(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _stored(spark, wh.dim_time(Inputs(spark, root).ratings), "dim_time", store)


def fact_rating(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _stored(spark, wh.fact_rating(Inputs(spark, root).ratings), "fact_rating", store)


INPUT_TABLES = ("ratings", "rating_updates", "movies", "movie_details", "tag_lines", "posts", "movie_pages", "requests")

# Input key columns and their smallest allowed value.
INPUT_KEY_MINIMUMS = {
    "ratings": {"user_id": 1, "movie_id": 1},
    "movies": {"movie_id": 1},
    "movie_details": {"ext_id": 1},
    "posts": {"post_id": 1},
    "requests": {"request_id": 1},
}


def check_non_empty(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return qc.union_all([qc.check_non_empty(getattr(i, t), t) for t in INPUT_TABLES])


def check_min_key(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return qc.union_all([qc.check_min_keys(getattr(i, t), t, m) for t, m in INPUT_KEY_MINIMUMS.items()])


def build_warehouse(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Write the warehouse under the storage root ``store``, check it, build the
    model when the checks pass, and return the report."""
    i = Inputs(spark, root)
    store = store or run_folder(spark, "warehouse")
    return wh.build_warehouse(spark, i.movies, i.movie_details, i.tag_lines, i.ratings, store)


def build_content_model(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store the model tables beside the warehouse, once its checks pass; return
    the stored user profile."""
    store = store or run_folder(spark, "model")
    build_warehouse(spark, root, store)
    return read_table(spark, store, "user_profile")


def recommend_for_user_ids(spark: SparkSession, root: str, user_ids: list[int] | None = None,
                           store: str | None = None) -> DataFrame:
    """Top-10 recommendations for the listed users (all requesting ones without
    a list), answered from the model stored under ``store``.  Without a
    ``store`` the model is built and stored first."""
    i = Inputs(spark, root)
    if store is None:
        store = run_folder(spark, "model")
        build_content_model(spark, root, store)
    if user_ids is None:
        users = i.requests.select("user_id")
    else:
        users = spark.createDataFrame([(user,) for user in user_ids], "user_id long")
    theirs = i.ratings.join(users, "user_id", "left_semi")
    return rec.recommend_known(wh.load_model(spark, store, theirs), users=users)


# -- reports -------------------------------------------------------------------

def similar_movies(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return similar.similar_movies(i.movies, i.movie_details, i.tag_lines)


def genre_ratings_by_month(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return reports.genre_ratings_by_month(wh.fact_rating(i.ratings), mdl.movie_profile(i.movies, i.movie_details, i.tag_lines))


def recover_title_matches(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return reports.recover_title_matches(i.movies, i.movie_details)


def evaluate_recommendations(spark: SparkSession, root: str) -> DataFrame:
    i, m = _model(spark, root)
    return reports.evaluate_recommendations(m, i.rating_updates)


# -- requests ----------------------------------------------------------------

def user_history(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    users = i.requests.select("user_id").distinct()
    return rec.rated_pairs(i.ratings.join(users, "user_id", "left_semi"))


def known_users(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    raters = i.ratings.select("user_id").distinct().withColumn("known", F.lit(True))
    return i.requests.join(raters, "user_id", "left").select(
        "request_id", "user_id", F.coalesce(F.col("known"), F.lit(False)).alias("known")
    )


# -- posts and the trending feed ---------------------------------------------

def distinct_posts(spark: SparkSession, root: str) -> DataFrame:
    return tr.distinct_posts(Inputs(spark, root).posts)


def keyword_posts(spark: SparkSession, root: str) -> DataFrame:
    return tr.keyword_posts(Inputs(spark, root).posts)


def normalize_post_text(spark: SparkSession, root: str) -> DataFrame:
    return tr.normalize_post_text(Inputs(spark, root).posts)


def person_mentions(spark: SparkSession, root: str) -> DataFrame:
    return tr.person_mentions(Inputs(spark, root).posts)


def person_mentions_model(spark: SparkSession, root: str) -> DataFrame:
    """Names found by the tagger trained on the posts, labelled by the
    catalogue's cast and director names: ``(post_id, ts, pos, person, score)``."""
    return _tagged_mentions(Inputs(spark, root))


def _tagged_mentions(i: Inputs) -> DataFrame:
    return people.tagged_mentions(i.posts, i.movie_details)


def catalogue_people_in_posts(spark: SparkSession, root: str) -> DataFrame:
    """Every catalogue actor and director named in film posts."""
    i = Inputs(spark, root)
    return people.people_in_posts(i.posts, i.movie_details)


def evaluate_name_tagger(spark: SparkSession, root: str) -> DataFrame:
    """Share of people found that the sequence tagger never saw, by shape of the name."""
    i = Inputs(spark, root)
    return people.evaluate_tagger(i.posts, i.movie_details)


def trending_feed_tagged(spark: SparkSession, root: str) -> DataFrame:
    """The trending feed over all posts, with names found by the trained
    tagger instead of the stated pattern."""
    i = Inputs(spark, root)
    return tr.feed_from_posts(i.posts, i.movies, i.movie_details, mentions=_tagged_mentions(i))


def trending_feed_hourly_tagged(spark: SparkSession, root: str) -> DataFrame:
    """One trending feed per UTC hour of post time, with names found by the
    trained tagger (a batch job over all posts)."""
    i = Inputs(spark, root)
    return tr.feed_from_posts(i.posts, i.movies, i.movie_details, hourly=True, mentions=_tagged_mentions(i))


def mention_counts(spark: SparkSession, root: str) -> DataFrame:
    counts = tr.mention_counts(tr.person_mentions(Inputs(spark, root).posts))
    return counts.select("person", "mentions", "first_ts")


def top_mentions(spark: SparkSession, root: str) -> DataFrame:
    return tr.top_mentions(tr.mention_counts(tr.person_mentions(Inputs(spark, root).posts)))


def movie_participants(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return tr.movie_participants(i.movies, i.movie_details)


def movies_by_people(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    names = tr.top_mentions(tr.mention_counts(tr.person_mentions(i.posts)))
    return tr.movies_by_people(tr.movie_participants(i.movies, i.movie_details), names, rec.titles(i.movies))


def popular_pool(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return tr.popular_pool(tr.feed_catalogue(i.movies, i.movie_details))


def trending_feed(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The feed over all posts, stored as the new ``trending_feed``."""
    i = Inputs(spark, root)
    return _stored(spark, tr.feed_from_posts(i.posts, i.movies, i.movie_details), "trending_feed", store)


def hourly_top_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Top names per hour, kept by the hourly post stream."""
    run = run_folder(spark, "hourly_top_mentions")
    folder, glob = landing_place(spark, root, "posts")
    handler = hourly.run_hourly(spark, folder, f"{run}/tables", f"{run}/_checkpoint", ("top",), glob=glob)
    return handler.read(spark, "hourly_top_mentions")


def publish_release(spark: SparkSession, root: str, store: str) -> serving.Release:
    """Build the model and the feed and make them the current release under ``store``."""
    i, m = _model(spark, root)
    return serving.publish(spark, store, m, tr.feed_from_posts(i.posts, i.movies, i.movie_details))


def route_requests(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Answers to all requests from the current release under ``store``; without a
    ``store``, a release is built first."""
    release = serving.open_release(spark, store) if store else publish_release(spark, root, run_folder(spark, "release"))
    return serving.answer_requests(release, Inputs(spark, root).requests)


def answer_requests_between_rebuilds(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """As ``route_requests``, but users are spared what they rated since the release."""
    i = Inputs(spark, root)
    release = serving.open_release(spark, store) if store else publish_release(spark, root, run_folder(spark, "release"))
    return serving.answer_requests(release, i.requests, i.rating_updates)


# -- rating updates ------------------------------------------------------------

def upsert_ratings(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge the update deliveries and store the merged ratings as a new
    snapshot (the old one stays current until the write commits)."""
    i = Inputs(spark, root)
    return _stored(spark, merge.upsert_ratings(i.ratings, i.rating_updates), "ratings", store)


def user_profile_after_updates(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    merged = merge.upsert_ratings(i.ratings, i.rating_updates)
    profile = mdl.movie_profile(i.movies, i.movie_details, i.tag_lines)
    parts = mdl.parts_for(i.ratings, i.rating_updates)
    return mdl.user_profile(mdl.rating_matrix(merged, parts), profile, parts)


def recommend_after_updates(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    merged = merge.upsert_ratings(i.ratings, i.rating_updates)
    _, m = _model(spark, root, ratings=merged, parts=mdl.parts_for(i.ratings, i.rating_updates))
    return rec.recommend_known(m)


# -- approximate aggregates ------------------------------------------------------

def approx_distinct_raters_per_movie(spark: SparkSession, root: str) -> DataFrame:
    return sk.approx_distinct_raters(Inputs(spark, root).ratings)


def approx_top_mentions(spark: SparkSession, root: str) -> DataFrame:
    return sk.approx_top_mentions(tr.person_mentions(Inputs(spark, root).posts))


# -- display cards ---------------------------------------------------------------

def poster_urls(spark: SparkSession, root: str) -> DataFrame:
    return cards.poster_urls(Inputs(spark, root).movie_pages)


def movie_links(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return cards.movie_links(cat.first_details_per_title(i.movies, i.movie_details))


def catalogue_movie_cards(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Cards for the whole catalogue, stored as the new ``movie_cards``."""
    i = Inputs(spark, root)
    built = cards.catalogue_cards(cat.first_details_per_title(i.movies, i.movie_details), i.movie_pages)
    return _stored(spark, built, "movie_cards", store)


def request_movie_cards(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    answers = route_requests(spark, root)
    return cards.request_cards(answers, title_to_ext_id(spark, root), i.movie_pages)


# -- streams over landed files ---------------------------------------------------
# Each stream takes the files of its table from the input root.


def land_posts(spark: SparkSession, root: str) -> DataFrame:
    run = run_folder(spark, "land_posts")
    folder, glob = landing_place(spark, root, "posts")
    return hourly.land_posts(spark, folder, f"{run}/posts", f"{run}/_checkpoint", glob=glob)


def hourly_mention_counts(spark: SparkSession, root: str) -> DataFrame:
    run = run_folder(spark, "hourly_mention_counts")
    folder, glob = landing_place(spark, root, "posts")
    handler = hourly.run_hourly(spark, folder, f"{run}/tables", f"{run}/_checkpoint", ("counts",), glob=glob)
    return handler.read(spark, "hourly_mention_counts")


def trending_feed_hourly(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    run = run_folder(spark, "trending_feed_hourly")
    folder, glob = landing_place(spark, root, "posts")
    handler = hourly.run_hourly(
        spark, folder, f"{run}/tables", f"{run}/_checkpoint", ("feed",), i.movies, i.movie_details, glob=glob
    )
    return handler.read(spark, "trending_feed_hourly")


def upsert_ratings_stream(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    run = run_folder(spark, "upsert_ratings_stream")
    folder, glob = landing_place(spark, root, "rating_updates")
    stream_ratings.seed_ratings(i.ratings, run)
    return stream_ratings.run_merge(spark, folder, run, f"{run}/_checkpoint", glob=glob)


def route_requests_stream(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    run = run_folder(spark, "route_requests_stream")
    if store is None:
        store = f"{run}/store"
        publish_release(spark, root, store)
    folder, glob = landing_place(spark, root, "requests")
    return stream_requests.run_router(spark, folder, run, f"{run}/_checkpoint", store, glob=glob)
