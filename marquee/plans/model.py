"""The TF-IDF genre model.

With ``G(m)`` the genre set of movie m and ``r(u, m)`` the mean of the
user's ratings of m:

* ``weight(u, g)`` is the mean of ``r(u, m)`` over movies with g in G(m) and
  ``r(u, m) != 0``;
* ``idf(g) = ln(N / movies with g)`` over all N catalogue movies, unsmoothed;
* ``score(u, m)`` is the sum over g in G(m) of ``idf(g) * weight(u, g)``.

Everything is kept in long form, ``(key, genre, value)``; the genre is a
small dimension (bounded by the tag dictionary).  Scores are computed per distinct genre set
rather than per movie: every movie with the same genres has the same score,
so the user x genre-set product is far smaller than users x movies.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.ranking import sorted_index
from marquee.operators.vector_scoring import every_member_score
from marquee.sources.store import materialize
from marquee.functions.text import split_trimmed
from marquee.plans.catalogue import (
    CATALOGUE_CTES_SQL,
    SPLIT_GENRES_SQL,
    first_details_per_title,
    genre_ids,
    resolve_or_fail,
)

# Separator of genre names inside a genre-set key (a control character that
# never occurs in a name).
SET_SEPARATOR = "\u001f"

# The genres a new user can pick, in the order the form shows them.
OFFERED_GENRES = (
    "animation", "western", "fantasy", "thriller", "drama", "history", "crime", "comedy", "tv movie",
    "documentary", "mystery", "adventure", "family", "romance", "action", "horror", "war", "music",
    "science fiction", "foreign",
)


def movie_profile(movies: DataFrame, details: DataFrame, tag_lines: DataFrame) -> DataFrame:
    """``(movie_id, genre)``, one row per distinct genre of each movie's
    first details row; names without a tag id fail the query."""
    items = (
        first_details_per_title(movies, details)
        .where(F.col("genres").isNotNull())
        .select("movie_id", F.explode(split_trimmed(F.col("genres"))).alias("genre"))
        .distinct()
    )
    ids = genre_ids(tag_lines).withColumnRenamed("name", "genre")
    checked = items.join(ids, "genre", "left")
    # The output genre carries the check, so it cannot be pruned away.
    verified = F.when(resolve_or_fail(F.col("genre"), F.col("id"), "tag").isNotNull(), F.col("genre"))
    return checked.select("movie_id", verified.alias("genre"))


def genre_doc_freq(profile: DataFrame) -> DataFrame:
    """``(genre, movie_count)``: movies carrying each genre."""
    return profile.groupBy("genre").agg(F.count(F.lit(1)).alias("movie_count"))


def genre_idf(profile: DataFrame, n_movies: int) -> DataFrame:
    """``(genre, idf)`` with ``idf = ln(N / movie_count)``."""
    return genre_doc_freq(profile).select(
        "genre", F.log(F.lit(float(n_movies)) / F.col("movie_count")).alias("idf")
    )


def movie_tfidf(profile: DataFrame, idf: DataFrame) -> DataFrame:
    """``(movie_id, genre, tfidf)``: binary term frequency times idf."""
    return profile.join(idf, "genre").select("movie_id", "genre", F.col("idf").alias("tfidf"))


# Most movies of a genre set that are scored together.
MOVIES_PER_PART = 1024

# Rows of a part, as ``parts_for`` sizes them: a task that groups them takes a few hundred MB.
ROWS_PER_PART = 1_000_000


def parts_for(*tables: DataFrame, rows_per_part: int = ROWS_PER_PART) -> int:
    """Number of parts in which the rows of ``tables`` together are grouped, so that
    a part does not grow with them.  Stored tables are counted without being read."""
    least = int(tables[0].sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, ceil(sum(t.count() for t in tables) / rows_per_part))


def deal(rows: DataFrame, *keys: str, parts: int | None = None) -> DataFrame:
    """``rows`` dealt out by ``keys`` before they are grouped by them.

    For groups of few rows: grouping each task's rows before the shuffle would
    hold nearly all of them in memory and save little.  The number of parts is
    given, so that they are not merged into large ones again; see ``parts_for``."""
    return rows.repartition(parts or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def pair_ratings(ratings: DataFrame, parts: int | None = None) -> DataFrame:
    """``(user_id, movie_id, rating)`` for every rated pair: the mean of its
    non-NULL ratings (NULL when all are NULL), every row counting.

    The rating matrix and the rated pairs are both this one aggregate, so a
    plan that needs both shuffles the ratings once (Spark reuses the
    exchange)."""
    rows = deal(ratings.select("user_id", "movie_id", "rating"), "user_id", "movie_id", parts=parts)
    return rows.groupBy("user_id", "movie_id").agg(F.avg("rating").alias("rating"))


def rating_matrix(ratings: DataFrame, parts: int | None = None) -> DataFrame:
    """``(user_id, movie_id, rating)``: the mean of a pair's non-NULL ratings,
    every row counting (exact repeats too); pairs with only NULLs have no row."""
    return pair_ratings(ratings, parts).where(F.col("rating").isNotNull())


def user_profile(matrix: DataFrame, profile: DataFrame, parts: int | None = None) -> DataFrame:
    """``(user_id, genre, weight)``: mean non-zero ``r(u, m)`` per genre.

    Ratings travel once each, with the genres of their movie; a user has at most
    one for each movie."""
    genres = profile.groupBy("movie_id").agg(F.array_join(F.collect_list("genre"), SET_SEPARATOR).alias("genres"))
    # Only the movies are held in memory for the join; ratings are not sorted.
    rated = matrix.where(F.col("rating") != 0).join(genres.hint("shuffle_hash"), "movie_id")
    dealt = deal(rated.select("user_id", "rating", "genres"), "user_id", parts=parts)
    rows = dealt.select("user_id", "rating", F.explode(F.split("genres", SET_SEPARATOR, -1)).alias("genre"))
    return rows.groupBy("user_id", "genre").agg(F.avg("rating").alias("weight"))


def user_profile_wide(profile_u: DataFrame, genres: tuple[str, ...]) -> DataFrame:
    """One row per user with a weight column per genre of ``genres`` (in that
    order, spaces in names turned into underscores).  A user has one weight for a
    genre, so a single aggregate spreads them; a pivot would group them twice."""
    columns = [F.max(F.when(F.col("genre") == g, F.col("weight"))).alias(g.replace(" ", "_")) for g in genres]
    return profile_u.groupBy("user_id").agg(*columns)


def genre_mean_profile(profile_u: DataFrame) -> DataFrame:
    """``(genre, mean_weight, user_count)``: mean of user weights per genre."""
    return profile_u.groupBy("genre").agg(
        F.avg("weight").alias("mean_weight"), F.count(F.lit(1)).alias("user_count")
    )


def movie_sets(profile: DataFrame, movies: DataFrame) -> DataFrame:
    """``(movie_id, set_id, set_key, set_pos, set_size, idx)`` for every
    catalogue movie.

    ``set_key`` joins the movie's sorted genres (empty for a movie without
    genres) and ``set_id`` is the smallest movie_id of its set, an integer
    key for the joins and aggregates that follow.  ``set_pos`` is the
    movie's 0-based place in its set by movie_id and ``idx`` its 0-based
    place in the whole catalogue.  Positions come from global sorts, which
    range partitioning balances even when one set holds most movies.
    """
    keys = profile.groupBy("movie_id").agg(
        F.array_join(F.array_sort(F.collect_list("genre")), SET_SEPARATOR).alias("set_key")
    )
    catalogue = movies.select("movie_id").join(keys, "movie_id", "left").select(
        "movie_id", F.coalesce(F.col("set_key"), F.lit("")).alias("set_key")
    )
    by_set = sorted_index(catalogue, ["set_key", "movie_id"], "gpos")
    bounds = by_set.groupBy("set_key").agg(
        F.min("gpos").alias("_start"), F.count(F.lit(1)).alias("set_size"), F.min("movie_id").alias("set_id")
    )
    with_pos = by_set.join(bounds, "set_key").select(
        "movie_id", "set_id", "set_key", (F.col("gpos") - F.col("_start")).alias("set_pos"), "set_size"
    )
    by_id = sorted_index(catalogue.select("movie_id"), ["movie_id"], "idx")
    return with_pos.join(by_id, "movie_id")


def set_genres(sets: DataFrame, idf: DataFrame) -> DataFrame:
    """``(set_id, genre, idf, set_size)`` for every non-empty genre set."""
    distinct_sets = sets.where(F.col("set_key") != "").select("set_id", "set_key", "set_size").distinct()
    exploded = distinct_sets.select(
        "set_id", "set_size", F.explode(F.split(F.col("set_key"), SET_SEPARATOR, -1)).alias("genre")
    )
    return exploded.join(idf, "genre")


@dataclass
class ContentModel:
    """The model tables for one catalogue and one ratings table.  To answer
    requests, ``profile`` and ``idf`` may be None."""

    movies: DataFrame
    n_movies: int
    profile: DataFrame | None
    idf: DataFrame | None
    pairs: DataFrame
    user_profile: DataFrame
    sets: DataFrame
    set_genres: DataFrame
    #: Parts in which rated pairs are grouped (None: as many as Spark's shuffles have).
    parts: int | None = None

    @property
    def matrix(self) -> DataFrame:
        """The rating matrix ``r(u, m)``."""
        return self.pairs.where(F.col("rating").isNotNull())

    def tfidf(self) -> DataFrame:
        return movie_tfidf(self.profile, self.idf)


def build_model(movies: DataFrame, details: DataFrame, tag_lines: DataFrame, ratings: DataFrame,
                parts: int | None = None) -> ContentModel:
    """Assemble the model.  ``parts`` (see ``parts_for``) spares counting ``ratings``.

    The catalogue-sized tables (movie profile, genre sets) feed several
    branches of every later plan, so they are computed once and written to
    the shared storage root, which also cuts their lineage.  The rated pairs (one aggregate of the ratings) are persisted
    on first use; the tables derived from them stay lazy.
    """
    profile = materialize(movie_profile(movies, details, tag_lines), "movie_profile")
    n_movies = movies.count()
    idf = genre_idf(profile, n_movies)
    # Rated pairs feed the profiles, the known users and every rated filter;
    # keeping them avoids rescanning and reshuffling the ratings per branch.
    parts = parts or parts_for(ratings)
    pairs = pair_ratings(ratings, parts).persist(StorageLevel.MEMORY_AND_DISK)
    prof_u = user_profile(pairs.where(F.col("rating").isNotNull()), profile, parts)
    sets = materialize(movie_sets(profile, movies), "movie_sets")
    genres_of_sets = materialize(set_genres(sets, idf), "set_genres")
    return ContentModel(movies, n_movies, profile, idf, pairs, prof_u, sets, genres_of_sets, parts)


def predict_scores(model: ContentModel, users: DataFrame | None = None) -> DataFrame:
    """``(user_id, movie_id, score)`` for every user and every movie sharing a
    genre with the user's profile (other pairs score 0 and have no row).
    ``users`` restricts the users before any scoring."""
    prof_u = model.user_profile
    if users is not None:
        prof_u = prof_u.join(users.select("user_id").distinct(), "user_id", "left_semi")
    items = model.set_genres.select("set_id", "genre", F.col("idf").alias("value"))
    part = F.floor(F.col("set_pos") / MOVIES_PER_PART).alias("part")
    movies = model.sets.groupBy("set_id", part).agg(F.collect_list("movie_id").alias("member_ids"))
    scores = every_member_score(prof_u.select("user_id", "genre", "weight"), "user_id", "genre", "weight", items, movies)
    return scores.withColumnsRenamed({"member_id": "movie_id", "raw_score": "score"})


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the model tables, built on the catalogue
# statements.  Tests compare the jobs above with them.

MODEL_PART_SQL = f"""
mp AS (SELECT DISTINCT movie_id, g AS genre FROM (SELECT movie_id, unnest({SPLIT_GENRES_SQL}) AS g
       FROM first_details WHERE genres IS NOT NULL)),
n_movies AS (SELECT count(*) AS n FROM movies),
df AS (SELECT genre, count(*) AS movie_count FROM mp GROUP BY genre),
idf AS (SELECT genre, ln((SELECT n FROM n_movies) / movie_count) AS idf FROM df),
rm AS (SELECT user_id, movie_id, avg(rating) AS rating FROM ratings WHERE rating IS NOT NULL GROUP BY ALL),
up AS (SELECT r.user_id, p.genre, avg(r.rating) AS weight FROM rm r JOIN mp p USING (movie_id)
       WHERE r.rating <> 0 GROUP BY ALL),
scores AS (SELECT u.user_id, p.movie_id, sum(u.weight * i.idf) AS score
           FROM up u JOIN mp p USING (genre) JOIN idf i USING (genre) GROUP BY ALL),
gmp AS (SELECT genre, avg(weight) AS mean_weight, count(*) AS user_count FROM up GROUP BY genre)
"""

MODEL_CTES_SQL = f"{CATALOGUE_CTES_SQL},{MODEL_PART_SQL}"

MOVIE_PROFILE_SQL = f"WITH {MODEL_CTES_SQL} SELECT movie_id, genre FROM mp"
GENRE_DOC_FREQ_SQL = f"WITH {MODEL_CTES_SQL} SELECT genre, movie_count FROM df"
GENRE_IDF_SQL = f"WITH {MODEL_CTES_SQL} SELECT genre, idf FROM idf"
MOVIE_TFIDF_SQL = f"WITH {MODEL_CTES_SQL} SELECT movie_id, genre, idf AS tfidf FROM mp JOIN idf USING (genre)"
RATING_MATRIX_SQL = f"WITH {MODEL_CTES_SQL} SELECT user_id, movie_id, rating FROM rm"
USER_PROFILE_SQL = f"WITH {MODEL_CTES_SQL} SELECT user_id, genre, weight FROM up"
GENRE_MEAN_PROFILE_SQL = f"WITH {MODEL_CTES_SQL} SELECT genre, mean_weight, user_count FROM gmp"
PREDICT_SCORES_SQL = f"WITH {MODEL_CTES_SQL} SELECT user_id, movie_id, score FROM scores"
SCORES_FOR_REQUESTING_USERS_SQL = f"""WITH {MODEL_CTES_SQL}
SELECT user_id, movie_id, score FROM scores WHERE user_id IN (SELECT user_id FROM requests)"""

USER_PROFILE_WIDE_SQL = f"""WITH {MODEL_CTES_SQL}
SELECT user_id, {", ".join(f"max(weight) FILTER (WHERE genre = '{g}') AS {g.replace(' ', '_')}" for g in OFFERED_GENRES)}
FROM up GROUP BY user_id"""

BUILD_CONTENT_MODEL_SQL = USER_PROFILE_SQL
