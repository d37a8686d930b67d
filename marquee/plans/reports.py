"""Reports on the catalogue and the recommender: how genres are rated over time,
which movies could still be matched to external details, and how well
recommendations foretell what users rate next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import strip_title_year
from marquee.plans.catalogue import CATALOGUE_CTES_SQL
from marquee.plans.model import MODEL_CTES_SQL, ContentModel, deal, parts_for
from marquee.plans.recommend import RECOMMEND_KNOWN_USERS_SQL, recommend_known
from marquee.sources.store import materialize

KEY = ["user_id", "movie_id"]


def genre_ratings_by_month(facts: DataFrame, profile: DataFrame) -> DataFrame:
    """``(genre, year, month, ratings, users, mean_rating)`` over stored ratings
    and ``profile(movie_id, genre)``; 0 means seen without a rating."""
    stars = F.when(F.col("rating") != 0, F.col("rating"))
    month = ["genre", "year", "month"]
    rows = facts.join(profile, "movie_id").select(
        "genre", F.year("ts").alias("year"), F.month("ts").alias("month"), "user_id", stars.alias("stars")
    )
    # A user has few ratings of a genre in a month, so users are counted where their rows come together.
    users = deal(rows, *month, "user_id", parts=parts_for(facts)).groupBy(*month, "user_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.sum("stars").alias("stars"), F.count("stars").alias("starred")
    )
    return users.groupBy(*month).agg(
        F.sum("ratings").alias("ratings"),
        F.count("user_id").alias("users"),
        F.try_divide(F.sum("stars"), F.sum("starred")).alias("mean_rating"),
    )


def common_title(title: Column) -> Column:
    """The form in which titles are compared: no outer space or ending year, the
    article in front, lower case."""
    trimmed = F.regexp_replace(title, r"^\s+|\s+$", "")
    undated = F.regexp_replace(trimmed, r"\s*\([0-9]{4}-?\)$", "")
    return F.lower(F.regexp_replace(undated, r"(?is)^(.*), (the|an?)$", "$2 $1"))


def recover_title_matches(movies: DataFrame, details: DataFrame) -> DataFrame:
    """``(movie_id, title, ext_id, details_title)`` for every titled movie without
    an exact match; the last two are NULL if the common form has none either."""
    named = movies.where(F.col("title").isNotNull()).withColumn("clean", strip_title_year(F.col("title")))
    missed = named.join(details.select(F.col("title").alias("clean")), "clean", "left_anti")
    by_form = details.withColumn("form", common_title(F.col("title"))).where("form <> ''").groupBy("form")
    best = by_form.agg(F.min(F.struct("ext_id", "title")).alias("found"))
    return missed.withColumn("form", common_title(F.col("clean"))).join(best, "form", "left").select(
        "movie_id", "title", "found.ext_id", F.col("found.title").alias("details_title")
    )


def evaluate_recommendations(model: ContentModel, updates: DataFrame, k: int = 10) -> DataFrame:
    """``(user_id, new_movies, recommended, hits, precision, recall)`` for every
    returning user who rated new catalogue movies in ``updates``.  Only those
    users are scored."""
    new = updates.select(*KEY).distinct().join(model.movies.select("movie_id"), "movie_id", "left_semi")
    new = new.join(model.pairs, KEY, "left_anti").join(model.pairs.select("user_id").distinct(), "user_id", "left_semi")
    new = materialize(new, "new-movies")
    recommended = recommend_known(model, users=new, k=k)
    flags = lambda rows, is_new, n: rows.select(*KEY, F.lit(is_new).alias("new"), F.lit(n).alias("recommended"))
    both = flags(new, 1, 0).unionByName(flags(recommended, 0, 1))
    both = both.groupBy(*KEY).agg(F.max("new").alias("new"), F.sum("recommended").alias("recommended"))
    hit = (F.col("new") == 1) & (F.col("recommended") > 0)
    users = both.groupBy("user_id").agg(
        F.sum("new").cast("long").alias("new_movies"), F.sum("recommended").alias("recommended"), F.count_if(hit).alias("hits")
    )
    return users.select(
        "*", (F.col("hits") / F.col("recommended")).alias("precision"), (F.col("hits") / F.col("new_movies")).alias("recall")
    )


# Reference SQL (DuckDB dialect).

GENRE_RATINGS_BY_MONTH_SQL = f"""WITH {MODEL_CTES_SQL}
SELECT genre, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, count(*) AS ratings,
       count(DISTINCT user_id) AS users, avg(rating) FILTER (WHERE rating <> 0) AS mean_rating
FROM ratings JOIN mp USING (movie_id) GROUP BY 1, 2, 3"""

_COMMON_TITLE_SQL = r"""lower(regexp_replace(regexp_replace(regexp_replace({title}, '^\s+|\s+$', '', 'g'),
  '\s*\([0-9]{{4}}-?\)$', ''), '(?is)^(.*), (the|an?)$', '\2 \1'))"""

RECOVER_TITLE_MATCHES_SQL = f"""WITH {CATALOGUE_CTES_SQL},
forms AS (SELECT {_COMMON_TITLE_SQL.format(title='title')} AS form, ext_id, title FROM movie_details),
best_form AS (SELECT DISTINCT ON (form) form, ext_id, title FROM forms WHERE form <> '' ORDER BY form, ext_id)
SELECT m.movie_id, m.title, b.ext_id, b.title AS details_title
FROM movies m JOIN clean c USING (movie_id) LEFT JOIN best_form b ON b.form = {_COMMON_TITLE_SQL.format(title='c.title')}
WHERE m.title IS NOT NULL AND NOT EXISTS (SELECT 1 FROM movie_details d WHERE d.title = c.title)"""

EVALUATE_RECOMMENDATIONS_SQL = f"""WITH recs AS ({RECOMMEND_KNOWN_USERS_SQL}),
new AS (SELECT DISTINCT user_id, movie_id FROM rating_updates u
        WHERE movie_id IN (SELECT movie_id FROM movies) AND user_id IN (SELECT user_id FROM ratings)
          AND NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = u.user_id AND r.movie_id = u.movie_id)),
n AS (SELECT user_id, count(*) AS new_movies FROM new GROUP BY user_id),
r AS (SELECT user_id, count(*) AS recommended, count(new.movie_id) AS hits
      FROM recs LEFT JOIN new USING (user_id, movie_id) GROUP BY user_id)
SELECT user_id, new_movies, recommended, hits, hits / recommended AS precision, hits / new_movies AS recall
FROM n JOIN r USING (user_id)"""
