"""The warehouse: six stored tables, checked as stored, gating the model.

``build_warehouse`` writes ``dim_user``, ``dim_tag``, ``dim_actor``,
``dim_time``, ``dim_movie`` and ``fact_rating`` as new snapshots under a
storage root, reads each back and checks it, and builds and stores the
content model only when every check passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans import catalogue as cat
from marquee.plans.catalogue import CATALOGUE_CTES_SQL
from marquee.plans import model as mdl
from marquee.plans.quality import union_all
from marquee.sources.store import read_table, write_table
from marquee.sources.tag_csv import parse_tags_unquoted

# Key columns checked in each stored table, with their smallest allowed value.
WAREHOUSE_KEY_MINIMUMS = {
    "dim_user": ("user_id", 1),
    "dim_tag": ("tag_id", 1),
    "dim_actor": ("actor_id", 0),
    "dim_movie": ("movie_id", 1),
    "fact_rating": ("user_id", 1),
}

WAREHOUSE_TABLES = ("dim_user", "dim_tag", "dim_actor", "dim_time", "dim_movie", "fact_rating")


def dim_user(ratings: DataFrame) -> DataFrame:
    return ratings.select("user_id").distinct()


def dim_time(ratings: DataFrame) -> DataFrame:
    """Distinct rating timestamps with their calendar parts (no zone shift)."""
    return ratings.select("ts").distinct().select(
        "ts",
        F.year("ts").alias("year"),
        F.month("ts").alias("month"),
        F.dayofmonth("ts").alias("day"),
    )


def fact_rating(ratings: DataFrame) -> DataFrame:
    return ratings.select("user_id", "movie_id", "rating", "ts")


def warehouse_tables(movies: DataFrame, details: DataFrame, tag_lines: DataFrame,
                     ratings: DataFrame) -> dict[str, DataFrame]:
    actors = cat.dim_actor(details)
    return {
        "dim_user": dim_user(ratings),
        "dim_tag": parse_tags_unquoted(tag_lines).select("tag_id", "tag"),
        "dim_actor": actors,
        "dim_time": dim_time(ratings),
        "dim_movie": cat.dim_movie(movies, details, tag_lines, actors),
        "fact_rating": fact_rating(ratings),
    }


def stored_checks(spark: SparkSession, store_root: str) -> DataFrame:
    """``(table_name, check, row_count, min_key, passed)`` over the stored
    tables: 'non_empty' for all six, 'min_key' for the keyed five."""
    rows = []
    for name in WAREHOUSE_TABLES:
        table = read_table(spark, store_root, name)
        n_cols = len(table.columns)
        if name in WAREHOUSE_KEY_MINIMUMS:
            column, minimum = WAREHOUSE_KEY_MINIMUMS[name]
            stats = table.agg(F.count(F.lit(1)).alias("row_count"), F.min(column).cast("bigint").alias("m"))
        else:
            column, minimum = None, None
            stats = table.agg(F.count(F.lit(1)).alias("row_count"), F.lit(None).cast("bigint").alias("m"))
        rows.append(
            stats.select(
                F.lit(name).alias("table_name"),
                F.lit("non_empty").alias("check"),
                "row_count",
                F.lit(None).cast("bigint").alias("min_key"),
                ((F.col("row_count") >= 1) & F.lit(n_cols >= 1)).alias("passed"),
            )
        )
        if column is not None:
            rows.append(
                stats.select(
                    F.lit(name).alias("table_name"),
                    F.lit("min_key").alias("check"),
                    "row_count",
                    F.col("m").alias("min_key"),
                    (F.col("m").isNotNull() & (F.col("m") >= minimum)).alias("passed"),
                )
            )
    return union_all(rows)


def write_content_model(model: mdl.ContentModel, store_root: str) -> None:
    """Store the model tables, each as a new snapshot."""
    write_table(model.profile, store_root, "movie_profile")
    write_table(model.idf, store_root, "genre_idf")
    write_table(model.tfidf(), store_root, "movie_tfidf")
    write_table(model.user_profile, store_root, "user_profile")
    write_table(model.movies.select("movie_id", "title"), store_root, "catalogue")
    write_table(model.sets, store_root, "genre_sets")
    write_table(model.set_genres, store_root, "genre_set_weights")


def load_model(spark: SparkSession, store_root: str, ratings: DataFrame) -> mdl.ContentModel:
    """The stored model.  ``ratings`` holds the rows of the users to be served
    (all of them, or more); they tell what those users have rated."""
    table = lambda name: read_table(spark, store_root, name)
    return mdl.ContentModel(
        movies=table("catalogue"),
        n_movies=table("catalogue").count(),
        profile=table("movie_profile"),
        idf=table("genre_idf"),
        pairs=mdl.pair_ratings(ratings),
        user_profile=table("user_profile"),
        sets=table("genre_sets"),
        set_genres=table("genre_set_weights"),
    )


def build_warehouse(spark: SparkSession, movies: DataFrame, details: DataFrame, tag_lines: DataFrame,
                    ratings: DataFrame, store_root: str, build_model: bool = True) -> DataFrame:
    """Write and check the warehouse; build the model only if all checks pass.

    Returns the check report.  Raises when a check fails, after the report
    is computed, so the model is never built on a bad warehouse.
    """
    for name, table in warehouse_tables(movies, details, tag_lines, ratings).items():
        write_table(table, store_root, name)
    report = stored_checks(spark, store_root).cache()
    failed = report.where(~F.col("passed")).select("table_name", "check").collect()
    if failed:
        raise RuntimeError(f"warehouse checks failed, model not built: {[tuple(r) for r in failed]}")
    if build_model:
        write_content_model(mdl.build_model(movies, details, tag_lines, ratings), store_root)
    return report


# Reference SQL (DuckDB dialect).

DIM_USER_SQL = "SELECT DISTINCT user_id FROM ratings"
DIM_TIME_SQL = ("SELECT DISTINCT ts, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, "
                "CAST(day(ts) AS INTEGER) AS day FROM ratings")
FACT_RATING_SQL = "SELECT user_id, movie_id, rating, ts FROM ratings"

BUILD_WAREHOUSE_SQL = f"""WITH {CATALOGUE_CTES_SQL},
du AS (SELECT DISTINCT user_id FROM ratings),
dt AS (SELECT DISTINCT ts FROM ratings),
stats AS (
  SELECT 'dim_user' AS t, 2 AS n_cols, (SELECT count(*) FROM du) AS n, (SELECT min(user_id) FROM du) AS m, 1 AS lo
  UNION ALL SELECT 'dim_tag', 2, (SELECT count(*) FROM tags), (SELECT min(tag_id) FROM tags), 1
  UNION ALL SELECT 'dim_actor', 2, (SELECT count(*) FROM actors), (SELECT min(actor_id) FROM actors), 0
  UNION ALL SELECT 'dim_time', 4, (SELECT count(*) FROM dt), NULL, NULL
  UNION ALL SELECT 'dim_movie', 8, (SELECT count(*) FROM movies), (SELECT min(movie_id) FROM movies), 1
  UNION ALL SELECT 'fact_rating', 4, (SELECT count(*) FROM ratings), (SELECT min(user_id) FROM ratings), 1)
SELECT t AS table_name, 'non_empty' AS "check", n AS row_count, CAST(NULL AS BIGINT) AS min_key, n >= 1 AS passed
FROM stats
UNION ALL
SELECT t, 'min_key', n, m, coalesce(m >= lo, false) FROM stats WHERE lo IS NOT NULL"""
