"""More like this: the movies closest to each catalogue movie by genre profile.

Similarity is the cosine of two movies' TF-IDF vectors.  All movies with one
genre set share a vector, so sets are compared instead of movies.  For each set
only the ``k + 1`` best movies can appear in its movies' lists (one of them may
be the movie itself), and each of the sets they come from gives at most
``k + 1``; every intermediate table is bounded by that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.ranking import top_k
from marquee.operators.vector_scoring import top_item_scores
from marquee.plans.catalogue import first_details_per_title
from marquee.plans.model import MODEL_CTES_SQL, genre_idf, movie_profile, movie_sets, set_genres
from marquee.sources.store import materialize


def similar_movies(movies: DataFrame, details: DataFrame, tag_lines: DataFrame, k: int = 10) -> DataFrame:
    """``(movie_id, rank, similar_id, similar_title, similarity)``: the ``k``
    most similar other movies, then the better voted, then the lower id."""
    profile = materialize(movie_profile(movies, details, tag_lines), "movie_profile")
    sets = materialize(movie_sets(profile, movies), "movie_sets")
    weights = set_genres(sets, genre_idf(profile, movies.count()))
    lengths = weights.groupBy("set_id").agg(F.sqrt(F.sum(F.col("idf") * F.col("idf"))).alias("length"))
    unit = weights.join(lengths.where("length > 0"), "set_id").select(
        "set_id", "genre", (F.col("idf") / F.col("length")).alias("value")
    )
    unit = materialize(unit, "unit_vectors")

    of_set = unit.withColumnRenamed("set_id", "of_set")
    keep = of_set.select("of_set").distinct().withColumn("keep", F.lit(k + 1))
    alike = top_item_scores(of_set, "of_set", "genre", "value", unit, keep)
    alike = alike.select("of_set", "set_id", F.round("raw_score", 6).alias("similarity"))

    shown = first_details_per_title(movies, details).select(
        F.col("movie_id").alias("similar_id"), F.col("title").alias("similar_title"), "average_vote"
    )
    members = shown.join(sets.select(F.col("movie_id").alias("similar_id"), "set_id"), "similar_id")
    by_vote = [F.desc_nulls_last("average_vote"), F.col("similar_id")]
    best = top_k(members, k + 1, by_vote, by=["set_id"]).drop("rank")
    by_similarity = [F.desc("similarity"), *by_vote]
    lists = top_k(alike.join(best, "set_id").drop("set_id"), k + 1, by_similarity, by=["of_set"]).drop("rank")
    lists = materialize(lists, "similar_to_sets")

    pairs = sets.select("movie_id", F.col("set_id").alias("of_set")).join(lists, "of_set")
    ranked = top_k(pairs.where("movie_id <> similar_id"), k, by_similarity, by=["movie_id"])
    return ranked.select("movie_id", "rank", "similar_id", "similar_title", "similarity")


# Reference SQL (DuckDB dialect): every pair of movies sharing a genre.
SIMILAR_MOVIES_SQL = f"""WITH {MODEL_CTES_SQL},
v AS (SELECT mp.movie_id, mp.genre, i.idf AS w FROM mp JOIN idf i USING (genre)),
lengths AS (SELECT movie_id, sqrt(sum(w * w)) AS l FROM v GROUP BY movie_id HAVING sum(w * w) > 0),
dots AS (SELECT a.movie_id, b.movie_id AS similar_id, sum(a.w * b.w) AS dot
         FROM v a JOIN v b ON a.genre = b.genre AND a.movie_id <> b.movie_id GROUP BY ALL),
sims AS (SELECT d.movie_id, d.similar_id, round(d.dot / (x.l * y.l), 6) AS similarity
         FROM dots d JOIN lengths x ON x.movie_id = d.movie_id JOIN lengths y ON y.movie_id = d.similar_id),
ranked AS (SELECT s.movie_id, s.similar_id, f.title AS similar_title, s.similarity,
                  row_number() OVER (PARTITION BY s.movie_id
                                     ORDER BY s.similarity DESC, f.average_vote DESC NULLS LAST, s.similar_id) AS rank
           FROM sims s JOIN first_details f ON f.movie_id = s.similar_id WHERE s.similarity > 0)
SELECT movie_id, CAST(rank AS INTEGER) AS rank, similar_id, similar_title, similarity FROM ranked WHERE rank <= 10"""
