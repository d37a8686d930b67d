"""Answering form requests.

A request from a user with any ratings row gets that user's
recommendations (route ``known``); its picks and default flag are ignored.
A new user asking for the default list gets the trending feed (route
``feed``); any other new user gets recommendations for the picked genres
(route ``genres``).  Each request is answered on its own, so repeated
requests by one user get the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.plans.model import MODEL_PART_SQL, ContentModel
from marquee.plans.catalogue import CATALOGUE_CTES_SQL
from marquee.plans.recommend import _SERVED_SQL, recommend_cold_start, recommend_known
from marquee.plans.trending import TRENDING_PART_SQL

ROUTE_COLUMNS = ["request_id", "user_id", "route", "rank", "movie_id", "title", "score"]


def route_requests(model: ContentModel, requests: DataFrame, ratings: DataFrame, feed: DataFrame,
                   mean_profile: DataFrame | None = None, k: int = 10) -> DataFrame:
    """``(request_id, user_id, route, rank, movie_id, title, score)``.

    Known-user recommendations are computed only for users who asked.  The
    feed has at most k rows, so it is attached to each feed request as one
    bounded array (a scalar subquery) rather than by a join.  ``mean_profile`` is
    the average taste of all users; it is computed if the model has them all.
    """
    raters = ratings.select("user_id").distinct()
    known_req = requests.join(raters, "user_id", "left_semi").select("request_id", "user_id")
    new_req = requests.join(raters, "user_id", "left_anti")

    recs = recommend_known(model, users=known_req, k=k)
    known = known_req.join(recs, "user_id").select(
        "request_id", "user_id", F.lit("known").alias("route"), "rank", "movie_id", "title", "score"
    )

    feed_rows = feed.agg(F.collect_list(F.struct("rank", "movie_id", "title")).alias("f")).scalar()
    by_feed = (
        new_req.where(F.col("use_default"))
        .select("request_id", "user_id", F.explode(feed_rows).alias("f"))
        .select(
            "request_id", "user_id", F.lit("feed").alias("route"), "f.rank", "f.movie_id", "f.title",
            F.lit(None).cast("double").alias("score"),
        )
    )

    cold = recommend_cold_start(model, requests, ratings, mean_profile, k)
    by_genres = cold.join(requests.select("request_id", "user_id"), "request_id").select(
        "request_id", "user_id", F.lit("genres").alias("route"), "rank", "movie_id", "title", "score"
    )
    return known.unionByName(by_feed).unionByName(by_genres).select(*ROUTE_COLUMNS)


# Reference SQL (DuckDB dialect).

ROUTE_REQUESTS_SQL = f"""WITH {CATALOGUE_CTES_SQL},{MODEL_PART_SQL},{TRENDING_PART_SQL}, {_SERVED_SQL},
cand AS (SELECT u.user_id, m.movie_id, m.title
         FROM (SELECT DISTINCT user_id FROM requests WHERE user_id IN (SELECT user_id FROM ratings)) u
         CROSS JOIN clean m
         WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = u.user_id AND r.movie_id = m.movie_id)),
kr AS (SELECT * FROM (SELECT c.user_id, c.movie_id, c.title, round(coalesce(s.score, 0), 6) AS score,
                  row_number() OVER (PARTITION BY c.user_id ORDER BY round(coalesce(s.score, 0), 6) DESC, c.movie_id)
                  AS rank
           FROM cand c LEFT JOIN scores s USING (user_id, movie_id)) WHERE rank <= 10)
SELECT r.request_id, r.user_id, 'known' AS route, CAST(kr.rank AS INTEGER) AS rank, kr.movie_id, kr.title, kr.score
FROM requests r JOIN kr USING (user_id)
UNION ALL
SELECT r.request_id, r.user_id, 'feed', f.rank, f.movie_id, f.title, CAST(NULL AS DOUBLE)
FROM requests r, feed f WHERE r.user_id NOT IN (SELECT user_id FROM ratings) AND r.use_default
UNION ALL
SELECT c.request_id, r.user_id, 'genres', c.rank, c.movie_id, c.title, c.score
FROM cold_top c JOIN requests r USING (request_id)"""

KNOWN_USERS_SQL = (
    "SELECT request_id, user_id, user_id IN (SELECT user_id FROM ratings) AS known FROM requests"
)

USER_HISTORY_SQL = (
    "SELECT DISTINCT user_id, movie_id FROM ratings WHERE user_id IN (SELECT user_id FROM requests)"
)
