"""Merging rating update deliveries into the stored ratings.

The key is ``(user_id, movie_id)``.  Within the updates, the winner for a
key has the greatest batch_id, then the greatest ts, then the greatest
rating (NULL lowest); it replaces every stored row of the key.  Stored rows
of other keys stay as they are, repeats included.  The merge is idempotent
and applying deliveries one by one in batch order equals applying them at
once, because a later batch always wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.plans.model import MODEL_CTES_SQL
from marquee.plans.recommend import RECOMMEND_KNOWN_USERS_SQL

KEY = ["user_id", "movie_id"]
RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]


def winning_updates(updates: DataFrame) -> DataFrame:
    """One row per key: the winning update (map-side combined aggregate).

    Struct ordering puts NULL fields first, so the maximum prefers a
    non-NULL rating on a tie of batch and ts.
    """
    best = F.max(F.struct("batch_id", "ts", "rating")).alias("w")
    return updates.groupBy(*KEY).agg(best).select(*KEY, "w.rating", "w.ts")


def upsert_ratings(ratings: DataFrame, updates: DataFrame) -> DataFrame:
    """Stored ratings with every updated key replaced by its winner."""
    winners = winning_updates(updates)
    kept = ratings.join(winners.select(*KEY), KEY, "left_anti")
    return kept.select(*RATING_COLUMNS).unionByName(winners.select(*RATING_COLUMNS))


# Reference SQL (DuckDB dialect).

UPSERT_RATINGS_SQL = """WITH w AS (
  SELECT user_id, movie_id, rating, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                 ORDER BY batch_id DESC, ts DESC, rating DESC NULLS LAST) AS rn
    FROM rating_updates) WHERE rn = 1)
SELECT r.user_id, r.movie_id, r.rating, r.ts FROM ratings r
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.user_id = r.user_id AND w.movie_id = r.movie_id)
UNION ALL SELECT user_id, movie_id, rating, ts FROM w"""

_MERGED_RATINGS_SQL = (
    "ratings AS (" + UPSERT_RATINGS_SQL.replace("FROM ratings r", "FROM main.ratings r")
    .replace("FROM rating_updates", "FROM main.rating_updates") + ")"
)

USER_PROFILE_AFTER_UPDATES_SQL = f"WITH {_MERGED_RATINGS_SQL}, {MODEL_CTES_SQL} SELECT user_id, genre, weight FROM up"

RECOMMEND_AFTER_UPDATES_SQL = f"WITH {_MERGED_RATINGS_SQL}, " + RECOMMEND_KNOWN_USERS_SQL[len("WITH "):]
