"""Top-10 recommendations for returning users and for new users.

A returning user gets the k highest-scoring catalogue movies they have not
rated (a NULL or 0 rating still counts as rated); ties go to the lower
movie_id and zero-score movies fill a short list.  A new user who picked
genres gets the k movies scoring highest against the average taste of the
picked genres, with no rated filter.

Exact top-k without scoring every (user, movie) pair
----------------------------------------------------
All movies with one genre set share a score, so entities (users, or
distinct genre picks) are scored against genre sets.  For one entity, order
its positive-score sets by score; a set enters the answer only when the
unrated movies of strictly better sets number fewer than k.  From each such
set only its first ``k + rated-in-set`` movies by id can matter, so the
expansion to movies is bounded by k per kept set plus the rated rows.

Movies scoring 0 (no shared genre) are needed only when the positive sets
hold fewer than k unrated movies.  Then the answer's zero part is the
smallest movie ids outside the rated movies and the positive sets, which all
lie among the first ``fill + rated + positive`` catalogue positions.

Every step is a join, aggregate or bounded window; no step gathers an
entity's rows into one task except top-k windows, which Spark pre-limits to
k rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import strip_title_year
from marquee.operators.ranking import explode_range, top_k
from marquee.operators.vector_scoring import top_item_scores
from marquee.sources.store import materialize
from marquee.plans.model import MODEL_CTES_SQL, OFFERED_GENRES, ContentModel, deal, genre_mean_profile, pair_ratings

SCORE_DECIMALS = 6


def _rounded(col):
    return F.round(col, SCORE_DECIMALS)


def rated_by_set(rated: DataFrame, model: ContentModel, key: str) -> DataFrame:
    """``(key, used_ids, used, rated_all)``: the genre sets in which an entity has
    rated catalogue movies, how many in each, and in all."""
    in_catalogue = rated.join(model.sets.select("movie_id", "set_id").hint("shuffle_hash"), "movie_id")
    per_set = deal(in_catalogue.select(key, "set_id"), key, parts=model.parts).groupBy(key, "set_id").agg(F.count(F.lit(1)).alias("n"))
    per_entity = per_set.groupBy(key).agg(
        F.collect_list("set_id").alias("used_ids"), F.collect_list("n").alias("used"), F.sum("n").alias("rated_all")
    )
    # Read by several branches of the top-k plan, so written once.
    return materialize(per_entity, "rated_by_set")


def candidate_set_scores(weights: DataFrame, model: ContentModel, key: str, weight: str, entities: DataFrame,
                         k: int, rated_counts: DataFrame | None = None) -> DataFrame:
    """``(key, set_id, raw_score, set_size, unrated)`` for the genre sets that can
    reach an entity's top k: those with an unrated movie, unless sets of higher
    scores hold k unrated movies."""
    sizes = model.sets.select("set_id", F.col("set_size").alias("members")).distinct()
    keep = entities.select(key).distinct().withColumn("keep", F.lit(k))
    items = model.set_genres.select("set_id", "genre", F.col("idf").alias("value"))
    scored = top_item_scores(
        weights.select(key, "genre", weight), key, "genre", weight, items, keep, SCORE_DECIMALS,
        members=sizes, used=rated_counts,
    )
    # The candidates feed several branches; written once, they are scored once.
    return materialize(scored.withColumnsRenamed({"members": "set_size", "unused": "unrated"}), "set_candidates")


def top_k_from_set_scores(
    set_scores: DataFrame,
    entities: DataFrame,
    model: ContentModel,
    key: str,
    k: int = 10,
    rated: DataFrame | None = None,
    rated_counts: DataFrame | None = None,
) -> DataFrame:
    """``(key, rank, movie_id, score)`` for every row of ``entities``.

    ``set_scores(key, set_id, raw_score, set_size, unrated)`` holds the entity x
    genre-set scores (at least every set that can reach the top k);
    ``rated(key, movie_id)`` the distinct pairs to leave out (None: nothing
    is left out) and ``rated_counts`` their counts (see ``rated_by_set``).
    """
    sets = model.sets
    scored = set_scores.select(key, "set_id", _rounded(F.col("raw_score")).alias("score"), "set_size", "unrated")
    live = scored.where((F.col("score") > 0) & (F.col("unrated") > 0))
    # Every live set holds an unrated movie, so a kept set has fewer than k
    # score levels above it: its dense rank is at most k.  Filtering on that
    # first lets Spark cut each entity to k levels per task before the
    # exact cumulative counts below.
    levels = Window.partitionBy(key).orderBy(F.desc("score"))
    top_levels = live.withColumn("_level", F.dense_rank().over(levels)).where(F.col("_level") <= k)
    better_or_equal = levels.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same = Window.partitionBy(key, "score")
    kept = top_levels.withColumn(
        "_better", F.sum("unrated").over(better_or_equal) - F.sum("unrated").over(same)
    ).where(F.col("_better") < k)
    take = F.least(F.col("set_size"), F.col("set_size") - F.col("unrated") + F.lit(k))
    heads = explode_range(kept.select(key, "set_id", "score", take.alias("_take")), F.col("_take"), "set_pos").drop(
        "_take"
    )
    candidates = heads.join(sets.select("set_id", "set_pos", "movie_id"), ["set_id", "set_pos"]).select(
        key, "movie_id", "score"
    )
    if rated is not None:
        candidates = candidates.join(rated, [key, "movie_id"], "left_anti")

    # Zero-score fill for entities whose positive sets are short of k.
    supply = live.groupBy(key).agg(F.sum("unrated").alias("pos_unrated"))
    need = entities.select(key).distinct().join(supply, key, "left")
    if rated is not None:
        need = need.join(rated_counts.select(key, "rated_all"), key, "left")
    else:
        need = need.withColumn("rated_all", F.lit(0).cast("long"))
    need = need.fillna(0, subset=["pos_unrated", "rated_all"]).select(
        key,
        (F.lit(k) - F.least(F.col("pos_unrated"), F.lit(k))).alias("fill"),
        F.least(
            F.lit(model.n_movies), F.lit(k) + F.col("rated_all") + F.col("pos_unrated")
        ).alias("scan"),
    ).where((F.col("fill") > 0) & (F.col("scan") > 0))
    scan = explode_range(need.select(key, "fill", "scan"), F.col("scan"), "idx").drop("scan")
    zero = scan.join(sets.select("idx", "movie_id", "set_id"), "idx")
    zero = zero.join(live.select(key, "set_id"), [key, "set_id"], "left_anti")
    if rated is not None:
        zero = zero.join(rated, [key, "movie_id"], "left_anti")
    zero = top_k(zero, k, [F.col("movie_id")], by=[key], rank_col="_zr").where(F.col("_zr") <= F.col("fill"))
    zero = zero.select(key, "movie_id", F.lit(0.0).alias("score"))

    ranked = top_k(candidates.unionByName(zero), k, [F.desc("score"), F.col("movie_id")], by=[key])
    return ranked.select(key, "rank", "movie_id", "score")


def rated_pairs(ratings: DataFrame) -> DataFrame:
    """Distinct ``(user_id, movie_id)`` with any ratings row."""
    return pair_ratings(ratings).select("user_id", "movie_id")


def titles(movies: DataFrame) -> DataFrame:
    return movies.select("movie_id", strip_title_year(F.col("title")).alias("title"))


def recommend_known(model: ContentModel, users: DataFrame | None = None, k: int = 10) -> DataFrame:
    """``(user_id, rank, movie_id, title, score)`` for every user with a
    ratings row in the model's ratings (or the given ``users`` among them)."""
    rated = model.pairs.select("user_id", "movie_id")
    known = model.pairs.select("user_id").distinct()
    prof_u = model.user_profile
    if users is not None:
        # Several branches look the users up, so their plan is not repeated in each.
        known = materialize(known.join(users.select("user_id").distinct(), "user_id", "left_semi"), "known-users")
        prof_u = prof_u.join(known, "user_id", "left_semi")
        rated = rated.join(known, "user_id", "left_semi")
    counts = rated_by_set(rated, model, "user_id")
    scores = candidate_set_scores(prof_u, model, "user_id", "weight", known, k, counts)
    ranked = top_k_from_set_scores(scores, known, model, "user_id", k, rated, counts)
    return ranked.join(titles(model.movies), "movie_id").select("user_id", "rank", "movie_id", "title", "score")


def _picks(genres_col):
    """Distinct non-NULL picks in a canonical order, as a grouping key."""
    return F.array_sort(F.array_distinct(F.filter(genres_col, lambda g: g.isNotNull())))


def new_user_requests(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Requests by users without any ratings row."""
    return requests.join(ratings.select("user_id").distinct(), "user_id", "left_anti")


def cold_start_requests(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Requests served by genre picks: new users who did not ask for the
    default list, with their canonical pick set."""
    return (
        new_user_requests(requests, ratings)
        .where(~F.col("use_default"))
        .select("request_id", "user_id", F.coalesce(_picks(F.col("genres")), F.array().cast("array<string>")).alias("picks"))
    )


def pick_preferences(pick_sets: DataFrame, mean_profile: DataFrame) -> DataFrame:
    """``(picks, genre, pref)`` for picked genres that have a mean weight."""
    exploded = pick_sets.select("picks", F.explode("picks").alias("genre"))
    return exploded.join(mean_profile.select("genre", F.col("mean_weight").alias("pref")), "genre")


def recommend_cold_start(model: ContentModel, requests: DataFrame, ratings: DataFrame,
                         mean_profile: DataFrame | None = None, k: int = 10) -> DataFrame:
    """``(request_id, rank, movie_id, title, score)`` for genre-pick requests.

    Ranking depends only on the set of picks, so it runs once per distinct
    pick set and is joined back to the requests.
    """
    served = cold_start_requests(requests, ratings)
    pick_sets = served.select("picks").distinct()
    mean_profile = genre_mean_profile(model.user_profile) if mean_profile is None else mean_profile
    prefs = pick_preferences(pick_sets, mean_profile)
    scores = candidate_set_scores(prefs, model, "picks", "pref", pick_sets, k)
    ranked = top_k_from_set_scores(scores, pick_sets, model, "picks", k)
    answers = served.join(ranked, "picks").select("request_id", "rank", "movie_id", "score")
    return answers.join(titles(model.movies), "movie_id").select("request_id", "rank", "movie_id", "title", "score")


def cold_start_preference(model: ContentModel, requests: DataFrame, ratings: DataFrame,
                          offered: tuple[str, ...]) -> DataFrame:
    """``(request_id, genre, pref)`` over the offered genres for each
    genre-pick request: the mean weight of picked genres, else 0."""
    served = cold_start_requests(requests, ratings)
    grid = served.select("request_id", "picks", F.explode(F.array(*[F.lit(g) for g in offered])).alias("genre"))
    means = genre_mean_profile(model.user_profile).select("genre", "mean_weight")
    return grid.join(means, "genre", "left").select(
        "request_id",
        "genre",
        F.when(F.array_contains("picks", F.col("genre")), F.coalesce(F.col("mean_weight"), F.lit(0.0)))
        .otherwise(F.lit(0.0))
        .alias("pref"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): dense scoring of every candidate pair.

RECOMMEND_KNOWN_USERS_SQL = f"""WITH {MODEL_CTES_SQL},
cand AS (SELECT u.user_id, m.movie_id, m.title FROM (SELECT DISTINCT user_id FROM ratings) u CROSS JOIN clean m
         WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = u.user_id AND r.movie_id = m.movie_id)),
ranked AS (SELECT c.user_id, c.movie_id, c.title, round(coalesce(s.score, 0), 6) AS score,
                  row_number() OVER (PARTITION BY c.user_id ORDER BY round(coalesce(s.score, 0), 6) DESC, c.movie_id)
                  AS rank
           FROM cand c LEFT JOIN scores s USING (user_id, movie_id))
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, title, score FROM ranked WHERE rank <= 10"""

_SERVED_SQL = """served AS (SELECT request_id, user_id, genres FROM requests
                   WHERE user_id NOT IN (SELECT user_id FROM ratings) AND NOT use_default),
picks AS (SELECT DISTINCT request_id, g AS genre FROM (SELECT request_id, unnest(genres) AS g FROM served)
          WHERE g IS NOT NULL),
cold AS (SELECT p.request_id, mp.movie_id, sum(i.idf * gmp.mean_weight) AS score
         FROM picks p JOIN gmp USING (genre) JOIN mp USING (genre) JOIN idf i USING (genre) GROUP BY ALL),
cold_ranked AS (SELECT s.request_id, c.movie_id, c.title, round(coalesce(cold.score, 0), 6) AS score,
                       row_number() OVER (PARTITION BY s.request_id
                                          ORDER BY round(coalesce(cold.score, 0), 6) DESC, c.movie_id) AS rank
                FROM served s CROSS JOIN clean c
                LEFT JOIN cold ON cold.request_id = s.request_id AND cold.movie_id = c.movie_id),
cold_top AS (SELECT request_id, CAST(rank AS INTEGER) AS rank, movie_id, title, score FROM cold_ranked WHERE rank <= 10)"""

RECOMMEND_COLD_START_SQL = f"WITH {MODEL_CTES_SQL}, {_SERVED_SQL} SELECT * FROM cold_top"

OFFERED_GENRES_SQL = "[" + ", ".join(f"'{genre}'" for genre in OFFERED_GENRES) + "]"

COLD_START_PREFERENCE_SQL = f"""WITH {MODEL_CTES_SQL}, {_SERVED_SQL},
offered AS (SELECT unnest({OFFERED_GENRES_SQL}) AS genre)
SELECT s.request_id, o.genre,
       CASE WHEN list_contains(s.genres, o.genre) THEN coalesce(gmp.mean_weight, 0) ELSE 0 END AS pref
FROM served s CROSS JOIN offered o LEFT JOIN gmp ON gmp.genre = o.genre"""

RECOMMEND_KNOWN_USERS_CAPPED_SQL = (
    "WITH movies AS (SELECT * FROM main.movies ORDER BY movie_id LIMIT 1000), "
    + RECOMMEND_KNOWN_USERS_SQL[len("WITH "):]
)
