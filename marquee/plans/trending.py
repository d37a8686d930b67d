"""The trending feed: movies featuring the people most mentioned in posts.

Posts are de-duplicated (earliest landed copy per post id), kept when they
talk about film, cleaned of newlines and tabs, and scanned for capitalised
two-word names (a stated heuristic, handles and hashtags included).  The 20
most mentioned names, minus handles, hashtags and links, select the
catalogue movies whose cast or director includes them; the feed is the 10
best-voted of those, topped up from a pool of popular movies when fewer
than 10 match.

Every function takes an optional list of grouping columns ``by``; the
hourly feed passes ``["window_start"]`` and gets one feed per hour from the
same code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import MENTION_PATTERN, keyword_match, keyword_pattern, normalize_whitespace, split_names
from marquee.operators.ranking import top_k
from marquee.plans.catalogue import CATALOGUE_CTES_SQL, SPLIT_NAMES_SQL, first_details_per_title
from marquee.sources.store import materialize

TOP_NAMES = 20
FEED_SIZE = 10
POOL_SIZE = 1500
NOISE_MARKERS = ("http", "@", "#")


def distinct_posts(posts: DataFrame) -> DataFrame:
    """One row per post id: the earliest-landed copy (map-side combined)."""
    first = F.min(F.struct("scraped_at", "ts", "text")).alias("p")
    return posts.groupBy("post_id").agg(first).select("post_id", "p.ts", "p.scraped_at", "p.text")


def keyword_posts(posts: DataFrame) -> DataFrame:
    """Posts that mention film as a whole word."""
    return posts.where(F.col("text").isNotNull() & keyword_match(F.col("text")))


def normalize_post_text(posts: DataFrame) -> DataFrame:
    return posts.select("post_id", "scraped_at", normalize_whitespace(F.col("text")).alias("text"))


HOUR_MICROS = 3_600_000_000


def hour_of(ts) -> F.Column:
    """Start of the UTC hour holding ``ts``, computed on epoch microseconds so
    it does not depend on the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(HOUR_MICROS)) * F.lit(HOUR_MICROS))


def person_mentions(posts: DataFrame, distinct: bool = True) -> DataFrame:
    """``(post_id, ts, pos, person)``: one row per name match, in text order."""
    src = distinct_posts(posts) if distinct else posts
    film = keyword_posts(src)
    names = F.regexp_extract_all(normalize_whitespace(F.col("text")), F.lit(MENTION_PATTERN), 0)
    return film.select("post_id", "ts", F.posexplode(names).alias("pos", "person")).select(
        "post_id", "ts", (F.col("pos") + 1).alias("pos"), "person"
    )


def mention_counts(mentions: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``(*by, person, mentions, first_ts, first)``: occurrences per name and
    the earliest ``(ts, post_id, pos)`` that breaks count ties."""
    by = by or []
    return mentions.groupBy(*by, "person").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.min("ts").alias("first_ts"),
        F.min(F.struct("ts", "post_id", "pos")).alias("first"),
    )


def top_mentions(counts: DataFrame, by: list[str] | None = None, n: int = TOP_NAMES) -> DataFrame:
    """``(*by, rank, person, mentions)``: ranks 1..n by count, ties to the
    name seen first, then names with a handle, hashtag or link dropped (the
    others keep their rank)."""
    by = by or []
    ranked = top_k(counts, n, [F.desc("mentions"), F.col("first")], by=by)
    noisy = None
    for marker in NOISE_MARKERS:
        hit = F.col("person").contains(marker)
        noisy = hit if noisy is None else noisy | hit
    return ranked.where(~noisy).select(*by, F.col("rank").cast("int").alias("rank"), "person", "mentions")


def movie_participants(movies: DataFrame, details: DataFrame) -> DataFrame:
    """``(movie_id, role, person)``: distinct cast and director names of each
    movie's first details row."""
    base = first_details_per_title(movies, details)
    cast = base.select("movie_id", F.lit("cast").alias("role"), F.explode(split_names(F.col("cast_names"))).alias("person"))
    directors = base.select(
        "movie_id", F.lit("director").alias("role"), F.explode(split_names(F.col("director"))).alias("person")
    )
    return cast.unionByName(directors).distinct()


def matched_movies(participants: DataFrame, names: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``(*by, movie_id)``: movies with a participant among ``names``.

    ``names`` holds at most 20 rows per group.
    """
    by = by or []
    small = names.select(*by, "person").distinct()
    return participants.join(small, "person").select(*by, "movie_id").distinct()


def best_matched_movies(participants: DataFrame, names: DataFrame, catalogue: DataFrame, by: list[str] | None = None,
                        k: int = FEED_SIZE) -> DataFrame:
    """``(*by, movie_id)``: of the movies that match a group's ``names``, at least its
    ``k`` best voted (all, if fewer).

    They are among the ``k`` best of each person, so the rows do not grow with the
    number of movies that a popular person takes part in.
    """
    by = by or []
    named = participants.join(names.select("person").distinct(), "person", "left_semi").select("person", "movie_id").distinct()
    votes = catalogue.groupBy("movie_id").agg(F.max("average_vote").alias("average_vote"))
    order = [F.desc_nulls_last("average_vote"), F.col("movie_id")]
    return matched_movies(top_k(named.join(votes, "movie_id"), k, order, by=["person"]), names, by)


def movies_by_people(participants: DataFrame, names: DataFrame, titles: DataFrame) -> DataFrame:
    """``(movie_id, title)`` of movies featuring any of ``names``."""
    return matched_movies(participants, names).join(titles, "movie_id").select("movie_id", "title")


def popular_pool(catalogue: DataFrame, pool: int = POOL_SIZE) -> DataFrame:
    """``(pool_rank, movie_id, title, num_votes, average_vote)``: the ``pool``
    most-voted movies, numbered by average vote (a distributed top-n)."""
    most_voted = catalogue.orderBy(F.desc_nulls_last("num_votes"), F.col("movie_id")).limit(pool)
    ranked = top_k(most_voted, pool, [F.desc_nulls_last("average_vote"), F.col("movie_id")], rank_col="pool_rank")
    return ranked.select(F.col("pool_rank").cast("int"), "movie_id", "title", "num_votes", "average_vote")


def feed_catalogue(movies: DataFrame, details: DataFrame) -> DataFrame:
    """``(movie_id, title, num_votes, average_vote)`` of every movie."""
    return first_details_per_title(movies, details).select("movie_id", "title", "num_votes", "average_vote")


def trending_feed(matched: DataFrame, catalogue: DataFrame, by: list[str] | None = None,
                  k: int = FEED_SIZE, pool: int = POOL_SIZE, groups: DataFrame | None = None) -> DataFrame:
    """``(*by, rank, movie_id, title, average_vote, source)``.

    Matched movies come first, best voted first; popular-pool movies that
    did not match fill the rest.  A group needing a top-up has fewer than k
    matches, so the first 2k pool movies always suffice: they are attached
    to every group as one bounded array (a scalar subquery, not a join).
    ``groups`` lists the groups to answer (default: those with a match).
    """
    by = by or []
    info = catalogue.select("movie_id", "title", "average_vote")
    mentioned = matched.join(info, "movie_id").select(*by, "movie_id", "title", "average_vote", F.lit(0).alias("_prio"))
    head = popular_pool(catalogue, pool).where(F.col("pool_rank") <= 2 * k)
    if by:
        groups = matched.select(*by).distinct() if groups is None else groups
        heads = head.agg(F.collect_list(F.struct("movie_id", "title", "average_vote")).alias("h")).scalar()
        popular = groups.select(*by, F.explode(heads).alias("p")).select(*by, "p.*")
    else:
        popular = head.select("movie_id", "title", "average_vote")
    popular = popular.join(matched.select(*by, "movie_id"), [*by, "movie_id"], "left_anti").select(
        *by, "movie_id", "title", "average_vote", F.lit(1).alias("_prio")
    )
    order = [F.col("_prio"), F.desc_nulls_last("average_vote"), F.col("movie_id")]
    ranked = top_k(mentioned.unionByName(popular), k, order, by=by)
    source = F.when(F.col("_prio") == 0, F.lit("mentioned")).otherwise(F.lit("popular"))
    return ranked.select(*by, F.col("rank").cast("int"), "movie_id", "title", "average_vote", source.alias("source"))


def feed_from_posts(posts: DataFrame, movies: DataFrame, details: DataFrame, hourly: bool = False,
                    k: int = FEED_SIZE, mentions: DataFrame | None = None) -> DataFrame:
    """The feed over all posts, or one feed per UTC hour of post time.

    ``mentions`` (``post_id, ts, pos, person``) replaces the names found by
    the stated pattern, for instance with those of the trained tagger.
    """
    mentions = person_mentions(posts) if mentions is None else mentions.select("post_id", "ts", "pos", "person")
    by = []
    if hourly:
        mentions = mentions.withColumn("window_start", hour_of(F.col("ts")))
        by = ["window_start"]
    # Several branches of the feed read the names, which are found in the posts once.
    counts = materialize(mention_counts(mentions, by), "mention-counts")
    names = top_mentions(counts, by)
    participants = movie_participants(movies, details)
    catalogue = feed_catalogue(movies, details)
    matched = best_matched_movies(participants, names, catalogue, by, k)
    # Every hour with a mention gets a feed, even when no name survives.
    hours = counts.select("window_start").distinct() if hourly else None
    return trending_feed(matched, catalogue, by, k, groups=hours)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
_NOT_NOISY_SQL = " AND ".join(f"NOT contains(person, '{m}')" for m in NOISE_MARKERS)

TRENDING_PART_SQL = f"""
dp AS (SELECT DISTINCT ON (post_id) post_id, ts, scraped_at, text FROM posts ORDER BY post_id, scraped_at),
kp AS (SELECT * FROM dp WHERE text IS NOT NULL AND regexp_matches(text, '{keyword_pattern()}')),
pmx AS (SELECT post_id, ts, regexp_extract_all(regexp_replace(text, '[\n\t]+', ' ', 'g'), '{MENTION_PATTERN}') AS m
        FROM kp),
pm AS (SELECT post_id, ts, CAST(generate_subscripts(m, 1) AS INTEGER) AS pos, unnest(m) AS person FROM pmx),
hpm AS (SELECT date_trunc('hour', ts) AS window_start, * FROM pm),
pf AS (SELECT person, ts AS f_ts, post_id AS f_post, pos AS f_pos FROM
       (SELECT *, row_number() OVER (PARTITION BY person ORDER BY ts, post_id, pos) AS rn FROM pm) WHERE rn = 1),
mc AS (SELECT person, count(*) AS mentions, min(ts) AS first_ts FROM pm GROUP BY person),
tm AS (SELECT * FROM (SELECT mc.person, mc.mentions,
         CAST(row_number() OVER (ORDER BY mc.mentions DESC, pf.f_ts, pf.f_post, pf.f_pos) AS INTEGER) AS rank
       FROM mc JOIN pf USING (person)) WHERE rank <= {TOP_NAMES} AND {_NOT_NOISY_SQL}),
hpf AS (SELECT window_start, person, ts AS f_ts, post_id AS f_post, pos AS f_pos FROM
        (SELECT *, row_number() OVER (PARTITION BY window_start, person ORDER BY ts, post_id, pos) AS rn FROM hpm)
        WHERE rn = 1),
hmc AS (SELECT window_start, person, count(*) AS mentions FROM hpm GROUP BY ALL),
htm AS (SELECT * FROM (SELECT hmc.window_start, hmc.person, hmc.mentions,
          CAST(row_number() OVER (PARTITION BY hmc.window_start
                                  ORDER BY hmc.mentions DESC, hpf.f_ts, hpf.f_post, hpf.f_pos) AS INTEGER) AS rank
        FROM hmc JOIN hpf USING (window_start, person)) WHERE rank <= {TOP_NAMES} AND {_NOT_NOISY_SQL}),
part AS (SELECT DISTINCT movie_id, role, person FROM (
           SELECT movie_id, 'cast' AS role, unnest({SPLIT_NAMES_SQL.format(col='cast_names')}) AS person
           FROM first_details WHERE cast_names IS NOT NULL
           UNION ALL
           SELECT movie_id, 'director' AS role, unnest({SPLIT_NAMES_SQL.format(col='director')}) AS person
           FROM first_details WHERE director IS NOT NULL)),
mbp AS (SELECT DISTINCT p.movie_id FROM part p JOIN tm ON p.person = tm.person),
pool AS (SELECT * FROM first_details ORDER BY num_votes DESC NULLS LAST, movie_id LIMIT {POOL_SIZE}),
pp AS (SELECT CAST(row_number() OVER (ORDER BY average_vote DESC NULLS LAST, movie_id) AS INTEGER) AS pool_rank,
              movie_id, title, num_votes, average_vote FROM pool),
cands AS (SELECT f.movie_id, f.title, f.average_vote, 0 AS prio FROM mbp JOIN first_details f USING (movie_id)
          UNION ALL
          SELECT movie_id, title, average_vote, 1 AS prio FROM pp
          WHERE movie_id NOT IN (SELECT movie_id FROM mbp) AND (SELECT count(*) FROM mbp) < {FEED_SIZE}),
feed AS (SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY prio, average_vote DESC NULLS LAST, movie_id)
                                    AS INTEGER) AS rank, movie_id, title, average_vote,
                               CASE prio WHEN 0 THEN 'mentioned' ELSE 'popular' END AS source FROM cands)
         WHERE rank <= {FEED_SIZE}),
hm AS (SELECT DISTINCT t.window_start, p.movie_id FROM part p JOIN htm t ON p.person = t.person),
hours AS (SELECT DISTINCT window_start FROM hpm),
hc AS (SELECT h.window_start, count(hm.movie_id) AS n FROM hours h LEFT JOIN hm USING (window_start) GROUP BY ALL),
hcands AS (SELECT hm.window_start, f.movie_id, f.title, f.average_vote, 0 AS prio
           FROM hm JOIN first_details f USING (movie_id)
           UNION ALL
           SELECT hc.window_start, pp.movie_id, pp.title, pp.average_vote, 1 AS prio FROM hc, pp
           WHERE hc.n < {FEED_SIZE} AND NOT EXISTS
             (SELECT 1 FROM hm WHERE hm.window_start = hc.window_start AND hm.movie_id = pp.movie_id)),
hfeed AS (SELECT * FROM (SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start
                                  ORDER BY prio, average_vote DESC NULLS LAST, movie_id) AS INTEGER) AS rank,
                                movie_id, title, average_vote,
                                CASE prio WHEN 0 THEN 'mentioned' ELSE 'popular' END AS source FROM hcands)
          WHERE rank <= {FEED_SIZE})
"""

TRENDING_CTES_SQL = f"{CATALOGUE_CTES_SQL},{TRENDING_PART_SQL}"

DISTINCT_POSTS_SQL = f"WITH {TRENDING_CTES_SQL} SELECT post_id, ts, scraped_at, text FROM dp"
KEYWORD_POSTS_SQL = (
    f"SELECT post_id, ts, scraped_at, text FROM posts WHERE text IS NOT NULL "
    f"AND regexp_matches(text, '{keyword_pattern()}')"
)
NORMALIZE_POST_TEXT_SQL = "SELECT post_id, scraped_at, regexp_replace(text, '[\\n\\t]+', ' ', 'g') AS text FROM posts"
PERSON_MENTIONS_SQL = f"WITH {TRENDING_CTES_SQL} SELECT post_id, ts, pos, person FROM pm"
MENTION_COUNTS_SQL = f"WITH {TRENDING_CTES_SQL} SELECT person, mentions, first_ts FROM mc"
TOP_MENTIONS_SQL = f"WITH {TRENDING_CTES_SQL} SELECT rank, person, mentions FROM tm"
MOVIE_PARTICIPANTS_SQL = f"WITH {TRENDING_CTES_SQL} SELECT movie_id, role, person FROM part"
MOVIES_BY_PEOPLE_SQL = f"WITH {TRENDING_CTES_SQL} SELECT movie_id, title FROM mbp JOIN clean USING (movie_id)"
POPULAR_POOL_SQL = f"WITH {TRENDING_CTES_SQL} SELECT pool_rank, movie_id, title, num_votes, average_vote FROM pp"
TRENDING_FEED_SQL = f"WITH {TRENDING_CTES_SQL} SELECT rank, movie_id, title, average_vote, source FROM feed"
HOURLY_MENTION_COUNTS_SQL = f"WITH {TRENDING_CTES_SQL} SELECT window_start, person, mentions FROM hmc"
HOURLY_TOP_MENTIONS_SQL = f"WITH {TRENDING_CTES_SQL} SELECT window_start, rank, person, mentions FROM htm"
TRENDING_FEED_HOURLY_SQL = (
    f"WITH {TRENDING_CTES_SQL} SELECT window_start, rank, movie_id, title, average_vote, source FROM hfeed"
)
