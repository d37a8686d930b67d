"""Catalogue preparation: titles, lists, the title match and id encodings.

The catalogue (``movies``) is matched to the external catalogue
(``movie_details``) by the catalogue title without its release year.  The
external side brings genres, cast, director and votes.  Genre names are
encoded by the tag dictionary and cast names by the actor dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import split_names, split_trimmed, strip_title_year
from marquee.operators.ranking import dense_index
from marquee.sources.tag_csv import parse_tags_unquoted

# The genre that the tag dictionary lacks and its fixed id.
GENRE_ID_OVERRIDES = {"tv movie": 1129}

DETAIL_COLUMNS = ["ext_id", "genres", "cast_names", "director", "num_votes", "average_vote"]


def clean_titles(movies: DataFrame) -> DataFrame:
    """``(movie_id, title, clean_title)``: the year and what follows removed."""
    return movies.select("movie_id", "title", strip_title_year(F.col("title")).alias("clean_title"))


def split_genre_lists(details: DataFrame) -> DataFrame:
    """``(ext_id, genre_list)``: genres split on every comma, items trimmed."""
    return details.select("ext_id", split_trimmed(F.col("genres")).alias("genre_list"))


def split_cast_lists(details: DataFrame) -> DataFrame:
    """``(ext_id, cast_list, director_list)`` split on comma-space, trimmed."""
    return details.select(
        "ext_id",
        split_names(F.col("cast_names")).alias("cast_list"),
        split_names(F.col("director")).alias("director_list"),
    )


def _movies_clean(movies: DataFrame) -> DataFrame:
    return movies.select("movie_id", strip_title_year(F.col("title")).alias("title"))


def title_left_join(movies: DataFrame, details: DataFrame) -> DataFrame:
    """Every (movie, details row) pair with equal clean title, unmatched
    movies kept once with NULL details; shared titles fan out."""
    right = details.select("title", *DETAIL_COLUMNS)
    return _movies_clean(movies).join(right, "title", "left").select("movie_id", "title", *DETAIL_COLUMNS)


def details_per_title(details: DataFrame) -> DataFrame:
    """One details row per title: the one with the lowest ext_id.

    Rows equal in ext_id are copies, so the minimum of the row as a struct
    led by ext_id is exact.  This is a plain aggregate with map-side partial
    aggregation, so a title shared by many rows costs one row per task.
    """
    best = F.min(F.struct(*DETAIL_COLUMNS)).alias("d")
    return details.where(F.col("title").isNotNull()).groupBy("title").agg(best).select("title", "d.*")


def first_details_per_title(movies: DataFrame, details: DataFrame) -> DataFrame:
    """One row per movie with its lowest-ext_id title match, or NULLs."""
    return (
        _movies_clean(movies)
        .join(details_per_title(details), "title", "left")
        .select("movie_id", "title", *DETAIL_COLUMNS)
    )


def tag_dictionary(tag_lines: DataFrame) -> DataFrame:
    """Parsed tags with both an id and a name (quoting off)."""
    return parse_tags_unquoted(tag_lines).where(F.col("tag_id").isNotNull() & F.col("tag").isNotNull())


def genre_ids(tag_lines: DataFrame, overrides: dict | None = None) -> DataFrame:
    """``(name, id)``: the lowest tag id per exact tag name, with overrides.

    One row per distinct tag name, so its size is bounded by the dictionary.
    """
    overrides = GENRE_ID_OVERRIDES if overrides is None else overrides
    spark = tag_lines.sparkSession
    names = list(overrides)
    by_tag = (
        tag_dictionary(tag_lines)
        .where(~F.col("tag").isin(names) if names else F.lit(True))
        .groupBy(F.col("tag").alias("name"))
        .agg(F.min("tag_id").alias("id"))
    )
    if not overrides:
        return by_tag
    rows = [F.struct(F.lit(n).alias("name"), F.lit(i).cast("bigint").alias("id")) for n, i in overrides.items()]
    fixed = spark.range(1).select(F.inline(F.array(*rows)))
    return by_tag.unionByName(fixed)


def resolve_or_fail(names: Column, ids: Column, what: str) -> Column:
    """``ids``, raising a query error for a name that has no id."""
    return F.when(
        ids.isNull() & names.isNotNull(),
        F.raise_error(F.concat(F.lit(f"no {what} id for name: "), names)),
    ).otherwise(ids)


def encode_list(df: DataFrame, key: str, list_col: str, mapping: DataFrame, out_col: str,
                fail_what: str | None = None) -> DataFrame:
    """Replace each item of ``list_col`` by its id from ``mapping(name, id)``.

    ``df`` must hold one row per ``key``.  Items are exploded with their
    position, joined to the mapping, and gathered back in list order.  The
    explode keeps the rows partitioned by ``key``, so the regrouping needs no
    second shuffle; a row's items are bounded by its own list.  A NULL list
    stays NULL.  With ``fail_what`` an unknown name fails the query,
    otherwise its id is NULL.
    """
    lists = df.select(key, list_col).repartition(key)
    items = lists.select(key, F.posexplode(list_col).alias("pos", "name"))
    matched = items.join(mapping, "name", "left")
    ident = resolve_or_fail(F.col("name"), F.col("id"), fail_what) if fail_what else F.col("id")
    gathered = (
        matched.groupBy(key)
        .agg(F.array_sort(F.collect_list(F.struct(F.col("pos"), ident.alias("id")))).alias("_items"))
        .select(key, F.transform("_items", lambda x: x["id"]).alias(out_col))
    )
    return lists.join(gathered, key, "left").select(
        key, F.when(F.col(list_col).isNotNull(), F.coalesce(F.col(out_col), F.array().cast("array<bigint>"))).alias(out_col)
    )


def encode_genres(details: DataFrame, tag_lines: DataFrame) -> DataFrame:
    """``(ext_id, genre_ids)`` for every distinct ext_id; unknown names fail."""
    lists = split_genre_lists(details.dropDuplicates(["ext_id"]))
    return encode_list(lists, "ext_id", "genre_list", genre_ids(tag_lines), "genre_ids", fail_what="tag")


def cast_names(details: DataFrame) -> DataFrame:
    """Every non-empty cast name item of every details row (with repeats)."""
    return (
        details.where(F.col("cast_names").isNotNull())
        .select(F.explode(split_names(F.col("cast_names"))).alias("actor"))
        .where(F.col("actor") != "")
    )


def dim_actor(details: DataFrame) -> DataFrame:
    """``(actor_id, actor)``: distinct cast names numbered 0.. in code point
    order (Spark compares strings by UTF-8 bytes, which is code point order)."""
    return dense_index(cast_names(details), "actor", "actor_id").select("actor_id", "actor")


def encode_cast(details: DataFrame, actors: DataFrame | None = None) -> DataFrame:
    """``(ext_id, actor_ids)``: cast names replaced by actor ids, in order."""
    actors = dim_actor(details) if actors is None else actors
    lists = split_cast_lists(details.dropDuplicates(["ext_id"])).select("ext_id", "cast_list")
    mapping = actors.select(F.col("actor").alias("name"), F.col("actor_id").alias("id"))
    return encode_list(lists, "ext_id", "cast_list", mapping, "actor_ids")


def dim_movie(movies: DataFrame, details: DataFrame, tag_lines: DataFrame,
              actors: DataFrame | None = None) -> DataFrame:
    """One row per movie: clean title, encoded genres and cast, and the
    external id, director and votes of its first title match."""
    base = first_details_per_title(movies, details)
    matched = base.where(F.col("ext_id").isNotNull()).select("ext_id", "genres", "cast_names").dropDuplicates(["ext_id"])
    genres = encode_list(
        matched.select("ext_id", split_trimmed(F.col("genres")).alias("genre_list")),
        "ext_id", "genre_list", genre_ids(tag_lines), "genre_ids", fail_what="tag",
    )
    actors = dim_actor(details) if actors is None else actors
    mapping = actors.select(F.col("actor").alias("name"), F.col("actor_id").alias("id"))
    cast = encode_list(
        matched.select("ext_id", split_names(F.col("cast_names")).alias("cast_list")),
        "ext_id", "cast_list", mapping, "actor_ids",
    )
    return (
        base.join(genres, "ext_id", "left")
        .join(cast, "ext_id", "left")
        .select("movie_id", "title", "genre_ids", "actor_ids", "ext_id", "director", "num_votes", "average_vote")
    )


def genre_vocabulary(details: DataFrame) -> DataFrame:
    """Distinct genre list items of the external catalogue."""
    return (
        split_genre_lists(details)
        .select(F.explode("genre_list").alias("genre"))
        .distinct()
    )


def limit_catalog(movies: DataFrame, n: int = 1000) -> DataFrame:
    """The ``n`` movies with the lowest movie_id (a distributed top-n)."""
    return movies.orderBy("movie_id").limit(n)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over views named after the inputs).  Tests
# compare the Spark jobs above with these plain statements.

CLEAN_TITLE_SQL = r"""CASE WHEN regexp_matches(title, '(?s)^(.*?) \([0-9]{4}\)')
     THEN regexp_extract(title, '(?s)^(.*?) \([0-9]{4}\)', 1) ELSE title END"""

SPLIT_GENRES_SQL = r"""list_transform(string_split(genres, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g'))"""

SPLIT_NAMES_SQL = r"""list_transform(string_split({col}, ', '), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g'))"""

CATALOGUE_CTES_SQL = f"""
clean AS (SELECT movie_id, {CLEAN_TITLE_SQL} AS title FROM movies),
best AS (SELECT DISTINCT ON (title) title, ext_id, genres, cast_names, director, num_votes, average_vote
         FROM movie_details WHERE title IS NOT NULL ORDER BY title, ext_id),
first_details AS (SELECT c.movie_id, c.title, b.ext_id, b.genres, b.cast_names, b.director, b.num_votes,
                         b.average_vote FROM clean c LEFT JOIN best b ON c.title = b.title),
tag_rows AS (SELECT line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS f FROM tag_lines
             WHERE line_no <> 1 AND regexp_replace(line, '\\r$', '') <> ''),
tags AS (SELECT line_no, TRY_CAST(f[1] AS BIGINT) AS tag_id, NULLIF(f[2], '') AS tag FROM tag_rows WHERE len(f) <= 2),
gid AS (SELECT tag AS name, min(tag_id) AS id FROM tags
        WHERE tag_id IS NOT NULL AND tag IS NOT NULL AND tag <> 'tv movie' GROUP BY tag
        UNION ALL SELECT 'tv movie', 1129),
actor_names AS (SELECT DISTINCT a AS actor FROM (SELECT unnest({SPLIT_NAMES_SQL.format(col='cast_names')}) AS a
                FROM movie_details WHERE cast_names IS NOT NULL) WHERE a <> ''),
actors AS (SELECT CAST(row_number() OVER (ORDER BY actor COLLATE "C") - 1 AS BIGINT) AS actor_id, actor FROM actor_names)
"""

CLEAN_TITLES_SQL = f"SELECT movie_id, title, {CLEAN_TITLE_SQL} AS clean_title FROM movies"

SPLIT_GENRE_LISTS_SQL = f"SELECT ext_id, {SPLIT_GENRES_SQL} AS genre_list FROM movie_details"

SPLIT_CAST_LISTS_SQL = (
    f"SELECT ext_id, {SPLIT_NAMES_SQL.format(col='cast_names')} AS cast_list, "
    f"{SPLIT_NAMES_SQL.format(col='director')} AS director_list FROM movie_details"
)

TITLE_LEFT_JOIN_SQL = f"""WITH {CATALOGUE_CTES_SQL}
SELECT c.movie_id, c.title, d.ext_id, d.genres, d.cast_names, d.director, d.num_votes, d.average_vote
FROM clean c LEFT JOIN movie_details d ON c.title = d.title"""

FIRST_DETAILS_PER_TITLE_SQL = f"WITH {CATALOGUE_CTES_SQL} SELECT * FROM first_details"

TAG_CSV_UNQUOTED_SQL = f"WITH {CATALOGUE_CTES_SQL} SELECT line_no, tag_id, tag FROM tags"

DIM_TAG_SQL = f"WITH {CATALOGUE_CTES_SQL} SELECT tag_id, tag FROM tags"

DIM_ACTOR_SQL = f"WITH {CATALOGUE_CTES_SQL} SELECT actor_id, actor FROM actors"

ENCODE_GENRES_SQL = f"""WITH {CATALOGUE_CTES_SQL},
d AS (SELECT DISTINCT ON (ext_id) ext_id, genres FROM movie_details),
items AS (SELECT ext_id, unnest({SPLIT_GENRES_SQL}) AS name, generate_subscripts({SPLIT_GENRES_SQL}, 1) AS pos
          FROM d WHERE genres IS NOT NULL)
SELECT d.ext_id, CASE WHEN d.genres IS NULL THEN NULL
       ELSE (SELECT list(g.id ORDER BY i.pos) FROM items i JOIN gid g ON g.name = i.name WHERE i.ext_id = d.ext_id) END
       AS genre_ids
FROM d"""

ENCODE_CAST_SQL = f"""WITH {CATALOGUE_CTES_SQL},
d AS (SELECT DISTINCT ON (ext_id) ext_id, cast_names FROM movie_details),
items AS (SELECT ext_id, unnest({SPLIT_NAMES_SQL.format(col='cast_names')}) AS name,
                 generate_subscripts({SPLIT_NAMES_SQL.format(col='cast_names')}, 1) AS pos
          FROM d WHERE cast_names IS NOT NULL)
SELECT d.ext_id, CASE WHEN d.cast_names IS NULL THEN NULL
       ELSE (SELECT list(a.actor_id ORDER BY i.pos) FROM items i LEFT JOIN actors a ON a.actor = i.name
             WHERE i.ext_id = d.ext_id) END AS actor_ids
FROM d"""

DIM_MOVIE_SQL = f"""WITH {CATALOGUE_CTES_SQL},
items AS (SELECT movie_id, unnest({SPLIT_GENRES_SQL}) AS name, generate_subscripts({SPLIT_GENRES_SQL}, 1) AS pos
          FROM first_details WHERE genres IS NOT NULL),
citems AS (SELECT movie_id, unnest({SPLIT_NAMES_SQL.format(col='cast_names')}) AS name,
                  generate_subscripts({SPLIT_NAMES_SQL.format(col='cast_names')}, 1) AS pos
           FROM first_details WHERE cast_names IS NOT NULL)
SELECT f.movie_id, f.title,
       CASE WHEN f.genres IS NULL THEN NULL ELSE (SELECT list(g.id ORDER BY i.pos) FROM items i JOIN gid g
            ON g.name = i.name WHERE i.movie_id = f.movie_id) END AS genre_ids,
       CASE WHEN f.cast_names IS NULL THEN NULL ELSE (SELECT list(a.actor_id ORDER BY i.pos) FROM citems i
            LEFT JOIN actors a ON a.actor = i.name WHERE i.movie_id = f.movie_id) END AS actor_ids,
       f.ext_id, f.director, f.num_votes, f.average_vote
FROM first_details f"""

GENRE_VOCABULARY_SQL = f"SELECT DISTINCT unnest({SPLIT_GENRES_SQL}) AS genre FROM movie_details"

LIMIT_CATALOG_SQL = "SELECT movie_id, title FROM movies ORDER BY movie_id LIMIT 1000"

TITLE_TO_EXT_ID_SQL = f"""WITH {CATALOGUE_CTES_SQL}
SELECT title, min(movie_id) AS movie_id, first(ext_id ORDER BY movie_id) AS ext_id
FROM first_details WHERE title IS NOT NULL GROUP BY title"""
