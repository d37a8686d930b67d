"""Display cards: page links and poster URLs for movies shown to users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import markdown_link, page_link
from marquee.operators.html_poster import poster_path_col
from marquee.plans.catalogue import CATALOGUE_CTES_SQL

# Default external site prefixes (parameters of every job that builds links).
MOVIE_PAGE_BASE = "https://movies.example.org/movie/"
SITE_ORIGIN = "https://movies.example.org"


def poster_urls(pages: DataFrame, origin: str = SITE_ORIGIN) -> DataFrame:
    """``(ext_id, poster_url, status)``: 200 with the URL, or NULL and 404."""
    path = poster_path_col(F.col("html"))
    found = pages.select("ext_id", path.alias("_path"))
    return found.select(
        "ext_id",
        F.when(F.col("_path").isNotNull(), F.concat(F.lit(origin), F.col("_path"))).alias("poster_url"),
        F.when(F.col("_path").isNotNull(), F.lit(200)).otherwise(F.lit(404)).alias("status"),
    )


def movie_links(movies: DataFrame, base: str = MOVIE_PAGE_BASE) -> DataFrame:
    """``(movie_id, title, ext_id, link, markdown)`` from catalogue rows
    carrying ``movie_id``, ``title`` and ``ext_id``."""
    link = page_link(F.col("ext_id"), base)
    return movies.select("movie_id", "title", "ext_id", link.alias("link")).withColumn(
        "markdown", markdown_link(F.col("title"), F.col("link"))
    )


def attach_posters(rows: DataFrame, posters: DataFrame) -> DataFrame:
    """Left-join poster URL and status by ext_id; no page means 404."""
    return rows.join(posters, "ext_id", "left").withColumn("status", F.coalesce(F.col("status"), F.lit(404)))


def catalogue_cards(movies: DataFrame, pages: DataFrame, base: str = MOVIE_PAGE_BASE,
                    origin: str = SITE_ORIGIN) -> DataFrame:
    """``(movie_id, title, ext_id, link, poster_url, status)`` per movie."""
    links = movie_links(movies, base).select("movie_id", "title", "ext_id", "link")
    cards = attach_posters(links, poster_urls(pages, origin))
    return cards.select("movie_id", "title", "ext_id", "link", "poster_url", "status")


def request_cards(answers: DataFrame, title_ids: DataFrame, pages: DataFrame, base: str = MOVIE_PAGE_BASE,
                  origin: str = SITE_ORIGIN) -> DataFrame:
    """``(request_id, rank, movie_id, title, ext_id, link, poster_url, status)``
    for answered requests; the link goes to the first movie with the title."""
    with_ids = answers.select("request_id", "rank", "movie_id", "title").join(
        title_ids.select("title", "ext_id"), "title", "left"
    )
    linked = with_ids.withColumn("link", page_link(F.col("ext_id"), base))
    cards = attach_posters(linked, poster_urls(pages, origin))
    return cards.select("request_id", "rank", "movie_id", "title", "ext_id", "link", "poster_url", "status")


# Reference SQL (DuckDB dialect).  A regular expression stands in for the
# HTML parse; it holds for pages whose poster box contains an image.

_POSTER_BOX = (
    r"""(?is)<[a-z]+[^>]*class=["'][^"']*\b(image_content[^"']*\bbackdrop|backdrop[^"']*\bimage_content)\b"""
    r"""[^"']*["'][^>]*>.*?(<img[^>]*>)"""
)
_DATA_SRC = r"""(?is)\sdata-src=["']([^"']*)["']"""

POSTER_URLS_SQL = f"""WITH t AS (
  SELECT ext_id, NULLIF(regexp_extract(html, '{_POSTER_BOX.replace("'", "''")}', 2), '') AS img FROM movie_pages),
p AS (SELECT ext_id, NULLIF(regexp_extract(img, '{_DATA_SRC.replace("'", "''")}', 1), '') AS path FROM t)
SELECT ext_id, '{SITE_ORIGIN}' || path AS poster_url, CASE WHEN path IS NULL THEN 404 ELSE 200 END AS status FROM p"""

MOVIE_LINKS_SQL = f"""WITH {CATALOGUE_CTES_SQL}
SELECT movie_id, title, ext_id, '{MOVIE_PAGE_BASE}' || coalesce(CAST(ext_id AS VARCHAR), '') AS link,
       '[' || title || '](' || '{MOVIE_PAGE_BASE}' || coalesce(CAST(ext_id AS VARCHAR), '') || ')' AS markdown
FROM first_details"""

CATALOGUE_MOVIE_CARDS_SQL = f"""WITH {CATALOGUE_CTES_SQL}, posters AS ({POSTER_URLS_SQL})
SELECT f.movie_id, f.title, f.ext_id, '{MOVIE_PAGE_BASE}' || coalesce(CAST(f.ext_id AS VARCHAR), '') AS link,
       p.poster_url, coalesce(p.status, 404) AS status
FROM first_details f LEFT JOIN posters p ON p.ext_id = f.ext_id"""
