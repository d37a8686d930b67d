"""String and list expressions used across the jobs.

All of them compile to built-in Spark expressions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A release year as the catalogue writes it: a space, then "(dddd)".
# The lazy prefix makes the first such occurrence win.
TITLE_YEAR_PATTERN = r"(?s)^(.*?) \([0-9]{4}\)"

# Words that make a post count as film talk (matched as whole words, any case).
FILM_KEYWORDS = ("movie", "hollywood", "actor", "actress", "film", "producer")

# A capitalised two-word name, optionally written as a handle or hashtag.
MENTION_PATTERN = r"[@#]?[A-Z][a-z]+ [A-Z][a-z]+"


# Surrounding white space removed from list items.
_OUTER_SPACE = r"^\s+|\s+$"


def strip_title_year(title: Column) -> Column:
    """Text before the first `` (dddd)`` of a title, else the title unchanged.

    ``regexp_extract`` yields an empty string when nothing matches, so the
    match is checked first; NULL stays NULL.
    """
    return F.when(
        title.rlike(TITLE_YEAR_PATTERN), F.regexp_extract(title, TITLE_YEAR_PATTERN, 1)
    ).otherwise(title)


def _trim_items(items: Column) -> Column:
    return F.transform(items, lambda x: F.regexp_replace(x, _OUTER_SPACE, ""))


def split_trimmed(text: Column, separator_regex: str = ",") -> Column:
    """Split on every separator and trim each item; order, repeats and empty
    items are kept, NULL gives NULL."""
    return _trim_items(F.split(text, separator_regex, -1))


def split_names(text: Column) -> Column:
    """Split a people list on comma-plus-space and trim each name."""
    return split_trimmed(text, ", ")


def normalize_whitespace(text: Column) -> Column:
    """Replace each run of newlines and tabs with one space (CR and spaces stay)."""
    return F.regexp_replace(text, "[\n\t]+", " ")


def keyword_pattern(words=FILM_KEYWORDS) -> str:
    """Case-insensitive whole-word alternation of ``words``."""
    alternation = "|".join(words)
    return f"(?i)(^|[^\\p{{L}}\\p{{N}}_])({alternation})($|[^\\p{{L}}\\p{{N}}_])"


def keyword_match(text: Column, words=FILM_KEYWORDS) -> Column:
    """True when ``text`` holds any of ``words`` as a whole word, any case."""
    return text.rlike(keyword_pattern(words))


def page_link(ext_id: Column, base: str) -> Column:
    """External page URL: ``base`` followed by the id, or ``base`` alone."""
    return F.concat(F.lit(base), F.coalesce(ext_id.cast("string"), F.lit("")))


def markdown_link(title: Column, link: Column) -> Column:
    """``[title](link)``; NULL when the title is NULL."""
    return F.concat(F.lit("["), title, F.lit("]("), link, F.lit(")"))
