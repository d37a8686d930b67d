"""Column-level building blocks, all JVM-side expressions."""

from marquee.functions.text import (
    FILM_KEYWORDS,
    MENTION_PATTERN,
    keyword_match,
    markdown_link,
    normalize_whitespace,
    page_link,
    split_names,
    split_trimmed,
    strip_title_year,
)

__all__ = [
    "FILM_KEYWORDS",
    "MENTION_PATTERN",
    "keyword_match",
    "markdown_link",
    "normalize_whitespace",
    "page_link",
    "split_names",
    "split_trimmed",
    "strip_title_year",
]
