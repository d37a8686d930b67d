"""Parsing the tag dictionary, landed as one row per physical CSV line.

Two dialects are offered.  With quoting off every comma splits and quote
characters are data; with quoting on a field that starts and ends with a
double quote keeps its commas, loses its enclosing quotes and reads a doubled
quote as one.  In both, line 1 is the header, a trailing carriage return is
dropped, blank lines are skipped, a line with more than two fields is dropped
(not an error) and a one-field line gets a NULL tag.  The id is the first
field when it parses as an integer, else NULL; an empty field is NULL.

Everything is column expressions over the line table, so parsing is a
narrow, fully parallel projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One CSV field after its leading comma (the line gets one prepended): a
# quoted field closed right before a comma or the line end, otherwise any run
# of non-commas.  Consuming the comma keeps empty fields from being skipped.
QUOTED_FIELD = r',("(?:[^"]|"")*+"(?=,|$)|[^,]*)'


def _prepare(lines: DataFrame) -> DataFrame:
    body = F.regexp_replace(F.col("line"), r"\r\z", "")
    return (
        lines.where(F.col("line_no") != 1)
        .select("line_no", body.alias("body"))
        .where(F.col("body") != "")
    )


def _unquote(field):
    quoted = field.rlike(r'(?s)^".*"$') & (F.length(field) >= 2)
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def _finish(fields_df: DataFrame, unquote: bool) -> DataFrame:
    first = F.get(F.col("fields"), 0)
    second = F.get(F.col("fields"), 1)
    if unquote:
        first, second = _unquote(first), _unquote(second)
    return fields_df.where(F.size("fields") <= 2).select(
        "line_no",
        first.try_cast("bigint").alias("tag_id"),
        F.nullif(second, F.lit("")).alias("tag"),
    )


def parse_tags_unquoted(lines: DataFrame) -> DataFrame:
    """``(line_no, tag_id, tag)`` with quoting off."""
    return _finish(_prepare(lines).select("line_no", F.split("body", ",", -1).alias("fields")), False)


def parse_tags_quoted(lines: DataFrame) -> DataFrame:
    """``(line_no, tag_id, tag)`` with standard double-quote quoting."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("body")), F.lit(QUOTED_FIELD), 1)
    return _finish(_prepare(lines).select("line_no", fields.alias("fields")), True)
