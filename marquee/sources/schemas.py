"""Declared schemas of the raw inputs.

Inputs are always read with these schemas, never inferred, so a drifted file
fails loudly and column pruning reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.TimestampNTZType()),
    ]
)

RATING_UPDATES = T.StructType(
    [
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.TimestampNTZType()),
    ]
)

MOVIES = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

MOVIE_DETAILS = T.StructType(
    [
        T.StructField("ext_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
        T.StructField("cast_names", T.StringType()),
        T.StructField("director", T.StringType()),
        T.StructField("num_votes", T.LongType()),
        T.StructField("average_vote", T.DoubleType()),
    ]
)

TAG_LINES = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

#: The tag dictionary once its lines are parsed.
TAGS = T.StructType([T.StructField("tag_id", T.LongType()), T.StructField("tag", T.StringType())])

POSTS = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("scraped_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
    ]
)

MOVIE_PAGES = T.StructType(
    [
        T.StructField("ext_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)

REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("use_default", T.BooleanType()),
        T.StructField("genres", T.ArrayType(T.StringType())),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

INPUTS = {
    "ratings": RATINGS,
    "rating_updates": RATING_UPDATES,
    "movies": MOVIES,
    "movie_details": MOVIE_DETAILS,
    "tag_lines": TAG_LINES,
    "posts": POSTS,
    "movie_pages": MOVIE_PAGES,
    "requests": REQUESTS,
}
