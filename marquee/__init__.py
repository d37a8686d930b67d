"""marquee: a content-based movie recommender and trending feed on Spark.

The package turns raw ratings, catalogue, tag-dictionary, post and page inputs
into a checked Parquet warehouse, a TF-IDF genre model, per-user top-10
recommendations, cold-start recommendations from picked genres, and an hourly
feed of movies whose cast or directors are being talked about.

Everything is written with the DataFrame and Structured Streaming APIs so that
Catalyst plans it and the work is spread over the cluster.  Sub-packages:

``functions``  column expressions (title cleaning, list splitting, patterns)
``sources``    declared input schemas, CSV-line parsing, versioned table store
``operators``  reusable DataFrame operators (ranking, dense ids, joins, HTML)
``plans``      the jobs: warehouse, quality, model, recommendations, feed
``streaming``  the same jobs fed by file streams, restart-safe
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
