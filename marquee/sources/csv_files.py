"""Tolerant reading of CSV files with a declared schema.

Every file starts with a header line, which is skipped.  Blank lines are
skipped, records with more fields than the schema are dropped, and short ones
are padded with NULL.  A field that is empty or does not fit its type is NULL;
other text stays as written, however long.

With quoting on, quoted fields may hold commas and line breaks, and a doubled
quote stands for one.  With quoting off, quote characters are data and every comma
splits.  Large files are read by several tasks either way; where no field holds a
line break, as in ratings, ``line_breaks=False`` saves a pass over the quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources.csv_records import read_records
from marquee.sources.schemas import INPUTS, TAGS
from marquee.sources.store import read_table, write_table
from marquee.sources.tag_csv import QUOTED_FIELD

RECORD = "_record"


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType, quoting: bool = True, line_breaks: bool = True
) -> DataFrame:
    """The records of the CSV file or folder ``path`` as rows of ``schema``."""
    # Spark keeps the record's own text only where the number of fields differs.
    fields = ", ".join(f"`{name}` string" for name in [*schema.names, RECORD])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": RECORD, "multiLine": "true", "maxCharsPerColumn": "-1"}
    options |= {"quote": '"', "escape": '"'} if quoting else {"quote": ""}
    records = read_records(spark, path, quoting, line_breaks)
    records = records.select(F.from_csv("record", fields, options).alias("r")).select("r.*")
    if quoting:
        found = F.regexp_extract_all(F.concat(F.lit(","), F.col(RECORD)), F.lit(QUOTED_FIELD), 1)
    else:
        found = F.split(RECORD, ",", -1)
    fitting = records.where(F.col(RECORD).isNull() | (F.size(found) <= len(schema)))
    return fitting.select(*(F.nullif(f.name, F.lit("")).try_cast(f.dataType).alias(f.name) for f in schema))


def load_inputs(spark: SparkSession, folder: str, store: str) -> dict[str, DataFrame]:
    """Load ``movie_details``, ``movies``, ``ratings`` and ``tags`` from
    ``<folder>/<name>.csv`` and store each as the current table of its name."""
    tables = {
        name: read_csv(spark, f"{folder}/{name}.csv", INPUTS[name], line_breaks=name != "ratings")
        for name in ("movie_details", "movies", "ratings")
    }
    tables["tags"] = read_csv(spark, f"{folder}/tags.csv", TAGS, quoting=False)
    for name, table in tables.items():
        write_table(table, store, name)
    return {name: read_table(spark, store, name) for name in tables}
