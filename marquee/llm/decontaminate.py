"""Finding benchmark questions in documents, reworded numbers and names included.

Both sides are brought to templates: numbers, the units after them and names
become typed placeholders.  Windows of template words are joined by hash, and a
document holds an item when it has enough of the item's windows.  Where
placeholders stand, most values must correspond: a value of the question answers
to one value of the document throughout, as it does when a question was copied
with other parameters.  Not all need to, since a question may hold one number
twice by chance.  Enough windows without placeholders settle it alone.

Items shorter than a window are looked for as a whole, with their own values.

Everything is a DataFrame operation.  Null and empty texts hold nothing.  Repeated rows of a document count once.  An item
that the benchmark repeats is reported under each of its ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.texts import read_table
from marquee.sources.store import materialize

UNITS = (
    "mm cm m km in ft yd mi inches feet yards miles meters metres kilometers kilometres mg g kg t lb lbs oz grams "
    "pounds tons ml l liters litres gallons ms s sec seconds min minutes h hours days weeks months years "
    "kmh mph hz khz mhz ghz w kw v a j kj n pa kpa dollars cents euros degrees percent"
).split()
NUMBER = r"\p{Nd}+(?:[.,:/]\p{Nd}+)*"
#: A capitalised word inside a sentence; words in capitals alone are ordinary words.
NAME = r"(?<=[\p{L}\p{Nd},;] )\p{Lu}\p{Ll}+"
#: Placeholders: a type, then the value it stands for.
KINDS = {"name": "⟨n⟩", "number": "⟨d⟩", "unit": "⟨u⟩"}


def slotted_words(text: Column) -> Column:
    """The words of a text in lower case; names, numbers and units carry the
    mark of their type before their value."""
    text = F.regexp_replace(text, NAME, KINDS["name"] + "$0")
    text = F.regexp_replace(text, rf"({NUMBER}) ?(%|(?:{'|'.join(UNITS)})\b)", f"$1 {KINDS['unit']}$2")
    text = F.regexp_replace(text, NUMBER, KINDS["number"] + "$0")
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}%⟨⟩]+", " ")), " ")


def template_windows(rows: DataFrame, key: str, window: int) -> DataFrame:
    """``key``, ``at`` (first word, from 0), ``code`` of every window of the
    template words of ``text``, and whether it is ``plain``, without placeholders."""
    words = rows.where(F.length("text") > 0).select(key, slotted_words(F.col("text")).alias("slotted"))
    template = F.regexp_replace(F.array_join("slotted", " "), "(⟨.⟩)[^ ]*", "$1")
    words = words.select(key, F.split(template, " ").alias("words"))
    words = words.where(F.size("words") >= window)
    places = words.select(key, "words", F.explode(F.sequence(F.lit(0), F.size("words") - window)).alias("at"))
    words = F.slice("words", F.col("at") + 1, window)
    return places.select(key, "at", F.xxhash64(words).alias("code"), (~F.exists(words, lambda w: w.startswith("⟨"))).alias("plain"))


def slots(rows: DataFrame, key: str) -> DataFrame:
    """``key``, ``at`` and ``value`` of every placeholder."""
    words = rows.select(key, F.posexplode(slotted_words(F.col("text"))).alias("at", "value"))
    return words.where(F.col("value").startswith("⟨"))


def find_short_items(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame | None:
    """``doc_id``, ``item_id`` for every item of fewer than ``window`` words whose
    words a document has in a row; None without such items."""

    def words(rows: DataFrame, key: str) -> DataFrame:
        plain = F.regexp_replace(F.array_join(slotted_words(F.col("text")), " "), "⟨.⟩", "")
        return rows.where(F.length("text") > 0).select(key, F.split(plain, " ").alias("words")).where(F.col("words")[0] != "")

    items = words(benchmark, "item_id").where(F.size("words") < window)
    items = materialize(items.select("item_id", F.size("words").alias("n"), F.xxhash64("words").alias("code")), "short-items")
    sizes = [row["n"] for row in items.select("n").distinct().collect()]  # fewer than window
    if not sizes:
        return None
    texts = words(docs, "doc_id").select("doc_id", "words", F.explode(F.array(*map(F.lit, sizes))).alias("n")).where("size(words) >= n")
    places = texts.select("doc_id", "words", "n", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("n"))).alias("at"))
    codes = places.select("doc_id", "n", F.xxhash64(F.slice("words", F.col("at") + 1, F.col("n"))).alias("code"))
    return codes.join(items, ["n", "code"]).select("doc_id", "item_id").distinct()


def find_items(
    docs: DataFrame, benchmark: DataFrame, window: int = 5, least_share: float = 0.4, least_consistent: float = 0.5
) -> DataFrame:
    """``doc_id``, ``item_id``, ``share`` of the item's windows that the document
    has, and ``changed_slots``, how many placeholders hold another value, for
    every item a document holds.  ``least_consistent`` is the share of placeholders
    whose values must correspond."""
    docs, benchmark = docs.select("doc_id", "text"), benchmark.select("item_id", "text").dropDuplicates()
    items = template_windows(benchmark, "item_id", window)
    sizes = items.groupBy("item_id").agg(F.countDistinct("at").alias("n_windows"))
    items = materialize(items.select("item_id", F.col("at").alias("item_at"), "code", "plain"), "benchmark-windows")
    hits = template_windows(docs, "doc_id", window).drop("plain").join(items, "code")
    # Stored, so that its true size decides how the joins below run.
    found = hits.groupBy("doc_id", "item_id").agg(
        F.countDistinct("item_at").alias("n_found"),
        F.size(F.collect_set(F.when(F.col("plain"), F.col("item_at")))).alias("n_plain"),
        F.collect_set(F.col("at") - F.col("item_at")).alias("shifts"),
    )
    found = found.join(sizes, "item_id").withColumn("share", F.col("n_found") / F.col("n_windows"))
    found = materialize(found.where(F.col("share") >= least_share), "benchmark-hits")

    held = docs.join(found.select("doc_id").distinct(), "doc_id", "left_semi")
    asked = slots(benchmark, "item_id").select("item_id", F.col("at").alias("item_at"), F.col("value").alias("asked"))
    pairs = found.select("doc_id", "item_id", F.explode("shifts").alias("shift")).join(asked, "item_id")
    pairs = pairs.withColumn("at", F.col("item_at") + F.col("shift")).join(slots(held, "doc_id"), ["doc_id", "at"])
    place = ["doc_id", "item_id", "shift"]
    answers = pairs.groupBy(*place, "asked", "value").agg(F.count("*").alias("n"))
    answers = answers.groupBy(*place, "asked").agg(
        F.max("n").alias("n_consistent"),
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("value") != F.col("asked"), F.col("n")).otherwise(0)).alias("changed"),
    )
    # A passage repeated in a document is judged by its most consistent place.
    places = answers.groupBy(*place).agg(
        (F.sum("n_consistent") / F.sum("n")).alias("consistent"), F.sum("n_consistent").alias("n"), F.sum("changed").alias("changed")
    )
    judged = places.groupBy("doc_id", "item_id").agg(
        F.max("consistent").alias("consistent"), F.min_by("changed", F.struct(-F.col("n"), "changed")).alias("changed_slots")
    )
    judged = found.join(judged, ["doc_id", "item_id"], "left").where(
        (F.coalesce("consistent", F.lit(1.0)) >= least_consistent) | (F.col("n_plain") >= least_share * F.col("n_windows"))
    )
    judged = judged.select("doc_id", "item_id", "share", F.coalesce("changed_slots", F.lit(0)).alias("changed_slots"))
    short = find_short_items(docs, benchmark, window)
    if short is None:
        return judged
    return judged.union(short.select("doc_id", "item_id", F.lit(1.0), F.lit(0)))


def find_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
