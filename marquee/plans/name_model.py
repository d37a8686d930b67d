"""A trained person-name tagger for posts.

The stated pattern (``[A-Z][a-z]+ [A-Z][a-z]+``) misses names written with
letters outside ASCII and keeps hashtags, handles and capitalised phrases.
This module trains a logistic-regression tagger on the posts themselves and
uses it instead:

* **Candidates.** Every adjacent pair of capitalised words (any script with
  case) in a film post, with the word before and after it as context.  Pairs
  are found with array functions inside each row, so no shuffle is needed.
* **Labels from the catalogue.** A pair equal to a cast or director name of
  the catalogue is a person; a pair written as a handle or hashtag is not,
  nor is a pair that is not a catalogue name and overlaps one that is (the
  seam between two adjacent names, or a phrase running into a hashtag).
  Every other pair is left unlabelled and only scored.
* **Training.** Identical labelled pairs (same words, context and label) are
  grouped and counted, and the counts become instance weights, so the
  training table grows with the vocabulary, not with the number of posts.
  Features are hashed word, affix, shape and context tokens; the model is
  Spark ML's ``LogisticRegression``.
* **Tagging.** Every candidate is scored; a pair is a name when its
  probability is at least one half and no overlapping pair in the same post
  scores higher.

The tagger generalises past the catalogue: names no movie lists are found
from their spelling and their context.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.plans.trending import distinct_posts, keyword_posts
from marquee.sources.store import materialize

# A capitalised word: one upper-case letter, then lower-case letters or marks.
WORD = r"\p{Lu}[\p{Ll}\p{M}]+"
# The first word of a pair, optionally written as a handle or hashtag.
FIRST_TOKEN = rf"^([@#]?)({WORD})$"
# The second word of a pair, optionally followed by punctuation.
SECOND_TOKEN = rf"^({WORD})\p{{P}}*$"

HASH_FEATURES = 1 << 16
THRESHOLD = 0.5

FEATURE_COLUMNS = ["prefix", "first", "second", "prev_word", "next_word", "prev_shape", "next_shape"]


def candidate_pairs(posts: DataFrame, distinct: bool = True) -> DataFrame:
    """``(post_id, ts, pos, prefix, first, second, prev_word, next_word,
    prev_shape, next_shape, person)``.

    One row per adjacent pair of capitalised words in a film post; ``pos`` is
    the 1-based word position of the pair's first word, ``prefix`` is ``@``,
    ``#`` or empty, the context words are lower-cased with punctuation
    removed (empty at the ends of the text), and their shapes are ``C``
    (capitalised), ``l`` (other) or ``-`` (none).
    """
    src = distinct_posts(posts) if distinct else posts
    film = keyword_posts(src)
    # The words are a column of their own so that the lambda below indexes
    # one split array instead of splitting the text again per word.
    film = film.select("post_id", "ts", F.split(F.regexp_replace("text", r"^\s+|\s+$", ""), r"\s+").alias("_words"))
    words = F.col("_words")
    n = F.size(words)
    starts = F.sequence(F.lit(0), F.greatest(n - 2, F.lit(0)))

    def pair_at(i):
        return F.struct(
            i.alias("i"),
            F.get(words, i).alias("w0"),
            F.get(words, i + 1).alias("w1"),
            F.get(words, i - 1).alias("wp"),
            F.get(words, i + 2).alias("wn"),
        )

    pairs = F.filter(
        F.transform(starts, pair_at),
        lambda p: p["w0"].rlike(FIRST_TOKEN) & p["w1"].rlike(SECOND_TOKEN),
    )

    def context(word):
        return F.coalesce(F.lower(F.regexp_replace(word, r"[^\p{L}\p{M}]", "")), F.lit(""))

    def shape(word):
        return F.when(word.isNull(), "-").when(word.rlike(r"^[@#]?\p{Lu}"), "C").otherwise("l")

    cand = film.select("post_id", "ts", F.explode(pairs).alias("c"))
    return cand.select(
        "post_id",
        "ts",
        (F.col("c.i") + 1).alias("pos"),
        F.regexp_extract("c.w0", FIRST_TOKEN, 1).alias("prefix"),
        F.regexp_extract("c.w0", FIRST_TOKEN, 2).alias("first"),
        F.regexp_extract("c.w1", SECOND_TOKEN, 1).alias("second"),
        context(F.col("c.wp")).alias("prev_word"),
        context(F.col("c.wn")).alias("next_word"),
        shape(F.col("c.wp")).alias("prev_shape"),
        shape(F.col("c.wn")).alias("next_shape"),
    ).withColumn("person", F.concat_ws(" ", "first", "second"))


def features(df: DataFrame) -> DataFrame:
    """Adds ``tokens``: the hashed feature words of each candidate (exact
    words, prefixes and suffixes, shapes and context)."""

    def tag(name, value):
        return F.concat(F.lit(name + ":"), value)

    first, second = F.col("first"), F.col("second")
    tokens = F.array(
        tag("p", F.col("prefix")),
        tag("f", first),
        tag("s", second),
        tag("f2", F.substring(first, -2, 2)),
        tag("f3", F.substring(first, -3, 3)),
        tag("fp3", F.substring(first, 1, 3)),
        tag("s3", F.substring(second, -3, 3)),
        tag("s4", F.substring(second, -4, 4)),
        tag("sp3", F.substring(second, 1, 3)),
        tag("fl", F.least(F.length(first), F.lit(9)).cast("string")),
        tag("sl", F.least(F.length(second), F.lit(9)).cast("string")),
        tag("pw", F.col("prev_word")),
        tag("nw", F.col("next_word")),
        tag("pws", F.col("prev_shape")),
        tag("nws", F.col("next_shape")),
    )
    return df.withColumn("tokens", tokens)


def labelled_pairs(cand: DataFrame, names: DataFrame) -> DataFrame:
    """Adds ``known`` (the pair is a listed name) and ``label`` (1 person,
    0 not a person, NULL unlabelled)."""
    gaz = names.select("person").distinct().withColumn("known", F.lit(True))
    flagged = cand.join(gaz, "person", "left").withColumn("known", F.coalesce("known", F.lit(False)))
    w = Window.partitionBy("post_id").orderBy("pos")
    sure = F.col("known") & (F.col("prefix") == "")
    flagged = flagged.withColumn("_sure", sure | (F.col("prefix") != ""))

    def neighbour_sure(fn, offset):
        adjacent = fn("pos", 1).over(w) == F.col("pos") + offset
        return F.coalesce(adjacent & fn("_sure", 1).over(w), F.lit(False))

    overlaps = neighbour_sure(F.lag, -1) | neighbour_sure(F.lead, 1)
    label = (
        F.when(F.col("prefix") != "", 0.0)
        .when(sure, 1.0)
        .when(overlaps, 0.0)
    )
    return flagged.withColumn("label", label).drop("_sure")


def training_table(labelled: DataFrame) -> DataFrame:
    """Distinct labelled candidates with their occurrence count as weight."""
    return (
        labelled.where(F.col("label").isNotNull())
        .groupBy(*FEATURE_COLUMNS, "label")
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )


def train_name_tagger(train: DataFrame, reg: float = 1e-4, max_iter: int = 30) -> PipelineModel:
    """Fits the hashed-feature logistic regression on a ``training_table``.

    Each optimiser iteration is one distributed pass over the (grouped)
    training table, so the iteration count bounds the training time.
    """
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=HASH_FEATURES, binary=True),
        LogisticRegression(labelCol="label", weightCol="weight", regParam=reg, maxIter=max_iter, tol=1e-5),
    ])
    return pipeline.fit(features(train))


def tag_names(model: PipelineModel, cand: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(post_id, ts, pos, person, score)``: pairs scored at least
    ``threshold`` and not beaten by an overlapping pair of the same post."""
    scored = model.transform(features(cand))
    scored = scored.withColumn("score", vector_to_array("probability")[1]).select(
        "post_id", "ts", "pos", "person", "score"
    )
    w = Window.partitionBy("post_id").orderBy("pos")

    def beaten(fn, offset):
        adjacent = fn("pos", 1).over(w) == F.col("pos") + offset
        return F.coalesce(adjacent & (fn("score", 1).over(w) > F.col("score")), F.lit(False))

    keep = (F.col("score") >= threshold) & ~beaten(F.lag, -1) & ~beaten(F.lead, 1)
    return scored.withColumn("_keep", keep).where("_keep").drop("_keep")


def save_tagger(model: PipelineModel, path: str) -> None:
    """Stores a trained tagger; fails rather than replace an existing one."""
    model.save(path)


def load_tagger(path: str) -> PipelineModel:
    """A tagger stored by ``save_tagger``, for streams and later batches."""
    return PipelineModel.load(path)


def train_from_posts(posts: DataFrame, names: DataFrame) -> PipelineModel:
    """Trains the tagger on ``posts`` labelled by ``names``."""
    cand = materialize(candidate_pairs(posts), "name_candidates")
    train = materialize(training_table(labelled_pairs(cand, names)), "name_training")
    if train.limit(1).count() == 0:
        raise ValueError("no candidate pair is a listed name, handle or hashtag: nothing to train on")
    return train_name_tagger(train)


def person_mentions_model(posts: DataFrame, names: DataFrame) -> DataFrame:
    """Trains the tagger on ``posts`` labelled by ``names`` (a ``person``
    column of known names) and returns every tagged mention."""
    cand = materialize(candidate_pairs(posts), "name_candidates")
    train = materialize(training_table(labelled_pairs(cand, names)), "name_training")
    if train.limit(1).count() == 0:
        # Nothing to learn from: no pair is a listed name, handle or hashtag.
        return cand.select("post_id", "ts", "pos", "person", F.lit(0.0).alias("score")).limit(0)
    model = train_name_tagger(train)
    return tag_names(model, cand)
