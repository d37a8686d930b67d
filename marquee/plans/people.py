"""People named in film posts, whatever the shape of the name.

``people_in_posts`` finds the names of a given list.  ``train_tagger`` and
``tag_people`` find people that no list holds:

* Every capitalised word of a text is scored as the start of a name, a further
  word of one, or neither, from its own letters and the words around it.
  Quotes, brackets, punctuation and a possessive ``'s`` are not part of a word.
* The best sequence for each run of adjacent capitalised words is then decoded:
  a name has one to three words, and a further word must follow a start.
* The scores come from a multinomial logistic regression trained on posts that
  hold listed names.  Each post is learnt from several times, with its names
  rewritten as single words, longer names and names with hyphens or inner capitals.

Equal training words are grouped and weighted, so the table that the model is
fitted on grows with the vocabulary, not with the number of posts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import FILM_KEYWORDS, normalize_whitespace
from marquee.plans.catalogue import split_cast_lists
from marquee.plans.trending import distinct_posts, keyword_posts
from marquee.sources.store import materialize

#: Characters that a listed name may not touch on either side.
JOINED = r"\p{L}\p{M}\p{Nd}_-"
#: A capitalised word between spaces: a handle mark, what opens before it, the word, and what follows it.
CAPITALISED_IN_TEXT = (
    r"(?<![^ ])([@#]?)([^\p{L}\p{N}@# ]*)(\p{Lu}[\p{L}\p{M}]*(?:[-'’]\p{Lu}[\p{L}\p{M}]*)*)((?:['’]s)?[^\p{L}\p{N} ]*)(?![^ ])"
)
#: Put around names in training texts; private characters that are taken out again before scoring.
START, END = "\ue000", "\ue001"
NEITHER, STARTS, CONTINUES = 0.0, 1.0, 2.0


def film_texts(posts: DataFrame) -> DataFrame:
    """``post_id``, ``ts`` and white-space-normalised ``text`` of every film post."""
    return keyword_posts(distinct_posts(posts)).select("post_id", "ts", normalize_whitespace(F.col("text")).alias("text"))


def listed_people(details: DataFrame) -> DataFrame:
    """``person``: the distinct cast and director names of the catalogue."""
    lists = split_cast_lists(details)
    both = F.concat(*(F.coalesce(c, F.array().cast("array<string>")) for c in ("cast_list", "director_list")))
    return lists.select(F.explode(both).alias("person")).where("person <> ''").distinct()


def find_listed(texts: DataFrame, names: DataFrame) -> DataFrame:
    """``post_id``, ``ts``, ``start`` (from 1) and ``person`` of each place where a
    text holds a name as a whole.  Of names that overlap, the first counts, and the
    longest of those that start together.  A name without a letter or digit is not found."""
    run = f"[{JOINED}]+"
    names = names.select(
        "person",
        # The name from its first word to its last, and what stands around that.
        F.regexp_replace("person", f"^[^{JOINED}]+|[^{JOINED}]+$", "").alias("core"),
        F.regexp_extract("person", f"^[^{JOINED}]*", 0).alias("lead"),
        F.regexp_extract("person", f"[^{JOINED}]*$", 0).alias("trail"),
        F.size(F.regexp_extract_all("person", F.lit(run), F.lit(0))).alias("n_words"),
    ).where("core <> ''")
    initial = lambda word: F.substring(word, 1, 1)
    lengths, initials = names.agg(F.collect_set("n_words"), F.collect_set(initial("core"))).first()
    words = texts.select(
        "post_id", "ts", F.split("text", run, -1).alias("gaps"), F.regexp_extract_all("text", F.lit(run), F.lit(0)).alias("words")
    ).where(F.size("words") > 0)
    # Each word with what stands before it, so that the lengths add up to its place.
    joined = F.zip_with(F.slice("gaps", F.lit(1), F.size("words")), "words", lambda gap, word: F.concat(gap, word))
    words = words.select("*", joined.alias("pieces"))
    ends = F.aggregate("pieces", F.array(F.lit(0)), lambda s, p: F.concat(s, F.array(F.element_at(s, -1) + F.length(p))))
    words = words.select("*", ends.alias("ends"))

    def stretch(i, n):
        """The ``n`` words from word ``i`` on."""
        return F.struct(
            F.concat(F.get("words", i), F.array_join(F.slice("pieces", i + 2, F.lit(n - 1)), "")).alias("core"),
            (F.get("ends", i) + F.length(F.get("gaps", i)) + 1).alias("at"),
            F.get("gaps", i).alias("before"), (i == 0).alias("first"),
            F.get("gaps", i + n).alias("after"), (i + n == F.size("words")).alias("last"),
        )

    # A stretch is looked up as a whole, so that the work does not grow with the names that share a first word.
    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: initial(F.get("words", i)).isin(initials))
    stretches = F.flatten(F.transform(places, lambda i: F.array(*(stretch(i, n) for n in sorted(lengths) or [1]))))
    found = words.select("post_id", "ts", F.explode(stretches).alias("s")).select("post_id", "ts", "s.*").where("after is not null")
    found = found.join(names, "core").where(F.endswith("before", "lead") & F.startswith("after", "trail"))
    free = F.length("before") - F.length("lead")  # characters between the word before and the name
    found = found.where(F.when(free > 0, ~F.substr("before", free, F.lit(1)).isin("@", "#")).otherwise(F.col("first")))
    found = found.where((F.length("after") > F.length("trail")) | F.col("last"))
    found = found.select("post_id", "ts", "person", "at", F.length("lead").alias("lead"), F.length("person").alias("n"))
    entry = F.struct((F.col("at") - F.col("lead")).alias("start"), (-F.col("n")).alias("minus_n"), "person")
    each = found.groupBy("post_id", "ts").agg(F.array_sort(F.collect_list(entry)).alias("all"))
    kept = F.aggregate(
        "all",
        F.struct(F.lit(0).alias("end"), F.slice("all", 1, 0).alias("kept")),
        lambda s, e: F.when(
            e["start"] >= s["end"],
            F.struct((e["start"] - e["minus_n"]).alias("end"), F.concat(s["kept"], F.array(e)).alias("kept")),
        ).otherwise(s),
    )
    return each.select("post_id", "ts", F.explode(kept["kept"]).alias("e")).select("post_id", "ts", "e.start", "e.person")


def people_in_posts(posts: DataFrame, details: DataFrame) -> DataFrame:
    """``post_id``, ``ts``, ``pos`` (1, 2, ... within the post) and ``person``: every
    catalogue name in the film posts."""
    found = find_listed(film_texts(posts), listed_people(details))
    pos = F.row_number().over(Window.partitionBy("post_id").orderBy("start"))
    return found.select("post_id", "ts", pos.alias("pos"), "person")


def rewrite(texts: DataFrame, found: DataFrame, shapes: dict[str, Column]) -> DataFrame:
    """``texts`` once for each of the ``shapes``, with every name that was ``found``
    replaced by that expression of its words ``first`` and ``last``, between marks.
    Names of other than two words stay as they are."""
    words = F.split("person", " ")
    parts = found.withColumns({"first": words[0], "last": F.element_at(words, -1), "two": F.size(words) == 2})
    written = F.array(*(
        F.struct(F.lit(name).alias("shape"), F.when(F.col("two"), shape).otherwise(F.col("person")).alias("written"))
        for name, shape in shapes.items()
    ))
    parts = parts.select("post_id", "start", F.length("person").alias("n"), F.explode(written).alias("w"))
    parts = parts.groupBy("post_id", "w.shape").agg(F.sort_array(F.collect_list(F.struct("start", "n", "w.written")), asc=False).alias("parts"))
    text = F.aggregate(
        "parts",
        F.col("text"),
        lambda t, p: F.concat(F.substr(t, F.lit(1), p["start"] - 1), p["written"], F.substr(t, p["start"] + p["n"])),
    )
    return texts.join(parts, "post_id").select("post_id", "ts", "shape", text.alias("text"))


def marked(*parts) -> Column:
    """A name between marks."""
    return F.concat(F.lit(START), *(F.lit(p) if isinstance(p, str) else p for p in parts), F.lit(END))


def training_shapes() -> dict[str, Column]:
    first, last = F.col("first"), F.col("last")
    short = F.initcap(F.substring("last", 1, 3))
    return {
        "plain": marked(first, " ", last),
        "single": marked(last),
        "three words": marked(first, " ", short, " ", last),
        "hyphen": marked(first, "-", short, " ", last),
        "inner capital": marked(first, " ", F.lit("De"), last),
    }


def capitalised_words(texts: DataFrame, keys: list[str]) -> DataFrame:
    """One row for each capitalised word of the texts: ``keys``, its place ``pos``,
    the ``word``, whether it is ``joined`` to the one before, the ``tokens`` that it
    is judged by, and a ``label`` where marks, handles or film words settle it."""
    # Few bytes of text are much work, so they are spread over the cluster first, in parts that are not merged by size.
    spark = texts.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    texts = texts.repartition(tasks, *keys).select(*keys, F.trim(F.regexp_replace("text", r"\s+", " ")).alias("text"))

    # Each text is taken apart as a whole.  Its words stay between single spaces, so the lists below have the same places.
    outside = F.array(F.lit(""), F.lit(""))
    listed = lambda text: F.concat(outside, F.split(text, " "), outside)
    texts = texts.withColumn("parts", F.regexp_replace(F.translate("text", START + END, ""), CAPITALISED_IN_TEXT, "$1\n$2\n$3\n$4"))
    # Of a capitalised word, its neighbours see the handle mark; of another one, the letters.
    context = F.regexp_replace(F.regexp_replace("parts", r"\n[^ ]*", "\n"), r"[^\p{L}\p{M} \n](?!\n)", "")
    context = F.replace(F.lower(context), F.lit("\n"), F.lit("<capitalised>"))
    texts = texts.select(*keys, listed("text").alias("marked"), listed("parts").alias("parts"), listed(context).alias("contexts"))
    # An outer explode, as Spark would take every text apart once more to leave out empty lists.
    rows = texts.select("*", F.posexplode_outer("parts").alias("i", "part")).where(F.contains("part", F.lit("\n")))

    near = lambda column, k: F.get(column, F.col("i") + k)
    line = F.lit("\n")
    rows = rows.select(
        *keys, (F.col("i") - 1).alias("pos"), F.substring_index(F.substring_index("part", "\n", 3), "\n", -1).alias("word"),
        (~F.startswith("part", line)).alias("handle"), (~F.startswith(near("parts", -1), line)).alias("handle_before"),
        # Nothing stands between this word and a capitalised one before it.
        (F.endswith(near("parts", -1), line) & F.startswith("part", F.lit("\n\n"))).alias("joined"),
        *(near("contexts", k).alias(f"c{k}") for k in (-2, -1, 1, 2)),
        *(near("marked", k).alias(f"m{k}") for k in (-2, -1, 0)),
    )
    joined = F.col("joined")
    in_handle = F.col("handle") | (joined & F.col("handle_before"))
    tokens = F.array(
        F.concat(F.lit("word:"), F.lower("word")),
        F.concat(F.lit("end:"), F.substring("word", -3, 3)),
        F.concat(F.lit("handle:"), in_handle.cast("string")),
        F.concat(F.lit("joined:"), joined.cast("string")),
        *(F.concat(F.lit(f"{k}:"), F.col(f"c{k}")) for k in (-2, -1, 1, 2)),
        F.concat(F.lit("both:"), F.col("c-1"), F.lit(" "), F.col("c1")),
    )
    starts, ends = (lambda k, mark=mark: F.contains(F.col(f"m{k}"), F.lit(mark)) for mark in (START, END))
    further = ~ends(-1) & (starts(-1) | (starts(-2) & ~ends(-2)))
    label = (
        F.when(starts(0), STARTS)
        .when(further, CONTINUES)
        .when(in_handle | F.lower("word").isin(*FILM_KEYWORDS), NEITHER)
    )
    return rows.select(
        *keys, "pos", "word", "joined", in_handle.alias("in_handle"), tokens.alias("tokens"), label.alias("label")
    )


def train_tagger(texts: DataFrame, names: DataFrame) -> PipelineModel | None:
    """A tagger learnt from the ``texts`` that hold ``names``; None where none does
    or nothing in them is known to be no name."""
    found = materialize(find_listed(texts, names), "listed-names")
    words = capitalised_words(rewrite(texts, found, training_shapes()), ["post_id", "shape"]).where("label is not null")
    table = materialize(words.groupBy("tokens", "label").agg(F.count("*").cast("double").alias("weight")), "name-words")
    if table.select("label").distinct().count() < 3:
        return None
    hashing = HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 16, binary=True)
    fit = LogisticRegression(labelCol="label", weightCol="weight", regParam=1e-4, maxIter=30, family="multinomial")
    return Pipeline(stages=[hashing, fit]).fit(table)


def log_chances(tagger: PipelineModel) -> Callable[[str], Column]:
    """An expression of a ``features`` column: the logarithms of the chances that the
    tagger gives to each label.  Only the weights of a word's own features are read,
    while the model's own scoring may go through all weights for every word."""
    model = tagger.stages[-1]
    weights, intercept = np.ascontiguousarray(model.coefficientMatrix.toArray().T), model.interceptVector.toArray()

    @F.arrow_udf("array<double>")
    def score(features: pa.Array) -> pa.Array:
        indices = features.field("indices")
        offsets = indices.offsets.to_numpy()
        held = weights[indices.values.to_numpy()[offsets[0] : offsets[-1]]]
        # Every word has features, so no stretch is empty.
        raw = np.add.reduceat(held, offsets[:-1] - offsets[0]) + intercept if len(features) else np.zeros((0, len(intercept)))
        chances = np.exp(raw - raw.max(axis=1, keepdims=True))
        chances /= chances.sum(axis=1, keepdims=True)
        ends = np.arange(len(features) + 1, dtype=np.int32) * len(intercept)
        return pa.ListArray.from_arrays(ends, np.log(np.maximum(chances, 1e-12)).ravel())

    return score


def tag_people(tagger: PipelineModel, texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, the word place ``pos`` (from 1), ``person`` and ``score`` (the mean
    chance of its words) of every name in ``texts``."""
    words = capitalised_words(texts, keys).where("not in_handle")
    scored = tagger.stages[0].transform(words).withColumn("p", log_chances(tagger)("features"))
    order = Window.partitionBy(*keys).orderBy("pos")
    run = F.last(F.when(~F.col("joined"), F.col("pos")), ignorenulls=True).over(order)
    scored = scored.select(*keys, "pos", "word", "p", run.alias("run"))
    runs = scored.groupBy(*keys, "run").agg(F.sort_array(F.collect_list(F.struct("pos", "word", "p"))).alias("words"))

    # The best sequences so far that end outside a name, and in its first, second and third word.
    def state(score, tags):
        return F.struct(score.alias("score"), tags.alias("tags"))

    def step(s, w):
        best = F.array_max(s)
        moves = ((best, 0, "o"), (best, 1, "s"), (s[1], 2, "c"), (s[2], 2, "c"))
        return F.array(*(state(old["score"] + w["p"][k], F.concat(old["tags"], F.lit(tag))) for old, k, tag in moves))

    begin = F.array(*(state(F.lit(score), F.lit("")) for score in (0.0, -1e9, -1e9, -1e9)))
    tags = F.aggregate("words", begin, step, lambda s: F.array_max(s)["tags"])
    # No filter on the tags, and an outer explode: Spark would decode every run once more for either.
    runs = runs.select(*keys, "words", tags.alias("tags"))
    each = runs.select(*keys, "words", "tags", F.posexplode_outer("words").alias("k", "w"))
    length = F.length(F.regexp_extract(F.substr("tags", F.col("k") + 1), "^sc*", 0))
    each = each.withColumn("n", length).where("n > 0")
    name = F.slice("words", F.col("k") + 1, F.col("n"))
    chances = F.transform(name, lambda w, i: F.exp(w["p"][F.when(i == 0, 1).otherwise(2)]))
    score = F.aggregate(chances, F.lit(0.0), lambda total, p: total + p) / F.col("n")
    return each.select(*keys, "w.pos", F.array_join(name["word"], " ").alias("person"), score.alias("score"))


def tagged_mentions(posts: DataFrame, details: DataFrame) -> DataFrame:
    """``post_id``, ``ts``, ``pos``, ``person`` and ``score`` of every person in the
    film posts, by a tagger learnt from those posts and the catalogue's names.
    Empty where they hold nothing to learn from."""
    texts = materialize(film_texts(posts), "film-texts")
    tagger = train_tagger(texts, listed_people(details))
    if tagger is None:
        return texts.select("post_id", "ts", F.lit(1).alias("pos"), F.col("text").alias("person"), F.lit(0.0).alias("score")).limit(0)
    return tag_people(tagger, texts, ["post_id", "ts"])


def written_shapes() -> dict[str, Column]:
    """Ways to write a name of two words."""
    forms = {
        "plain": "%s %s", "single": "%2$s", "triple": "%s Lee %s", "hyphen": "Jean-%s %s",
        "capital": "%s Mc%s", "possessive": "%s %s's", "quoted": '"%s %s"', "bracketed": "(%s %s)",
    }
    return {shape: marked(F.format_string(form, "first", "last")) for shape, form in forms.items()}


def evaluate_tagger(posts: DataFrame, details: DataFrame) -> DataFrame:
    """How many people the tagger finds that it has never seen, for each ``shape`` of
    a name: ``placed``, ``found``, ``wrong`` (handles or film words taken for names)
    and ``recall``.  A fifth of the two-word names is held out by hash, with all posts
    that hold one."""
    texts, names = materialize(film_texts(posts), "film-texts"), listed_people(details)
    held = F.col("person").rlike(r"^\S+ \S+$") & (F.crc32(F.col("person").cast("binary")) % 5 == 0)
    found = materialize(find_listed(texts, names).where(held), "held-out-names")
    tagger = train_tagger(texts.join(found, "post_id", "left_anti"), names.where(~held))
    shapes = written_shapes()
    all_shapes = posts.sparkSession.createDataFrame([(s,) for s in shapes], "shape string")
    # The marks tell where each name was put; the tagger reads the texts without them.
    rewritten = materialize(rewrite(texts, found, shapes), "rewritten")
    words = F.split(F.trim(F.regexp_replace("text", r"\s+", " ")), " ")
    n_words = F.when(F.col("shape") == "single", 1).when(F.col("shape") == "triple", 3).otherwise(2)
    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.get("words", i).contains(START))
    name = lambda i: F.array_join(F.slice("words", i + 1, F.col("n_words")), " ")
    names_at = F.transform(places, lambda i: F.struct((i + 1).alias("pos"), name(i).alias("name")))
    placed = rewritten.select("post_id", "shape", words.alias("words"), n_words.alias("n_words"))
    placed = placed.select("post_id", "shape", F.explode_outer(names_at).alias("at")).where("at is not null")
    person = F.regexp_extract("at.name", f"{START}[\"(]?(.*?)(?:'s|[\")])?{END}", 1)
    placed = placed.select("post_id", "shape", "at.pos", person.alias("person"))
    counts = placed.groupBy("shape").agg(F.count("*").alias("placed"))
    if tagger is None:
        hits = counts.select("shape", F.lit(0).alias("found"), F.lit(0).alias("wrong")).limit(0)
    else:
        plain = rewritten.withColumn("text", F.translate("text", START + END, ""))
        tagged = tag_people(tagger, plain, ["post_id", "shape"])
        film_word = F.concat(F.lit(" "), F.lower("person"), F.lit(" ")).rlike(f"[@#]|[ -]({'|'.join(FILM_KEYWORDS)})[ -]")
        both = tagged.join(placed.withColumn("hit", F.lit(1)), ["post_id", "shape", "pos", "person"], "left")
        hits = both.groupBy("shape").agg(F.count("hit").alias("found"), F.count_if(film_word).alias("wrong"))
    result = all_shapes.join(counts, "shape", "left").join(hits, "shape", "left").fillna(0)
    return result.select(
        "shape", *(F.col(c).cast("long").alias(c) for c in ("placed", "found", "wrong")),
        F.when(F.col("placed") > 0, F.col("found") / F.col("placed")).alias("recall"),
    )
