"""People in posts: listed names against a plain scan, and names that no list holds."""

import datetime as dt
import math
import time

import pytest
import regex
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from marquee import jobs
from marquee.plans import people
from marquee.sources.tables import Inputs
from tests.helpers import data_dir

T = dt.datetime(2024, 1, 1, 12, 0)
POSTS = "post_id long, scraped_at timestamp, ts timestamp, text string"


def plain_scan(text, names):
    """Names in ``text`` from left to right, the longest at each place."""
    found, at = [], 0
    while at < len(text):
        fits = [
            n for n in names
            if text.startswith(n, at)
            and not regex.match(r"[\p{L}\p{M}\p{Nd}_@#-]", text[at - 1 : at] if at else "")
            and not regex.match(r"[\p{L}\p{M}\p{Nd}_-]", text[at + len(n) :])
        ]
        if fits:
            found.append(max(fits, key=len))
        at += len(found[-1]) if fits else 1
    return found


def test_listed_names_equal_plain_scan(spark):
    # Made-up names and posts for the test.
    names = ["Ana Bell", "Ana Bell Cole", "Bell Cole Orr", "Zoë", "Jean-Luc Ray", "O'Neil Ray", "'Big' Al", "Al", "J. R. Fox Jr.", "Ray"]
    texts = [
        'film "Ana Bell", (Ana Bell) and Ana Bell\'s, Ana Bellow, @Ana Bell #Ana Bell', "Ana Bell Cole Orr film", "Ana\n\tBell film Zoë Zoëy -Zoë",
        "Jean-Luc Ray, O'Neil Ray and Ray-Ray in a film by 'Big' Al", "film 🔥Al🔥 J. R. Fox Jr. J. R. Fox Jr.x Al", "Al film Al", "no keyword Al", None, "",
    ]
    posts = spark.createDataFrame([(i, T, T, t) for i, t in enumerate(texts)], POSTS)
    details = spark.createDataFrame([(1, ", ".join(names[:5]), "Ray, , Al"), (2, None, ", ".join(names[5:]))], "ext_id long, cast_names string, director string")
    wanted = set()
    for i, text in enumerate(texts[:6]):
        clean = regex.sub("[\n\t]+", " ", text)
        wanted |= {(i, pos, name) for pos, name in enumerate(plain_scan(clean, names), 1)}
    got = people.people_in_posts(posts, details).collect()
    assert len(got) == len(wanted) > 10 and {(r["post_id"], r["pos"], r["person"]) for r in got} == wanted
    assert people.people_in_posts(posts, details.limit(0)).count() == 0


def test_unlisted_names_of_any_shape(spark):
    """Learnt from stored posts, the tagger finds names that those do not hold."""
    i = Inputs(spark, data_dir("sf0.01"))
    tagger = people.train_tagger(people.film_texts(i.posts), people.listed_people(i.movie_details))
    # Made-up posts for the test.
    samples = {
        "loved the movie with Tom Hanks's dog": ["Tom Hanks"],
        'the actor "Tom Hanks" was amazing': ["Tom Hanks"],
        "the actor (Tom Hanks) was amazing": ["Tom Hanks"],
        "new movie Jean-Luc Godard behind the scenes": ["Jean-Luc Godard"],
        "the actor Brian McDonald joins the cast": ["Brian McDonald"],
        "the actress Zendaya is trending tonight": ["Zendaya"],
        "new movie by Paul Thomas Anderson wins again": ["Paul Thomas Anderson"],
        "Hollywood gossip #Red Carpet @Studio News": [],
    }
    texts = spark.createDataFrame(list(enumerate(samples)), "post_id long, text string")
    found = people.tag_people(tagger, texts, ["post_id"]).collect()
    assert {n: [r["person"] for r in found if r["post_id"] == n] for n in range(len(samples))} == dict(enumerate(samples.values()))


def test_recall_of_names_never_seen(spark):
    rows = jobs.evaluate_name_tagger(spark, data_dir("sf0.01")).collect()
    assert len(rows) == 8
    assert all(r["placed"] >= 1000 and r["recall"] >= 0.9 and r["wrong"] <= 0.05 * r["found"] for r in rows)


def test_nothing_to_learn_from(spark):
    posts = spark.createDataFrame([(1, T, T, "a film"), (2, T, T, None)], POSTS)
    details = spark.createDataFrame([(1, None, None)], "ext_id long, cast_names string, director string")
    assert people.tagged_mentions(posts, details).count() == 0
    assert {(r["placed"], r["found"], r["recall"]) for r in people.evaluate_tagger(posts, details).collect()} == {(0, 0, None)}


def test_names_sharing_a_first_word_cost_no_more_than_others(spark):
    """20,000 invented names, 20,000 places in posts: pairs of the two are not compared one by one."""
    texts = spark.range(2000).selectExpr(
        "id AS post_id", "0 AS ts", "array_join(transform(sequence(0, 9), i -> concat('film Ana N', id * 10 + i)), ' ') AS text"
    )

    def seconds(first):
        names = spark.range(20000).selectExpr(f"concat({first}, ' N', id) AS person")
        began = time.monotonic()
        found = people.find_listed(texts, names).count()
        return time.monotonic() - began, found

    seconds("concat('Ana', id)")
    apart, none = seconds("concat('Ana', id)")
    together, every = seconds("'Ana'")
    assert (none, every) == (0, 20000)
    assert together < 5 * apart + 2


def test_words_of_few_files_are_spread_over_the_cluster(spark):
    texts = spark.range(100).selectExpr("id AS post_id", "'A film by Ana Bo' AS text").coalesce(1)
    plan = people.capitalised_words(texts, ["post_id"])._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(post_id" in plan


def test_words_are_scored_as_by_the_model(spark):
    # A made-up vocabulary.
    rows = [([f"word:{i}", f"end:{i % 7}"], float(i % 3), 1.0) for i in range(500)]
    table = spark.createDataFrame(rows, "tokens array<string>, label double, weight double")
    hashing = HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 16, binary=True)
    fit = LogisticRegression(labelCol="label", weightCol="weight", regParam=1e-4, maxIter=3, family="multinomial")
    tagger = Pipeline(stages=[hashing, fit]).fit(table)
    both = tagger.transform(table).withColumn("p", people.log_chances(tagger)("features"))
    for row in both.select("p", "probability").collect():
        assert [math.exp(p) for p in row["p"]] == pytest.approx(list(row["probability"]), abs=1e-9)
