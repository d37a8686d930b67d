"""The trained name tagger: candidate pairs against a brute-force scan,
held-out accuracy on the test tables, and a run over the odd tables."""

import datetime as dt

import regex
from pyspark.sql import functions as F

from marquee.plans import name_model as nm
from marquee.plans import trending as tr
from marquee.sources.store import materialize
from marquee.sources.tables import Inputs
from tests.helpers import data_dir, normalized

JAVA_SPACE = " \t\n\x0b\f\r"
WORD = r"\p{Lu}[\p{Ll}\p{M}]+"


def brute_pairs(post_id, text):
    """Every adjacent pair of capitalised words, scanned word by word."""
    words = regex.split(f"[{JAVA_SPACE}]+", text.strip(JAVA_SPACE))
    out = []

    def context(w):
        return "" if w is None else regex.sub(r"[^\p{L}\p{M}]", "", w).lower()

    def shape(w):
        if w is None:
            return "-"
        return "C" if regex.match(r"^[@#]?\p{Lu}", w) else "l"

    for i in range(len(words) - 1):
        a = regex.fullmatch(f"([@#]?)({WORD})", words[i])
        b = regex.fullmatch(rf"({WORD})\p{{P}}*", words[i + 1])
        if not (a and b):
            continue
        prev = words[i - 1] if i > 0 else None
        nxt = words[i + 2] if i + 2 < len(words) else None
        out.append((post_id, i + 1, a.group(1), a.group(2), b.group(1), context(prev), context(nxt),
                    shape(prev), shape(nxt)))
    return out


def made_up_posts(spark):
    # Made-up posts for the test: names with letters outside ASCII, handles,
    # hashtags, punctuation, repeated post ids, NULL and empty text.
    t = dt.datetime(2024, 1, 1, 12, 0)
    rows = [
        (1, t, t, "loved the movie with José Gorston, then Søren Calholt joins the cast #Red Carpet"),
        (1, t, t + dt.timedelta(minutes=5), "a later copy of the movie post that must be ignored: Ann Bee"),
        (2, t, t, "  \tthe actor\r\nZuden Belmond Selen Ashquist was amazing @Fan Club\n"),
        (3, t, t, "no keyword here: Zuden Belmond"),
        (4, t, t, None),
        (5, t, t, ""),
        (6, t, t, "film"),
        (7, t, t, "FILM Ab Cd Ef. Gh (Ij Kl) O'Neil Ray mcDonald Mary Élodie Brûlé hollywood"),
    ]
    return spark.createDataFrame(rows, "post_id long, scraped_at timestamp, ts timestamp, text string")


def test_candidate_pairs_match_brute_force(spark):
    posts = made_up_posts(spark)
    film = tr.keyword_posts(tr.distinct_posts(posts)).select("post_id", "text").collect()
    expected = sorted(p for r in film for p in brute_pairs(r.post_id, r.text))
    cols = ["post_id", "pos", "prefix", "first", "second", "prev_word", "next_word", "prev_shape", "next_shape"]
    got = sorted(tuple(r) for r in nm.candidate_pairs(posts).select(*cols).collect())
    assert got == expected
    people = {(p[0], p[3] + " " + p[4]) for p in got}
    assert (1, "José Gorston") in people and (1, "Søren Calholt") in people
    assert (1, "Ann Bee") not in people and all(p[0] != 3 for p in got)


def test_labels(spark):
    posts = made_up_posts(spark)
    names = spark.createDataFrame([("Zuden Belmond",), ("Selen Ashquist",), ("José Gorston",)], "person string")
    lab = nm.labelled_pairs(nm.candidate_pairs(posts), names)
    got = {(r.post_id, r.person, r.prefix): r.label for r in lab.collect()}
    assert got[(2, "Zuden Belmond", "")] == 1.0
    assert got[(2, "Selen Ashquist", "")] == 1.0
    assert got[(2, "Belmond Selen", "")] == 0.0
    assert got[(2, "Fan Club", "@")] == 0.0
    assert got[(1, "Red Carpet", "#")] == 0.0
    assert got[(1, "José Gorston", "")] == 1.0
    assert got[(1, "Søren Calholt", "")] is None


def test_held_out_accuracy(spark):
    """Train without a fifth of the catalogue names; the tagger must still
    find those names and reject handles and hashtags."""
    i = Inputs(spark, data_dir("sf0.01"))
    names = tr.movie_participants(i.movies, i.movie_details).select("person").distinct()
    held = F.pmod(F.xxhash64("person"), F.lit(5)) == 0
    cand = materialize(nm.candidate_pairs(i.posts), "test_candidates")
    train = materialize(nm.training_table(nm.labelled_pairs(cand, names.where(~held))), "test_training")
    tagged = nm.tag_names(nm.train_name_tagger(train), cand)
    hits = tagged.select("post_id", "pos", F.lit(1).alias("hit"))
    marked = (
        cand.join(hits, ["post_id", "pos"], "left")
        .join(names.withColumn("held", held), "person", "left")
        .fillna({"hit": 0})
    )
    rates = {
        r.kind: (r.n, r.rate)
        for r in marked.select(
            F.when(F.col("prefix") != "", "handle").when(F.col("held"), "held").when(F.col("held").isNotNull(), "seen")
            .otherwise("other").alias("kind"),
            "hit",
        ).groupBy("kind").agg(F.count(F.lit(1)).alias("n"), F.avg("hit").alias("rate")).collect()
    }
    assert rates["held"][0] > 100 and rates["held"][1] >= 0.95
    assert rates["seen"][1] >= 0.99
    assert rates["handle"][0] > 100 and rates["handle"][1] <= 0.01


def test_odd_tables(spark):
    from marquee import jobs

    out = jobs.person_mentions_model(spark, data_dir("odd"))
    assert out.columns == ["post_id", "ts", "pos", "person", "score"]
    rows = out.collect()
    assert all(r.score >= 0.5 and not regex.search(r"[@#]", r.person) for r in rows)
    keys = [(r.post_id, r.pos) for r in rows]
    assert len(keys) == len(set(keys))


def test_tagged_feeds_against_sql(spark):
    """The feeds built from tagged names equal the reference statements with
    the pattern's mentions replaced by the same tagged mentions."""
    from tests.helpers import assert_same_rows, duck

    root = data_dir("sf0.01")
    i = Inputs(spark, root)
    names = tr.movie_participants(i.movies, i.movie_details).select("person")
    tagged = materialize(nm.person_mentions_model(i.posts, names), "test_tagged")
    con = duck(root)
    con.register("tagged", tagged.select("post_id", "ts", "pos", "person").toPandas())
    start = tr.TRENDING_FEED_SQL.index("pm AS (")
    end = tr.TRENDING_FEED_SQL.index("hpm AS (")
    swap = "pm AS (SELECT post_id, ts, CAST(pos AS INTEGER) AS pos, person FROM tagged),\n"
    for hourly, sql in ((False, tr.TRENDING_FEED_SQL), (True, tr.TRENDING_FEED_HOURLY_SQL)):
        assert sql[start:end].startswith("pm AS (")
        feed = tr.feed_from_posts(i.posts, i.movies, i.movie_details, hourly=hourly, mentions=tagged)
        assert_same_rows(feed, con, sql[:start] + swap + sql[end:])


def test_hourly_stream_with_saved_tagger(spark):
    """A tagger trained once, stored and loaded, drives the hourly stream;
    across a restart the stream equals the batch feed from the same tagger."""
    import os
    import tempfile

    from marquee.streaming import posts as stream_posts
    from tests.helpers import land_in_parts

    train_root = Inputs(spark, data_dir("sf0.01"))
    names = tr.movie_participants(train_root.movies, train_root.movie_details).select("person")
    model = nm.train_from_posts(train_root.posts, names)
    saved = os.path.join(tempfile.mkdtemp(prefix="tagger-"), "model")
    nm.save_tagger(model, saved)
    tagger = nm.load_tagger(saved)

    root = data_dir("sf0.001")
    i = Inputs(spark, root)
    cand = nm.candidate_pairs(i.posts)
    cols = ["post_id", "pos", "person"]
    assert sorted(nm.tag_names(tagger, cand).select(*cols).collect()) == sorted(
        nm.tag_names(model, cand).select(*cols).collect())

    staging = tempfile.mkdtemp(prefix="stage-")
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="hourly-")
    parts = land_in_parts(os.path.join(root, "posts.parquet"), staging, "posts", 3, sort_by="scraped_at")
    for batch in (parts[:1], parts[1:]):
        for path in batch:
            os.link(path, os.path.join(landing, os.path.basename(path)))
        handler = stream_posts.run_hourly(spark, landing, out, f"{out}/_ck", ("counts", "feed"), i.movies,
                                          i.movie_details, max_files_per_trigger=1, tagger=tagger)
    mentions = nm.tag_names(tagger, cand)
    feed = tr.feed_from_posts(i.posts, i.movies, i.movie_details, hourly=True, mentions=mentions)
    got = handler.read(spark, "trending_feed_hourly").select(*feed.columns)
    assert normalized(got.collect()) == normalized(feed.collect())
    hourly = mentions.withColumn("window_start", tr.hour_of(F.col("ts")))
    counts = tr.mention_counts(hourly, ["window_start"]).select("window_start", "person", "mentions")
    assert normalized(handler.read(spark, "hourly_mention_counts").collect()) == normalized(counts.collect())


def test_nothing_to_learn(spark):
    """No listed name, handle or hashtag among the pairs: the job returns no
    mentions and explicit training refuses."""
    import pytest

    t = dt.datetime(2024, 1, 1, 12, 0)
    # Made-up posts for the test.
    posts = spark.createDataFrame(
        [(1, t, t, "the movie with Ann Bee"), (2, t, t, "film night"), (3, t, t, None)],
        "post_id long, scraped_at timestamp, ts timestamp, text string",
    )
    names = spark.createDataFrame([("Nobody Here",)], "person string")
    out = nm.person_mentions_model(posts, names)
    assert out.columns == ["post_id", "ts", "pos", "person", "score"] and out.count() == 0
    with pytest.raises(ValueError):
        nm.train_from_posts(posts, names)
