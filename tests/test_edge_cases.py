"""Edge cases of the column functions, parsers and small operators, on rows
built here (including odd ones: NULLs, repeats, stray spaces)."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from marquee.functions.text import keyword_match, normalize_whitespace, split_names, split_trimmed, strip_title_year
from marquee.operators.html_poster import poster_path
from marquee.operators.ranking import dense_index, sorted_index
from marquee.plans import catalogue as cat
from marquee.plans import quality as qc
from marquee.plans import trending as tr
from marquee.sources.tag_csv import parse_tags_quoted, parse_tags_unquoted


def one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_strip_title_year(spark):
    titles = ["Seven (Se7en) (1995)", "A (1999) (2000)", "X(1995)", "Show (2007-)", None, "Harbor, The (1990)"]
    got = [r[0] for r in one_col(spark, titles).select(strip_title_year(F.col("v"))).collect()]
    assert got == ["Seven (Se7en)", "A", "X(1995)", "Show (2007-)", None, "Harbor, The"]


def test_split_lists(spark):
    df = one_col(spark, ["a,b, c", " drama , war,,", None])
    assert [r[0] for r in df.select(split_trimmed(F.col("v"))).collect()] == [
        ["a", "b", "c"], ["drama", "war", "", ""], None]
    assert df.select(split_names(F.col("v"))).first()[0] == ["a,b", "c"]


def test_normalize_whitespace(spark):
    df = one_col(spark, ["a\n\t\nb\r c", "x\r\ny", None])
    assert [r[0] for r in df.select(normalize_whitespace(F.col("v"))).collect()] == ["a b\r c", "x\r y", None]


def test_keyword_match(spark):
    texts = ["FILM night", "Movie: great", "#movie", "actors only", "films", "filmography", "the factory report",
             "an actress", "Hollywood_star", None]
    got = [r[0] for r in one_col(spark, texts).select(keyword_match(F.col("v"))).collect()]
    assert got == [True, True, True, False, False, False, False, True, False, None]


def test_tag_csv_both_dialects(spark):
    # Made-up dictionary lines covering every dirty case.
    lines = [(1, "tagId,tag"), (2, '1,"Two, The"'), (3, "2,Short"), (4, "3"), (5, '4,"Q"'), (6, ""),
             (7, "5,noir,extra"), (8, "x6,bad id"), (9, "7,road movie\r"), (10, '8,"said ""wow"""'),
             (11, " 9, spaced "), (12, "10,")]
    df = spark.createDataFrame(lines, "line_no long, line string")
    off = {r.line_no: (r.tag_id, r.tag) for r in parse_tags_unquoted(df).collect()}
    assert 2 not in off and 7 not in off and 6 not in off and 1 not in off
    assert off[3] == (2, "Short") and off[4] == (3, None) and off[5] == (4, '"Q"')
    assert off[8] == (None, "bad id") and off[9] == (7, "road movie") and off[11][1] == " spaced "
    assert off[12] == (10, None)
    on = {r.line_no: (r.tag_id, r.tag) for r in parse_tags_quoted(df).collect()}
    assert on[2] == (1, "Two, The") and on[5] == (4, "Q") and on[10] == (8, 'said "wow"')
    assert 7 not in on and on[4] == (3, None)


def test_encode_genres_fails_on_unknown_name(spark):
    details = spark.createDataFrame([(1, "T", "drama, tv movie, drama")], "ext_id long, title string, genres string")
    tags = spark.createDataFrame([(1, "tagId,tag"), (2, "5,drama"), (3, "6,drama")], "line_no long, line string")
    assert cat.encode_genres(details, tags).first().genre_ids == [5, 1129, 5]
    bad = spark.createDataFrame([(2, "U", "drama, noir")], "ext_id long, title string, genres string")
    with pytest.raises(PySparkException):
        cat.encode_genres(bad, tags).collect()


def test_dense_and_sorted_index(spark):
    df = one_col(spark, ["b", "a", "b", None, "é", "Z", "c"])
    got = {r.v: r.idx for r in dense_index(df, "v").collect()}
    assert got == {"Z": 0, "a": 1, "b": 2, "c": 3, "é": 4}
    nums = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k"))
    idx = sorted_index(nums.repartition(13), ["k"]).collect()
    assert all(r.idx == r.k for r in idx)


@pytest.mark.parametrize(
    "html,expected",
    [
        ('<div class="image_content backdrop"><img data-src="/p/1.jpg"></div>', "/p/1.jpg"),
        ("<DIV class='backdrop x image_content'><a><IMG alt=p DATA-SRC='/p/2.jpg'/></a></DIV>", "/p/2.jpg"),
        ('<div class="image_content"><img data-src="/decoy.jpg"></div>', None),
        ('<div class="backdrop"><img src="/p/3.jpg"></div>', None),
        ('<div class="image_content backdrop"><img src="/p/4.jpg"><img data-src="/p/5.jpg"></div>', None),
        ('<div class="image_content backdrop"><p>unclosed <img data-src="/p/6.jpg">', "/p/6.jpg"),
        ('<div class="image_content backdrop"></div><img data-src="/p/7.jpg">', None),
        (None, None),
    ],
)
def test_poster_path(html, expected):
    assert poster_path(html) == expected


def test_quality_checks(spark):
    empty = spark.createDataFrame([], "k long")
    assert qc.check_non_empty(empty, "t").first().passed is False
    keys = spark.createDataFrame([(0,), (5,), (None,)], "k long")
    assert qc.check_min_keys(keys, "t", {"k": 1}).first().passed is False
    assert qc.check_min_keys(keys, "t", {"k": 0}).first().min_key == 0
    nulls = spark.createDataFrame([(None,)], "k long")
    assert qc.check_min_keys(nulls, "t", {"k": 0}).first().passed is False


def test_top_mentions_keeps_ranks_after_dropping_noise(spark):
    # 25 made-up names; the 2nd and 5th most mentioned are a handle and a hashtag.
    rows = []
    names = [f"Name{i:02d} Person" for i in range(25)]
    names[1], names[4] = "@Fan Club", "#Red Carpet"
    for i, name in enumerate(names):
        for j in range(30 - i):
            rows.append((i * 100 + j, name))
    mentions = spark.createDataFrame(rows, "post_id long, person string").select(
        "post_id", F.lit(None).cast("timestamp").alias("ts"), F.lit(1).alias("pos"), "person"
    )
    top = tr.top_mentions(tr.mention_counts(mentions)).collect()
    assert len(top) == 18
    assert sorted(r["rank"] for r in top) == [r for r in range(1, 21) if r not in (2, 5)]


@pytest.mark.parametrize("n_matched,expected_sources", [
    (0, ["popular"] * 10), (3, ["mentioned"] * 3 + ["popular"] * 7), (10, ["mentioned"] * 10), (14, ["mentioned"] * 10)])
def test_feed_branches(spark, n_matched, expected_sources):
    catalogue = spark.createDataFrame(
        [(i, f"M{i}", 1000 - i, float(i % 10)) for i in range(1, 41)],
        "movie_id long, title string, num_votes long, average_vote double",
    )
    # The matched movies include pool favourites, which must not appear twice.
    matched = spark.createDataFrame([(i,) for i in range(1, n_matched + 1)], "movie_id long")
    feed = tr.trending_feed(matched, catalogue, k=10, pool=15).orderBy("rank").collect()
    assert [r.source for r in feed] == expected_sources
    assert len({r.movie_id for r in feed}) == len(feed)
    if n_matched == 14:
        votes = [r.average_vote for r in feed]
        assert votes == sorted(votes, reverse=True)


def test_explode_range_matches_python_ranges(spark):
    from marquee.operators.ranking import RANGE_CHUNK, explode_range

    counts = [(1, 0), (2, 1), (3, RANGE_CHUNK), (4, RANGE_CHUNK + 1), (5, 3 * RANGE_CHUNK + 7), (6, None)]
    df = spark.createDataFrame(counts, "k long, n long")
    got = sorted((r.k, r.p) for r in explode_range(df, F.col("n"), "p").collect())
    want = sorted((k, p) for k, n in counts if n for p in range(n))
    assert got == want
    shifted = explode_range(df.where(F.col("k") == 2), F.col("n"), "p", start=F.lit(10)).collect()
    assert [r.p for r in shifted] == [10]
