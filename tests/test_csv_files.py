"""Reading CSV files whose lines are not all well-formed."""

import random

import pytest

from marquee.sources.csv_files import load_inputs, read_csv
from marquee.sources.schemas import MOVIES, RATINGS, TAGS


def test_quoted_fields_and_odd_lines(spark, tmp_path):
    long_field = 'a,"b\n' * 20_000
    quoted = lambda text: '"' + text.replace('"', '""') + '"'
    lines = [
        "movie_id,title,genres",
        f"1,{quoted(long_field)},Drama",
        "",
        f"2,{quoted('one, two')},x,too many",
        f"3,{quoted('one, two')}",
        "4,  spaced  ,",
        f"five,{quoted('')},{quoted('line' + chr(13) + chr(10) + 'break')}",
        "6,,,",
        "-1",
    ]
    (tmp_path / "movies.csv").write_text("\n".join(lines), newline="")
    rows = read_csv(spark, str(tmp_path / "movies.csv"), MOVIES).collect()
    assert [tuple(r) for r in rows] == [
        (1, long_field, "Drama"),
        (3, "one, two", None),
        (4, "  spaced  ", None),
        (None, None, "line\r\nbreak"),
        (-1, None, None),
    ]


def test_quotes_are_data_with_quoting_off(spark, tmp_path):
    (tmp_path / "tags.csv").write_text('tagId,tag\n1,"a\n\n2,"b,c"\n3\nx,d\n')
    rows = read_csv(spark, str(tmp_path / "tags.csv"), TAGS, quoting=False).collect()
    assert [tuple(r) for r in rows] == [(1, '"a'), (3, None), (None, "d")]


def test_a_large_file_without_line_breaks_is_read_in_pieces(spark, tmp_path):
    lines = [f'"{i}","{i % 7}","3.5","2020-01-02T03:04:05.000"' for i in range(200_000)]
    (tmp_path / "ratings.csv").write_text("\n".join(["user_id,movie_id,rating,ts", *lines, "", "-1,-1,-1,-1,-1", "-1"]))
    rows = read_csv(spark, str(tmp_path / "ratings.csv"), RATINGS, line_breaks=False)
    assert rows.rdd.getNumPartitions() > 1
    assert sorted(r["user_id"] for r in rows.collect()) == list(range(-1, 200_000))


@pytest.mark.parametrize("largest_piece", ["100m", "4000b", "150b"])
def test_pieces_cut_inside_quoted_fields_make_the_same_records(spark, tmp_path, largest_piece):
    random.seed(2)
    parts = ["a", ",", "\n", "\r\n", '""', "é", " x ", "\n\n", ",,"]
    titles = ["".join(random.choices(parts, k=random.randint(0, 12))) for _ in range(600)] + ["line\n" * 300]
    lines = [f'{i},"{title}",g' if i % 3 else f'{i},in "quotes" or 5" wide,g' for i, title in enumerate(titles)]
    lines += ["7,a,b,too many", "8", '9,"never closed,x\n']
    (tmp_path / "movies.csv").write_text("movie_id,title,genres\n" + "\n".join(lines), newline="")
    spark.conf.set("spark.sql.files.maxPartitionBytes", largest_piece)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        table = read_csv(spark, str(tmp_path / "movies.csv"), MOVIES)
        rows = sorted(map(tuple, table.collect()), key=repr)
        assert table.count() == len(rows) and sorted(r[0] for r in table.select("movie_id").collect()) == sorted(r[0] for r in rows)
    finally:
        for name in ("maxPartitionBytes", "openCostInBytes"):
            spark.conf.unset(f"spark.sql.files.{name}")
    wanted = [(i, t.replace('""', '"') or None, "g") if i % 3 else (i, 'in "quotes" or 5" wide', "g") for i, t in enumerate(titles)]
    assert rows == sorted([*wanted, (8, None, None), (9, "never closed,x", None)], key=repr)


def test_loaded_tables_are_stored_and_replaced(spark, tmp_path):
    texts = {
        "movie_details": "ext_id,title,genres,cast_names,director,num_votes,average_vote\n7,A,drama,,,3,6.5\n",
        "movies": "movie_id,title,genres\n1,A (2001),Drama\n",
        "ratings": "user_id,movie_id,rating,ts\n5,1,3.5,2020-01-02T03:04:05.000\n",
        "tags": "tagId,tag\n1,drama\n",
    }
    for n_rows in (1, 2):
        for name, text in texts.items():
            header, row = text.splitlines()
            (tmp_path / f"{name}.csv").write_text("\n".join([header] + [row] * n_rows))
        loaded = load_inputs(spark, str(tmp_path), str(tmp_path / "store"))
        assert {name: table.count() for name, table in loaded.items()} == dict.fromkeys(texts, n_rows)
    assert loaded["ratings"].first()["ts"].isoformat() == "2020-01-02T03:04:05"
