"""Tables stored as folders of several files, and inputs that once failed."""

import os
import shutil

import pytest

from marquee import jobs
from marquee.operators.html_poster import poster_path
from marquee.sources.tag_csv import parse_tags_quoted


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("folders")
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in os.listdir(source):
        if name in ("posts.parquet", "rating_updates.parquet"):
            spark.read.parquet(f"{source}/{name}").repartition(3).write.parquet(f"{root}/{name}")
        else:
            shutil.copy(f"{source}/{name}", root)
    return source, str(root)


@pytest.mark.parametrize("job", [jobs.land_posts, jobs.hourly_mention_counts])
def test_streams_read_folders_like_files(spark, folders, job):
    one, many = (sorted(map(str, job(spark, root).distinct().collect())) for root in folders)
    assert one and one == many


def test_image_without_an_address_has_an_empty_one():
    assert poster_path('<div class="image_content backdrop"><img data-src></div>') == ""


def test_long_quoted_field(spark):
    field = "a,b" * 7000
    lines = spark.createDataFrame([(1, "tagId,tag"), (2, f'5,"{field}"')], "line_no long, line string")
    assert [field in map(str, row) for row in parse_tags_quoted(lines).collect()] == [True]
