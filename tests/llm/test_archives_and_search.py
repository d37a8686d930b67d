"""Archives read back, and neighbours against a full computation."""

import hashlib
import io

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.config import run_folder
from marquee.llm import shared_files, vector_search, warc


def test_archives_round_trip(spark):
    rows = [(5, "http://a/ b", "<p>é</p>\r\n\r\n", 1), (2, None, "<p>é</p>\r\n\r\n", 1), (3, "u", None, 1), (4, "u", "", 1), (9, "u", "x" * 200_000, 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, sha int")
    archives = warc.write_archives(pages, run_folder(spark, "test-warc"), "2021-03-01T00:00:00Z")
    read = {r["page_id"]: r for r in warc.read_archives(archives).collect()}
    assert {i: r["refers_to"] for i, r in read.items()} == {5: 2, 2: None, 3: None, 4: 3, 9: None}
    for page_id, _, html, _ in rows:
        payload = (html or "").encode()
        assert read[page_id]["payload_bytes"] == len(payload)
        assert read[page_id]["payload_digest"] == warc.payload_digest(payload)
        assert read[page_id]["payload"] == (None if read[page_id]["refers_to"] else payload)
    none = warc.write_archives(pages.where("page_id < 0"), run_folder(spark, "test-warc"), "2021-03-01T00:00:00Z")
    assert warc.read_archives(none).count() == 0


def test_reader_takes_small_steps_and_finds_damage():
    packed = b"".join(warc.record(i, "u", "d", hashlib.sha256(bytes([i])).digest() * 9, None) for i in range(5))
    assert [warc.parse(m)["page_id"] for m in warc.members(io.BytesIO(packed), step=7)] == list(range(5))
    with pytest.raises(ValueError):
        list(warc.members(io.BytesIO(packed[:-9])))
    member = next(warc.members(io.BytesIO(packed)))
    with pytest.raises(ValueError):
        warc.parse(member[:-6] + b"?" + member[-5:])


def test_neighbours_equal_full_computation(spark):
    rng = np.random.default_rng(4)
    vectors = np.round(rng.normal(size=(400, 18)) * 6).astype(int)
    vectors[50:90] = vectors[7]  # ties
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(400, [1], 0)]
    table = spark.createDataFrame(rows, "vec_id long, components array<long>, score int").select("vec_id", "components")
    found = vector_search.nearest(table, F.col("vec_id") % 10 == 0, k=7, query_block=16, block=90).collect()
    scores = vectors @ vectors.T
    wanted = set()
    for q in range(0, 400, 10):
        best = sorted((-int(s), i) for i, s in enumerate(scores[q]) if i != q)[:7]
        wanted |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == wanted
    assert vector_search.nearest(table.where("vec_id < 0"), F.col("vec_id") % 10 == 0).count() == 0


def test_addresses_that_spark_writes_to(monkeypatch):
    asked = []
    monkeypatch.setattr(shared_files.fs, "FileSystem", type("Known", (), {"from_uri": staticmethod(lambda a: asked.append(a))}))
    for address in ("s3a://bucket/folder", "s3://bucket/x", "hdfs://host:8020/x"):
        shared_files.locate(address)
    assert asked == ["s3://bucket/folder", "s3://bucket/x", "hdfs://host:8020/x"]
    assert [shared_files.locate(a)[1] for a in ("/a/b", "file:/a/b", "file:///a/b")] == ["/a/b"] * 3
