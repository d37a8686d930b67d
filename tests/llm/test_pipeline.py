"""The corpus pipeline on a small table that holds something for every stage."""

import random

import pytest

import corpus_pipeline
from marquee.config import run_folder

WORDS = [a + b for a in "bcdfgklmnprst" for b in ("ade", "ilo", "une", "ora", "emi", "uta")]
QUESTION = "Anna has 12 apples and gives Tom 5 kg of her apples, so how many apples has Anna left after 12 days?"
KEY = "AKIA" + "QWERTYUIOPASDF12"  # made up for the test


@pytest.fixture(scope="module")
def tables(spark):
    """``documents`` with columns named like those that the stages add, ``labels`` and ``benchmark``."""
    random.seed(3)
    texts = {}
    for i in range(600):
        words = random.choices(WORDS, k=random.choice([60, 300]))
        texts[i] = " ".join(words) if i % 2 else " ".join(w for w in words[: len(words) // 10] for _ in range(10))
    good = [" ".join(random.choices(WORDS, k=200)) for _ in range(3)]
    near = good[0].split()
    near[100] = "changed"
    texts |= {1000: good[0], 1001: good[0], 1002: " ".join(near), 1003: f"{good[1]} {QUESTION}", 1004: f"{good[2]} key {KEY} end", 1005: None, 1006: ""}
    root = run_folder(spark, "test-pipeline")
    rows = [(i, t, "en", "web", len(t or ""), "x", 1) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, found string, ngram int")
    docs.write.parquet(f"{root}/documents.parquet")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(600)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, QUESTION), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, texts


def test_every_stage_takes_effect(spark, tables):
    root, texts = tables
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        folder = run_folder(spark, "test-stage")
        stage(spark, docs, root).write.parquet(folder)
        docs = spark.read.parquet(folder)
        assert docs.columns == columns
        kept[name] = {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}
    accepted = kept["quality"].keys()
    assert {1000, 1001, 1002, 1003, 1004} <= accepted
    assert len(accepted & set(range(1, 600, 2))) > 290 and len(accepted & set(range(0, 600, 2))) < 10
    assert accepted - kept["near duplicates"].keys() == {1001, 1002}
    assert kept["near duplicates"].keys() - kept["benchmark decontamination"].keys() == {1003}
    blanked = kept["secrets"]
    assert blanked.keys() == kept["benchmark decontamination"].keys()
    assert {i for i, text in blanked.items() if text != texts[i]} == {1004} and KEY not in blanked[1004]

    coded = {r["doc_id"]: r for r in corpus_pipeline.STAGES[-1][1](spark, docs, root).collect()}
    assert {i: r["n_chars"] for i, r in coded.items()} == {i: len(text or "") for i, text in blanked.items()}
    assert all(len(r["ids"]) == 4 * r["n_tokens"] for r in coded.values())


def test_stages_of_an_empty_table(spark, tables):
    root, _ = tables
    none = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    assert [stage(spark, none, root).count() for _, stage in corpus_pipeline.STAGES] == [0] * len(corpus_pipeline.STAGES)
