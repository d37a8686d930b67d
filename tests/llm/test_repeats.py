"""Removal of repeated passages against a plain version that keeps every window."""

import random
import re

import numpy as np

from marquee.llm import repeats
from marquee.llm.word_index import WordIndex

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, length):
    seen = set()
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        words = WORD.findall(text or "")
        covered = set()
        for i in range(len(words) - length + 1):
            window = tuple(words[i : i + length])
            if window in seen:
                covered.update(range(i, i + length))
            seen.add(window)
        kept = [w for i, w in enumerate(words) if i not in covered]
        yield doc_id, len(words), len(covered), " ".join(kept)


def texts_with_repeats(seed=5):
    random.seed(seed)
    words = [a + b for a in "bcdfgklm" for b in ("ade", "ilo", "Une", "öra", "emi", "uta")]
    some = lambda n: random.choices(words, k=n)
    passage, line = some(60), some(12)
    texts = [None, "", " \n\t", "one", " ".join(some(19)), "ha " * 500, " ".join(some(7) * 30), " ".join(some(25) * 3)]
    for _ in range(40):
        copy = list(passage)
        copy[random.randrange(60)] = "edited"
        texts.append("\n ".join(some(random.randint(0, 30)) + copy + line + some(random.randint(0, 30))))
    texts += [" ".join(line + some(40) + passage[5:26] + line), " ".join(passage).upper(), *texts[8:14], " ".join(some(5000))]
    return texts


def test_equal_to_the_plain_version(spark):
    rows = [(3 * i - 7, t, "x", 0) for i, t in enumerate(texts_with_repeats())]
    random.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string, start int").repartition(4)
    for length in (20, 11):
        got = sorted(map(tuple, repeats.remove_repeats(docs, length).collect()))
        assert got == sorted(expected(rows, length))
        assert sum(r[2] for r in got) > 1000
    assert repeats.remove_repeats(docs.where("doc_id < -50")).count() == 0


def test_crowded_ngrams_are_dealt_out_by_window(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CROWDED", 3)
    rows = list(enumerate(texts_with_repeats(6)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert sorted(map(tuple, repeats.remove_repeats(docs).collect())) == sorted(expected(rows, 20))


def test_rows_that_share_an_id_keep_the_same_words(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text), (1, text), (None, text + " more"), (2, text), (2, None)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in got) == [(0, 0), (1, 30), (1, 30), (2, 0), (2, 30)]


def test_index_finds_all_places_of_a_pattern():
    random.seed(1)
    texts = [random.choices(range(5), k=random.randint(1, 30)) for _ in range(40)]
    words, sizes = np.array(sum(texts, []), np.uint64), np.array([len(t) for t in texts])
    index = WordIndex(words, sizes)
    joined = [w for t in texts for w in (*t, None)]
    starts = np.array([i for i in range(len(joined) - 3) if None not in joined[i : i + 3]])
    which, low, high = index.find_repeats(starts, 3)
    found = {int(starts[k]): sorted(index.order[a:b].tolist()) for k, a, b in zip(which, low, high)}
    for start in starts.tolist():
        places = [i for i in starts.tolist() if joined[i : i + 3] == joined[start : start + 3]]
        assert found.get(start, [start]) == places
