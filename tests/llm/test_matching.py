"""Joins on words against brute-force versions over small texts."""

import itertools
import random

from marquee.llm import decontaminate, jaccard, licenses

WORDS = [a + b for a in "bcdfgklmnprst" for b in ("ade", "ilo", "une", "ora", "emi", "uta")]


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_groups_equal_brute_force(spark):
    random.seed(11)
    texts = [None, "", " \n", "One two", "one  TWO", "one two three"]
    for size in (30, 60, 250, 300, 700):  # on both sides of the size that changes the order
        base = random.choices(WORDS, k=size)
        passage = random.choices(WORDS, k=size)
        for changes in (0, 0, 1, 2, 3, 5, 8, 12):
            copy = list(base)
            for at in random.sample(range(size), changes):
                copy[at] = random.choice(WORDS)
            texts.append(" ".join(copy[: size - changes]))
            texts.append(" ".join(passage + random.choices(WORDS, k=size // 2)))
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(8, texts[8], 1)]
    got = jaccard.similar_groups(spark.createDataFrame(rows, "doc_id long, text string, size int").repartition(4)).collect()
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    assert len(got) == len(rows)
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in got} == {(i, len(s), root[i]) for i, s in enumerate(sets)}


def changed_copies(count, seed):
    """Texts of 200 words that differ from one base in up to 11 words."""
    chosen = random.Random(seed)
    base = [f"{chosen.choice(WORDS)}{i}" for i in range(200)]
    for n in range(count):
        copy = list(base)
        for at in chosen.sample(range(200), (n + 2) % 12):
            copy[at] = f"new{n}x{at}" if n % 3 else f"other{at}"
        yield " ".join(copy)


def test_pairs_through_a_reference_hold_every_link(spark):
    made = {}
    for count in (60, 240):
        texts = list(changed_copies(count, 5))
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        members = docs.where("doc_id > 0").selectExpr("0L as ref", "doc_id", "doc_id as block")
        changes = jaccard.differences(members, jaccard.whole_sets(docs, 5), 80).cache()
        near = {r["doc_id"] for r in changes.where("cost <= reach").collect()}
        pairs = {(r["a"], r["b"]) for r in jaccard.alike_differences(changes, 80).collect()}
        sets = [shingles(t) for t in texts]
        linked = lambda a, b: 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
        assert near == {b for b in range(1, count) if linked(0, b)}
        links = {p for p in itertools.combinations(range(1, count), 2) if linked(*p) and not near.issuperset(p)}
        assert links and links <= pairs
        made[count] = len(pairs - links)
    assert made[240] < 240 * 239 / 2 / 10  # few of all pairs are compared in vain


def test_keep_one_of_each_group(spark):
    rows = [(4, "a b c d e f g", "x"), (2, "a b c d e f g", "y"), (2, "a b c d e f g", "y"), (7, None, "z"), (9, "other", None)]
    kept = jaccard.keep_one(spark.createDataFrame(rows, "doc_id long, text string, root string"))
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 7, 9]
    assert kept.columns == ["doc_id", "text", "root"]
    assert jaccard.keep_one(kept.where("doc_id < 0")).count() == 0


def test_copied_questions_with_other_parameters(spark):
    question = "Anna has 12 apples and gives Tom 5 kg of her apples, so how many apples has Anna left after 12 days?"
    other = question.replace("Anna", "Maria").replace("12", "30").replace("Tom", "Paul").replace("5 kg", "7 lb")
    rows = [
        (1, f"Well, so. {question} Fine.", 0), (2, other, 0), (2, other, 0), (3, other.replace("after 30", "after 31"), 0),
        (4, None, 0), (5, "", 0), (6, "Apples grow on trees and Tom likes them after all these days of rain", 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(1, question), (1, question), (2, None), (3, "short")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["changed_slots"] for r in decontaminate.find_items(docs, benchmark).collect()}
    assert found.keys() == {(1, 1), (2, 1), (3, 1)}  # in the third, one of two equal numbers was changed alone
    assert found[1, 1] == 0 and found[2, 1] > 0
    assert decontaminate.find_items(docs.where("doc_id < 0"), benchmark).count() == 0


def test_equal_values_that_part_in_the_copy(spark):
    items = [
        (1, "Tom has 2 dogs and 2 cats. How many animals does he have?"),
        (2, "Add 7 7 7 7 7 7 7 7 now"),
        (3, "Every child gets 3 pears, 3 plums and 3 figs before the long walk to the old mill by the river begins"),
    ]
    texts = [
        (1, items[0][1].replace("2 dogs", "5 dogs").replace("2 cats", "7 cats")),
        (2, "Add 1 2 3 4 5 6 8 9 now"),  # other numbers in a row are no copy
        (3, items[2][1].replace("3 plums", "4 plums").replace("3 figs", "5 figs")),
        (4, items[0][1].replace("2 cats", "3 cats")),
    ]
    docs, benchmark = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["changed_slots"]) for r in decontaminate.find_items(docs, benchmark).collect()}
    assert found == {(1, 1, 2), (3, 3, 2), (4, 1, 1)}


def test_items_shorter_than_a_window(spark):
    benchmark = spark.createDataFrame([(1, "Compute 17 * 23."), (2, "Name Tom"), (3, "?"), (4, None)], "item_id long, text string")
    texts = ["Compute 17 * 23.", "Now, Compute 17 * 23. Then compute 17 * 23", "Compute 17 * 24.", "name Tom", "compute", "?", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontaminate.find_items(docs, benchmark).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1.0, 0), (1, 1, 1.0, 0), (3, 2, 1.0, 0)]


def test_notices_equal_plain_containment(spark):
    random.seed(5)
    notices = [("mit", "Released under the MIT License"), ("long", " ".join([*WORDS[:20], WORDS[3]]))]
    filler = ["under", "the", "license", "mit", "released", *WORDS[:22]]
    texts = [None, "", "x"] + [" ".join(random.sample(filler, len(filler)) + random.choices(filler, k=60)) for _ in range(60)]
    texts += [" ".join(random.choices(filler[:6], k=40)) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "l") for i, t in enumerate(texts)], "doc_id long, text string, notices string")
    n_found = 0
    for row in licenses.find_notices(docs, notices, least_share=0.8).collect():
        words, wanted = (texts[row["doc_id"]] or "").split(), set()
        for label, notice in notices:
            distinct, length = set(notice.lower().split()), len(notice.split())
            span, last, run = length + max(2, length // 4), -1000, []
            for at in [i for i, word in enumerate(words) if word in distinct] + [10**6]:
                share = len(distinct & set(words[at : at + span])) / len(distinct)
                if share >= 0.8 or at == 10**6:
                    if at - last >= span and run:
                        best = max(run, key=lambda r: (r[0], -r[1]))
                        wanted.add((label, best[1], best[0]))
                        run = []
                    run.append((share, at))
                    last = at
        assert {(n["label"], n["word"], n["share"]) for n in row["notices"]} == wanted
        n_found += len(wanted)
    assert n_found > 40
    assert licenses.find_notices(docs.where("doc_id < 0"), notices).count() == 0


def test_long_notice_at_every_place_and_no_scattered_words(spark):
    template = " ".join(WORDS[:60])
    scattered = [
        "The album was released under a small label after the band had met at MIT, where its drummer lost the driving license",
        "all turned right at the sign, where copyright lawyers have reserved a table and talk about rights",
    ]
    texts = [" ".join(["filler"] * n + [template]) for n in range(70)] + scattered
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.find_notices(docs, [*licenses.NOTICES, ("long", template)]).collect()
    assert {r["doc_id"]: [(n["label"], n["share"]) for n in r["notices"]] for r in found} == {
        i: [("long", 1.0)] if i < 70 else [] for i in range(72)
    }


def test_notices_wrapped_over_lines(spark):
    wrapped = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files",
        "bsd": " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that the following",
        "mpl": "# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy of the MPL was not distributed",
    }
    filler = "\n".join(" ".join(WORDS[i : i + 9]) for i in range(0, 54, 9))
    rows = [(label, n, f"{filler}\n" * n + text) for label, text in wrapped.items() for n in range(3)]
    docs = spark.createDataFrame([(i, text) for i, (*_, text) in enumerate(rows)], "doc_id long, text string")
    found = {r["doc_id"]: {n["label"] for n in r["notices"]} for r in licenses.find_notices(docs).collect()}
    assert found == {i: {label} for i, (label, *_) in enumerate(rows)}
