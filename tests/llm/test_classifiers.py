"""Classifiers on texts whose label is known, by held-out accuracy."""

import random

import numpy as np

from marquee.llm import quality, secret_scan, toxicity

WORDS = [a + b for a in "bcdfgklmnprst" for b in ("ade", "ilo", "une", "ora", "emi", "uta")]


def accuracy(scored, labels):
    return np.mean([(row["score"] >= 0.5) == labels[row["doc_id"]] for row in scored.collect() if row["doc_id"] in labels])


def test_toxicity_finds_unseen_forms_of_known_stems(spark):
    random.seed(1)
    rows = []
    for i in range(500):
        words = random.choices(WORDS, k=random.choice([20, 200, 2000]))
        if i % 2:
            words[random.randrange(len(words))] = "Zorgh" + random.choice(WORDS)  # an invented insult
        rows.append((i, " ".join(words), i % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit(docs.where("doc_id < 300"))
    odd = spark.createDataFrame([(900, None, 0), (901, "", 0), (902, "é", 0)], docs.schema)
    scored = toxicity.score(docs.where("doc_id >= 300").union(odd), model)
    assert accuracy(scored, {i: bool(label) for i, _, label in rows}) > 0.97
    assert all(0 <= r["score"] < 0.7 for r in scored.where("doc_id >= 900").collect())
    one_class = toxicity.fit(docs.where("label = 0"))
    assert {r["score"] >= 0.5 for r in toxicity.score(odd, one_class).collect()} == {False}


def test_quality_tells_repetition_from_prose(spark):
    random.seed(2)
    rows = []
    for i in range(400):
        words = random.choices(WORDS, k=random.choice([30, 300]))
        text = " ".join(words) if i % 2 else " ".join(w for w in words[: len(words) // 10] for _ in range(10))
        rows.append((i, text, len(text) if i % 5 else None, i % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, label int")
    machine = quality.fit(docs.where("doc_id < 250"))
    rest = docs.where("doc_id >= 250")
    assert accuracy(quality.score(rest, machine), {i: bool(label) for i, *_, label in rows}) > 0.95
    kept = quality.keep_good(rest, machine, 0.5)
    assert kept.columns == rest.columns and 60 < kept.count() < 90
    odd = spark.createDataFrame([(1, None, None, 0), (2, "", 0, 0)], docs.schema)
    assert quality.score(odd, machine).count() == 2
    assert quality.score(odd, quality.fit(docs.where("doc_id < 0"))).where("score > 0.9").count() == 2


def test_secrets_are_told_from_addresses_and_blanked(spark):
    random.seed(3)
    draw = lambda letters, n: "".join(random.choices(letters, k=n))
    rows, secrets = [], {}
    for i in range(240):  # credentials and addresses made up for the test
        secret = "AKIA" + draw("ABCDEFGHJKLMNPQRSTUVWXYZ234567", 16) if i % 4 else draw("0123456789abcdef", 40)
        plain = f"{draw('abcdefgh', 6)}.{i}@mail{i}.example.com" if i % 3 else f"4{draw('0123456789', 15)}"
        text = f"{random.choice(WORDS)} token = \"{secret}\" and" if i % 2 else f"{random.choice(WORDS)} by {plain} and"
        secrets |= {i: secret} if i % 2 else {}
        rows.append((i, text, len(text), "c"))
    rows += [(900, None, None, "c"), (901, "", 0, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, candidate string")
    found = secret_scan.find_secrets(docs)
    assert {(r["doc_id"], r["candidate"]) for r in found.collect()} == set(secrets.items())
    after = {r["doc_id"]: r for r in secret_scan.redact(docs, found).collect()}
    assert len(after) == len(rows)
    for doc_id, text, n_chars, _ in rows:
        wanted = text.replace(secrets[doc_id], "[secret]") if doc_id in secrets else text
        assert after[doc_id]["text"] == wanted
        assert after[doc_id]["n_chars"] == (len(wanted) if wanted is not None else n_chars)
    assert secret_scan.find_secrets(docs.where("doc_id >= 900")).count() == 0


def test_secrets_of_any_length_and_in_addresses(spark):
    random.seed(4)
    key = lambda: "".join(random.choices("0123456789abcdef", k=32))
    # All credentials and addresses are made up for the test.
    rows = [(i, f'token = "{key()}" and' if i % 2 else f"by user{i}@mail{i}.example.com and") for i in range(200)]
    secrets = {
        300: ('password = "hunter22" or hunter', "hunter22"),
        301: ("password=a!b$c#d%e9 then", "a!b$c#d%e9"),
        302: ('{"password": "swordfish"}', "swordfish"),
        303: ("use sk_live_abcdefghijklmnopqrst now", "sk_live_abcdefghijklmnopqrst"),
        304: ("postgres://admin:S3cretpw9@db.example.com/x", "admin:S3cretpw9"),
        305: ("https://user:token@host", "user:token"),
    }
    docs = spark.createDataFrame([*rows, *((i, text) for i, (text, _) in secrets.items())], "doc_id long, text string")
    found = secret_scan.find_secrets(docs)
    assert {r["doc_id"]: r["candidate"] for r in found.where("doc_id >= 300").collect()} == {i: s for i, (_, s) in secrets.items()}
    after = {r["doc_id"]: r["text"] for r in secret_scan.redact(docs, found).where("doc_id >= 300").collect()}
    assert after == {i: text.replace(s, "[secret]") for i, (text, s) in secrets.items()}


def test_copies_do_not_crowd_out_other_findings(spark):
    # Findings and keys are made up for the test.
    rows = [("AKIA" + "A" * 16, "key ", " end", 1)] * 60 + [(f"value{i:07}", "token=", "", 1) for i in range(60)]
    rows += [("ghp_" + "x1" * 18, "", "", 1)] + [(f"user{i}@mail.example.com", "by ", "", 0) for i in range(60)]
    labelled = spark.createDataFrame(rows, "candidate string, before string, after string, label int")
    sample = secret_scan.training_sample(labelled, per_class=20).collect()
    assert len(sample) == len(set(sample)) and sum(r["label"] == 0 for r in sample) == 20
    assert sum(r["label"] == 1 for r in sample) >= 20
    assert {"AKIA" + "A" * 16, "ghp_" + "x1" * 18} <= {r["candidate"] for r in sample}
    # A published form counts even where the labels speak against it.
    against = labelled.withColumn("label", 1 - labelled["label"])
    docs = spark.createDataFrame([(1, "key AKIA" + "A" * 16 + " end")], "doc_id long, text string")
    assert [r["score"] for r in secret_scan.find_secrets(docs, against).collect()] == [1.0]


def test_toxicity_without_telling_ngrams_is_the_share_of_toxic_texts(spark):
    docs = spark.createDataFrame([(i, "the same words in every text", int(i % 4 == 0)) for i in range(40)], "doc_id long, text string, label int")
    assert {round(r["score"], 6) for r in toxicity.score(docs, toxicity.fit(docs)).collect()} == {0.25}


def test_redaction_leaves_columns_of_any_name(spark):
    # The password is made up for this test.
    docs = spark.createDataFrame([(1, "password = hunter22 ok", "kept"), (2, None, None)], "doc_id long, text string, Found string")
    secrets = spark.createDataFrame([(1, 11, "hunter22")], "doc_id long, start int, candidate string")
    after = secret_scan.redact(docs, secrets)
    assert after.columns == docs.columns
    assert sorted(map(tuple, after.collect())) == [(1, "password = [secret] ok", "kept"), (2, None, None)]
