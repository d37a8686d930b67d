"""The Merkle manifest against a plain recursive version."""

import hashlib
import random
import zlib

from pyspark.sql import functions as F

from marquee.llm import manifest

FIELDS = "doc_id long, source string, lang string, n_chars long, text string, row string, tree string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree_of(leaves):
    """The root, and for each leaf its siblings on the way up as pairs."""
    paths, owners, level = [[] for _ in leaves], [[i] for i in range(len(leaves))], list(leaves)
    while len(level) > 1:
        runs = range(0, len(level), 16)
        for i, below in enumerate(owners):
            start = i - i % 16
            for leaf in below:
                paths[leaf].append(("".join(level[start:i]), "".join(level[i + 1 : start + 16])))
        owners = [sum(owners[i : i + 16], []) for i in runs]
        level = [sha(*level[i : i + 16]) for i in runs]
    return level[0], paths


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[1], []).append(row)
    sources = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree_of([leaf_of(r) for r in groups[s]]) for s in sources]
    root, tops = tree_of([t[0] for t in trees])
    for source, (subroot, paths), top in zip(sources, trees, tops):
        for row, path in zip(groups[source], paths):
            folded, text = leaf_of(row), row[4]
            if zlib.crc32(str(row[0]).encode()) % 5 == 0 and text is not None:
                folded = leaf_of([*row[:4], "".join(c.lower() if c.isascii() else c for c in text)])
            for left, right in path + top:
                folded = sha(left, folded, right)
            proof = sha(*(side for step in path + top for side in step))
            yield row[0], leaf_of(row), subroot, root, proof, folded, folded == root


def test_every_proof_equals_the_plain_version(spark, tmp_path):
    random.seed(3)
    # Sizes on both sides of one run, one subtree and two stored levels.
    sizes = {None: 1, "": 2, "a": 16, "B": 17, "é": 256, "z": 273, "zz": 4100} | {f"s{i:02}": 1 for i in range(14)}
    texts = [None, "", "ÄB c", "all lower", "Über Alles " * 50]
    rows = [(s, random.choice([None, "en"]), random.choice([None, 7]), random.choice(texts)) for s, n in sizes.items() for _ in range(n)]
    random.shuffle(rows)
    rows = [(3 * i - 50, *row) for i, row in enumerate(rows)]
    spark.createDataFrame([(*r, "x", None) for r in rows], FIELDS).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = manifest.audit_documents(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows))
    assert {r["verified"] for r in got} == {True, False}


def test_repeated_rows_and_an_empty_table(spark, tmp_path):
    rows = [(1, "a", "en", 1, "x")] * 40 + [(None, "a", "en", 1, "x")]
    leaves = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    leaves = leaves.withColumn("leaf", manifest.row_digest(leaves.doc_id, leaves.text))
    manifest.write_manifest(leaves, f"{tmp_path}/m")
    found = manifest.proofs(spark, f"{tmp_path}/m").withColumn("found", manifest.follow(F.col("steps"), F.col("leaf")))
    assert found.where("found = root").count() == 41
    manifest.write_manifest(leaves.where("doc_id > 5"), f"{tmp_path}/none")
    assert manifest.proofs(spark, f"{tmp_path}/none").count() == 0
