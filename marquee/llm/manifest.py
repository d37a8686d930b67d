"""A Merkle manifest of a corpus, and proofs that rows belong to it.

Each row is a leaf: the SHA-256 of its fields, each with its length.  The leaves
of a source, in the order of ``doc_id``, form a tree in which 16 nodes have one
parent, the SHA-256 of their digests; the roots of all sources form one more
tree.  The root of that tree stands for the whole corpus.

Only every second level is stored, as rows that hold one aligned subtree of up to
256 nodes each.  A proof lists the siblings on the way up; the levels in between
are computed again from the stored nodes of one subtree and dropped after use.

A null field differs from an empty one, and a null source is a source of its own,
before all others.  Equal rows are equal leaves side by side.  An empty table has
an empty manifest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.config import run_folder
from marquee.llm.texts import read_table
from marquee.operators.ranking import sorted_index
from marquee.sources.store import materialize

FAN_OUT = 16
#: Levels from one stored level to the next, and the nodes below a stored one.
STORED_EVERY = 2
SPAN = FAN_OUT**STORED_EVERY

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def row_digest(*fields: Column) -> Column:
    """The leaf of a row: its fields in order, each as byte count and value."""
    texts = [field.cast("string") for field in fields]
    coded = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*coded), 256)


def parents(nodes: Column) -> Column:
    """The next level above consecutive ``nodes``, the first of which starts a run."""
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FAN_OUT).cast("int"))
    return F.transform(runs, lambda run: F.sha2(F.array_join(F.slice(nodes, run * FAN_OUT + 1, FAN_OUT), ""), 256))


def siblings(nodes: Column, at: Column) -> Column:
    """The digests before and after place ``at`` in its run, each side joined."""
    before = at % FAN_OUT
    left, right = F.slice(nodes, at - before + 1, before), F.slice(nodes, at + 2, FAN_OUT - 1 - before)
    return F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))


def subtree_levels(groups: DataFrame) -> DataFrame:
    """Add ``level0`` (the stored digests), ``level1`` ... of each subtree."""
    groups = groups.withColumn("level0", F.col("nodes.digest"))
    for k in range(1, STORED_EVERY + 1):
        groups = groups.withColumn(f"level{k}", parents(F.col(f"level{k - 1}")))
    return groups


def store_trees(leaves: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Store a tree for each value of ``tree`` over the leaves ``digest`` in the
    given order, with their struct ``row``; return ``tree`` and its ``root``."""
    spark = leaves.sparkSession
    # Equal rows are told apart by their place in the stored table, so that any number of them can be split.
    leaves = materialize(leaves.withColumn("stored_at", F.monotonically_increasing_id()), "leaves")
    nodes = sorted_index(leaves, ["tree", *order, "digest", "stored_at"], "at")
    nodes = materialize(nodes.select("tree", "at", "digest", "row"), "placed")
    trees = materialize(nodes.groupBy("tree").agg(F.min("at").alias("first"), F.count("*").alias("n")), "trees")
    nodes = nodes.join(trees, "tree").withColumn("place", F.col("at") - F.col("first"))
    roots, level = None, 0
    while True:
        nodes = nodes.withColumn("part", F.floor(F.col("place") / SPAN))
        groups = nodes.groupBy("tree", "n", "part").agg(F.sort_array(F.collect_list(F.struct("place", "digest", "row"))).alias("nodes"))
        groups.write.parquet(f"{folder}/level={level}")
        groups = spark.read.parquet(f"{folder}/level={level}")
        top = F.col(f"level{STORED_EVERY}")
        for k in reversed(range(STORED_EVERY)):
            top = F.when(F.col("n") <= FAN_OUT**k, F.col(f"level{k}")).otherwise(top)
        tops = materialize(subtree_levels(groups).select("tree", "n", "part", top[0].alias("digest")), "tops")
        ended = tops.where(F.col("n") <= SPAN).select("tree", F.col("digest").alias("root"))
        roots = ended if roots is None else roots.unionByName(ended)
        tops = tops.where(F.col("n") > SPAN)
        if tops.isEmpty():
            return roots
        no_row = F.lit(None).cast(leaves.schema["row"].dataType).alias("row")
        nodes = tops.select("tree", F.ceil(F.col("n") / SPAN).alias("n"), F.col("part").alias("place"), "digest", no_row)
        level += 1


def read_proofs(spark: SparkSession, folder: str, roots: DataFrame) -> DataFrame:
    """``digest``, ``row`` and ``steps`` of every leaf below the ``roots``.

    ``roots`` has ``tree``, the ``steps`` that go on above its root, and any other
    columns, which are kept.
    """
    stored = spark.read.parquet(folder)
    kept = [c for c in roots.columns if c not in ("tree", "steps")]
    above = None
    for level in range((stored.agg(F.max("level")).first()[0] or 0), -1, -1):
        groups = stored.where(F.col("level") == level)
        paths = groups.where(F.col("n") <= SPAN).select("tree", "part").join(roots, "tree")
        paths = paths if above is None else paths.unionByName(above)
        nodes = subtree_levels(groups).join(paths, ["tree", "part"])
        nodes = nodes.select("*", F.posexplode("nodes").alias("at", "node"))
        steps = [
            F.when(F.col("n") > FAN_OUT**k, F.array(siblings(F.col(f"level{k}"), F.floor(F.col("at") / FAN_OUT**k).cast("int"))))
            for k in range(STORED_EVERY)
        ]
        # A tree may end inside the subtree.
        steps = F.flatten(F.filter(F.array(*steps, F.col("steps")), lambda s: s.isNotNull())).alias("steps")
        above = nodes.select("tree", F.col("node.place").alias("part"), steps, *kept, "node.digest", "node.row")
        if level:
            above = above.drop("digest", "row")
    return above.drop("part")


def write_manifest(leaves: DataFrame, folder: str) -> None:
    """Store the manifest of ``leaves``: ``source``, ``doc_id``, ``leaf`` and any
    other columns, which come back with the proofs."""
    # In this form the null source comes first and is no other's equal.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    rows = leaves.select(tree.alias("tree"), F.col("doc_id").alias("order"), F.col("leaf").alias("digest"), F.struct("*").alias("row"))
    roots = materialize(store_trees(rows, ["order"], f"{folder}/documents"), "source-roots")
    sources = roots.select(F.lit("").alias("tree"), F.col("tree").alias("order"), F.col("root").alias("digest"), F.struct("tree").alias("row"))
    store_trees(sources, ["order"], f"{folder}/sources").write.parquet(f"{folder}/root")


def proofs(spark: SparkSession, folder: str) -> DataFrame:
    """The columns of all leaves in the manifest, with ``subroot`` (of the source),
    ``root`` and ``steps``: the siblings' digests on the ``left`` and ``right``,
    from the leaf up."""
    no_steps = F.array().cast("array<struct<left:string,right:string>>").alias("steps")
    sources = read_proofs(spark, f"{folder}/sources", spark.read.parquet(f"{folder}/root").select("tree", "root", no_steps))
    sources = materialize(sources.select("row.tree", "root", "steps", F.col("digest").alias("subroot")), "source-proofs")
    return read_proofs(spark, f"{folder}/documents", sources).select("row.*", "subroot", "root", "steps")


def follow(steps: Column, leaf: Column) -> Column:
    """The root that ``leaf`` leads to."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def audit_documents(spark: SparkSession, root: str) -> DataFrame:
    """The manifest entry of every document, and whether its proof holds for a
    copy of the table in which every fifth text was put in lower case."""
    docs = read_table(spark, root, "documents")
    fields = lambda text: row_digest(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars")), text)
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    leaves = docs.select(
        "source", "doc_id", fields(F.col("text")).alias("leaf"),
        F.when(altered, fields(F.translate("text", UPPER, LOWER))).alias("altered_leaf"),
    )
    folder = run_folder(spark, "manifest")
    write_manifest(leaves, folder)
    steps = F.transform("steps", lambda step: F.concat(step["left"], step["right"]))
    return proofs(spark, folder).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(steps, ""), 256).alias("proof_sha256"),
        follow(F.col("steps"), F.coalesce("altered_leaf", "leaf")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
