"""Groups of texts whose sets of word n-grams are similar, found exactly.

Two texts are linked when their sets have a Jaccard similarity of at least the
threshold.  Sets are compared through index lists of n-grams:

* n-grams have one order for all sets, rare ones first.  Linked sets share one
  among the first few of each, so only those positions are indexed, and an
  n-gram that one set alone has needs no entry at all.
* Lists are read in blocks of sets known to be linked.  A block is first compared
  through one of its sets; when that links it to another block, all pairs between
  the two are skipped, since their group is settled.  What a similar set has
  answered is thus never computed again.
* Sets whose blocks are still apart at the end are compared with one reference set
  for each list, which is much like most of them.  Their answers follow from that
  one comparison: sets that differ from it in other places than each other have too
  little in common, and only sets with many equal differences are compared directly.

The order counts n-grams over all texts.  Long sets have enough n-grams of low
hash to count those alone; the others follow in the order of their hashes.
N-grams are compared by 64-bit hashes.

Texts without words, null ones included, have an empty set and no links.  Rows
that share a ``doc_id`` are one document when links are followed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.components import components
from marquee.llm.texts import SPACED_WORDS, TextBlock, map_batches, mix, read_table, text_blocks
from marquee.sources.store import materialize

#: Sets of up to this size have all n-grams counted for their order; in the
#: order of longer sets, this share of the n-grams is counted, by hash.
SHORT = 256
COUNTED = 0.35


def ngram_sets(block: TextBlock, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram hashes of each document of the block, sorted, in one
    array, and the position of each document's first (one more than documents)."""
    words = block.words(SPACED_WORDS)
    sizes = np.diff(words.offsets)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    sums, hashes, owners = np.zeros(len(owner), np.uint64), [], []
    for k in range(n):
        factor = np.uint64(pow(0xC2B2AE3D27D4EB4F, k + 1, 1 << 64))
        sums = sums[: max(0, len(owner) - k)] + words.hashes[k:] * factor
        whole = np.flatnonzero(sizes == k + 1)  # texts of fewer words count as one n-gram
        if k < n - 1:
            hashes.append(mix(sums[words.offsets[whole]] + np.uint64(k + 1)))
            owners.append(whole)
    inside = owner[: len(sums)] == owner[len(owner) - len(sums) :]
    hashes, owners = np.concatenate([*hashes, mix(sums[inside])]), np.concatenate([*owners, owner[: len(sums)][inside]])
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[new], np.searchsorted(owners[new], np.arange(len(sizes) + 1))


def _map_sets(docs: DataFrame, n: int, schema: str, rows_of) -> DataFrame:
    """Rows made from the sets of each block by ``rows_of(ids, hashes, bounds)``."""
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for block in text_blocks(batch.column("text")):
                columns = rows_of(ids[block.first : block.last], *ngram_sets(block, n))
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

    return map_batches(docs.select("doc_id", "text"), run, schema)


def set_digests(docs: DataFrame, n: int) -> DataFrame:
    """``doc_id``, ``size`` of its set, and two sums that equal sets alone share."""

    def rows(ids, hashes, bounds):
        sums = [np.concatenate([[0], np.cumsum(h)]).astype(np.uint64) for h in (hashes, mix(hashes + np.uint64(1)))]
        return ids, np.diff(bounds), *((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums)

    return _map_sets(docs, n, "doc_id long, size long, sum1 long, sum2 long", rows)


def index_entries(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``doc_id``, ``long``, ``ngram``, ``size`` and ``spare``: the n-grams of each
    set that the order counts, or more where those are too few, and how many
    more than needed.  Sets near ``SHORT`` are in both orders, so that linked
    sets always share one."""

    def rows(ids, hashes, bounds):
        sizes = np.diff(bounds)
        needed = np.where(sizes > 0, sizes - -(-percent * sizes // 100) + 1, 0)
        low = np.concatenate([[0], np.cumsum(hashes < np.uint64(COUNTED * 2**64))])
        parts = []
        for is_long, inside, counted in (
            (0, percent * sizes <= 100 * SHORT, sizes),
            (1, sizes > SHORT, np.maximum(low[bounds[1:]] - low[bounds[:-1]], needed)),
        ):
            taken = np.where(inside, counted, 0)
            at = np.repeat(bounds[:-1] - np.cumsum(taken) + taken, taken) + np.arange(taken.sum())
            ngrams = (hashes[at] << np.uint64(1) | np.uint64(is_long)).view(np.int64)
            columns = (np.repeat(x, taken) for x in (ids, np.full(len(ids), is_long), sizes, taken - needed))
            parts.append((ngrams, *columns))
        ngrams, ids, is_long, sizes, spare = (np.concatenate(x) for x in zip(*parts))
        return ids, is_long == 1, ngrams, sizes, spare

    return _map_sets(docs, n, "doc_id long, long boolean, ngram long, size long, spare long", rows)


def whole_sets(docs: DataFrame, n: int) -> DataFrame:
    def rows(ids, hashes, bounds):
        return ids, pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(hashes.view(np.int64)))

    return _map_sets(docs, n, "doc_id long, ngrams array<long>", rows)


def verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar enough.  One pair's sets at a
    time are in memory."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("ngrams").alias(f"{name}_set"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    common = F.size(F.array_intersect("a_set", "b_set"))
    return both.where((100 + percent) * common >= percent * (F.size("a_set") + F.size("b_set"))).select("a", "b")


def may_link(percent: int) -> Column:
    """Whether sets ``a`` and ``b`` can be similar enough if the n-gram at their
    places ``place`` is the first they share."""
    most = 1 + F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    return (100 + percent) * most >= percent * (F.col("a.size") + F.col("b.size"))


def references(lists: DataFrame) -> DataFrame:
    """``doc_id``, its ``block`` and a set ``ref`` to compare it with, for the sets
    of each index list that holds several blocks.  A list has one reference: that
    with the least share of n-grams that no other set has."""
    own = lists.groupBy("doc_id").agg(F.min(F.col("place") / F.col("size")).alias("own"))
    chosen = lists.join(own, "doc_id").groupBy("ngram").agg(
        F.min(F.struct("own", "doc_id")).alias("r"), F.min("block").alias("least"), F.max("block").alias("most")
    )
    chosen = chosen.where("least < most").select("ngram", F.col("r.doc_id").alias("ref"))
    return lists.join(chosen, "ngram").where("ref <> doc_id").select("ref", "doc_id", "block").distinct()


def differences(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``members`` with the n-grams ``changed`` that either the set or its reference
    has alone.  The set is linked with its reference if their ``cost`` is within
    ``reach``; two sets of one reference are linked if they share at least
    (the sum of their costs - reach) / (100 + percent) of these n-grams."""
    both = members.join(sets.select(F.col("doc_id").alias("ref"), F.col("ngrams").alias("ref_set")), "ref").join(sets, "doc_id")
    both = both.withColumns({"lost": F.array_except("ref_set", "ngrams"), "added": F.array_except("ngrams", "ref_set")})
    cost = 100 * F.size("lost").cast("long") + percent * F.size("added").cast("long")
    reach = (100 - percent) * F.size("ref_set").cast("long")
    return both.select("ref", "doc_id", "block", cost.alias("cost"), reach.alias("reach"), F.concat("lost", "added").alias("changed"))


def alike_differences(changes: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of different blocks that may be linked, by their differences
    from the same reference.  Pairs that are both linked with it are left out.

    Most differences of a set are its own, so few sets can share as many as a link
    takes.  Those that can are joined on the rarest of them."""
    unit = 100 + percent
    each = changes.select("ref", "doc_id", F.explode("changed").alias("ngram"))
    counts = each.groupBy("ref", "ngram").agg(F.count("*").alias("n_sets")).where("n_sets > 1")
    common = each.join(counts, ["ref", "ngram"]).groupBy("ref", "doc_id")
    common = common.agg(F.sort_array(F.collect_list(F.struct("n_sets", "ngram"))).alias("common"))
    sides = changes.drop("changed").join(common, ["ref", "doc_id"]).withColumn("n_common", F.size("common"))
    # One of the two is not linked with the reference: its cost is more than the reach,
    # so the other has to share more than its own cost, and it the rest of its cost.
    first = F.col("n_common") - F.floor(F.col("cost") / unit)
    far_first = F.col("n_common") - F.ceil((F.col("cost") - F.col("reach")) / unit) + 1

    def entries(rows: DataFrame, length: Column) -> DataFrame:
        rows = rows.withColumn("length", length.cast("int")).where("length > 0")
        rows = rows.select("*", F.posexplode(F.slice("common", F.lit(1), F.col("length"))).alias("place", "entry"))
        left = (F.col("n_common") - F.col("place")).alias("left")
        return rows.select("ref", "entry.ngram", "reach", F.struct("doc_id", "block", "cost", left).alias("side"))

    far = entries(sides.where("cost > reach"), far_first).withColumnRenamed("side", "a")
    other = entries(sides, first).drop("reach").withColumnRenamed("side", "b")
    enough = unit * F.least("a.left", "b.left") >= F.col("a.cost") + F.col("b.cost") - F.col("reach")
    once = (F.col("b.cost") <= F.col("reach")) | (F.col("a.doc_id") < F.col("b.doc_id"))
    pairs = far.join(other, ["ref", "ngram"]).where((F.col("a.block") != F.col("b.block")) & enough & once)
    return pairs.select(F.least("a.doc_id", "b.doc_id").alias("a"), F.greatest("a.doc_id", "b.doc_id").alias("b")).distinct()


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` (size of its set) and ``component_id``, the
    smallest ``doc_id`` that links lead to, for every row of ``docs``."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sizes = materialize(set_digests(docs, n), "set-digests")
    # Equal sets: the smallest id stands for all.
    equal = sizes.where("size > 0").groupBy("size", "sum1", "sum2").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    copies = sizes.join(materialize(equal.where("n > 1"), "equal-sets"), ["size", "sum1", "sum2"]).where("doc_id <> first")
    copies = materialize(copies.select("doc_id", "first").distinct(), "copies")
    single = docs.join(copies, "doc_id", "left_anti")

    entries = index_entries(single, n, percent)
    counts = entries.groupBy("ngram").agg(F.count("*").alias("n_sets")).where("n_sets > 1")
    shared = entries.join(counts, "ngram")
    of_set = Window.partitionBy("doc_id", "long")
    shared = shared.withColumn("position", F.row_number().over(of_set.orderBy("n_sets", "ngram")))
    # N-grams of one set alone come first in the order and take up positions without entries.
    shared = shared.withColumn("n_shared", F.count("*").over(of_set)).where("position <= n_shared - spare")
    needed = F.col("size") - F.ceil(percent * F.col("size") / 100) + 1
    place = (needed + F.col("spare") - F.col("n_shared") + F.col("position")).alias("place")
    index = materialize(shared.select("ngram", "doc_id", "size", place), "index")
    wanted = materialize(index.select("doc_id").distinct(), "indexed")
    sets = materialize(whole_sets(docs.join(wanted, "doc_id", "left_semi"), n), "sets")

    links = copies.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    blocks = wanted.select("doc_id", F.col("doc_id").alias("block"))
    tried = None
    while True:
        lists = materialize(index.join(blocks, "doc_id"), "lists")
        # One set of each block of a list meets one set of the list's first block.
        heads = lists.groupBy("ngram", "block").agg(F.min(F.struct("doc_id", "size", "place")).alias("b"))
        first = heads.groupBy("ngram").agg(F.min_by("b", "block").alias("a"), F.min("block").alias("first_block"))
        pairs = heads.join(first, "ngram").where("block <> first_block").where(may_link(percent))
        ids = F.least("a.doc_id", "b.doc_id").alias("a"), F.greatest("a.doc_id", "b.doc_id").alias("b")
        pairs = pairs.select("block", *ids).distinct()
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        # Each block tries one other at a time; most are settled by then.
        pairs = materialize(pairs.groupBy("block").agg(F.min(F.struct("a", "b")).alias("p")).select("p.a", "p.b").distinct(), "pairs")
        found = materialize(verify(pairs, sets, percent), "found")
        tried = pairs if tried is None else tried.union(pairs)
        n_found = found.count()
        if not n_found:
            break
        links = links.union(found)
        roots = components(links)
        blocks = wanted.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        blocks = blocks.select("doc_id", F.coalesce("root", "doc_id").alias("block"))
        if 5 * n_found < pairs.count():  # few are left that belong together
            break
    # Blocks that are still apart: all pairs between them, through what sets differ in.
    changes = materialize(differences(references(index.join(blocks, "doc_id")), sets, percent), "differences")
    near = changes.where("cost <= reach").select(F.col("ref").alias("a"), F.col("doc_id").alias("b"))
    apart = materialize(alike_differences(changes, percent), "apart")
    roots = components(links.union(near).union(verify(apart, sets, percent)))
    joined = sizes.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("root", "doc_id").alias("component_id"))


def keep_one(docs: DataFrame) -> DataFrame:
    """``docs`` with the document of smallest id alone of each similar group, and
    one row alone of each id."""
    ids = similar_groups(docs).groupBy("doc_id").agg(F.count("*").alias("n"), F.min("component_id").alias("component_id"))
    ids = materialize(ids.where("n > 1 or component_id <> doc_id"), "not-single")
    others = docs.join(ids.select("doc_id"), "doc_id", "left_anti")
    repeated = docs.join(ids.where("component_id = doc_id").select("doc_id"), "doc_id", "left_semi")
    return others.unionByName(repeated.dropDuplicates(["doc_id"])).select(docs.columns)


def group_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return similar_groups(read_table(spark, root, "documents"))
