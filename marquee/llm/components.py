"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.store import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node ``root`` of its component, for every node
    in the links ``a``, ``b``.

    Each root is hung under the smallest root that a link joins it to; chains of
    such steps are halved until all lead to their ends.  Both take a number of
    passes that grows with the logarithm of the longest path.
    """
    links = materialize(links.select("a", "b").distinct(), "links")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = nodes.select("node", F.col("node").alias("root"))
    open_links = links.where("a <> b")
    while True:
        both = open_links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l"))
        steps = both.groupBy(F.col("l.a").alias("root")).agg(F.min("l.b").alias("up")).where("up < root")
        steps = materialize(steps, "steps")
        if steps.isEmpty():
            return labels
        while True:
            further = steps.select(F.col("root").alias("up"), F.col("up").alias("further"))
            jumped = steps.join(further, "up", "left")
            if jumped.where("further is not null").isEmpty():
                break
            steps = materialize(jumped.select("root", F.coalesce("further", "up").alias("up")), "steps")
        labels = labels.join(steps, "root", "left").select("node", F.coalesce("up", "root").alias("root"))
        labels = materialize(labels, "labels")
        ends = [labels.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root")) for c in ("a", "b")]
        open_links = links.join(ends[0], "a").join(ends[1], "b").where("a_root <> b_root")
        open_links = open_links.select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).distinct()
