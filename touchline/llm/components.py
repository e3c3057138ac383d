"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import materialize


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); the root is the same for all connected nodes.

    Every node points to the least of its neighbours and itself, and the links are drawn
    anew between what their ends point to, until none is left. Each round is written to
    the shared folder, so a lost executor costs one round at most.
    """
    rest, steps = links.where("a <> b"), []
    while True:
        both = rest.unionByName(rest.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = materialize(both.groupBy(F.col("a").alias("node")).agg(
            F.least("node", F.min("b")).alias("next")), "links-step")
        if step.isEmpty():
            break
        steps.append(step)
        ends = [step.select(F.col("node").alias(c), F.col("next").alias(f"{c}_next")) for c in ("a", "b")]
        rest = materialize(rest.join(ends[0], "a").join(ends[1], "b")
                           .select(F.col("a_next").alias("a"), F.col("b_next").alias("b"))
                           .where("a <> b").distinct(), "links-rest")
    if not steps:
        return rest.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = steps[0].withColumnRenamed("next", "root")
    for step in steps[1:]:
        later = step.select(F.col("node").alias("root"), "next")
        found = found.join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return found
