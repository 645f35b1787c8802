"""Connected components of a bipartite node-token graph, with DataFrames.

Nodes (for example user accounts) are linked when they share a token (an
e-mail address, a phone number).  Components are found by min-label
propagation: every node starts with its own id as label; each round a token
takes the smallest label among its nodes and each node the smallest label
among its tokens, then jumps to the label of its label (pointer jumping,
which halves long chains).  The loop runs until no label changes.  Every
round is two grouped aggregates with map-side combining and three key joins,
so a token shared by a huge number of nodes is combined before the shuffle
rather than gathered in one task.  Lineage is cut with ``checkpoint()`` every
few rounds.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def min_label_components(nodes: DataFrame, edges: DataFrame, node: str = "node",
                         token: str = "token", checkpoint_every: int = 3) -> DataFrame:
    """Label each node with the smallest node id of its component.

    ``nodes`` has a column ``node``; ``edges`` has columns ``node`` and
    ``token``.  Returns ``(node, label)`` for every node, isolated ones
    included (their label is their own id).
    """
    links = edges.select(F.col(node).alias("n"), F.col(token).alias("t")).distinct().checkpoint()
    labels = nodes.select(F.col(node).alias("n")).distinct().withColumn("label", F.col("n"))
    previous = None
    for round_no in count(1):      # labels only ever decrease, so this ends
        token_label = (links.join(labels, "n")
                       .groupBy("t").agg(F.min("label").alias("tlabel")))
        offered = (links.join(token_label, "t")
                   .groupBy("n").agg(F.min("tlabel").alias("offer")))
        moved = (labels.join(offered, "n", "left")
                 .select("n", F.col("label").alias("old"),
                         F.least(F.col("label"), F.coalesce("offer", "label")).alias("label")))
        parents = moved.select(F.col("n").alias("label"), F.col("label").alias("grand"))
        updated = (moved.join(parents, "label", "left")
                   .select("n", F.least("label", F.coalesce("grand", "label")).alias("label"), "old")
                   .select("n", "label", (F.col("label") < F.col("old")).alias("changed")))
        if round_no % checkpoint_every == 0:
            updated = updated.checkpoint()
        else:
            updated = updated.cache()
        changed = updated.where(F.col("changed")).limit(1).count()
        if previous is not None:
            previous.unpersist()
        previous = updated
        labels = updated.select("n", "label")
        if not changed:
            return labels.select(F.col("n").alias(node), "label")
