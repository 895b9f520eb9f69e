"""Connected components of entities that share attribute values.

Entities (for example parcels) are linked when they share a token (an owner
name, an owner address); links chain, so the groups are the connected
components of the entity-token graph. The components are found with
DataFrame joins and aggregates only:

* each entity is first linked to the smallest entity with the same token, which
  takes the token's place; entities that share no token need no rounds;
* in each round every entity is merged into the first of all entities it shares a
  token with, in an order that is shuffled anew for each round, and tokens left
  with a single entity drop out. Long chains shrink by a constant share a round,
  so all rounds together move about as much as the first few;
* the merges are then followed back from the last round to the first.

Each round's links and merges are checkpointed to the shared checkpoint folder,
which keeps the plan small and lets a lost executor's work be recovered from
storage instead of from the first round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.session import ensure_checkpoint_dir


def label_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has one column ``node``; ``links`` has ``node`` and ``token``
    (nodes sharing a token are connected). Returns ``node``, ``component``.
    Every round merges at least two nodes, so the rounds end by themselves.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    nodes = nodes.select("node").distinct()
    links = links.select("node", "token").join(nodes, "node", "left_semi")
    # The smallest node of a shared token stands for it; this keeps all chains, with fewer and shorter links.
    shared = (links.groupBy("token").agg(F.min("node").alias("hub"), F.max("node").alias("last"))
              .where("hub < last").select("token", "hub"))
    links = links.join(shared, "token").select("node", F.col("hub").alias("token")).distinct().checkpoint()
    merges = []
    while True:
        place = F.struct(F.xxhash64("node", F.lit(len(merges))).alias("place"), "node")
        first = (links.groupBy("token").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                 .where("first < last").select("token", "first"))
        links = links.join(first, "token").checkpoint()
        if links.isEmpty():
            break
        merges.append(links.groupBy("node").agg(F.min("first")["node"].alias("into")).checkpoint())
        links = links.join(merges[-1], "node").select(F.col("into").alias("node"), "token").distinct()
    if not merges:
        return nodes.select("node", F.col("node").alias("component"))
    merged = merges.pop()
    while merges:
        later = merged.select(F.col("node").alias("into"), F.col("into").alias("end"))
        merged = merges.pop().join(later, "into", "left").select("node", F.coalesce("end", "into").alias("into")).checkpoint()
    smallest = merged.groupBy("into").agg(F.min("node").alias("component"))
    labels = merged.join(smallest, "into").select("node", "component")
    return nodes.join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
