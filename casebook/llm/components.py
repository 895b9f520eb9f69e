"""Connected components of links between ids, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.llm.storage import stored


def linked_groups(links: DataFrame) -> DataFrame:
    """Label every linked id with the smallest id it can reach.

    ``links`` has two columns of ids, ``a`` and ``b``. Returns ``id`` and
    ``group``, one row for each id in a link. Each turn moves every id to the
    smallest neighbour of its smallest neighbour and joins the links of ids
    that have met, so the links left shrink quickly; it ends when none is
    left. Neighbours are reduced to a minimum before any shuffle, so an id with
    a great many links is no hot spot.
    """
    links = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .distinct(), "links")
    groups = links.select(F.explode(F.array("a", "b")).alias("id")).distinct().select("id", F.col("id").alias("group"))
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("low"))
        jump = lowest.select(F.col("a").alias("low"), F.col("low").alias("lower"))
        moves = stored(lowest.join(jump, "low").select(F.col("a").alias("from"), F.col("lower").alias("to")), "moves")
        groups = stored(groups.join(moves, groups["group"] == moves["from"], "left")
                        .select("id", F.coalesce("to", "group").alias("group")), "groups")
        left, right = (moves.select(F.col("from").alias(c), F.col("to").alias(f"new_{c}")) for c in ("a", "b"))
        links = stored(links.join(left, "a").join(right, "b").where("new_a <> new_b")
                       .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
                       .distinct(), "links")
    return groups
