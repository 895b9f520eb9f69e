"""Filling missing values from other rows of the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_from_group(df: DataFrame, key: str, column: str) -> DataFrame:
    """Fill NULL ``column`` values with the group's smallest non-NULL value.

    Groups are rows with exactly equal, non-NULL ``key``. Rows with a NULL key
    never change, present values never change, and a group without any value
    leaves its rows NULL. Row count and every other column are preserved, and
    filling twice changes nothing more.

    Only the rows that need a value are joined to the per-key donor table;
    the donor table itself is an aggregate, combined map-side, so a key that
    holds a large share of the rows does not overload one task.
    """
    donors = (df.where(F.col(key).isNotNull() & F.col(column).isNotNull())
              .groupBy(F.col(key).alias("__donor_key"))
              .agg(F.min(column).alias("__donor_value")))
    needs = F.col(column).isNull() & F.col(key).isNotNull()
    missing = df.where(needs)
    filled = (missing.join(donors, missing[key] == donors["__donor_key"], "left")
              .withColumn(column, F.coalesce(F.col(column), F.col("__donor_value")))
              .select(*df.columns))
    present = df.where(~needs)
    return present.unionByName(filled)


def fill_candidates(df: DataFrame, key: str, id_col: str, column: str) -> DataFrame:
    """Pair each row missing ``column`` with every other row of its key.

    The preview behind :func:`fill_from_group`: one row per (row missing a
    value, other row of the same non-NULL key), donors without a value
    included. Output: the row's id, key and value, the donor's id, key and
    value, and ``fill_test``, the value the row would take from that donor.
    """
    needy = df.where(F.col(column).isNull() & F.col(key).isNotNull()).select(
        F.col(id_col), F.col(key), F.col(column))
    donors = df.where(F.col(key).isNotNull()).select(
        F.col(id_col).alias(f"donor_{id_col}"), F.col(key).alias(f"donor_{key}"),
        F.col(column).alias("donor_value"))
    pairs = needy.join(donors, (needy[key] == donors[f"donor_{key}"])
                       & (needy[id_col] != donors[f"donor_{id_col}"]), "inner")
    return pairs.withColumn("fill_test", F.coalesce(F.col(column), F.col("donor_value")))
