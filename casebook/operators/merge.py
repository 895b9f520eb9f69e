"""Keyed updates: assign columns from a batch, insert new keys, label changes.

Parquet files cannot be updated in place, so a merge produces the next
version of the table as a new DataFrame: one full outer join on the key,
with a marker telling matched rows from unmatched ones (a matched NULL must
overwrite, which ``coalesce`` could not express).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """A batch names the same key more than once."""


def assert_unique_key(df: DataFrame, key: str) -> None:
    """Fail when ``key`` repeats in ``df``; only a yes/no reaches the driver."""
    repeated = df.groupBy(key).count().where(F.col("count") > 1).limit(1).count()
    if repeated:
        raise DuplicateKeyError(f"batch repeats values of {key}")


def merge_by_key(target: DataFrame, batch: DataFrame, key: str, columns: Sequence[str],
                 change_col: str | None = "change") -> DataFrame:
    """Merge ``batch`` into ``target`` on ``key``.

    Matched rows take the batch's ``columns`` (NULL included); batch keys
    missing from the target are inserted with their ``columns`` and NULL
    elsewhere; other target rows stay. ``change_col`` (if given) is
    'updated', 'inserted' or 'unchanged'. The batch must not repeat a key.
    """
    assert_unique_key(batch, key)
    b = batch.select(F.col(key).alias("__b_key"), *[F.col(c).alias(f"__b_{c}") for c in columns],
                     F.lit(True).alias("__in_batch"))
    t = target.withColumn("__in_target", F.lit(True))
    joined = t.join(b, t[key] == b["__b_key"], "full_outer")
    in_batch = F.coalesce(F.col("__in_batch"), F.lit(False))
    in_target = F.coalesce(F.col("__in_target"), F.lit(False))
    out = []
    for c in target.columns:
        if c == key:
            out.append(F.coalesce(t[key], F.col("__b_key")).alias(key))
        elif c in columns:
            out.append(F.when(in_batch, F.col(f"__b_{c}")).otherwise(t[c]).alias(c))
        else:
            out.append(t[c])
    if change_col:
        out.append(F.when(in_batch & in_target, F.lit("updated"))
                   .when(in_batch, F.lit("inserted"))
                   .otherwise(F.lit("unchanged")).alias(change_col))
    return joined.select(*out)


def assign_by_key(target: DataFrame, source: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``target`` with ``columns`` taken from ``source`` wherever ``key`` matches.

    A matched NULL overwrites; rows without a match, and those with a NULL
    key, keep their values. No row is added or lost, and ``source`` must not
    repeat a key.
    """
    assert_unique_key(source, key)
    s = source.select(F.col(key).alias("__s_key"), *[F.col(c).alias(f"__s_{i}") for i, c in enumerate(columns)],
                      F.lit(True).alias("__matched"))
    joined = target.join(s, target[key] == s["__s_key"], "left")
    new = {c: F.when(F.col("__matched"), F.col(f"__s_{i}")).otherwise(target[c]) for i, c in enumerate(columns)}
    return joined.select(*[new[c].alias(c) if c in new else target[c] for c in target.columns])


def replace_keys(current: DataFrame, changed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``changed`` plus the rows of ``current`` whose keys it does not hold.

    Keys compare NULL-safely. This is the upsert used to keep keyed result
    tables up to date from a batch of recomputed rows.
    """
    keys = list(keys)
    ck = changed.select(*[F.col(k).alias(f"__c_{i}") for i, k in enumerate(keys)]).distinct()
    cond = None
    for i, k in enumerate(keys):
        term = current[k].eqNullSafe(ck[f"__c_{i}"])
        cond = term if cond is None else cond & term
    kept = current.join(ck, cond, "left_anti")
    return kept.unionByName(changed.select(*current.columns))
