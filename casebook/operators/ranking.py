"""Top-with-ties selection without windows over raw rows.

"Every row at the group's best value, ties and repeats kept" is computed as
an aggregate of the best value per group (which Spark combines map-side, so a
group holding a large share of the rows costs no more than any other) joined
back to the rows on the group key and that value. A window ranking over the
raw rows would instead send each whole group to one task.

Ranks beyond the first (top three, and so on) rank the *distinct* values of
each group, which are few, and join the kept values back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_on(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]):
    cond = None
    for lcol, rcol in pairs:
        term = left[lcol].eqNullSafe(right[rcol])
        cond = term if cond is None else cond & term
    return cond


def rows_at_extreme(df: DataFrame, partition_by: Sequence[str], value: str,
                    largest: bool = True) -> DataFrame:
    """Rows whose ``value`` equals the greatest (or least) one of their group.

    Groups are formed on ``partition_by`` with NULL keys grouping together;
    rows with a NULL ``value`` never qualify. With no partition columns the
    whole frame is one group.
    """
    keys = list(partition_by)
    pick = F.max if largest else F.min
    best = df.groupBy(*[F.col(k).alias(f"__key_{i}") for i, k in enumerate(keys)]).agg(
        pick(value).alias("__best"))
    cond = df[value] == best["__best"]
    key_cond = _null_safe_on(df, best, [(k, f"__key_{i}") for i, k in enumerate(keys)])
    if key_cond is not None:
        cond = key_cond & cond
    return df.join(best, cond, "inner").select(*[df[c] for c in df.columns])


def rows_in_top_dense_ranks(df: DataFrame, partition_by: Sequence[str], value: str, k: int,
                            rank_col: str = "rank", descending: bool = True) -> DataFrame:
    """Rows whose ``value`` is among the ``k`` best distinct values of their group.

    Adds ``rank_col``: the dense rank of the value within its group, 1 for the
    best, equal values sharing a rank. Rows with a NULL value are dropped.
    """
    keys = list(partition_by)
    distinct_values = df.select(*keys, value).where(F.col(value).isNotNull()).distinct()
    order = F.col(value).desc() if descending else F.col(value).asc()
    window = Window.partitionBy(*keys).orderBy(order) if keys else Window.orderBy(order)
    ranked = (distinct_values
              .withColumn(rank_col, F.dense_rank().over(window))
              .where(F.col(rank_col) <= k))
    renamed = ranked.select(*[F.col(c).alias(f"__key_{i}") for i, c in enumerate(keys)],
                            F.col(value).alias("__value"), rank_col)
    cond = df[value] == renamed["__value"]
    key_cond = _null_safe_on(df, renamed, [(c, f"__key_{i}") for i, c in enumerate(keys)])
    if key_cond is not None:
        cond = key_cond & cond
    return df.join(renamed, cond, "inner").select(*[df[c] for c in df.columns], renamed[rank_col])


def max_row_field(order: Sequence[str], field: str):
    """Aggregate picking ``field`` from the row that is greatest by ``order``.

    ``max(struct(order..., field))``: NULL order values rank lowest, later
    ``order`` entries break ties, and the rule is deterministic, unlike
    ``max_by`` which leaves ties unspecified.
    """
    return F.max(F.struct(*[F.col(c) for c in order], F.col(field).alias("__field")))["__field"]
