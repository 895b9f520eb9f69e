"""Numbering rows within groups, and stepping to the previous row, without hot tasks.

``row_number()`` or ``lag()`` over ``Window.partitionBy(keys)`` sends every
row of a group to one task; a group holding a third of the table would then
be sorted by a single core. The functions here range-partition on the group
keys *and* the ordering column instead, so a large group is cut into several
sorted slices on different tasks:

1. ``repartitionByRange(keys, order)`` + ``sortWithinPartitions`` gives each
   slice a contiguous, ordered run of each group;
2. ``monotonically_increasing_id`` numbers the rows of a slice consecutively;
3. a small table of per-(group, slice) counts gives each slice its offset
   within the group (a window over at most one row per slice);
4. a join on (group, slice) adds the offset back.

The ordered frame is checkpointed so that the range bounds and the
consecutive ids are fixed once, also if a task is retried on another executor.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casebook.session import ensure_checkpoint_dir


def ordered_slices(df: DataFrame, keys: Sequence[str], order: Sequence[str], partitions: int | None) -> DataFrame:
    """``df`` in order of keys and ``order``, with its slice ``__slice`` and a rising number ``__seq``, checkpointed."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [*keys, *order]
    ordered = (df.repartitionByRange(n, *cols)
               .sortWithinPartitions(*cols)
               .withColumn("__slice", F.spark_partition_id())
               .withColumn("__seq", F.monotonically_increasing_id()))
    return ordered.checkpoint(eager=True)


def _key_cond(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    cond = left["__slice"] == right["__slice_r"]
    for i, k in enumerate(keys):
        cond = cond & left[k].eqNullSafe(right[f"__key_{i}"])
    return cond


def number_in_groups(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                     name: str = "row_num", partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... within each group of ``keys`` in ``order``.

    ``order`` must make the order total (end it with a unique column), so that
    the numbering is deterministic. NULL keys group together.
    """
    keys, order = list(keys), list(order)
    sliced = ordered_slices(df, keys, order, partitions)
    spans = (sliced.groupBy(*[F.col(k).alias(f"__key_{i}") for i, k in enumerate(keys)],
                            F.col("__slice").alias("__slice_r"))
             .agg(F.count(F.lit(1)).alias("__count"), F.min("__seq").alias("__first")))
    before = Window.partitionBy(*[f"__key_{i}" for i in range(len(keys))]).orderBy("__slice_r") \
        .rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("__offset", F.coalesce(F.sum("__count").over(before), F.lit(0)))
    joined = sliced.join(spans, _key_cond(sliced, spans, keys), "inner")
    number = (joined["__offset"] + (joined["__seq"] - joined["__first"]) + F.lit(1)).cast("long")
    return joined.select(*[sliced[c] for c in df.columns], number.alias(name))


def previous_in_groups(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                       carry: Sequence[str], prefix: str = "prev_",
                       partitions: int | None = None) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the previous row of the group.

    Rows are ordered by ``order`` (which must be total); the first row of a
    group gets NULLs. Equivalent to ``lag(c)`` over the group window.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    sliced = ordered_slices(df, keys, order, partitions)
    # Previous row inside the same slice: the slice is one balanced range
    # partition, ordered by the consecutive ids.
    in_slice = Window.partitionBy("__slice").orderBy("__seq")
    found = F.lag("__seq").over(in_slice).isNotNull()
    for k in keys:
        found = found & F.col(k).eqNullSafe(F.lag(k).over(in_slice))
    with_local = sliced.select(*sliced.columns,
                               *[F.lag(c).over(in_slice).alias(f"__local_{j}") for j, c in enumerate(carry)],
                               found.alias("__found"))
    # First row of a group within a slice: take the last row of the group in an
    # earlier slice (at most one row per group and slice feeds this step).
    key_alias = [F.col(k).alias(f"__key_{i}") for i, k in enumerate(keys)]
    last_in_slice = (sliced.groupBy(*key_alias, F.col("__slice").alias("__slice_r"))
                     .agg(F.max(F.struct("__seq", *[F.col(c).alias(f"__carry_{j}")
                                                    for j, c in enumerate(carry)])).alias("__last"),
                          F.min("__seq").alias("__first")))
    key_names = [f"__key_{i}" for i in range(len(keys))]
    w = (Window.partitionBy(*key_names) if key_names else Window.partitionBy(F.lit(0))).orderBy("__slice_r")
    boundary = last_in_slice.select(*key_names, "__slice_r", "__first",
                                    F.lag("__last").over(w).alias("__prev"))
    cond_b = _key_cond(with_local, boundary, keys) & (with_local["__seq"] == boundary["__first"])
    result = with_local.join(boundary, cond_b, "left")
    out = [result[c] for c in df.columns]
    for j, c in enumerate(carry):
        out.append(F.when(result["__found"], result[f"__local_{j}"])
                   .otherwise(result["__prev"][f"__carry_{j}"]).alias(prefix + c))
    return result.select(*out)


def running_total_before(df: DataFrame, order: str, amount: str, name: str = "before", total: str = "total",
                         partitions: int | None = None) -> DataFrame:
    """Add ``name``, the sum of ``amount`` over all rows with a smaller ``order``, and ``total``, over all rows.

    ``order`` must not repeat. Each slice of the value range is summed on its
    own; only one row per slice is brought together for the offsets.
    """
    sliced = ordered_slices(df, [], [order], partitions)
    in_slice = Window.partitionBy("__slice").orderBy("__seq").rowsBetween(Window.unboundedPreceding, -1)
    every_slice = Window.partitionBy(F.lit(0))
    offsets = (sliced.groupBy(F.col("__slice").alias("__slice_r")).agg(F.sum(amount).alias("__sum"))
               .select("__slice_r", F.sum("__sum").over(every_slice).alias(total), F.coalesce(F.sum("__sum").over(
                   every_slice.orderBy("__slice_r").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__offset")))
    local = sliced.withColumn("__local", F.coalesce(F.sum(amount).over(in_slice), F.lit(0)))
    joined = local.join(offsets, local["__slice"] == offsets["__slice_r"])
    return joined.select(*df.columns, (F.col("__offset") + F.col("__local")).alias(name), total)


def running_total(df: DataFrame, keys: Sequence[str], order: str, amount: str, name: str = "running_total",
                  partitions: int | None = None) -> DataFrame:
    """Add ``name``, the sum of ``amount`` over the rows of the group up to and including the row's ``order``.

    Rows with an equal ``order`` share a total, NULL amounts are skipped, and
    NULL keys and orders are equal to each other, NULL orders coming first.
    Equivalent to a sum over a RANGE window, but a group may span many tasks:
    each slice of it adds up its own rows, and takes the sum of those before.
    """
    keys = list(keys)
    names = [f"__key_{i}" for i in range(len(keys) + 1)]
    moments = (df.groupBy(*[F.col(c).alias(n) for c, n in zip([*keys, order], names)])
               .agg(F.sum(amount).alias("__amount")))
    sliced = ordered_slices(moments, names[:-1], names[-1:], partitions)
    group = Window.partitionBy(*names[:-1], "__slice").orderBy("__seq").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*names[:-1]).orderBy("__slice_r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sliced.groupBy(*names[:-1], F.col("__slice").alias("__slice_r")).agg(F.sum("__amount").alias("__sum"))
               .select(*[F.col(n).alias(f"{n}_r") for n in names[:-1]], "__slice_r",
                       F.sum("__sum").over(before).alias("__offset")))
    same_slice = reduce(and_, [F.col(n).eqNullSafe(F.col(f"{n}_r")) for n in names[:-1]],
                        F.col("__slice") == F.col("__slice_r"))
    within, offset = F.col("__within"), F.col("__offset")
    totals = (sliced.withColumn("__within", F.sum("__amount").over(group)).join(offsets, same_slice)
              .select(*names, F.coalesce(within + offset, within, offset).alias(name)))
    same = reduce(and_, [df[c].eqNullSafe(totals[n]) for c, n in zip([*keys, order], names)])
    return df.join(totals, same).select(*[df[c] for c in df.columns], name)
