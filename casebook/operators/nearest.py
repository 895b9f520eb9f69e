"""Joining rows with the nearest event before or after them, also for keys with very many rows.

The times of both sides are put in order per key and cut into slices on many
tasks. Each slice finds the nearest event within itself; what lies beyond its
border is one value for each key and slice. Only times travel: the rows of both
sides are joined on the time found, so events that share it are all kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casebook.operators.numbering import ordered_slices


def join_nearest(rows: DataFrame, events: DataFrame, keys: Sequence[str], time: str, event_time: str,
                 forward: bool = False, inclusive: bool = True, partitions: int | None = None) -> DataFrame:
    """Every row of ``rows`` with the events of equal ``keys`` nearest to its ``time``.

    The nearest is the latest ``event_time`` before, or with ``forward`` the
    earliest after; with ``inclusive`` it may be the same moment. Events that
    share it each give a row, repeats included. A row without such an event, or
    with a NULL key or time, stays once, with NULLs. The two sides share no
    column names but the keys.
    """
    keys = list(keys)
    clash = (set(rows.columns) & set(events.columns)) - set(keys)
    if clash:
        raise ValueError(f"both sides have columns {sorted(clash)}")
    # At one moment, events come first where they may count for rows of that moment.
    place = 0 if forward != inclusive else 2
    moments = (rows.select(*keys, F.col(time).alias("__time"), F.lit(1).alias("__side"))
               .unionByName(events.select(*keys, F.col(event_time).alias("__time"), F.lit(place).alias("__side")))
               .na.drop().distinct())
    event = F.when(F.col("__side") != 1, F.col("__time"))
    sliced = ordered_slices(moments, keys, ["__time", "__side"], partitions)
    ahead, pick = (Window.unboundedFollowing, F.min) if forward else (Window.unboundedPreceding, F.max)
    in_slice = Window.partitionBy("__slice", *keys).orderBy("__seq").rowsBetween(*sorted((0, ahead)))
    beyond = Window.partitionBy(*keys).orderBy("__slice").rowsBetween(*sorted((1 if forward else -1, ahead)))
    borders = (sliced.groupBy(*keys, "__slice").agg(pick(event).alias("__own"))
               .select(*keys, "__slice", pick("__own").over(beyond).alias("__beyond")))
    nearest = (sliced.withColumn("__within", pick(event).over(in_slice)).where(F.col("__side") == 1)
               .join(borders, [*keys, "__slice"])
               .select(*keys, F.col("__time").alias(time), F.coalesce("__within", "__beyond").alias("__nearest")))
    found = events.withColumn("__nearest", F.col(event_time))
    return (rows.join(nearest, [*keys, time], "left").join(found, [*keys, "__nearest"], "left")
            .select(*rows.columns, *[c for c in events.columns if c not in keys]))
