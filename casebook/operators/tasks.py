"""Dealing rows to tasks of a bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

ROWS_PER_TASK = 500_000


def tasks_for(rows: DataFrame) -> int:
    """The number of tasks that take about ``ROWS_PER_TASK`` rows each."""
    return -(-rows.count() // ROWS_PER_TASK)


def deal_rows(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """``rows`` dealt to tasks by ``keys``, about ``ROWS_PER_TASK`` to each.

    A task that aggregates or sorts them then needs the same memory however
    large the table is. Files of well-compressed rows hold many millions to a
    split, and so do shuffle partitions sized in bytes. Later aggregations by
    ``keys`` and more columns need no further shuffle. Tables that fit one
    task stay as they are.
    """
    tasks = tasks_for(rows)
    return rows.repartition(max(tasks, rows.sparkSession.sparkContext.defaultParallelism), *keys) if tasks > 1 else rows
