"""Table changes expressed as DataFrame transformations.

Parquet tables are not edited in place: each change yields the next version
of the table as a DataFrame, which is then written as a new snapshot (see
:mod:`casebook.sources.storage`). Columns the change does not name pass
through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def add_null_column(df: DataFrame, name: str, data_type: str) -> DataFrame:
    """Add an all-NULL column of ``data_type`` (``ALTER TABLE ... ADD``)."""
    return df.withColumn(name, F.lit(None).cast(data_type))


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove the rows where ``predicate`` is true; rows where it is NULL stay."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Remove several columns at once; unknown names are an error."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"no such columns: {missing}")
    return df.drop(*names)
