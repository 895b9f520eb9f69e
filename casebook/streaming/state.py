"""Exactly-once appends for ``foreachBatch`` streaming jobs.

Structured Streaming replays a micro-batch with the same data and the same
batch id after a failure. Batch ``n`` writes its rows under its own committed
folder, so a replay either finds them there or writes the same folder again;
readers union the committed folders. Keyed results are kept in
:mod:`casebook.sources.versions`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casebook.sources.storage import COMMIT_MARKER, list_children, path_exists, write_marker


def _batch_folder(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/batch={batch_id:012d}"


def _committed(spark: SparkSession, base: str) -> list[int]:
    ids = []
    for name in list_children(spark, base):
        if name.startswith("batch=") and path_exists(spark, f"{base.rstrip('/')}/{name}/{COMMIT_MARKER}"):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


class BatchAppendLog:
    """Append-only outputs, one committed folder per micro-batch."""

    def __init__(self, spark: SparkSession, base: str, schemas: dict):
        self.spark, self.base, self.schemas = spark, base.rstrip("/"), schemas

    def has(self, batch_id: int) -> bool:
        return path_exists(self.spark, f"{_batch_folder(self.base, batch_id)}/{COMMIT_MARKER}")

    def commit(self, batch_id: int, tables: dict[str, DataFrame]) -> None:
        folder = _batch_folder(self.base, batch_id)
        for name, frame in tables.items():
            frame.write.mode("overwrite").parquet(f"{folder}/{name}")
        write_marker(self.spark, f"{folder}/{COMMIT_MARKER}")

    def read(self, name: str) -> DataFrame:
        paths = [f"{_batch_folder(self.base, b)}/{name}" for b in _committed(self.spark, self.base)]
        if not paths:
            return self.spark.createDataFrame([], self.schemas[name])
        return self.spark.read.schema(self.schemas[name]).parquet(*paths)
