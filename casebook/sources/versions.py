"""Stored tables that change in part: each change writes only the buckets it touches.

Rows are dealt to a fixed number of buckets by a hash of their key, and a small
manifest names the folder of every bucket in each version of the table. A
change reads and writes the buckets that hold rows it concerns; the next
manifest points to the new folders for these and to the old ones for the rest.
Earlier versions stay readable for as long as they are kept, and a change that
carries a load's name is applied once, however often it arrives. Batches of a
stream are numbered instead, and one that is not above the last changes nothing.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casebook.operators.merge import assert_unique_key, assign_by_key
from casebook.operators.tables import delete_where
from casebook.sources.storage import delete_path, list_children, new_version_id, read_text, write_text

BUCKET = "bucket_"


class BucketedTable:
    """A table under ``base``, kept in versions and dealt to ``buckets`` by ``keys``.

    One writer at a time. ``buckets`` is fixed when the table is first written;
    it bounds the manifest, and a bucket with very many rows has many files.
    """

    def __init__(self, spark: SparkSession, base: str, schema: T.StructType, keys: Sequence[str], buckets: int = 64):
        self.spark, self.base, self.schema, self.keys = spark, base.rstrip("/"), schema, list(keys)
        self.buckets = buckets
        self.buckets = self._manifest()["buckets"]
        self.made_versions: set[int] = set()
        self.made_folders: set[str] = set()

    # --- reading -----------------------------------------------------------------

    def versions(self) -> list[int]:
        """The numbers of all readable versions, oldest first."""
        return sorted(int(name.removesuffix(".json"))
                      for name in list_children(self.spark, f"{self.base}/versions") if name.endswith(".json"))

    def _manifest_path(self, version: int) -> str:
        return f"{self.base}/versions/{version:09d}.json"

    def _manifest(self, version: int | None = None) -> dict:
        version = version or max(self.versions(), default=None)
        if version is None:
            return {"version": 0, "buckets": self.buckets, "loads": [], "batch": -1, "folders": {}}
        return json.loads(read_text(self.spark, self._manifest_path(version)))

    def folders(self, version: int | None = None) -> set[str]:
        """The folders that hold the rows of ``version``, by default the newest."""
        return {folder for folders in self._manifest(version)["folders"].values() for folder in folders}

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of ``version``, by default the newest."""
        return self._read(self.folders(version))

    def _read(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.base}/{folder}" for folder in sorted(folders)]
        return (self.spark.read.schema(self.schema).parquet(*paths) if paths
                else self.spark.createDataFrame([], self.schema))

    # --- changing ----------------------------------------------------------------

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def _write(self, rows: DataFrame) -> dict[str, list[str]]:
        """Write ``rows`` to a new folder; the folder of each bucket that has any."""
        folder = f"data/{new_version_id()}"
        # Rebalancing gives each bucket few files, and splits one that is much larger than the others.
        (rows.select(*self.schema.names).withColumn(BUCKET, self._bucket()).hint("rebalance", BUCKET)
         .write.partitionBy(BUCKET).parquet(f"{self.base}/{folder}"))
        written = {name.split("=")[1]: [f"{folder}/{name}"]
                   for name in list_children(self.spark, f"{self.base}/{folder}") if name.startswith(f"{BUCKET}=")}
        self.made_folders |= {folder for folders in written.values() for folder in folders}
        return written

    @staticmethod
    def _is_known(manifest: dict, load: str | int | None) -> bool:
        return load <= manifest["batch"] if isinstance(load, int) else load in manifest["loads"]

    def _commit(self, manifest: dict, folders: dict[str, list[str]], load: str | int | None) -> None:
        version = manifest["version"] + 1
        loads = manifest["loads"] + ([load] if isinstance(load, str) else [])
        batch = load if isinstance(load, int) else manifest["batch"]
        write_text(self.spark, self._manifest_path(version), json.dumps(
            {"version": version, "buckets": self.buckets, "loads": loads, "batch": batch, "folders": folders}))
        self.made_versions.add(version)

    def append(self, rows: DataFrame, load: str | int | None = None) -> bool:
        """Add ``rows`` beside the stored ones. A repeated load adds nothing and returns False."""
        manifest = self._manifest()
        if self._is_known(manifest, load):
            return False
        folders = dict(manifest["folders"])
        for bucket, new in self._write(rows).items():
            folders[bucket] = folders.get(bucket, []) + new
        self._commit(manifest, folders, load)
        return True

    def _rewrite(self, load: str | int | None, concerned: Callable[[DataFrame], DataFrame],
                 change: Callable[[DataFrame], DataFrame]) -> bool:
        """Apply ``change`` to the buckets that hold a row of ``concerned``, and to no others."""
        manifest = self._manifest()
        if self._is_known(manifest, load):
            return False
        # At most as many numbers as there are buckets.
        touched = {str(row[0]) for row in concerned(self.read()).select(self._bucket()).distinct().collect()}
        folders = {bucket: old for bucket, old in manifest["folders"].items() if bucket not in touched}
        if touched:
            current = self._read(folder for bucket in touched for folder in manifest["folders"].get(bucket, []))
            folders |= self._write(change(current))
        self._commit(manifest, folders, load)
        return True

    def update_from(self, source: DataFrame, key: str, columns: Sequence[str], load: str | int | None = None) -> bool:
        """Take ``columns`` from the row of ``source`` with the same ``key``, NULLs included.

        ``key`` is one of the table's keys or any other column, and ``source``
        must not repeat a value of it.
        """
        assert_unique_key(source, key)
        return self._rewrite(load, lambda rows: rows.join(source.select(key), key, "left_semi"),
                             lambda rows: assign_by_key(rows, source, key, columns))

    def delete_where(self, predicate: Column, load: str | int | None = None) -> bool:
        """Remove the rows for which ``predicate`` is true; those for which it is NULL stay."""
        return self._rewrite(load, lambda rows: rows.where(predicate), lambda rows: delete_where(rows, predicate))

    def delete_keys(self, source: DataFrame, key: str, load: str | int | None = None) -> bool:
        """Remove the rows whose ``key`` is in ``source``."""
        keys = source.select(key)
        return self._rewrite(load, lambda rows: rows.join(keys, key, "left_semi"),
                             lambda rows: rows.join(keys, key, "left_anti"))

    def fold(self, partial: DataFrame, by: Sequence[str], measures: Sequence[Column],
             load: str | int | None = None) -> bool:
        """Merge partial aggregates into the stored ones: rows equal in ``by`` are combined with ``measures``."""
        return self._rewrite(load, lambda rows: partial,
                             lambda rows: rows.unionByName(partial).groupBy(*by).agg(*measures))

    def sharing_keys(self, rows: DataFrame) -> DataFrame:
        """The stored rows with the keys of ``rows``, read from the buckets that can hold them."""
        buckets = {str(row[0]) for row in rows.select(self._bucket()).distinct().collect()}
        held = self._manifest()["folders"]
        return self._with_keys_of(self._read(f for b in buckets for f in held.get(b, [])), rows, "left_semi")

    def _with_keys_of(self, stored: DataFrame, rows: DataFrame, how: str) -> DataFrame:
        names = [f"__key_{i}" for i in range(len(self.keys))]
        keys = rows.select(*[F.col(key).alias(name) for key, name in zip(self.keys, names)]).distinct()
        same = reduce(and_, [stored[key].eqNullSafe(keys[name]) for key, name in zip(self.keys, names)])
        return stored.join(keys, same, how)

    def replace(self, rows: DataFrame, load: str | int | None = None) -> bool:
        """Put ``rows`` in place of all stored rows with the same keys. ``rows`` is computed once."""
        manifest = self._manifest()
        if self._is_known(manifest, load):
            return False
        new, folders = self._write(rows), dict(manifest["folders"])
        old = [folder for bucket in new for folder in folders.pop(bucket, [])]
        if old:
            added = self._read(folder for written in new.values() for folder in written)
            folders |= self._write(self._with_keys_of(self._read(old), added, "left_anti"))
        for bucket, written in new.items():
            folders[bucket] = folders.get(bucket, []) + written
        self._commit(manifest, folders, load)
        return True

    # --- keeping house -----------------------------------------------------------

    def expire(self, keep: int = 2) -> list[int]:
        """Remove all but the newest ``keep`` versions, and the folders that only they use.

        Readers of the versions kept are undisturbed. Only what this object has
        written is removed: versions left by earlier runs stay readable, and
        their numbers are returned.
        """
        versions = self.versions()
        gone = [version for version in versions[:-keep] if version in self.made_versions]
        unused = set().union(*map(self.folders, gone)) & self.made_folders
        unused -= set().union(*(self.folders(version) for version in versions if version not in gone))
        for path in [*map(self._manifest_path, gone), *(f"{self.base}/{folder}" for folder in sorted(unused))]:
            delete_path(self.spark, path)
        return [version for version in versions[:-keep] if version not in gone]
