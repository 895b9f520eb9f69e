"""Folders, markers and versioned outputs on the cluster's file system.

Every output that must appear whole (a snapshot, an archive with its cleaned
table, a set of dashboard feeds) is written into a new run folder and becomes
visible only when a ``_COMMITTED`` marker is placed in that folder after all
of its tables are written. Readers take the newest committed run. A re-run
therefore replaces earlier output without ever exposing a half-written one,
and nothing is deleted or modified in place.

File-system calls go through Hadoop's ``FileSystem`` so that the same code
works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from casebook.session import ensure_checkpoint_dir

COMMIT_MARKER = "_COMMITTED"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path``; empty if it is absent."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_path(spark, path)
    fs.mkdirs(hpath)


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, replacing one that is already there."""
    fs, hpath = _fs_path(spark, path)
    fs.create(hpath, True).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears whole; one that is already there is an error."""
    fs, hpath = _fs_path(spark, path)
    _, draft = _fs_path(spark, f"{path}.{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(text.encode())
    out.close()
    if fs.exists(hpath) or not fs.rename(draft, hpath):
        fs.delete(draft, False)
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, hpath = _fs_path(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a file or folder that the calling job has written itself."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)


def new_version_id() -> str:
    """A version name that sorts after every earlier one."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """Working folder for one job over one input folder.

    It lies under the session's checkpoint folder, which on a cluster is the
    shared folder named in ``spark.checkpoint.dir``. The input folder is part
    of the name so that runs over different inputs never share state.
    """
    root = ensure_checkpoint_dir(spark).rstrip("/")
    fs, path = _fs_path(spark, source)
    tag = hashlib.sha1(str(fs.makeQualified(path).toString()).encode()).hexdigest()[:12]
    return f"{root}/casebook/{job}/{tag}"


def publish_tables(spark: SparkSession, base: str, tables: dict[str, DataFrame],
                   fmt: str = "parquet", options: dict | None = None,
                   partition_by: dict[str, list[str]] | None = None,
                   concurrent_writes: int = 4) -> str:
    """Write several tables as one committed run under ``base``.

    The tables are written as concurrent Spark jobs (at most
    ``concurrent_writes`` at a time), so small answer tables share the
    executors instead of leaving most of them idle one job after another.
    The run becomes visible to :func:`latest_run` only after every table has
    been written; if any write fails, no marker is placed. Returns the run
    folder.
    """
    run = f"{base.rstrip('/')}/run={new_version_id()}"

    def write(name: str) -> None:
        writer = tables[name].write.mode("overwrite").format(fmt).options(**(options or {}))
        cols = (partition_by or {}).get(name)
        if cols:
            writer = writer.partitionBy(*cols)
        writer.save(f"{run}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, min(concurrent_writes, len(tables)))) as pool:
        for done in [pool.submit(write, name) for name in tables]:
            done.result()
    write_marker(spark, f"{run}/{COMMIT_MARKER}")
    return run


def latest_run(spark: SparkSession, base: str) -> str | None:
    """The newest committed run under ``base``, or None."""
    runs = [name for name in list_children(spark, base) if name.startswith("run=")]
    for name in reversed(runs):
        candidate = f"{base.rstrip('/')}/{name}"
        if path_exists(spark, f"{candidate}/{COMMIT_MARKER}"):
            return candidate
    return None


def point_table(spark: SparkSession, name: str, path: str, schema) -> None:
    """Let catalogue table ``name`` read the Parquet files at ``path`` from now on, creating it if it is new.

    Views over the table keep working and read the new files.
    """
    if spark.catalog.tableExists(name):
        quoted = path.replace("'", "\\'")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{quoted}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def read_published(spark: SparkSession, base: str, name: str, fmt: str = "parquet",
                   schema=None, options: dict | None = None) -> DataFrame:
    """Read table ``name`` of the newest committed run under ``base``."""
    run = latest_run(spark, base)
    if run is None:
        raise FileNotFoundError(f"no committed run under {base}")
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{run}/{name}")
