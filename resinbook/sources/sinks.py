"""Writing result tables as one atomic run.

Parquet tables cannot be updated in place, so every job that changes data
writes all of its tables into a fresh run folder and publishes the folder by
writing a ``_PUBLISHED`` marker last.  Readers take the newest published run;
a run that failed half way is never published and never read.
"""

from __future__ import annotations

import json
import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

PUBLISHED_MARKER = "_PUBLISHED"


def new_run_folder(target: str) -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return os.path.join(target, f"run-{stamp}-{uuid.uuid4().hex[:8]}")


def _file_system(spark: SparkSession, path: str):
    """Spark's own file system for ``path``, and the path: the same for local and shared storage."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    where = hadoop.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where, hadoop.Path


def exists(spark: SparkSession, path: str) -> bool:
    files, where, _ = _file_system(spark, path)
    return files.exists(where)


def publish(spark: SparkSession, run: str, tables: list[str]) -> None:
    """Writes the marker that makes a complete run folder visible to readers."""
    marker = {"tables": sorted(tables), "published_at": datetime.now(timezone.utc).isoformat()}
    files, _, path = _file_system(spark, run)
    files.setWriteChecksum(False)  # no side file beside the marker on local disks
    try:
        out = files.create(path(f"{run}/{PUBLISHED_MARKER}"), False)
        out.write(bytearray(json.dumps(marker), "utf-8"))
        out.close()
    finally:
        files.setWriteChecksum(True)


def write_tables(tables: dict[str, DataFrame], target: str, mode: str = "errorifexists") -> str:
    """Writes every table under a new run folder of ``target``; returns the folder.

    The marker is written only after every table write returned, so a failed
    write leaves an unpublished folder behind rather than a partial snapshot.
    """
    run = new_run_folder(target)
    for name, df in tables.items():
        df.write.mode(mode).parquet(os.path.join(run, f"{name}.parquet"))
    publish(next(iter(tables.values())).sparkSession, run, list(tables))
    return run


def latest_published(target: str, spark: SparkSession | None = None) -> str | None:
    """The newest published run folder under ``target``, if any."""
    files, where, path = _file_system(spark or SparkSession.active(), target)
    if not files.exists(where):
        return None
    runs = sorted(s.getPath().getName() for s in files.listStatus(where) if s.getPath().getName().startswith("run-"))
    published = [r for r in runs if files.exists(path(f"{target}/{r}/{PUBLISHED_MARKER}"))]
    return os.path.join(target, published[-1]) if published else None
