"""Reading business tables with their declared types."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from resinbook.sources import schemas


class SchemaMismatch(ValueError):
    """A table's stored columns or types differ from its declared schema."""


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def check_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"{field.name} is {have[field.name].simpleString()},"
                            f" declared {field.dataType.simpleString()}")
    problems += [f"undeclared column {name}" for name in have if name not in declared.fieldNames()]
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def table_scan(spark: SparkSession, root: str, name: str, strict: bool = True) -> DataFrame:
    """Reads one business table from ``root`` with its declared columns.

    The declared columns are selected in declared order, so a projection on the
    result prunes the Parquet scan.  With ``strict`` a column that is missing,
    undeclared or of another type raises ``SchemaMismatch`` instead of being coerced.
    """
    declared = {**schemas.TABLES, **schemas.CHILD_TABLES}[name]
    df = spark.read.parquet(table_path(root, name))
    if strict:
        check_schema(name, df.schema, declared)
    return df.select(*[F.col(f.name) for f in declared.fields])


def optional_scan(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """As ``table_scan``, or None if the snapshot does not hold the table."""
    from resinbook.sources.sinks import exists
    return table_scan(spark, root, name) if exists(spark, table_path(root, name)) else None


def load(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [table_scan(spark, root, n) for n in names]


def typed_snapshot_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Loads all twelve business tables with their declared schemas.

    Any mismatch fails the run.  With ``target`` the typed tables are written to
    a new run folder under it and published only when every write succeeded.
    Returns one row per table with the number of rows read.
    """
    frames = {name: table_scan(spark, root, name) for name in schemas.TABLES}
    if target is not None:
        from resinbook.sources.sinks import write_tables
        write_tables(frames, target)
    counts = [
        df.groupBy().count().select(F.lit(name).alias("table_name"), F.col("count").alias("row_count"))
        for name, df in frames.items()
    ]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def jdbc_scan(spark: SparkSession, url: str, name: str, properties: dict | None = None,
              partitions: int = 64) -> DataFrame:
    """Reads one business table from a database over JDBC with its declared types.

    The read is split into ``partitions`` ranges of the table's key (``id``,
    or ``seq`` for the event and request logs), whose bounds come from one
    small MIN/MAX query, so every executor reads its own slice.  Columns are
    cast to the declared types; JSON columns stay text.
    """
    declared = schemas.TABLES[name]
    key = declared.fields[0].name
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {name}) b",
                             properties=props).first()
    if bounds is None or bounds["lo"] is None:
        df = spark.read.jdbc(url, name, properties=props)
    else:
        df = spark.read.jdbc(url, name, column=key, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
                             numPartitions=partitions, properties=props)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])
