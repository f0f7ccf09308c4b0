"""Stable ids for new rows.

New rows get ``base + rank``, where rank is the 1-based position by arrival
order among the rows created in the run.  The rank is computed without a
window over the whole data: rows fall into buckets by a fixed division of the
arrival number, are numbered inside their bucket, and shifted by the number of
rows in all earlier buckets.  The bucket depends on nothing but the row, so
however often and in whatever parts the input is evaluated, ranks and shifts
belong together.  The shifts have one row per ``BUCKET_SPAN`` arrival numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Arrival numbers per bucket.
BUCKET_SPAN = 20_000


def global_rank(df: DataFrame, order_cols: list[str], out: str = "rank", span: int = BUCKET_SPAN) -> DataFrame:
    """Adds ``out``: the 1-based position of each row by ``order_cols``.

    The first of ``order_cols`` is a whole number, the arrival number; together
    they must be unique per row for the rank to be deterministic.
    """
    bucketed = df.withColumn("_bucket", F.floor(F.col(order_cols[0]) / span))
    local = bucketed.withColumn("_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_cols)))
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (local.join(offsets, "_bucket")
            .withColumn(out, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_bucket", "_local", "_offset"))


def max_id(df: DataFrame, col: str = "id") -> Column:
    """The high-water mark new ids start after (0 for an empty table), as a
    scalar subquery: evaluated once, inside the plan, when the ids are used."""
    return df.agg(F.coalesce(F.max(col), F.lit(0)).cast("long")).scalar()


def with_new_ids(df: DataFrame, order_cols: list[str], base: int | Column, out: str = "id") -> DataFrame:
    """Adds ``out`` = base + rank by ``order_cols``."""
    ranked = global_rank(df, order_cols, "_rank")
    base_col = base if isinstance(base, Column) else F.lit(base)
    return ranked.withColumn(out, (base_col + F.col("_rank")).cast("long")).drop("_rank")
