"""Running totals of groups of any size.

A window over a whole group puts it into one task.  Here a group's rows are cut
into slices that follow each other in the group's order; sums run inside each
slice, and every slice starts from the totals of those before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Whole numbers, such as ids, that fall into one slice.
SLICE_SPAN = 1_000_000


def slice_of(number: str, out: str = "slice") -> Column:
    """Slices by a number that is unique per row hold no more rows than ``SLICE_SPAN``."""
    return F.floor(F.col(number) / SLICE_SPAN).alias(out)


def running_totals(df: DataFrame, key: list[str], slices: list[str], order: list[str], sums: dict[str, str]) -> DataFrame:
    """Adds ``position``, the 1-based place in the group ``key``, and a running sum for each of ``sums`` (new name to column).

    A group is ordered by ``slices`` and then ``order``; rows equal in ``slices`` form one slice.
    """
    parts = [*key, *slices]
    inside = Window.partitionBy(*parts).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*key).orderBy(*slices).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(*parts).agg(F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_t_{name}") for name, c in sums.items()])
    starts = totals.select(*[F.col(c).alias(f"_k_{c}") for c in parts], F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rows"),
                           *[F.coalesce(F.sum(f"_t_{name}").over(before), F.lit(0)).alias(f"_s_{name}") for name in sums])
    same = F.lit(True)
    for c in parts:
        same = same & F.col(c).eqNullSafe(F.col(f"_k_{c}"))
    placed = df.withColumns({"_place": F.row_number().over(inside), **{f"_r_{name}": F.sum(c).over(inside) for name, c in sums.items()}})
    return placed.join(starts, same).select(
        *df.columns, (F.col("_rows") + F.col("_place")).alias("position"), *[(F.col(f"_s_{n}") + F.col(f"_r_{n}")).alias(n) for n in sums])


def neighbour_runs(df: DataFrame, key: list[str], order: list[str], at: str, seconds: float) -> DataFrame:
    """Cuts each group ``key`` into runs whose neighbours, by ``order``, have times ``at`` no more than ``seconds`` apart.

    Adds ``begun``, a struct of the ``order`` columns of the run's first row, and ``place``, the 1-based place in the run.
    ``df`` has a column ``slice`` that grows with ``order``; rows without a key or slice are left out.  What a slice needs
    of earlier ones is one row for each, and only slices that go on with an earlier run get anything back.
    """
    parts = [*key, "slice"]
    inside = Window.partitionBy(*parts).orderBy(*order)
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_slice = Window.partitionBy(*key).orderBy("slice")
    earlier = by_slice.rowsBetween(Window.unboundedPreceding, -1)

    def near(a: str, b: str | Column) -> Column:
        return F.coalesce(F.abs(F.unix_micros(a) - F.unix_micros(b)) <= int(seconds * 1_000_000), F.lit(False))

    for c in parts:
        df = df.filter(F.col(c).isNotNull())
    # The first row of a slice counts as a start until the slice before it is known.
    rows = df.withColumns({"_row": F.row_number().over(inside), "_previous": F.lag(at).over(inside)}).withColumn(
        "_start", F.when((F.col("_row") == 1) | ~near(at, "_previous"), F.col("_row")))
    slices = rows.groupBy(*parts).agg(
        F.count(F.lit(1)).alias("_n"), F.max("_start").alias("_start"), F.min_by(at, "_row").alias("_first"),
        F.max_by(at, "_row").alias("_last"), *[F.max_by(c, "_start").alias(f"_begun_{c}") for c in order])
    slices = slices.withColumns({"_goes_on": near("_first", F.lag("_last").over(by_slice)),
                                 "_before": F.coalesce(F.sum("_n").over(earlier), F.lit(0))})
    begins = F.when(~F.col("_goes_on") | (F.col("_start") > 1), F.col("_before") + F.col("_start"))
    carried = slices.withColumn("_begins", begins).select(
        *parts, "_goes_on", (F.col("_before") - F.max("_begins").over(earlier) + 1).alias("_ahead"),
        *[F.max_by(f"_begun_{c}", "_begins").over(earlier).alias(f"_carried_{c}") for c in order]).filter("_goes_on")
    latest = rows.withColumns({"_start": F.max("_start").over(so_far),
                               **{f"_begun_{c}": F.max_by(c, "_start").over(so_far) for c in order}})
    goes_on = F.col("_goes_on").isNotNull() & (F.col("_start") == 1)
    return latest.join(carried, parts, "left").select(
        *df.columns, F.struct(*[F.when(goes_on, F.col(f"_carried_{c}")).otherwise(F.col(f"_begun_{c}")).alias(c) for c in order]).alias("begun"),
        F.when(goes_on, F.col("_ahead") + F.col("_row")).otherwise(F.col("_row") - F.col("_start") + 1).alias("place"))
