"""Mixes the sources of a corpus to target weights by systematic sampling.

Within a source every document expects the same number of copies: the
source's target size over its own size.  These expectations are summed up
along the source, one random offset is added, and a document is emitted once
for each whole number its interval crosses.  Documents of a source stand in
order of size, so long and short ones are taken in due proportion and the
words taken come close to the target.

A source may hold a large share of all rows.  Positions are therefore not
numbered by one window per source: documents fall into classes of size and
hashed slices of bounded length, the slices' row counts are summed up first,
and each document only needs its place within its slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: No source grows beyond this many times its own size.
MAX_COPIES = 3
#: Rows a slice holds on average at most.
SLICE_ROWS = 2_000


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, cycle: int = 3, max_copies: int = MAX_COPIES) -> DataFrame:
    """Target size of each source, from ``sizes`` (source, source_size).

    Sources in code-point order, null last, weigh 1, 2, ... ``cycle``,
    repeating, and share the size of all.  No target exceeds ``max_copies``
    times its source's size; the excess goes to the others by weight.  Every
    source below its limit thus gets one common level times its weight.  The
    sources that reach theirs are those with the lowest limit per weight, so
    the level follows from running sums in that order.  The table has one row
    per source.
    """
    weigh = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(cycle)) + 1
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    weights_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    fits = F.col("level") * F.col("weight") <= F.col("limit")
    return (sizes.withColumn("weight", weigh)
            .withColumn("limit", F.col("source_size") * max_copies)
            .withColumns({"level": rest / weights_left, "place": F.row_number().over(by_limit)})
            # The first source, in this order, that stays within its limit sets the level.
            .withColumn("level", F.min_by("level", F.when(fits, F.col("place"))).over(everything))
            .select("source", "source_size",
                    F.least(F.col("limit").cast("double"), F.coalesce("level", F.lit(0.0)) * F.col("weight"))
                    .alias("target")))


def mix_sources(docs: DataFrame, seed: int = 7, cycle: int = 3, max_copies: int = MAX_COPIES) -> DataFrame:
    """Adds ``size``, ``source_size``, ``target`` and ``copies`` to every row.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; its other columns are
    returned as they are, except that columns with the four added names are
    replaced.  A null or blank text has size 0 and a null source is a source of
    its own.  Equal rows count one by one.  Equal input gives equal output; an
    empty table gives an empty result.
    """
    rows = docs.drop("size", "source_size", "target", "copies").withColumn("size", word_count(F.col("text")))
    return sample_sized(rows, seed, cycle, max_copies)


def sample_sized(rows: DataFrame, seed: int = 7, cycle: int = 3, max_copies: int = MAX_COPIES) -> DataFrame:
    """As ``mix_sources``, for rows that carry ``doc_id``, ``source`` and ``size``."""
    # Sizes up to 32 words are classes of their own; above, a class spans about 3 percent.
    size_class = F.when(F.col("size") <= 32, F.col("size")).otherwise(
        F.floor(F.log(F.greatest(F.col("size"), F.lit(1)).cast("double")) * 32)).cast("int")
    rows = rows.withColumns({"_class": size_class, "_order": F.xxhash64(F.lit(seed), "doc_id", "size")})
    classes = rows.groupBy("source", "_class").agg(F.count(F.lit(1)).alias("_rows"), F.sum("size").alias("_size"))
    targets = source_targets(classes.groupBy("source").agg(F.sum("_size").alias("source_size")), cycle, max_copies)
    plan = (_join_source(classes.drop("_size"), targets)
            .withColumn("_slices", F.ceil(F.col("_rows") / SLICE_ROWS)).drop("_rows"))
    sliced = (_join_source(rows, plan, "_class")
              .withColumn("_slice", F.pmod(F.xxhash64("_order"), F.col("_slices")).cast("int")).drop("_slices"))

    earlier = (Window.partitionBy("source").orderBy("_class", "_slice")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (sliced.groupBy("source", "_class", "_slice").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n"))
    within = Window.partitionBy("source", "_class", "_slice").orderBy("size", "_order", "doc_id")
    placed = _join_source(sliced.withColumn("_place", F.row_number().over(within)), offsets, "_class", "_slice")

    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    start = F.pmod(F.xxhash64(F.lit(seed), F.lit("start"), "source"), F.lit(1_000_003)) / 1_000_003
    end = F.col("_before") + F.col("_place")
    copies = F.floor(end * expected + start) - F.floor((end - 1) * expected + start)
    return (placed.withColumn("copies", copies.cast("long"))
            .drop("_class", "_order", "_slice", "_place", "_before"))


def _join_source(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Inner join on ``source``, where null matches null, and ``keys``."""
    other = right.withColumnsRenamed({k: f"_right_{k}" for k in ("source", *keys)})
    same = [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in ("source", *keys)]
    on = same[0]
    for condition in same[1:]:
        on = on & condition
    return left.join(other, on).drop(*[f"_right_{k}" for k in ("source", *keys)])


def emit_copies(mixed: DataFrame) -> DataFrame:
    """One row for each copy; documents without copies go."""
    return (mixed.filter(F.col("copies") > 0)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).drop("_copy"))
