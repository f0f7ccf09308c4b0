"""Ordered change runs for tables whose requests only write columns of one
row: the catalog, the portfolio and the gallery.

Order matters across kinds in three ways, all expressed with joins and
aggregates rather than a fold:

* a row exists from the request that created it on (``created_seq``);
* the first deletion of a row that exists (a single delete, or a bulk delete
  naming it) hides it from every later request, which is refused as unknown
  or, for bulk actions, ignored for that id;
* patches and bulk actions form one log of column writes; per row and
  column the last write before the deletion wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from resinbook.session import materialize
from resinbook.sources.requests import field, has_key


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ordered_row_run(table: DataFrame, schema: T.StructType, *, created_rows: DataFrame, created_ids: DataFrame,
                    patches: DataFrame, patch_columns: list[str], patch_overrides: dict[str, tuple[Column, Column]],
                    unknown_reason: str, bulk: DataFrame | None, bulk_ids_field: str | None,
                    bulk_columns: dict[str, str], deletes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Returns (decisions of patches and deletes plus bulk, new table).

    ``created_rows`` are new rows in table layout; ``created_ids`` maps their
    ``id`` to the creating ``seq``.  ``patches`` are parsed patch requests with
    a ``pre_reason`` for reasons that do not depend on order (malformed body,
    a taken slug).  ``bulk`` are decided bulk requests; ``deletes`` are
    single-delete requests.
    """
    universe = (table.withColumn("created_seq", F.lit(0).cast("long"))
                .unionByName(created_rows.join(created_ids.withColumnRenamed("seq", "created_seq"), "id")))
    universe = materialize(universe)
    born = universe.select(F.col("id").alias("target_id"), "created_seq")

    # Deletions of rows that exist when the request arrives.
    single = deletes.join(born, "target_id", "left").filter(F.col("created_seq") < F.col("seq")) \
        .select("target_id", "seq")
    parts = [single]
    bulk_writes = None
    if bulk is not None:
        acts = (bulk.filter("accepted").select(
            "seq", field("action").alias("action"), field("value").alias("value"),
            F.explode(F.array_distinct(field(bulk_ids_field))).alias("_raw"))
            .withColumn("target_id", F.col("_raw").try_cast("long"))
            .join(born, "target_id").filter(F.col("created_seq") < F.col("seq")))
        parts.append(acts.filter(F.col("action") == "delete").select("target_id", "seq"))
        bulk_writes = acts.filter(F.col("action").isin(*bulk_columns))
    first_delete = materialize(_union(parts).groupBy("target_id").agg(F.min("seq").alias("_del")))

    def gone_at(seq: Column) -> Column:
        return F.col("created_seq").isNull() | (F.col("created_seq") >= seq) | (
            F.col("_del").isNotNull() & (seq > F.col("_del")))

    p = patches.join(born, "target_id", "left").join(first_delete, "target_id", "left")
    p = p.withColumn("reason", F.when(F.col("malformed"), F.lit("malformed_body"))
                     .when(gone_at(F.col("seq")), F.lit(unknown_reason))
                     .otherwise(F.col("pre_reason"))).withColumn("accepted", F.col("reason").isNull())
    p = materialize(p)
    d = deletes.join(born, "target_id", "left").join(first_delete, "target_id", "left")
    d = d.withColumn("accepted", F.coalesce(F.col("seq") == F.col("_del"), F.lit(False))) \
        .withColumn("reason", F.when(~F.col("accepted"), F.lit(unknown_reason)))
    decision_parts = [p.select("seq", "kind", "accepted", "reason"), d.select("seq", "kind", "accepted", "reason")]
    if bulk is not None:
        decision_parts.append(bulk.select("seq", "kind", "accepted", "reason"))

    # One log of writes: per request and row, each written column's value as text in a struct, else null.
    acc = p.filter("accepted")
    written = sorted(set(patch_columns) | set(bulk_columns.values()))
    unwritten = F.lit(None).cast("struct<v: string>")

    def write(value: Column, present: Column) -> Column:
        return F.when(present, F.struct(value.cast("string").alias("v")))

    patched = {name: write(*patch_overrides.get(name, (field(name), has_key(name)))) for name in patch_columns}
    log = acc.select("target_id", "seq", *[patched.get(c, unwritten).alias(f"_w_{c}") for c in written])
    if bulk_writes is not None:
        live = bulk_writes.join(first_delete, "target_id", "left").filter(
            F.col("_del").isNull() | (F.col("seq") < F.col("_del")))
        log = log.unionByName(live.select("target_id", "seq", *[
            write(F.col("value"), F.col("action").isin([a for a, name in bulk_columns.items() if name == c])).alias(f"_w_{c}")
            for c in written]))
    last = log.groupBy(F.col("target_id").alias("id")).agg(
        *[F.max_by(f"_w_{c}", F.when(F.col(f"_w_{c}").isNotNull(), F.col("seq"))).alias(f"_w_{c}") for c in written])
    stamps = acc.groupBy(F.col("target_id").alias("id")).agg(F.max_by("received_at", "seq").alias("_touched"))
    out = (universe.join(first_delete.withColumnRenamed("target_id", "id"), "id", "left").filter(F.col("_del").isNull())
           .join(last, "id", "left").join(stamps, "id", "left"))
    cols = []
    for f in schema.fields:
        if f.name in written:
            c = F.when(F.col(f"_w_{f.name}").isNotNull(), F.col(f"_w_{f.name}.v").try_cast(f.dataType)) \
                .otherwise(F.col(f.name))
        elif f.name == "updated_at":
            c = F.coalesce(F.col("_touched"), F.col(f.name))
        else:
            c = F.col(f.name)
        cols.append(c.cast(f.dataType).alias(f.name))
    return _union(decision_parts), out.select(*cols)
