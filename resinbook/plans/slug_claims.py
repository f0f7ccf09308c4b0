"""Who owns a product slug while creations, renames and deletions mix.

A slug that a product held at the start stays reserved for it.  Any other slug
belongs to the first accepted request that asks for it, a creation or a rename,
and stays reserved for that product until the run ends.  Refused requests claim
nothing: not those of unknown, not yet created or already deleted products.

Ids of new products count the accepted creations before them, so a request that
names a new product depends on earlier claims.  Claims are therefore settled in
turns: each turn numbers the creations that the last one accepted.  A turn gets
at least one more creation right, in arrival order, so the turns end; without
contested slugs that new products ask for, the second confirms the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resinbook.functions.ids import max_id, with_new_ids
from resinbook.operators import products
from resinbook.session import materialize
from resinbook.sources.requests import field


def _live(asks: DataFrame, born: DataFrame, deletions: DataFrame) -> DataFrame:
    """The requests that reach a product of ``born`` after its creation and before its deletion."""
    first = (deletions.join(born.select("target_id", "created_seq"), "target_id").filter("seq > created_seq")
             .groupBy("target_id").agg(F.min("seq").alias("_deleted")))
    return (asks.join(born, "target_id").join(first, "target_id", "left")
            .filter("seq > created_seq AND (_deleted IS NULL OR seq < _deleted)").drop("_deleted"))


def _first_owners(claims: DataFrame) -> DataFrame:
    return materialize(claims.groupBy("_ls").agg(F.min_by("owner", "seq").alias("first_owner")))


def settle_catalog_slugs(opening: DataFrame, api_requests: DataFrame, bulk: DataFrame,
                         deletes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decided creations, and patches whose ``pre_reason`` tells a taken slug.

    ``bulk`` are decided bulk requests, ``deletes`` single deletions.
    """
    creates = products.decide_product_creates(opening, api_requests)
    patches = products.requested_slugs(opening, api_requests)
    asks = materialize(patches.filter(~F.col("malformed") & F.col("new_slug").isNotNull() & F.col("target_id").isNotNull())
                       .select("seq", "target_id", "new_slug", "_ls", "_owners"))
    named = bulk.filter(F.col("accepted") & (field("action") == "delete")).select(
        F.explode(field("productIds")).alias("_raw"), "seq").select(F.col("_raw").try_cast("long").alias("target_id"), "seq")
    deletions = materialize(deletes.select("target_id", "seq").unionByName(named).filter("target_id IS NOT NULL"))
    held = opening.select(F.col("id").alias("target_id"), F.lit(0).cast("long").alias("created_seq"),
                          F.col("slug").alias("_slug0"), F.concat(F.lit("product "), "id").alias("owner"))
    wanted = materialize(creates.filter(F.col("_pre").isNull()).select(
        "seq", "slug", "_ls", F.concat(F.lit("request "), "seq").alias("owner")))
    settled = materialize(_live(asks, held, deletions))
    free = F.col("_owners").isNull()
    claims = wanted.select("_ls", "seq", "owner").unionByName(settled.filter(free).select("_ls", "seq", "owner"))
    late = materialize(asks.join(held.select("target_id"), "target_id", "left_anti"))

    owners, live = _first_owners(claims), settled
    if not late.isEmpty():
        accepted = None
        while True:
            before, accepted = accepted, materialize(
                wanted.join(owners, "_ls").filter("owner = first_owner").select("seq", "slug", "owner"))
            if before is not None and before.select("seq").unionByName(accepted.select("seq")) \
                    .groupBy("seq").count().filter("count = 1").isEmpty():
                break
            born = with_new_ids(accepted, ["seq"], max_id(opening), "target_id").select(
                "target_id", F.col("seq").alias("created_seq"), F.col("slug").alias("_slug0"), "owner")
            new = materialize(_live(late, born, deletions))
            live = settled.unionByName(new)
            owners = _first_owners(claims.unionByName(new.filter(free).select("_ls", "seq", "owner")))

    creates = creates.join(owners, "_ls", "left").withColumn("reason", F.coalesce("_pre", F.when(
        F.col("first_owner") != F.concat(F.lit("request "), "seq"), F.lit("slug_taken")))) \
        .withColumn("accepted", F.col("reason").isNull()).drop("first_owner")
    decided = products.settle_slug_claims(
        live.join(owners, "_ls", "left")
        .withColumn("_taken", products.slug_held_by_other("owner", "first_owner"))
        .withColumns({"malformed": F.lit(False), "_known": F.lit(True)}))
    refused = materialize(decided.filter(~F.col("accepted")).select("seq", F.col("reason").alias("pre_reason")))
    return creates, patches.join(refused, "seq", "left")
