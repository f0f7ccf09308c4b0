"""Products that are invoiced together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Products of a basket that one task pairs with the whole basket.
PART_PRODUCTS = 500


def pair_counts(items: DataFrame, products: DataFrame, part: int = PART_PRODUCTS) -> DataFrame:
    """(a, b, together) with a < b: how many invoices hold both products.

    Pairs are counted where they arise, so only counts are exchanged.  A basket
    with many products is cut into parts; each part meets the whole basket in a
    task of its own.
    """
    known = products.select(F.col("id").alias("product_id"))
    lines = items.select("invoice_id", "product_id").join(known, "product_id", "left_semi").distinct()
    sizes = lines.groupBy("invoice_id").agg(F.ceil(F.count(F.lit(1)) / part).alias("parts"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    lines = lines.join(sizes.drop("n"), "invoice_id")
    one = lines.select("invoice_id", F.col("product_id").alias("a"), F.pmod(F.xxhash64("product_id"), "parts").alias("part"))
    all_of = lines.select("invoice_id", F.col("product_id").alias("b"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    return one.join(all_of, ["invoice_id", "part"]).filter("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("together"))


def related_products(products: DataFrame, items: DataFrame, k: int = 5, with_tables: bool = False):
    """For each product the ``k`` products on most invoices with it; of equal ones those with the smaller ids.

    With ``with_tables`` also the products with these ids as the JSON list ``related_products``.
    """
    pairs = pair_counts(items, products)
    both = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("related_id")),
                                          F.struct(F.col("b").alias("product_id"), F.col("a").alias("related_id")))).alias("p"), "together")
    first = Window.partitionBy("product_id").orderBy(F.desc("together"), "related_id")
    found = both.select("p.*", "together").withColumn("position", F.row_number().over(first)).filter(F.col("position") <= k)
    if not with_tables:
        return found
    listed = found.groupBy(F.col("product_id").alias("id")).agg(F.to_json(F.transform(
        F.array_sort(F.collect_list(F.struct("position", "related_id"))), lambda x: x["related_id"])).alias("_related"))
    return found, {"products": products.join(listed, "id", "left").withColumn(
        "related_products", F.coalesce("_related", F.lit("[]"))).select(*products.columns)}
