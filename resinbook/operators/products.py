"""Product catalog: storefront lists, lookups, reports and catalog changes.

"Sellable" means published with a stock status other than out_of_stock
(ignoring case); a null stock status is not sellable and the stock quantity
plays no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resinbook.functions.display import newest_first
from resinbook.functions.ids import max_id, with_new_ids
from resinbook.functions.json_cols import decode_columns, decode_list, decode_list_lenient
from resinbook.functions.text import ci, product_slug
from resinbook.operators.changes import apply_patches
from resinbook.operators.quotations import first_claims
from resinbook.sources.requests import field, has_key, of_kind, typed
from resinbook.sources.schemas import PRODUCTS


def sellable() -> Column:
    return F.col("is_published") & (ci(F.col("stock_status")) != "out_of_stock")


def product_admin_list(products: DataFrame) -> DataFrame:
    """All products, newest first, with distinct image counts and decoded JSON columns."""
    decoded = decode_columns(products, lists=("features", "applications"), maps=("technical_specs",))
    return (decoded.select(
        "id", "name", "slug",
        F.size(F.array_distinct(decode_list_lenient(F.col("gallery_images")))).cast("long").alias("gallery_count"),
        "features", "features_raw", "applications", "technical_specs",
        "created_at")
        .orderBy(F.col("created_at").desc(), F.col("id").asc()).drop("created_at"))


def product_published(products: DataFrame) -> DataFrame:
    """Sellable products, featured first and then newest, with features and applications as lists."""
    return (products.filter(sellable()).select(
        "id", "name", "slug", "short_description", "category", "price", "compare_at_price", "sku",
        "stock_quantity", "stock_status", "is_featured", "created_at",
        decode_list_lenient(F.col("features")).alias("features"),
        decode_list_lenient(F.col("applications")).alias("applications"))
        .orderBy(F.col("is_featured").desc(), F.col("created_at").desc(), F.col("id").asc()))


def product_detail(products: DataFrame, keys: DataFrame) -> DataFrame:
    """Resolves text keys that may be an id or a slug to published products.

    A key that is a whole integer matches by id; any other key matches a slug
    ignoring case, several slug matches resolving to the lowest id.  Features
    decode as a list ([] when empty, null with malformed text).
    """
    pub = products.filter("is_published").select(
        "id", "slug", decode_list_lenient(F.col("gallery_images")).alias("images"),
        decode_list(F.col("features")).alias("features"))
    k = keys.select("key").distinct()
    is_int = F.col("key").rlike(r"^-?[0-9]+$")
    by_id = (k.filter(is_int).withColumn("_id", F.col("key").try_cast("long"))
             .join(pub, F.col("_id") == pub.id).drop("_id"))
    best = (pub.groupBy(ci(F.col("slug")).alias("_k"))
            .agg(F.min_by(F.struct("id", "slug", "images", "features"), F.col("id")).alias("p")))
    by_slug = k.filter(~is_int).join(best, ci(F.col("key")) == best._k).select("key", "p.*")
    return by_id.select("key", "id", "slug", "images", "features").unionByName(by_slug)


def product_by_slug(products: DataFrame, keys: DataFrame) -> DataFrame:
    """Raw published rows by slug (ignoring case), including out-of-stock ones."""
    best = (products.filter("is_published").groupBy(ci(F.col("slug")).alias("_k"))
            .agg(F.min_by(F.struct("id", "name", "slug", "stock_status", "features"), F.col("id")).alias("p")))
    k = keys.select("key").distinct()
    return k.join(best, ci(k.key) == best._k).select("key", "p.*")


def product_featured(products: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` newest featured sellable products."""
    return (products.filter(sellable() & F.col("is_featured"))
            .orderBy(F.col("created_at").desc(), F.col("id").asc()).limit(k)
            .select("id", "name", "slug", "price", "created_at"))


def product_by_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Sellable products of each requested category (ignoring case), featured first then newest."""
    k = categories.select("key").distinct()
    hits = k.join(products.filter(sellable()), ci(F.col("key")) == ci(F.col("category")))
    w = Window.partitionBy("key").orderBy(F.col("is_featured").desc(), F.col("created_at").desc(), F.col("id").asc())
    return hits.select("key", "id", "category", "is_featured", F.row_number().over(w).cast("int").alias("position"))


def product_stock(products: DataFrame, ids: DataFrame) -> DataFrame:
    """Stock quantity, status and SKU for requested ids, published or not."""
    wanted = ids.select(F.col("id")).distinct()
    return products.join(wanted, "id", "left_semi").select("id", "stock_quantity", "stock_status", "sku")


def _count_where(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def product_stats(products: DataFrame) -> DataFrame:
    """Catalog-wide counts, price statistics and total inventory over all products."""
    return products.agg(
        F.count(F.lit(1)).alias("total_products"),
        _count_where(F.col("is_published")).alias("published_products"),
        _count_where(F.col("is_featured")).alias("featured_products"),
        _count_where(ci(F.col("stock_status")) == "out_of_stock").alias("out_of_stock_products"),
        F.when(F.count(F.lit(1)) > 0, F.count_distinct(ci(F.col("category")))).alias("total_categories"),
        F.avg("price").cast("double").alias("average_price"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.sum("stock_quantity").cast("long").alias("total_inventory"))


def product_category_stats(products: DataFrame) -> DataFrame:
    """Published products per category (ignoring case): count, average price, total stock."""
    return (products.filter("is_published").groupBy(ci(F.col("category")).alias("_c"))
            .agg(F.min("category").alias("category"), F.count(F.lit(1)).alias("count"),
                 F.avg("price").cast("double").alias("avg_price"),
                 F.sum("stock_quantity").cast("long").alias("total_stock"))
            .orderBy(F.col("count").desc(), F.col("category").asc())
            .select("category", "count", "avg_price", "total_stock"))


def product_recent(products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most recently created products, published or not."""
    return (products.orderBy(F.col("created_at").desc(), F.col("id").asc()).limit(k)
            .select("id", "name", "slug", "price", "is_published", "created_at"))


def product_dashboard(products: DataFrame, k: int = 5) -> DataFrame:
    """The catalog dashboard in one row: overall measures, the per-category
    summary and the recent products, over one snapshot."""
    by_count = (lambda a, b: F.when(a["count"] > b["count"], -1).when(a["count"] < b["count"], 1)
                .when(a["category"] < b["category"], -1).when(a["category"] > b["category"], 1).otherwise(0))
    cats = product_category_stats(products).agg(F.array_sort(
        F.collect_list(F.struct("count", "category", "avg_price", "total_stock")), by_count))
    recent = product_recent(products, k).agg(F.array_sort(
        F.collect_list(F.struct("created_at", "id", "name", "slug", "price", "is_published")), newest_first))
    return product_stats(products).select("*", cats.scalar().alias("categories"), recent.scalar().alias("recent"))


# Catalog changes --------------------------------------------------------------

def _product_value(name: str) -> Column:
    """A body field cast to its product column type."""
    return typed(field(name), PRODUCTS[name].dataType)


def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def decide_product_creates(products: DataFrame, api_requests: DataFrame) -> DataFrame:
    """Creation requests with their slug and the reasons that need no ordering:
    malformed body, missing name, or a slug some product holds at the start."""
    req = of_kind(api_requests, "product_create")
    slug = F.when(_nonempty(field("seo_slug")), field("seo_slug")).otherwise(product_slug(field("name")))
    taken = products.select(ci(F.col("slug")).alias("_ls")).distinct().withColumn("_taken", F.lit(True))
    r = req.withColumn("slug", slug).withColumn("_ls", ci(F.col("slug"))).join(taken, "_ls", "left")
    pre = (F.when(F.col("malformed"), F.lit("malformed_body"))
           .when(~_nonempty(field("name")), F.lit("missing_name"))
           .when(F.col("_taken").isNotNull(), F.lit("slug_taken")))
    return r.withColumn("_pre", pre)


def first_slug_claims(r: DataFrame) -> DataFrame:
    """Decides creation requests: of valid claims of a free slug the earliest wins."""
    r = r.withColumn("_cand", F.col("_pre").isNull())
    firsts = r.filter("_cand").groupBy("_ls").agg(F.min("seq").alias("_first_seq"))
    r = r.join(firsts, "_ls", "left").withColumn(
        "_first", F.when(F.col("_cand"), F.col("seq") == F.col("_first_seq")))
    reason = F.coalesce(F.col("_pre"), F.when(~F.col("_first"), F.lit("slug_taken")))
    return r.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def product_create(products: DataFrame, api_requests: DataFrame, with_tables: bool = False,
                   decided: DataFrame | None = None):
    """New products from creation requests; slug and SKU derived, taken slugs refused.

    ``decided`` may carry the requests already decided (columns of
    ``decide_product_creates`` plus ``reason`` and ``accepted``), for runs
    that settle slug claims together with renames.
    """
    if decided is None:
        r = first_slug_claims(decide_product_creates(products, api_requests))
    else:
        r = decided
    acc = with_new_ids(r.filter("accepted"), ["seq"], max_id(products))
    cat = field("category")
    prefix = F.when(_nonempty(cat), F.upper(F.substring(cat, 1, 3))).otherwise(F.lit("PRD"))
    sku = F.when(_nonempty(field("sku")), field("sku")).otherwise(
        F.format_string("%s-%06d", prefix, F.col("id") % 1000000))
    images = decode_list_lenient(field("gallery_images"))
    new = acc.select(
        "seq", "id", "slug", sku.alias("sku"),
        F.coalesce(_product_value("price"), F.lit(0)).cast(PRODUCTS["price"].dataType).alias("price"),
        F.coalesce(F.when(_nonempty(field("stock_status")), field("stock_status")), F.lit("in_stock"))
        .alias("stock_status"),
        F.coalesce(_product_value("is_published"), F.lit(False)).alias("is_published"),
        (~F.coalesce(_product_value("is_taxable") == F.lit(False), F.lit(False))).alias("is_taxable"),
        F.size(images).cast("int").alias("image_count"), "b", "received_at", images.alias("_images"))
    result = r.select("seq", "accepted", "reason").join(
        new.select("seq", "id", "slug", "sku", "price", "stock_status", "is_published", "is_taxable", "image_count"),
        "seq", "left")
    if not with_tables:
        return result
    cols = {}
    for f in PRODUCTS.fields:
        cols[f.name] = F.lit(None).cast(f.dataType)
        if f.name in field_names_of("product_create"):
            cols[f.name] = _product_value(f.name)
    cols.update({
        "id": F.col("id"), "slug": F.col("slug"), "sku": F.col("sku"), "price": F.col("price"),
        "stock_status": F.col("stock_status"), "is_published": F.col("is_published"),
        "is_taxable": F.col("is_taxable"),
        "stock_quantity": F.coalesce(_product_value("stock_quantity"), F.lit(0)).cast("int"),
        "tax_rate": F.coalesce(_product_value("tax_rate"), F.lit(0)).cast(PRODUCTS["tax_rate"].dataType),
        "weight_unit": F.coalesce(F.when(_nonempty(field("weight_unit")), field("weight_unit")), F.lit("kg")),
        "is_featured": F.coalesce(_product_value("is_featured"), F.lit(False)),
        "created_at": F.col("received_at"), "updated_at": F.col("received_at"),
    })
    new_products = new.select(*[cols[f.name].alias(f.name) for f in PRODUCTS.fields])
    images_rows = new.select(F.col("id").alias("product_id"), F.posexplode("_images").alias("sort_order", "image_url"))
    return result, {"products": products.unionByName(new_products),
                    "new_product_images": images_rows.withColumn("sort_order", F.col("sort_order").cast("int")),
                    "rejects": result.filter(~F.col("accepted")).select("seq", "reason")}


def field_names_of(kind: str) -> set[str]:
    from resinbook.sources.requests import BODY_SCHEMAS
    return set(BODY_SCHEMAS[kind].fieldNames())


def requested_slugs(products: DataFrame, api_requests: DataFrame) -> DataFrame:
    """Product patches with the slug they ask for, the product's opening slug
    and how many products held the requested slug at the start."""
    req = of_kind(api_requests, "product_patch")
    opening = products.select(F.col("id").alias("target_id"), F.col("slug").alias("_slug0"),
                              F.lit(True).alias("_known"))
    owners = products.groupBy(ci(F.col("slug")).alias("_ls")).agg(F.count(F.lit(1)).alias("_owners"))
    seo = field("seo_slug")
    new_slug = (F.when(_nonempty(seo), seo)
                .when(_nonempty(product_slug(field("name"))), product_slug(field("name"))))
    return (req.join(opening, "target_id", "left").withColumn("new_slug", new_slug)
            .withColumn("_ls", ci(F.col("new_slug"))).join(owners, "_ls", "left"))


def slug_held_by_other(owner: str, first_owner: str) -> Column:
    """Whether the requested slug belongs to another product: one that held it
    at the start or, for a slug free until then, the first to claim it."""
    own_opening = ci(F.col("_slug0")) == F.col("_ls")
    return F.coalesce(F.when(F.col("_owners").isNotNull(), ~own_opening | (F.col("_owners") > 1))
                      .otherwise(F.col(first_owner) != F.col(owner)), F.lit(False))


def decide_product_patches(products: DataFrame, api_requests: DataFrame) -> DataFrame:
    """Product patches with their decision and requested slug.

    A slug different from the product's current one is refused when another
    product held it in the opening snapshot or claimed it first in this run.
    """
    r = requested_slugs(products, api_requests)
    # Among valid claims of a slug nobody held at the start, the earliest wins.
    unheld = (F.col("_owners").isNull() & F.col("new_slug").isNotNull() & ~F.col("malformed")
              & F.col("_known").isNotNull())
    claimers = r.filter(unheld).groupBy("_ls").agg(F.min_by("target_id", "seq").alias("_claimer"))
    r = r.join(claimers, "_ls", "left")
    return settle_slug_claims(r.withColumn("_taken", slug_held_by_other("target_id", "_claimer")))


def settle_slug_claims(patches: DataFrame) -> DataFrame:
    """Decides patches whose slug may belong to another product (``_taken``).

    Such a slug is refused unless it is the product's current one.  That can
    only be an opening slug shared with other products, and only until the
    product's first accepted move to a slug of its own.
    """
    valid = ~F.col("malformed") & F.col("_known").isNotNull()
    moved = (patches.filter(valid & F.col("new_slug").isNotNull() & ~F.col("_taken"))
             .groupBy("target_id").agg(F.min("seq").alias("_moved")))
    unchanged = (F.col("new_slug") == F.col("_slug0")) & (F.col("_moved").isNull() | (F.col("seq") < F.col("_moved")))
    reason = (F.when(F.col("malformed"), F.lit("malformed_body"))
              .when(F.col("_known").isNull(), F.lit("unknown_product"))
              .when(F.col("_taken") & ~F.coalesce(unchanged, F.lit(False)), F.lit("slug_taken")))
    return (patches.join(moved, "target_id", "left").withColumn("reason", reason)
            .withColumn("accepted", F.col("reason").isNull()).drop("_moved"))


def _after(value: Column, accepted_has: Column, stored: Column, w) -> Column:
    """The value after each request: the last accepted write so far, else stored."""
    last = F.last(F.when(accepted_has, F.struct(value.alias("v"))), ignorenulls=True).over(w)
    return F.when(last.isNotNull(), last["v"]).otherwise(stored)


def product_update(products: DataFrame, api_requests: DataFrame, with_tables: bool = False):
    """Product patches in arrival order; per request the product's name, slug and price after it."""
    r = decide_product_patches(products, api_requests)
    stored = products.select(F.col("id").alias("target_id"), F.col("name").alias("_name0"),
                             F.col("price").alias("_price0"))
    r = r.join(stored, "target_id", "left")
    w = Window.partitionBy("target_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    acc = F.col("accepted")
    result = r.select(
        "seq", F.col("target_id").alias("product_id"), "accepted", "reason",
        _after(field("name"), acc & has_key("name"), F.col("_name0"), w).alias("name"),
        _after(F.col("new_slug"), acc & F.col("new_slug").isNotNull(), F.col("_slug0"), w).alias("slug"),
        _after(_product_value("price"), acc & has_key("price"), F.col("_price0"), w).alias("price"))
    if not with_tables:
        return result
    return result, {"products": apply_product_patches(products, r),
                    "rejects": result.filter(~F.col("accepted")).select("seq", "reason")}


def apply_product_patches(products: DataFrame, decided: DataFrame) -> DataFrame:
    """The products table after the accepted patches: last write wins per column."""
    patchable = [f.name for f in PRODUCTS.fields if f.name not in ("id", "created_at", "updated_at")]
    slug = (F.col("new_slug"), F.col("new_slug").isNotNull())
    return apply_patches(products, decided.filter("accepted"), PRODUCTS, patchable, {"slug": slug})


def product_replace_images(products: DataFrame, api_requests: DataFrame, with_tables: bool = False):
    """Image lists from accepted patches carrying gallery_images; the last one per product wins."""
    r = decide_product_patches(products, api_requests).filter(F.col("accepted") & has_key("gallery_images"))
    last = r.groupBy(F.col("target_id").alias("product_id")).agg(
        F.max_by(decode_list_lenient(field("gallery_images")), F.col("seq")).alias("urls"))
    result = last.select("product_id", F.array_join("urls", ",").alias("image_urls"),
                         F.size("urls").cast("int").alias("image_count"))
    if not with_tables:
        return result
    opening = products.select(F.col("id").alias("product_id"),
                              decode_list_lenient(F.col("gallery_images")).alias("urls"))
    kept = opening.join(last.select("product_id"), "product_id", "left_anti")
    images = kept.unionByName(last).select("product_id", F.posexplode("urls").alias("sort_order", "image_url"))
    return result, {"product_images": images.withColumn("sort_order", F.col("sort_order").cast("int"))}


BULK_ACTIONS = {"publish": "is_published", "feature": "is_featured", "stock_status": "stock_status"}


def decide_bulk(api_requests: DataFrame, kind: str, ids_field: str, actions: tuple[str, ...]) -> DataFrame:
    req = of_kind(api_requests, kind)
    ids = field(ids_field)
    reason = (F.when(F.col("malformed"), F.lit("malformed_body"))
              .when(ids.isNull() | (F.size(ids) == 0), F.lit("no_ids"))
              .when(~F.coalesce(field("action").isin(*actions), F.lit(False)), F.lit("invalid_action")))
    return req.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def bulk_final_state(table: DataFrame, decided: DataFrame, ids_field: str, columns: dict[str, str]) -> DataFrame:
    """Per row of ``table``: each column after the last accepted action before
    any delete, and whether a delete removed it."""
    acts = decided.filter("accepted").select(
        "seq", field("action").alias("action"), field("value").alias("value"),
        F.explode(F.array_distinct(field(ids_field))).alias("_id")).withColumn("id", F.col("_id").try_cast("long"))
    deleted = acts.filter(F.col("action") == "delete").groupBy("id").agg(F.min("seq").alias("_del"))
    acts = acts.join(deleted, "id", "left").filter(F.col("_del").isNull() | (F.col("seq") < F.col("_del")))
    aggs = [F.max_by(F.col("value"), F.when(F.col("action") == a, F.col("seq"))).alias(f"_v_{c}")
            for a, c in columns.items()]
    aggs += [F.max(F.when(F.col("action") == a, F.lit(1))).alias(f"_h_{c}") for a, c in columns.items()]
    last = acts.groupBy("id").agg(*aggs)
    out = table.join(last, "id", "left").join(deleted, "id", "left")
    sets = {}
    for a, c in columns.items():
        dtype = table.schema[c].dataType
        sets[c] = F.when(F.col(f"_h_{c}").isNotNull(), F.col(f"_v_{c}").try_cast(dtype)).otherwise(F.col(c))
    return out.withColumns(sets).withColumn("deleted", F.col("_del").isNotNull())


def product_bulk_update(products: DataFrame, api_requests: DataFrame, with_tables: bool = False):
    """Bulk publish, feature, stock-status and delete actions; one row per product after all of them."""
    decided = decide_bulk(api_requests, "product_bulk", "productIds", tuple(BULK_ACTIONS) + ("delete",))
    state = bulk_final_state(products, decided, "productIds", BULK_ACTIONS)
    result = state.select("id", "is_published", "is_featured", "stock_status", "deleted")
    if not with_tables:
        return result
    return result, {"products": state.filter(~F.col("deleted")).select(*products.columns),
                    "rejects": decided.filter(~F.col("accepted")).select("seq", "reason")}


def product_delete(products: DataFrame, api_requests: DataFrame, with_tables: bool = False):
    """Deletes products named by delete requests (their images go with them)."""
    req = api_requests.filter(F.col("kind") == "product_delete")
    r = first_claims(req, "id", "unknown_product", products)
    result = r.select("seq", F.col("target_id").alias("product_id"), "accepted", "reason")
    if not with_tables:
        return result
    gone = result.filter("accepted").select(F.col("product_id").alias("id"))
    return result, {"products": products.join(gone, "id", "left_anti")}
