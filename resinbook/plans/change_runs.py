"""Change runs: every change request of an area applied to the opening
tables, and the report of refused requests over the whole request log.

A change run applies every change request of an area in arrival order and
returns one decision row per request (seq, kind, accepted, reason) with the
area's new tables.  Intermediate results that later steps reuse are
checkpointed into the cluster's checkpoint folder so plans stay short and a
lost executor recomputes one step, not the whole chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resinbook.operators import accounts, gallery, invoice_changes, payments, products, projects, quotations
from resinbook.session import materialize
from resinbook.sources import requests as request_log

DECISION_COLUMNS = ["seq", "kind", "accepted", "reason"]


def _cut(df: DataFrame) -> DataFrame:
    """Checkpoints an intermediate result that later steps reuse."""
    return materialize(df)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def invoice_change_run(tables: dict[str, DataFrame], api_requests: DataFrame) -> tuple[DataFrame, dict]:
    """Invoice views, patches, line replacement, sends, settlements, duplicates
    and deletions, applied per invoice in arrival order."""
    from resinbook.plans.invoice_run import invoice_change_run as run
    return run(tables, api_requests)


def quotation_change_run(tables: dict[str, DataFrame], api_requests: DataFrame) -> tuple[DataFrame, dict]:
    """Quotation views, status and note changes, conversions and deletions,
    applied per quotation in arrival order, then notification reads."""
    from resinbook.plans.quotation_run import quotation_change_run as run
    return run(tables, api_requests)


def _created(result: DataFrame, tables: dict, name: str) -> tuple[DataFrame, DataFrame]:
    """(new rows, their ids with the creating seq) of a creation job."""
    ids = _cut(result.filter("accepted").select("id", "seq"))
    return _cut(tables[name].join(ids.select("id"), "id", "left_semi")), ids


def _with_kind(result: DataFrame, kind: str) -> DataFrame:
    return result.select("seq", F.lit(kind).alias("kind"), "accepted", "reason")


def catalog_change_run(tables: dict[str, DataFrame], api_requests: DataFrame) -> tuple[DataFrame, dict]:
    """Product creations, patches, bulk actions and deletions in arrival order."""
    from resinbook.plans.row_runs import ordered_row_run
    from resinbook.plans.slug_claims import settle_catalog_slugs
    req, opening = api_requests, tables["products"]
    bulk = products.decide_bulk(req, "product_bulk", "productIds", tuple(products.BULK_ACTIONS) + ("delete",))
    deletes = req.filter(F.col("kind") == "product_delete")
    creates, patches = settle_catalog_slugs(opening, req, bulk, deletes)
    created_result, created_tables = products.product_create(opening, req, with_tables=True, decided=creates)
    rows, ids = _created(created_result, created_tables, "products")
    patchable = [f.name for f in products.PRODUCTS.fields if f.name not in ("id", "created_at", "updated_at")]
    decisions, table = ordered_row_run(
        opening, products.PRODUCTS, created_rows=rows, created_ids=ids, patches=patches, patch_columns=patchable,
        patch_overrides={"slug": (F.col("new_slug"), F.col("new_slug").isNotNull())},
        unknown_reason="unknown_product", bulk=bulk, bulk_ids_field="productIds",
        bulk_columns=products.BULK_ACTIONS, deletes=deletes)
    return _with_kind(_cut(created_result), "product_create").unionByName(decisions), {"products": table}


def portfolio_change_run(tables: dict[str, DataFrame], api_requests: DataFrame) -> tuple[DataFrame, dict]:
    """Project creations, patches and deletions in arrival order."""
    from resinbook.plans.row_runs import ordered_row_run
    req, opening = api_requests, tables["projects"]
    created_result, created_tables = projects.project_create(opening, req, with_tables=True)
    rows, ids = _created(created_result, created_tables, "projects")
    patches = request_log.of_kind(req, "project_patch").withColumn("pre_reason", F.lit(None).cast("string"))
    decisions, table = ordered_row_run(
        opening, projects.PROJECTS, created_rows=rows, created_ids=ids, patches=patches,
        patch_columns=projects.PATCHABLE, patch_overrides={}, unknown_reason="unknown_project", bulk=None,
        bulk_ids_field=None, bulk_columns={}, deletes=req.filter(F.col("kind") == "project_delete"))
    return _with_kind(_cut(created_result), "project_create").unionByName(decisions), {"projects": table}


def gallery_change_run(tables: dict[str, DataFrame], api_requests: DataFrame) -> tuple[DataFrame, dict]:
    """Gallery item creations, patches, bulk actions and deletions in arrival order."""
    from resinbook.functions.text import product_slug
    from resinbook.plans.row_runs import ordered_row_run
    from resinbook.sources.requests import field, has_key
    req, opening = api_requests, tables["gallery_items"]
    created_result, created_tables = gallery.gallery_create(opening, req, with_tables=True)
    rows, ids = _created(created_result, created_tables, "gallery_items")
    patches = request_log.of_kind(req, "gallery_patch").withColumn("pre_reason", F.lit(None).cast("string"))
    bulk = products.decide_bulk(req, "gallery_bulk", "itemIds", tuple(gallery.GALLERY_BULK_ACTIONS) + ("delete",))
    decisions, table = ordered_row_run(
        opening, gallery.GALLERY_ITEMS, created_rows=rows, created_ids=ids, patches=patches,
        patch_columns=gallery.PATCHABLE,
        patch_overrides={"slug": (product_slug(field("title")), has_key("title"))},
        unknown_reason="unknown_item", bulk=bulk, bulk_ids_field="itemIds",
        bulk_columns=gallery.GALLERY_BULK_ACTIONS, deletes=req.filter(F.col("kind") == "gallery_delete"))
    return _with_kind(_cut(created_result), "gallery_create").unionByName(decisions), {"gallery_items": table}


def account_change_run(tables: dict[str, DataFrame], api_requests: DataFrame) -> tuple[DataFrame, dict]:
    """Staff registrations, updates, deletions and login outcomes in arrival order."""
    from resinbook.plans.account_run import account_change_run as run
    return run(tables, api_requests)


def request_rejects_report(tables: dict[str, DataFrame], api_requests: DataFrame) -> DataFrame:
    """Refused requests per (kind, reason) over the whole request log.

    The decisions come from the ingest check and from every change job that
    refuses requests, each on its own over the opening tables, so a request
    counts once per reason however many jobs refuse it for it.  Only what
    decides is run: no ids, prices or counts.  Line replacements are refused as
    the patches that carry them.
    """
    t, req = tables, api_requests
    results = [
        payments.payment_posting(req, t["invoices"]),
        request_log.of_kind(req, "invoice_create").filter("malformed").withColumn("reason", F.lit("malformed_body")),
        quotations.decide_intake(req),
        invoice_changes.invoice_update(t["invoices"], req),
        invoice_changes.invoice_delete_drafts(t["invoices"], t["invoice_items"], t["invoice_payments"], req),
        invoice_changes.invoice_mark_sent(t["invoices"], req),
        invoice_changes.invoice_mark_paid(t["invoices"], t["invoice_payments"], req),
        quotations.unknown_targets(t["invoices"], req, "invoice_duplicate", "unknown_invoice"),
        quotations.unknown_targets(t["quotations"], req, "quotation_convert", "unknown_quotation"),
        quotations.quotation_set_status(t["quotations"], t["quotation_notifications"], req),
        quotations.quotation_delete(t["quotations"], t["quotation_items"], t["quotation_notifications"], req),
        products.first_slug_claims(products.decide_product_creates(t["products"], req)),
        products.product_update(t["products"], req),
        products.decide_bulk(req, "product_bulk", "productIds", tuple(products.BULK_ACTIONS) + ("delete",)),
        products.product_delete(t["products"], req),
        projects.decide_project_creates(req),
        projects.decide_project_patches(t["projects"], req),
        projects.project_delete(t["projects"], req),
        gallery.decide_gallery_creates(t["gallery_items"], req),
        gallery.decide_gallery_patches(t["gallery_items"], req),
        products.decide_bulk(req, "gallery_bulk", "itemIds", tuple(gallery.GALLERY_BULK_ACTIONS) + ("delete",)),
        gallery.gallery_delete(t["gallery_items"], req),
        accounts.decide_user_import(t["admin_users"], req),
        accounts.decide_user_changes(t["admin_users"], req),
    ]
    refused = [r.filter(F.col("reason").isNotNull()).select("seq", "reason") for r in results]
    ingest = request_log.request_log_ingest(req).filter(~F.col("valid")).select("seq", "reason")
    kinds = req.select("seq", "kind")
    return (_union([ingest] + refused).distinct().join(kinds, "seq")
            .groupBy("kind", "reason").agg(F.count(F.lit(1)).alias("count"), F.min("seq").alias("first_seq")))


AREA_TABLES = {
    "invoice_change_run": ["invoices", "invoice_items", "invoice_payments"],
    "quotation_change_run": ["quotations", "quotation_items", "quotation_notifications", "invoices",
                             "invoice_items"],
    "catalog_change_run": ["products"],
    "portfolio_change_run": ["projects"],
    "gallery_change_run": ["gallery_items"],
    "account_change_run": ["admin_users"],
}

ALL_TABLES = ["invoices", "invoice_items", "invoice_payments", "quotations", "quotation_items",
              "quotation_notifications", "products", "projects", "gallery_items", "admin_users"]


def load_area(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    from resinbook.sources.tables import table_scan
    return {n: table_scan(spark, root, n) for n in names}
