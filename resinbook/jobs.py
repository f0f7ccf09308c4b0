"""Runnable jobs: each reads the tables it needs from a snapshot folder and
returns its result DataFrame.

``root`` is a folder holding one ``<table>.parquet`` per business table.  Jobs
that change data also write their new tables when given ``target``: a new run
folder is created under it and published only after every write succeeded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from resinbook.functions import json_cols
from resinbook.operators import accounts, customers, gallery, invoice_changes, invoices, maintenance, payments, products
from resinbook.operators import projects, quotations, related, resends, statements
from resinbook.plans import quote_to_cash
from resinbook.sources import requests as request_log
from resinbook.sources.sinks import write_tables
from resinbook.sources.schemas import PROJECTS
from resinbook.sources.tables import check_schema, load, optional_scan, table_path, table_scan
from resinbook.sources.tables import typed_snapshot_load as _typed_snapshot_load


def _finish(out, target: str | None) -> DataFrame:
    """Writes the tables of a (result, tables) pair when a target is given."""
    if target is None:
        return out
    result, tables = out
    write_tables(tables, target)
    return result


# Invoices and payments ----------------------------------------------------------------

def invoice_register(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Every invoice with its line count, days until due, derived status and display dates."""
    return invoices.invoice_register(*load(spark, root, "invoices", "invoice_items"), as_of)


def invoice_search(spark: SparkSession, root: str, status="pending", search="inter", customer=None,
                   start="2024-01-01", end="2024-06-30", as_of=None) -> DataFrame:
    """Invoices matching every given filter; a null filter is not applied."""
    return invoices.invoice_search(table_scan(spark, root, "invoices"), status, search, customer, start, end, as_of)


def invoice_overdue(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Invoices past due with a balance left, whatever the stored status except paid."""
    return invoices.invoice_overdue(table_scan(spark, root, "invoices"), as_of)


def invoice_documents(spark: SparkSession, root: str, as_of=None, ids: DataFrame | None = None) -> DataFrame:
    """Each invoice, or those named by ``ids``, as one document with its ordered lines and payments."""
    return invoices.invoice_documents(*load(spark, root, "invoices", "invoice_items", "invoice_payments"), as_of, ids)


def invoice_mark_viewed(spark: SparkSession, root: str) -> DataFrame:
    """viewed_at stays when set; otherwise it takes the earliest view request's time."""
    return invoices.invoice_mark_viewed(*load(spark, root, "invoices", "api_requests"))


def payment_history(spark: SparkSession, root: str, ids: DataFrame | None = None) -> DataFrame:
    """Payments of each invoice, or of those named by ``ids``, latest first, with display dates and their position."""
    return invoices.payment_history(table_scan(spark, root, "invoice_payments"), ids)


def invoice_open(spark: SparkSession, root: str, target: str | None = None, as_of=None, ids: DataFrame | None = None) -> DataFrame:
    """Invoices named by ``ids``, or by the log's view requests, as full documents stamped with their first view."""
    inv, items, pay, req = load(spark, root, "invoices", "invoice_items", "invoice_payments", "api_requests")
    if target is not None:
        write_tables({"invoices": invoices.stamp_first_views(inv, req)}, target)
    return invoices.invoice_open(inv, items, pay, req, as_of, ids)


def invoice_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Invoices whose stored figures disagree with their lines, their payments or each other."""
    return statements.invoice_reconciliation(*load(spark, root, "invoices", "invoice_items", "invoice_payments"))


def customer_statements(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's invoices and payments in date order with the running balance."""
    return statements.customer_statements(*load(spark, root, "invoices", "invoice_payments"))


def product_sales(spark: SparkSession, root: str) -> DataFrame:
    """What each product sold per month and unit."""
    return statements.product_sales(*load(spark, root, "invoices", "invoice_items", "products"))


def receivables_history(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Billed, received, outstanding and overdue at the end of every month."""
    return statements.receivables_history(*load(spark, root, "invoices", "invoice_payments"), as_of)


def customer_registry(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """One record per customer with current contact details, from all quotations and invoices."""
    quotes, inv = load(spark, root, "quotations", "invoices")
    return _finish(customers.customer_registry(quotes, inv, with_tables=target is not None), target)


def invoice_stats(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The invoice dashboard's fourteen overall measures in one row."""
    return invoices.invoice_stats(table_scan(spark, root, "invoices"), as_of)


def invoice_monthly(spark: SparkSession, root: str, as_of=None, months: int = 6) -> DataFrame:
    """Count and total per issue month from today minus ``months`` months on."""
    return invoices.invoice_monthly(table_scan(spark, root, "invoices"), as_of, months)


def top_customers(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Customers (name and email, ignoring case) ranked by the total of their paid invoices."""
    return invoices.top_customers(table_scan(spark, root, "invoices"), k)


def customer_balances(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Receivables per customer: invoices, amount billed, balance and the overdue part."""
    return invoices.customer_balances(table_scan(spark, root, "invoices"), as_of)


def receivables_dashboard(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The invoice dashboard in one row: the overall measures, the monthly volume and the top customers, all
    over one snapshot and one as_of."""
    return invoices.receivables_dashboard(table_scan(spark, root, "invoices"), as_of)


def payment_posting(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Payment requests applied per invoice in arrival order."""
    inv, pay, req = load(spark, root, "invoices", "invoice_payments", "api_requests")
    return _finish(payments.payment_posting(req, inv, pay, with_tables=target is not None), target)


def invoice_update(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Invoice patches in arrival order; refuses paid invoices and recomputes balance and payment status the
    way the billing screen does."""
    inv, req = load(spark, root, "invoices", "api_requests")
    return _finish(invoice_changes.invoice_update(inv, req, with_tables=target is not None), target)


def invoice_replace_items(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Replaces all lines of an invoice from accepted patches carrying an items list."""
    inv, items, req = load(spark, root, "invoices", "invoice_items", "api_requests")
    return _finish(invoice_changes.invoice_replace_items(inv, items, req, with_tables=target is not None), target)


def invoice_delete_drafts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Deletes draft invoices with their lines and payments; refuses others."""
    inv, items, pay, req = load(spark, root, "invoices", "invoice_items", "invoice_payments", "api_requests")
    return _finish(invoice_changes.invoice_delete_drafts(inv, items, pay, req, with_tables=target is not None), target)


def invoice_mark_sent(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The first send of a draft makes it pending with sent_at; later sends are refused."""
    inv, req = load(spark, root, "invoices", "api_requests")
    return _finish(invoice_changes.invoice_mark_sent(inv, req, with_tables=target is not None), target)


def invoice_mark_paid(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Settles invoices in full: records a payment of the remaining balance and marks them paid."""
    inv, pay, req = load(spark, root, "invoices", "invoice_payments", "api_requests")
    return _finish(invoice_changes.invoice_mark_paid(inv, pay, req, with_tables=target is not None), target)


def invoice_duplicate(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Copies invoices and their lines into new unpaid drafts issued on the request day."""
    inv, items, req = load(spark, root, "invoices", "invoice_items", "api_requests")
    return _finish(invoice_changes.invoice_duplicate(inv, items, req, with_tables=target is not None), target)


def billing_run(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Creates invoices from creation requests: priced, numbered, unpaid drafts (or the requested status) with
    their priced lines."""
    inv, items, req = load(spark, root, "invoices", "invoice_items", "api_requests")
    if target is None:
        return invoice_changes.billing_run(inv, items, req)
    result, tables = invoice_changes.billing_run(inv, items, req, with_tables=True)
    if target is not None:
        quotes = table_scan(spark, root, "quotations")
        tables = dict(tables)
        tables["quotations"] = invoice_changes.link_quotations(quotes, tables.pop("new_invoices"))
        write_tables(tables, target)
    return result


# Quotations -----------------------------------------------------------------------------

def quotation_register(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Every quotation with line and unread counts, days remaining, display dates and lines."""
    return quotations.quotation_register(
        *load(spark, root, "quotations", "quotation_items", "quotation_notifications"), as_of)


def quotation_search(spark: SparkSession, root: str, status="converted", search="ka", start="2024-03-01",
                     end="2024-03-31") -> DataFrame:
    """Quotations matching status, a LIKE search and an inclusive creation-date range."""
    return quotations.quotation_search(table_scan(spark, root, "quotations"), status, search, start, end)


def notification_feed(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The latest ``k`` notifications that name a quotation, with its reference, customer and total."""
    return quotations.notification_feed(*load(spark, root, "quotation_notifications", "quotations"), k)


def notification_unread_count(spark: SparkSession, root: str) -> DataFrame:
    """Unread notifications over the whole table (0 on empty input)."""
    return quotations.notification_unread_count(table_scan(spark, root, "quotation_notifications"))


def notification_mark_read(spark: SparkSession, root: str) -> DataFrame:
    """is_read after all read requests: one notification, or every one for a null target."""
    return quotations.notification_mark_read(*load(spark, root, "quotation_notifications", "api_requests"))


def quotation_set_notes(spark: SparkSession, root: str) -> DataFrame:
    """admin_notes from each quotation's highest-seq valid note request, else as stored."""
    return quotations.quotation_set_notes(*load(spark, root, "quotations", "api_requests"))


def quotation_open(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Views turn pending quotations viewed and add one 'viewed' notification per quotation that has none yet,
    whatever its status."""
    q, n, req = load(spark, root, "quotations", "quotation_notifications", "api_requests")
    return _finish(quotations.quotation_open(q, n, req, with_tables=target is not None), target)


def quotation_set_status(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Status changes in arrival order; each change to converted stamps the time and adds a notification."""
    q, n, req = load(spark, root, "quotations", "quotation_notifications", "api_requests")
    return _finish(quotations.quotation_set_status(q, n, req, with_tables=target is not None), target)


def quotation_delete(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Deletes quotations in any status with their lines and notifications."""
    q, i, n, req = load(spark, root, "quotations", "quotation_items", "quotation_notifications", "api_requests")
    return _finish(quotations.quotation_delete(q, i, n, req, with_tables=target is not None), target)


def quotation_intake(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Submitted carts become pending quotations valid for 30 days, with their lines and one unread 'new'
    notification; invalid carts are rejected."""
    q, i, n, req = load(spark, root, "quotations", "quotation_items", "quotation_notifications", "api_requests")
    return _finish(quotations.quotation_intake(req, q, target is not None, i, n), target)


def quotation_convert(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Converts quotations into draft invoices with their lines."""
    q, qi, inv, ii, n, req = load(spark, root, "quotations", "quotation_items", "invoices", "invoice_items",
                                  "quotation_notifications", "api_requests")
    return _finish(quote_to_cash.quotation_convert(q, qi, inv, req, ii, n, with_tables=target is not None), target)


def quotation_to_cash_trace(spark: SparkSession, root: str) -> DataFrame:
    """Each quotation with its invoice (the linked one, else the lowest citing it) and the count and sum of
    that invoice's payments."""
    return quote_to_cash.quotation_to_cash_trace(*load(spark, root, "quotations", "invoices", "invoice_payments"))


# Products ---------------------------------------------------------------------------------

def product_admin_list(spark: SparkSession, root: str) -> DataFrame:
    """All products, newest first, with distinct image counts and decoded JSON columns."""
    return products.product_admin_list(table_scan(spark, root, "products"))


def product_published(spark: SparkSession, root: str) -> DataFrame:
    """Sellable products, featured first and then newest, with features and applications as lists."""
    return products.product_published(table_scan(spark, root, "products"))


def product_featured(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """The ``k`` newest featured sellable products."""
    return products.product_featured(table_scan(spark, root, "products"), k)


def product_stats(spark: SparkSession, root: str) -> DataFrame:
    """Catalog-wide counts, price statistics and total inventory over all products."""
    return products.product_stats(table_scan(spark, root, "products"))


def product_category_stats(spark: SparkSession, root: str) -> DataFrame:
    """Published products per category (ignoring case): count, average price, total stock."""
    return products.product_category_stats(table_scan(spark, root, "products"))


def product_recent(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most recently created products, published or not."""
    return products.product_recent(table_scan(spark, root, "products"), k)


def product_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """The catalog dashboard in one row: overall measures, the per-category summary and the recent products,
    over one snapshot."""
    return products.product_dashboard(table_scan(spark, root, "products"))


def related_products(spark: SparkSession, root: str, target: str | None = None, k: int = 5) -> DataFrame:
    """For each product the ``k`` products most often invoiced together with it."""
    p, items = load(spark, root, "products", "invoice_items")
    return _finish(related.related_products(p, items, k, with_tables=target is not None), target)


def product_create(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """New products from creation requests; slug and SKU derived, taken slugs refused."""
    p, req = load(spark, root, "products", "api_requests")
    return _finish(products.product_create(p, req, with_tables=target is not None), target)


def product_update(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Product patches in arrival order; per request the product's name, slug and price after it."""
    p, req = load(spark, root, "products", "api_requests")
    return _finish(products.product_update(p, req, with_tables=target is not None), target)


def product_replace_images(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Image lists from accepted patches carrying gallery_images; the last one per product wins."""
    p, req = load(spark, root, "products", "api_requests")
    return _finish(products.product_replace_images(p, req, with_tables=target is not None), target)


def product_bulk_update(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Bulk publish, feature, stock-status and delete actions; one row per product after all of them."""
    p, req = load(spark, root, "products", "api_requests")
    return _finish(products.product_bulk_update(p, req, with_tables=target is not None), target)


def product_delete(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Deletes products named by delete requests (their images go with them)."""
    p, req = load(spark, root, "products", "api_requests")
    return _finish(products.product_delete(p, req, with_tables=target is not None), target)


def json_columns_decode(spark: SparkSession, root: str) -> DataFrame:
    """Types the JSON text columns of products (three lists and one map)."""
    return json_cols.json_columns_decode(table_scan(spark, root, "products"))


def json_columns_encode(spark: SparkSession, root: str) -> DataFrame:
    """Serialises the decoded product columns back to JSON text for export."""
    return json_cols.json_columns_encode(json_cols.json_columns_decode(table_scan(spark, root, "products")))


# Projects ----------------------------------------------------------------------------------

def project_published(spark: SparkSession, root: str) -> DataFrame:
    """Published projects with decoded specs and materials and display defaults."""
    return projects.project_published(table_scan(spark, root, "projects"))


def project_featured(spark: SparkSession, root: str, k: int = 6) -> DataFrame:
    """The ``k`` most recently completed published featured projects."""
    return projects.project_featured(table_scan(spark, root, "projects"), k)


def project_admin_list(spark: SparkSession, root: str) -> DataFrame:
    """Eight administrative columns of every project, newest first."""
    return projects.project_admin_list(table_scan(spark, root, "projects"))


def project_stats(spark: SparkSession, root: str) -> DataFrame:
    """Portfolio-wide counts, distinct categories and real value aggregates."""
    return projects.project_stats(table_scan(spark, root, "projects"))


def project_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Published projects per category (ignoring case), largest first."""
    return projects.project_category_counts(table_scan(spark, root, "projects"))


def project_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """The portfolio dashboard in one row: overall measures and per-category counts."""
    return projects.project_dashboard(table_scan(spark, root, "projects"))


def project_create(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """New projects; slug from the body or the title, lists default to '[]', flags to false."""
    p, req = load(spark, root, "projects", "api_requests")
    return _finish(projects.project_create(p, req, with_tables=target is not None), target)


def project_update(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Patches any column (lists stored as compact JSON text); the slug never changes."""
    p, req = load(spark, root, "projects", "api_requests")
    return _finish(projects.project_update(p, req, with_tables=target is not None), target)


def project_delete(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Deletes projects named by delete requests, with their own images; gallery items keep their project_id."""
    p, req = load(spark, root, "projects", "api_requests")
    images = optional_scan(spark, root, "project_gallery_images") if target is not None else None
    return _finish(projects.project_delete(p, req, with_tables=target is not None, images=images), target)


def projects_migration(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Brings projects to the migrated layout and backfills the migration's defaults."""
    stored = spark.read.parquet(table_path(root, "projects"))
    check_schema("projects", projects.schema_evolve(stored, cast=False).schema, PROJECTS)
    migrated = projects.projects_migration(stored)
    if target is not None:
        write_tables({"projects": migrated}, target)
    return migrated.select("id", "short_description", "is_featured", "specs", "materials_used", "results", "tags")


# Gallery -------------------------------------------------------------------------------------

def gallery_published(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The public feed: decoded tags, compact counts and age labels."""
    return gallery.gallery_published(table_scan(spark, root, "gallery_items"), as_of)


def gallery_featured(spark: SparkSession, root: str, as_of=None, k: int = 6) -> DataFrame:
    """The first ``k`` published featured items by position and recency, labelled as the feed."""
    return gallery.gallery_featured(table_scan(spark, root, "gallery_items"), as_of, k)


def gallery_categories(spark: SparkSession, root: str) -> DataFrame:
    """Published items per category with video and image counts, plus an 'All' row."""
    return gallery.gallery_categories(table_scan(spark, root, "gallery_items"))


def gallery_stats(spark: SparkSession, root: str) -> DataFrame:
    """Overall engagement measures over published items."""
    return gallery.gallery_stats(table_scan(spark, root, "gallery_items"))


def gallery_recent(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` newest published items."""
    return gallery.gallery_recent(table_scan(spark, root, "gallery_items"), k)


def gallery_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """The gallery dashboard in one row: engagement measures and the newest published items."""
    return gallery.gallery_dashboard(table_scan(spark, root, "gallery_items"))


def gallery_admin_list(spark: SparkSession, root: str) -> DataFrame:
    """All items, newest first, with project titles and actual like counts."""
    return gallery.gallery_admin_list(*load(spark, root, "gallery_items", "projects", "gallery_events"))


def engagement_rollup(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Views, downloads and like toggles folded into each item's counters."""
    items, events = load(spark, root, "gallery_items", "gallery_events")
    return _finish(gallery.engagement_rollup(items, events, with_tables=target is not None), target)


def gallery_engagement_daily(spark: SparkSession, root: str) -> DataFrame:
    """Each gallery item's views, viewers, downloads and likes per day."""
    return gallery.gallery_engagement_daily(*load(spark, root, "gallery_items", "gallery_events"))


def gallery_visits(spark: SparkSession, root: str, minutes: float = 30) -> DataFrame:
    """Each visitor's visits: where they began and what was viewed, liked and downloaded."""
    return gallery.gallery_visits(*load(spark, root, "gallery_items", "gallery_events"), minutes)


def gallery_create(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """New items; the slug always comes from the title and a taken slug is refused."""
    items, req = load(spark, root, "gallery_items", "api_requests")
    return _finish(gallery.gallery_create(items, req, with_tables=target is not None), target)


def gallery_update(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Patches any column; a new title rebuilds the slug, with no uniqueness check."""
    items, req = load(spark, root, "gallery_items", "api_requests")
    return _finish(gallery.gallery_update(items, req, with_tables=target is not None), target)


def gallery_bulk_update(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Bulk publish, feature and delete actions; one row per item after all of them."""
    items, req = load(spark, root, "gallery_items", "api_requests")
    return _finish(gallery.gallery_bulk_update(items, req, with_tables=target is not None), target)


def gallery_delete(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Deletes items named by delete requests, with their likes."""
    items, req = load(spark, root, "gallery_items", "api_requests")
    if target is None:
        return gallery.gallery_delete(items, req)
    likes = gallery.current_likes(items, table_scan(spark, root, "gallery_events"))
    return _finish(gallery.gallery_delete(items, req, likes, with_tables=True), target)


# Accounts ----------------------------------------------------------------------------------------

def user_directory(spark: SparkSession, root: str) -> DataFrame:
    """Accounts without credential data, newest first, optionally for given ids."""
    return accounts.user_directory(table_scan(spark, root, "admin_users"))


def user_last_login(spark: SparkSession, root: str) -> DataFrame:
    """last_login after login outcomes: the last applicable request decides; success stamps its time, anything
    else clears it."""
    return accounts.user_last_login(*load(spark, root, "admin_users", "api_requests"))


def user_import(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Accounts from registration requests, refusing missing or taken usernames."""
    users, req = load(spark, root, "admin_users", "api_requests")
    return _finish(accounts.user_import(users, req, with_tables=target is not None), target)


def user_apply_changes(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Account updates and deletions; per request the account's name, role and active flag after it."""
    users, req = load(spark, root, "admin_users", "api_requests")
    return _finish(accounts.user_apply_changes(users, req, with_tables=target is not None), target)


# Sources and maintenance ---------------------------------------------------------------------------

def request_log_ingest(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Validates every request row; one row per input row with ``valid`` and ``reason``."""
    req = table_scan(spark, root, "api_requests")
    if target is not None:
        request_log.ingest_and_publish(req, target)
    return request_log.request_log_ingest(req)


def resent_requests(spark: SparkSession, root: str, target: str | None = None, seconds: float = 10) -> DataFrame:
    """Requests that clients sent again; with a target, the log is written without them."""
    return _finish(resends.resent_requests(table_scan(spark, root, "api_requests"), seconds, with_tables=target is not None), target)


def typed_snapshot_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """All twelve business tables read with their declared types; one row count per table."""
    return _typed_snapshot_load(spark, root, target)


def foreign_key_check(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Child rows whose parent key is null (where not allowed) or names no parent row."""
    names = ["invoice_items", "invoice_payments", "quotation_items", "quotation_notifications", "gallery_items",
             "invoices", "quotations", "projects"]
    tables = dict(zip(names, load(spark, root, *names)))
    if target is not None:
        split = {}
        for child, key, parent, allow_null in maintenance.LINKS:
            kept, rejected = maintenance.split_by_parent(tables[child], key, tables[parent], allow_null)
            split[child] = kept
            split[f"{child}_rejected"] = rejected
        write_tables(split, target)
    return maintenance.foreign_key_check(tables)


# Streams ---------------------------------------------------------------------------------------------

def _stream_work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for a stream's checkpoint and output under the cluster's
    checkpoint folder; a local temporary folder only where none is configured."""
    import os
    import uuid

    from resinbook.session import ensure_checkpoint_dir
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, "streams", f"{name}-{uuid.uuid4().hex[:8]}")


def _table_source(name: str) -> str:
    """File name pattern of one table inside a snapshot folder."""
    return f"{name}.parquet"


def stream_gallery_counters(spark: SparkSession, root: str) -> DataFrame:
    """Running view and download counters per gallery item from the event stream."""
    from resinbook.streaming import jobs as streams
    return streams.stream_gallery_counters(spark, root,
                                           table_scan(spark, root, "gallery_items"),
                                           _stream_work_folder(spark, "gallery_counters"),
                                           _table_source("gallery_events"))


def stream_gallery_likes(spark: SparkSession, root: str) -> DataFrame:
    """Running like state per (item, visitor) and like totals per item from the event stream."""
    from resinbook.streaming import jobs as streams
    return streams.stream_gallery_likes(spark, root,
                                        table_scan(spark, root, "gallery_items"),
                                        _stream_work_folder(spark, "gallery_likes"), _table_source("gallery_events"))


def stream_payments(spark: SparkSession, root: str) -> DataFrame:
    """Each payment request decided against the live invoice balance as requests stream in."""
    from resinbook.streaming import jobs as streams
    return streams.stream_payments(spark, root, table_scan(spark, root, "invoices"),
                                   _stream_work_folder(spark, "payments"), _table_source("api_requests"))


def stream_quotation_notifications(spark: SparkSession, root: str) -> DataFrame:
    """Quotation lifecycle notifications emitted from the request stream, each once."""
    from resinbook.streaming import jobs as streams
    q, n = load(spark, root, "quotations", "quotation_notifications")
    return streams.stream_quotation_notifications(spark, root, q, n,
                                                  _stream_work_folder(spark, "quotation_notifications"),
                                                  _table_source("api_requests"))


# Change runs and the rejects report --------------------------------------------------------------------

def _change_run(spark: SparkSession, root: str, name: str, target: str | None) -> DataFrame:
    from resinbook.plans import change_runs
    tables = change_runs.load_area(spark, root, change_runs.AREA_TABLES[name])
    decisions, new_tables = getattr(change_runs, name)(tables, table_scan(spark, root, "api_requests"))
    if target is not None:
        write_tables(new_tables, target)
    return decisions


def invoice_change_run(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every invoice change request applied per invoice in arrival order."""
    return _change_run(spark, root, "invoice_change_run", target)


def quotation_change_run(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every quotation change request applied per quotation in arrival order."""
    return _change_run(spark, root, "quotation_change_run", target)


def catalog_change_run(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Product creations, patches, bulk actions and deletions in arrival order."""
    return _change_run(spark, root, "catalog_change_run", target)


def portfolio_change_run(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Project creations, patches and deletions in arrival order."""
    return _change_run(spark, root, "portfolio_change_run", target)


def gallery_change_run(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Gallery item creations, patches, bulk actions and deletions in arrival order."""
    return _change_run(spark, root, "gallery_change_run", target)


def account_change_run(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Staff registrations, updates, deletions and logins in arrival order."""
    return _change_run(spark, root, "account_change_run", target)


def order_to_cash_run(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Quotation, notification, invoice and payment requests in one arrival order, on tables that earlier ones left."""
    from resinbook.plans.order_run import order_to_cash_run as run
    names = ("quotations", "quotation_items", "quotation_notifications", "invoices", "invoice_items", "invoice_payments")
    decisions, tables = run({n: table_scan(spark, root, n) for n in names}, table_scan(spark, root, "api_requests"))
    if target is not None:
        write_tables(tables, target)
    return decisions


def request_rejects_report(spark: SparkSession, root: str) -> DataFrame:
    """Refused requests per (kind, reason) over the whole request log."""
    from resinbook.plans import change_runs
    tables = change_runs.load_area(spark, root, change_runs.ALL_TABLES)
    return change_runs.request_rejects_report(tables, table_scan(spark, root, "api_requests"))
