"""Declared column names and types of the business tables.

Money is decimal(15,2), rates decimal(5,2) in percent, quantities
decimal(10,2); timestamps are UTC instants.  JSON columns hold JSON text.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)
RATE = T.DecimalType(5, 2)
QTY = T.DecimalType(10, 2)
SUM_MONEY = T.DecimalType(25, 2)

_TYPES = {
    "long": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "bool": T.BooleanType(),
    "date": T.DateType(),
    "ts": T.TimestampType(),
    "money": MONEY,
    "rate": RATE,
    "qty": QTY,
    "rating": T.DecimalType(3, 2),
}


def _struct(spec: str) -> T.StructType:
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


INVOICES = _struct(
    "id long, invoice_number string, quotation_id long, quotation_reference string, status string,"
    " payment_status string, customer_name string, customer_email string, customer_phone string,"
    " customer_company string, customer_address string, customer_tax_id string, issue_date date,"
    " due_date date, paid_date date, subtotal money, tax_rate rate, tax_amount money,"
    " discount_type string, discount_value money, discount_amount money, shipping_amount money,"
    " total money, amount_paid money, balance_due money, notes string, terms_conditions string,"
    " admin_notes string, created_by long, sent_at ts, viewed_at ts, created_at ts, updated_at ts")

INVOICE_ITEMS = _struct(
    "id long, invoice_id long, product_id long, quotation_item_id long, item_type string,"
    " item_name string, description string, quantity qty, unit string, unit_price money,"
    " discount_percent rate, discount_amount money, tax_rate rate, tax_amount money, total money,"
    " sort_order int")

INVOICE_PAYMENTS = _struct(
    "id long, invoice_id long, payment_date date, amount money, payment_method string,"
    " reference_number string, notes string, received_by long, created_at ts")

QUOTATIONS = _struct(
    "id long, quotation_id string, status string, customer_name string, customer_email string,"
    " customer_phone string, customer_company string, customer_project_name string,"
    " customer_delivery_address string, customer_notes string, subtotal money, vat money,"
    " total money, valid_until date, admin_notes string, viewed_at ts, converted_at ts,"
    " converted_to_invoice_id long, created_at ts")

QUOTATION_ITEMS = _struct(
    "id long, quotation_id long, product_id long, product_name string, description string,"
    " quantity qty, unit string, unit_price money, total money, is_service bool, category string")

QUOTATION_NOTIFICATIONS = _struct(
    "id long, quotation_id long, notification_type string, is_read bool, created_at ts")

PRODUCTS = _struct(
    "id long, name string, slug string, short_description string, description string,"
    " category string, price money, compare_at_price money, cost_per_item money, sku string,"
    " barcode string, stock_quantity int, stock_status string, image_url string,"
    " is_published bool, is_featured bool, is_taxable bool, tax_rate rate, weight qty,"
    " weight_unit string, dimensions string, features string, applications string,"
    " technical_specs string, gallery_images string, related_products string, variants string,"
    " seo_keywords string, meta_title string, meta_description string, meta_keywords string,"
    " rating rating, review_count long, created_at ts, updated_at ts")

PRODUCT_IMAGES = _struct("id long, product_id long, image_url string, sort_order int")

PROJECTS = _struct(
    "id long, title string, slug string, description string, short_description string,"
    " client_name string, client_industry string, client_website string, category string,"
    " subcategory string, location string, address string, city string, country string,"
    " featured_image string, video_url string, completion_date date, duration string,"
    " duration_days int, team_size string, surface_area string, project_value money,"
    " specs string, materials_used string, results string, testimonials string, awards string,"
    " sustainability_features string, tags string, team_members string, is_published bool,"
    " is_featured bool, seo_title string, seo_description string, seo_keywords string,"
    " created_at ts, updated_at ts")

PROJECT_IMAGES = _struct("id long, project_id long, image_url string, caption string, sort_order int, created_at ts")

GALLERY_ITEMS = _struct(
    "id long, title string, slug string, description string, type string, media_url string,"
    " thumbnail_url string, video_url string, video_duration string, category string,"
    " tags string, views long, likes_count long, downloads long, is_featured bool,"
    " is_published bool, project_id long, sort_order int, created_at ts, updated_at ts")

GALLERY_LIKES = _struct("gallery_id long, session_id string, ip string")

ADMIN_USERS = _struct(
    "id long, username string, name string, email string, role string, is_active bool,"
    " last_login ts, created_at ts, updated_at ts")

GALLERY_EVENTS = _struct(
    "seq long, event_ts ts, received_at ts, kind string, gallery_id long, slug string,"
    " session_id string, ip string")

API_REQUESTS = _struct(
    "seq long, received_at ts, kind string, target_id long, actor_id long, session_id string,"
    " client_ip string, body string")

REJECTS = _struct("seq long, reason string")

#: The business tables, in load order.
TABLES: dict[str, T.StructType] = {
    "invoices": INVOICES,
    "invoice_items": INVOICE_ITEMS,
    "invoice_payments": INVOICE_PAYMENTS,
    "quotations": QUOTATIONS,
    "quotation_items": QUOTATION_ITEMS,
    "quotation_notifications": QUOTATION_NOTIFICATIONS,
    "products": PRODUCTS,
    "projects": PROJECTS,
    "gallery_items": GALLERY_ITEMS,
    "admin_users": ADMIN_USERS,
    "gallery_events": GALLERY_EVENTS,
    "api_requests": API_REQUESTS,
}

#: Tables that belong to rows of another one and may be absent from a snapshot.
CHILD_TABLES = {"project_gallery_images": PROJECT_IMAGES}

#: Columns the projects migration adds, in the order it adds them.  The
#: migrated layout is the column order of ``PROJECTS``.
PROJECT_MIGRATION_COLUMNS = [
    "short_description", "client_industry", "subcategory", "duration", "duration_days",
    "surface_area", "project_value", "specs", "materials_used", "results", "testimonials",
    "awards", "sustainability_features", "tags", "team_members", "is_featured", "updated_at",
    "seo_title", "seo_description", "seo_keywords", "address", "city", "country", "video_url",
    "client_website", "team_size",
]
