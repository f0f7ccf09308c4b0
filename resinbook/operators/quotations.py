"""Quotations, their lines and lifecycle notifications."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resinbook.functions.display import fmt_date, fmt_utc_day, fmt_utc_minute, utc_date
from resinbook.functions.ids import max_id, with_new_ids
from resinbook.functions.text import ci
from resinbook.operators.invoices import days_until, first_views, nest_children
from resinbook.session import materialize
from resinbook.sources.requests import field, of_kind, typed
from resinbook.sources.schemas import MONEY, QTY

STATUSES = ("pending", "viewed", "processing", "converted", "expired", "cancelled")
ITEM_FIELDS = ["id", "product_name", "quantity", "unit_price", "total"]


def _items_by_quotation(items: DataFrame) -> DataFrame:
    return nest_children(items, "quotation_id", [F.col("id")], ITEM_FIELDS, "items")


def quotation_track(quotations: DataFrame, items: DataFrame, refs: DataFrame, as_of=None) -> DataFrame:
    """Quotations by public reference (column ``key``, ignoring case); colliding
    references resolve to the lowest id; unknown keys give no row."""
    k = refs.select("key").distinct()
    wanted = quotations.join(k.select(ci(F.col("key")).alias("_w")), ci(F.col("quotation_id")) == F.col("_w"), "left_semi")
    best = (wanted.groupBy(ci(F.col("quotation_id")).alias("_k"))
            .agg(F.min_by(F.struct("id", "status", "created_at", "valid_until"), F.col("id")).alias("q")))
    matched = k.join(best, ci(k.key) == best._k).select("key", "q.*")
    own_items = items.join(matched.select(F.col("id").alias("quotation_id")), "quotation_id", "left_semi")
    lines = _items_by_quotation(own_items).withColumnRenamed("quotation_id", "id")
    out = matched.join(lines, "id", "left")
    return out.select(
        "key", "id", "status", fmt_utc_day(F.col("created_at")).alias("date"),
        fmt_date(F.col("valid_until")).alias("valid_until_formatted"),
        days_until(F.col("valid_until"), as_of).alias("days_remaining"),
        F.coalesce("items", F.array().cast(out.schema["items"].dataType)).alias("items"))


def quotation_register(quotations: DataFrame, items: DataFrame, notifications: DataFrame, as_of=None) -> DataFrame:
    """Every quotation with line and unread counts, days remaining, display dates and lines."""
    lines = items.groupBy("quotation_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.array_sort(F.collect_list(F.struct(*[F.col(f) for f in ITEM_FIELDS]))).alias("items"))
    unread = (notifications.filter(~F.col("is_read")).groupBy("quotation_id")
              .agg(F.count(F.lit(1)).alias("unread_count")))
    out = (quotations.join(lines.withColumnRenamed("quotation_id", "id"), "id", "left")
           .join(unread.withColumnRenamed("quotation_id", "id"), "id", "left"))
    return (out.select(
        "id", "quotation_id",
        F.coalesce("item_count", F.lit(0)).cast("long").alias("item_count"),
        F.coalesce("unread_count", F.lit(0)).cast("long").alias("unread_count"),
        days_until(F.col("valid_until"), as_of).alias("days_remaining"),
        fmt_utc_minute(F.col("created_at")).alias("formatted_date"),
        fmt_date(F.col("valid_until")).alias("valid_until_formatted"),
        F.coalesce("items", F.array().cast(out.schema["items"].dataType)).alias("items"),
        "created_at")
        .orderBy(F.col("created_at").desc(), F.col("id").asc()).drop("created_at"))


def quotation_search(quotations: DataFrame, status: str | None = "converted", search: str | None = "ka",
                     start="2024-03-01", end="2024-03-31") -> DataFrame:
    """Quotations matching status, a LIKE search and an inclusive creation-date range."""
    cond = F.lit(True)
    if status is not None and status != "all":
        cond = cond & (ci(F.col("status")) == status.lower())
    if search is not None:
        p = f"%{search}%"
        cond = cond & (F.col("quotation_id").ilike(p) | F.col("customer_name").ilike(p)
                       | F.col("customer_email").ilike(p) | F.col("customer_company").ilike(p))
    # Bounds on the stored column let the scan skip row groups.
    if start is not None:
        cond = cond & (F.col("created_at") >= F.lit(f"{start} 00:00:00+00:00").cast("timestamp"))
    if end is not None:
        following = date.fromisoformat(str(end)) + timedelta(days=1)
        cond = cond & (F.col("created_at") < F.lit(f"{following} 00:00:00+00:00").cast("timestamp"))
    return quotations.filter(cond).select("id", "quotation_id", "status", "customer_name", "created_at")


def notification_feed(notifications: DataFrame, quotations: DataFrame, k: int = 50) -> DataFrame:
    """The latest ``k`` notifications that name a quotation, with its reference, customer and total."""
    q = quotations.select(F.col("id").alias("quotation_pk"), F.col("quotation_id").alias("quotation_ref"),
                          "customer_name", "total")
    joined = notifications.join(q, notifications.quotation_id == q.quotation_pk)
    return (joined.orderBy(F.col("created_at").desc(), F.col("id").asc()).limit(k)
            .select("id", "notification_type", "is_read", "created_at", "quotation_pk",
                    F.col("quotation_ref").alias("quotation_id"), "customer_name", "total",
                    fmt_utc_minute(F.col("created_at")).alias("formatted_date")))


def notification_unread_count(notifications: DataFrame) -> DataFrame:
    """Unread notifications over the whole table (0 on empty input)."""
    return notifications.agg(F.count(F.when(~F.col("is_read"), F.lit(1))).alias("count"))


def notification_mark_read(notifications: DataFrame, api_requests: DataFrame) -> DataFrame:
    """is_read after all read requests: one notification, or every one for a null target."""
    reads = api_requests.filter(F.col("kind") == "notification_read")
    read_all = reads.agg(F.count_if(F.col("target_id").isNull()) > 0).scalar()
    targets = reads.filter(F.col("target_id").isNotNull()).select(F.col("target_id").alias("id")).distinct() \
        .withColumn("_hit", F.lit(True))
    return (notifications.join(targets, "id", "left")
            .select("id", (F.col("is_read") | F.coalesce("_hit", F.lit(False)) | read_all).alias("is_read")))


def quotation_set_notes(quotations: DataFrame, api_requests: DataFrame) -> DataFrame:
    """admin_notes from each quotation's highest-seq valid note request, else as stored."""
    req = of_kind(api_requests, "quotation_notes").filter(~F.col("malformed"))
    last = (req.groupBy("target_id")
            .agg(F.max_by(field("admin_notes"), F.col("seq")).alias("_notes"), F.lit(True).alias("_hit")))
    out = quotations.join(last, quotations.id == last.target_id, "left")
    return out.select("id", F.when(F.col("_hit").isNotNull(), F.col("_notes"))
                      .otherwise(F.col("admin_notes")).alias("admin_notes"))


def _new_notifications(rows: DataFrame, base_id: int) -> DataFrame:
    """Notification rows (seq, quotation_id, notification_type, created_at) with new ids by seq."""
    return with_new_ids(rows, ["seq", "notification_type"], base_id).select(
        "id", "quotation_id", "notification_type", F.lit(False).alias("is_read"), "created_at")


def quotation_open(quotations: DataFrame, notifications: DataFrame, api_requests: DataFrame,
                   with_tables: bool = False):
    """Views turn pending quotations viewed and add one 'viewed' notification per
    quotation that has none yet, whatever its status."""
    views = first_views(api_requests, "quotation_view")
    has_viewed = (notifications.filter(F.col("notification_type") == "viewed")
                  .select(F.col("quotation_id").alias("target_id")).distinct().withColumn("_had", F.lit(True)))
    seen = quotations.join(views, quotations.id == views.target_id).join(has_viewed, "target_id", "left")
    pending = F.col("status") == "pending"
    result = seen.select(
        "id",
        F.when(pending, F.lit("viewed")).otherwise(F.col("status")).alias("status"),
        F.when(pending, F.col("first_view")).otherwise(F.col("viewed_at")).alias("viewed_at"),
        F.col("_had").isNull().alias("notification_added"),
        "first_view", "first_seq")
    if not with_tables:
        return result.drop("first_view", "first_seq")
    changed = result.select("id", F.col("status").alias("_st"), F.col("viewed_at").alias("_va"))
    new_q = (quotations.join(changed, "id", "left")
             .withColumn("status", F.coalesce("_st", "status"))
             .withColumn("viewed_at", F.when(F.col("_st").isNotNull(), F.col("_va")).otherwise(F.col("viewed_at")))
             .drop("_st", "_va"))
    added = result.filter("notification_added").select(
        F.col("id").alias("quotation_id"), F.lit("viewed").alias("notification_type"),
        F.col("first_view").alias("created_at"), F.col("first_seq").alias("seq"))
    new_n = notifications.unionByName(_new_notifications(added, max_id(notifications)))
    return result.drop("first_view", "first_seq"), {"quotations": new_q, "quotation_notifications": new_n}


def quotation_set_status(quotations: DataFrame, notifications: DataFrame, api_requests: DataFrame,
                         with_tables: bool = False):
    """Status changes in arrival order; each change to converted stamps the time
    and adds a notification."""
    req = of_kind(api_requests, "quotation_status")
    q = quotations.select(F.col("id").alias("target_id"), F.col("status").alias("_st0"),
                          F.col("converted_at").alias("_ca0"), F.lit(True).alias("_known"))
    new_status = field("status")
    reason = (F.when(F.col("malformed"), F.lit("malformed_body"))
              .when(F.col("_known").isNull(), F.lit("unknown_quotation"))
              .when(~F.coalesce(new_status.isin(*STATUSES), F.lit(False)), F.lit("invalid_status")))
    r = req.join(q, "target_id", "left").withColumn("reason", reason) \
        .withColumn("accepted", F.col("reason").isNull())
    w = (Window.partitionBy("target_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    acc_status = F.when(F.col("accepted"), new_status)
    conv = F.col("accepted") & (new_status == "converted")
    r = r.withColumn("status", F.coalesce(F.last(acc_status, ignorenulls=True).over(w), F.col("_st0"))) \
         .withColumn("converted_at", F.coalesce(F.last(F.when(conv, F.col("received_at")), ignorenulls=True).over(w),
                                                F.col("_ca0"))) \
         .withColumn("notification_added", conv)
    result = r.select(F.col("seq"), F.col("target_id").alias("quotation_pk"), "accepted", "reason",
                      F.when(F.col("_known").isNotNull(), F.col("status")).alias("status"),
                      F.when(F.col("_known").isNotNull(), F.col("converted_at")).alias("converted_at"),
                      "notification_added")
    if not with_tables:
        return result
    final = (result.filter("accepted").groupBy("quotation_pk")
             .agg(F.max_by(F.struct("status", "converted_at"), F.col("seq")).alias("f")))
    new_q = (quotations.join(final, quotations.id == final.quotation_pk, "left")
             .withColumn("status", F.coalesce("f.status", "status"))
             .withColumn("converted_at", F.coalesce("f.converted_at", "converted_at"))
             .drop("f", "quotation_pk"))
    added = r.filter("notification_added").select(
        "seq", F.col("target_id").alias("quotation_id"), F.lit("converted").alias("notification_type"),
        F.col("received_at").alias("created_at"))
    new_n = notifications.unionByName(_new_notifications(added, max_id(notifications)))
    return result, {"quotations": new_q, "quotation_notifications": new_n,
                    "rejects": result.filter(~F.col("accepted")).select("seq", "reason")}


def first_claims(req: DataFrame, key: str, reason: str, exists: DataFrame) -> DataFrame:
    """Delete-style requests on ``key``: the first request for an existing row is
    accepted, later ones find the row gone; unknown rows are rejected."""
    known = exists.select(F.col(key).alias("target_id")).distinct().withColumn("_known", F.lit(True))
    first = req.groupBy("target_id").agg(F.min("seq").alias("_first"))
    r = req.join(known, "target_id", "left").join(first, "target_id", "left")
    accepted = F.col("_known").isNotNull() & (F.col("seq") == F.col("_first"))
    return r.withColumn("accepted", accepted) \
        .withColumn("reason", F.when(~accepted, F.lit(reason))).drop("_first", "_known")


def quotation_delete(quotations: DataFrame, items: DataFrame, notifications: DataFrame,
                     api_requests: DataFrame, with_tables: bool = False):
    """Deletes quotations in any status with their lines and notifications."""
    req = api_requests.filter(F.col("kind") == "quotation_delete")
    r = first_claims(req, "id", "unknown_quotation", quotations)
    item_counts = items.groupBy(F.col("quotation_id").alias("target_id")).agg(F.count(F.lit(1)).alias("_i"))
    note_counts = notifications.groupBy(F.col("quotation_id").alias("target_id")).agg(F.count(F.lit(1)).alias("_n"))
    out = r.join(item_counts, "target_id", "left").join(note_counts, "target_id", "left")
    result = out.select(
        "seq", F.col("target_id").alias("quotation_pk"), "accepted", "reason",
        F.when(F.col("accepted"), F.coalesce("_i", F.lit(0))).cast("long").alias("items_removed"),
        F.when(F.col("accepted"), F.coalesce("_n", F.lit(0))).cast("long").alias("notifications_removed"))
    if not with_tables:
        return result
    gone = result.filter("accepted").select(F.col("quotation_pk").alias("_gone"))
    return result, {
        "quotations": quotations.join(gone, quotations.id == gone._gone, "left_anti"),
        "quotation_items": items.join(gone, items.quotation_id == gone._gone, "left_anti"),
        "quotation_notifications": notifications.join(gone, notifications.quotation_id == gone._gone, "left_anti"),
    }


def unknown_targets(table: DataFrame, api_requests: DataFrame, kind: str, reason: str) -> DataFrame:
    """Requests of ``kind`` refused because the row of ``table`` that they name does not exist."""
    req = api_requests.filter(F.col("kind") == kind).select("seq", "target_id")
    return (req.join(table.select(F.col("id").alias("target_id")), "target_id", "left_anti")
            .select("seq", F.lit(reason).alias("reason")))


def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def decide_intake(api_requests: DataFrame) -> DataFrame:
    """Submitted carts with the reason that refuses them, if any."""
    req = of_kind(api_requests, "quotation_submit")
    cust = field("customer")
    items = field("items")
    reason = (F.when(F.col("malformed"), F.lit("malformed_body"))
              .when(~_nonempty(cust["name"]) | ~_nonempty(cust["email"]), F.lit("missing_customer"))
              .when(items.isNull() | (F.size(items) == 0), F.lit("no_items")))
    r = req.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    return r


def quotation_intake(api_requests: DataFrame, quotations: DataFrame, with_tables: bool = False,
                     quotation_items: DataFrame | None = None, notifications: DataFrame | None = None):
    """Submitted carts become pending quotations valid for 30 days, with their
    lines and one unread 'new' notification; invalid carts are rejected."""
    r = decide_intake(api_requests)
    if with_tables:  # bodies are parsed once for all tables
        r = materialize(r.select("seq", "received_at", "accepted", "reason", "b"))
    cust, items = field("customer"), field("items")
    # Only the header fields travel through the id assignment; the cart's
    # items are joined back by seq when the new tables are built.
    slim = r.filter("accepted").select(
        "seq", "received_at", cust["name"].alias("customer_name"), cust["email"].alias("customer_email"),
        F.size(items).cast("int").alias("item_count"),
        typed(field("subtotal"), MONEY).alias("subtotal"), typed(field("vat"), MONEY).alias("vat"),
        typed(field("total"), MONEY).alias("total"))
    acc = with_new_ids(slim, ["seq"], max_id(quotations)).select(
        "*", F.format_string("QUO-%09d", F.col("id")).alias("quotation_id"),
        F.col("received_at").alias("created_at"),
        F.date_add(utc_date(F.col("received_at")), 30).alias("valid_until"))
    if with_tables:  # header, lines, notification and result name the same ids
        acc = materialize(acc)
    result = (r.select("seq", "accepted", "reason").join(acc.drop("received_at"), "seq", "left")
              .select("seq", "accepted", "reason", "id", "quotation_id", "customer_name", "customer_email",
                      "item_count", "subtotal", "vat", "total", "created_at", "valid_until"))
    if not with_tables:
        return result
    acc = acc.join(r.select("seq", "b"), "seq")
    new_q = acc.select(
        "id", "quotation_id", F.lit("pending").alias("status"), "customer_name", "customer_email",
        cust["phone"].alias("customer_phone"), cust["company"].alias("customer_company"),
        cust["projectName"].alias("customer_project_name"),
        cust["deliveryAddress"].alias("customer_delivery_address"), cust["notes"].alias("customer_notes"),
        "subtotal", "vat", "total", "valid_until", F.lit(None).cast("string").alias("admin_notes"),
        F.lit(None).cast("timestamp").alias("viewed_at"), F.lit(None).cast("timestamp").alias("converted_at"),
        F.lit(None).cast("long").alias("converted_to_invoice_id"), "created_at")
    lines = acc.select("seq", F.col("id").alias("quotation_id"), F.posexplode(items).alias("pos", "it"))
    lines = with_new_ids(lines, ["seq", "pos"], max_id(quotation_items), out="line_id").select(
        F.col("line_id").alias("id"), "quotation_id", typed(F.col("it.id"), "long").alias("product_id"),
        F.col("it.name").alias("product_name"), F.col("it.description").alias("description"),
        typed(F.col("it.quantity"), QTY).alias("quantity"), F.col("it.unit").alias("unit"),
        typed(F.col("it.price"), MONEY).alias("unit_price"), typed(F.col("it.total"), MONEY).alias("total"),
        typed(F.col("it.isService"), "boolean").alias("is_service"), F.col("it.category").alias("category"))
    new_n = acc.select("seq", F.col("id").alias("quotation_id"), F.lit("new").alias("notification_type"),
                       "created_at")
    return result, {
        "quotations": quotations.unionByName(new_q),
        "quotation_items": quotation_items.unionByName(lines),
        "quotation_notifications": notifications.unionByName(_new_notifications(new_n, max_id(notifications))),
        "rejects": result.filter(~F.col("accepted")).select("seq", "reason"),
    }
