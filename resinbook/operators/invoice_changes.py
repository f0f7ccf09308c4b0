"""Invoice change jobs: billing runs, patches, line replacement, sending,
settling, duplicating and deleting drafts.

Each job takes the opening tables and a request table and returns one row per
request (accepted, reason, state after it) plus, on demand, the new tables.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from resinbook.functions.display import utc_date
from resinbook.functions.ids import max_id, with_new_ids
from resinbook.operators.changes import apply_patches
from resinbook.operators.fold import fold_by_key
from resinbook.operators.payments import missing
from resinbook.session import materialize
from resinbook.sources.requests import field, has_key, of_kind, typed
from resinbook.sources.schemas import INVOICES, MONEY, QTY, RATE, SUM_MONEY

#: Header fields a patch may store.
PATCH_FIELDS = ("status", "customer_name", "customer_email", "customer_phone", "customer_company",
                "customer_address", "customer_tax_id", "issue_date", "due_date", "subtotal", "tax_rate",
                "tax_amount", "discount_type", "discount_value", "discount_amount", "shipping_amount", "total",
                "notes", "terms_conditions", "admin_notes")
#: Prices and quantities as sent; each stored column is rounded once.
EXACT = T.DecimalType(18, 4)
DEFAULT_TAX_RATE = 16
DEFAULT_TERMS_DAYS = 30


def invoice_number(year: Column, id_col: Column, prefix: str = "INV-") -> Column:
    """Prefix, year and the id zero-padded to at least nine digits."""
    return F.format_string(f"{prefix}%d%09d", year, id_col)


def money(c: Column) -> Column:
    """Exact decimal rounded half-up to cents; null beyond the type's range."""
    return F.round(c, 2).try_cast(MONEY)


def falsy_to_null(c: Column) -> Column:
    """Null for the falsy numbers (null or zero)."""
    return F.when(c != 0, c)


# Patches ------------------------------------------------------------------------

PATCH_FOLD_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("invoice_id", T.LongType()),
    T.StructField("accepted", T.BooleanType()), T.StructField("reason", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("payment_status", T.StringType()),
    T.StructField("total", MONEY), T.StructField("amount_paid", MONEY), T.StructField("balance_due", MONEY),
    T.StructField("paid_date", T.DateType()), T.StructField("tax_rate_before", RATE),
])


def patch_requests(api_requests: DataFrame, invoices: DataFrame) -> DataFrame:
    req = of_kind(api_requests, "invoice_patch")
    inv = invoices.select(F.col("id").alias("target_id"), "status", "payment_status", "total", "amount_paid",
                          "balance_due", "paid_date", "tax_rate", F.lit(True).alias("_known"))
    return req.join(inv, "target_id", "left").select(
        "seq", F.col("target_id").alias("invoice_id"), "received_at", "keys", "b", "malformed",
        F.col("_known").isNotNull().alias("known"), "status", "payment_status", "total", "amount_paid",
        "balance_due", "paid_date", "tax_rate",
        has_key("status").alias("has_status"), field("status").alias("new_status"),
        has_key("total").alias("has_total"), typed(field("total"), MONEY).alias("new_total"),
        has_key("amount_paid").alias("has_paid"), typed(field("amount_paid"), MONEY).alias("body_paid"),
        has_key("tax_rate").alias("has_rate"), typed(field("tax_rate"), RATE).alias("new_rate"),
        # A body that cannot be parsed carries items when its text shows the key.
        (has_key("items") | (F.col("malformed") & F.col("body").contains('"items"'))).alias("has_items"),
        utc_date(F.col("received_at")).alias("day"))


def _patch_start(row: dict) -> dict:
    return {k: row[k] for k in ("status", "payment_status", "total", "balance_due", "paid_date", "tax_rate")}


def _patch_step(s: dict, row: dict) -> dict:
    rate_before = s["tax_rate"]
    if row["malformed"]:
        reason = "malformed_body"
    elif s["status"] == "paid":
        reason = "paid_invoice"
    else:
        reason = None
        body_status_paid = bool(row["has_status"]) and row["new_status"] == "paid"
        if row["has_status"]:
            s["status"] = row["new_status"]
        if row["has_total"]:
            s["total"] = None if missing(row["new_total"]) else row["new_total"]
        if row["has_rate"]:
            s["tax_rate"] = None if missing(row["new_rate"]) else row["new_rate"]
        if row["has_total"] or row["has_paid"]:
            paid = row["body_paid"] if row["has_paid"] else row["amount_paid"]
            paid = None if missing(paid) else paid
            total = s["total"]
            s["balance_due"] = None if total is None or paid is None else total - paid
            if s["balance_due"] is not None and s["balance_due"] <= 0:
                s["status"] = "paid"
                s["payment_status"] = "paid"
                s["paid_date"] = row["day"]
            elif paid is not None and paid > 0:
                s["payment_status"] = "partial"
        if body_status_paid:
            s["paid_date"] = row["day"]
            s["payment_status"] = "paid"
            s["balance_due"] = Decimal("0.00")
    return {"seq": row["seq"], "invoice_id": row["invoice_id"], "accepted": reason is None, "reason": reason,
            "status": s["status"], "payment_status": s["payment_status"], "total": s["total"],
            "amount_paid": None if missing(row["amount_paid"]) else row["amount_paid"],
            "balance_due": s["balance_due"], "paid_date": s["paid_date"], "tax_rate_before": rate_before}


def decide_patches(api_requests: DataFrame, invoices: DataFrame) -> DataFrame:
    """Every invoice patch decided in order, with the invoice state after it."""
    prepared = patch_requests(api_requests, invoices)
    fold_input = prepared.filter("known").drop("keys", "b", "received_at")
    folded = fold_by_key(fold_input, "invoice_id", ["seq"], _patch_start, _patch_step, PATCH_FOLD_SCHEMA)
    unknown = prepared.filter(~F.col("known")).select(
        "seq", "invoice_id", F.lit(False).alias("accepted"),
        F.when(F.col("malformed"), F.lit("malformed_body")).otherwise(F.lit("unknown_invoice")).alias("reason"),
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in PATCH_FOLD_SCHEMA.fields[4:]])
    return folded.unionByName(unknown).join(
        prepared.select("seq", "keys", "b", "received_at", "has_items"), "seq")


def invoice_update(invoices: DataFrame, api_requests: DataFrame, with_tables: bool = False):
    """Invoice patches in arrival order; refuses paid invoices and recomputes
    balance and payment status the way the billing screen does."""
    decided = decide_patches(api_requests, invoices)
    if with_tables:
        decided = materialize(decided)
    result = decided.select("seq", "invoice_id", "accepted", "reason", "status", "payment_status", "total",
                            "amount_paid", "balance_due", "paid_date")
    if not with_tables:
        return result
    return result, {"invoices": apply_invoice_patches(invoices, decided),
                    "rejects": result.filter(~F.col("accepted")).select("seq", "reason")}


def apply_invoice_patches(invoices: DataFrame, decided: DataFrame) -> DataFrame:
    """Last write wins for stored fields; the derived fields come from the fold."""
    acc = decided.filter("accepted").withColumnRenamed("invoice_id", "target_id")
    plain = [f for f in PATCH_FIELDS if f not in ("status", "total", "tax_rate")]
    table = apply_patches(invoices, acc, INVOICES, plain)
    final = acc.groupBy(F.col("target_id").alias("id")).agg(F.max_by(
        F.struct("status", "payment_status", "total", "balance_due", "paid_date"), F.col("seq")).alias("f"),
        F.max_by(F.struct(typed(field("tax_rate"), RATE).alias("v")), F.when(has_key("tax_rate"), F.col("seq")))
        .alias("r"))
    sets = {c: F.when(F.col("f").isNotNull(), F.col(f"f.{c}")).otherwise(F.col(c))
            for c in ("status", "payment_status", "total", "balance_due", "paid_date")}
    sets["tax_rate"] = F.when(F.col("r").isNotNull(), F.col("r.v")).otherwise(F.col("tax_rate"))
    return table.join(final, "id", "left").withColumns(sets).select(*invoices.columns)


# Lines ----------------------------------------------------------------------------

def price_lines(lines: DataFrame, header_rate: Column) -> DataFrame:
    """Prices exploded request lines (column ``it``, position ``pos``).

    net = unit_price x quantity; tax = net x rate / 100 with the line's rate
    when non-zero, else ``header_rate`` (no rate at all taxes nothing);
    total = net + tax, rounded half-up.
    """
    qty = typed(F.col("it.quantity"), EXACT)
    price = typed(F.col("it.unit_price"), EXACT)
    line_rate = typed(F.col("it.tax_rate"), RATE)
    rate = F.coalesce(falsy_to_null(line_rate), header_rate, F.lit(0))
    net = price * qty
    tax = net * rate / 100
    return lines.select(
        "*", F.round(qty, 2).try_cast(QTY).alias("quantity"), money(price).alias("unit_price"),
        F.coalesce(line_rate, F.lit(0)).cast(RATE).alias("tax_rate"),
        money(tax).alias("tax_amount"), money(net + tax).alias("total"))


def _line_rows(priced: DataFrame, keep_quotation_item: bool) -> list[Column]:
    it = F.col("it")
    return [
        F.col("invoice_id"), typed(it["product_id"], "long").alias("product_id"),
        (typed(it["quotation_item_id"], "long") if keep_quotation_item else F.lit(None).cast("long"))
        .alias("quotation_item_id"),
        F.coalesce(F.when(it["item_type"] != "", it["item_type"]), F.lit("product")).alias("item_type"),
        it["item_name"].alias("item_name"), it["description"].alias("description"), "quantity",
        F.coalesce(F.when(it["unit"] != "", it["unit"]), F.lit("unit")).alias("unit"), "unit_price",
        typed(it["discount_percent"], RATE).alias("discount_percent"),
        typed(it["discount_amount"], MONEY).alias("discount_amount"), "tax_rate", "tax_amount", "total",
        F.col("pos").cast("int").alias("sort_order")]


def invoice_replace_items(invoices: DataFrame, items: DataFrame, api_requests: DataFrame,
                          with_tables: bool = False):
    """Replaces all lines of an invoice from accepted patches carrying an items list."""
    decided = decide_patches(api_requests, invoices).filter("has_items")
    lines = decided.filter("accepted").select(
        "seq", "invoice_id", "tax_rate_before",
        F.posexplode_outer(F.coalesce(field("items"), F.array())).alias("pos", "it"))
    priced = price_lines(lines, F.col("tax_rate_before"))
    per_req = priced.groupBy("seq").agg(F.count("it").cast("int").alias("line_count"),
                                        F.coalesce(F.sum("total"), F.lit(0)).cast(SUM_MONEY).alias("lines_total"))
    result = decided.select("seq", "invoice_id", "accepted", "reason").join(per_req, "seq", "left")
    if not with_tables:
        return result
    last = decided.filter("accepted").groupBy("invoice_id").agg(F.max("seq").alias("seq"))
    new_lines = priced.filter(F.col("it").isNotNull()).join(last, ["invoice_id", "seq"], "left_semi")
    new_lines = with_new_ids(new_lines, ["seq", "pos"], max_id(items)).select(
        "id", *_line_rows(new_lines, keep_quotation_item=False))
    kept = items.join(last.select(F.col("invoice_id")), "invoice_id", "left_anti")
    return result, {"invoice_items": kept.unionByName(new_lines.select(*items.columns))}


# Send, settle, delete ---------------------------------------------------------------

def invoice_delete_drafts(invoices: DataFrame, items: DataFrame, payments: DataFrame, api_requests: DataFrame,
                          with_tables: bool = False):
    """Deletes draft invoices with their lines and payments; refuses others."""
    req = api_requests.filter(F.col("kind") == "invoice_delete")
    inv = invoices.select(F.col("id").alias("target_id"), F.col("status").alias("_status"))
    first = req.groupBy("target_id").agg(F.min("seq").alias("_first"))
    r = req.join(inv, "target_id", "left").join(first, "target_id", "left")
    draft = F.col("_status") == "draft"
    reason = (F.when(F.col("_status").isNull() | (draft & (F.col("seq") > F.col("_first"))), F.lit("unknown_invoice"))
              .when(~draft, F.lit("not_draft")))
    r = r.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    lc = items.groupBy(F.col("invoice_id").alias("target_id")).agg(F.count(F.lit(1)).alias("_l"))
    pc = payments.groupBy(F.col("invoice_id").alias("target_id")).agg(F.count(F.lit(1)).alias("_p"))
    out = r.join(lc, "target_id", "left").join(pc, "target_id", "left")
    result = out.select("seq", F.col("target_id").alias("invoice_id"), "accepted", "reason",
                        F.when(F.col("accepted"), F.coalesce("_l", F.lit(0))).cast("long").alias("lines_removed"),
                        F.when(F.col("accepted"), F.coalesce("_p", F.lit(0))).cast("long").alias("payments_removed"))
    if not with_tables:
        return result
    gone = result.filter("accepted").select(F.col("invoice_id").alias("_gone"))
    return result, {"invoices": invoices.join(gone, invoices.id == gone._gone, "left_anti"),
                    "invoice_items": items.join(gone, items.invoice_id == gone._gone, "left_anti"),
                    "invoice_payments": payments.join(gone, payments.invoice_id == gone._gone, "left_anti")}


def invoice_mark_sent(invoices: DataFrame, api_requests: DataFrame, with_tables: bool = False):
    """The first send of a draft makes it pending with sent_at; later sends are refused."""
    req = api_requests.filter(F.col("kind") == "invoice_mark_sent")
    inv = invoices.select(F.col("id").alias("target_id"), F.col("status").alias("_status"),
                          F.col("sent_at").alias("_sent"), F.lit(True).alias("_known"))
    first = req.groupBy("target_id").agg(F.min_by(F.struct("seq", "received_at"), "seq").alias("_f"))
    r = req.join(inv, "target_id", "left").join(first, "target_id", "left") \
        .withColumn("_first_at", F.col("_f.received_at"))
    draft = F.lower(F.col("_status")) == "draft"
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_invoice"))
              .when(~draft | (F.col("seq") > F.col("_f.seq")), F.lit("not_draft")))
    r = r.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    result = r.select("seq", F.col("target_id").alias("invoice_id"), "accepted", "reason",
                      F.when(draft, F.lit("pending")).otherwise(F.col("_status")).alias("status"),
                      F.when(draft, F.col("_first_at")).otherwise(F.col("_sent")).alias("sent_at"))
    if not with_tables:
        return result
    sent = result.filter("accepted").select(F.col("invoice_id").alias("id"), F.col("sent_at").alias("_s"))
    new_inv = (invoices.join(sent, "id", "left")
               .withColumn("status", F.when(F.col("_s").isNotNull(), F.lit("pending")).otherwise(F.col("status")))
               .withColumn("sent_at", F.coalesce("_s", "sent_at")).select(*invoices.columns))
    return result, {"invoices": new_inv}


FULL_PAYMENT_NOTE = "Full payment recorded"


def invoice_mark_paid(invoices: DataFrame, payments: DataFrame, api_requests: DataFrame,
                      with_tables: bool = False):
    """Settles invoices in full: records a payment of the remaining balance and marks them paid."""
    req = of_kind(api_requests, "invoice_mark_paid")
    inv = invoices.select(F.col("id").alias("target_id"), F.col("balance_due").alias("_bal"),
                          F.lit(True).alias("_known"))
    r = req.join(inv, "target_id", "left")
    reason = (F.when(F.col("malformed"), F.lit("malformed_body"))
              .when(F.col("_known").isNull(), F.lit("unknown_invoice")))
    r = r.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    first = r.filter("accepted").groupBy("target_id").agg(F.min("seq").alias("_first"))
    r = r.join(first, "target_id", "left").withColumn(
        "_rank", F.when(F.col("seq") == F.col("_first"), F.lit(1)).otherwise(F.lit(2)))
    method = field("payment_method")
    pay_date = F.coalesce(F.try_to_date(field("payment_date")), utc_date(F.col("received_at")))
    acc = F.col("accepted")
    result = r.select(
        "seq", F.col("target_id").alias("invoice_id"), "accepted", "reason",
        F.when(acc, F.when(F.col("_rank") == 1, F.col("_bal")).otherwise(F.lit(0)).cast(MONEY)).alias("payment_amount"),
        F.when(acc, F.when(method.isNotNull() & (method != ""), method).otherwise(F.lit("other")))
        .alias("payment_method"),
        F.when(acc, pay_date).alias("paid_date"),
        F.col("actor_id"), F.col("received_at"), field("reference_number").alias("reference_number"))
    if not with_tables:
        return result.drop("actor_id", "received_at", "reference_number")
    accepted = result.filter("accepted")
    new_pay = with_new_ids(accepted, ["seq"], max_id(payments)).select(
        "id", "invoice_id", F.col("paid_date").alias("payment_date"), F.col("payment_amount").alias("amount"),
        "payment_method", "reference_number", F.lit(FULL_PAYMENT_NOTE).alias("notes"),
        F.col("actor_id").alias("received_by"), F.col("received_at").alias("created_at"))
    last = accepted.groupBy(F.col("invoice_id").alias("id")).agg(F.max_by("paid_date", "seq").alias("_pd"))
    new_inv = (invoices.join(last, "id", "left").withColumns({
        "status": F.when(F.col("_pd").isNotNull(), F.lit("paid")).otherwise(F.col("status")),
        "payment_status": F.when(F.col("_pd").isNotNull(), F.lit("paid")).otherwise(F.col("payment_status")),
        "paid_date": F.coalesce("_pd", "paid_date"),
        "amount_paid": F.when(F.col("_pd").isNotNull(), F.col("total")).otherwise(F.col("amount_paid")),
        "balance_due": F.when(F.col("_pd").isNotNull(), F.lit(0).cast(MONEY)).otherwise(F.col("balance_due")),
    }).select(*invoices.columns))
    return result.drop("actor_id", "received_at", "reference_number"), {
        "invoices": new_inv, "invoice_payments": payments.unionByName(new_pay)}


DUPLICATE_DUE_DAYS = 30


def invoice_duplicate(invoices: DataFrame, items: DataFrame, api_requests: DataFrame, with_tables: bool = False):
    """Copies invoices and their lines into new unpaid drafts issued on the request day."""
    req = api_requests.filter(F.col("kind") == "invoice_duplicate")
    src = invoices.select(*[F.col(c).alias(f"s_{c}") for c in invoices.columns])
    r = req.join(src, req.target_id == src.s_id, "left")
    r = r.withColumn("accepted", F.col("s_id").isNotNull()) \
        .withColumn("reason", F.when(~F.col("accepted"), F.lit("unknown_invoice")))
    acc = with_new_ids(r.filter("accepted"), ["seq"], max_id(invoices), out="new_id")
    if with_tables:
        acc = materialize(acc)
    day = utc_date(F.col("received_at"))
    header = {c: F.col(f"s_{c}") for c in invoices.columns}
    header.update({
        "id": F.col("new_id"), "invoice_number": invoice_number(F.year(day), F.col("new_id")),
        "status": F.lit("draft"), "payment_status": F.lit("unpaid"), "issue_date": day,
        "due_date": F.date_add(day, DUPLICATE_DUE_DAYS), "amount_paid": F.lit(0).cast(MONEY),
        "balance_due": F.col("s_total"), "paid_date": F.lit(None).cast("date"),
        "sent_at": F.lit(None).cast("timestamp"), "viewed_at": F.lit(None).cast("timestamp"),
        "quotation_id": F.lit(None).cast("long"), "created_by": F.lit(None).cast("long"),
        "quotation_reference": F.concat(F.lit("Copy of "), F.col("s_invoice_number")),
        "notes": F.concat(F.lit("Duplicated from "), F.col("s_invoice_number"), F.lit("\n\n"), F.col("s_notes")),
        "created_at": F.col("received_at"), "updated_at": F.col("received_at"),
    })
    new_inv = acc.select("seq", F.col("s_id").alias("source_id"),
                         *[header[f.name].cast(f.dataType).alias(f.name) for f in INVOICES.fields])
    line_counts = items.groupBy(F.col("invoice_id").alias("source_id")).agg(F.count(F.lit(1)).alias("_lines"))
    result = (r.select("seq", F.col("target_id").alias("source_id"), "accepted")
              .join(new_inv.select("seq", F.col("id").alias("new_id"), "invoice_number", "status", "issue_date",
                                   "due_date", "total", "balance_due", "quotation_reference", "notes", "source_id"
                                   ).withColumnRenamed("source_id", "_src"), "seq", "left")
              .join(line_counts, F.col("_src") == line_counts.source_id, "left").drop(line_counts.source_id)
              .withColumn("line_count", F.when(F.col("accepted"), F.coalesce("_lines", F.lit(0))).cast("int"))
              .select("seq", "source_id", "accepted", "new_id", "invoice_number", "status", "issue_date", "due_date",
                      "total", "balance_due", "quotation_reference", "notes", "line_count"))
    if not with_tables:
        return result
    copies = new_inv.select("seq", "source_id", F.col("id").alias("invoice_id")).join(
        items.withColumnRenamed("invoice_id", "source_id").withColumnRenamed("id", "old_line"), "source_id")
    copies = with_new_ids(copies, ["seq", "old_line"], max_id(items)).select(*items.columns)
    return result, {"invoices": invoices.unionByName(new_inv.drop("seq", "source_id")),
                    "invoice_items": items.unionByName(copies)}


# Billing run -------------------------------------------------------------------------

def price_invoice_headers(req: DataFrame, as_of_day: Column) -> DataFrame:
    """Header pricing of invoice requests (fields of ``b``).

    discount = subtotal x value / 100 (percentage) or value (fixed), else 0;
    base = subtotal - discount + shipping; tax = the supplied amount unless
    falsy, else base x rate / 100 with rate 16 when absent; total = the
    supplied total unless falsy, else base + tax; due = issue date + payment
    terms (30 days when absent).
    """
    subtotal = F.coalesce(typed(field("subtotal"), MONEY), F.lit(0))
    value = F.coalesce(typed(field("discount_value"), MONEY), F.lit(0))
    dtype = field("discount_type")
    discount = (F.when(dtype == "percentage", subtotal * value / 100)
                .when(dtype == "fixed", value).otherwise(F.lit(0)))
    shipping = F.coalesce(typed(field("shipping_amount"), MONEY), F.lit(0))
    base = subtotal - discount + shipping
    rate = F.coalesce(typed(field("tax_rate"), RATE), F.lit(DEFAULT_TAX_RATE).cast(RATE))
    tax = F.coalesce(falsy_to_null(typed(field("tax_amount"), MONEY)), base * rate / 100)
    total = F.coalesce(falsy_to_null(typed(field("total"), MONEY)), base + tax)
    issue = F.coalesce(F.try_to_date(field("issue_date")), as_of_day)
    terms = F.coalesce(typed(field("payment_terms"), "int"), F.lit(DEFAULT_TERMS_DAYS))
    return req.select(
        "*", subtotal.try_cast(MONEY).alias("_subtotal"), rate.alias("_rate"), money(tax).alias("_tax"),
        F.when(dtype.isin("percentage", "fixed"), dtype).alias("_dtype"), value.try_cast(MONEY).alias("_dvalue"),
        money(discount).alias("_discount"), shipping.try_cast(MONEY).alias("_shipping"), money(total).alias("_total"),
        issue.alias("_issue"), F.date_add(issue, terms).alias("_due"))


def billing_run(invoices: DataFrame, items: DataFrame, api_requests: DataFrame, with_tables: bool = False):
    """Creates invoices from creation requests: priced, numbered, unpaid drafts
    (or the requested status) with their priced lines."""
    req = of_kind(api_requests, "invoice_create")
    r = req.withColumn("reason", F.when(F.col("malformed"), F.lit("malformed_body"))) \
        .withColumn("accepted", F.col("reason").isNull())
    if with_tables:  # bodies are parsed once for all tables
        r = materialize(r.select("seq", "received_at", "actor_id", "accepted", "reason", "b"))
    day = utc_date(F.col("received_at"))
    priced = price_invoice_headers(r.filter("accepted"), day)
    acc = with_new_ids(priced, ["seq"], max_id(invoices))
    if with_tables:  # header, lines and result name the same ids
        acc = materialize(acc)
    header = {f.name: F.lit(None).cast(f.dataType) for f in INVOICES.fields}
    header.update({c: field(c) for c in ("customer_name", "customer_email", "customer_phone", "customer_company",
                                     "customer_address", "customer_tax_id", "notes")})
    header.update({
        "id": F.col("id"), "invoice_number": invoice_number(F.year(F.col("_issue")), F.col("id")),
        "quotation_id": typed(field("quotation_id"), "long"),
        "status": F.coalesce(F.when(field("status") != "", field("status")), F.lit("draft")),
        "payment_status": F.lit("unpaid"), "issue_date": F.col("_issue"), "due_date": F.col("_due"),
        "subtotal": F.col("_subtotal"), "tax_rate": F.col("_rate"), "tax_amount": F.col("_tax"),
        "discount_type": F.col("_dtype"), "discount_value": F.col("_dvalue"), "discount_amount": F.col("_discount"),
        "shipping_amount": F.col("_shipping"), "total": F.col("_total"), "amount_paid": F.lit(0),
        "balance_due": F.col("_total"), "created_by": F.col("actor_id"),
        "created_at": F.col("received_at"), "updated_at": F.col("received_at"),
    })
    new_inv = acc.select("seq", *[header[f.name].cast(f.dataType).alias(f.name) for f in INVOICES.fields])
    result = r.select("seq", "accepted", "reason").join(
        new_inv.select("seq", "id", "invoice_number", "quotation_id", "total", "due_date"), "seq", "left")
    if not with_tables:
        return result
    lines = acc.select("seq", F.col("id").alias("invoice_id"), F.col("_rate").alias("_hrate"),
                       F.posexplode(F.coalesce(field("items"), F.array())).alias("pos", "it"))
    priced_lines = price_lines(lines, F.col("_hrate"))
    new_lines = with_new_ids(priced_lines, ["seq", "pos"], max_id(items)).select(
        "id", *_line_rows(priced_lines, keep_quotation_item=True))
    return result, {"invoices": invoices.unionByName(new_inv.drop("seq")),
                    "invoice_items": items.unionByName(new_lines.select(*items.columns)),
                    "new_invoices": new_inv,
                    "rejects": result.filter(~F.col("accepted")).select("seq", "reason")}


def link_quotations(quotations: DataFrame, new_invoices: DataFrame) -> DataFrame:
    """A quotation cited by a new invoice becomes converted, with the time and
    the invoice id; the last invoice wins.  No notification is added."""
    cites = (new_invoices.filter(F.col("quotation_id").isNotNull()).groupBy(F.col("quotation_id").alias("id"))
             .agg(F.max_by(F.struct(F.col("id").alias("inv"), F.col("created_at").alias("at")), F.col("seq"))
                  .alias("c")))
    return (quotations.join(cites, "id", "left").withColumns({
        "status": F.when(F.col("c").isNotNull(), F.lit("converted")).otherwise(F.col("status")),
        "converted_at": F.coalesce("c.at", "converted_at"),
        "converted_to_invoice_id": F.coalesce("c.inv", "converted_to_invoice_id")}).select(*quotations.columns))

