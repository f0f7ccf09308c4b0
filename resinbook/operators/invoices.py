"""Invoice registers, lookups and receivables reports.

Child tables are aggregated per invoice before they are joined to the
headers, so a join never multiplies one child table by another and the
shuffle carries one row per invoice instead of one per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resinbook.functions.display import fmt_date, fmt_utc_minute, today_col
from resinbook.functions.text import ci
from resinbook.sources.schemas import SUM_MONEY


def _zero_sum() -> Column:
    return F.lit(0).cast(SUM_MONEY)


def is_paid(status: Column) -> Column:
    return ci(status) == "paid"


def overdue_condition(as_of) -> Column:
    """Past due (before today), a balance left and not paid: the list meaning of overdue."""
    return ((F.col("due_date") < today_col(as_of)) & (F.col("balance_due") > 0)
            & ~is_paid(F.col("status")))


def days_until(d: Column, as_of) -> Column:
    return F.datediff(d, today_col(as_of)).cast("int")


def invoice_register(invoices: DataFrame, items: DataFrame, as_of=None) -> DataFrame:
    """Every invoice with its line count, days until due, derived status and display dates."""
    counts = items.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("item_count"))
    today = today_col(as_of)
    calculated = (F.when(is_paid(F.col("status")), F.lit("paid"))
                  .when((F.col("due_date") < today) & (F.col("balance_due") > 0), F.lit("overdue"))
                  .otherwise(F.col("status")))
    return (invoices.join(counts, invoices.id == counts.invoice_id, "left")
            .select(
                "id", "invoice_number",
                F.coalesce("item_count", F.lit(0)).cast("long").alias("item_count"),
                days_until(F.col("due_date"), as_of).alias("days_until_due"),
                calculated.alias("calculated_status"),
                fmt_date(F.col("issue_date")).alias("formatted_issue_date"),
                fmt_date(F.col("due_date")).alias("formatted_due_date"),
                fmt_date(F.col("paid_date")).alias("formatted_paid_date"),
                fmt_utc_minute(F.col("created_at")).alias("formatted_created_at"),
                "created_at")
            .orderBy(F.col("created_at").desc(), F.col("id").asc())
            .drop("created_at"))


def invoice_search(invoices: DataFrame, status: str | None = "pending", search: str | None = "inter",
                   customer: str | None = None, start=None, end=None, as_of=None) -> DataFrame:
    """Invoices matching every given filter; a null filter is not applied.

    ``status`` 'all' disables the status filter and 'overdue' selects past-due
    invoices with a balance left.  ``search`` is a LIKE pattern (``%`` and
    ``_`` are wildcards) looked for in the number, name, email and company,
    ignoring case.  ``start``/``end`` bound the issue date, inclusive.
    """
    cond = F.lit(True)
    if status is not None and status != "all":
        cond = cond & (overdue_condition(as_of) if status == "overdue"
                       else ci(F.col("status")) == status.lower())
    if search is not None:
        pattern = f"%{search}%"
        cond = cond & (F.col("invoice_number").ilike(pattern) | F.col("customer_name").ilike(pattern)
                       | F.col("customer_email").ilike(pattern) | F.col("customer_company").ilike(pattern))
    if customer is not None:
        cond = cond & (ci(F.col("customer_email")) == customer.lower())
    if start is not None:
        cond = cond & (F.col("issue_date") >= F.to_date(F.lit(str(start))))
    if end is not None:
        cond = cond & (F.col("issue_date") <= F.to_date(F.lit(str(end))))
    return invoices.filter(cond).select("id", "invoice_number", "status", "customer_email", "issue_date")


def invoice_overdue(invoices: DataFrame, as_of=None) -> DataFrame:
    """Invoices past due with a balance left, whatever the stored status except paid."""
    return invoices.filter(overdue_condition(as_of)).select(
        "id", "invoice_number", "status", "due_date", "balance_due",
        F.datediff(today_col(as_of), F.col("due_date")).cast("int").alias("days_overdue"))


def nest_children(children: DataFrame, key: str, sort_fields: list[Column], fields: list[str],
                  out: str) -> DataFrame:
    """One row per ``key`` with its children as an ordered array of structs.

    The sort keys lead the collected struct so ``array_sort`` orders by them;
    ``transform`` then keeps only ``fields`` in the declared order.
    """
    sort_names = [f"_s{i}" for i in range(len(sort_fields))]
    packed = F.struct(*[c.alias(n) for c, n in zip(sort_fields, sort_names)],
                      *[F.col(f) for f in fields])
    return (children.groupBy(key).agg(F.array_sort(F.collect_list(packed)).alias("_arr"))
            .select(F.col(key), F.transform("_arr", lambda x: F.struct(*[x[f].alias(f) for f in fields]))
                    .alias(out)))


def _empty_if_null(col: str, like: DataFrame) -> Column:
    dtype = like.schema[col].dataType
    return F.coalesce(F.col(col), F.array().cast(dtype)).alias(col)


def _only(df: DataFrame, column: str, ids: DataFrame | None) -> DataFrame:
    """Rows whose ``column`` is in ``ids`` (column ``id``); all without ``ids``."""
    if ids is None:
        return df
    return df.join(ids.select(F.col("id").alias(column)), column, "left_semi").select(*df.columns)


def invoice_documents(invoices: DataFrame, items: DataFrame, payments: DataFrame, as_of=None,
                      ids: DataFrame | None = None) -> DataFrame:
    """Each invoice, or those named by ``ids``, as one document with its ordered lines and payments."""
    invoices, items, payments = _only(invoices, "id", ids), _only(items, "invoice_id", ids), _only(payments, "invoice_id", ids)
    lines = nest_children(items, "invoice_id", [F.col("sort_order"), F.col("id")],
                          ["id", "sort_order", "item_name", "quantity", "unit_price", "total"], "items")
    paid = nest_children(payments, "invoice_id",
                         [-F.datediff(F.col("payment_date"), F.lit("1970-01-01").cast("date")), F.col("id")],
                         ["id", "payment_date", "amount"], "payments")
    docs = (invoices.select("id", "invoice_number", days_until(F.col("due_date"), as_of).alias("days_until_due"))
            .join(lines.withColumnRenamed("invoice_id", "id"), "id", "left")
            .join(paid.withColumnRenamed("invoice_id", "id"), "id", "left"))
    return docs.select("id", "invoice_number", "days_until_due",
                       _empty_if_null("items", docs), _empty_if_null("payments", docs))


def invoice_lookup(invoices: DataFrame, keys: DataFrame) -> DataFrame:
    """Headers for a table of invoice numbers (column ``key``), matching ignoring case.

    Colliding numbers resolve to the lowest id; keys matching nothing get nulls.
    """
    k = keys.select("key").distinct()
    wanted = invoices.join(k.select(ci(F.col("key")).alias("_w")), ci(F.col("invoice_number")) == F.col("_w"), "left_semi")
    best = (wanted.groupBy(ci(F.col("invoice_number")).alias("_k"))
            .agg(F.min_by(F.struct("id", "invoice_number", "total"), F.col("id")).alias("m")))
    return (k.join(best, ci(k.key) == best._k, "left")
            .select("key", F.col("m.id").alias("id"), F.col("m.invoice_number").alias("invoice_number"),
                    F.col("m.total").alias("total")))


def first_views(api_requests: DataFrame, kind: str) -> DataFrame:
    """Per target of requests of one kind: the earliest ``received_at`` and the
    ``seq`` of the first request."""
    return (api_requests.filter(F.col("kind") == kind).filter(F.col("target_id").isNotNull())
            .groupBy("target_id").agg(F.min("received_at").alias("first_view"), F.min("seq").alias("first_seq")))


def invoice_mark_viewed(invoices: DataFrame, api_requests: DataFrame) -> DataFrame:
    """viewed_at stays when set; otherwise it takes the earliest view request's time."""
    views = first_views(api_requests, "invoice_view")
    return (invoices.join(views, invoices.id == views.target_id, "left")
            .select("id", F.coalesce("viewed_at", "first_view").alias("viewed_at")))


def stamp_first_views(invoices: DataFrame, api_requests: DataFrame) -> DataFrame:
    """The invoices table with ``viewed_at`` set by view requests where it was empty."""
    views = first_views(api_requests, "invoice_view").select(F.col("target_id").alias("id"), "first_view")
    return invoices.join(views, "id", "left").withColumn("viewed_at", F.coalesce("viewed_at", "first_view")).select(*invoices.columns)


def invoice_open(invoices: DataFrame, items: DataFrame, payments: DataFrame, api_requests: DataFrame, as_of=None,
                 ids: DataFrame | None = None) -> DataFrame:
    """One document per id of ``ids``, or per invoice that view requests name: the
    header with its first view, its lines in order and its payments, latest first."""
    if ids is None:
        ids = api_requests.filter("kind = 'invoice_view' AND target_id IS NOT NULL").select(F.col("target_id").alias("id"))
    ids = ids.select(F.col("id").cast("long")).distinct()
    header = stamp_first_views(_only(invoices, "id", ids), api_requests)
    lines = nest_children(_only(items, "invoice_id", ids), "invoice_id", [F.col("sort_order"), F.col("id")],
                          ["id", "sort_order", "item_name", "quantity", "unit_price", "total"], "items")
    shown = _only(payments, "invoice_id", ids).withColumns({
        "formatted_payment_date": fmt_date(F.col("payment_date")), "formatted_created_at": fmt_utc_minute(F.col("created_at"))})
    paid = nest_children(shown, "invoice_id", [-F.unix_date("payment_date"), F.col("id")],
                         ["id", "amount", "payment_method", "formatted_payment_date", "formatted_created_at"], "payments")
    docs = (ids.join(header.withColumn("_found", F.lit(True)), "id", "left").join(lines.withColumnRenamed("invoice_id", "id"), "id", "left")
            .join(paid.withColumnRenamed("invoice_id", "id"), "id", "left"))
    found = F.col("_found").isNotNull()
    return docs.select("id", found.alias("found"), "invoice_number", "status", "total", "balance_due",
                       days_until(F.col("due_date"), as_of).alias("days_until_due"), "viewed_at",
                       *[F.when(found, _empty_if_null(c, docs)).alias(c) for c in ("items", "payments")])


def payment_history(payments: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Payments of each invoice, or of those named by ``ids``, latest first, with display dates and their position."""
    payments = _only(payments, "invoice_id", ids)
    w = Window.partitionBy("invoice_id").orderBy(F.col("payment_date").desc(), F.col("id").asc())
    return payments.select(
        "id", "invoice_id", "amount",
        fmt_date(F.col("payment_date")).alias("formatted_payment_date"),
        fmt_utc_minute(F.col("created_at")).alias("formatted_created_at"),
        F.row_number().over(w).cast("int").alias("position"))


def _count_where(cond: Column) -> Column:
    """Rows meeting ``cond``; null on no rows at all, like SUM(CASE ...)."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def invoice_stats(invoices: DataFrame, as_of=None) -> DataFrame:
    """The invoice dashboard's fourteen overall measures in one row."""
    st = ci(F.col("status"))
    open_ = ~st.isin("paid", "cancelled")
    return invoices.agg(
        F.count(F.lit(1)).alias("total"),
        *[_count_where(st == s).alias(s) for s in ("draft", "pending", "paid", "overdue", "cancelled")],
        _count_where((F.col("due_date") < today_col(as_of)) & open_).alias("overdue_calculated"),
        F.sum("total").cast(SUM_MONEY).alias("total_amount"),
        F.sum(F.when(st == "paid", F.col("total")).otherwise(F.lit(0))).cast(SUM_MONEY).alias("paid_amount"),
        F.sum(F.when(open_, F.col("total")).otherwise(F.lit(0))).cast(SUM_MONEY).alias("outstanding_amount"),
        F.sum("balance_due").cast(SUM_MONEY).alias("total_balance_due"),
        F.avg("total").cast("double").alias("average_invoice_value"),
        F.min("issue_date").alias("first_invoice_date"),
        F.max("issue_date").alias("latest_invoice_date"))


def invoice_monthly(invoices: DataFrame, as_of=None, months: int = 6) -> DataFrame:
    """Count and total per issue month from today minus ``months`` months on."""
    since = F.add_months(today_col(as_of), -months)
    return (invoices.filter(F.col("issue_date") >= since)
            .groupBy(F.date_format("issue_date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("count"), F.sum("total").cast(SUM_MONEY).alias("total"))
            .orderBy(F.col("month").desc()))


def _customer_groups(df: DataFrame) -> list[Column]:
    return [ci(F.col("customer_name")).alias("_n"), ci(F.col("customer_email")).alias("_e")]


def top_customers(invoices: DataFrame, k: int = 5) -> DataFrame:
    """Customers (name and email, ignoring case) ranked by the total of their paid invoices."""
    return (invoices.filter(is_paid(F.col("status")))
            .groupBy(*_customer_groups(invoices))
            .agg(F.min("customer_name").alias("customer_name"), F.min("customer_email").alias("customer_email"),
                 F.count(F.lit(1)).alias("invoice_count"), F.sum("total").cast(SUM_MONEY).alias("total_spent"))
            .orderBy(F.col("total_spent").desc(), F.col("_n").asc(), F.col("_e").asc())
            .limit(k)
            .select("customer_name", "customer_email", "invoice_count", "total_spent"))


def customer_balances(invoices: DataFrame, as_of=None) -> DataFrame:
    """Receivables per customer: invoices, amount billed, balance and the overdue part."""
    overdue = overdue_condition(as_of)
    return (invoices.groupBy(*_customer_groups(invoices))
            .agg(F.min("customer_name").alias("customer_name"), F.min("customer_email").alias("customer_email"),
                 F.count(F.lit(1)).alias("invoice_count"),
                 F.sum("total").cast(SUM_MONEY).alias("billed"),
                 F.sum(F.when(ci(F.col("status")) != "cancelled", F.col("balance_due"))).alias("_bal"),
                 F.sum(F.when(overdue, F.col("balance_due"))).alias("_over"),
                 F.min(F.when(overdue, F.col("due_date"))).alias("oldest_due"))
            .select("customer_name", "customer_email", "invoice_count", "billed",
                    F.coalesce(F.col("_bal").cast(SUM_MONEY), _zero_sum()).alias("balance"),
                    F.coalesce(F.col("_over").cast(SUM_MONEY), _zero_sum()).alias("overdue_balance"),
                    "oldest_due"))


def receivables_dashboard(invoices: DataFrame, as_of=None, months: int = 6, k: int = 5) -> DataFrame:
    """The invoice dashboard in one row: the overall measures, the monthly
    volume and the top customers, all over one snapshot and one as_of."""
    stats = invoice_stats(invoices, as_of)
    monthly = invoice_monthly(invoices, as_of, months).agg(
        F.reverse(F.array_sort(F.collect_list(F.struct("month", "count", "total")))))
    by_spend = (lambda a, b: F.when(a["total_spent"] > b["total_spent"], -1)
                .when(a["total_spent"] < b["total_spent"], 1).otherwise(0))
    top = top_customers(invoices, k).agg(F.array_sort(
        F.collect_list(F.struct("customer_name", "customer_email", "invoice_count", "total_spent")), by_spend))
    return stats.select("*", monthly.scalar().alias("monthly"), top.scalar().alias("top_customers"))



def invoice_ledger(invoices: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Every invoice's state with the number of its lines and payments and what was paid."""
    lines = items.groupBy(F.col("invoice_id").alias("id")).agg(F.count(F.lit(1)).alias("lines"))
    paid = payments.groupBy(F.col("invoice_id").alias("id")).agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("paid_sum"))
    return invoices.join(lines, "id", "left").join(paid, "id", "left").select(
        "id", "status", "payment_status", "total", "amount_paid", "balance_due", F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("payments", F.lit(0)).alias("payments"), F.coalesce("paid_sum", F.lit(0)).cast("decimal(25,2)").alias("paid_sum"))
