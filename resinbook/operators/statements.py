"""Reports over invoices with their lines and payments: customer statements,
reconciliation of stored figures, sales per product, and receivables by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resinbook.functions.display import today_col
from resinbook.functions.running import running_totals, slice_of
from resinbook.functions.text import ci
from resinbook.sources.schemas import MONEY, SUM_MONEY


def customer_statements(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Every customer's invoices and payments by date, with the running balance.

    Customers are told apart by name and email, ignoring case.  Cancelled
    invoices and payments made on them are left out, as are payments naming no
    invoice.  On one day invoices come before payments.
    """
    customer = [ci(F.col("customer_name")).alias("_name"), ci(F.col("customer_email")).alias("_email")]
    shown = invoices.groupBy(*customer).agg(F.min("customer_name").alias("customer_name"), F.min("customer_email").alias("customer_email"))
    counted = invoices.filter(~ci(F.col("status")).eqNullSafe("cancelled"))
    billed = counted.select(*customer, F.lit("invoice").alias("entry"), F.col("issue_date").alias("entry_date"),
                            F.col("id").alias("document_id"), F.col("id").alias("invoice_id"), F.col("total").alias("amount"))
    paid = counted.select(*customer, F.col("id").alias("invoice_id")).join(payments.drop("notes"), "invoice_id").select(
        "_name", "_email", F.lit("payment").alias("entry"), F.col("payment_date").alias("entry_date"), F.col("id").alias("document_id"),
        "invoice_id", (-F.col("amount")).cast(MONEY).alias("amount"))
    entries = billed.unionByName(paid).withColumn("slice", slice_of("document_id"))
    # A slice holds one kind of entry of one day, and no more ids than a slice spans.
    placed = running_totals(entries, ["_name", "_email"], ["entry_date", "entry", "slice"], ["document_id"], {"balance": "amount"})
    names = shown.select(F.col("_name").alias("_n"), F.col("_email").alias("_e"), "customer_name", "customer_email")
    return placed.join(names, F.col("_name").eqNullSafe(F.col("_n")) & F.col("_email").eqNullSafe(F.col("_e"))).select(
        "customer_name", "customer_email", "position", "entry", "entry_date", "document_id", "invoice_id", "amount",
        F.col("balance").cast(SUM_MONEY).alias("balance"))


def invoice_reconciliation(invoices: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """A row per invoice and measure whose stored figure differs from the one that other stored columns give."""
    lines = items.groupBy(F.col("invoice_id").alias("id")).agg(F.sum(F.col("total") - F.col("tax_amount")).alias("_lines"))
    paid = payments.groupBy(F.col("invoice_id").alias("id")).agg(F.sum("amount").alias("_paid"))
    pairs = {"lines": ("subtotal", F.coalesce("_lines", F.lit(0))),
             "total": ("total", F.col("subtotal") - F.col("discount_amount") + F.coalesce("shipping_amount", F.lit(0)) + F.col("tax_amount")),
             "payments": ("amount_paid", F.coalesce("_paid", F.lit(0))),
             "balance": ("balance_due", F.col("total") - F.col("amount_paid"))}
    checks = F.array(*[F.struct(F.lit(name).alias("measure"), F.col(stored).cast(SUM_MONEY).alias("stored"),
                                expected.cast(SUM_MONEY).alias("expected")) for name, (stored, expected) in pairs.items()])
    return (invoices.join(lines, "id", "left").join(paid, "id", "left").select(F.col("id").alias("invoice_id"), F.inline(checks))
            .filter("abs(stored - expected) >= 0.01"))


def product_sales(invoices: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Invoices, quantity and net revenue per product, issue month and unit; drafts and cancelled invoices don't count.

    Lines without a product form groups of their own.
    """
    sold = invoices.filter(~ci(F.col("status")).isin("draft", "cancelled")).select(
        F.col("id").alias("invoice_id"), F.date_format("issue_date", "yyyy-MM").alias("month"))
    # One row per invoice and group first, so that a product on a third of all lines is combined where its lines are.
    grouped = (items.join(sold, "invoice_id").groupBy("product_id", "month", "unit", "invoice_id")
               .agg(F.sum("quantity").alias("quantity"), F.sum(F.col("total") - F.col("tax_amount")).alias("revenue"))
               .groupBy("product_id", "month", "unit").agg(
                   F.count(F.lit(1)).alias("invoices"), F.sum("quantity").cast(SUM_MONEY).alias("quantity"),
                   F.sum("revenue").cast(SUM_MONEY).alias("revenue")))
    names = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    return grouped.join(names, "product_id", "left").select("product_id", "month", "unit", "product_name", "invoices", "quantity", "revenue")


def receivables_history(invoices: DataFrame, payments: DataFrame, as_of=None) -> DataFrame:
    """Billed, received, outstanding and overdue per month, up to the last month that ended before ``as_of``.

    Cancelled invoices and payments on them don't count.  What an invoice adds to the overdue sum changes only in the month
    it falls due and in months with payments, so invoices are never repeated for each month they stay open.
    """
    def month(day: Column) -> Column:
        return F.trunc(day, "MM").alias("month")

    counted = invoices.filter(~ci(F.col("status")).eqNullSafe("cancelled")).select("id", "issue_date", "due_date", "total")
    paid = (payments.filter("payment_date IS NOT NULL").groupBy(F.col("invoice_id").alias("id"), month(F.col("payment_date")))
            .agg(F.sum("amount").alias("paid")).join(counted, "id"))
    # Late from the first month whose last day is after the due date.
    late_from = F.when(F.col("due_date").isNotNull(), F.greatest(month(F.col("issue_date")), month(F.date_add("due_date", 1))))
    steps = (counted.select("id", "total", late_from.alias("month"), F.lit(0).cast(SUM_MONEY).alias("paid"))
             .unionByName(paid.select("id", "total", F.when(late_from.isNotNull(), F.greatest("month", late_from)).alias("month"),
                                      F.col("paid").cast(SUM_MONEY).alias("paid")))
             .filter("month IS NOT NULL").groupBy("id", "month").agg(F.max("total").alias("total"), F.sum("paid").alias("paid")))
    by_month = Window.partitionBy("id").orderBy("month")
    excess = F.greatest(F.col("total") - F.sum("paid").over(by_month), F.lit(0)).cast(SUM_MONEY)
    before = F.lag("excess", 1, 0).over(by_month)
    changes = steps.withColumn("excess", excess).select(
        "month", (F.col("excess") - before).alias("overdue"),
        ((F.col("excess") > 0).cast("long") - (before > 0).cast("long")).alias("overdue_invoices"))
    entries = (counted.filter("issue_date IS NOT NULL").select(month(F.col("issue_date")), F.col("total").alias("billed"))
               .unionByName(paid.select("month", F.col("paid").alias("received")), allowMissingColumns=True))
    last = F.add_months(F.trunc(today_col(as_of), "MM"), -1)
    calendar = (entries.agg(F.min("month").alias("first")).filter(F.col("first") <= last)
                .select(F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("month")))
    measures = ("billed", "received", "overdue", "overdue_invoices")
    sums = entries.unionByName(changes, allowMissingColumns=True).groupBy("month").agg(*[F.sum(m).alias(m) for m in measures])
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per month

    def money(value: Column) -> Column:
        return F.coalesce(value, F.lit(0)).cast(SUM_MONEY)

    billed, received = money(F.col("billed")), money(F.col("received"))
    return calendar.join(sums, "month", "left").select(
        F.date_format("month", "yyyy-MM").alias("month"), billed.alias("billed"), received.alias("received"),
        money(F.sum(billed - received).over(so_far)).alias("outstanding"), money(F.sum("overdue").over(so_far)).alias("overdue"),
        F.coalesce(F.sum("overdue_invoices").over(so_far), F.lit(0)).cast("long").alias("overdue_invoices"))
