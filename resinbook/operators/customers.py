"""The customer table that quotations and invoices imply.

Each document carries a copy of its customer's details.  Documents belong to
one customer if their emails are equal without outer blanks and ignoring case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DETAILS = ("customer_name", "phone", "company", "tax_id")


def _documents(quotations: DataFrame, invoices: DataFrame) -> DataFrame:
    def shared(kind: str, tax_id: Column) -> list[Column]:
        return [F.lit(kind).alias("document"), F.col("id").alias("document_id"), F.lower(F.trim("customer_email")).alias("email"),
                F.col("customer_name"), F.col("customer_phone").alias("phone"), F.col("customer_company").alias("company"),
                tax_id.alias("tax_id"), F.col("created_at")]

    both = quotations.select(*shared("quotation", F.lit(None).cast("string"))).unionByName(
        invoices.select(*shared("invoice", F.col("customer_tax_id"))))
    return both.filter("email <> ''")


def customer_registry(quotations: DataFrame, invoices: DataFrame, with_tables: bool = False):
    """One row per customer: the newest filled-in value of every detail, and the documents counted.

    Documents without an email are left out.  Of documents created at the same
    moment an invoice is newer than a quotation, then the higher id.
    """
    documents = _documents(quotations, invoices)
    invoice = F.col("document") == "invoice"

    def newest(name: str) -> Column:
        age = F.struct("created_at", invoice.alias("invoice"), "document_id", name)
        return F.max(F.when(F.trim(name) != "", age))[name].alias(name)

    result = documents.groupBy("email").agg(
        *[newest(name) for name in DETAILS],
        F.count(F.when(~invoice, 1)).alias("quotations"), F.count(F.when(invoice, 1)).alias("invoices"),
        F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen"))
    if not with_tables:
        return result
    return result, {"customers": result, "customer_documents": documents.select("document", "document_id", "email")}
