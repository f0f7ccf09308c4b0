"""Table maintenance: referential checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: (child table, child key column, parent table, null key allowed)
LINKS = [
    ("invoice_items", "invoice_id", "invoices", False),
    ("invoice_payments", "invoice_id", "invoices", False),
    ("quotation_items", "quotation_id", "quotations", False),
    ("quotation_notifications", "quotation_id", "quotations", False),
    ("gallery_items", "project_id", "projects", True),
]


def split_by_parent(child: DataFrame, key: str, parent: DataFrame, allow_null: bool = False
                    ) -> tuple[DataFrame, DataFrame]:
    """Splits child rows into (kept, rejected) by whether their parent key names a parent row."""
    parents = parent.select(F.col("id").alias(key)).distinct()
    matched = child.join(parents, key, "left_semi")
    orphans = child.filter(F.col(key).isNotNull()).join(parents, key, "left_anti")
    nulls = child.filter(F.col(key).isNull())
    if allow_null:
        return matched.unionByName(nulls), orphans
    return matched, orphans.unionByName(nulls)


def foreign_key_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose parent key is null (where not allowed) or names no parent row.

    One row per failing child row, repeats included."""
    parts = []
    for child, key, parent, allow_null in LINKS:
        _, rejected = split_by_parent(tables[child], key, tables[parent], allow_null)
        parts.append(rejected.select(F.lit(child).alias("child_table"), F.col("id").alias("child_id"),
                                     F.col(key).cast("long").alias("parent_key")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
