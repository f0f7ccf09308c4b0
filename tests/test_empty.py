"""Jobs over empty tables: one-row reports keep their row, counts are 0 and
the other measures null."""

from resinbook.operators import gallery, invoices, products, projects, quotations
from resinbook.sources import schemas


def empty(spark, schema):
    return spark.createDataFrame([], schema)


def test_stats_on_empty_input(spark):
    inv = invoices.invoice_stats(empty(spark, schemas.INVOICES)).collect()
    assert len(inv) == 1 and inv[0].total == 0 and all(v is None for v in list(inv[0])[1:])
    prod = products.product_stats(empty(spark, schemas.PRODUCTS)).collect()
    assert len(prod) == 1 and prod[0].total_products == 0 and all(v is None for v in list(prod[0])[1:])
    gal = gallery.gallery_stats(empty(spark, schemas.GALLERY_ITEMS)).collect()
    assert len(gal) == 1 and gal[0].total_items == 0 and all(v is None for v in list(gal[0])[1:])
    cats = gallery.gallery_categories(empty(spark, schemas.GALLERY_ITEMS)).collect()
    assert [tuple(r) for r in cats] == [("All", 0, None, None)]
    unread = quotations.notification_unread_count(empty(spark, schemas.QUOTATION_NOTIFICATIONS)).collect()
    assert unread[0]["count"] == 0
    proj = projects.project_stats(empty(spark, schemas.PROJECTS)).collect()
    assert proj[0].total_projects == 0 and proj[0].average_value is None and proj[0].max_value is None


def test_lists_on_empty_input(spark):
    assert invoices.top_customers(empty(spark, schemas.INVOICES)).count() == 0
    assert invoices.invoice_monthly(empty(spark, schemas.INVOICES)).count() == 0
    dash = invoices.receivables_dashboard(empty(spark, schemas.INVOICES)).collect()
    assert len(dash) == 1 and dash[0].total == 0
