"""Change runs apply requests of different kinds strictly in arrival order."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from resinbook.plans.change_runs import account_change_run, invoice_change_run
from resinbook.sources import schemas


def _requests(spark, rows):
    # Requests made up for the test: (seq, kind, target_id, actor_id, body).
    full = [(seq, datetime(2025, 1, 1 + seq), kind, target, actor, None, "127.0.0.1", body)
            for seq, kind, target, actor, body in rows]
    return spark.createDataFrame(full, schemas.API_REQUESTS)


def _row(schema, **values):
    return tuple(values.get(f.name) for f in schema.fields)


@pytest.fixture
def invoice_tables(spark):
    # Two invoices and one line, made up for the test.
    base = dict(payment_status="unpaid", customer_name="A", customer_email="a@x", issue_date=date(2024, 12, 1),
                subtotal=Decimal("100.00"), tax_amount=Decimal("0.00"), discount_amount=Decimal("0.00"),
                amount_paid=Decimal("0.00"), created_at=datetime(2024, 12, 1), updated_at=datetime(2024, 12, 1),
                tax_rate=Decimal("16.00"), notes="n", created_by=7)
    inv = spark.createDataFrame([
        _row(schemas.INVOICES, id=1, invoice_number="INV-1", status="draft", total=Decimal("100.00"),
             balance_due=Decimal("100.00"), **base),
        _row(schemas.INVOICES, id=2, invoice_number="INV-2", status="draft", total=Decimal("50.00"),
             balance_due=Decimal("50.00"), **base),
    ], schemas.INVOICES)
    items = spark.createDataFrame([_row(schemas.INVOICE_ITEMS, id=10, invoice_id=1, item_type="product", item_name="x",
                                        quantity=Decimal("1.00"), unit="unit", unit_price=Decimal("100.00"),
                                        discount_percent=Decimal("0"), discount_amount=Decimal("0"),
                                        tax_rate=Decimal("0"), tax_amount=Decimal("0"), total=Decimal("100.00"),
                                        sort_order=0)], schemas.INVOICE_ITEMS)
    pays = spark.createDataFrame([], schemas.INVOICE_PAYMENTS)
    return {"invoices": inv, "invoice_items": items, "invoice_payments": pays}


def test_invoice_run_interleaves_kinds(spark, invoice_tables):
    req = _requests(spark, [
        (1, "invoice_patch", 1, 1, '{"total": 80, "amount_paid": 80}'),
        (2, "invoice_mark_sent", 1, 1, None),
        (3, "invoice_patch", 2, 1, '{"total": 60, "items": [{"item_name": "y", "quantity": 2, "unit_price": 10}]}'),
        (4, "invoice_duplicate", 2, 1, None),
        (5, "invoice_delete", 2, 1, None),
        (6, "invoice_view", 2, 1, None),
    ])
    decisions, tables = invoice_change_run(invoice_tables, req)
    v = {r.seq: (r.accepted, r.reason) for r in decisions.collect()}
    assert v == {1: (True, None), 2: (False, "not_draft"), 3: (True, None), 4: (True, None), 5: (True, None),
                 6: (False, "unknown_invoice")}
    inv = {r.id: r for r in tables["invoices"].collect()}
    assert set(inv) == {1, 3}
    assert inv[1].status == "paid" and inv[1].balance_due == Decimal("0.00")
    dup = inv[3]
    assert dup.total == Decimal("60.00") and dup.status == "draft" and dup.created_by is None
    assert dup.notes == "Duplicated from INV-2\n\nn"
    lines = {(r.invoice_id, r.item_name, r.total) for r in tables["invoice_items"].collect()}
    # The duplicate copies the lines that the patch put on invoice 2, priced at the header rate of 16%.
    assert lines == {(1, "x", Decimal("100.00")), (3, "y", Decimal("23.20"))}
    ids = [r.id for r in tables["invoice_items"].collect()]
    assert len(ids) == len(set(ids))


def test_account_run_login_sees_deactivation(spark):
    # Accounts and requests made up for the test.
    users = spark.createDataFrame([
        _row(schemas.ADMIN_USERS, id=1, username="ana", role="admin", is_active=True,
             created_at=datetime(2024, 1, 1), updated_at=datetime(2024, 1, 1)),
        _row(schemas.ADMIN_USERS, id=2, username="bo", role="admin", is_active=True,
             created_at=datetime(2024, 1, 1), updated_at=datetime(2024, 1, 1)),
    ], schemas.ADMIN_USERS)
    req = _requests(spark, [
        (1, "login", None, None, '{"username": "ANA", "succeeded": true}'),
        (2, "user_update", 1, 2, '{"name": "Ana", "role": "editor", "is_active": false}'),
        (3, "login", None, None, '{"username": "ana", "succeeded": false}'),
        (4, "user_register", None, 1, '{"username": "cy", "name": null, "email": "c@x"}'),
        (5, "login", None, None, '{"username": "cy", "succeeded": true}'),
        (6, "user_delete", 2, 2, None),
        (7, "user_delete", 2, 1, None),
        (8, "login", None, None, '{"username": "bo", "succeeded": true}'),
    ])
    decisions, tables = account_change_run({"admin_users": users}, req)
    v = {r.seq: (r.accepted, r.reason) for r in decisions.collect()}
    assert v[3] == (False, "inactive_user") and v[6] == (False, "self_delete") and v[7] == (True, None)
    assert v[8] == (False, "unknown_user") and v[1] == (True, None) and v[5] == (True, None)
    final = {r.username: r for r in tables["admin_users"].collect()}
    assert set(final) == {"ana", "cy"}
    assert final["ana"].last_login == datetime(2025, 1, 2) and final["ana"].is_active is False
    assert final["cy"].id == 3 and final["cy"].name == "Administrator"
    assert final["cy"].last_login == datetime(2025, 1, 6)


def test_catalog_run_settles_slug_races_in_arrival_order(spark):
    from resinbook.plans.change_runs import catalog_change_run
    # Two products and requests made up for the test.
    base = dict(is_published=True, is_featured=False, is_taxable=True, price=Decimal("1.00"), stock_quantity=1,
                tax_rate=Decimal("0"), weight_unit="kg", created_at=datetime(2024, 1, 1),
                updated_at=datetime(2024, 1, 1))
    products = spark.createDataFrame([
        _row(schemas.PRODUCTS, id=1, name="One", slug="one", **base),
        _row(schemas.PRODUCTS, id=2, name="Two", slug="two", **base),
    ], schemas.PRODUCTS)
    req = _requests(spark, [
        (1, "product_create", None, 1, '{"name": "Foo", "seo_slug": null}'),
        (2, "product_patch", 1, 1, '{"seo_slug": "foo"}'),
        (3, "product_patch", 2, 1, '{"seo_slug": "bar"}'),
        (4, "product_create", None, 1, '{"name": "Bar"}'),
        (5, "product_patch", 1, 1, '{"seo_slug": "two"}'),
        (6, "product_delete", 2, 1, None),
        (7, "product_patch", 2, 1, '{"price": 9}'),
    ])
    decisions, tables = catalog_change_run({"products": products}, req)
    d = {r.seq: (r.accepted, r.reason) for r in decisions.collect()}
    assert d == {1: (True, None), 2: (False, "slug_taken"), 3: (True, None), 4: (False, "slug_taken"),
                 5: (False, "slug_taken"), 6: (True, None), 7: (False, "unknown_product")}
    final = {r.id: r.slug for r in tables["products"].collect()}
    assert final == {1: "one", 3: "foo"}
