"""Property tests: order-dependent jobs against a plain replay on generated input."""

import json
from datetime import datetime, timedelta
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from resinbook.operators import gallery
from resinbook.sources import schemas

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

amounts = st.one_of(st.none(), st.decimals(min_value=-50, max_value=400, places=2, allow_nan=False),
                    st.sampled_from(["12.50", "abc", ""]))
payment_requests = st.lists(st.tuples(st.integers(1, 4), amounts, st.booleans()), min_size=1, max_size=25)


def _invoices(spark):
    rows = []
    for i, total in ((1, "100.00"), (2, "250.00"), (3, "0.00")):
        values = {f.name: None for f in schemas.INVOICES.fields}
        values.update(id=i, total=Decimal(total), amount_paid=Decimal("0.00"), balance_due=Decimal(total),
                      status="pending", payment_status="unpaid")
        rows.append(tuple(values[f.name] for f in schemas.INVOICES.fields))
    return spark.createDataFrame(rows, schemas.INVOICES)


toggles = st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["s1", "s2", None]), st.sampled_from(["ip1", "ip2"]),
                             st.booleans()), min_size=1, max_size=30)


@SETTINGS
@given(toggles)
def test_like_state_is_toggle_parity(spark, events):
    # Gallery events generated for the test; item 3 does not exist; some rows are redelivered copies.
    items = spark.createDataFrame([
        tuple({"id": i, "slug": f"item-{i}", "views": 0, "likes_count": 5, "downloads": 0}.get(f.name)
              for f in schemas.GALLERY_ITEMS.fields) for i in (1, 2)], schemas.GALLERY_ITEMS)
    rows, liked = [], {}
    for seq, (gid, session, ip, repeat) in enumerate(events, start=1):
        row = (seq, datetime(2025, 1, 1), datetime(2025, 1, 1), "like_toggle", gid, None, session, ip)
        rows.extend([row, row] if repeat else [row])
        if gid in (1, 2):
            key = (gid, session or ip)
            liked[key] = not liked.get(key, False)
    ev = spark.createDataFrame(rows, schemas.GALLERY_EVENTS)
    got = {r.id: (r.liked_pairs, r.likes_count) for r in gallery.engagement_rollup(items, ev).collect()}
    want = {}
    for gid in (1, 2):
        n = sum(1 for (g, _), v in liked.items() if g == gid and v)
        want[gid] = (n, 5 + n)
    assert got == want


patch_bodies = st.fixed_dictionaries({}, optional={
    "total": st.one_of(st.none(), st.decimals(min_value=0, max_value=300, places=2, allow_nan=False)),
    "amount_paid": st.one_of(st.none(), st.decimals(min_value=0, max_value=300, places=2, allow_nan=False)),
    "status": st.sampled_from(["paid", "pending", "Paid", "draft"]),
    "notes": st.sampled_from(["x", None]),
})
patches = st.lists(st.tuples(st.integers(1, 4), patch_bodies, st.booleans()), min_size=1, max_size=20)


@SETTINGS
@given(patches)
def test_invoice_update_matches_replay(spark, reqs):
    # Invoice patches generated for the test; invoice 4 does not exist.
    from resinbook.operators import invoice_changes
    start = {1: ("pending", Decimal("100.00"), Decimal("0.00")), 2: ("draft", Decimal("50.00"), Decimal("20.00")),
             3: ("paid", Decimal("10.00"), Decimal("10.00"))}
    inv_rows = []
    for i, (status, total, paid) in start.items():
        values = {f.name: None for f in schemas.INVOICES.fields}
        values.update(id=i, status=status, payment_status="unpaid", total=total, amount_paid=paid,
                      balance_due=total - paid, tax_rate=Decimal("16.00"))
        inv_rows.append(tuple(values[f.name] for f in schemas.INVOICES.fields))
    state = {i: {"status": s, "total": t, "paid": p, "balance": t - p} for i, (s, t, p) in start.items()}
    rows, want = [], {}
    for seq, (target, body, broken) in enumerate(reqs, start=1):
        text = '{"total": ' if broken else json.dumps({k: (str(v) if isinstance(v, Decimal) else v)
                                                       for k, v in body.items()})
        rows.append((seq, datetime(2025, 1, 1) + timedelta(minutes=seq), "invoice_patch", target, 1, None,
                     "10.0.0.1", text))
        s = state.get(target)
        if broken:
            want[seq] = ("malformed_body", s["status"] if s else None, s["balance"] if s else None)
            continue
        if s is None:
            want[seq] = ("unknown_invoice", None, None)
            continue
        if s["status"] == "paid":
            want[seq] = ("paid_invoice", s["status"], s["balance"])
            continue
        if "status" in body:
            s["status"] = body["status"]
        if "total" in body:
            s["total"] = body["total"]
        if "total" in body or "amount_paid" in body:
            paid = body["amount_paid"] if "amount_paid" in body else s["paid"]
            s["balance"] = None if s["total"] is None or paid is None else s["total"] - paid
            if s["balance"] is not None and s["balance"] <= 0:
                s["status"] = "paid"
        if body.get("status") == "paid":
            s["balance"] = Decimal("0.00")
        want[seq] = (None, s["status"], s["balance"])
    req = spark.createDataFrame(rows, schemas.API_REQUESTS)
    inv = spark.createDataFrame(inv_rows, schemas.INVOICES)
    got = {r.seq: (r.reason, r.status, r.balance_due) for r in invoice_changes.invoice_update(inv, req).collect()}
    assert got == want


logins = st.lists(st.tuples(st.sampled_from(["ana", "ANA", "bo", "cy", "zed"]), st.one_of(st.booleans(), st.none()),
                            st.booleans()), min_size=1, max_size=20)


@SETTINGS
@given(logins)
def test_last_login_matches_replay(spark, reqs):
    # Accounts and login outcomes generated for the test; "bo" is inactive and "zed" does not exist.
    from resinbook.operators import accounts
    users = spark.createDataFrame([
        tuple({"id": i, "username": u, "role": "admin", "is_active": active, "created_at": datetime(2024, 1, 1),
               "updated_at": datetime(2024, 1, 1), "last_login": datetime(2024, 6, 1)}.get(f.name)
              for f in schemas.ADMIN_USERS.fields)
        for i, u, active in ((1, "ana", True), (2, "bo", False), (3, "cy", True))], schemas.ADMIN_USERS)
    last = {1: datetime(2024, 6, 1), 2: datetime(2024, 6, 1), 3: datetime(2024, 6, 1)}
    ids = {"ana": 1, "cy": 3}
    rows = []
    for seq, (name, ok, broken) in enumerate(reqs, start=1):
        at = datetime(2025, 1, 1) + timedelta(minutes=seq)
        text = '{"username": ' if broken else json.dumps({"username": name, "succeeded": ok})
        rows.append((seq, at, "login", None, None, None, "10.0.0.1", text))
        uid = ids.get(name.lower())
        if not broken and uid is not None:
            last[uid] = at if ok is True else None
    req = spark.createDataFrame(rows, schemas.API_REQUESTS)
    got = {r.id: r.last_login for r in accounts.user_last_login(users, req).collect()}
    assert got == last


slug_patches = st.lists(st.tuples(st.integers(1, 4),
                                  st.sampled_from([{"seo_slug": "a"}, {"seo_slug": "b"}, {"seo_slug": "c"},
                                                   {"seo_slug": "A"}, {"name": "C"}, {"name": "Bee"}, {"price": 3},
                                                   {"seo_slug": "dup"}, {"seo_slug": ""}])),
                        min_size=1, max_size=15)


@SETTINGS
@given(slug_patches)
def test_product_slug_claims_match_replay(spark, reqs):
    # Products and patches generated for the test; products 2 and 3 share an opening slug, 4 does not exist.
    from resinbook.operators import products as product_ops
    opening = {1: "a", 2: "dup", 3: "dup"}
    base = dict(is_published=True, is_featured=False, is_taxable=True, price=Decimal("1.00"), stock_quantity=1,
                tax_rate=Decimal("0"), weight_unit="kg", created_at=datetime(2024, 1, 1),
                updated_at=datetime(2024, 1, 1))
    prods = spark.createDataFrame([
        tuple(dict(base, id=i, name=f"P{i}", slug=s).get(f.name) for f in schemas.PRODUCTS.fields)
        for i, s in opening.items()], schemas.PRODUCTS)
    current, claims, want, rows = dict(opening), {}, {}, []
    for seq, (target, body) in enumerate(reqs, start=1):
        rows.append((seq, datetime(2025, 1, 1) + timedelta(minutes=seq), "product_patch", target, 1, None,
                     "10.0.0.1", json.dumps(body)))
        if target not in current:
            want[seq] = "unknown_product"
            continue
        if body.get("seo_slug"):
            new = body["seo_slug"]
        elif body.get("name") is not None:
            new = body["name"].lower()
        else:
            new = current[target]
        taken = new != current[target] and (
            any(s.lower() == new.lower() for i, s in opening.items() if i != target)
            or claims.get(new.lower(), target) != target)
        if taken:
            want[seq] = "slug_taken"
            continue
        claims.setdefault(new.lower(), target)
        current[target] = new
        want[seq] = None
    req = spark.createDataFrame(rows, schemas.API_REQUESTS)
    got = {r.seq: r.reason for r in product_ops.product_update(prods, req).collect()}
    assert got == want


settlements = st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["card", "", None, "cash"]),
                                 st.sampled_from(["2025-02-01", None, "not a date"]), st.booleans()),
                       min_size=1, max_size=15)


@SETTINGS
@given(settlements)
def test_mark_paid_matches_replay(spark, reqs):
    # Settlement requests generated for the test; invoice 3 does not exist.
    from datetime import date

    from resinbook.operators import invoice_changes
    inv_rows = []
    balance = {1: Decimal("40.00"), 2: Decimal("0.00")}
    for i, bal in balance.items():
        values = {f.name: None for f in schemas.INVOICES.fields}
        values.update(id=i, status="pending", total=Decimal("40.00"), amount_paid=Decimal("40.00") - bal,
                      balance_due=bal)
        inv_rows.append(tuple(values[f.name] for f in schemas.INVOICES.fields))
    rows, want = [], {}
    for seq, (target, method, pay_date, broken) in enumerate(reqs, start=1):
        at = datetime(2025, 1, 1) + timedelta(days=seq)
        text = '{"payment_method": ' if broken else json.dumps({"payment_method": method, "payment_date": pay_date})
        rows.append((seq, at, "invoice_mark_paid", target, 1, None, "10.0.0.1", text))
        if broken:
            want[seq] = ("malformed_body", None, None, None)
        elif target not in balance:
            want[seq] = ("unknown_invoice", None, None, None)
        else:
            day = date(2025, 2, 1) if pay_date == "2025-02-01" else at.date()
            want[seq] = (None, balance[target], method or "other", day)
            balance[target] = Decimal("0.00")
    req = spark.createDataFrame(rows, schemas.API_REQUESTS)
    inv = spark.createDataFrame(inv_rows, schemas.INVOICES)
    got = {r.seq: (r.reason, r.payment_amount, r.payment_method, r.paid_date)
           for r in invoice_changes.invoice_mark_paid(inv, spark.createDataFrame([], schemas.INVOICE_PAYMENTS),
                                                      req).collect()}
    assert got == want


status_changes = st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["converted", "viewed", "Converted", "void",
                                                                        "pending", None]), st.booleans()),
                          min_size=1, max_size=15)


@SETTINGS
@given(status_changes)
def test_quotation_status_matches_replay(spark, reqs):
    # Status requests generated for the test; quotation 3 does not exist.
    from resinbook.operators import quotations as q_ops
    statuses = {"pending", "viewed", "processing", "converted", "expired", "cancelled"}
    current = {1: "pending", 2: "converted"}
    q_rows = []
    for i, st_ in current.items():
        values = {f.name: None for f in schemas.QUOTATIONS.fields}
        values.update(id=i, quotation_id=f"QUO-{i:09d}", status=st_)
        q_rows.append(tuple(values[f.name] for f in schemas.QUOTATIONS.fields))
    rows, want = [], {}
    for seq, (target, status, broken) in enumerate(reqs, start=1):
        at = datetime(2025, 1, 1) + timedelta(hours=seq)
        rows.append((seq, at, "quotation_status", target, 1, None, "10.0.0.1",
                     '{"status": ' if broken else json.dumps({"status": status})))
        if broken:
            reason = "malformed_body"
        elif target not in current:
            reason = "unknown_quotation"
        elif status not in statuses:
            reason = "invalid_status"
        else:
            reason = None
            current[target] = status
        want[seq] = (reason, current.get(target), reason is None and status == "converted")
    req = spark.createDataFrame(rows, schemas.API_REQUESTS)
    quotes = spark.createDataFrame(q_rows, schemas.QUOTATIONS)
    notes = spark.createDataFrame([], schemas.QUOTATION_NOTIFICATIONS)
    got = {r.seq: (r.reason, r.status, r.notification_added)
           for r in q_ops.quotation_set_status(quotes, notes, req).collect()}
    assert got == want


creations = st.lists(st.tuples(st.sampled_from(["Deep Pour", "deep  pour", "Crème & Co", "", None, "Table"]),
                               st.sampled_from([None, "", "table", "DEEP-POUR"]), st.booleans()),
                     min_size=1, max_size=12)


@SETTINGS
@given(creations)
def test_product_create_matches_replay(spark, reqs):
    # Product creation requests generated for the test; "table" is an opening slug.
    from resinbook.operators import products as product_ops
    from tests.test_replays import product_slug
    base = dict(is_published=True, is_featured=False, is_taxable=True, price=Decimal("1.00"), stock_quantity=1,
                tax_rate=Decimal("0"), weight_unit="kg", created_at=datetime(2024, 1, 1),
                updated_at=datetime(2024, 1, 1))
    prods = spark.createDataFrame([tuple(dict(base, id=7, name="Table", slug="Table").get(f.name)
                                         for f in schemas.PRODUCTS.fields)], schemas.PRODUCTS)
    taken, next_id, rows, want = {"table"}, 7, [], {}
    for seq, (name, seo, broken) in enumerate(reqs, start=1):
        text = '{"name": ' if broken else json.dumps({"name": name, "seo_slug": seo, "category": "Resin"})
        rows.append((seq, datetime(2025, 1, 1), "product_create", None, 1, None, "10.0.0.1", text))
        if broken:
            want[seq] = ("malformed_body", None)
            continue
        if not name:
            want[seq] = ("missing_name", None)
            continue
        slug = seo or product_slug(name)
        if slug.lower() in taken:
            want[seq] = ("slug_taken", None)
            continue
        taken.add(slug.lower())
        next_id += 1
        want[seq] = (None, f"RES-{next_id:06d}")
    req = spark.createDataFrame(rows, schemas.API_REQUESTS)
    got = {r.seq: (r.reason, r.sku) for r in product_ops.product_create(prods, req).collect()}
    assert got == want
