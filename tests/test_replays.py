"""Change jobs against a plain Python replay of their rules, one request at a
time in arrival order, over the sf0.01 tables."""

import json
import re
import unicodedata
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from resinbook import jobs


@pytest.fixture(params=["sf0.01", "odd"])
def snapshot(request):
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def rows(sf, name):
    return pq.read_table(f"{sf}/{name}.parquet").to_pylist()


def requests(sf, *kinds):
    return sorted((r for r in rows(sf, "api_requests") if r["kind"] in kinds), key=lambda r: r["seq"])


def body(r):
    try:
        b = json.loads(r["body"]) if r["body"] is not None else None
    except ValueError:
        return None
    return b if isinstance(b, dict) else None


def spark_rows(spark, sf, name, key="seq"):
    return {r[key]: r.asDict() for r in getattr(jobs, name)(spark, sf).collect()}


def test_invoice_mark_sent(spark, snapshot):
    inv = {r["id"]: dict(r) for r in rows(snapshot, "invoices")}
    want = {}
    for r in requests(snapshot, "invoice_mark_sent"):
        i = inv.get(r["target_id"])
        if i is None:
            want[r["seq"]] = (False, "unknown_invoice", None)
        elif (i["status"] or "").lower() != "draft":
            want[r["seq"]] = (False, "not_draft", i["status"])
        else:
            i["status"] = "pending"
            want[r["seq"]] = (True, None, "pending")
    got = {k: (v["accepted"], v["reason"], v["status"])
           for k, v in spark_rows(spark, snapshot, "invoice_mark_sent").items()}
    assert got == want


def test_invoice_delete_drafts(spark, snapshot):
    inv = {r["id"]: r for r in rows(snapshot, "invoices")}
    lines = {}
    for r in rows(snapshot, "invoice_items"):
        lines[r["invoice_id"]] = lines.get(r["invoice_id"], 0) + 1
    gone, want = set(), {}
    for r in requests(snapshot, "invoice_delete"):
        t = r["target_id"]
        if t not in inv or t in gone:
            want[r["seq"]] = (False, "unknown_invoice", None)
        elif inv[t]["status"] != "draft":
            want[r["seq"]] = (False, "not_draft", None)
        else:
            gone.add(t)
            want[r["seq"]] = (True, None, lines.get(t, 0))
    got = {k: (v["accepted"], v["reason"], v["lines_removed"])
          
           for k, v in spark_rows(spark, snapshot, "invoice_delete_drafts").items()}
    assert got == want


def test_invoice_mark_paid(spark, snapshot):
    inv = {r["id"]: dict(r) for r in rows(snapshot, "invoices")}
    want = {}
    for r in requests(snapshot, "invoice_mark_paid"):
        b = body(r)
        if b is None:
            want[r["seq"]] = (False, "malformed_body", None, None)
            continue
        i = inv.get(r["target_id"])
        if i is None:
            want[r["seq"]] = (False, "unknown_invoice", None, None)
            continue
        method = b.get("payment_method") or "other"
        want[r["seq"]] = (True, None, i["balance_due"], method)
        i["balance_due"] = Decimal("0.00")
    got = {k: (v["accepted"], v["reason"], v["payment_amount"], v["payment_method"])
          
           for k, v in spark_rows(spark, snapshot, "invoice_mark_paid").items()}
    assert got == want


STATUSES = {"pending", "viewed", "processing", "converted", "expired", "cancelled"}


def test_quotation_set_status(spark, snapshot):
    q = {r["id"]: dict(r) for r in rows(snapshot, "quotations")}
    want = {}
    for r in requests(snapshot, "quotation_status"):
        b = body(r)
        t = q.get(r["target_id"])
        if b is None:
            reason = "malformed_body"
        elif t is None:
            reason = "unknown_quotation"
        elif b.get("status") not in STATUSES:
            reason = "invalid_status"
        else:
            reason = None
            t["status"] = b["status"]
        want[r["seq"]] = (reason is None, reason, t["status"] if t else None,
                          reason is None and b.get("status") == "converted")
    got = {k: (v["accepted"], v["reason"], v["status"], v["notification_added"])
          
           for k, v in spark_rows(spark, snapshot, "quotation_set_status").items()}
    assert got == want


def test_user_apply_changes(spark, snapshot):
    users = {r["id"]: dict(r) for r in rows(snapshot, "admin_users")}
    want = {}
    for r in requests(snapshot, "user_update", "user_delete"):
        u = users.get(r["target_id"])
        if r["kind"] == "user_update":
            b = body(r)
            if b is None:
                reason = "malformed_body"
            elif u is None:
                reason = "unknown_user"
            else:
                reason = None
                active = b.get("is_active")
                u.update(name=b.get("name"), email=b.get("email"), role=b.get("role"),
                         is_active=None if active is None else bool(active))
        else:
            if u is None:
                reason = "unknown_user"
            elif r["actor_id"] == r["target_id"]:
                reason = "self_delete"
            else:
                reason = None
                del users[r["target_id"]]
                u = None
        want[r["seq"]] = (reason is None, reason, u["name"] if u else None, u["is_active"] if u else None)
    got = {k: (v["accepted"], v["reason"], v["name"], v["is_active"])
          
           for k, v in spark_rows(spark, snapshot, "user_apply_changes").items()}
    assert got == want


def product_slug(text):
    s = text.lower()
    s = "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c))
    s = s.replace("&", " and ")
    s = re.sub(r"[^\w\s-]|_", "", s).strip()
    return re.sub(r"[\s-]+", "-", s)


def test_product_create(spark, snapshot):
    taken = {r["slug"].lower() for r in rows(snapshot, "products")}
    next_id = max(r["id"] for r in rows(snapshot, "products"))
    want = {}
    for r in requests(snapshot, "product_create"):
        b = body(r)
        if b is None:
            want[r["seq"]] = (False, "malformed_body", None, None)
            continue
        if not b.get("name"):
            want[r["seq"]] = (False, "missing_name", None, None)
            continue
        slug = b.get("seo_slug") or product_slug(b["name"])
        if slug.lower() in taken:
            want[r["seq"]] = (False, "slug_taken", None, None)
            continue
        taken.add(slug.lower())
        next_id += 1
        cat = b.get("category")
        sku = b.get("sku") or f"{(cat[:3].upper() if cat else 'PRD')}-{next_id % 1000000:06d}"
        want[r["seq"]] = (True, None, slug, sku)
    got = {k: (v["accepted"], v["reason"], v["slug"], v["sku"])
           for k, v in spark_rows(spark, snapshot, "product_create").items()}
    assert got == want


def test_quotation_intake_ids_and_amounts(spark, snapshot):
    next_id = max(r["id"] for r in rows(snapshot, "quotations"))
    want = {}
    for r in requests(snapshot, "quotation_submit"):
        b = body(r)
        if b is None:
            want[r["seq"]] = (False, "malformed_body", None, None)
            continue
        c = b.get("customer") if isinstance(b.get("customer"), dict) else {}
        if not c.get("name") or not c.get("email"):
            want[r["seq"]] = (False, "missing_customer", None, None)
            continue
        if not b.get("items"):
            want[r["seq"]] = (False, "no_items", None, None)
            continue
        next_id += 1
        total = b.get("total")
        total = None if total is None else Decimal(str(total)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        want[r["seq"]] = (True, None, f"QUO-{next_id:09d}", total)
    got = {k: (v["accepted"], v["reason"], v["quotation_id"], v["total"])
          
           for k, v in spark_rows(spark, snapshot, "quotation_intake").items()}
    assert got == want


@pytest.mark.parametrize("kind,job,ids_field,actions", [
    ("product_bulk", "product_bulk_update", "productIds", {"publish": "is_published", "feature": "is_featured",
                                                            "stock_status": "stock_status"}),
    ("gallery_bulk", "gallery_bulk_update", "itemIds", {"publish": "is_published", "feature": "is_featured"}),
])
def test_bulk_updates(spark, snapshot, kind, job, ids_field, actions):
    table = "products" if kind == "product_bulk" else "gallery_items"
    state = {r["id"]: dict(r, deleted=False) for r in rows(snapshot, table)}
    for r in requests(snapshot, kind):
        b = body(r)
        if b is None or not b.get(ids_field) or b.get("action") not in set(actions) | {"delete"}:
            continue
        for raw in b[ids_field]:
            try:
                i = int(raw)
            except (TypeError, ValueError):
                continue
            s = state.get(i)
            if s is None or s["deleted"]:
                continue
            if b["action"] == "delete":
                s["deleted"] = True
            else:
                v = b.get("value")
                col = actions[b["action"]]
                s[col] = v if col == "stock_status" else (None if v is None else bool(v))
    cols = list(actions.values()) + ["deleted"]
    want = {i: tuple(s[c] for c in cols) for i, s in state.items()}
    got = {k: tuple(v[c] for c in cols) for k, v in spark_rows(spark, snapshot, job, key="id").items()}
    assert got == want


def test_product_update(spark, snapshot):
    products = {r["id"]: dict(r) for r in rows(snapshot, "products")}
    opening = {i: p["slug"] for i, p in products.items()}
    claims = {}
    want = {}
    for r in requests(snapshot, "product_patch"):
        b = body(r)
        p = products.get(r["target_id"])
        if b is None:
            want[r["seq"]] = (False, "malformed_body", p["name"] if p else None, p["slug"] if p else None)
            continue
        if p is None:
            want[r["seq"]] = (False, "unknown_product", None, None)
            continue
        if b.get("seo_slug"):
            new = b["seo_slug"]
        elif "name" in b and b["name"] is not None:
            new = product_slug(b["name"])
        else:
            new = p["slug"]
        taken = new != p["slug"] and (
            any(s.lower() == new.lower() for i, s in opening.items() if i != r["target_id"])
            or claims.get(new.lower(), r["target_id"]) != r["target_id"])
        if taken:
            want[r["seq"]] = (False, "slug_taken", p["name"], p["slug"])
            continue
        claims.setdefault(new.lower(), r["target_id"])
        if "name" in b:
            p["name"] = b["name"]
        p["slug"] = new
        want[r["seq"]] = (True, None, p["name"], p["slug"])
    got = {k: (v["accepted"], v["reason"], v["name"], v["slug"])
           for k, v in spark_rows(spark, snapshot, "product_update").items()}
    assert got == want


def test_invoice_update_and_lines(spark, snapshot):
    inv = {r["id"]: dict(r) for r in rows(snapshot, "invoices")}
    want, lines = {}, {}
    cents = Decimal("0.01")
    for r in requests(snapshot, "invoice_patch"):
        b = body(r)
        i = inv.get(r["target_id"])
        if b is None:
            want[r["seq"]] = (False, "malformed_body", i["status"] if i else None, i["balance_due"] if i else None)
            continue
        if i is None:
            want[r["seq"]] = (False, "unknown_invoice", None, None)
            continue
        if i["status"] == "paid":
            want[r["seq"]] = (False, "paid_invoice", i["status"], i["balance_due"])
            continue
        rate_before = i["tax_rate"]
        num = (lambda v: None if v is None else Decimal(str(v)).quantize(cents, ROUND_HALF_UP))
        if "status" in b:
            i["status"] = b["status"]
        if "total" in b:
            i["total"] = num(b["total"])
        if "tax_rate" in b:
            i["tax_rate"] = num(b["tax_rate"])
        if "total" in b or "amount_paid" in b:
            paid = num(b["amount_paid"]) if "amount_paid" in b else i["amount_paid"]
            i["balance_due"] = None if i["total"] is None or paid is None else i["total"] - paid
            if i["balance_due"] is not None and i["balance_due"] <= 0:
                i["status"], i["payment_status"] = "paid", "paid"
            elif paid is not None and paid > 0:
                i["payment_status"] = "partial"
        if b.get("status") == "paid":
            i["payment_status"], i["balance_due"] = "paid", Decimal("0.00")
        want[r["seq"]] = (True, None, i["status"], i["balance_due"])
        if "items" in b:
            total = Decimal("0")
            for it in b["items"] or []:
                net = num(it.get("unit_price")) * Decimal(str(it.get("quantity"))).quantize(cents, ROUND_HALF_UP)
                rate = num(it.get("tax_rate")) or rate_before or Decimal(0)
                total += (net + net * rate / 100).quantize(cents, ROUND_HALF_UP)
            lines[r["seq"]] = (len(b["items"] or []), total)
    got = {k: (v["accepted"], v["reason"], v["status"], v["balance_due"])
          
           for k, v in spark_rows(spark, snapshot, "invoice_update").items()}
    assert got == want
    got_lines = {k: (v["line_count"], v["lines_total"])
                 for k, v in spark_rows(spark, snapshot, "invoice_replace_items").items()
                 if v["accepted"]}
    assert got_lines == lines


def test_json_columns_decode(spark, snapshot):
    def decode(text, kind):
        if text is None or text.strip() == "":
            return ([] if kind is list else {}), None
        try:
            v = json.loads(text)
        except ValueError:
            return None, text
        if not isinstance(v, kind):
            return None, text
        text_of = (lambda x: x if isinstance(x, str) else json.dumps(x, separators=(",", ":")))
        return ([text_of(x) for x in v] if kind is list else {k: text_of(x) for k, x in v.items()}), None

    want = {}
    for p in rows(snapshot, "products"):
        out = []
        for col, kind in (("features", list), ("applications", list), ("seo_keywords", list),
                          ("technical_specs", dict)):
            out.extend(decode(p[col], kind))
        want[p["id"]] = tuple(out)
    got = {}
    for r in jobs.json_columns_decode(spark, snapshot).collect():
        got[r.id] = (r.features, r.features_raw, r.applications, r.applications_raw, r.seo_keywords,
                     r.seo_keywords_raw, r.technical_specs, r.technical_specs_raw)
    assert got == want


def test_json_encode_round_trip(spark, snapshot):
    from resinbook.functions import json_cols
    from resinbook.sources.tables import table_scan
    decoded = json_cols.json_columns_decode(table_scan(spark, snapshot, "products"))
    encoded = json_cols.json_columns_encode(decoded)
    again = json_cols.json_columns_decode(encoded.join(table_scan(spark, snapshot, "products").drop(
        "features", "applications", "seo_keywords", "technical_specs"), "id"))
    cols = ["id", "features", "applications", "seo_keywords", "technical_specs"]
    first = {r.id: tuple(r) for r in decoded.select(*cols).collect()}
    second = {r.id: tuple(r) for r in again.select(*cols).collect()}
    assert first == second


def test_product_replace_images(spark, snapshot):
    accepted = {k for k, v in spark_rows(spark, snapshot, "product_update").items() if v["accepted"]}
    last = {}
    for r in requests(snapshot, "product_patch"):
        b = body(r)
        if r["seq"] in accepted and b is not None and "gallery_images" in b:
            urls = b["gallery_images"] if isinstance(b["gallery_images"], list) else []
            last[r["target_id"]] = (",".join(urls), len(urls))
    got = {k: (v["image_urls"], v["image_count"])
           for k, v in spark_rows(spark, snapshot, "product_replace_images", key="product_id").items()}
    assert got == last


def test_project_update(spark, snapshot):
    projects = {r["id"]: dict(r) for r in rows(snapshot, "projects")}
    for r in requests(snapshot, "project_patch"):
        b = body(r)
        p = projects.get(r["target_id"])
        if b is None or p is None:
            continue
        for k, v in b.items():
            if k in p and k not in ("id", "slug", "created_at", "updated_at"):
                p[k] = json.dumps(v, separators=(",", ":")) if isinstance(v, (list, dict)) else v
    want = {i: (p["title"], p["slug"], p["category"], p["specs"], p["is_published"]) for i, p in projects.items()}
    got = {k: (v["title"], v["slug"], v["category"], v["specs"], v["is_published"])
           for k, v in spark_rows(spark, snapshot, "project_update", key="id").items()}
    assert got == want
