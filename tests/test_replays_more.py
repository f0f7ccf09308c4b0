"""More jobs against plain Python replays of their rules."""

import json
import os
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.test_functions import age_model, compact_model
from tests.test_replays import body, product_slug, requests, rows, spark_rows

AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)


@pytest.fixture(params=["sf0.01", "odd"])
def snapshot(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def utc_day(ts):
    return ts.astimezone(timezone.utc).date()


def test_invoice_duplicate(spark, snapshot):
    inv = {r["id"]: r for r in rows(snapshot, "invoices")}
    counts = {}
    for r in rows(snapshot, "invoice_items"):
        counts[r["invoice_id"]] = counts.get(r["invoice_id"], 0) + 1
    next_id = max(inv)
    want = {}
    for r in requests(snapshot, "invoice_duplicate"):
        src = inv.get(r["target_id"])
        if src is None:
            want[r["seq"]] = (False, None, None, None, None)
            continue
        next_id += 1
        day = utc_day(r["received_at"])
        notes = None if src["notes"] is None else f"Duplicated from {src['invoice_number']}\n\n{src['notes']}"
        want[r["seq"]] = (True, next_id, f"INV-{day.year}{next_id:09d}", notes, counts.get(src["id"], 0))
    got = {k: (v["accepted"], v["new_id"], v["invoice_number"], v["notes"], v["line_count"])
           for k, v in spark_rows(spark, snapshot, "invoice_duplicate").items()}
    assert got == want


def test_quotation_open(spark, snapshot):
    quotes = {r["id"]: r for r in rows(snapshot, "quotations")}
    viewed = {r["quotation_id"] for r in rows(snapshot, "quotation_notifications")
              if r["notification_type"] == "viewed"}
    first = {}
    for r in requests(snapshot, "quotation_view"):
        if r["target_id"] in quotes:
            first.setdefault(r["target_id"], r["received_at"])
    want = {}
    for qid, at in first.items():
        q = quotes[qid]
        pending = q["status"] == "pending"
        want[qid] = ("viewed" if pending else q["status"], at if pending else q["viewed_at"], qid not in viewed)
    got = {k: (v["status"], v["viewed_at"], v["notification_added"])
           for k, v in spark_rows(spark, snapshot, "quotation_open", key="id").items()}
    norm = (lambda d: {k: (a, None if b is None else b.replace(tzinfo=None) if b.tzinfo is None
                           else b.astimezone(timezone.utc).replace(tzinfo=None), c) for k, (a, b, c) in d.items()})
    assert norm(got) == norm(want)


def test_quotation_delete(spark, snapshot):
    quotes = {r["id"] for r in rows(snapshot, "quotations")}
    items, notes = {}, {}
    for r in rows(snapshot, "quotation_items"):
        items[r["quotation_id"]] = items.get(r["quotation_id"], 0) + 1
    for r in rows(snapshot, "quotation_notifications"):
        notes[r["quotation_id"]] = notes.get(r["quotation_id"], 0) + 1
    gone, want = set(), {}
    for r in requests(snapshot, "quotation_delete"):
        t = r["target_id"]
        if t not in quotes or t in gone:
            want[r["seq"]] = (False, "unknown_quotation", None, None)
        else:
            gone.add(t)
            want[r["seq"]] = (True, None, items.get(t, 0), notes.get(t, 0))
    got = {k: (v["accepted"], v["reason"], v["items_removed"], v["notifications_removed"])
           for k, v in spark_rows(spark, snapshot, "quotation_delete").items()}
    assert got == want


def test_quotation_convert(spark, snapshot):
    quotes = {r["id"]: r for r in rows(snapshot, "quotations")}
    lines = {}
    for r in rows(snapshot, "quotation_items"):
        lines[r["quotation_id"]] = lines.get(r["quotation_id"], 0) + 1
    next_id = max(r["id"] for r in rows(snapshot, "invoices"))
    want = {}
    for r in requests(snapshot, "quotation_convert"):
        q = quotes.get(r["target_id"])
        if q is None:
            want[r["seq"]] = (False, None, None, None)
            continue
        next_id += 1
        total = q["total"]
        if not total:
            sub = q["subtotal"] or Decimal(0)
            tax = q["vat"] if q["vat"] else sub * 16 / 100
            total = (sub + tax).quantize(Decimal("0.01"), ROUND_HALF_UP)
        want[r["seq"]] = (True, next_id, total, lines.get(q["id"], 0))
    got = {k: (v["accepted"], v["invoice_id"], v["invoice_total"], v["line_count"])
           for k, v in spark_rows(spark, snapshot, "quotation_convert").items()}
    assert got == want


@pytest.mark.parametrize("kind,job,table,title", [("gallery_create", "gallery_create", "gallery_items", "title"),
                                                  ("user_register", "user_import", "admin_users", "username")])
def test_insert_if_unique(spark, snapshot, kind, job, table, title):
    existing = rows(snapshot, table)
    key_col = "slug" if table == "gallery_items" else "username"
    taken = {r[key_col].lower() for r in existing}
    next_id = max(r["id"] for r in existing)
    want = {}
    for r in requests(snapshot, kind):
        b = body(r)
        if b is None:
            want[r["seq"]] = (False, "malformed_body", None)
            continue
        if not b.get(title):
            want[r["seq"]] = (False, "missing_title" if kind == "gallery_create" else "missing_username", None)
            continue
        key = product_slug(b[title]) if kind == "gallery_create" else b[title]
        if key.lower() in taken:
            want[r["seq"]] = (False, "slug_taken" if kind == "gallery_create" else "username_taken", None)
            continue
        taken.add(key.lower())
        next_id += 1
        want[r["seq"]] = (True, None, next_id)
    got = {k: (v["accepted"], v["reason"], v["id"]) for k, v in spark_rows(spark, snapshot, job).items()}
    assert got == want


def project_slug(text):
    import re
    return re.sub(r"^-|-$", "", re.sub(r"[^a-z0-9]+", "-", text.lower()))


def test_project_create(spark, snapshot):
    next_id = max(r["id"] for r in rows(snapshot, "projects"))
    want = {}
    for r in requests(snapshot, "project_create"):
        b = body(r)
        if b is None:
            want[r["seq"]] = (False, "malformed_body", None, None, None)
            continue
        if not b.get("title") and not b.get("slug"):
            want[r["seq"]] = (False, "missing_title", None, None, None)
            continue
        next_id += 1
        specs = "[]" if b.get("specs") is None else json.dumps(b["specs"], separators=(",", ":"))
        want[r["seq"]] = (True, None, next_id, b.get("slug") or project_slug(b["title"]), specs)
    got = {k: (v["accepted"], v["reason"], v["id"], v["slug"], v["specs"])
           for k, v in spark_rows(spark, snapshot, "project_create").items()}
    assert got == want


def test_user_last_login(spark, snapshot):
    users = {r["id"]: r for r in rows(snapshot, "admin_users")}
    by_name = {}
    for u in users.values():
        if u["is_active"]:
            by_name.setdefault(u["username"].lower(), u["id"])
    last = {i: u["last_login"] for i, u in users.items()}
    for r in requests(snapshot, "login"):
        b = body(r)
        if b is None or not isinstance(b.get("username"), str):
            continue
        uid = by_name.get(b["username"].lower())
        if uid is not None:
            last[uid] = r["received_at"] if b.get("succeeded") is True else None
    got = {k: v["last_login"] for k, v in spark_rows(spark, snapshot, "user_last_login", key="id").items()}
    norm = (lambda d: {k: None if v is None else v.astimezone(timezone.utc).replace(tzinfo=None)
                       if v.tzinfo else v for k, v in d.items()})
    assert norm(got) == norm(last)


def test_gallery_update(spark, snapshot):
    items = {r["id"]: dict(r) for r in rows(snapshot, "gallery_items")}
    for r in requests(snapshot, "gallery_patch"):
        b = body(r)
        it = items.get(r["target_id"])
        if b is None or it is None:
            continue
        for k, v in b.items():
            if k in it and k not in ("id", "created_at", "updated_at"):
                it[k] = json.dumps(v, separators=(",", ":")) if isinstance(v, (list, dict)) else v
        if "title" in b and b["title"] is not None:
            it["slug"] = product_slug(b["title"])
        elif "title" in b:
            it["slug"] = None
    want = {i: (it["title"], it["slug"], it["type"], it["tags"], it["sort_order"]) for i, it in items.items()}
    got = {k: (v["title"], v["slug"], v["type"], v["tags"], v["sort_order"])
           for k, v in spark_rows(spark, snapshot, "gallery_update", key="id").items()}
    assert got == want


def test_gallery_published(spark, snapshot):
    def tags(text):
        try:
            v = json.loads(text) if text and text.strip() else []
        except ValueError:
            return []
        return [x if isinstance(x, str) else json.dumps(x) for x in v] if isinstance(v, list) else []

    want = {}
    for g in rows(snapshot, "gallery_items"):
        if not g["is_published"]:
            continue
        created = g["created_at"].astimezone(timezone.utc)
        want[g["id"]] = (g["slug"], tags(g["tags"]), compact_model(g["views"]), compact_model(g["likes_count"]),
                         age_model(created, AS_OF), created.strftime("%Y-%m-%d"))
    got = {k: (v["slug"], v["tags"], v["views_display"], v["likes_display"], v["date"], v["date_added"])
           for k, v in spark_rows(spark, snapshot, "gallery_published", key="id").items()}
    assert got == want



def test_gallery_featured(spark, snapshot):
    items = [g for g in rows(snapshot, "gallery_items") if g["is_published"] and g["is_featured"]]
    items.sort(key=lambda g: (g["sort_order"], -g["created_at"].timestamp(), g["id"]))
    want = {g["id"]: (g["sort_order"], compact_model(g["views"]), compact_model(g["likes_count"]),
                      age_model(g["created_at"].astimezone(timezone.utc), AS_OF)) for g in items[:6]}
    got = {k: (v["sort_order"], v["views_display"], v["likes_display"], v["date"])
           for k, v in spark_rows(spark, snapshot, "gallery_featured", key="id").items()}
    assert got == want
