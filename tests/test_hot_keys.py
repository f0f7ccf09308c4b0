"""Reports whose rows mostly belong to one customer, basket or visitor: the cut into parts must not show in the result."""

import json
import os
import random
from datetime import datetime, timedelta

import pytest

from resinbook import jobs
from resinbook.functions import running
from resinbook.operators import gallery, related, resends, statements
from resinbook.sources import schemas
from resinbook.sources.tables import load


@pytest.mark.parametrize("span", [1, 7, 1_000_000])
def test_statements_do_not_depend_on_slices(spark, tiny, monkeypatch, span):
    monkeypatch.setattr(running, "SLICE_SPAN", span)
    invoices, payments = load(spark, tiny, "invoices", "invoice_payments")
    # Every document belongs to one customer.
    one = invoices.selectExpr("* EXCEPT (customer_name, customer_email)", "'A' AS customer_name", "'a@x' AS customer_email").select(*invoices.columns)
    rows = sorted(statements.customer_statements(one, payments).collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(1, len(rows) + 1)) and len(rows) > 100
    assert [(r.entry_date, r.entry, r.document_id) for r in rows] == sorted((r.entry_date, r.entry, r.document_id) for r in rows)
    total = 0
    for r in rows:
        total += r.amount
        assert r.balance == total


def test_likes_do_not_depend_on_slices(spark, tiny, monkeypatch):
    items, events = load(spark, tiny, "gallery_items", "gallery_events")
    one = events.withColumns({"session_id": events.ip.substr(1, 0)})  # one visitor for all
    whole = {tuple(r) for r in gallery.gallery_engagement_daily(items, one).collect()}
    monkeypatch.setattr(running, "SLICE_SPAN", 50)
    assert {tuple(r) for r in gallery.gallery_engagement_daily(items, one).collect()} == whole


def test_daily_engagement_adds_up_to_the_rollup(spark, tiny):
    daily = {}
    for r in jobs.gallery_engagement_daily(spark, tiny).collect():
        daily[r.id] = [x + y for x, y in zip(daily.get(r.id, (0, 0, 0)), (r.views, r.downloads, r.likes))]
    items, events = load(spark, tiny, "gallery_items", "gallery_events")
    counts = {r.id: [r.counted_views, r.counted_downloads] for r in gallery.view_download_counts(items, events).collect()}
    liked = {r.id: r.liked_pairs for r in gallery.liked_pair_counts(items, events).collect()}
    assert {i: v for i, v in daily.items() if any(v)} == {i: [*c, liked.get(i, 0)] for i, c in counts.items() if any(c) or liked.get(i)}


def test_a_basket_of_all_products_is_paired_in_parts(spark, tiny):
    products, items = load(spark, tiny, "products", "invoice_items")
    everything = products.selectExpr("-1L AS invoice_id", "id AS product_id")
    lines = items.select("invoice_id", "product_id").unionByName(everything).unionByName(everything)
    whole = {(r.a, r.b): r.together for r in related.pair_counts(lines, products).collect()}
    assert {(r.a, r.b): r.together for r in related.pair_counts(lines, products, part=3).collect()} == whole
    ids = sorted(r.id for r in products.select("id").collect())
    assert len(whole) == len(ids) * (len(ids) - 1) // 2 and min(whole.values()) >= 1


def test_related_products_are_written_as_lists(spark, tiny, tmp_path):
    found = {}
    for r in sorted(jobs.related_products(spark, tiny, target=str(tmp_path)).collect(), key=lambda r: r.position):
        found.setdefault(r.product_id, []).append(r.related_id)
    run = os.path.join(tmp_path, os.listdir(tmp_path)[0])
    stored = {r.id: json.loads(r.related_products) for r in spark.read.parquet(f"{run}/products.parquet").collect()}
    assert {i: v for i, v in stored.items() if v} == found


@pytest.mark.parametrize("span", [1, 7, 1_000_000])
def test_resent_requests_do_not_depend_on_slices(spark, tmp_path, monkeypatch, span):
    monkeypatch.setattr(running, "SLICE_SPAN", span)
    # Requests made up for the test: nearly all are the same one, some arrived out of order, null and empty bodies differ.
    rng, at, rows, last, want = random.Random(span), datetime(2025, 1, 1), [], {}, set()
    for seq in range(1, 200):
        at += timedelta(seconds=rng.choice([-4, 0, 3, 10, 10, 11, 400]))
        body = rng.choice([None] * 8 + ["", "{}"])
        rows.append((seq, at, "invoice_view", 1, None, None, "127.0.0.1", body))
        before, first, n = last.get(body, (None, None, 0))
        if before is not None and abs((at - before).total_seconds()) <= 10:
            want.add((seq, "invoice_view", 1, first, n + 1))
            last[body] = (at, first, n + 1)
        else:
            last[body] = (at, seq, 0)
    log = spark.createDataFrame(rows, schemas.API_REQUESTS)
    result, tables = resends.resent_requests(log, with_tables=True)
    assert {tuple(r) for r in result.collect()} == want and len(want) > 50
    assert {r.seq for r in tables["api_requests"].collect()} == {r[0] for r in rows} - {w[0] for w in want}


def test_every_document_has_one_customer(spark, tiny, tmp_path):
    found = {r.email: (r.quotations, r.invoices) for r in jobs.customer_registry(spark, tiny, target=str(tmp_path)).collect()}
    links = spark.read.parquet(os.path.join(tmp_path, os.listdir(tmp_path)[0], "customer_documents.parquet")).collect()
    assert len({(r.document, r.document_id) for r in links}) == len(links) == sum(map(sum, found.values()))
    assert {r.email for r in links} == set(found)


def test_visits_of_one_busy_visitor(spark):
    # Events made up for the test: one visitor has most of them; slugs are shared, ids repeat, and any field can be missing.
    rng, start = random.Random(3), datetime(2025, 1, 1)
    items = [(1, "a"), (2, "A"), (3, "b"), (3, "c"), (3, "b"), (4, None), (None, "b"), (None, "d"), (5, "e")]
    events = []
    for seq in range(600):
        at = rng.choice([None] + [start + timedelta(minutes=10 * rng.randrange(2000))] * 40)
        kind = rng.choice(["view", "view", "download", "like_toggle", "other", None])
        events.append((seq // 2, at, at, kind, rng.choice([None, 1, 2, 3, 4, 9]), rng.choice([None, "a", "B", "c", "D", "x"]),
                       rng.choice(["s"] * 8 + ["t", None]), rng.choice([None, "s", "192.0.2.1"])))
    kinds, ends, want = ("view", "download", "like_toggle"), {}, set()
    seen = sorted((e for e in events if e[1] and e[3] in kinds and (e[6] or e[7])), key=lambda e: (e[1], e[0]))
    visits = {}
    for e in seen:
        who = e[6] or e[7]
        if who not in ends or e[1] - ends[who] > timedelta(minutes=30):
            visits.setdefault(who, []).append([])
        visits[who][-1].append(e)
        ends[who] = e[1]
    for who, runs in visits.items():
        for run in runs:
            touched = [(e[1], e[0], -1 if i is None else i) for e in run for i, slug in items
                       if (e[5] and slug and e[5].lower() == slug.lower() if e[3] == "view" else i is not None and e[4] == i)]
            landing = min(touched)[2] if touched else None
            want.add((who, run[0][1], run[-1][1], *[sum(e[3] == k for e in run) for k in kinds],
                      len({t[2] for t in touched}), None if landing == -1 else landing))
    known = spark.createDataFrame(items, "id long, slug string")
    found = gallery.gallery_visits(known, spark.createDataFrame(events + events[::7], schemas.GALLERY_EVENTS)).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 50


def test_visits_shuffle_events_once(spark, tiny):
    found = jobs.gallery_visits(spark, tiny)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    scans = [line for line in plan.splitlines() if "FileScan" in line and "gallery_events" in line]
    assert len(scans) == 1 and "ReusedExchange" in plan
