"""The catalog run equals a replay that takes one request at a time."""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from resinbook.plans.change_runs import catalog_change_run
from resinbook.sources import schemas

OPENING = {1: "one", 2: "two", 3: "shared", 4: "shared", 5: "Five"}
SLUGS = ["a", "b", "c", "A", "d", "one", "shared", "five", "Five"]


def _random_requests(rng, n):
    # Requests made up for the test; ids above 5 name products that the run itself creates, or none.
    rows = []
    for seq in range(1, n + 1):
        kind = rng.choice(["product_create"] * 3 + ["product_patch"] * 6 + ["product_delete", "product_bulk"])
        target, body = rng.randint(1, 12), None
        if kind == "product_create":
            target, body = None, {"name": rng.choice(["N", ""] + ["M"] * 8), "seo_slug": rng.choice(SLUGS)}
        elif kind == "product_patch":
            body = rng.choice([{"seo_slug": rng.choice(SLUGS)}] * 6 + [{"price": 3}, {"name": ""}, {"name": "B"}])
        elif kind == "product_bulk":
            target, body = None, {"productIds": [rng.randint(1, 12)], "action": rng.choice(["delete", "none"]), "value": None}
        rows.append((seq, kind, target, body))
    return rows


def _replay(rows):
    slugs, owner, decisions = dict(OPENING), {}, {}
    for i, slug in OPENING.items():
        owner.setdefault(slug.lower(), set()).add(i)
    next_id = max(slugs) + 1
    for seq, kind, target, body in rows:
        reason = None
        if kind == "product_create":
            if not body["name"]:
                reason = "missing_name"
            elif body["seo_slug"].lower() in owner:
                reason = "slug_taken"
            else:
                slugs[next_id] = body["seo_slug"]
                owner[body["seo_slug"].lower()] = {next_id}
                next_id += 1
        elif kind == "product_bulk":
            if body["action"] == "delete":
                slugs.pop(body["productIds"][0], None)
            else:
                reason = "invalid_action"
        elif target not in slugs:
            reason = "unknown_product"
        elif kind == "product_delete":
            del slugs[target]
        else:
            new = body.get("seo_slug") or body.get("name", "").lower()
            if new and new != slugs[target]:
                if owner.setdefault(new.lower(), {target}) != {target}:
                    reason = "slug_taken"
                else:
                    slugs[target] = new
        decisions[seq] = reason
    return decisions, slugs


@pytest.mark.parametrize("seed", range(4))
def test_catalog_run_equals_replay(spark, seed):
    rows = _random_requests(random.Random(seed), 90)
    base = dict(is_published=True, is_featured=False, is_taxable=True, price=Decimal("1.00"), stock_quantity=1,
                tax_rate=Decimal("0"), weight_unit="kg", created_at=datetime(2024, 1, 1), updated_at=datetime(2024, 1, 1))
    products = spark.createDataFrame([tuple({**base, "id": i, "name": "P", "slug": s}.get(f.name) for f in schemas.PRODUCTS.fields)
                                      for i, s in OPENING.items()], schemas.PRODUCTS)
    log = spark.createDataFrame([(seq, datetime(2025, 1, 1) + timedelta(minutes=seq), kind, target, 1, None, "127.0.0.1",
                                  None if body is None else json.dumps(body)) for seq, kind, target, body in rows],
                                schemas.API_REQUESTS)
    decisions, tables = catalog_change_run({"products": products}, log)
    want, slugs = _replay(rows)
    assert {r.seq: r.reason for r in decisions.collect()} == want
    assert {r.id: r.slug for r in tables["products"].collect()} == slugs
