"""Order-dependent jobs against a one-request-at-a-time Python replay."""

import json
from decimal import ROUND_HALF_UP, Decimal

from resinbook.operators import invoice_changes


def replay_payments(invoices, requests):
    state = {r["id"]: {"total": r["total"], "paid": r["amount_paid"], "balance": r["balance_due"]}
             for r in invoices}
    out = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        try:
            body = json.loads(r["body"]) if r["body"] is not None else None
        except ValueError:
            body = None
        inv = state.get(r["target_id"])
        if not isinstance(body, dict):
            out[r["seq"]] = ("malformed_body", inv["balance"] if inv else None)
            continue
        if inv is None:
            out[r["seq"]] = ("unknown_invoice", None)
            continue
        try:
            amount = Decimal(str(body.get("amount"))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        except Exception:
            out[r["seq"]] = ("invalid_amount", inv["balance"])
            continue
        if not amount.is_finite():
            out[r["seq"]] = ("invalid_amount", inv["balance"])
        elif amount <= 0:
            out[r["seq"]] = ("not_positive", inv["balance"])
        elif amount > inv["balance"]:
            out[r["seq"]] = ("exceeds_balance", inv["balance"])
        else:
            inv["paid"] += amount
            inv["balance"] = inv["total"] - inv["paid"]
            out[r["seq"]] = (None, inv["balance"])
    return out


def test_invoice_update_refuses_after_settling(spark):
    # Invoices and patch requests made up for the test.
    inv = spark.createDataFrame(
        [(1, "pending", "unpaid", Decimal("100.00"), Decimal("0.00"), Decimal("100.00"), None, Decimal("16.00"))],
        "id long, status string, payment_status string, total decimal(15,2), amount_paid decimal(15,2), "
        "balance_due decimal(15,2), paid_date date, tax_rate decimal(5,2)")
    req = spark.createDataFrame([
        (1, "2025-01-02 10:00:00", "invoice_patch", 1, '{"amount_paid": 40}'),
        (2, "2025-01-03 10:00:00", "invoice_patch", 1, '{"total": 40, "amount_paid": 40}'),
        (3, "2025-01-04 10:00:00", "invoice_patch", 1, '{"notes": "late"}'),
        (4, "2025-01-05 10:00:00", "invoice_patch", 9, '{"notes": "x"}'),
        (5, "2025-01-05 11:00:00", "invoice_patch", 1, '{"notes": '),
    ], "seq long, received_at string, kind string, target_id long, body string") \
        .selectExpr("seq", "cast(received_at as timestamp) received_at", "kind", "target_id", "body")
    rows = {r.seq: r for r in invoice_changes.invoice_update(inv, req).collect()}
    assert rows[1].accepted and rows[1].payment_status == "partial" and rows[1].balance_due == Decimal("60.00")
    assert rows[2].accepted and rows[2].status == "paid" and rows[2].balance_due == Decimal("0.00")
    assert rows[3].reason == "paid_invoice"
    assert rows[4].reason == "unknown_invoice" and rows[4].status is None
    assert rows[5].reason == "malformed_body"
