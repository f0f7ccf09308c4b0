"""Typed loading, request validation and atomic publishing."""

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from resinbook.sources import requests as request_log
from resinbook.sources.sinks import latest_published, write_tables
from resinbook.sources.tables import SchemaMismatch, table_scan, typed_snapshot_load


def test_typed_snapshot_counts_every_row(spark, tiny):
    got = {r.table_name: r.row_count for r in typed_snapshot_load(spark, tiny).collect()}
    for name, count in got.items():
        assert count == pq.ParquetFile(os.path.join(tiny, f"{name}.parquet")).metadata.num_rows
    assert len(got) == 12


def test_mismatched_table_fails(spark, tmp_path):
    # A made-up admin_users table whose id column has the wrong type.
    table = pa.table({"id": pa.array(["1"]), "username": pa.array(["x"])})
    pq.write_table(table, str(tmp_path / "admin_users.parquet"))
    with pytest.raises(SchemaMismatch):
        table_scan(spark, str(tmp_path), "admin_users")


def test_request_log_ingest_matches_python(spark, sf001):
    req = table_scan(spark, sf001, "api_requests")
    got = {r.seq: r.reason for r in request_log.request_log_ingest(req).collect()}
    want = {}
    for r in pq.read_table(os.path.join(sf001, "api_requests.parquet")).to_pylist():
        kind, body = r["kind"], r["body"]
        if kind not in request_log.KNOWN_KINDS:
            reason = "unknown_kind"
        elif body is None and kind not in request_log.BODYLESS_KINDS:
            reason = "missing_body"
        else:
            reason = None
            if body is not None:
                try:
                    json.loads(body)
                except ValueError:
                    reason = "malformed_body"
            if reason is None and r["target_id"] is None and kind in request_log.TARGETED_KINDS:
                reason = "missing_target"
        want[r["seq"]] = reason
    assert got == want


def test_failed_run_is_not_published(spark, tiny, tmp_path):
    good = table_scan(spark, tiny, "admin_users")
    write_tables({"admin_users": good}, str(tmp_path))
    first = latest_published(str(tmp_path))
    bad = good.selectExpr("id", "raise_error('boom') AS username")
    with pytest.raises(Exception):
        write_tables({"admin_users": good, "broken": bad}, str(tmp_path))
    assert latest_published(str(tmp_path)) == first


def test_json_ingest_splits_malformed_lines(spark, tmp_path):
    # Request lines made up for the test; the third is cut off.
    path = tmp_path / "requests.jsonl"
    path.write_text('{"amount": 12.5, "payment_method": "card"}\n{"amount": "7"}\n{"amount": \n')
    valid, rejected = request_log.json_ingest(spark, str(path), request_log.BODY_SCHEMAS["payment"])
    assert sorted(r.amount for r in valid.collect()) == ["12.5", "7"]
    assert [r.reason for r in rejected.collect()] == ["malformed_body"]


def test_command_line_runs_a_job(spark, tiny, tmp_path):
    from resinbook.__main__ import main
    out = tmp_path / "top"
    assert main(["top_customers", tiny, "--out", str(out)], spark=spark) == 0
    assert spark.read.parquet(str(out)).columns == ["customer_name", "customer_email", "invoice_count", "total_spent"]


def test_foreign_key_split_keeps_every_row(spark, tiny, tmp_path):
    from resinbook import jobs
    from resinbook.sources.sinks import latest_published
    rejected = jobs.foreign_key_check(spark, tiny, target=str(tmp_path))
    run = latest_published(str(tmp_path))
    for child in ("invoice_items", "invoice_payments", "quotation_items", "quotation_notifications", "gallery_items"):
        kept = spark.read.parquet(os.path.join(run, f"{child}.parquet")).count()
        bad = spark.read.parquet(os.path.join(run, f"{child}_rejected.parquet")).count()
        assert kept + bad == table_scan(spark, tiny, child).count()
        assert bad == rejected.filter(rejected.child_table == child).count()
