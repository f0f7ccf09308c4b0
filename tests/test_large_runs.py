"""Runs that create many rows, odd requests, and tables as they were before a migration."""

import json

import pytest
from pyspark.sql import functions as F

from resinbook import jobs
from resinbook.operators import projects, quotations
from resinbook.sources.requests import typed_requests
from resinbook.sources.schemas import TABLES
from resinbook.sources.sinks import latest_published
from resinbook.sources.tables import SchemaMismatch, table_scan

REQUEST = TABLES["api_requests"]


def requests(spark, *rows):
    """Request rows from (seq, kind, target_id, body)."""
    full = [{"seq": seq, "kind": kind, "target_id": target, "body": body} for seq, kind, target, body in rows]
    return spark.createDataFrame([[r.get(f.name) for f in REQUEST.fields] for r in full], REQUEST)


def written(spark, target, name):
    return spark.read.parquet(f"{latest_published(str(target), spark)}/{name}.parquet")


def repeated_ids(df):
    return df.groupBy("id").count().filter("count > 1").count()


@pytest.mark.parametrize("job, header, lines, parent", [
    ("quotation_intake", "quotations", "quotation_items", "quotation_id"),
    ("billing_run", "invoices", "invoice_items", "invoice_id")])
def test_new_ids_are_unique_and_children_name_their_parent(spark, sf001, tmp_path, job, header, lines, parent):
    result = getattr(jobs, job)(spark, sf001, target=str(tmp_path))
    created = result.filter("accepted").select("id")
    old = table_scan(spark, sf001, header).select("id")
    assert repeated_ids(result.filter("accepted")) == 0
    assert repeated_ids(written(spark, tmp_path, header)) == 0 and repeated_ids(written(spark, tmp_path, lines)) == 0
    assert written(spark, tmp_path, header).select("id").exceptAll(old.union(created)).count() == 0
    old_lines = table_scan(spark, sf001, lines).select("id")
    orphans = written(spark, tmp_path, lines).join(old_lines, "id", "left_anti").join(
        created.select(F.col("id").alias(parent)), parent, "left_anti")
    assert orphans.count() == 0


def test_notifications_name_their_own_quotation(spark, sf001, tmp_path):
    jobs.quotation_intake(spark, sf001, target=str(tmp_path)).count()
    old = table_scan(spark, sf001, "quotation_notifications").select("id")
    new = written(spark, tmp_path, "quotation_notifications").join(old, "id", "left_anti")
    heads = written(spark, tmp_path, "quotations").select(F.col("id").alias("quotation_id"), F.col("created_at").alias("at"))
    assert new.count() > 0
    assert new.join(heads, "quotation_id").filter("at = created_at").count() == new.count()


def test_request_tables_have_typed_columns(spark):
    log = requests(spark, (1, "payment", 5, '{"amount": "12.50", "payment_date": "2025-01-02"}'),
                   (2, "product_bulk", None, '{"productIds": ["3", 4], "action": "publish"}'), (3, "payment", 5, "{"))
    tables = typed_requests(log)
    paid = tables["payment"].select("seq", "amount", "payment_date").collect()
    assert [(r.seq, str(r.amount), str(r.payment_date)) for r in paid] == [(1, "12.50", "2025-01-02")]
    assert tables["product_bulk"].first().productIds == [3, 4]
    assert "Join" not in tables["payment"]._jdf.queryExecution().optimizedPlan().toString()


def test_unmigrated_projects_gain_the_new_columns(spark, sf001, tmp_path):
    stored = table_scan(spark, sf001, "projects").drop("short_description", "is_featured", "tags")
    stored.write.parquet(str(tmp_path / "projects.parquet"))
    jobs.projects_migration(spark, str(tmp_path), target=str(tmp_path / "runs"))
    once = written(spark, tmp_path / "runs", "projects")
    assert once.columns == TABLES["projects"].fieldNames()
    assert once.filter("is_featured IS NULL OR tags IS NULL").count() == 0
    assert projects.projects_migration(once).exceptAll(once).count() == 0


def test_undeclared_columns_fail_a_strict_scan(spark, sf001, tmp_path):
    table_scan(spark, sf001, "admin_users").withColumn("more", F.lit(1)).write.parquet(str(tmp_path / "admin_users.parquet"))
    with pytest.raises(SchemaMismatch, match="undeclared column more"):
        table_scan(spark, str(tmp_path), "admin_users")


def test_unknown_conversions_are_refused(spark):
    known = spark.createDataFrame([(7,)], "id long")
    log = requests(spark, (1, "quotation_convert", 7, None), (2, "quotation_convert", 8, None), (3, "quotation_convert", None, None))
    assert sorted(r.seq for r in quotations.unknown_targets(known, log, "quotation_convert", "x").collect()) == [2, 3]


def test_blank_json_and_leading_white_space(spark):
    from resinbook.functions.json_cols import decode_list
    rows = [("\t\n",), ('\n["a"]',), ("x",), (json.dumps(["b"]),)]
    got = spark.createDataFrame(rows, "t string").select(decode_list(F.col("t")).alias("v")).collect()
    assert [r.v for r in got] == [[], ["a"], None, ["b"]]


def test_documents_and_payments_of_some_invoices(spark, sf001):
    ids = table_scan(spark, sf001, "invoice_payments").select(F.col("invoice_id").alias("id")).distinct().limit(3)
    ids = spark.createDataFrame(ids.collect(), "id long")
    wanted = {r.id for r in ids.collect()}
    everything = {r.id: r for r in jobs.invoice_documents(spark, sf001).collect() if r.id in wanted}
    assert {r.id: r for r in jobs.invoice_documents(spark, sf001, ids=ids).collect()} == everything
    assert {r.invoice_id for r in jobs.payment_history(spark, sf001, ids=ids).collect()} == wanted


def test_deletions_take_children_along(spark, sf001, tmp_path):
    for job, table, child, parent in (("project_delete", "projects", "project_gallery_images", "project_id"),
                                      ("gallery_delete", "gallery_items", "gallery_likes", "gallery_id")):
        target = tmp_path / job
        decided = getattr(jobs, job)(spark, sf001, target=str(target)).collect()
        old = {r.id for r in table_scan(spark, sf001, table).select("id").collect()}
        seen, expected = set(), {}
        log = table_scan(spark, sf001, "api_requests").filter(F.col("kind") == job).orderBy("seq").collect()
        for r in log:
            expected[r.seq] = r.target_id in old and r.target_id not in seen
            seen.add(r.target_id)
        assert {r.seq: r.accepted for r in decided} == expected and any(expected.values())
        left = {r.id for r in written(spark, target, table).select("id").collect()}
        assert left == old - seen
        children = {r[0] for r in written(spark, target, child).select(parent).distinct().collect()}
        assert children and not children & seen


def test_dashboards_hold_the_reports_in_order(spark, sf001):
    def rows(df):
        return [r.asDict() for r in df.collect()]

    board = jobs.receivables_dashboard(spark, sf001).first()
    stats = jobs.invoice_stats(spark, sf001)
    assert {c: board[c] for c in stats.columns} == stats.first().asDict()
    assert [r.asDict() for r in board.top_customers] == rows(jobs.top_customers(spark, sf001))
    assert sorted((r.month, r["count"]) for r in board.monthly) == \
        sorted((r.month, r["count"]) for r in jobs.invoice_monthly(spark, sf001).collect())
    for board_job, recent_job in ((jobs.product_dashboard, jobs.product_recent), (jobs.gallery_dashboard, jobs.gallery_recent)):
        recent = board_job(spark, sf001).first().recent
        assert [r.id for r in recent] == [r.id for r in recent_job(spark, sf001).collect()]


def test_billing_prices(spark, sf001, tmp_path):
    """Discount by percentage and amount, shipping, supplied and missing tax, terms; worked out by hand."""
    bodies = [
        {"subtotal": 200, "discount_type": "percentage", "discount_value": "10", "shipping_amount": 20, "tax_amount": 0,
         "issue_date": "2025-01-10", "payment_terms": 15,
         "items": [{"item_name": "a", "quantity": "1.005", "unit_price": 10, "tax_rate": 0}]},
        {"subtotal": 200, "discount_type": "fixed", "discount_value": 50, "tax_rate": 10},
        {"subtotal": 100, "tax_amount": 7, "total": 0}, {"subtotal": 100, "total": "99999999999999999"}]
    log = requests(spark, *[(i, "invoice_create", None, json.dumps(b)) for i, b in enumerate(bodies)], (9, "invoice_create", None, "{"))
    log = log.withColumn("received_at", F.lit("2025-02-01 10:00:00").cast("timestamp"))
    from resinbook.operators.invoice_changes import billing_run
    result, tables = billing_run(table_scan(spark, sf001, "invoices"), table_scan(spark, sf001, "invoice_items"), log, True)
    got = {r.seq: r for r in result.collect()}
    assert [str(got[i].total) for i in range(3)] == ["232.00", "165.00", "107.00"]
    assert str(got[0].due_date) == "2025-01-25" and str(got[1].due_date) == "2025-03-03"
    assert got[3].accepted and got[9].reason == "malformed_body"
    line = tables["invoice_items"].filter(F.col("invoice_id") == got[0].id).first()
    assert (str(line.tax_amount), str(line.total)) == ("1.61", "11.66")


def test_rejects_report_counts_every_job_once(spark, sf001):
    """The report equals the reasons that the jobs themselves return."""
    log = table_scan(spark, sf001, "api_requests").select("seq", "kind")
    names = ["payment_posting", "billing_run", "quotation_intake", "invoice_update", "invoice_replace_items",
             "invoice_delete_drafts", "invoice_mark_sent", "invoice_mark_paid", "quotation_set_status", "quotation_delete",
             "product_create", "product_update", "product_delete", "project_create", "project_delete", "gallery_create",
             "gallery_delete", "user_import", "request_log_ingest"]
    refused = set()
    for name in names:
        rows = getattr(jobs, name)(spark, sf001).filter("reason IS NOT NULL").select("seq", "reason").collect()
        refused |= {tuple(r) for r in rows}
    for name, reason in (("invoice_duplicate", "unknown_invoice"), ("quotation_convert", "unknown_quotation")):
        refused |= {(r.seq, reason) for r in getattr(jobs, name)(spark, sf001).filter("NOT accepted").collect()}
    kind = {r.seq: r.kind for r in log.collect()}
    counts = {}
    for seq, reason in refused:
        counts.setdefault((kind[seq], reason), []).append(seq)
    got = {(r.kind, r.reason): (r["count"], r.first_seq) for r in jobs.request_rejects_report(spark, sf001).collect()}
    missing = {k: (len(v), min(v)) for k, v in counts.items() if got.get(k) != (len(v), min(v))}
    assert not missing
    # What is left comes from jobs that return tables of rows, not of requests.
    assert {k[0] for k in got.keys() - counts.keys()} <= {"product_bulk", "project_patch", "gallery_patch", "gallery_bulk",
                                                          "user_update", "user_delete"}
