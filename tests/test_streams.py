"""Streams end in the same state as their batch twins, over several
micro-batches and a restart from the checkpoint."""

import os
import time
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from resinbook.operators import gallery
from resinbook.sources.tables import table_scan
from resinbook.streaming import jobs as streams


def _write_in_chunks(df, folder, chunks):
    top = df.agg(F.max("seq")).first()[0]
    for i in range(chunks):
        lo, hi = top * i // chunks, top * (i + 1) // chunks
        df.filter((F.col("seq") > lo) & (F.col("seq") <= hi)).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)


def test_gallery_counters_equal_batch_after_restart(spark, sf001, tmp_path):
    events = table_scan(spark, sf001, "gallery_events")
    items = table_scan(spark, sf001, "gallery_items")
    src = str(tmp_path / "events")
    _write_in_chunks(events, src, 2)
    work = str(tmp_path / "work")
    streams.stream_gallery_counters(spark, src, items, work)
    # A restart finds more files; the checkpoint keeps counts and the seen events.
    _write_in_chunks(events.filter(F.col("seq") % 3 == 0), src, 1)
    got = streams.stream_gallery_counters(spark, src, items, work)
    want = gallery.engagement_rollup(items, events).select("id", "views", "downloads")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_gallery_likes_equal_batch_after_restart(spark, sf001, tmp_path):
    events = table_scan(spark, sf001, "gallery_events")
    items = table_scan(spark, sf001, "gallery_items")
    src, work = str(tmp_path / "events"), str(tmp_path / "work")
    half = events.agg(F.max("seq")).first()[0] // 2
    _write_in_chunks(events.filter(F.col("seq") <= half), src, 2)
    streams.stream_gallery_likes(spark, src, items, work)
    # Later toggles withdraw earlier likes; events delivered again count once.
    _write_in_chunks(events.filter((F.col("seq") > half) | (F.col("seq") % 3 == 0)), src, 1)
    got = streams.stream_gallery_likes(spark, src, items, work)
    want = gallery.engagement_rollup(items, events).select("id", "liked_pairs", "likes_count")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_long_run_of_payments_is_decided_in_parts(monkeypatch):
    # Payments of one cent, made up for the test, arrive in reverse order on an invoice of 100.00.
    class State:
        exists, kept = False, None

        def update(self, value):
            self.kept = value

    monkeypatch.setattr(streams, "DECISIONS_HELD", 1_000)
    state, n = State(), 25_000
    parts = (pd.DataFrame({"seq": range(hi, hi - 5_000, -1), "amount": [Decimal("0.01")] * 5_000, "pre_reason": [None] * 5_000,
                           "total": [Decimal("100.00")] * 5_000, "amount_paid": [Decimal("0.00")] * 5_000,
                           "balance_due": [Decimal("100.00")] * 5_000}) for hi in range(n, 0, -5_000))
    out = list(streams._decide_payments((1, -1), parts, state))
    assert max(map(len, out)) == 1_000 and state.kept == (10_000, 0, 10_000)
    decided = pd.concat(out)
    assert list(decided.seq) == list(range(1, n + 1))
    assert list(decided.accepted) == [True] * 10_000 + [False] * 15_000
