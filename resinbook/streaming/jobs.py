"""Structured Streaming twins of the engagement, payment and notification jobs.

Common shape: a file stream of events or requests, redelivered copies removed
by ``dropDuplicates(["seq"])`` (no watermark, so no event is ever dropped for
lateness; the state store keeps the seen sequence numbers), keyed state, and a
``foreachBatch`` sink that writes each micro-batch's output to its own folder
named by batch id.  A micro-batch that is retried after a failure finds its
batch already committed, or writes a fresh attempt folder, so every output
row is counted once across restarts and nothing is ever overwritten.  The
current result is read back by folding the committed batches in order.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

import resinbook
from resinbook.functions.ids import max_id, with_new_ids
from resinbook.functions.text import ci
from resinbook.operators.payments import missing, payment_requests
from resinbook.sources import schemas
from resinbook.sources.requests import field, of_kind

cloudpickle.register_pickle_by_value(resinbook)

#: State store for large keyed state (seen sequence numbers, like pairs):
#: RocksDB keeps it on local disk rather than in executor memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, schema: T.StructType, source: str, pattern: str | None = None) -> DataFrame:
    """A file stream of Parquet files under the folder ``source``, one file per
    micro-batch, optionally only files whose name matches ``pattern``."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(source)


COMMITTED = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` and the path object."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _committed_attempt(spark: SparkSession, out_dir: str, batch_id: int) -> str | None:
    """The first committed attempt folder of one batch; looks at no other batch."""
    fs, batch = _fs(spark, os.path.join(out_dir, f"batch={batch_id}"))
    if not fs.exists(batch):
        return None
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return min((a.getPath().toString() for a in fs.listStatus(batch) if fs.exists(path(a.getPath(), COMMITTED))), default=None)


def _committed_attempts(spark: SparkSession, out_dir: str) -> dict[int, str]:
    """Per batch id, the first committed attempt folder under ``out_dir``."""
    fs, base = _fs(spark, out_dir)
    if not fs.exists(base):
        return {}
    names = [batch.getPath().getName() for batch in fs.listStatus(base)]
    ids = [int(name.split("=", 1)[1]) for name in names if name.startswith("batch=")]
    found = {i: _committed_attempt(spark, out_dir, i) for i in ids}
    return {i: attempt for i, attempt in found.items() if attempt}


def batch_writer(out_dir: str):
    """A foreachBatch function writing each micro-batch once.

    Every attempt writes to its own new folder ``batch=<id>/attempt=<uuid>``
    and marks it committed after the write; an attempt finding the batch
    already committed writes nothing.  Nothing is ever overwritten or removed,
    and readers take the first committed attempt of each batch.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        if _committed_attempt(spark, out_dir, batch_id):
            return
        folder = os.path.join(out_dir, f"batch={batch_id}", f"attempt={uuid.uuid4().hex}")
        df.write.mode("errorifexists").parquet(folder)
        fs, marker = _fs(spark, os.path.join(folder, COMMITTED))
        fs.create(marker, False).close()
    return write


def read_batches(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """All rows committed so far by ``batch_writer``, with their batch id."""
    full = T.StructType(schema.fields + [T.StructField("batch", T.LongType())])
    attempts = _committed_attempts(spark, out_dir)
    if not attempts:
        return spark.createDataFrame([], full)
    rows = spark.read.schema(schema).parquet(*attempts.values())
    number = F.regexp_extract(F.col("_metadata.file_path"), "/batch=([0-9]+)/attempt=[^/]+/[^/]+$", 1)
    return rows.withColumn("batch", number.cast("long"))


def run(query_builder, checkpoint: str, out_dir: str, trigger_once: bool = True):
    """Starts a stream with a checkpoint, processes what is available and stops."""
    writer = query_builder.writeStream.foreachBatch(batch_writer(out_dir)) \
        .option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start() if trigger_once else writer.start()
    query.awaitTermination()
    return query


def _latest(changes: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """Per key, the values emitted by the latest batch (update-mode output folded)."""
    return changes.groupBy(*keys).agg(*[F.max_by(c, "batch").alias(c) for c in value_cols])


# Gallery counters ---------------------------------------------------------------

COUNTS_SCHEMA = T.StructType([T.StructField("kind", T.StringType()), T.StructField("key", T.StringType()),
                              T.StructField("n", T.LongType())])


def gallery_counter_stream(events: DataFrame) -> DataFrame:
    """Running distinct view counts per lower-cased slug and download counts per item id."""
    ev = events.filter(F.col("kind").isin("view", "download")).dropDuplicates(["seq"])
    key = F.when(F.col("kind") == "view", ci(F.col("slug"))).otherwise(F.col("gallery_id").cast("string"))
    return ev.groupBy("kind", key.alias("key")).agg(F.count(F.lit(1)).alias("n"))


def gallery_counters_result(items: DataFrame, changes: DataFrame) -> DataFrame:
    counts = _latest(changes, ["kind", "key"], ["n"])
    views = counts.filter(F.col("kind") == "view").select(F.col("key").alias("_ls"), F.col("n").alias("_v"))
    downloads = counts.filter(F.col("kind") == "download").select(F.col("key").alias("_id"), F.col("n").alias("_d"))
    out = (items.withColumn("_ls", ci(F.col("slug"))).join(views, "_ls", "left")
           .join(downloads, F.col("id").cast("string") == F.col("_id"), "left"))
    return out.select("id", (F.col("views") + F.coalesce("_v", F.lit(0))).alias("views"),
                      (F.col("downloads") + F.coalesce("_d", F.lit(0))).alias("downloads"))


def stream_gallery_counters(spark: SparkSession, events_source: str, items: DataFrame, work: str,
                           pattern: str | None = None) -> DataFrame:
    """Consumes the event files under ``events_source`` (restartable from the
    checkpoint in ``work``) and returns the running counters per item."""
    events = read_stream(spark, schemas.GALLERY_EVENTS, events_source, pattern)
    run(_update(gallery_counter_stream(events)), os.path.join(work, "checkpoint"), os.path.join(work, "out"))
    return gallery_counters_result(items, read_batches(spark, os.path.join(work, "out"), COUNTS_SCHEMA))


class _update:
    """Wraps a streaming DataFrame so ``run`` starts it in update mode."""

    def __init__(self, df: DataFrame):
        self.writeStream = df.writeStream.outputMode("update")


# Gallery likes ------------------------------------------------------------------

PAIRS_SCHEMA = T.StructType([T.StructField("gallery_id", T.LongType()), T.StructField("visitor", T.StringType()),
                             T.StructField("toggles", T.LongType()), T.StructField("session_id", T.StringType()),
                             T.StructField("ip", T.StringType())])


def like_pair_stream(events: DataFrame) -> DataFrame:
    ev = events.filter((F.col("kind") == "like_toggle") & F.col("gallery_id").isNotNull()).dropDuplicates(["seq"])
    return ev.groupBy("gallery_id", F.coalesce("session_id", "ip").alias("visitor")).agg(
        F.count(F.lit(1)).alias("toggles"), F.max("session_id").alias("session_id"), F.max("ip").alias("ip"))


def liked_pairs_table(items: DataFrame, changes: DataFrame) -> DataFrame:
    """The (item, visitor) pairs that currently like an existing item."""
    pairs = _latest(changes, ["gallery_id", "visitor"], ["toggles", "session_id", "ip"])
    return (pairs.filter(F.col("toggles") % 2 == 1)
            .join(items.select(F.col("id").alias("gallery_id")), "gallery_id", "left_semi"))


def gallery_likes_result(items: DataFrame, changes: DataFrame) -> DataFrame:
    liked = liked_pairs_table(items, changes).groupBy(F.col("gallery_id").alias("id")) \
        .agg(F.count(F.lit(1)).alias("liked_pairs"))
    out = items.join(liked, "id", "left").withColumn("liked_pairs", F.coalesce("liked_pairs", F.lit(0)).cast("long"))
    return out.select("id", "liked_pairs", (F.col("likes_count") + F.col("liked_pairs")).alias("likes_count"))


def stream_gallery_likes(spark: SparkSession, events_source: str, items: DataFrame, work: str,
                           pattern: str | None = None) -> DataFrame:
    events = read_stream(spark, schemas.GALLERY_EVENTS, events_source, pattern)
    run(_update(like_pair_stream(events)), os.path.join(work, "checkpoint"), os.path.join(work, "out"))
    changes = read_batches(spark, os.path.join(work, "out"), PAIRS_SCHEMA)
    # The current like state as a table: one row per (item, visitor) that likes the item.
    liked_pairs_table(items, changes).write.mode("errorifexists").parquet(
        os.path.join(work, "liked_pairs", f"run={uuid.uuid4().hex}"))
    return gallery_likes_result(items, changes)


# Payments -----------------------------------------------------------------------

DECISION_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("invoice_id", T.LongType()),
    T.StructField("accepted", T.BooleanType()), T.StructField("reason", T.StringType()),
    T.StructField("amount_cents", T.LongType()), T.StructField("balance_after_cents", T.LongType()),
])
BALANCE_STATE = T.StructType([T.StructField("paid_cents", T.LongType()), T.StructField("balance_cents", T.LongType()),
                              T.StructField("total_cents", T.LongType())])


def _cents(x) -> int | None:
    if missing(x):
        return None
    return int((Decimal(x) * 100).to_integral_value())


#: Decisions handed back to Spark at a time.
DECISIONS_HELD = 10_000


def _decide_payments(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Decides one invoice's requests of a micro-batch in order.

    They arrive unordered, so all must be seen before the first is decided; of
    each only its number, cents and reason are kept, some 24 bytes.
    """
    live, parts, reasons = state.get if state.exists else None, [], {}
    for pdf in batches:
        if live is None:
            first = pdf.iloc[0]
            live = _cents(first["amount_paid"]), _cents(first["balance_due"]), _cents(first["total"])
        parts.append(pd.DataFrame({
            "seq": pdf["seq"].to_numpy("int64"),
            "cents": pd.array([_cents(x) for x in pdf["amount"]], dtype="Int64"),
            "reason": pd.Series([None if missing(x) else reasons.setdefault(x, x) for x in pdf["pre_reason"]], dtype=object)}))
    paid, balance, total = live
    rows = pd.concat(parts, ignore_index=True).sort_values("seq")
    for start in range(0, len(rows), DECISIONS_HELD):
        out = []
        for seq, amount, reason in rows.iloc[start:start + DECISIONS_HELD].itertuples(index=False, name=None):
            amount = None if amount is pd.NA else int(amount)
            if reason is None:
                if balance is None or amount > balance:
                    reason = "exceeds_balance"
                else:
                    paid = (paid or 0) + amount
                    balance = None if total is None else total - paid
            out.append((seq, key[0], reason is None, reason, amount, balance))
        yield pd.DataFrame(out, columns=DECISION_SCHEMA.fieldNames())
    if key[1] < 0:
        state.update((paid, balance, total))


def payment_decision_stream(requests: DataFrame, invoices: DataFrame) -> DataFrame:
    """Decisions for payment requests, keyed by invoice, against the live balance.

    The opening balance joins statically; the state then carries the live
    balance in integer cents.  Requests naming no invoice keep no state and
    are spread, as nothing orders them.
    """
    prepared = payment_requests(requests, invoices).dropDuplicates(["seq"])
    spread = F.when(F.col("known"), F.lit(-1)).otherwise(F.pmod("seq", F.lit(64))).cast("int")
    keyed = prepared.select("seq", "invoice_id", "amount", "pre_reason", "total", "amount_paid", "balance_due",
                            spread.alias("spread"))
    return keyed.groupBy("invoice_id", "spread").applyInPandasWithState(
        _decide_payments, DECISION_SCHEMA, BALANCE_STATE, "append", GroupStateTimeout.NoTimeout)


def stream_payments(spark: SparkSession, requests_source: str, invoices: DataFrame, work: str,
                    pattern: str | None = None) -> DataFrame:
    """Consumes the request files under ``requests_source`` and returns one decision per payment request."""
    requests = read_stream(spark, schemas.API_REQUESTS, requests_source, pattern)
    requests = requests.filter(F.col("kind") == "payment")
    out_dir = os.path.join(work, "decided")
    run(_append(payment_decision_stream(requests, invoices)), os.path.join(work, "checkpoint"), out_dir)
    decided = read_batches(spark, out_dir, DECISION_SCHEMA)
    money = schemas.MONEY
    return decided.select("seq", "invoice_id", "accepted", "reason",
                          (F.col("amount_cents") / 100).cast(money).alias("amount"),
                          (F.col("balance_after_cents") / 100).cast(money).alias("balance_after"))


class _append:
    def __init__(self, df: DataFrame):
        self.writeStream = df.writeStream.outputMode("append")


# Quotation notifications --------------------------------------------------------

NOTICE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("quotation_pk", T.LongType()),
    T.StructField("notification_type", T.StringType()), T.StructField("is_read", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
])


VIEWED_STATE = T.StructType([T.StructField("viewed", T.BooleanType())])


def _first_view(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The earliest view of a quotation in the first micro-batch that has one."""
    first = None
    for pdf in batches:
        row = pdf.loc[[pdf["seq"].idxmin()]]
        if first is None or row["seq"].iloc[0] < first["seq"].iloc[0]:
            first = row
    if not state.exists:
        state.update((True,))
        yield first


def notification_requests(requests: DataFrame) -> DataFrame:
    """Requests that notify: submissions, conversions, status changes, and each quotation's first view."""
    views = requests.filter((F.col("kind") == "quotation_view") & F.col("target_id").isNotNull())
    first = views.groupBy("target_id").applyInPandasWithState(
        _first_view, requests.schema, VIEWED_STATE, "append", GroupStateTimeout.NoTimeout)
    return requests.filter(F.col("kind").isin("quotation_submit", "quotation_convert", "quotation_status")).unionByName(first)


def notification_batch(batch: DataFrame, quotations: DataFrame, notifications: DataFrame, earlier_new: int) -> DataFrame:
    """Notifications caused by one micro-batch, after ``earlier_new`` quotations submitted in earlier ones."""
    subs = of_kind(batch, "quotation_submit")
    cust, items = field("customer"), field("items")
    ok = (~F.col("malformed") & cust["name"].isNotNull() & (cust["name"] != "") & cust["email"].isNotNull()
          & (cust["email"] != "") & items.isNotNull() & (F.size(items) > 0))
    base = max_id(quotations) + earlier_new
    new = with_new_ids(subs.filter(ok), ["seq"], base, out="quotation_pk").select(
        "seq", "quotation_pk", F.lit("new").alias("notification_type"), "received_at")
    known = quotations.select(F.col("id").alias("target_id"))
    had = notifications.filter(F.col("notification_type") == "viewed").select(F.col("quotation_id").alias("target_id"))
    views = (batch.filter(F.col("kind") == "quotation_view").join(known, "target_id", "left_semi")
             .join(had, "target_id", "left_anti")
             .select("seq", F.col("target_id").alias("quotation_pk"), F.lit("viewed").alias("notification_type"), "received_at"))
    converts = batch.filter(F.col("kind") == "quotation_convert").join(known, "target_id", "left_semi")
    status = of_kind(batch, "quotation_status").filter(~F.col("malformed") & (field("status") == "converted")) \
        .join(known, "target_id", "left_semi")
    conv = converts.select("seq", "target_id", "received_at").unionByName(
        status.select("seq", "target_id", "received_at"))
    conv = conv.select("seq", F.col("target_id").alias("quotation_pk"), F.lit("converted").alias("notification_type"),
                       "received_at")
    return (new.unionByName(views).unionByName(conv)
            .select("seq", "quotation_pk", "notification_type", F.lit(False).alias("is_read"),
                    F.col("received_at").alias("created_at")))


def stream_quotation_notifications(spark: SparkSession, requests_source: str, quotations: DataFrame,
                                   notifications: DataFrame, work: str,
                                   pattern: str | None = None) -> DataFrame:
    """Emits lifecycle notifications from the request stream, each once across restarts.

    Which quotations were viewed is keyed state.  New quotations are numbered
    on from the total that the batch before left beside its output, so a
    micro-batch reads nothing that older ones wrote.
    """
    out_dir, totals = os.path.join(work, "out"), os.path.join(work, "submitted")
    requests = notification_requests(read_stream(spark, schemas.API_REQUESTS, requests_source, pattern))

    def submitted_before(batch_id: int) -> int:
        for earlier in range(batch_id - 1, -1, -1):  # ends at the first turn unless a batch was empty
            attempt = _committed_attempt(spark, totals, earlier)
            if attempt:
                return spark.read.schema("total long").parquet(attempt).first()["total"]
        return 0

    def write(batch: DataFrame, batch_id: int) -> None:
        before = submitted_before(batch_id)
        batch.persist()  # several kinds are read from it, and keyed state should be updated once
        try:
            batch_writer(out_dir)(notification_batch(batch, quotations, notifications, before), batch_id)
        finally:
            batch.unpersist()
        written = spark.read.schema(NOTICE_SCHEMA).parquet(_committed_attempt(spark, out_dir, batch_id))
        new = F.count(F.when(F.col("notification_type") == "new", 1))
        batch_writer(totals)(written.agg((new + before).alias("total")), batch_id)

    query = (requests.writeStream.foreachBatch(write).option("checkpointLocation", os.path.join(work, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_batches(spark, out_dir, NOTICE_SCHEMA).drop("batch")
