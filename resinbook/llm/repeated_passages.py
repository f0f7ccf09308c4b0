"""Removes long passages that occur more than once in a corpus, byte by byte.

A byte goes if a string of ``window`` bytes around it starts anywhere else
too, in its own document or another.  Equal strings are brought together by
anchors: in every window the places with the smallest hash of 32 bytes are
anchors, so equal windows have equal anchors at equal places.  All that
matters about an anchor is its surroundings, the bytes that some window holds
together with it.  Surroundings that occur twice as a whole are repeated
throughout, and counts alone show that.

The others are compared column by column.  The surroundings of many anchors
are laid out with their anchors in one column, and each round inserts the next
symbol of every one of them: the collection's (positional) Burrows-Wheeler
order is sorted on by that symbol, and the common prefixes of neighbours, read
backwards, are updated from those of the round before.  Where neighbours have
agreed for a whole window, that window is repeated.  Each round is one pass
over its column.

A very common anchor in ever different surroundings would make a collection of
any size.  Beyond ``collection_rows`` its windows are counted by their hashes
instead, which splits any group.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resinbook.llm.textbytes import Joined, map_texts
from resinbook.session import ensure_checkpoint_dir

ANCHOR_BYTES = 32
#: Surroundings compared together at most; more than this share an anchor only by passages common to that many texts.
COLLECTION_ROWS = 30_000
_PAD = 256  # a column outside the document


def _written(df: DataFrame) -> DataFrame:
    """Writes ``df`` to the shared checkpoint folder, compressed, and reads it back."""
    path = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/passages-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """Minimum or maximum (``pick``) of each ``width`` neighbouring values, from blocks' running ones."""
    n = len(values)
    blocks = np.concatenate([values, np.full(-n % width, values[-1], values.dtype)]).reshape(-1, width)
    ahead = pick.accumulate(blocks, axis=1).ravel()
    behind = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(behind[:n - width + 1], ahead[width - 1:n])


def find_anchors(joined: Joined, window: int) -> np.ndarray:
    """Positions whose hash is the smallest in some window that lies within one text."""
    n, per_window = len(joined.buf), window - ANCHOR_BYTES + 1
    if n < window:
        return np.zeros(0, np.int64)
    places = np.arange(n - ANCHOR_BYTES + 1)
    hashes = joined.hashes(places, places + ANCHOR_BYTES) | np.uint64(1)
    smallest = _sliding(hashes, per_window, np.minimum)
    # Windows across a text's end do not count.
    for end in joined.bounds[1:].tolist():
        smallest[max(0, end - window):end] = 0
    around = np.concatenate([np.zeros(per_window - 1, np.uint64), smallest, np.zeros(per_window - 1, np.uint64)])
    return np.flatnonzero(_sliding(around, per_window, np.maximum) == hashes)


def _anchors(docs: DataFrame, window: int) -> DataFrame:
    """Every anchor: its document's key, place, hash, and extent and hash of its surroundings."""
    reach = window - ANCHOR_BYTES

    def run(texts: list[bytes], rows: pa.RecordBatch) -> pa.RecordBatch:
        joined = Joined(texts)
        at = find_anchors(joined, window)
        owner = joined.owners(at)
        low = np.maximum(at - reach, joined.bounds[owner])
        high = np.minimum(at + window, joined.bounds[owner + 1] - 1)
        around = joined.hashes(low, high) + (at - low).astype(np.uint64)
        base = joined.bounds[owner]
        return pa.RecordBatch.from_arrays(
            [rows.column(0).take(pa.array(owner)), pa.array(at - base), pa.array((at - low).astype(np.int16)),
             pa.array((high - at).astype(np.int16)), pa.array(joined.hashes(at, at + ANCHOR_BYTES).view(np.int64)),
             pa.array(around.view(np.int64))], ["key", "at", "before", "after", "anchor", "around"])

    return map_texts(docs, run, "key long, at long, before short, after short, anchor long, around long", {"key": F.col("key")})


def repeated_windows(columns: np.ndarray, window: int) -> np.ndarray:
    """For rows of symbols: where a window ends that another row has in the same columns.

    ``columns[j]`` holds symbol j of every row.  ``order`` ranks the rows by
    their symbols so far, read backwards; ``since[i]`` is the column from which
    row ``order[i]`` agrees with its predecessor.
    """
    length, rows = columns.shape
    found = np.zeros((length, rows), bool)
    order, since = np.arange(rows), np.zeros(rows, np.int16)
    for j in range(length):
        symbols = columns[j][order]
        moved = np.argsort(symbols, kind="stable")
        left, right = moved[:-1], moved[1:]
        same = (symbols[left] == symbols[right]) & (symbols[right] != _PAD)
        new = np.full(rows, j + 1, np.int16)
        pairs = np.flatnonzero(same)
        new[pairs + 1] = _range_max(since, left[pairs] + 1, right[pairs])
        order, since = order[moved], new
        if j + 1 >= window:
            agree = np.flatnonzero(since[1:] <= j + 1 - window)
            found[j, order[agree]] = True
            found[j, order[agree + 1]] = True
    return found


def _range_max(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Maximum of ``values[first:last + 1]`` for many ranges, from those of power-of-two lengths."""
    out = np.zeros(len(first), values.dtype)
    if not len(first):
        return out
    level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
    order = np.argsort(level.astype(np.int8), kind="stable")
    cuts = np.searchsorted(level[order], np.arange(int(level.max()) + 2))
    table = values
    for k in range(int(level.max()) + 1):
        part = order[cuts[k]:cuts[k + 1]]
        out[part] = np.maximum(table[first[part]], table[last[part] - (1 << k) + 1])
        table = np.maximum(table[:-(1 << k)], table[1 << k:]) if len(table) > 1 << k else table
    return out


def _compare(surroundings: DataFrame, window: int) -> DataFrame:
    """Repeated spans (key, start, end) among surroundings (key, at, before, anchor, bytes)."""
    reach = window - ANCHOR_BYTES
    names = ["key", "start", "end"]

    def spans(batch: pa.Table) -> pa.RecordBatch:
        texts = batch["bytes"].to_pylist()
        before = batch["before"].to_numpy().astype(np.int64)
        table = np.full((len(texts), reach + window), _PAD, np.uint16)
        for row, text, skip in zip(table, texts, (reach - before).tolist()):
            row[skip:skip + len(text)] = np.frombuffer(text, np.uint8)
        found = repeated_windows(np.ascontiguousarray(table.T), window).T
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, first = np.nonzero(edges == 1)
        last = np.nonzero(edges == -1)[1]
        origin = batch["at"].to_numpy()[row] - reach
        return pa.RecordBatch.from_arrays([pa.array(batch["key"].to_numpy()[row]), pa.array(origin + first + 1 - window),
                                           pa.array(origin + last)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= COLLECTION_ROWS:
                table = pa.Table.from_batches(held)
                anchors = table["anchor"].to_numpy()
                cut = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on
                if cut:
                    yield spans(table.slice(0, cut))
                    held = table.slice(cut).to_batches()
        if held and sum(b.num_rows for b in held):
            yield spans(pa.Table.from_batches(held))

    arranged = surroundings.repartition("anchor").sortWithinPartitions("anchor")
    return arranged.mapInArrow(run, "key long, start long, end long")


def _count_windows(surroundings: DataFrame, window: int) -> DataFrame:
    """As ``_compare``, by counting the hashes of all windows around an anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2_000):
                part = batch.slice(at, 2_000)
                joined = Joined(part.column("bytes").to_pylist())
                sizes = np.diff(joined.bounds) - window  # windows per row
                row = np.repeat(np.arange(part.num_rows), sizes)
                within = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                place = joined.bounds[row] + within
                start = (part.column("at").to_numpy() - part.column("before").to_numpy())[row] + within
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part.column("key").to_numpy()[row]), pa.array(start), pa.array(start + window),
                     pa.array(joined.hashes(place, place + window).view(np.int64))], ["key", "start", "end", "hash"])

    windows = surroundings.mapInArrow(run, "key long, start long, end long, hash long").distinct()
    twice = windows.groupBy("hash").count().filter("count > 1").select("hash")
    return windows.join(twice, "hash", "left_semi").select("key", "start", "end")


def repeated_spans(docs: DataFrame, window: int = 200, collection_rows: int = COLLECTION_ROWS) -> DataFrame:
    """(key, spans) for the documents, by the column ``key``, that hold repeated
    windows; the spans cover them and may overlap."""
    anchors = _written(_anchors(docs, window))
    shared = (anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("around").alias("a"), F.max("around").alias("b"))
              .filter("n > 1").select("anchor", (F.col("a") == F.col("b")).alias("alike")))
    common = _written(anchors.join(shared, "anchor"))
    whole = (F.col("at") - F.col("before")).alias("start"), (F.col("at") + F.col("after")).alias("end")
    alike = common.filter("alike").select("key", *whole)

    # Of surroundings that occur more than once, one goes on, for others to be compared with.
    mixed = common.filter("NOT alike")
    kinds = mixed.groupBy("anchor", "around").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "at", "before", "after")).alias("one"))
    again = mixed.join(kinds.filter("n > 1").select("anchor", "around"), ["anchor", "around"], "left_semi").select("key", *whole)
    sizes = kinds.groupBy("anchor").agg((F.count(F.lit(1)) > collection_rows).alias("large"))
    wanted = (kinds.join(sizes, "anchor").select("anchor", "large", "one.*")
              .groupBy("key").agg(F.collect_list(F.struct("anchor", "large", "at", "before", "after")).alias("wanted")))
    pieces = (docs.select("key", F.col("text").cast("binary").alias("text")).join(wanted, "key")
              .select("key", "text", F.explode("wanted").alias("w"))
              .select("key", "w.anchor", "w.large", "w.at", "w.before",
                      F.expr("substring(text, int(w.at - w.before) + 1, int(w.before + w.after))").alias("bytes")))
    pieces = _written(pieces)
    compared = _compare(pieces.filter("NOT large"), window)
    counted = _count_windows(pieces.filter("large"), window)
    spans = alike.union(again).union(compared).union(counted)
    return spans.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def remove_repeats(docs: DataFrame, window: int = 200, collection_rows: int = COLLECTION_ROWS) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, removed (maximal spans of bytes) and kept (the other bytes).

    All copies of a passage go, the first too.  A null text is empty; texts
    shorter than ``window`` lose nothing.  A repeated row is another document.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("key"))
    found = keyed.join(repeated_spans(keyed, window, collection_rows), "key", "left")

    def run(texts: list[bytes], rows: pa.RecordBatch) -> pa.RecordBatch:
        removed, kept = [], []
        for text, spans in zip(texts, rows.column(1).to_pylist()):
            merged: list[list[int]] = []
            for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(end, merged[-1][1])
                else:
                    merged.append([start, end])
            ends = [0, *(e for _, e in merged)]
            kept.append(b"".join(text[a:b] for a, b in zip(ends, [*(s for s, _ in merged), len(text)])))
            removed.append([{"start": s, "end": e} for s, e in merged])
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.RecordBatch.from_arrays(
            [rows.column(0), pa.array([len(t) for t in texts], pa.int64()), pa.array(removed, span), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "removed", "kept"])

    return map_texts(found, run, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
                     {"doc_id": F.col("doc_id"), "spans": F.col("spans")})
