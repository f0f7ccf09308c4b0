"""Language-model scores by a probabilistic suffix tree over words.

The tree's states are contexts, the last one to three words, and the root
stands for no context.  A context is a state if some next word, seen there at
least three times, is clearly likelier after it than after the next shorter
context.  Those words get their own probability in the state; all others share
what is left in proportion to the shorter context's distribution, so every
state's distribution sums to one.  The root smooths word counts by adding a
half to each, and leaves as much to unknown words.  A word is scored by the
longest context that is a state.

The tree has no bound: it is a table that Spark aggregates and joins.  A
sequence of words weighs what it changes in the log-probability of a text that
has it, as a context (what is left for other words) and as a context with its
own next word.  A text's score is the sum of its sequences' weights.  Tasks
hold only the most frequent words and sequences, which saves joining them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resinbook.llm.textbytes import SPACES, Joined, byte_set, map_texts, mix64, sums_by_owner
from resinbook.session import materialize

#: Fewest occurrences of a context with its own next word.
LEAST_COUNT = 3
#: So many of the most frequent words, and of the sequences, are held by every task; the others are joined,
#: with the same result.
HELD = 2_000_000
#: Most bits of a filter that spares sequences not in a table; the lowest bits of a hash, 22 at most, name its place.
FILTER_BITS = 2**28
#: Sequences are first counted by this many bits of their hash, about this many to a task.
CELL_BITS, CELL_ROWS = 40, 4_000_000
#: A state's own words: least probability, and least ratio to the shorter context's.
LEAST_PROBABILITY, LEAST_RATIO = 0.02, 2.0
MAX_CONTEXT = 3
#: Stands for the end of a text among the hashes of words.
END = np.int64(0x7D2F_19C3_55AA_0E61)
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Frees the shuffle files of each query planned and run inside as soon as it ends, not when memory is next collected."""
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(text, word hash) of all words, lower-cased (A-Z), with an end after each text."""
    joined = Joined([t.lower() for t in texts])
    starts, ends = joined.runs(byte_set(SPACES))
    owner = joined.owners(starts)
    after = np.searchsorted(owner, np.arange(joined.count), "right")
    return (np.insert(owner, after, np.arange(joined.count)),
            np.insert(joined.word_hashes(starts, ends).view(np.int64), after, END))


def _slots(table: np.ndarray) -> np.ndarray:
    """Where the hashes of each slot begin in the sorted table, and its end; equal upper bits share a slot."""
    bits = max(1, len(table).bit_length())
    lowest = np.arange(-(1 << (bits - 1)), 1 << (bits - 1)) << (64 - bits)
    return np.append(np.searchsorted(table, lowest), len(table)).astype(np.int32)


def _find(values: np.ndarray, table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Index of each value in the sorted table, or -1; ``slots`` are the table's."""
    count = len(slots) - 1
    slot = (values >> (65 - count.bit_length())) + count // 2
    at, end = slots[slot], slots[slot + 1]
    found = np.full(len(values), -1)
    left = np.flatnonzero(at < end)
    at, end = at[left], end[left]
    while len(left):
        same = table[at] == values[left]
        found[left[same]] = at[same]
        at += 1
        more = ~same & (at < end)
        left, at, end = left[more], at[more], end[more]
    return found


def _pair(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix64(context.view(np.uint64) * np.uint64(3) + word.view(np.uint64)).view(np.int64)


def _sequences(owner: np.ndarray, words: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each length, the hash of the sequence that ends at each word, or 0 if the text has fewer words before it."""
    out = [words]
    for length in range(2, longest + 1):
        found = np.zeros(len(words), np.int64)
        found[1:] = _pair(out[-1][1:], out[-1][:-1])
        found[:length - 1] = 0
        found[length - 1:][owner[length - 1:] != owner[:len(owner) - length + 1]] = 0
        out.append(found)
    return out


def _marks(values: np.ndarray) -> np.ndarray:
    """Three of 64 bits for each hash, named by bits 22 to 39, which name no place in a filter."""
    one = np.int64(1)
    return one << (values >> 22 & 63) | one << (values >> 28 & 63) | one << (values >> 34 & 63)


def _filter(keys: DataFrame) -> np.ndarray:
    """Marks each hash in ``keys``, which are read twice; few other hashes find their marks set."""
    size = min(FILTER_BITS, max(64, 1 << (16 * keys.count()).bit_length())) // 64

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(values & (size - 1)), pa.array(_marks(values))], ["at", "bits"])

    found = keys.mapInArrow(run, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(size, np.int64)
    table[found["at"].to_numpy()] = found["bits"].to_numpy()
    return table


def _maybe_in(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    marks = _marks(values)
    return table[values & (len(table) - 1)] & marks == marks


def _word_counts(docs: DataFrame) -> DataFrame:
    def run(texts: list[bytes], rows: pa.RecordBatch) -> pa.RecordBatch:
        words, counts = np.unique(_tokens(texts)[1], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], ["word", "n"])

    return map_texts(docs, run, "word long, n long", {}).groupBy("word").agg(F.sum("n").alias("n"))


def _held(table: DataFrame, most: int) -> Column:
    """True for the most frequent rows, ``most`` at most."""
    found = table.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    fits = found["n"].to_numpy()[np.cumsum(found["count"].to_numpy()) <= most]
    return F.col("n") >= int(fits[-1]) if len(fits) else F.lit(False)


def _frequent_cells(docs: DataFrame, table: np.ndarray, length: int, total: int) -> np.ndarray:
    """A filter for the cells of hashes in which ``LEAST_COUNT`` or more sequences fall.

    Sequences share a cell, so none that is frequent is missed.  A cell takes
    four bytes in the exchange, a counted sequence over thirty.
    """
    # The upper bits of a cell name the part that a task counts; the lower 32 are kept for each occurrence.
    bits = max(CELL_BITS - 32, (total // CELL_ROWS).bit_length())

    def run(texts: list[bytes], rows: pa.RecordBatch) -> pa.RecordBatch:
        found, at = _candidates(texts, table, length)
        cells, counts = np.unique(_cells(found[-1][at]), return_counts=True)
        cells = np.repeat(cells, np.minimum(counts, LEAST_COUNT))
        parts, first = np.unique(cells >> (CELL_BITS - bits), return_index=True)
        held = np.split(cells.astype(np.uint32), first[1:])
        return pa.RecordBatch.from_arrays([pa.array(parts), pa.array([h.tobytes() for h in held[:len(parts)]], pa.binary())], ["part", "cells"])

    def count(group: pa.Table) -> pa.Table:
        cells, counts = np.unique(np.frombuffer(b"".join(group["cells"].to_pylist()), np.uint32), return_counts=True)
        upper = group["part"][0].as_py() >> (bits - CELL_BITS + 32)
        return pa.table({"cell": cells[counts >= LEAST_COUNT].astype(np.int64) | (upper << 32)})

    return _filter(materialize(map_texts(docs, run, "part long, cells binary", {}).groupBy("part").applyInArrow(count, "cell long")))


def _cells(sequences: np.ndarray) -> np.ndarray:
    """The upper bits of hashes."""
    return (sequences.view(np.uint64) >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _candidates(texts: list[bytes], table: np.ndarray, length: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Sequences by length, and the ends of those of ``length`` words whose parts may be in ``table``."""
    found = _sequences(*_tokens(texts), length)
    often = _maybe_in(found[-2], table)
    return found, np.flatnonzero((found[-1][1:] != 0) & often[1:] & often[:-1]) + 1


def _longer(docs: DataFrame, shorter: DataFrame, length: int, total: int) -> DataFrame:
    """(sequence, context, suffix, n) of the sequences of ``length`` words seen often enough.

    Both shorter sequences in them are as frequent, so only those are counted
    whose parts may be in ``shorter``, and whose own hash is frequent.
    """
    table = _filter(shorter.select("sequence"))
    cells = _frequent_cells(docs, table, length, total)

    def run(texts: list[bytes], rows: pa.RecordBatch) -> pa.RecordBatch:
        found, at = _candidates(texts, table, length)
        at = at[_maybe_in(_cells(found[-1][at]), cells)]
        _, first, counts = np.unique(found[-1][at], return_index=True, return_counts=True)
        at = at[first]
        return pa.RecordBatch.from_arrays([pa.array(found[-2][at - 1]), pa.array(found[-2][at]), pa.array(counts)],
                                          ["context", "suffix", "n"])

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            context, suffix = (batch.column(i).to_numpy() for i in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(_pair(suffix, context)), *batch.columns],
                                             ["sequence", "context", "suffix", "n"])

    return (map_texts(docs, run, "context long, suffix long, n long", {}).groupBy("context", "suffix")
            .agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_COUNT)
            .mapInArrow(named, "sequence long, context long, suffix long, n long"))


def grow(docs: DataFrame, counts: DataFrame, unit: float, total: int, max_context: int = MAX_CONTEXT) -> DataFrame:
    """Learns the tree from all of ``docs``, one context length at a time.

    Returns (sequence, n, own, rest): what a sequence adds to the log10 of its
    last word's probability, and to that of any word after it.  ``unit`` is the
    log10 of the root's denominator, ``total`` the number of tokens.
    """
    level = counts.filter(F.col("n") >= LEAST_COUNT).select(
        F.col("word").alias("sequence"), "n", (F.log10(F.col("n") + 0.5) - unit).alias("log"))
    weights = []
    for length in range(2, max_context + 2):
        # Divergence: the words that this context makes clearly likelier than the shorter one.
        found = (_longer(docs, level, length, total)
                 .join(level.select(F.col("sequence").alias("context"), F.col("n").alias("size")), "context")
                 .join(level.select(F.col("sequence").alias("suffix"), F.col("log").alias("before")), "suffix")
                 .select("sequence", "context", "n", "size", "before"))
        found = materialize(found).withColumn("p", F.col("n") / (F.col("size") + 1)).withColumn(
            "own", (F.col("p") >= LEAST_PROBABILITY) & (F.col("p") >= LEAST_RATIO * F.pow(F.lit(10.0), "before")))
        left = [F.log10(F.greatest(1 - F.sum(c), F.lit(1e-12))) for c in (F.col("p"), F.pow(F.lit(10.0), "before"))]
        states = materialize(found.filter("own").groupBy("context").agg(F.max("size").alias("n"), (left[0] - left[1]).alias("rest")))
        weights.append(states.select(F.col("context").alias("sequence"), "n", F.lit(0.0).alias("own"), "rest"))
        found = found.join(states.select("context", "rest"), "context", "left")
        shared = F.col("before") + F.coalesce("rest", F.lit(0.0))
        weights.append(found.filter("own").select("sequence", "n", (F.log10("p") - shared).alias("own"), F.lit(0.0).alias("rest")))
        level = found.select("sequence", "n", F.when(F.col("own"), F.log10("p")).otherwise(shared).alias("log"))
        if length <= max_context:
            level = materialize(level)
    return reduce(DataFrame.unionAll, weights).groupBy("sequence").agg(*[f(c).alias(c) for c, f in (("n", F.max), ("own", F.sum), ("rest", F.sum))])


def score(docs: DataFrame, training: Column, max_context: int = MAX_CONTEXT, held: int = HELD) -> DataFrame:
    """Scores every row of ``docs`` by a tree learned from the rows where ``training`` is true.

    Returns doc_id, in_training, n_tokens, n_known, train_tokens, base_score
    (the root alone) and score (the tree), both log10 of the text's
    probability.  Tokens are the words and one end, which a null, empty or
    blank text has too.  Repeated rows are scored, and count, one by one.
    Without training rows all words are unknown and of equal probability.
    """
    trained = docs.filter(training)
    with _shuffles_dropped(docs.sparkSession):
        counts = materialize(_word_counts(trained))
        total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
        unit = float(np.log10(total + 0.5 * (distinct + 1)))
        unknown = float(np.log10(0.5)) - unit
        weights = materialize(grow(trained, counts, unit, total, max_context).select("sequence", "n", (F.col("own") + F.col("rest")).alias("weight")))
    held_words, held_sequences = _held(counts, held), _held(weights, held)
    frequent = counts.filter(held_words).toArrow().sort_by("word")
    words, logs = frequent["word"].to_numpy(), np.log10(frequent["n"].to_numpy() + 0.5) - unit
    common = weights.filter(held_sequences).toArrow().sort_by("sequence")
    sequences, gains = common["sequence"].to_numpy(), common["weight"].to_numpy()
    word_slots, sequence_slots = _slots(words), _slots(sequences)
    joined = _filter(weights.filter(~held_sequences).select("sequence"))

    def run(texts: list[bytes], rows: pa.RecordBatch) -> pa.RecordBatch:
        n = len(texts)
        owner, found = _tokens(texts)
        at = _find(found, words, word_slots)
        known = at >= 0
        owners, keys, gain = [owner[~known]], [found[~known]], np.zeros(n)
        for length, sequence in enumerate(_sequences(owner, found, max_context + 1), 1):
            place = _find(sequence, sequences, sequence_slots)
            here = place >= 0
            gain += sums_by_owner(owner[here], n, gains[place[here]])
            # Words that are not held are looked up anyway.
            more = ~here & (sequence != 0) & _maybe_in(sequence, joined) & (known | (length > 1))
            owners.append(owner[more])
            keys.append(sequence[more])
        owners, keys = np.concatenate(owners), np.concatenate(keys)
        order = np.argsort(owners, kind="stable")
        ends = np.searchsorted(owners[order], np.arange(n + 1))
        return pa.RecordBatch.from_arrays(
            [*rows.columns[:-1], pa.array(sums_by_owner(owner, n)), pa.array(sums_by_owner(owner[known], n)),
             pa.array(sums_by_owner(owner[known], n, logs[at[known]]).astype(float)), pa.array(gain),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[order]))],
            ["doc_id", "in_training", "n_tokens", "n_frequent", "frequent_score", "gain", "keys"])

    rows = materialize(map_texts(
        docs, run, "doc_id long, in_training boolean, n_tokens long, n_frequent long, frequent_score double, gain double, "
        "keys array<long>", {"doc_id": F.col("doc_id").cast("long"), "in_training": training}))
    rows = rows.withColumn("row", F.monotonically_increasing_id())  # fixed, as the rows are written
    rare = counts.filter(~held_words).select(F.col("word").alias("key"), F.lit(1).alias("is_word"),
                                       (F.log10(F.col("n") + 0.5) - unit).alias("log"), F.lit(0.0).alias("weight"))
    table = rare.unionAll(weights.filter(~held_sequences).select("sequence", F.lit(0), F.lit(0.0), "weight"))
    table = table.groupBy("key").agg(*[F.sum(c).alias(c) for c in ("is_word", "log", "weight")])
    looked_up = (rows.select("row", F.explode("keys").alias("key")).join(table, "key")
                 .groupBy("row").agg(F.sum("is_word").alias("n_rare"), F.sum("log").alias("rare_score"), F.sum("weight").alias("rare_gain")))
    n_known = F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))
    base = F.col("frequent_score") + F.coalesce("rare_score", F.lit(0.0)) + (F.col("n_tokens") - n_known) * unknown
    return (rows.drop("keys").join(looked_up, "row", "left")
            .select("doc_id", "in_training", "n_tokens", n_known.alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"),
                    (base + F.col("gain") + F.coalesce("rare_gain", F.lit(0.0))).alias("score")))
