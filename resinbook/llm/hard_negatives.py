"""Hard negatives for contrastive training, by Kronecker-packed inner products.

Vectors of integers are compared exactly.  Several candidates share one number:
each component is made non-negative by a bias and put into its own field, wide
enough for the whole inner product, so one multiplication per anchor component
serves all candidates of the number.  The fields of the sum are then cut out and
the biases taken off again.  The numbers are doubles below 2**53, which hold
such integers exactly and which processors multiply fastest.

Anchors are taken in blocks of bounded size.  Every task holds one block and
streams its share of the vectors past it twice: first for the anchors'
positives, then for the negatives whose scores fit the positives'.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resinbook.session import materialize

#: Doubles hold all integers below two to this power.
EXACT_BITS = 53
#: Anchors that a task holds at a time, and scores that it holds at a time.
BLOCK_ANCHORS, PIECE_SCORES = 4096, 2_000_000
LOWEST = np.iinfo(np.int64).min
LAST = np.iinfo(np.int64).max


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of every anchor with every row; both hold integers as doubles.

    Components too large for a packed field are multiplied one by one; the
    products must fit 64 bits.
    """
    dims = anchors.shape[1]
    if not anchors.size or not rows.size:
        return np.zeros((len(anchors), len(rows)), np.int64)
    low_a, low_r = anchors.min(), rows.min()
    width = int(max(1, dims * (anchors.max() - low_a) * (rows.max() - low_r))).bit_length()
    if width > EXACT_BITS:
        return anchors.astype(np.int64) @ rows.astype(np.int64).T
    a, r = anchors - low_a, rows - low_r
    fields = EXACT_BITS // width
    size = -(-len(r) // fields)
    packed = np.zeros((size, dims))
    for f in range(fields):
        part = r[f * size:(f + 1) * size]
        packed[:len(part)] += part * float(1 << (f * width))
    sums = (a @ packed.T).astype(np.int64)
    found = np.concatenate([(sums >> (f * width)) & ((1 << width) - 1) for f in range(fields)], axis=1)[:, :len(r)]
    # The biased product is a.r - low_r * sum(a) - low_a * sum(r) + dims * low_a * low_r.
    found += int(low_r) * anchors.sum(axis=1).astype(np.int64)[:, None]
    found += int(low_a) * rows.sum(axis=1).astype(np.int64)[None, :]
    return found - int(dims * low_a * low_r)


class Best:
    """The ``k`` best (score, id) of each query so far; of equal scores the smaller ids."""

    def __init__(self, queries: int, k: int):
        self.scores = np.full((queries, k), LOWEST)
        self.ids = np.full((queries, k), LAST)

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offers ``scores`` (a row per query, changed here) of the rising ``ids``; LOWEST is no offer."""
        better = np.flatnonzero(scores.max(axis=1, initial=LOWEST) >= np.maximum(self.scores[queries, -1], LOWEST + 1))
        scores, queries = scores[better], queries[better]
        if not len(queries):
            return
        rows = np.arange(len(queries))
        found_scores, found_ids = [self.scores[queries]], [self.ids[queries]]
        for _ in range(min(self.scores.shape[1], len(ids))):
            at = scores.argmax(axis=1)  # the first of equal ones
            top = scores[rows, at]
            if (top == LOWEST).all():
                break
            found_scores.append(top[:, None])
            found_ids.append(np.where(top == LOWEST, LAST, ids[at])[:, None])
            scores[rows, at] = LOWEST
        all_scores, all_ids = np.concatenate(found_scores, axis=1), np.concatenate(found_ids, axis=1)
        order = np.lexsort((all_ids, ~all_scores), axis=1)[:, :self.scores.shape[1]]
        self.scores[queries] = np.take_along_axis(all_scores, order, 1)
        self.ids[queries] = np.take_along_axis(all_ids, order, 1)

    def rows(self) -> pa.RecordBatch:
        query, place = np.nonzero(self.scores != LOWEST)
        return pa.RecordBatch.from_arrays([pa.array(query), pa.array(self.ids[query, place]), pa.array(self.scores[query, place])],
                                          ["query", "id", "score"])


def _components(vectors: pa.Array, scale: float, dims: int) -> np.ndarray:
    """floor(scale * x) of each vector's first ``dims`` components; shorter vectors end in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(float))
    if (lengths == dims).all():
        return values.reshape(-1, dims)
    out = np.zeros((len(lengths), dims))
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[row[place < dims], place[place < dims]] = values[place < dims]
    return out


def _search(rows: DataFrame, fn, queries: int, k: int, anchors: np.ndarray, scale: float) -> DataFrame:
    """(query, id, score): the ``k`` best rows for each query.

    ``fn(scores, ids, labels)`` yields (queries, their scores) for a piece of rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(queries, k)
        size = max(1, PIECE_SCORES // max(1, len(anchors)))
        for batch in batches:
            batch = batch.take(pa.array(np.argsort(batch.column(0).to_numpy(), kind="stable")))
            ids, labels = (batch.column(i).to_numpy() for i in (0, 1))
            vectors = _components(batch.column(2), scale, anchors.shape[1])
            for at in range(0, len(ids), size):
                part = slice(at, at + size)
                for asked, scores in fn(packed_products(anchors, vectors[part]), ids[part], labels[part]):
                    best.add(asked, scores, ids[part])
        yield best.rows()

    found = rows.mapInArrow(run, "query long, id long, score long")
    first = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= k)


def _mine_block(rows: DataFrame, block: pa.Table, positives: int, negatives: int, least: int, most: int, scale: float) -> DataFrame:
    anchor_ids, anchor_labels = (block.column(i).to_numpy() for i in (0, 1))
    vectors = block.column(2).combine_chunks()
    anchors = _components(vectors, scale, int(max(np.diff(vectors.offsets.to_numpy()), default=0)))
    everyone = np.arange(len(anchors))

    def alike(scores, ids, labels):
        wanted = (labels == anchor_labels[:, None]) & (ids != anchor_ids[:, None])
        yield everyone, np.where(wanted, scores, LOWEST)

    found = _search(rows, alike, len(anchors), positives, anchors, scale).toArrow().sort_by([("query", "ascending"), ("rank", "ascending")])
    owner, positive, score = (found[c].to_numpy() for c in ("query", "id", "score"))
    # The whole numbers n with least * score <= 100 * n <= most * score.
    low, high = -(-least * score // 100), most * score // 100
    place = found["rank"].to_numpy() - 1

    def within(scores, ids, labels):
        scores = np.where(labels != anchor_labels[:, None], scores, LOWEST)
        for p in range(positives):
            asked = np.flatnonzero((place == p) & (low <= high))
            mine = scores[owner[asked]]
            yield asked, np.where((mine >= low[asked, None]) & (mine <= high[asked, None]), mine, LOWEST)

    chosen = _search(rows, within, len(owner), negatives, anchors, scale)
    pairs = rows.sparkSession.createDataFrame(pa.table({
        "query": np.arange(len(owner)), "anchor_id": anchor_ids[owner], "positive_id": positive, "positive_score": score}),
        "query long, anchor_id long, positive_id long, positive_score long")
    return (chosen.join(F.broadcast(pairs), "query")  # as many rows as a block has positives
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))


def mine(rows: DataFrame, anchor: Column, vector: str = "vector", positives: int = 5, negatives: int = 10,
         least: int = 30, most: int = 90, scale: float = 1.0, block_anchors: int = BLOCK_ANCHORS) -> DataFrame:
    """Finds negatives for every row of ``rows`` (id, label, ``vector``) where ``anchor`` is true.

    Components count as floor(``scale`` * x), scores are inner products; higher
    ones come first, of equal ones the smaller id.  An anchor's positives are
    its first ``positives`` rows of the same label.  For each of them the first
    ``negatives`` rows of other labels are returned whose score is between
    ``least`` and ``most`` percent of the positive's: anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score.

    Rows without an id, label or vector, or with a null or non-finite component,
    take no part.  Shorter vectors count as ending in zeros.  Repeated rows fill
    a place each, but an anchor is searched once, and no row with an anchor's
    own id is its positive.  Scores must fit 64 bits.
    """
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (rows.withColumn("_anchor", anchor).filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col(vector).isNotNull() & whole)
              .select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col(vector).alias("vector"), "_anchor"))
    anchors = materialize(usable.filter("_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("of"))
                          .select("id", "of.label", "of.vector"))
    blocks = -(-anchors.count() // block_anchors)
    usable = usable.drop("_anchor")
    found = []
    for number in range(blocks):
        block = anchors.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).toArrow()
        if len(block):
            found.append(materialize(_mine_block(usable, block, positives, negatives, least, most, scale)))
    if not found:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.unionAll, found)
