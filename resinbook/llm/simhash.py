"""Near-duplicate documents by SimHash with a pigeonring filter.

A fingerprint has 64 bits.  Laid out as a ring of nine segments, two
fingerprints at no more than two differing bits must have a chain of
consecutive segments in which the differences of the first l segments never
exceed l * 2 / 9, for every l.  For l up to four that budget rounds down to
zero: some four consecutive segments, 28 bits or more, are equal.  Those nine
chains are the keys of an exchange; a fingerprint without company under any
of them has no near duplicate and is done.

The full check covers what is left.  Two fingerprints lie within two bits
exactly if some value lies within one bit of both, so each survivor names its
65 such values and those that name the same value are linked to its smallest.
The rows grow with the survivors, never with the square of a group, however
many near copies there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resinbook.llm.components import connected_components
from resinbook.llm.textbytes import map_texts
from resinbook.session import materialize

BITS = 64


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of the word shingles of a text; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(line[a:b], 42) for a, b in zip(starts, ends[k - 1:].tolist())]
    return _majority(np.array(hashes, np.uint64))


def _majority(hashes: np.ndarray) -> int:
    """The bits set in more than half of the hashes."""
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 100_000):
        part = hashes[at:at + 100_000].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3, columns: dict[str, Column] | None = None) -> DataFrame:
    """doc_id, the given ``columns``, and the fingerprint as a signed 64-bit integer, for every row."""
    columns = {"doc_id": F.col("doc_id").cast("long"), **(columns or {})}
    fields = docs.select(*[c.alias(n) for n, c in columns.items()]).schema.add("fingerprint", "long")
    names = fields.fieldNames()

    def run(texts: list[bytes], rows: pa.RecordBatch) -> pa.RecordBatch:
        values = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)
        return pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(values)], names)

    return map_texts(docs, run, fields, columns)


def ring_segments(max_bits: int) -> list[int]:
    """Bit offsets of the ring's segments: four to a budget of zero."""
    count = 4 * max_bits + 1
    return [i * BITS // count for i in range(count + 1)]


def chain_keys(fp, max_bits: int) -> list:
    """One column per chain start: the bits of the segments that must be equal."""
    cuts = ring_segments(max_bits)
    count = len(cuts) - 1
    # The longest l whose budget l * max_bits / count is still below one.
    length = next(n for n in range(count, 0, -1) if n * max_bits < count)
    keys = []
    for start in range(count):
        mask = 0
        for j in range(length):
            s = (start + j) % count
            mask |= (1 << cuts[s + 1]) - (1 << cuts[s])
        keys.append(fp.bitwiseAND(F.lit(_signed(mask))))
    return keys


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def near_fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """(a, b) links among distinct ``fingerprint`` values that join every two
    within ``max_bits`` differing bits, directly or over a shared neighbour
    that is itself one of the values' smallest; no link joins values that no
    chain of such pairs joins.  ``max_bits`` is 1 or 2.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    keyed = prints.select("fingerprint", F.posexplode(F.array(*chain_keys(F.col("fingerprint"), max_bits)))
                          .alias("chain", "bits"))
    shared = keyed.groupBy("chain", "bits").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    survivors = keyed.join(shared, ["chain", "bits"], "left_semi").select("fingerprint").distinct()

    flips = [0, *(_signed(1 << i) for i in range(BITS))]
    named = survivors.select(
        "fingerprint", F.explode(F.array(*[F.col("fingerprint").bitwiseXOR(F.lit(v)) for v in flips])).alias("value"))
    if max_bits == 1:
        # Within one bit: the shared value is one of the two itself.
        pairs = named.join(survivors.select(F.col("fingerprint").alias("value")), "value", "left_semi")
        return pairs.filter("value != fingerprint").select(F.col("fingerprint").alias("a"), F.col("value").alias("b"))
    # A window, as no value is named by more than 65 fingerprints.  In a join, Spark would take these rows for
    # as few as the survivors, and broadcast them.
    smallest = F.min("fingerprint").over(Window.partitionBy("value"))
    return named.select(F.col("fingerprint").alias("a"), smallest.alias("b")).filter("a != b").distinct()


def _groups(rows: DataFrame, max_bits: int) -> DataFrame:
    """(fingerprint, component, first): for every fingerprint its component and
    the component's smallest (no_id, doc_id, fingerprint)."""
    prints = rows.groupBy("fingerprint").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id")).alias("id"))
    groups = connected_components(near_fingerprint_links(prints, max_bits))
    labelled = (prints.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                .withColumn("component", F.coalesce("component", "fingerprint")))
    first = labelled.groupBy("component").agg(F.min(F.struct("id.no_id", "id.doc_id", "fingerprint")).alias("first"))
    return labelled.select("fingerprint", "component").join(first, "component")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Texts are lower-cased (A-Z), split at ASCII white space and cut into
    shingles, repeats included.  Documents with fingerprints within
    ``max_bits`` bits are linked; ``component_id`` is the smallest doc_id that
    links reach.  Null, empty and blank texts have fingerprint 0, which links
    like any other.  Repeated rows are returned as often as they come; a null
    doc_id is kept, and is a component's id only if the component has no other.
    """
    rows = materialize(fingerprints(docs, shingle_words))
    groups = _groups(rows, max_bits).select("fingerprint", F.col("first.doc_id").alias("component_id"))
    return rows.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each component the row
    with the smallest doc_id stays, one of them if such rows repeat."""
    rows = materialize(fingerprints(docs, shingle_words))
    stay = _groups(rows, max_bits).select("first.doc_id", "first.fingerprint").distinct()
    marked = fingerprints(docs, shingle_words, {"row": F.struct(*docs.columns)})
    first = Window.partitionBy("doc_id", "fingerprint").orderBy(F.xxhash64("row"))
    return (marked.join(stay.withColumnRenamed("doc_id", "_id").withColumnRenamed("fingerprint", "_print"),
                        F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("fingerprint") == F.col("_print")), "left_semi")
            .withColumn("_n", F.row_number().over(first)).filter("_n = 1").select("row.*"))
