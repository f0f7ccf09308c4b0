"""Near-duplicate documents by SetSketch registers, confirmed on full shingle sets.

A document is the set of its different word shingles.  Its sketch has a fixed
number of registers.  Each keeps the least of one exponentially distributed
value per shingle, rounded to a power of ``BASE`` and cut off at both ends, so
it is a small whole number.  The sketch of a union is the register-wise maximum
of the sketches, and two registers are equal about as often as the sets overlap.

Documents with equal sets are one set from the start.  Bands of registers put
sets that may be similar into common buckets.  A bucket needs no pairs of all
its members: they are compared with one of them, those found alike become one
component, and only members outside a bucket's largest component are compared
further, in the end with everyone there, block by block.  A comparison first
estimates the overlap from both sketches and both set sizes by maximum
likelihood; only sets that may be alike are intersected in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resinbook.llm.components import connected_components
from resinbook.llm.textbytes import SPACES, Joined, byte_set, map_texts, mix64
from resinbook.session import materialize

#: Two sets with 85% in common miss each other in all bands less than once in a million times.
BANDS, BAND_REGISTERS = 24, 5
#: Registers beyond those of the bands make estimates closer.
REGISTERS = 240
#: Registers count powers of BASE, from 0 to LARGEST; RATE is that of the exponential distribution.
BASE, RATE, LARGEST = 1.001, 20.0, 2**16 - 1
#: An estimate may fall short of the overlap by this much, about five standard deviations.
MARGIN = 0.12
#: Sets on either side of one block of comparisons, and pairs that a task compares at a time.
BLOCK_SETS, PIECE_PAIRS = 1000, 200
_FACTORS = mix64(np.arange(1, REGISTERS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def shingle_sets(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, shingle hash), each once and in rising order.  Fewer words than a shingle has are one shingle."""
    joined = Joined([t.lower() for t in texts])
    starts, ends = joined.runs(byte_set(SPACES))
    owner, word = joined.owners(starts), joined.hashes(starts, ends)
    count = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(count) - count
    left = (first + count)[owner] - np.arange(len(owner))  # words from here to the text's end
    found, held = np.zeros(len(word), np.uint64), np.minimum(count[owner], words)
    for i in range(words):
        here = np.flatnonzero(np.minimum(left, held) > i)
        found[here] = mix64(found[here] * np.uint64(3) + word[here + i])
    keep = left >= held
    owner, found = owner[keep], found[keep]
    order = np.lexsort((found, owner))
    owner, found = owner[order], found[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], found[new]


def registers(found: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sketch of each set of hashes; the sets begin at ``starts`` and are not empty."""
    least = np.empty((len(starts), REGISTERS))
    for i, factor in enumerate(_FACTORS):
        least[:, i] = np.minimum.reduceat(found * factor, starts)
    smallest = -np.log1p(-np.maximum(least, 1.0) / 2.0**64 * (1 - 1e-15)) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, LARGEST).astype(np.uint16)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketches of the unions of sets."""
    return np.maximum(a, b)


def estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The likeliest overlap (intersection by union) of sets, given their sketches and sizes."""
    more, less = (a > b).sum(axis=-1), (a < b).sum(axis=-1)
    same = REGISTERS - more - less
    u = size_a / (size_a + size_b)
    v = 1 - u
    step = (BASE - 1) / BASE

    def chance(x):  # that a register differs, and how fast that grows
        return -np.log1p(-step * x) / np.log(BASE), step / (1 - step * x) / np.log(BASE)

    low, high = np.zeros(np.shape(u)), np.minimum(u / v, v / u)
    for _ in range(25):  # the likelihood has one peak: halve the range around it
        middle = (low + high) / 2
        (p, dp), (q, dq) = chance(np.maximum(u - v * middle, 1e-12)), chance(np.maximum(v - u * middle, 1e-12))
        rising = same * (v * dp + u * dq) / np.maximum(1 - p - q, 1e-12) > more * v * dp / p + less * u * dq / q
        low, high = np.where(rising, middle, low), np.where(rising, high, middle)
    return (low + high) / 2


def _alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def _bands(sketches: np.ndarray) -> np.ndarray:
    """One key per band of registers; equal keys mean equal registers in that band."""
    found = sketches[:, :BANDS * BAND_REGISTERS].astype(np.uint64).reshape(-1, BANDS, BAND_REGISTERS)
    key = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(found), 1))
    for i in range(BAND_REGISTERS):
        key = mix64(key * np.uint64(0x9E3779B97F4A7C15) + found[:, :, i])
    return key.view(np.int64)


def _sketch(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, a key of the text, n_shingles, a digest of the set and the keys of its bands (none without shingles)."""
    def run(texts: list[bytes], rows: pa.RecordBatch) -> pa.RecordBatch:
        owner, found = shingle_sets(texts, words)
        sizes = np.bincount(owner, minlength=len(texts))
        some = np.flatnonzero(sizes)
        starts = (np.cumsum(sizes) - sizes)[some]
        digest, bands = np.zeros((2, len(texts)), np.uint64), np.zeros(0, np.int64)
        if len(some):
            digest[:, some] = np.add.reduceat(found, starts), np.add.reduceat(mix64(found), starts)
            bands = _bands(registers(found, starts)).ravel()
        cuts = np.concatenate([[0], np.cumsum(sizes > 0) * BANDS])
        return pa.RecordBatch.from_arrays([*rows.columns[:2], pa.array(sizes), *(pa.array(d.view(np.int64)) for d in digest),
                                           pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(bands))],
                                          ["doc_id", "key", "n_shingles", "d1", "d2", "bands"])

    return map_texts(docs, run, "doc_id long, key long, n_shingles long, d1 long, d2 long, bands array<long>",
                     {"doc_id": F.col("doc_id").cast("long"), "key": F.xxhash64("text")})


def _matrix(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _split_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    owner, found = shingle_sets(texts, words)
    return np.split(found, np.searchsorted(owner, np.arange(1, len(texts)))) if texts else []


def _contents(docs: DataFrame, sets: DataFrame, words: int) -> DataFrame:
    """(set, n_shingles, sketch, text) of ``sets``, from one text of each.  Texts take less room than their shingles."""
    def run(texts: list[bytes], rows: pa.RecordBatch) -> pa.RecordBatch:
        owner, found = shingle_sets(texts, words)
        sketch = registers(found, np.searchsorted(owner, np.arange(len(texts))))
        return pa.RecordBatch.from_arrays([*rows.columns[:2], pa.array([r.tobytes() for r in sketch], pa.binary()), rows.columns[2]],
                                          ["set", "n_shingles", "sketch", "text"])

    once = (docs.select(F.col("text").cast("binary").alias("text"), F.xxhash64("text").alias("key")).join(sets.select("key"), "key", "left_semi")
            .groupBy("key").agg(F.first("text").alias("text")).join(sets, "key"))
    return map_texts(once, run, "set long, n_shingles long, sketch binary, text binary", {"set": F.col("set"), "n_shingles": F.col("n_shingles")})


def _compared(pairs: DataFrame, contents: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the ``pairs`` (a, b) that are alike."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [batch.column(c).to_numpy() for c in ("a_n_shingles", "b_n_shingles")]
            likely = estimate(*(_matrix(batch.column(c)) for c in ("a_sketch", "b_sketch")), *sizes) >= percent / 100 - MARGIN
            batch = batch.filter(pa.array(likely)).select(["a", "b", "a_text", "b_text"])
            for at in range(0, len(batch), PIECE_PAIRS):
                part = batch.slice(at, PIECE_PAIRS)
                alike = [_alike(x, y, percent) for x, y in zip(*(_split_sets(part.column(c).to_pylist(), words) for c in (2, 3)))]
                yield part.filter(pa.array(alike, pa.bool_())).select(["a", "b"])

    for side in ("a", "b"):
        pairs = pairs.join(contents.select(*[F.col(c).alias(side if c == "set" else f"{side}_{c}") for c in contents.columns]), side)
    fits = F.least("a_n_shingles", "b_n_shingles") * 100 >= F.greatest("a_n_shingles", "b_n_shingles") * percent
    return pairs.filter(fits).mapInArrow(run, "a long, b long")


def _compared_in_blocks(rest: DataFrame, contents: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between every set that ``asks`` and the other components of its bucket, one for each."""
    def run(group: pa.Table) -> pa.Table:
        asks = group["asks"].to_numpy()
        number, component, size = (group[c].to_numpy() for c in ("set", "component", "n_shingles"))
        sketch, shingles = _matrix(group["sketch"]), _split_sets(group["text"].to_pylist(), words)
        others, found = np.flatnonzero(~asks), []
        for a in np.flatnonzero(asks):
            near = others[component[others] != component[a]]
            near = near[estimate(sketch[a][None], sketch[near], np.full(len(near), size[a]), size[near]) >= percent / 100 - MARGIN]
            linked = set()
            for b in near:
                if component[b] not in linked and _alike(shingles[a], shingles[b], percent):
                    linked.add(component[b])
                    found.append((number[a], number[b]))
        return pa.table(np.array(found, np.int64).reshape(-1, 2).T.tolist(), pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    # Bands mostly repeat each other: buckets with the same members are compared once.
    once = (rest.groupBy("bucket").agg(F.sum(F.xxhash64("set").cast("decimal(38,0)")).alias("members"), F.count(F.lit(1)).alias("n"),
                                       F.count_if("asks").alias("n_asks"))
            .groupBy("members", "n").agg(F.min("bucket").alias("bucket"), F.max("n_asks").alias("n_asks")).drop("members"))
    rows = rest.join(once, "bucket")

    def place(count: str):
        return F.pmod(F.xxhash64("set"), F.ceil(F.col(count) / BLOCK_SETS))

    def all_of(count: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col(count) / BLOCK_SETS) - 1))

    asking = rows.filter("asks").select("bucket", "set", "component", "asks", place("n_asks").alias("i"), all_of("n").alias("j"))
    asked = rows.select("bucket", "set", "component", F.lit(False).alias("asks"), place("n").alias("j"), all_of("n_asks").alias("i"))
    return asking.unionByName(asked).join(contents, "set").groupBy("bucket", "i", "j").applyInArrow(run, "a long, b long")


def _open_buckets(members: DataFrame, groups: DataFrame, turn: int) -> DataFrame:
    """Members of buckets with several components: who ``asks`` is outside the largest, which ``pivot`` speaks for."""
    named = members.select("bucket", "set").join(groups.withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    parts = named.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(F.xxhash64("set", F.lit(turn)), "set")).alias("one"))
    several = (parts.groupBy("bucket").agg(F.max(F.struct("n", "component", "one.set")).alias("top"), F.count(F.lit(1)).alias("parts"))
               .filter("parts > 1"))
    return materialize(named.join(several, "bucket").select("bucket", "set", "component", (F.col("component") != F.col("top.component")).alias("asks"),
                                                            F.col("top.set").alias("pivot")))


def _groups(docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """(node, component) of the sets that chains of alike sets join; sets like no other may be absent."""
    buckets = sets.select("set", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("set").alias("pivot"), F.max("set").alias("last")).filter("pivot < last").drop("last")
    members = materialize(buckets.join(shared, "bucket").withColumn("asks", F.col("set") != F.col("pivot")))
    contents = materialize(_contents(docs, sets.join(members.select("set").distinct(), "set", "left_semi").select("set", "key", "n_shingles"), words))
    groups, turn = sets.sparkSession.createDataFrame([], "node long, component long"), 0

    def joined(links: DataFrame) -> DataFrame:
        return connected_components(groups.toDF("a", "b").unionAll(links))

    asking = members.filter("asks").count()
    while asking:
        pairs = members.filter("asks").select(F.col("pivot").alias("a"), F.col("set").alias("b")).distinct()
        groups = joined(_compared(pairs, contents, words, percent))
        turn, before = turn + 1, asking
        members = _open_buckets(members, groups, turn)
        asking = members.filter("asks").count()
        if asking > before / 2:  # one member no longer speaks for many: the rest is compared in full
            return joined(_compared_in_blocks(members, contents, words, percent))
    return groups


def near_duplicates(docs: DataFrame, shingle_words: int = 3, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Texts are lower-cased (A-Z) and split at ASCII white space.  Documents are
    linked if their sets of shingles have at least ``percent`` percent of their
    union in common; ``component_id`` is the smallest doc_id that links reach.
    Null, empty and blank texts have no shingles and are linked with nothing.
    Repeated rows are returned as often as they come; a null doc_id is a
    component's id only if the component has no other.
    """
    rows = materialize(_sketch(docs, shingle_words))
    # Numbers of written rows are fixed.
    sets = materialize(rows.filter("n_shingles > 0").groupBy("d1", "d2").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id")).alias("id"), F.min("key").alias("key"),
        F.max("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))).withColumn("set", F.monotonically_increasing_id())
    groups = _groups(docs, sets, shingle_words, percent)
    named = (sets.join(groups.withColumnRenamed("node", "set"), "set", "left")
             .select("d1", "d2", "id", F.coalesce("component", "set").alias("component")))
    first = named.groupBy("component").agg(F.min("id").alias("first"))
    found = named.join(first, "component").select("d1", "d2", F.col("first.doc_id").alias("component_id"), F.lit(True).alias("_found"))
    return (rows.select("doc_id", "n_shingles", "d1", "d2").join(found, ["d1", "d2"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("_found"), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))
