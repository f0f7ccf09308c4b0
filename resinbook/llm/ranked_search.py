"""Ranked lexical search over an index stratified by document length.

What a term adds to a document's score depends on its occurrences and on the
document's length, through a whole number m.  The index keeps documents of
equal m together, as strata, and inside a stratum lists the documents of each
term by how often they have it.  So the length is no longer looked up for each
document: an impact is computed once for all that share term, occurrences and m.

The most that a stratum can add is known from the first list of each term.  A
search visits strata from the highest of these bounds down and ends where no
bound reaches the results found so far.

Every task writes strata of its own documents, so building the index moves no
postings; a search runs on all parts at once and merges their best documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resinbook.llm.textbytes import Joined, byte_set, map_texts, text_pieces
from resinbook.session import materialize

#: Terms are runs of letters, digits and characters outside ASCII.
NO_TERM = byte_set(bytes(b for b in range(128) if not chr(b).isalnum()))
#: Postings that a task collects before it writes them as strata.
PART_POSTINGS = 250_000
#: Query terms that every task holds at a time.
BLOCK_TERMS = 1_000_000
#: Stands for a missing document id inside the index; it comes last among equal scores.
NO_ID = np.iinfo(np.int64).max

#: The long lists are bytes, little-endian: Spark passes them on whole, where it would unpack arrays number by number.
INDEX = "m long, docs array<long>, terms binary, tfs binary, sizes binary, places binary"
TERM, NUMBER = np.dtype("<i8"), np.dtype("<i4")


def _terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(text, term hash) of all terms, in order."""
    joined = Joined([t.lower() for t in texts])
    starts, ends = joined.runs(NO_TERM)
    return joined.owners(starts), joined.hashes(starts, ends).view(np.int64)


def _groups(*keys: np.ndarray) -> np.ndarray:
    """Starts of the runs of equal keys, and the end."""
    changed = np.zeros(max(0, len(keys[0]) - 1), bool)
    for key in keys:
        changed |= key[1:] != key[:-1]
    return np.concatenate([[0], np.flatnonzero(changed) + 1, [len(keys[0])]]) if len(keys[0]) else np.zeros(1, np.int64)


def _postings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, occurrences) once per text and term, and the number of terms of every text."""
    owner, term = _terms(texts)
    order = np.lexsort((term, owner))
    owner, term = owner[order], term[order]
    cuts = _groups(owner, term)
    return owner[cuts[:-1]], term[cuts[:-1]], np.diff(cuts), np.bincount(owner, minlength=len(texts))


def _lists(values: np.ndarray, cuts: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values, kind))


def _packed(values: np.ndarray, cuts: np.ndarray, kind: np.dtype) -> pa.Array:
    """A row of bytes for the numbers from each of ``cuts`` to the next."""
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [
        None, pa.py_buffer((cuts * kind.itemsize).astype(np.int32)), pa.py_buffer(values.astype(kind))])


def _unpacked(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all rows, and how many each row has."""
    column = column.cast(pa.binary())
    if not len(column):
        return np.zeros(0, kind), np.zeros(0, np.int64)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1]
    values = np.frombuffer(data, kind, (ends[-1] - ends[0]) // kind.itemsize, ends[0])
    return values, np.diff(ends) // kind.itemsize


def _strata(ids: np.ndarray, m: np.ndarray, owner: np.ndarray, term: np.ndarray, tf: np.ndarray) -> pa.RecordBatch:
    """The postings of some documents as strata."""
    by_m = np.argsort(m, kind="stable")
    place = np.empty(len(m), np.int64)
    place[by_m] = np.arange(len(m))
    first = _groups(m[by_m])
    stratum = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((-tf, term, stratum[place[owner]]))
    term, tf, place = term[order], tf[order], place[owner[order]]
    cuts = _groups(stratum[place], term, tf)
    starts = cuts[:-1]
    runs = np.searchsorted(stratum[place[starts]], np.arange(len(first)))
    postings = np.searchsorted(stratum[place], np.arange(len(first)))
    return pa.RecordBatch.from_arrays(
        [pa.array(m[by_m][first[:-1]]), _lists(ids[by_m], first, pa.int64()), _packed(term[starts], runs, TERM),
         _packed(tf[starts], runs, NUMBER), _packed(np.diff(cuts), runs, NUMBER),
         _packed(place - first[stratum[place]], postings, NUMBER)], ["m", "docs", "terms", "tfs", "sizes", "places"])


def build_index(docs: DataFrame, path: str) -> DataFrame:
    """Writes the index of ``docs`` (doc_id, text) to ``path`` and returns it.

    A row is a stratum: m, its documents, and one entry per term and number of
    occurrences, most occurrences first, with the places of its documents in
    the stratum.  Texts without terms, and null texts, are not in the index;
    repeated rows are there as often as they come.
    """
    def count(texts: list[bytes], rows: pa.RecordBatch) -> pa.RecordBatch:
        joined = Joined(texts)
        starts, _ = joined.runs(NO_TERM)
        found = np.bincount(joined.owners(starts), minlength=len(texts))
        return pa.RecordBatch.from_arrays([pa.array([np.count_nonzero(found)]), pa.array([found.sum()])], ["texts", "terms"])

    texts, terms = (x or 0 for x in map_texts(docs, count, "texts long, terms long", {}).agg(F.sum("texts"), F.sum("terms")).first())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, postings = [], 0

        def strata() -> pa.RecordBatch:
            ids, m, owner, term, tf = (np.concatenate(c) for c in zip(*held))
            return _strata(ids, m, owner + np.repeat(np.cumsum([0] + [len(h[0]) for h in held[:-1]]), [len(h[2]) for h in held]), term, tf)

        for found, rows in text_pieces(batches):
            owner, term, tf, sizes = _postings(found)
            some = np.flatnonzero(sizes)
            if not len(some):
                continue
            m = 10 + 90 * sizes[some] * texts // terms
            held.append((rows.column(0).to_numpy()[some], m, np.searchsorted(some, owner), term, tf))
            postings += len(term)
            if postings >= PART_POSTINGS:
                yield strata()
                held, postings = [], 0
        if held:
            yield strata()

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID))).alias("doc_id"), F.col("text").cast("binary"))
    rows.mapInArrow(run, INDEX).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Strata with about ``PART_POSTINGS`` entries of the last list at a time, which bounds a task's memory."""
    number = np.cumsum(_unpacked(batch.column(batch.num_columns - 1), NUMBER)[1], dtype=np.int64) // PART_POSTINGS
    cuts = _groups(number).tolist()
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def _document_counts(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """In how many documents each of the sorted ``terms`` occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for piece in (p for batch in batches for p in _pieces(batch)):
            found, sizes = (_unpacked(piece.column(i), kind)[0] for i, kind in enumerate((TERM, NUMBER)))
            at = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
            here = terms[at] == found
            total += np.bincount(at[here], sizes[here], len(terms)).astype(np.int64)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "n"])

    found = index.select("terms", "sizes").mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(terms), np.int64)
    counts[found["at"].to_numpy()] = found["n"].to_numpy()
    return counts


class _Part:
    """Some strata in memory: the lists of the wanted terms, by term."""

    def __init__(self, batch: pa.RecordBatch, terms: np.ndarray):
        m = batch.column(0).to_numpy()
        self.docs, documents = batch.column(1).flatten().to_numpy(), np.diff(batch.column(1).offsets.to_numpy())
        found, lists = _unpacked(batch.column(2), TERM)
        tf, sizes = (_unpacked(batch.column(i), NUMBER)[0] for i in (3, 4))
        places, postings = _unpacked(batch.column(5), NUMBER)
        self.places = places + np.repeat(np.cumsum(documents) - documents, postings)
        stratum = np.repeat(np.arange(len(m)), lists)
        at = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
        wanted = np.flatnonzero(terms[at] == found)
        wanted = wanted[np.argsort(at[wanted], kind="stable")]
        tf = tf[wanted].astype(np.int64)
        self.strata, self.stratum, self.sizes = len(m), stratum[wanted], sizes[wanted].astype(np.int64)
        self.starts = (np.cumsum(sizes, dtype=np.int64) - sizes)[wanted]
        self.impact = (1_000_000_000 * tf) // (1000 * tf + 8 * m[self.stratum])
        self.bounds = np.searchsorted(at[wanted], np.arange(len(terms) + 1))
        # The first list of a term in a stratum has the most occurrences.
        self.top = np.zeros(len(wanted), bool)
        self.top[_groups(at[wanted], self.stratum)[:-1]] = True

    def best(self, terms: np.ndarray, weights: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of the documents here and the given ones."""
        sizes = self.bounds[terms + 1] - self.bounds[terms]
        lists = _ranges(self.bounds[terms], sizes)
        gain = self.impact[lists] * np.repeat(weights, sizes)
        stratum, top = self.stratum[lists], self.top[lists]
        bound = np.bincount(stratum[top], gain[top], self.strata)  # whole numbers below 2**53
        order = np.argsort(-bound, kind="stable")
        at, step = 0, 16
        while at < len(order) and bound[order[at]] > 0 and (len(ids) < k or bound[order[at]] >= scores[-1]):
            visited = np.zeros(self.strata, bool)
            visited[order[at:at + step]] = True
            here = visited[stratum]
            n = self.sizes[lists[here]]
            place = self.places[_ranges(self.starts[lists[here]], n)]
            total = np.bincount(place, np.repeat(gain[here], n), len(self.docs)).astype(np.int64)
            good = np.flatnonzero(total >= (scores[-1] if len(ids) == k else 1))
            scores, ids = np.concatenate([scores, total[good]]), np.concatenate([ids, self.docs[good]])
            first = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[first], ids[first]
            at, step = at + step, step * 8
        return scores, ids


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _search_block(index: DataFrame, block: pa.Table, documents: int, k: int) -> DataFrame:
    asked = block["terms"].combine_chunks()
    cuts = np.concatenate([[0], np.cumsum(np.diff(asked.offsets.to_numpy()))])
    terms, places = np.unique(asked.flatten().to_numpy(), return_inverse=True)
    counts = _document_counts(index, terms)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in counts.tolist()], np.int64)
    queries = [places[a:b] for a, b in zip(cuts[:-1], cuts[1:])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for part in (_Part(piece, terms) for batch in batches for piece in _pieces(batch)):
            best = [part.best(q, weights[q], *found, k) for q, found in zip(queries, best)]
        sizes = [len(ids) for _, ids in best]
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(queries)), sizes)),
                                          *(pa.array(np.concatenate([b[i] for b in best])) for i in (1, 0))], ["query", "doc_id", "score"])

    first = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    found = (index.mapInArrow(run, "query long, doc_id long, score long")
             .withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= k))
    names = index.sparkSession.createDataFrame(pa.table({"query": np.arange(len(queries)), "key": block["key"]}), "query long, key string")
    return found.join(F.broadcast(names), "query").select("key", "rank", F.nullif("doc_id", F.lit(int(NO_ID))).alias("doc_id"), "score")


def search(index: DataFrame, items: DataFrame, k: int = 10, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``k`` best documents of ``index`` for the text of every item: item_id, rank, doc_id, score.

    A document scores w * ((10**9 * tf) div (1000 * tf + 8 * m)) for each
    different term of the item that it has; w falls with the number of
    documents that have the term.  Only scores above 0 count; equal ones are
    ranked by doc_id, a missing one last.  Items without terms, and null texts,
    find nothing; equal texts are searched once and each of their rows gets the
    result.
    """
    def terms(texts: list[bytes], rows: pa.RecordBatch) -> pa.RecordBatch:
        owner, found, _, _ = _postings(texts)
        return pa.RecordBatch.from_arrays([rows.column(0), _lists(found, np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int64())],
                                          ["key", "terms"])

    keyed = items.select("item_id", "text", F.sha2("text", 256).alias("key"))
    asked = materialize(map_texts(keyed.groupBy("key").agg(F.first("text").alias("text")), terms, "key string, terms array<long>",
                                  {"key": F.col("key")}).filter(F.size("terms") > 0))
    total = asked.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()[0]
    documents = index.agg(F.coalesce(F.sum(F.size("docs")), F.lit(0))).first()[0]
    blocks = -(-total // block_terms)
    found = index.sparkSession.createDataFrame([], "key string, rank int, doc_id long, score long")
    for number in range(blocks):
        block = asked.filter(F.pmod(F.xxhash64("key"), F.lit(blocks)) == number).toArrow()
        if len(block):
            found = found.unionAll(materialize(_search_block(index, block, documents, k)))
    return keyed.join(found, "key").select("item_id", "rank", "doc_id", "score")
