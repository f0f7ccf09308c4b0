"""Finds benchmark passages in a corpus with a positional inverted index.

The index is partitioned by document: each piece of the corpus holds its own
posting lists, from a term to its positions, and every piece answers the same
benchmark terms.  A passage is looked up from its rarest term, by how often
terms occur in the whole corpus: the postings of that term are taken and the
neighbouring terms are intersected at adjusted offsets, outwards in both
directions, for as long as they agree.  Common terms are never a starting
point unless a passage has no other, so few positions are touched.

Besides exact phrases, proximity matches are found: all words of a passage in
their order, with a few other words in between.

Benchmark items are searched in blocks of bounded size, one pass over the
corpus each, so an evaluation set of any length can be searched.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resinbook.llm.textbytes import Joined, byte_set, map_texts
from resinbook.session import materialize

#: Anything but digits, letters and non-ASCII characters separates words (texts are lower-cased first).
SEPARATORS = byte_set(bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
#: Benchmark words searched in one pass; a longer item makes a block of its own.
BLOCK_WORDS = 2_000_000
#: Other words that a proximity match may have in between.
SLACK = 2
HITS = "array<struct<start: bigint, end: bigint>>"


class Passages:
    """The words of some benchmark items, and the rarest word of each window."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        joined = Joined([text.lower() for _, text in items])
        starts, ends = joined.runs(SEPARATORS)
        self.window = window
        self.names = [name for name, _ in items]
        self.words = joined.hashes(starts, ends)
        self.item = joined.owners(starts)
        self.terms = np.unique(self.words)

    def choose_anchors(self, frequency: np.ndarray) -> None:
        """``frequency``: corpus occurrences of ``terms``."""
        rarity = frequency[np.searchsorted(self.terms, self.words)]
        bounds = np.searchsorted(self.item, np.arange(len(self.names) + 1))
        anchors = []
        self.span = np.zeros(len(self.words), np.int64)  # words a match of the item must have
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            width = min(self.window, b - a)
            if width:
                self.span[a:b] = width
                windows = np.lib.stride_tricks.sliding_window_view(rarity[a:b], width)
                anchors.append(np.unique(windows.argmin(axis=1) + np.arange(len(windows))) + a)
        at = np.concatenate(anchors) if anchors else np.zeros(0, np.int64)
        order = np.argsort(self.words[at], kind="stable")
        self.anchors = at[order]
        self.anchor_words = self.words[self.anchors]


def _postings(words: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index into sorted ``terms``, position) of every word that is a term, by term."""
    if not len(terms) or not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
    position = np.flatnonzero(terms[at] == words)
    order = np.argsort(at[position], kind="stable")
    return at[position][order], position[order]


def find_passages(words: np.ndarray, doc: np.ndarray, wanted: Passages, slack: int = 0):
    """Matches in one piece of the corpus.

    Returns the phrases as (first word, one past the last word, item), and the
    proximity matches, phrases included, as (a word of the match, item).
    """
    terms = np.unique(wanted.anchor_words)
    term, position = _postings(words, terms)
    first, last = (np.searchsorted(term, np.searchsorted(terms, wanted.anchor_words), side) for side in ("left", "right"))
    phrases, near = [(np.zeros(0, np.int64),) * 3], [(np.zeros(0, np.int64),) * 2]
    for at, lists in _chunks(last - first):
        anchor = np.repeat(wanted.anchors[at], lists)
        begin = np.repeat(first[at], lists)
        within = np.arange(len(begin)) - np.repeat(np.cumsum(lists) - lists, lists)
        posting = position[begin + within]
        before = _extra_words(words, doc, posting, wanted, anchor, -1, slack)
        after = _extra_words(words, doc, posting, wanted, anchor, 1, slack)
        left, right = ((extra == 0).sum(axis=0) - 1 for extra in (before, after))
        hit = left + right + 1 >= wanted.span[anchor]
        phrases.append((posting[hit] - left[hit], posting[hit] + right[hit] + 1, wanted.item[anchor[hit]]))
        close = hit.copy()
        for n in range(wanted.window if slack else 0):  # n words before the anchor, the others after it
            others = wanted.span[anchor] - 1 - n
            extra = before[n] + after[np.maximum(others, 0), np.arange(len(anchor))]
            close |= (others >= 0) & (extra <= slack)
        near.append((posting[close], wanted.item[anchor[close]]))
    return tuple(map(np.concatenate, zip(*phrases))), tuple(map(np.concatenate, zip(*near)))


def _chunks(counts: np.ndarray, rows: int = 1_000_000):
    """Slices of the anchors whose posting lists together have about ``rows`` entries."""
    if len(counts):
        group = np.cumsum(counts) // rows
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(counts)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield slice(a, b), counts[a:b]


def _extra_words(words, doc, posting, wanted: Passages, anchor, step: int, slack: int) -> np.ndarray:
    """Row n: how many other words lie between the anchor and its n-th
    neighbour in the passage, on one side, if all up to that one follow in
    order; more than ``slack`` where they don't."""
    extra = np.full((wanted.window, len(posting)), slack + 1, np.int16)
    extra[0] = 0
    alive, at = np.arange(len(posting)), posting
    for n in range(1, wanted.window):
        a = anchor[alive] + step * n
        inside = (a >= 0) & (a < len(wanted.words))
        alive, at, a = alive[inside], at[inside], a[inside]
        following = np.full(len(alive), -1)
        for skip in range(slack, -1, -1):  # the nearest place is found last and stays
            p = at + step * (1 + skip)
            there = np.clip(p, 0, len(words) - 1)
            same = (p == there) & (words[there] == wanted.words[a]) & (doc[there] == doc[at])
            following[same] = there[same]
        used = np.abs(following - posting[alive]) - n
        ok = (following >= 0) & (used <= slack) & (wanted.item[a] == wanted.item[anchor[alive]])
        alive, at = alive[ok], following[ok]
        if not len(alive):
            break
        extra[n, alive] = used[ok]
    return extra


def _corpus_frequency(docs: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How often each of the sorted ``terms`` occurs in all of ``docs``."""

    def run(texts: list[bytes], rows: pa.RecordBatch) -> pa.RecordBatch:
        joined = Joined([t.lower() for t in texts])
        term, _ = _postings(joined.hashes(*joined.runs(SEPARATORS)), terms)
        counts = np.bincount(term, minlength=1)
        used = np.flatnonzero(counts)
        return pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["term", "n"])

    counted = map_texts(docs, run, "term long, n long", {}).groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(len(terms), np.int64)
    frequency[counted["term"].to_numpy()] = counted["n"].to_numpy()
    return frequency


def _blocks(benchmark: DataFrame, block_words: int):
    """The benchmark's items in blocks; only one block is held at a time."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator():
        text = bytes(row[1] or b"")
        words = len(text) // 2 + 1
        if block and size + words > block_words:
            yield block
            block, size = [], 0
        block.append((row[0], text))
        size += words
    yield block


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, columns: dict[str, Column] | None = None,
                  block_words: int = BLOCK_WORDS, slack: int = SLACK) -> DataFrame:
    """Per row of ``docs``: its ``columns`` (doc_id if not given), n_words, hits, items, near_items.

    ``hits`` are the spans (first word, one past the last) inside occurrences
    of ``window`` consecutive words of a benchmark item; an item of fewer
    words, but not none, must occur whole.  ``items`` are the ids found, as
    sorted strings.  ``near_items`` also holds items of which such words occur
    in order with up to ``slack`` other words in between.  Null and wordless texts on either side match nothing;
    repeated items are found together, items with a null id are found but not
    listed.  Repeated documents are reported as often as they come.
    """
    columns = columns or {"doc_id": F.col("doc_id").cast("long")}
    found = docs.select(F.struct(*[c.alias(n) for n, c in columns.items()]).alias("row"), "text",
                        F.expr(f"CAST(array() AS {HITS})").alias("hits"),
                        *[F.expr("CAST(array() AS array<string>)").alias(c) for c in ("items", "near_items")])
    blocks = _blocks(benchmark, block_words)
    block = next(blocks)
    while block is not None:
        following = next(blocks, None)
        found = _search(found, docs, Passages(block, window), slack, keep_text=following is not None)
        if following is not None:
            found = materialize(found)
        block = following
    return found.select("row.*", "n_words", "hits", "items", "near_items")


def _search(found: DataFrame, docs: DataFrame, wanted: Passages, slack: int, keep_text: bool) -> DataFrame:
    """Adds the matches of one block to ``found`` (row, text, hits, items, near_items)."""
    wanted.choose_anchors(_corpus_frequency(docs, wanted.terms))

    def run(texts: list[bytes], rows: pa.RecordBatch) -> pa.RecordBatch:
        joined = Joined([t.lower() for t in texts])
        starts, ends = joined.runs(SEPARATORS)
        doc, words = joined.owners(starts), joined.hashes(starts, ends)
        first_word = np.searchsorted(doc, np.arange(joined.count + 1))
        depth = np.zeros(len(words) + 1, np.int64)
        items, near_items = ([set(x) for x in rows.column(c).to_pylist()] for c in (2, 3))
        for base, earlier in zip(first_word.tolist(), rows.column(1).to_pylist()):
            for hit in earlier:
                depth[base + hit["start"]] += 1
                depth[base + hit["end"]] -= 1
        (a, b, item), (close, near) = find_passages(words, doc, wanted, slack)
        np.add.at(depth, a, 1)
        np.add.at(depth, b, -1)
        for names, at, which in ((items, a, item), (near_items, close, near)):
            for d, i in set(zip(doc[at].tolist(), which.tolist())):
                if wanted.names[i] is not None:
                    names[d].add(wanted.names[i])
        # Runs of covered words; a run ends with its document.
        covered = np.concatenate([[False], np.cumsum(depth)[:-1] > 0, [False]])
        owner = np.concatenate([[-1], doc, [-1]])
        breaks = (covered[1:] != covered[:-1]) | (covered[1:] & covered[:-1] & (owner[1:] != owner[:-1]))
        hits: list[list] = [[] for _ in texts]
        for s, e in zip(np.flatnonzero(breaks & covered[1:]).tolist(), np.flatnonzero(breaks & covered[:-1]).tolist()):
            base = int(first_word[doc[s]])
            hits[doc[s]].append({"start": s - base, "end": e - base})
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        out = {"row": rows.column(0), "n_words": pa.array(np.diff(first_word)), "hits": pa.array(hits, span),
               "items": pa.array([sorted(x) for x in items], pa.list_(pa.string())),
               "near_items": pa.array([sorted(x) for x in near_items], pa.list_(pa.string()))}
        if keep_text:
            out["text"] = pa.array(texts, pa.binary())
        return pa.RecordBatch.from_pydict(out)

    schema = f"row {found.schema['row'].dataType.simpleString()}, n_words long, hits {HITS}, items array<string>, near_items array<string>"
    return map_texts(found, run, schema + ", text binary" * keep_text,
                     {c: F.col(c) for c in ("row", "hits", "items", "near_items")})
