"""Token counts of the sections of documents, from one encoding of the whole.

Encoding sections one by one gives other tokens than the document has in
training, as tokens may cross their borders.  Here each document is encoded
once; every token covers a span of its bytes, and the spans are matched with
the sections' spans.  A token across a border counts for the section that
holds most of its bytes, the earlier one if equal.  The counts of a document's
sections thus always add up to its number of tokens.
"""

from __future__ import annotations

import base64
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resinbook.llm.textbytes import map_texts

#: How texts are cut before pairs are merged; belongs to the byte-level vocabularies with ranks.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: White space of this length is encoded apart: looking ahead from its end, the split above
#: would step back through all of it and exhaust the stack.
LONG_BLANK = 100_000

_SPACE = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_SENTENCE_END = re.compile(rb"[.!?]\s+|\n")


def read_ranks(path: str) -> dict[bytes, int]:
    """Reads a vocabulary of base64 tokens and ranks, one to a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def attribute(lengths: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, int]:
    """Tokens per section, and how many tokens cross a border.

    ``lengths``: bytes per token, in order; ``bounds``: section starts, rising
    from 0, and the text's end.
    """
    ends = np.cumsum(lengths)
    starts = ends - lengths
    section = np.searchsorted(bounds, starts, "right") - 1
    last = np.searchsorted(bounds, ends, "left") - 1
    crossing = np.flatnonzero(last > section)
    for t in crossing.tolist():
        cuts = np.clip(bounds[section[t]:last[t] + 2], starts[t], ends[t])
        section[t] += int(np.diff(cuts).argmax())
    return np.bincount(section, minlength=len(bounds) - 1), len(crossing)


def sentence_bounds(text: bytes) -> np.ndarray:
    """Starts of the sentences and the text's end.  A sentence ends with the white
    space after a full stop, exclamation or question mark, or with a line feed."""
    return np.unique([0, *(m.end() for m in _SENTENCE_END.finditer(text)), len(text)])


class Encoder:
    """Encodes texts into the byte lengths of their tokens; set up once per task.

    White space before a word is one unit of the split, but for its last
    character, which belongs to the word.  Long white space is therefore cut out
    and encoded as one unit, which gives the same tokens.
    """

    def __init__(self, ranks: dict[bytes, int], long_blank: int = LONG_BLANK):
        self.ranks, self.long_blank, self._encode = ranks, long_blank, None

    def __call__(self, text: str) -> np.ndarray:
        if self._encode is None:
            self._sizes = np.zeros(max(self.ranks.values()) + 1, np.int64)
            for token, rank in self.ranks.items():
                self._sizes[rank] = len(token)
            self._blank = re.compile(f"(?<!{_SPACE}){_SPACE}{{{self.long_blank},}}")
            self._encode, self._encode_unit = (
                tiktoken.Encoding("sections", pat_str=split, mergeable_ranks=self.ranks, special_tokens={}).encode_ordinary
                for split in (SPLIT, "(?s:.+)"))
        tokens, done = [], 0
        for blank in self._blank.finditer(text) if len(text) >= self.long_blank else ():
            start, end = blank.span()
            end -= end < len(text)
            tokens += self._encode(text[done:start])
            tokens += self._encode_unit(text[start:end])
            done = end
        tokens += self._encode(text[done:])
        return self._sizes[np.array(tokens, np.int64)]


def section_tokens(docs: DataFrame, ranks: dict[bytes, int], bounds=sentence_bounds) -> DataFrame:
    """Per row of ``docs``: doc_id, n_tokens, n_crossing and section_tokens,
    the tokens of each section in order; ``bounds`` finds the sections
    (sentences if not given).  Null and empty texts have no tokens and no sections."""

    lengths = Encoder(ranks)

    def run(texts: list[bytes], rows: pa.RecordBatch) -> pa.RecordBatch:
        total, crossing, sections = [], [], []
        for text in texts:
            counts, across = [], 0
            if text:
                readable = text.decode("utf-8", "replace")
                found, across = attribute(lengths(readable), bounds(readable.encode()))
                counts = found.tolist()
            total.append(sum(counts))
            crossing.append(across)
            sections.append(counts)
        return pa.RecordBatch.from_arrays(
            [rows.column(0), pa.array(total, pa.int64()), pa.array(crossing, pa.int64()), pa.array(sections, pa.list_(pa.int64()))],
            ["doc_id", "n_tokens", "n_crossing", "section_tokens"])

    return map_texts(docs, run, "doc_id long, n_tokens long, n_crossing long, section_tokens array<long>",
                     {"doc_id": F.col("doc_id").cast("long")})
