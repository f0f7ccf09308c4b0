"""Finds personal data: fixed patterns, and a semi-Markov model for the rest.

Patterns find e-mail addresses, IPv4 addresses, card numbers and international
phone numbers.  A semi-Markov conditional random field adds what they miss,
such as phone numbers in local form.  It scores whole candidate spans, by
features of all of the span's text (digits, grouping, check digit, borders),
and dynamic programming over spans of bounded length picks boundaries and
kinds together.  The model is trained on a sample of the corpus, with the
patterns' finds as labels, half of the phone numbers stripped of their plus sign.

Only the surroundings of digits and at signs can hold such data, so only they
are scored; patterns and model read every whole text.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resinbook.llm.textbytes import hashed_sample, map_texts

KINDS = ("email", "ip", "card", "phone")
#: About how many documents the model is trained on, chosen by a hash.
SAMPLE_DOCS = 40_000
#: How many regions it is trained on for each kind that the patterns find there, and for no find.
SAMPLE_REGIONS = 300
#: Longest region it is trained on, in characters; texts are searched whatever their regions' length.
SAMPLE_CHARS = 400
#: Longest span the model considers, in pieces (numbers, words, single signs) and characters.
MAX_PIECES, MAX_CHARS = 20, 64
#: How much more likely than no find a span of the model must be, as a natural logarithm.
MARGIN = 2.0
SEED = 5

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match can only begin where a run of digits does: the look-behind keeps long runs linear.
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGNS = re.compile(r"[0-9@]+")
_PIECE = re.compile(r"[0-9]+|[^\W\d_]+|\s+|.", re.DOTALL)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of the fixed patterns, leftmost and non-overlapping per kind.

    IPv4 parts are at most 255, cards have 12 to 19 digits with a right check
    digit, phones 9 to 15 digits.
    """
    found = []
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            free = match.end()
            found.append((start, free, 0))
        at = text.find("@", max(at + 1, free))
    for m in _IP.finditer(text):
        # Short parts only: a huge number need not be converted.
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.groups()):
            found.append((*m.span(), 1))
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((*m.span(), 2))
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            found.append((*m.span(), 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


def regions(text: str) -> list[tuple[int, int]]:
    """Neighbourhoods of digits and at signs, widened to white space and joined where they touch."""
    found: list[tuple[int, int]] = []
    for m in _SIGNS.finditer(text):
        a, b = m.span()
        if found and b <= found[-1][1]:
            continue
        low = max(0, a - MAX_CHARS)
        start = max(low, *(text.rfind(c, low, a) + 1 for c in " \n\t"))
        ends = [e for c in " \n\t" if (e := text.find(c, b, b + MAX_CHARS)) >= 0]
        end = min(ends, default=min(len(text), b + MAX_CHARS))
        if found and start <= found[-1][1] + 1:
            found[-1] = (found[-1][0], end)
        else:
            found.append((start, end))
    return found


def _features(text: str, start: int, end: int) -> list[str]:
    """What the model sees of a span: properties of all of its text, and its borders."""
    span = text[start:end]
    digits = _digits(span)
    groups = re.findall(r"[0-9]+", span)
    letters = any(c.isalpha() for c in span)
    name, _, domain = span.partition("@")
    n = len(digits)
    size = "none" if not n else "few" if n < 7 else "local" if n < 10 else "phone" if n < 12 else "long" if n < 20 else "huge"
    return ["bias", f"digits {size}", f"letters {letters}", f"groups {min(len(groups), 5)} letters {letters}",
            f"address {bool(name and re.fullmatch(r'[A-Za-z0-9-]+([.][A-Za-z0-9-]+)+', domain))}",
            f"quad {len(groups) == 4 and span.count('.') == 3 and len(span) == n + 3 and all(len(g) < 4 and int(g) < 256 for g in groups)}",
            f"check {12 <= n <= 19 and not letters and luhn(digits)}",
            f"area code {bool(re.search(r'[(][0-9]{2,4}[)]', span))}", f"plus {span[0] == '+'} {size}",
            f"sign before {start > 0 and not text[start - 1].isspace()}",
            f"sign after {end < len(text) and not text[end].isspace() and text[end] not in '.,;:!?)'}"]


def candidates(text: str) -> tuple[int, list[tuple[int, int, int, int, list[str]]]]:
    """Number of pieces of a region, and its candidate spans: (first piece,
    one past the last, start, end, features).  Spans start and end at whole
    words or numbers and hold a digit or an at sign."""
    pieces = [m.span() for m in _PIECE.finditer(text)]
    spans = []
    for i, (start, _) in enumerate(pieces):
        if not (text[start].isalnum() or text[start] in "+(") or start and text[start - 1].isalnum():
            continue
        for j in range(i, min(i + MAX_PIECES, len(pieces))):
            end = pieces[j][1]
            if end - start > MAX_CHARS or text[end - 1] == "\n":
                break
            if text[end - 1].isalnum() and not (end < len(text) and text[end].isalnum()) and _SIGNS.search(text, start, end):
                spans.append((i, j + 1, start, end, _features(text, start, end)))
    return len(pieces), spans


class SpanModel:
    """A weight for each feature and kind; spans without a kind weigh nothing."""

    def __init__(self, names: dict[str, int], weights: np.ndarray):
        self.names, self.weights = names, weights

    def scores(self, spans) -> np.ndarray:
        unknown = len(self.names)
        rows = np.array([[self.names.get(f, unknown) for f in s[4]] for s in spans], np.int64)
        return self.weights[rows].sum(axis=1)

    def best(self, text: str) -> list[tuple[int, int, int]]:
        """The likeliest spans of a region, chosen together."""
        pieces, spans = candidates(text)
        if not spans:
            return []
        scores = self.scores(spans) - MARGIN
        ending: dict[int, list[int]] = {}
        for n, s in enumerate(spans):
            ending.setdefault(s[1], []).append(n)
        best, back = [0.0] * (pieces + 1), [None] * (pieces + 1)
        kinds, tops = scores.argmax(axis=1), scores.max(axis=1)
        for j in range(1, pieces + 1):
            best[j] = best[j - 1]
            for n in ending.get(j, ()):
                if (value := best[spans[n][0]] + tops[n]) > best[j]:
                    best[j], back[j] = value, n
        found, j = [], pieces
        while j:
            n = back[j]
            if n is None:
                j -= 1
            else:
                found.append((spans[n][2], spans[n][3], int(kinds[n])))
                j = spans[n][0]
        return found[::-1]


def fit(samples: list[str], rounds: int = 12, rate: float = 0.3, decay: float = 1e-3) -> SpanModel:
    """Maximises the likelihood of the patterns' finds in regions of text."""
    random = np.random.default_rng(SEED)
    cases, names = [], {}
    for text in samples:
        truth = _disjoint(pattern_spans(text))
        if truth and random.random() < 0.5:
            for start, end, kind in reversed(truth):
                if kind == 3:
                    text = text[:start] + text[start + 1:]
                    truth = [(a - (a > start), b - (b > start), k) for a, b, k in truth]
        pieces, spans = candidates(text)
        if not spans:
            continue
        rows = np.array([[names.setdefault(f, len(names)) for f in s[4]] for s in spans], np.int64)
        wanted = np.zeros((len(spans), len(KINDS)))
        for n, s in enumerate(spans):
            for a, b, k in truth:
                wanted[n, k] += (a, b) == (s[2], s[3])
        cases.append((pieces, [s[:2] for s in spans], rows, wanted))
    weights = np.zeros((len(names) + 1, len(KINDS)))
    squares = np.full_like(weights, 1e-2)
    for _ in range(rounds):
        for c in random.permutation(len(cases)).tolist():
            pieces, spans, rows, wanted = cases[c]
            expected = _expected(pieces, spans, weights[rows].sum(axis=1))
            gradient = np.zeros_like(weights)
            np.add.at(gradient, rows, (wanted - expected)[:, None, :])
            gradient -= decay * weights
            squares += gradient ** 2
            weights += rate * gradient / np.sqrt(squares)
    weights[-1] = 0
    return SpanModel(names, weights)


def _expected(pieces: int, spans, scores: np.ndarray) -> np.ndarray:
    """Probability of each span and kind under the model, by sums over all segmentations."""
    total = np.logaddexp.reduce(scores, axis=1).tolist()
    ahead, behind = [0.0] + [-np.inf] * pieces, [-np.inf] * pieces + [0.0]
    by_end: dict[int, list[int]] = {}
    by_start: dict[int, list[int]] = {}
    for n, (i, j) in enumerate(spans):
        by_end.setdefault(j, []).append(n)
        by_start.setdefault(i, []).append(n)
    for j in range(1, pieces + 1):
        ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[spans[n][0]] + total[n] for n in by_end.get(j, ()))])
    for i in range(pieces - 1, -1, -1):
        behind[i] = np.logaddexp.reduce([behind[i + 1], *(behind[spans[n][1]] + total[n] for n in by_start.get(i, ()))])
    around = np.array([ahead[i] + behind[j] for i, j in spans]) - ahead[pieces]
    return np.exp(np.minimum(around[:, None] + scores, 0))


def _disjoint(spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    kept: list[tuple[int, int, int]] = []
    for span in spans:
        if not kept or span[0] >= kept[-1][1]:
            kept.append(span)
    return kept


def train(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_regions: int = SAMPLE_REGIONS,
          sample_chars: int = SAMPLE_CHARS) -> SpanModel:
    """Trains a model on regions with digits or at signs, from about ``sample_docs`` documents.

    Of the different regions of up to ``sample_chars`` characters, a hash picks
    ``sample_regions`` for each kind found in them and as many without a find,
    so that a rare kind keeps its examples among many dates and prices.
    """
    sample = hashed_sample(docs, sample_docs, "doc_id").filter(F.col("text").rlike("[0-9@]"))

    def run(texts: list[bytes], rows: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for text in (t.decode("utf-8", "replace") for t in texts):
            for region in {text[a:b] for a, b in regions(text) if b - a <= sample_chars}:
                found += [(region, kind) for kind in {k for _, _, k in pattern_spans(region)} or {-1}]
        return pa.RecordBatch.from_arrays([pa.array([r for r, _ in found], pa.string()), pa.array([k for _, k in found], pa.int32())],
                                          ["region", "kind"])

    found = map_texts(sample, run, "region string, kind int", {}).distinct()
    order = Window.partitionBy("kind").orderBy(F.xxhash64("region"), "region")
    chosen = found.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= sample_regions).select("region").distinct()
    return fit(sorted(chosen.toArrow()["region"].to_pylist()))


def _overlapping(ranges: list[tuple[int, int]], spans: list[tuple[int, int, int]]):
    """For each range the spans that overlap it; ranges are disjoint, and both are in order."""
    near, n = [], 0
    for start, end in ranges:
        near = [s for s in near if s[1] > start]
        while n < len(spans) and spans[n][0] < end:
            if spans[n][1] > start:
                near.append(spans[n])
            n += 1
        yield near


def find(text: str, model: SpanModel) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """The patterns' spans, and those that the model adds beside them."""
    base, around = pattern_spans(text), regions(text)
    added = []
    for (a, b), near in zip(around, _overlapping(around, base)):
        if sum(s[1] - s[0] for s in near) < b - a:
            more = [(s + a, e + a, k) for s, e, k in model.best(text[a:b])]
            added += [s for s, met in zip(more, _overlapping([s[:2] for s in more], near)) if not met]
    return base, added


SPANS = "array<struct<start: long, end: long, kind: string>>"


def personal_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Per row of ``docs``: doc_id, base_spans and added_spans, in code points,
    by start and then kind.  Null and empty texts have none."""

    def run(texts: list[bytes], rows: pa.RecordBatch) -> pa.RecordBatch:
        both = ([], [])
        for text in texts:
            for out, spans in zip(both, find(text.decode("utf-8", "replace"), model)):
                out.append([{"start": a, "end": b, "kind": KINDS[k]} for a, b, k in spans])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        return pa.RecordBatch.from_arrays([rows.column(0), *(pa.array(x, kind) for x in both)],
                                          ["doc_id", "base_spans", "added_spans"])

    return map_texts(docs, run, f"doc_id long, base_spans {SPANS}, added_spans {SPANS}",
                     {"doc_id": F.col("doc_id").cast("long")})


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replaces all spans in ``text`` by the kind in brackets, such as ``[EMAIL]``; all other columns stay."""
    names = docs.columns
    at = names.index("text")

    def clean(raw: bytes) -> str:
        text = raw.decode("utf-8", "replace")
        base, added = find(text, model)
        out, free = [], 0
        for start, end, kind in sorted(base + added):
            if end > free:
                if start >= free:
                    out += [text[free:start], f"[{KINDS[kind].upper()}]"]
                free = end
        return "".join([*out, text[free:]])

    def run(texts: list[bytes], rows: pa.RecordBatch) -> pa.RecordBatch:
        columns = rows.columns[:-1]
        null = columns[at].is_null().to_pylist()
        columns[at] = pa.array([None if n else clean(t) for n, t in zip(null, texts)], pa.string())
        return pa.RecordBatch.from_arrays(columns, names)

    return map_texts(docs, run, docs.schema, {c: F.col(c) for c in names})
