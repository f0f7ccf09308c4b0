"""Quality classifier: n-gram indicators scaled by naive Bayes, linear hinge loss.

Words are seen in two ways.  Their make-up carries over to new vocabulary and
other languages: whether the word repeats the one before, whether the pair of
the two has occurred in the text already, its case, and what punctuation it
bears.  That makes 64 kinds of word; features are the one-, two- and three-word
sequences of kinds that a text holds, and which kinds make up more than a tenth
or a third of it.  Their spelling shows bad text in ordinary form: features are
the words, without case and punctuation, and pairs of neighbours, by hash.

Each indicator is scaled by the log ratio of its smoothed frequencies in good
and bad texts.  A linear model on the scaled indicators is fitted by dual
coordinate descent, and its margin is turned into a probability by a logistic
curve fitted on texts that the model has not seen.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resinbook.llm.textbytes import SPACES, Joined, byte_set, hashed_sample, map_texts, mix64

#: About how many labelled texts the model is fitted on, chosen by a hash of their id.
SAMPLE_ROWS = 12_000
KINDS = 64
GRAMS = KINDS + KINDS**2 + KINDS**3
SHAPES = GRAMS + 2 * KINDS
#: Spelled words and word pairs share this many features; a few of the many share one by chance.
SPELLINGS = 2**19
FEATURES = SHAPES + SPELLINGS
#: Bytes that separate spelled words: all of ASCII but letters and digits.
MARKS = bytes(b for b in range(128) if not chr(b).isalnum())
SEED = 11


def held_out(doc_id: Column, folds: int = 5, fold: int = 0) -> Column:
    """Whether a row belongs to the held-out fold by the CRC-32 of its id; a null id counts as empty text."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(folds)) == fold


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) pairs, each once, in order of text."""
    joined = Joined(texts)
    starts, ends = joined.runs(byte_set(SPACES))
    doc, words = joined.owners(starts), joined.hashes(starts, ends)
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kinds = _kinds(joined, starts, ends, doc, words)
    found = [doc * FEATURES + kinds]
    code = kinds
    for length, base in ((2, KINDS), (3, KINDS + KINDS**2)):
        code = code[:-1] * KINDS + kinds[length - 1:]
        whole = doc[length - 1:] == doc[:len(doc) - length + 1]
        found.append((doc[length - 1:] * FEATURES + base + code)[whole])
    share = np.bincount(doc * KINDS + kinds, minlength=joined.count * KINDS).reshape(joined.count, KINDS)
    share = share / np.maximum(share.sum(axis=1, keepdims=True), 1)
    for i, least in enumerate((0.1, 1 / 3)):
        d, k = np.nonzero(share > least)
        found.append(d * FEATURES + GRAMS + i * KINDS + k)
    found.append(_spellings(texts))
    pairs = np.unique(np.concatenate(found))
    return pairs // FEATURES, pairs % FEATURES


def _spellings(texts: list[bytes]) -> np.ndarray:
    joined = Joined([t.lower() for t in texts])
    starts, ends = joined.runs(byte_set(MARKS))
    doc, words = joined.owners(starts), joined.hashes(starts, ends)
    pairs = mix64(words[:-1] * np.uint64(3) + words[1:])[doc[:-1] == doc[1:]]
    codes = (np.concatenate([words, pairs]) % np.uint64(SPELLINGS)).astype(np.int64)
    return np.concatenate([doc, doc[1:][doc[:-1] == doc[1:]]]) * FEATURES + SHAPES + codes


def _kinds(joined: Joined, starts, ends, doc, words) -> np.ndarray:
    same_doc = np.concatenate([[False], doc[1:] == doc[:-1]])
    previous = np.concatenate([words[:1], words[:-1]])
    repeats = same_doc & (words == previous)
    pair = words * np.uint64(3) + previous * np.uint64(5) + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    _, first = np.unique(pair, return_index=True)
    seen = np.ones(len(pair), bool)
    seen[first] = False
    seen &= same_doc

    def count(chars: bytes) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(byte_set(chars)[joined.buf])])
        return sums[ends] - sums[starts]

    upper = count(bytes(range(65, 91)))
    lower = count(bytes(range(97, 123)))
    case = np.where(upper + lower == 0, 0, np.where(upper == 0, 1, np.where(lower > 0, 2, 3)))
    marks = np.where(count(b"#*$%&|<>=~^\\{}") > 0, 3, np.where(count(b"!?") > 0, 2, np.where(count(b".,;:") > 0, 1, 0)))
    return (repeats * 32 + seen * 16 + case * 4 + marks).astype(np.int64)


class QualityModel:
    """Weights per feature, and the logistic curve of the margin."""

    def __init__(self, weights: np.ndarray, bias: float, slope: float, offset: float):
        self.weights, self.bias, self.slope, self.offset = weights.astype(np.float32), bias, slope, offset

    def margins(self, texts: list[bytes]) -> np.ndarray:
        doc, feature = features(texts)
        return np.bincount(doc, self.weights[feature], len(texts)) + self.bias

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return _logistic(self.slope * self.margins(texts) + self.offset)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(labelled: list[tuple[bytes, int]]) -> QualityModel:
    """Fits a model on (text, 0 or 1) rows.  With one class only, or no rows,
    every text scores the share of label 1 among the rows, or 0.5."""
    labels = np.array([y for _, y in labelled], np.int64)
    if len(set(labels.tolist())) < 2:
        share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.5
        return QualityModel(np.zeros(FEATURES), 0.0, 0.0, float(np.log(share / (1 - share))))
    rows: list[np.ndarray] = []
    for at in range(0, len(labelled), 500):
        part = [t for t, _ in labelled[at:at + 500]]
        doc, feature = features(part)
        rows.extend(np.split(feature, np.searchsorted(doc, np.arange(1, len(part)))))
    fold = np.random.default_rng(SEED).random(len(rows)) < 0.75
    if len(set(labels[fold].tolist())) < 2 or len(set(labels[~fold].tolist())) < 2:
        fold[:] = True
    train = np.flatnonzero(fold)
    ratio = _log_count_ratio([rows[i] for i in train], labels[train])
    weights, bias = _dual_coordinate_descent([rows[i] for i in train], labels[train] * 2 - 1, ratio)
    check = np.flatnonzero(~fold) if not fold.all() else train
    margins = np.array([weights[rows[i]].sum() for i in check]) + bias
    return QualityModel(weights, bias, *_fit_logistic(margins, labels[check]))


def _log_count_ratio(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    logs = []
    for y in (1, 0):
        counts = 1 + np.bincount(np.concatenate([r for r, label in zip(rows, labels) if label == y]), minlength=FEATURES)
        logs.append(np.log(counts / counts.sum()))
    return logs[0] - logs[1]


def _dual_coordinate_descent(rows, signs, ratio, cost: float = 0.1, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Linear hinge loss over indicators scaled by ``ratio``; returns weights per unscaled indicator."""
    squares = [float((ratio[r] ** 2).sum()) + 1 for r in rows]
    alpha, weights, bias = np.zeros(len(rows)), np.zeros(FEATURES), 0.0
    random = np.random.default_rng(SEED)
    for _ in range(rounds):
        for i in random.permutation(len(rows)).tolist():
            r, y = rows[i], signs[i]
            scale = ratio[r]
            gradient = y * (float(weights[r] @ scale) + bias) - 1
            new = min(max(alpha[i] - gradient / squares[i], 0.0), cost)
            if new != alpha[i]:
                step = (new - alpha[i]) * y
                weights[r] += step * scale
                bias += step
                alpha[i] = new
    return weights * ratio, bias


def _fit_logistic(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset by Newton steps, with targets kept off 0 and 1."""
    good, bad = int(labels.sum()), int((1 - labels).sum())
    target = np.where(labels == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    theta = np.array([1.0, 0.0])
    for _ in range(50):
        p = _logistic(x @ theta)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * (theta - [1, 0]))
        theta -= np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-6:
            break
    return max(float(theta[0]), 1e-3), float(theta[1])


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fits a model on about ``sample_rows`` labelled documents outside the held-out fold.

    ``labels`` holds doc_id and the 0/1 column ``label``; rows with a null in
    either are ignored.
    """
    usable = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    sample = hashed_sample(usable.select("doc_id", F.col(label).cast("int").alias("_label")), sample_rows, "doc_id")
    rows = (docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("_text"))
            .join(F.broadcast(sample), "doc_id").select("doc_id", "_text", "_label"))
    found = rows.toArrow().sort_by([("doc_id", "ascending"), ("_label", "ascending")])
    return fit(list(zip(found["_text"].to_pylist(), found["_label"].to_pylist())))


def score(docs: DataFrame, model: QualityModel, columns: dict[str, Column]) -> DataFrame:
    """Returns ``columns`` of every row and its ``score``, from 0 to 1; only the
    text is looked at.  Null, empty and blank texts have no features and get
    the score of the bias alone."""
    fields = docs.select(*[c.alias(n) for n, c in columns.items()]).schema
    names = [*columns, "score"]

    def run(texts: list[bytes], rows: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(model.scores(texts))], names)

    return map_texts(docs, run, fields.add("score", "double"), columns)
