"""Rule-based quality filter with cutoffs that limit false rejections.

Each rule compares one share of a text, such as the share of repeated words,
with a cutoff.  Cutoffs are only used if labelled documents prove them safe.
The cutoffs of all rules tighten together, in an order fixed beforehand.  For
every stratum (a language) they are tested from the loosest to the strictest,
up to the first failure: the exact binomial bound on the good documents that
any of the rules would reject must keep the true rate within the limit.  As
the order does not depend on the labels and testing stops at a failure, only
the number of strata divides the allowed error.  With four strata, 217 good
documents and no false rejection prove a limit of 2%.  A stratum with too few
labels to prove anything gets no cutoffs, and only the fixed rules apply.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resinbook.llm.textbytes import SPACES, Joined, byte_set, map_texts, sums_by_owner

#: Share of good documents that the cutoffs may reject per stratum, and the chance that the guarantee fails.
FALSE_REJECTIONS, ERROR = 0.02, 0.05
#: Cutoffs are tried in steps of one percent.
STEPS = 100
RULES = ("symbol_share", "dup_line_share", "repeat_share", "capital_share")
#: At step t, a rule's cutoff is t percent to this power: good lists and verses repeat themselves,
#: few good texts are mostly capitals, and hardly any has many symbols.
POWERS = {"symbol_share": 3, "dup_line_share": 1, "repeat_share": 1, "capital_share": 2}
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated(owners: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: whether its text has it twice or more, and whether it came before."""
    key = hashes ^ (owners.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first, group, counts = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
    earlier = np.ones(len(key), bool)
    earlier[first] = False
    return counts[group] > 1, earlier


def measure(texts: list[bytes], window: int = 5) -> dict[str, np.ndarray]:
    """The counts and shares of each text."""
    joined = Joined(texts)
    n, buf = joined.count, joined.buf
    spaces = byte_set(SPACES)
    starts, ends = joined.runs(spaces)
    owner = joined.owners(starts)
    out = {"n_words": sums_by_owner(owner, n)}

    def count(table: np.ndarray) -> np.ndarray:
        return np.add.reduceat(table[buf].astype(np.int64), joined.bounds[:-1]) if n else np.zeros(0, np.int64)

    # All bytes but spaces and the continuation bytes of UTF-8 begin a character of a word.
    begins = ~spaces
    begins[0x80:0xC0] = False
    out["word_chars"] = count(begins)
    out["n_symbols"] = count(byte_set(b"#*$%&|<>"))

    breaks = np.flatnonzero(buf == 10)
    line_starts = np.concatenate([[0], breaks[:-1] + 1]) if len(breaks) else breaks
    worded = np.searchsorted(starts, breaks) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[worded], breaks[worded]
    line_owner = joined.owners(line_starts)
    _, earlier = _repeated(line_owner, joined.hashes(line_starts, line_ends))
    out["n_dup_lines"] = sums_by_owner(line_owner[earlier], n)

    covered = np.zeros(len(starts) + 1, np.int64)
    if len(starts) >= window:
        words = joined.hashes(starts, ends)
        size = len(words) - window + 1
        windows = np.zeros(size, np.uint64)
        for i in range(window):
            windows = windows * np.uint64(0xD6E8FEB86659FD93) + words[i:i + size]
        whole = np.flatnonzero(owner[:size] == owner[window - 1:])
        twice, _ = _repeated(owner[whole], windows[whole])
        np.add.at(covered, whole[twice], 1)
        np.add.at(covered, whole[twice] + window, -1)
    out["n_repeat_words"] = sums_by_owner(owner[np.cumsum(covered[:-1]) > 0], n)

    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return part / np.maximum(whole, 1)

    capitals = count(byte_set(bytes(range(65, 91))))
    out["symbol_share"] = share(out["n_symbols"], out["word_chars"])
    out["dup_line_share"] = share(out["n_dup_lines"], sums_by_owner(line_owner, n))
    out["repeat_share"] = share(out["n_repeat_words"], out["n_words"])
    out["capital_share"] = share(capitals, capitals + count(byte_set(bytes(range(97, 123)))))
    return out


def measures(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """doc_id, stratum, the counts and each rule's share in whole percent, rounded up."""

    def run(texts: list[bytes], rows: pa.RecordBatch) -> pa.RecordBatch:
        found = measure(texts)
        counts = [pa.array(found[c].astype(np.int64)) for c in _COUNTS]
        shares = [pa.array(np.ceil(found[r] * STEPS - 1e-9).astype(np.int32)) for r in RULES]
        return pa.RecordBatch.from_arrays([*rows.columns[:-1], *counts, *shares],
                                          ["doc_id", "stratum", *_COUNTS, *RULES])

    columns = {"doc_id": F.col("doc_id").cast("long"),
               "stratum": F.coalesce(F.concat(F.lit("="), F.col(stratum).cast("string")), F.lit(""))}
    schema = ", ".join(["doc_id long, stratum string", *(f"{c} long" for c in _COUNTS), *(f"{r} int" for r in RULES)])
    return map_texts(docs, run, schema, columns)


def binomial_tail(k: int, n: int, p: float) -> float:
    """Probability of at most ``k`` successes in ``n`` trials."""
    if k >= n:
        return 1.0
    i = np.arange(1, k + 1)
    logs = np.concatenate([[0.0], np.cumsum(np.log(n - i + 1) - np.log(i) + np.log(p) - np.log1p(-p))])
    return float(np.exp(np.logaddexp.reduce(logs + n * np.log1p(-p))))


def cutoffs_at(step: int) -> tuple[int, ...]:
    """Each rule's cutoff in percent; a lower step is stricter."""
    return tuple(step ** POWERS[r] // STEPS ** (POWERS[r] - 1) for r in RULES)


def base_failed() -> Column:
    """The fixed rules: fewer than ten words, or over a fifth of them in repeated sequences."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def safe_cutoffs(measured: DataFrame, labels: DataFrame, limit: float = FALSE_REJECTIONS,
                 error: float = ERROR) -> list[tuple]:
    """(stratum, each rule's cutoff in percent): the strictest cutoffs proven safe.

    Good documents are those that ``labels`` marks 1 for quality and never 0.
    All that pass the fixed rules count, as the cutoffs decide only on them;
    one count per stratum and step is gathered.
    """
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("q")).filter("q = 1").select("doc_id")
    # The strictest step that keeps a text: the first whose cutoffs reach all its shares.
    steps = [cutoffs_at(t) for t in range(STEPS + 1)]
    keeps = [F.array(*[F.lit(next(t for t in range(STEPS + 1) if steps[t][i] >= percent)) for percent in range(STEPS + 1)])
             [F.least(F.col(rule), F.lit(STEPS))] for i, rule in enumerate(RULES)]
    counted = (measured.filter(~base_failed()).join(good, "doc_id", "left_semi")
               .groupBy("stratum", F.greatest(*keeps).alias("step")).count().collect())
    tables: dict[str, np.ndarray] = {}
    for stratum, step, count in counted:
        tables.setdefault(stratum, np.zeros(STEPS + 1, np.int64))[step] += count
    found = []
    for stratum, counts in sorted(tables.items()):
        total, safe = int(counts.sum()), None
        rejected = total - np.cumsum(counts)
        for step in range(STEPS, -1, -1):
            # The exact upper bound is within the limit if so few rejections are this unlikely at the limit.
            if binomial_tail(int(rejected[step]), total, limit) > error / len(tables):
                break
            safe = step
        if safe is not None:
            found.append((stratum, *steps[safe]))
    return found


def judge(docs: DataFrame, labels: DataFrame, limit: float = FALSE_REJECTIONS) -> DataFrame:
    """Per row of ``docs``: the counts, ``base_failed`` and ``kept``.

    The fixed rules reject texts of fewer than ten words, or with over a fifth
    of their words in five-word sequences that the text repeats; null, empty
    and blank texts have no words.  A null language is a stratum of its own.
    """
    measured = measures(docs)
    cutoffs = safe_cutoffs(measured, labels, limit)
    table = docs.sparkSession.createDataFrame(cutoffs, ", ".join(["stratum string", *(f"max_{r} int" for r in RULES)]))
    passed = F.lit(True)
    for rule in RULES:
        passed = passed & F.coalesce(F.col(rule) <= F.col(f"max_{rule}"), F.lit(True))
    return (measured.join(table, "stratum", "left").withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & passed)
            .select("doc_id", *_COUNTS, "base_failed", "kept"))
