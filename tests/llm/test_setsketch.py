"""SetSketch registers, their estimates, and groups of near copies against comparing all sets."""

import numpy as np
import pytest

from resinbook.llm import setsketch
from tests.llm.test_whole_texts import SCHEMA, odd_documents


def plain_set(text, words=3):
    found = (text or "").encode().lower().split()
    if not found:
        return frozenset()
    return frozenset(tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1)))


def grouped_plainly(documents, percent):
    """Smallest id reachable over links, by comparing all pairs."""
    sets = [plain_set(t) for _, t in documents]
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and label[i] != label[j] and 100 * len(a & b) >= percent * len(a | b):
                label = [label[j] if x == label[i] else x for x in label]
    least = {}
    for (doc_id, _), part in zip(documents, label):
        least[part] = min(least.get(part, (True, None)), (doc_id is None, doc_id), key=str)
    for (doc_id, _), part in zip(documents, label):
        if doc_id is not None and (least[part][0] or doc_id < least[part][1]):
            least[part] = (False, doc_id)
    return [(doc_id, len(s), least[part][1] if s else doc_id) for (doc_id, _), s, part in zip(documents, sets, label)]


def copies(count: int) -> list[str]:
    """Made-up near copies of one text: most changed a little, some up to the limit and beyond it."""
    random = np.random.default_rng(8)
    words = [f"w{i}" for i in random.integers(0, 500, 300)]
    out = []
    for i in range(count):
        changed = list(words)
        for at in random.integers(0, 300, random.integers(1, 3 + i % 24)):
            changed[at] = f"x{random.integers(10**6)}"
        out.append(" ".join(changed))
    return out


def test_registers_merge_and_estimate_the_overlap():
    random = np.random.default_rng(2)
    for size_a, size_b, common in [(900, 1000, 850), (300, 300, 100), (50, 5000, 50), (400, 400, 400)]:
        found = random.integers(0, 2**64, size_a + size_b - common, np.uint64)
        a, b = found[:size_a], found[size_a - common:]
        sketches = [setsketch.registers(x, np.array([0])) for x in (a, b, found)]
        assert (setsketch.merge(*sketches[:2]) == sketches[2]).all()
        guess = setsketch.estimate(*sketches[:2], np.array([size_a]), np.array([size_b]))
        assert abs(guess[0] - common / len(found)) < setsketch.MARGIN


def test_shingles_are_distinct_word_sequences():
    texts = ["A b  c\td a B c", "", "one two", "one", "one two three", "a b c"]
    owner, found = setsketch.shingle_sets([t.encode() for t in texts], 3)
    assert np.bincount(owner, minlength=6).tolist() == [len(plain_set(t)) for t in texts]
    assert len(set(found.tolist())) == len(frozenset().union(*map(plain_set, texts)))


@pytest.mark.parametrize("block_sets", [200, 5])
def test_groups_equal_comparing_all(spark, monkeypatch, block_sets):
    monkeypatch.setattr(setsketch, "BLOCK_SETS", block_sets)
    documents = odd_documents() + [(1000 - i, t, "en", "a", "x") for i, t in enumerate(copies(150))]
    found = setsketch.near_duplicates(spark.createDataFrame(documents, SCHEMA).repartition(4), percent=85)
    expected = grouped_plainly([d[:2] for d in documents], 85)
    assert len({c for _, _, c in expected[-150:]}) > 5
    assert sorted((tuple(r) for r in found.collect()), key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    assert setsketch.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
