"""Searches against plain versions that compare everything with everything."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from resinbook.llm import hard_negatives, ranked_search
from tests.llm.test_whole_texts import SCHEMA as DOCUMENTS
from tests.llm.test_whole_texts import odd_documents


@pytest.mark.parametrize("largest", [1, 200, 100_000, 2**26])
def test_packed_products_are_exact(largest):
    random = np.random.default_rng(1)
    anchors = random.integers(-largest, largest + 1, (7, 12)).astype(float)
    rows = random.integers(-3 * largest, largest + 1, (23, 12)).astype(float)
    expected = [[sum(int(x) * int(y) for x, y in zip(a, r)) for r in rows] for a in anchors]
    assert hard_negatives.packed_products(anchors, rows).tolist() == expected


def mined_plainly(rows, is_anchor, positives, negatives, scale):
    usable = [(i, label, [math.floor(scale * x) for x in v]) for i, label, v in rows
              if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, label, v in sorted({r[0]: r for r in sorted(usable, key=str, reverse=True)}.values()):
        if not is_anchor(i):
            continue
        ranked = sorted((-sum(x * y for x, y in zip(v, w)), j, other) for j, other, w in usable)
        alike = [(-s, j) for s, j, other in ranked if other == label and j != i][:positives]
        for p, j in alike:
            fit = [(-s, n) for s, n, other in ranked if other != label and 30 * p <= -100 * s <= 90 * p][:negatives]
            out += [(i, j, rank, n, p, s) for rank, (s, n) in enumerate(fit, 1)]
    return sorted(out)


SCHEMA = "id long, label int, vector array<float>, query string"


def vectors(count: int) -> list[tuple]:
    """Made-up vectors around a few directions, with a common one, ties and odd rows."""
    random = np.random.default_rng(5)
    centres = random.normal(size=(4, 6))
    rows = [(i, int(random.integers(3)), (centres[i % 4] + random.normal(size=6) / 3).round(1).tolist(), "kept") for i in range(count)]
    rows += [(count + i, i % 2, centres[0].round(1).tolist(), "kept") for i in range(count // 3)]
    return rows + [(900, None, [1.0] * 6, None), (901, 1, None, None), (902, 1, [1.0, None], None), (903, 1, [float("nan")], None),
                   (904, 1, [float("-inf")], None), (905, 1, [], None), (906, 2, [1.5, 2.0], None), (None, 1, [1.0] * 6, None)]


@pytest.mark.parametrize("block_anchors", [1000, 4])
def test_hard_negatives_equal_comparing_all(spark, block_anchors):
    rows = vectors(150)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = hard_negatives.mine(table, F.col("id") % 9 == 0, positives=5, negatives=7, scale=16.0, block_anchors=block_anchors)
    expected = mined_plainly([r[:3] for r in rows], lambda i: i % 9 == 0, 5, 7, 16.0)
    assert len(expected) > 200
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_hard_negatives_without_anchors(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine(table, F.lit(True)).collect() == []
    one = spark.createDataFrame([(1, 1, [1.0], "x")], SCHEMA)
    assert hard_negatives.mine(one, F.lit(True)).collect() == []


def test_an_anchor_stored_twice_is_searched_once(spark):
    rows = [(0, 1, [1.0]), (0, 1, [1.0]), (1, 1, [1.0]), (2, 2, [0.5])]
    found = hard_negatives.mine(spark.createDataFrame(rows, "id long, label int, vector array<float>"), F.col("id") == 0, scale=10.0)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2, 100, 50)]


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ranked_plainly(documents, items, k):
    def terms(text):
        return Counter(TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or "")))

    texts = [(i, found) for i, found in ((i, terms(t)) for i, t in documents) if found]
    total = sum(sum(found.values()) for _, found in texts)
    having = Counter(t for _, found in texts for t in found)
    out = []
    for item, text in items:
        scores = []
        for i, found in texts:
            m = 10 + 90 * sum(found.values()) * len(texts) // total
            scores.append((-sum(math.floor(1000 * math.log((2 * len(texts) + 2) / (2 * having[t] + 1)))
                                * (10**9 * found[t] // (1000 * found[t] + 8 * m)) for t in terms(text) if t in found), i is None, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)]
    return out


@pytest.mark.parametrize("block_terms,part_postings", [(1_000_000, 1_000_000), (3, 20)])
def test_ranked_search_equals_scoring_all(spark, tmp_path, monkeypatch, block_terms, part_postings):
    monkeypatch.setattr(ranked_search, "PART_POSTINGS", part_postings)
    random = np.random.default_rng(4)
    words = ["Oak", "ash", "élan", "ß7", "fir-tree", "yew_", "elm"]  # made up, as are the texts of them
    documents = odd_documents() + [(100 + i, " ".join(random.choice(words, random.integers(1, 60))), "en", "a", "x") for i in range(200)]
    items = [(1, "OAK yew fir"), (1, "OAK yew fir"), (2, None), (3, " - "), (4, "nothing shared"), (None, "Élan élan ß7 one"), (5, "birch alder maple")]
    index = ranked_search.build_index(spark.createDataFrame(documents, DOCUMENTS).repartition(3), str(tmp_path / "index"))
    found = ranked_search.search(index, spark.createDataFrame(items, "item_id long, text string"), k=10, block_terms=block_terms)
    expected = ranked_plainly([d[:2] for d in documents], items, 10)
    assert len(expected) > 30
    assert sorted((tuple(r) for r in found.collect()), key=str) == sorted(expected, key=str)


def test_ranked_search_of_empty_tables(spark, tmp_path):
    empty, one = (spark.createDataFrame(rows, "doc_id long, item_id long, text string") for rows in ([], [(1, 1, "one two")]))
    index = ranked_search.build_index(empty, str(tmp_path / "empty"))
    assert ranked_search.search(index, one).collect() == []
    assert ranked_search.search(ranked_search.build_index(one, str(tmp_path / "one")), empty).collect() == []


def test_long_lists_of_the_search_index_are_passed_on_as_bytes(spark, tmp_path):
    docs = spark.createDataFrame([(7, "b a b", None)], "doc_id long, text string, source string")
    index = ranked_search.build_index(docs, str(tmp_path / "index"))
    assert [kind for name, kind in index.dtypes if name not in ("m", "docs")] == ["binary"] * 4
    row = index.first()
    lists = [np.frombuffer(row[name], "<i4").tolist() for name in ("tfs", "sizes", "places")]
    assert row["docs"] == [7] and len(row["terms"]) == 16 and sorted(lists[0]) == [1, 2] and lists[1:] == [[1, 1], [0, 0]]
