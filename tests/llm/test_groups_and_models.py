"""Near duplicates, the quality model, archives, token counts, and every operator on odd and empty tables."""

import os
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from resinbook.llm import quality_model, simhash, token_counts, web_archive
from resinbook.llm.components import connected_components
from tests.llm.test_whole_texts import SCHEMA, bag, odd_documents, sentence


def groups(prints: list[int], max_bits: int) -> list[int]:
    """Smallest index reachable over links, by comparing all pairs."""
    least = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= max_bits and least[j] < least[i]:
                    least[i], changed = least[j], True
    return least


@pytest.mark.parametrize("max_bits", [1, 2])
def test_fingerprint_links_reach_all_near_pairs(spark, max_bits):
    random = np.random.default_rng(3)
    prints = [int(x) for x in random.integers(0, 2**63, 25, np.uint64)]
    for _ in range(60):  # near copies of what is there, one to three bits away
        value = prints[random.integers(len(prints))]
        for bit in random.integers(0, 64, random.integers(1, 4)).tolist():
            value ^= 1 << bit
        prints.append(value)
    prints = sorted(set(prints))
    table = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "fingerprint long")
    found = {r.node: r.component for r in connected_components(simhash.near_fingerprint_links(table, max_bits)).collect()}
    signed = [int(np.uint64(p).view(np.int64)) for p in prints]
    mine = [found.get(s, s) for s in signed]
    expected = groups(prints, max_bits)
    assert len(set(zip(mine, expected))) == len(set(mine)) == len(set(expected))


def test_neighbours_of_fingerprints_are_not_broadcast(spark):
    """They outnumber the fingerprints 65 to one, which Spark's estimates of a join's sides leave out."""
    table = spark.range(200).select(F.xxhash64(F.col("id").bitwiseAND(~1)).bitwiseXOR(F.col("id").bitwiseAND(1)).alias("fingerprint"))
    links = simhash.near_fingerprint_links(table, 2)
    assert links.count() == 100
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Join" in line and "value#" in line]


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = b"A b  c\td".lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(2)]
    assert simhash.fingerprint(b"A b  c\td", 3) == hashes[0] & hashes[1]
    assert simhash.fingerprint(b"one two", 3) == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.fingerprint(b" \n", 3) == 0


def test_one_document_of_each_group_stays(spark):
    text = sentence(4, 400)
    rows = [(5, text), (3, text), (3, text), (None, text), (9, sentence(5, 400)), (None, "alone"), (None, "alone"), (7, None), (8, "")]
    docs = spark.createDataFrame([(i, t, "en", "a", "kept") for i, t in rows], SCHEMA)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1, r.text == text) for r in kept.collect()) == [(-1, False), (3, True), (7, False), (9, False)]


def test_chain_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 60)] + [(100, 101), (7, 7)], "a long, b long")
    found = Counter(r.component for r in connected_components(links).collect())
    assert found == {0: 61, 100: 2}


def test_quality_model_on_held_out_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    model = quality_model.train(docs, labels)
    scored = quality_model.score(docs, model, {"doc_id": F.col("doc_id"), "out": quality_model.held_out(F.col("doc_id"))})
    right = scored.filter("out").join(labels, "doc_id").select(((F.col("score") >= 0.3) == (F.col("quality") == 1)).alias("r"))
    assert right.filter("r").count() >= 0.95 * right.count() > 0


def test_quality_model_learns_labels_that_only_words_show():
    # Sentences made up for the test; those with one of two words are labelled bad.
    random = np.random.default_rng(5)
    words = [f"word{i}" for i in range(200)]
    rows = []
    for i in range(1_500):
        text = random.choice(words, 12).tolist()
        if i % 3 == 0:
            text[random.integers(12)] = ("rubbish", "Garbage,")[i % 2]
        rows.append((" ".join(text).encode(), int(i % 3 != 0)))
    scores = quality_model.fit(rows[:1_200]).scores([t for t, _ in rows[1_200:]] + [b"... !", b""])
    assert np.mean((scores[:300] >= 0.5) == np.array([y for _, y in rows[1_200:]])) >= 0.95


def test_quality_model_without_two_classes():
    assert quality_model.fit([]).scores([b"any", b""]).tolist() == [0.5, 0.5]
    assert (quality_model.fit([(b"good text", 1)] * 5).scores([b"x"]) > 0.9).all()


def arc(version: int, records: list[tuple[str, bytes]]) -> bytes:
    """A made-up ARC file."""
    block = f"{version} 0 test\nURL IP-address Archive-date Content-type Archive-length\n".encode()
    more = " 200 - - 0 x.arc" if version == 2 else ""
    parts = [f"filedesc://x 0.0.0.0 20200101 text/plain {len(block)}\n".encode() + block + b"\n"]
    for url, payload in records:
        parts.append(f"{url} 10.0.0.1 20240229235958 text/html{more} {len(payload)}\n".encode() + payload + b"\n")
    return b"".join(parts)


def test_archives_round_trip(spark, tmp_path):
    # Payloads that look like record ends and headers.
    pages = [(1, b"<p>one</p>"), (2, b""), (3, b"\r\n\r\nWARC/1.1\r\n\r\n"), (4, b"<p>one</p>"), (5, b"\n\n\xff\x00"), (6, b""), (7, b"<p>one</p>")]
    records = [(f"http://example.com/a#{i}", p) for i, p in pages]
    archives = spark.createDataFrame([(bytearray(arc(1, records[:3])),), (bytearray(arc(2, records[3:])),), (None,)], "content binary")
    rank = F.regexp_extract("url", "#([0-9]+)$", 1).cast("long")
    got = {int(r.url.split("#")[1]): r for r in web_archive.convert(archives, str(tmp_path / "warc"), rank).collect()}
    assert {i: r.payload_bytes for i, r in got.items()} == {i: len(p) for i, p in pages}
    assert {i: r.digest for i, r in got.items()} == {i: web_archive.payload_digest(p) for i, p in pages}
    assert {i: r.original_url.split("#")[1] for i, r in got.items() if r.record_type == "revisit"} == {1: "7", 4: "7", 2: "6"}
    twice = web_archive.convert(archives.union(archives), str(tmp_path / "twice"), rank)
    assert Counter(r.url for r in twice.collect()) == {url: 2 for url, _ in records}
    with pytest.raises(ValueError, match="shorter than declared"):
        list(web_archive.read_arc(arc(1, records)[:-5]))
    assert web_archive.warc_date("202402") == "2024-02-01T00:00:00Z"


def test_token_spans_are_allocated_to_sections(spark):
    counts, crossing = token_counts.attribute(np.array([3, 2, 4, 1]), np.array([0, 4, 6, 10]))
    assert counts.tolist() == [2, 0, 2] and crossing == 2
    ranks = token_counts.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = spark.createDataFrame(odd_documents(), SCHEMA)
    got = token_counts.section_tokens(docs, ranks).collect()
    assert len(got) == docs.count() and all(sum(r.section_tokens) == r.n_tokens for r in got)
    lengths = token_counts.Encoder(ranks)
    assert all(lengths(t or "").sum() == len((t or "").encode()) for _, t, *_ in odd_documents())


def test_long_white_space_is_encoded_as_part_of_the_text():
    ranks = token_counts.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    whole, cut = token_counts.Encoder(ranks), token_counts.Encoder(ranks, long_blank=3)
    random = np.random.default_rng(1)
    # "\x1c" is white space to Python, not to the tokenizer.
    signs = np.array([" ", " ", " ", "\n", "\n", "\t", "\u3000", "\x1c", "a", "7", ".", "'s", "\u00e9"])
    for _ in range(2_000):
        text = "".join(random.choice(signs, random.integers(0, 30)))
        assert whole(text).tolist() == cut(text).tolist(), repr(text)
    assert whole("a" + " " * 2_000_000 + "b\n" + "\n" * 2_000_000).sum() == 4_000_003


@pytest.mark.parametrize("rows", [odd_documents(), []], ids=["odd", "empty"])
def test_pipeline_stages_on_odd_and_empty_tables(spark, sf001, rows, tmp_path):
    names = {"n_words": "size"}  # a column named like one that a stage adds
    docs = spark.createDataFrame(rows, SCHEMA).withColumnsRenamed(names).withColumn("items", F.lit(1))
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, sf001)
        assert out.columns == docs.columns, name
        out.write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
    assert docs.count() <= 3 * len(rows)
    assert bag(docs.select("size").distinct().collect()) == bag([("kept",)] if docs.count() else [])
