"""Operators on whole texts against plain versions of the same rules."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from resinbook.llm import decontaminate, personal_data, quality_rules, repeated_passages, source_mix, suffix_tree
from resinbook.llm.textbytes import SPACES, Joined, byte_set

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def sentence(seed: int, words: int) -> str:
    random = np.random.default_rng(seed)
    return " ".join(random.choice(["alder", "birch", "Cedar", "maple", "oak.", "élan", "ß", "|", "yew\n"], words))


def odd_documents() -> list[tuple]:
    """Made-up texts: nulls, blanks, repeats, shared passages, one very long text."""
    passage = sentence(1, 80)
    texts = [None, "", "  \n\t", "one", "one", passage, passage, f"before {passage} after", f"{passage[:150]} cut short",
             passage.upper(), "a b a b a b a b a b a b a b", "x" * 450, "é" * 300, f"{passage}\n{passage}",
             sentence(2, 3_000), sentence(2, 3_000) + " more", "same line here\nsame line here\n\nsame line here \r\n", "\0 odd \x01 bytes"]
    rows = [(i, t, ["en", None][i % 2], ["a", "b", None][i % 3], "kept") for i, t in enumerate(texts)]
    return [*rows, rows[5], (None, "no id at all", "en", "a", "kept")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_documents(), SCHEMA).repartition(3)


def bag(rows):
    return Counter(tuple(r) for r in rows)


def test_joined_texts_hash_words_by_content():
    texts = [b"one two one", b"", b"two  three\n", b"eno"]
    joined = Joined(texts)
    starts, ends = joined.runs(byte_set(SPACES))
    words = [w for t in texts for w in t.split()]
    hashes = joined.hashes(starts, ends).tolist()
    assert [joined.buf[a:b].tobytes() for a, b in zip(starts, ends)] == words
    assert len(set(hashes)) == len(set(words)) and hashes[0] == hashes[2]
    assert joined.owners(starts).tolist() == [0, 0, 0, 2, 2, 3]


@pytest.mark.parametrize("collection_rows", [30_000, 1])
def test_repeated_passages_equal_counting_every_window(docs, collection_rows):
    window = 200
    texts = [(r[0], (r[1] or "").encode()) for r in odd_documents()]
    seen = Counter(t[i:i + window] for _, t in texts for i in range(len(t) - window + 1))
    expected = []
    for doc_id, text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - window + 1):
            if seen[text[i:i + window]] > 1:
                gone[i:i + window] = True
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        spans = int(np.count_nonzero(np.diff(np.concatenate([[0], gone.astype(int)])) == 1))
        expected.append((doc_id, len(text), spans, kept))
    got = repeated_passages.remove_repeats(docs, window, collection_rows).select("doc_id", "n_bytes", F.size("removed"), "kept")
    assert bag((a, b, c, bytes(d)) for a, b, c, d in got.collect()) == bag(expected)


def test_rule_counts_equal_plain_counts(spark, docs):
    expected = []
    for doc_id, text, *_ in odd_documents():
        text = text or ""
        words, lines, repeats = WORD.findall(text), set(), 0
        for line in text.split("\n"):
            if WORD.search(line):
                repeats += line in lines
                lines.add(line)
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        expected.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(covered)))
    labels = spark.createDataFrame([(1, 1), (None, 0)], "doc_id long, quality int")
    judged = quality_rules.judge(docs, labels)
    assert bag(r[:6] for r in judged.collect()) == bag(expected)
    assert judged.filter("kept AND (base_failed OR n_words < 10)").count() == 0


def test_cutoffs_hold_the_false_rejection_limit():
    # One in a thousand is far below one percent only once enough documents were seen.
    assert quality_rules.binomial_tail(0, 100, 0.01) == pytest.approx(0.99 ** 100)
    assert quality_rules.binomial_tail(2, 5, 0.5) == pytest.approx(0.5)
    assert quality_rules.binomial_tail(5, 5, 0.5) == 1


def test_languages_with_few_labels_get_cutoffs(spark):
    # Made-up texts: in each language 300 good ones and one of symbols, and one language with too few labels.
    def text(i: int, junk: bool) -> str:
        return " ".join(f"{'%%|' if junk else 'word'}{i}x{j}" for j in range(20))

    rows = [(1_000 * k + i, text(i, i == 300), lang, "a", "kept")
            for k, lang in enumerate(["de", "es", "fr", "it"]) for i in range(301) if lang != "it" or i > 150]
    labels = spark.createDataFrame([(r[0], int(r[0] % 1_000 != 300)) for r in rows], "doc_id long, quality int")
    judged = quality_rules.judge(spark.createDataFrame(rows, SCHEMA), labels)
    assert sorted(r.doc_id for r in judged.filter("NOT kept").collect()) == [300, 1_300, 2_300]
    assert not judged.filter("base_failed").count()


def test_benchmark_hits_equal_a_search_of_every_window(spark, docs):
    items = [(1, sentence(1, 30)), (2, "ONE"), (3, ""), (4, None), (5, "a b a b a b a b a b a"), (5, "a b a b a b a b a b a"), (6, sentence(9, 40))]
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def split(text):
        return word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    expected = []
    for doc_id, text, *_ in odd_documents():
        words, hit, found = split(text), set(), set()
        for item, passage in items:
            terms = split(passage)
            width = min(10, len(terms))
            windows = {tuple(terms[i:i + width]) for i in range(len(terms) - width + 1)} if width else set()
            for i in range(len(words) - width + 1):
                if tuple(words[i:i + width]) in windows:
                    hit |= set(range(i, i + width))
                    found.add(str(item))
        expected.append((doc_id, len(words), len(hit), ",".join(sorted(found))))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_words in (1, 1_000_000):
        got = decontaminate.contamination(docs, benchmark, 10, block_words=block_words).collect()
        assert bag((r.doc_id, r.n_words, sum(h.end - h.start for h in r.hits), ",".join(r["items"])) for r in got) == bag(expected)


def in_order(words: list[str], passage: list[str]) -> int:
    """Length of the shortest run of ``words`` that holds the passage's words in order, by trying every start."""
    best = 10**9
    for start, word in enumerate(words):
        if word == passage[0]:
            at = start
            for wanted in passage[1:]:
                at = next((i for i in range(at + 1, len(words)) if words[i] == wanted), None)
                if at is None:
                    break
            else:
                best = min(best, at - start + 1)
    return best


@pytest.mark.parametrize("slack", [0, 2, 3])
def test_proximity_matches_equal_trying_every_start(spark, slack):
    random = np.random.default_rng(8)
    passages = [random.choice(list("abcdefgh"), n).tolist() for n in (3, 5, 6, 9, 1)]
    texts = []
    for i in range(300):
        words = list(passages[i % 5])
        for _ in range(random.integers(0, 5)):
            words.insert(random.integers(len(words) + 1), str(random.choice(list("abcxyz"))))
        texts.append(words)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(p)) for i, p in enumerate(passages)], "item_id long, text string")
    got = {r.doc_id: r.near_items for r in decontaminate.contamination(docs, benchmark, 5, slack=slack).collect()}
    for i, words in enumerate(texts):
        assert got[i] == [str(n) for n, p in enumerate(passages) if any(
            in_order(words, p[a:a + 5]) <= min(5, len(p)) + slack for a in range(max(1, len(p) - 4)))]


def test_language_model_root_and_states(docs):
    got = suffix_tree.score(docs, training=F.coalesce(F.col("doc_id") != 5, F.lit(True))).collect()
    counts = Counter()
    for doc_id, text, *_ in odd_documents():
        if doc_id != 5:
            counts.update([*(text or "").encode().lower().split(), None])
    total, distinct = sum(counts.values()), len(counts)
    expected = []
    for doc_id, text, *_ in odd_documents():
        tokens = [*(text or "").encode().lower().split(), None]
        base = sum(np.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in tokens)
        expected.append((doc_id, len(tokens), sum(counts[t] > 0 for t in tokens), total, round(base, 6)))
    assert bag((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == bag(expected)
    assert sum(r.score for r in got) > sum(r.base_score for r in got)


def tree_of(docs):
    """The tree's sequences, the root's log10 of each word, and that of unknown words."""
    counts = suffix_tree._word_counts(docs)
    total, distinct = counts.agg(F.sum("n"), F.count("n")).first()
    unit = float(np.log10(total + 0.5 * (distinct + 1)))
    tree = {r.sequence: (r.own, r.rest) for r in suffix_tree.grow(docs, counts, unit, 1).collect()}
    return tree, {r.word: np.log10(r.n + 0.5) - unit for r in counts.collect()}, np.log10(0.5) - unit


def log_after(tree, context, word, root):
    """log10 of the word's probability after the context."""
    run = np.append(context, word)
    ends = suffix_tree._sequences(np.zeros(len(run), int), run, len(run))
    return root + sum(tree.get(ends[n][-2], (0, 0))[1] + tree.get(ends[n + 1][-1], (0, 0))[0] for n in range(len(context)))


def test_states_have_proper_distributions(spark):
    text = "the cat sat on the mat and the dog sat on the rug " * 4
    tree, root, unknown = tree_of(spark.createDataFrame([(i, text) for i in range(5)], "doc_id long, text string"))
    assert sum(10 ** p for p in root.values()) + 10 ** unknown == pytest.approx(1)
    assert sum(rest != 0 for _, rest in tree.values()) > 3
    words = suffix_tree._tokens([text.encode()])[1]
    for length in (1, 2, 3):
        for start in range(13):
            context = words[start:start + length]
            assert sum(10 ** log_after(tree, context, w, p) for w, p in [*root.items(), (12345, unknown)]) == pytest.approx(1)


def test_phrases_keep_their_states_in_a_larger_corpus(spark):
    # Made-up texts: a phrase seen six times among many other words.
    random = np.random.default_rng(3)
    rows = [(i, " ".join(f"w{n}" for n in random.integers(0, 500, 2_000))) for i in range(100)]
    docs = spark.createDataFrame([*rows, *[(200 + i, f"x{i} copper kettle y{i}") for i in range(6)]], "doc_id long, text string")
    tree, root, _ = tree_of(docs)
    copper, kettle = suffix_tree._tokens([b"copper kettle"])[1][:2]
    assert 10 ** log_after(tree, [copper], kettle, root[kettle]) == pytest.approx(6 / 7)
    # Joined sequences count in a text's score as those that every task holds.
    words = suffix_tree._tokens([b"x0 copper kettle y0"])[1]
    expected = sum(log_after(tree, words[max(0, i - 3):i], w, root[w]) for i, w in enumerate(words))
    got = suffix_tree.score(docs, F.lit(True), held=0).filter("doc_id = 200").first()
    assert got.score == pytest.approx(expected) and got.score > got.base_score + 3


def test_sequences_are_counted_as_in_plain_text(docs):
    """Cells of hashes only save counting: every sequence seen three times is found, with its count."""
    texts = [(r[1] or "").encode() for r in odd_documents()]
    for length in (2, 3, 4):
        plain = Counter()
        for text in texts:
            words = suffix_tree._tokens([text])[1]
            found = suffix_tree._sequences(np.zeros(len(words), int), words, length)[-1]
            plain.update(found[found != 0].tolist())
        parts = suffix_tree._word_counts(docs) if length == 2 else shorter
        shorter = suffix_tree._longer(docs, parts.withColumnRenamed("word", "sequence").filter("n >= 3"), length, 10**9)
        assert {r.sequence: r.n for r in shorter.collect()} == {s: n for s, n in plain.items() if n >= 3}


def test_filters_pass_their_own_hashes_and_few_others(spark):
    random = np.random.default_rng(11)
    keys, others = random.integers(-2**63, 2**63 - 1, (2, 50_000))
    for shift in (0, 24):  # whole hashes, and the upper bits that name cells
        own, other = (v.view(np.uint64) >> np.uint64(shift) for v in (keys, others))
        table = suffix_tree._filter(spark.createDataFrame(pa.table({"key": own.view(np.int64)})))
        assert suffix_tree._maybe_in(own.view(np.int64), table).all()
        assert suffix_tree._maybe_in(other.view(np.int64), table).mean() < 0.02


def test_words_have_equal_hashes_only_if_equal():
    words = [b"x" * n + end for n in (0, 1, 6, 7, 8, 15, 63, 64, 65, 200) for end in (b"a", b"b", b"\x00a")]
    found = []
    for order in (words, words[::-1]):
        joined = Joined([b" ".join(order)])
        found.append(dict(zip(order, joined.word_hashes(*joined.runs(byte_set(SPACES))).tolist())))
    assert found[0] == found[1] and len(set(found[0].values())) == len(words)



def test_personal_data_patterns(spark):
    # Made-up addresses and numbers.
    text = ("mail a.b@c.example.com, x@y no; 10.0.0.255 and 10.0.0.256; card 4111 1111 1111 1111 or 4111 1111 1111 1112; "
            "call +1 (555) 010-9999. a@b.c@d.e +49 30 1234567")
    found = [(text[a:b], personal_data.KINDS[k]) for a, b, k in personal_data.pattern_spans(text)]
    assert found == [("a.b@c.example.com", "email"), ("10.0.0.255", "ip"), ("4111 1111 1111 1111", "card"),
                     ("+1 (555) 010-9999", "phone"), ("a@b.c", "email"), ("+49 30 1234567", "phone")]
    assert personal_data.pattern_spans("7" * 100_000 + "a" * 100_000 + "@") == []


def test_model_finds_lie_beside_the_patterns(spark):
    random = np.random.default_rng(2)
    for _ in range(300):
        cuts = np.sort(random.choice(60, 2 * random.integers(1, 8), replace=False)).tolist()
        ranges = list(zip(cuts[::2], cuts[1::2]))
        spans = sorted((a, a + random.integers(1, 25), 0) for a in random.integers(0, 60, random.integers(0, 9)).tolist())
        found = [list(near) for near in personal_data._overlapping(ranges, spans)]
        assert found == [[s for s in spans if s[0] < b and s[1] > a] for a, b in ranges]


def test_rare_kinds_keep_their_examples(spark):
    # Made-up texts: thousands of dates, and only two dozen phone numbers.
    texts = [f"on 20{i % 100:02d}-{i % 12 + 1:02d}-{i % 28 + 1:02d} sold {i}.50 of them" for i in range(4_000)]
    texts += [f"please ring +1(555)010-{1000 + i} today" for i in range(24)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = personal_data.train(rows, sample_regions=100)
    text = "please ring 1(555)010-7777 today or on 2031-02-03"
    assert personal_data.find(text, model) == ([], [(12, 26, 3)])


def test_redaction_keeps_rows_and_clean_texts(docs, spark):
    # Made-up contacts; a number runs into the phone number, so only the model separates them.
    def card(i: int) -> str:
        return next(c for d in range(10) if personal_data.luhn(c := f"4000{i:011d}{d}"))

    rows = [(i, f"write to u{i}@mail.example.com or +1 (555) 010-{1000 + i} today, card {card(i)} only", "en", "a", "kept") for i in range(200)]
    marked = spark.createDataFrame([*rows, (999, "ring +1 (555) 010-7777 4111111111111111 now", "en", "a", "kept")], SCHEMA)
    model = personal_data.train(marked)
    clean = {r.doc_id: r.text for r in personal_data.redact(marked, model).collect()}
    assert clean[7] == "write to [EMAIL] or [PHONE] today, card [CARD] only"
    assert clean[999] == "ring [PHONE] [CARD] now"
    assert bag(personal_data.redact(docs, model).collect()) == bag(docs.collect())


def test_targets_and_copies(spark):
    sizes = spark.createDataFrame([("a", 900), ("b", 50), ("c", 50), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in source_mix.source_targets(sizes).collect()}
    assert got == {"a": 700.0, "b": 150.0, "c": 150.0, None: 0.0}
    rows = [(i, sentence(i, 5 + i % 50), "en", "hot" if i % 3 else f"s{i % 7}", "kept") for i in range(3_000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = source_mix.mix_sources(docs)
    by_source = mixed.groupBy("source").agg(F.first("target").alias("t"), F.sum(F.col("size") * F.col("copies")).alias("taken"))
    assert all(abs(r.taken - r.t) <= 0.05 * r.t for r in by_source.collect())
    assert mixed.agg(F.max("copies")).first()[0] <= 3 and mixed.count() == 3_000
    again = source_mix.mix_sources(docs.repartition(11))
    assert bag(again.select("doc_id", "copies").collect()) == bag(mixed.select("doc_id", "copies").collect())


