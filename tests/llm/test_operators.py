"""Small tables built here, compared with brute force; texts, ids and personal data are made up for the tests."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlens.llm import ann, chat, components, exact_search, lines, mixing, private_data, repeats, sentencepieces, simhash, toxicity
from fleetlens.llm.nearest import usable_vectors
from fleetlens.llm.storage import stored

DOCS = "doc_id long, text string, source string, cuts string, place string, id string, text_hash string"
WORDS = "amber birch cedar delta ember fjord grove heath inlet jetty knoll larch marsh north ocean pines quartz river stone tidal".split()


def prose(seed: int, words: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, words))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a shared passage, repeated lines, NULLs, empty and blank texts, and a very long text."""
    shared = prose(1, 60)
    texts = [prose(2, 80), prose(2, 80), prose(2, 80) + " end", None, "", "  ", "one", shared, f"{prose(3, 30)} {shared} {prose(4, 30)}",
             "a" * 500, "é" * 300, "first line\nsecond line\nthird line\nfourth line", "x\nfirst line\nsecond line\nthird line\nfourth line\ny", prose(5, 20_000)]
    return spark.createDataFrame([(i * 3, t, None if i % 4 == 0 else f"s{i % 3}", *["own"] * 4) for i, t in enumerate(texts)], DOCS).cache()


def texts_of(docs) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_bit_sliced_pairs_match_brute_force(radius):
    rng = np.random.default_rng(0)
    values = rng.integers(0, 2**63, 90, dtype="u8")
    values = np.r_[values, values ^ np.uint64(1 << 5), values ^ np.uint64(7 << 61), values[:3]]
    distance = np.bitwise_count(values[:, None] ^ values[None, :])
    assert set(zip(*map(np.ndarray.tolist, simhash.close_pairs(values, radius)))) == {(i, j) for i, j in np.argwhere(distance <= radius).tolist() if i < j}


def test_near_duplicate_groups(docs):
    found = {r["doc_id"]: r for r in simhash.near_duplicate_groups(docs).collect()}
    prints = {i: simhash.text_fingerprint(t) for i, t in texts_of(docs).items()}
    assert {i: r["fingerprint"] % 2**64 for i, r in found.items()} == prints
    for i in prints:
        reached, grown = {i}, True
        while grown:
            grown = {j for j in prints for k in reached if (prints[j] ^ prints[k]).bit_count() <= 2} - reached
            reached |= grown
        assert found[i]["group_id"] == min(reached)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {r["group_id"] for r in found.values()}


def test_component_roots_of_a_long_chain_and_no_links(spark):
    chain = spark.range(1, 40).select((F.col("id") * 7 % 40).alias("a"), ((F.col("id") + 1) * 7 % 40).alias("b"))
    assert {r["root"] for r in components.component_roots(chain, "a", "b").collect()} == {0}
    assert components.component_roots(chain.limit(0), "a", "b").count() == 0


def test_repeated_byte_strings_match_brute_force(docs):
    length, texts = 50, {i: t.encode() for i, t in texts_of(docs).items()}
    seen = Counter(t[k:k + length] for t in texts.values() for k in range(len(t) - length + 1))
    rows = {r["doc_id"]: r for r in repeats.without_repeats(docs, length).collect()}
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        covered = np.zeros(len(text), dtype=bool)
        for k in range(len(text) - length + 1):
            if seen[text[k:k + length]] > 1:
                covered[k:k + length] = True
        assert bytes(rows[i]["kept"]) == bytes(b for b, c in zip(text, covered) if not c)
        assert sum(r["end"] - r["start"] for r in rows[i]["removed"]) == covered.sum()


def test_repeated_lines_stay_where_they_first_occur(docs):
    first, expected = {}, {}
    for i, text in sorted(texts_of(docs).items()):
        all_lines, cut = text.split("\n"), set()
        for k, window in enumerate(zip(all_lines, all_lines[1:])):
            if first.setdefault(window, (i, k)) not in ((i, k), (i, k - 1)):
                cut |= {k, k + 1}
        expected[i] = "\n".join(line for k, line in enumerate(all_lines) if k not in cut)
    assert texts_of(lines.without_repeated_lines(docs, min_chars=0)) == expected


@pytest.mark.parametrize("length", [2, 3, 5])
def test_a_repeated_passage_goes_whole_whatever_surrounds_it(spark, length):
    own = [[prose(100 * i + k, 6) for k in range(4)] for i in range(12)]
    passage = [prose(5000 + k, 6) for k in range(length)]
    rows = [(i, "\n".join(o[:i % 4] + passage + o[i % 4:])) for i, o in enumerate(own)] + [(50, "same\nsame\nsame"), (51, "\n".join(["again"] * 6))]
    left = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_chars=0).collect()}
    assert left == {0: (rows[0][1], 0), **{i: ("\n".join(own[i]), length) for i in range(1, 12)}, 50: ("same\nsame\nsame", 0), 51: ("again\nagain", 4)}


def test_short_lines_that_texts_share_are_no_passage(spark):
    """Two made-up functions with the same ending stay whole; two long lines repeated elsewhere go."""
    one = "def first(x):\n    if x:\n        return 1\n\n    return None\n"
    two = "def second(y):\n    if y > 2:\n        return 1\n\n    return None\n"
    passage = f"{prose(1, 12)}\n{prose(2, 12)}"
    rows = [(1, one), (2, two), (3, f"a\n{passage}\nb"), (4, f"c\n{passage}\nd")]
    left = {r["doc_id"]: r["text"] for r in lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert left == dict(rows) | {4: "c\nd"}


@pytest.mark.parametrize("size", [1, 4, 10**9])
def test_chunks_only_save_work(spark, size):
    """Whatever the chunks' length, the runs are those that windows of two lines alone would give."""
    draw = np.random.default_rng(9)
    texts = ["\n".join(draw.choice(WORDS[:12], draw.integers(1, 60))) for _ in range(25)]
    texts += [f"{texts[3]}\nx\n{texts[5]}", texts[7], texts[7], "", "\n\n\n\n"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    first, expected = {}, set()
    for i, text in enumerate(texts):
        pairs = list(zip(text.split("\n"), text.split("\n")[1:]))
        expected |= {(i, k) for k, pair in enumerate(pairs) if first.setdefault(pair, (i, k)) not in ((i, k), (i, k - 1))}
    found = lines.repeated_runs(table, chunk_lines=size).collect()
    assert {(r["id"], k) for r in found for k in range(r["first_line"], r["end_line"] - 1)} == expected


def test_rows_that_share_an_id(spark):
    """Repeated rows count once, and different texts under one id are judged apart."""
    shared = "one line\ntwo lines\nthree lines\nfour lines"
    rows = [(1, prose(1, 50)), (1, prose(1, 50)), (1, prose(2, 50)), (2, prose(2, 50)), (2, prose(3, 50)), (None, prose(1, 50))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, simhash.keep_one_per_group(table).collect()), key=str) == sorted([rows[0], rows[2], rows[4], rows[5]], key=str)
    other = "\n".join(prose(i, 5) for i in range(8))
    left = lines.without_repeated_lines(spark.createDataFrame([(1, shared), (2, shared), (2, other)], "doc_id long, text string"), min_chars=0).collect()
    assert (1, shared, 0) in left and (2, other, 0) in left and len(left) == 3 and sum(r["removed_lines"] for r in left) > 0


def test_every_document_is_mixed_once_and_shares_stay_within_a_block(docs):
    places = mixing.mixed_places(docs, {"s0": 3, "s1": 1}, block_chars=100)
    assert sorted(r["doc_id"] for r in places.collect()) == sorted(texts_of(docs))
    shares = mixing.cycle_shares({(False, "a"): 5, (False, "b"): 3.3, (False, None): 0.01}, 100)
    served = Counter()
    for source, _, slot in mixing.cycle_schedule(shares):
        served[source] += 1
        assert all(abs(served[s] - n * (slot + 1) / 100) < 1 for s, n in shares.items())
    mixed = mixing.in_mixed_order(docs)
    assert mixed.columns == docs.columns and mixed.count() == docs.count()


def test_small_sources_are_interleaved(spark):
    table = spark.range(300).selectExpr("id as doc_id", "repeat('x', 2000) as text", "concat('s', id % 3) as source")
    order = [r["source"] for r in mixing.mixed_places(table).orderBy("slot", "block_offset").collect()]
    for n in range(1, 301):
        assert all(abs(order[:n].count(s) - n / 3) <= 11 for s in ("s0", "s1", "s2"))


def test_tens_of_thousands_of_sources(spark):
    """One source with half of the weight beside 30,000 light ones, some of them twice as heavy as others."""
    table = spark.range(90_000).selectExpr("id as doc_id", "repeat('x', 100) as text", "if(id % 3 = 0, 'large', concat('s', id % 30000)) as source")
    assert mixing.mixed_places(table, block_chars=100).select("doc_id").distinct().count() == 90_000
    weights = {"large": 3000.0, "twice": 2.0, "once": 1.0, None: 1.0}
    rows = spark.range(60_000).selectExpr("id as doc_id", "'x' as text", "element_at(array('large', 'twice', 'once', null), cast(id % 4 + 1 as int)) as source")
    places = mixing.mixed_places(rows, weights, block_chars=1).orderBy("slot", "doc_id").collect()
    last = max(r["slot"] for r in places if r["source"] == "twice")
    for end in range(last // 10, last, last // 10):
        served = Counter(r["source"] for r in places if r["slot"] < end)
        turns = served["twice"] + served["once"] + served[None]
        assert abs(served["twice"] - turns / 2) <= 2 and abs(served["once"] - turns / 4) <= 2


def test_the_encoded_corpus_keeps_the_mixed_order(spark):
    """Files of uneven sizes, which Spark reads back largest first."""
    table = spark.createDataFrame([(i, prose(i, 5 + i * 7 % 300), "en", f"s{i % 3}", 0) for i in range(400)], "doc_id long, text string, lang string, source string, n_chars long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        mixed = stored(corpus_pipeline.mix_sources(spark, table, ""), "mixed")
        encoded = stored(corpus_pipeline.encode_pieces(spark, mixed, ""), "encoded")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    written = [[r["doc_id"] for r in t.orderBy("_metadata.file_name", "_metadata.row_index").select("doc_id").collect()] for t in (mixed, encoded)]
    assert len(mixed.inputFiles()) > 3 and written[0] == written[1]
    assert [r["doc_id"] for r in encoded.orderBy("position").collect()] == written[0]


def test_pieces_equal_those_of_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    vocabulary = sentencepieces.load_vocabulary(path)
    odd = ["", " ", "  a   b", " " * 40 + "x", "a\n\n b \nc ", "日本語 👍🏽 ①", "<s> </s>", "aaaaaaaaaaaaaaaaaaaaaab", "internationalization"]
    assert [i.tolist() for i in vocabulary.encode(odd)] == library.encode(odd)
    rows = sentencepieces.tokenize(docs, vocabulary).collect()
    assert all(r["round_trip"] and r["token_ids"] == library.encode(r["text"] or "") for r in rows)


def test_unigram_search_finds_the_best_total_score():
    pieces = sentencepieces.Vocabulary(["<unk>", "▁", "a", "b", "ab", "▁a", "▁ab"], [0, -1, -2, -2, -2.5, -4, -9], [False] + [True] * 6, None, merges=False)
    assert pieces.encode(["ab", "a?"])[0].tolist() == [1, 4]
    assert pieces.encode(["a?"])[0].tolist() == [1, 2, 0]


def test_long_texts_without_spaces():
    """Random runs of letters, one letter only, and characters outside the vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = np.random.default_rng(2)
    texts = ["a" * 50_000, "-=" * 9_999, *("".join(rng.choice(list(letters), 20_000)) for letters in ("ACGT", "abcdefghijklmnopqrstuvwxyz", "日本語中国人é👍𠀀x", "0123456789+/QqZz"))]
    assert [i.tolist() for i in sentencepieces.load_vocabulary(path).encode(texts)] == library.encode(texts)


def test_cutting_long_words_changes_no_piece(monkeypatch):
    pieces = sentencepieces.Vocabulary(["<unk>", "▁", "a", "b", "ab", "▁a", "▁ab", "bba", "cab"], [0, -1, -2, -2, -2.5, -4, -9, -3, -4], [False] + [True] * 8, None, merges=False)
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("aabbcd"), n)) for n in range(1, 60) for _ in range(5)]
    whole = pieces.encode(words)
    monkeypatch.setattr(sentencepieces, "LONG_WORD", 0)
    monkeypatch.setattr(sentencepieces, "CHARS_AT_ONCE", 7)
    assert [i.tolist() for i in pieces.encode(words)] == [i.tolist() for i in whole]


def test_searches_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [v.tolist() for v in rng.normal(size=(60, 6)).round(3)]
    table = [(i, v) for i, v in enumerate(vectors + vectors[:1] * 30)] + [(900, None), (901, [float("nan")] * 6), (902, [0.0] * 6), (903, [None] * 6)]
    rows = usable_vectors(spark.createDataFrame(table, "id long, v array<double>"), "id", "v")
    whole = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * 64).cast("double")))
    matrix, ids = np.array([r["vector"] for r in whole.collect()]), np.array([r["vec_id"] for r in whole.collect()])
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in exact_search.exact_top_k(whole.where("vec_id % 10 = 0"), whole, 4).collect()}
    for i in np.flatnonzero(ids % 10 == 0):
        scores = matrix @ matrix[i]
        best = [j for j in np.lexsort((ids, -scores)) if j != i][:4]
        assert [found[ids[i], k + 1] for k in range(4)] == [(ids[j], scores[j]) for j in best]
    near = {(r["query_id"], r["rank"]): r["vec_id"] for r in ann.nearest_by_cosine(rows.where("vec_id = 0"), rows, 5).collect()}
    assert [near[0, k] for k in range(1, 6)] == [60, 61, 62, 63, 64]
    assert ann.nearest_by_cosine(rows.limit(0), rows.limit(0), 5).count() == 0


def test_private_data():
    text = "Mail x@y.zz_b@c.de or +49 (30) 1234-5678, card 4111 1111 1111 1111, host 10.0.0.256 10.0.0.1, IBAN DE89370400440532013000, konto 12345678"
    kinds = [(kind, text[start:end]) for kind, start, end, _ in private_data.private_spans(text)]
    assert kinds == [("email", "x@y.zz"), ("email", "_b@c.de"), ("phone", "+49 (30) 1234-5678"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.1"),
                     ("iban", "DE89370400440532013000"), ("account", "12345678")]
    assert private_data.private_spans(None) == [] and private_data.private_spans("@" * 100_000 + "1" * 100_000) == []


@pytest.mark.parametrize("iban", ["ES9121000418450200051332", "ES91 2100 0418 4502 0005 1332", "AT611904300234573201", "BE68539007547034", "DE89370400440532013000"])
def test_ibans_among_other_words_in_capitals(iban):
    """Published sample numbers, not real accounts."""
    for text in (iban, f"{iban} BIC", f"{iban} BANK 2024", f"AB12 {iban}", f"{iban} {iban}", f"{iban}."):
        found = [text[start:end] for kind, start, end, _ in private_data.private_spans(text) if kind == "iban"]
        assert found == [iban] * text.count(iban)
    assert not [s for s in private_data.private_spans(iban + "X") if s[0] == "iban"]


def test_conversations_read_back(spark):
    odd = "\\ \\s <|end|>\n |> <|user|> <\\p| <|\\end|>\n"
    turns = [(1, 0, "system", "be brief"), (1, 1, "user", odd), (1, 2, "assistant", odd), (1, 3, "user", None), (1, 4, "assistant", "word " * 50), (1, 5, None, "x"),
             (2, 0, "assistant", "alone"), (4, 0, "end", "x"), (4, 1, "\\end", "y"), (4, 2, "assistant", "<")] + [(3, i, "assistant" if i % 2 else "user", f"turn {i}") for i in range(200)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    assert chat.training_texts(table, 60, 12).where("conv_id = 3").count() > 5
    for r in chat.formatted_digests(table).collect():
        mine = [(role or "", text or "") for conv, _, role, text in turns if conv == r["conv_id"]]
        assert r["n_turns"] == len(mine)
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in mine).encode()).hexdigest()
        assert r["loss_sha256"] == hashlib.sha256("".join(b for a, b in mine if a == "assistant").encode()).hexdigest()


def test_conversations_are_split_only_over_the_budget_and_fill_it(spark):
    """Made-up turns of given token counts, compared with a turn-by-turn packing."""
    rng = np.random.default_rng(5)
    sizes = {1: [50, 50], 2: [50, 51], 3: [90, 10, 95, 7, 100, 120, 8, 8, 90], 4: [7] * 40, **{i: rng.integers(7, 60, 60).tolist() for i in range(5, 12)}}
    rows, expected = [], {}
    for conv, counts in sizes.items():
        system = 10 if conv % 2 == 0 and conv > 2 else 0
        written = [f"<|user|>\n{'w ' * (n - 7)}t{i}{chat.END}" for i, n in enumerate(counts)]
        rows += [(conv, -1, "system", "a b c d")] * (system > 0) + [(conv, i, "user", "w " * (n - 7) + f"t{i}") for i, n in enumerate(counts)]
        texts: list[list[int]] = [[]]
        for i, n in enumerate(counts):
            if texts[-1] and sum(counts[j] for j in texts[-1]) + n > 100 - system:
                first = i
                while first and sum(counts[first - 1:i]) <= min(20, 100 - system - n):
                    first -= 1
                texts.append(list(range(first, i)))
            texts[-1].append(i)
        expected |= {(conv, part): f"<|system|>\na b c d{chat.END}" * (system > 0) + "".join(written[j] for j in text) for part, text in enumerate(texts)}
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert {(r["conv_id"], r["part"]): r["text"] for r in chat.training_texts(table, 100, 20).collect()} == expected
    assert (1, 1) not in expected and (2, 1) in expected


def test_toxicity_on_held_out_texts():
    texts = [prose(i, 60) + (" vile rotten vile" if i % 2 else "") for i in range(200)]
    toxic = np.arange(200) % 2
    classifier = toxicity.train(texts[:120], toxic[:120])
    assert (((classifier.probabilities(texts[120:]) >= 0.5) == toxic[120:]).mean()) > 0.95
    assert classifier.probabilities([prose(500, 60) + " vilee rottenn vvile"])[0] > classifier.probabilities([prose(500, 60)])[0]
    assert toxicity.train([], np.array([])).probabilities(["a", None]).tolist() == [0.5, 0.5]
