"""Corpus operators against brute-force versions, exact round trips and held-out labels, on rows made up here."""

from __future__ import annotations

import itertools
import os
import pickle
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopstream.llm import (
    embedding_links,
    license_scan,
    ngram_join,
    page_text,
    quality_rules,
    source_mixing,
    suffix_dedup,
    token_tables,
    toxicity,
    word_bpe,
)
from shopstream.llm.tokenizer_files import tokenizer_json
from shopstream.llm.wavelet import WaveletMatrix

DOCUMENT = "doc_id long, text string, source string, node int, word string"  # the last two clash with inner names
needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def table(spark, texts: dict | list):
    rows = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, f"s{(i or 0) % 3}", 1, "x") for i, t in rows], DOCUMENT)


def prose(rng: random.Random, n: int, words: int = 4000) -> str:
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def odd_texts() -> list:
    """Null, empty, blank, repeated and very long texts, and a null id."""
    return [(1, None), (2, ""), (3, " \n\t"), (4, "a"), (4, "a"), (None, "a b c"), (5, "long " * 30_000)]


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def smallest(links: set, ids) -> dict:
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, words, percent):
    rng, texts = random.Random(words), {}
    for group in range(12):
        base = prose(rng, rng.choice([4, 12, 60, 300])).split()
        for copy in range(rng.randrange(1, 6)):
            edited = [("new" if rng.random() < copy * 0.008 else w) for w in base]
            texts[100 * group + copy] = " ".join(edited).upper()
    sets = {}
    for i, text in texts.items():
        w = text.lower().split()
        sets[i] = {tuple(w[k : k + words]) for k in range(len(w) - words + 1)} or {tuple(w)}
    links = {(a, b) for a, b in itertools.combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])}
    found = by_id(ngram_join.near_duplicates(table(spark, texts), words, percent))
    assert links
    assert {i: r["component_id"] for i, r in found.items()} == smallest(links, texts)
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in sets.items()}


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_short_texts_link_with_one_word_added(spark, words, percent):
    rng, texts = random.Random(words), {}
    for n in range(5, 26):
        for i in range(1000 * n, 1000 * n + 20, 2):
            texts[i] = prose(rng, n, 10**9)
            texts[i + 1] = texts[i] + " more"
    found = by_id(ngram_join.near_duplicates(table(spark, texts), words, percent))
    for i in range(0, 26_000, 2):
        if i in texts:
            n = i // 1000 - words + 1
            assert (found[i + 1]["component_id"] == i) == (100 * n >= percent * (n + 1)), i


def test_near_duplicates_of_odd_rows(spark):
    rows = ngram_join.near_duplicates(table(spark, odd_texts())).collect()
    assert len(rows) == 7
    assert {r["component_id"] for r in rows if r["doc_id"] in (1, 2, 3)} == {1, 2, 3}
    kept = ngram_join.without_near_duplicates(table(spark, odd_texts())).select("doc_id").collect()
    assert sorted(r[0] or 0 for r in kept) == [0, 1, 2, 3, 4, 5]


def test_embedding_links_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 16))
    vectors = np.concatenate([centres + rng.normal(size=centres.shape) * s for s in (0, 0, 0.1, 0.4)])
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0, 2.0]), (905, [])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {r["vec_id"]: r for r in embedding_links.near_duplicate_vectors(df, 0.9).collect()}
    unit = vectors.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    links = {(int(a), int(b)) for a, b in zip(*np.nonzero(near), strict=True)}
    root = smallest(links, range(len(rows)))
    assert {i: found[i]["component_id"] for i in root} == root
    assert {i: found[i]["n_links"] for i in root} == {i: int(near[i].sum()) - 1 for i in root}
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i, _ in odd)


class NarrowGraph:
    """Finds only a vector itself until the beam is wide."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows

    def near(self, queries: np.ndarray, least: float, beam: int) -> list:
        return [np.flatnonzero(self.rows @ q >= (least if beam >= 64 else 0.9999)) for q in queries]


@pytest.mark.parametrize("n_links", [5, 1000])
def test_rare_links_widen_the_beam(n_links):
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(1000, 32))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    near = rows[:n_links] + 0.03 * rng.normal(size=(n_links, 32))
    vectors = np.concatenate([rng.normal(size=(4500, 32)), near, rng.normal(size=(4500, 32)), rows])
    queries = pd.DataFrame({"node": np.arange(len(vectors)), "vector": list(vectors)})
    shard = pickle.dumps((NarrowGraph(rows), rows, np.arange(9000, 10_000) + n_links, np.ones(1000, int)))
    found = embedding_links._links(pd.DataFrame({"graph": [shard]}), queries, 0.9)
    assert found["n_links"].sum() >= 0.99 * ((near / np.linalg.norm(near, axis=1, keepdims=True) * rows[:n_links]).sum(1) >= 0.9).sum() > 0


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(5)
    shared = [prose(rng, n).split() for n in (49, 50, 70, 200)]
    texts = {}
    for i in range(300):
        parts = [prose(rng, rng.randrange(80)).split(), rng.choice(shared), prose(rng, rng.randrange(80)).split()]
        texts[i] = " ".join(sum(parts, []))
    windows: dict = {}
    for i, t in texts.items():
        w = t.split()
        for k in range(len(w) - 49):
            windows.setdefault(tuple(w[k : k + 50]), []).append((i, k))
    expected = {i: set() for i in texts}
    for places in windows.values():
        if len({i for i, _ in places}) > 1:
            for i, k in places:
                expected[i] |= set(range(k, k + 50))
    found = by_id(suffix_dedup.repeated_passages(table(spark, texts)))
    got = {i: {k for s in found[i]["passages"] for k in range(*s)} if i in found else set() for i in texts}
    assert got == expected
    # Every word that goes stands in a document with a smaller id.
    left = by_id(suffix_dedup.without_repeats(table(spark, texts)))
    assert sum(" ".join(shared[3]) in r["text"] for r in left.values()) == 1
    assert suffix_dedup.repeated_passages(table(spark, odd_texts())).count() == 0
    assert suffix_dedup.without_repeats(table(spark, odd_texts())).count() == 7


def windows_of(text: str) -> set:
    words = text.split()
    return {tuple(words[k : k + 50]) for k in range(len(words) - 49)}


def test_passages_quoted_at_different_lengths_all_survive(spark):
    rng = random.Random(11)
    long = prose(rng, 110).split()
    texts = {1: " ".join(long[25:85]), 2: " ".join(long), 3: " ".join(long)}
    source = prose(rng, 400).split()
    for i in range(10, 40):
        begin = rng.randrange(300)
        texts[i] = " ".join(source[begin : begin + rng.randrange(50, 100)])
    left = by_id(suffix_dedup.without_repeats(table(spark, texts)))
    survive = set().union(*(windows_of(r["text"]) for r in left.values()))
    held = Counter(itertools.chain.from_iterable(map(windows_of, texts.values())))
    assert {w for w, n in held.items() if n > 1} <= survive
    assert windows_of(texts[2]) <= survive
    assert 3 not in left


def test_passages_around_a_frequent_sentence_are_found(spark):
    rng, texts = random.Random(12), {}
    sentence = prose(rng, 45)
    for i in range(0, 600, 2):
        quoted = f"{prose(rng, 5)} {sentence}"
        texts[i], texts[i + 1] = (f"{quoted} {prose(rng, 40)}" for _ in range(2))
    many = spark.newSession()
    many.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    many.conf.set("spark.sql.shuffle.partitions", "40")
    found = by_id(suffix_dedup.repeated_passages(table(many, texts)))
    assert all(i in found and found[i]["first_doc_id"] == i - i % 2 for i in texts)
    assert all(found[i]["passages"][0]["begin"] == 0 for i in texts)


def test_frequent_passages_are_exchanged_without_their_surroundings(spark, monkeypatch):
    # Made-up texts: one passage in all of them, the words around it in none but one.
    rng = random.Random(14)
    shared = prose(rng, 80)
    texts = {i: f"{prose(rng, 60, 10**9)} {shared} {prose(rng, 60, 10**9)}" for i in range(1000)}
    kept = {}

    def stored(df, name):
        kept[name] = shared_stored(df, name)
        return kept[name]

    shared_stored = suffix_dedup.stored
    monkeypatch.setattr(suffix_dedup, "stored", stored)
    many = spark.newSession()
    many.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    many.conf.set("spark.sql.shuffle.partitions", "40")
    found = by_id(suffix_dedup.repeated_passages(table(many, texts)))
    assert all([tuple(s) for s in found[i]["passages"]] == [(60, 140)] for i in texts)
    chunks = kept["frequent"].groupBy("chunk")
    sent = chunks.applyInArrow(lambda t: suffix_dedup._chunk_passages(t, 50), "passage long, chunk long, least long, most long")
    # With all that reach into the words around, it is 46 a text.
    assert 31 < sent.count() < 20 * len(texts)


def test_passages_that_a_document_repeats_are_all_found(spark):
    rng = random.Random(13)
    shared, a, b, c = prose(rng, 60), prose(rng, 30), prose(rng, 30), prose(rng, 30)
    periodic = "over and " * 500
    texts = {1: f"{a} {shared}", 2: f"{shared} {b} {shared} {c}", 3: f"{a} {periodic}", 4: f"{b} {periodic}{c}", 5: f"{c} {c}"}
    # Each notice of 20 words stands alone before the passage that holds it.
    notices = [" ".join(shared.split()[k : k + 20]) for k in range(41)]
    texts[6] = f" {prose(rng, 30)} ".join([*notices, shared])
    df = table(spark, texts)
    found = by_id(suffix_dedup.repeated_passages(df))
    assert [tuple(s) for s in found[2]["surplus"]] == [(0, 60), (90, 150)]
    begin, finish = found[4]["surplus"][-1]
    assert 28 <= begin <= 30 and 1030 <= finish <= 1032  # an edge may take in a word too many
    left = by_id(suffix_dedup.without_repeats(df))
    assert shared in left[1]["text"] and not any(shared in left[i]["text"] for i in left if i != 1)


@needs_tokenizers
def test_encoders_equal_the_library(spark):
    from tokenizers import Tokenizer

    rng = random.Random(7)
    texts = ["<|endoftext|> a<|endoftext|>b", "ΑΣ ΣΑΣ İs don't IT'LL \n\nz \t q ", "a\x1cb\x85c", "日本 한국 é ́e 5½² 😀", "a" * 300]
    texts += ["".join(rng.choice("aabbccetho nin'ß .") for _ in range(60)) for _ in range(60)]
    df = table(spark, [*enumerate(texts, 10), *odd_texts()])
    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json"))
    for row in word_bpe.encoded(df, tokenizer_json("word_bpe_49k.json")).where("doc_id >= 10").collect():
        assert row["ids"] == library.encode(texts[row["doc_id"] - 10], add_special_tokens=False).ids
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    written = token_tables.token_table(df, tokenizer_json("byte_bpe_50k.json"))
    rows = sorted(token_tables.read_tokens(written).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] or -1 for r in rows] == sorted(r["doc_id"] or -1 for r in rows)
    assert [r["start"] for r in rows] == [sum(x["n_tokens"] for x in rows[:i]) for i in range(len(rows))]
    for row in (r for r in rows if (r["doc_id"] or 0) >= 10):
        expected = library.encode(texts[row["doc_id"] - 10], add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == [*expected, 0]


def test_wavelet_matrix_answers_like_the_sequence():
    values = np.random.default_rng(1).integers(0, 40, 1000).astype(np.uint16)
    matrix = WaveletMatrix(WaveletMatrix.planes_of(values, 6), len(values))
    assert (matrix.values() == values).all()
    for place in (0, 63, 64, 500, 999):
        assert matrix.access(place) == values[place]
        assert matrix.count(7, place) == (values[:place] == 7).sum()
    assert [matrix.find(7, k) for k in range(matrix.count(7))] == np.flatnonzero(values == 7).tolist()


def test_toxicity_finds_held_out_documents_and_sentences(spark):
    rng, insults = random.Random(2), ["blorg", "snarp", "vexle"]  # made-up insults
    texts = {}
    for i in range(400):
        sentences = [prose(rng, 8, 300) for _ in range(6)]
        if i % 4 == 0:
            sentences[3] += " " + rng.choice(insults) + rng.choice(["", "s", "ing"])
        texts[i] = ". ".join(sentences)
    df = table(spark, [*texts.items(), *odd_texts()[:3]])
    labels = spark.createDataFrame([*((i, int(i % 4 == 0)) for i in range(300)), (None, 1), (3, None)], "doc_id long, toxic int")
    rows = [r for r in toxicity.score(df, toxicity.fit(df, labels)).collect() if r["doc_id"] >= 300]
    assert all((r["score"] >= 0.3) == (r["doc_id"] % 4 == 0) for r in rows)
    for r in (r for r in rows if r["sentences"]):
        assert re.search("|".join(insults), texts[r["doc_id"]][r["sentences"][0]["begin"] : r["sentences"][0]["finish"]])
    assert toxicity.fit(df, labels.where("false")) == {}


def test_toxicity_sees_all_of_a_clause_and_spares_like_words(spark):
    rng, letters = random.Random(4), [chr(0x4E00 + i) for i in range(300)]
    texts = {}
    for i in range(600):  # made-up insults: two characters late in a clause, and one word that begins like a clean one
        clauses = ["".join(rng.choices(letters, k=14)) for _ in range(4)] + [prose(rng, 8, 300) for _ in range(4)]
        if i % 4 == 0:
            clauses[1] += "\u9f98\u9f99" + "".join(rng.choices(letters, k=3))
        if i % 4 == 1:
            clauses[5] += " snarpit"
        if i % 4 == 2:
            clauses[5] += " snarpel"
        texts[i] = ". ".join(clauses)
    df = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 < 2)) for i in range(400)], "doc_id long, toxic int")
    rows = [r for r in toxicity.score(df, toxicity.fit(df, labels)).collect() if r["doc_id"] >= 400]
    assert sum((r["score"] > 0.5) == (r["doc_id"] % 4 < 2) for r in rows) >= 0.95 * len(rows)


def test_quality_rules_reject_symbols_and_keep_prose(spark):
    rng = random.Random(4)
    texts = {i: prose(rng, 60) if i % 5 else " ".join(w + "###" for w in prose(rng, 60).split()) for i in range(300)}
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(200)], "doc_id long, quality int")
    found = by_id(quality_rules.judged(table(spark, [*texts.items(), (999, None)]), labels))
    assert all(found[i]["kept"] == (i % 5 > 0) for i in texts)
    assert found[999]["base_failed"] and found[999]["n_words"] == 0
    assert quality_rules.judged(table(spark, texts), labels.where("false")).where("kept").count() == 300


def test_page_text_leaves_the_article(spark):
    page = (
        "<html><head><title>t</title><script>x('</p>')</script></head><body><nav><a>menu</a></nav><div class='ad'>buy</div>"
        "<article><h1>Head &amp; line</h1><p>One\n two<br>three{more}</article><div id=comments>me</div><footer>f</footer></body>"
    )
    rows = [(1, "http://a/1", page.format(more="<p>four")), (2, "http://a/2", page.format(more="<p>5<p>6<ul><li>7</ul>"))]
    rows += [(3, None, None), (4, "nowhere", "plain < text"), (5, "http://b/", page[:60])]
    found = {r["page_id"]: r["text"] for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == "Head & line\n\nOne two three\n\nfour"
    assert found[2] == "Head & line\n\nOne two three\n\n5\n\n6\n\n7"
    assert (found[3], found[4], found[5]) == ("", "plain < text", "")


def test_page_text_of_mixed_layouts(spark):
    pages = {  # made-up pages
        1: "<body><article><p>One.</p><img class='banner'><p>Two.</p></article></body>",
        2: "<body class='has-sidebar'><div><p>Three.</p></div><div class='sidebar'>Links</div></body>",
        3: "<nav>Home</nav><p>Four.</p>",
    }
    for host in ("http://a.example/", ""):
        df = spark.createDataFrame([(i, f"{host}{i}", h) for i, h in pages.items()], "page_id long, url string, html string")
        got = {r["page_id"]: r["text"] for r in page_text.main_text(df).collect()}
        assert got == {1: "One.\n\nTwo.", 2: "Three.", 3: "Four."}


def test_texts_that_all_pages_of_a_host_share_are_no_article(spark):
    page = "<div class='links'><a>Home</a> <a>Shop</a></div><div><p>{0}.</p><p>More on {0}.</p></div><p>Call us</p>"  # made up
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(5)]
    rows += [(5, "http://a.example/5", "<div class='links'><a>Home</a> <a>Shop</a></div>")]
    rows += [(i, f"http://copies.example/{i}", page.format("copy")) for i in range(6, 12)]
    rows += [(12, None, page.format("alone"))]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit("x")).withColumn("text", F.lit("y"))
    found = {r["page_id"]: r["text"] for r in page_text.main_text(df).collect()}
    assert [found[i] for i in range(5)] == [f"{i}.\n\nMore on {i}." for i in range(5)]
    assert found[5] == "Home Shop"
    assert {found[i] for i in range(6, 12)} == {"Home Shop\n\ncopy.\n\nMore on copy.\n\nCall us"}
    assert found[12].startswith("Home Shop\n\nalone.") and len(found) == 13
    assert page_text.main_text(df.where("false")).count() == 0


def test_a_paragraph_of_the_article_may_have_a_telling_name(spark):
    page = "<article><p>One.</p><p class='search-tip'>Two.</p><p class='x ad'>Buy.</p><div class='share-box'>Share</div></article>"  # made up
    df = spark.createDataFrame([(1, "http://a/", page)], "page_id long, url string, html string")
    assert page_text.main_text(df).first()["text"] == "One.\n\nTwo."


def test_licence_labels(spark):
    texts = {
        10: "Licensed under the Apache License, Version 2.0.",
        11: "x CC-BY y. Licensed under CC BY-NC 4.0. All  rights\nreserved.",
        12: "SPDX-License-Identifier: MIT",
        13: "we understand public rights",
    }
    found = by_id(license_scan.licence_labels(table(spark, [*texts.items(), *odd_texts()])))
    assert (found[10]["labels"], found[10]["n_base"], found[10]["score"]) == ("apache-2.0", 0, 0.9)
    assert tuple(found[11])[2:7] == (3, 1, 11, "cc-by,reserved", "cc-by,cc-by-nc,reserved")
    assert (found[12]["labels"], found[12]["score"]) == ("mit", 1.0)
    assert (found[13]["labels"], found[13]["first_word"], found[1]["n_words"]) == ("", None, 0)


def test_mixing_keeps_all_and_repeats_small_sources(spark):
    rng = random.Random(6)
    rows = [(i, prose(rng, 50), "large" if i % 10 else "small", 1, "x") for i in range(1000)]
    df = spark.createDataFrame([*rows, (None, None, None, 1, "x")], DOCUMENT)
    times = {r["source"]: (r["n"], r["ids"]) for r in source_mixing.schedule(df, 1.5).groupBy("source").agg({"*": "count"}).toDF("source", "n").selectExpr("source", "n", "1 ids").collect()}
    assert times["large"][0] == 900 and abs(times["small"][0] - 150) <= 2 and times[None][0] == 1
    mixed = source_mixing.mixed(df, 1.5)
    assert mixed.columns == df.columns and mixed.count() == sum(n for n, _ in times.values())
    assert source_mixing.exponent([900, 100], 100.0, 1.0) < 0.01  # even weights are allowed


def test_empty_tables(spark):
    none = table(spark, [(1, "")]).where("false")
    assert not ngram_join.near_duplicates(none).count() + suffix_dedup.repeated_passages(none).count()
    assert not source_mixing.mixed(none).count() + license_scan.licence_labels(none).count()
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert not embedding_links.near_duplicate_vectors(vectors).count()
