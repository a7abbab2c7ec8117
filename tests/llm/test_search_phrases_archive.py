"""Lexical search, collocations and the web archive against brute-force versions and round trips, on rows made up here."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shopstream.llm import collocations, lexical_search, web_archive
from shopstream.llm.phrase_counts import PhraseCounts, union
from shopstream.llm.shared import new_folder

DOCUMENT = "doc_id long, text string, lang string, n int, score double, item_id long"  # the last three clash with inner names
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(0x41, 0x5B)})


def table(spark, rows: list[tuple]):
    return spark.createDataFrame([(i, text, lang, 1, 1.0, 1) for i, text, lang in rows], DOCUMENT).repartition(5)


def odd_rows() -> list[tuple]:
    """Null, empty, repeated and very long texts, null ids and languages, and letters that only Unicode lower-cases."""
    long = " ".join(f"Word{i % 700}, the end" for i in range(20_000))
    return [(90, None, "en"), (91, "", None), (92, " .\n\t!", "en"), (93, "ÄÖ Straße É9\x00a_b", "de"), (94, long, "en"), (95, long, "en"), (None, "the end. the END", None)]


def random_rows(seed: int, n: int, words: int) -> list[tuple]:
    rng = random.Random(seed)
    marks = [" ", " ", " ", " ", "  ", "\t", ", ", ". ", "\n", "-", "; "]
    return [
        (i, "".join(rng.choice(["The", "new", "york", f"w{rng.randrange(words)}", "café"]) + rng.choice(marks) for _ in range(rng.randrange(60))), rng.choice(["en", "de", None]))
        for i in range(n)
    ]


def best_documents(rows: list[tuple], items: dict[int, str], top: int) -> set[tuple]:
    docs = [(i, Counter(TERM.findall((text or "").translate(LOWER)))) for i, text, _ in rows]
    n_docs, n_terms = sum(bool(c) for _, c in docs), sum(c.total() for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    found = set()
    for item, text in items.items():
        scores = []
        for i, c in docs:
            m, score = 75 + (25 * c.total() * n_docs) // n_terms, 0
            for t in TERM.findall((text or "").translate(LOWER)):
                if tf := c[t]:
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * tf // (1000 * tf + 12 * m))
            if score > 0:
                scores.append((-score, -1 if i is None else i))
        found |= {(item, rank, None if i < 0 else i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1)}
    return found


@pytest.mark.parametrize("scan_terms", [200_000, 4])
def test_ranked_documents_equal_scores_by_definition(spark, monkeypatch, scan_terms):
    monkeypatch.setattr(lexical_search, "SCAN_TERMS", scan_terms)
    monkeypatch.setattr(lexical_search, "_CELLS", 40)
    rows = random_rows(1, 150, 40) + odd_rows()
    items = {1: "new YORK new w1 w2", 2: "w3 café W3", 3: None, 4: "...", 5: "absent", 6: "é9 straße a end"}
    queries = spark.createDataFrame([*items.items(), (1, items[1]), (None, "new")], "item_id long, text string")
    found = lexical_search.ranked_documents(table(spark, rows), queries, top=7)
    assert {tuple(r) for r in found.collect()} == best_documents(rows, items, 7)


def test_search_of_or_in_nothing_finds_nothing(spark):
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.ranked_documents(table(spark, []), queries).count() == 0
    assert lexical_search.ranked_documents(table(spark, [(1, "a", "en")]), queries.limit(0)).count() == 0


def closest_phrases(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts, sizes, found = defaultdict(Counter), Counter(), set()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(" ".join(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if a >= least and " " in p}
        ranked = []
        for phrase, a in candidates.items():
            words = phrase.split(" ")
            if any(f" {phrase} " in f" {p} " and 100 * b >= 50 * a for p, b in candidates.items() if len(p) > len(phrase)):
                continue
            cuts = []
            for k in range(1, len(words)):
                left, right = f[" ".join(words[:k])], f[" ".join(words[k:])]
                cuts.append((1_000_000 * a * a // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            ranked.append((-score, -a, phrase.encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return found


@pytest.mark.parametrize(("shard_words", "range_bytes"), [(2_000_000, 16_000_000), (300, 5_000)])
def test_collocations_equal_counts_by_definition(spark, monkeypatch, shard_words, range_bytes):
    monkeypatch.setattr(collocations, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(collocations, "RANGE_BYTES", range_bytes)
    rows = random_rows(2, 200, 6) + [r for r in odd_rows() if r[0] != 95]
    found = collocations.collocations(table(spark, rows), min_count=4, top=60)
    assert {tuple(r) for r in found.collect()} == closest_phrases(rows, 4, 60)


def test_no_documents_have_no_phrases(spark):
    assert collocations.collocations(table(spark, [])).count() == 0
    assert collocations.collocations(table(spark, [(1, None, None)])).count() == 0


def test_automaton_gives_back_its_ngrams_and_shares_states():
    words = [b"a", b"b", b"c"]
    ngrams = [np.array([0, 0, 1, 1, 2]), np.array([1, 1, 0, 0, 0]), np.array([-1, 2, -1, 2, 1])]
    counts = np.array([5, 2, 5, 2, 9])
    automaton = PhraseCounts.frombytes(PhraseCounts.build(words, np.array([7, 7, 9]), ngrams, counts).tobytes())
    back, same = automaton.ngrams()
    assert [k.tolist() for k in back] == [k.tolist() for k in ngrams] and same.tolist() == counts.tolist()
    assert len(automaton.starts) - 1 == 2  # "a b" and "b a" go on alike
    both = union([automaton, automaton], least=10)
    assert both.lookup([b"a b", b"a b c", b"c a b", b"c", b"a c", b"d"]) == [14, 0, 18, 18, 0, 0]


PAGES = "page_id long, url string, html string, digest string, payload string"  # the last two clash with inner names


def page_rows() -> list[tuple]:
    """Copies, short and empty pages, odd urls, null ids and text that looks like a record's own header."""
    common, tricky = "<p>é</p>" * 30, "WARC/1.1\r\nContent-Length: 3\r\n\r\n\r\n" * 5
    pages = [(i, f"http://a/{i}", common) for i in (7, 3, 12)] + [(4, None, "short"), (5, "http://b/\r\nx", "short"), (6, "", None), (8, "u", ""), (9, "v", tricky)]
    return [(*p, "d", "p") for p in [*pages, (7, "http://a/7", common), (None, "w", common), (None, "z", "only" * 40)]]


def test_archive_gives_back_every_page_and_stores_copies_once(spark):
    rows, folder = page_rows(), new_folder(spark, "archive-test")
    web_archive.write_archive(spark.createDataFrame(rows, PAGES).repartition(4), folder)
    back = Counter((r["page_id"], r["html"]) for r in web_archive.read_pages(spark, folder).collect())
    assert back == Counter((i, html or "") for i, _, html, *_ in rows)
    payloads = [bytes(r["payload"]) for r in spark.read.parquet(f"{folder}/payloads").collect()]
    assert sorted(payloads) == sorted({(html or "").encode() for _, _, html, *_ in rows})


def test_records_are_well_formed_and_copies_revisit_the_first_page(spark):
    rows, folder = page_rows(), new_folder(spark, "archive-test")
    web_archive.write_archive(spark.createDataFrame(rows, PAGES), folder)
    records = web_archive.read_records(spark, folder)
    for record in (bytes(r["record"]) for r in records.collect()):
        head, block = record.split(b"\r\n\r\n", 1)
        size = int(re.search(rb"\r\nContent-Length: (\d+)", head)[1])
        assert record.startswith(b"WARC/1.1\r\n") and block[size:] == b"\r\n\r\n"
    parsed = web_archive.parsed_records(records).collect()
    by_digest = defaultdict(list)
    for i, _, html, *_ in rows:
        by_digest[hashlib.sha256((html or "").encode()).hexdigest()].append((i, html or ""))
    for r in parsed:
        same = by_digest[r["payload_digest"]]
        ids, payload = [i for i, _ in same if i is not None], same[0][1].encode()
        first = min(ids, default=None)
        revisit = len(payload) >= 100 and r["page_id"] != first
        assert (r["record_type"], r["refers_to"], r["payload_bytes"]) == (("revisit", first) if revisit else ("response", None)) + (len(payload),)
        assert r["payload"] == (None if revisit else payload)


def test_an_empty_archive_and_a_damaged_one(spark):
    empty, damaged = new_folder(spark, "archive-test"), new_folder(spark, "archive-test")
    web_archive.write_archive(spark.createDataFrame([], PAGES), empty)
    assert web_archive.read_pages(spark, empty).count() == 0
    web_archive.write_archive(spark.createDataFrame(page_rows(), PAGES), damaged)
    spark.createDataFrame([("0" * 64, b"x")], "digest string, payload binary").write.mode("append").parquet(f"{damaged}/payloads")
    spark.createDataFrame([("0" * 64, False, b"")], "digest string, revisit boolean, header binary").write.mode("append").parquet(f"{damaged}/headers")
    with pytest.raises(Exception, match="damaged payload"):
        web_archive.read_records(spark, damaged).collect()
