"""The corpus operators against plain Python on small texts made up for these tests."""

import hashlib
import os
import random
import re
from itertools import combinations

import pytest

from bazaar.llm import (decontaminate, exact_dedup, host_reputation, licenses, line_quality, mixing, near_dedup,
                        substring_dedup, token_counts, warc)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PLAIN = " ".join(f"word{i} lies{i * 7 % 13} über{i % 5}" for i in range(120))
LEAK = "the quick brown fox jumps over the lazy dog near one river"
TEXTS = [
    (1, PLAIN), (2, PLAIN.replace(" ", "\n ")), (3, PLAIN.replace("word60", "other")), (4, None), (5, ""), (6, " \t\n"),
    (7, "Intro. " + LEAK.upper() + " and on"), (8, "Released under the MIT License."), (9, "Licensed under CC BY-NC 4.0."),
    (10, "short"), (10, "short"), (None, "no id here"), (None, PLAIN), (11, "x" * 70_000), (12, "ab " * 9000),
    (13, PLAIN[100:400] + "end"), (14, "<|endoftext|> it's 2024"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "web" if (i or 0) % 3 else None, 7, 1) for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, row int, size int")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def counted(rows):
    return sorted(map(repr, rows))


def test_exact_copies(docs):
    plain = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    got = exact_dedup.mark_exact_copies(docs).collect()
    assert len(got) == len(TEXTS)
    for r in got:
        group = [(-len(t or ""), i is None, i or 0) for i, t in TEXTS
                 if hashlib.sha256(plain(t).encode()).hexdigest() == r.text_sha256]
        assert r.group_size == len(group) and (r.keep_id or 0) == min(group)[2]
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len({plain(t) for _, t in TEXTS})


def test_token_counts_match_the_library(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    count = lambda t: len(Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids)
    got = token_counts.count_tokens(docs, path, limit=100).collect()
    assert counted((r.doc_id, r.n_tokens) for r in got) == counted((i, count(t or "")) for i, t in TEXTS)
    text = dict(TEXTS)[1].encode()
    cut = next(r.cut_bytes for r in got if r.doc_id == 1)
    after = text.index(b" ", cut + 1)
    assert count(text[:cut].decode()) <= 100 < count(text[:after].decode())


def test_any_token_budget_from_the_stored_prefixes(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    library = Tokenizer.from_file(path)
    count = lambda b: len(library.encode(b.decode(), add_special_tokens=False).ids)
    rng = random.Random(5)
    # Made-up texts: Chinese without white space, encoded data after a few words, and plain words.
    texts = ["".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(900)),
             "some data: " + "".join(rng.choice("abcdefXYZ0189+/") for _ in range(3000)), PLAIN]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    stored = token_counts.count_tokens(frame, path, limit=200)
    for r in stored.select("*", *[token_counts.cut_at(n).alias(f"at_{n}") for n in (50, 333)]).collect():
        text = texts[r.doc_id].encode()
        assert [count(text[:n]) for n in r.prefix_bytes[::37]] == r.prefix_tokens[::37]
        for limit, cut in ((200, r.cut_bytes), (50, r.at_50), (333, r.at_333)):
            assert limit - 8 < count(text[:cut]) <= limit


def test_mixed_texts_with_a_clashing_column(spark):
    frame = spark.createDataFrame([(1, "a b c", "x", 7, 8)], "doc_id bigint, text string, source string, mix_spans int, slot int")
    rows = mixing.mixed_texts(frame).collect()
    assert rows and {r.mix_spans for r in rows} == {7}


def test_near_duplicates(docs):
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} for i, t in TEXTS if i and (w := words(t))}
    root = {i: i for i, _ in TEXTS if i}
    for a, b in combinations(sorted(sets), 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            root[b] = min(root[b], root[a])
    got = near_dedup.near_groups(docs).collect()
    assert len(got) == len(TEXTS)
    assert {r.doc_id: r.class_id for r in got if r.doc_id} == root


def test_near_duplicates_within_one_large_group(spark):
    # Made-up copies of one text with 0 to 9 changed words: some are similar to the original,
    # some only to a copy that shares their changes, some to none.
    rng, texts = random.Random(3), []
    for i in range(120):
        kept = (texts[rng.randrange(len(texts))] if i % 3 == 0 and texts else [f"w{k}" for k in range(150)]).copy()
        for _ in range(rng.randrange(10)):
            kept[rng.randrange(150)] = f"x{rng.randrange(10**6)}"
        texts.append(kept)
    sets = [{tuple(t[k:k + 5]) for k in range(146)} for t in texts]
    root = list(range(120))
    for a, b in combinations(range(120), 2):
        if root[a] != root[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    assert 10 < len(set(root)) < 110
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    assert {r.doc_id: r.class_id for r in near_dedup.near_groups(frame).collect()} == dict(enumerate(root))


def test_near_duplicates_that_differ_by_a_repeated_line(spark):
    # Made-up pairs of 100 shared shingles and 20 more from a line that one text repeats 50 times.
    rows = []
    for i in range(40):
        text = " ".join(f"t{i}w{k}" for k in range(104))
        line = " ".join(f"t{i}x{k}" for k in range(16))
        rows += [(2 * i, text), (2 * i + 1, " ".join([text, *[line] * 50]))]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r.class_id for r in near_dedup.near_groups(frame).collect()}
    assert got == {i: i // 2 * 2 for i in range(80)}


def test_near_copies_are_dropped_by_row(spark):
    other = " ".join(f"other{i}" for i in range(50))
    rows = [(2, PLAIN.replace("word60", "other")), (2, other), (1, PLAIN), (None, PLAIN)]
    kept = near_dedup.drop_near_copies(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert counted(map(tuple, kept.collect())) == counted([(2, other), (1, PLAIN), (None, PLAIN)])


def test_mixing(docs):
    rows = mixing.mix_shares(docs).collect()
    assert len(rows) == len(TEXTS) and all(r.taken <= 2 * r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) < 1
    assert counted(rows) == counted(mixing.mix_shares(docs).collect())
    assert set(mixing.add_mix_shares(docs).columns) == {*docs.columns, "source_size", "target", "taken"}


def test_mixed_texts_hold_the_target_words_of_each_source(docs):
    shares = mixing.mix_shares(docs).collect()
    got = mixing.mixed_texts(docs).collect()
    for source in {r.source for r in shares if r.size}:
        target = next(r.target for r in shares if r.source == source)
        assert abs(sum(len(r.text.split()) for r in got if r.source == source) - target) < 1
    texts = {" ".join((t or "").split()) for _, t in TEXTS}
    assert all(len(r.text.split()) == r.n_words and any(" ".join(r.text.split()) in t for t in texts) for r in got)
    assert len({(r.source, r.slot, r.slot_word) for r in got}) == len(got)


def test_targets_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 100), (None, 50)], "source string, source_size bigint")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # 1,740 words by weights 3, 1, 2, 3: a, c and the nameless source stop at twice their size.
    assert got == {"a": 20.0, "c": 200.0, None: 100.0, "b": 1420.0}


def test_repeated_passages(docs):
    width, texts = substring_dedup.LENGTH, [(i or 2**63, (t or "").encode()) for i, t in TEXTS]
    first = {}
    for i, b in texts:
        for p in range(len(b) - width + 1):
            first[b[p:p + width]] = min(i, first.get(b[p:p + width], i))
    want = []
    for i, b in texts:
        gone = bytearray(len(b))
        for p in range(len(b) - width + 1):
            if first[b[p:p + width]] < i:
                gone[p:p + width] = b"\1" * width
        want.append((None if i == 2**63 else i, sum(gone), bytes(c for c, g in zip(b, gone, strict=True) if not g)))
    got = substring_dedup.remove_repeats(docs).collect()
    assert counted((r.doc_id, r.n_removed, bytes(r.text)) for r in got) == counted(want)


def test_url_rules_and_reputation(spark):
    urls = ["http://A.example.net/en/1", "http://example.net/de/1", "https://x.example.com/de/", "http://b.org?x=/fr/",
            "http://b.org/fr/2", "bad", None, "http://spam.example.com/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    outcomes = spark.createDataFrame([("spam.example.com", 1)] * 60 + [("x.example.com", 0)] * 200 + [("b.org", None)],
                                     "host string, bad int")
    got = {r.page_id: r for r in host_reputation.judge_urls(pages, outcomes).collect()}
    assert [got[i].rule for i in range(8)] == ["example.net/en/", "net/", "example.com/de/", None, "org/fr/", None, None, None]
    assert [got[i].verdict for i in (0, 1, 2, 4, 7)] == ["allow", "block", "block", "allow", "block"]
    assert (got[0].host, got[3].host, got[3].path, got[5].host) == ("a.example.net", "b.org", "", "")


def test_labels_of_pages_whose_urls_end_in_a_slash(spark):
    pages = spark.createDataFrame([(1, "http://a.org/en/1/"), (2, "http://a.org/en/p-2.html"), (3, "http://a.org/3/en/")],
                                  "page_id bigint, url string")
    labels = spark.createDataFrame([(1, 0), (2, 1), (3, 1)], "doc_id bigint, quality int")
    assert counted(map(tuple, host_reputation.page_outcomes(pages, labels).collect())) == [
        "('a.org', 0)", "('a.org', 1)"]


def test_license_notices_with_changed_words(spark):
    # Made-up sentences around real license names.
    cases = [
        ("Licensed under the Creative Commons Attribution 4.0 International License.", "cc-by"),
        ("Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ""),
        ("Licensed under the Apache Software License, Version 2.0", "apache-2"),
        ("You may use it under the terms of the GNU General Public License as published by the Free Software "
         "Foundation, either version 3 of the License, or any later version.", "gpl-3"),
        ("You may use it under the terms of the GNU General Public License as published by the Free Software "
         "Foundation, either version 2 of the License, or any later version.", ""),
        ("Licensed under the GNU Lesser General Public License, version 3", ""),
        ("Licensed under the GNU General Public License, version 3", "gpl-3"),
        ("Released under an MIT License", "mit"),
        ("redistribution in source and binary forms, with or without any modification, is permitted provided that the "
         "following conditions are met", "bsd"),
        ("the terms of the license", ""),
    ]
    frame = spark.createDataFrame([(i, "so it is " + t + " as said") for i, (t, _) in enumerate(cases)],
                                  "doc_id bigint, text string")
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(frame).collect()}
    assert got == {i: label for i, (_, label) in enumerate(cases)}


def test_licenses(docs):
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect() if r.doc_id}
    assert (got[8].base_labels, got[8].n_base, got[8].first_word) == ("mit", 1, 1)
    assert (got[9].labels, got[9].last_word) == ("cc-by-nc", 2) and got[1].labels == "" and got[1].first_word is None
    assert all(got[i].n_words == len(words(t)) for i, t in TEXTS if i)


def test_leaks(spark, docs):
    items = spark.createDataFrame([(1, LEAK), (2, "short"), (3, None), (None, "no id here"), (2, "...")],
                                  "item_id bigint, text string")
    got = decontaminate.find_leaks(docs, items).collect()
    hits = {r.doc_id: (r.n_hit, r.n_items) for r in got if r.contaminated}
    assert len(got) == len(TEXTS) and hits == {7: (12, 1), 10: (1, 1), None: (3, 0)}
    span = next(r for r in got if r.doc_id == 7).spans[0]
    assert dict(TEXTS)[7].encode()[span.start:span.end].decode() == LEAK.upper()
    assert decontaminate.drop_leaks(docs, items).count() == len(TEXTS) - 4


def test_archive_round_trip(spark, tmp_path):
    pages = [(1, "http://a/ 1%", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b", None), (None, "http://c", "<p>é</p>"),
             (4, "http://d", "z" * 300_000)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    warc.archive_pages(table, str(tmp_path / "pages"))
    read = spark.read.format("warc").option("path", str(tmp_path / "pages")).load()
    got = {r.page_id: r for r in read.collect()}
    assert got[2].record_type == "revisit" and got[2].refers_to == 1 and got[2].payload is None
    for i, url, html in pages:
        payload = (html or "").encode()
        assert (got[i].url, got[i].payload_bytes, got[i].payload_digest) == (url, len(payload), warc.payload_digest(payload))
        assert i == 2 or bytes(got[i].payload) == payload
    assert read.where("record_type = 'revisit'").count() == 1


def test_archives_of_other_writers_return_all_record_types(spark, tmp_path):
    # A made-up archive with one record of each type.
    kinds = ["warcinfo", "request", "response", "metadata", "conversion"]
    data = b""
    for i, kind in enumerate(kinds):
        http = kind in ("request", "response")
        block = (b"GET / HTTP/1.1\r\nHost: a\r\n\r\n" if http else b"") + f"text {i}".encode()
        data += (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:x:{i}>\r\nContent-Type: "
                 f"{'application/http' if http else 'text/plain'}\r\nContent-Length: {len(block)}\r\n\r\n").encode()
        data += block + b"\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(data)
    warc.register(spark)
    read = spark.read.format("warc").option("path", str(tmp_path)).load()
    assert [(r.page_id, r.record_type, bytes(r.payload)) for r in read.orderBy("page_id").collect()] == [
        (i, kind, f"text {i}".encode()) for i, kind in enumerate(kinds)]
    assert [r.page_id for r in read.where("record_type = 'conversion'").collect()] == [4]


def test_quality_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = line_quality.document_quality(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) > 0.95 * len(rows)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id bigint, text string")
    for frame in (exact_dedup.mark_exact_copies(none), near_dedup.near_groups(none), mixing.mix_shares(none),
                  substring_dedup.remove_repeats(none), licenses.scan_licenses(none), decontaminate.find_leaks(none, items)):
        assert frame.count() == 0
