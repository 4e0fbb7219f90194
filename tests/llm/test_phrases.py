import re
from collections import Counter

import numpy as np
import pytest

from bazaar.llm.phrases import fixed_phrases, mine_phrases, phrase_counts


def pieces(text):
    text = re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
    return [re.findall("[^ \t]+", p) for p in re.split("[.,;:!?\n-\r]", text)]


def plain_phrases(rows, min_count, cover_pct, top):
    """The same phrases from dictionaries of all counts."""
    out = []
    for lang in {lang or "und" for lang, _ in rows}:
        f, n = Counter(), 0
        for row_lang, text in rows:
            if (row_lang or "und") == lang:
                for w in pieces(text):
                    n += len(w)
                    f.update(tuple(w[i:i + k]) for k in range(1, 5) for i in range(len(w) - k + 1))
        frequent = {p for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = {q[i:i + k] for q in frequent for k in range(2, len(q)) for i in range(len(q) - k + 1)
                   if 100 * f[q] >= cover_pct * f[q[i:i + k]]}
        scored = []
        for p in frequent - covered:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, n, -score))
    return sorted(out)


def texts(seed, rows=120):
    """Made-up texts over few words, with repeated passages, odd blanks and nulls."""
    rng = np.random.default_rng(seed)
    words = ["the", "THE", "a", "ship", "ships", "sails", "é", "É", "日本", "x-1", "of", " "]
    passage = "we sail at dawn with all the ships of the old harbour and never look back"
    out = [(None, None), ("en", ""), ("en", " \t "), (None, "a a a a a a"), ("de", "..!?\n\r\x0b\x0c")]
    for _ in range(rows):
        picked = rng.choice(words, rng.integers(1, 40))
        marks = rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ","], len(picked))
        text = "".join(w + m for w, m in zip(picked, marks))
        out.append((["en", "de", None][rng.integers(3)], text + (passage if rng.random() < 0.4 else "")))
    return out


@pytest.mark.parametrize("seed,min_count,cover_pct", [(1, 3, 80), (2, 2, 50), (3, 5, 100)])
def test_phrases_equal_plain_counts(spark, seed, min_count, cover_pct):
    rows = texts(seed)
    docs = spark.createDataFrame(rows, "lang string, text string")
    got = sorted(tuple(r) for r in mine_phrases(docs, min_count, cover_pct, top=40).collect())
    assert got == plain_phrases(rows, min_count, cover_pct, 40)


def test_repeated_passage_becomes_one_path(spark):
    passage = "we sail at dawn with all the ships of the old harbour and never look back"
    rows = [("en", f"{passage}. once more {passage}")] * 3 + [("en", "all the ships of the line")] * 4
    paths = fixed_phrases(phrase_counts(spark.createDataFrame(rows, "lang string, text string"), 3)).collect()
    assert {(r.phrase, r.n) for r in paths} == {
        ("once more we sail at", 3), ("we sail at dawn with all the ships", 6), ("all the ships of the", 10),
        ("ships of the old harbour and never look back", 6), ("ships of the line", 4)}


def test_no_rows(spark):
    empty = spark.createDataFrame([], "lang string, text string, phrase string, n int")
    assert mine_phrases(empty).collect() == []
    assert mine_phrases(spark.createDataFrame([(None, None)], "lang string, text string")).collect() == []
