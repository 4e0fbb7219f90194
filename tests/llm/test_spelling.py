import re
import zlib
from collections import Counter

import numpy as np
import pytest

from bazaar.llm.spelling import corpus_words, group_variants


def near(a, b):
    """Whether two different words are one inserted, deleted or replaced letter apart."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(counts, times):
    form, out = {}, {}
    for w in counts:
        others = [v for v in counts if v != w and near(v, w)]
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= times * counts[w] else None
        out[w] = len(others)
    rows = []
    for w, n in counts.items():
        root = w
        while form[root] is not None:
            root = form[root]
        rows.append((w, form[w], root, n, out[w], counts.get(form[w])))
    return sorted(rows, key=str)


@pytest.mark.parametrize("seed,letters", [(1, "ab"), (2, "abcé"), (3, "abcdefgÿ")])
def test_variants_equal_all_pairs(spark, seed, letters):
    rng = np.random.default_rng(seed)
    words = {"".join(rng.choice(list(letters), rng.integers(1, 6))) for _ in range(150)}
    counts = {w: int(rng.integers(1, 4) * 10 ** rng.integers(0, 5)) for w in words}
    table = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    got = sorted((tuple(r) for r in group_variants(table, times=2).collect()), key=str)
    assert got == plain_variants(counts, 2)


def test_words_of_texts(spark):
    texts = [(i, t) for i, t in enumerate([
        "Harbour harbour HARBOUR", "Überholen überholen ÀÉÎÕÜßÿ", None, "", "x" * 3000 + " " + "x" * 3000, "sevenup6sevenup"] * 40)]
    want = Counter()
    for i, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]+", lambda m: m.group().lower(), run)
            h = zlib.crc32(f"{i}:{run}".encode())
            if h % 31 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            want[run] += len(run) >= 7
    words = corpus_words(spark.createDataFrame(texts, "doc_id bigint, text string"))
    assert {r.word: r.n for r in words.collect()} == {w: n for w, n in want.items() if n >= 2}
    assert {r.word for r in group_variants(words).collect()} == {w for w, n in want.items() if n >= 2}


def test_chain_of_forms_and_empty_table(spark):
    chain = spark.createDataFrame([("harbours", 1), ("harbour", 10), ("harbor", 100), ("arbor", 1000), ("arbors", 9999)],
                                  "word string, n bigint")
    assert {r.word: r.root for r in group_variants(chain).collect()} == {
        "harbours": "arbor", "harbour": "arbor", "harbor": "arbor", "arbor": "arbor", "arbors": "arbors"}
    assert group_variants(chain.limit(0)).collect() == []
