"""Spelling variants of words, found through pairs of trie nodes.

A forward trie holds all words of the corpus, a second one holds them reversed. Each node is
numbered from its parent's number and its letter, so equal beginnings have equal numbers
wherever they are computed, and equal endings too. A word is then described by integer pairs
(node of its beginning, node of its ending) in two ways: with the letter between them skipped,
and with nothing between them. Words that differ by one replaced letter share a pair that
skips it; a word with one letter more shares the pair that skips this letter with the shorter
word's pair around the empty place. The pairs find all such neighbours and no others, with
rows in proportion to the letters of the vocabulary.

Words that share a pair differ in one letter, so there are never more of them than letters in
the alphabet; each learns the number and the most frequent of the others without listing pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.stats import global_rank
from bazaar.llm.phrases import UPPER
from bazaar.llm.storage import stored, table
from bazaar.llm.texts import mix, powers
from bazaar.session import ship_package

LETTERS = r"([A-Za-z\x{00C0}-\x{00FF}]+)"
SLICE_LETTERS = 1 << 19

_BASE = 0xD6E8FEB86659FD93
_BASE_INVERSE = pow(_BASE, -1, 2**64)
PAIR_SCHEMA = "front bigint, back bigint, skips boolean, first_of_run boolean, id bigint, n bigint"


def corpus_words(docs: DataFrame, shortest: int = 7, least: int = 2, slip_every: int = 31,
                 text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Distinct words of ``shortest`` letters or more that occur ``least`` times or more: (word, n).

    A word is an unbroken run of Latin letters with A-Z lower-cased. To have slips of the pen to
    find, one in ``slip_every`` words of a document, chosen by checksum of document and word,
    loses a letter that the same checksum chooses. Null texts have no words.
    """
    low = F.translate(F.col("run"), UPPER, UPPER.lower())
    runs = docs.select(F.col(doc_id).cast("string").alias("id"),
                       F.explode(F.regexp_extract_all(F.col(text), F.lit(LETTERS), F.lit(1))).alias("run")) \
        .where(F.length("run") >= shortest).select("id", low.alias("run"))
    check = F.crc32(F.concat(F.coalesce("id", F.lit("")), F.lit(":"), "run").cast("binary"))
    runs = runs.select("run", check.alias("h"))
    at = (F.col("h") % F.length("run")).cast("int")
    slipped = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    word = F.when(F.col("h") % slip_every == 0, slipped).otherwise(F.col("run"))
    return runs.select(word.alias("word")).where(F.length("word") >= shortest) \
        .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)


def _node_pairs(codes: np.ndarray, lengths: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """All node pairs of words that lie end to end in ``codes``."""
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(mix(codes.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(codes)), out=total[1:])
    ends = np.cumsum(lengths)
    word = np.repeat(np.arange(len(lengths)), lengths)
    back_to_zero = powers(_BASE_INVERSE, len(codes) + 1)

    def front(place, of):
        start = (ends - lengths)[of]
        return mix((total[place] - total[start]) * back_to_zero[start] + (place - start).astype(np.uint64))

    def back(place, of):
        return mix((total[ends[of]] - total[place]) * back_to_zero[place] + (ends[of] - place).astype(np.uint64))

    letter = np.arange(len(codes))
    first_of_run = np.ones(len(codes), bool)
    first_of_run[1:] = (codes[1:] != codes[:-1]) | (word[1:] != word[:-1])
    gap_word = np.repeat(np.arange(len(lengths)), lengths + 1)
    gap = np.arange(len(gap_word)) - gap_word
    of = np.concatenate([word, gap_word])
    return pa.RecordBatch.from_arrays([
        pa.array(np.concatenate([front(letter, word), front(gap, gap_word)]).view(np.int64)),
        pa.array(np.concatenate([back(letter + 1, word), back(gap, gap_word)]).view(np.int64)),
        pa.array(np.arange(len(of)) < len(letter)),
        pa.array(np.concatenate([first_of_run, np.zeros(len(gap), bool)])),
        pa.array(ids[of]), pa.array(counts[of])],
        names=["front", "back", "skips", "first_of_run", "id", "n"])


def _pairs_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch.column("word").to_pylist()
        lengths = np.array([len(w) for w in words], np.int64)
        ids, counts = batch.column("id").to_numpy(), batch.column("n").to_numpy()
        ends = np.cumsum(lengths)
        first = 0
        while first < len(words):
            room = ends[first] - lengths[first] + SLICE_LETTERS
            last = max(int(np.searchsorted(ends, room, "right")), first + 1)
            codes = np.frombuffer("".join(words[first:last]).encode("utf-32-le"), np.uint32)
            yield _node_pairs(codes, lengths[first:last], ids[first:last], counts[first:last])
            first = last


def near_words(words: DataFrame) -> DataFrame:
    """Number of near words and the most frequent one (smallest id of equals) of each word that has any.

    ``words`` holds word, its count n and an id in code-point order. Near words differ by one
    inserted, deleted or replaced letter. Returns (id, n_near, best_n, best_id).
    """
    ship_package(words.sparkSession)
    pairs = words.select("word", "id", "n").mapInArrow(_pairs_of_batches, PAIR_SCHEMA)
    member = F.struct((-F.col("n")).alias("m"), F.col("id"), F.col("first_of_run").alias("f"))
    shared = pairs.groupBy("front", "back").agg(
        F.sort_array(F.collect_list(F.when(F.col("skips"), member))).alias("skip"),
        F.max(F.when(~F.col("skips"), F.struct((-F.col("n")).alias("m"), F.col("id")))).alias("short")) \
        .where(F.size("skip") + F.col("short").isNotNull().cast("int") > 1)
    # A letter taken from a run of equal letters leaves the same word whichever it is, so only the first counts.
    told = shared.select(F.explode(F.expr("""
        concat(
          transform(skip, x -> struct(
            x.id as id,
            size(skip) - 1 + int(x.f and short is not null) as near,
            array_min(filter(array(
              if(x.id = skip[0].id, struct(get(skip, 1).m as m, get(skip, 1).id as id), struct(skip[0].m as m, skip[0].id as id)),
              if(x.f, short, null)), y -> y.id is not null)) as best)),
          if(short is null, array(), array(struct(
            short.id as id,
            size(filter(skip, x -> x.f)) as near,
            array_min(transform(filter(skip, x -> x.f), x -> struct(x.m as m, x.id as id))) as best))))
        """)).alias("t")).select("t.*").where(F.col("near") > 0)
    return told.groupBy("id").agg(F.sum("near").alias("n_near"), F.min("best").alias("best")) \
        .select("id", "n_near", (-F.col("best.m")).alias("best_n"), F.col("best.id").alias("best_id"))


def _roots(forms: DataFrame) -> DataFrame:
    """Last form reached from each word of (id, form_id) by following forms: (id, root_id).

    Each step leads to a word several times as frequent, so chains are short and have no cycles;
    every round doubles the steps taken.
    """
    state = stored(forms.select("id", F.col("form_id").alias("root_id")), "word-roots")
    while True:
        further = state.select(F.col("id").alias("root_id"), F.col("root_id").alias("_next"))
        if state.join(further, "root_id", "left_semi").isEmpty():
            return state
        state = stored(state.join(further, "root_id", "left").select(
            "id", F.coalesce("_next", "root_id").alias("root_id")), "word-roots")


def group_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """The usual form of each distinct word of (word, n), and the root its forms lead to.

    A word's form is its most frequent near word (the first in code-point order of equals) if
    that is at least ``times`` times as frequent, else null; ``times`` must be above 1. The root
    is the word itself where there is no form. Returns word, form, root, n, n_near and form_n;
    an empty table gives no rows.
    """
    if times <= 1:
        raise ValueError("a form must be more frequent than its variants")
    words = stored(global_rank(words.select("word", "n"), ["word"], rank_col="id"), "word-list")
    near = stored(words.join(near_words(words), "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("best_n") >= F.col("n") * times, F.col("best_id")).alias("form_id")), "near-words")
    roots = _roots(near.where(F.col("form_id").isNotNull()))
    form = words.select(F.col("id").alias("form_id"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    root = words.select(F.col("id").alias("root_id"), F.col("word").alias("_root"))
    variants = near.where(F.col("form_id").isNotNull()).join(roots, "id").join(form, "form_id").join(root, "root_id") \
        .select("word", "form", F.col("_root").alias("root"), "n", "n_near", "form_n")
    return near.where(F.col("form_id").isNull()).select(
        "word", F.lit(None).cast("string").alias("form"), F.col("word").alias("root"), "n", "n_near",
        F.lit(None).cast("bigint").alias("form_n")).unionByName(variants)


def spelling_variants(spark, data_dir: str) -> DataFrame:
    """Words of the documents of a data folder with their usual spelling."""
    return group_variants(corpus_words(table(spark, data_dir, "documents")))
