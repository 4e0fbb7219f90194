"""Set phrases of a corpus, mined from a weighted de Bruijn graph of its words.

Texts are cut into pieces at punctuation and line ends. Nodes of the graph are phrases of
three words; an edge is a phrase of four words and joins the nodes that it begins and ends
with, weighted by its occurrences. Only the longest phrase that starts at each word is ever
counted: an edge, or near the end of a piece the one to three words that are left. The count
of a shorter phrase follows from the graph, as the flow out of its node plus the pieces that
end with it. Word pairs are counted first, by hash, so that the graph leaves out edges over rare
pairs, which no frequent phrase can hold.

Runs of edges without branches, through which every occurrence passes whole, are compacted
into paths. A path is a fixed phrase of any length, and stands for all shorter phrases in it
when phrases that only occur inside longer ones are dropped.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.storage import stored, table
from bazaar.llm.texts import column_bytes, mix, row_slices, word_hashes, word_spans
from bazaar.session import ship_package

LONGEST = 4
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Blanks between words that are not one space.
WIDE_BLANKS = "[ \t]{2,}|\t"
# Marks and line ends that close a piece; words are all bytes but these and blanks.
CLOSES = np.zeros(256, bool)
CLOSES[list(b".,;:!?\n\x0b\x0c\r")] = True
IN_WORD = ~CLOSES
IN_WORD[list(b" \t")] = False
# Phrases and word pairs that a task counts before it passes them on.
HELD_PHRASES = 400_000
HELD_PAIRS = 4_000_000
# Size of the bit table of frequent pairs. It is the same for any corpus; in a table that fills up,
# more rare pairs look frequent and are counted in vain.
PAIR_BITS = 1 << 26
# Shares of a language's phrases that are ranked apart before the last ranking.
RANK_SHARES = 32


def _first(phrase: str | Column, words: int) -> Column:
    return F.substring_index(phrase, " ", words)


def _last(phrase: str | Column, words: int) -> Column:
    return F.substring_index(phrase, " ", -words)


def _pairs(buf: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end, row and pair hash of each word; the hash is 0 at the last word of a piece."""
    begin, end, counts = word_spans(buf, starts, IN_WORD)
    row = np.repeat(np.arange(len(counts)), counts)
    pair = np.zeros(len(begin), np.uint64)
    if len(begin) > 1:
        closed = np.concatenate([[0], np.cumsum(CLOSES[buf])])
        together = (row[1:] == row[:-1]) & (closed[begin[1:]] == closed[end[:-1]])
        h = word_hashes(buf, begin, end)
        pair[:-1] = np.where(together, mix(h[:-1] * np.uint64(3) + h[1:]) | np.uint64(1), np.uint64(0))
    return begin, end, row, pair


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def flush():
        pairs = np.sort(np.concatenate(held))
        first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
        return pa.RecordBatch.from_arrays([pa.array(pairs[first].view(np.int64)),
                                           pa.array(np.diff(np.append(first, len(pairs))))], names=["pair", "n"])

    for batch in batches:
        buf, starts = column_bytes(batch.column("text"))
        for a, b in row_slices(starts):
            pair = _pairs(buf[starts[a]:starts[b]], starts[a:b + 1] - starts[a])[3]
            held.append(pair[pair > 0])
            size += len(held[-1])
            if size > HELD_PAIRS:
                yield flush()
                held, size = [], 0
    if size:
        yield flush()


def _frequent_pairs(texts: DataFrame, min_count: int) -> np.ndarray:
    """Bit table with a bit for each pair of words that stands together ``min_count`` times, and maybe others."""
    place = F.shiftrightunsigned("pair", 1) % PAIR_BITS
    rows = texts.select("text").mapInArrow(_pair_counts, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")) \
        .where(F.col("n") >= min_count).select(F.shiftright(place, 3).cast("int").alias("byte"), (place % 8).alias("bit")) \
        .groupBy("byte").agg(F.bit_or(F.expr("cast(shiftleft(1, cast(bit as int)) as smallint)")).alias("bits")).toArrow()
    bits = np.zeros(PAIR_BITS // 8, np.uint8)
    bits[rows["byte"].to_numpy()] = rows["bits"].to_numpy()
    return bits


def _phrase_counter(bits: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Partial counts of the longest phrase at each word that has only frequent pairs."""
    def longest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}

        def flush():
            for lang, found in counts.items():
                phrases = pc.replace_substring_regex(pa.array(list(found), pa.binary()).cast(pa.string()), WIDE_BLANKS, " ")
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), phrases,
                                                  pa.array(list(found.values()), pa.int64())], names=["lang", "phrase", "n"])
            counts.clear()

        for batch in batches:
            langs = batch.column("lang")
            for lang in langs.unique():
                buf, starts = column_bytes(batch.column("text").filter(pc.equal(langs, lang)))
                found = counts.setdefault(lang.as_py(), Counter())
                for a, b in row_slices(starts):
                    # Bytes lower-case A-Z alone.
                    low = buf[starts[a]:starts[b]].tobytes().lower()
                    begin, end, _, pair = _pairs(np.frombuffer(low, np.uint8), starts[a:b + 1] - starts[a])
                    place = (pair >> np.uint64(1)) % np.uint64(PAIR_BITS)
                    on = np.append((pair > 0) & (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0),
                                   np.zeros(LONGEST, bool))
                    more, unbroken = np.zeros(len(begin), np.int64), np.ones(len(begin), bool)
                    for words in range(LONGEST - 1):
                        unbroken &= on[words:words + len(begin)]
                        more += unbroken
                    last = end[np.arange(len(begin)) + more]
                    for at in range(0, len(begin), HELD_PHRASES):
                        part = slice(at, at + HELD_PHRASES)
                        found.update([low[x:y] for x, y in zip(begin[part].tolist(), last[part].tolist())])
                    if sum(map(len, counts.values())) > HELD_PHRASES:
                        yield from flush()
                        found = counts.setdefault(lang.as_py(), Counter())
        yield from flush()
    return longest


def phrase_counts(docs: DataFrame, min_count: int = 30, text: str = "text", lang: str = "lang") -> DataFrame:
    """Occurrences of phrases of one to four words per language: (lang, phrase, words, n).

    Holds each phrase that occurs ``min_count`` times or more, and per language a row with
    0 words and no phrase for the number of all words. A null text counts as empty, a null
    language as ``und``.

    No frequent phrase holds a rare pair of words, so pieces also end between the words of one.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text")) \
        .where(F.col("text").isNotNull())
    longest = texts.mapInArrow(_phrase_counter(_frequent_pairs(texts, min_count)), "lang string, phrase string, n bigint")
    # Declared free of nulls, since checks for them would tell apart what the levels below share.
    level = stored(longest.groupBy("lang", "phrase").agg(F.sum("n").alias("n")), "longest-phrases").select(
        F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("phrase", F.lit("")).alias("phrase"),
        F.coalesce("n", F.lit(0)).alias("n"))
    found = None
    for words in range(LONGEST, 0, -1):
        # Edges and nodes fold into their first words; shorter phrases are ends of pieces and stay.
        if words < LONGEST:
            level = level.groupBy("lang", _first("phrase", words).alias("phrase")).agg(F.sum("n").alias("n"))
        full = F.lit(True) if words == 1 else _first("phrase", words - 1) != F.col("phrase")
        # One product rather than two conditions: one on the phrase alone would move below the
        # shuffle, which the levels then could not share.
        part = level.where(F.col("n") * full.cast("int") >= min_count).select("lang", "phrase", F.lit(words).alias("words"), "n")
        found = part if found is None else found.unionByName(part)
    total = level.groupBy("lang").agg(F.sum("n").alias("n"))
    return found.unionByName(total.select("lang", F.lit(None).cast("string").alias("phrase"),
                                          F.lit(0).alias("words"), "n"))


def fixed_phrases(counts: DataFrame) -> DataFrame:
    """Compact unbranched runs of edges into paths: (lang, phrase, words, n), of four words or more.

    An edge runs on into the next one if every occurrence of the node between them comes from
    the one and goes into the other, so that all three counts are equal. Such runs have a first
    edge, since each piece of text has one. Edges find it by pointer doubling: each round
    doubles the stretch that a pointer spans, so a run of 1,000 words takes ten rounds.
    """
    edges = counts.where(F.col("words") == LONGEST).select("lang", "phrase", "n")
    nodes = counts.where(F.col("words") == LONGEST - 1).select("lang", F.col("phrase").alias("node"), "n")
    into = edges.select("lang", _last("phrase", LONGEST - 1).alias("node"), "n", F.col("phrase").alias("before"))
    out_of = edges.select("lang", _first("phrase", LONGEST - 1).alias("node"), "n", "phrase")
    links = nodes.join(into, ["lang", "node", "n"]).join(out_of, ["lang", "node", "n"]).select("lang", "phrase", "before")
    # steps: edges between this one and the edge its pointer names; a pointer to nothing has arrived.
    state = stored(edges.join(links, ["lang", "phrase"], "left").select(
        "lang", "phrase", "n", F.coalesce("before", "phrase").alias("head"),
        F.col("before").isNotNull().cast("bigint").alias("steps"), F.col("before").isNull().alias("arrived")), "phrase-runs")
    while not state.where(~F.col("arrived")).isEmpty():
        ahead = state.select("lang", F.col("phrase").alias("head"), F.col("head").alias("_head"),
                             F.col("steps").alias("_steps"), F.col("arrived").alias("_arrived"))
        moving = state.where(~F.col("arrived")).join(ahead, ["lang", "head"]).select(
            "lang", "phrase", "n", F.col("_head").alias("head"), (F.col("steps") + F.col("_steps")).alias("steps"),
            F.col("_arrived").alias("arrived"))
        state = stored(state.where("arrived").unionByName(moving), "phrase-runs")
    tail = F.sort_array(F.collect_list(F.struct("steps", _last("phrase", 1).alias("word"))))
    run = state.groupBy("lang", "head", "n").agg(tail.alias("tail"))
    words = F.concat(F.split(_first("head", LONGEST - 1), " "), F.col("tail.word"))
    return run.select("lang", F.array_join(words, " ").alias("phrase"), F.size(words).alias("words"), "n")


def _inside(phrases: DataFrame, length: int) -> DataFrame:
    """Every run of ``length`` words in the phrases that are longer than that."""
    run = rf"(?=([^ ]++(?: [^ ]++){{{length - 1}}}))[^ ]++"
    return phrases.where(F.col("words") > length).select(
        "lang", F.explode(F.regexp_extract_all("phrase", F.lit(run), F.lit(1))).alias("phrase"), "n")


def mine_phrases(docs: DataFrame, min_count: int = 30, cover_pct: int = 80, top: int = 2000,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of two to four words per language whose words stand together most firmly.

    A phrase of ``a`` occurrences is cut after each of its words; a cut into parts that occur
    ``l`` and ``r`` times scores floor(2,000,000 a / (l + r)), and the weakest cut counts (the
    first of equal ones). Phrases below ``min_count`` don't count, nor do those that stand
    inside a longer phrase with at least ``cover_pct`` percent of their occurrences.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score. Equal scores
    rank by occurrences, then by phrase. A null text counts as empty and a null language as
    ``und``; languages without such phrases, and empty tables, have no rows.
    """
    counts = stored(phrase_counts(docs, min_count, text, lang), "phrase-counts")
    paths = fixed_phrases(counts)
    triples = counts.where(F.col("words") == 3).select("lang", "phrase", "words", "n")
    longer = _inside(paths, 3).unionByName(_inside(paths.unionByName(triples), 2)) \
        .groupBy("lang", "phrase").agg(F.max("n").alias("_longer"))
    found = counts.where(F.col("words") > 1).join(longer, ["lang", "phrase"], "left") \
        .where(F.col("_longer").isNull() | (F.col("_longer") * 100 < F.col("n") * cover_pct))
    cuts = found.select("lang", "phrase", F.col("n").alias("a"), F.col("words"),
                        F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")) \
        .withColumns({"left": F.expr("substring_index(phrase, ' ', k)"),
                      "right": F.expr("substring_index(phrase, ' ', k - words)")})
    parts = counts.where(F.col("words").between(1, 3))
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"]) \
        .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    # Decimals hold products beyond 64 bits.
    score = F.expr("(cast(a as decimal(19, 0)) * 2000000) div (cast(l as decimal(19, 0)) + r)")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # Only the best of each share go on, so the last ranking reads at most RANK_SHARES * top rows of a language.
    share = F.pmod(F.xxhash64("phrase"), F.lit(RANK_SHARES))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    best = weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score") \
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order))) \
        .where(F.col("rank") <= top).drop("rank")
    place = Window.partitionBy("lang").orderBy(*order)
    ranked = best \
        .withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= top)
    total = counts.where(F.col("words") == 0).select("lang", "n")
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase",
                                             "a", "l", "r", "n", "score")


def set_phrases(spark, data_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of each language in the documents of a data folder."""
    return mine_phrases(table(spark, data_dir, "documents"))
