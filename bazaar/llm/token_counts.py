"""Exact token counts at the prefixes of a text, by dynamic programming over its words.

White space always separates tokens in the tokenizers served here, so the count at a
prefix that ends after word i is the count after word i-1 plus the tokens of word i. One
pass returns these counts with their byte offsets for the whole text; any number of
questions ("how many tokens?", "where must the text be cut to hold 2,048?") are then
lookups in these two columns.

Words repeat, so each task encodes a word once with the tokenizer's library. Long words, as
in scripts without white space or in encoded data, also have prefixes that end inside them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.storage import table
from bazaar.llm.texts import column_bytes
from bazaar.session import ship_package

VOCABULARY = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
# Words remembered by one Python worker; when full, the memory starts anew.
WORDS_KEPT = 600_000
# Words with more tokens may be cut between two of them.
WHOLE_WORD = 16
# Tokens encoded again to count a prefix that ends inside a word.
TAIL = 8

_SPACE = np.zeros(256, bool)
_SPACE[0x09:0x0E] = _SPACE[0x20] = True


class PrefixCounter:
    """Token counts of text prefixes for one tokenizer file."""

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, int] = {}
        self._inside: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}

    def _count(self, words: list[bytes]) -> list[int]:
        texts = [w.decode("utf-8", "replace") for w in words]
        return [len(e.ids) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: set[bytes]) -> None:
        """Encode the words that are not yet known."""
        if len(self._known) > WORDS_KEPT:
            self._known.clear()
            self._inside.clear()
            new = list(words)
        else:
            new = list(words.difference(self._known))
        for i in range(0, len(new), 20_000):
            part = new[i:i + 20_000]
            counts = self._count(part)
            self._known.update(zip(part, counts, strict=True))
            self._inside.update((w, self._divide(w, n)) for w, n in zip(part, counts, strict=True) if n > WHOLE_WORD)

    def _divide(self, word: bytes, n_tokens: int) -> tuple[np.ndarray, np.ndarray]:
        """Prefixes of a long word that end with a token and a character: bytes and exact tokens.

        The last tokens of a prefix can differ from those of the whole word, so they are
        encoded again. If the first of them stays as it was, so do all before it.
        """
        whole = np.array([len(word)]), np.array([n_tokens])
        text = word.decode("utf-8", "replace")
        if text.encode() != word:
            return whole
        code = self._tokenizer.encode(text, add_special_tokens=False)
        ids, spans = code.ids, code.offsets
        # Tokens that begin a character, and the end of the text.
        opens = [0, *[k for k in range(1, len(ids)) if spans[k][0] >= spans[k - 1][1]], len(ids)]
        firsts, ends, tails = [], [], []
        for i in range(1, len(opens) - 1):
            first = opens[max(0, i - TAIL)]
            firsts.append(first)
            ends.append(spans[opens[i] - 1][1])
            tails.append(text[spans[first][0] if first else 0:ends[-1]])
        tokens = []
        for i in range(0, len(tails), 20_000):
            codes = self._tokenizer.encode_batch_fast(tails[i:i + 20_000], add_special_tokens=False)
            tokens += [f + len(c.ids) if not f or c.ids[:1] == [ids[f]] else -1
                       for f, c in zip(firsts[i:i + 20_000], codes, strict=True)]
        starts = np.append(np.flatnonzero((np.frombuffer(word, np.uint8) & 0xC0) != 0x80), len(word))
        tokens = np.array(tokens, np.int64)
        sure = tokens >= 0
        return (np.append(starts[np.array(ends, np.int64)][sure], whole[0]), np.append(tokens[sure], whole[1]))

    def prefixes(self, text: bytes, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Bytes and exact tokens of the prefixes of a text; its words must be learnt."""
        inside = ~_SPACE[np.frombuffer(text, np.uint8)]
        ends = np.flatnonzero(inside & np.append(~inside[1:], True)[:len(inside)]) + 1
        sizes = np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))
        tokens = np.cumsum(sizes)
        all_ends, all_tokens, done = [], [], 0
        for i in np.flatnonzero(sizes > WHOLE_WORD):
            more_ends, more_tokens = self._inside[words[i]]
            all_ends += [ends[done:i], ends[i] - len(words[i]) + more_ends]
            all_tokens += [tokens[done:i], tokens[i] - sizes[i] + more_tokens]
            done = i + 1
        return np.concatenate([*all_ends, ends[done:]]), np.concatenate([*all_tokens, tokens[done:]])


def cut_at(limit: int | Column) -> Column:
    """Bytes of the longest listed prefix with at most ``limit`` tokens, from the columns of ``count_tokens``."""
    limit = limit if isinstance(limit, Column) else F.lit(limit)
    fits = F.filter("prefix_bytes", lambda _, i: F.get("prefix_tokens", i) <= limit)
    return (F.when(F.col("n_tokens") <= limit, F.col("n_bytes"))
            .otherwise(F.coalesce(F.array_max(fits), F.lit(0)).cast("long")))


_counters: dict[str, PrefixCounter] = {}


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_tokens, over_limit, cut_bytes, prefix_bytes, prefix_tokens.

    ``n_tokens`` is what the tokenizer's library gives for the whole text, without added
    begin or end tokens; strings of special tokens inside a text count as the library
    reads them by default. ``prefix_bytes`` and ``prefix_tokens`` list the
    lengths of prefixes and their tokens, at the end of each word and, in words of more than
    ``WHOLE_WORD`` tokens, also between tokens; ``cut_at`` answers any other limit from them.
    ``cut_bytes`` is the longest of these prefixes with at most ``limit`` tokens. Null and empty texts have no tokens. Repeated rows and
    missing ids are kept, other columns are not read.
    """
    ship_package(docs.sparkSession)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counters.setdefault(tokenizer_path, None) or PrefixCounter(tokenizer_path)
        _counters[tokenizer_path] = counter
        for batch in batches:
            buf, starts = column_bytes(batch.column(1))
            sizes = np.diff(starts)
            for low in range(0, len(sizes), 500):
                part = [buf[starts[i]:starts[i + 1]].tobytes() for i in range(low, min(low + 500, len(sizes)))]
                split = [text.split() for text in part]
                counter.learn(set().union(*split))
                ends, tokens = zip(*map(counter.prefixes, part, split), strict=True)
                at = pa.array(np.cumsum([0, *map(len, ends)]), pa.int32())
                lists = [pa.ListArray.from_arrays(at, pa.array(np.concatenate(x), pa.int32())) for x in (ends, tokens)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, len(part)), pa.array(sizes[low:low + 500]),
                     pa.array([int(t[-1]) if len(t) else 0 for t in tokens], pa.int64()), *lists],
                    ["doc_id", "n_bytes", "n_tokens", "prefix_bytes", "prefix_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "text").mapInArrow(
        task, f"doc_id {kind}, n_bytes bigint, n_tokens bigint, prefix_bytes array<int>, prefix_tokens array<int>")
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"),
                          cut_at(limit).alias("cut_bytes"), "prefix_bytes", "prefix_tokens")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents of a data folder."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(table(spark, data_dir, "documents"), os.path.join(folder, VOCABULARY))
