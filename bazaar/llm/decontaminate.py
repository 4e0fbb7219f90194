"""Benchmark decontamination with an FM-index per shard of training text.

A shard is a few megabytes of whole documents. Its words become symbols: a number for each
word that occurs in the benchmark, and one separator for any run of other words and for
every document end. The shard's index is the Burrows-Wheeler transform of that sequence in
a wavelet matrix. All benchmark windows are then searched backwards at once, word by word,
with two rank queries per window and step; windows that no longer occur drop out. Suffix
positions give the places of the rest, and overlapping places merge into removal spans.

Windows have at most ten words, so suffixes are sorted by their first twelve symbols only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.storage import table
from bazaar.llm.texts import column_bytes, row_slices, word_hashes, word_spans
from bazaar.session import ship_package

WINDOW_WORDS = 10
SHARD_BYTES = 4 << 20
# The benchmark goes to every task; beyond this many bytes of text it must come in parts.
MOST_BENCHMARK_BYTES = 64 << 20


class Phrases:
    """Windows of benchmark items as symbols, and the items that hold each window."""

    def __init__(self, ids: list, texts: pa.Array, window: int = WINDOW_WORDS):
        buf, starts = column_bytes(texts)
        begin, end, counts = word_spans(buf, starts)
        self.vocabulary, symbols = np.unique(word_hashes(buf, begin, end), return_inverse=True)
        symbols = symbols + 1
        first = np.concatenate([[0], np.cumsum(counts)])
        owners: dict[tuple[int, ...], set] = {}
        for item, low, high in zip(ids, first[:-1], first[1:], strict=True):
            words = symbols[low:high].tolist()
            for i in range(max(len(words) - window, 0) + 1 if words else 0):
                owners.setdefault(tuple(words[i:i + window]), set()).add(item)
        self.windows = np.zeros((len(owners), window), np.int64)
        self.lengths = np.array([len(w) for w in owners], np.int64)
        for row, words in zip(self.windows, owners, strict=True):
            row[window - len(words):] = words
        self.items = list(owners.values())


class Index:
    """FM-index of a symbol sequence (0 separates, ``bits`` wide) for patterns of up to 11 symbols."""

    def __init__(self, text: np.ndarray, bits: int):
        n = len(text)
        padded = np.concatenate([text, np.zeros(12, np.int64)])
        rank = text
        if 4 * bits <= 63:
            four = ((padded[:n + 8] << 3 * bits) | (padded[1:n + 9] << 2 * bits) | (padded[2:n + 10] << bits)
                    | padded[3:n + 11])
            rank = np.unique(four, return_inverse=True)[1]
        else:
            rank = padded[:n + 8]
            for step in (1, 2):
                shifted = np.concatenate([rank[step:], np.zeros(step, np.int64)])
                rank = np.unique((rank << 31) | shifted, return_inverse=True)[1]
        wide = max(int(rank.max()).bit_length(), 1) if n else 1
        if 3 * wide <= 63:
            key = (rank[:n] << 2 * wide) | (rank[4:n + 4] << wide) | rank[8:n + 8]
            self.suffixes = np.argsort(key)
        else:
            self.suffixes = np.lexsort((rank[8:n + 8], rank[4:n + 4], rank[:n]))
        before = padded[self.suffixes - 1]
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=1 << bits))])
        self.levels = []
        for level in range(bits - 1, -1, -1):
            zero = (before >> level) & 1 == 0
            zeros = np.concatenate([[0], np.cumsum(zero, dtype=np.int32)])
            self.levels.append((level, zeros))
            before = np.concatenate([before[zero], before[~zero]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol stands before the given end of the transform."""
        low = np.zeros_like(end)
        for level, zeros in self.levels:
            one = (symbol >> level) & 1 == 1
            low_zeros, end_zeros = zeros[low], zeros[end]
            low = np.where(one, zeros[-1] + low - low_zeros, low_zeros)
            end = np.where(one, zeros[-1] + end - end_zeros, end_zeros)
        return end - low

    def find(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows that occur, with their range of suffixes; 0 at a window's start is no word."""
        alive = np.arange(len(windows))
        low, high = np.zeros(len(windows), np.int64), np.full(len(windows), len(self.suffixes))
        for step in range(windows.shape[1] - 1, -1, -1):
            symbol = windows[alive, step]
            new_low = np.where(symbol > 0, self.smaller[symbol] + self.rank(symbol, low), low)
            new_high = np.where(symbol > 0, self.smaller[symbol] + self.rank(symbol, high), high)
            keep = new_high > new_low
            alive, low, high = alive[keep], new_low[keep], new_high[keep]
        return alive, low, high


def shard_hits(buf: np.ndarray, starts: np.ndarray, phrases: Phrases) -> tuple:
    """Words of each row, begin and end bytes of all words, which are hit, and each row's items."""
    begin, end, counts = word_spans(buf, starts)
    first = np.concatenate([[0], np.cumsum(counts)])
    items: dict[int, set] = {}
    hit = np.zeros(len(begin) + 1, np.int64)
    if len(begin) and len(phrases.vocabulary):
        hashes = word_hashes(buf, begin, end)
        place = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1)
        symbols = np.where(phrases.vocabulary[place] == hashes, place + 1, 0)
        # Known words with a separator before each row and in place of each run of other words.
        opens = np.zeros(len(begin), bool)
        opens[first[:-1][counts > 0]] = True
        known = np.flatnonzero(symbols)
        gap = np.diff(known, prepend=-2) != 1
        gap |= opens[known]
        at = np.arange(len(known)) + np.cumsum(gap)
        text = np.zeros(len(known) + int(gap.sum()) + 1, np.int64)
        text[at] = symbols[known]
        word_at = np.zeros(len(text), np.int64)
        word_at[at] = known
        index = Index(text, int(len(phrases.vocabulary)).bit_length())
        for window, low, high in zip(*(x.tolist() for x in index.find(phrases.windows)), strict=True):
            words = word_at[index.suffixes[low:high]]
            np.add.at(hit, words, 1)
            np.add.at(hit, words + phrases.lengths[window], -1)
            for row in np.unique(np.searchsorted(first, words, "right") - 1).tolist():
                items.setdefault(row, set()).update(phrases.items[window])
    return counts, first, begin, end, np.cumsum(hit[:-1]) > 0, items


def _spans(hit: np.ndarray, begin: np.ndarray, end: np.ndarray, origin: int) -> list[dict]:
    """Merged runs of hit words as byte ranges of the row that starts at ``origin``."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    return [{"start": int(begin[a]) - origin, "end": int(end[b - 1]) - origin}
            for a, b in zip(edges[::2], edges[1::2], strict=True)]


def shared_phrases(benchmark: DataFrame, window: int = WINDOW_WORDS) -> Broadcast:
    """The benchmark's windows, sent to all executors once its size is known to be small enough."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MOST_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; search it in parts of {MOST_BENCHMARK_BYTES}")
    ship_package(benchmark.sparkSession)
    rows = benchmark.select("item_id", "text").collect()
    phrases = Phrases([r[0] for r in rows], pa.array([r[1] for r in rows], pa.string()), window)
    return benchmark.sparkSession.sparkContext.broadcast(phrases)


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated, spans.

    A word is hit if it lies in an occurrence of ``window`` consecutive words of an item, or
    of a shorter item's words. ``spans`` are the byte ranges of runs of hit words. Null texts
    have no words; items without words match nothing; repeated items count once by item_id,
    and an item without an id marks words but is not counted. All documents return, repeated
    rows and missing ids too; other columns are not read. ``window`` is at most 11.
    """
    shared = shared_phrases(benchmark, window)
    nothing = hashlib.sha256(b"").hexdigest()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buf, starts = column_bytes(batch.column(1))
            for low, high in row_slices(starts, SHARD_BYTES):
                edges = starts[low:high + 1] - starts[low]
                counts, first, begin, end, hit, items = shard_hits(buf[starts[low]:starts[high]], edges, shared.value)
                total = np.concatenate([[0], np.cumsum(hit)])
                n_hit = total[first[1:]] - total[first[:-1]]
                names = {r: sorted(str(i) for i in found if i is not None) for r, found in items.items()}
                digests = [nothing] * (high - low)
                spans: list[list] = [[] for _ in digests]
                for r, found in names.items():
                    digests[r] = hashlib.sha256(",".join(found).encode()).hexdigest()
                    a, b = first[r], first[r + 1]
                    spans[r] = _spans(hit[a:b], begin[a:b], end[a:b], int(edges[r]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array(counts, pa.int64()), pa.array(n_hit, pa.int64()),
                     pa.array([len(names.get(r, ())) for r in range(high - low)], pa.int64()), pa.array(digests),
                     pa.array(n_hit > 0), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                    ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        task, "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
              "contaminated boolean, spans array<struct<start: bigint, end: bigint>>")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the documents that hold a window of the benchmark, all columns unchanged."""
    shared = shared_phrases(benchmark, window)
    place = docs.columns.index("text")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buf, starts = column_bytes(batch.column(place))
            for low, high in row_slices(starts, SHARD_BYTES):
                edges = starts[low:high + 1] - starts[low]
                *_, items = shard_hits(buf[starts[low]:starts[high]], edges, shared.value)
                clean = np.ones(high - low, bool)
                clean[list(items)] = False
                yield batch.slice(low, high - low).filter(pa.array(clean))

    return docs.mapInArrow(task, docs.schema)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents of a data folder."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
