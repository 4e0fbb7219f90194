"""License notices in texts: diagonal voting proposes them, an alignment of words verifies them.

Every pair of consecutive words of a text is looked up among the pairs of the templates. A
match at word p of the text and word q of a template votes for the diagonal p - q, the place
where the whole template would begin. A phrase stands where all its pairs vote for one
diagonal. A notice needs few votes to be proposed: those of its license's name, or two if it
names none. Then its words are aligned with those of the text around the diagonal. It counts
if few words were changed, added or left out, and none of them in the license's name: the
"GNU Lesser General Public License" is not the "GNU General Public License".

A text lies in one task, so nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from bazaar.llm.storage import table
from bazaar.llm.texts import column_bytes, row_slices, word_grams, word_hashes, word_spans
from bazaar.session import ship_package

# Phrases that name a license wherever their words stand consecutively.
PHRASES = (("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc"))
# Notices that are also recognised with small changes, but for the words in brackets.
NOTICES = (
    ("apache-2", "licensed under the [apache license] version [2 0]"),
    ("apache-2", "licensed under the [apache software license] version [2 0]"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met"),
    ("cc-by", "licensed under a [creative commons attribution 4 0] international license"),
    ("cc-by-nc", "licensed under [cc by nc] 4 0"),
    ("gpl-3", "licensed under the [gnu general public license] [version 3]"),
    ("gpl-3", "under the terms of the [gnu general public license] as published by the free software foundation "
              "either [version 3] of the license"),
    ("mit", "released under the [mit license]"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("mpl-2", "subject to the terms of the [mozilla public license] v [2 0]"),
)
# A notice may differ by one word in so many, and by two if it is short.
WORDS_PER_EDIT = 4
FEWEST_EDITS = 2
# Cost of an edit inside a license's name.
NEVER = 1000


def _hashes(text: str) -> np.ndarray:
    buf, starts = column_bytes(pa.array([text]))
    begin, end, _ = word_spans(buf, starts)
    return word_hashes(buf, begin, end)


class Template:
    """Words of a phrase or notice, the price of changing them, and the votes that propose it."""

    def __init__(self, text: str, is_phrase: bool):
        pieces = [(part.startswith("["), _hashes(part)) for part in re.findall(r"\[[^]]*\]|[^[]+", text)]
        pieces = [(named, part) for named, part in pieces if len(part)]
        self.words = np.concatenate([part for _, part in pieces])
        n = len(self.words)
        self.edits = max(FEWEST_EDITS, n // WORDS_PER_EDIT)
        # change[i]: replace or leave out word i; add[i]: put words between i and i + 1.
        self.change = np.concatenate([np.full(len(part), NEVER if named else 1) for named, part in pieces])
        self.add = np.concatenate([np.append(np.full(len(part) - 1, NEVER if named else 1), 1) for named, part in pieces])
        self.pairs, self.places = word_grams(self.words, np.array([n]), 2)
        self.votes = n - 1 if is_phrase else min(2, n - 1)
        at = 0
        for named, part in pieces:
            if named and len(part) > 1 and not is_phrase:
                mine = (self.places >= at) & (self.places < at + len(part) - 1)
                self.pairs, self.places, self.votes = self.pairs[mine], self.places[mine], len(part) - 1
                break
            at += len(part)

    def distance(self, windows: np.ndarray) -> np.ndarray:
        """Fewest edits that make the template from consecutive words of each window."""
        steps = np.arange(windows.shape[1] + 1)
        cost = np.zeros((len(windows), len(steps)), np.int64)
        for word, change, add in zip(self.words, self.change, self.add, strict=True):
            following = cost + change
            np.minimum(following[:, 1:], cost[:, :-1] + np.where(windows == word, 0, change), out=following[:, 1:])
            cost = np.minimum.accumulate(following - add * steps, axis=1) + add * steps
        return cost.min(axis=1)


class Matcher:
    """All templates with an index of their word pairs."""

    def __init__(self, phrases: tuple, notices: tuple):
        self.names = [name for name, _ in (*phrases, *notices)]
        self.n_phrases = len(phrases)
        self.templates = [Template(text, i < len(phrases)) for i, (_, text) in enumerate((*phrases, *notices))]
        pairs = np.concatenate([t.pairs for t in self.templates])
        order = np.argsort(pairs, kind="stable")
        self.pairs = pairs[order]
        self.owner = np.repeat(np.arange(len(self.templates)), [len(t.pairs) for t in self.templates])[order]
        self.place = np.concatenate([t.places for t in self.templates])[order]

    def proposals(self, hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, template and diagonal (counted from the row's first word) with enough votes."""
        pairs, at = word_grams(hashes, counts, 2)
        low = np.searchsorted(self.pairs, pairs)
        hit = np.flatnonzero(self.pairs[np.minimum(low, len(self.pairs) - 1)] == pairs)
        low, at = low[hit], at[hit]
        n = np.searchsorted(self.pairs, pairs[hit], "right") - low
        entry = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        at = np.repeat(at, n)
        row = np.searchsorted(np.cumsum(counts), at, "right")
        diagonal = at - (np.cumsum(counts) - counts)[row] - self.place[entry]
        votes = np.stack([row, self.owner[entry], diagonal], axis=1)
        votes = votes[np.lexsort(votes.T[::-1])]
        first = np.flatnonzero(np.any(np.diff(votes, axis=0, prepend=-NEVER) != 0, axis=1)) if len(votes) else np.zeros(0, int)
        needed = np.array([t.votes for t in self.templates])
        row, owner, diagonal = votes[first[np.diff(np.append(first, len(votes))) >= needed[votes[first, 1]]]].T
        return row, owner, diagonal

    def scan(self, hashes: np.ndarray, counts: np.ndarray) -> list[tuple]:
        """n_base, first_word, last_word, base_labels, labels and score of each row."""
        n = len(counts)
        n_base, first, last = np.zeros(n, np.int64), [None] * n, [None] * n
        base, found, score = [set() for _ in range(n)], [set() for _ in range(n)], np.zeros(n)
        row, owner, diagonal = self.proposals(hashes, counts)
        begin = np.cumsum(counts) - counts
        for k in np.flatnonzero(owner < self.n_phrases):
            r, p = int(row[k]), int(diagonal[k])
            n_base[r] += 1
            first[r] = p if first[r] is None else min(first[r], p)
            last[r] = p if last[r] is None else max(last[r], p)
            base[r].add(self.names[owner[k]])
            score[r] = 1
        for i in range(self.n_phrases, len(self.templates)):
            template, mine = self.templates[i], np.flatnonzero(owner == i)
            width = len(template.words) + 2 * template.edits
            for part in np.array_split(mine, len(mine) // 10_000 + 1):
                place = diagonal[part, None] - template.edits + np.arange(width)
                inside = (place >= 0) & (place < counts[row[part], None])
                # Words beyond the text are zero, which is the hash of none.
                windows = np.where(inside, hashes[np.where(inside, begin[row[part], None] + place, 0)], np.uint64(0))
                edits = template.distance(windows)
                np.maximum.at(score, row[part], np.maximum(1 - edits / len(template.words), 0))
                for r in np.unique(row[part[edits <= template.edits]]):
                    found[r].add(self.names[i])
        return [(int(n_base[r]), first[r], last[r], ",".join(sorted(base[r])), ",".join(sorted(base[r] | found[r])),
                 float(score[r])) for r in range(n)]


def scan_licenses(docs: DataFrame, phrases: tuple = PHRASES, notices: tuple = NOTICES) -> DataFrame:
    """One row per document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    ``n_base`` counts the places where a phrase stands word for word; the first and last of
    them start at ``first_word`` and ``last_word``, counted from 0. ``labels`` adds the
    notices found with small changes. ``score`` is 1 for an exact phrase or notice, else the
    share of words that the best proposed notice has unchanged, and 0 without one. Phrases
    and notices have at least two words. Null texts have no words; repeated rows and missing
    ids return as they are.
    """
    ship_package(docs.sparkSession)
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64()]
    names = ["n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(phrases, notices)
        for batch in batches:
            buf, starts = column_bytes(batch.column(1))
            for low, high in row_slices(starts):
                part = buf[starts[low]:starts[high]]
                begin, end, counts = word_spans(part, starts[low:high + 1] - starts[low])
                rows = matcher.scan(word_hashes(part, begin, end), counts)
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array(counts, pa.int64()), *columns],
                    ["doc_id", "n_words", *names])

    return docs.select("doc_id", "text").mapInArrow(
        task, "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
              "base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents of a data folder."""
    return scan_licenses(table(spark, data_dir, "documents"))
