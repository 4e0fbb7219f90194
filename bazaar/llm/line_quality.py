"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What speaks for either are simple shares of its bytes (capitals,
marks, digits, spaces, marks that stand alone), of words that repeat the word before, its
length, and the same of the lines around it; a transition score ties neighbouring labels together. Forward and backward
passes give each line's probability of being good, and their mean, weighted by line length,
is the document's score.

What a line says counts for more the longer it is. Only documents are labelled, so training
takes a document's label for each of its lines, and a last curve maps the mean to how often
such documents are good.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from bazaar.llm.storage import free_name, table
from bazaar.llm.texts import column_bytes, row_slices, word_hashes, word_spans
from bazaar.session import ship_package

# The model is fitted on at most about this many labelled documents, drawn by a hash of the id.
TRAINING_DOCUMENTS = 4000
STEPS = 150
RATE = 0.15
DECAY = 1e-3

_KIND = np.zeros((4, 256), bool)
_KIND[0, 0x41:0x5B] = True
_KIND[1, [b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = True
_KIND[2, 0x30:0x3A] = True
_KIND[3, [0x09, 0x0D, 0x20]] = True
OWN = 2 * 6 + 1
FEATURES = 1 + 3 * OWN


def _line_shares(buf: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each line by itself, line lengths and lines per row."""
    ends = np.flatnonzero(buf == 0x0A)
    # A row's lines begin at its start and after each line break; an empty row is one empty line.
    begin = np.sort(np.concatenate([starts[:-1], ends + 1]))
    per_row = np.diff(np.searchsorted(ends, starts)) + 1
    stop = np.append(begin[1:], starts[-1])
    length = np.maximum(stop - begin, 0)
    shares = np.zeros((len(begin), 6))
    kinds = [kind[buf] for kind in _KIND]
    alone = kinds[1].copy()
    alone[1:] &= kinds[3][:-1]
    alone[:-1] &= kinds[3][1:]
    for k, found in enumerate([*kinds, alone]):
        total = np.concatenate([[0], np.cumsum(found, dtype=np.int64)])
        shares[:, k] = total[stop] - total[begin]
    shares[:, :5] /= np.maximum(length, 1)[:, None]
    first, last, _ = word_spans(buf, starts)
    if len(first):
        hashes = word_hashes(buf, first, last)
        line = np.searchsorted(begin, first, "right") - 1
        same = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])])
        words = np.bincount(line, minlength=len(begin))
        shares[:, 5] = np.bincount(line, same, len(begin)) / np.maximum(words, 1)
    # Roots tell small shares apart, which matter more than the same step between large ones.
    return np.column_stack([shares, np.sqrt(shares), np.log1p(length) / 8]), length, per_row


def line_features(buf: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features (constant, own, line before, line after), length of each line, lines per row.

    All features grow with the logarithm of the line's length.
    """
    own, length, per_row = _line_shares(buf, starts)
    first = np.cumsum(per_row) - per_row
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first], after[first + per_row - 1] = own[first], own[first + per_row - 1]
    features = np.column_stack([np.ones(len(own)), own, before, after])
    return features * np.log1p(np.maximum(length, 1) / 30)[:, None], length, per_row


def marginals(odds: np.ndarray, per_row: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and the expected number of each label pair.

    ``odds`` are the lines' log odds for good, ``links`` the 2x2 scores of neighbouring labels.
    All rows advance together, longest first, one line per step.
    """
    good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    seen = np.column_stack([1 - good, good])
    move = np.exp(links - links.max())
    order = np.argsort(-per_row, kind="stable")
    first, longest = (np.cumsum(per_row) - per_row)[order], per_row[order]
    active = np.searchsorted(-longest, -np.arange(longest[0] if len(longest) else 0), "left")
    forward, backward = seen.copy(), np.full_like(seen, 0.5)
    for t in range(1, len(active)):
        at = first[:active[t]] + t
        a = (forward[at - 1] @ move) * seen[at]
        forward[at] = a / a.sum(axis=1, keepdims=True)
    for t in range(len(active) - 1, 0, -1):
        at = first[:active[t]] + t
        b = (seen[at] * backward[at]) @ move.T
        backward[at - 1] = b / b.sum(axis=1, keepdims=True)
    both = forward * backward
    inner = np.ones(len(odds), bool)
    inner[first] = False
    at = np.flatnonzero(inner)
    pairs = forward[at - 1][:, :, None] * move[None] * (seen[at] * backward[at])[:, None, :]
    return both[:, 1] / both.sum(axis=1), (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


class Model(NamedTuple):
    weights: np.ndarray
    links: np.ndarray
    curve: np.ndarray


def _ascend(slope_at: Callable, size: int) -> np.ndarray:
    """Parameters with the highest likelihood, by gradient ascent with adaptive steps."""
    params, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, STEPS + 1):
        slope = slope_at(params) - DECAY * params
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        params = params + RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return params


def mean_quality(odds: np.ndarray, length: np.ndarray, per_row: np.ndarray, links: np.ndarray) -> np.ndarray:
    """Mean probability of each row's lines to be good, weighted by their length."""
    good, _ = marginals(odds, per_row, links)
    first, weight = np.cumsum(per_row) - per_row, np.maximum(length, 1)
    return np.add.reduceat(good * weight, first) / np.add.reduceat(weight, first)


def bend(score: np.ndarray, curve: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(curve[0] + curve[1] * (2 * score - 1))))


def fit(features: np.ndarray, length: np.ndarray, per_row: np.ndarray, labels: np.ndarray) -> Model:
    """The model for documents with the given lines and labels."""
    truth = np.repeat(labels, per_row)
    inner = np.ones(len(truth), bool)
    inner[np.cumsum(per_row) - per_row] = False
    inner = np.flatnonzero(inner)

    seen = np.bincount(2 * truth[inner - 1] + truth[inner], minlength=4)

    def slope(params: np.ndarray) -> np.ndarray:
        good, pairs = marginals(features @ params[:-4], per_row, params[-4:].reshape(2, 2))
        return np.concatenate([features.T @ (truth - good), seen - pairs.ravel()]) / len(truth)

    params = _ascend(slope, features.shape[1] + 4)
    weights, links = params[:-4], params[-4:].reshape(2, 2)
    score = mean_quality(features @ weights, length, per_row, links)
    inputs = np.column_stack([np.ones(len(score)), 2 * score - 1])
    curve = _ascend(lambda c: inputs.T @ (labels - bend(score, c)) / len(labels), 2)
    return Model(weights, links, curve)


def train(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> Model:
    """Fit the model on at most ``documents`` labelled rows of ``docs``.

    ``labels`` has one quality for each doc_id; those with the smallest hash of the id are
    taken, and only their texts are read. Of several texts with one id the smallest counts.
    Without rows of both labels the model gives every line a half.
    """
    ship_package(docs.sparkSession)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buf, starts = column_bytes(batch.column(0))
            for low, high in row_slices(starts):
                values, length, per_row = line_features(buf[starts[low]:starts[high]], starts[low:high + 1] - starts[low])
                parts = np.split(np.column_stack([values, length]).astype(np.float32), np.cumsum(per_row)[:-1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(low, high - low), pa.array([p.tobytes() for p in parts], pa.binary())],
                    ["quality", "lines"])

    known = labels.where("quality IN (0, 1)").join(docs.select("doc_id"), "doc_id", "left_semi")
    ids = known.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    rows = (docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
            .groupBy("doc_id", "quality").agg(F.min("text").alias("text")).select("text", F.col("quality").cast("long"))
            .mapInArrow(task, "quality bigint, lines binary").toArrow())
    labels = rows.column("quality").to_numpy().astype(int)
    if len(set(labels.tolist())) < 2:
        return Model(np.zeros(FEATURES), np.zeros((2, 2)), np.zeros(2))
    parts = [np.frombuffer(x.as_buffer(), np.float32).reshape(-1, FEATURES + 1) for x in rows.column("lines")]
    # A fixed order of rows makes the sums, and so the model, the same in every run.
    order = sorted(range(len(parts)), key=lambda i: (labels[i], parts[i].tobytes()))
    parts = [parts[i] for i in order]
    lines = np.concatenate(parts).astype(float)
    return fit(lines[:, :-1], lines[:, -1], np.array([len(p) for p in parts]), labels[order])


def score_quality(docs: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """``docs`` with a column for the probability from 0 to 1 that the text is good.

    Scores depend on the text alone. Null and empty texts are one empty line. All columns
    and rows stay as they are; an existing column of that name is replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop(name)
    place = docs.columns.index("text")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buf, starts = column_bytes(batch.column(place))
            odds, length, per_row = [], [], []
            for low, high in row_slices(starts):
                x, n, rows = line_features(buf[starts[low]:starts[high]], starts[low:high + 1] - starts[low])
                odds.append(x @ model.weights)
                length.append(n)
                per_row.append(rows)
            if not odds:
                continue
            score = mean_quality(np.concatenate(odds), np.concatenate(length), np.concatenate(per_row), model.links)
            score = bend(score, model.curve)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)],
                                             [*batch.schema.names, name])

    schema = StructType([*docs.schema.fields, StructField(name, DoubleType())])
    return docs.mapInArrow(task, schema)


def keep_good(docs: DataFrame, model: Model) -> DataFrame:
    """The documents of ``docs`` that are more likely good than bad, all columns unchanged."""
    name = free_name(docs, "score")
    return score_quality(docs, model, name).where(F.col(name) >= 0.5).select(docs.columns)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a third, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train_on(docs: DataFrame, labels: DataFrame) -> Model:
    """The model from all labelled documents that are not held out."""
    known = labels.where(~held_out()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    return train(docs, known)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, held_out, score, predicted for all documents of a data folder."""
    docs = table(spark, data_dir, "documents")
    scored = score_quality(docs.select("doc_id", "text"), train_on(docs, table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
