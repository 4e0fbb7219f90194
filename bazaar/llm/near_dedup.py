"""Near-duplicate groups: ProbMinHash signatures, banding and exact verification.

A document is the set of its five-word shingles. Every shingle sends a Poisson process of
arrivals; each arrival falls into a random slot, and a slot keeps the shingle that arrived
first. Two documents agree in a slot with a probability that is the Jaccard similarity of
their sets. All shingles arrive at the same rate, however often they stand in a text, as the
verification counts each once too: a line that one text repeats must not hide its likeness.
A shingle stops as soon as its next arrival comes after the slowest slot, so long texts
need little more than one arrival per shingle.

Documents that agree in all slots of a band are candidates. They are not paired with each
other: every member of a bucket is compared with the bucket's first document. Members that
stay apart are then compared with further pivots of the bucket, until every member is
either in one group or has been compared with all members of other groups. Edits leave
shingles behind that few documents have. Pairs that share such rare shingles are found by them;
other pairs can only share common ones, which rules most of them out by numbers alone, as
sizes and signature sketches do. All that remain are compared by the exact Jaccard
similarity of their shingle sets. Groups are the connected components of the verified links.

Documents with equal shingle sets are one node from the start, so that thousands of copies
cost as much as one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.storage import free_name, stored, table
from bazaar.llm.texts import column_bytes, distinct, mix, row_slices, word_grams, word_hashes, word_spans
from bazaar.session import ship_package

SHINGLE_WORDS = 5
THRESHOLD = 0.8
SLOTS = 256
# Each band reads its own random choice of slots. At a similarity of 0.8 a pair agrees in at
# least one of 48 bands in all but about one of 1,000 cases; at 0.4 it seldom does.
BANDS = 48
BAND_SLOTS = 8
BAND_CHOICE = np.stack([np.random.default_rng(b).permutation(SLOTS)[:BAND_SLOTS] for b in range(BANDS)])
SLICE = 4 << 20
# 64-bit words of a sketch.
WORDS = 2 * SLOTS // 64
# Most pivots of a bucket that one further round compares with the members of other groups.
# Rows are dealt to these places by hash; whoever shares a place waits for the next round.
PIVOTS = 4096
# Most nodes that have a rare shingle.
RARE = 16

_EMPTY = np.uint64(2**64 - 1)
_HASH_BITS = np.uint64(48)
_LOW = np.uint64(2**48 - 1)


def shingles(buf: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row: row and 48-bit hash, sorted within a row.

    A text of one to four words is a single shingle.
    """
    begin, end, counts = word_spans(buf, starts)
    hashes = word_hashes(buf, begin, end)
    grams, at = word_grams(hashes, counts, SHINGLE_WORDS)
    row_of_word = np.repeat(np.arange(len(counts)), counts)
    rows = row_of_word[at]
    for k in range(1, SHINGLE_WORDS):
        few = np.flatnonzero(counts == k)
        if len(few):
            whole, _ = word_grams(hashes[np.repeat(counts == k, counts)], np.full(len(few), k), k)
            grams, rows = np.append(grams, whole), np.append(rows, few)
    # Row number and hash share one 64-bit value, so one plain sort orders both.
    values = distinct((rows.astype(np.uint64) << _HASH_BITS) | (grams >> np.uint64(16)))
    return (values >> _HASH_BITS).astype(np.int64), values & _LOW


def signatures(rows: np.ndarray, hashes: np.ndarray, n_rows: int, slots: int = SLOTS) -> np.ndarray:
    """ProbMinHash signature of each row: for every slot, the shingle that arrives first.

    A slot holds the arrival time in the upper and the shingle in the lower half, so that a
    minimum keeps both. Slots of rows without shingles stay empty.
    """
    table_ = np.full(n_rows * slots, _EMPTY, np.uint64)
    time = np.zeros(len(hashes), np.float32)
    state = hashes
    while len(rows):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        draw = ((state >> np.uint64(40)).astype(np.float32) + np.float32(0.5)) * np.float32(2**-24)
        time = time - np.log(draw)
        slot = rows * slots + (state & np.uint64(0xFFFF)).astype(np.int64) % slots
        np.minimum.at(table_, slot, (time.view(np.uint32).astype(np.uint64) << np.uint64(32))
                      | (hashes & np.uint64(0xFFFFFFFF)))
        slowest = table_.reshape(n_rows, slots).max(axis=1) >> np.uint64(32)
        alive = np.flatnonzero(time.view(np.uint32) < slowest[rows])
        rows, hashes, time, state = rows[alive], hashes[alive], time[alive], state[alive]
    return table_.reshape(n_rows, slots)


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id, set_key (digest of the shingle set, null without words), bands, shingles and sketch.

    The sketch has two bits of each signature slot.
    """
    ship_package(docs.sparkSession)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buf, starts = column_bytes(batch.column(1))
            for low, high in row_slices(starts, SLICE):
                n = high - low
                rows, hashes = shingles(buf[starts[low]:starts[high]], starts[low:high + 1] - starts[low])
                first = np.searchsorted(rows, np.arange(n + 1))
                slots = signatures(rows, hashes, n) & np.uint64(0xFFFFFFFF)
                place = np.arange(BAND_SLOTS, dtype=np.uint64) << np.uint64(32)
                bands = np.add.reduce(mix(slots[:, BAND_CHOICE] + place), axis=2)
                bands = mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                bits = (mix(slots) & np.uint64(3)).astype(np.uint8)
                sketch = np.packbits(np.stack([bits & 1, bits >> 1], axis=2).reshape(n, -1), axis=1).view(np.int64)
                total = np.zeros((len(hashes) + 1, 2), np.uint64)
                np.cumsum(np.stack([mix(hashes), mix(hashes + np.uint64(1 << 50))], axis=1), axis=0, out=total[1:])
                keys = np.ascontiguousarray(total[first[1:]] - total[first[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, n),
                     pa.array([keys[i].tobytes() if first[i + 1] > first[i] else None for i in range(n)], pa.binary()),
                     pa.ListArray.from_arrays(np.arange(0, (n + 1) * BANDS, BANDS, dtype=np.int32), bands.ravel()),
                     pa.array(np.diff(first)),
                     pa.ListArray.from_arrays(np.arange(0, (n + 1) * WORDS, WORDS, dtype=np.int32), sketch.ravel())],
                    ["doc_id", "set_key", "bands", "shingles", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(task, "doc_id bigint, set_key binary, bands array<bigint>, "
                                                           "shingles bigint, sketch array<bigint>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """node (the doc_id) and its shingle set: sorted 32-bit hashes as bytes."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buf, starts = column_bytes(batch.column(1))
            for low, high in row_slices(starts, SLICE):
                rows, hashes = shingles(buf[starts[low]:starts[high]], starts[low:high + 1] - starts[low])
                first = np.searchsorted(rows, np.arange(high - low + 1))
                short = (hashes >> np.uint64(16)).astype(np.uint32)
                sets = [short[first[i]:first[i + 1]].tobytes() for i in range(high - low)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), pa.array(sets, pa.binary())],
                                                 ["node", "shingle_set"])

    return docs.select("doc_id", "text").mapInArrow(task, "node bigint, shingle_set binary")


def verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) of nodes whose shingle sets have at least the given Jaccard similarity."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x = np.frombuffer(x.as_buffer(), np.uint32)
                y = np.frombuffer(y.as_buffer(), np.uint32)
                if min(len(x), len(y)) < threshold * max(len(x), len(y)):
                    keep.append(False)
                    continue
                both = np.sort(np.concatenate([x, y]))
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(shared >= threshold * (len(both) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("node").alias("a"), F.col("shingle_set").alias("set_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingle_set").alias("set_b"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "set_a", "set_b")
            .mapInArrow(task, "a bigint, b bigint"))


def shingle_rows(sets: DataFrame) -> DataFrame:
    """One row per node and shingle."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buf, starts = column_bytes(batch.column(1))
            nodes = batch.column(0).to_numpy()
            for low, high in row_slices(starts, SLICE):
                values = np.frombuffer(buf[starts[low]:starts[high]].tobytes(), np.int32)
                owners = np.repeat(nodes[low:high], np.diff(starts[low:high + 1]) // values.itemsize)
                yield pa.RecordBatch.from_arrays([pa.array(owners), pa.array(values)], ["node", "shingle"])

    return sets.select("node", "shingle_set").mapInArrow(task, "node bigint, shingle int")


def rare_shingles(sets: DataFrame) -> DataFrame:
    """node, shingle and n for the shingles that at most ``RARE`` nodes of ``sets`` have, n of them."""
    rows = shingle_rows(sets)
    few = rows.groupBy("shingle").agg(F.count("*").alias("n")).where(F.col("n") <= RARE)
    return rows.join(few, "shingle")


def pairs_with_rare_shingles(rare: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) that share rare shingles and, with all common ones that both could share, may be similar.

    ``nodes`` has node, shingles and common. A rare shingle has few nodes, so the pairs grow
    only in proportion to the shingles.
    """
    shared = rare.where("n > 1").select("shingle", F.col("node").alias("a"))
    pairs = (shared.join(shared.withColumnRenamed("a", "b"), "shingle").where("a > b")
             .groupBy("a", "b").agg(F.count("*").alias("both")))
    for side in "ab":
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("shingles").alias(f"all_{side}"),
                                        F.col("common").alias(f"common_{side}")), side)
    most = F.col("both") + F.least("common_a", "common_b")
    return pairs.where(most >= threshold * (F.col("all_a") + F.col("all_b") - most)).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """node, root (smallest node of its connected component) for all nodes with links but the roots.

    Every node points to its smallest neighbour below it. A round hangs the node's other
    neighbours below it on that one and moves the pointer on to where its target points, so that
    chains shrink by half or more. It ends when each node has one neighbour left, and that a root.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    while True:
        least = edges.groupBy("node").agg(F.min("root").alias("least"))
        ahead = least.select(F.col("node").alias("least"), F.col("least").alias("ahead"))
        pointers = least.join(ahead, "least", "left").select(
            "node", F.coalesce("ahead", "least").alias("root"), F.col("ahead").isNotNull().alias("moved"))
        others = (edges.join(least, "node").where("root <> least")
                  .select(F.col("root").alias("node"), F.col("least").alias("root"), F.lit(True).alias("moved")))
        state = stored(pointers.union(others).groupBy("node", "root").agg(F.max("moved").alias("moved")),
                       "component-links")
        edges = state.select("node", "root")
        if state.where("moved").isEmpty():
            return edges


def joined(roots: DataFrame, links: DataFrame) -> DataFrame:
    """Components after more links."""
    if links.isEmpty():
        return roots
    return components(links.union(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))


def may_be_similar(threshold: float) -> Column:
    """Whether two nodes x and y can be similar, by their numbers of shingles and sketches.

    Pairs with rare shingles in common are compared apart, so the others share common ones only.
    Slots that differ have each of their two bits differ at random. The limit lies five
    standard deviations above the mean at the threshold, which misses a pair in a million.
    """
    apart = 1 - threshold
    limit = SLOTS * apart + 5 * math.sqrt(SLOTS * (1.5 * apart - apart * apart))
    differing = sum((F.bit_count(F.col("x_sketch")[i].bitwiseXOR(F.col("y_sketch")[i])) for i in range(WORDS)), F.lit(0))
    shared = F.least("x_common", "y_common")
    return (shared >= threshold * (F.col("x_shingles") + F.col("y_shingles") - shared)) & (differing <= limit)


def linked_groups(nodes: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """node, root for every node with near duplicates; ``nodes`` has node, bands, shingles and sketch."""
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("node").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(shared, "bucket").select("bucket", "node", "pivot"), "near-buckets")
    candidates = members.select(F.col("node").alias("doc_id")).distinct()
    sets = stored(shingle_sets(docs.select("doc_id", "text").join(candidates, "doc_id", "left_semi")), "near-sets")
    pairs = members.where("node <> pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct()
    links = stored(verified(pairs, sets, threshold), "near-links")
    compared = members.select("bucket", F.col("pivot").alias("node")).distinct()
    roots = components(links)
    sizes = None
    while True:
        grouped = (members.join(roots, "node", "left")
                   .select("bucket", "node", F.coalesce("root", "node").alias("root")))
        split = (grouped.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"))
                 .where("low <> high").select("bucket", "low"))
        waiting = grouped.join(split, "bucket").join(compared, ["bucket", "node"], "left_anti")
        if sizes is None:
            # Later rounds wait for fewer nodes, so what is rare here stays rare. Nodes that were
            # compared as pivots count too: they may share a rare shingle with one that waits.
            open_nodes = stored(grouped.join(split, "bucket").select("node", "root").distinct(), "near-open")
            rare = stored(rare_shingles(sets.join(open_nodes, "node", "left_semi")), "near-rare")
            sizes = stored(open_nodes.join(nodes.select("node", "shingles", "sketch"), "node")
                           .join(rare.groupBy("node").agg(F.count("*").alias("_rare")), "node", "left")
                           .withColumn("common", F.col("shingles") - F.coalesce("_rare", F.lit(0))).drop("_rare", "root"),
                           "near-sizes")
            group = open_nodes.select("node", "root")
            pairs = (pairs_with_rare_shingles(rare, sizes, threshold)
                     .join(group.toDF("a", "root_a"), "a").join(group.toDF("b", "root_b"), "b").where("root_a <> root_b"))
            roots = joined(roots, stored(verified(pairs.select("a", "b"), sets, threshold), "near-links"))
            continue
        # A node with too few common shingles is similar to no other.
        waiting = stored(waiting.join(sizes, "node").where(F.col("common") >= threshold * F.col("shingles")), "near-waiting")
        # Once every member beside the bucket's first group was a pivot, no pair is left.
        turn = F.pmod(F.xxhash64("node"), F.lit(PIVOTS))
        pivots = stored(waiting.where("root <> low").groupBy("bucket", turn.alias("turn"))
                        .agg(F.min(F.struct("node", "root", "shingles", "sketch", "common")).alias("p"))
                        .select(F.col("bucket").alias("pivot_bucket"), F.col("p.node").alias("pivot"),
                                F.col("p.root").alias("pivot_root"), F.col("p.shingles").alias("y_shingles"),
                                F.col("p.sketch").alias("y_sketch"), F.col("p.common").alias("y_common")),
                        "near-pivots")
        if pivots.isEmpty():
            return roots
        members_left = waiting.withColumnsRenamed({"shingles": "x_shingles", "sketch": "x_sketch", "common": "x_common"})
        same = (F.col("bucket") == F.col("pivot_bucket")) & (F.col("root") != F.col("pivot_root"))
        pairs = (members_left.join(pivots, same & may_be_similar(threshold))
                 .select(F.greatest("node", "pivot").alias("a"), F.least("node", "pivot").alias("b")).distinct())
        roots = joined(roots, stored(verified(pairs, sets, threshold), "near-links"))
        compared = compared.union(pivots.select(F.col("pivot_bucket").alias("bucket"), F.col("pivot").alias("node")))


def near_groups(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: doc_id, class_id (smallest doc_id of its group).

    Documents are near duplicates if their sets of five-word shingles have a Jaccard
    similarity of at least ``threshold``; groups are closed under such links. Words are runs
    of digits, letters and non-ASCII characters, A-Z lower-cased. A text without words
    (null and empty ones too) is alone in its class. Rows that share a doc_id count as one
    document with several texts. A row without a doc_id joins no group; its class is null.
    """
    prints = stored(fingerprints(docs), "fingerprints")
    # Equal shingle sets are one node, named by their smallest doc_id.
    nodes = (prints.where("set_key IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_key")
             .agg(F.min(F.struct("doc_id", "bands", "shingles", "sketch")).alias("first"))
             .select("set_key", F.col("first.doc_id").alias("node"), "first.bands", "first.shingles", "first.sketch"))
    nodes = stored(nodes, "near-nodes")
    roots = linked_groups(nodes, docs, threshold)
    classes = nodes.join(roots, "node", "left").select("set_key", F.coalesce("root", "node").alias("class_id"))
    return (prints.select("doc_id", "set_key").join(classes, "set_key", "left")
            .select("doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id")).alias("class_id")))


def drop_near_copies(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with the smallest doc_id of each group of near duplicates, all columns unchanged.

    Rows that share a doc_id are separate documents here. Rows without one all stay.
    """
    name = free_name(docs, "row")
    # Numbered in the order of their ids, so that the smallest number has the smallest id.
    numbered = stored(docs.orderBy("doc_id", F.xxhash64("text")).withColumn(name, F.monotonically_increasing_id()),
                      "numbered-documents")
    rows = numbered.where("doc_id IS NOT NULL").select(F.col(name).alias("doc_id"), "text")
    dropped = near_groups(rows, threshold).where("doc_id <> class_id").select(F.col("doc_id").alias(name))
    return numbered.join(dropped, name, "left_anti").select(docs.columns)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents of a data folder."""
    return near_groups(table(spark, data_dir, "documents"))
