"""Remove long passages that repeat across documents, by difference-cover suffix sorting.

A byte goes if it lies in a string of 50 bytes that also starts in a document with a smaller
id. Only the order of suffixes by their first 50 bytes matters for that, so sorting goes to
that depth, and names are hashes: equal strings have equal names, which is all that the
comparison of neighbours asks for.

1. Texts are packed into shards. A text that equals an earlier one goes as a whole and takes
   no further part, for whatever it holds also starts in the earlier one.
2. Positions in a difference cover modulo 21 are the sample:
   for any two places of the corpus, some shift below 21 puts both into it.
3. Three bytes get a name, three such names the name of nine bytes, three of those that of
   27. Each shard sends its sampled names, sorted, to the task of their range. Merging the
   runs shows which names stand in several shards.
4. A string of 50 bytes can only repeat if a sampled name inside it does. Those strings are
   named from two names of 27 bytes, sorted and merged in the same way, now with the
   smallest document of each shard. Equal neighbours show which strings occur earlier.

Between the steps only sorted runs travel, as compressed differences, and one bit comes back
for each name. Shards are stored in buckets and never move again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.storage import stored, table
from bazaar.llm.texts import column_bytes, distinct, mix
from bazaar.session import ship_package, work_dir

LENGTH = 50
NAME = 27
PERIOD = 21
COVER = (0, 1, 4, 14, 16)
SHARD_BYTES = 8 << 20
# Text whose names one task merges at a time.
RANGE_BYTES = 16 << 20
SLICE = 1 << 14
NO_ID = np.iinfo(np.int64).max

_SAMPLED = np.isin(np.arange(PERIOD), COVER)
_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


def _triple(names: np.ndarray, width: int) -> np.ndarray:
    """Name of three neighbouring strings of ``width`` bytes from their names."""
    n = len(names) - 2 * width
    x = names[:n] * _A + names[width:width + n] * _B + names[2 * width:2 * width + n] * _C
    return x ^ (x >> np.uint64(29))


def names_at(buf: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """Names of the strings of 27 or 50 bytes that start at the given sorted places."""
    out = np.empty(len(places), np.uint64)
    # Slices are small enough for their names to stay in the processor's cache.
    cuts = np.searchsorted(places, np.arange(0, len(buf) + SLICE, SLICE)).tolist()
    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a == b:
            continue
        low = k * SLICE
        part = buf[low:low + SLICE + length].astype(np.uint64)
        part += np.uint64(1)
        names = _triple(_triple(_triple(part, 1), 3), 9)
        at = places[a:b] - low
        found = names[at]
        if length > NAME:
            found = found * _A + names[at + length - NAME] * _C
        out[a:b] = mix(found)
    return out


def groups(names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that sorts the names, where each distinct name begins in it, and each one's number."""
    order = np.argsort(names)
    ordered = names[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]]) if len(names) else np.zeros(0, bool)
    return order, np.flatnonzero(new), np.cumsum(new) - 1


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a stretch of ``width`` that begins at one of the starts."""
    edges = np.zeros(size + width + 1, np.int8)
    edges[starts] += 1
    edges[starts + width] -= 1
    # Starts are distinct, so each edge holds -1, 0 or 1.
    return np.cumsum(edges[:size], dtype=np.int32) > 0


def pack(values: np.ndarray) -> bytes:
    """64-bit numbers compressed byte plane by byte plane."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * n, "zstd", asbytes=True), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def pack_sorted(names: np.ndarray) -> bytes:
    """Sorted names as the steps from one to the next, which are small where there are many."""
    return pack(np.diff(names, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


class Shard:
    """Packed texts in order of doc_id."""

    def __init__(self, ids: np.ndarray, ends: np.ndarray, copies: np.ndarray, text: bytes):
        """``copies`` tells which texts equal an earlier one."""
        self.ids, self.ends, self.copies = ids, ends, copies
        self.buf = np.frombuffer(text, np.uint8)

    def _room(self, places: np.ndarray) -> np.ndarray:
        return self.ends[np.searchsorted(self.ends, places, "right")] - places

    def sample(self, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Sampled places and their names, cut to ``bits``."""
        places = np.flatnonzero(np.resize(_SAMPLED, len(self.buf)))
        owner = np.searchsorted(self.ends, places, "right")
        places = places[(self.ends[owner] - places >= NAME) & ~self.copies[owner]] if len(places) else places
        return places, names_at(self.buf, places, NAME) >> np.uint64(64 - bits)

    def repeated_strings(self, bits: int, elsewhere: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of 50-byte strings around repeated sampled names, and the strings' names.

        ``elsewhere`` has a bit for each of the shard's distinct sampled names in order.
        """
        places, names = self.sample(bits)
        if not len(places):
            return places, names
        order, first, number = groups(names)
        owner = np.searchsorted(self.ends, places, "right")[order]
        inside = np.minimum.reduceat(owner, first) != np.maximum.reduceat(owner, first)
        hit = places[order[(elsewhere | inside)[number]]]
        # Strings that begin up to 20 bytes before a repeated name hold it.
        starts = np.flatnonzero(covered(hit, PERIOD, len(self.buf) + PERIOD)[PERIOD - 1:len(self.buf) + PERIOD - 1])
        starts = starts[self._room(starts) >= LENGTH] if len(starts) else starts
        return starts, names_at(self.buf, starts, LENGTH)

    def clean(self, starts: np.ndarray, names: np.ndarray, earlier: np.ndarray) -> Iterator[tuple]:
        """(doc_id, n_bytes, n_removed, spans, kept text) of each document.

        ``earlier`` tells for each distinct string whether another shard holds it in a
        document before the first one of this shard.
        """
        removed = np.zeros(len(self.buf), bool)
        if len(starts):
            order, first, number = groups(names)
            ids = self.ids[np.searchsorted(self.ends, starts, "right")][order]
            gone = earlier[number] | (ids > np.minimum.reduceat(ids, first)[number])
            removed = covered(starts[order[gone]], LENGTH, len(self.buf))
        for doc_id, copy, low, high in zip(self.ids.tolist(), self.copies.tolist(), [0, *self.ends[:-1].tolist()],
                                           self.ends.tolist(), strict=True):
            if copy and high - low >= LENGTH:
                removed[low:high] = True
            part, text = removed[low:high], self.buf[low:high]
            edges = np.flatnonzero(np.diff(part.view(np.int8), prepend=0, append=0))
            yield (None if doc_id == NO_ID else doc_id, high - low, int(part.sum()), edges.reshape(-1, 2).tolist(),
                   text[~part].tobytes())


def packed_shards(docs: DataFrame) -> DataFrame:
    """Documents packed into shards and stored in buckets by shard number."""
    def pack_rows(ids: list, texts: list) -> pa.RecordBatch:
        order = sorted(range(len(ids)), key=ids.__getitem__)
        data = b"".join(texts[i] for i in order)
        ends = np.cumsum([len(texts[i]) for i in order], dtype=np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array([uuid.uuid4().int >> 65]), pa.array([np.array(ids, np.int64)[order].tobytes()]),
             pa.array([ends.tobytes()]), pa.array([b"".join(blake2b(texts[i], digest_size=8).digest() for i in order)]),
             pa.array([len(data)]), pa.array([pa.compress(data, "zstd", asbytes=True)])],
            ["shard", "ids", "ends", "digests", "size", "text"])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, held = [], [], 0
        for batch in batches:
            buf, starts = column_bytes(batch.column(1))
            for i, doc_id in enumerate(batch.column(0).to_pylist()):
                ids.append(NO_ID if doc_id is None else doc_id)
                texts.append(buf[starts[i]:starts[i + 1]].tobytes())
                held += len(texts[-1])
                if held >= SHARD_BYTES:
                    yield pack_rows(ids, texts)
                    ids, texts, held = [], [], 0
        if ids:
            yield pack_rows(ids, texts)

    spark = docs.sparkSession
    rows = docs.select("doc_id", "text").mapInArrow(
        task, "shard bigint, ids binary, ends binary, digests binary, size bigint, text binary")
    name = f"text_shards_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (rows.write.bucketBy(buckets, "shard").sortBy("shard").option("path", f"{work_dir(spark, 'text-shards')}/table")
     .option("compression", "none").saveAsTable(name))
    return spark.table(name)


def _split(values: np.ndarray, ranges: int) -> np.ndarray:
    """Where sorted 64-bit names change from one range to the next."""
    return np.searchsorted(values, np.array([r * (2**64 // ranges) for r in range(1, ranges)], np.uint64))


def _replies(runs: DataFrame, shards: DataFrame, merge, column: str) -> DataFrame:
    """Merge the runs of each range, and add the joined bits of all ranges to their shards."""
    bits = runs.groupBy("range").applyInArrow(merge, "shard bigint, range int, bits binary")
    joined = bits.groupBy("shard").agg(F.array_sort(F.collect_list(F.struct("range", "bits"))).alias("found"))
    answers = stored(joined.select("shard", F.col("found.bits").alias(column)), "text-replies")
    return shards.join(answers, "shard", "left")


def _bits(parts: list | None, counts: np.ndarray) -> np.ndarray:
    """One boolean per name from the packed bits of each non-empty range."""
    used = counts[counts > 0].tolist()
    if not used:
        return np.zeros(0, bool)
    return np.concatenate([np.unpackbits(np.frombuffer(p, np.uint8), count=n) for p, n in
                           zip(parts, used, strict=True)]).astype(bool)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, spans, text (what remains, as bytes).

    Strings are judged on the texts as they come, not on what is left, and never cross
    documents. Null texts are empty. Rows without a doc_id count as later than all others,
    and rows that share a doc_id never remove each other's bytes. Only doc_id and text are read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shards = packed_shards(docs)
    total = shards.agg(F.sum("size")).first()[0] or 0
    ranges = total // RANGE_BYTES + 1
    # Names are long enough that a thousandth of them at most agree by chance.
    bits = min(max(total.bit_length() + 8, 32), 64)
    up = np.uint64(64 - bits)
    columns = ["shard", "ids", "ends", "digests", "size", "text"]

    def send(number: int, values: np.ndarray, extra: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
        cuts = [0, *_split(values, ranges).tolist(), len(values)]
        used = [r for r in range(ranges) if cuts[r] < cuts[r + 1]]
        if used:
            yield pa.RecordBatch.from_arrays(
                [pa.array([number] * len(used)), pa.array(used, pa.int32()),
                 pa.array([pack_sorted(values[cuts[r]:cuts[r + 1]]) for r in used], pa.binary()),
                 pa.array([None if extra is None else pack(extra[cuts[r]:cuts[r + 1]]) for r in used], pa.binary())],
                ["shard", "range", "names", "first_ids"])

    def firsts(names: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct names and the smallest id of each."""
        order, first, _ = groups(names)
        return names[order[first]], np.minimum.reduceat(ids[order], first) if len(ids) else ids

    def parts_in(ordered: np.ndarray, found: list | None) -> np.ndarray:
        return _bits(found, np.diff([0, *_split(ordered, ranges).tolist(), len(ordered)]))

    def shards_in(batch: pa.RecordBatch) -> Iterator[tuple[int, Shard, list]]:
        for row in range(batch.num_rows):
            number, ids, ends, digests, size, text, equal, *more = (c[row].as_py() for c in batch.columns)
            ids, digests = np.frombuffer(ids, np.int64), np.frombuffer(digests, np.uint64)
            ordered, least = firsts(digests, ids)
            at = np.searchsorted(ordered, digests)
            copies = parts_in(ordered, equal)[at] | (ids > least[at])
            text = pa.decompress(text, size, "zstd", asbytes=True) if size else b""
            yield number, Shard(ids, np.frombuffer(ends, np.int64), copies, text), more

    def whole_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                number, ids, digests = (c[row].as_py() for c in batch.columns)
                yield from send(number, *firsts(np.frombuffer(digests, np.uint64), np.frombuffer(ids, np.int64)))

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, shard, _ in shards_in(batch):
                yield from send(number, distinct(shard.sample(bits)[1]) << up)

    def in_several(runs: pa.Table) -> pa.Table:
        found = [unpack_sorted(x.as_py()) for x in runs.column("names")]
        values = np.sort(np.concatenate(found))
        twice = np.append(distinct(values[1:][values[1:] == values[:-1]]), np.uint64(2**64 - 1))
        marks = [np.packbits(twice[np.searchsorted(twice[:-1], x)] == x).tobytes() for x in found]
        return pa.table([runs.column("shard"), runs.column("range"), pa.array(marks, pa.binary())],
                        ["shard", "range", "bits"])

    def repeated(shard: Shard, elsewhere: list | None) -> tuple[np.ndarray, np.ndarray]:
        return shard.repeated_strings(bits, parts_in(distinct(shard.sample(bits)[1]) << up, elsewhere))

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, shard, (elsewhere,) in shards_in(batch):
                starts, names = repeated(shard, elsewhere)
                if len(names):
                    yield from send(number, *firsts(names, shard.ids[np.searchsorted(shard.ends, starts, "right")]))

    def before(runs: pa.Table) -> pa.Table:
        found = [unpack_sorted(x.as_py()) for x in runs.column("names")]
        ids = np.concatenate([unpack(x.as_py(), np.int64) for x in runs.column("first_ids")])
        values = np.concatenate(found)
        order = np.lexsort((ids, values))
        values, sorted_ids = values[order], ids[order]
        new = np.concatenate([[True], values[1:] != values[:-1]])
        earlier = np.empty(len(ids), bool)
        earlier[order] = sorted_ids > sorted_ids[np.flatnonzero(new)][np.cumsum(new) - 1]
        marks = [np.packbits(x).tobytes() for x in np.split(earlier, np.cumsum([len(x) for x in found])[:-1])]
        return pa.table([runs.column("shard"), runs.column("range"), pa.array(marks, pa.binary())],
                        ["shard", "range", "bits"])

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, shard, (elsewhere, earlier) in shards_in(batch):
                starts, names = repeated(shard, elsewhere)
                rows = list(shard.clean(starts, names, parts_in(distinct(names), earlier)))
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int64())), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                    ["doc_id", "n_bytes", "n_removed", "spans", "text"])

    message = "shard bigint, range int, names binary, first_ids binary"
    equal = _replies(shards.select("shard", "ids", "digests").mapInArrow(whole_texts, message), shards, before, "equal")
    equal = equal.select(*columns, "equal")
    once = _replies(equal.mapInArrow(sampled, message), equal, in_several, "elsewhere")
    once = once.select(*columns, "equal", "elsewhere")
    twice = _replies(once.mapInArrow(strings, message), once, before, "earlier")
    twice = twice.select(*columns, "equal", "elsewhere", "earlier")
    return twice.mapInArrow(results, "doc_id bigint, n_bytes bigint, n_removed bigint, spans array<array<bigint>>, "
                                     "text binary")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeats across all documents of a data folder: sizes and the checksum of what remains."""
    clean = remove_repeats(table(spark, data_dir, "documents"))
    return clean.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("text", 256).alias("kept_sha256"))


