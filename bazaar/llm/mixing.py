"""Mix sources to target weights in fixed-length blocks, with DataFrame operations only.

The words of each source form one long line of documents, cut into blocks of equal length.
The mix is a list of slots. Each slot belongs to a source, falls into an output shard drawn
at random - so every shard receives multinomial source counts, while the totals meet the
targets - and names a block by its place in the source's pseudorandom permutation of block
indexes. Joining slots and document pieces on (source, block) gives the mixed corpus as
spans of documents, and cutting the texts at the spans gives its texts.

A slot counts on through the permutation: after the last block the next pass begins, and
the last slot of a source takes only the words that are left to reach its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.llm.storage import free_name, stored, table

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_PASSES = 2
BLOCK_WORDS = 512
SLOTS_PER_SHARD = 4096
LANES = 4096
WORD = r"[^\x20\x09-\x0D]+"
SHUFFLE_ROUNDS = 12


def swap_keys(n: Column, *keys: Column, rounds: int = SHUFFLE_ROUNDS) -> Column:
    """The round keys of one source's permutation of 0 .. n-1."""
    return F.array(*[F.pmod(F.xxhash64(*keys, F.lit(r)), n) for r in range(rounds)])


def permuted(index: Column, n: Column, keys: Column) -> Column:
    """The place of ``index`` in a pseudorandom permutation of 0 .. n-1.

    Each round pairs x with key - x modulo n, and a hash of the pair decides whether the
    two change places. That is one-to-one for any n, and the reversed keys undo it.
    """
    def swap(x: Column, key: Column) -> Column:
        pair = F.pmod(key - x, n)
        return F.when(F.xxhash64(F.greatest(x, pair), key).bitwiseAND(F.lit(1)) == 1, pair).otherwise(x)

    return F.aggregate(keys, index, swap)


def source_targets(sizes: DataFrame, share: float = SHARE, weights: tuple = WEIGHTS,
                   most: float = MOST_PASSES) -> DataFrame:
    """Target words of each source from its size (columns source, source_size).

    Sources sorted by code point, null last, take the weights in turn. A target stops at
    ``most`` times the source's size and the excess goes to the others by weight, until none
    is above: all sources with the smallest size-to-weight ratios stop, the others share
    the rest by weight. That is one sorted pass over the table of sources.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    everything = Window.partitionBy(F.lit(0))
    rise = Window.orderBy(F.col("ceiling") / F.col("weight"), "place")
    turn = F.array(*[F.lit(float(w)) for w in weights])
    s = (sizes.withColumn("place", F.row_number().over(by_name) - 1)
         .withColumn("weight", F.element_at(turn, (F.col("place") % len(weights) + 1).cast("int")))
         .withColumn("ceiling", F.col("source_size") * F.lit(float(most)))
         .withColumn("words", F.sum("source_size").over(everything) * F.lit(float(share)))
         .withColumn("weight_left", F.sum("weight").over(everything) - F.sum("weight").over(rise) + F.col("weight"))
         .withColumn("words_left", F.col("words") - F.sum("ceiling").over(rise) + F.col("ceiling"))
         .withColumn("stops", F.col("ceiling") * F.col("weight_left") <= F.col("words_left") * F.col("weight")))
    free = ~F.col("stops")
    s = (s.withColumn("open_weight", F.sum(F.when(free, F.col("weight"))).over(everything))
         .withColumn("stopped", F.coalesce(F.sum(F.when(~free, F.col("ceiling"))).over(everything), F.lit(0.0)))
         .withColumn("target", F.when(free, (F.col("words") - F.col("stopped")) * F.col("weight") / F.col("open_weight"))
                     .otherwise(F.col("ceiling"))))
    return s.select("source", "source_size", "target", "place")


def lay_out(docs: DataFrame, seed: int = 0, row: Column | None = None) -> DataFrame:
    """Documents with their size and the place of their first word in the source's line.

    Order within a source is by a hash of the id. The running total goes over fixed lanes
    first and inside each lane after, so no task sees a whole source.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = stored(docs.select("doc_id", "source", size.alias("size"),
                              F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
                              (F.monotonically_increasing_id() if row is None else row).alias("row")), "mix-sizes")
    lane = F.pmod("draw", F.lit(LANES))
    lanes = rows.groupBy(F.col("source").alias("lane_source"), lane.alias("lane")).agg(F.sum("size").alias("words"))
    before = Window.partitionBy("lane_source").orderBy("lane")
    lanes = lanes.select("lane_source", "lane", (F.sum("words").over(before) - F.col("words")).alias("lane_start"))
    inside = Window.partitionBy("source", lane).orderBy("draw", "doc_id", "row")
    end = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    return (rows.withColumn("end", end)
            .join(lanes, F.col("source").eqNullSafe(F.col("lane_source")) & (lane == F.col("lane")))
            .select("row", "doc_id", "source", "size",
                    (F.col("lane_start") + F.col("end") - F.col("size")).alias("start")))


def slots_of(sources: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """The slots of the mix: shard, slot, place (of the source), block, slot_words."""
    n, size = F.col("blocks"), F.col("source_size")
    s = (sources.where("source_size > 0 AND target >= 1")
         .withColumn("blocks", F.ceil(size / block_words))
         .withColumn("words", F.floor("target"))
         .withColumn("keys", swap_keys(n, F.lit(seed), F.col("place")))
         .withColumn("short_at", permuted(n - 1, n, F.reverse("keys")))
         .withColumn("short_by", n * block_words - size)
         .withColumn("slots", F.ceil(F.col("words") / block_words) + MOST_PASSES))
    shards = F.ceil(F.sum("slots").over(Window.partitionBy(F.lit(0))) / SLOTS_PER_SHARD)
    # Long sources first become runs of slots, which are dealt to all tasks and then listed.
    runs = (s.withColumn("shards", shards)
            .withColumn("run", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / SLOTS_PER_SHARD))))
            .repartition("place", "run"))
    first = F.col("run") * SLOTS_PER_SHARD
    slots = runs.withColumn("slot", F.explode(F.sequence(
        first, F.least(first + SLOTS_PER_SHARD, F.col("slots")) - 1)))
    at = F.pmod("slot", n)
    done = F.floor(F.col("slot") / n) * size + at * block_words - F.when(at > F.col("short_at"), F.col("short_by")).otherwise(0)
    length = F.lit(block_words) - F.when(at == F.col("short_at"), F.col("short_by")).otherwise(0)
    return (slots.withColumn("slot_words", F.least(length, F.col("words") - done)).where("slot_words > 0")
            .select(F.pmod(F.xxhash64(F.lit(seed), "place", "slot"), "shards").alias("shard"), "slot", "place",
                    permuted(at, n, F.col("keys")).alias("block"), "slot_words"))


def mix_sources(docs: DataFrame, seed: int = 0, block_words: int = BLOCK_WORDS, row: Column | None = None) -> tuple[
        DataFrame, DataFrame, DataFrame]:
    """The mix of ``docs`` as (documents, sources, spans).

    ``spans`` has one row for each piece of a document in the mix: shard, slot, place and
    block, slot_word (where in the slot the piece begins), the document's row and doc_id,
    from_word (from 0) and n_words. ``documents`` has
    the size of every document, ``sources`` the size and target of every source. A null
    text has no words; documents without a source form one of their own; equal rows are
    separate documents. The same documents and seed give the same mix. ``row`` is a number
    that names each row of ``docs``; without it, rows are numbered here.
    """
    documents = stored(lay_out(docs, seed, row), "mix-layout")
    sources = stored(source_targets(documents.groupBy("source").agg(F.sum("size").alias("source_size"))),
                     "mix-sources")
    numbers = sources.select(F.col("source").alias("name"), "place")
    start, end = F.col("start"), F.col("start") + F.col("size")
    low = F.col("block") * block_words
    pieces = (documents.where("size > 0").join(numbers, F.col("source").eqNullSafe(F.col("name")))
              .withColumn("block", F.explode(F.sequence(F.floor(start / block_words), F.floor((end - 1) / block_words))))
              .select("row", "doc_id", "place", "block", F.greatest(low - start, F.lit(0)).alias("from_word"),
                      F.greatest(start - low, F.lit(0)).alias("piece_start"),
                      F.least(end - low, F.lit(block_words)).alias("piece_end")))
    spans = (pieces.join(slots_of(sources, block_words, seed).hint("merge"), ["place", "block"])
             .withColumn("n_words", F.least("piece_end", "slot_words") - F.col("piece_start")).where("n_words > 0")
             .select("shard", "slot", "place", "block", F.col("piece_start").alias("slot_word"), "row", "doc_id",
                     "from_word", "n_words"))
    return documents, sources, spans


def mix_shares(docs: DataFrame, seed: int = 0, row: Column | None = None) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken, source, row.

    ``taken`` is the number of the document's words in the mix, repeats counted.
    """
    documents, sources, spans = mix_sources(docs, seed, row=row)
    taken = spans.groupBy("row").agg(F.sum("n_words").alias("taken"))
    numbers = sources.select(F.col("source").alias("name"), "source_size", "target")
    return (documents.join(taken, "row", "left").join(numbers, F.col("source").eqNullSafe(F.col("name")))
            .select("doc_id", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).alias("taken"), "source", "row"))


def add_mix_shares(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with the columns size, source_size, target and taken of ``mix_shares``.

    Existing columns of these names are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "taken")
    name = free_name(docs, "row")
    numbered = stored(docs.withColumn(name, F.monotonically_increasing_id()), "numbered-documents")
    shares = mix_shares(numbered, seed, F.col(name)).drop("doc_id", "source").withColumnRenamed("row", name)
    return numbered.join(shares, name).drop(name)


def mixed_texts(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: one row for each piece of a document, as often as the mix has it.

    A row has the columns of ``docs``, with ``text`` cut to the piece, and shard, slot,
    slot_word, from_word and n_words; existing columns of these names are replaced. A slot of
    a source reads in the order of slot_word. White space after a word stays with it.
    """
    added = ["shard", "slot", "slot_word", "from_word", "n_words"]
    docs = docs.drop(*added)
    name, listed, piece = free_name(docs, "row"), free_name(docs, "mix_spans"), free_name(docs, "mix_piece")
    numbered = stored(docs.withColumn(name, F.monotonically_increasing_id()), "numbered-documents")
    _, _, spans = mix_sources(numbered, seed, row=F.col(name))
    spans = spans.groupBy(F.col("row").alias(name)).agg(F.collect_list(F.struct(*added)).alias(listed))

    def pieces(words: Column) -> Column:
        text = lambda s: F.array_join(F.slice(words, (s["from_word"] + 1).cast("int"), s["n_words"].cast("int")), "")
        return F.transform(listed, lambda s: F.struct(text(s).alias("text"), *[s[c].alias(c) for c in added]))

    # The outer list has one element, the document's words, so that they are split once for all spans.
    words = F.regexp_extract_all("text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    cut = F.explode(F.flatten(F.transform(F.array(words), pieces))).alias(piece)
    others = [c for c in docs.columns if c != "text"]
    return (numbered.join(spans, name).select(*others, cut)
            .select(*[F.col(f"{piece}.text").alias(c) if c == "text" else c for c in docs.columns],
                    *[f"{piece}.{c}" for c in added]))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share that each document of a data folder has in the mix of its sources."""
    return mix_shares(table(spark, data_dir, "documents")).drop("row")
