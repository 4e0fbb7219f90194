"""Exact deduplication: a tree merge of sorted digest runs.

Each document becomes a short row: the SHA-256 of its text without white space, its
length and its id. The rows are dealt to lanes. In every round groups of sixteen lanes
exchange their runs, which are sorted by digest, and the merge keeps one row per digest:
the count so far and the best document so far. A digest that fills a third of the corpus
therefore never meets in one task; each task of a round sees it at most sixteen times per
lane group. The winners then travel back down the lanes to the documents.

Two digests count as equal only if the lengths of the normalised texts agree too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.storage import free_name, stored, table

FAN_IN_BITS = 4
ROUNDS = 2
WHITE_SPACE = r"[\x20\x09-\x0D]+"
KEY = ["text_sha256", "n_bytes"]


def digest_rows(docs: DataFrame, row: Column) -> DataFrame:
    """The short row of each document: digest, lengths, id, row number and lane."""
    text = F.coalesce(F.col("text"), F.lit(""))
    plain = F.regexp_replace(text, WHITE_SPACE, "")
    return (docs.select("doc_id", F.char_length(text).alias("n_points"), plain.alias("plain"), row.alias("row"))
            .select("doc_id", "row", "n_points", F.octet_length("plain").alias("n_bytes"),
                    F.sha2(F.col("plain").cast("binary"), 256).alias("text_sha256"),
                    F.pmod(F.xxhash64("row"), F.lit(1 << FAN_IN_BITS * ROUNDS)).alias("lane")))


def merge_runs(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The (digest, lane) pairs present, and the group of each digest after the last round."""
    best = F.struct((-F.col("n_points")).alias("order"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    level = rows.groupBy(*KEY, "lane").agg(F.min(best).alias("best"), F.count("*").alias("group_size"))
    lanes = level.select(*KEY, "lane")
    for _ in range(ROUNDS):
        level = (level.groupBy(*KEY, F.shiftright("lane", FAN_IN_BITS).alias("lane"))
                 .agg(F.min("best").alias("best"), F.sum("group_size").alias("group_size")))
    return lanes, level.select(*KEY, F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row"),
                               "group_size")


def exact_groups(rows: DataFrame) -> DataFrame:
    """Each digest row with the document that stays for its text and the group's size."""
    lanes, groups = merge_runs(rows)
    return (rows.join(lanes.join(groups, KEY), [*KEY, "lane"])
            .select("row", "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
                    "text_sha256", "n_points"))


def mark_exact_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal if they are identical without ASCII white space. Of equal texts the
    one with the most code points stays, then the smallest doc_id; a document without an
    id stays only if no other has one. A null text counts as empty, empty texts form a
    group like any other, and of fully repeated rows one stays. Other columns are not read.
    """
    rows = stored(digest_rows(docs, F.monotonically_increasing_id()), "digests")
    return exact_groups(rows).drop("row", "n_points")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    name = free_name(docs, "row")
    numbered = stored(docs.withColumn(name, F.monotonically_increasing_id()), "numbered-documents")
    rows = stored(digest_rows(numbered, F.col(name)), "digests")
    kept = exact_groups(rows).where("kept").select(F.col("row").alias(name))
    return numbered.join(kept, name, "left_semi").select(docs.columns)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents of a data folder."""
    return mark_exact_copies(table(spark, data_dir, "documents"))
