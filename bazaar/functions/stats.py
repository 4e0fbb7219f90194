"""Exact order statistics without funnelling a column through one task.

``percentile`` as a global aggregate merges a value-to-count map of every
distinct value into a single task, which is unbounded for money columns. The
helpers here range-partition the values, number rows inside each partition and
add the broadcast row counts of the earlier partitions, so ranks and exact
quantiles stay distributed. Grouped quantiles over small bounded domains (days
of a series, delivery days) may still use Spark's ``percentile``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.session import ensure_checkpoint_dir


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def global_rank(df: DataFrame, order_by: Sequence[str | Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Append a 1-based row number in ascending ``order_by`` order over the whole frame.

    Rows are range-partitioned, sorted inside each partition and numbered with the
    position part of ``monotonically_increasing_id``; each partition's offset is the
    broadcast sum of the sizes of the partitions before it. The partitioned rows are
    checkpointed, so numbers and sizes come from the same partitions. Equal values are
    split across partitions; their order is arbitrary unless ``order_by`` ends with a
    unique key.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = partitions or _partitions(df)
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = (df.withColumn("_tie", F.monotonically_increasing_id())
              .repartitionByRange(n, *keys, "_tie")
              .sortWithinPartitions(*keys, "_tie").drop("_tie")
              .withColumn("_mid", F.monotonically_increasing_id()).checkpoint())
    ranged = ranged.withColumns({
        "_pid": F.shiftright(F.col("_mid"), 33),
    }).withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid"), 33) + 1)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(rank_col, F.col("_offset") + F.col("_local"))
            .drop("_mid", "_pid", "_local", "_offset"))


def _positions(n_df: DataFrame, probs: Sequence[float]) -> DataFrame:
    """Per probability: the 1-based ranks bracketing ``p * (n - 1)`` and the interpolation weight."""
    spark = n_df.sparkSession
    p = spark.createDataFrame([(float(x),) for x in probs], "p double")
    pos = F.col("p") * (F.col("_n") - 1)
    return (p.crossJoin(n_df)
            .select("p", "_n", (F.floor(pos) + 1).alias("_lo"), (F.ceil(pos) + 1).alias("_hi"),
                    (pos - F.floor(pos)).alias("_frac")))


def quantiles_from_ranked(ranked: DataFrame, value: str, rank_col: str, n_df: DataFrame,
                          probs: Sequence[float]) -> DataFrame:
    """Linear-interpolation quantiles ``(p, value)`` read off an already ranked frame."""
    pos = _positions(n_df, probs)
    targets = pos.select("p", "_frac", F.explode(F.array(
        F.struct(F.lit(0).alias("_k"), F.col("_lo").alias("_r")),
        F.struct(F.lit(1).alias("_k"), F.col("_hi").alias("_r")))).alias("_t")
    ).select("p", "_frac", "_t._k", "_t._r")
    hits = ranked.select(F.col(rank_col).alias("_r"), F.col(value).cast("double").alias("_v")) \
        .join(F.broadcast(targets), "_r")
    agg = hits.groupBy("p", "_frac").agg(
        F.max(F.when(F.col("_k") == 0, F.col("_v"))).alias("_a"),
        F.max(F.when(F.col("_k") == 1, F.col("_v"))).alias("_b"))
    return agg.select("p", (F.col("_a") + F.col("_frac") * (F.col("_b") - F.col("_a"))).alias("value"))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    tiebreak: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles by linear interpolation at ``p * (n - 1)`` over non-null ``value``.

    Returns one row per ``p`` with ``value``; no rows when the column is empty.
    """
    vals = df.select(F.col(value).cast("double").alias("_v"), *tiebreak).where(F.col("_v").isNotNull())
    n_df = vals.agg(F.count(F.lit(1)).alias("_n"))
    ranked = global_rank(vals, ["_v", *tiebreak], rank_col="_rank")
    return quantiles_from_ranked(ranked, "_v", "_rank", n_df, probs)


def quantile_row(df: DataFrame, value: str, probs: dict[str, float]) -> DataFrame:
    """One row holding named exact quantiles, e.g. ``{"q25": 0.25, "median": 0.5}``.

    Columns are null when ``value`` has no non-null entries.
    """
    q = exact_quantiles(df, value, list(probs.values()))
    row = q.agg(*[F.max(F.when(F.col("p") == float(p), F.col("value"))).alias(name)
                  for name, p in probs.items()])
    return row


def median_over(df: DataFrame, value: str, name: str = "median") -> DataFrame:
    """One-row frame with the exact median (mean of the two middle values when even)."""
    return quantile_row(df, value, {name: 0.5})


def running_totals(df: DataFrame, order_by: Sequence[str | Column], sums: Sequence[str],
                   partitions: int | None = None) -> DataFrame:
    """Running sums of ``sums`` (this row included) in ``order_by`` order over the whole frame.

    Range-partitioned like ``global_rank``: each partition is summed in its own
    window task and shifted by the broadcast totals of the partitions before it.
    ``order_by`` should be a total order (end with a unique key).
    """
    n = partitions or _partitions(df)
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("_pid").orderBy(*keys).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", *[F.sum(c).over(within).alias(f"_run_{c}") for c in sums])
    totals = ranged.groupBy("_pid").agg(*[F.sum(c).alias(f"_tot_{c}") for c in sums])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}")
                                      for c in sums])
    out = local.join(F.broadcast(offsets), "_pid")
    return out.select(*df.columns, *[(F.col(f"_run_{c}") + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in sums])


def grouped_exact_quantiles(df: DataFrame, group: str, value: str, probs: Sequence[float]) -> DataFrame:
    """Exact linear-interpolation quantiles of ``value`` per ``group`` from one distributed sort.

    Rows are ranked once by (group, value); a group's ranks start after the
    broadcast row counts of the groups before it. Meant for a handful of groups
    (for example the columns of a table unpivoted to long form), each of any size.
    Returns ``(group, p, value)``.
    """
    spark = df.sparkSession
    vals = df.select(F.col(group), F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    ranked = global_rank(vals, [group, "_v"], rank_col="_rank")
    counts = vals.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(group, "_n", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    p = spark.createDataFrame([(float(x),) for x in probs], "p double")
    pos = F.col("p") * (F.col("_n") - 1)
    targets = counts.crossJoin(p).select(
        group, "p", (pos - F.floor(pos)).alias("_frac"),
        F.explode(F.array(F.struct(F.lit(0).alias("_k"), (F.col("_off") + F.floor(pos) + 1).alias("_r")),
                          F.struct(F.lit(1).alias("_k"), (F.col("_off") + F.ceil(pos) + 1).alias("_r")))).alias("_t")
    ).select(group, "p", "_frac", "_t._k", "_t._r")
    hits = ranked.select(F.col("_rank").alias("_r"), "_v").join(F.broadcast(targets), "_r")
    agg = hits.groupBy(group, "p", "_frac").agg(
        F.max(F.when(F.col("_k") == 0, F.col("_v"))).alias("_a"),
        F.max(F.when(F.col("_k") == 1, F.col("_v"))).alias("_b"))
    return agg.select(group, "p", (F.col("_a") + F.col("_frac") * (F.col("_b") - F.col("_a"))).alias("value"))
