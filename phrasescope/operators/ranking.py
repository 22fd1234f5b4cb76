"""Ranking: bounded top-k lists and dense 1..N ranks over whole tables.

A top-k list is ``orderBy().limit(k)``, which Spark runs as a per-partition
top-k followed by one merge of at most ``k`` rows per partition; the rank
column is then numbered over those ``k`` rows only.

A full ranking of every row (all pages by score) never gathers the table in one
task. It range-partitions the rows on the sort key (Spark samples the key, so a
hot score value is split by the id tie-breaker), numbers rows inside each
partition, counts rows per partition, and adds to each row the number of rows in
all earlier partitions. The input is checkpointed before it is range-partitioned
(so the sampling job does not recompute it), and the numbered rows are
checkpointed too, so the per-partition counts and the offsets refer to exactly
the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phrasescope.session import durable

_LOCAL_INDEX_BITS = 33


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, with ranks 1..k (fewer if the table is shorter)."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], k: int, order: Sequence[Column], rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group by ``order``, with ranks 1..k.

    Spark plans the filter on ``row_number`` as a group limit that already keeps
    only ``k`` rows per group inside each input partition before the shuffle, so
    a hot group costs at most ``k`` rows per partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Number every row 1..N by ``order`` without moving the table into one partition.

    ``order`` must be a total order (end it with a unique key) for ranks to be
    deterministic.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range partitioning samples its input in a job of its own; checkpointing
    # first keeps that sample from recomputing the rows being ranked.
    ranged = durable(df).repartitionByRange(n, *order).sortWithinPartitions(*order)
    numbered = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    numbered = durable(numbered)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_INDEX_BITS) - 1))
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_part",
        (F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    # One row per partition of the ranked table: bounded by the partition count.
    ranked = numbered.join(F.broadcast(offsets), "_part")
    out = ranked.withColumn(rank_col, (F.coalesce(F.col("_off"), F.lit(0)) + local + 1).cast("int"))
    return out.drop("_part", "_mid", "_off")


def sum_before(
    df: DataFrame, group: str, order: str, value: str, out_col: str = "before", partitions: int | None = None
) -> DataFrame:
    """Add, per row, the sum of ``value`` over the rows of the same ``group`` with a smaller ``order``.

    Rows must be unique in ``(group, order)``. The table is range-partitioned on
    ``(group, order)``; each task adds up its sorted rows (a running sum within
    the partition), and rows of a group that began in earlier partitions are
    covered by per-partition totals, which are one row per partition and group.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = durable(df).repartitionByRange(n, group, order).sortWithinPartitions(group, order)
    staged = ranged.select("*", F.spark_partition_id().alias("_part"))
    schema = T.StructType([*staged.schema.fields, T.StructField(out_col + "_local", T.DoubleType())])

    def running(batches):
        carry: dict = {}
        for pdf in batches:
            vals = pdf[value].astype("float64")
            local = vals.groupby(pdf[group], sort=False).cumsum() - vals
            offsets = pdf[group].map(lambda g: carry.get(g, 0.0)).astype("float64")
            pdf[out_col + "_local"] = local + offsets
            for g, tot in vals.groupby(pdf[group], sort=False).sum().items():
                carry[g] = carry.get(g, 0.0) + float(tot)
            yield pdf

    local = durable(staged.mapInPandas(running, schema))
    totals = local.groupBy("_part", group).agg(F.sum(value).cast("double").alias("_tot"))
    w = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", group, F.coalesce(F.sum("_tot").over(w), F.lit(0.0)).alias("_off"))
    joined = local.join(offsets, ["_part", group], "left")
    return joined.withColumn(out_col, F.col(out_col + "_local") + F.coalesce("_off", F.lit(0.0))).drop(
        "_part", "_off", out_col + "_local"
    )
