"""Distribution helpers: checked broadcasts, running totals, positions and ranks.

These keep small-side joins cheap without trusting a side to stay small,
and give positions and ranks without funnelling a whole table or a whole hot
group through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.sources.workdir import checkpoint_root

#: Largest side, in bytes of Spark's plan estimate, that :func:`sized_broadcast` broadcasts.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df``'s optimized plan.

    Without column statistics the estimate propagates scan sizes through
    filters, projections and aggregates, so it bounds the real size from
    above; no job runs to obtain it.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def sized_broadcast(small: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark ``small`` for broadcast only when its estimated size is at most ``max_bytes``.

    Past the limit the side is returned unmarked: Spark plans a shuffle
    join, and adaptive execution may still switch to a broadcast once the
    side's real (runtime) size is known to be small.
    """
    if estimated_bytes(small) <= max_bytes:
        return F.broadcast(small)
    return small


def running_totals(df: DataFrame, order: list[str], weight: str, name: str, partitions: int | None = None) -> DataFrame:
    """Append ``name``: the sum of ``weight`` over all rows before each row in the global ascending ``order``.

    Rows are range-partitioned once and checkpointed with their partition's
    number, so sums and offsets read the same partitions whatever the optimizer
    does and whichever task is repeated.  A row's total is that of the rows
    before it in its partition plus that of all partitions before (one number
    each).  ``order`` must be unique per row.
    """
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ranged = ranged.withColumn("_pid", F.spark_partition_id()).checkpoint()
    sums = ranged.groupBy("_pid").agg(F.sum(weight).alias("_sum"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_pid", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_off"))
    inside = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("_in", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
        .join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + F.col("_in")).cast("bigint"))
        .drop("_pid", "_in", "_off")
    )


def with_positions(df: DataFrame, order: list[str], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Append the 1-based position of each row in the global ascending ``order``, which must be unique per row."""
    keys = df.select(*order, F.lit(1).alias("_one"))
    placed = running_totals(keys, order, "_one", "_before", partitions)
    return df.join(placed.select(*order, (F.col("_before") + 1).alias(name)), order)


def ranks_within_groups(df: DataFrame, group: str, value: str, name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Append ``name`` = 1 + the number of rows of the same ``group`` with a smaller ``value``, and ``_n``, the group's rows.

    Ties share the lowest rank and are folded first.  The folded rows of all
    groups are then summed up in one global order; a rank is the total before a
    value less the total before its group.  A group of any size is spread over as
    many partitions as it fills.
    """
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    totals = running_totals(counts, [group, value], "_c", "_before", partitions)
    groups = totals.groupBy(group).agg(F.min("_before").alias("_start"), F.sum("_c").alias("_n"))
    ranked = totals.join(groups, group).select(group, value, (F.col("_before") - F.col("_start") + 1).alias(name), "_n")
    return df.join(ranked, [group, value])
