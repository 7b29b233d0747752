"""Dense keys and seeded foreign-key sampling, without a global window.

Dense numbering in a total order needs a prefix sum. Rather than one window
over all rows (one task), rows are range-partitioned on the order key; each
range counts its weight (one small row per range), a running sum over those
few rows gives each range its offset, and a window *within* each range
numbers its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.draws import uniform_long
from shelfmark.session import shared_root
from shelfmark.operators.sizing import broadcast_within

ROWS_PER_RANGE = 200_000


def dense_offsets(df: DataFrame, order_col: str, weight: Column | None = None,
                  rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """``df`` plus ``_before``: the total weight of rows before each row in
    ``order_col`` order (``order_col`` must be a unique key).

    With the default weight of 1 per row, ``_before + 1`` is the row's dense
    rank. Rows are range-partitioned on sampled quantiles of the key, so
    ranges stay balanced however the keys cluster; a reliable checkpoint
    fixes the partition each row landed in. Each range then sums its weight
    (one row per range), a running sum over those rows gives its offset, and
    a window inside each range numbers its rows.
    """
    shared_root(df.sparkSession)  # the checkpoint below needs the shared folder set
    ranges = max(1, -(-df.count() // rows_per_range))
    w = weight if weight is not None else F.lit(1)
    placed = (df.withColumn("_w", w.cast("long"))
              .repartitionByRange(ranges, F.col(order_col))
              .withColumn("_range", F.spark_partition_id())
              .checkpoint(eager=True))
    per_range = placed.groupBy("_range").agg(F.sum("_w").alias("_range_w"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = broadcast_within(per_range.select(
        "_range", F.coalesce(F.sum("_range_w").over(earlier), F.lit(0)).cast("long").alias("_range_before")),
        ranges)
    inside = Window.partitionBy("_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    within = placed.withColumn("_in_range_before", F.coalesce(F.sum("_w").over(inside), F.lit(0)))
    return (within.join(offsets, "_range", "inner")
            .withColumn("_before", (F.col("_range_before") + F.col("_in_range_before")).cast("long"))
            .drop("_range", "_w", "_range_before", "_in_range_before"))


def continue_ids(df: DataFrame, order_col: str, start_after: Column | int) -> DataFrame:
    """Number rows densely after ``start_after`` (an existing table's largest id)."""
    start = start_after if isinstance(start_after, Column) else F.lit(start_after)
    ranked = dense_offsets(df, order_col)
    return ranked.withColumn("new_id", (start + F.col("_before") + 1).cast("long")).drop("_before")


def numbered_keys(keys: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL keys numbered 1..n: ``(key, _n)``."""
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    return dense_offsets(distinct, key).select(key, (F.col("_before") + 1).alias("_n"))


def sample_parents(children: DataFrame, child_key: str, parents: DataFrame, parent_key: str,
                   out_col: str, seed: int) -> DataFrame:
    """Give each child row a parent key drawn uniformly, with replacement.

    The draw is a hash of the child key, the seed and the column name, so it
    does not depend on partitioning; every drawn key exists among the parents.
    """
    numbered = numbered_keys(parents, parent_key)
    n = numbered.agg(F.max("_n")).first()[0] or 0
    if n == 0:
        return children.withColumn(out_col, F.lit(None).cast("long"))
    drawn = children.withColumn("_draw", uniform_long(F.col(child_key), seed, out_col, 1, n))
    pick = numbered.select(F.col("_n").alias("_draw"), F.col(parent_key).alias(out_col))
    return drawn.join(pick, "_draw", "inner").drop("_draw")
