"""Running totals over a whole table without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.workspace import cut_lineage


def running_total(df: DataFrame, order: Sequence[Column], value: str, total: str) -> DataFrame:
    """``df`` with ``total``: the sum of ``value`` over all rows up to each row in ``order``.

    The rows are range-partitioned and sorted once and stored in that layout.
    Each partition then adds up its own rows, starting from the sum of the
    partitions before it; that broadcast table has one row per partition.
    """
    laid_out = cut_lineage(
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        laid_out.groupBy("_part")
        .agg(F.sum(value).alias("_sum"))
        .select("_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    )
    upto = Window.partitionBy("_part").orderBy("_row")
    return (
        laid_out.join(F.broadcast(starts), "_part")
        .withColumn(total, F.col("_start") + F.sum(value).over(upto))
        .drop("_part", "_row", "_start")
    )
