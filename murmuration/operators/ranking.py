"""Row numbers within groups that stay parallel when one group is huge.

A plain ``row_number()`` over ``Window.partitionBy(group)`` sends a whole
group to one task. Here rows are range-partitioned on (group, order), so a
hot group spreads over several partitions. The sorted rows are written once, so
that all later steps see the same partitions; each row's place in its partition is
then shifted by the number of the group's rows in earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmuration.session import cut_lineage


def row_number_within(df: DataFrame, group: list[str], order: list[str], out: str = "rn") -> DataFrame:
    """Add ``out``: 1-based position of each row within its group by ``order`` (order must be unique)."""
    keys = [*group, *order]
    placed = cut_lineage(df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id()))
    placed = placed.withColumn("_pid", F.shiftright("_at", 33))
    pieces = placed.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    w = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_n").over(w), F.lit(0)) - F.col("_first") + 1
    offsets = pieces.select(F.struct("_pid", *group).alias("_piece"), shift.alias("_shift"))
    numbered = placed.withColumn("_piece", F.struct("_pid", *group)).join(offsets, "_piece")
    return numbered.withColumn(out, F.col("_at") + F.col("_shift")).drop("_piece", "_pid", "_at", "_shift")
