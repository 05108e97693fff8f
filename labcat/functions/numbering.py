"""Consecutive positions for ordered rows without a single-task window.

A window ``row_number() OVER (PARTITION BY g ORDER BY k)`` sorts a whole
group in one task. Here rows are range-partitioned on ``(g, k)`` and sorted
within partitions, tagged with ``monotonically_increasing_id`` (partition id
in the high bits, position in the partition in the low bits), and written
once so the tagging is stable. Per-partition counts (one row per partition
and group) give each partition's offset within its group; a row's position
is its offset plus its place in the partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labcat.session import write_and_read

_LOW = (1 << 33) - 1


def sequential_positions(df: DataFrame, order: list[str], group: list[str] | None = None,
                         name: str = "pos", partitions: int | None = None) -> DataFrame:
    """Adds ``name``: 1, 2, ... in ``order`` within each ``group`` (the whole frame when no group)."""
    group = group or []
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = group + order
    tagged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("__id", F.monotonically_increasing_id()))
    tagged = write_and_read(tagged, "positions")
    tagged = tagged.withColumn("__part", F.shiftright("__id", 33)).withColumn("__row", F.col("__id").bitwiseAND(_LOW))
    counts = tagged.groupBy(*group, "__part").agg(F.count(F.lit(1)).alias("__n"), F.min("__row").alias("__first"))
    w = Window.partitionBy(*group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    out = tagged.join(offsets.select(*group, "__part", "__off", "__first"), group + ["__part"], "inner")
    return (out.withColumn(name, (F.col("__off") + F.col("__row") - F.col("__first") + 1).cast("bigint"))
            .drop("__id", "__part", "__row", "__off", "__first"))
