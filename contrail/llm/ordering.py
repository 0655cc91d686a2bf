"""Running totals in a given order, without putting a table or group in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.scratch import saved


def running_totals(df: DataFrame, order: list[str], totals: dict[str, str], group: list[str] | None = None) -> DataFrame:
    """Add to each row the sums of columns over the rows before it.

    ``totals`` maps a new column to the integer column summed; ``group`` restarts
    the sums. Rows are sorted into blocks of neighbouring ranges, summed within
    their block, and raised by what earlier blocks hold of the same group. Only
    the first group of a block can have begun earlier, so these carried sums are
    at most one row per block and are broadcast. Tied rows get distinct places.
    """
    group = group or []
    blocks = saved(
        df.withColumn("_row", F.monotonically_increasing_id())
        .repartitionByRange(*group, *order, "_row")
        .withColumn("_block", F.spark_partition_id())
    )
    held = blocks.groupBy("_block", *group).agg(*[F.sum(value).alias(f"_{name}") for name, value in totals.items()],
                                                F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = held.select(
        F.col("_block").alias("_in"),
        *[F.col(g).alias(f"_of_{g}") for g in group],
        *[F.sum(f"_{name}").over(earlier).alias(f"_{name}") for name in totals],
        F.sum("_rows").over(earlier).alias("_rows"),
    ).where(F.col("_rows").isNotNull()).drop("_rows")
    same = reduce(
        lambda condition, g: condition & blocks[g].eqNullSafe(carried[f"_of_{g}"]),
        group,
        blocks["_block"] == carried["_in"],
    )
    before = Window.partitionBy("_block", *group).orderBy(*order, "_row").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.join(F.broadcast(carried), same, "left").select(
        *df.columns,
        *[
            (F.coalesce(f"_{name}", F.lit(0)) + F.coalesce(F.sum(value).over(before), F.lit(0))).alias(name)
            for name, value in totals.items()
        ],
    )
