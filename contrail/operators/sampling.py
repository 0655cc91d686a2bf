"""Stratified random sampling with per-stratum sizes close to n x fraction.

Each row gets a pseudo-random number from a seeded hash of its place in the
table's files, so the same seed and files always give the same sample and equal
rows are drawn apart. Every stratum takes the rows with the smallest numbers. Its
cut-off is found from counts: rows are counted by slice of the random numbers,
which also tells in which slice the cut-off lies, and only that slice is ranked.
No stratum is sorted as a whole, and the rows themselves are read once, with a
filter, after the cut-offs are known from the stratum column alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.scratch import saved

SLICES = 4_096


def row_number_drawn(seed: int) -> Column:
    """A random 52-bit number per row of a table read from files."""
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return F.shiftrightunsigned(place, 12)


def stratified_sample(df: DataFrame, stratum: str, fraction: float, seed: int = 42) -> DataFrame:
    """round(n x fraction) rows of each stratum of a table as read from files, every row equally likely."""
    key = F.struct(stratum).alias("_stratum")
    drawn = df.select(key, row_number_drawn(seed).alias("_drawn"))
    slice_of = F.shiftrightunsigned("_drawn", 40).alias("_slice")
    counts = saved(drawn.groupBy("_stratum", slice_of).agg(F.count(F.lit(1)).alias("_rows")))
    whole, upto = Window.partitionBy("_stratum"), Window.partitionBy("_stratum").orderBy("_slice")
    edges = (
        counts.withColumn("_wanted", F.round(F.sum("_rows").over(whole) * F.lit(float(fraction))).cast("bigint"))
        .withColumn("_before", F.sum("_rows").over(upto) - F.col("_rows"))
        .where("_before < _wanted AND _before + _rows >= _wanted")
        .select("_stratum", "_slice", (F.col("_wanted") - F.col("_before")).alias("_missing"))
    )
    last = F.row_number().over(Window.partitionBy("_stratum").orderBy("_drawn"))
    cuts = saved(
        drawn.withColumn("_slice", slice_of)
        .join(edges, ["_stratum", "_slice"])
        .withColumn("_place", last)
        .where("_place = _missing")
        .select("_stratum", F.col("_drawn").alias("_cut"))
    )
    keyed = df.withColumn("_drawn", row_number_drawn(seed)).withColumn("_stratum", F.struct(stratum))
    return keyed.join(cuts, "_stratum").where("_drawn <= _cut").select(*df.columns)
