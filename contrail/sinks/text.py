"""Headerless text extracts, one line per row."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_lines(lines: DataFrame, path: str, compression: str | None = None) -> None:
    """Write a one-column ``line`` DataFrame as headerless text, replacing ``path``.

    Each task writes its own part file, so the write scales with the cluster;
    Spark's commit protocol makes the replacement appear whole.
    """
    writer = lines.select("line").write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a typed columnar (Parquet) table, replacing ``path``, and return it as stored.

    It is read back with the schema it was written with, so a table without
    rows is still a table.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
