"""Result tables that readers look up while jobs renew them, as plain Parquet folders.

A :class:`WholeTable` is written anew every time, to a folder of its own, and
readers take the newest folder whose write was committed, so they see the previous
or the new table and never a mix. A :class:`PartitionedTable` stays in place and
has only those partitions overwritten whose rows changed.

One job at a time may write to a table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.scratch import saved
from contrail.sinks.files import delete_tree, file_names, is_folder

KEPT = 2


class WholeTable:
    """A table replaced as a whole.

    Rows are sorted by ``sort_by``, the column that lookups name, so that
    Parquet's statistics let them skip most of the files.
    """

    def __init__(self, spark: SparkSession, path: str, sort_by: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.sort_by = sort_by
        self._written: list[str] = []

    def _newest(self, before: int | None = None) -> str | None:
        """Folder of the newest committed write, or of the newest one with a number below ``before``."""
        for name in sorted(file_names(self.spark, self.path), reverse=True):
            number = name.partition("-")[0]
            if number.isdigit() and (before is None or int(number) < before):
                if "_SUCCESS" in file_names(self.spark, f"{self.path}/{name}"):
                    return name
        return None

    def number(self) -> int | None:
        """Number of the current table, or None if there is none yet."""
        name = self._newest()
        return name and int(name.partition("-")[0])

    def built_from(self) -> str | None:
        """What the writer of the current table said it was built from."""
        name = self._newest()
        return name and name.partition("-")[2]

    def read(self, before: int | None = None) -> DataFrame | None:
        """The current table, or the one that was current before the given number."""
        name = self._newest(before)
        return None if name is None else self.spark.read.parquet(f"{self.path}/{name}")

    def replace(self, rows: DataFrame, number: int | None = None, built_from: str = "") -> None:
        """Make ``rows`` the table.

        A micro-batch passes its id as ``number``, so that repeating the batch
        replaces its own earlier attempt. ``built_from`` becomes part of a folder's name.
        Of the tables written by this object the last :data:`KEPT` stay for readers.
        """
        number = (self.number() or 0) + 1 if number is None else number
        name = f"{number:012d}-{built_from}"
        if self.sort_by:
            rows = rows.hint("rebalance", self.sort_by).sortWithinPartitions(self.sort_by)
        rows.write.mode("overwrite").parquet(f"{self.path}/{name}")
        self._written = [n for n in self._written if n != name] + [name]
        while len(self._written) > KEPT:
            delete_tree(self.spark, f"{self.path}/{self._written.pop(0)}")


    def upsert(self, rows: DataFrame, keys: Sequence[str], number: int) -> None:
        """Put ``rows`` in the place of rows with the same keys in the table before ``number``, and keep all others."""
        before = self.read(before=number)
        if before is not None:
            rows = saved(rows)
            rows = before.join(rows, list(keys), "left_anti").select(*rows.columns).unionByName(rows)
        self.replace(rows, number)


class PartitionedTable:
    """A table whose partitions, one per value of a column that is never null, are replaced one by one."""

    def __init__(self, spark: SparkSession, path: str, schema: str, partition: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition = partition

    def read(self) -> DataFrame:
        if not is_folder(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(self.path)
        return rows.select(*self.spark.createDataFrame([], self.schema).columns)

    def _stored(self, values: list) -> DataFrame:
        """Rows of the partitions with these values; no others are read."""
        return self.read().where(F.col(self.partition).isin(values))

    def replace(self, rows: DataFrame) -> None:
        """Replace every partition that ``rows`` has rows for; a partition that stays the same is not written."""
        rows = saved(rows.select(*self.read().columns))
        values = [r[0] for r in rows.select(self.partition).distinct().collect()]
        stored = self._stored(values)
        changed = rows.exceptAll(stored).unionByName(stored.exceptAll(rows)).select(self.partition).distinct()
        changed = [r[0] for r in changed.collect()]
        if changed:
            own = rows.where(F.col(self.partition).isin(changed)).hint("rebalance", self.partition)
            writer = own.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy(self.partition).parquet(self.path)

    def replace_all(self, rows: DataFrame) -> None:
        """Make ``rows`` the table; partitions without rows disappear."""
        own = rows.select(*self.read().columns).hint("rebalance", self.partition)
        own.write.mode("overwrite").partitionBy(self.partition).parquet(self.path)

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Put ``rows`` in the place of stored rows with the same keys, and keep all others."""
        rows = saved(rows.select(*self.read().columns))
        stored = self._stored([r[0] for r in rows.select(self.partition).distinct().collect()])
        self.replace(stored.join(rows, list(keys), "left_anti").unionByName(rows))
