"""Intermediate tables in the shared folder, removed when the program ends.

Writing a table and reading it back cuts a plan's lineage the way
``checkpoint()`` does, but keeps the data columnar: later steps read only
the columns they need and the optimizer knows the table's true size.
"""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession

from contrail.session import shared_dir

_made: list[tuple[SparkSession, str]] = []


def new_folder(spark: SparkSession) -> str:
    """Path of a new folder below the shared folder that is removed when the program ends."""
    path = f"{shared_dir(spark)}/contrail/scratch/{uuid.uuid4().hex}"
    _made.append((spark, path))
    return path


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once below the shared folder and read back.

    The folder is new and belongs to this run. It stays until the program
    ends, because the returned frame and everything derived from it read it.
    """
    spark = df.sparkSession
    path = new_folder(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@atexit.register
def _remove_made() -> None:
    while _made:
        spark, path = _made.pop()
        try:
            target = spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(spark._jvm.org.apache.hadoop.conf.Configuration()).delete(target, True)
        except Exception:  # the JVM is already gone
            return
