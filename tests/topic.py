"""A folder of Parquet files that a stream reads as a topic, filled one delivery at a time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession


class FileTopic:
    def __init__(self, path: str, rows: DataFrame):
        self.path = path
        self.schema = rows.schema
        rows.limit(0).write.parquet(path)

    def publish(self, rows: DataFrame) -> None:
        rows.select(*self.schema.fieldNames()).coalesce(2).write.mode("append").parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        return spark.readStream.schema(self.schema).option("maxFilesPerTrigger", "1").parquet(self.path)


def deliver(topic: FileTopic, rows: DataFrame, order: Column, cuts: list, start) -> None:
    """Publish ``rows`` cut at values of ``order``, running a new start of the query after each part."""
    for low, high in zip([None, *cuts], [*cuts, None]):
        part = rows if low is None else rows.where(order >= low)
        topic.publish(part if high is None else part.where(order < high))
        query = start()
        query.awaitTermination()
        assert query.exception() is None
