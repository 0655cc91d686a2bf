"""Working through the texts of Arrow batches in runs of bounded size, beside columns of any name."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def by_name(*names: str) -> list[Column]:
    """Top-level columns whose names may hold dots or back quotes."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in names]


def map_in_arrow(df: DataFrame, work: Callable, schema) -> DataFrame:
    """``df.mapInArrow``, which by itself takes no column whose name holds a dot."""
    names = df.columns

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return work(batch.rename_columns(names) for batch in batches)

    return df.toDF(*[f"column_{n}" for n in range(len(names))]).mapInArrow(named, schema)


def text_slices(texts: pa.Array, characters: int = 2_000_000) -> Iterator[tuple[int, list[str]]]:
    """First row and texts of runs of about so many characters; a text is never cut and null counts as empty."""
    start, held, size = 0, [], 0
    for row, text in enumerate(texts):
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= characters:
            yield start, held
            start, held, size = row + 1, [], 0
    if held:
        yield start, held
