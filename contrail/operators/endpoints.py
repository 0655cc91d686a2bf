"""Airport endpoints: one row per (airport, weight) for each end of a flight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def airport_endpoints(
    df: DataFrame,
    origin: Column | str = "origin",
    dest: Column | str = "dest",
    weight: Column | str | None = None,
) -> DataFrame:
    """Each row becomes an origin row and a destination row (a self-loop counts twice).

    ``explode`` of a two-element array stays inside the same stage as the
    scan; no shuffle is added.
    """
    o = F.col(origin) if isinstance(origin, str) else origin
    d = F.col(dest) if isinstance(dest, str) else dest
    cols = [F.explode(F.array(o, d)).alias("airport")]
    if weight is not None:
        cols.append((F.col(weight) if isinstance(weight, str) else weight).alias("weight"))
    return df.select(*cols)
