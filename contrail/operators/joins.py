"""Joins between flight legs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connect_legs(first: DataFrame, second: DataFrame, stopover_days: int = 2) -> DataFrame:
    """Pair each first leg X->Y on day D with each second leg Y->Z on day D + stopover_days.

    ``first`` has columns prefixed ``a_`` and ``second`` prefixed ``b_``, each
    with ``*_origin``, ``*_dest`` and ``*_date``. The shifted date is part of
    the equi-join key, so it plans as a hash or sort-merge join on
    (airport, day): a hub's legs are spread over its days, and adaptive
    execution splits any partition that is still skewed.
    """
    shifted = first.withColumn("_meet", F.date_add("a_date", stopover_days))
    cond = (shifted["a_dest"] == second["b_origin"]) & (shifted["_meet"] == second["b_date"])
    return shifted.join(second, cond, "inner").drop("_meet")
