"""Ranking operators: global top-n, top-n per group and best row per group.

Every ranking uses a total order (ties broken by key) so results are
deterministic, and numbers rows from 1 without gaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OrderSpec = Sequence[Column | str]


def top_n(df: DataFrame, order: OrderSpec, n: int = 10, rank_col: str = "rank") -> DataFrame:
    """Global top ``n`` rows by ``order``, with their rank.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: each task keeps
    its own best ``n`` and only those reach the final task, so the work stays
    distributed however large the input; the rank is then numbered over at
    most ``n`` rows.
    """
    best = df.orderBy(*order).limit(n)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: OrderSpec, n: int = 10, rank_col: str = "rank"
) -> DataFrame:
    """At most ``n`` rows per group, ranked by ``order``; ties never extend a group.

    The filter on ``row_number`` lets Spark insert a group limit before the
    shuffle, so each task sends at most ``n`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def best_per_group(df: DataFrame, group: Sequence[str], order: OrderSpec) -> DataFrame:
    """The single best row per group (``top_n_per_group`` with ``n`` = 1)."""
    return top_n_per_group(df, group, order, 1, "_best").drop("_best")


def pack_top_map(
    ranked: DataFrame, group: Sequence[str], member: str, value: str, rank_col: str = "rank"
) -> DataFrame:
    """One row per group with a ``member -> value`` map of its ranked rows.

    Groups hold at most ``n`` rows after ranking, so the collected list is
    bounded by ``n``.
    """
    entries = F.sort_array(F.collect_list(F.struct(F.col(rank_col), F.col(member), F.col(value))))
    packed = F.map_from_arrays(
        F.transform(entries, lambda e: e[member]), F.transform(entries, lambda e: e[value])
    )
    return ranked.groupBy(*group).agg(packed.alias("entries"))
