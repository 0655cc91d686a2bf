"""Packing documents into shards: near equal ones, or the fewest of a fixed capacity.

Documents with equal text belong together and are never split. The groups are
packed best-fit-decreasing: by falling size, each goes to the shard with the
least room that still holds it, found in a balanced tree of the shards' free
space.

Groups of one size are interchangeable, and once a shard is the tightest that
holds such a group it stays the tightest until it is full. So packing needs only
the number of groups of each size, and takes them by the run. A table of ``b``
bytes has at most ``sqrt(2 b)`` different group sizes, however many groups it
has. Spark counts the sizes, numbers the groups of each size, and gives every
group the shard that its number falls to.

Null texts count as empty with no bytes. An empty table gives no rows. A group
larger than a fair share, or than the capacity, gets a shard of its own.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.exact import text_digest
from contrail.llm.ordering import running_totals
from contrail.scratch import saved
from contrail.sources.tables import read_table

SHARDS = 40
OVERHEAD = 16

# Groups with at least this share of all bytes find their shard by a broadcast
# table, which so has at most 4,000 rows; their copies may be very many.
LARGE_SHARE = 1 / 4_000

# Near equal shards are sought first at a capacity so little above the average.
SPARE = 1 / 20_000


class FreeSpace:
    """Shards ordered by free space in a treap: a binary tree balanced by random priorities."""

    def __init__(self):
        self.root = None
        self.random = random.Random(7)

    def _split(self, node, key):
        """Trees of the entries below ``key`` and of the others."""
        if node is None:
            return None, None
        priority, own, left, right = node
        if own < key:
            low, high = self._split(right, key)
            return (priority, own, left, low), high
        low, high = self._split(left, key)
        return low, (priority, own, high, right)

    def _join(self, low, high):
        if low is None or high is None:
            return low or high
        if low[0] > high[0]:
            return low[0], low[1], low[2], self._join(low[3], high)
        return high[0], high[1], self._join(low, high[2]), high[3]

    def add(self, free: int, shard: int) -> None:
        low, high = self._split(self.root, (free, shard))
        self.root = self._join(self._join(low, (self.random.random(), (free, shard), None, None)), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the (free, shard) with the least free space of at least ``size``."""
        found, node = None, self.root
        while node is not None:
            _, own, left, right = node
            if own[0] >= size:
                found, node = own, left
            else:
                node = right
        if found:
            low, rest = self._split(self.root, found)
            _, high = self._split(rest, (found[0], found[1] + 1))
            self.root = self._join(low, high)
        return found


def best_fit_decreasing(sizes: list[tuple[int, int]], capacity: int) -> list[tuple[int, int, int]]:
    """Pack groups, given as (size, number of groups) by falling size, into shards opened as needed.

    Returns (size, shard, number of groups) in the order of packing.
    """
    tree, placed, opened = FreeSpace(), [], 0
    for size, groups in sizes:
        while groups:
            found = tree.take_tightest(size)
            if found is None:
                found, opened = (max(capacity, size), opened), opened + 1
            free, shard = found
            fitting = min(groups, free // size)
            placed.append((size, shard, fitting))
            tree.add(free - fitting * size, shard)
            groups -= fitting
    return placed


def pack_evenly(sizes: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int]]:
    """Like :func:`best_fit_decreasing`, at the least capacity tried that needs no more than ``shards``."""
    alone, others, rest = [], list(sizes), sum(size * groups for size, groups in sizes)
    while others and len(alone) < shards - 1 and others[0][0] * (shards - len(alone)) >= rest:
        size, groups = others[0]
        alone.append((size, len(alone), 1))
        others[:1] = [(size, groups - 1)] if groups > 1 else []
        rest -= size
    if not others:
        return alone
    left = shards - len(alone)
    fair = max(-(-rest // left), others[0][0])
    spare = max(1, int(fair * SPARE))
    placed = best_fit_decreasing(others, fair)
    while max(shard for _, shard, _ in placed) >= left:
        placed = best_fit_decreasing(others, fair + spare)
        spare *= 2
    return alone + [(size, len(alone) + shard, groups) for size, shard, groups in placed]


def shard_documents(
    df: DataFrame,
    shards: int = SHARDS,
    capacity: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per row of ``df``: id, size, text_crc32, shard and slot, gapless from 0 within the shard.

    With a ``capacity`` in bytes, as few shards of that capacity as best-fit-decreasing
    needs are filled; otherwise ``shards`` near equal ones.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = saved(
        df.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.unhex(text_digest(text_col)).alias("digest"),
        )
    )
    groups = saved(rows.groupBy("digest").agg(F.sum("size").alias("group_size")).withColumn("one", F.lit(1)))
    counted = groups.groupBy("group_size").count().orderBy(F.desc("group_size")).collect()
    sizes = [(size, count) for size, count in counted]
    total = sum(size * count for size, count in sizes)

    numbered, plan = {}, []
    for size, shard, count in best_fit_decreasing(sizes, capacity) if capacity else pack_evenly(sizes, shards):
        first = numbered.get(size, 0)
        numbered[size] = first + count
        plan.append((size, first, first + count, shard))
    plan = df.sparkSession.createDataFrame(plan, "group_size long, first long, after long, shard int")
    homes = saved(
        running_totals(groups, ["digest"], {"number": "one"}, ["group_size"])
        .join(F.broadcast(plan), "group_size")
        .where((F.col("number") >= F.col("first")) & (F.col("number") < F.col("after")))
        .select("digest", "shard", (F.col("group_size") >= total * LARGE_SHARE).alias("large"))
    )
    large = F.broadcast(homes.where("large").select("digest", "shard"))
    small = homes.where("NOT large").select("digest", "shard")
    placed = rows.join(large, "digest").unionByName(rows.join(large, "digest", "left_anti").join(small, "digest"))
    return running_totals(placed.withColumn("one", F.lit(1)), ["digest"], {"slot": "one"}, ["shard"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot"
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, with shards of near equal bytes."""
    return shard_documents(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
