"""Near duplicates among embeddings: vectors with a cosine of at least a threshold.

Vectors are normalised, so close in angle means close in distance, and are
hashed by quantised random projections (p-stable hashing for the Euclidean
distance) into several tables. Vectors that share a bucket of any table are
compared exactly, in double precision. The number of projections grows with the
logarithm of the vectors so that buckets stay small, and the number of tables is
what finds a pair right at the threshold with probability :data:`RECALL`; closer
pairs are found almost surely.

Equal vectors are one node that counts its copies. Buckets above :data:`BLOCK`
vectors are cut into blocks, and every pair of blocks is compared by a task of
its own. Comparing gives counts and, per bucket, a star of links for each group,
never a list of all pairs.

Vectors that are null, empty, zero or have null or non-finite components link
with nothing, and neither do vectors of different length. Repeated rows count
as other vectors. An empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.components import components
from contrail.scratch import saved
from contrail.sources.tables import read_table

THRESHOLD = 0.95
RECALL = 0.995
BUCKET_SIZE = 4
BLOCK = 1_000

# Width of a quantisation step for vectors of length 1.
WIDTH = 2.0


def _collision(distance: float) -> float:
    """Chance that vectors this far apart fall into the same step of one projection."""
    steps = WIDTH / distance
    tail = math.erfc(steps / math.sqrt(2))
    return 1 - tail - 2 / (math.sqrt(2 * math.pi) * steps) * (1 - math.exp(-(steps**2) / 2))


def plan_tables(vectors: int, threshold: float = THRESHOLD, recall: float = RECALL) -> tuple[int, int]:
    """Projections per table and number of tables for so many vectors."""
    unrelated, border = _collision(math.sqrt(2)), _collision(math.sqrt(2 - 2 * threshold))
    projections = max(4, math.ceil(math.log(max(vectors, 1) / BUCKET_SIZE, 1 / unrelated)))
    return projections, math.ceil(math.log(1 - recall) / math.log(1 - border**projections))


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / largest
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _hasher(projections: int, tables: int):
    """Buckets of a partition's vectors, one per table."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, copies = batch.column("node").to_numpy(), batch.column("copies").to_numpy()
            vectors = batch.column("embedding")
            sizes = vectors.value_lengths().to_numpy()
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                unit = _unit(vectors.take(pa.array(own)).flatten().to_numpy().reshape(-1, size).astype(np.float64))
                random = np.random.default_rng(int(size))
                directions = random.normal(size=(size, projections * tables))
                shifts = random.uniform(0, WIDTH, projections * tables)
                steps = np.floor((unit @ directions + shifts) / WIDTH).astype(np.int64).reshape(-1, tables, projections)
                mixers = random.integers(1, 1 << 62, projections) | 1
                keys = ((steps * mixers).sum(axis=2) + int(size)) >> 31
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(nodes[own]),
                        pa.array(copies[own]),
                        pa.array([row.tobytes() for row in unit], pa.binary()),
                        pa.array(list(keys.astype(np.int32)), pa.list_(pa.int32())),
                    ],
                    ["node", "copies", "unit", "keys"],
                )

    return work


def _compare(rows: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Links of one bucket or pair of blocks: nodes, number of vectors newly linked, smallest node of their group.

    A pair that already shared a bucket of an earlier table was counted there.
    """
    unit = np.frombuffer(b"".join(rows["unit"].to_pylist()), np.float64).reshape(rows.num_rows, -1)
    linked = unit @ unit.T >= threshold
    np.fill_diagonal(linked, False)
    block = rows["block"].to_numpy()
    if block[0] != block[-1] or rows["first"][0].as_py() != rows["second"][0].as_py():
        linked &= block[:, None] != block[None, :]
    if not linked.any():
        return None
    table = rows["table"][0].as_py()
    keys = rows["keys"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
    new = linked.copy()
    for earlier in range(table):
        new &= keys[:, None, earlier] != keys[None, :, earlier]
    nodes, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
    lowest = nodes.copy()
    while True:
        around = np.where(linked, lowest[None, :], np.iinfo(np.int64).max).min(axis=1)
        lower = np.minimum(lowest, around)
        if (lower == lowest).all():
            break
        lowest = lower
    some = linked.any(axis=1)
    return nodes[some], (new @ copies)[some], lowest[some]


def _comparer(threshold: float):
    """Compares the runs of equal buckets in a sorted partition."""
    bucket = ["table", "key", "first", "second"]

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held = None
        for batch in batches:
            part = pa.Table.from_batches([batch])
            part = part if held is None else pa.concat_tables([held, part])
            columns = np.stack([part[name].to_numpy().astype(np.int64) for name in bucket])
            cuts = np.flatnonzero((np.diff(columns, axis=1) != 0).any(axis=0)) + 1
            bounds = [0, *cuts.tolist()]
            for start, end in zip(bounds, bounds[1:]):
                if end - start > 1:
                    yield part.slice(start, end - start)
            held = part.slice(bounds[-1])
        if held is not None and held.num_rows > 1:
            yield held

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches):
            found = _compare(rows, threshold)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["node", "links", "lowest"])

    return work


def similar_vectors(
    df: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """One row per row of ``df``: id, n_links (other vectors linked directly), component_id and kept."""
    vectors = df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    nodes = saved(
        vectors.where(usable)
        .groupBy("embedding")
        .agg(F.min("id").alias("smallest"), F.count(F.lit(1)).alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    projections, tables = plan_tables(nodes.count(), threshold, recall)
    hashed = saved(
        nodes.select("node", "copies", "embedding").mapInArrow(
            _hasher(projections, tables), "node long, copies long, unit binary, keys array<int>"
        )
    )
    sizes = hashed.select(F.posexplode("keys").alias("table", "key")).groupBy("table", "key").count()
    sizes = saved(sizes.where("count > 1").withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int")).drop("count"))
    entries = hashed.select("node", "copies", "unit", "keys", F.posexplode("keys").alias("table", "key"))
    blocked = (
        entries.join(sizes, ["table", "key"])
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("first", F.least("block", "other"))
        .withColumn("second", F.greatest("block", "other"))
    )
    bucket = ["table", "key", "first", "second"]
    links = saved(
        blocked.select(*bucket, "block", "node", "copies", "unit", "keys")
        .repartition(*bucket)
        .sortWithinPartitions(*bucket, "block")
        .mapInArrow(_comparer(threshold), "node long, links long, lowest long")
    )
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(links.select(F.col("node").alias("a"), F.col("lowest").alias("b")).distinct())
    placed = (
        nodes.join(counts, "node", "left")
        .join(groups, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    smallest = placed.groupBy("component").agg(F.min("smallest").alias("component_id"))
    answers = placed.join(smallest, "component").select(
        F.col("embedding").alias("_vector"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        "component_id",
    )
    linked = vectors.join(answers, vectors["embedding"] == answers["_vector"], "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
    return linked.withColumn("kept", F.col(id_col) == F.col("component_id"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of every embedding."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings"))
