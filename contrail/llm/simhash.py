"""Near duplicates by SimHash: texts whose fingerprints differ in few bits.

A fingerprint has 64 bits, each set when it is set in over half the hashes of
the text's shingles (runs of words, repeats included). Equal fingerprints are
one node. By the pigeonhole principle, fingerprints that differ in few bits
agree on all but as many of their blocks, so pairs are looked for among
fingerprints with equal blocks and verified by Hamming distance.

A text with fewer words than a shingle is one shingle; a text without words,
or null, has fingerprint 0 and is linked like any other. Repeated rows share
their answer. Rows with a null id are answered but never name a component
that has another id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.batches import by_name, map_in_arrow, text_slices
from contrail.llm.components import components
from contrail.llm.exact import keep_rows, text_digest
from contrail.scratch import saved
from contrail.sources.tables import read_table

SHINGLE = 3
MAX_BITS = 2
SEED = 42

# Blocks a fingerprint is cut into at first, and for buckets that hold more
# than CROWDED fingerprints. The finer keys leave so few bits open that no
# bucket holds more than 2 ** (MAX_BITS * 64 / FINE_BLOCKS) fingerprints.
COARSE_BLOCKS, FINE_BLOCKS = 4, 16
CROWDED = 256


def _fingerprints(texts: list[str], shingle: int) -> np.ndarray:
    digest = partial(xxhash.xxh64_intdigest, seed=SEED)
    hashes, sizes = [], []
    for text in texts:
        # On bytes, lower() and split() know only ASCII letters and white space.
        words = text.encode().lower().split()
        if len(words) > shingle:
            shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle))))
            count = len(words) - shingle + 1
        else:
            shingles, count = [b" ".join(words)] if words else [], min(len(words), 1)
        hashes.append(np.fromiter(map(digest, shingles), np.uint64, count))
        sizes.append(count)
    sizes = np.array(sizes)
    found = np.zeros(len(texts), np.uint64)
    has = sizes > 0
    if has.any():
        bits = np.unpackbits(np.concatenate(hashes).astype(">u8").view(np.uint8)).reshape(-1, 64)
        starts = (np.cumsum(sizes) - sizes)[has]
        counts = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
        found[has] = np.packbits(counts * 2 > sizes[has, None], axis=1).view(">u8").ravel()
    return found.view(np.int64)


def add_fingerprints(df: DataFrame, shingle: int = SHINGLE, text_col: str = "text") -> DataFrame:
    """Replace the text by ``fingerprint``, a signed 64-bit number."""
    kept = [f for f in df.schema.fields if f.name not in (text_col, "fingerprint")]
    names = [f.name for f in kept]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column(text_col)):
                rest = batch.slice(start, len(texts)).select(names)
                found = pa.array(_fingerprints(texts, shingle))
                yield pa.RecordBatch.from_arrays([*rest.columns, found], [*names, "fingerprint"])

    return map_in_arrow(df.select(*by_name(*names, text_col)), work, T.StructType([*kept, T.StructField("fingerprint", T.LongType())]))


def _block_keys(blocks: int, max_bits: int):
    """The fingerprint with every choice of ``max_bits`` blocks blanked, and the number of the choice."""
    width = 64 // blocks
    keys = []
    for number, blanked in enumerate(combinations(range(blocks), max_bits)):
        open_bits = sum(((1 << width) - 1) << (width * block) for block in blanked)
        mask = ~open_bits & ((1 << 64) - 1)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(number).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(signed)).alias("rest")))
    return F.inline(F.array(*keys))


def _verified(keyed: DataFrame, max_bits: int) -> DataFrame:
    other = keyed.select("choice", "rest", F.col("fingerprint").alias("b"))
    pairs = keyed.withColumnRenamed("fingerprint", "a").join(other, ["choice", "rest"])
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return pairs.where((F.col("a") < F.col("b")) & close).select("a", "b")


def close_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that differ in at most ``max_bits`` bits, each once.

    A fingerprint has a bounded number of such neighbours, so the pairs grow
    with the fingerprints. Members of crowded buckets are compared again under
    finer keys, which bounds the comparisons as well.
    """
    keyed = fingerprints.select("fingerprint", _block_keys(COARSE_BLOCKS, max_bits))
    bucket = Window.partitionBy("choice", "rest")
    keyed = saved(keyed.withColumn("members", F.count(F.lit(1)).over(bucket)).where("members > 1"))
    crowded = keyed.where(F.col("members") > CROWDED).select("fingerprint").distinct()
    fine = crowded.select("fingerprint", _block_keys(FINE_BLOCKS, max_bits))
    coarse = keyed.where(F.col("members") <= CROWDED).drop("members")
    return _verified(coarse, max_bits).unionByName(_verified(fine, max_bits)).distinct()


def near_duplicates(
    df: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``df``: id, text_sha256, fingerprint and component_id, the smallest id reachable over links."""
    texts = df.select(F.col(id_col).alias("id"), text_digest(text_col).alias("text_sha256"), F.col(text_col).alias("text"))
    rows = saved(add_fingerprints(texts, shingle))
    nodes = saved(rows.groupBy("fingerprint").agg(F.min("id").alias("first")))
    groups = saved(components(close_fingerprints(nodes, max_bits)))
    joined = nodes.join(groups, nodes["fingerprint"] == groups["node"], "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    answers = saved(joined.join(smallest, "component").select("fingerprint", "component", "component_id"))
    return rows.join(answers, "fingerprint").withColumnRenamed("id", id_col)


def drop_near_duplicates(
    df: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row of each component, that with the smallest id, with all its columns."""
    found = saved(near_duplicates(df, shingle, max_bits, id_col, text_col))
    key = F.struct(F.col(id_col).isNull(), id_col, "text_sha256")
    first = found.groupBy("component").agg(F.min(key).alias("first"))
    return keep_rows(df, found.join(first, "component").withColumn("kept", key == F.col("first")), id_col, text_col)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
