"""Exact duplicates of whole texts, found from digests without user functions.

A frequent-items sketch (Misra-Gries) over the digests names the texts that
may be copied very often. Their counts and winners are verified exactly and,
being at most :data:`FREQUENT` rows, broadcast, so their copies are settled
where they lie. All other digests are shuffled and settled group by group;
what the sketch misses has few copies relative to the table.

Null texts count as empty. Of equal texts the row with the largest id stays;
null ids come last, and of rows that also share the id exactly one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.scratch import saved
from contrail.sources.tables import read_table

FREQUENT = 1_000
TRACKED = 10_000


def text_digest(text_col: str = "text"):
    """SHA-256 of the text in UTF-8, as lowercase hex."""
    return F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)


def find_frequent(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Id and digest of every row of ``df``, and the winners and group sizes of at most FREQUENT copied texts."""
    rows = saved(
        df.select(
            F.col(id_col).alias("id"),
            text_digest(text_col).alias("text_sha256"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    top = rows.agg(F.expr(f"approx_top_k(text_sha256, {FREQUENT}, {TRACKED})").alias("top"))
    candidates = top.select(F.inline("top")).select(F.col("item").alias("text_sha256"))
    winners = (
        rows.join(F.broadcast(candidates), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(F.max(F.struct("id", "row")).alias("last"), F.count(F.lit(1)).alias("group_size"))
    )
    return rows, saved(winners)


def _settle(rows: DataFrame, winners: DataFrame, id_col: str) -> tuple[DataFrame, DataFrame]:
    """Decisions on the copies of frequent texts, and on all other rows."""
    same_text = Window.partitionBy("text_sha256")
    others = (
        rows.join(F.broadcast(winners), "text_sha256", "left_anti")
        .withColumn("last", F.max(F.struct("id", "row")).over(same_text))
        .withColumn("group_size", F.count(F.lit(1)).over(same_text))
    )
    decision = [
        F.col("id").alias(id_col),
        F.col("last.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("last.row")).alias("kept"),
        "text_sha256",
    ]
    return rows.join(F.broadcast(winners), "text_sha256").select(*decision), others.select(*decision)


def settle_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``df``: ``id_col``, keep_id, group_size, kept and text_sha256."""
    frequent, others = _settle(*find_frequent(df, id_col, text_col), id_col)
    return frequent.unionByName(others)


def keep_rows(df: DataFrame, decisions: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``df`` that ``decisions`` (id_col, text_sha256, kept) keeps, with all their columns.

    There is one decision per row, at most one of them ``kept`` among equal rows. Rows are
    matched by id and digest, so the copies of a frequent text spread over the join. What has
    to go grows with the table, so it is merged and never broadcast. Of equal rows one is left.
    """
    keys = decisions.groupBy(F.col(id_col).alias("of_id"), F.col("text_sha256").alias("of_text")).agg(
        F.max("kept").alias("kept"), F.count(F.lit(1)).alias("rows")
    )
    touched = saved(keys.where("NOT kept OR rows > 1"))
    # Packed into one column, the table's own columns can have any name.
    packed = df.select(F.struct("*").alias("packed"), F.col(id_col).alias("id"), text_digest(text_col).alias("digest"))

    def match(keys: DataFrame, how: str) -> DataFrame:
        same = packed["id"].eqNullSafe(keys["of_id"]) & (packed["digest"] == keys["of_text"])
        return packed.join(keys.hint("merge"), same, how)

    left = match(touched, "left_anti")
    repeated = touched.where("kept")
    if not repeated.isEmpty():
        left = left.unionByName(match(repeated, "left_semi").dropDuplicates(["id", "digest"]))
    return left.select("packed.*")


def drop_exact_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``df`` that stay, with all their columns.

    Copies of frequent texts go where they lie; only what is left is matched with the other decisions.
    """
    rows, winners = find_frequent(df, id_col, text_col)
    frequent, others = _settle(rows, winners, id_col)
    packed = df.select(F.struct("*").alias("packed"), F.col(id_col).alias("id"), text_digest(text_col).alias("text_sha256"))
    left = (
        packed.join(F.broadcast(winners.select("text_sha256", "last")), "text_sha256", "left")
        .where(F.col("last").isNull() | F.col("id").eqNullSafe(F.col("last.id")))
        .select("packed.*")
    )
    winning = frequent.where(F.col(id_col).eqNullSafe(F.col("keep_id")))
    return keep_rows(left, winning.unionByName(others), id_col, text_col)


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    return settle_duplicates(read_table(spark, tables_dir, "documents"))


# Reference SQL (DuckDB) for tables whose doc_id is unique.
EXACT_DUPLICATE_DOCUMENTS_SQL = """
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW w AS (PARTITION BY coalesce(text, ''))
"""
