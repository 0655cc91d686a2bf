"""Mixing sources to target weights.

Each source gets its share of a budget of words by weight. A source may be
repeated only so often, so shares are clamped there and the excess goes to
the others by weight, until no share is above its limit. A source's target is
then met by whole repetitions of all its documents and one more repetition of
some, taken in seeded hash order until the target is reached.

Null texts have no words. Documents without a source form a source of their
own. Equal rows share their place in the hash order and are taken alike.
An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.ordering import running_totals
from contrail.scratch import saved
from contrail.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3
SEED = 20

# Documents of a source are summed in so many slices of the hash order before
# the slice in which the target falls is looked at row by row.
SLICES = 4_096


def word_count(text_col: str = "text"):
    """Number of words, runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Add ``weight``: the values of ``cycle`` repeated over the sources by code point, null last."""
    keyed = sources.withColumn("last", F.col("source").isNull()).withColumn("one", F.lit(1))
    numbered = running_totals(keyed, order=["last", "source"], totals={"place": "one"})
    weights = F.array(*[F.lit(w) for w in cycle])
    weight = F.element_at(weights, (F.col("place") % len(cycle) + 1).cast("int")).cast("double")
    return numbered.withColumn("weight", weight).drop("last", "one", "place")


def fill_targets(sources: DataFrame, budget: float, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to ``sources`` (source, source_size, weight): capped water-filling.

    ``level`` is the number of words per unit of weight. It rises while
    sources are clamped, and each pass over the sources yields the next one.
    """
    cap, share = F.lit(float(max_epochs)) * F.col("source_size"), F.col("weight")
    level, clamped = 0.0, -1
    while True:
        full = cap <= F.lit(level) * share
        row = sources.agg(
            F.count_if(full).alias("n"),
            F.sum(F.when(full, cap).otherwise(0.0)).alias("filled"),
            F.sum(F.when(full, 0.0).otherwise(share)).alias("open"),
        ).first()
        if row["n"] == clamped or not row["open"]:
            break
        level, clamped = (budget - row["filled"]) / row["open"], row["n"]
    if not row["open"]:
        return sources.withColumn("target", cap)
    return sources.withColumn("target", F.least(cap, F.lit(level) * share))


def plan_mix(documents: DataFrame, sources: DataFrame) -> DataFrame:
    """For each source, how often to take all its documents and which to take once more.

    ``documents`` has (source, size, place), ``sources`` a target per source.
    A document is taken once more when its place is at most ``cut``.
    """
    slice_of = F.shiftrightunsigned("place", 51)
    size = F.greatest("source_size", F.lit(1))
    whole = F.floor(F.col("target") / size)
    sources = sources.withColumn("whole", whole).withColumn("rest", F.col("target") - whole * F.col("source_size"))
    named = F.struct(F.col("source")).alias("key")
    slices = documents.groupBy(named, slice_of.alias("slice")).agg(F.sum("size").alias("size"))
    upto = Window.partitionBy("key").orderBy("slice")
    wanted = sources.select(F.struct("source").alias("key"), "rest").where("rest > 0")
    edges = (
        slices.withColumn("end", F.sum("size").over(upto))
        .join(wanted, "key")
        .where((F.col("end") >= F.col("rest")) & (F.col("end") - F.col("size") < F.col("rest")))
        .select("key", "slice", (F.col("end") - F.col("size")).alias("before"), "rest")
    )
    near = (
        documents.select(named, slice_of.alias("slice"), "place", "size")
        .join(edges, ["key", "slice"])
        .withColumn("sum", F.col("before") + F.sum("size").over(Window.partitionBy("key").orderBy("place")))
        .select("key", "place", F.abs(F.col("sum") - F.col("rest")).alias("miss"))
        .unionByName(
            edges.select(
                "key",
                (F.shiftleft(F.col("slice").cast("long"), 51) - 1).alias("place"),
                (F.col("rest") - F.col("before")).alias("miss"),
            )
        )
    )
    cuts = near.groupBy("key").agg(F.min_by("place", F.struct("miss", "place")).alias("cut"))
    planned = sources.withColumn("key", F.struct("source")).join(cuts, "key", "left").drop("key", "rest")
    return planned.withColumn("cut", F.coalesce("cut", F.lit(-1)))


def _place(seed: int, id_col: str, text_col: str):
    """Seeded place of a document in the order of selection, 63 bits."""
    return F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).bitwiseAND(F.lit((1 << 63) - 1))


def _copies(place="place", whole="whole", cut="cut"):
    """How often the mix takes a document."""
    return F.col(whole) + (F.col(place) <= F.col(cut)).cast("long")


def mix_documents(
    df: DataFrame, max_epochs: float = MAX_EPOCHS, seed: int = SEED, id_col: str = "doc_id", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes and places, and the plan of their sources.

    The budget is the size of all documents together.
    """
    place = _place(seed, id_col, text_col).alias("place")
    documents = saved(df.select(F.col(id_col).alias("id"), "source", word_count(text_col).alias("size"), place))
    sources = cycled_weights(documents.groupBy("source").agg(F.sum("size").alias("source_size")))
    sources = saved(sources)
    budget = sources.agg(F.sum("source_size")).first()[0] or 0
    return documents, saved(plan_mix(documents, fill_targets(sources, float(budget), max_epochs)))


def _with_plan(documents: DataFrame, plan: DataFrame) -> DataFrame:
    plan = plan.withColumnRenamed("source", "_source")
    return documents.join(plan, documents["source"].eqNullSafe(plan["_source"])).drop("_source")


def repeat_to_mix(df: DataFrame, max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """The rows of ``df``, each as often as the mix takes it."""
    _, plan = mix_documents(df, max_epochs, seed)
    # Packed into one column, the table's own columns can have any name.
    packed = df.select(F.struct("*").alias("packed"), "source", _place(seed, "doc_id", "text").alias("place"))
    copies = F.array_repeat(F.lit(True), _copies().cast("int"))
    return _with_plan(packed, plan).select("packed", F.explode(copies)).select("packed.*")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix of all documents takes."""
    documents, plan = mix_documents(read_table(spark, tables_dir, "documents"))
    return _with_plan(documents, plan).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * _copies()).alias("taken"), "source"
    )
