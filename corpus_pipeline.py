"""A text corpus made ready for training, in stages.

Each stage takes the documents its predecessor kept, as a table with the columns
of ``documents``, and decides on all of them. :func:`run` writes every stage's
result to the shared folder and reads it again for the next one, so a lost
executor never sends the work back beyond the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.bpe import RANKS_FILE, read_ranks, token_digests
from contrail.llm.exact import drop_exact_duplicates
from contrail.llm.language import UNDETERMINED, learn_languages, predict_languages
from contrail.llm.mixing import repeat_to_mix
from contrail.llm.simhash import drop_near_duplicates
from contrail.scratch import saved
from contrail.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language; texts without any are dropped.

    If no document has a language to learn from, all texts with letters stay as they are.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # No other column may share a name with those of the prediction.
    plain = docs.toDF(*[name if name in ("text", "lang") else f"column_{n}" for n, name in enumerate(docs.columns)])
    found = predict_languages(plain, model).where(F.col("lang_pred") != UNDETERMINED)
    return found.withColumn("lang", F.col("lang_pred")).select(*plain.columns).toDF(*docs.columns)


def remove_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source has its share of the words."""
    return repeat_to_mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of every document of the mix."""
    return token_digests(docs, read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)))


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", remove_exact_duplicates),
    ("near deduplication", remove_near_duplicates),
    ("source mixing", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
