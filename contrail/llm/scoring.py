"""Log-likelihood of whole documents under word counts and a recurrent language model.

Counts and the recurrent model both learn from every word of every training
document. Tasks train copies of the model on their own documents, and the copies
are averaged, round after round; each document belongs to one round.

Words are compared as 64-bit hashes. The most frequent ones, a fixed number, are
sent to every task; each document's other words find their counts by a join.

A text is lower-cased (A-Z), cut at ASCII white space and closed by an end mark that
counts as a token, so a null or empty text has one token. Repeated rows get equal
scores. Without training documents all words are unknown.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import recurrent
from contrail.llm.batches import text_slices
from contrail.llm.language import id_remainder
from contrail.scratch import saved
from contrail.sources.tables import read_table

# Words whose counts every task holds.
SHARED_WORDS = 1 << 18

# Rounds of training, and about how many words one copy of the model learns from in each.
ROUNDS = 2
WORDS_PER_TASK = 3_000_000

# Characters of text split at once.
SLICE = 8_000_000

END = b"\n"  # no word can be white space
_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?|"))
LOG10 = np.log(10)


def words_of(text: str) -> list[bytes]:
    """Words and the end mark; on bytes, lower() and split() know only ASCII."""
    return [*text.encode().lower().split(), END]


def split_texts(texts: list[str]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """What :func:`words_of` gives for many texts: distinct words, the number of each token's word, and tokens per text."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pa.array(texts, pa.large_string())))
    coded = split.flatten().dictionary_encode()
    found, codes = coded.dictionary, coded.indices.to_numpy()
    bounds = np.frombuffer(found.buffers()[1], np.int64, len(found) + 1).tolist() if len(found) else [0]
    data = found.buffers()[2].to_pybytes() if bounds[-1] else b""
    words = [data[start:end] for start, end in itertools.pairwise(bounds)]
    # White space at either end of a text leaves an empty string there, which is no word.
    real = codes != (words.index(b"") if b"" in words else -1)
    ends = np.concatenate([[0], np.cumsum(real)])[split.offsets.to_numpy()]
    return [*words, END], np.insert(codes[real], ends[1:], len(words)), np.diff(ends) + 1


def describe(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash and ending class of each distinct word.

    The ending is the last two bytes before a closing punctuation mark, together
    with whether there is one. It depends on the word alone: shorter words are
    filled up with spaces, so that a word has one ending in every task.
    """
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=0), words), np.uint64, len(words)).view(np.int64)
    data = np.frombuffer(b"  " + b"  ".join(words), np.uint8).astype(np.int64)
    last = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 2) - 1
    closed = _PUNCTUATION[data[last]].astype(np.int64)
    last = last - closed
    half = recurrent.ENDING_CLASSES // 2
    return hashes, (data[last] * 31 + data[last - 1] * 7) % half + half * closed


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts of each run of texts."""
    for batch in batches:
        for _, texts in text_slices(batch.column(0), SLICE):
            words, tokens, _ = split_texts(texts)
            counts = np.bincount(tokens, minlength=len(words))
            used = counts > 0
            columns = [*describe(words), counts]
            yield pa.RecordBatch.from_arrays([pa.array(c[used]) for c in columns], ["word", "ending", "n"])


def count_words(texts: DataFrame) -> DataFrame:
    """(word, ending, n) of the single text column of ``texts``."""
    counted = texts.mapInArrow(_count, "word long, ending long, n long")
    return saved(counted.groupBy("word", "ending").agg(F.sum("n").alias("n")))


@dataclass
class Vocabulary:
    """Counts of the shared words, and what smoothing needs of all others."""

    words: np.ndarray  # sorted hashes
    counts: np.ndarray
    symbols: np.ndarray  # of words with a place of their own, else -1
    top_counts: np.ndarray
    tokens: int
    distinct: int
    ending_tokens: np.ndarray
    ending_words: np.ndarray

    @classmethod
    def collect(cls, counts: DataFrame) -> Vocabulary:
        # Words are taken by classes of frequency, so that only the shared ones come to the driver.
        frequency = F.floor(F.log2("n") * 8)
        shared, lowest = 0, float("inf")
        for row in sorted(counts.groupBy(frequency.alias("f")).count().collect(), reverse=True):
            shared += row["count"]
            if shared > SHARED_WORDS:
                break
            lowest = row["f"]
        top = counts.where(frequency >= lowest).toPandas().sort_values(["n", "word"], ascending=[False, True])
        own = top[: recurrent.WORDS]
        tokens, words = np.zeros(recurrent.ENDING_CLASSES), np.zeros(recurrent.ENDING_CLASSES)
        for row in counts.groupBy("ending").agg(F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("words")).collect():
            tokens[row["ending"]], words[row["ending"]] = row["tokens"], row["words"]
        all_tokens, all_words = int(tokens.sum()), int(words.sum())
        np.subtract.at(tokens, own["ending"].to_numpy(np.int64), own["n"].to_numpy(np.float64))
        np.subtract.at(words, own["ending"].to_numpy(np.int64), 1)
        order = np.argsort(top["word"].to_numpy(np.int64))
        symbols = np.where(order < recurrent.WORDS, order, -1)
        return cls(
            top["word"].to_numpy(np.int64)[order], top["n"].to_numpy(np.int64)[order], symbols,
            own["n"].to_numpy(np.float64), all_tokens, all_words, tokens, words,
        )

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (-1: not shared) and own symbol (-1: none) of each hash."""
        if not len(self.words):
            return np.full(len(hashes), -1), np.full(len(hashes), -1)
        place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[place] == hashes
        return np.where(known, self.counts[place], -1), np.where(known, self.symbols[place], -1)


def _symbols(vocabulary: Vocabulary, texts: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of each text; and of all tokens in a row: text, hash, count and ending (-1 for own symbols)."""
    words, token, lengths = split_texts(texts)
    hashes, endings = describe(words)
    counts, own = vocabulary.look_up(hashes)
    symbols = np.where(own >= 0, own, recurrent.WORDS + endings).astype(np.int32)[token]
    text = np.repeat(np.arange(len(texts)), lengths)
    return (
        np.split(symbols, np.cumsum(lengths)[:-1]), text, hashes[token], counts[token], np.where(own >= 0, -1, endings)[token]
    )


def fit_model(training: DataFrame, vocabulary: Vocabulary) -> recurrent.Model:
    """Rounds of training in parallel; ``training`` has (id, text) of the vocabulary's documents."""
    spark = training.sparkSession
    model = recurrent.Model.start(vocabulary.top_counts, vocabulary.ending_tokens)
    tasks = max(1, round(vocabulary.tokens / ROUNDS / WORDS_PER_TASK))
    own_round = F.pmod(F.xxhash64(F.lit(9), "id"), F.lit(ROUNDS))
    known = spark.sparkContext.broadcast(vocabulary)
    for number in range(ROUNDS):
        start = spark.sparkContext.broadcast(model.flat())

        def learn(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            texts = [
                symbols for batch in batches for _, part in text_slices(batch.column(0), SLICE) for symbols in _symbols(known.value, part)[0]
            ]
            if texts:
                trained = recurrent.train(recurrent.Model.from_flat(start.value), texts).flat()
                yield pa.RecordBatch.from_arrays([pa.array([trained.tobytes()]), pa.array([1])], ["model", "copies"])

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, copies = None, 0
            for batch in batches:
                for model, n in zip(batch.column(0), batch.column(1)):
                    values = np.frombuffer(model.as_py(), np.float32)
                    total, copies = values if total is None else total + values, copies + n.as_py()
            if copies:
                yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()]), pa.array([copies])], ["model", "copies"])

        chosen = training.where(own_round == number).select("text")
        copies = chosen.repartition(tasks).mapInArrow(learn, "model binary, copies long")
        # Neither a task nor the driver holds more than about the square root of all copies.
        sums = copies.repartition(math.isqrt(tasks) + 1).mapInArrow(add, "model binary, copies long").collect()
        if sums:
            total = sum(np.frombuffer(row["model"], np.float32) for row in sums)
            model = recurrent.Model.from_flat(total / sum(row["copies"] for row in sums))
    return model


def _scorer(vocabulary, model):
    """Per document, all that the shared words and the model say, and the hashes of its other words."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, network = vocabulary.value, recurrent.Model.from_flat(model.value)
        all_words = np.log10(known.tokens + 0.5 * (known.distinct + 1))
        of_ending = np.log10(known.ending_tokens + 0.5 * (known.ending_words + 1))
        for batch in batches:
            for start, texts in text_slices(batch.column("text"), SLICE):
                symbols, text, hashes, counts, endings = _symbols(known, texts)
                rare, size = counts < 0, len(texts)
                logs = np.where(rare, 0.0, np.log10(np.maximum(counts, 0) + 0.5))
                base = np.bincount(text, logs - all_words, size)
                shared_ending = endings >= 0
                inside = np.where(shared_ending, logs - of_ending[endings], 0.0)
                score = recurrent.text_log_likelihoods(network, symbols) / LOG10 + np.bincount(text, inside, size)
                bounds = np.concatenate([[0], np.cumsum(np.bincount(text[rare], minlength=size))]).astype(np.int32)
                columns = [
                    pa.array(np.bincount(text, minlength=size)),
                    pa.array(np.bincount(text[counts > 0], minlength=size)),
                    pa.array(base),
                    pa.array(score),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(hashes[rare])),
                ]
                rest = batch.slice(start, size).select(["id", "held_out"])
                yield pa.RecordBatch.from_arrays(
                    [*rest.columns, *columns], ["id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare"]
                )

    return work


def score_texts(df: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores of every row, learnt from the rows that are not ``held_out``.

    Returns id, held_out, n_tokens, n_known, train_tokens, base_score (smoothed
    word frequencies) and score (the recurrent model), both as log10 probabilities.
    """
    rows = df.select(F.col(id_col).alias("id"), held_out.alias("held_out"), F.col(text_col).alias("text"))
    training = rows.where("NOT held_out")
    counts = count_words(training.select("text"))
    vocabulary = Vocabulary.collect(counts)
    model = fit_model(training.select("id", "text"), vocabulary)
    shared = df.sparkSession.sparkContext.broadcast(vocabulary), df.sparkSession.sparkContext.broadcast(model.flat())
    kind = rows.schema["id"].dataType.simpleString()
    scored = saved(
        rows.mapInArrow(
            _scorer(*shared),
            f"id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double, rare array<long>",
        ).withColumn("row", F.monotonically_increasing_id())
    )
    rare = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(counts.select("word", "n"), "word", "left")
        .groupBy("row")
        .agg(F.count("n").alias("known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.5))).alias("logs"))
    )
    logs = F.coalesce("logs", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col),
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + logs).alias("base_score"),
        (F.col("score") + logs).alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document; a fifth of the documents is held out of learning."""
    held_out = F.coalesce(id_remainder("doc_id", 5) == 1, F.lit(False))
    return score_texts(read_table(spark, tables_dir, "documents"), held_out)
