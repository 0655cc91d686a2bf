"""Group spelling variants: words that differ by one letter, each with its usual form.

Two words are near if one inserted, deleted or replaced letter turns one into the
other. A word's form is its most frequent near word, if that is many times as
frequent; following forms from word to word leads to its root.

Near words are found by generating edits instead of comparing words: every word
produces its deletions and its replacements by an earlier letter, so of two near
words exactly one produces the other. The hundred or so edits of a word are only
hashed and looked up in Bloom filters of the vocabulary, one filter per word
length, so a task loads those of the lengths it meets. The few edits that pass are
spelled out and joined with the vocabulary, which removes the filters' errors.
The filters never take more than :data:`FILTER_BYTES`: a larger vocabulary only
lets more wrong edits reach the join.

Null and empty texts have no words; repeated rows count again. Equal frequencies
are decided by code-point order, and an empty table gives no rows.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.scratch import saved

WORDS = r"[A-Za-zÀ-ÿ]+"
# What words consist of once A-Z are in lower case.
LETTERS = string.ascii_lowercase + "".join(map(chr, range(0xC0, 0x100)))

SHORTEST = 7
LEAST_COUNT = 2
FORM_RATIO = 10

FILTER_BYTES = 128 << 20
FILTER_BITS = 16
# Words from this length on share a filter.
LONGEST_SHARD = 40
# Filters are built in pieces of so many 64-bit blocks.
PIECE = 1 << 16
PROBED_AT_ONCE = 4_096

# Hashes are sums of letter codes times powers of an odd number, so those of edits follow from the word's own.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def find_words(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, word) for every word of every text, with A-Z in lower case."""
    runs = F.explode(F.regexp_extract_all(F.col(f"`{text_col}`"), F.lit(WORDS), F.lit(0)))
    words = df.select(F.col(f"`{id_col}`").alias(id_col), runs.alias("word"))
    return words.withColumn("word", F.translate("word", string.ascii_uppercase, string.ascii_lowercase))


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(count: int) -> np.ndarray:
    powers = np.full(count, _BASE, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _letters(words: list[str]) -> np.ndarray:
    """Code points of words of equal length, a row per word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1).astype(np.uint64)


def _places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block of each hash in a filter, and the four bits it sets there."""
    hashes = _mixed(hashes)
    bits = np.zeros(len(hashes), np.uint64)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << ((hashes >> np.uint64(shift)) & np.uint64(63))
    return ((hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64), bits


def _by_length(words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Length and rows of runs of words of equal length."""
    lengths = np.array([len(word) for word in words])
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        for start in range(0, len(rows), PROBED_AT_ONCE):
            yield int(length), rows[start : start + PROBED_AT_ONCE]


def _filters(vocabulary: DataFrame) -> dict[int, Broadcast]:
    """A broadcast Bloom filter of the words of each length, as 64-bit blocks."""
    spark = vocabulary.sparkSession
    shard = F.least(F.length("word"), F.lit(LONGEST_SHARD)).alias("shard")
    counts = {row["shard"]: row["count"] for row in vocabulary.groupBy(shard).count().collect()}
    bits = min(FILTER_BITS, FILTER_BYTES * 8 / max(sum(counts.values()), 1))
    blocks = {shard: int(count * bits / 64) + 1 for shard, count in counts.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = np.array(batch.column("word").to_pylist(), object)
            for length, rows in _by_length(words):
                shard = min(length, LONGEST_SHARD)
                letters = _letters(list(words[rows]))
                block, mask = _places((_mixed(letters) * _powers(length)).sum(axis=1, dtype=np.uint64), blocks[shard])
                columns = [np.full(len(rows), shard), block // PIECE, block % PIECE, mask.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shard", "piece", "block", "mask"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            shards, numbers, block, mask = (column.to_numpy() for column in batch.columns)
            for key in set(zip(shards.tolist(), numbers.tolist())):
                own = (shards == key[0]) & (numbers == key[1])
                piece = pieces.setdefault(key, np.zeros(PIECE, np.uint64))
                np.bitwise_or.at(piece, block[own], mask[own].view(np.uint64))
        for (shard, number), piece in pieces.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard]), pa.array([number]), pa.array([piece.tobytes()], pa.binary())], ["shard", "piece", "bits"]
            )

    placed = vocabulary.select("word").mapInArrow(place, "shard long, piece long, block long, mask long")
    pieces = placed.repartition("shard", "piece").mapInArrow(build, "shard long, piece long, bits binary")
    found = {shard: np.zeros(-(-count // PIECE) * PIECE, np.uint64) for shard, count in blocks.items()}
    for row in pieces.toLocalIterator():
        start = row["piece"] * PIECE
        found[row["shard"]][start : start + PIECE] = np.frombuffer(bytes(row["bits"]), np.uint64)
    return {shard: spark.sparkContext.broadcast(bits[: blocks[shard]]) for shard, bits in found.items()}


def _edits(letters: np.ndarray, alphabet: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, str]]:
    """Edits of words of equal length: their length, word rows, letter places, hashes and new letter."""
    size = letters.shape[1]
    powers, codes = _powers(size), _mixed(letters)
    terms = codes * powers
    until = np.cumsum(terms, axis=1, dtype=np.uint64)
    whole = until[:, -1:]
    if size > 1:
        shorter = until - terms + (whole - until) * _INVERSE
        # Deleting either of two equal neighbours gives the same word.
        fresh = np.ones(letters.shape, bool)
        fresh[:, 1:] = letters[:, 1:] != letters[:, :-1]
        rows, places = np.nonzero(fresh)
        yield size - 1, rows, places, shorter[rows, places], ""
    for letter, code in zip(alphabet, _mixed(alphabet)):
        rows, places = np.nonzero(letters > letter)
        if len(rows):
            changed = whole[rows, 0] + (code - codes[rows, places]) * powers[places]
            yield size, rows, places, changed, chr(letter)


def _likely_edits(vocabulary: DataFrame, alphabet: str) -> DataFrame:
    """(word, n, edit): edits of the vocabulary's words that pass the filters."""
    filters = _filters(vocabulary)
    codes = np.array(sorted(map(ord, alphabet)), np.uint64)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = np.array(batch.column("word").to_pylist(), object)
            for length, own in _by_length(words):
                sources, edits = [], []
                for size, rows, places, hashes, letter in _edits(_letters(list(words[own])), codes):
                    known = filters.get(min(size, LONGEST_SHARD))
                    if known is None:
                        continue
                    block, mask = _places(hashes, len(known.value))
                    for hit in np.flatnonzero(known.value[block] & mask == mask):
                        word, place = words[own[rows[hit]]], places[hit]
                        sources.append(own[rows[hit]])
                        edits.append(word[:place] + letter + word[place + 1 :])
                if edits:
                    found = batch.take(pa.array(sources))
                    yield pa.RecordBatch.from_arrays([*found.columns, pa.array(edits)], ["word", "n", "edit"])

    # Words of one length lie together, so that a task needs few filters.
    ranged = vocabulary.select("word", "n").repartitionByRange(F.length("word"), "word")
    return ranged.mapInArrow(probe, "word string, n long, edit string")


def near_words(vocabulary: DataFrame, alphabet: str = LETTERS) -> DataFrame:
    """(word, other, other_n) for both directions of every pair of near words of a vocabulary (word, n).

    Words may only differ in letters of ``alphabet``, apart from inserted and deleted ones.
    """
    likely = _likely_edits(vocabulary, alphabet)
    known = vocabulary.select(F.col("word").alias("edit"), F.col("n").alias("edit_n"))
    pairs = likely.join(known, "edit")
    ends = F.array(
        F.struct("word", F.col("edit").alias("other"), F.col("edit_n").alias("other_n")),
        F.struct(F.col("edit").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n")),
    )
    return pairs.select(F.inline(ends))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last word that following (word, form) leads to.

    Forms grow in frequency with every step, so there is no circle, and every pass doubles the steps taken.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        beyond = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        further = saved(roots.join(beyond, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), "beyond"))
        roots = further.drop("beyond")
        if further.where("beyond IS NOT NULL").isEmpty():
            return roots


def spelling_variants(
    words: DataFrame,
    shortest: int = SHORTEST,
    least_count: int = LEAST_COUNT,
    form_ratio: int = FORM_RATIO,
    alphabet: str = LETTERS,
) -> DataFrame:
    """One row per distinct ``word`` that is long and frequent enough: its form, root, count and near words."""
    long_enough = words.where(F.length("word") >= max(shortest, 1))
    counts = long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)
    vocabulary = saved(counts)
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("word"))).alias("best")
    near = near_words(vocabulary, alphabet).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    usual = -F.col("best.rank") >= form_ratio * F.col("n")
    found = saved(
        vocabulary.join(near, "word", "left").select(
            "word",
            F.when(usual, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, -F.col("best.rank")).alias("form_n"),
        )
    )
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
