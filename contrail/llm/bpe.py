"""Byte-level BPE: texts to token ids and back.

Texts are cut at the tokenizer's split pattern. The distinct pieces of a
partition are encoded together by a recursive DuckDB query: one row per
(piece, position) joins the merge table, and every step contracts each
piece's leftmost pair of lowest rank until no pair is left. Decoding joins
ids with the vocabulary and concatenates in order.

Rows never meet, so the work is a map over partitions without a shuffle. Each
Python worker keeps the pieces it has already seen in a cache of fixed size.

Null texts count as empty and have no tokens. Repeated rows are encoded alike,
and the input's other columns are passed through or left out as documented.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.batches import by_name, map_in_arrow, text_slices
from contrail.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# The split pattern published with the rank files; white space is the Unicode property.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

# Words kept by a worker: so many recent ones, and as many from before.
CACHED_WORDS = 320_000
PIECES_PER_QUERY = 30_000

# Pieces from so many bytes on are encoded one by one; a query for one keeps about so many rows.
LONG_PIECE = 500
ROWS_PER_QUERY = 2_000_000

# Positions take the low 31 bits of a packed (rank, position) key, so the
# smallest key of a piece is its leftmost pair of lowest rank.
ENCODE_SQL = """
WITH RECURSIVE step(round, piece, pos, token) AS (
  SELECT 0, piece, pos, token FROM positions
  UNION ALL
  SELECT * FROM (
    WITH pairs AS MATERIALIZED (
      SELECT round, piece, pos, token, CASE WHEN lead(piece) OVER w = piece THEN lead(token) OVER w END AS next_token,
             CASE WHEN lag(piece) OVER w = piece THEN lag(pos) OVER w END AS previous_pos
      FROM step WINDOW w AS (ORDER BY piece, pos)),
    best AS (
      SELECT piece, min((merged::BIGINT << 31) + pos) AS key
      FROM pairs JOIN merges ON token = merges.first AND next_token = merges.second GROUP BY piece)
    SELECT round + 1, piece, pos, CASE WHEN pos = (key & 2147483647) THEN (key >> 31)::INT ELSE token END
    FROM pairs JOIN best USING (piece)
    WHERE previous_pos IS DISTINCT FROM (key & 2147483647)))
SELECT piece, pos, token
FROM step JOIN (SELECT piece, max(round) AS round FROM step GROUP BY piece) USING (piece, round)
"""

# The same for one long piece, by whole rounds: all pairs of the lowest rank are contracted at once, in a run of
# equal tokens every other one. If the new token could take part in a pair of a still lower rank ("early"), only
# the leftmost pair is. The query stops after some rounds, as it keeps the rows of each, and goes on from the last.
ENCODE_LONG_SQL = """
WITH RECURSIVE step(round, pos, token) AS (
  SELECT 0, pos, token FROM positions
  UNION ALL
  SELECT * FROM (
    WITH pairs AS (
      SELECT round, pos, token, lead(token) OVER w AS next_token, row_number() OVER w AS place FROM step WINDOW w AS (ORDER BY pos)),
    ranked AS MATERIALIZED (
      SELECT pairs.*, merged, early FROM pairs LEFT JOIN merges ON token = merges.first AND next_token = merges.second),
    best AS (
      SELECT merged AS lowest, min(place) AS leftmost FROM ranked WHERE merged IS NOT NULL GROUP BY merged ORDER BY merged LIMIT 1),
    runs AS (
      SELECT *, place - coalesce(max(CASE WHEN merged IS DISTINCT FROM lowest THEN place END) OVER (ORDER BY place), 0) AS along
      FROM ranked CROSS JOIN best),
    chosen AS (SELECT *, along % 2 = 1 AND (place = leftmost OR NOT early) AS contracted FROM runs)
    SELECT round + 1, pos, CASE WHEN contracted THEN lowest ELSE token END
    FROM (SELECT *, lag(contracted, 1, false) OVER (ORDER BY place) AS gone FROM chosen)
    WHERE NOT gone AND round < {}))
SELECT pos, token, round FROM step WHERE round = (SELECT max(round) FROM step) ORDER BY pos
"""

# Ids and their bytes in order. The vocabulary holds a token as text whose code points are its bytes.
DECODE_SQL = """
SELECT piece, count(*) AS ids, string_agg(token, ',' ORDER BY pos) AS ids_text, string_agg(bytes, '' ORDER BY pos) AS bytes
FROM {} JOIN vocabulary USING (token) GROUP BY piece ORDER BY piece
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, which are also their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Codec:
    """Encodes and decodes short pieces with DuckDB, one table at a time."""

    def __init__(self, ranks: dict[bytes, int]):
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.neighbours = np.zeros((256, 256), bool)
        self.neighbours[tuple(zip(*{pair for token in ranks for pair in zip(token, token[1:])}))] = True
        self.con = duckdb.connect(config={"threads": 1, "memory_limit": "160MB", "temp_directory": ""})
        rows = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        first, second, merged = np.array(rows, np.int32).T
        parts_of_lower = np.unique(np.concatenate([first[merged < first], second[merged < second]]))
        early = np.isin(merged, parts_of_lower)
        self._keep("merges", pa.table({"first": first, "second": second, "merged": merged, "early": early}))
        tokens = pa.array(ranks.values(), pa.int32())
        self._keep("vocabulary", pa.table({"token": tokens, "bytes": [t.decode("latin-1") for t in ranks]}))

    def _keep(self, name: str, table: pa.Table) -> None:
        self.con.register("incoming", table)
        self.con.execute(f"CREATE TABLE {name} AS SELECT * FROM incoming")
        self.con.unregister("incoming")

    def _ask(self, sql: str, name: str, table: pa.Table) -> pa.Table:
        self.con.register(name, table)
        try:
            return self.con.sql(sql).to_arrow_table()
        finally:
            self.con.unregister(name)

    def encode(self, pieces: list[bytes]) -> Iterator[tuple[int, str, str]]:
        """For each non-empty piece: number of ids, the ids as text, and the ids decoded again."""
        short = self._encode_short([piece for piece in pieces if len(piece) < LONG_PIECE])
        for piece in pieces:
            yield next(short) if len(piece) < LONG_PIECE else self._encode_long(piece)

    def _encode_long(self, piece: bytes) -> tuple[int, str, str]:
        data = np.frombuffer(piece, np.uint8)
        # Bytes that are neighbours in no token are never joined, so a piece falls apart between them.
        cuts = (np.flatnonzero(~self.neighbours[data[:-1], data[1:]]) + 1).tolist()
        if cuts:
            sizes, texts, decoded = zip(*self.encode([piece[a:b] for a, b in zip([0, *cuts], [*cuts, len(piece)])]))
            return sum(sizes), ",".join(texts), "".join(decoded)
        tokens, rounds, done = self.byte_ids[data], 0, -1
        while done == -1 or done == rounds:
            rounds = max(1, ROWS_PER_QUERY // len(tokens))
            positions = pa.table({"pos": np.arange(len(tokens), dtype=np.int32), "token": tokens})
            found = self._ask(ENCODE_LONG_SQL.format(rounds), "positions", positions)
            tokens, done = found["token"].to_numpy(), found["round"][0].as_py()
        table = pa.table({"piece": np.zeros(len(tokens), np.int32), "pos": np.arange(len(tokens)), "token": tokens})
        found = self._ask(DECODE_SQL.format("sequences"), "sequences", table)
        return found["ids"][0].as_py(), found["ids_text"][0].as_py(), found["bytes"][0].as_py()

    def _encode_short(self, pieces: list[bytes]) -> Iterator[tuple[int, str, str]]:
        if not pieces:
            return iter(())
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts = np.cumsum(lengths) - lengths
        data = np.frombuffer(b"".join(pieces), np.uint8)
        table = pa.table({
            "piece": np.repeat(np.arange(len(pieces), dtype=np.int32), lengths),
            "pos": (np.arange(len(data)) - np.repeat(starts, lengths)).astype(np.int32),
            "token": self.byte_ids[data],
        })
        found = self._ask(DECODE_SQL.format(f"({ENCODE_SQL})"), "positions", table)
        return zip(*(found[name].to_pylist() for name in ("ids", "ids_text", "bytes")))

    def decode(self, sequences: list[list[int]]) -> list[bytes]:
        """Bytes of each id sequence."""
        lengths = np.fromiter(map(len, sequences), np.int64, len(sequences))
        total = int(lengths.sum())
        table = pa.table({
            "piece": np.repeat(np.arange(len(sequences), dtype=np.int32), lengths),
            "pos": np.arange(total, dtype=np.int64),
            "token": np.fromiter(chain.from_iterable(sequences), np.int32, total),
        })
        out = [b""] * len(sequences)
        found = self._ask(DECODE_SQL.format("sequences"), "sequences", table)
        for piece, text in zip(found["piece"].to_pylist(), found["bytes"].to_pylist()):
            out[piece] = text.encode("latin-1")
        return out


class Encoder:
    """Encodes whole texts, word by word, keeping the words seen lately.

    A space before a visible character always starts a new piece, so a text
    is the sequence of its words, each but the first with a space before it,
    and each word is encoded on its own.
    """

    _split = regex.compile(SPLIT_PATTERN)
    _word_starts = regex.compile(r" (?=\P{White_Space})")
    _odd_space = re.compile(r" (?:\s|$)")

    def __init__(self, ranks: dict[bytes, int]):
        self.codec = Codec(ranks)
        self.words: dict[str, tuple[int, str, str]] = {}
        self.earlier: dict[str, tuple[int, str, str]] = {}

    def split(self, text: str) -> list[str]:
        """The words of ``text``, which joined by spaces give it back."""
        return self._word_starts.split(text) if self._odd_space.search(text) else text.split(" ")

    def learn(self, words: set[str]) -> None:
        """Have what :meth:`Codec.encode` gives for all of ``words`` at hand, from earlier texts where possible."""
        if len(self.words) > CACHED_WORDS:
            self.words, self.earlier = {}, self.words
        missing = words - self.words.keys()
        known = missing & self.earlier.keys()
        self.words.update(zip(known, map(self.earlier.__getitem__, known)))
        new = list(missing - known)
        for start in range(0, len(new), PIECES_PER_QUERY):
            part = new[start : start + PIECES_PER_QUERY]
            whole = {word for word in part if word[1:].isalpha() and word[0] == " "}
            split = {word: self._split.findall(word) for word in part if word not in whole}
            pieces = list(whole.union(chain.from_iterable(split.values())) - self.words.keys())
            # A piece is a word too, and often the same word without its punctuation.
            self.words.update(zip(pieces, self.codec.encode([piece.encode() for piece in pieces])))
            for word, own in split.items():
                if len(own) != 1:
                    sizes, texts, decoded = zip(*map(self.words.__getitem__, own)) if own else ((), (), ())
                    self.words[word] = sum(sizes), ",".join(texts), "".join(decoded)

    def encode(self, texts: list[str]) -> Iterator[list[tuple[int, str, str]]]:
        """For each text, its words' entries in order."""
        split = []
        for text in texts:
            first, *rest = self.split(text)
            split.append([first, *map(" ".__add__, rest)])
        self.learn(set(chain.from_iterable(split)))
        for words in split:
            yield [entry for entry in map(self.words.__getitem__, words) if entry[0]]


_encoders: dict[int, Encoder] = {}


def _encoder(key: int, ranks) -> Encoder:
    """The worker's encoder for these ranks, built on first use."""
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(ranks.value)
    return _encoders[key]


def _with_results(df: DataFrame, text_col: str, ranks: dict[bytes, int], fields: list[T.StructField], result) -> DataFrame:
    """``df`` without its text and with ``fields``; ``result`` gives their values for the entries of one text."""
    kept = [f for f in df.schema.fields if f.name != text_col and f.name not in {x.name for x in fields}]
    shared, key = df.sparkSession.sparkContext.broadcast(ranks), hash(frozenset(ranks.items()))
    arrow = pa.schema([(f.name, _ARROW[f.dataType.simpleString()]) for f in fields])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(key, shared)
        for batch in batches:
            for start, texts in text_slices(batch.column(text_col)):
                rows = [result(entries) for entries in encoder.encode(texts)]
                columns = [pa.array(column, type=kind) for column, kind in zip(zip(*rows), arrow.types)]
                rest = batch.slice(start, len(texts)).select([f.name for f in kept])
                yield pa.RecordBatch.from_arrays([*rest.columns, *columns], [*rest.schema.names, *arrow.names])

    source = df.select(*by_name(*[f.name for f in kept], text_col))
    return map_in_arrow(source, encode, T.StructType([*kept, *fields]))


_ARROW = {"array<int>": pa.list_(pa.int32()), "bigint": pa.int64(), "string": pa.string()}


def encode_texts(df: DataFrame, ranks: dict[bytes, int], text_col: str = "text") -> DataFrame:
    """Replace the text column by ``ids``, the token ids of the whole text.

    A column of ``df`` that is already called ``ids`` is replaced.
    """
    def result(entries):
        return ([int(i) for i in ",".join(e[1] for e in entries).split(",")] if entries else [],)

    return _with_results(df, text_col, ranks, [T.StructField("ids", T.ArrayType(T.IntegerType()))], result)


def decode_ids(df: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Replace the ids by the text they stand for; null ids give an empty text.

    Bytes that are no valid UTF-8, which only ids from elsewhere can give,
    become replacement characters. A column called ``text_col`` is replaced.
    """
    kept = [f for f in df.schema.fields if f.name not in (ids_col, text_col)]
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    key = hash(frozenset(ranks.items()))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _encoder(key, shared).codec
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = codec.decode([ids or [] for ids in part.column(ids_col).to_pylist()])
                text = pa.array([t.decode("utf-8", "replace") for t in texts], pa.string())
                rest = part.select([f.name for f in kept])
                yield pa.RecordBatch.from_arrays([*rest.columns, text], [*rest.schema.names, text_col])

    source = df.select(*by_name(*[f.name for f in kept], ids_col))
    return map_in_arrow(source, decode, T.StructType([*kept, T.StructField(text_col, T.StringType())]))


def token_digests(df: DataFrame, ranks: dict[bytes, int], text_col: str = "text") -> DataFrame:
    """Replace the text by its number of tokens and digests of its ids and of the ids decoded again.

    ``ids_sha256`` is over the decimal ids joined by commas. A text survived
    the round trip when ``decoded_sha256`` equals the digest of its UTF-8 bytes.
    """
    fields = [
        T.StructField("n_tokens", T.LongType()),
        T.StructField("ids_sha256", T.StringType()),
        T.StructField("decoded_sha256", T.StringType()),
    ]

    def result(entries):
        ids = hashlib.sha256(",".join([e[1] for e in entries]).encode())
        decoded = hashlib.sha256("".join([e[2] for e in entries]).encode("latin-1"))
        return sum([e[0] for e in entries]), ids.hexdigest(), decoded.hexdigest()

    return _with_results(df, text_col, ranks, fields, result)


def tokenize_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and round-trip digests of every document."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return token_digests(read_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks)
