"""Secrets in texts: fixed patterns, and values that are hard to guess where a credential is expected.

Besides assigned passwords and tokens, access keys and long hex strings, a value
after words such as "passphrase" or "pwd" counts as a secret when guessing it is
expensive. The cost is that of the cheapest way to put the value together
from common words, dates, repeats, keyboard walks and brute-forced characters,
found by dynamic programming. So "password is required" is left alone. Common
words are the most frequent ones of the scanned texts, counted outside the places
where a credential is expected, so that a repeated secret never becomes one.

Every text is searched as a whole. Null texts count as empty and hold nothing;
repeated rows get equal answers, and an empty table gives no rows.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.batches import by_name, map_in_arrow, text_slices
from contrail.scratch import saved
from contrail.sources.tables import read_table

KINDS = ["assign", "access", "hex", "guess"]

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_LENGTH = 8
# A run that is too short holds no other match, so the lengths can be part of these patterns.
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

# Words that announce a credential, also at the end of a longer name, and the value that follows them.
CONTEXT_WORDS = ["password", "passwd", "passphrase", "passcode", "pwd", "secret", "token", "apikey", "api_key", "api key", "credential"]
CONTEXT = re.compile(
    r"(?:" + "|".join(CONTEXT_WORDS) + r""")s?["']?(?:\x20*[:=]|\x20+is)\x20*["']?([^\s"'<>]{6,})""",
    re.IGNORECASE | re.ASCII,
)

# A value is a secret from this cost on, in powers of ten of guesses.
SECRET_COST = 7.5

# Words and names that people often build passwords from, the most frequent first.
COMMON_WORDS = [
    "password", "admin", "welcome", "login", "secret", "master", "dragon", "monkey", "letmein", "football", "baseball",
    "sunshine", "princess", "shadow", "superman", "michael", "jordan", "hunter", "ranger", "buster", "soccer", "hockey",
    "killer", "george", "charlie", "andrew", "michelle", "love", "jessica", "pepper", "daniel", "access", "joshua",
    "maggie", "starwars", "silver", "william", "dallas", "yankees", "hello", "amanda", "orange", "biteme", "freedom",
    "computer", "thunder", "nicole", "ginger", "heather", "hammer", "summer", "winter", "spring", "autumn", "corvette",
    "taylor", "austin", "merlin", "matthew", "golfer", "cheese", "martin", "chelsea", "patrick", "richard", "diamond",
    "yellow", "bigdog", "asdfgh", "cowboy", "camaro", "anthony", "purple", "matrix", "falcon", "iloveyou", "test",
    "user", "guest", "root", "default", "changeme", "example", "token", "required", "value", "string", "null", "true",
    "false", "none", "unknown", "hidden", "redacted", "optional", "field", "the", "your", "this", "and", "must",
]
WORD_COST = {word: 0.5 + 2 * (rank + 1) / len(COMMON_WORDS) for rank, word in enumerate(COMMON_WORDS)}

# At most so many of the texts' most frequent words are known besides, up to this length.
TEXT_WORDS = 50_000
LONGEST_WORD = 24

# Rows of keys, and runs that are typed in order.
KEY_ROWS = ["`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz"]
NEXT_KEYS = {(a, b) for row in KEY_ROWS for a, b in zip(row, row[1:])} | {
    pair for upper, lower in zip(KEY_ROWS[:4], KEY_ROWS[1:4]) for pair in zip(upper, lower)
}
NEXT_KEYS |= {(b, a) for a, b in NEXT_KEYS}

DATES = [
    (re.compile(r"(?P<y>(?:19|20)\d\d)([-./]?)(?P<m>\d\d)\2(?P<d>\d\d)"), 4.6),
    (re.compile(r"(?P<d>\d\d)([-./]?)(?P<m>\d\d)\2(?P<y>(?:19|20)\d\d)"), 4.6),
    (re.compile(r"(?P<m>\d\d)([-./]?)(?P<d>\d\d)\2(?P<y>(?:19|20)\d\d)"), 4.6),
    (re.compile(r"(?:19|20)\d\d"), 2.1),
]
LONGEST_UNIT = 8


def _character_cost(character: str) -> float:
    if character.isascii() and (character.islower() or character.isdigit()):
        return 1.0
    return 1.4 if character.isalpha() else 1.5


def _is_date(match: re.Match) -> bool:
    parts = match.groupdict()
    if not parts:
        return True
    try:
        date(int(parts["y"]), int(parts["m"]), int(parts["d"]))
    except ValueError:
        return False
    return True


def _segments(value: str, lower: str, start: int, words: dict[str, float]) -> Iterator[tuple[int, float]]:
    """(end, cost) of every guessable piece of ``value`` that begins at ``start``."""
    yield start + 1, _character_cost(value[start])
    for end in range(start + 3, min(len(value), start + LONGEST_WORD) + 1):
        if lower[start:end] in words:
            mixed = 0.0 if value[start:end] == lower[start:end] else 0.5
            yield end, words[lower[start:end]] + mixed
    for pattern, cost in DATES:
        match = pattern.match(value, start)
        if match and _is_date(match):
            yield match.end(), cost
    unit_cost = 0.0
    for size in range(1, LONGEST_UNIT + 1):
        if start + 2 * size > len(value):
            break
        unit_cost += _character_cost(value[start + size - 1])
        unit, end = value[start : start + size], start + size
        # Only the first repeats are tried; the next piece goes on from there at little cost.
        while value.startswith(unit, end) and end < start + 64:
            end += size
        if end - start >= max(3, 2 * size):
            yield end, unit_cost + 0.5
    end = start + 1
    while end < len(value) and end < start + 64 and (lower[end - 1], lower[end]) in NEXT_KEYS:
        end += 1
        if end - start >= 3:
            yield end, 1.7 + 0.1 * (end - start)


def word_costs(df: DataFrame, text_col: str = "text") -> dict[str, float]:
    """Cost of each common word: the logarithm of its rank among the words of all texts, or less if it is in :data:`COMMON_WORDS`."""
    prose = F.regexp_replace(F.lower(text_col), CONTEXT.pattern, " ")
    words = df.select(F.explode(F.regexp_extract_all(prose, F.lit(r"\p{L}+(?:['-]\p{L}+)*"), F.lit(0))).alias("word"))
    counts = saved(words.where(F.length("word").between(3, LONGEST_WORD)).groupBy("word").count())
    # Only words above the last count that all fit with are sent to the program, not every task's best.
    sizes = counts.groupBy("count").agg(F.count(F.lit(1)).alias("words"))
    running = F.sum("words").over(Window.orderBy(F.desc("count")))
    over = sizes.withColumn("running", running).where(F.col("running") > TEXT_WORDS).agg(F.max("count")).first()[0]
    frequent = counts.where(F.col("count") > (over or 0)).collect()
    frequent.sort(key=lambda row: (-row["count"], row["word"]))
    costs = {row["word"]: max(0.5, math.log10(rank)) for rank, row in enumerate(frequent, 1)}
    return costs | {word: min(cost, costs.get(word, cost)) for word, cost in WORD_COST.items()}


def guess_cost(value: str, words: dict[str, float] = WORD_COST) -> float:
    """Logarithm to base 10 of the guesses that the cheapest construction of ``value`` takes."""
    lower = value.lower() if len(value.lower()) == len(value) else value
    best = [0.0, *[float("inf")] * len(value)]
    for start in range(len(value)):
        for end, cost in _segments(value, lower, start, words):
            best[end] = min(best[end], best[start] + cost)
    return best[-1]


def find_secrets(text: str, words: dict[str, float] = WORD_COST) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, in order of start and then of :data:`KINDS`."""
    found = [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)] if "AKIA" in text else []
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    lower = text.lower()
    if any(word in lower for word in ("passw", "secret", "token", "api")):
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LENGTH]
    if any(word in lower for word in CONTEXT_WORDS):
        known = {end for _, end, _ in found}
        for match in CONTEXT.finditer(text):
            value = match[1].rstrip(".,;:!?)")
            end = match.start(1) + len(value)
            if end not in known and guess_cost(value, words) >= SECRET_COST:
                found.append((match.start(1), end, "guess"))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


SPANS = "array<struct<start:int,end:int,kind:string>>"
_ARROW_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))


def scan_secrets(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text by ``secrets``, the code point ranges and kinds of what was found.

    A column that is already called ``secrets`` is replaced.
    """
    kept = [f for f in df.schema.fields if f.name not in (text_col, "secrets")]
    schema = T.StructType([*kept, T.StructField("secrets", T._parse_datatype_string(SPANS))])
    words = df.sparkSession.sparkContext.broadcast(word_costs(df, text_col))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column(batch.num_columns - 1)):
                spans = [
                    [{"start": a, "end": b, "kind": kind} for a, b, kind in find_secrets(text, words.value)] for text in texts
                ]
                rest = batch.slice(start, len(texts)).select(batch.schema.names[:-1])
                yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(spans, _ARROW_SPANS)], [*rest.schema.names, "secrets"])

    return map_in_arrow(df.select(*by_name(*[f.name for f in kept], text_col)), scan, schema)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the patterns' spans, and all spans."""
    found = scan_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    fixed = F.filter("secrets", lambda s: s["kind"] != "guess")
    return found.select(
        "doc_id",
        *[count(kind) for kind in KINDS[:-1]],
        F.sha2(listed(fixed), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        count(KINDS[-1]),
    )
