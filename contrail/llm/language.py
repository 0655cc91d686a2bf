"""Language of texts, with spans where a text mixes languages.

Every word is scored by a character model of each learned language, the
script of its letters narrowing the candidates. The best sequence of
languages under a penalty for each switch (Viterbi) labels the words; the
language with the most letters is the text's.

Words are what white space separates, so text in a script without spaces is
judged in long runs. A text without any letter, or null, is ``und``. Equal
texts get equal answers, and an empty table gives an empty result. Without any
labelled row to learn from, every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm.batches import by_name, map_in_arrow, text_slices
from contrail.sources.tables import read_table

UNDETERMINED = "und"

# The character model is fitted on about so many labelled documents per language.
DOCUMENTS_PER_LANGUAGE = 4_000

# Languages whose counts a task holds at a time.
HELD_LANGUAGES = 32

# Cost of changing language between two words, in natural log units.
SWITCH_PENALTY = 12.0

# First code point of each script's main letter ranges; a range ends where the next begins.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "other"), (0x0B80, "tamil"),
    (0x0C00, "other"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"),
    (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"),
    (0x3100, "han"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})

SYMBOLS = 64
BLOCK = 32

_tables: dict[str, np.ndarray] = {}


def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    if "letters" not in _tables:
        _tables["letters"] = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return _tables["letters"]


def _symbols(points: np.ndarray) -> np.ndarray:
    """Code points as symbols of the character model: a to z apart, all others shared out."""
    basic = (points >= 97) & (points <= 122)
    return np.where(basic, points - 96, 27 + points % (SYMBOLS - 27)).astype(np.int32)


def _words(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram of every letter and word end, the word it belongs to, and each word's script (-1 without letters)."""
    points = np.frombuffer("\n".join([*words, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = points == 10
    kept = ends | _letters()[points]
    word = np.cumsum(ends) - ends
    symbols = np.where(ends, 0, _symbols(points))[kept]
    word = word[kept]
    before = np.concatenate([[0], symbols[:-1]])
    earlier = np.where(before == 0, 0, np.concatenate([[0, 0], symbols[:-2]])[: len(symbols)])
    firsts = np.searchsorted([start for start, _ in SCRIPTS], points[kept], side="right") - 1
    codes = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])
    script = np.full(len(words), -1)
    letters = ~ends[kept]
    script[word[letters][::-1]] = codes[firsts[letters][::-1]]
    return (earlier * SYMBOLS + before) * SYMBOLS + symbols, word, script


@dataclass
class LanguageModel:
    """Log probabilities of trigrams per language, and which scripts each language uses."""

    languages: list[str]
    log_probability: np.ndarray  # language x trigram
    uses_script: np.ndarray  # language x script

    @classmethod
    def fit(cls, counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModel:
        """From the trigram and script counts of each language."""
        languages = sorted(counts)
        tables, scripts = [], []
        for language in languages:
            trigrams, script = counts[language]
            cube = trigrams.reshape(SYMBOLS, SYMBOLS, SYMBOLS).astype(np.float64)
            pairs = cube.sum(axis=0) + 0.1
            shorter = pairs / pairs.sum(axis=1, keepdims=True)
            model = (cube + 5.0 * shorter) / (cube.sum(axis=2, keepdims=True) + 5.0)
            tables.append(np.log(model).ravel())
            scripts.append(script >= 0.01 * script.sum())
        size = len(languages)
        return cls(
            languages,
            np.array(tables, dtype=np.float32).reshape(size, SYMBOLS**3),
            np.array(scripts, dtype=bool).reshape(size, len(SCRIPT_NAMES)),
        )

    def score(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Scores (word x language) and number of letters of each word."""
        trigrams, word, script = _words(words)
        scores = np.stack(
            [np.bincount(word, table[trigrams], minlength=len(words)) for table in self.log_probability], axis=1
        )
        fits = self.uses_script[:, script].T
        scores = np.where(fits | ~fits.any(axis=1, keepdims=True), scores, scores.min(axis=1, keepdims=True) - 50.0)
        letters = np.bincount(word, minlength=len(words)) - 1
        scores[letters == 0] = 0.0
        return scores, letters


def best_languages(scores: np.ndarray, lengths: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Viterbi labels for many texts at once.

    ``scores`` holds the words of all texts in order, ``lengths`` the number of
    words of each. Texts are cut into blocks of words. All blocks advance word
    by word together, once for each language a block may be entered with, and
    then the blocks of each text are chained, so a long text costs few steps.
    """
    count = scores.shape[1]
    blocks = -(-lengths // BLOCK)
    total = int(blocks.sum())
    first = np.cumsum(blocks) - blocks
    starts = np.cumsum(lengths) - lengths
    text = np.repeat(np.arange(len(lengths)), lengths)
    at = np.arange(len(scores)) - starts[text]
    row, step = first[text] + at // BLOCK, at % BLOCK
    padded = np.zeros((BLOCK, total, count))
    padded[step, row] = scores

    # best[block, entered, left]: the best score from one language to another across the block.
    best = np.where(np.eye(count, dtype=bool), 0.0, -np.inf)[None].repeat(total, axis=0)
    for now in padded:
        best = np.maximum(best, best.max(axis=2, keepdims=True) - penalty) + now[:, None, :]

    entry = np.zeros((total, count))
    for k in range(1, int(blocks.max(initial=0))):
        own = first[blocks > k] + k
        reached = (entry[own - 1][:, :, None] + best[own - 1]).max(axis=1)
        entry[own] = reached - reached.max(axis=1, keepdims=True)

    previous = np.empty((BLOCK, total, count), dtype=np.int32)
    state, stay = entry, np.arange(count)
    for t, now in enumerate(padded):
        top = state.argmax(axis=1)[:, None]
        switched = np.take_along_axis(state, top, axis=1) - penalty
        previous[t] = np.where(switched > state, top, stay)
        state = np.maximum(state, switched) + now

    # For every language a block may end with, the language it was entered with.
    came = np.broadcast_to(stay, (total, count))
    for t in range(BLOCK - 1, -1, -1):
        came = np.take_along_axis(previous[t], came, axis=1)
    end = np.zeros(total, dtype=np.int64)
    has = blocks > 0
    lasts = first[has] + blocks[has] - 1
    end[lasts] = state[lasts].argmax(axis=1)
    for k in range(int(blocks.max(initial=0)) - 1, 0, -1):
        own = first[blocks > k] + k
        end[own - 1] = came[own, end[own]]

    labels = np.empty((BLOCK, total), dtype=np.int32)
    rows = np.arange(total)
    for t in range(BLOCK - 1, -1, -1):
        labels[t] = end
        end = previous[t][rows, end]
    return labels[step, row]


def _count_trigrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Trigram and script counts of a partition's languages as bytes, sent on whenever many languages are held."""
    held: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def flush() -> pd.DataFrame:
        rows = [(language, t.tobytes(), s.tobytes()) for language, (t, s) in held.items()]
        held.clear()
        return pd.DataFrame(rows, columns=["lang", "trigrams", "scripts"])

    for batch in batches:
        for language, texts in batch.groupby("lang")["text"]:
            trigrams, scripts = held.setdefault(
                language, (np.zeros(SYMBOLS**3, np.int64), np.zeros(len(SCRIPT_NAMES), np.int64))
            )
            for text in texts:
                found, _, script = _words(text.lower().split())
                trigrams += np.bincount(found, minlength=SYMBOLS**3)
                scripts += np.bincount(script[script >= 0], minlength=len(SCRIPT_NAMES))
            if len(held) >= HELD_LANGUAGES:
                yield flush()
    if held:
        yield flush()


def learn_languages(
    labelled: DataFrame,
    id_col: str = "doc_id",
    documents: int = DOCUMENTS_PER_LANGUAGE,
    tasks: int = 12,
) -> LanguageModel:
    """Fit a character model of every ``lang`` on a bounded sample of its rows with ``text``.

    Rows are chosen by a hash of their id, about ``documents`` per language.
    """
    usable = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select(F.col(id_col).alias("id"), "text", "lang")
    sizes = usable.groupBy("lang").count()
    chance = F.pmod(F.xxhash64(F.lit(3), "id"), F.lit(1_000_000)) / 1_000_000
    chosen = usable.join(F.broadcast(sizes), "lang").where(chance < F.lit(documents) / F.col("count"))
    sample = chosen.select("lang", "text").repartition(tasks)
    counted = sample.mapInPandas(_count_trigrams, "lang string, trigrams binary, scripts binary")
    counts: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for row in counted.toLocalIterator():
        trigrams, scripts = np.frombuffer(row["trigrams"], np.int64), np.frombuffer(row["scripts"], np.int64)
        if row["lang"] in counts:
            trigrams, scripts = counts[row["lang"]][0] + trigrams, counts[row["lang"]][1] + scripts
        counts[row["lang"]] = trigrams, scripts
    return LanguageModel.fit(counts)


def _predict(model: LanguageModel, texts: list[str]) -> Iterator[tuple[str, float, list[dict]]]:
    """(language, share of the letters in it, spans) of each text."""
    split = [text.lower().split() for text in texts]
    lengths = np.fromiter(map(len, split), np.int64, len(split))
    number: dict[str, int] = {}
    word = np.fromiter(
        (number.setdefault(w, len(number)) for words in split for w in words), np.int64, int(lengths.sum())
    )
    if not number or not model.languages:
        yield from ((UNDETERMINED, 0.0, []) for _ in texts)
        return
    scores, letters = model.score(list(number))
    labels, letters = best_languages(scores[word], lengths), letters[word]
    text = np.repeat(np.arange(len(texts)), lengths)
    size = len(model.languages)
    weight = np.bincount(text * size + labels, letters, minlength=len(texts) * size).reshape(-1, size)
    best, total = weight.argmax(axis=1), weight.sum(axis=1)
    changes = np.flatnonzero(np.diff(text * size + labels, prepend=-1))
    bounds = np.searchsorted(text[changes], np.arange(len(texts) + 1))
    ends = np.append(changes[1:], len(word))
    starts = np.cumsum(lengths) - lengths
    for n in range(len(texts)):
        if not total[n]:
            yield UNDETERMINED, 0.0, []
            continue
        spans = [
            {"first_word": int(a - starts[n]), "words": int(b - a), "lang": model.languages[labels[a]]}
            for a, b in zip(changes[bounds[n] : bounds[n + 1]], ends[bounds[n] : bounds[n + 1]])
        ]
        yield model.languages[best[n]], float(weight[n, best[n]] / total[n]), spans


SPANS = T.ArrayType(
    T.StructType([
        T.StructField("first_word", T.IntegerType()),
        T.StructField("words", T.IntegerType()),
        T.StructField("lang", T.StringType()),
    ])
)
_ARROW_SPANS = pa.list_(pa.struct([("first_word", pa.int32()), ("words", pa.int32()), ("lang", pa.string())]))


def predict_languages(df: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add lang_pred, score (share of the letters in that language) and lang_spans.

    Columns of ``df`` with these names are replaced; all others are kept.
    """
    added = ["lang_pred", "score", "lang_spans"]
    kept = [f for f in df.schema.fields if f.name not in added]
    shared = df.sparkSession.sparkContext.broadcast(model)
    # Labelling takes memory by the square of the number of languages, so many languages get shorter runs of texts.
    characters = int(2_000_000 * min(1.0, (16 / max(1, len(model.languages))) ** 2))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column(text_col), characters):
                language, score, spans = zip(*_predict(shared.value, texts))
                rest = batch.slice(start, len(texts))
                columns = [pa.array(language), pa.array(score), pa.array(spans, _ARROW_SPANS)]
                yield pa.RecordBatch.from_arrays([*rest.columns, *columns], [*rest.schema.names, *added])

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    schema = T.StructType([*kept, *fields, T.StructField("lang_spans", SPANS)])
    return map_in_arrow(df.select(*by_name(*[f.name for f in kept])), predict, schema)


def id_remainder(id_col: str, divisor: int):
    """Remainder of the CRC-32 of the id as text; null for a null id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % divisor


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of learning."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(id_remainder("doc_id", 4) == 2, F.lit(False))
    model = learn_languages(documents.where(~held_out))
    marked = documents.select("doc_id", held_out.alias("held_out"), "text")
    return predict_languages(marked, model).select("doc_id", "held_out", "lang_pred", "score", "lang_spans")
