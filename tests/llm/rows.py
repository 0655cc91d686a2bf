"""Small documents with the odd cases every operator has to bear."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, kept string, score string"


def odd_documents(spark):
    """Nulls in every column, empty, blank and very long texts, ties, repeated rows and clashing column names."""
    long_text = "thing other place " * 8_000
    rows = [
        (1, "the cat sat on the mat", "en", "a", 22, 1, "x", "s"),
        (2, "the cat sat on the mat", "en", "b", 22, 1, "x", "s"),
        (2, "the cat sat on the mat", "en", "b", 22, 1, "x", "s"),
        (3, None, "en", "a", None, 1, "x", None),
        (4, "", None, None, 0, None, None, "s"),
        (5, " \n\t ", "de", "b", 4, 1, "x", "s"),
        (6, long_text, "en", "a", len(long_text), 1, "x", "s"),
        (None, "der hund und die katze", "de", None, 22, 1, "x", "s"),
        (7, "der hund und die katze schlafen", "de", "c", 31, 1, "x", "s"),
        (8, "1234 !!! ???", None, "c", 12, 1, "x", "s"),
        (8, "zwei texte unter einer nummer", "de", "c", 29, 1, "x", "s"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
