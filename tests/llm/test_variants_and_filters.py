"""Spelling variants, whitening and URL verdicts, against plain Python on small tables."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from contrail.llm import spelling, urls, whitening

from tests.llm.rows import no_documents, odd_documents


def is_near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return len(longer) == len(shorter) + 1 and any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def plain_variants(words, shortest, least_count, ratio):
    counts = {w: n for w, n in Counter(words).items() if len(w) >= shortest and n >= least_count}
    near = {w: [v for v in counts if is_near(v, w)] for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= ratio * counts[word]:
            forms[word] = best
    rows = set()
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        rows.add((word, form, root, n, len(near[word]), counts.get(form)))
    return rows


@pytest.mark.parametrize("bits", [spelling.FILTER_BITS, 0.1])
def test_spelling_variants_match_comparing_all_words(spark, monkeypatch, bits):
    # With few bits nearly every edit passes the filters, and the exact join has to sort them out.
    monkeypatch.setattr(spelling, "FILTER_BITS", bits)
    rng = random.Random(5)
    words = []
    for _ in range(500):
        word = "".join(rng.choice("abzéÿ") for _ in range(rng.choice([1, 2, 3, 4, 5, 45])))
        words += [word] * rng.choice([1, 2, 3, 5, 40, 900])
    words += ["a" * 41, "a" * 42] * 2
    df = spark.createDataFrame([(w,) for w in words] + [(None,)], "word string").repartition(7)
    got = spelling.spelling_variants(df, shortest=2, least_count=2, form_ratio=4)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in got.collect()]
    expected = plain_variants(words, 2, 2, 4)
    assert len(rows) == len(expected) and set(rows) == expected
    assert any(form and form != root for _, form, root, *_ in rows)


def test_words_are_whole_runs_with_only_plain_capitals_lowered(spark):
    docs = spark.createDataFrame([(1, "Éa-B2cß"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.find_words(docs).collect()] == [(1, "Éa"), (1, "b"), (1, "cß")]
    assert spelling.spelling_variants(spelling.find_words(no_documents(spark))).count() == 0
    found = spelling.spelling_variants(spelling.find_words(odd_documents(spark)), shortest=5).collect()
    assert {r["word"]: r["n"] for r in found} == {"thing": 8_000, "other": 8_000, "place": 8_000, "katze": 2}


def covariance(rows: np.ndarray) -> np.ndarray:
    centred = rows - rows.mean(axis=0)
    return centred.T @ centred / len(rows)


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [9, 9, 9, 1, 1, 0], [1, 1, 1], [7], [1e9, 2, 1e-6, 0, 0, 0, 0], [0, 0]])
def test_components_rebuild_a_matrix_with_known_eigenvalues(values):
    basis, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values), len(values))))
    matrix = basis @ np.diag(np.array(values, float)) @ basis.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.spectral_components(matrix, len(values))
    assert found == pytest.approx(sorted(values, reverse=True), abs=1e-14 * max(values) + 1e-300)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.allclose(vectors @ np.diag(found) @ vectors.T, matrix, atol=1e-13 * max(1, *values))


def test_whitened_embeddings_match_eigenvectors(spark):
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(300, 8)) * np.arange(1, 9) / 9
    vectors = [(i, [float(v) for v in row]) for i, row in enumerate(rows)]
    vectors += [(1000 + i, vectors[7][1]) for i in range(150)]
    odd = [(-1, None), (-2, []), (-3, [None] + [0.5] * 7), (-4, [float("nan")] * 8), (-5, [float("inf")] * 8), (-6, [1.0, 2.0])]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").repartition(5)
    usable = whitening.usable_vectors(df)
    model = whitening.fit_whitening(usable)
    got = whitening.whiten(usable, model).collect()
    assert len(got) == 4 * len(vectors)

    x = np.floor(256 * rows).astype(int)
    values, directions = np.linalg.eigh(covariance(x))
    expected = (x - x.mean(axis=0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = np.zeros((300, 4))
    for row in got:
        assert row["n"] == 300 and row["identity_error"] < 1e-9
        source = 7 if row["id"] >= 1000 else row["id"]
        assert row["deviation"] == sum((300 * int(v) - int(s)) ** 2 for v, s in zip(x[source], x.sum(axis=0)))
        assert row["explained"] == pytest.approx(values[-row["component"]] / values.sum())
        if row["id"] < 1000:
            found[row["id"], row["component"] - 1] = row["whitened"]
    signs = np.sign((found * expected).sum(axis=0))
    assert np.allclose(found, expected * signs, atol=1e-9)


def test_vectors_without_variance_or_too_large_for_exact_squares(spark):
    same = whitening.usable_vectors(spark.createDataFrame([(1, [0.5, 1.0]), (1, [0.5, 1.0])], "vec_id long, embedding array<double>"))
    got = whitening.whiten(same, whitening.fit_whitening(same)).collect()
    assert [(r["id"], r["component"], r["deviation"], r["whitened"]) for r in sorted(got)] == [
        (1, 1, 0, None), (1, 1, 0, None), (1, 2, 0, None), (1, 2, 0, None)
    ]
    wide = whitening.usable_vectors(spark.createDataFrame([(1, [1e13]), (2, [-1e13])], "vec_id long, embedding array<double>"))
    got = whitening.whiten(wide, whitening.fit_whitening(wide)).collect()
    assert sorted((r["deviation"], round(abs(r["whitened"]), 9)) for r in got) == [(None, 1.0), (None, 1.0)]
    none = whitening.usable_vectors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<double>"))
    assert whitening.fit_whitening(none) is None


def test_rules_and_terms_decide_on_addresses(spark):
    # The addresses are made up for the test.
    cases = {
        "http://shop.example.net/de/1": ("shop.example.net", "/de/1", "net/", "block"),
        "HTTP://Shop.Example.NET/en/1?a=/de/": ("shop.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://casino.org/fr/x": ("casino.org", "/fr/x", "org/fr/", "allow"),
        "http://casino.org/FR/x": ("casino.org", "/FR/x", None, "block"),
        "http://anet/": ("anet", "/", None, "allow"),
        "http://net?x://y/z": ("net", "", None, "allow"),
        "http://essex.org/cheap": ("essex.org", "/cheap", None, "allow"),
        "http://cheap-pills.org#top": ("cheap-pills.org", "", None, "block"),
        "http://cheap.cheap.org/cheap": ("cheap.cheap.org", "/cheap", None, "allow"),
        "http://a.org/c%61sino2": ("a.org", "/c%61sino2", None, "block"),
        "no address": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://a.org/" + "y" * 100_000 + "/xxx": ("a.org", "/" + "y" * 100_000 + "/xxx", None, "block"),
    }
    rows = [(n, url, "extra") for n, url in enumerate(cases)]
    df = spark.createDataFrame(rows + rows[:1], "page_id long, url string, verdict string")
    got = urls.judge_urls(df).collect()
    assert len(got) == len(rows) + 1
    for row in got:
        assert tuple(row)[1:5] == cases[rows[row["page_id"]][1]]
    assert urls.judge_urls(df.limit(0)).count() == 0


def test_terms_are_found_as_by_searching_each(spark, small_dir):
    judge = urls.UrlJudge([], urls.TERM_WEIGHTS)
    pages = spark.read.parquet(f"{small_dir}/pages.parquet").select("url").collect()
    made_up = ["xxx" * 3, "hot-hot.girls1boys", "betting/bet", "ads"]
    for url in [r["url"] for r in pages] + made_up:
        expected = [t for t in sorted(urls.TERM_WEIGHTS) if re.search(rf"(?<![^\W\d_]){t}(?![^\W\d_])", url.lower())]
        assert judge.found_terms(url) == expected
