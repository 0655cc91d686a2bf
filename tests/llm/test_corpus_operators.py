"""Mixing, exact duplicates, sharding, SimHash and the pipeline on small tables, against plain Python."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from contrail.llm import exact, mixing, sharding, simhash
from contrail.llm.components import components
from contrail.llm.ordering import running_totals

from tests.conftest import as_multiset, duck
from tests.llm.rows import no_documents, odd_documents


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_running_totals_restart_per_group_and_keep_ties_apart(spark):
    rows = [(g, n % 7, n) for g in ("a", None) for n in range(200)]
    df = spark.createDataFrame(rows, "g string, o int, v int").repartition(5)
    got = running_totals(df, ["o"], {"before": "v"}, ["g"]).collect()
    for group in ("a", None):
        own = sorted((r for r in got if r["g"] == group), key=lambda r: (r["o"], r["before"]))
        assert [r["o"] for r in own] == sorted(r["o"] for r in own)
        total = 0
        for row in sorted(own, key=lambda r: (r["o"], r["before"], r["v"])):
            assert row["before"] == total
            total += row["v"]


def test_components_of_chains_and_stars(spark):
    links = [(n, n + 1) for n in range(100, 160)] + [(7, n) for n in range(8, 40)] + [(500, 500), (3, 2), (2, 3)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{n: 100 for n in range(100, 161)}, **{n: 7 for n in range(7, 40)}, 500: 500, 2: 2, 3: 2}


def filled(sizes, weights, limit=3):
    """Water-filling with exact arithmetic on a few sources."""
    targets, left, open_sources = {}, sum(sizes.values()), set(sizes)
    while open_sources:
        level = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if level * weights[s] >= limit * sizes[s]}
        if not full:
            return targets | {s: level * weights[s] for s in open_sources}
        for s in full:
            targets[s] = limit * sizes[s]
            left -= targets[s]
        open_sources -= full
    return targets


def test_mix_reaches_clamped_targets(spark):
    rows = [(n, "word " * (1 + n % 5), source) for source, count in (("a", 900), ("b", 20), ("é", 400), (None, 3))
            for n in range(count)]
    docs, plan = mixing.mix_documents(documents(spark, rows))
    taken = mixing._with_plan(docs, plan).withColumn("taken", F.col("size") * mixing._copies()).collect()
    sizes, got = Counter(), Counter()
    for row in taken:
        sizes[row["source"]] += row["size"]
        got[row["source"]] += row["taken"]
        assert row["taken"] <= 3 * row["size"]
    expected = filled(sizes, {"a": 1, "b": 2, "é": 3, None: 1})
    for row in plan.collect():
        assert row["target"] == pytest.approx(expected[row["source"]])
        assert abs(got[row["source"]] - row["target"]) <= 3
    again = mixing.repeat_to_mix(documents(spark, rows)).groupBy("source").count().collect()
    assert len(again) == 4


def test_exact_duplicates_match_sql(spark, small_dir):
    got = exact.exact_duplicate_documents(spark, small_dir)
    expected = duck(small_dir).execute(exact.EXACT_DUPLICATE_DOCUMENTS_SQL)
    assert got.columns == [c[0] for c in expected.description]
    assert as_multiset(got.collect()) == as_multiset(expected.fetchall())


def test_exact_duplicates_of_odd_rows(spark):
    rows = exact.settle_duplicates(odd_documents(spark)).collect()
    groups = defaultdict(list)
    for row in rows:
        groups[row["text_sha256"]].append(row)
    assert len(rows) == 11 and sum(r["kept"] for r in rows) == len(groups) == 8
    cat = groups[hashlib.sha256(b"the cat sat on the mat").hexdigest()]
    assert {r["keep_id"] for r in cat} == {2} and {r["group_size"] for r in cat} == {3}
    assert {r["doc_id"] for r in groups[hashlib.sha256(b"").hexdigest()]} == {3, 4}
    kept = exact.drop_exact_duplicates(odd_documents(spark))
    assert kept.columns == odd_documents(spark).columns and kept.count() == 8


def test_frequent_and_rare_copies_are_settled_alike(spark, monkeypatch):
    monkeypatch.setattr(exact, "FREQUENT", 2)
    monkeypatch.setattr(exact, "TRACKED", 16)
    rows = [(n, f"text {n % 50 if n % 3 else 0}", "a") for n in range(600)]
    got = exact.settle_duplicates(documents(spark, rows)).collect()
    last = {text: n for n, text, _ in rows}
    assert {r["doc_id"]: r["keep_id"] for r in got} == {n: last[text] for n, text, _ in rows}


def plain_best_fit(sizes, capacity):
    """The shard of each size, trying every open shard."""
    free, shards = [], []
    for size in sorted(sizes, reverse=True):
        fitting = [(room, n) for n, room in enumerate(free) if room >= size]
        if not fitting:
            free.append(max(capacity, size))
            fitting = [(free[-1], len(free) - 1)]
        shards.append(min(fitting)[1])
        free[shards[-1]] -= size
    return shards


def test_best_fit_takes_the_tightest_shard():
    def packed(sizes, capacity):
        runs = sorted(Counter(sizes).items(), reverse=True)
        return [shard for _, shard, groups in sharding.best_fit_decreasing(runs, capacity) for _ in range(groups)]

    assert packed([7, 6, 4, 3, 2, 1], 10) == [0, 1, 1, 0, 2, 2]
    random.seed(4)
    for most in (400, 30, 1_500):
        sizes = [random.randint(1, most) for _ in range(500)]
        assert packed(sizes, 1_000) == plain_best_fit(sizes, 1_000)


def test_shards_of_fixed_capacity_are_those_of_plain_best_fit(spark):
    random.seed(8)
    rows = [(n, f"{n % 300} " + "x" * random.Random(n % 300).randint(0, 200), "a") for n in range(400)]
    got = sharding.shard_documents(documents(spark, rows), capacity=1_000).collect()
    texts, loads, sizes = dict((n, t) for n, t, _ in rows), defaultdict(Counter), Counter()
    for row in got:
        loads[row["shard"]][texts[row["doc_id"]]] += row["size"]
    for _, text, _ in rows:
        sizes[text] += len(text) + 16
    expected = defaultdict(list)
    for size, shard in zip(sorted(sizes.values(), reverse=True), plain_best_fit(sizes.values(), 1_000)):
        expected[shard].append(size)
    assert {shard: sorted(own.values(), reverse=True) for shard, own in loads.items()} == expected


def test_shards_are_even_gapless_and_keep_groups(spark):
    random.seed(5)
    rows = [(n, f"{n % 700} " + "x" * random.Random(n % 700).randint(0, 300), "a") for n in range(1_000)]
    got = sharding.shard_documents(documents(spark, rows), shards=10).collect()
    texts, loads, slots, homes = dict((n, t) for n, t, _ in rows), Counter(), defaultdict(list), defaultdict(set)
    for row in got:
        text = texts[row["doc_id"]]
        assert (row["size"], row["text_crc32"]) == (len(text) + 16, zlib.crc32(text.encode()))
        loads[row["shard"]] += row["size"]
        slots[row["shard"]].append(row["slot"])
        homes[text].add(row["shard"])
    assert len(loads) == 10 and max(loads.values()) - min(loads.values()) < 0.05 * max(loads.values())
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert all(len(own) == 1 for own in homes.values())
    assert sharding.shard_documents(odd_documents(spark)).count() == 11


def fingerprint(text, size=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k : k + size]) for k in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_their_definition(spark):
    df = odd_documents(spark)
    got = simhash.add_fingerprints(df.select("text", F.col("text").alias("copy"))).collect()
    assert all(r["fingerprint"] % 2**64 == fingerprint(r["copy"]) for r in got)


@pytest.mark.parametrize("crowded", [256, 2])
def test_close_fingerprints_equal_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    random.seed(6)
    values = {0, 1, -1}
    for _ in range(60):
        start = random.getrandbits(64)
        values |= {start ^ (1 << random.randrange(64)) ^ (1 << random.randrange(64)) for _ in range(5)}
    values = sorted({v - 2**64 if v >= 2**63 else v for v in values})
    got = simhash.close_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()
    expected = {(a, b) for a in values for b in values if a < b and ((a ^ b) % 2**64).bit_count() <= 2}
    assert sorted(map(tuple, got)) == sorted(expected)


def test_near_duplicates_of_odd_rows(spark):
    rows = simhash.near_duplicates(odd_documents(spark)).collect()
    by_id = {r["doc_id"]: r["component_id"] for r in rows}
    assert len(rows) == 11 and by_id[2] == 1 and by_id[4] == by_id[5] == 3
    kept = simhash.drop_near_duplicates(odd_documents(spark)).collect()
    assert len(kept) == len({r["component"] for r in rows})


def test_pipeline_bears_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == odd_documents(spark).columns, name
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() == docs.count() > 0
    docs = no_documents(spark)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0


def test_stages_keep_columns_of_any_name(spark):
    docs = odd_documents(spark)
    names = ["a.b", "c`d", "_digest", "_place", "_copy", "_plan", "packed", "id", "digest", "last", "place", "whole", "fingerprint"]
    for name in names:
        docs = docs.withColumn(name, F.concat(F.lit(name), F.coalesce(F.col("doc_id"), F.lit(0))))
    for title, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        rows = docs.collect()
        assert rows and all(row[name] == f"{name}{row['doc_id'] or 0}" for row in rows for name in names), title


def test_copies_of_frequent_texts_are_dropped(spark, monkeypatch):
    monkeypatch.setattr(exact, "FREQUENT", 2)
    monkeypatch.setattr(exact, "TRACKED", 16)
    rows = [(n // 2, f"text {n % 50 if n % 3 else 0}", "a") for n in range(600)] + [(299, "text 0", "a")] * 5
    kept = exact.drop_exact_duplicates(documents(spark, rows)).collect()
    last = {}
    for n, text, _ in rows:
        last[text] = max(n, last.get(text, 0))
    assert sorted((r["text"], r["doc_id"]) for r in kept) == sorted(last.items())


def test_operators_bear_empty_tables(spark):
    empty = no_documents(spark)
    assert exact.settle_duplicates(empty).count() == 0
    assert sharding.shard_documents(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0
    assert mixing.repeat_to_mix(empty).count() == 0


def test_texts_stay_when_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "12 !", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in corpus_pipeline.identify_language(spark, docs, "").collect()] == [(1, "some text", None)]
