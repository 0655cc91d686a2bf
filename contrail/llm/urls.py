"""Judge web addresses by site rules and, where no rule fits, by a weighted vocabulary.

A rule names a host and the beginning of a path, and fits the host's subdomains
too; the longest fitting rule decides. Other addresses are searched for all
terms of the vocabulary at once with an Aho-Corasick automaton. A term counts
only where no letter stands next to it, so "essex" holds no "sex", and however
often it occurs it counts once. A strict term is enough to block an address;
soft terms, harmless one by one, block it when several distinct ones meet.

A null address, or one without ``://``, has an empty host and path, fits no rule
and is judged by its terms alone. Every row is judged on its own, so repeated
rows get equal answers, and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"

# An address whose distinct terms weigh this much is blocked.
LIMIT = 10

STRICT_TERMS = [
    "porn", "porno", "xxx", "hentai", "milf", "nsfw", "camgirls", "sexcam", "escorts", "viagra", "cialis", "levitra",
    "casino", "casinos", "roulette", "blackjack", "spam", "warez", "keygen", "phishing", "malware",
]
# Words that point to a kind of unwanted site, and words that such sites use to advertise.
TELLING_TERMS = [
    "adult", "sex", "sexy", "nude", "nudes", "erotic", "escort", "fetish", "cams", "bet", "bets", "betting", "poker",
    "slots", "jackpot", "gambling", "lottery", "pills", "pharmacy", "steroids", "replica", "payday", "loans", "torrent",
    "torrents", "crack", "cracked", "ads", "adserver", "popup", "popunder", "backlinks", "linkfarm", "hookup",
]
LURING_TERMS = [
    "free", "cheap", "win", "buy", "bonus", "discount", "cash", "money", "easy", "hot", "live", "girls", "boys", "x", "xx",
    "track", "tracker", "click", "clicks", "banner", "deals", "instant", "online", "farm",
]
TERM_WEIGHTS = (
    dict.fromkeys(STRICT_TERMS, LIMIT) | dict.fromkeys(TELLING_TERMS, 6) | dict.fromkeys(LURING_TERMS, 4)
)


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, below a path."""

    host: str
    path: str
    verdict: str


SITE_RULES = [
    Rule("net", "/", BLOCK),
    Rule("example.net", "/en/", ALLOW),
    Rule("example.com", "/de/", BLOCK),
    Rule("org", "/fr/", ALLOW),
]


class UrlJudge:
    """Rules and vocabulary made ready for many addresses."""

    def __init__(self, rules: list[Rule], weights: dict[str, int]):
        self.by_host: dict[str, list[Rule]] = {}
        for rule in sorted(rules, key=lambda r: len(r.path), reverse=True):
            self.by_host.setdefault(rule.host, []).append(rule)
        self.weights = weights
        self.terms = ahocorasick.Automaton()
        for term in weights:
            self.terms.add_word(term, term)
        self.terms.make_automaton()

    def rule(self, host: str, path: str) -> Rule | None:
        """The longest rule that fits, host and path taken together."""
        best, parent = None, host
        while parent:
            for rule in self.by_host.get(parent, ()):
                if path.startswith(rule.path):
                    if best is None or len(rule.host + rule.path) > len(best.host + best.path):
                        best = rule
                    break
            parent = parent.partition(".")[2]
        return best

    def found_terms(self, url: str) -> list[str]:
        """Distinct terms of an address, in alphabetical order."""
        if not self.weights:
            return []
        text = unquote(url).lower() if "%" in url else url.lower()
        found = set()
        for last, term in self.terms.iter(text):
            first = last - len(term)
            if (first < 0 or not text[first].isalpha()) and not text[last + 1 : last + 2].isalpha():
                found.add(term)
        return sorted(found)

    def verdict(self, terms: list[str]) -> str:
        return BLOCK if sum(self.weights[term] for term in terms) >= LIMIT else ALLOW


def judge_urls(
    df: DataFrame,
    rules: list[Rule] = SITE_RULES,
    weights: dict[str, int] = TERM_WEIGHTS,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """One row per row of ``df``: its id, host, path, the rule that fits, the verdict and the terms found."""
    # The host ends at the first of / ? #, and the path at the first of ? #.
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col(f"`{url_col}`").cast("string"), F.lit(""))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    split = df.select(
        F.col(f"`{id_col}`").alias("id"),
        F.translate(F.regexp_extract(url, parts, 1), capitals, capitals.lower()).alias("host"),
        F.regexp_extract(url, parts, 2).alias("path"),
        url.alias("url"),
    )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judging = UrlJudge(rules, weights)
        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in ("host", "path", "url")]
            fitting, verdicts, terms = [], [], []
            for host, path, address in zip(*columns):
                rule, found = judging.rule(host, path), judging.found_terms(address)
                fitting.append(rule and rule.host + rule.path)
                verdicts.append(rule.verdict if rule else judging.verdict(found))
                terms.append(found)
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.select(["id", "host", "path"]).columns,
                    pa.array(fitting, pa.string()),
                    pa.array(verdicts, pa.string()),
                    pa.array(terms, pa.list_(pa.string())),
                ],
                ["id", "host", "path", "rule", "verdict", "terms"],
            )

    kind = split.schema["id"].dataType.simpleString()
    judged = split.mapInArrow(judge, f"id {kind}, host string, path string, rule string, verdict string, terms array<string>")
    return judged.withColumnRenamed("id", id_col)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on the addresses of all pages."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
