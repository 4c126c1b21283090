"""Classify URLs using a weighted vocabulary, with host and path rules as overrides."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.batches import apply_text_udf

# Terms that indicate adult content or piracy in any context.
STRICT_TERMS = (
    "camgirl",
    "camgirls",
    "hentai",
    "keygen",
    "livesex",
    "porn",
    "porno",
    "sexcam",
    "warez",
    "xxx",
)
# Terms common in adult, gambling, pharmacy and financial spam that are harmless on their own.
SOFT_TERMS = (
    *("adult", "dating", "erotic", "escort", "nude", "sex", "webcam"),
    *(
        "bet",
        "bets",
        "betting",
        "bonus",
        "casino",
        "jackpot",
        "lottery",
        "poker",
        "slots",
        "win",
    ),
    *("cialis", "pharmacy", "pills", "steroids", "viagra"),
    *("cash", "cheap", "free", "loans", "payday", "replica"),
)

_TERM_MATCHES_TYPE = pa.struct(
    [
        ("strict_hits", pa.int32()),
        ("soft_hits", pa.int32()),
        ("terms", pa.list_(pa.string())),
        ("weight", pa.float64()),
    ]
)
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlVocabulary:
    """Blocklist terms, weighted 1 if strict and ``1 / soft_limit`` if soft. A term in both lists is strict."""

    strict: Sequence[str] = STRICT_TERMS
    soft: Sequence[str] = SOFT_TERMS
    soft_limit: int = 2

    def findings(self, url: Column | str) -> Column:
        """Return a URL's ``strict_hits``, ``soft_hits``, sorted distinct ``terms`` and their total ``weight``.

        The whole URL is percent-decoded, lowercased and searched in one Aho-Corasick pass. A term matches only if
        it has no letter on either side: ``casino777`` matches ``casino``, but ``sussex`` does not match ``sex``.
        """
        automaton = ahocorasick.Automaton()
        for is_strict, terms in ((False, self.soft), (True, self.strict)):
            for term in terms:
                automaton.add_word(term.lower(), (term.lower(), is_strict))
        automaton.make_automaton()
        match_fn = partial(
            _match_terms,
            automaton=automaton if len(automaton) else None,
            soft_limit=self.soft_limit,
        )
        return_type = (
            "strict_hits int, soft_hits int, terms array<string>, weight double"
        )
        return apply_text_udf(
            lambda urls: pa.array(map(match_fn, urls.to_pylist()), _TERM_MATCHES_TYPE),
            F.make_valid_utf8(url),
            return_type,
        )


@dataclass(frozen=True)
class UrlRule:
    """Allow or block paths with the prefix ``path`` on a lowercase ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A rule must allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        """The rule name reported in the output, such as ``example.net/en/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL with this host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: UrlVocabulary = UrlVocabulary(),
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the term matches for each row of ``pages``.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a URL is blocked when
    its term weight is at least 1: one strict term, or several distinct soft terms. There is no shuffle, so skew by
    host is harmless. The rules are inlined into the query plan and are intended as a short list of overrides.

    A ``url`` that is null or has no ``://`` gets an empty host and path, and a null URL is allowed. Each row is
    classified independently, regardless of its id or length, and other columns are ignored.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    parsed = pages.select(
        "page_id",
        F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()).alias("host"),
        path.alias("path"),
        vocabulary.findings("url").alias("found"),
    )
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    rule_decisions = [
        F.when(
            rule.fits(parsed.host, parsed.path),
            _decision_struct(rule.name, F.lit(rule.verdict)),
        )
        for rule in sorted_rules
    ]
    term_decision = _decision_struct(
        None, F.when(F.col("found.weight") >= 1, "block").otherwise("allow")
    )
    classified = parsed.withColumn(
        "decision", F.coalesce(*rule_decisions, term_decision)
    )
    return classified.select("page_id", "host", "path", "decision.*", "found.*")


def _decision_struct(rule_name: str | None, verdict: Column) -> Column:
    return F.struct(
        F.lit(rule_name).cast("string").alias("rule"), verdict.alias("verdict")
    )


def _match_terms(
    url: str | None, automaton: ahocorasick.Automaton | None, soft_limit: int
) -> tuple:
    text = f" {unquote(url or '').lower()} "
    strict_hits, soft_hits = [], []
    for end_index, (term, is_strict) in (
        automaton.iter(text, 1, len(text) - 1) if automaton else ()
    ):
        if (
            not text[end_index - len(term)].isalpha()
            and not text[end_index + 1].isalpha()
        ):
            (strict_hits if is_strict else soft_hits).append(term)
    return (
        len(strict_hits),
        len(soft_hits),
        sorted({*strict_hits, *soft_hits}),
        len(set(strict_hits)) + len(set(soft_hits)) / soft_limit,
    )
