"""Classify URLs using domain rules and a weighted vocabulary of blocklisted terms."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    arrow_udf,
    coalesce,
    col,
    flatten,
    lit,
    regexp_extract,
    size,
    substring_index,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from airside.functions.constants import typed_literal

ALLOW, BLOCK = "allow", "block"

# A starter vocabulary for adult, gambling and spam sites. Strict terms block on their own; soft terms are weighted.
STRICT_TERMS = (
    "casino",
    "cialis",
    "hentai",
    "malware",
    "phishing",
    "porn",
    "porno",
    "viagra",
    "warez",
    "xxx",
)
SOFT_TERMS = {
    "ads": 1.0,
    "adult": 1.5,
    "bet": 1.0,
    "bets": 1.5,
    "betting": 1.5,
    "bonus": 0.5,
    "cheap": 0.5,
    "crack": 1.0,
    "escort": 1.5,
    "farm": 0.5,
    "free": 0.5,
    "jackpot": 1.5,
    "keygen": 1.5,
    "loans": 1.0,
    "nude": 1.5,
    "payday": 1.0,
    "pills": 1.5,
    "poker": 1.5,
    "replica": 1.5,
    "sex": 1.5,
    "slots": 1.5,
    "spam": 1.5,
    "track": 1.0,
    "webcam": 0.5,
    "win": 0.5,
}

_HITS_TYPE = pa.struct(
    {
        "strict_terms": pa.list_(pa.string()),
        "soft_terms": pa.list_(pa.string()),
        "n_hits": pa.int64(),
        "soft_weight": pa.float64(),
    }
)


@dataclass(frozen=True)
class Vocabulary:
    """Terms and thresholds for blocking URLs.

    A URL is blocked by any strict term, or by at least ``min_soft_terms`` distinct soft terms with a total weight
    of at least ``min_soft_weight``.
    """

    strict: Sequence[str]
    soft: Mapping[str, float]
    min_soft_terms: int = 2
    min_soft_weight: float = 2.0

    def hits(self, url: Column) -> Column:
        """Return a URL's distinct ``strict_terms`` and ``soft_terms``, total ``n_hits`` and ``soft_weight``.

        One case-insensitive Aho-Corasick pass finds all terms in the percent-decoded URL. Matches adjacent to a
        letter are ignored, so ``sex`` does not match ``essex``. A term in both lists is treated as strict.
        """
        strict = {term.lower() for term in self.strict}
        soft = {term.lower(): weight for term, weight in self.soft.items()}
        automaton = ahocorasick.Automaton()
        for term in strict | soft.keys():
            automaton.add_word(term, term)
        automaton.make_automaton()

        def match_whole_words(text: str) -> Iterator[str]:
            for end_idx, term in automaton.iter(text) if len(automaton) else ():
                prev_idx = end_idx - len(term)
                if not (
                    prev_idx >= 0
                    and text[prev_idx].isalpha()
                    or text[end_idx + 1 : end_idx + 2].isalpha()
                ):
                    yield term

        def score_url(url: str | None) -> tuple:
            terms = list(match_whole_words(unquote(url or "").lower()))
            soft_terms = sorted(set(terms) - strict)
            return (
                sorted(strict.intersection(terms)),
                soft_terms,
                len(terms),
                float(sum(map(soft.get, soft_terms))),
            )

        def score_batch(urls: pa.Array) -> pa.Array:
            return pa.array(map(score_url, urls.to_pylist()), _HITS_TYPE)

        return arrow_udf(score_batch, from_arrow_type(_HITS_TYPE))(url)

    def rejects(self, hits: Column) -> Column:
        """Check whether the result of :meth:`hits` meets the criteria for blocking."""
        meets_soft_thresholds = (size(hits.soft_terms) >= self.min_soft_terms) & (
            hits.soft_weight >= self.min_soft_weight
        )
        return (size(hits.strict_terms) > 0) | meets_soft_thresholds


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host and path after the first ``://``, or return empty strings if there is none.

    ASCII letters in the host are lowercased; nothing else is normalized.
    """
    host, path = (
        coalesce(regexp_extract(url, r"://([^/?#]*)([^?#]*)", group), lit(""))
        for group in (1, 2)
    )
    return translate(host, ascii_uppercase, ascii_lowercase), path


def match_longest_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """Return the longest matching ``rule`` with its ``verdict``, or null. Block rules take precedence on ties."""
    rules_by_domain = {}
    for rule, verdict in rules.items():
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"The rule {rule} must {ALLOW} or {BLOCK}, not {verdict}")
        domain, slash, rule_path = rule.partition("/")
        entry = {
            "length": len(rule),
            "verdict": verdict,
            "rule": rule,
            "prefix": slash + rule_path,
        }
        rules_by_domain.setdefault(domain.lower(), []).append(entry)
    entries_type = (
        "array<struct<length int, verdict string, rule string, prefix string>>"
    )
    lookup = typed_literal(rules_by_domain, f"map<string, {entries_type}>")
    depths = sorted({domain.count(".") + 1 for domain in rules_by_domain} or {1})
    host_rules = flatten(
        array_compact(array(*[lookup[substring_index(host, ".", -n)] for n in depths]))
    )
    return array_max(F.filter(host_rules, lambda entry: path.startswith(entry.prefix)))


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str] | None = None,
    vocabulary: Vocabulary = Vocabulary(STRICT_TERMS, SOFT_TERMS),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and vocabulary hit columns based on each row's ``url``.

    ``rules`` maps a host and path prefix, such as ``example.org/docs/``, to ``allow`` or ``block``. A rule also
    covers subdomains. The longest matching rule sets the verdict, with the vocabulary as the fallback. A null or
    empty URL is allowed. Rows are classified independently, with no shuffle. Existing columns with the same names
    as the added ones are overwritten.
    """
    host, path = parse_host_and_path(col("url"))
    # The rule and verdict columns temporarily hold structs, which are unpacked in the last step.
    parsed = pages.withColumns({"host": host, "path": path})
    parsed = parsed.withColumns(
        {
            "rule": match_longest_rule(col("host"), col("path"), rules or {}),
            "verdict": vocabulary.hits(col("url")),
        }
    )
    rule, hits = col("rule"), col("verdict")
    verdict = coalesce(
        rule.verdict, when(vocabulary.rejects(hits), BLOCK).otherwise(ALLOW)
    )
    return parsed.withColumns(
        {
            "rule": rule.rule,
            "verdict": verdict,
            **{name: hits[name] for name in _HITS_TYPE.names},
        }
    )
