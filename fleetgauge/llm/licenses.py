"""Licence detection by sentence matching (German et al., 2010), using only column expressions.

A text is split into sentences, each is normalised and mapped to the identifiers of the known licence
sentences in it, and the sequence of identifiers is matched against ordered rules. Each row is
processed independently: there is no shuffle, and no Python runs on the executors.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.license_rules import (
    KEYWORDS,
    LEGAL_KEYWORDS,
    LEGAL_WORDS,
    RULES,
    SENTENCES,
    SPELLING_REPLACEMENTS,
    Rule,
)

NO_LICENSE = "NONE"
UNKNOWN_LICENSE = "UNKNOWN"

# Identifiers for unmatched sentences with and without legal terms, respectively.
_LEGAL, _OTHER = "Unknown", "Other"
# Neither "v." nor a single line break ends a sentence, as notices are wrapped. An empty comment line does.
_SENTENCE_END = r"""[.!?](?<!\b(?i:v|ver)\.)["')]?\s|\n[ \t\r#*/]*+\n"""


def scan_licenses(
    docs: DataFrame,
    keep: Sequence[Column | str] = ("doc_id",),
    text: str = "text",
    sentences: Mapping[str, str] = SENTENCES,
    rules: Sequence[Rule] = RULES,
    keywords: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns and the licences detected in the full text of each document.

    ``licenses`` lists every match in rule order; ``license`` and ``category`` come from the first.
    ``sentence_ids`` lists the licence sentences in text order. Legal wording that matches no rule
    gives ``UNKNOWN``; a text that is null, empty or has no legal wording gives ``NONE``.
    Every row gets a result, including duplicates, and other columns are ignored.

    ``keywords`` are only a performance prefilter: if there are any, each of the ``sentences`` must
    contain a word that starts with one of them. By default the built-in sentences use ``KEYWORDS``
    and custom sentences are not prefiltered.
    """
    if keywords is None:
        keywords = KEYWORDS if sentences == SENTENCES else ()
    prefilter = _prefilter_pattern(keywords)
    identifiers = F.flatten(
        F.transform(
            F.split("text", _SENTENCE_END),
            lambda sentence: _extract_identifiers(sentence, prefilter, sentences),
        )
    )
    id_sequence = F.when(F.col("text").rlike(prefilter), identifiers).otherwise(
        F.array()
    )
    sentence_ids = F.array_remove("sequence", _OTHER)
    first_license = F.get("licenses", 0)
    categories = {rule.license: rule.category for rule in rules}
    category_map = F.map_from_arrays(
        F.lit(list(categories)), F.lit(list(categories.values()))
    )
    fallback = F.when(F.size(sentence_ids) > 0, UNKNOWN_LICENSE).otherwise(NO_LICENSE)
    return (
        docs.select(
            F.struct(*keep).alias("kept"), F.col(text).cast("string").alias("text")
        )
        .select("kept", _pushdown_barrier(id_sequence).alias("sequence"))
        .withColumn(
            "licenses", _pushdown_barrier(_apply_rules(F.col("sequence"), rules))
        )
        .select(
            "kept.*",
            F.coalesce(first_license, fallback).alias("license"),
            F.coalesce(
                F.try_element_at(category_map, first_license), F.lower(fallback)
            ).alias("category"),
            "licenses",
            sentence_ids.alias("sentence_ids"),
        )
    )


def normalise_sentence(sentence: Column) -> Column:
    """Lower-case a sentence, strip comment markers and punctuation, and standardise its spelling."""
    normalised = F.replace(F.lower(sentence), F.lit("©"), F.lit(" copyright "))
    for pattern, replacement in (
        (r"(?<!\d)\.|\.(?!\d)", " "),
        (r"[^\p{L}\p{N}.]+", " "),
        *SPELLING_REPLACEMENTS,
        (" +", " "),
    ):
        normalised = F.regexp_replace(normalised, pattern, replacement)
    return F.trim(normalised)


def _pushdown_barrier(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so that Spark does not inline it into downstream filters."""
    return F.explode(F.array(expr))


def _prefilter_pattern(keywords: Sequence[str]) -> str:
    """Build a regex for raw text that may contain a known sentence or legal wording.

    If there are no keywords, it matches any text.
    """
    prefixes = "|".join(dict.fromkeys([*keywords, *LEGAL_KEYWORDS]))
    return rf"(?i)(?<![a-z])(?:{prefixes})|©" if keywords else "^"


def _extract_identifiers(
    sentence: Column, prefilter: str, sentences: Mapping[str, str]
) -> Column:
    """Return a sentence's identifiers. A run-on sentence may have several; a bare list number has none."""
    known_pattern = rf"\b(?:{'|'.join(sentences.values())})(?= |$)"
    other_ids = F.when(sentence.rlike(r"\p{L}\p{L}"), F.array(F.lit(_OTHER))).otherwise(
        F.array()
    )

    def lookup_identifier(phrase: Column) -> Column:
        cases = (
            F.when(phrase.rlike(f"^(?:{pattern})$"), name)
            for name, pattern in sentences.items()
        )
        return F.coalesce(*cases, F.lit(_LEGAL))

    def match_sentence(normalised: Column) -> Column:
        known_ids = F.transform(
            F.regexp_extract_all(normalised, F.lit(known_pattern), 0), lookup_identifier
        )
        fallback_ids = F.when(
            normalised.rlike(LEGAL_WORDS), F.array(F.lit(_LEGAL))
        ).otherwise(other_ids)
        return F.when(normalised.rlike(known_pattern), known_ids).otherwise(
            fallback_ids
        )

    identifiers = F.flatten(
        F.transform(F.array(normalise_sentence(sentence)), match_sentence)
    )
    return F.when(sentence.rlike(prefilter), identifiers).otherwise(other_ids)


def _apply_rules(id_sequence: Column, rules: Sequence[Rule]) -> Column:
    """Return the matching licences. Rules apply in order, each replacing its matches with its index."""
    rewritten = F.concat(F.lit("<"), F.array_join(id_sequence, "><"), F.lit(">"))
    for rule_idx, rule in enumerate(rules):
        rewritten = F.regexp_replace(rewritten, _rule_pattern(rule), f"<#{rule_idx}>")
    rule_indices = F.regexp_extract_all(rewritten, F.lit(r"<#(\d+)>")).cast(
        "array<int>"
    )
    license_names = F.lit([rule.license for rule in rules])
    return F.array_distinct(
        F.transform(F.sort_array(rule_indices), lambda idx: F.get(license_names, idx))
    )


def _rule_pattern(rule: Rule) -> str:
    def token_to_regex(token: str) -> str:
        if token == "*":
            return "(?:<[^#>]+>){0,3}?"
        alternatives = "|".join(map(re.escape, token.removesuffix("?").split("|")))
        return f"(?:<(?:{alternatives})>)" + ("?" if token.endswith("?") else "")

    return "".join(map(token_to_regex, rule.sentences.split()))
