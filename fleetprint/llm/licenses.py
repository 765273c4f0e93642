"""License notice detection using a positional index of rare words, evaluated in the JVM.

One pass over the corpus computes the inverse document frequency (IDF) of each template word. The
index stores the positions of each template's highest-IDF words, enough that any match must contain
at least one (prefix filtering). Looking up a document's words yields candidate start positions.
Each candidate is verified by intersecting the template's postings with the document by relative
position and checking its key phrases. Matching is row-local, so no document text is shuffled.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from fleetprint.llm.license_templates import NOTICES, PHRASES, Template

# Matches a word in lowercased text: ASCII letters, digits and any non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# IDF weights are scaled to integers so that their sums are exact.
_WEIGHT_SCALE = 1000
_KELVIN_SIGN = "\N{KELVIN SIGN}"

_INDEX_TYPE = "map<string, array<struct<template: int, offset: int>>>"
_CATALOGUE_TYPE = """array<struct<label: string, drift: int, total: bigint, needed: bigint,
    postings: array<struct<word: string, offset: int, weight: bigint>>, keys: array<string>>>"""


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = PHRASES + NOTICES
) -> DataFrame:
    """Find all license template matches in each document.

    Produces one row per input row, including duplicates and rows with a null ``doc_id``. Null text
    is treated as empty, texts may be of any length, other columns are ignored, and empty input
    gives an empty result. If several templates match at the same position, all are reported.

    Returns:
        ``doc_id``, ``n_words`` and ``matches``. Each match has a ``template`` index, a ``label``,
        a zero-based ``start`` word position, and ``coverage``: the fraction of the template's IDF
        weight that matched. Matches are sorted by template and start.
    """
    # The Kelvin sign is the only non-ASCII character that would lowercase to an ASCII letter.
    text = replace(coalesce("text", lit("")), lit(_KELVIN_SIGN), lit("ĸ"))
    words = regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)
    tokenized_df = docs.select("doc_id", words.alias("words"))

    weights = _idf_weights(
        tokenized_df,
        {word for template in templates for word in _tokenize(template.text)},
    )
    entries = [_build_catalogue_entry(template, weights) for template in templates]
    rare_word_index = _build_rare_word_index(entries)
    catalogue = _nested_literal(entries, _CATALOGUE_TYPE)

    candidates = _find_candidate_starts(col("words"), rare_word_index)
    matches = array_compact(
        transform(candidates, lambda candidate: _verify_candidate(candidate, catalogue))
    )
    return tokenized_df.select(
        "doc_id",
        size("words").cast("bigint").alias("n_words"),
        _let(matches, lambda verified: _deduplicate_matches(verified, catalogue)).alias(
            "matches"
        ),
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.lower())


def _idf_weights(tokenized_df: DataFrame, vocabulary: set[str]) -> dict[str, int]:
    """Compute each word's smoothed IDF, using an empty-string sentinel to count all documents."""
    doc_terms = array_distinct(F.filter("words", lambda word: word.isin(*vocabulary)))
    terms_df = tokenized_df.select(explode(array_append(doc_terms, "")).alias("word"))
    doc_freqs = dict(terms_df.groupBy("word").count().collect())
    n_docs = doc_freqs.get("", 0)
    return {
        word: round(
            _WEIGHT_SCALE * (1 + math.log((1 + n_docs) / (1 + doc_freqs.get(word, 0))))
        )
        for word in vocabulary
    }


def _build_catalogue_entry(template: Template, weights: dict[str, int]) -> dict:
    words = _tokenize(template.text)
    if not words or not 0 < template.min_coverage <= 1:
        raise ValueError(
            f"Template {template.label} needs words and a coverage in (0, 1]."
        )
    total_weight = sum(weights[word] for word in words)
    return {
        "label": template.label,
        "drift": template.drift,
        "total": total_weight,
        "needed": math.ceil(template.min_coverage * total_weight),
        "postings": [
            {"word": w, "offset": k, "weight": weights[w]} for k, w in enumerate(words)
        ],
        "keys": [f" {' '.join(_tokenize(phrase))} " for phrase in template.key_phrases],
    }


def _build_rare_word_index(entries: list[dict]) -> dict[str, list[dict]]:
    """Index each template's rarest words until the remaining weight is too low for a match."""
    index: dict[str, list[dict]] = {}
    for template_id, entry in enumerate(entries):
        remaining_weight = entry["total"]
        for posting in sorted(
            entry["postings"], key=lambda posting: -posting["weight"]
        ):
            if remaining_weight >= entry["needed"]:
                index_entry = {"template": template_id, "offset": posting["offset"]}
                index.setdefault(posting["word"], []).append(index_entry)
            remaining_weight -= posting["weight"]
    return index


def _find_candidate_starts(words: Column, index: dict[str, list[dict]]) -> Column:
    """Return the distinct, sorted ``(template, start)`` candidates for a document's rare words."""
    postings = _nested_literal(index, _INDEX_TYPE)

    def look_up(word: Column, position: Column) -> Column:
        def to_candidate(posting: Column) -> Column:
            start = position - posting["offset"]
            return struct(posting["template"].alias("template"), start.alias("start"))

        return when(word.isin(*index), transform(postings[word], to_candidate))

    return sort_array(array_distinct(flatten(array_compact(transform(words, look_up)))))


def _verify_candidate(candidate: Column, catalogue: Column) -> Column:
    """Return the match at a candidate start position, or null if the template does not match."""
    template = catalogue[candidate["template"]]
    start = candidate["start"]

    def slice_with_drift(position: Column, length: Column | int) -> Column:
        low = greatest(position - template["drift"], lit(0))
        high = greatest(position + length + template["drift"], low)
        return F.slice("words", low + 1, high - low)

    def add_matched_weight(acc: Column, posting: Column) -> Column:
        is_matched = array_contains(
            slice_with_drift(start + posting["offset"], 1), posting["word"]
        )
        return acc + when(is_matched, posting["weight"]).otherwise(0)

    def build_match(matched_weight: Column) -> Column:
        passage = array_join(slice_with_drift(start, size(template["postings"])), " ")
        passage = concat(lit(" "), passage, lit(" "))
        has_key_phrases = forall(
            template["keys"], lambda phrase: passage.contains(phrase)
        )
        match = struct(
            candidate["template"].alias("template"),
            template["label"].alias("label"),
            greatest(start, lit(0)).cast("bigint").alias("start"),
            (matched_weight / template["total"]).alias("coverage"),
        )
        return when((matched_weight >= template["needed"]) & has_key_phrases, match)

    return aggregate(
        template["postings"], lit(0).cast("bigint"), add_matched_weight, build_match
    )


def _deduplicate_matches(matches: Column, catalogue: Column) -> Column:
    """Drop matches that start within ``drift`` words of the same template's previous match.

    Inserted words can cause a single notice to produce two candidate starts.
    """

    def is_distinct(match: Column, index: Column) -> Column:
        previous = get(matches, index - 1)
        drift = catalogue[match["template"]]["drift"]
        template_changed = ~previous["template"].eqNullSafe(match["template"])
        return template_changed | (match["start"] - previous["start"] > drift)

    return F.filter(matches, is_distinct)


def _nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal that Spark constant-folds during query planning."""
    return from_json(lit(json.dumps(value)), data_type)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` reuse it."""
    return transform(array(value), body)[0]
