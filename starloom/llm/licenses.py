"""Detect licence mentions in documents using prioritised regexes and a keyword prefilter.

The scan is a single projection of Spark SQL expressions, with no joins, shuffles or Python UDFs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_intersect,
    array_max,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    flatten,
    get,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from starloom.llm.frames import (
    ascii_lower,
    nested_literal,
    bind_once,
    restore_columns,
    stash_columns,
)
from starloom.llm.license_signatures import SIGNATURES, Signature
from starloom.llm.words import ALPHANUMERIC

_RULES_SCHEMA = """array<struct<
    priority: int, label: string, keyword: string, pattern: string, confidence: double,
    is_base: boolean>>"""

# Texts are matched in the form "<0>mit<1>license<2>", so each match includes its word offsets.
_GAP = r"(?:<\d++>)"
_ANY_WORD = "[^<>]++"


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Scan the full `text` of each document and add columns for the licences it mentions.

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A to Z lowercased. They are
    indexed from 0, and `n_words` holds their count. A match is suppressed if a longer one contains
    it. Among the rest, a match is suppressed if it overlaps a match of an earlier signature.

    - `detections`: the remaining matches in order, with `start`, `end`, `label` and `confidence`.
    - `base_detections`: every match of a base signature, suppressed or not.
    - `labels`: the sorted distinct labels from both arrays.
    - `score`: the highest confidence in `detections`, or 0 if there are none.

    A null or empty text has no words and no detections. Rows are scanned independently, so null ids
    and duplicate rows need no special handling. A text with m matches takes O(m log m) time.
    """
    rules = [
        {
            **signature._asdict(),
            "priority": priority,
            "pattern": _build_lookahead_pattern(signature.pattern),
        }
        for priority, signature in enumerate(signatures)
    ]
    keywords = nested_literal(
        sorted({rule["keyword"] for rule in rules}), "array<string>"
    )
    text = ascii_lower(coalesce("text", lit("")))
    has_keywords = size("keywords") > 0
    indexed_words = transform(
        "words", lambda word, i: concat(word, lit("<"), i + 1, lit(">"))
    )
    all_rules = nested_literal(rules, _RULES_SCHEMA)
    candidate_rules = F.filter(
        all_rules, lambda rule: array_contains("keywords", rule.keyword)
    )
    derived_columns = {
        "words": regexp_extract_all(text, lit(f"{ALPHANUMERIC}+"), 0),
        "keywords": array_intersect("words", keywords),
        "matches": when(
            has_keywords,
            bind_once(
                concat_ws("", lit("<0>"), indexed_words),
                lambda indexed: flatten(
                    transform(
                        candidate_rules, lambda rule: _find_matches(indexed, rule)
                    )
                ),
            ),
        ).otherwise(array()),
        "found": sort_array("matches"),
        "outermost": _drop_suppressed_matches(col("found"), _contains),
        "standing": _drop_suppressed_matches(col("outermost"), _outranks),
        "base": F.filter("found", lambda match: match.is_base),
    }
    df = stash_columns(docs, "text")
    for name, column in derived_columns.items():
        df = df.withColumn(name, column)

    def to_detections(matches_col: str) -> Column:
        return transform(
            matches_col, lambda match: match.dropFields("priority", "is_base")
        )

    return restore_columns(
        df,
        docs,
        n_words=size("words").cast("long"),
        detections=to_detections("standing"),
        base_detections=to_detections("base"),
        labels=sort_array(array_union("standing.label", "base.label")),
        score=coalesce(array_max("standing.confidence"), lit(0.0)),
    )


def _build_lookahead_pattern(pattern: str) -> str:
    """Build a lookahead regex that captures the pattern at each word, so matches can overlap."""
    return (
        f"<(?=(\\d++>(?:{pattern.replace('_', _ANY_WORD).replace(' ', _GAP)})<\\d++))"
    )


def _find_matches(indexed_text: Column, rule: Column) -> Column:
    def parse_match(match: Column) -> Column:
        start = substring_index(match, ">", 1).cast("long").alias("start")
        end = substring_index(match, "<", -1).cast("long").alias("end")
        fields = ("priority", "label", "confidence", "is_base")
        return struct(start, end, *(rule[field].alias(field) for field in fields))

    return transform(regexp_extract_all(indexed_text, rule.pattern, 1), parse_match)


def _contains(other: Column, own: Column) -> Column:
    is_longer = other.end - other.start > own.end - own.start
    return (other.start <= own.start) & (other.end >= own.end) & is_longer


def _outranks(other: Column, own: Column) -> Column:
    return (
        (other.start < own.end)
        & (other.end > own.start)
        & (other.priority < own.priority)
    )


def _drop_suppressed_matches(
    sorted_matches: Column, suppresses: Callable[[Column, Column], Column]
) -> Column:
    """Drop matches suppressed by another, using binary search to compare only nearby matches."""

    def filter_matches(matches: Column, max_length: Column) -> Column:
        def is_unsuppressed(own: Column) -> Column:
            first_index = _count_before(matches, own.start - max_length)
            nearby_indices = sequence(first_index, _count_before(matches, own.end) - 1)
            return ~exists(
                nearby_indices, lambda index: suppresses(matches[index], own)
            )

        return F.filter(matches, is_unsuppressed)

    def filter_with_max_length(matches: Column) -> Column:
        max_length = array_max(
            transform(matches, lambda match: match.end - match.start)
        )
        return bind_once(max_length, lambda length: filter_matches(matches, length))

    return bind_once(sorted_matches, filter_with_max_length)


def _count_before(sorted_matches: Column, word_index: Column) -> Column:
    def advance(count: Column, step: Column) -> Column:
        is_before = get(sorted_matches, count + step - 1).start < word_index
        return when(is_before, count + step).otherwise(count)

    steps = nested_literal([1 << power for power in reversed(range(30))], "array<int>")
    return aggregate(steps, lit(0), advance)
