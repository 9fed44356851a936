"""Classify text quality from rule votes, weighted by accuracies estimated from rule agreement.

All per-document logic runs as Spark SQL expressions, and no text is shuffled.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    when,
)

from starloom.llm.frames import restore_columns, stash_columns
from starloom.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from starloom.llm.words import NON_SPACE
from starloom.sources.tables import materialize

log = logging.getLogger(__name__)

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_sentence_lines",
    "n_letters",
    "n_capitals",
    "n_letterless_words",
    "n_stop_words",
)

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = """
    the be to of and that have with a in is it for as was on are this by from
    der die das und zu den von mit ist im des ein eine nicht auf für sich dem als
    le la les de et un une du est que pour dans en au qui sur par pas
    el los las y del por con una para se no su al es lo
""".split()


class Rule(NamedTuple):
    """A labelling rule that tests `value`, a SQL expression over the metrics, as good or bad."""

    name: str
    value: str
    good: str
    bad: str

    def vote(self) -> Column:
        """Return the rule's vote, abstaining if neither condition holds or the value is null."""
        is_good, is_bad = (
            expr(f"({self.value}) {cond}") for cond in (self.good, self.bad)
        )
        return when(is_bad, BAD).when(is_good, GOOD).otherwise(ABSTAIN)


# Thresholds for bad votes follow Rae et al., "Scaling language models" (2021), where available.
RULES = (
    Rule(
        "word_size",
        "try_divide(word_chars, n_words)",
        "BETWEEN 4 AND 8",
        "NOT BETWEEN 3 AND 10",
    ),
    Rule("symbols", "try_divide(n_symbols, n_words)", "<= 0.02", "> 0.1"),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", "<= 0.1", "> 0.3"),
    Rule("repetition", "try_divide(n_repeat_words, n_words)", "<= 0.2", "> 0.4"),
    Rule("sentences", "try_divide(n_sentence_lines, n_lines)", ">= 0.8", "< 0.3"),
    Rule("letters", "try_divide(n_letters, word_chars)", ">= 0.9", "< 0.75"),
    Rule("capitals", "try_divide(n_capitals, n_letters)", "<= 0.15", "> 0.5"),
    Rule(
        "letterless_words",
        "try_divide(n_letterless_words, n_words)",
        "<= 0.05",
        "> 0.2",
    ),
    Rule("stop_words", "CASE WHEN n_words >= 20 THEN n_stop_words END", ">= 5", "< 2"),
)


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Add the `QUALITY_METRICS` columns, computed on the full text (all 0 if null or empty).

    Words are split on ASCII whitespace, and blank lines are ignored. `n_dup_lines` counts lines
    that duplicate an earlier line, `n_repeat_words` counts words covered by a repeated trigram, and
    `n_stop_words` counts distinct stop words. Runs in O(n log n) time for a text of n words.
    """
    text = coalesce("text", lit(""))
    df = stash_columns(docs, "text").withColumns(
        {
            "words": regexp_extract_all(text, lit(f"{NON_SPACE}+"), 0),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(NON_SPACE)),
        }
    )

    def count_chars(char_class: str) -> Column:
        return length(text) - length(regexp_replace(text, f"{char_class}+", ""))

    metrics = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": count_chars("[#*$%&|<>]"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": col("repeat_words"),
        "n_lines": size("lines"),
        "n_sentence_lines": regexp_count(
            text, lit(r"""[.!?。]["'”»)]?[ \t\r]*+(\n|\z)""")
        ),
        "n_letters": length(replace(text, lit(" "))) - count_chars(r"[^\p{L}\p{M} ]"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_letterless_words": regexp_count(
            concat(lit(" "), text), lit(r"\s[^\s\p{L}]++(?!\S)")
        ),
        "n_stop_words": size(array_intersect("words", lit(STOP_WORDS))),
    }
    metric_cols = {name: metrics[name].cast("long") for name in QUALITY_METRICS}
    return restore_columns(_with_repeat_words(df), docs, **metric_cols)


def classify_quality(
    metrics_df: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Classify the output of `compute_text_metrics` with a label model fitted on all rows' votes.

    - `votes`: 1 (good), -1 (bad) or 0 (abstain), in rule order.
    - `quality_probability`: the posterior. A text can get some bad votes and still be kept.
    - `base_failed`: whether the text is too short or repetitive to keep, regardless of the votes.
    - `kept`: true if not `base_failed` and the probability is at least `min_probability`.

    Null or empty texts fail as too short, with all rules abstaining. Duplicate rows each count in
    the fit and get the same result. The input is materialised once, so drop unused columns first.
    """
    df = stash_columns(metrics_df, *QUALITY_METRICS)
    df = materialize(df.withColumn("votes", array(*(rule.vote() for rule in rules))))
    model = fit_label_model(df, "votes", len(rules))
    for rule, on_good, on_bad in zip(
        rules, model.accuracy_on_good, model.accuracy_on_bad
    ):
        log.info(
            "%s is right on %.3f of good and %.3f of bad texts",
            rule.name,
            on_good,
            on_bad,
        )
    probability = model.probability(col("votes"))
    base_failed = expr(
        f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    )
    is_kept = ~base_failed & (probability >= min_probability)
    return restore_columns(
        df,
        metrics_df,
        "votes",
        quality_probability=probability,
        base_failed=base_failed,
        kept=is_kept,
    )


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Add `repeat_words`, the number of `words` covered by repeated trigrams, found by sorting.

    Sorting integers is much cheaper than sorting strings, so trigrams are first sorted as longs
    (hash in the high 32 bits, position in the low). Only those sharing a hash are compared as text.
    """
    steps = {
        "hashed": """sort_array(transform(
            slice(words, 1, greatest(size(words) - 2, 0)),
            (word, i) -> shiftleft(bigint(hash(word, words[i + 1], words[i + 2])), 32) + i))""",
        "suspects": """transform(
            filter(hashed, (own, i) -> shiftright(own ^ get(hashed, i - 1), 32) = 0
                OR shiftright(own ^ get(hashed, i + 1), 32) = 0),
            own -> int(own & 4294967295))""",
        "spelt": """sort_array(transform(suspects, i -> struct(
            concat_ws(' ', words[i], words[i + 1], words[i + 2]) AS run, i AS start)))""",
        "repeats": """sort_array(filter(spelt,
            (own, i) -> own.run IN (get(spelt, i - 1).run, get(spelt, i + 1).run)).start)""",
        "repeat_words": """aggregate(
            transform(repeats, (start, i) -> least(get(repeats, i + 1) - start, 3)),
            0, (total, covered) -> total + covered)""",
    }
    for name, expression in steps.items():
        df = df.withColumn(name, expr(expression))
    return df
