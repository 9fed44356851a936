"""Drop boilerplate lines whose template recurs across documents, such as "Posted by <*> on <*>".

Lines are grouped by a fixed-depth parse tree, as in He et al., "Drain" (2017): first by token
count, then by leading tokens. Within a leaf, a token is treated as variable if few of the leaf's
distinct lines have it at that position. Unlike incremental merging, counting is order-independent,
so a leaf of any size can be distributed across tasks with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_repeat,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    element_at,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    md5,
    octet_length,
    posexplode,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from starloom.llm.batches import expand_ranges, find_run_starts, rebatch_by_group
from starloom.llm.frames import (
    no_broadcast,
    with_unique_key,
    bind_once,
    restore_columns,
    materialise,
)
from starloom.operators.skew import HotKeys, detect_hot_keys, salted_join

WILDCARD = "<*>"

LEAF_BYTES = 4 << 20

_FORM_KEYS = ["form", "leaf"]


@dataclass(frozen=True)
class TemplateTree:
    """Parse tree settings and the document frequency thresholds for recurring templates.

    At least `constant_share` of a line's tokens are kept in its template, so lines with the same
    template agree on at least that fraction. Tokens containing a digit are treated as equal, unless
    the line has no others. Leaves up to `leaf_bytes` are counted within a single task, and larger
    ones by a distributed aggregation.

    The template of a substantial line is recurring once it appears in `substantial_documents`
    documents. A line is substantial if it has at least `substantial_words` words, excluding numbers
    and punctuation, or `substantial_bytes` bytes, counting each masked number as one byte. Shorter
    lines can match by chance, so they require `min_documents`.
    """

    min_documents: int = 10
    leading_tokens: int = 2
    constant_share: float = 0.6
    leaf_bytes: int = LEAF_BYTES
    substantial_documents: int = 2
    substantial_words: int = 8
    substantial_bytes: int = 100

    @property
    def fewest_documents(self) -> int:
        """The lowest document count at which any template can be recurring."""
        return min(self.substantial_documents, self.min_documents)


def drop_recurring_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), keep_first: bool = True
) -> DataFrame:
    """Remove lines with recurring templates from `text` and list their numbers in `dropped_lines`.

    Lines are split on line feeds and numbered from 0; blank lines are always kept. With
    `keep_first`, each template is kept in the document with the smallest `doc_id`, so no content is
    lost entirely. A template is recurring once its document count meets the threshold in `tree`,
    regardless of how often it appears within each document.

    A null text stays null, and a text with all lines dropped becomes empty. Null ids sort last, and
    duplicate rows count as separate documents. Lines and texts may have any length.
    """
    df = with_unique_key(docs)
    parsed = _parse_templates(df, tree)
    templates = parsed.templates.select(*_FORM_KEYS, "template_id")
    recurring = salted_join(templates, parsed.recurring, "template_id")
    lines_to_drop = salted_join(
        parsed.lines, recurring, _FORM_KEYS, hot_left=parsed.hot_forms
    )
    if keep_first:
        lines_to_drop = lines_to_drop.where("key != first_key")
    line_numbers = sort_array(collect_list("line_no")).alias("dropped")
    df = df.join(
        no_broadcast(materialise(lines_to_drop.groupBy("key").agg(line_numbers))),
        "key",
        "left",
    )

    is_changed = isnotnull("dropped")
    df = df.withColumn("lines", when(is_changed, split("text", "\n")))
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    cleaned_text = array_join(
        transform(retained_indices, lambda index: get("lines", index)), "\n"
    )
    text = when(is_changed, cleaned_text).otherwise(col("text"))
    return restore_columns(
        df, docs, text=text, dropped_lines=coalesce("dropped", array())
    )


def find_recurring_templates(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return each `template` that `drop_recurring_lines` drops, with `n_documents` and `n_lines`."""
    parsed = _parse_templates(with_unique_key(docs), tree)
    template_lookup = parsed.templates.select("template_id", "template").distinct()
    recurring = template_lookup.join(parsed.recurring, "template_id")
    return recurring.select("template", "n_documents", "n_lines")


@dataclass(frozen=True)
class _ParseResult:
    """The occurrences and template of each form (normalised line), and the recurring templates."""

    lines: DataFrame
    hot_forms: HotKeys
    templates: DataFrame
    recurring: DataFrame


def _parse_templates(df: DataFrame, tree: TemplateTree) -> _ParseResult:
    lines = materialise(_explode_lines(df, tree))
    hot_forms = detect_hot_keys(lines, "form")
    forms = materialise(_get_candidate_forms(df, lines, tree))
    is_small_leaf = col("leaf_bytes") <= tree.leaf_bytes
    forms_with_support = _count_support_in_tasks(forms.where(is_small_leaf), tree)
    if not forms.where(~is_small_leaf).isEmpty():
        forms_with_support = forms_with_support.unionByName(
            _count_support_by_aggregation(forms.where(~is_small_leaf))
        )
    templates = materialise(_mask_variable_tokens(forms_with_support, tree))
    occurrences = salted_join(
        lines, templates.drop("template"), _FORM_KEYS, hot_left=hot_forms
    )
    counts = occurrences.groupBy("template_id").agg(
        count_distinct("key").alias("n_documents"),
        count("*").alias("n_lines"),
        F.min("key").alias("first_key"),
        bool_or("is_substantial").alias("is_substantial"),
    )
    threshold = when(col("is_substantial"), tree.fewest_documents).otherwise(
        tree.min_documents
    )
    recurring = materialise(
        counts.where(col("n_documents") >= threshold).drop("is_substantial")
    )
    return _ParseResult(lines, hot_forms, templates, recurring)


def _explode_lines(df: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return one narrow row per non-blank line, with hashes of its tree path and normalised form."""
    lines = df.select("key", posexplode(split("text", "\n")).alias("line_no", "line"))
    lines = lines.where(col("line").rlike(r"\S")).withColumn(
        "line", _normalise_line(col("line"))
    )
    space_count = octet_length("line") - octet_length(replace("line", lit(" ")))
    return lines.select(
        "key",
        "line_no",
        xxhash64(space_count, substring_index("line", " ", tree.leading_tokens)).alias(
            "leaf"
        ),
        xxhash64("line").alias("form"),
        octet_length("line").alias("size"),
    )


def _normalise_line(line: Column) -> Column:
    """Collapse whitespace and mask tokens containing a digit, unless every token contains one."""
    masked = regexp_replace(line, r"(?<!\S)[^\s\d]*+\d\S*+", WILDCARD)
    has_mixed_tokens = line.rlike(r"\d") & line.rlike(r"(?<!\S)[^\s\d]++(?!\S)")
    line = when(has_mixed_tokens, masked).otherwise(line)
    return trim(regexp_replace(line, r"\s(\s+|(?<! ))", " "))


def _is_substantial(normalised_line: Column, tree: TemplateTree) -> Column:
    """Check whether a normalised line is too long to appear in two documents by chance."""
    byte_count = octet_length(replace(normalised_line, lit(WILDCARD), lit("0")))
    word_count = regexp_count(normalised_line, lit(r"\p{L}\S*"))
    return (byte_count >= tree.substantial_bytes) | (
        word_count >= tree.substantial_words
    )


def _get_candidate_forms(
    df: DataFrame, lines: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Return one normalised `line` per form, for leaves with enough lines for a template to recur."""
    forms = materialise(
        lines.groupBy(*_FORM_KEYS, "size").agg(
            count("*").alias("n_lines"), F.min(struct("key", "line_no")).alias("place")
        )
    )
    leaves = forms.groupBy("leaf").agg(
        F.sum("n_lines").alias("leaf_lines"), F.sum("size").alias("leaf_bytes")
    )
    candidate_leaves = materialise(
        leaves.where(col("leaf_lines") >= tree.fewest_documents)
    )
    line_refs = collect_list(struct(*_FORM_KEYS, "leaf_bytes", "place.line_no")).alias(
        "wanted"
    )
    refs_by_doc = (
        salted_join(forms, candidate_leaves, "leaf")
        .groupBy(col("place.key").alias("key"))
        .agg(line_refs)
    )
    texts = df.select("key", "text").join(no_broadcast(refs_by_doc), "key")

    def look_up_lines(all_lines: Column) -> Column:
        return transform(
            "wanted", lambda form: form.withField("line", all_lines[form.line_no])
        )

    candidates = texts.select(inline(bind_once(split("text", "\n"), look_up_lines)))
    return candidates.select(
        *_FORM_KEYS, "leaf_bytes", _normalise_line(col("line")).alias("line")
    )


def _count_support_in_tasks(forms: DataFrame, tree: TemplateTree) -> DataFrame:
    """Add `supports`: for each token, the number of forms in the leaf with it at that position."""

    def count_support(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for leaves in rebatch_by_group(
            batches, "leaf", "line", max(tree.leaf_bytes, 1)
        ):
            tokens = pc.split_pattern(leaves["line"].combine_chunks(), " ")
            offsets = tokens.offsets.to_numpy()
            leaf_starts = find_run_starts(leaves["leaf"].to_numpy())
            leaf_offsets = np.repeat(
                offsets[leaf_starts], np.diff(leaf_starts, append=len(leaves))
            )
            encoded = tokens.flatten().dictionary_encode()
            positions = expand_ranges(leaf_offsets, np.diff(offsets))
            group_keys = (
                positions * len(encoded.dictionary) + encoded.indices.to_numpy()
            )
            _, group_indices, counts = np.unique(
                group_keys, return_inverse=True, return_counts=True
            )
            supports = pa.ListArray.from_arrays(offsets, counts[group_indices])
            yield from leaves.append_column("supports", supports).to_batches()

    by_leaf = (
        forms.select(*_FORM_KEYS, "line")
        .repartition("leaf")
        .sortWithinPartitions("leaf")
    )
    return by_leaf.mapInArrow(
        count_support, "form long, leaf long, line string, supports array<long>"
    )


def _count_support_by_aggregation(forms: DataFrame) -> DataFrame:
    """Add the same `supports` as `_count_support_in_tasks` without loading a leaf into one task."""
    tokens = forms.select(
        *_FORM_KEYS, posexplode(split("line", " ")).alias("place", "token")
    )
    tokens = tokens.withColumn("cell", xxhash64("leaf", "place", "token")).drop("token")
    counts = materialise(tokens.groupBy("cell").agg(count("*").alias("support")))
    ordered_supports = sort_array(collect_list(struct("place", "support"))).support
    supports = (
        salted_join(tokens, counts, "cell")
        .groupBy(*_FORM_KEYS)
        .agg(ordered_supports.alias("supports"))
    )
    return forms.select(*_FORM_KEYS, "line").join(supports, _FORM_KEYS)


def _mask_variable_tokens(
    forms_with_support: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Mask tokens with at most half the lowest support in the line's top `constant_share` of tokens."""
    constant_count = expr(f"int(ceil({tree.constant_share}BD * size(supports)))")
    min_constant_support = element_at(sort_array("supports", asc=False), constant_count)
    pairs = arrays_zip(
        split("line", " ").alias("token"), col("supports").alias("support")
    )
    tokens = zip_with(
        pairs,
        array_repeat(min_constant_support, size("supports")),
        lambda pair, threshold: when(
            2 * pair.support > threshold, pair.token
        ).otherwise(WILDCARD),
    )
    templates = forms_with_support.select(
        *_FORM_KEYS,
        array_join(tokens, " ").alias("template"),
        _is_substantial(col("line"), tree).alias("is_substantial"),
    )
    return templates.withColumn("template_id", md5("template"))
