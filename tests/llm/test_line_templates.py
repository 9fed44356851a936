"""Test template mining on handwritten cases and against a reference implementation on the sample."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from starloom.llm.line_templates import (
    TemplateTree,
    drop_recurring_lines,
    find_recurring_templates,
)
from starloom.llm.queries import template_free_texts
from tests.llm.support import (
    make_corpus,
    collect_sorted,
    generate_sentence,
    read_sample_column,
)
from tests.support import assert_rows_equal, sample_dir

TEXTS = [
    f"Posted by anna in Sports\n{generate_sentence(9, 0)}\n\nPage 1 of 7\n1 2 3\nTwice only",
    f" Posted  by\tben in Cooking \r\nPage 2 of 7\n{generate_sentence(9, 1)}\n\n4 5 6\nTwice only",
    f"{generate_sentence(9, 2)}\n\nPosted by cem in Travel\nPage 30 of 31\n7 8 9",
    "Posted by hand every morning\nretry 1\nretry 2\nretry 3\nretry 4",
    "Page 9 of 9",
    None,
]


@pytest.mark.parametrize("leaf_bytes", [0, 1 << 20])
def test_variable_fields_become_wildcards_for_any_leaf_size(spark, leaf_bytes):
    tree = TemplateTree(min_documents=3, leaf_bytes=leaf_bytes)
    expected = [("Posted by <*> in <*>", 3, 3), ("Page <*> of <*>", 4, 4)]
    assert_rows_equal(
        find_recurring_templates(make_corpus(spark, TEXTS), tree), expected
    )


def test_keep_first_false_drops_all_occurrences_and_preserves_other_lines(
    spark_at_scale,
):
    docs = make_corpus(spark_at_scale, TEXTS)
    tree = TemplateTree(min_documents=3)
    rows = collect_sorted(drop_recurring_lines(docs, tree, keep_first=False))
    assert [row["dropped_lines"] for row in rows] == [
        [0, 3],
        [0, 1],
        [2, 3],
        [],
        [0],
        [],
    ]
    assert rows[1]["text"] == f"{generate_sentence(9, 1)}\n\n4 5 6\nTwice only"
    assert [row["text"] for row in rows[3:]] == [TEXTS[3], "", None]


@pytest.mark.parametrize("leaf_bytes", [0, 1 << 20])
def test_document_threshold_is_two_for_long_lines_and_ten_for_short_lines(
    spark, leaf_bytes
):
    names = "anna ben cem dora emil fay gus hana ivo".split()
    recurring = [
        *([generate_sentence(60, f"passage {count}")] * count for count in (2, 3, 9)),
        *(
            [f"{generate_sentence(60, count)} {name}" for name in names[:count]]
            for count in (2, 3, 9)
        ),
        [generate_sentence(8, "eight words")] * 2,
        ["語" * 34] * 2,
        ["Scores" + " 7" * 50] * 2,
        ["Back to top"] * 10,
    ]
    below_threshold = [
        [generate_sentence(7, "seven words")] * 9,
        ["Total" + f" {i}" * 30 for i in range(9)],
        ["\n".join([generate_sentence(60, "one document")] * 2)],
    ]
    docs = make_corpus(
        spark, [text for group in recurring + below_threshold for text in group]
    )
    rows = collect_sorted(
        drop_recurring_lines(docs, TemplateTree(leaf_bytes=leaf_bytes))
    )
    expected = [
        [first] + [""] * len(duplicates) for first, *duplicates in recurring
    ] + below_threshold
    assert [row["text"] for row in rows] == [
        text for group in expected for text in group
    ]


def test_sample_keeps_recurring_templates_only_in_first_document(spark):
    def mask_line(line):
        tokens = re.findall(r"\S+", line, re.ASCII)
        masked = ["<*>" if re.search("[0-9]", token) else token for token in tokens]
        return tuple(masked if set(masked) != {"<*>"} else tokens)

    doc_lines = [
        text.split("\n") for text in read_sample_column("documents", scale="sf0.01")
    ]
    masked_lines = {mask_line(line) for lines in doc_lines for line in lines} - {()}
    support = Counter(
        (len(tokens), tokens[:2], *pos_token)
        for tokens in masked_lines
        for pos_token in enumerate(tokens)
    )
    templates = {}
    doc_ids_by_template = defaultdict(set)
    for tokens in masked_lines:
        counts = [
            support[(len(tokens), tokens[:2], *pos_token)]
            for pos_token in enumerate(tokens)
        ]
        baseline_support = sorted(counts)[-math.ceil(Fraction(3, 5) * len(counts))]
        templates[tokens] = tuple(
            t if 2 * n > baseline_support else "<*>" for t, n in zip(tokens, counts)
        )
    for doc_id, lines in enumerate(doc_lines):
        for line in filter(mask_line, lines):
            doc_ids_by_template[templates[mask_line(line)]].add(doc_id)

    def is_long_line(tokens):
        word_count = sum(any(map(str.isalpha, token)) for token in tokens)
        return (
            word_count >= 8 or len(" ".join(tokens).replace("<*>", "0").encode()) >= 100
        )

    long_templates = {
        templates[tokens] for tokens in masked_lines if is_long_line(tokens)
    }

    def should_keep(doc_id, line):
        template = templates.get(mask_line(line))
        doc_ids = doc_ids_by_template[template]
        return len(doc_ids) < (
            2 if template in long_templates else 10
        ) or doc_id == min(doc_ids)

    rows = collect_sorted(template_free_texts(spark, sample_dir("sf0.01")))
    expected = [
        [line for line in lines if should_keep(doc_id, line)]
        for doc_id, lines in enumerate(doc_lines)
    ]
    assert [row["text"] for row in rows] == ["\n".join(lines) for lines in expected]
    assert any(row["n_dropped"] for row in rows)
