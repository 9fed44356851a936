"""Test licence detection on hand-labelled notices, keyword prefiltering and overlap suppression."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.inputs import read_table
from starloom.llm.license_signatures import SIGNATURES, Signature
from starloom.llm.licenses import scan_licenses
from starloom.llm.queries import license_labels
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_sorted,
    read_sample_column,
)
from tests.support import sample_dir

NOTICES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "See https://creativecommons.org/licenses/by-nc-sa/4.0/.": ["cc-by-nc-sa"],
    'Licensed under the Apache License, Version 2.0 (the "License")': [
        "apache",
        "apache-2.0",
    ],
    "the GNU Lesser\nGeneral Public License v2.1": ["gpl", "lgpl-2.1"],
    "Neither the name of Some Firm nor the names of its contributors may be used to endorse or "
    "promote products": ["bsd-3-clause"],
    "Licensed under CC BY-NC-ND 4.0. Tous droits réservés.": [
        "all-rights-reserved",
        "cc-by-nc-nd",
    ],
    "MIT_LICENSE or GPLv3": ["gpl-3.0", "mit"],
    "Please submit license plates; MİT license; Software mit Lizenz": [],
}


def test_labels_known_license_notices(spark):
    rows = collect_sorted(
        scan_licenses(make_corpus(spark, [*NOTICES, *EDGE_CASE_TEXTS]))
    )
    assert [row["labels"] for row in rows] == [
        *NOTICES.values(),
        *[[]] * len(EDGE_CASE_TEXTS),
    ]
    assert rows[3]["detections"] == [
        {"start": 1, "end": 8, "label": "lgpl-2.1", "confidence": 0.8}
    ]
    assert [match["start"] for match in rows[3]["base_detections"]] == [3]
    assert (rows[0]["score"], rows[-1]["score"]) == (1.0, 0.0)


def test_containment_takes_precedence_over_priority(spark):
    patterns = {
        "inner": "b",
        "first": "c d",
        "outer": "a b c",
        "same": "a b c",
        "double": "x x",
    }
    signatures = [
        Signature(label, p.split()[0], p, 0.5) for label, p in patterns.items()
    ]
    docs = make_corpus(spark, ["a b c", "a b c d", "b c d", "x x x"])
    rows = collect_sorted(scan_licenses(docs, signatures))
    detections = [
        [(match["label"], match["start"]) for match in row["detections"]]
        for row in rows
    ]
    overlapping = [("double", 0), ("double", 1)]
    assert detections == [
        [("outer", 0)],
        [("first", 2)],
        [("inner", 0), ("first", 1)],
        overlapping,
    ]


def test_detects_every_repeated_notice_in_long_text(spark):
    [row] = collect_sorted(
        scan_licenses(make_corpus(spark, ["Released under the MIT License. " * 10_000]))
    )
    assert len(row["detections"]) == len(row["base_detections"]) == 10_000


def test_every_signature_match_contains_its_keyword():
    assert len(SIGNATURES) >= 200
    for signature in SIGNATURES:

        @settings(max_examples=8, deadline=None, database=None, derandomize=True)
        @given(st.from_regex(signature.pattern, fullmatch=True))
        def check(match):
            assert signature.keyword in match.split(" ") and "" not in match.split(" ")

        check()


def test_scan_plan_has_no_join_shuffle_or_python_udf(spark, capsys):
    scan_licenses(read_table(spark, sample_dir("sf0.01"), "documents")).explain()
    assert not re.search("Join|Exchange|Python|Arrow", capsys.readouterr().out)


def test_sample_base_detections_match_brute_force(spark):
    labels_df = license_labels(spark, sample_dir("sf0.01"))
    phrases = {
        "mit": b"mit license",
        "apache": b"apache license",
        "gpl": b"general public license",
    }
    for row, text in zip(
        collect_sorted(labels_df),
        read_sample_column("documents", scale="sf0.01"),
        strict=True,
    ):
        words = re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower())
        label_by_position = {
            pos: label
            for label, phrase in phrases.items()
            for pos in range(len(words))
            if words[pos : pos + len(phrase.split())] == phrase.split()
        }
        assert (row["n_words"], row["n_base"]) == (len(words), len(label_by_position))
        assert row["first_word"] == min(label_by_position, default=None)
        assert row["last_word"] == max(label_by_position, default=None)
        assert row["base_labels"] == ",".join(sorted(set(label_by_position.values())))
        assert set(label_by_position.values()) <= set(row["labels"].split(","))
