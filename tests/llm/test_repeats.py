"""Test suffix arrays and exact substring deduplication against brute-force implementations."""

import hashlib
import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.anchors import find_anchor_runs
from starloom.llm.queries import repeated_passages
from starloom.llm.repeats import remove_repeats
from starloom.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_sorted,
    generate_sentence,
    read_sample_column,
)
from tests.support import sample_dir

REPETITIVE_BYTES_STRATEGY = st.lists(
    st.sampled_from([b"\0", b"\xff", b"a", b"ab", b"aab"]), max_size=80
)


def reference_remove_repeats(texts, window_size):
    """Yield the remaining bytes and removed spans for each text."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        removed_mask = np.zeros(len(data) + 1, bool)
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                removed_mask[start : start + window_size] = True
            seen.add(data[start : start + window_size])
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False)).reshape(-1, 2).tolist()
        )
        yield np.frombuffer(data, np.uint8)[~removed_mask[:-1]].tobytes(), spans


@settings(deadline=None, database=None)
@given(st.binary(max_size=60) | REPETITIVE_BYTES_STRATEGY.map(b"".join))
def test_suffix_array_and_lcp_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    suffixes = [text[start:] for start in suffix_array]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)]
    assert (
        compute_permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected_lcp
    )


def test_identical_windows_share_anchor_across_blocks_and_texts():
    text = (generate_sentence(6000, 1) * 2).encode()
    offsets = np.array([0, 50, 50, 40_000, len(text)])
    runs = find_anchor_runs(np.frombuffer(text, np.uint8), offsets, 100, 33)
    anchor_by_window = {}
    for text_index, start, end, anchor, _ in zip(*runs):
        for position in offsets[text_index] + np.arange(start, end):
            assert (
                anchor_by_window.setdefault(text[position : position + 100], anchor)
                == anchor
            )
    assert (runs.end - runs.start).sum() == np.maximum(np.diff(offsets) - 99, 0).sum()


@pytest.mark.parametrize(("size", "shard_bytes"), [(100, 1 << 20), (24, 300)])
def test_removes_all_but_first_occurrence(spark, size, shard_bytes):
    rng = random.Random(size)
    passage = generate_sentence(99, 1)
    boilerplate = passage[300 : 300 + size * 3 // 4]
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        f"[{passage[:size - 1]}]",
        f"({passage[200 : 200 + size]})",
        *(
            f"{generate_sentence(20, n)}{boilerplate}{generate_sentence(20, -n)}"
            for n in range(2, 30)
        ),
        "split at the end of one text " + generate_sentence(99, 50)[: size // 2],
        generate_sentence(99, 50)[size // 2 : size] + " and the start of the next",
        generate_sentence(99, 50)[:size],
        "z" * 3000,
        "ab" * 700 + "c" + "ba" * 500,
        *(
            "".join(rng.choices(["aaaaaaaab" * 5, "éè" * 9, "é"], k=30))
            for _ in range(20)
        ),
    ]
    rows = collect_sorted(remove_repeats(make_corpus(spark, texts), size, shard_bytes))
    for row, text, (kept_bytes, spans) in zip(
        rows, texts, reference_remove_repeats(texts, size), strict=True
    ):
        assert [list(span.values()) for span in row["removed_spans"]] == spans
        assert row["kept_bytes"] == kept_bytes and row["n_bytes"] - row[
            "n_removed"
        ] == len(kept_bytes)
        assert row["text"] == (text and kept_bytes.decode(errors="replace"))


def test_sample_deduplication_matches_brute_force(spark):
    rows = collect_sorted(repeated_passages(spark, sample_dir("sf0.001")))
    expected = reference_remove_repeats(read_sample_column("documents"), 100)
    digests = [
        (hashlib.sha256(kept_bytes).hexdigest(), len(spans))
        for kept_bytes, spans in expected
    ]
    assert [(row["kept_sha256"], row["n_spans"]) for row in rows] == digests
    assert any(row["n_removed"] for row in rows)
