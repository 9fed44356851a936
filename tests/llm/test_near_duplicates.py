"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm.minhash import MinHash
from starloom.llm.near_duplicates import find_near_duplicates
from starloom.llm.queries import near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_sorted,
    generate_words,
    read_sample_column,
)
from tests.support import sample_dir


def reference_components(texts):
    """Return the distinct shingle count and connected component ID for each text."""
    shingle_sets = []
    for text in texts:
        words = tuple((text or "").encode().lower().split())
        shingle_sets.append(
            {words[pos : pos + 5] for pos in range(max(len(words) - 4, bool(words)))}
        )
    components = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 7 * len(left & right) >= 3 * (len(left) + len(right)):
            min_id, max_id = sorted((components[i], components[j]))
            components = [
                min_id if component == max_id else component for component in components
            ]
    return list(zip(map(len, shingle_sets), components))


def assert_components_match(result_df, texts):
    rows = collect_sorted(result_df)
    assert [
        (row["n_shingles"], row["component_id"]) for row in rows
    ] == reference_components(texts)
    assert all(row["kept"] == (row["doc_id"] == row["component_id"]) for row in rows)


def test_handles_threshold_boundary_transitive_matches_and_short_texts(spark):
    words = generate_words(104, 1)
    chain = generate_words(400, 2)
    boundary_cases = [
        words,
        words[:79],
        generate_words(104, 3),
        generate_words(104, 3)[:78],
    ]
    word_lists = [
        *boundary_cases,
        *(chain[start : start + 100] for start in range(300, -1, -10)),
    ]
    short_texts = [
        "a b",
        "A\tB\n",
        "a b c",
        "É",
        "é",
        "a a a a",
        "a a a a a",
        "a a a a a a a",
    ]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *short_texts,
    ]
    assert [component for _, component in reference_components(texts)[:4]] == [
        0,
        0,
        2,
        3,
    ]
    assert_components_match(find_near_duplicates(make_corpus(spark, texts)), texts)


def test_splits_skewed_buckets_without_losing_matches(spark_at_scale):
    rng = random.Random(1)
    base_words = generate_words(70, 1)
    boilerplate = generate_words(60, 2)
    word_lists = [base_words] * 20
    for i in range(60):
        word_lists.append(
            [f"w{i}" if rng.random() < 0.03 else word for word in base_words]
        )
        suffix = generate_words(rng.randint(6, 40), f"tail {i // 2}")
        word_lists.append(boilerplate + suffix)
    rng.shuffle(word_lists)
    texts = list(map(" ".join, word_lists))
    assert_components_match(
        find_near_duplicates(make_corpus(spark_at_scale, texts), block_shingles=300),
        texts,
    )


def test_sample_components_match_brute_force(spark):
    assert_components_match(
        near_duplicate_groups(spark, sample_dir("sf0.001")),
        read_sample_column("documents"),
    )


@pytest.mark.parametrize(("shared", "least", "most"), [(75, 0.95, 1), (40, 0, 0.01)])
def test_sequential_test_bounds_false_negatives_and_prunes_dissimilar_pairs(
    shared, least, most
):
    minhash = MinHash(0.75, 1, miss_probability=0.05)
    outcomes = []
    for seed in range(500):
        words = [f"{seed}-{i}" for i in range(100)]
        shingle_sets = minhash.shingle_sets(
            pa.array([" ".join(words), " ".join(words[:shared])])
        )
        signatures = minhash.signatures(shingle_sets)
        is_candidate = np.equal(*minhash.bands(signatures)).any()
        outcomes.append(
            is_candidate and len(minhash.survivors(signatures[0], signatures[1:]))
        )
    assert least <= np.mean(outcomes) <= most
