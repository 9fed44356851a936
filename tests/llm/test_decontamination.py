"""Test benchmark decontamination against a brute-force n-gram search."""

import pickle
import random
import re
from hashlib import sha256

import pyarrow as pa
import pytest

from starloom.llm.decontamination import decontaminate
from starloom.llm.queries import benchmark_overlap
from starloom.llm.suffix_automaton import SuffixAutomaton
from starloom.llm.words import ALPHANUMERIC, find_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_sorted,
    generate_words,
    read_sample_column,
)
from tests.support import sample_dir


def words_of(text):
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def reference_overlap(texts, items, ngram_size):
    """Yield each text's words, matched word positions, matched item IDs and contamination flag."""
    ngram_index = {}
    for item_id, words in ((item_id, words_of(text)) for item_id, text in items):
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index.setdefault(words[start : start + ngram_size], set()).add(
                str(item_id)
            )
    lengths = set(map(len, ngram_index))
    for words in map(words_of, texts):
        spans = [(pos, pos + n) for n in lengths for pos in range(len(words) - n + 1)]
        spans = [
            (start, end) for start, end in spans if words[start:end] in ngram_index
        ]
        hit_positions = {pos for span in spans for pos in range(*span)}
        item_ids = sorted(
            {
                item_id
                for start, end in spans
                for item_id in ngram_index[words[start:end]]
            }
        )
        yield words, hit_positions, item_ids, bool(hit_positions) and 20 * len(
            hit_positions
        ) >= len(words)


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_bytes": 150}, {"shard_bytes": 150, "pass_bytes": 1}],
    ids=["one automaton", "several in one pass", "several passes"],
)
def test_finds_all_matches_regardless_of_sharding(spark, sizes):
    rng = random.Random(3)

    def generate_text(max_words):
        return " ".join(rng.choices("a B, b c_ é".split(), k=rng.randint(2, max_words)))

    items = [
        *EDGE_CASE_TEXTS,
        "a a a a a a a a",
        *(generate_text(9) for _ in range(18)),
    ]
    texts = [*EDGE_CASE_TEXTS, "one ONE ones", *(generate_text(40) for _ in range(150))]
    benchmark_df = make_corpus(spark, [*items, *items[-3:]], "item_id")
    rows = collect_sorted(
        decontaminate(make_corpus(spark, texts), benchmark_df, 5, **sizes)
    )
    expected = reference_overlap(texts, enumerate([*items, *items[-3:]]), 5)
    for row, (words, hit_positions, item_ids, is_contaminated) in zip(
        rows, expected, strict=True
    ):
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            len(words),
            len(hit_positions),
            item_ids,
        )
        assert {
            pos for span in row["hit_spans"] for pos in range(*span.values())
        } == hit_positions
        assert words_of(row["text"]) == tuple(
            w for pos, w in enumerate(words) if pos not in hit_positions
        )
        assert row["contaminated"] == is_contaminated


def test_length_and_coverage_thresholds_are_inclusive(spark):
    item = generate_words(30, 1)
    filler = generate_words(248, 2)
    word_lists = [
        item[:12],
        item[:13] + filler[1:],
        item[:13] + filler,
        ["Before:", *item, "- after"],
    ]
    benchmark_df = spark.createDataFrame(
        [(None, " ".join(item))], "item_id long, text string"
    )
    rows = collect_sorted(
        decontaminate(make_corpus(spark, map(" ".join, word_lists)), benchmark_df)
    )
    assert [row["contaminated"] for row in rows] == [False, True, False, True]
    assert [row["longest_match"] for row in rows] == [0, 13, 13, 30]
    assert (rows[3]["text"], rows[3]["item_ids"]) == ("Before:  - after", [""])


def test_pickled_automaton_is_compact_and_matches_indexed_items():
    items = [" ".join(generate_words(50, seed)).encode() for seed in range(400)]
    words = find_words(pa.array(items), ALPHANUMERIC)
    pickled = pickle.dumps(SuffixAutomaton(list(map(str, range(400))), words, 13))
    assert len(pickled) < 12 * sum(map(len, items))
    automaton = pickle.loads(pickled)
    matches = list(automaton.scan(words.values.dictionary_encode(), words.offsets))
    assert len(matches) == 400 * (50 - 12)
    assert all(
        automaton.items_with(match.state, match.length) == [str(item_id)]
        for item_id, match in matches
    )


@pytest.mark.parametrize("items", [[], [None, "", "?!"]])
def test_benchmark_without_words_matches_nothing(spark, items):
    rows = collect_sorted(
        decontaminate(
            make_corpus(spark, EDGE_CASE_TEXTS), make_corpus(spark, items, "item_id")
        )
    )
    assert [(row["text"], row["n_hit"]) for row in rows] == [
        (text, 0) for text in EDGE_CASE_TEXTS
    ]


def test_sample_overlap_matches_brute_force(spark):
    texts = read_sample_column("documents", scale="sf0.01")
    items = zip(
        *(read_sample_column("benchmark", c, "sf0.01") for c in ("item_id", "text"))
    )
    expected = [
        (
            len(words),
            len(hit_positions),
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for words, hit_positions, item_ids, is_contaminated in reference_overlap(
            texts, items, 13
        )
    ]
    rows = collect_sorted(benchmark_overlap(spark, sample_dir("sf0.01")))
    assert [tuple(row.values())[1:6] for row in rows] == expected
    assert any(row["contaminated"] for row in rows)
