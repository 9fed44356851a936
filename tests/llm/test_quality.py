"""Test quality metrics against reference counts and the label model against ground truth."""

import random
import re
from collections import Counter

import pytest

from starloom.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from starloom.llm.quality import classify_quality, compute_text_metrics
from starloom.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_sorted,
    generate_words,
    generate_sentence,
    read_sample_column,
)
from tests.support import sample_dir


def reference_quality_metrics(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        pos + i
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_metrics_match_reference_counts(spark):
    rng = random.Random(1)
    random_texts = ["".join(rng.choices("ab é#  \n\t", k=size)) for size in range(200)]
    repeated = generate_words(15, 1)
    filler = generate_words(30, 2)
    boundary_cases = [
        " ".join(repeated + filler + repeated),
        " ".join(repeated + filler[1:] + repeated),
        generate_sentence(49, 3),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a a a",
        "a a a a",
        "x " * 50_000,
        *boundary_cases,
        generate_sentence(50, 3),
    ]
    rows = collect_sorted(
        classify_quality(compute_text_metrics(make_corpus(spark, texts)))
    )
    for row, text in zip(rows, texts, strict=True):
        assert reference_quality_metrics(text).items() <= row.items()
    assert [row["base_failed"] for row in rows[-4:]] == [False, True, True, False]
    assert set(rows[0]["votes"]) == {ABSTAIN} and not rows[0]["kept"]


def test_label_model_estimates_accuracies_from_votes_alone(spark):
    rng = random.Random(2)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.6]

    def simulate_votes(true_label):
        votes = [
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        ]
        return ([vote if rng.random() < 0.8 else ABSTAIN for vote in votes],)

    rows = [simulate_votes(GOOD if rng.random() < 0.7 else BAD) for _ in range(10_000)]
    model = fit_label_model(spark.createDataFrame(rows, "votes array<int>"), "votes", 5)
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.04)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.04)


def test_keeps_clean_corpus_despite_isolated_rule_failures(spark):
    texts = [generate_sentence(80, seed) for seed in range(60)] + [
        generate_sentence(80, "unfinished").rstrip(".")
    ]
    rows = collect_sorted(
        classify_quality(compute_text_metrics(make_corpus(spark, texts)))
    )
    assert BAD in rows[-1]["votes"] and all(row["kept"] for row in rows)


def test_predictions_match_held_out_labels(spark):
    rows = collect_sorted(quality_verdicts(spark, sample_dir("sf0.01")))
    for row, text in zip(
        rows, read_sample_column("documents", scale="sf0.01"), strict=True
    ):
        assert reference_quality_metrics(text).items() <= row.items() and not (
            row["base_failed"] and row["kept"]
        )
    labels = dict(
        zip(*(read_sample_column("labels", c, "sf0.01") for c in ("doc_id", "quality")))
    )
    eval_rows = [
        row for row in rows if row["doc_id"] in labels and not row["base_failed"]
    ]
    for label in (0, 1):
        predictions = [
            row["kept"] for row in eval_rows if labels[row["doc_id"]] == label
        ]
        assert predictions.count(label) >= 0.97 * len(predictions) > 0
