"""Test n-best segmentation against a full lattice search and verify lossless round trips."""

import heapq

import pytest
from pyspark.sql.functions import array_prepend, col, explode, transform
from sentencepiece import SentencePieceProcessor

from starloom.llm.inputs import PIECE_MODEL, resolve_tokenizer_file
from starloom.llm.pieces import alternative_ids, decode_pieces, encode_pieces
from starloom.llm.queries import piece_encodings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_sorted,
    generate_words,
    generate_sentence,
    read_sample_column,
)
from tests.support import sample_dir

TEXTS = [
    *EDGE_CASE_TEXTS,
    "7",
    "the the the the",
    "a" * 300,
    " " * 40,
    "𓀀\n",
    generate_sentence(300, 1),
]


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(model_file=str(resolve_tokenizer_file(PIECE_MODEL)))


@pytest.fixture(scope="module")
def scores(model):
    special_checks = (model.is_byte, model.is_control, model.is_unknown)
    normal_ids = [
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    ]
    return {
        model.id_to_piece(i).replace("▁", " "): model.get_score(i) for i in normal_ids
    }


def reference_nbest_scores(text, scores, byte_score, n_best):
    """Return the top `n_best` segmentation scores using a character-level n-best Viterbi search."""
    text, best_scores = f" {text}" if text else "", [[0.0]]
    for end in range(1, len(text) + 1):
        edges = {
            start: scores.get(text[start:end]) for start in range(max(end - 16, 0), end)
        }
        if text[end - 1] not in scores:
            edges[end - 1] = byte_score * len(text[end - 1].encode())
        candidates = [
            s + weight
            for start, weight in edges.items()
            if weight is not None
            for s in best_scores[start]
        ]
        best_scores.append(heapq.nlargest(n_best, candidates))
    return best_scores[-1]


@pytest.mark.parametrize("n_best", [1, 4, 30])
def test_n_best_paths_are_distinct_ranked_and_decode_to_input(
    spark, model, scores, n_best
):
    byte_score = min(scores.values()) - 10
    model_file = resolve_tokenizer_file(PIECE_MODEL)
    encoded_df = encode_pieces(make_corpus(spark, TEXTS), model_file, n_best)
    alt_paths = transform("alternatives", lambda alt: alternative_ids(col("ids"), alt))
    encoded_df = encoded_df.withColumn(
        "paths", array_prepend(alt_paths, col("ids"))
    ).checkpoint()
    for row in collect_sorted(encoded_df):
        path_scores = [row["score"], *(alt["score"] for alt in row["alternatives"])]
        assert path_scores == reference_nbest_scores(
            row["text"], scores, byte_score, n_best
        )
        assert (
            len(set(map(tuple, row["paths"]))) == len(path_scores) and row["round_trip"]
        )
        for score, ids in zip(path_scores, row["paths"]):
            assert score == sum(
                byte_score if model.is_byte(i) else model.get_score(i) for i in ids
            )
    paths_df = encoded_df.select("doc_id", explode("paths").alias("ids"))
    for row in collect_sorted(decode_pieces(paths_df, model_file)):
        assert row["text"] == (TEXTS[row["doc_id"]] or "")


def test_finds_n_best_paths_for_long_text_without_whitespace(spark, scores):
    texts = [
        "".join(generate_words(5_000, 1)),
        f"{generate_sentence(200, 2)} {'in' * 5_000}",
    ]
    for row in collect_sorted(
        encode_pieces(make_corpus(spark, texts), resolve_tokenizer_file(PIECE_MODEL))
    ):
        path_scores = [row["score"], *(alt["score"] for alt in row["alternatives"])]
        assert path_scores == reference_nbest_scores(
            row["text"], scores, min(scores.values()) - 10, 4
        )
        assert row["round_trip"]


def test_n_best_paths_match_sentencepiece_in_unigram_mode(spark, model):
    # Appended protobuf fields override earlier ones; these bytes set the trainer's model type to unigram.
    unigram = SentencePieceProcessor(
        model_proto=model.serialized_model_proto() + b"\x12\2\x18\1"
    )
    texts = ["the interesting part", "another sentence about lattices", "warehouse"]
    encoded_df = encode_pieces(
        make_corpus(spark, texts), resolve_tokenizer_file(PIECE_MODEL), n_best=3
    )
    alt_paths = transform("alternatives", lambda alt: alternative_ids(col("ids"), alt))
    for row in collect_sorted(encoded_df.withColumn("others", alt_paths)):
        assert [row["ids"], *row["others"]] == unigram.nbest_encode_as_ids(
            row["text"], 3
        )


def test_decodes_null_control_and_invalid_ids(spark, model):
    word_ids = model.encode("word")
    partial_utf8_id = model.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [model.bos_id(), *word_ids, model.eos_id()],
        [*word_ids, None, -1, 10**6],
    ]
    id_lists.append([partial_utf8_id])
    ids_df = spark.createDataFrame(enumerate(id_lists), "doc_id int, ids array<int>")
    decoded = collect_sorted(decode_pieces(ids_df, resolve_tokenizer_file(PIECE_MODEL)))
    assert [row["text"] for row in decoded] == [
        None,
        "",
        "word",
        "word" + " ⁇ " * 3,
        "\ufffd",
    ]


def test_sample_round_trips_through_sentencepiece_decoder(spark, model):
    rows = collect_sorted(piece_encodings(spark, sample_dir("sf0.001")))
    assert [model.decode(row["ids"]) for row in rows] == read_sample_column("documents")
    assert all(row["round_trip"] for row in rows)
