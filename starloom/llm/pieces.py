"""Encode texts as their n-best sequences of SentencePiece ids, and decode ids back to text.

A text is split into words at boundaries that no piece can span, such as before a space. Its
lattice is then a chain of word lattices, and a task scores each distinct word once. The n best
paths can differ from the best path only in the n - 1 words with the smallest score margin over
their second-best path. A* therefore searches only the chain of these words, with exact results.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    concat,
    isnotnull,
    make_valid_utf8,
    reverse,
    size,
    when,
)

from starloom.llm.batches import (
    CHUNK_BYTES,
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    apply_text_kernel,
    find_run_starts,
    struct_array,
)
from starloom.llm.frames import restore_columns, stash_columns
from starloom.llm.lattice import Lattice, Vocabulary
from starloom.llm.words import CACHED_CHUNK_BYTES, WordCache, concat_lists

_ENCODING_SCHEMA = """ids array<int>, score double, round_trip boolean, alternatives array<struct<
    score: double, edits: array<struct<start: int, end: int, ids: array<int>>>>>"""
_EDIT_ARROW_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "ids": pa.list_(pa.int32())}
)
_ALTERNATIVES_ARROW_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_ARROW_TYPE)})
)


def encode_pieces(
    docs: DataFrame, model_file: str | Path, n_best: int = 4
) -> DataFrame:
    """Add the `n_best` segmentations of each full `text`, ranked by the sum of piece scores.

    - `ids` and `score`: the best segmentation. For a unigram model this matches SentencePiece's own
      encoding. A BPE model's scores are merge ranks, and its greedy merges often give a different,
      lower-scoring path.
    - `alternatives`: up to `n_best - 1` next-best segmentations, in order. Each has a `score` and
      the `edits` that replace `ids[start:end]`; use `alternative_ids` to apply them.
    - `round_trip`: whether decoding `ids` reproduces the text. Texts aren't normalised, so this is
      always true if the model has byte pieces.

    A null or empty text has no ids, a score of 0 and no alternatives. Ties are broken
    deterministically, so identical texts get identical results. Rows are processed independently,
    without a shuffle.
    """
    if n_best < 1:
        raise ValueError("at least the best segmentation is needed")
    vocabulary = Vocabulary(model_file)

    def create_encoder():
        return partial(
            _encode, vocabulary, WordCache(partial(_score_words, vocabulary)), n_best
        )

    encoding = apply_text_kernel(
        create_encoder, _ENCODING_SCHEMA, portion_bytes=CACHED_CHUNK_BYTES
    )
    df = stash_columns(docs, "text").withColumn("encoding", encoding)
    fields = ("ids", "score", "alternatives", "round_trip")
    return restore_columns(
        df, docs, **{field: col("encoding")[field] for field in fields}
    )


def decode_pieces(df: DataFrame, model_file: str | Path) -> DataFrame:
    """Decode each row's `ids` into a `text` column.

    Null `ids` give a null text. Control ids decode to nothing, null or out-of-vocabulary ids decode
    to the unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    vocabulary = Vocabulary(model_file)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            starts = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())[
                :-1
            ]
            bounds = [*find_run_starts(starts // CHUNK_BYTES), len(ids)]
            yield from (
                _decode(vocabulary, ids[start:end])
                for start, end in zip(bounds, bounds[1:])
            )

    text = make_valid_utf8(arrow_udf(decode, "binary")("ids").cast("string"))
    return restore_columns(
        stash_columns(df, "ids"), df, text=when(isnotnull("ids"), text)
    )


def alternative_ids(ids: Column, alternative: Column) -> Column:
    """Apply the edits of one of a text's `alternatives` to `ids` and return the full sequence."""

    def apply_edit(acc: Column, edit: Column) -> Column:
        suffix = F.slice(acc, edit.end + 1, size(acc))
        return concat(F.slice(acc, 1, edit.start), edit.ids, suffix)

    return aggregate(reverse(alternative.edits), ids, apply_edit)


def _score_words(vocabulary: Vocabulary, words: pa.Array) -> pa.Array:
    ids, scores, margins = Lattice(vocabulary, words).best_paths()
    return struct_array(ids=ids, score=scores, lead=margins)


def _encode(
    vocabulary: Vocabulary, cache: WordCache, n_best: int, texts: pa.Array
) -> pa.Array:
    words, word_offsets = _split_words(vocabulary, texts)
    word_ids, scores, margins = cache(words).flatten()
    scores, margins = scores.to_numpy(), margins.to_numpy()
    spans = list(zip(word_offsets[:-1], word_offsets[1:]))
    candidate_words = [
        start + np.sort(margins[start:end].argsort(kind="stable")[: n_best - 1])
        for start, end in spans
    ]
    chain_offsets = lengths_to_offsets([len(chain) for chain in candidate_words])
    search = Lattice(vocabulary, words.take(np.concatenate(candidate_words))).searcher()
    id_offsets = word_ids.offsets.to_numpy()
    all_ids = word_ids.values.to_numpy()

    def iter_alternatives(
        text_index: int, best_score: float
    ) -> Iterator[tuple[float, list]]:
        base_offset = int(id_offsets[word_offsets[text_index]])
        id_spans = [
            id_offsets[word : word + 2].tolist() for word in candidate_words[text_index]
        ]
        best_path = [all_ids[start:end].tolist() for start, end in id_spans]
        for loss, path in search(
            range(chain_offsets[text_index], chain_offsets[text_index + 1]), n_best
        ):
            edits = [
                (start - base_offset, end - base_offset, new_ids)
                for (start, end), old_ids, new_ids in zip(id_spans, best_path, path)
                if new_ids != old_ids
            ]
            if edits:
                yield best_score - loss, edits

    best_scores = [float(scores[start:end].sum()) for start, end in spans]
    alternatives = [
        list(islice(iter_alternatives(*args), n_best - 1))
        for args in enumerate(best_scores)
    ]
    ids = concat_lists(word_ids, word_offsets)
    return struct_array(
        ids=ids,
        score=pa.array(best_scores, pa.float64()),
        round_trip=pc.equal(_decode(vocabulary, ids), texts),
        alternatives=pa.array(alternatives, _ALTERNATIVES_ARROW_TYPE),
    )


def _split_words(
    vocabulary: Vocabulary, texts: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words and return it with each text's offset into it."""
    data, offsets = flatten_bytes(texts)
    if vocabulary.adds_blank:
        is_non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_non_empty], ord(" "))
        offsets = offsets + lengths_to_offsets(is_non_empty)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.may_join[data[:-1], data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), boundaries.searchsorted(offsets)


def _decode(vocabulary: Vocabulary, ids: pa.ListArray) -> pa.Array:
    values = ids.flatten().fill_null(-1).to_numpy()
    is_known = (values >= 0) & (values < len(vocabulary.spellings))
    pieces = vocabulary.spellings.take(
        np.where(is_known, values, vocabulary.unknown_id)
    )
    data, offsets = flatten_bytes(pieces)
    texts = binary_array(
        data, offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
    )
    if not vocabulary.adds_blank:
        return texts
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
    )
