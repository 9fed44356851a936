"""Tests for the perfect hash function, the word cache and token file round trips."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from tokenizers import Tokenizer

from starloom.llm.inputs import WORD_TOKENIZER, resolve_tokenizer_file
from starloom.llm.perfect_hash import compute_buckets, find_pilots, compute_slots
from starloom.llm.queries import stored_token_ids
from starloom.llm.token_files import TokenFiles, write_token_files
from starloom.llm.words import WordCache
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    collect_sorted,
    generate_sentence,
    read_sample_column,
)
from tests.support import sample_dir


def reference_token_ids(texts, name=WORD_TOKENIZER, end_id=2):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file(name)))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


@pytest.mark.parametrize("count", [1, 2, 3, 50, 20_000])
def test_perfect_hash_is_minimal_and_collision_free(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (count, 2), np.uint64)
    slots = compute_slots(keys, find_pilots(keys)[compute_buckets(keys, count)], count)
    assert sorted(slots) == list(range(count))


def test_word_cache_returns_correct_results_when_full():
    cache = WordCache(pc.binary_reverse, max_bytes=500)
    rng = np.random.default_rng(1)
    for _ in range(30):
        words = pa.array([b"w%d" % number for number in rng.integers(0, 200, 50)])
        assert cache(words) == pc.binary_reverse(words)


@pytest.mark.parametrize(
    "name, end_id, id_type",
    [(WORD_TOKENIZER, 2, "<u2"), ("byte_bpe_50k.json", 70_000, "<u4")],
)
def test_token_ids_are_stored_in_key_order_and_retrievable_by_key(
    spark, tmp_path, name, end_id, id_type
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_sentence(size, size) for size in range(1, 40)),
    ]
    expected = reference_token_ids(texts, name, end_id)
    output_dir = tmp_path / "token files"
    docs = make_corpus(spark, texts)
    tokenizer_file = resolve_tokenizer_file(name)
    write_token_files(
        docs, tokenizer_file, end_id, output_dir, by_word=True, part_keys=9
    )
    shards = [
        np.fromfile(path, id_type) for path in sorted(output_dir.glob("shards/*.bin"))
    ]
    assert np.concatenate(shards).tolist() == sum(expected, [])

    token_files = TokenFiles.open(spark, output_dir)
    assert [
        token_files.get(doc_id).tolist() for doc_id in range(len(texts))
    ] == expected
    assert all(token_files.get(doc_id) is None for doc_id in range(100, 150))
    rows = collect_sorted(token_files.fetch(spark.range(len(texts) + 1).toDF("doc_id")))
    assert [row["ids"] for row in rows] == [*expected, None]
    with pytest.raises(FileExistsError):
        write_token_files(docs, tokenizer_file, end_id, output_dir)


def test_duplicate_and_null_keys_are_stored_and_lookup_returns_first_match(spark):
    docs = spark.createDataFrame(
        [("k", "b"), (None, "c"), ("k", "a")], ["doc_id", "text"]
    )
    token_files = write_token_files(docs, resolve_tokenizer_file(WORD_TOKENIZER), 2)
    first_ids = token_files.get("k").tolist()
    assert sum(token_files.shard_sizes) == 6 and first_ids in reference_token_ids(
        ["a", "b"]
    )
    rows = collect_sorted(token_files.fetch(token_files.keys(spark)))
    assert [(row["start"], row["ids"]) for row in rows] == [
        (0, first_ids),
        (0, first_ids),
        (None, None),
    ]


def test_stored_sample_token_ids_match_reference_tokenizer(spark):
    ids_per_doc = reference_token_ids(read_sample_column("documents"))
    expected = [
        (start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for start, ids in zip(accumulate(map(len, ids_per_doc), initial=0), ids_per_doc)
    ]
    rows = collect_sorted(stored_token_ids(spark, sample_dir("sf0.001")))
    assert [
        (row["start"], row["n_tokens"], row["ids_crc32"]) for row in rows
    ] == expected
