"""Queries that run each operator with production settings on the tables in an input directory."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    crc32,
    inline,
    sha2,
    size,
    sort_array,
)

from starloom.llm.decontamination import decontaminate
from starloom.llm.frames import nested_literal
from starloom.llm.inputs import (
    PIECE_MODEL,
    WORD_TOKENIZER,
    read_documents,
    read_table,
    resolve_tokenizer_file,
)
from starloom.llm.licenses import scan_licenses
from starloom.llm.line_templates import drop_recurring_lines
from starloom.llm.near_duplicates import find_near_duplicates
from starloom.llm.pieces import encode_pieces
from starloom.llm.pseudonyms import pseudonymise
from starloom.llm.quality import classify_quality, compute_text_metrics
from starloom.llm.repeats import remove_repeats
from starloom.llm.token_files import write_token_files
from starloom.llm.url_filter import ALLOW, BLOCK, filter_urls, find_suspicious_hosts

log = logging.getLogger(__name__)

KEY_ENV_VAR = "STARLOOM_PSEUDONYM_KEY"
DEMO_KEY = "a public key for trial runs"

END_OF_DOCUMENT = 2

URL_RULES = (
    {"verdict": BLOCK, "host": "net", "path": "/"},
    {"verdict": ALLOW, "host": "example.net", "path": "/en/"},
    {"verdict": BLOCK, "host": "example.com", "path": "/de/"},
    {"verdict": ALLOW, "host": "org", "path": "/fr/"},
)


def template_free_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove lines with a recurring template from each document and report the dropped lines."""
    cleaned_df = drop_recurring_lines(_texts(spark, input_dir))
    return cleaned_df.withColumn("n_dropped", size("dropped_lines").cast("long"))


def pseudonymised_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pseudonymise the PII in each document using the key in STARLOOM_PSEUDONYM_KEY.

    If the variable is unset, a publicly known demo key is used, which is only fit for trial runs.
    """
    if not (key := os.environ.get(KEY_ENV_VAR)):
        log.warning("%s is not set, so anyone can undo these pseudonyms", KEY_ENV_VAR)
    pseudonymised_df = pseudonymise(_texts(spark, input_dir), key or DEMO_KEY)
    return pseudonymised_df.withColumn("n_pseudonyms", size("pseudonyms").cast("long"))


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's main metrics, its quality probability, and whether it is kept."""
    scored_df = classify_quality(
        compute_text_metrics(_texts(spark, input_dir)).drop("text")
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "quality_probability"
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return per-document stats on duplicate passages of 100+ bytes and a hash of the remainder."""
    return remove_repeats(_texts(spark, input_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's representative."""
    return find_near_duplicates(_texts(spark, input_dir)).drop("text")


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to keywords in its hostname."""
    pages = read_table(spark, input_dir, "pages").select("page_id", "url")
    rules_col = nested_literal(
        URL_RULES, "array<struct<verdict: string, host: string, path: string>>"
    )
    rules = spark.range(1).select(inline(rules_col))
    return filter_urls(pages, rules, find_suspicious_hosts(pages)).drop("url")


def license_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the licences each document mentions, with positions for the three best-known names."""
    return scan_licenses(_texts(spark, input_dir)).select(
        "doc_id",
        "n_words",
        size("base_detections").cast("long").alias("n_base"),
        array_min("base_detections.start").alias("first_word"),
        array_max("base_detections.start").alias("last_word"),
        array_join(sort_array(array_distinct("base_detections.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def piece_encodings(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's four best piece id sequences and whether the best one round-trips."""
    encoded_df = encode_pieces(
        _texts(spark, input_dir), resolve_tokenizer_file(PIECE_MODEL, tokenizer_dir)
    )
    return encoded_df.drop("text").withColumn("n_pieces", size("ids").cast("long"))


def stored_token_ids(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token ids, then read each back by key and compute its checksum."""
    tokenizer_path = resolve_tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    texts = _texts(spark, input_dir)
    files = write_token_files(
        texts, tokenizer_path, END_OF_DOCUMENT, output_dir, by_word=True
    )
    tokens_df = files.fetch(files.keys(spark), packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's word overlap with benchmark items and whether it is contaminated."""
    overlap_df = decontaminate(
        _texts(spark, input_dir), read_table(spark, input_dir, "benchmark")
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def _texts(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_documents(spark, input_dir).select("doc_id", "text")
