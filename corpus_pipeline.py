"""Prepare raw documents for training: filter, deduplicate, decontaminate and encode as piece ids.

Each stage takes the session, the previous stage's output, and the input folder. All stages but the
last preserve their input columns, regardless of name, and update `n_chars` where the text changed.
The first stage drops null and empty texts; later stages pass them through if they receive any.
Null ids and duplicate rows are treated as ordinary documents, and an empty input produces an empty
result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from starloom.llm.decontamination import decontaminate
from starloom.llm.frames import restore_columns, stash_columns
from starloom.llm.inputs import (
    PIECE_MODEL,
    read_documents,
    read_table,
    resolve_tokenizer_file,
)
from starloom.llm.line_templates import drop_recurring_lines
from starloom.llm.near_duplicates import find_near_duplicates
from starloom.llm.pieces import encode_pieces
from starloom.llm.quality import classify_quality, compute_text_metrics
from starloom.sources.files import resolve_output_folder, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return restore_columns(
        classify_quality(compute_text_metrics(_stash_extra_columns(docs))).where(
            "kept"
        ),
        docs,
    )


def drop_template_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring template lines and drop documents left blank as a result."""
    cleaned_df = drop_recurring_lines(_stash_extra_columns(docs))
    is_changed = size("dropped_lines") > 0
    return _restore_edited_docs(
        cleaned_df.where(~is_changed | col("text").rlike(r"\S")), docs, is_changed
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return restore_columns(
        find_near_duplicates(_stash_extra_columns(docs)).where("kept"), docs
    )


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest."""
    checked_df = decontaminate(
        _stash_extra_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _restore_edited_docs(
        checked_df.where("NOT contaminated"), docs, col("n_hit") > 0
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its best piece id sequences, verified by decoding."""
    return encode_pieces(docs, resolve_tokenizer_file(PIECE_MODEL)).drop("text")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_template_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("piece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    Each stage's output is written to a folder named after the stage, which must not already exist,
    and then read back.
    """
    output_root = resolve_output_folder(spark, output_dir)
    docs = read_documents(spark, sf_dir)
    for stage_name, stage_fn in STAGES:
        with scratch_scope():
            stage_fn(spark, docs, sf_dir).write.parquet(f"{output_root}/{stage_name}")
        docs = spark.read.parquet(f"{output_root}/{stage_name}")
    return docs


def _stash_extra_columns(docs: DataFrame) -> DataFrame:
    return stash_columns(docs, "doc_id", "text", "n_chars")


def _restore_edited_docs(
    edited_df: DataFrame, docs: DataFrame, is_changed: Column
) -> DataFrame:
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        edited_df = edited_df.withColumn(
            "n_chars", when(is_changed, text_length).otherwise(col("n_chars"))
        )
    return restore_columns(edited_df, docs)
