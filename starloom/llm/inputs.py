"""Read corpus tables and locate tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.skew import estimate_size_bytes, repartition_for_parallelism

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"

_SMALL_TABLE_BYTES = 64 << 20


def read_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read a table such as `documents`, `pages` or `benchmark` from `<table>.parquet`."""
    return spark.read.parquet(f"{str(input_dir).rstrip('/')}/{table}.parquet")


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read `documents`, repartitioning across all cores if it has only a few small files."""
    docs = read_table(spark, input_dir, "documents")
    is_small = estimate_size_bytes(docs) <= _SMALL_TABLE_BYTES
    if is_small and len(docs.inputFiles()) < spark.sparkContext.defaultParallelism:
        return repartition_for_parallelism(docs, "doc_id")
    return docs


def resolve_tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return a file's path in `tokenizer_dir`, which defaults to the TOKENIZER_DIR env variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory) / name
