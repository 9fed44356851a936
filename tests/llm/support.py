"""Helpers for building small test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import sample_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "  two  Blanks\tand\r\nbreaks \n\n",
    "İstanbul \N{KELVIN SIGN} ß É é\u0301 \u00a0 a\u00a0  b \u2003x ▁ 語 😀 \x00 \x1f \x85 x",
    "it's <s> <|endoftext|> a_b [c] <0> end.'s a,.b c.\u0301",
]


def make_corpus(
    spark: SparkSession, texts: Iterable[str | None], id_column="doc_id"
) -> DataFrame:
    """Create a three-partition DataFrame of texts with sequential IDs starting at 0."""
    text_array = pa.array(list(texts), pa.string())
    table = pa.table(
        {id_column: pa.array(range(len(text_array)), pa.int64()), "text": text_array}
    )
    return spark.createDataFrame(table).repartition(3)


def collect_sorted(df: DataFrame, id_column: str = "doc_id") -> list[dict]:
    """Collect the rows as dicts, sorted by `id_column`."""
    return df.toArrow().sort_by(id_column).to_pylist()


def read_sample_column(
    table_name: str, column: str = "text", scale: str = "sf0.001"
) -> list:
    """Read one column of a sample table, ordered by the table's ID column."""
    table = pq.read_table(f"{sample_dir(scale)}/{table_name}.parquet")
    return table.sort_by(table.column_names[0])[column].to_pylist()


def generate_words(count: int, seed) -> list[str]:
    """Generate a random word sequence that is unlikely to contain duplicate trigrams."""
    rng = random.Random(seed)
    return ["".join(rng.choices("aeioulmnrst", k=6)) for _ in range(count)]


def generate_sentence(word_count: int, seed) -> str:
    """Generate a synthetic sentence that resembles good-quality text."""
    words = generate_words(word_count, seed)
    stop_words = "the of and to in is that".split()
    words[2::4] = random.Random(seed).choices(stop_words, k=len(words[2::4]))
    return " ".join(words).capitalize() + "."
