"""Compare jobs with their reference SQL on the smallest sample plus edge-case rows."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starloom.llm import queries, statements
from tests.llm.support import EDGE_CASE_TEXTS, generate_words, read_sample_column
from tests.support import assert_rows_equal, submit_jobs_concurrently

STATEMENTS = {
    "quality_verdicts": statements.QUALITY_MEASURES,
    "repeated_passages": statements.REPEATED_PASSAGES,
    "near_duplicate_groups": statements.NEAR_DUPLICATE_GROUPS,
    "url_verdicts": statements.URL_VERDICTS,
    "license_labels": statements.LICENSE_NAME_PLACES,
    "benchmark_overlap": statements.BENCHMARK_OVERLAP,
}

# Consecutive texts are near-duplicates, but the first and last have little overlap.
OVERLAPPING_TEXTS = [
    " ".join(generate_words(200, "chain")[start : start + 100])
    for start in range(0, 100, 10)
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    *OVERLAPPING_TEXTS,
    "é" * 120,
    "la la " * 60,
    "MIT-License, mit license and the General\nPublic  License",
]

# Synthetic test URLs.
URLS = [
    None,
    "",
    "example.net/en/",
    "HTTP://WWW.Example.NET/en/a?b#c",
    "http://example.net",
    "http://notexample.com/de/",
    "http://net/?from=http://a.org/fr/",
    "http://poker.example.org/fr/",
    "http://poker.example.org/de/",
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    for table, key_column, column, extra_values in [
        ("documents", "doc_id", "text", TEXTS),
        (
            "benchmark",
            "item_id",
            "text",
            [*EDGE_CASE_TEXTS, OVERLAPPING_TEXTS[0], OVERLAPPING_TEXTS[0]],
        ),
        ("pages", "page_id", "url", URLS),
    ]:
        values = [*read_sample_column(table, column), *extra_values]
        rows = pa.table({key_column: range(len(values)), column: values})
        pq.write_table(rows, folder / f"{table}.parquet")
    return folder


@pytest.fixture(scope="module")
def results(request, spark, folder):
    yield from submit_jobs_concurrently(
        request, lambda job: getattr(queries, job)(spark, str(folder)).toArrow()
    )


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(job, results, folder):
    with duckdb.connect() as connection:
        for path in folder.iterdir():
            connection.register(path.stem, pq.read_table(path))
        assert_rows_equal(
            results[job].result(), connection.sql(STATEMENTS[job]).to_arrow_table()
        )
