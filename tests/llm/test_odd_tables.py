"""Test every operator and pipeline stage on an empty table and a table of edge-case rows."""

import pytest

import corpus_pipeline
from starloom.llm.decontamination import decontaminate
from starloom.llm.inputs import PIECE_MODEL, WORD_TOKENIZER, resolve_tokenizer_file
from starloom.llm.licenses import scan_licenses
from starloom.llm.line_templates import TemplateTree, drop_recurring_lines
from starloom.llm.near_duplicates import find_near_duplicates
from starloom.llm.pieces import encode_pieces
from starloom.llm.pseudonyms import pseudonymise
from starloom.llm.quality import classify_quality, compute_text_metrics
from starloom.llm.repeats import remove_repeats
from starloom.llm.token_files import write_token_files
from starloom.llm.url_filter import filter_urls
from tests.llm.support import make_corpus, generate_sentence
from tests.support import to_multiset, submit_jobs_concurrently, sample_dir

TWICE = generate_sentence(60, 1)
OTHER = generate_sentence(60, 2)
NAMELESS = generate_sentence(60, 3)
LONG = generate_sentence(60_000, 4)
ROWS = [
    (1, TWICE),
    (1, TWICE),
    (1, OTHER),
    (None, NAMELESS),
    (None, None),
    (2, ""),
    (3, LONG),
]

# Column names that collide with the operators' internal columns or require quoting.
EXTRA_COLUMNS = "key position words lines found fresh cut digest part shard best identity a.b `c".split()
RESULT_COLUMNS = ["kept", "N_Words", "score", "ids"]


def fetch_written(docs):
    return write_token_files(
        docs, resolve_tokenizer_file(WORD_TOKENIZER), end_id=2
    ).fetch(docs)


def filter_as_urls(docs):
    rules_df = docs.sparkSession.sql(
        "VALUES ('block', 'net', '/') AS t(verdict, host, path)"
    )
    return filter_urls(
        docs.selectExpr("*", "concat('http://a.net/', text) AS url"), rules_df
    )


OPERATORS = {
    "lines": lambda docs: drop_recurring_lines(docs, TemplateTree(min_documents=2)),
    "pseudonyms": lambda docs: pseudonymise(docs, "a made-up key"),
    "quality": lambda docs: classify_quality(compute_text_metrics(docs)),
    "repeats": remove_repeats,
    "near": find_near_duplicates,
    "urls": filter_as_urls,
    "licenses": scan_licenses,
    "pieces": lambda docs: encode_pieces(docs, resolve_tokenizer_file(PIECE_MODEL)),
    "tokens": fetch_written,
    "benchmark": lambda docs: decontaminate(
        docs, make_corpus(docs.sparkSession, [OTHER], "item_id")
    ),
}

# Maps each operator to an output column and its expected value for each row in ROWS.
EXPECTED = {
    "lines": ("text", [TWICE, "", OTHER, NAMELESS, None, "", LONG]),
    "pseudonyms": ("text", [text for _, text in ROWS]),
    "quality": ("kept", [True, True, True, True, False, False, True]),
    "repeats": ("text", [TWICE, "", OTHER, NAMELESS, None, "", LONG]),
    "near": ("kept", [True, False, True, True, True, True, True]),
    "urls": ("rule", ["net/"] * 4 + [None, "net/", "net/"]),
    "licenses": ("n_words", [60, 60, 60, 60, 0, 0, 60_000]),
    "pieces": ("round_trip", [True] * 7),
    "tokens": ("text", [text for _, text in ROWS]),
    "benchmark": ("n_hit", [0, 0, 60, 0, 0, 0, 0]),
}

STAGES = dict(corpus_pipeline.STAGES)
EXPECTED_ROWS_BY_STAGE = {
    "quality_rules": [row for row in ROWS if row[1]],
    "line_dedup": ROWS[1:],
    "near_dedup": ROWS[1:],
    "decontamination": ROWS,
}


def make_edge_case_table(spark, rows):
    columns = [*EXTRA_COLUMNS, *RESULT_COLUMNS]
    schema = "doc_id long, text string, " + ", ".join(
        f"c{i} string" for i in range(len(columns))
    )
    data = [(*row, *(name if row[1] else None for name in columns)) for row in rows]
    return (
        spark.createDataFrame(data, schema)
        .toDF("doc_id", "text", *columns)
        .checkpoint()
    )


@pytest.fixture(scope="module")
def tables(spark):
    return {
        "odd": make_edge_case_table(spark, ROWS),
        "empty": make_edge_case_table(spark, []),
    }


@pytest.fixture(scope="module")
def results(request, spark, tables):
    def run_job(job):
        name, table_name = job
        if name in STAGES:
            return STAGES[name](
                spark, tables[table_name], sample_dir("sf0.001")
            ).toArrow()
        return OPERATORS[name](tables[table_name]).toArrow()

    yield from submit_jobs_concurrently(request, run_job)


@pytest.mark.parametrize(
    "job", [(name, "empty") for name in (*OPERATORS, *STAGES)], ids=str
)
def test_empty_input_returns_empty_result(job, results):
    assert results[job].result().num_rows == 0


@pytest.mark.parametrize("job", [(name, "odd") for name in OPERATORS], ids=str)
def test_operators_preserve_rows_and_passthrough_columns(job, results, tables):
    output, (column, values) = results[job].result(), EXPECTED[job[0]]
    assert to_multiset(output, "doc_id", *EXTRA_COLUMNS) == to_multiset(
        tables["odd"], "doc_id", *EXTRA_COLUMNS
    )
    assert len({name.lower() for name in output.column_names}) == output.num_columns
    expected = [(doc_id, value) for (doc_id, _), value in zip(ROWS, values)]
    assert sorted(to_multiset(output, "doc_id", column).elements(), key=str) == sorted(
        expected, key=str
    )


@pytest.mark.parametrize("job", [(name, "odd") for name in STAGES], ids=str)
def test_stages_preserve_input_columns(job, results, tables):
    output = results[job].result()
    input_df = tables["odd"]
    if job[0] in EXPECTED_ROWS_BY_STAGE:
        assert output.column_names == input_df.columns and set(
            to_multiset(output)
        ) <= set(to_multiset(input_df))
        actual = sorted(to_multiset(output, "doc_id", "text").elements(), key=str)
        assert actual == sorted(EXPECTED_ROWS_BY_STAGE[job[0]], key=str)
    else:
        assert to_multiset(output, "doc_id", *EXTRA_COLUMNS) == to_multiset(
            input_df, "doc_id", *EXTRA_COLUMNS
        )
        assert all(output["round_trip"].to_pylist())
