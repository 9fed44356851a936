"""Operators that read their input several times don't depend on input row order."""

import random

import pyarrow as pa
import pytest
from pyspark import TaskContext

from starloom.llm.inputs import WORD_TOKENIZER, resolve_tokenizer_file
from starloom.llm.line_templates import drop_recurring_lines
from starloom.llm.near_duplicates import find_near_duplicates
from starloom.llm.repeats import remove_repeats
from starloom.llm.token_files import write_token_files
from tests.llm.support import generate_sentence
from tests.support import to_multiset, submit_jobs_concurrently

FOOTER = generate_sentence(30, "footer")
ROWS = [
    (doc_id, f"{generate_sentence(80, doc_id % 20)}\n{FOOTER}")
    for doc_id in [*range(30), *[7] * 15]
]


def stored_ids(docs):
    return write_token_files(
        docs, resolve_tokenizer_file(WORD_TOKENIZER), end_id=2
    ).fetch(docs)


# Each operator and the output columns to compare.
OPERATORS = {
    "lines": (drop_recurring_lines, ["text", "dropped_lines"]),
    "repeats": (remove_repeats, ["text", "n_removed"]),
    "near": (find_near_duplicates, ["component_id", "kept"]),
    "tokens": (stored_ids, ["start", "ids"]),
}


def inject_task_failures(docs):
    """Fail each task's first attempt halfway through, and randomize row order on every attempt."""

    def fail_first_attempt(batches):
        rows = [row for batch in batches for row in batch.to_pylist()]
        random.SystemRandom().shuffle(rows)
        for index, row in enumerate(rows):
            if index == len(rows) // 2 and TaskContext.get().attemptNumber() == 0:
                raise OSError("this failure is made up for the test")
            yield pa.RecordBatch.from_pylist([row])

    return docs.mapInArrow(fail_first_attempt, docs.schema)


@pytest.fixture(scope="module")
def results(request, spark):
    docs = (
        spark.createDataFrame(ROWS, "doc_id long, text string")
        .repartition(2)
        .checkpoint()
    )

    def run_job(job):
        operator, columns = OPERATORS[job]
        return [
            to_multiset(operator(df), "doc_id", *columns)
            for df in (docs, inject_task_failures(docs))
        ]

    yield from submit_jobs_concurrently(request, run_job)


@pytest.mark.parametrize("job", OPERATORS)
def test_retried_tasks_give_the_same_result(job, results):
    baseline, retried = results[job].result()
    assert retried == baseline and retried.total() == len(ROWS)
