"""`python -m starloom.llm JOB FOLDER [options]` runs one corpus operator."""

from starloom.cli import main
from starloom.llm import queries

AREAS = {
    "Filtering": [
        queries.url_verdicts,
        queries.quality_verdicts,
        queries.license_labels,
    ],
    "Deduplication": [
        queries.template_free_texts,
        queries.near_duplicate_groups,
        queries.repeated_passages,
    ],
    "Scrubbing": [queries.pseudonymised_texts, queries.benchmark_overlap],
    "Encoding": [queries.piece_encodings, queries.stored_token_ids],
}

if __name__ == "__main__":
    main(areas=AREAS)
