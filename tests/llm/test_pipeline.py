"""Test the pipeline end to end on a corpus with a synthetic case for each stage."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from starloom.llm.inputs import PIECE_MODEL, resolve_tokenizer_file
from starloom.llm.pieces import decode_pieces
from tests.llm.support import make_corpus, collect_sorted, generate_sentence


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    clean_texts = [generate_sentence(300, seed) for seed in range(12)]
    benchmark_text = generate_sentence(15, "item")
    texts = [
        f"{text}\nShare page {i} with a friend." for i, text in enumerate(clean_texts)
    ]
    dirty_texts = {
        "junk": " | ".join(f"LINK{i}###" for i in range(80)),
        "short": generate_sentence(20, "short"),
        "near copy": f"Now {clean_texts[3]}",
        "contaminated": f"{generate_sentence(100, 'a')} {benchmark_text}",
        "touched": f"{generate_sentence(900, 'b')} {benchmark_text}",
    }
    texts += dirty_texts.values()
    documents = {
        "doc_id": range(len(texts)),
        "text": texts,
        "n_chars": list(map(len, texts)),
    }
    pq.write_table(pa.table(documents), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [0], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )

    encoded_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    stage_outputs = [
        pq.read_table(tmp_path / "out" / name) for name, _ in corpus_pipeline.STAGES
    ]
    assert [table.num_rows for table in stage_outputs] == [15, 15, 14, 13, 13]
    assert all(table.column_names == list(documents) for table in stage_outputs[:-1])
    rows = collect_sorted(
        decode_pieces(encoded_df, resolve_tokenizer_file(PIECE_MODEL))
    )
    assert [row["text"] for row in rows] == [
        texts[0],
        *clean_texts[1:],
        f"{generate_sentence(900, 'b')} .",
    ]
    assert all(row["n_chars"] == len(row["text"]) for row in rows)


def test_passage_shared_by_dissimilar_documents_is_kept_only_in_first(spark, tmp_path):
    group_members = [
        (group_size, pos) for group_size in (2, 3, 9) for pos in range(group_size)
    ]
    unique_texts = [
        generate_sentence(300, f"{group_size} {pos}")
        for group_size, pos in group_members
    ]
    texts = [
        f"{text}\n{generate_sentence(60, group_size)}"
        for text, (group_size, _) in zip(unique_texts, group_members)
    ]
    rows = collect_sorted(
        corpus_pipeline.drop_template_lines(
            spark, make_corpus(spark, texts), str(tmp_path)
        )
    )
    expected = [
        unique_text if pos else text
        for text, unique_text, (_, pos) in zip(texts, unique_texts, group_members)
    ]
    assert [row["text"] for row in rows] == expected
