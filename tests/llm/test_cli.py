"""End-to-end tests that run the corpus jobs through the CLI and check their output files."""

from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm.cli import main
from tallyhouse.llm.jobs import JOBS
from tallyhouse.llm.queries import EXPORT_VOCABULARY, PIECE_VOCABULARY
from tallyhouse.llm.token_counts import TokenLedger
from tallyhouse.llm.token_files import read_token_files
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    encode_text,
    words,
    write_documents,
)


def run(job: str, source: Path, *options: object) -> Path:
    target = source.parent / job
    main([job, *map(str, ["--source", source, "--target", target, *options])])
    return target


def read_parquet_rows(folder: Path) -> list[dict]:
    return pq.read_table(folder).to_pylist()


def test_help_lists_all_jobs_and_error_names_missing_option(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {job.__name__ for job in JOBS} <= set(capsys.readouterr().out.split())
    with pytest.raises(SystemExit):
        main(["pack", "--source", "documents", "--target", "sequences"])
    assert "required: --vocabulary" in capsys.readouterr().err


def test_filter_jobs_can_be_chained(tmp_path):
    rng = Random(0)
    docs_path = tmp_path / "landed"
    labels_path = tmp_path / "labels.parquet"
    texts = {n: generate_text(rng, 100) for n in range(60)} | {60: None}
    # "zorbl" is a harmless, made-up placeholder for abusive language.
    rejected_texts = {n: generate_text(rng, 80) + " zorbl" * 4 for n in range(100, 120)}
    rejected_texts |= {
        200: texts[1].replace(" ", "\t"),
        201: texts[2].replace("an", "AN"),
    }
    overlapping_texts = {202: "It says:\n" + " ".join(words(texts[3])[:20])}
    write_documents(
        docs_path,
        [
            (*row, "en", "web")
            for row in (texts | rejected_texts | overlapping_texts).items()
        ],
    )
    labels = {"doc_id": [*range(40), *range(100, 115)], "abuse": [0] * 40 + [1] * 15}
    pq.write_table(pa.table(labels), labels_path)

    model_path = run(
        "train_toxicity", docs_path, "--labels", labels_path, "--categories", "abuse"
    )
    docs_path = run(
        "remove_toxic", docs_path, "--chain", model_path, "--categories", "abuse"
    )
    docs_path = run("remove_near_copies", run("remove_exact_copies", docs_path))
    docs_path = run("cut_repeated_passages", docs_path, "--min-words", 20)
    mixed_rows = read_parquet_rows(
        run("mix", docs_path, "--weights", '{"web": 1}', "--share", 2)
    )

    assert list(mixed_rows[0]) == DOCUMENT_SCHEMA.names
    expected = dict.fromkeys((texts | {202: "It says:"}).items(), 2)
    assert Counter((row["doc_id"], row["text"]) for row in mixed_rows) == expected


def test_every_output_contains_full_corpus(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(Random(0), 200)]
    docs_path = tmp_path / "landed"
    write_documents(docs_path, enumerate(texts))
    expected_ids = [[*encode_text(text, EXPORT_VOCABULARY), 7] for text in texts]
    vocab_args = "--vocabulary", EXPORT_VOCABULARY

    sequences = read_parquet_rows(
        run("pack", docs_path, *vocab_args, "--end-id", 7, "--capacity", 64)
    )
    packed_ids = [np.frombuffer(row["ids"], "<u4") for row in sequences]
    assert max(map(len, packed_ids)) == 64 and sorted(np.hstack(packed_ids)) == sorted(
        np.hstack(expected_ids)
    )

    tokens_df = read_token_files(
        spark, str(run("export_tokens", docs_path, *vocab_args, "--end-id", 7))
    )
    assert [
        np.frombuffer(row.ids, "<u4").tolist() for row in sorted(tokens_df.collect())
    ] == expected_ids

    ledger = TokenLedger(
        spark, str(run("update_ledger", docs_path, *vocab_args, "--batch", "first"))
    )
    assert ledger.totals().first()[3:] == (
        len(texts),
        sum(map(len, expected_ids)) - len(texts),
    )

    sharded_rows = read_parquet_rows(run("shard", docs_path, "--shards", 3))
    assert sorted((row["doc_id"], row["text"]) for row in sharded_rows) == list(
        enumerate(texts)
    )
    assert len({(row["text"], row["shard"]) for row in sharded_rows}) == len(set(texts))


def test_collapses_repeated_runs_then_packs_by_size_class_and_aligns(tmp_path):
    texts, docs_path = [
        generate_text(Random(0), 200),
        "it goes\n" + "on and " * 9 + "ends",
    ], tmp_path / "landed"
    write_documents(docs_path, enumerate(texts))
    docs_path, texts[1] = run("collapse_runs", docs_path), "it goes on and ends"
    assert sorted(
        (row["doc_id"], row["text"]) for row in read_parquet_rows(docs_path)
    ) == list(enumerate(texts))

    expected_ids = [
        token_id
        for text in texts
        for token_id in [*encode_text(text, EXPORT_VOCABULARY), 0]
    ]
    vocab_args = "--vocabulary", EXPORT_VOCABULARY
    sequences = read_parquet_rows(
        run("pack_by_class", docs_path, *vocab_args, "--capacity", 64)
    )
    packed_ids = [np.frombuffer(row["ids"], "<u4") for row in sequences]
    assert max(map(len, packed_ids)) == 64 and sorted(np.hstack(packed_ids)) == sorted(
        expected_ids
    )

    aligned_path = run(
        "align", docs_path, *vocab_args, "--other-vocabulary", PIECE_VOCABULARY
    )
    link_count = sum(
        row["links"] for row in read_parquet_rows(aligned_path / "id_pairs")
    )
    assert (
        link_count
        == sum(row["n_links"] for row in read_parquet_rows(aligned_path / "texts"))
        >= len(expected_ids)
    )


def test_search_reads_queries_from_separate_table(tmp_path):
    vectors_path = tmp_path / "vectors.parquet"
    queries_path = tmp_path / "asked.parquet"
    pq.write_table(
        pa.table({"vec_id": [1, 2], "embedding": [[1, 1], [9, 9]]}), vectors_path
    )
    pq.write_table(pa.table({"vec_id": [7], "embedding": [[2, 1]]}), queries_path)
    results_path = run(
        "search",
        vectors_path,
        "--query-vectors",
        queries_path,
        "--k",
        1,
        "--metric",
        "euclidean",
    )
    assert read_parquet_rows(results_path) == [
        {"query_id": 7, "rank": 1, "vec_id": 1, "score": -1}
    ]
