"""End-to-end tests for the full-table jobs and the pipeline that chains five of them."""

import math
import zlib
from collections import Counter
from itertools import cycle
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
from xxhash import xxh64_intdigest

import corpus_pipeline
from tallyhouse.catalog import load_sql_definition
from tallyhouse.llm import queries
from tallyhouse.llm.simhash import simhash
from tallyhouse.sources.scratch import stage
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    encode_text,
    words,
)
from tests.llm.test_simhash import (
    reference_connected_components,
    brute_force_near_pairs,
)
from tests.support import SPARK_TYPES, assert_same_rows

TABLES = ("documents", "embeddings", "labels")


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def corpus(folder) -> list[dict]:
    return pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()


@pytest.mark.parametrize("name", ["substring_dedup", "exact_top_k", "exact_dedup"])
def test_job_matches_its_sql_definition(spark, folder, name):
    result_df = getattr(queries, name)(spark, folder)
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.sql(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        expected = connection.sql(load_sql_definition(name))
        types = [
            SPARK_TYPES.get(dtype, dtype)
            for dtype in map(str.lower, map(str, expected.types))
        ]
        assert result_df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(result_df.collect(), expected.fetchall())


def test_source_mix_meets_each_target_within_tolerance(spark, folder, corpus):
    sizes = Counter()
    sampled_sizes = Counter()
    targets = {}
    for row in corpus:
        sizes[row["source"]] += len(words(row["text"]))
    mixed = queries.source_mix(spark, folder).collect()
    for row in mixed:
        assert row.source_size == sizes[row.source] and row.taken <= 3 * row.size
        sampled_sizes[row.source] += row.taken
        targets[row.source] = row.target

    weights = dict(zip(sorted(sizes), cycle([1, 2, 3])))
    target_per_weight = max(
        targets[source] / weight for source, weight in weights.items()
    )
    assert sum(targets.values()) == pytest.approx(sizes.total())
    for source, target in targets.items():
        assert target == pytest.approx(
            min(target_per_weight * weights[source], 3 * sizes[source])
        )
        assert (
            abs(sampled_sizes[source] - target)
            <= max(r.size for r in mixed if r.source == source) / 2
        )


def test_simhash_dedup_returns_hex_fingerprints_and_clusters(spark, folder, corpus):
    fingerprints = [simhash((row["text"] or "").encode(), 3) for row in corpus]
    roots = reference_connected_components(
        len(corpus), brute_force_near_pairs(fingerprints, 2)
    )
    assert sorted(queries.simhash_dedup(spark, folder).collect()) == [
        (row["doc_id"], f"{fingerprint:016x}", corpus[root]["doc_id"])
        for row, fingerprint, root in zip(corpus, fingerprints, roots)
    ]


def test_token_export_and_totals_match_full_text_tokenization(spark, folder, corpus):
    expected_export = []
    start = 0
    expected_totals = Counter()
    for row in corpus:
        ids = np.array([*encode_text(row["text"], queries.EXPORT_VOCABULARY), 0], "<u4")
        expected_export.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        expected_totals[row["source"], row["lang"]] += len(ids) - 1
        start += len(ids)
    assert sorted(queries.token_export(spark, folder).collect()) == expected_export
    assert {
        r[:2]: r.n_tokens for r in queries.token_totals(spark, folder).collect()
    } == expected_totals


def test_toxicity_scores_match_labels_and_reference_classifier_chain(
    spark, folder, corpus
):
    scores_by_id = {
        row.doc_id: row for row in queries.toxicity_scores(spark, folder).collect()
    }
    labels = pq.read_table(f"{folder}/labels.parquet").to_pylist()
    assert len(scores_by_id) == len(corpus)
    assert sum(
        scores_by_id[row["doc_id"]].toxic != row["toxic"] for row in labels
    ) <= 0.01 * len(labels)

    chain = queries.train_toxicity_chain(spark, folder)
    weights = dict(zip(chain.features.tolist(), chain.weights))
    for row in (row for row in corpus[::10] if words(row["text"])):
        weight_sums, chain_inputs = np.zeros(2), [1.0]
        for word in words(row["text"]):
            normalized = regex.sub(r"[^\p{L}\p{M}\p{N}]", "", word.lower())
            for feature_type, feature in enumerate(
                [normalized, normalized[:4], normalized[:5], normalized[:7]]
            ):
                weight_sums += weights.get(
                    (xxh64_intdigest(feature.encode()) + feature_type) % 2**22, 0
                )
        for label_index, text_logit in enumerate(
            weight_sums / math.sqrt(len(words(row["text"])) + 30)
        ):
            chain_inputs.append(
                1
                / (
                    1
                    + math.exp(
                        -text_logit
                        - chain_inputs @ chain.links[: label_index + 1, label_index]
                    )
                )
            )
        assert scores_by_id[row["doc_id"]][1:3] == pytest.approx(
            chain_inputs[1:], abs=1e-9
        )


def test_packing_preserves_all_tokens_with_near_optimal_sequence_count(
    spark, folder, corpus
):
    expected, sequence_lengths = set(), Counter()
    for row in corpus:
        ids = np.array(
            [*encode_text(row["text"], queries.PACKING_VOCABULARY), 0], "<u4"
        )
        starts = range(0, len(ids), 2048)
        expected |= {
            (row["doc_id"], start, zlib.crc32(ids[start : start + 2048]))
            for start in starts
        }
    packed_rows = sorted(
        queries.sequence_packing(spark, folder).collect(), key=lambda row: row.offset
    )
    assert sorted(
        (row.doc_id, row.start, row.ids_crc32) for row in packed_rows
    ) == sorted(expected)
    for row in packed_rows:
        assert sequence_lengths[row.sequence_id] == row.offset <= 2048 - row.length
        sequence_lengths[row.sequence_id] += row.length
    assert len(sequence_lengths) <= 1.01 * sequence_lengths.total() / 2048


def test_shards_are_balanced_and_include_text_checksums(spark, folder, corpus):
    texts = {row["doc_id"]: row["text"] for row in corpus}
    loads = Counter()
    for row in queries.balanced_shards(spark, folder).collect():
        content = (texts.pop(row.doc_id) or "").encode()
        assert (row.size, row.text_crc32) == (len(content) + 16, zlib.crc32(content))
        loads[row.shard] += row.size
    assert not texts and sorted(loads) == list(range(40))
    assert max(loads.values()) < 1.02 * min(loads.values())


@pytest.mark.parametrize(
    "job",
    [
        queries.substring_dedup,
        queries.exact_top_k,
        queries.balanced_shards,
        queries.exact_dedup,
        queries.token_export,
        queries.token_totals,
        queries.source_mix,
        queries.toxicity_scores,
        queries.sequence_packing,
        queries.simhash_dedup,
        queries.tokenizer_alignment,
        queries.harmonic_packing,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_give_empty_results(spark, data_dir, tmp_path, job):
    for table in TABLES:
        schema = pq.read_schema(data_dir / "sf0.001" / f"{table}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{table}.parquet")
    assert job(spark, str(tmp_path)).collect() == []


def test_each_pipeline_stage_processes_previous_stage_output(spark, tmp_path):
    rng = Random(0)
    texts = {n: generate_text(rng, rng.randint(50, 300)) for n in range(120)}
    # "zorbl" is a harmless made-up placeholder for toxic language.
    texts |= {n: generate_text(rng, 80) + " zorbl" * 4 for n in range(200, 230)}
    texts |= {300: texts[1].replace(" ", "\t"), 301: texts[2].replace("an", "AN")}
    texts |= {302: None, 303: EDGE_CASE_TEXTS[-2], 304: generate_text(rng, 3000)}
    rows = [(n, text, None, ["books", "web", None][n % 3]) for n, text in texts.items()]
    labelled_ids = [*range(80), *range(200, 220)]
    labels = {
        "doc_id": labelled_ids,
        "quality": [1] * 100,
        "toxic": [0] * 80 + [1] * 20,
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")

    docs = create_documents_df(spark, tmp_path, rows)
    columns, results = docs.columns, []
    for _, transform in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stage(transform(spark, docs, str(tmp_path)))
        results.append(docs.collect())
    non_toxic, exact_deduped, near_deduped, mixed, _ = (
        Counter(r.doc_id for r in rows) for rows in results
    )

    assert set(texts) - set(non_toxic) == set(range(200, 230))
    assert (set(non_toxic - exact_deduped), set(exact_deduped - near_deduped)) == (
        {300},
        {301},
    )
    assert set(mixed) < set(near_deduped) and set(mixed.values()) == {1, 2}
    sizes = [
        sum(len(words(texts[n])) for n in ids.elements())
        for ids in (near_deduped, mixed)
    ]
    assert sizes[1] == pytest.approx(sizes[0], rel=0.07)
    expected = Counter()
    for n in mixed.elements():
        ids = np.array([*encode_text(texts[n], queries.PACKING_VOCABULARY), 0], "<u4")
        expected.update(
            (n, start, zlib.crc32(ids[start : start + 2048]))
            for start in range(0, len(ids), 2048)
        )
    assert (
        Counter((row.doc_id, row.start, row.ids_crc32) for row in results[-1])
        == expected
    )
    for key_columns in (
        ("doc_id", "epoch", "piece"),
        ("sequence_id", "doc_id", "piece"),
    ):
        assert len(
            {tuple(row[name] for name in key_columns) for row in results[-1]}
        ) == len(results[-1])
