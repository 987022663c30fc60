"""Test streaming exact deduplication against an in-memory reference implementation."""

import os
import re
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import explode, length, lit

from tallyhouse.llm import exact_dedup
from tallyhouse.llm.exact_dedup import (
    drop_exact_duplicates,
    deduplicate_incrementally,
    sha256,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    preserves_conflicting_columns,
    generate_text,
    write_documents,
)
from tests.support import executed_plans, stopping_at

LONG_TEXT = generate_text(Random(0), 200_000)
FIRST_BATCH = [
    *enumerate(
        [*EDGE_CASE_TEXTS, "a b", "a\t\n b", " a b", "A b", "c d", LONG_TEXT], 100
    ),
    *[(n, "again and again") for n in range(200, 240)],
    *[(300, "repeated row")] * 2,
    (300, "another text under that id"),
    *[(None, "unnamed")] * 2,
    (None, "named later"),
]
SECOND_BATCH = [
    (1, "a  b"),
    (2, "c\rd"),
    (3, "named later"),
    (400, None),
    (401, LONG_TEXT),
    (402, "e f"),
]


def by_length(text):
    """Return a deliberately weak digest (length parity) to force hash collisions."""
    return (length(text) % 2).cast("string").cast("binary")


def brute_force_dedup(rows: list[tuple]) -> Counter:
    groups, expected = defaultdict(list), Counter()
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for ids in groups.values():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id or 0))
        expected.update(
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )
    return expected


def collect_dedup_results(groups) -> Counter:
    return Counter(
        map(tuple, groups.select("doc_id", "keep_id", "group_size", "kept").collect())
    )


@pytest.mark.parametrize("digest", [sha256, by_length])
def test_incremental_dedup_handles_restarts_and_hash_collisions(
    spark, tmp_path, digest
):
    input_dir = tmp_path / "landed files"
    target = str(tmp_path / "state")
    source = write_documents(input_dir, FIRST_BATCH)
    assert collect_dedup_results(
        deduplicate_incrementally(spark, source, target, digest=digest)
    ) == brute_force_dedup(FIRST_BATCH)

    write_documents(input_dir, SECOND_BATCH, name="later")
    with stopping_at("verdicts"):
        deduplicate_incrementally(spark, source, target, digest=digest)
    resumed_df = deduplicate_incrementally(spark, source, target, digest=digest)

    assert collect_dedup_results(resumed_df) == brute_force_dedup(
        FIRST_BATCH + SECOND_BATCH
    )
    assert "RocksDB" in (tmp_path / "state/state/offsets/0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_keeps_one_full_row_per_group_after_explode(spark, tmp_path):
    exploded_df = create_documents_df(spark, tmp_path, FIRST_BATCH).withColumn(
        "copy", explode(lit([1, 2]))
    )
    deduplicated = drop_exact_duplicates(exploded_df).collect()

    expected = [
        doc_id
        for doc_id, _, _, is_kept in brute_force_dedup(FIRST_BATCH).elements()
        if is_kept
    ]
    assert Counter(row.doc_id for row in deduplicated) == Counter(expected)
    assert list(
        deduplicated[0].asDict()
    ) == exploded_df.columns and preserves_conflicting_columns(deduplicated)


def test_ingests_files_regardless_of_modification_time(spark, tmp_path):
    input_dir = tmp_path / "landed"
    target = str(tmp_path / "state")
    initial_rows = [(5, "a b")]
    restored_rows = [(1, "a b"), (2, "c")]
    deduplicate_incrementally(
        spark, write_documents(input_dir, initial_rows, files=1), target
    )
    source = write_documents(input_dir, restored_rows, name="restored", files=1)
    os.utime(input_dir / "restored-0.parquet", (1, 1))
    assert collect_dedup_results(
        deduplicate_incrementally(spark, source, target)
    ) == brute_force_dedup(initial_rows + restored_rows)


def test_verifies_all_digest_matches_when_file_list_limit_is_exceeded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "LISTED_FILES", 1)
    docs = create_documents_df(
        spark, tmp_path, enumerate(["a", "b", "c", "c", "a", "b"])
    )
    deduplicated = drop_exact_duplicates(docs, digest=by_length).collect()
    assert sorted(row.doc_id for row in deduplicated) == [0, 1, 2]


def test_micro_batches_produce_same_groups_without_using_timestamps(spark, tmp_path):
    input_dir = tmp_path / "landed"
    target = tmp_path / "state"
    initial_rows = [(5, "a b"), (6, "c"), (7, "a  b")]
    later_rows = [(1, "a b")]
    with executed_plans(spark) as plans:
        deduplicate_incrementally(
            spark, write_documents(input_dir, initial_rows), str(target), batch_bytes=1
        )
    groups = deduplicate_incrementally(
        spark, write_documents(input_dir, later_rows, "later", 1), str(target)
    )

    assert collect_dedup_results(groups) == brute_force_dedup(initial_rows + later_rows)
    assert len(list(target.glob("progress/commits/[0-9]"))) == 3 + 1
    # The struct kept in the state store is ordered by batch number first, not by a timestamp.
    stateful_plans = [plan for plan in plans if "StateStoreSave" in plan]
    assert stateful_plans and all(
        "min(struct(batch, " in plan for plan in stateful_plans
    )
