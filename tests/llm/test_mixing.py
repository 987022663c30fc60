"""Test weighted sampling of sources to their target sizes."""

import math
import re
from collections import Counter
from random import Random

from pyspark.sql import Row
from pyspark.sql.functions import col, expr, lit, when, xxhash64

from tallyhouse.llm.mixing import (
    compute_source_mix,
    explode_epochs,
    with_size_and_quality,
)
from tallyhouse.operators.frames import create_local_dataframe
from tallyhouse.session import session_options
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    preserves_conflicting_columns,
    words,
)
from tests.support import plan_of, values

SIZED_DOCUMENT_SCHEMA = "doc_id long, source string, size long, quality double"


def test_targets_are_capped_redistributed_and_met_after_full_epochs(spark):
    # In code point order the weights are Z 1, a 2, é 3 and null 1, over 14,000 words in total.
    counts = {"Z": 1000, "a": 150, "é": 50, None: 200}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = create_local_dataframe(
        spark,
        [(n, source, 10, 1.0) for n, source in enumerate(sources)],
        SIZED_DOCUMENT_SCHEMA,
    )
    mixed_df = compute_source_mix(
        docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))), [1, 2, 3]
    )
    rows = mixed_df.collect()

    targets = {"Z": 4000, "a": 4500, "é": 1500, None: 4000}
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (10 * counts[source], target)
        }
        assert sum(row.taken for row in source_rows) == target
    assert {(row.source, row.copies) for row in rows} == {
        ("Z", 0),
        ("Z", 1),
        ("a", 3),
        ("é", 3),
        (None, 2),
    }
    assert preserves_conflicting_columns(rows)
    assert not re.search("Python|Pandas|Arrow|UDF", plan_of(mixed_df))
    copy_counts = Counter(row.doc_id for row in explode_epochs(mixed_df).collect())
    assert copy_counts == Counter({row.doc_id: row.copies for row in rows})


def test_sampling_is_weighted_by_quality_and_independent_of_partitioning(
    spark, large_dimensions
):
    rng = Random(0)
    rows = [(n, "web", rng.randint(1, 99), [1.0, 9.0][n % 2]) for n in range(4000)]
    docs = create_local_dataframe(
        spark, [*rows, (-1, "unlisted", 500, 1.0)], SIZED_DOCUMENT_SCHEMA
    )
    mixed = compute_source_mix(docs, {"web": 1}, share=0.1).collect()
    with session_options(spark, {"spark.sql.shuffle.partitions": "1"}):
        repartitioned = compute_source_mix(
            docs.repartition(2), {"web": 1}, share=0.1
        ).collect()

    assert sorted(mixed) == sorted(repartitioned)
    sample_counts = Counter(row.quality for row in mixed if row.copies)
    assert 6 < sample_counts[9.0] / sample_counts[1.0] < 12
    assert min(mixed).copies == min(mixed).target == 0
    assert abs(sum(row.taken for row in mixed) - max(mixed).target) <= 99 / 2


def test_handles_null_sizes_and_invalid_quality_scores(spark):
    rows = [(n, "a", 10, 1.0) for n in range(6)] + [(None, "empty", None, 1.0)] * 2
    rows += [
        (10 + n, "a", 10, quality)
        for n, quality in enumerate([None, 0.0, -1.0, math.nan])
    ]
    mixed = compute_source_mix(
        create_local_dataframe(spark, rows, SIZED_DOCUMENT_SCHEMA), [1], share=0.6
    ).collect()
    assert len(mixed) == len(rows)
    assert sorted(row.doc_id for row in mixed if row.copies) == list(range(6))


def test_size_is_word_count_and_quality_is_positive(spark, tmp_path):
    docs = create_documents_df(
        spark, tmp_path, enumerate([*EDGE_CASE_TEXTS, "word " * 300_000])
    )
    for row in with_size_and_quality(docs).collect():
        assert row.size == len(words(row.text)) and 0 < row.quality <= 1


def test_mix_matches_sort_and_prefix_sum_reference(spark):
    rng = Random(4)
    rows = [(n, "web", rng.randint(1, 99), rng.uniform(0.1, 5)) for n in range(2000)]
    docs = create_local_dataframe(spark, rows + [rows[7]] * 30, SIZED_DOCUMENT_SCHEMA)
    copy_number = expr("bigint(row_number() OVER (PARTITION BY doc_id ORDER BY size))")
    base_hash = xxhash64(lit(9), "doc_id", "size")
    hashed_df = docs.withColumn(
        "draw",
        when(copy_number == 1, base_hash).otherwise(xxhash64(base_hash, copy_number)),
    )

    def sampling_key(row: Row) -> float:
        return -math.log(((row.draw % 2**64 >> 12) + 0.5) / 2**52) / row.quality

    sorted_rows = sorted(hashed_df.collect(), key=sampling_key)
    remaining = 0.4 * sum(row.size for row in sorted_rows)
    expected = []
    for row in sorted_rows:
        expected.append((row.doc_id, 1 + (row.size / 2 <= remaining)))
        remaining -= row.size
    assert values(
        compute_source_mix(docs, [1], share=1.4, seed=9), "doc_id", "copies"
    ) == sorted(expected)


def test_source_dominated_by_duplicate_rows_meets_target(spark, large_dimensions):
    rows = [(n, "web", 10, 1.0) for n in range(300)] + [(None, "web", 10, 1.0)] * 900
    docs = create_local_dataframe(spark, rows, SIZED_DOCUMENT_SCHEMA).withColumn(
        "arrival", lit("mine")
    )
    mixed = values(
        compute_source_mix(docs, [1], share=0.5), "doc_id", "taken", "arrival"
    )
    assert len(mixed) == 1200 and sum(taken for _, taken, _ in mixed) == 6000
    assert 400 < mixed.count((None, 10, "mine")) < 500
    repartitioned_df = compute_source_mix(docs.repartition(3), [1], share=0.5)
    assert values(repartitioned_df, "doc_id", "taken", "arrival") == mixed
    assert not re.search("Python|Pandas|Arrow|UDF", plan_of(repartitioned_df))


def test_uses_custom_quality_score_and_overwrites_output_columns(spark):
    schema = "text string, size string, score double, epoch string"
    docs = create_local_dataframe(spark, [("a b", "large", 0.3, "first")], schema)
    sized_df = with_size_and_quality(docs, col("score")).withColumn("copies", lit(1))
    assert explode_epochs(sized_df).select("size", "quality", "epoch").collect() == [
        (2, 0.3, 0)
    ]
