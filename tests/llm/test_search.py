"""Test top-k vector search against brute-force scoring of every pair."""

import math
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import search
from tallyhouse.llm.queries import exact_top_k
from tallyhouse.llm.search import compute_segment_statistics, search_top_k
from tests.support import executed_plans


def test_lower_bounds_tighten_with_resolution_and_never_exceed_distance():
    left, right = np.random.default_rng(0).normal(size=(2, 200, 64))
    bounds = [
        (
            (
                compute_segment_statistics(left, length)
                - compute_segment_statistics(right, length)
            )
            ** 2
        ).sum(axis=1)
        for length in (32, 8, 2, 1)
    ]
    assert (np.diff(bounds, axis=0) >= -1e-9).all()
    assert bounds[-1] == pytest.approx(((left - right) ** 2).sum(axis=1))


def test_prunes_most_candidate_pairs_for_clustered_vectors(monkeypatch):
    rng = np.random.default_rng(1)
    values = rng.normal(size=(20, 64))[np.arange(5000) % 20] + rng.normal(
        0, 0.1, (5000, 64)
    )
    batch = pa.record_batch({"vec_id": range(5000), "embedding": list(values)})
    config = search._ScoringConfig(5, True, "double")
    query_broadcast = SimpleNamespace(value=batch[:50])
    results = search._search_partition(
        [batch], query_broadcast, np.full(50, -np.inf), config
    )
    thresholds = next(results)["score"].to_numpy().reshape(50, 5).min(axis=1)

    # NaN components cannot prune any pair, so all pruning comes from the segment statistics.
    queries, vectors = (
        search._Block.of(rows, 64, config) for rows in (batch[:50], batch)
    )
    masked_vectors = vectors._replace(values=np.full_like(values, np.nan))
    assert (
        len(
            search._prune_candidates(
                queries, np.arange(50), masked_vectors, thresholds, True
            )[0]
        )
        < 0.1 * 50 * 5000
    )


@pytest.mark.parametrize(
    "metric, kind", [("inner_product", "int"), ("euclidean", "float")]
)
def test_blocked_search_matches_brute_force_with_ties_duplicates_and_short_vectors(
    spark, metric, kind
):
    rng = np.random.default_rng(2)
    element_type = int if kind == "int" else float
    values = rng.integers(-4, 5, (300, 11))
    values[::3] = values[0]
    vectors = [
        (n, list(map(element_type, row))) for n, row in zip(range(900, 0, -3), values)
    ]
    vectors += [
        vectors[4],
        (1, [element_type(9)]),
        (4, [element_type(1)] * 50_000),
        (2, []),
    ]
    queries = [*vectors[::25], vectors[0], *vectors[-2:]]
    invalid_rows = [
        (None, [element_type(50)] * 11),
        (5, None),
        (7, [element_type(50), None]),
    ]

    def score(left: list, right: list) -> float:
        dim = max(len(left), len(right))
        left, right = (
            np.pad(np.array(v, float), (0, dim - len(v))) for v in (left, right)
        )
        return (
            left @ right if metric == "inner_product" else -((left - right) ** 2).sum()
        )

    expected = []
    for query_id, query in dict(queries).items():
        ranked = sorted(
            (-score(query, vector), n) for n, vector in vectors if n != query_id
        )
        expected += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(ranked[:4], 1)
        ]

    schema = f"vec_id long, embedding array<{kind}>"
    queries_df, vectors_df = (
        spark.createDataFrame(rows + invalid_rows, schema).selectExpr(
            "*", "0 score", "0 tag"
        )
        for rows in (queries, vectors)
    )
    result_df = search_top_k(
        queries_df, vectors_df, 4, metric=metric, block_components=150
    )
    assert sorted(result_df.collect()) == sorted(expected)


def write_embeddings(spark, folder, vectors: list) -> str:
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    df.coalesce(1).write.parquet(str(folder / "embeddings.parquet"))
    return str(folder)


def test_ranks_finite_vectors_exactly_and_skips_invalid_vectors(spark, tmp_path):
    vectors = [
        (0, [0.5, -0.001, 0.0]),
        (1, [1.0, 1.0]),
        (2, [math.nan, 1.0]),
        (3, [1e7, 0.0]),
    ]
    vectors += [
        (4, [2.0**90, 2.0**97, 1.0]),
        (5, [0.0, 0.005, 1e30]),
        (6, [2.0**40, 0.005]),
    ]
    vectors += [(7, [-1e30]), (50, [math.inf, 0.0]), (100, None), (150, [None, 1.0])]
    assert sorted(
        exact_top_k(spark, write_embeddings(spark, tmp_path, vectors)).collect()
    ) == [
        (0, 1, 6, 2**55 - 1),
        (0, 2, 3, 128 * 256 * 10**7),
        (0, 3, 1, 128 * 256 - 256),
        (0, 4, 4, 0),
        (0, 5, 5, -1),
    ]


def test_returns_all_candidates_when_fewer_than_k_and_raises_on_score_overflow(
    spark, tmp_path
):
    input_dir = write_embeddings(spark, tmp_path / "few", [(0, [1.0]), (1, [-2.0])])
    assert exact_top_k(spark, input_dir).collect() == [(0, 1, 1, -256 * 512)]
    with pytest.raises(OverflowError, match="0 and 3"):
        exact_top_k(
            spark, write_embeddings(spark, tmp_path / "huge", [(0, [1.0]), (3, [1e30])])
        )


def test_does_not_shuffle_vectors_with_multiple_query_batches(spark):
    vectors_df = spark.range(400).selectExpr(
        "id vec_id", "array(id % 9, hash(id) % 9) embedding"
    )
    with executed_plans(spark) as plans:
        assert (
            search_top_k(vectors_df, vectors_df, 2, block_components=200).count() == 800
        )
    search_subplans = [
        plan.partition("MapInArrow")[2] for plan in plans if "MapInArrow" in plan
    ]
    assert len(search_subplans) == 4 * 2 and not any(
        "Exchange" in subplan for subplan in search_subplans
    )
