"""Exact top-k vector search, pruned by segment means and standard deviations at several resolutions.

If two vectors are split into segments of n components, their squared distance is at least the sum
over the segments of n * ((mean - mean')^2 + (std - std')^2), and shorter segments tighten the
bound (Hwang, Han and Ahn, "A fast nearest neighbor search algorithm by nonlinear embedding", 2012).
Given the norms, a lower bound on the distance is an upper bound on the inner product.

The vectors are staged once and never shuffled. Queries are broadcast in bounded batches, and each
batch scans the vectors in waves (random splits of increasing size). The k-th best score so far is
the pruning threshold for the next wave, so tasks can prune from their first vector and only a few
matches per query reach the shuffle.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log2,
    pmod,
    row_number,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tallyhouse.functions.draws import uniform
from tallyhouse.llm.arrays import Batches, expand_runs
from tallyhouse.operators.frames import create_local_dataframe
from tallyhouse.sources.scratch import create_scratch_folder, stage, staging_scope

# Vector components per query batch: 8 MB, unless a single query is larger.
BLOCK_COMPONENTS = 1 << 20
METRICS = ("inner_product", "euclidean")
WAVE_GROWTH_FACTOR = 16

_QUERIES_PER_CHUNK = 128
_VECTORS_PER_CHUNK = 2048
# Slack on the pruning bounds, relative to the squared norms. Far larger than any rounding error.
_ROUNDING_TOLERANCE = 1e-9
# Integer scoring cannot overflow int64 while the two squared norms sum to less than this.
_SAFE_NORM_LIMIT = 2.0**61
# Out-of-range scores are clamped to these values and fail the search only if they reach the top k.
_SCORE_SENTINELS = {"long": (1 - 2**63, 2**63 - 1), "double": (-math.inf, math.inf)}


class _ScoringConfig(NamedTuple):
    k: int
    euclidean: bool
    kind: str
    scale: float | None = None


def search_top_k(
    queries_df: DataFrame,
    vectors_df: DataFrame,
    k: int,
    *,
    metric: str = "inner_product",
    scale: float | None = None,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return the top ``k`` vectors for each query, as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the inner
    product, or the negative squared ``euclidean`` distance. It is an exact integer if both
    embeddings hold integers, or if ``scale`` is set, which quantizes each component x to
    floor(scale * x). Ties are broken by the smaller id. A query never matches a row with its own
    id, and returns all candidates if there are fewer than ``k``. Empty input gives an empty result.

    Rows with a null id, a null vector, or a null or non-finite component are skipped. All other
    rows are searched regardless of magnitude, and OverflowError is raised only if a top-k score
    overflows its type. Vectors may have any length; shorter ones are treated as zero-padded.
    Duplicate vector rows match once per occurrence. Duplicate queries are deduplicated, and
    distinct queries that share an id are ranked separately.
    """
    if k < 1 or metric not in METRICS:
        raise ValueError(f"k must be positive and metric one of {METRICS}.")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries_df, vectors_df)
    ]
    storage_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    scoring = _ScoringConfig(
        k, metric == "euclidean", "long" if scale else storage_type, scale
    )

    spark = vectors_df.sparkSession
    output_path = create_scratch_folder(spark)
    empty_df = create_local_dataframe(
        spark, [], f"query_id long, rank int, vec_id long, score {scoring.kind}"
    )
    empty_df.write.parquet(output_path)
    with staging_scope():
        waves = _split_into_waves(
            _filter_valid_vectors(vectors_df, storage_type), block_components
        )
        for batch in _iter_query_batches(
            _filter_valid_vectors(queries_df, storage_type).distinct(), block_components
        ):
            with staging_scope():
                matches_df = _search_query_batch(batch, waves, scoring)
                matches_df.select(empty_df.columns).write.parquet(output_path, "append")

    result_df = spark.read.schema(empty_df.schema).parquet(output_path)
    if overflow_row := result_df.where(
        col("score").isin(*_SCORE_SENTINELS[scoring.kind])
    ).first():
        raise OverflowError(
            f"The score of {overflow_row.query_id} and {overflow_row.vec_id} is out of range."
        )
    return result_df


def _filter_valid_vectors(df: DataFrame, element_type: str) -> DataFrame:
    df = df.selectExpr(
        "bigint(vec_id) vec_id", f"CAST(embedding AS array<{element_type}>) embedding"
    )
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    return df.where(isnotnull("vec_id") & is_finite)


def _split_into_waves(
    vectors_df: DataFrame, first_wave_components: int
) -> list[DataFrame]:
    """Randomly split the vectors into waves of geometrically increasing size."""
    total_components = vectors_df.agg(F.sum(size("embedding") + 1)).first()[0] or 1
    num_blocks = max(total_components / first_wave_components, 1)
    random_position = uniform(struct("vec_id", "embedding")) * num_blocks
    wave = ceil(
        log(float(WAVE_GROWTH_FACTOR), greatest(random_position, lit(1.0)))
    ).cast("int")
    last_wave = math.ceil(math.log(num_blocks, WAVE_GROWTH_FACTOR))
    staged_df = stage(
        vectors_df.withColumn("wave", least(wave, lit(last_wave))), ["wave"]
    )
    return [
        staged_df.where(col("wave") == wave_id).drop("wave")
        for wave_id in range(last_wave + 1)
    ]


def _iter_query_batches(
    queries_df: DataFrame, batch_components: int
) -> Iterator[pa.Table]:
    """Yield batches of about ``batch_components`` components, bucketed by power-of-two length."""
    width = F.pow(2, ceil(log2(greatest(size("embedding"), lit(1))))).cast("long")
    queries_df = stage(queries_df.withColumn("width", width))
    for width, count in queries_df.groupBy("width").count().collect():
        num_batches = min(count, -(-count * width // batch_components))
        batch_col = pmod(xxhash64("vec_id", "embedding"), num_batches).alias("batch")
        bucket_df = queries_df.where(col("width") == width).select(
            "vec_id", "embedding", batch_col
        )
        bucket_df = (
            stage(bucket_df.repartition("batch"), ["batch"])
            if num_batches > 1
            else bucket_df
        )
        for batch_id in range(num_batches):
            if (
                batch := bucket_df.where(col("batch") == batch_id)
                .drop("batch")
                .toArrow()
            ):
                yield batch


def _search_query_batch(
    batch: pa.Table, waves: list[DataFrame], scoring: _ScoringConfig
) -> DataFrame:
    """Return the ranked matches for a query batch. ``place`` is the query's index in the batch."""
    sc = waves[0].sparkSession.sparkContext
    broadcast_queries = sc.broadcast(batch.combine_chunks().to_batches()[0])
    schema = f"place long, query_id long, vec_id long, score {scoring.kind}"
    rank = row_number().over(
        Window.partitionBy("place").orderBy(desc("score"), "vec_id")
    )
    top_k_df = None
    thresholds = np.full(len(batch), -np.inf)
    for wave_df in waves:
        if top_k_df is not None:
            kth_scores = (
                top_k_df.where(col("rank") == scoring.k)
                .select("place", "score")
                .toArrow()
            )
            thresholds[kth_scores["place"].to_numpy()] = kth_scores["score"].to_numpy()
        search = partial(
            _search_partition,
            asked=broadcast_queries,
            bars=thresholds.copy(),
            scoring=scoring,
        )
        matches_df = wave_df.mapInArrow(search, schema)
        matches_df = (
            matches_df if top_k_df is None else matches_df.union(top_k_df.drop("rank"))
        )
        top_k_df = stage(
            matches_df.withColumn("rank", rank).where(col("rank") <= scoring.k)
        )
    broadcast_queries.destroy()
    return top_k_df


class _Block(NamedTuple):
    """Vectors truncated or padded to a fixed width, with segment statistics from coarse to fine.

    ``norms`` holds the squared norms of the untruncated vectors as floats; ``exact_norms`` holds
    them without rounding.
    """

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    exact_norms: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, batch: pa.RecordBatch, width: int, scoring: _ScoringConfig) -> "_Block":
        components = batch["embedding"].flatten().to_numpy()
        if scoring.scale:
            components = np.nan_to_num(np.floor(components * float(scoring.scale)))
        row_idx, col_idx = expand_runs(batch["embedding"].value_lengths().to_numpy())
        values = np.zeros((len(batch), width), components.dtype)
        values[row_idx[col_idx < width], col_idx[col_idx < width]] = components[
            col_idx < width
        ]

        norms = np.bincount(row_idx, components.astype(np.float64) ** 2, len(batch))
        exact_components = _to_exact_dtype(
            components, scoring, norms.max() < _SAFE_NORM_LIMIT
        )
        exact_norms = np.zeros(len(batch), exact_components.dtype)
        np.add.at(exact_norms, row_idx, exact_components * exact_components)
        segment_lengths = [
            8 * 4**level
            for level in reversed(range(max(1, round(math.log(width / 4, 4)))))
        ]
        levels = [
            compute_segment_statistics(values, length) for length in segment_lengths
        ]
        return cls(batch["vec_id"].to_numpy(), values, norms, exact_norms, levels)


def compute_segment_statistics(values: np.ndarray, segment_length: int) -> np.ndarray:
    """Return each vector's segment means and standard deviations, scaled to preserve its norm.

    The distance between two output rows is a lower bound on the distance between their vectors.
    """
    padded = np.pad(
        values.astype(np.float64), [(0, 0), (0, -values.shape[1] % segment_length)]
    )
    segments = padded.reshape(
        len(values), padded.shape[1] // segment_length, segment_length
    )
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * math.sqrt(
        segment_length
    )


def _search_partition(
    batches: Batches, asked: Broadcast, bars: np.ndarray, scoring: _ScoringConfig
) -> Batches:
    """Yield each query's top-k matches within one partition.

    ``asked`` is the broadcast query batch and ``bars`` holds each query's score threshold. Vectors
    are scanned in chunks that grow as the thresholds rise.
    """
    width = max(1, asked.value["embedding"].value_lengths().to_numpy().max())
    chunk_size = scoring.k
    max_chunk_size = min(_VECTORS_PER_CHUNK, 1 + BLOCK_COMPONENTS // width)
    with np.errstate(over="ignore", invalid="ignore"):
        queries, bars = _Block.of(asked.value, width, scoring), bars.copy()
        query_chunks = np.array_split(
            np.arange(len(bars)), -(-len(bars) // _QUERIES_PER_CHUNK)
        )
        top_k = [
            tuple(np.empty(0, dtype) for dtype in ("long", "long", scoring.kind))
        ] * len(query_chunks)
        for batch in batches:
            while len(batch):
                chunk_size = min(2 * chunk_size, max_chunk_size)
                vectors, batch = (
                    _Block.of(batch[:chunk_size], width, scoring),
                    batch[chunk_size:],
                )
                for i, query_chunk in enumerate(query_chunks):
                    query_idx, vector_idx = _prune_candidates(
                        queries, query_chunk, vectors, bars, scoring.euclidean
                    )
                    scores = _compute_exact_scores(
                        queries, vectors, query_idx, vector_idx, scoring
                    )
                    candidates = query_idx, vectors.ids[vector_idx], scores
                    top_k[i] = _merge_top_k(top_k[i], candidates, bars, scoring.k)
    for query_idx, vec_ids, scores in top_k:
        yield pa.record_batch(
            {
                "place": query_idx,
                "query_id": queries.ids[query_idx],
                "vec_id": vec_ids,
                "score": scores,
            }
        )


def _merge_top_k(
    top_k: tuple, candidates: tuple, bars: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Merge two (query index, vector id, score) tuples of arrays, keeping the top ``k`` per query.

    The thresholds in ``bars`` are updated in place to each query's k-th best score.
    """
    meets_threshold = candidates[2] >= bars[candidates[0]]
    query_idx, vec_ids, scores = (
        np.concatenate([old, new[meets_threshold]])
        for old, new in zip(top_k, candidates)
    )
    order = np.lexsort((vec_ids, -scores, query_idx))
    _, rank = expand_runs(np.unique(query_idx, return_counts=True)[1])
    kth_idx = order[rank == k - 1]
    bars[query_idx[kth_idx]] = scores[kth_idx]
    return tuple(values[order[rank < k]] for values in (query_idx, vec_ids, scores))


def _prune_candidates(
    queries: _Block,
    query_idx: np.ndarray,
    vectors: _Block,
    bars: np.ndarray,
    euclidean: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, vector) index pairs that pass the bound at every level.

    The final level is the floating-point score of the components themselves. A level is evaluated
    as one matrix product while many candidates remain, and pair by pair once they are sparse.
    """
    norm_sums = queries.norms[query_idx, None] + vectors.norms
    # The minimum inner product needed for a score to reach the threshold.
    min_products = (
        (bars[query_idx, None] + norm_sums) / 2 if euclidean else bars[query_idx, None]
    )
    min_products = min_products - norm_sums * _ROUNDING_TOLERANCE
    is_candidate = queries.ids[query_idx, None] != vectors.ids
    for left, right in zip(
        [*queries.levels, queries.values], [*vectors.levels, vectors.values]
    ):
        left = np.asarray(left[query_idx], np.float64)
        right = np.asarray(right, np.float64)
        # The comparisons are negated so that a NaN caused by overflow never prunes a pair.
        if np.count_nonzero(is_candidate) * left.shape[1] > is_candidate.size:
            is_candidate &= ~(left @ right.T < min_products)
        else:
            rows, columns = np.nonzero(is_candidate)
            products = np.einsum("ij,ij->i", left[rows], right[columns])
            is_candidate[rows, columns] = ~(products < min_products[rows, columns])
    rows, columns = np.nonzero(is_candidate)
    return query_idx[rows], columns


def _compute_exact_scores(
    queries: _Block,
    vectors: _Block,
    query_idx: np.ndarray,
    vector_idx: np.ndarray,
    scoring: _ScoringConfig,
) -> np.ndarray:
    def score_pairs(left_idx: np.ndarray, right_idx: np.ndarray) -> np.ndarray:
        is_safe = (queries.norms[left_idx] + vectors.norms[right_idx]).max(
            initial=0
        ) < _SAFE_NORM_LIMIT
        to_exact = partial(_to_exact_dtype, scoring=scoring, is_safe=is_safe)
        scores = (
            to_exact(queries.values[left_idx]) * to_exact(vectors.values[right_idx])
        ).sum(axis=1)
        if scoring.euclidean:
            norm_sums = to_exact(queries.exact_norms[left_idx]) + to_exact(
                vectors.exact_norms[right_idx]
            )
            scores = 2 * scores - norm_sums
        min_score, max_score = _SCORE_SENTINELS[scoring.kind]
        return np.where(
            scores < max_score, np.maximum(scores, min_score), max_score
        ).astype(scoring.kind)

    num_chunks = 1 + len(query_idx) * vectors.values.shape[1] // BLOCK_COMPONENTS
    chunk_scores = map(
        score_pairs,
        np.array_split(query_idx, num_chunks),
        np.array_split(vector_idx, num_chunks),
    )
    return np.concatenate(list(chunk_scores))


def _to_exact_dtype(
    numbers: np.ndarray, scoring: _ScoringConfig, is_safe: bool
) -> np.ndarray:
    """For integer scoring, cast to int64 if that cannot overflow, or to Python ints otherwise."""
    if scoring.kind == "double":
        return numbers
    return (
        numbers.astype(np.int64, copy=False)
        if is_safe
        else np.frompyfunc(int, 1, 1)(numbers)
    )
