"""Count alignment links between two tokenizers' ids, and score each text by link frequency."""

from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    explode,
    floor,
    log2,
    shiftleft,
    shiftright,
    zeroifnull,
)

from tallyhouse.llm.alignment import ALIGNMENT_COLUMNS, Links, rebatch_by_links
from tallyhouse.llm.arrays import Batches, counts_to_offsets
from tallyhouse.llm.columns import pack_input_columns, with_results
from tallyhouse.llm.tables import ensure_locatable, row_locator, use_small_batches
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.sources.scratch import compacted, stage

# At 16 bytes per pair, this caps the broadcast at 16 MB.
MAX_BROADCAST_PAIRS = 1 << 20

_RESULT_COLUMNS = ("n_best", "count_sum")
_MAX_BUFFERED_PAIRS = 1 << 21


def count_id_pairs(aligned: DataFrame) -> DataFrame:
    """Return the number of ``links`` for each linked ``a_id`` and ``b_id`` pair.

    ``is_best`` marks the pairs with the highest count for their ``b_id``, including ties. Counts
    are pre-aggregated within each task, and each ``b_id`` window has at most one row per ``a_id``.
    """
    partial_counts = aligned.select(*ALIGNMENT_COLUMNS).mapInArrow(
        _count_pairs, "pair long, links long"
    )
    id_columns = shiftright("pair", 32).alias("a_id"), col("pair").bitwiseAND(
        2**32 - 1
    ).alias("b_id")
    counts = partial_counts.groupBy(*id_columns).agg(F.sum("links").alias("links"))
    max_links = F.max("links").over(Window.partitionBy("b_id"))
    return counts.withColumn("is_best", col("links") == max_links)


def score_links(
    aligned: DataFrame, counts: DataFrame, *, broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Replace the alignment columns with ``n_best`` and ``count_sum``, from ``count_id_pairs``.

    ``n_best`` counts the row's links whose pair has ``is_best`` set, and ``count_sum`` sums the
    pair counts over all its links. The counts may come from another corpus; missing pairs count 0.

    Up to ``broadcast_pairs`` of the most frequent pairs are broadcast, so hot keys do not skew the
    join. Only links with rarer pairs are shuffled, and the limit never affects the result.

    Rows without tokens get zeros. Rows with null or duplicate ids are scored independently. Other
    columns are preserved unless their names conflict with an output column.
    """
    with use_small_batches(aligned.sparkSession):
        counts = ensure_locatable(counts).select(
            _pair_key().alias("pair"), "links", "is_best"
        )
    is_frequent = _build_frequent_pair_filter(counts, broadcast_pairs)
    # Pack each pair's count and ``is_best`` flag into one integer, with the flag in the lowest bit.
    frequent = (
        counts.where(is_frequent)
        .selectExpr("pair", "2 * links + int(is_best)")
        .toArrow()
    )
    columns = [column.to_numpy() for column in frequent.sort_by("pair").columns]
    score_batch = partial(
        _score_frequent_pairs,
        frequent=aligned.sparkSession.sparkContext.broadcast(columns),
    )

    @arrow_udf("n_best long, count_sum long, rare array<long>")
    def score_frequent_links(
        a_ids: pa.Array, b_ids: pa.Array, steps: pa.Array
    ) -> pa.Array:
        rows = pa.record_batch([a_ids, b_ids, steps], names=ALIGNMENT_COLUMNS)
        return pa.concat_arrays(
            [score_batch(chunk) for chunk in rebatch_by_links([rows])]
        )

    input_struct = pack_input_columns(aligned, [*ALIGNMENT_COLUMNS, *_RESULT_COLUMNS])
    scored = aligned.select(
        input_struct, score_frequent_links(*ALIGNMENT_COLUMNS).alias("found")
    )
    with use_small_batches(aligned.sparkSession):
        scored = stage(scored.select("row", "found.*"))
    rare_scores = (
        scored.select(row_locator(scored), explode("rare").alias("pair"))
        .join(counts.where(~is_frequent), "pair")
        .groupBy("locator")
        .agg(
            count_if("is_best").alias("rare_n_best"),
            F.sum("links").alias("rare_count_sum"),
        )
    )
    frequent_scores = scored.select("row", *_RESULT_COLUMNS, row_locator(scored))
    totals = [
        (col(name) + zeroifnull(f"rare_{name}")).alias(name) for name in _RESULT_COLUMNS
    ]
    rare_scores = broadcast_if_small(stage(compacted(rare_scores)))
    return with_results(frequent_scores.join(rare_scores, "locator", "left"), *totals)


def _pair_key() -> Column:
    return shiftleft(col("a_id").cast("long"), 32) + col("b_id")


def _compute_pair_keys(links: Links) -> np.ndarray:
    return links.a_ids[links.a].astype(np.int64) << 32 | links.b_ids[links.b]


def _build_frequent_pair_filter(counts: DataFrame, max_pairs: int) -> Column:
    """Build a filter for up to ``max_pairs`` top pairs, from a few hundred log-scale buckets."""
    bucket = floor(8 * log2(col("links") + 1))
    histogram = sorted(counts.groupBy(bucket).count().collect(), reverse=True)
    cumulative_counts = accumulate(num_pairs for _, num_pairs in histogram)
    return bucket.isin(
        [
            bucket_id
            for (bucket_id, _), total in zip(histogram, cumulative_counts)
            if total <= max_pairs
        ]
    )


def _count_pairs(batches: Batches) -> Batches:
    buffer = []
    for rows in rebatch_by_links(batches):
        pair_keys, link_counts = np.unique(
            _compute_pair_keys(Links.of(rows)), return_counts=True
        )
        buffer.append(pa.table({"pair": pair_keys, "links": link_counts}))
        if sum(map(len, buffer)) >= _MAX_BUFFERED_PAIRS:
            yield from _merge_pair_counts(buffer)
            buffer = []
    if buffer:
        yield from _merge_pair_counts(buffer)


def _merge_pair_counts(partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
    grouped = pa.concat_tables(partial_counts).group_by("pair", use_threads=False)
    return (
        grouped.aggregate([("links", "sum")])
        .rename_columns({"links_sum": "links"})
        .to_batches()
    )


def _score_frequent_pairs(rows: pa.RecordBatch, frequent: Broadcast) -> pa.StructArray:
    """Return each row's totals over its frequent pairs, and the pair keys of its other links."""
    frequent_keys, frequent_values = frequent.value
    links = Links.of(rows)
    pair_keys = _compute_pair_keys(links)
    encoded = pc.dictionary_encode(pair_keys)
    distinct_keys = encoded.dictionary.to_numpy()
    positions = np.searchsorted(frequent_keys, distinct_keys)
    is_frequent = positions < np.searchsorted(frequent_keys, distinct_keys, "right")
    packed = np.zeros(len(distinct_keys), np.int64)
    packed[is_frequent] = frequent_values[positions[is_frequent]]

    packed = packed[encoded.indices.to_numpy()]
    totals = [
        np.diff(counts_to_offsets(values)[links.offsets])
        for values in (packed & 1, packed >> 1)
    ]
    rare_indices = np.flatnonzero(packed == 0)
    rare_pairs = pa.ListArray.from_arrays(
        np.searchsorted(rare_indices, links.offsets), pair_keys[rare_indices]
    )
    return pa.StructArray.from_arrays([*totals, rare_pairs], [*_RESULT_COLUMNS, "rare"])
