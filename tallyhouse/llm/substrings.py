"""Substring deduplication using suffix automata built from reference shards.

The reference is the part of the corpus that later documents may duplicate. It is partitioned into
shards of bounded size, a suffix automaton is built for each shard, and documents are streamed
through the automata to compute their matching statistics. Matching every document against every
shard would be quadratic in corpus size, so ``routing`` first finds the shards that each tile (chunk
of a document) must be matched against. A tile being matched against a shard is called a reader.

The shard of the most requested tiles, such as licences and boilerplate, is broadcast so that their
readers are never shuffled to one partition. Broadcast size must not grow with the corpus, so every
other shard is built in the single task that receives its readers, and a tile with many readers is
replicated across as many shards as they fill. ``clashes`` resolves hash collisions from routing.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    expr,
    flatten,
    floor,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.arrays import Batches, to_utf8_bytes
from tallyhouse.llm.automaton import SuffixAutomaton
from tallyhouse.llm.clashes import Passage, ShardHashes, verify_collision_candidates
from tallyhouse.llm.columns import (
    pack_input_columns,
    doc_id,
    with_results,
    extract_words,
)
from tallyhouse.llm.routing import HASH_BITS, WINDOWS_PER_TILE, find_routes
from tallyhouse.llm.tables import (
    broadcast_if_few,
    ensure_locatable,
    partition_count,
    stage_with_shuffle_cleanup,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import compacted, stage, staging_scope

TILES_PER_SHARD = 512
SHARDS_PER_TASK = 8
# Adjacent tiles share a shard, so a reader that overlaps two of them is streamed only once.
TILES_PER_STRETCH = 32
# If very long words push the popular tiles over this size, they fall back to their regular shards.
BROADCAST_BYTES = 32 << 20

_ROWS_PER_BATCH = 2048
# A collision candidate spans a single window and includes its words and its filter slot.
_SPANS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "version": pa.int64(),
        "start": pa.int32(),
        "stop": pa.int32(),
        "window": pa.binary(),
        "slot": pa.int32(),
    }
)
_TILES_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "is_popular": pa.bool_(),
        "is_reader": pa.bool_(),
        "doc_id": pa.int64(),
        "version": pa.int64(),
        "start": pa.int32(),
        "text": pa.binary(),
    }
)


class _Tile(NamedTuple):
    """A document chunk at word offset ``start``. ``version`` distinguishes texts sharing an id."""

    shard: int
    is_popular: bool
    is_reader: bool
    doc_id: int
    version: int
    start: int
    text: bytes

    def span(
        self, start: int, stop: int, window: bytes | None = None, slot: int = 0
    ) -> tuple:
        return (
            self.doc_id,
            self.version,
            self.start + start,
            self.start + stop,
            window,
            slot,
        )


class _Shard(NamedTuple):
    automaton: SuffixAutomaton
    hashes: ShardHashes

    @classmethod
    def of(cls, passages: Sequence[Passage], width: int, bits: int) -> "_Shard":
        return cls(SuffixAutomaton.of(passages), ShardHashes.of(passages, width, bits))


def remove_repeated_spans(
    docs: DataFrame,
    *,
    min_words: int = 13,
    broadcast_tiles: int = 1024,
    hash_bits: int = HASH_BITS,
) -> DataFrame:
    """Remove spans of ``min_words`` or more words that also occur in a document with a smaller id.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (maximal spans, sorted, as ``start`` and
    ``stop`` word offsets) and ``kept_text`` (the remaining words, joined by single spaces).
    Matching uses the original input, not the deduplicated text, and repeats within a document are
    kept. ``broadcast_tiles`` limits the size of the broadcast shard, and ``hash_bits`` sets the
    width of the routing hashes. Neither affects the result.

    Null text has no words. Rows that share an id are not deduplicated against each other, and rows
    with a null id are excluded from matching. Texts of any length are processed in full, one tile
    at a time. Matches compare the actual words, so hash collisions cause neither false positives
    nor false negatives. Empty input gives empty output. Other columns are preserved unless their
    names conflict with a result column.
    """
    if min_words < 1 or not 1 <= hash_bits <= HASH_BITS:
        raise ValueError(
            f"min_words must be at least 1, and hash_bits from 1 to {HASH_BITS}."
        )
    # The texts are scanned several times, and a retried task must see them in the same order.
    docs = ensure_locatable(docs)
    version = xxhash64("text").alias("version")
    texts = docs.select(doc_id(), version, "text").dropna()
    with staging_scope():
        tiles = _build_shard_tiles(texts, min_words, broadcast_tiles, hash_bits)
        matches = stage_with_shuffle_cleanup(
            _find_matching_spans(tiles, min_words, hash_bits)
        )
        spans, candidates = matches.where(isnull("window")), matches.where(
            isnotnull("window")
        )
        if not candidates.isEmpty():
            spans = spans.union(
                verify_collision_candidates(candidates, texts, min_words, hash_bits)
            )
        spans = stage_with_shuffle_cleanup(_merge_spans(spans), result=True)

    result_columns = ["n_words", "n_removed", "removed_spans", "kept_text"]
    removed_spans = coalesce("spans", array())
    kept_bounds = concat(lit([0]), removed_spans["stop"]), array_append(
        removed_spans["start"], size("words")
    )
    kept_slices = zip_with(
        *kept_bounds, lambda start, stop: F.slice("words", start + 1, stop - start)
    )
    n_removed = aggregate(
        removed_spans, lit(0), lambda acc, span: acc + span["stop"] - span["start"]
    )
    annotated = docs.select(pack_input_columns(docs, result_columns), doc_id(), version)
    annotated = annotated.join(broadcast_if_few(spans), ["doc_id", "version"], "left")
    return with_results(
        annotated.withColumn("words", extract_words("row.text")),
        size("words").cast("long").alias("n_words"),
        n_removed.cast("long").alias("n_removed"),
        removed_spans.alias("removed_spans"),
        array_join(flatten(kept_slices), " ").alias("kept_text"),
    )


def _build_shard_tiles(
    texts: DataFrame, width: int, broadcast_tiles: int, bits: int = HASH_BITS
) -> DataFrame:
    """Return each shard's reference tiles and the reader tiles to match against it."""
    routes = stage_with_shuffle_cleanup(find_routes(texts.drop("version"), width, bits))
    ref_keys = ["ref_id", "ref_tile"]
    reader_counts = stage(routes.groupBy(ref_keys).count())
    copies = ceil(col("count") / TILES_PER_SHARD).alias("copies")
    skewed_tiles = stage(
        compacted(reader_counts.select(*ref_keys, copies).where("copies > 1"))
    )
    popular_tiles = stage(
        reader_counts.orderBy(desc("count"), *ref_keys).limit(broadcast_tiles)
    )

    n_shards = 1 + routes.count() // TILES_PER_SHARD
    shard_hash = xxhash64("ref_id", floor(col("ref_tile") / TILES_PER_STRETCH))
    salted_hash = xxhash64(*ref_keys, pmod(xxhash64("doc_id", "tile"), col("copies")))
    shard_hash = when(isnull("copies"), shard_hash).otherwise(salted_hash)
    route_endpoints = array(
        expr("struct(doc_id, tile, true AS is_reader)"),
        expr("struct(ref_id AS doc_id, ref_tile AS tile, false AS is_reader)"),
    )
    request = struct("tile", "is_reader", "shard", "is_popular")
    requests = (
        lookup(routes, skewed_tiles, ref_keys, spread_by=["doc_id", "tile"])
        .join(broadcast(popular_tiles), ref_keys, "left")
        .select(
            pmod(shard_hash, n_shards).alias("shard"),
            isnotnull("count").alias("is_popular"),
            inline(route_endpoints),
        )
        .distinct()
        .groupBy("doc_id")
        # A tile appears at most once as a reference and once per window as a reader.
        .agg(collect_list(request).alias("requests"))
    )
    requested_texts = texts.join(broadcast_if_few(stage(requests)), "doc_id")
    return stage_with_shuffle_cleanup(
        requested_texts.mapInArrow(
            partial(_extract_tiles, width=width), from_arrow_schema(_TILES_SCHEMA)
        )
    )


def _extract_tiles(batches: Batches, width: int) -> Batches:
    def iter_requested_tiles(batch: pa.RecordBatch) -> Iterator[_Tile]:
        for row, text in zip(
            batch.drop_columns("text").to_pylist(), to_utf8_bytes(batch["text"])
        ):
            words = text.split()
            for request in row["requests"]:
                start = request["tile"] * WINDOWS_PER_TILE
                tile_text = b" ".join(
                    words[start : start + WINDOWS_PER_TILE + width - 1]
                )
                routing_fields = (
                    request["shard"],
                    request["is_popular"],
                    request["is_reader"],
                )
                yield _Tile(
                    *routing_fields, row["doc_id"], row["version"], start, tile_text
                )

    for batch in batches:
        yield from _to_record_batches(iter_requested_tiles(batch), _TILES_SCHEMA)


def _find_matching_spans(tiles: DataFrame, width: int, bits: int) -> DataFrame:
    """Return reader spans that match an earlier document in their shard or may be collisions."""
    popular_tiles = stage(
        tiles.where("is_popular AND NOT is_reader").select("doc_id", "text").distinct()
    )
    popular_bytes = popular_tiles.agg(F.sum(length("text"))).first()[0] or 0
    is_broadcast = col("is_popular") & lit(popular_bytes <= BROADCAST_BYTES)
    max_shard_id = tiles.agg(F.max("shard")).first()[0]

    passages = (
        sorted(popular_tiles.collect()) if popular_bytes <= BROADCAST_BYTES else []
    )
    broadcast_shard = tiles.sparkSession.sparkContext.broadcast(
        _Shard.of(passages, width, bits)
    )
    schema = from_arrow_schema(_SPANS_SCHEMA)
    broadcast_matches = tiles.where(is_broadcast & col("is_reader")).mapInArrow(
        partial(_match_broadcast, common=broadcast_shard), schema
    )
    shuffled_matches = (
        tiles.where(~is_broadcast)
        .repartition(
            partition_count(tiles, max_shard_id or 0, SHARDS_PER_TASK), "shard"
        )
        .sortWithinPartitions("shard", "is_reader", "doc_id")
        .mapInArrow(partial(_match_shards, width=width, bits=bits), schema)
    )
    return broadcast_matches.union(shuffled_matches)


def _match_broadcast(batches: Batches, common: Broadcast) -> Batches:
    for batch in batches:
        yield from _to_record_batches(
            _match_reader_tiles(common.value, _iter_tiles([batch])), _SPANS_SCHEMA
        )


def _match_shards(batches: Batches, width: int, bits: int) -> Batches:
    """Match shard by shard. Reference tiles sort first, so only one automaton is held at a time."""
    for _, tiles in groupby(_iter_tiles(batches), attrgetter("shard")):
        yield from _to_record_batches(_match_shard(tiles, width, bits), _SPANS_SCHEMA)


def _match_shard(tiles: Iterator[_Tile], width: int, bits: int) -> Iterator[tuple]:
    for is_reader, group in groupby(tiles, attrgetter("is_reader")):
        if not is_reader:
            shard = _Shard.of([(tile.doc_id, tile.text) for tile in group], width, bits)
        else:
            yield from _match_reader_tiles(shard, group)


def _match_reader_tiles(
    shard: _Shard, reader_tiles: Iterator[_Tile]
) -> Iterator[tuple]:
    width = shard.hashes.width
    while tiles := list(islice(reader_tiles, TILES_PER_SHARD)):
        passages = [(tile.doc_id, tile.text) for tile in tiles]
        matches = [
            (tile_index, start, stop)
            for tile_index, (reader_doc_id, text) in enumerate(passages)
            for start, stop in shard.automaton.matching_spans(
                text.split(), reader_doc_id, width
            )
        ]
        for tile_index, start, stop in matches:
            yield tiles[tile_index].span(start, stop)
        for tile_index, start, window, slot in shard.hashes.doubts(passages, matches):
            yield tiles[tile_index].span(start, start + width, window, slot)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans into a sorted ``spans`` array for each text."""
    text_keys = ["doc_id", "version"]
    span_window = Window.partitionBy(text_keys).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("start") > prev_max_stop)
        .withColumn("span", count_if("opens").over(span_window))
        .groupBy(*text_keys, "span")
        .agg(
            struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "cut"
            )
        )
        .groupBy(text_keys)
        .agg(sort_array(collect_list("cut")).alias("spans"))
    )


def _iter_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[_Tile]:
    for batch in batches:
        yield from map(_Tile, *(batch[name].to_pylist() for name in _Tile._fields))


def _to_record_batches(rows: Iterator[tuple], schema: pa.Schema) -> Batches:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch_rows)), schema=schema)
