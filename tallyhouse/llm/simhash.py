"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) of word shingles."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, isnull, struct
from xxhash import xxh64_intdigest

from tallyhouse.llm.arrays import to_utf8_bytes
from tallyhouse.llm.columns import doc_id
from tallyhouse.llm.pigeonhole import FINGERPRINT_BITS, unpack_bits, find_hamming_edges
from tallyhouse.llm.tables import ensure_locatable, row_locator, drop_by_locator
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import compacted, stage, staging_scope

SEED = 42

# Small enough for a chunk's per-bit counts to fit in uint16.
_SHINGLES_PER_CHUNK = 60_000


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text: the bits set in more than half of its shingle hashes.

    ASCII letters are lowercased first, and duplicate shingles count once per occurrence. A text
    with fewer than ``shingle_words`` words forms a single shingle, and one with no words gives 0.
    """
    words = text.lower().split()
    starts = range(min(shingle_words, len(words)))
    shingles = map(b" ".join, zip(*(islice(words, start, None) for start in starts)))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bit_counts += unpack_bits(hashes[start : start + _SHINGLES_PER_CHUNK]).sum(
            axis=0, dtype=np.uint16
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"), "little"
    )


def fingerprint(text: Column | str, shingle_words: int) -> Column:
    """Return the 64-bit ``simhash`` of a text column as a long. Null is treated as empty text."""

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        fingerprints = [
            simhash(text_bytes, shingle_words) for text_bytes in to_utf8_bytes(texts)
        ]
        return pa.array(np.array(fingerprints, np.uint64).view(np.int64))

    return simhash_udf(text)


def group_near_duplicates(
    docs_df: DataFrame, *, shingle_words: int = 3, distance: int = 2
) -> DataFrame:
    """Group documents by transitively linking fingerprints within Hamming distance ``distance``.

    Returns one row per document with ``doc_id``, ``fingerprint``, ``component_id`` (the smallest id
    in its group), ``kept`` and ``locator``. Fingerprints are deduplicated before the search, so
    exact copies add no search cost. Texts with no words are grouped like any other.
    Exactly one row per group is kept, even if ids are duplicated; a row with a null id is kept only
    if every id in its group is null. Texts are never truncated, other columns are ignored, and
    empty input gives an empty result.
    """
    docs_df = ensure_locatable(docs_df)
    sort_key = struct(
        isnull("doc_id").alias("unnamed"), doc_id(), row_locator(docs_df)
    ).alias("claim")
    hashed_df = stage(
        docs_df.select(
            sort_key, fingerprint("text", shingle_words).alias("fingerprint")
        )
    )

    with staging_scope():
        by_fingerprint = hashed_df.groupBy("fingerprint")
        by_fingerprint = stage(
            by_fingerprint.agg(
                F.min("claim").alias("best"), count("*").alias("members")
            )
        )
        nodes_df = by_fingerprint.select(
            col("fingerprint").alias("node"), "fingerprint"
        )
        components_df = connected_components(find_hamming_edges(nodes_df, distance))
        components_df = components_df.toDF("fingerprint", "component")
        duplicates_df = stage(
            by_fingerprint.join(components_df, "fingerprint", "left")
            .where("members > 1 OR component IS NOT NULL")
            .withColumn("component", coalesce("component", "fingerprint"))
        )
        canonical_df = duplicates_df.groupBy("component").agg(
            F.min("best").alias("keeper")
        )
        canonical_df = lookup(
            duplicates_df, canonical_df, ["component"], spread_by=["fingerprint"]
        )
        canonical_df = stage(
            compacted(canonical_df.select("fingerprint", "keeper")), result=True
        )

    canonical_doc = coalesce("keeper", "claim")
    return lookup(hashed_df, canonical_df, ["fingerprint"], spread_by=["claim"]).select(
        "claim.doc_id",
        "fingerprint",
        canonical_doc["doc_id"].alias("component_id"),
        (canonical_doc["locator"] == col("claim.locator")).alias("kept"),
        "claim.locator",
    )


def drop_near_duplicates(
    docs_df: DataFrame, *, shingle_words: int = 3, distance: int = 2
) -> DataFrame:
    """Return one document per group: the rows that ``group_near_duplicates`` marks as ``kept``."""
    docs_df = ensure_locatable(docs_df)
    with staging_scope():
        groups_df = group_near_duplicates(
            docs_df, shingle_words=shingle_words, distance=distance
        )
        dropped_df = stage(
            compacted(groups_df.where("NOT kept").select("locator")), result=True
        )
    return drop_by_locator(docs_df, dropped_df)
