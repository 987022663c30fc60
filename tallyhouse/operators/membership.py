"""Find which batch keys exist in a much larger table, without shuffling the whole table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse.operators.joins import estimate_size_bytes
from tallyhouse.session import clone_session
from tallyhouse.sources.scratch import compacted, stage

# Ten bits per key gives a false positive rate of about 1%.
BITS_PER_KEY = 10
# Cap the filter at 64 MB, as every executor gets a copy. Overfilling only adds false positives.
MOST_BITS = 1 << 29

_BLOOM_FILTER_PREFIX = "spark.sql.optimizer.runtime.bloomFilter"


def find_existing_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Stage and return the distinct non-null batch keys that also exist in the table.

    A small batch is broadcast. For a larger one, Spark builds a Bloom filter and applies it to the
    table scan, so only matches and a few false positives are shuffled; the join then makes the
    result exact. Files outside the batch's key range are skipped in both cases.
    """
    spark = table.sparkSession
    probe_session = clone_session(
        spark, {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}
    )
    batch_keys = stage(batch.select(key).dropna().distinct(), read_with=probe_session)
    key_count, min_key, max_key = batch_keys.agg(
        count(key), F.min(key), F.max(key)
    ).first()
    for name, value in _build_bloom_filter_options(
        max(key_count, 1), estimate_size_bytes(batch_keys)
    ).items():
        probe_session.conf.set(f"{_BLOOM_FILTER_PREFIX}.{name}", value)

    # Spark only builds a Bloom filter from a join side with a predicate, so add a range filter.
    batch_keys = batch_keys.where(col(key).between(min_key, max_key))
    return stage(
        compacted(batch_keys.join(table.select(key), key).distinct()), read_with=spark
    )


def _build_bloom_filter_options(keys: int, batch_bytes: int) -> dict[str, int | bool]:
    """Build options that filter only scans larger than the batch, and so never the batch itself."""
    num_bits = min(keys * BITS_PER_KEY, MOST_BITS)
    return {
        "enabled": True,
        "creationSideThreshold": 2**62,
        "applicationSideScanSizeThreshold": batch_bytes + 1,
        "expectedNumItems": keys,
        "maxNumItems": keys,
        "numBits": num_bits,
        "maxNumBits": num_bits,
    }
