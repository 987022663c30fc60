"""Exact deduplication with stateful streaming.

Each incoming document is reduced to a digest, its id and a row locator. Keyed state, stored in
RocksDB without expiry, holds the id and locator of the first document with each digest. Any other
document with that digest is a hit (a candidate duplicate). Both texts are then fetched by locator
and compared in full, so the state holds no text and a hash collision never drops a document.

The state is a streaming aggregation, so duplicates are partially aggregated before the shuffle.
Even a text that makes up a third of the corpus is sent to its state partition only once per task.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    sha2,
    struct,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.llm.columns import doc_id, normalize_whitespace
from tallyhouse.llm.tables import (
    LOCATOR_TYPE,
    broadcast_if_few,
    ensure_locatable,
    row_locator,
    drop_by_locator,
)
from tallyhouse.operators.frames import create_local_dataframe
from tallyhouse.operators.joins import broadcast_if_small, lookup
from tallyhouse.session import session_options
from tallyhouse.sources.files import Location
from tallyhouse.sources.scratch import (
    compacted,
    create_scratch_folder,
    stage,
    staging_scope,
)
from tallyhouse.sources.store import TableStore, open_store
from tallyhouse.streaming.batches import MAX_FILE_AGE

DigestFunction = Callable[[Column], Column]

# If hits span more files than this, scan the whole table instead of filtering by file path.
LISTED_FILES = 2_000
# Input bytes hashed and committed per micro-batch, which bounds the work redone after a failure.
BATCH_BYTES = 256 << 30

STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # The query stops once it has caught up, so keeping state stores loaded would waste memory.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}

_ARRIVALS_SCHEMA = f"doc_id bigint, digest binary, locator {LOCATOR_TYPE}"
# ``other_text`` is null except on a hash collision (same digest, different text).
_VERDICTS_SCHEMA = (
    f"{_ARRIVALS_SCHEMA}, first_id bigint, is_hit boolean, other_text string"
)


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


def deduplicate_incrementally(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    digest: DigestFunction = sha256,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Ingest new Parquet files from ``source`` and return duplicate groups for all documents seen.

    State is stored in ``target``. A later call with the same target resumes from it, even after a
    failure. Previously ingested files are reread only to verify hits, so they must stay in place.
    New files are detected by path, regardless of timestamps.

    Texts are compared after whitespace normalization, with null treated as empty. Returns one row
    per document, with ``doc_id``, ``keep_id`` (the smallest id in its group), ``group_size``,
    ``kept``, ``digest`` and ``locator``. Exactly one row per group is kept, even with duplicate
    ids; a row with a null id is kept only if every id in its group is null. Texts of any length
    are compared in full, other columns are ignored, and empty input produces empty output.
    """
    store = open_store(spark, target)
    stored = spark.read.parquet(source)
    if _count_logged_batches(store, "offsets") > _count_logged_batches(
        store, "commits"
    ):
        # Finish an interrupted batch before ingesting more, so each query run has only one batch.
        _process_new_arrivals(store, stored)
    # The file source accepts only a directory or a glob, so express a single file as a glob.
    pattern = (
        f"{source[:-1]}[{source[-1]}]" if Location(spark, source).is_file() else source
    )
    reader = spark.readStream.schema(stored.schema).option(
        "maxBytesPerTrigger", batch_bytes
    )
    source_stream = reader.option("maxFileAge", MAX_FILE_AGE).parquet(pattern)
    digest_writer = _compute_digests(source_stream, digest).writeStream.format(
        "parquet"
    )
    _run_available_now(
        digest_writer.option("path", f"{store.folder}/arrivals"),
        f"{store.folder}/progress",
    )
    _process_new_arrivals(store, stored)
    return _read_duplicate_groups(store)


def drop_exact_duplicates(
    docs: DataFrame, *, digest: DigestFunction = sha256
) -> DataFrame:
    """Return the rows that ``deduplicate_incrementally`` keeps when given them in one batch."""
    docs = ensure_locatable(docs)
    with staging_scope():
        store = TableStore(docs.sparkSession, create_scratch_folder(docs.sparkSession))
        _compute_digests(docs, digest).write.parquet(f"{store.folder}/arrivals")
        _process_new_arrivals(store, docs)
        duplicate_locators = (
            _read_duplicate_groups(store).where("NOT kept").select("locator")
        )
        return drop_by_locator(docs, stage(compacted(duplicate_locators), result=True))


def _compute_digests(docs: DataFrame, digest: DigestFunction) -> DataFrame:
    return docs.select(
        doc_id(),
        digest(normalize_whitespace("text")).alias("digest"),
        row_locator(docs),
    )


def _run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint
    ).awaitTermination()


def _count_logged_batches(store: TableStore, log_name: str) -> int:
    """Count the batches the stateful query has started (``offsets``) or committed (``commits``)."""
    names = (store.root / "state" / log_name).children()
    return 1 + max((int(name) for name in names if name.isdigit()), default=-1)


def _process_new_arrivals(store: TableStore, stored: DataFrame) -> None:
    """Update the state with new documents in one batch, and write each one's match result."""
    spark = store.spark
    arrivals = spark.readStream.schema(_ARRIVALS_SCHEMA).parquet(
        f"{store.folder}/arrivals"
    )
    # Order by batch number first, so a later batch never overwrites existing state.
    candidates = arrivals.withColumn(
        "batch", lit(_count_logged_batches(store, "commits"))
    )
    sort_key = struct("batch", isnull("doc_id").alias("unnamed"), "doc_id", "locator")
    state = candidates.groupBy("digest").agg(F.min(sort_key).alias("first"))

    # Each micro-batch contains the new documents plus the state row for each of their digests.
    combined = state.unionByName(arrivals, allowMissingColumns=True)
    writer = combined.writeStream.outputMode("update").foreachBatch(
        partial(_write_verdicts, store, stored)
    )
    with session_options(spark, STATE_OPTIONS):
        _run_available_now(writer, f"{store.folder}/state")


def _read_duplicate_groups(store: TableStore) -> DataFrame:
    if not store.exists("verdicts"):
        return _build_duplicate_groups(
            create_local_dataframe(spark, [], _VERDICTS_SCHEMA)
        )
    return _build_duplicate_groups(store.read("verdicts", _VERDICTS_SCHEMA))


def _write_verdicts(
    store: TableStore, stored: DataFrame, batch: DataFrame, number: int
) -> None:
    with staging_scope():
        # Materialize once so the state is updated only once. The stream's session cannot use AQE.
        batch = stage(batch, read_with=store.spark)
        first_seen = batch.where("first IS NOT NULL").select("digest", "first")
        arrivals = batch.where("first IS NULL").drop("first")
        matched = lookup(
            arrivals, first_seen, ["digest"], spread_by=["locator"], how="inner"
        )
        matched = stage(
            matched.withColumn("is_hit", col("locator") != col("first.locator"))
        )
        collisions = stage(
            compacted(_find_hash_collisions(matched.where("is_hit"), stored))
        )
        verdicts = matched.join(
            broadcast_if_small(collisions), "locator", "left"
        ).selectExpr(
            "doc_id",
            "digest",
            "locator",
            "first.doc_id AS first_id",
            "is_hit",
            "other_text",
        )
        store.append("verdicts", verdicts, label=f"batch{number}")


def _find_hash_collisions(hits: DataFrame, stored: DataFrame) -> DataFrame:
    """Return ``locator`` and ``other_text`` for hits whose text differs from the first seen."""
    exploded_locator = explode(array("locator", "first.locator")).alias("locator")
    locators = stage(
        hits.select(exploded_locator, col("first.locator").alias("original")).distinct()
    )
    files = [
        row.file
        for row in locators.select("locator.file").distinct().take(LISTED_FILES + 1)
    ]
    file_filter = stored.metadataColumn("_metadata")["file_path"].isin(files)
    pruned_docs = stored.where(file_filter) if len(files) <= LISTED_FILES else stored
    texts = pruned_docs.select(row_locator(pruned_docs), "text").join(
        broadcast_if_few(locators), "locator"
    )
    texts = stage(texts.withColumn("text", normalize_whitespace("text")))

    is_original = col("locator") == col("original")
    originals = texts.where(is_original).select(
        "original", col("text").alias("original_text")
    )
    text_pairs = lookup(
        texts.where(~is_original), originals, ["original"], spread_by=["locator"]
    )
    collisions = text_pairs.where("NOT text <=> original_text")
    return collisions.select("locator", col("text").alias("other_text"))


def _build_duplicate_groups(verdicts: DataFrame) -> DataFrame:
    """Compute group sizes and mark the row to keep: the first seen, or a hit with a smaller id."""
    verdicts = verdicts.withColumn("group", struct("digest", "other_text"))
    hits = verdicts.where("is_hit").groupBy("group")
    best_hit = F.min(struct(isnull("doc_id").alias("unnamed"), "doc_id", "locator"))
    hits = stage(hits.agg(count("*").alias("hits"), best_hit.alias("best")))

    includes_first = isnull("other_text")
    keep_id = least(when(includes_first, col("first_id")), "best.doc_id")
    keep_first = includes_first & keep_id.eqNullSafe(col("first_id"))
    is_best_hit = col("locator") == col("best.locator")
    return lookup(verdicts, hits, ["group"], spread_by=["locator"]).select(
        "doc_id",
        keep_id.alias("keep_id"),
        (zeroifnull("hits") + includes_first.cast("long")).alias("group_size"),
        when(keep_first, ~col("is_hit")).otherwise(is_best_hit).alias("kept"),
        "digest",
        "locator",
    )
