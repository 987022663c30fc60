"""Token totals by source, language and tokenizer version, updated incrementally from deltas."""

import re
import sys
from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct, xxhash64, zeroifnull

from tallyhouse.llm.arrays import Batches
from tallyhouse.llm.columns import doc_id
from tallyhouse.llm.tables import ensure_locatable
from tallyhouse.llm.tokenizing import (
    sanitized_text,
    encode_batches,
    broadcast_vocabulary,
    resolve_vocabulary_path,
)
from tallyhouse.operators.frames import create_local_dataframe, union_by_name
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.sources.scratch import compacted, stage, staging_scope
from tallyhouse.sources.store import open_store

GRAIN = ("source", "lang", "tokenizer_version")

# After this many batches, the deltas are compacted into one row per document.
FOLD_EVERY = 16

# A document's ``digest`` is summed like its counts, so a negated delta reverses it as well.
_MEASURE_COLUMNS = ("n_documents", "n_tokens", "digest")
_DIGEST_TYPE = "decimal(38,0)"
_TOTALS_SCHEMA = "source string, lang string, tokenizer_version string, n_documents long, n_tokens long"
_DELTAS_SCHEMA = f"doc_id long, {_TOTALS_SCHEMA}, digest {_DIGEST_TYPE}"


def count_tokens(
    docs: DataFrame, vocabulary: str, *, version: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``n_tokens`` and ``tokenizer_version`` for each row.

    Texts are counted in full, without special tokens, and null text has zero tokens. The version
    defaults to the stem of the vocabulary file name.
    """
    return _counted(_with_digests(docs), vocabulary, version).drop("digest")


def _with_digests(docs: DataFrame) -> DataFrame:
    dimensions = [col(name).cast("string") for name in ("source", "lang")]
    digest = xxhash64("source", isnull("source"), "lang", "text")
    return docs.select(doc_id(), *dimensions, sanitized_text()).withColumn(
        "digest", digest
    )


def _counted(docs: DataFrame, vocabulary: str, version: str | None) -> DataFrame:
    count_batches = partial(
        _count, vocabulary=broadcast_vocabulary(docs.sparkSession, vocabulary)
    )
    return (
        docs.select("doc_id", "source", "lang", "digest", "text")
        .mapInArrow(
            count_batches,
            "doc_id long, source string, lang string, digest long, n_tokens long",
        )
        .withColumn(
            "tokenizer_version",
            lit(version or resolve_vocabulary_path(vocabulary).stem),
        )
    )


def _count(batches: Batches, vocabulary: Broadcast) -> Batches:
    for batch, _, offsets in encode_batches(batches, vocabulary):
        yield batch.drop_columns("text").append_column("n_tokens", np.diff(offsets))


class TokenLedger:
    """Incrementally maintained token totals for a changing corpus.

    A batch is committed by atomically appending its signed deltas. Any pending deltas are then
    applied to the totals, so a failure between the two steps causes no data loss or double
    counting. A ledger supports only one writer at a time.
    """

    def __init__(self, spark: SparkSession, target: str | None = None):
        self._store = open_store(spark, target)

    def commit(
        self,
        batch: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch unless its name was already committed, and return whether it was new.

        ``counts`` has the schema returned by ``count_tokens``. Rows are upserted by id and
        tokenizer version, which may move a document to another source or language. ``deleted``
        lists ids to delete across all versions; unknown ids are ignored, and an id that is also in
        ``counts`` keeps only its new counts. Rows that share an id within a batch are all counted.
        Rows with a null id are also counted, but cannot be updated or deleted.
        """
        return self._commit(batch, lambda: self._changes(counts, deleted))

    def commit_snapshot(self, batch: str, counts: DataFrame) -> bool:
        """Like ``commit``, but derive the changes from a full snapshot of the corpus counts.

        Documents missing from ``counts`` are deleted across all tokenizer versions. Versions in the
        snapshot are fully replaced, including rows with a null id, and documents with unchanged
        counts produce no delta. An empty snapshot clears the ledger.
        """
        return self._commit(batch, lambda: self._differences(counts))

    def commit_documents(
        self,
        batch: str,
        docs: DataFrame,
        vocabulary: str,
        *,
        version: str | None = None,
    ) -> bool:
        """Like ``commit_snapshot``, but take the documents and tokenize only those that changed.

        A document has changed if the digest of its text, source and language differs from the
        stored digest. Counts committed through other methods have no stored digest. Other columns
        are ignored.
        """
        version = version or resolve_vocabulary_path(vocabulary).stem
        return self._commit(batch, lambda: self._revisions(docs, vocabulary, version))

    def totals(self) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` by source, language and tokenizer version.

        Null is a valid grouping value. Groups with no remaining documents are omitted.
        """
        return self._read("totals", _TOTALS_SCHEMA)

    def _commit(self, batch: str, build_deltas: Callable[[], list[DataFrame]]) -> bool:
        if not re.fullmatch(r"[\w.-]+", batch):
            raise ValueError("A batch is named with letters, digits, dots and dashes.")
        is_new = batch not in self._store.labels("deltas")
        if is_new:
            with staging_scope():
                deltas = _aggregate_net_changes(
                    union_by_name(build_deltas()), "doc_id"
                ).sortWithinPartitions("doc_id")
                self._store.append("deltas", deltas, label=batch)
        self._roll_up()
        if len(self._store.current_writes("deltas")) >= FOLD_EVERY:
            self._fold()
        return is_new

    def _changes(
        self, counts: DataFrame | None, deleted: DataFrame | None
    ) -> list[DataFrame]:
        """Return the new counts and reversals for changed documents, scanning the history once."""
        empty_df = create_local_dataframe(self._store.spark, [], _DELTAS_SCHEMA)
        entries = (
            empty_df
            if counts is None
            else stage(_build_ledger_entries(counts.drop("digest")))
        )
        deleted_ids = (empty_df if deleted is None else deleted).select(doc_id())
        # A deleted document has a null ``version``, which matches every version.
        changed_keys = union_by_name(
            [entries.select("doc_id", _version_join_key()), deleted_ids]
        ).dropna(subset="doc_id")
        changed_keys = stage(
            changed_keys.distinct().withColumnRenamed("doc_id", "changed_id")
        )

        # Deltas are sorted by id, so Parquet data skipping prunes history outside this id range.
        min_id, max_id = changed_keys.agg(
            F.min("changed_id"), F.max("changed_id")
        ).first()
        reversals = self._reversals().where(col("doc_id").between(min_id, max_id))
        is_changed = expr(
            "doc_id = changed_id AND (version IS NULL OR version = struct(tokenizer_version))"
        )
        return [
            entries,
            reversals.join(broadcast_if_small(changed_keys), is_changed, "left_semi"),
        ]

    def _differences(self, counts: DataFrame) -> list[DataFrame]:
        """Return the counts, with reversals for their versions and for ids missing from them."""
        entries = stage(_build_ledger_entries(counts.drop("digest")))
        versions = broadcast_if_small(
            stage(compacted(entries.select(_version_join_key()).distinct()))
        )
        doc_key = struct("doc_id").alias("document")
        reversals = self._reversals().select("*", _version_join_key(), doc_key)
        other_version_reversals = reversals.join(versions, "version", "left_anti")
        deleted_doc_reversals = other_version_reversals.join(
            entries.select(doc_key), "document", "left_anti"
        )
        return [
            entries,
            reversals.join(versions, "version", "left_semi"),
            deleted_doc_reversals,
        ]

    def _revisions(
        self, docs: DataFrame, vocabulary: str, version: str
    ) -> list[DataFrame]:
        """Return counts for changed documents, with reversals for changed and deleted ones."""
        if not self._store.exists("deltas"):
            return [
                _build_ledger_entries(
                    _counted(_with_digests(docs), vocabulary, version)
                )
            ]
        doc_key = struct("doc_id").alias("document")
        docs = _with_digests(ensure_locatable(docs)).select("*", doc_key)
        current_digests = stage(
            docs.select("document", lit(1).alias("n_documents"), "digest")
        )
        reversals = self._reversals().select("*", doc_key)
        is_same_version = col("tokenizer_version").eqNullSafe(version)
        grouped_by_doc = union_by_name(
            [current_digests, reversals.where(is_same_version)]
        ).groupBy("document")
        changed_keys = grouped_by_doc.agg(
            expr("sum(n_documents) != 0 OR sum(digest) != 0 AS differs")
        )
        changed_keys = broadcast_if_small(
            stage(changed_keys.where("differs").select("document"))
        )
        return [
            _build_ledger_entries(
                _counted(
                    docs.join(changed_keys, "document", "left_semi"),
                    vocabulary,
                    version,
                )
            ),
            reversals.where(is_same_version).join(
                changed_keys, "document", "left_semi"
            ),
            reversals.where(~is_same_version).join(
                current_digests, "document", "left_anti"
            ),
        ]

    def _fold(self) -> None:
        """Compact the history to one row per document, so reads do not grow with batch count."""
        files = [row.file for row in self._store.files("deltas").collect()]
        net_deltas = _aggregate_net_changes(
            self._read("deltas", _DELTAS_SCHEMA), "doc_id"
        ).orderBy("doc_id")
        self._store.replace_files("deltas", files, net_deltas, (), sys.maxsize)

    def _reversals(self) -> DataFrame:
        """Return all committed deltas with their measures negated."""
        return self._read("deltas", _DELTAS_SCHEMA).withColumns(
            {name: -col(name) for name in _MEASURE_COLUMNS}
        )

    def _roll_up(self) -> None:
        last_applied = int(self._store.last_label("totals") or 0)
        pending_writes = [
            write
            for write in self._store.current_writes("deltas")
            if write.version > last_applied
        ]
        if pending_writes:
            paths = [write.path for write in pending_writes]
            deltas = self._store.spark.read.schema(_DELTAS_SCHEMA).parquet(*paths)
            totals = _aggregate_net_changes(
                union_by_name([self.totals(), deltas.drop("digest")])
            )
            self._store.replace(
                "totals", compacted(totals), label=str(pending_writes[-1].number)
            )

    def _read(self, table: str, schema: str) -> DataFrame:
        if self._store.exists(table):
            return self._store.read(table, schema)
        return create_local_dataframe(self._store.spark, [], schema)


def _version_join_key() -> Column:
    """Wrap the tokenizer version in a struct to make it a null-safe join key."""
    return struct("tokenizer_version").alias("version")


def _build_ledger_entries(counts: DataFrame) -> DataFrame:
    measures = lit(1).alias("n_documents"), zeroifnull("n_tokens").alias("n_tokens")
    digest = (col("digest") if "digest" in counts.columns else lit(0)).cast(
        _DIGEST_TYPE
    )
    return _aggregate_net_changes(
        counts.select(doc_id(), *GRAIN, *measures, digest.alias("digest")), "doc_id"
    )


def _aggregate_net_changes(changes: DataFrame, *keys: str) -> DataFrame:
    measures = [name for name in _MEASURE_COLUMNS if name in changes.columns]
    net_changes = changes.groupBy(*keys, *GRAIN).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    return net_changes.where(" OR ".join(f"{name} != 0" for name in measures))
