"""Read and write token ids as Simple-8b encoded binary files, sorted by ascending ``doc_id``.

A folder contains ``.s8b`` files and a Parquet ``manifest``. Each file is a sequence of segments,
and documents never span segments. Segments are little-endian, with each section 64-bit aligned::

    header          "TOKENS8B", then int64: documents, null-id documents, blocks, bytes per escape
    doc_ids         int64 per document with a non-null id; null-id documents come last
    doc_offsets     int64 per document, plus one: the start offset of its token ids
    word_offsets    int64 per block, plus one
    escape_offsets  int64 per block, plus one
    words           uint64
    escapes         uint16 or uint32

The manifest lists each segment's ``file``, its ``position`` and ``size`` in bytes, its document id
range, and the ``start`` offset of its token ids in the corpus. Each task attempt writes to a unique
file name, and only committed attempts are added to the manifest, so a lost executor leaves at most
an orphaned file.
"""

import struct
from functools import partial
from itertools import chain
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.arrays import Batches, pack_binary_runs
from tallyhouse.llm.columns import doc_id
from tallyhouse.llm.simple8b import EncodedIds, encode
from tallyhouse.llm.tables import partition_count, stage_with_shuffle_cleanup
from tallyhouse.llm.tokenizing import (
    sanitized_text,
    encode_batches,
    broadcast_vocabulary,
)
from tallyhouse.operators.joins import stable_row_discriminator
from tallyhouse.operators.ranking import with_running_totals
from tallyhouse.sources.files import Location
from tallyhouse.sources.scratch import staging_scope

SEGMENTS_PER_READER = 32

_MAGIC = b"TOKENS8B"
_HEADER_FORMAT = "<8s4q"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_SEGMENTS_PER_FILE = 1 << 24
_MANIFEST_SCHEMA = pa.schema(
    {"file": pa.string()}
    | dict.fromkeys(
        ["order", "position", "size", "first_id", "last_id", "n_tokens"], pa.int64()
    )
)


class Segment(NamedTuple):
    """Consecutive documents. Document i has the tokens from ``offsets[i]`` to ``offsets[i + 1]``."""

    doc_ids: pa.Array
    offsets: np.ndarray
    coded: EncodedIds

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of one document without decoding the others."""
        return self.coded.decode(*self.offsets[index : index + 2])

    def to_bytes(self) -> bytes:
        words, word_offsets, escape_offsets, escapes = self.coded
        header_fields = (
            len(self.doc_ids),
            self.doc_ids.null_count,
            len(word_offsets) - 1,
            escapes.itemsize,
        )
        index = [
            self.doc_ids.drop_null().to_numpy(),
            self.offsets,
            word_offsets,
            escape_offsets,
        ]
        body = np.concatenate(index).astype("<i8"), words.astype("<u8"), escapes
        return b"".join(
            [
                struct.pack(_HEADER_FORMAT, _MAGIC, *header_fields),
                *body,
                bytes(-escapes.nbytes % 8),
            ]
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> "Segment":
        magic, n_docs, n_null_ids, n_blocks, escape_bytes = struct.unpack_from(
            _HEADER_FORMAT, content
        )
        if magic != _MAGIC:
            raise ValueError("This is not a segment of a token file.")
        section_ends = np.cumsum(
            [n_docs - n_null_ids, n_docs + 1, n_blocks + 1, n_blocks + 1]
        )
        index = np.frombuffer(content, "<i8", section_ends[-1], _HEADER_BYTES)
        non_null_ids, offsets, word_offsets, escape_offsets = np.split(
            index, section_ends[:-1]
        )
        words_start = _HEADER_BYTES + index.nbytes
        words = np.frombuffer(content, "<u8", word_offsets[-1], words_start)
        escape_dtype = f"<u{escape_bytes}"
        escapes = np.frombuffer(
            content, escape_dtype, escape_offsets[-1], words_start + words.nbytes
        )
        doc_ids = pa.concat_arrays(
            [pa.array(non_null_ids), pa.nulls(n_null_ids, pa.int64())]
        )
        return cls(
            doc_ids, offsets, EncodedIds(words, word_offsets, escape_offsets, escapes)
        )


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: str, *, end_id: int = 0
) -> None:
    """Tokenize each text in full, append ``end_id``, and write a new folder of token files.

    Executors write through PyArrow, so the folder must be on HDFS, an object store or a shared
    mount. Null text is treated as empty. Rows that share an id are all written consecutively, and
    rows with a null id come last. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if Location(spark, f"{folder}/manifest").exists():
        raise FileExistsError(f"{folder} holds token files already.")
    write_partition = partial(
        _write_file,
        folder=_resolve_arrow_uri(spark, folder),
        vocabulary=broadcast_vocabulary(spark, vocabulary),
        end_id=end_id,
    )
    # The tiebreaker lets rows that share an id be split across tasks, which avoids skew.
    tiebreaker = xxhash64("text", stable_row_discriminator(docs)).alias("tie")
    sort_keys = asc_nulls_last("doc_id"), "tie"
    texts = docs.select(doc_id(), tiebreaker, sanitized_text())
    texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with staging_scope():
        segments = stage_with_shuffle_cleanup(
            texts.mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA))
        )
        segments_with_totals = with_running_totals(
            segments, "order", {"reached": col("n_tokens")}
        )
        manifest = segments_with_totals.selectExpr(
            *segments.columns, "reached - n_tokens AS start"
        )
        manifest.drop("order").write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32) per document."""
    manifest = spark.read.parquet(f"{folder}/manifest")
    n_partitions = partition_count(manifest, manifest.count(), SEGMENTS_PER_READER)
    return manifest.repartition(n_partitions).mapInArrow(
        partial(_read_segments, folder=_resolve_arrow_uri(spark, folder)),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _resolve_arrow_uri(spark: SparkSession, folder: str) -> str:
    return Location(spark, folder).uri().replace("s3a://", "s3://", 1)


def _write_file(
    batches: Batches, folder: str, vocabulary: Broadcast, end_id: int
) -> Batches:
    if (first_batch := next(batches, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    file_name = f"tokens-{partition_id:06d}-{uuid4().hex}.s8b"
    filesystem, path = FileSystem.from_uri(folder)
    filesystem.create_dir(path)
    manifest_rows, position = [], 0
    with filesystem.open_output_stream(f"{path}/{file_name}") as file:
        for batch, token_ids, offsets in encode_batches(
            chain([first_batch], batches), vocabulary, end_id
        ):
            size = file.write(
                Segment(batch["doc_id"], offsets, encode(token_ids)).to_bytes()
            )
            segment_order = partition_id * _SEGMENTS_PER_FILE + len(manifest_rows)
            doc_id_range = batch["doc_id"][0].as_py(), batch["doc_id"][-1].as_py()
            manifest_rows.append(
                (
                    file_name,
                    segment_order,
                    position,
                    size,
                    *doc_id_range,
                    len(token_ids),
                )
            )
            position += size
    yield pa.record_batch(list(zip(*manifest_rows)), schema=_MANIFEST_SCHEMA)


def _read_segments(batches: Batches, folder: str) -> Batches:
    filesystem, path = FileSystem.from_uri(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with filesystem.open_input_file(f"{path}/{entry['file']}") as file:
            content = file.read_at(entry["size"], entry["position"])
        doc_ids, offsets, encoded_ids = Segment.from_bytes(content)
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": entry["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pack_binary_runs(
                    encoded_ids.decode(0, offsets[-1]).astype("<u4", copy=False),
                    offsets,
                ),
            }
        )
