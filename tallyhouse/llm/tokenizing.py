"""Tokenize full texts into token ids using a ``tokenizers`` vocabulary file."""

import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import Batches, rebatch_by_size
from tallyhouse.llm.columns import null_to_empty

# A flat array of token ids for several texts, and the offset of each text.
TokenIds = tuple[np.ndarray, np.ndarray]
# The pieces of several texts, and the index of each text's first piece.
TextPieces = tuple[pa.Array, np.ndarray]
EncodedBatch = tuple[pa.RecordBatch, np.ndarray, np.ndarray]

VOCABULARY_BYTES = 64 << 20
CHUNK_BYTES = 2 << 20
# Encoding more text at once lowers the share of distinct words, so deduplication saves more.
CHUNKS_TOGETHER = 14
ID_LIST_TYPE = pa.large_list(pa.uint32())

_PIECES_PER_CALL = 256
# Possible leading bytes of a UTF-8 whitespace character. Never split at a space followed by one.
_MAY_START_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.array([bytes([code]).isalpha() for code in range(256)])
_LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x41, 0x7B), *range(0xC0, 0x100)]))
)
# Normalizers and pre-tokenizers known to end a token at every ``_find_word_starts`` position.
_BYTE_LEVEL_STEP = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
}
_WORD_SPLIT_STEP = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_COLLAPSE_WHITESPACE_STEP = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_WORD_BOUNDARY_PIPELINES = (
    [_BYTE_LEVEL_STEP | {"use_regex": True}],
    [
        {"type": "NFC"},
        _COLLAPSE_WHITESPACE_STEP,
        {"type": "Lowercase"},
        _WORD_SPLIT_STEP,
        _BYTE_LEVEL_STEP | {"use_regex": False},
    ],
)


def resolve_vocabulary_path(name: str) -> Path:
    """Resolve a bare file name against ``TOKENIZER_DIR``; return any other path unchanged."""
    return (
        Path(name) if os.path.dirname(name) else Path(os.environ["TOKENIZER_DIR"], name)
    )


def broadcast_vocabulary(spark: SparkSession, name: str) -> Broadcast:
    """Broadcast a vocabulary so that executors do not need access to its file."""
    path = resolve_vocabulary_path(name)
    if path.stat().st_size > VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to be a vocabulary.")
    return spark.sparkContext.broadcast(path.read_bytes())


def sanitized_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(null_to_empty("text")).alias("text")


def encode_batches(
    batches: Batches, vocabulary: Broadcast, end_id: int | None = None
) -> Iterator[EncodedBatch]:
    """Yield each chunk of rows with a flat array of its token ids and the offset of each text.

    The ids match the tokenizer's output for the full text. Only ``end_id``, if given, is added as
    a special token.
    """
    encoder = None
    for chunks in iter_chunk_groups(batches):
        encoder = encoder or BatchEncoder(vocabulary.value)
        for batch, (ids, offsets) in zip(
            chunks, encoder.encode([chunk["text"] for chunk in chunks])
        ):
            if end_id is not None:
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
            yield batch, ids, offsets


def iter_chunk_groups(batches: Batches) -> Iterator[list[pa.RecordBatch]]:
    """Yield groups of up to ``CHUNKS_TOGETHER`` chunks to encode together."""
    chunks = rebatch_by_size(batches, CHUNK_BYTES)
    while group := list(islice(chunks, CHUNKS_TOGETHER)):
        yield group
        group.clear()


class BatchEncoder:
    """Batch tokenizer. With ``plain_specials``, special tokens in the input are encoded as text.

    If the tokenizer is known never to merge across word boundaries, texts are split there and each
    distinct piece is encoded once, which produces the same ids several times faster.
    """

    def __init__(self, definition: bytes, *, plain_specials: bool = False):
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.tokenizer.encode_special_tokens = plain_specials
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self._added = "|".join(re.escape(token.content) for token in added_tokens)
        self._by_word = _get_preprocessing_steps(
            self.tokenizer
        ) in _WORD_BOUNDARY_PIPELINES and (
            self.tokenizer.normalizer is None
            or not any(token.normalized for token in added_tokens)
        )

    def encode(self, chunks: Sequence[pa.Array]) -> Iterator[TokenIds]:
        """Yield the token ids and offsets for each chunk of texts."""
        return encode_distinct(
            [self._cut(texts) for texts in chunks], self._encode_each
        )

    def _cut(self, texts: pa.Array) -> TextPieces:
        # Added tokens are matched first and may span a word boundary, so don't split those texts.
        return split_texts(
            texts, _find_word_starts, self._spell_added(texts) | (not self._by_word)
        )

    def _spell_added(self, texts: pa.Array) -> np.ndarray:
        if not self._added:
            return np.zeros(len(texts), bool)
        return np.array(pc.match_substring_regex(texts, self._added))

    def _encode_each(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece. Plain words skip preprocessing, which saves most of the run time."""
        char_map = _build_char_map(self.tokenizer) if self._by_word else {}
        is_plain = np.array(
            pc.match_substring_regex(pieces, f"^ [{_LATIN_LETTERS}]+$")
        ) & bool(char_map)
        is_plain &= ~self._spell_added(pieces)
        tokenize = self.tokenizer.model.tokenize
        encoded = []
        for words in iter_piece_batches(pieces.filter(is_plain)):
            ids = [
                [token.id for token in tokenize(word.translate(char_map))]
                for word in words
            ]
            encoded.append(pa.array(ids, ID_LIST_TYPE))
        for other_pieces in iter_piece_batches(pieces.filter(~is_plain)):
            encodings = self.tokenizer.encode_batch_fast(
                other_pieces, add_special_tokens=False
            )
            encoded.append(
                pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE)
            )
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.chunked_array(encoded, ID_LIST_TYPE).combine_chunks().take(indices)


def encode_distinct(
    chunks: list[TextPieces], encode_pieces: Callable[[pa.Array], pa.Array]
) -> Iterator[TokenIds]:
    """Yield the token ids for each chunk of split texts, encoding each distinct piece once."""
    chunk_offsets = [offsets for _, offsets in chunks]
    pieces = (
        pa.chunked_array([chunk for chunk, _ in chunks])
        .dictionary_encode()
        .combine_chunks()
    )
    chunks.clear()
    encoded_dictionary = encode_pieces(pieces.dictionary)
    pa.default_memory_pool().release_unused()
    start = 0
    for offsets in chunk_offsets:
        encoded = encoded_dictionary.take(pieces.indices.slice(start, offsets[-1]))
        yield encoded.values.to_numpy(), encoded.offsets.to_numpy()[offsets]
        start += offsets[-1]


def split_texts(
    texts: pa.Array,
    find_splits: Callable[[np.ndarray], np.ndarray],
    skip_mask: np.ndarray,
) -> TextPieces:
    """Split texts into pieces without copying, leaving those flagged in ``skip_mask`` intact.

    ``find_splits`` returns the split positions in the concatenated bytes. A split immediately
    before a text's last byte is ignored.
    """
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    starts = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1)
    data = np.frombuffer(data_buffer, np.uint8, starts[-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[find_splits(data)] = True
    for i in np.flatnonzero(skip_mask):
        is_boundary[starts[i] : starts[i + 1]] = False
    is_boundary[starts - 1] = False
    is_boundary[starts] = True
    boundaries = np.flatnonzero(is_boundary)
    pieces = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
    )
    return pieces.cast(pa.string()), np.searchsorted(boundaries, starts)


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of spaces before a word and of commas or periods after a letter."""
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    punct = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    return np.append(
        spaces[~_MAY_START_WHITESPACE[data[1:][spaces]]],
        punct[_IS_LETTER[data[punct - 1]]],
    )


def _get_preprocessing_steps(tokenizer: Tokenizer) -> list[dict]:
    """Return the config of each normalizer and pre-tokenizer step, in order."""
    steps = []
    for component in (tokenizer.normalizer, tokenizer.pre_tokenizer):
        if component is not None:
            step = json.loads(component.__getstate__())
            steps += step.get("normalizers", step.get("pretokenizers", [step]))
    return steps


def _build_char_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map the space and each Latin letter to its preprocessed form.

    Returns an empty dict if preprocessing splits a word of these letters or disagrees with the map.
    """

    def preprocess(text: str) -> list[str]:
        text = (
            text
            if tokenizer.normalizer is None
            else tokenizer.normalizer.normalize_str(text)
        )
        return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    char_map = {
        ord(letter): "".join(preprocess(letter)) for letter in " " + _LATIN_LETTERS
    }
    word = f" {_LATIN_LETTERS}{_LATIN_LETTERS[::-1]}"
    return char_map if preprocess(word) == [word.translate(char_map)] else {}


def iter_piece_batches(pieces: pa.Array) -> Iterator[list[str]]:
    for start in range(0, len(pieces), _PIECES_PER_CALL):
        yield pieces[start : start + _PIECES_PER_CALL].to_numpy(
            zero_copy_only=False
        ).tolist()
