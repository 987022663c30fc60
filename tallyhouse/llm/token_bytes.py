"""A common byte-oriented interface to byte-level tokenizers and SentencePiece models.

Both encoders expect texts with a leading space, so that the first word is tokenized like any other,
and both expose the bytes of each token id as ``spellings``.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.tokenizing import (
    ID_LIST_TYPE,
    BatchEncoder,
    TokenIds,
    split_texts,
    encode_distinct,
    iter_piece_batches,
)

# The character that SentencePiece uses to represent a space.
SPACE_MARK = "▁"

# Byte-level vocabularies map these bytes to themselves, and the rest, in order, to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = dict(
    enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)), start=0x100)
)


class ByteLevelEncoder(BatchEncoder):
    """Byte-level ``tokenizers`` encoder. Special tokens in the input are treated as plain text."""

    def __init__(self, definition: bytes):
        super().__init__(definition, plain_specials=True)
        vocab = self.tokenizer.get_vocab()
        token_bytes = [b""] * (1 + max(vocab.values()))
        for token, token_id in vocab.items():
            token_bytes[token_id] = token.translate(_CODEPOINT_TO_BYTE).encode(
                "latin-1", "replace"
            )
        for token_id, added_token in self.tokenizer.get_added_tokens_decoder().items():
            token_bytes[token_id] = added_token.content.encode()
        self.spellings = pa.array(token_bytes, pa.large_binary())


class SentencePieceEncoder:
    """A SentencePiece model, which adds the opening space itself."""

    def __init__(self, definition: bytes):
        self._model = model = SentencePieceProcessor(model_proto=definition)
        token_ids = range(model.get_piece_size())
        pieces = [
            model.id_to_piece(token_id).replace(SPACE_MARK, " ")
            for token_id in token_ids
        ]
        token_bytes = [
            bytes.fromhex(piece[3:5]) if model.is_byte(token_id) else piece.encode()
            for token_id, piece in enumerate(pieces)
        ]
        self.spellings = pa.array(token_bytes, pa.large_binary())
        # BPE merges have integer ranks. If no merge crosses a space, words encode independently.
        has_ranks = all(
            model.get_score(token_id).is_integer() for token_id in token_ids
        )
        self._by_word = has_ranks and not any(
            " " in piece.lstrip(" ") for piece in pieces
        )

    def encode(self, chunks: Sequence[pa.Array]) -> Iterator[TokenIds]:
        """Return the token ids for each chunk of texts."""
        split_chunks = [
            split_texts(
                chunk, _find_space_run_starts, np.full(len(chunk), not self._by_word)
            )
            for chunk in chunks
        ]
        return encode_distinct(split_chunks, self._encode_each)

    def _encode_each(self, pieces: pa.Array) -> pa.Array:
        encoded = [
            pa.array(
                self._model.encode([piece[1:] for piece in batch], num_threads=1),
                ID_LIST_TYPE,
            )
            for batch in iter_piece_batches(pieces)
        ]
        return pa.chunked_array(encoded, ID_LIST_TYPE).combine_chunks()


def load_byte_encoder(definition: bytes) -> ByteLevelEncoder | SentencePieceEncoder:
    """Build an encoder from the contents of a ``tokenizers`` JSON file or a SentencePiece model."""
    is_json = definition.startswith(b"{")
    return ByteLevelEncoder(definition) if is_json else SentencePieceEncoder(definition)


def _find_space_run_starts(data: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of spaces that follows a non-space byte."""
    is_space = data == ord(" ")
    return 1 + np.flatnonzero(is_space[1:] & ~is_space[:-1])
