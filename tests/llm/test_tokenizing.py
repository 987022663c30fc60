"""Test that per-word encoding matches the reference tokenizer's IDs for the full text."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from tallyhouse.llm.queries import EXPORT_VOCABULARY, PACKING_VOCABULARY
from tallyhouse.llm.tokenizing import BatchEncoder, resolve_vocabulary_path

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    ".",
    ",",
    "'s",
    "New",
    " York",
    " new york",
    "node",
    ".js",
    " MASK",
    "é",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|startoftext|>"]
TOKENIZER_MUTATIONS = {
    "none": lambda tokenizer: None,
    "added words": lambda tokenizer: tokenizer.add_tokens(["New York", "node.js"]),
    "added special": lambda tokenizer: tokenizer.add_special_tokens(
        ["MASK", "New York"]
    ),
    "opening space": lambda tokenizer: setattr(
        tokenizer, "pre_tokenizer", pre_tokenizers.ByteLevel(add_prefix_space=True)
    ),
}


@pytest.mark.parametrize("change", TOKENIZER_MUTATIONS)
@pytest.mark.parametrize("vocabulary", [EXPORT_VOCABULARY, PACKING_VOCABULARY])
def test_batch_encoder_matches_reference_tokenizer(vocabulary, change):
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(vocabulary)))
    rng = Random(0)
    TOKENIZER_MUTATIONS[change](tokenizer)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(9))) for _ in range(3000)
    ]

    [(ids, offsets)] = BatchEncoder(tokenizer.to_str().encode()).encode(
        [pa.array(texts)]
    )
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == expected
