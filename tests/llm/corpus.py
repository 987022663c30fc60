"""Small synthetic test corpora, including deliberate edge cases."""

import os
import re
from base64 import b64decode
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    " Two\x0bWORDS\x0c",
    "no break here\x1cor\x85there   but  here\n\n and here. ",
    "ÉCOLE İstanbul ΟΔΟΣ é ́ 東京 😀 it's 12,345.6 a.b, c\x00d",
    "a spelled <|endoftext|> and\n <|startoftext|>, <s> or <0x41>",
]
# Names that collide with the operators' temporary columns.
CONFLICTING_COLUMNS = (
    "row key band group words spans version locator place scores _salt a.b`c".split()
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: Random, word_count: int) -> str:
    syllables = ["an", "be", "ci", "dó", "en", "fu", "ga", "hi", "jo", "ka", "lü", "mo"]
    random_words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(word_count)
    )
    return "".join(
        word + rng.choice([*" " * 9, ", ", ".\n"]) for word in random_words
    ).strip()


def write_documents(
    folder: Path, rows: Iterable[Sequence], name: str = "part", files: int = 3
):
    """Write ``doc_id, text[, lang[, source]]`` rows round-robin to Parquet files in ``folder``."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row, strict=False)) for row in rows]
    folder.mkdir(parents=True, exist_ok=True)
    for file_index in range(files):
        table = pa.Table.from_pylist(records[file_index::files], DOCUMENT_SCHEMA)
        pq.write_table(table, folder / f"{name}-{file_index}.parquet")
    return str(folder)


def create_documents_df(
    spark: SparkSession, folder: Path, rows: Iterable[Sequence]
) -> DataFrame:
    """Write the rows to Parquet, read them back and add the ``CONFLICTING_COLUMNS``."""
    df = spark.read.parquet(write_documents(folder / "documents.parquet", rows))
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def preserves_conflicting_columns(rows: Sequence) -> bool:
    return bool(rows) and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


@cache
def _load_tokenizer(vocabulary: str, plain_specials: bool) -> Tokenizer:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    )
    tokenizer.encode_special_tokens = plain_specials
    return tokenizer


def encode_text(
    text: str | None, vocabulary: str, plain_specials: bool = False
) -> list[int]:
    return (
        _load_tokenizer(vocabulary, plain_specials)
        .encode(text or "", add_special_tokens=False)
        .ids
    )


@cache
def byte_level_spellings() -> dict[int, bytes]:
    """Map each token id in the byte-level vocabulary to its bytes, using the tiktoken ranks file."""
    lines = (
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        .read_bytes()
        .splitlines()
    )
    return {int(rank): b64decode(token) for token, rank in map(bytes.split, lines)}
