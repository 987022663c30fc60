"""Column expressions shared by the corpus operators."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches any whitespace run except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space. Null is treated as an empty string."""
    return regexp_replace(null_to_empty(text), _IRREGULAR_WHITESPACE_PATTERN, " ")


def extract_words(text: Column | str) -> Column:
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return size(extract_words(text)).cast("long")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def pack_input_columns(rows: DataFrame, excluded_columns: Iterable[str] = ()) -> Column:
    """Pack the input columns into a ``row`` struct to avoid name collisions with temporary columns.

    ``excluded_columns``, which the result will replace, are omitted. ``with_results`` unpacks the
    rest.
    """
    excluded_columns = set(excluded_columns)
    escaped_names = [
        name.replace("`", "``")
        for name in rows.columns
        if name.lower() not in excluded_columns
    ]
    return struct(*[f"`{name}`" for name in escaped_names]).alias("row")


def with_results(rows: DataFrame, *results: Column | str) -> DataFrame:
    """Unpack the ``row`` struct and append ``results``, which are evaluated before unpacking."""
    results_df = rows.select("row", *results)
    return results_df.select("row.*", *results_df.columns[1:])
