"""Jobs that apply a corpus operator to a stored table and write the output to ``target``.

Filtering jobs preserve the input schema, so they can be chained. The target must not already
exist, except for the token ledger.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_max, col, octet_length, when

from tallyhouse.llm import harmonic, queries
from tallyhouse.llm.alignment import align_tokens
from tallyhouse.llm.columns import pack_input_columns, null_to_empty
from tallyhouse.llm.exact_dedup import drop_exact_duplicates
from tallyhouse.llm.link_counts import count_id_pairs
from tallyhouse.llm.mixing import (
    Weights,
    compute_source_mix,
    explode_epochs,
    with_size_and_quality,
)
from tallyhouse.llm.packing import (
    CAPACITY,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from tallyhouse.llm.periodic_runs import MIN_REPEATS, MIN_WORDS, find_periodic_runs
from tallyhouse.llm.search import search_top_k
from tallyhouse.llm.sharding import assign_shards, write_shards
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.substrings import remove_repeated_spans
from tallyhouse.llm.tables import use_small_batches
from tallyhouse.llm.token_counts import TokenLedger
from tallyhouse.llm.token_files import write_token_files
from tallyhouse.llm.toxicity import (
    MAX_TRAINING_ROWS,
    read_chain,
    score_categories,
    train_chain,
    write_chain,
)


def train_toxicity(
    docs: DataFrame,
    target: str,
    *,
    labels: str,
    categories: Sequence[str],
    training_rows: int = MAX_TRAINING_ROWS,
) -> None:
    """Train a classifier chain on the labelled documents and save it."""
    spark = docs.sparkSession
    chain = train_chain(
        docs, spark.read.parquet(labels), categories, training_rows=training_rows
    )
    write_chain(spark, chain, target)


def remove_toxic(
    docs: DataFrame,
    target: str,
    *,
    chain: str,
    categories: Sequence[str],
    above: float = queries.TOXICITY_THRESHOLD,
) -> None:
    """Keep documents that a saved classifier chain scores at most ``above`` in every category."""
    model = read_chain(docs.sparkSession, chain)
    scored = score_categories(docs.select(pack_input_columns(docs), "text"), model)
    max_probability = array_max(
        array([f"{category}_probability" for category in categories])
    )
    scored.where(max_probability <= above).select("row.*").write.parquet(target)


def remove_exact_copies(docs: DataFrame, target: str) -> None:
    """Deduplicate on whitespace-normalized text, keeping the document with the smallest id."""
    drop_exact_duplicates(docs).write.parquet(target)


def remove_near_copies(
    docs: DataFrame,
    target: str,
    *,
    shingle_words: int = queries.SHINGLE_WORDS,
    distance: int = queries.BIT_DISTANCE,
) -> None:
    """Drop SimHash near-duplicates, keeping the document with the smallest id in each cluster."""
    drop_near_duplicates(
        docs, shingle_words=shingle_words, distance=distance
    ).write.parquet(target)


def cut_repeated_passages(
    docs: DataFrame, target: str, *, min_words: int = queries.MIN_REPEATED_WORDS
) -> None:
    """Remove passages that already appear in an earlier document.

    Modified texts are whitespace-normalized and may become empty. Other texts are unchanged.
    """
    deduplicated = remove_repeated_spans(
        docs.select(pack_input_columns(docs), "doc_id", "text"), min_words=min_words
    )
    text = when(col("n_removed") > 0, col("kept_text")).otherwise(col("text"))
    rewritten = deduplicated.withColumn("row", col("row").withField("text", text))
    rewritten.select("row.*").write.parquet(target)


def collapse_runs(
    docs: DataFrame,
    target: str,
    *,
    min_words: int = MIN_WORDS,
    min_repeats: int = MIN_REPEATS,
) -> None:
    """Collapse each periodic run of words to its first period.

    Modified texts are whitespace-normalized. Other texts are unchanged.
    """
    texts = docs.select(pack_input_columns(docs), "text")
    with_runs = find_periodic_runs(texts, min_words=min_words, min_repeats=min_repeats)
    text = when(col("n_dropped") > 0, col("collapsed_text")).otherwise(col("text"))
    rewritten = with_runs.withColumn("row", col("row").withField("text", text))
    rewritten.select("row.*").write.parquet(target)


def mix(
    docs: DataFrame,
    target: str,
    *,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = queries.MAX_EPOCHS,
    seed: int = 0,
    quality: str | None = None,
) -> None:
    """Write each document as many times as it is sampled in the weighted source mix."""
    quality_col = col("row")[quality] if quality else None
    sized = with_size_and_quality(
        docs.select(pack_input_columns(docs), "doc_id", "source", "text"), quality_col
    )
    mixed = compute_source_mix(
        sized, weights, share=share, max_epochs=max_epochs, seed=seed
    )
    explode_epochs(mixed).select("row.*").write.parquet(target)


def pack(
    docs: DataFrame,
    target: str,
    *,
    vocabulary: str,
    capacity: int = CAPACITY,
    end_id: int = 0,
) -> None:
    """Write packed training sequences, with the source document and length of each piece."""
    pieces = split_into_pieces(docs, vocabulary, capacity=capacity, end_id=end_id)
    assemble_sequences(pack_pieces(pieces, capacity=capacity)).write.parquet(target)


def pack_by_class(
    docs: DataFrame,
    target: str,
    *,
    vocabulary: str,
    capacity: int = harmonic.CAPACITY,
    end_id: int = 0,
) -> None:
    """Write training sequences using harmonic packing, which splits documents to reduce padding."""
    pieces = harmonic.split_harmonic_pieces(
        docs, vocabulary, capacity=capacity, end_id=end_id
    )
    assemble_sequences(harmonic.pack_by_class(pieces, capacity=capacity)).write.parquet(
        target
    )


def align(
    docs: DataFrame, target: str, *, vocabulary: str, other_vocabulary: str
) -> None:
    """Write each text's token alignment between two tokenizers, and link counts per id pair."""
    align_tokens(docs, vocabulary, other_vocabulary).write.parquet(f"{target}/texts")
    with use_small_batches(docs.sparkSession):
        aligned = docs.sparkSession.read.parquet(f"{target}/texts")
        count_id_pairs(aligned).write.parquet(f"{target}/id_pairs")


def shard(docs: DataFrame, target: str, *, shards: int, together: str = "text") -> None:
    """Write shards of roughly equal byte size, colocating rows with the same ``together`` value."""
    row_bytes = (
        octet_length(null_to_empty("text")).cast("long") + queries.ROW_OVERHEAD_BYTES
    )
    write_shards(
        assign_shards(docs, shards, size=row_bytes, group=col(together)), target
    )


def export_tokens(
    docs: DataFrame, target: str, *, vocabulary: str, end_id: int = 0
) -> None:
    """Write the token ids as Simple-8b files, with their manifest."""
    write_token_files(docs, target, vocabulary, end_id=end_id)


def update_ledger(docs: DataFrame, target: str, *, vocabulary: str, batch: str) -> None:
    """Sync a token ledger with the documents, unless this batch has already been committed."""
    TokenLedger(docs.sparkSession, target).commit_documents(batch, docs, vocabulary)


def search(
    vectors: DataFrame,
    target: str,
    *,
    query_vectors: str,
    k: int = queries.NEIGHBOURS,
    metric: str = "inner_product",
) -> None:
    """Write each query's exact top-k matches among the source embeddings."""
    query_df = vectors.sparkSession.read.parquet(query_vectors)
    search_top_k(query_df, vectors, k, metric=metric).write.parquet(target)


JOBS = (
    train_toxicity,
    remove_toxic,
    remove_exact_copies,
    remove_near_copies,
    cut_repeated_passages,
    collapse_runs,
    mix,
    pack,
    pack_by_class,
    align,
    shard,
    export_tokens,
    update_ledger,
    search,
)
