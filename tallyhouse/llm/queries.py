"""Jobs that run each corpus operator with production settings on the full tables in a folder.

Each job returns one narrow row per document, piece or group. Texts and token ids are replaced with
digests so that two runs are cheap to compare.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    format_string,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.alignment import align_tokens, format_alignment_groups
from tallyhouse.llm.columns import null_to_empty
from tallyhouse.llm.exact_dedup import deduplicate_incrementally
from tallyhouse.llm.harmonic import split_harmonic_pieces, pack_by_class
from tallyhouse.llm.link_counts import count_id_pairs, score_links
from tallyhouse.llm.mixing import compute_source_mix, with_size_and_quality
from tallyhouse.llm.packing import split_into_pieces, pack_pieces, with_epochs
from tallyhouse.llm.periodic_runs import find_periodic_runs, most_repeated_run
from tallyhouse.llm.search import search_top_k
from tallyhouse.llm.sharding import assign_shards
from tallyhouse.llm.simhash import group_near_duplicates
from tallyhouse.llm.substrings import remove_repeated_spans
from tallyhouse.llm.tables import read_table, stage_compressed, table_path
from tallyhouse.llm.token_counts import TokenLedger
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.toxicity import ClassifierChain, score_categories, train_chain
from tallyhouse.sources.scratch import new_folder_path, stage

MIN_REPEATED_WORDS = 13
NEIGHBOURS, QUERY_EVERY, QUANTISATION = 5, 50, 256
SOURCE_WEIGHTS, MAX_EPOCHS = (1, 2, 3), 3
TOXICITY_THRESHOLD = 0.5
SHARDS, ROW_OVERHEAD_BYTES = 40, 16
SHINGLE_WORDS, BIT_DISTANCE = 3, 2
PACKING_VOCABULARY = "word_bpe_49k.json"
EXPORT_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that appear in earlier documents and report words removed per document."""
    deduped_df = remove_repeated_spans(
        read_table(spark, folder, "documents"), min_words=MIN_REPEATED_WORDS
    )
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)


def exact_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 neighbours by quantised inner product for every 50th embedding."""
    embeddings_df = read_table(spark, folder, "embeddings")
    queries_df = embeddings_df.where(col("vec_id") % QUERY_EVERY == 0)
    return search_top_k(queries_df, embeddings_df, NEIGHBOURS, scale=QUANTISATION)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many words each document contributes to a mix the same size as the corpus."""
    docs = with_size_and_quality(read_table(spark, folder, "documents"))
    sized_df = stage(docs.select("doc_id", "source", "size", "quality"))
    mixed_df = compute_source_mix(sized_df, SOURCE_WEIGHTS, max_epochs=MAX_EPOCHS)
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def train_toxicity_chain(spark: SparkSession, folder: str) -> ClassifierChain:
    """Train a classifier chain on the ``labels`` table to predict spam, then toxicity."""
    labels_df = read_table(spark, folder, "labels").selectExpr(
        "doc_id", "1 - quality spam", "toxic"
    )
    return train_chain(
        read_table(spark, folder, "documents"), labels_df, ["spam", "toxic"]
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's category probabilities and whether it is flagged as toxic."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored_df = score_categories(docs, train_toxicity_chain(spark, folder)).drop("text")
    return scored_df.withColumn("toxic", col("toxic_probability") > TOXICITY_THRESHOLD)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 40 shards of near-equal byte size, co-locating identical texts."""
    text = null_to_empty("text")
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text.cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        xxhash64(text).alias("group"),
    )
    sharded_df = assign_shards(docs, SHARDS, size=col("size"), group=col("group"))
    return sharded_df.drop("group").withColumn("grown_shard", lit(None).cast("int"))


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id of the row retained from it."""
    groups_df = deduplicate_incrementally(spark, table_path(folder, "documents"))
    digest = lower(F.hex("digest")).alias("text_sha256")
    return groups_df.select("doc_id", "keep_id", "group_size", "kept", digest)


def _split_with_checksums(docs: DataFrame) -> DataFrame:
    return (
        split_into_pieces(docs, PACKING_VOCABULARY)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the corpus into 2,048-token sequences, using linear grouping to minimise their count."""
    return pack_pieces(_split_with_checksums(read_table(spark, folder, "documents")))


def pack_mixed_documents(mixed_df: DataFrame) -> DataFrame:
    """Pack a mix into training sequences and return each piece's placement per epoch."""
    packed_df = pack_pieces(
        with_epochs(_split_with_checksums(mixed_df)), apart_by="epoch"
    )
    return packed_df.select(*packed_df.drop("epoch").columns, "epoch")


def simhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = read_table(spark, folder, "documents")
    groups_df = group_near_duplicates(
        docs, shingle_words=SHINGLE_WORDS, distance=BIT_DISTANCE
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups_df.select("doc_id", fingerprint_hex, "component_id")


def token_export(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the corpus to token files, then read them back and return one row per document."""
    target = target or new_folder_path(spark, "tokens")
    write_token_files(read_table(spark, folder, "documents"), target, EXPORT_VOCABULARY)
    return (
        read_token_files(spark, target)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def token_totals(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Sync the token ledger at ``target`` with the documents and return its totals.

    Inserts, updates and deletes since the last batch are committed as signed deltas. Each corpus
    snapshot needs a unique ``batch`` name; reusing a committed name is a no-op.
    """
    if target and not batch:
        raise ValueError("A ledger that lasts needs a name for each batch.")
    ledger = TokenLedger(spark, target)
    docs = read_table(spark, folder, "documents")
    ledger.commit_documents(batch or "initial", docs, EXPORT_VOCABULARY)
    return ledger.totals()


def build_periodic_run_report(docs: DataFrame) -> DataFrame:
    """Summarise each document's periodic runs, most repeated run and collapsed text."""
    runs_df = find_periodic_runs(docs.select("doc_id", "text"))
    run_lines = transform(
        "runs",
        lambda run: format_string("%d,%d,%d\n", run.start, run.length, run.period),
    )
    return runs_df.withColumn("strongest", most_repeated_run(col("runs"))).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        sha2(array_join(run_lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and score links by frequency."""
    docs = read_table(spark, folder, "documents")
    aligned_df = stage_compressed(
        align_tokens(docs, EXPORT_VOCABULARY, PIECE_VOCABULARY)
    )
    digest = when(col("n_groups") > 0, sha2(format_alignment_groups(), 256)).otherwise(
        ""
    )
    scored_df = score_links(
        aligned_df.withColumn("groups_sha256", digest), count_id_pairs(aligned_df)
    )
    count_columns = "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"
    return scored_df.select("doc_id", *count_columns, "groups_sha256")


def harmonic_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Split the corpus into pieces and pack them by size class into 1,024-token sequences."""
    pieces_df = split_harmonic_pieces(
        read_table(spark, folder, "documents"), EXPORT_VOCABULARY
    )
    digest = crc32("ids").alias("ids_crc32")
    return pack_by_class(
        pieces_df.select("doc_id", "start", "length", digest, "doc_tokens")
    )
