"""Pipeline that turns raw documents into packed training sequences.

Filters toxic documents, then removes exact and near duplicates. The remaining documents are
resampled to the target source weights and packed. Every stage takes ``(spark, docs, sf_dir)``,
where ``sf_dir`` is the corpus table directory, and all but the last preserve the input columns.

Every stage treats null text as empty, never truncates text, and returns an empty result for empty
input. Extra columns pass through the first four stages unchanged, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType

from tallyhouse.llm import queries
from tallyhouse.llm.columns import pack_input_columns
from tallyhouse.llm.exact_dedup import drop_exact_duplicates
from tallyhouse.llm.mixing import (
    compute_source_mix,
    explode_epochs,
    with_size_and_quality,
)
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.tables import read_table, stage_with_shuffle_cleanup
from tallyhouse.llm.toxicity import score_categories
from tallyhouse.sources.scratch import discard_staged, staging_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier chain trained on labelled data in ``sf_dir``.

    Blank texts are kept, and duplicate rows are either all kept or all dropped.
    """
    classifier_chain = queries.train_toxicity_chain(spark, sf_dir)
    scored_df = score_categories(
        docs.select(pack_input_columns(docs), "text"), classifier_chain
    )
    return scored_df.where(
        col("toxic_probability") <= queries.TOXICITY_THRESHOLD
    ).select("row.*")


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences and keeping the smallest id.

    Identical rows collapse to one. A null-id row is kept only if all its duplicates have null ids.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the smallest id in each cluster of SimHash fingerprints.

    Blank texts form one cluster. Each cluster keeps exactly one row, even with null or repeated ids.
    """
    simhash_params = {
        "shingle_words": queries.SHINGLE_WORDS,
        "distance": queries.BIT_DISTANCE,
    }
    return drop_near_duplicates(docs, **simhash_params)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, emitting each document zero or more times.

    Documents are weighted by a numeric ``quality`` column, or by an estimate from the text if there
    is none. A null source counts as a separate source, and duplicate rows are sampled independently.
    """
    numeric_columns = [
        field.name for field in docs.schema if isinstance(field.dataType, NumericType)
    ]
    quality = col("row.quality") if "quality" in numeric_columns else None
    sized_df = with_size_and_quality(
        docs.select(pack_input_columns(docs), "doc_id", "source", "text"), quality
    )
    mixed_df = compute_source_mix(
        sized_df, queries.SOURCE_WEIGHTS, max_epochs=queries.MAX_EPOCHS
    )
    return explode_epochs(mixed_df).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mixed documents, returning one row per chunk with its sequence and offset.

    Copies of a repeated row are numbered by ``epoch`` and placed in different sequences.
    """
    return queries.pack_mixed_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage_fn) in enumerate(STAGES):
        with staging_scope():
            staged_df = stage_with_shuffle_cleanup(
                stage_fn(spark, docs, sf_dir), result=True
            )
        if stage_index:
            discard_staged(docs)
        docs = staged_df
    return docs
