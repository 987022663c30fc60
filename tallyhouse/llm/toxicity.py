"""Toxicity scoring with a chain of linear classifiers.

Categories are predicted in sequence, and each model also takes the probabilities of the earlier
ones as input (Read et al., "Classifier chains for multi-label classification", 2011). Training uses
out-of-fold probabilities, so later models learn how reliable they are on unseen text.

The features are hashed words and word prefixes, which capture inflected forms in any language.
Each is counted over the full text, normalized by the square root of the text length, and scaled by
its log-count ratio between positive and negative examples (Wang and Manning, 2012).
"""

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    log,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    Batches,
    dot,
    hash_texts,
    rebatch_by_size,
    counts_to_offsets,
    split_words,
)
from tallyhouse.llm.columns import (
    pack_input_columns,
    doc_id,
    null_to_empty,
    with_results,
)
from tallyhouse.llm.linear import Sparse, fit_logistic, sigmoid
from tallyhouse.llm.tables import use_small_batches
from tallyhouse.operators.frames import create_local_dataframe
from tallyhouse.sources.scratch import stage, staging_scope

NUM_FEATURES = 1 << 22
PREFIX_LENGTHS = (4, 5, 7)
MAX_TRAINING_ROWS = 20_000
NUM_FOLDS = 3
L2_PENALTY = 0.05
# Feature selection thresholds: minimum positive examples, minimum positive-to-negative rate ratio.
LEAST_EXAMPLES, LEAST_RATIO = 3, 4.0

# Added to the word count so that a single word cannot dominate the score of a very short text.
_LENGTH_PRIOR = 30
_OVERSAMPLING = 4
_NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
_CHAIN_SCHEMA = "categories array<string>, features array<int>, weights array<double>, links array<double>"


class ClassifierChain(NamedTuple):
    """A trained classifier chain, with one column of ``weights`` and ``links`` per category.

    ``weights`` has one row per entry in the sorted ``features``. The first row of ``links`` holds
    the intercepts; each further row holds the coefficients of one category's probability in the
    later models.
    """

    categories: tuple[str, ...]
    features: np.ndarray
    weights: np.ndarray
    links: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a (texts, categories) probability matrix. Texts without words score zero."""
        words = split_words(texts)
        lengths = np.diff(words.offsets)
        text_indices = np.repeat(np.arange(len(texts)), lengths)
        feature_indices = _build_feature_index(self.features)[
            _hash_word_features(words.vocabulary)
        ]
        inputs = np.zeros((len(texts), len(self.links)))
        inputs[:, 0] = 1
        for i, weights in enumerate(self.weights.T):
            word_scores = np.append(weights, 0)[feature_indices].sum(axis=0)
            scores = np.bincount(
                text_indices, word_scores[words.codes], len(texts)
            ) * _length_normalization(lengths)
            inputs[:, i + 1] = sigmoid(scores + dot(inputs, self.links[:, i]))
        return inputs[:, 1:] * (lengths > 0)[:, None]


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    *,
    training_rows: int = MAX_TRAINING_ROWS,
    folds: int = NUM_FOLDS,
) -> ClassifierChain:
    """Fit a chain to ``labels``, which has ``doc_id`` and a 0/1 column for each category, in order.

    At most ``training_rows`` labelled documents are sampled by a hash of their id, and only the
    counts of the selected features are collected to the driver. Identical texts are deduplicated
    to prevent leakage between folds. Duplicate or conflicting labels resolve to their maximum. A
    null label excludes the row for that category, and a category without positive examples is
    never predicted.
    """
    if folds < 2:
        raise ValueError("Out-of-fold predictions need at least 2 folds.")
    with staging_scope(), use_small_batches(docs.sparkSession):
        examples = stage(
            _sample_training_examples(docs, labels, categories, training_rows, folds)
        )
        features, scales = _compute_log_count_ratios(examples, len(categories), folds)
        features_bc = docs.sparkSession.sparkContext.broadcast(features)
        selected_df = examples.mapInArrow(
            partial(_select_features, features=features_bc), examples.schema
        )
        sample = selected_df.toArrow().sort_by("example").combine_chunks()

    columns, values = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("features", "values")
    )
    rows = np.repeat(
        np.arange(len(sample)), pc.list_value_length(sample["features"]).to_numpy()
    )
    counts = Sparse(rows, columns, values, (len(sample), len(features)))
    label_matrix = (
        pc.list_flatten(sample["labels"]).to_numpy().reshape(-1, len(categories))
    )
    weights, links = fit_chain(counts, label_matrix, sample["fold"].to_numpy(), scales)
    return ClassifierChain(tuple(categories), features, weights, links)


def fit_chain(
    counts: Sparse, labels: np.ndarray, fold_ids: np.ndarray, scales: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a chain and return its ``weights`` and ``links``. A label of -1 means missing.

    ``scales[category][k]`` scales the features for the model that holds out fold k. The last
    entry holds out no fold and is used for the final model.
    """
    num_categories = labels.shape[1]
    weights = np.zeros((counts.shape[1], num_categories))
    links = np.zeros((num_categories + 1, num_categories))
    chain_inputs = np.ones((len(labels), 1))
    for i, targets in enumerate(labels.T):
        out_of_fold = np.zeros(len(labels))
        for held_out, scale in enumerate(scales[i]):
            train_mask = (targets >= 0) & (fold_ids != held_out)
            if not (targets[train_mask] == 1).any():
                feature_coefs = np.zeros(len(scale))
                link_coefs = np.append(-np.inf, np.zeros(i))
            else:
                inputs = counts.scaled(train_mask, scale)
                feature_coefs, link_coefs = fit_logistic(
                    inputs, chain_inputs, targets == 1, train_mask, L2_PENALTY
                )
            predicted = sigmoid(
                counts.times(feature_coefs * scale) + dot(chain_inputs, link_coefs)
            )
            out_of_fold = np.where(fold_ids == held_out, predicted, out_of_fold)
        weights[:, i], links[: i + 1, i] = feature_coefs * scale, link_coefs
        chain_inputs = np.column_stack([chain_inputs, out_of_fold])
    return weights, links


def score_categories(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add ``<category>_probability`` for each category, scoring full texts without a shuffle.

    Each row is scored independently. Null or blank text has probability 0, and empty input gives
    empty output. Input columns are preserved unless their names collide with an output column.
    """
    chain_bc = docs.sparkSession.sparkContext.broadcast(tuple(chain))

    @arrow_udf("array<double>")
    def probabilities(texts: pa.Array) -> pa.Array:
        model = ClassifierChain(*chain_bc.value)
        chunks = rebatch_by_size([pa.record_batch({"text": texts})])
        scores = np.vstack([model.probabilities(chunk["text"]) for chunk in chunks])
        return _to_list_array(
            scores.ravel(), np.full(len(scores), len(model.categories))
        )

    output_cols = [f"{category}_probability" for category in chain.categories]
    scores = probabilities(make_valid_utf8("text")).alias("scores")
    scored_df = docs.select(
        pack_input_columns(docs, map(str.lower, output_cols)), scores
    )
    return with_results(
        scored_df, *[col("scores")[i].alias(name) for i, name in enumerate(output_cols)]
    )


def write_chain(spark: SparkSession, chain: ClassifierChain, folder: str) -> None:
    """Save a chain as one Parquet row in a new folder, to score later batches consistently."""
    row = [list(chain.categories), *(values.ravel().tolist() for values in chain[1:])]
    create_local_dataframe(spark, [row], _CHAIN_SCHEMA).write.parquet(folder)


def read_chain(spark: SparkSession, folder: str) -> ClassifierChain:
    """Load a chain saved by ``write_chain``. It reproduces the original probabilities exactly."""
    categories, features, *matrices = (
        spark.read.schema(_CHAIN_SCHEMA).parquet(folder).first()
    )
    weights, links = (np.reshape(values, (-1, len(categories))) for values in matrices)
    return ClassifierChain(
        tuple(categories), np.array(features, np.int32), weights, links
    )


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int,
    folds: int,
) -> DataFrame:
    """Sample distinct texts and return their ``fold``, ``labels``, ``features`` and ``values``."""
    label_cols = [f"label_{i}" for i in range(len(categories))]
    binary_labels = [(col(name).cast("int") > 0).cast("int") for name in categories]
    max_labels = [F.max(name).alias(name) for name in label_cols]
    labels_df = (
        labels.select(doc_id(), *binary_labels)
        .toDF("doc_id", *label_cols)
        .dropna("all", subset=label_cols)
    )
    # Downsample first so that the sort stays small regardless of the number of labels.
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    labels_df = labels_df.where(
        sample_key * labels_df.count() <= _OVERSAMPLING * max_rows
    )
    labels_df = stage(
        labels_df.groupBy("doc_id").agg(*max_labels).orderBy(sample_key).limit(max_rows)
    )

    texts_df = docs.select(
        doc_id(), make_valid_utf8(null_to_empty("text")).alias("text")
    )
    # Keep one text per id so that duplicate ids cannot push the sample over its limit.
    texts_df = texts_df.join(broadcast(labels_df), "doc_id").groupBy(
        "doc_id", *label_cols
    )
    texts_df = (
        texts_df.agg(F.min("text").alias("text")).groupBy("text").agg(*max_labels)
    )
    return texts_df.select(
        xxhash64("text").alias("example"),
        pmod(xxhash64("text"), folds).alias("fold"),
        array([coalesce(name, lit(-1)) for name in label_cols]).alias("labels"),
        "text",
    ).mapInArrow(
        _count_features,
        "example long, fold long, labels array<int>, features array<int>, values array<float>",
    )


def _compute_log_count_ratios(
    examples: DataFrame, num_categories: int, folds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features any model selects, with log ratios by category and held-out fold."""
    models = [
        (category, fold)
        for category in range(num_categories)
        for fold in range(folds + 1)
    ]
    count_exprs = {
        (category, fold, label): count_if(
            (col("labels")[category] == label) & (col("fold") != fold)
        )
        for category, fold in models
        for label in (0, 1)
    }
    totals = dict(zip(count_exprs, examples.agg(*count_exprs.values()).first()))

    def build_stats(model_id: int, category: int, fold: int):
        negative_rate, positive_rate = (
            (count_exprs[category, fold, label] + 0.5)
            / (totals[category, fold, label] + 1)
            for label in (0, 1)
        )
        return struct(
            lit(model_id).alias("model"),
            count_exprs[category, fold, 1].alias("examples"),
            log(positive_rate / negative_rate).alias("scale"),
        )

    selected = (
        examples.select("fold", "labels", explode("features").alias("feature"))
        .groupBy("feature")
        .agg(
            array(
                [build_stats(model_id, *model) for model_id, model in enumerate(models)]
            ).alias("all")
        )
        .select("feature", inline("all"))
        .where(
            (col("examples") >= LEAST_EXAMPLES)
            & (col("scale") >= math.log(LEAST_RATIO))
        )
        .toArrow()
    )
    features, feature_indices = np.unique(
        selected["feature"].to_numpy(), return_inverse=True
    )
    scales = np.zeros((len(models), len(features)))
    scales[selected["model"].to_numpy(), feature_indices] = selected["scale"].to_numpy()
    return features, scales.reshape(num_categories, folds + 1, len(features))


def _hash_word_features(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word and its prefixes into feature ids, returning one column per word."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(vocabulary), _NON_ALPHANUMERIC_PATTERN, ""
    )
    forms = [
        normalized,
        *(pc.utf8_slice_codeunits(normalized, 0, size) for size in PREFIX_LENGTHS),
    ]
    features = np.empty((len(forms), len(vocabulary)), np.int32)
    for i, form in enumerate(forms):
        encoded = form.dictionary_encode()
        features[i] = ((hash_texts(encoded.dictionary) + i) % NUM_FEATURES)[
            encoded.indices
        ]
    return features


def _length_normalization(lengths: np.ndarray) -> np.ndarray:
    return 1 / np.sqrt(lengths + _LENGTH_PRIOR)


def _build_feature_index(features: np.ndarray) -> np.ndarray:
    """Build a lookup array from feature id to its index in ``features``, or -1 if absent."""
    feature_index = np.full(NUM_FEATURES, -1, np.int32)
    feature_index[features] = np.arange(len(features))
    return feature_index


def _to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(sizes), pa.int32()), values
    )


def _count_features(batches: Batches) -> Batches:
    for chunk in rebatch_by_size(batches, 2 << 20):
        words = split_words(chunk["text"])
        lengths = np.diff(words.offsets)
        text_indices = np.repeat(np.arange(len(chunk)), lengths)
        pair_keys = (
            text_indices * NUM_FEATURES
            + _hash_word_features(words.vocabulary)[:, words.codes]
        )
        unique_keys, counts = np.unique(pair_keys, return_counts=True)
        rows, features = np.divmod(unique_keys, NUM_FEATURES)
        yield _with_features(
            chunk, rows, features, counts * _length_normalization(lengths)[rows]
        )


def _select_features(batches: Batches, features: Broadcast) -> Batches:
    """Keep only the given features and remap each id to its index in ``features``."""
    feature_index = _build_feature_index(features.value)
    for batch in batches:
        rows = np.repeat(np.arange(len(batch)), batch["features"].value_lengths())
        indices = feature_index[batch["features"].flatten()]
        is_selected = indices >= 0
        values = batch["values"].flatten().to_numpy()
        yield _with_features(
            batch, rows[is_selected], indices[is_selected], values[is_selected]
        )


def _with_features(
    batch: pa.RecordBatch, rows: np.ndarray, features: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    sizes = np.bincount(rows, minlength=len(batch))
    return (
        batch.select(["example", "fold", "labels"])
        .append_column("features", _to_list_array(features.astype(np.int32), sizes))
        .append_column("values", _to_list_array(values.astype(np.float32), sizes))
    )
