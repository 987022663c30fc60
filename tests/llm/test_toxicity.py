"""Test the toxicity classifier chain's accuracy on held-out texts."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyhouse.llm.linear import Sparse
from tallyhouse.llm.tables import read_table
from tallyhouse.llm.toxicity import (
    ClassifierChain,
    fit_chain,
    read_chain,
    score_categories,
    train_chain,
    write_chain,
)
from tallyhouse.operators.frames import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    preserves_conflicting_columns,
    generate_text,
)

# Harmless synthetic stems used in place of each category's toxic vocabulary.
CATEGORY_STEMS = {"insult": "zorbl", "threat": "kwazz"}


def make_toxic_text(rng: Random, size: int, *categories: str) -> str:
    toxic_words = [
        CATEGORY_STEMS[category] + generate_text(rng, 1)
        for category in categories
        for _ in range(2 + size // 50)
    ]
    return " ".join([generate_text(rng, size), *toxic_words])


def test_classifies_held_out_and_edge_case_texts_in_every_category(spark, tmp_path):
    rng = Random(0)
    label_sets = rng.choices([(), ("insult",), ("insult", "threat")], [6, 2, 1], k=600)
    texts = [
        make_toxic_text(rng, rng.randint(20, 200), *label_set)
        for label_set in label_sets
    ]
    texts += [
        make_toxic_text(rng, 50_000),
        make_toxic_text(rng, 50_000, "insult").upper(),
        *EDGE_CASE_TEXTS,
    ]
    label_sets += [(), ("insult",), *[()] * len(EDGE_CASE_TEXTS)]
    docs_df = create_documents_df(
        spark, tmp_path, [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    )
    label_rows = [
        (n, int("insult" in labels), int("threat" in labels), None)
        for n, labels in enumerate(label_sets[:400])
    ]
    label_rows += [
        label_rows[0],
        (1, None, None, None),
        (None, 1, 1, None),
        (10**9, 1, 1, 1),
    ]
    labels_df = create_local_dataframe(
        spark, label_rows, "doc_id long, insult int, threat int, unseen int"
    )

    chain = train_chain(
        docs_df, labels_df, ["insult", "unseen", "threat"], training_rows=350
    )
    scored_rows = score_categories(docs_df, chain).collect()

    assert len(scored_rows) == len(texts) + 2 and preserves_conflicting_columns(
        scored_rows
    )
    for row in scored_rows:
        predicted = tuple(
            name for name in chain.categories if row[f"{name}_probability"] > 0.5
        )
        assert predicted == label_sets[row.doc_id or 0]
    assert {
        row.insult_probability for row in scored_rows if not (row.text or "").strip()
    } == {0}


def test_chain_weights_reflect_out_of_fold_accuracy():
    rows = np.arange(600)
    labels = np.random.default_rng(0).integers(0, 2, 600)

    def fit_link_weight(columns: np.ndarray, values: np.ndarray) -> float:
        """Return the first category's weight in a second model with the same labels and no features."""
        scales = np.stack([np.ones((4, 600)), np.zeros((4, 600))])
        counts = Sparse(rows, columns, values, (600, 600))
        return fit_chain(counts, np.column_stack([labels, labels]), rows % 3, scales)[
            1
        ][1, 1]

    predictive_weight = fit_link_weight(rows * 0, labels * 1.0)
    overfit_weight = fit_link_weight(rows, np.ones(600))
    assert predictive_weight > 5 and overfit_weight < 1


def test_precision_and_recall_on_held_out_documents(spark, data_dir):
    docs_df, labels_df = (
        read_table(spark, data_dir / "sf0.1", name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 4 == 0
    chain = train_chain(docs_df, labels_df.where(~is_held_out), ["toxic"])
    scored_df = score_categories(
        docs_df.join(labels_df.where(is_held_out), "doc_id"), chain
    )
    rows = scored_df.select("toxic", col("toxic_probability") > 0.5).collect()

    true_positives = rows.count((1, True))
    assert true_positives / (true_positives + rows.count((1, False))) > 0.9
    assert true_positives / (true_positives + rows.count((0, True))) > 0.9


@pytest.mark.parametrize("features", [0, 5])
def test_chain_write_read_round_trip(spark, tmp_path, features):
    weights = np.random.default_rng(0).normal(size=(features, 2))
    link_weights = np.array([[-np.inf, 0.1], [0, 1 / 3], [0, 0]])
    chain = ClassifierChain(
        ("insult", "threat"), np.arange(features, dtype=np.int32), weights, link_weights
    )
    write_chain(spark, chain, str(tmp_path / "chain"))
    assert all(map(np.array_equal, read_chain(spark, str(tmp_path / "chain")), chain))
