"""Test token counting and incremental totals under inserts, updates and deletes."""

from collections import Counter
from random import Random

import pyarrow.parquet as pq

from tallyhouse.llm import token_counts
from tallyhouse.llm.queries import EXPORT_VOCABULARY
from tallyhouse.llm.token_counts import TokenLedger, count_tokens
from tallyhouse.operators.frames import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    encode_text,
)
from tests.support import executed_plans, stopping_at, values

TOKEN_COUNTS_SCHEMA = (
    "doc_id long, source string, lang string, tokenizer_version string, n_tokens long"
)


def totals(ledger: TokenLedger) -> dict:
    return {row[:3]: row[3:] for row in ledger.totals().collect()}


def test_counts_tokens_without_truncation(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, generate_text(Random(0), 60_000)]
    rows = [(n, text, "en", None) for n, text in enumerate(texts)]
    rows += [(None, "a b", None, "web")] * 2
    actual = count_tokens(
        create_documents_df(spark, tmp_path, rows), EXPORT_VOCABULARY
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (
            doc_id,
            source,
            lang,
            len(encode_text(text, EXPORT_VOCABULARY)),
            "byte_bpe_50k",
        )
        for doc_id, text, lang, source in rows
    )


def test_totals_apply_deltas_and_skip_committed_batches(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    initial_rows = [
        (1, "web", "en", "v1", 10),
        (1, "web", "en", "v2", 8),
        (2, "web", "en", "v1", 20),
    ]
    initial_rows += [(3, None, None, "v1", 5)] * 2 + [(None, "web", "en", "v1", None)]
    assert ledger.commit(
        "first", create_local_dataframe(spark, initial_rows, TOKEN_COUNTS_SCHEMA)
    )
    assert totals(ledger) == {
        ("web", "en", "v1"): (3, 30),
        ("web", "en", "v2"): (1, 8),
        (None, None, "v1"): (2, 10),
    }

    upsert_rows = [
        (2, "web", "de", "v1", 25),
        (3, None, None, "v2", 4),
        (None, "web", "en", "v1", 1),
    ]
    deletes_df = create_local_dataframe(
        spark, [(1,), (1,), (3,), (99,), (None,)], "doc_id long"
    )
    assert ledger.commit(
        "second",
        create_local_dataframe(spark, upsert_rows, TOKEN_COUNTS_SCHEMA),
        deletes_df,
    )
    assert not TokenLedger(spark, str(tmp_path)).commit(
        "first", create_local_dataframe(spark, initial_rows, TOKEN_COUNTS_SCHEMA)
    )
    assert totals(ledger) == {
        ("web", "en", "v1"): (2, 1),
        ("web", "de", "v1"): (1, 25),
        (None, None, "v2"): (1, 4),
    }


def test_retry_after_crash_before_totals_write_counts_exactly_once(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    counts_df = create_local_dataframe(
        spark, [(1, "web", "en", "v1", 10)], TOKEN_COUNTS_SCHEMA
    )
    with stopping_at("totals"):
        ledger.commit("only", counts_df)
    assert totals(ledger) == {}
    assert not ledger.commit("only", counts_df)
    assert totals(ledger) == {("web", "en", "v1"): (1, 10)}


def test_snapshot_commits_only_inserts_updates_and_deletes(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    initial_rows = [
        (n, "web", "en", version, 10) for n in (1, 2, 3) for version in ("v1", None)
    ]
    ledger.commit(
        "first",
        create_local_dataframe(
            spark, [*initial_rows, (None, "web", "en", "v1", 7)], TOKEN_COUNTS_SCHEMA
        ),
    )

    snapshot = [
        (1, "web", "en", "v1", 10),
        (2, "web", "en", "v1", 12),
        (None, "web", "en", "v1", 7),
    ]
    snapshot = create_local_dataframe(
        spark, snapshot + [(4, None, "de", "v1", 5)] * 2, TOKEN_COUNTS_SCHEMA
    )
    assert ledger.commit_snapshot("second", snapshot) and not ledger.commit_snapshot(
        "first", snapshot
    )
    assert totals(ledger) == {
        ("web", "en", "v1"): (3, 29),
        ("web", "en", None): (2, 20),
        (None, "de", "v1"): (2, 10),
    }
    delta_rows = pq.read_table(next(tmp_path.glob("deltas/*second"))).to_pylist()
    deltas = sorted(
        (row["doc_id"], row["n_documents"], row["n_tokens"]) for row in delta_rows
    )
    assert deltas == [(2, 0, 2), (3, -1, -10), (3, -1, -10), (4, 2, 10)]

    assert (
        ledger.commit_snapshot(
            "third", create_local_dataframe(spark, [], TOKEN_COUNTS_SCHEMA)
        )
        and totals(ledger) == {}
    )


def test_commit_scans_history_once_with_doc_id_range_pushdown(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    rows = [(n, "web", "en", None, 10) for n in range(50)]
    ledger.commit("first", create_local_dataframe(spark, rows, TOKEN_COUNTS_SCHEMA))
    upserts_df = create_local_dataframe(
        spark, [(20, "web", "en", None, 11)], TOKEN_COUNTS_SCHEMA
    )
    with executed_plans(spark) as plans:
        ledger.commit(
            "second",
            upserts_df,
            create_local_dataframe(spark, [(20,), (22,)], "doc_id long"),
        )

    [scan] = [
        line for plan in plans for line in plan.splitlines() if "add-first" in line
    ]
    assert "GreaterThanOrEqual(doc_id,20), LessThanOrEqual(doc_id,22)" in scan
    assert ledger.commit("empty") and totals(ledger) == {("web", "en", None): (49, 491)}


def test_tokenizes_only_changed_documents_before_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    ledger = TokenLedger(spark, str(tmp_path / "ledger"))
    tokenized_ids = []
    original_counted = token_counts._counted

    def spy_counted(docs_df, *args):
        tokenized_ids[:] = values(docs_df, "doc_id")
        return original_counted(docs_df, *args)

    def commit_and_verify(batch_id: str, rows: list[tuple]) -> list:
        docs_df = create_documents_df(spark, tmp_path / batch_id, rows)
        assert ledger.commit_documents(
            batch_id, docs_df, EXPORT_VOCABULARY, version="v"
        )
        expected = {}
        for _, text, lang, source in rows:
            n_documents, n_tokens = expected.get((source, lang, "v"), (0, 0))
            expected[source, lang, "v"] = n_documents + 1, n_tokens + len(
                encode_text(text, EXPORT_VOCABULARY)
            )
        assert totals(ledger) == expected
        return tokenized_ids

    monkeypatch.setattr(token_counts, "_counted", spy_counted)
    monkeypatch.setattr(token_counts, "FOLD_EVERY", 2)
    unchanged_rows = [
        (1, "as before", "en", "web"),
        *[(2, None, None, None)] * 2,
        (None, "a", "en", "web"),
    ]
    commit_and_verify(
        "first",
        [
            *unchanged_rows,
            (3, "a cat", "en", "web"),
            (4, "moves", "x", None),
            (5, "b", "x", "y"),
        ],
    )
    snapshot = [
        *unchanged_rows,
        (3, "a dog", "en", "web"),
        (4, "moves", None, "x"),
        (6, "new", "de", "web"),
    ]
    assert commit_and_verify("second", snapshot) == [3, 4, 6]
    assert commit_and_verify("third", snapshot) == []
    assert commit_and_verify("fourth", snapshot[:2]) == [2]
    assert not ledger.commit("first")
    assert len(pq.read_table(max(tmp_path.glob("ledger/deltas/*-compact-*")))) == 2
