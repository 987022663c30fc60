"""Test SimHash and pigeonhole search against brute-force pairwise comparison."""

import re
from collections import Counter
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm import pigeonhole
from tallyhouse.llm.pigeonhole import (
    allocate_thresholds,
    group_correlated_bits,
    find_hamming_edges,
    part_count,
)
from tallyhouse.llm.simhash import drop_near_duplicates, group_near_duplicates
from tallyhouse.operators.frames import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    preserves_conflicting_columns,
    generate_text,
    words,
)


def reference_simhash(text: str | None) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingle_starts = range(max(len(tokens) - 2, 1) if tokens else 0)
    hashes = [
        xxh64_intdigest(" ".join(tokens[start : start + 3]).encode(), 42)
        for start in shingle_starts
    ]
    bit_counts = [
        sum(shingle_hash >> bit & 1 for shingle_hash in hashes) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_connected_components(num_nodes: int, edges) -> list[int]:
    parent = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return list(map(find_root, range(num_nodes)))


def brute_force_near_pairs(
    fingerprints: list[int], distance: int
) -> list[tuple[int, int]]:
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (i, j)
        for i, j in pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= distance
    ]


def test_correlated_bits_are_grouped_together():
    bits = np.random.default_rng(0).integers(0, 2, (2000, 64))
    bits[:, [20, 41, 63]] = bits[:, [0]]
    groups = group_correlated_bits(bits.T @ bits, len(bits), 3)
    assert sorted(np.concatenate(groups)) == list(range(64))
    assert any({0, 20, 41, 63} <= set(group) for group in groups)


def test_thresholds_minimize_cost_with_full_recall():
    costs = np.cumsum(np.random.default_rng(1).integers(1, 99, (3, 3, 50)) ** 2, axis=1)
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 3), repeat=3)
        if sum(allocation) == 4 - 3 + 1
    ]
    for query, chosen in enumerate(allocate_thresholds(costs, 4).T):
        total_costs = {
            allocation: sum(
                costs[part, t, query] for part, t in enumerate(allocation) if t >= 0
            )
            for allocation in valid_allocations
        }
        assert total_costs[tuple(chosen)] == min(total_costs.values())


def test_large_corpus_uses_fewer_fingerprint_parts():
    assert (part_count(10**6, 2), part_count(10**11, 2)) == (3, 2)


@pytest.mark.parametrize("distance, parts", [(2, 3), (2, 2), (5, 6)])
def test_skewed_and_split_buckets_preserve_connected_components(
    spark, monkeypatch, distance, parts
):
    monkeypatch.setattr(pigeonhole, "part_count", lambda *_: parts)
    rng = Random(distance)
    centres = [rng.getrandbits(64) for _ in range(60)] + [2**64 - 1] * 30

    def flip_random_bits(centre: int) -> int:
        return centre ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(0, 6))
        )

    fingerprints = list(
        {flip_random_bits(centre) for centre in centres * 12} | set(range(0, 6000, 37))
    )
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    nodes_df = create_local_dataframe(
        spark, enumerate(signed_fingerprints), "node long, fingerprint long"
    ).coalesce(2)
    edges = find_hamming_edges(nodes_df, distance, bucket_entries=20).collect()

    expected = reference_connected_components(
        len(fingerprints), brute_force_near_pairs(fingerprints, distance)
    )
    assert reference_connected_components(len(fingerprints), edges) == expected


def test_groups_near_duplicates_transitively_and_keeps_one_per_group(spark, tmp_path):
    rng = Random(3)
    mutated_words = words(generate_text(rng, 900))
    texts = [*EDGE_CASE_TEXTS, generate_text(rng, 70_000), "ONE"]
    for _ in range(40):
        mutated_words[rng.randrange(900)] = generate_text(rng, 1)
        texts += [" ".join(mutated_words), generate_text(rng, 30)]
    rows = sorted(zip(rng.sample(range(1000), len(texts)), texts))
    rows += [rows[-1], (None, "one")]
    docs_df = create_documents_df(spark, tmp_path, rows)

    fingerprints = [reference_simhash(text) for _, text in rows]
    roots = reference_connected_components(
        len(rows), brute_force_near_pairs(fingerprints, 2)
    )
    assert any(
        (fingerprints[n] ^ fingerprints[root]).bit_count() > 2
        for n, root in enumerate(roots)
    )
    expected = [
        (rows[n][0], fingerprints[n], rows[root][0], n == root)
        for n, root in enumerate(roots)
    ]

    grouped_rows = group_near_duplicates(docs_df).collect()
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id, row.kept)
        for row in grouped_rows
    ]
    assert Counter(actual) == Counter(expected)
    deduplicated_rows = drop_near_duplicates(docs_df).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == sorted(
        {rows[root][0] for root in roots}
    )
    assert preserves_conflicting_columns(deduplicated_rows)
