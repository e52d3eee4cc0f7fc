"""Tests for SimHash fingerprints, pivot search and connected components against brute-force references."""

import random
from collections.abc import Iterable

import numpy as np
import pytest
import xxhash

from gatewind.llm import pivots
from gatewind.llm.components import EDGES_SCHEMA, connected_components
from gatewind.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprint,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    SKEW_JOIN_SETTINGS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tests.samples import make_df
from tests.support import final_plan, collect_sorted


def plain_fingerprint(text: str | None) -> int:
    words = words_of(
        "".join(char.lower() if char.isascii() else char for char in text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return {node: min(component) for node, component in components.items()}


def find_near_pairs(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    bits = fingerprints.view(np.uint64)
    return np.argwhere(
        np.triu(np.bitwise_count(bits[:, None] ^ bits) <= max_distance, 1)
    )


def make_clustered_fingerprints() -> np.ndarray:
    """Generate random walks of 1-5 bit flips per step, plus a cluster differing from its center in 5 of 24 bits."""
    rng, values = random.Random(3), []
    for i in range(900):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        values.append(values[-1] ^ flip_mask if i % 6 else rng.getrandbits(64))
    values += [
        values[0] ^ sum(1 << bit for bit in rng.sample(range(0, 48, 2), 5))
        for _ in range(400)
    ]
    return np.unique(np.array(values, np.uint64).view(np.int64))


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS, "A b C d", random_text(60_000, 1)],
    ids=range(len(EDGE_CASE_TEXTS) + 2),
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert compute_fingerprint((text or "").encode()) % 2**64 == plain_fingerprint(text)


def test_pivot_filter_prunes_most_pairs_without_false_negatives():
    fingerprints = make_clustered_fingerprints()
    batches = pivots.find_candidate_pairs(
        pivots.compute_pivot_distances(fingerprints), np.zeros(len(fingerprints)), 3
    )
    candidate_pairs = {
        tuple(sorted(pair)) for batch in batches for pair in batch.T.tolist()
    }
    assert set(map(tuple, find_near_pairs(fingerprints, 3).tolist())) <= candidate_pairs
    assert len(candidate_pairs) < 0.005 * len(fingerprints) ** 2 / 2


@pytest.mark.parametrize(
    ("max_distance", "cell_rows"), [(3, 1024), (3, 4), (0, 1), (5, 60)]
)
def test_edges_yield_brute_force_components_for_any_cell_size(
    spark, max_distance, cell_rows
):
    fingerprints = make_clustered_fingerprints()
    nodes = fingerprints.tolist()
    fingerprints_df = make_df(
        spark, "fingerprint long", [{"fingerprint": value} for value in nodes]
    )
    edges = collect_sorted(
        pivots.find_near_duplicate_edges(fingerprints_df, max_distance, cell_rows)
    )
    expected = fingerprints[find_near_pairs(fingerprints, max_distance)].tolist()
    assert brute_force_components(nodes, edges) == brute_force_components(
        nodes, expected
    )


def test_connected_components_contracts_long_chain_and_large_star_across_partitions(
    spark, as_on_a_cluster
):
    chain = random.Random(1).sample(range(-300, 300), 600)
    pairs = [
        *zip(chain, chain[1:]),
        *[(1500, leaf) for leaf in range(1000, 2000) if leaf != 1500],
    ]
    edges_df = make_df(
        spark,
        EDGES_SCHEMA,
        [{"node": max(pair), "root": min(pair)} for pair in pairs * 2],
    )
    expected = [(node, -300) for node in range(-299, 300)] + [
        (node, 1000) for node in range(1001, 2000)
    ]
    assert collect_sorted(connected_components(edges_df)) == expected


def test_groups_match_all_pairs_comparison(spark):
    words = random_text(900, 1).split()
    texts = [*EDGE_CASE_TEXTS, *(random_text(50, seed % 20) for seed in range(30))]
    for position in range(0, 900, 12):
        words[position] = "edited"
        texts.append(" ".join(words))
    fingerprints = np.array([plain_fingerprint(text) for text in texts], np.uint64)
    expected = brute_force_components(
        range(len(texts)), find_near_pairs(fingerprints, 3).tolist()
    )
    assert (
        dict(
            collect_sorted(
                find_near_duplicate_groups(make_documents_df(spark, enumerate(texts))),
                "doc_id",
                "component_id",
            )
        )
        == expected
    )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    a, b, c, d = (random_text(40, seed) for seed in range(4))
    rows = [
        (None, a),
        (7, a),
        (7, a),
        (9, a),
        (7, b),
        (None, c),
        (None, c),
        (None, d),
        (3, None),
        (4, ""),
    ]
    corpus_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduped_df = drop_near_duplicates(corpus_df)
    expected_df = make_documents_df(
        spark, [(7, a), (7, b), (None, c), (None, d), (3, None)]
    )
    assert (deduped_df.columns, collect_sorted(deduped_df, "doc_id", "text")) == (
        corpus_df.columns,
        collect_sorted(expected_df, "doc_id", "text"),
    )
    assert drop_near_duplicates(corpus_df.limit(0)).count() == 0


def test_component_assignment_uses_skew_join_for_large_duplicate_group(
    spark, as_on_a_cluster, configure
):
    configure(SKEW_JOIN_SETTINGS)
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, [(n, f"text {max(n, 5000)}") for n in range(5100)])
    )
    assert "skew=true" in final_plan(groups_df)
    assert groups_df.filter("component_id = 0").count() == 5001


def test_deduplication_shuffles_documents_and_retained_keys_once_each(
    spark, as_on_a_cluster
):
    plan = final_plan(
        drop_near_duplicates(make_documents_df(spark, enumerate(EDGE_CASE_TEXTS)))
    )
    assert (
        plan.count("Exchange hashpartitioning(key"),
        plan.count("Exchange hashpartitioning(cast(key"),
    ) == (2, 0)
