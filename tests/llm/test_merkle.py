"""Tests for Merkle manifests against a level-by-level Python reference implementation. Tampered rows are synthetic."""

import hashlib
from collections import Counter
from unittest.mock import patch

from pyspark.sql.functions import col

from gatewind.llm import merkle
from gatewind.llm.merkle import (
    FIELDS,
    Manifest,
    build_manifest,
    compute_root_from_proof,
)
from gatewind.llm.tables import SCHEMAS
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.samples import make_df
from tests.support import collect_sorted


def sha256_hex(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(row: dict) -> str:
    values = [row.get(name) for name in FIELDS]
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(leaves: list[str]) -> tuple[str, list[list[tuple]]]:
    """Return the root hash and each leaf's proof as a list of (left sibling, right sibling) steps."""
    level, proofs, height = leaves, [[] for _ in leaves], 0
    while len(level) > 1:
        for leaf_index, proof in enumerate(proofs):
            i = leaf_index >> height
            proof.append(
                (level[i - 1], None)
                if i % 2
                else (None, [*level[i + 1 : i + 2], None][0])
            )
        level, height = [
            sha256_hex(*level[i : i + 2]) for i in range(0, len(level), 2)
        ], height + 1
    return level[0], proofs


def brute_force_proofs(rows: list[dict]) -> list[tuple[dict, str, str, list[tuple]]]:
    """Return a (row, subroot, root, proof) tuple for each row."""
    langs = sorted(
        {row.get("lang") for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_rows = sorted(
        rows,
        key=lambda row: (
            row.get("doc_id") is not None,
            row.get("doc_id") or 0,
            leaf_of(row),
        ),
    )
    groups = [[row for row in sorted_rows if row.get("lang") == lang] for lang in langs]
    subtrees = [build_merkle_tree([*map(leaf_of, group)]) for group in groups]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in subtrees])
    return [
        (row, subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def make_edge_case_documents(counts_by_lang: dict[str | None, int]) -> list[dict]:
    return [
        {
            "doc_id": 7 * n - 20,
            "lang": lang,
            "text": EDGE_CASE_TEXTS[n] if n < 8 else "é",
            "n_chars": n or None,
        }
        | {"source": lang}
        for lang, count in counts_by_lang.items()
        for n in range(count)
    ]


def assert_matches_brute_force(spark, rows: list[dict]) -> None:
    manifest = build_manifest(
        with_conflicting_columns(make_df(spark, SCHEMAS["documents"], rows))
    )
    actual = (
        manifest.proofs()
        .withColumn("folded", compute_root_from_proof("leaf"))
        .collect()
    )
    assert Counter(
        (row.doc_id, row.leaf, row.subroot, row.root, *map(tuple, row.proof))
        for row in actual
    ) == Counter(
        (row.get("doc_id"), leaf_of(row), subroot, root, *proof)
        for row, subroot, root, proof in brute_force_proofs(rows)
    )
    assert {row.folded for row in actual} == {manifest.root}


def test_handles_boundary_tree_sizes_nulls_ties_and_duplicate_rows(
    spark, as_on_a_cluster
):
    rows = make_edge_case_documents(
        {
            None: 1,
            "": 2,
            "*": 3,
            "en": 513,
            "de": 256,
            "fr": 257,
            "\uffee": 5,
            "\U0001f600": 4,
        }
    )
    duplicates = [{"doc_id": 1, "lang": "xx", "text": "copy"}] * 300
    assert_matches_brute_force(
        spark,
        [
            *rows,
            *duplicates,
            {"doc_id": 1, "lang": "xx", "text": "tie"},
            {"lang": "xx"},
        ],
    )


def test_handles_many_bands_and_more_languages_than_rows_per_language(spark):
    with patch.object(merkle, "BAND_LEVELS", 2):
        assert_matches_brute_force(
            spark,
            make_edge_case_documents({f"lang {n}": n % 17 + 1 for n in range(35)}),
        )


def test_single_leaf_is_root_and_empty_input_has_no_root(spark):
    assert_matches_brute_force(spark, make_edge_case_documents({"en": 1}))
    empty_manifest = build_manifest(make_df(spark, SCHEMAS["documents"], []))
    assert (
        empty_manifest.root,
        empty_manifest.rows,
        empty_manifest.proofs().count(),
    ) == (None, 0, 0)


def test_saved_manifest_has_nested_intervals_and_detects_changes(spark, tmp_path):
    rows = make_edge_case_documents({"en": 5})
    path = str(tmp_path / "manifest")
    build_manifest(make_df(spark, SCHEMAS["documents"], rows), path)
    manifest = Manifest.open(spark, path)
    internal_nodes = collect_sorted(
        manifest.nodes().filter("level > 0"), "level", "first", "end"
    )
    assert internal_nodes == [
        (1, 0, 2),
        (1, 2, 4),
        (1, 4, 5),
        (2, 0, 4),
        (2, 4, 5),
        (3, 0, 5),
    ]

    modified_df = make_df(
        spark,
        SCHEMAS["documents"],
        [rows[0] | {"text": ""}, *rows[2:], rows[4], {"doc_id": 99}],
    )
    assert collect_sorted(manifest.changes(modified_df)) == [
        (-20, "altered"),
        (-13, "removed"),
        (8, "added"),
        (99, "added"),
    ]
    with_proofs_df = modified_df.join(
        manifest.proofs().select("doc_id", "proof", "root"), "doc_id"
    )
    assert collect_sorted(
        with_proofs_df.filter(
            compute_root_from_proof(merkle.leaf_digest()) != col("root")
        ),
        "doc_id",
    ) == [(-20,)]


def test_proofs_for_selected_documents_use_only_nodes_along_their_paths(spark):
    rows = [*make_edge_case_documents({"en": 513, "de": 3, None: 1}), {"lang": "de"}]
    manifest = build_manifest(make_df(spark, SCHEMAS["documents"], rows))
    selected_ids = [-20, -20, 7 * 512 - 20, None, 2]
    actual = manifest.proofs(
        make_df(spark, "doc_id int", [{"doc_id": doc_id} for doc_id in selected_ids])
    ).collect()
    assert Counter((row.leaf, *map(tuple, row.proof)) for row in actual) == Counter(
        (leaf_of(row), *proof)
        for row, _, _, proof in brute_force_proofs(rows)
        if row.get("doc_id") in selected_ids
    )
    assert (
        manifest._along_paths(manifest.leaves().filter("doc_id = 680")).count()
        == 2 * 10 + 1 + 6
    )


def test_verification_trusts_only_the_given_root(spark):
    rows = make_edge_case_documents({"en": 3})
    forged_rows = [rows[0] | {"text": "forged"}, *rows[1:]]
    manifest = build_manifest(make_df(spark, SCHEMAS["documents"], forged_rows))
    documents_df = with_conflicting_columns(
        make_df(
            spark, SCHEMAS["documents"], [rows[0], forged_rows[0], rows[1], rows[1], {}]
        )
    )
    expected_with_forged_root = [
        (None, False),
        (-20, False),
        (-20, True),
        (-13, True),
        (-13, True),
    ]
    assert (
        collect_sorted(
            manifest.verify(documents_df, manifest.root), "doc_id", "verified"
        )
        == expected_with_forged_root
    )
    trusted_root = brute_force_proofs(rows)[0][2]
    assert (
        collect_sorted(manifest.verify(documents_df, trusted_root), "verified")
        == [(False,)] * 5
    )
