"""Tests for SimHash fingerprints and duplicate groups against a pairwise reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from pagepulse.llm import queries
from pagepulse.llm.hamming import block_masks
from pagepulse.llm.simhash import (
    group_near_duplicates,
    keep_first_per_group,
    find_candidate_pairs,
)
from tests.llm.corpora import (
    assert_passed_through,
    collect_multiset,
    make_dataframe,
    distinct_sorted_by_id,
    make_document_rows,
    edge_case_documents,
    generate_text,
    tokenize,
)
from tests.llm.graphs import find_component_roots


def compute_simhash(text):
    words = tokenize(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[i : i + 4] for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def expected_duplicate_groups(rows):
    fingerprints = {doc: compute_simhash(doc[1]) for doc in distinct_sorted_by_id(rows)}
    roots = find_component_roots(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    documents = [(doc_id, text or "") for doc_id, text, _ in rows]
    return [(doc[0], f"{fingerprints[doc]:016x}", roots[doc][0]) for doc in documents]


def test_simhash_groups_matches_reference(spark, corpus):
    data_dir, rows = corpus
    assert collect_multiset(
        queries.simhash_groups(spark, data_dir)
    ) == collect_multiset(expected_duplicate_groups(rows))


def test_groups_transitive_near_duplicates_in_skewed_shards(spark, as_if_large):
    rng = random.Random(3)
    words = generate_text("drifting", 250).split()
    texts = []
    for step in range(250):
        words[rng.randrange(len(words))] = f"edit{step}"
        texts.append(" ".join(words))
    rng.shuffle(texts)
    expected = [
        (doc_id, root_id)
        for doc_id, _, root_id in expected_duplicate_groups(make_document_rows(texts))
    ]
    assert 10 < len({root_id for _, root_id in expected}) < 150
    groups = group_near_duplicates(
        make_dataframe(spark, make_document_rows(texts)), block_rows=3
    )
    assert collect_multiset(groups, "doc_id", "component_id") == collect_multiset(
        expected
    )


def test_large_group_includes_borderline_matches_and_excludes_outliers(
    spark, as_if_large
):
    rng, texts = random.Random(9), []
    for variant in range(400):
        words = generate_text("template", 120).split()
        for edit in range(1 + variant % 3):
            words[rng.randrange(len(words))] = f"edit{variant}x{edit}"
        texts.append(" ".join(words))
    expected = [
        (doc_id, root_id)
        for doc_id, _, root_id in expected_duplicate_groups(make_document_rows(texts))
    ]
    group_sizes = collect_multiset([root_id] for _, root_id in expected).values()
    assert max(group_sizes) > 100 and len(group_sizes) > 50
    groups = group_near_duplicates(
        make_dataframe(spark, make_document_rows(texts)), block_rows=10
    )
    assert collect_multiset(groups, "doc_id", "component_id") == collect_multiset(
        expected
    )


def test_pivot_filter_prunes_most_distant_pairs_without_false_negatives():
    rng = np.random.default_rng(5)
    fingerprints, pivots = (
        rng.integers(2**64, size=size, dtype=np.uint64) for size in (500, 32)
    )
    fingerprints = np.append(
        fingerprints, fingerprints ^ np.uint64(0x8000_0100_0010_0001)
    )
    pivot_distances = np.bitwise_count(pivots[:, None] ^ fingerprints).astype(np.int8)
    batches = find_candidate_pairs(pivot_distances, np.zeros(1000, int), 4)
    pairs = {
        frozenset(pair)
        for left, right in batches
        for pair in zip(left, right, strict=True)
    }
    assert pairs >= {frozenset([n, n + 500]) for n in range(500)} and len(pairs) < 520


@pytest.mark.parametrize("fingerprints", [0, 10**7, 10**11])
def test_at_least_one_block_mask_matches_after_any_three_bit_flips(fingerprints):
    masks = block_masks(fingerprints, 3)
    assert fingerprints / 2 ** min(mask.bit_count() for mask in masks) < 200
    for bits in combinations([1 << bit for bit in range(64)], 3):
        assert any(mask & sum(bits) == 0 for mask in masks)


def test_keeps_one_row_per_group_with_input_schema(spark):
    docs = make_dataframe(spark, edge_case_documents())
    groups = group_near_duplicates(docs)
    assert_passed_through(groups, docs)
    deduplicated = keep_first_per_group(groups)
    root_rows = {
        row
        for row in expected_duplicate_groups(edge_case_documents())
        if row[0] == row[2]
    }
    assert deduplicated.dtypes == docs.dtypes
    assert collect_multiset(deduplicated, "doc_id") == collect_multiset(
        row[:1] for row in root_rows
    )
