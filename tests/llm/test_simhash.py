"""Tests for SimHash fingerprints, threshold allocation and grouping against brute force."""

import random
import re
from itertools import product

import numpy as np
import pytest
import xxhash

from hailfare.llm.pigeonhole import (
    allocate_thresholds,
    choose_part_count,
    partition_bits,
    plan_probes,
)
from hailfare.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    link_fingerprints,
    find_near_duplicate_groups,
)
from hailfare.operators.frames import create_local_df
from tests.llm.build import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def to_signed_int64(value):
    return value - 2**64 if value >= 2**63 else value


def plain_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return to_signed_int64(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def near_pairs(fingerprints, max_distance):
    pairs = product(range(len(fingerprints)), repeat=2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def reference_component_roots(num_nodes, edges):
    parents = list(range(num_nodes))

    def find_root(node):
        return node if parents[node] == node else find_root(parents[node])

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return [find_root(node) for node in range(num_nodes)]


def test_fingerprints_match_reference():
    for text in (*EDGE_CASE_TEXTS, "a b c d e", generate_text(0, 40_000)):
        assert compute_simhash((text or "").encode(), 4) == plain_fingerprint(text)


def test_threshold_allocation_has_minimum_cost():
    costs = list(np.random.default_rng(0).random((3, 50, 6)))
    candidates = [
        candidate for candidate in product(range(6), repeat=3) if sum(candidate) == 5
    ]
    for row, allocation in enumerate(allocate_thresholds(costs, 5)):
        optimal = min(
            candidates,
            key=lambda candidate: sum(costs[n][row, candidate[n]] for n in range(3)),
        )
        assert tuple(allocation) == optimal


def test_correlated_bits_are_partitioned_together():
    bits = np.random.default_rng(0).integers(0, 2, (5000, 64))
    bits[:4000, 3::4] = bits[:4000, [3]]
    groups = partition_bits(bits.T @ bits / len(bits), 4)
    assert sorted(np.concatenate(groups)) == list(range(64))
    assert sorted(groups[0]) == list(range(3, 64, 4))


def test_probe_plan_skips_skewed_part(spark):
    rng = random.Random(0)
    fingerprints = [
        rng.getrandbits(41) << 22 | rng.choice((0, 2**22 - 1)) for _ in range(20_000)
    ]
    plan = plan_probes(
        create_local_df(spark, zip(fingerprints), "fingerprint long"), 4, 3
    )
    thresholds = plan.thresholds(np.array(fingerprints))
    assert plan.parts[0].mask == 2**22 - 1
    assert (thresholds[:, 0] == -1).all() and ((thresholds + 1).sum(axis=1) == 5).all()


@pytest.mark.parametrize(("distance", "parts"), [(4, 3), (3, 2), (2, 6)])
def test_connected_components_match_brute_force(spark, distance, parts):
    rng, fingerprints = random.Random(parts), {0, 2**64 - 1}
    for cluster_size in (500, 60, *[4] * 100):
        centre = rng.getrandbits(64)
        bit_flips = (
            rng.sample(range(64), rng.randint(0, 5)) for _ in range(cluster_size)
        )
        fingerprints |= {centre ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    fingerprints = [to_signed_int64(fingerprint) for fingerprint in fingerprints]
    fingerprints_df = create_local_df(
        spark, enumerate(fingerprints), "node long, fingerprint long"
    )
    edges = link_fingerprints(fingerprints_df, distance, parts, tile_rows=64).collect()
    expected = reference_component_roots(
        len(fingerprints), near_pairs(fingerprints, distance)
    )
    assert reference_component_roots(len(fingerprints), edges) == expected


def test_dense_cluster_avoids_quadratic_edge_count(spark):
    fingerprints = sorted(
        {to_signed_int64(1 << a | 1 << b) for a in range(64) for b in range(64)}
    )
    fingerprints_df = create_local_df(
        spark, enumerate(fingerprints), "node long, fingerprint long"
    )
    edges = link_fingerprints(fingerprints_df, 4, 3, tile_rows=1024).collect()
    assert set(reference_component_roots(len(fingerprints), edges)) == {0}
    assert len(edges) < 50 * len(fingerprints)


def test_near_duplicate_groups_match_brute_force(spark):
    near_duplicates = [
        generate_text(seed % 5, 400) + f" edit{seed}" * (seed % 7) for seed in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        generate_text(0, 400).upper(),
        *(generate_text(n, 30) for n in range(9, 40)),
    ]
    fingerprints = [plain_fingerprint(text) for text in texts]
    roots = reference_component_roots(len(texts), near_pairs(fingerprints, 4))
    rows = find_near_duplicate_groups(documents(spark, texts)).collect()
    assert sorted(rows) == list(
        zip(range(len(texts)), fingerprints, roots, strict=True)
    )
    assert len(set(roots)) < len(set(fingerprints))


def test_handles_edge_cases(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (None, "c"),
        (7, "A  B"),
        (8, None),
        (9, ""),
        (10, "other"),
    ]
    docs = make_documents_df(spark, [(*row, None, None) for row in rows])
    docs = with_conflicting_columns(docs, "fingerprint", "component_id", "node")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [5, 8, 10]
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_part_count_decreases_for_large_corpora():
    assert [choose_part_count(10**exponent, 4) for exponent in (0, 6, 8, 9, 11)] == [
        3,
        3,
        3,
        2,
        2,
    ]
