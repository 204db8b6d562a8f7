"""Tests for sequence packing: token preservation, padding and the least-squares solver."""

from collections import defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest

from hailfare.llm.packing import assemble_sequences, pack_documents
from hailfare.llm.packing_plan import (
    enumerate_exact_fits,
    plan_packing,
    solve_repeat_counts,
)
from hailfare.llm.tokenizing import Vocabulary
from tests.llm.build import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_token_store import reference_token_ids


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("byte_bpe_50k.json", end_id=0)


def sequence_sizes(pieces):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    sizes = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sizes[piece.sequence_id]
        sizes[piece.sequence_id] += piece.length
    assert sorted(sizes) == list(range(len(sizes)))
    return [sizes[sequence_id] for sequence_id in sorted(sizes)]


def test_enumerates_all_exact_fits():
    candidates = combinations_with_replacement(range(20, -1, -1), 3)
    assert sorted(enumerate_exact_fits(20, 3, 20)) == sorted(
        lengths for lengths in candidates if sum(lengths) == 20
    )


@pytest.mark.parametrize("scale", [10, 10**4, 10**9])
def test_repeat_counts_are_optimal(scale):
    histogram = np.append(0, np.random.default_rng(scale).integers(0, scale, 96))
    combinations = np.array(list(enumerate_exact_fits(96, 3, 96)))
    repeats = solve_repeat_counts(combinations, histogram)
    packing_matrix = np.array(
        [np.bincount(lengths, minlength=97)[1:] for lengths in combinations]
    )
    negative_gradient = packing_matrix @ (histogram[1:] - repeats @ packing_matrix)
    assert repeats.min() >= 0 and np.count_nonzero(repeats) <= 96
    assert (
        negative_gradient.max() < 0.25
        and np.abs(negative_gradient[repeats > 0]).max() < 0.01
    )


def test_plan_accounts_for_every_piece():
    lengths = np.random.default_rng(1).lognormal(4.4, 0.8, 50_000).astype(int) % 256 + 1
    histogram = np.bincount(lengths, minlength=257)
    plan = plan_packing(histogram, depth=3, max_padding=2)
    packed_counts = sum(
        n * np.bincount(recipe_lengths, minlength=257)
        for recipe_lengths, n in plan.solved + plan.greedy
    )
    assert (
        packed_counts + plan.left_over == histogram
    ).all() and plan.left_over.min() >= 0
    assert all(sum(recipe.lengths) == 256 for recipe in plan.solved)
    assert all(254 <= sum(recipe.lengths) <= 256 for recipe in plan.greedy)
    assert 256 * sum(recipe.repeats for recipe in plan.solved) > 0.95 * lengths.sum()


def test_documents_can_be_reconstructed_from_pieces(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        *(generate_text(seed, 1 + seed % 45) for seed in range(600)),
    ]
    pieces = pack_documents(
        documents(spark, texts), vocabulary, 64, max_padding=1
    ).collect()
    reconstructed = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (
            piece.start == len(reconstructed[piece.doc_id])
            and len(piece.ids) == 2 * piece.length
        )
        reconstructed[piece.doc_id] += np.frombuffer(
            piece.ids, vocabulary.dtype
        ).tolist()
    assert [reconstructed[index] for index in range(len(texts))] == reference_token_ids(
        vocabulary, texts
    )
    assert all(piece.doc_tokens == len(reconstructed[piece.doc_id]) for piece in pieces)
    assert set(sequence_sizes(pieces)[:-1]) <= {63, 64}
    tail_methods = [piece.method for piece in pieces if piece.length < 64]
    assert tail_methods.count("least_squares") > 0.8 * len(tail_methods)


def test_unpackable_duplicates_are_split_instead_of_padded(
    spark, vocabulary, configure
):
    configure({"spark.hailfare.maxBroadcastBytes": "0"})
    pieces = pack_documents(
        documents(spark, [" a" * 9] * 100), vocabulary, 16
    ).collect()
    assert sequence_sizes(pieces) == [16] * 62 + [8]


@pytest.mark.parametrize(("words", "last"), [(10, [0, 7, 7, 7, 7, 7]), (11, [257, 0])])
def test_sequences_are_padded_unless_length_is_power_of_two(
    spark, vocabulary, words, last
):
    pieces_df = pack_documents(documents(spark, [" a" * words]), vocabulary, 8)
    sequences = sorted(assemble_sequences(pieces_df, vocabulary, 8, pad_id=7).collect())
    token_ids = [np.frombuffer(row.ids, vocabulary.dtype).tolist() for row in sequences]
    assert token_ids == [[257] * 8, [257, 257, *last]]


def test_handles_edge_cases(spark, vocabulary):
    docs = make_documents_df(
        spark, [(1, "a", None, None), (1, "a", None, None), (None,) * 4]
    )
    pieces = pack_documents(
        with_conflicting_columns(docs, "start", "length", "ids"), vocabulary
    ).collect()
    assert sorted((piece.length, piece.doc_id) for piece in pieces) == [
        (1, None),
        (2, 1),
        (2, 1),
    ]
    assert sequence_sizes(pieces) == [5]
    assert pack_documents(documents(spark, []), vocabulary).collect() == []
