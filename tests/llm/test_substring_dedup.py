"""Tests for suffix ranking and substring deduplication against brute force."""

import random
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hailfare.llm.substring_dedup import remove_repeated_substrings
from hailfare.llm.suffix_sort import rank_suffixes
from tests.llm.build import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def reference_substring_dedup(texts, min_length):
    encoded = [(text or "").encode() for text in texts]
    substring_counts = Counter(
        data[start : start + min_length]
        for data in encoded
        for start in range(len(data) - min_length + 1)
    )
    for doc_id, data in enumerate(encoded):
        duplicate_mask = np.zeros(len(data), dtype=bool)
        for start in range(len(data) - min_length + 1):
            if substring_counts[data[start : start + min_length]] > 1:
                duplicate_mask[start : start + min_length] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        retained_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        yield doc_id, len(data), list(
            zip(boundaries[::2], boundaries[1::2], strict=True)
        ), retained_bytes


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.sampled_from([b"a", b"\xff", b"\0", b"a" * 20, b"ab" * 15]), min_size=45
    ),
    st.integers(1, 45),
    st.sampled_from([0, 8, 24]),
)
def test_suffix_ranks_match_naive_sort(parts, depth, shallow_depth):
    data = b"".join(parts)
    starts = np.arange(len(data) - depth + 1)
    buckets = [bucket for bucket in np.array_split(starts, 2) if len(bucket)]
    expected = []
    for bucket in buckets:
        prefixes = [data[start : start + depth] for start in bucket]
        sorted_prefixes = sorted(prefixes)
        expected += [
            bucket[0] + bisect_left(sorted_prefixes, prefix) for prefix in prefixes
        ]
    bucket_sizes = np.array([len(bucket) for bucket in buckets])
    ranks = rank_suffixes(
        np.frombuffer(data, np.uint8), starts, bucket_sizes, depth, shallow_depth
    )
    assert ranks.tolist() == expected


def test_removes_injected_duplicate_substrings(spark):
    passage = generate_text(1, 60)
    long_text = generate_text(2, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[16_000:17_000],
        generate_text(3, 90),
        generate_text(3, 90),
    ]
    texts += [
        f"{generate_text(seed, 40)}é{passage}è{generate_text(-seed - 100, 9)}"
        for seed in range(10, 30)
    ]
    texts += [
        "<" + generate_text(4, 60)[:199] + ">",
        "(" + generate_text(4, 60)[:199] + ")",
        "y" * 200,
        "z" * 201,
    ]
    texts += [
        "é" + generate_text(5, 60)[:199] + "é",
        "ĩ" + generate_text(5, 60)[:199] + "è",
        "ab " * 9000,
    ]
    texts += [
        generate_text(6, 60),
        generate_text(6, 60)[:150],
        generate_text(6, 60)[150:300],
        generate_text(7, 50) * 2,
    ]
    assert sorted(remove_repeated_substrings(documents(spark, texts)).collect()) == [
        *reference_substring_dedup(texts, 200)
    ]


@pytest.mark.parametrize(("size", "bucket_suffixes"), [(1, 10), (12, 5)])
def test_oversized_buckets_are_repartitioned_without_data_loss(
    spark, size, bucket_suffixes
):
    rng = random.Random(size)
    texts = ["".join(rng.choices("aab", k=rng.randrange(60))) for _ in range(80)] + [
        "xy"
    ]
    rows = remove_repeated_substrings(
        documents(spark, texts), size, bucket_suffixes
    ).collect()
    assert sorted(rows) == [*reference_substring_dedup(texts, size)]


def test_handles_edge_cases(spark):
    text = generate_text(1, 60)
    docs = make_documents_df(
        spark, [(doc_id, text, None, None) for doc_id in (1, 1, None)]
    )
    rows = remove_repeated_substrings(
        with_conflicting_columns(docs, "bytes", "start", "removed", "kept")
    ).collect()
    assert rows == [(1, len(text), [], text.encode())]
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
