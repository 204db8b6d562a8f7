"""Tests for text statistics, robust covariance estimation and quality filtering."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from hailfare.llm.quality import drop_low_quality, evaluate_quality
from hailfare.llm.robust_covariance import chi_square_quantile, fit_mcd
from hailfare.llm.text_statistics import compute_text_statistics
from hailfare.operators.frames import create_local_df
from tests.llm.build import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    generate_text,
    find_python_plan_nodes,
    with_conflicting_columns,
)


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    fragments, weights = ["a ", "b ", "a\n", "#é😀\t", "\r\n"], [12, 4, 2, 1, 1]
    texts = [
        "".join(rng.choices(fragments, weights, k=length % 70)) for length in range(400)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        f"{generate_text(1, 50_000)} {generate_text(1, 500)}",
    ]
    rows = sorted(compute_text_statistics(documents(spark, texts), "doc_id").collect())
    assert [row[1:6] for row in rows] == [plain_counts(text or "") for text in texts]


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 2) == pytest.approx(7.378, abs=1e-3)
    assert chi_square_quantile(0.999, 7) == pytest.approx(24.322, abs=1e-3)


def test_mcd_is_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = [[100, 80, 0], [80, 100, 0], [0, 0, 25]]
    inliers = rng.multivariate_normal([5, -5, 0], covariance, 4000)
    # Each coordinate is in the normal range; these are outliers only given the correlation.
    outliers = rng.normal([25, -25, 0], 2, (1000, 3))
    rows = [("mixed", x.tolist()) for x in (*inliers, *outliers)] + [
        ("flat", [1.0, 2.0, 3.0])
    ] * 9
    models_df = fit_mcd(
        create_local_df(spark, rows, "group string, x array<double>"), 3
    )
    constant_model, mixed_model = sorted(models_df.collect())

    precision = np.zeros((3, 3))
    precision[np.triu_indices(3)] = mixed_model.estimate.precision
    estimated_covariance = np.linalg.inv(precision + np.triu(precision, 1).T)
    assert mixed_model.estimate.mean == pytest.approx([5, -5, 0], abs=0.5)
    assert estimated_covariance == pytest.approx(np.cov(inliers.T) + np.eye(3), abs=9)
    assert constant_model == ("flat", 9, ([1, 2, 3], [1, 0, 0, 1, 0, 1]))


def test_detects_quality_outliers_per_group(spark):
    def generate_table_text(seed):
        return generate_text(seed, 80).replace(" ", " | ")

    inliers = [(generate_text(seed, 25 + seed), "en", "web") for seed in range(200)]
    inliers += [(generate_table_text(seed), "en", "tables") for seed in range(55)]
    inliers += [(generate_text(1, 40_000), "en", "web")]
    inliers += [(generate_text(2, 90), "en", None), (generate_text(3, 90), None, "x")]
    # Deliberately low-quality documents. Duplicates of one text make up a third of their source.
    outliers = [
        (generate_table_text(seed), "en", "web") for seed in (*range(8), *[0] * 95)
    ]
    outliers += [
        (generate_text(4, 80).upper(), "en", "web"),
        (generate_text(5, 80).upper(), None, None),
    ]
    docs = make_documents_df(
        spark, [(index, *row) for index, row in enumerate(inliers + outliers)]
    )
    quality_df = evaluate_quality(docs)
    rows = sorted(quality_df.collect(), key=lambda row: row.doc_id)
    assert not any(row.base_failed for row in rows)
    assert [row.kept for row in rows] == [True] * len(inliers) + [False] * len(outliers)
    assert not find_python_plan_nodes(quality_df)


def test_fixed_thresholds_and_edge_cases(spark):
    repeated = " ".join(f"w{n}" for n in range(9))
    at_limit, over_limit = (
        f"{repeated} {generate_text(7, num_words)} {repeated}" for num_words in (42, 41)
    )
    texts = [None, "", generate_text(1, 19), generate_text(1, 20), at_limit, over_limit]
    rows = sorted(evaluate_quality(documents(spark, texts)).collect())
    assert [row.base_failed for row in rows] == [True, True, True, False, False, True]
    assert all(row.distance is None and not row.kept for row in rows if row.base_failed)

    valid_row = (1, generate_text(1, 50), None, None)
    docs = make_documents_df(
        spark, [valid_row, valid_row, (None, *valid_row[1:]), (2, None, "en", "web")]
    )
    docs = with_conflicting_columns(docs, "kept", "words", "x", "group")
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns and [
        row[:4] for row in filtered_df.collect()
    ] == [valid_row]
    assert drop_low_quality(documents(spark, [])).collect() == []
