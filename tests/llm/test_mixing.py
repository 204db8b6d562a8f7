"""Tests for held-out domain classification and fitting sampling rates to mixture targets."""

from collections import Counter

import numpy as np
import pytest

from hailfare.llm.domain_classifier import fit_classifier
from hailfare.llm.mixing import MixTargets, fit_rates, mix_documents
from hailfare.operators.frames import create_local_df
from tests.llm.build import (
    documents,
    make_documents_df,
    generate_text,
    find_python_plan_nodes,
    with_conflicting_columns,
)

TOPICS = {"news": "", "code": " def return import" * 5, "law": " hereby clause" * 5}
LABEL_SCHEMA = "doc_id long, domain string"


@pytest.fixture(scope="module")
def members(spark):
    rng = np.random.default_rng(0)
    posteriors = rng.dirichlet([0.9, 0.3, 0.2], 3000)
    token_counts = rng.integers(0, 900, 3000)
    rows = zip(range(3000), token_counts.tolist(), posteriors.tolist(), strict=True)
    return create_local_df(
        spark, rows, "doc_id long, n_tokens long, posterior array<double>"
    )


@pytest.fixture(scope="module")
def corpus(spark):
    domains = [("news", "news", "code", "law")[index % 4] for index in range(600)]
    docs = documents(
        spark,
        (generate_text(n, 60) + TOPICS[domain] for n, domain in enumerate(domains)),
    )
    labels = [
        *enumerate(domains[:300]),
        (None, "law"),
        (301, None),
        (302, "other"),
        (9999, "law"),
    ]
    return docs, create_local_df(spark, labels, LABEL_SCHEMA), domains


def domain_tokens(rows, weight_col):
    return sum(row[weight_col] * row.n_tokens * np.array(row.posterior) for row in rows)


def test_classifies_held_out_documents(corpus):
    docs, labels, domains = corpus
    predictions_df = fit_classifier(
        docs, labels, list(TOPICS), max_labelled=200
    ).posteriors(docs)
    rows = sorted(predictions_df.collect())[300:]
    is_correct = [
        list(TOPICS)[np.argmax(row.posterior)] == domains[row.doc_id] for row in rows
    ]
    assert np.mean(is_correct) > 0.98 and not find_python_plan_nodes(predictions_df)
    assert [sum(row.posterior) for row in rows] == pytest.approx([1] * 300)


def test_rates_meet_token_targets_with_soft_memberships(members):
    mixture = fit_rates(
        members, MixTargets({"a": 1, "b": 1, "c": 2}, total_tokens=800_000)
    )
    rows = mixture.documents.collect()
    assert domain_tokens(rows, "rate") == pytest.approx(
        [200_000, 200_000, 400_000], abs=80
    )
    assert domain_tokens(rows, "rate") == pytest.approx(list(mixture.expected.values()))
    assert domain_tokens(rows, "copies") == pytest.approx(
        [200_000, 200_000, 400_000], rel=0.05
    )
    assert min(row.rate for row in rows) == 0 and max(row.rate for row in rows) <= 4
    assert all(abs(row.copies - row.rate) < 1 for row in rows)


def test_rates_are_capped_for_infeasible_targets(members):
    mixture = fit_rates(
        members, MixTargets({"a": 1, "b": 1, "c": 1}, 10**9, max_rate=2)
    )
    assert {row.rate for row in mixture.documents.collect()} == {2}
    assert mixture.expected["a"] < mixture.targets["a"]


def test_downsamples_and_upsamples_documents(corpus):
    docs, labels, domains = corpus
    docs = with_conflicting_columns(docs, "copies", "rate", "domain", "word")
    mixed_df = mix_documents(docs, labels, MixTargets({"news": 1, "code": 1, "law": 0}))
    domain_counts = Counter(domains[row.doc_id] for row in mixed_df.collect())
    assert mixed_df.columns == docs.columns and not find_python_plan_nodes(mixed_df)
    assert [domain_counts[domain] for domain in TOPICS] == pytest.approx(
        [300, 240, 0], abs=12
    )


def test_handles_edge_cases(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (None, "b"),
        (4, generate_text(0, 100_000)),
    ]
    docs = make_documents_df(spark, [(*row, None, None) for row in rows])
    empty_labels = create_local_df(spark, [], LABEL_SCHEMA)
    targets = MixTargets({"a": 9, "b": 1}, max_rate=1)
    mixed_rows = mix_documents(docs, empty_labels, targets).collect()
    assert sorted(row.doc_id for row in mixed_rows) == [1, 2, 3, 4]
    assert mix_documents(documents(spark, []), empty_labels, targets).collect() == []
    with pytest.raises(ValueError, match="Weights"):
        MixTargets({"a": 0})
