"""Resample a corpus to target domain weights using soft domain assignments.

A document of t tokens sampled at rate r contributes r * t * posterior[d] expected tokens to domain
d. Projected gradient descent finds the rates, between 0 and a maximum, that minimise the sum of
(expected - target)^2 / available over all domains. The rates stay in a DataFrame: each step runs
one aggregation and collects only a few totals per domain.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailfare.llm.corpus import deduplicate_by_id
from hailfare.llm.domain_classifier import fit_classifier
from hailfare.llm.expressions import deterministic_uniform
from hailfare.operators.joins import broadcast_if_small
from hailfare.storage.scratch import IterationCheckpointer, materialize

# With this gradient scaling, a step size of 1 always descends. Larger steps compensate for rates
# clipped at a bound; all step sizes are evaluated in a single pass.
_STEP_SIZES = [2**power for power in range(10)]
_STEPS_PER_CHECKPOINT = 6
# Stop when every residual is within _TOLERANCE as a fraction of the budget, or when the relative
# error reduction is at most _MIN_IMPROVEMENT because the targets are infeasible.
_TOLERANCE = 1e-4
_MIN_IMPROVEMENT = 1e-3


@dataclass(frozen=True)
class MixTargets:
    """Relative domain ``weights`` and the maximum sampling rate per document.

    If ``total_tokens`` is unset, the budget covers exactly one epoch of the highest-weighted domain.
    """

    weights: Mapping[str, float]
    total_tokens: float | None = None
    max_rate: float = 4.0

    def __post_init__(self) -> None:
        if (
            not any(self.weights.values())
            or min(self.weights.values()) < 0
            or self.max_rate <= 0
        ):
            raise ValueError(
                "Weights must not be negative or all 0, and max_rate must be positive"
            )

    def tokens(self, available: np.ndarray) -> np.ndarray:
        """Return each domain's target token count, given the counts available in the corpus."""
        proportions = np.array(list(self.weights.values())) / sum(self.weights.values())
        if self.total_tokens is not None:
            return proportions * self.total_tokens
        return proportions * available[proportions.argmax()] / proportions.max()


@dataclass(frozen=True)
class Mixture:
    """A per-document sampling plan with target and expected token counts per domain.

    ``documents`` has the columns ``doc_id``, ``n_tokens``, ``posterior`` (ordered like the
    weights), ``rate`` and ``copies`` (the rate stochastically rounded to an integer).
    """

    documents: DataFrame
    targets: dict[str, float]
    expected: dict[str, float]


def plan_mixture(
    docs: DataFrame, labels: DataFrame, targets: MixTargets, seed: int = 0
) -> Mixture:
    """Train a classifier on ``labels`` rows ``(doc_id, domain)`` and fit per-document sampling rates.

    Tokens are words. Null or empty texts have none, so they keep the initial rate (budget divided
    by corpus size); long texts are not truncated. Identical texts get the same rate but are sampled
    independently. Null labels are skipped, empty input yields no rows, and extra columns are
    ignored. Null and duplicate ids are handled by ``deduplicate_by_id``. Infeasible targets are
    approximated as closely as possible.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    classifier = fit_classifier(docs, labels, list(targets.weights))
    return fit_rates(materialize(classifier.posteriors(docs)), targets, seed)


def fit_rates(posteriors: DataFrame, targets: MixTargets, seed: int = 0) -> Mixture:
    """Fit sampling rates for documents with precomputed ``n_tokens`` and ``posterior`` columns."""
    num_domains = len(targets.weights)
    available = np.array(posteriors.agg(_expected_tokens("1", num_domains)).first()[0])
    target_tokens = targets.tokens(available)
    scale = 1 / np.maximum(available, 1)
    # Exclude domains missing from the corpus from the objective: no rates can meet their targets.
    scale[available == 0] = 0

    init_rate = float(
        min(
            targets.max_rate,
            target_tokens.sum() / available.sum() if available.any() else 1,
        )
    )
    rates, expected, checkpointer = (
        posteriors.withColumn("rate", F.lit(init_rate)),
        init_rate * available,
        IterationCheckpointer(),
    )
    max_rate_sql = f"double('{targets.max_rate}')"
    rate_updates = [
        f"least(greatest(rate - {step_size} * gradient, 0D), {max_rate_sql})"
        for step_size in _STEP_SIZES
    ]
    candidate_aggs = [_expected_tokens(update, num_domains) for update in rate_updates]
    for step in count(1):
        residuals = expected - target_tokens
        if np.abs(residuals).max() <= _TOLERANCE * target_tokens.sum():
            break
        with_gradient = rates.withColumn(
            "gradient", _weighted_posterior(residuals * scale)
        )
        candidate_totals = np.array(with_gradient.agg(*candidate_aggs).first())
        errors = (candidate_totals - target_tokens) ** 2 @ scale
        if errors.min() >= (1 - _MIN_IMPROVEMENT) * (residuals**2 @ scale):
            break
        expected = candidate_totals[errors.argmin()]
        rates = with_gradient.withColumn(
            "rate", F.expr(rate_updates[errors.argmin()])
        ).drop("gradient")
        if step % _STEPS_PER_CHECKPOINT == 0:
            rates, _ = checkpointer.store(rates)

    copies = F.floor(F.col("rate") + deterministic_uniform("copies", seed, "doc_id"))
    by_domain = (
        dict(zip(targets.weights, totals.tolist()))
        for totals in (target_tokens, expected)
    )
    return Mixture(rates.withColumn("copies", copies), *by_domain)


def mix_documents(
    docs: DataFrame, labels: DataFrame, targets: MixTargets, seed: int = 0
) -> DataFrame:
    """Repeat or drop documents according to ``plan_mixture``, preserving all columns."""
    docs = deduplicate_by_id(docs)
    sampling_plan = plan_mixture(docs, labels, targets, seed).documents
    copy_overrides = broadcast_if_small(
        sampling_plan.filter("copies <> 1").select("doc_id", "copies")
    )
    joined = docs.select("doc_id", F.struct("*").alias("row")).join(
        copy_overrides, "doc_id", "left"
    )
    return joined.selectExpr("inline(array_repeat(row, int(coalesce(copies, 1))))")


def _weighted_posterior(weights: np.ndarray) -> Column:
    """Return the dot product of ``posterior`` and ``weights``.

    Spark treats an array literal as data, which avoids recompiling generated code at each step.
    """
    terms = F.zip_with(
        "posterior", F.lit(weights.tolist()), lambda prob, weight: prob * weight
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)


def _expected_tokens(rate_sql: str, num_domains: int) -> Column:
    sums = (
        f"coalesce(sum({rate_sql} * n_tokens * posterior[{d}]), 0D)"
        for d in range(num_domains)
    )
    return F.expr(f"array({', '.join(sums)}) AS expected")
