"""Quality filtering with fixed thresholds, followed by robust outlier detection per peer group."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailfare.llm.corpus import deduplicate_by_id, exclude_documents
from hailfare.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    squared_mahalanobis_distance,
)
from hailfare.llm.text_statistics import compute_text_statistics
from hailfare.operators.joins import broadcast_if_small
from hailfare.storage.scratch import materialize

# Maps each statistic, transformed to be closer to normal, to its scale: a difference too small to
# penalize. Good prose often repeats a line or passage, so repetition gets the lowest weight.
STATISTICS = {
    "ln(word_chars / n_words)": 0.08,
    "asin(sqrt(n_symbols / word_chars))": 0.045,
    "asin(sqrt(n_capitals / word_chars))": 0.08,
    "asin(sqrt(n_non_letters / word_chars))": 0.09,
    "asin(sqrt(n_dup_lines / n_lines))": 0.3,
    "asin(sqrt(n_repeat_words / n_words))": 0.25,
}


@dataclass(frozen=True)
class QualityRules:
    """Fixed thresholds and outlier detection settings.

    ``support`` is the fraction of each group assumed to be inliers; the default tolerates junk in
    a third of the rows. ``confidence`` is the fraction of normally distributed documents that would
    pass. A (language, source) group with fewer than ``min_peers`` documents falls back to the
    estimate for its language, and then to the estimate for the whole corpus.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    support: float = 0.6
    confidence: float = 0.9999
    min_peers: int = 50


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``source``, text statistics and quality flags.

    ``base_failed`` flags texts that violate a fixed threshold, as null and empty texts always do.
    Other rows get a Mahalanobis ``distance`` from their peer group's robust estimate and are
    ``kept`` unless it exceeds the outlier cutoff. Texts are evaluated in full, a null language or
    source is treated as a regular value, and duplicate rows each get the same result. Null ids are
    preserved, empty input produces empty output, and other columns are ignored.
    """
    too_short = F.col("n_words") < max(rules.min_words, 1)
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    stats_df = materialize(compute_text_statistics(docs, "doc_id", "lang", "source"))
    stats_df = stats_df.withColumn("base_failed", too_short | too_repetitive)
    features = F.array(
        *(F.expr(statistic) / scale for statistic, scale in STATISTICS.items())
    )
    points = stats_df.withColumn("x", F.when(~F.col("base_failed"), features))

    group_points = points.filter("NOT base_failed").select(
        F.explode(F.array(*_peer_group_keys())), "x"
    )
    models = broadcast_if_small(
        fit_mcd(group_points.toDF("group", "x"), len(STATISTICS), rules.support)
    )
    scored_df = _with_estimate(points, models, rules.min_peers).select(
        *stats_df.columns,
        F.sqrt(squared_mahalanobis_distance(len(STATISTICS))).alias("distance")
    )
    cutoff = chi_square_quantile(rules.confidence, len(STATISTICS)) ** 0.5
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("distance") <= cutoff)
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Keep documents that pass ``evaluate_quality``, with all columns; see ``deduplicate_by_id``."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(docs, evaluate_quality(docs, rules).filter("NOT kept"))


def _peer_group_keys() -> list[Column]:
    """Return a document's peer group keys, from the most specific to the whole corpus."""
    hierarchy = F.array(F.col("lang").cast("string"), F.col("source").cast("string"))
    return [F.to_json(F.slice(hierarchy, 1, depth)) for depth in (2, 1, 0)]


def _with_estimate(points: DataFrame, models: DataFrame, min_peers: int) -> DataFrame:
    """Add the ``estimate`` of each point's most specific peer group that is large enough."""
    eligible_models = models.filter(
        (F.col("size") >= min_peers) | (F.col("group") == "[]")
    )
    estimates = eligible_models.select("group", F.col("estimate").alias("offered"))
    points = points.withColumn("estimate", F.lit(None))
    for group_key in _peer_group_keys():
        joined_df = points.withColumn("group", group_key).join(
            estimates, "group", "left"
        )
        points = joined_df.withColumn(
            "estimate", F.coalesce("estimate", "offered")
        ).drop("offered")
    return points
