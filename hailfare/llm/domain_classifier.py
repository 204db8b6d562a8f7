"""A naive Bayes domain classifier for documents, trained and applied entirely in Spark SQL.

The domain with the most labelled documents is the baseline. A word gets its own weight for another
domain only if its document frequency differs significantly from the baseline; all other words are
pooled into one feature. Otherwise, noise from thousands of common words would outweigh the few
informative ones.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hailfare.llm.expressions import (
    text_or_empty,
    total,
    deterministic_uniform,
    split_words,
)
from hailfare.storage.scratch import materialize

# Additive smoothing for word counts, split between the two compared domains in proportion to size.
_PSEUDO_COUNT = 0.5


@dataclass(frozen=True)
class DomainClassifier:
    """Per-domain log priors, a bounded table of word ``log_odds``, and defaults for other words."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    words: DataFrame
    other_log_odds: tuple[float, ...]

    def posteriors(self, docs: DataFrame) -> DataFrame:
        """Return the word count (``n_tokens``) and per-domain ``posterior`` of each distinct ``doc_id``."""
        tokens = docs.select(
            "doc_id", F.explode_outer(split_words(text_or_empty())).alias("text")
        )
        weighted_tokens = tokens.join(
            F.broadcast(self.words), F.xxhash64("text") == F.col("word"), "left"
        )
        scores = (
            F.expr(
                f"sum(if(text IS NULL, 0D, coalesce(log_odds[{index}], {default}D)))"
            )
            + prior
            for index, (prior, default) in enumerate(
                zip(self.log_priors, self.other_log_odds)
            )
        )
        scored = weighted_tokens.groupBy("doc_id").agg(
            F.count("text").alias("n_tokens"), F.array(*scores).alias("scores")
        )
        odds = [
            F.expr(f"exp(scores[{i}] - array_max(scores))")
            for i in range(len(self.domains))
        ]
        posterior = F.array(*(domain_odds / total(odds) for domain_odds in odds)).alias(
            "posterior"
        )
        return scored.select("doc_id", "n_tokens", posterior)


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    max_labelled: int = 20_000,
    max_words: int = 2**16,
    min_g_statistic: float = 15.0,
) -> DomainClassifier:
    """Train on the documents that ``labels`` rows ``(doc_id, domain)`` assign to one of ``domains``.

    At most ``max_labelled`` labels are sampled by hash, and texts are deduplicated per domain. The
    model keeps the top ``max_words`` words whose G statistic exceeds ``min_g_statistic``. A domain
    without examples is never predicted; with no examples at all, the first domain always is.
    """
    valid_labels = (
        labels.select("doc_id", "domain")
        .dropna()
        .filter(F.col("domain").isin(*domains))
    )
    sample = valid_labels.orderBy(
        deterministic_uniform("label", 0, "doc_id"), "domain"
    ).limit(max_labelled)
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    domain_index = F.array_position(F.lit(list(domains)), F.col("domain")) - 1
    examples = materialize(
        texts.select(domain_index.alias("domain"), "text").distinct()
    )

    counts_by_domain = dict(examples.groupBy("domain").count().collect()) or {0: 1}
    doc_counts = [counts_by_domain.get(index, 0) for index in range(len(domains))]
    log_priors = tuple(
        log(count / sum(doc_counts)) if count else -inf for count in doc_counts
    )
    word_counts = materialize(_count_words(examples, len(domains)))
    words, other_log_odds = _compute_log_odds(
        word_counts, doc_counts, max_words, min_g_statistic
    )
    return DomainClassifier(tuple(domains), log_priors, words, other_log_odds)


def _count_words(examples: DataFrame, num_domains: int) -> DataFrame:
    """Compute per-domain term (``uses``) and document (``holders``) frequencies by hashed ``word``."""
    words = examples.select(
        "domain", F.transform(split_words(F.col("text")), _hash_word).alias("words")
    )
    occurrences = words.selectExpr("domain", "explode(words) AS word", "true AS is_use")
    doc_occurrences = words.selectExpr(
        "domain", "explode(array_distinct(words))", "false"
    )

    def count_by_domain(condition: str) -> Column:
        return F.array(
            *(
                F.expr(f"count_if({condition} AND domain = {d})")
                for d in range(num_domains)
            )
        )

    counts = (
        count_by_domain("is_use").alias("uses"),
        count_by_domain("NOT is_use").alias("holders"),
    )
    return occurrences.union(doc_occurrences).groupBy("word").agg(*counts)


def _compute_log_odds(
    word_counts: DataFrame,
    doc_counts: list[int],
    max_words: int,
    min_g_statistic: float,
) -> tuple[DataFrame, tuple[float, ...]]:
    """Return ``log_odds`` for selected words (null where not significant) and pooled for the rest."""
    domains = range(len(doc_counts))
    baseline = doc_counts.index(max(doc_counts))
    sums = (
        F.array(*(F.sum(F.col(name)[d]) for d in domains))
        for name in ("uses", "holders")
    )
    token_totals, doc_freq_totals = (
        [size or 1 for size in sizes] for sizes in word_counts.agg(*sums).first()
    )

    g_statistics = F.array(
        *(_g_statistic(d, baseline, doc_freq_totals) for d in domains)
    )
    significant = word_counts.withColumn("evidence", g_statistics).filter(
        F.array_max("evidence") > min_g_statistic
    )
    top_words = significant.orderBy(F.array_max("evidence").desc(), "word").limit(
        max_words
    )

    def log_odds(d: int) -> Column:
        combined_total = token_totals[d] + token_totals[baseline]
        freq, base_freq = (
            F.col("uses")[i] * (combined_total / token_totals[i]) + _PSEUDO_COUNT
            for i in (d, baseline)
        )
        return F.when(F.col("evidence")[d] > min_g_statistic, F.log(freq / base_freq))

    def other_log_odds(d: int) -> Column:
        has_weight = f"int(log_odds[{d}] IS NOT NULL)"
        selected_fractions = (
            f"sum({has_weight} * uses[{i}]) / {token_totals[i] + 1}"
            for i in (d, baseline)
        )
        return F.expr(
            "coalesce(ln((1 - {}) / (1 - {})), 0D)".format(*selected_fractions)
        )

    words = materialize(
        top_words.withColumn("log_odds", F.array(*map(log_odds, domains)))
    )
    return words.select("word", "log_odds"), tuple(
        words.agg(*map(other_log_odds, domains)).first()
    )


def _g_statistic(domain: int, baseline: int, sizes: list[int]) -> Column:
    """Compute the G statistic of a word's document frequencies in two domains, given their sizes."""
    counts = [F.col("holders")[index] for index in (domain, baseline)]
    proportions = [
        sizes[index] / (sizes[domain] + sizes[baseline]) for index in (domain, baseline)
    ]
    return 2 * total(
        F.when(
            count > 0, count * F.log(count / (proportion * total(counts)))
        ).otherwise(0.0)
        for count, proportion in zip(counts, proportions, strict=True)
    )


def _hash_word(word: Column) -> Column:
    return F.xxhash64(word)
