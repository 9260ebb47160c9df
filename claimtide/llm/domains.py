"""A naive Bayes domain classifier for documents, using only DataFrame operations."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide.llm.corpus import (
    WHITESPACE_PATTERN,
    bounded_sample,
    null_to_empty,
    row_key,
    select_texts,
)
from claimtide.workspace import materialize

# Longer words are excluded from the vocabulary to bound its broadcast size.
MAX_WORD_CHARS = 100

# A domain falls back to the largest domain's rate for a word unless the two differ by this many
# standard errors. Words are correlated, so smaller differences would add up to spurious evidence.
MIN_Z_SCORE = 5

# Absent words get full weight in documents with at least this many words, and less in shorter ones.
EFFECTIVE_DOC_LENGTH = 200


@dataclass(frozen=True)
class DomainClassifier:
    """Bernoulli naive Bayes over a bounded vocabulary.

    A domain's log score starts at its log prior plus ``absences``, the log-likelihood of all
    vocabulary words being absent. Each word that is present adds its log odds from ``evidence``, a
    DataFrame of ``word`` and ``log_odds``.
    """

    domains: Sequence[str]
    log_priors: Sequence[float]
    absences: Sequence[float]
    evidence: DataFrame

    def posteriors(self, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
        """Return the row count (``rows``), ``n_tokens`` and ``posteriors`` for each ``row_key``.

        Tokens are whitespace-separated words. Posteriors are ordered like `domains` and sum to 1.
        """
        tokenized = docs.select(
            row_key(id_col, text_col), _split_words(text_col).alias("words")
        )
        # Add an empty-string sentinel to each row, so that texts without vocabulary words are kept.
        word = F.explode(F.array_append(F.array_distinct("words"), "")).alias("word")
        matched_words = (
            tokenized.withColumn("n_tokens", F.size("words").cast("bigint"))
            .select("row_key", "n_tokens", word)
            .join(F.broadcast(self.evidence), "word", "left")
            .filter("word = '' OR log_odds IS NOT NULL")
        )
        row_count = F.count_if(F.col("word") == "")
        absence_weight = F.least(F.col("n_tokens") / EFFECTIVE_DOC_LENGTH, F.lit(1))
        scores = [
            log_prior
            + absence_weight * absence_score
            + F.zeroifnull(F.sum(F.col("log_odds")[i])) / row_count
            for i, (log_prior, absence_score) in enumerate(
                zip(self.log_priors, self.absences, strict=True)
            )
        ]
        scored = matched_words.groupBy("row_key", "n_tokens").agg(
            row_count.alias("rows"), F.array(*scores).alias("scores")
        )
        exp_scores = F.expr(
            "transform(scores, score -> exp(score - array_max(scores)))"
        )
        return scored.withColumn("odds", exp_scores).selectExpr(
            "row_key",
            "rows",
            "n_tokens",
            "transform(odds, own -> own / aggregate(odds, 0D, (a, b) -> a + b)) AS posteriors",
        )


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    id_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int = 10_000,
    vocabulary_size: int = 4096,
) -> DomainClassifier:
    """Fit a classifier for ``domains`` on ``docs`` and ``labels``, a table of id and ``domain``.

    Training samples at most ``max_examples`` labelled ids by hash, and keeps at most the
    ``vocabulary_size`` words whose frequency differs most significantly between domains. Labels
    that are null, outside ``domains`` or unmatched in ``docs`` are ignored; duplicates count once.
    A domain without examples is never predicted. With no examples at all, the first domain is
    always predicted.
    """
    texts = select_texts(docs, id_col, text_col)
    valid_labels = labels.filter(F.col("domain").isin(*domains))
    matched_labels = valid_labels.select(F.col(id_col).alias("doc_id"), "domain").join(
        texts, "doc_id", "semi"
    )
    sampled_labels = materialize(
        bounded_sample(materialize(matched_labels), max_examples)
    )
    examples = texts.join(F.broadcast(sampled_labels), "doc_id").distinct()

    word = F.explode(F.array_append(F.array_distinct(_split_words("text")), "")).alias(
        "word"
    )
    doc_freqs = F.array(
        *(F.count_if(F.col("domain") == name) for name in domains)
    ).alias("holders")
    word_counts = materialize(
        examples.select("domain", word).groupBy("word").agg(doc_freqs)
    )
    sentinel_rows = word_counts.filter("word = ''").collect()
    domain_sizes = sentinel_rows[0].holders if sentinel_rows else [0] * len(domains)

    vocabulary = materialize(
        _select_discriminative_words(word_counts, domain_sizes).limit(vocabulary_size)
    )
    log_absence_probs = (F.log1p(-F.col("shares")[i]) for i in range(len(domains)))
    absence_scores = vocabulary.select(
        *(F.zeroifnull(F.sum(log_prob)) for log_prob in log_absence_probs)
    ).first()
    priors = domain_sizes if any(domain_sizes) else [1, *domain_sizes[1:]]
    return DomainClassifier(
        tuple(domains),
        [math.log(prior) if prior else -math.inf for prior in priors],
        list(absence_scores),
        vocabulary.selectExpr(
            "word", "transform(shares, p -> ln(p / (1 - p))) AS log_odds"
        ),
    )


def _select_discriminative_words(
    word_counts: DataFrame, domain_sizes: Sequence[int]
) -> DataFrame:
    """Return discriminative words by descending z-score, with per-domain rates in ``shares``."""
    doc_freqs = [F.col("holders")[i] for i in range(len(domain_sizes))]
    overall_rate = (sum(doc_freqs) + 0.5) / (sum(domain_sizes) + 1)
    # Smooth each domain with one pseudo-document that contains the word at the overall rate.
    smoothed = [
        (freq + overall_rate, size + 1)
        for freq, size in zip(doc_freqs, domain_sizes, strict=True)
    ]
    base_freq, base_size = max(smoothed, key=lambda domain: domain[1])
    base_rate = base_freq / base_size
    rates = []
    z_scores = []
    for freq, size in smoothed:
        pooled_rate = (freq + base_freq) / (size + base_size)
        standard_error = F.sqrt(
            pooled_rate * (1 - pooled_rate) * (1 / size + 1 / base_size)
        )
        z_score = F.abs(freq / size - base_rate) / standard_error
        rates.append(F.when(z_score >= MIN_Z_SCORE, freq / size).otherwise(base_rate))
        z_scores.append(z_score)
    words = word_counts.filter(F.length("word").between(1, MAX_WORD_CHARS)).select(
        "word",
        F.array(*rates).alias("shares"),
        F.array_max(F.array(*z_scores)).alias("gap"),
    )
    return words.filter(F.col("gap") >= MIN_Z_SCORE).orderBy(F.desc("gap"), "word")


def _split_words(text_col: str) -> Column:
    return F.array_remove(F.split(null_to_empty(text_col), WHITESPACE_PATTERN), "")
